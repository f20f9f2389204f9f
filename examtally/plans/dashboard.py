"""Queries that feed the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from examtally.operators import series
from examtally.operators.reports import county_report
from examtally.operators.years import distinct_years
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import (
    export_report,
    read_exported_charts,
    resolve_exported_selections,
)
from examtally.plans.reporting import create_report_warehouse


def run_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart points for the default entities from each year's stored report."""
    return series.dashboard_charts(
        create_report_warehouse(ExamData(spark, data_dir)).report.read()
    )


def run_charts_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default chart points as the dashboard does, pruning export files by manifest."""
    data = ExamData(spark, data_dir)
    warehouse = create_report_warehouse(data)
    export_report(warehouse, data.years)
    return read_exported_charts(warehouse, data.years)


def run_select_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected metric for each entity in every saved selection."""
    data = ExamData(spark, data_dir)
    return series.resolve_selections(data.selections, data.report())


def run_selections_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the saved selections from the published export, reading only the required files."""
    data = ExamData(spark, data_dir)
    warehouse = create_report_warehouse(data)
    export_report(warehouse, data.years)
    return resolve_exported_selections(warehouse, data.selections)


def run_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's mean grade as a chart series."""
    return series.metric_series(ExamData(spark, data_dir).report())


def run_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and cutoff of each entity's top percentiles as a chart series."""
    return series.top_series(ExamData(spark, data_dir).report())


def run_attendance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's attendance rate with its chart label."""
    return series.attendance_rate(ExamData(spark, data_dir).report())


def run_attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance rates of the county report, which also counts unknown schools."""
    data = ExamData(spark, data_dir)
    years = distinct_years(data.records)
    report = county_report(data.candidates, data.schools, data.counties, years)
    return series.attendance_rate(report)


def run_distribution_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's grade distribution as labelled percentages."""
    return series.distribution_series(ExamData(spark, data_dir).report())
