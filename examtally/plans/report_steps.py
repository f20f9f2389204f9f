"""Run each report step in isolation, to trace a published figure back to its source grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from examtally.functions.marks import from_points
from examtally.operators import entities, reports, statistics
from examtally.operators.entities import COUNTY, ENTITY_COLUMNS, NATION, SCHOOL
from examtally.operators.years import distinct_years
from examtally.plans.exam_data import ExamData
from examtally.plans.reporting import create_report_warehouse
from examtally.sources.report_json import (
    scan_report_json,
    with_report_column_names,
    write_report_json,
)

_SCHOOL_GROUP_KEY = ["exam_year", "school_id"]


def run_mean_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance and mean grade by county and area."""
    tagged = ExamData(spark, data_dir).tagged_candidates
    return statistics.mean_grade(tagged, ["exam_year", "county", "area"])


def run_rank_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's grade counts, with the number of candidates who scored higher."""
    group_keys = ["exam_year", "county"]
    present_candidates = ExamData(spark, data_dir).candidates.filter("is_present")
    ranked = statistics.rank_grades(
        statistics.count_grades(present_candidates, group_keys), group_keys
    )
    grade = from_points("points").alias("grade")
    return ranked.select(*group_keys, grade, "candidates", "better", "present")


def run_top_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff grade of each top percentile group per school code, registered or not."""
    return statistics.top_cutoff(
        ExamData(spark, data_dir).candidates, _SCHOOL_GROUP_KEY
    )


def run_top_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade of each top percentile group per school code, registered or not."""
    return statistics.top_mean(ExamData(spark, data_dir).candidates, _SCHOOL_GROUP_KEY)


def run_top_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top percentile limits per school code, null where the school is too small."""
    return statistics.top_limit(ExamData(spark, data_dir).candidates, _SCHOOL_GROUP_KEY)


def run_pivot_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of histogram bucket counts per national, county and school entity."""
    members = entities.explode_entities(
        ExamData(spark, data_dir).candidates, [NATION, COUNTY, SCHOOL]
    )
    return statistics.pivot_histogram(
        statistics.grade_histogram(members, ENTITY_COLUMNS), ENTITY_COLUMNS
    )


def run_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates per entity and grade. Absentees have a null grade."""
    data = ExamData(spark, data_dir)
    counts = reports.hierarchy_counts(*data.report_inputs())
    return counts.select(
        *ENTITY_COLUMNS, from_points("points").alias("grade"), "candidates"
    )


def run_rollup_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and absent candidates for every entity that has candidates."""
    data = ExamData(spark, data_dir)
    attendance = reports.rollup_attendance(data.candidates, data.patched)
    return attendance.select(*ENTITY_COLUMNS, "present", "absent")


def run_complete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per entity, zero-filling national rows for delivered but unloaded years."""
    data = ExamData(spark, data_dir)
    years = distinct_years(data.records, data.candidate_files)
    attendance = reports.rollup_attendance(data.candidates, data.patched, years)
    return attendance.select(*ENTITY_COLUMNS, "present", "absent")


def _build_entity_attributes(data: ExamData) -> DataFrame:
    attendance = reports.rollup_attendance(data.candidates, data.patched)
    return entities.with_entity_attributes(attendance, data.patched)


def run_entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's representative school and the attributes taken from it."""
    attributes = _build_entity_attributes(ExamData(spark, data_dir))
    return attributes.select(
        *ENTITY_COLUMNS, "school_id", "area", "locality", "school_name"
    )


def run_label_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name and area of every entity that has candidates."""
    data = ExamData(spark, data_dir)
    labelled = entities.label_entities(_build_entity_attributes(data), data.counties)
    return labelled.select(*ENTITY_COLUMNS, "name", "area")


def run_absentee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum absences by the school's county and area, with subtotals."""
    return reports.absentee_totals(ExamData(spark, data_dir).schools).select(
        *ENTITY_COLUMNS, "absent"
    )


def run_number_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absence totals with row numbers in the county report's sort order."""
    data = ExamData(spark, data_dir)
    labelled = reports.label_territories(
        reports.absentee_totals(data.schools), data.counties
    )
    return reports.number_report_rows(labelled).select(
        *ENTITY_COLUMNS, "absent", "row_id"
    )


def run_write_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main report and return its row counts per year and level."""
    stored = create_report_warehouse(ExamData(spark, data_dir)).report.read()
    return stored.groupBy("exam_year", "level").agg(count("*").alias("stored_rows"))


def _export_and_read_report(data: ExamData) -> DataFrame:
    warehouse = create_report_warehouse(data)
    write_report_json(warehouse.report.read(), warehouse.export_path, data.years)
    return scan_report_json(data.spark, warehouse.export_path, data.years)


def run_write_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main report and count the entities in each year's files."""
    exported = _export_and_read_report(ExamData(spark, data_dir))
    return exported.groupBy("exam_year").agg(count("*").alias("entities"))


def run_scan_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the report table through its JSON export."""
    return with_report_column_names(
        _export_and_read_report(ExamData(spark, data_dir))
    ).select(*reports.REPORT_COLUMNS)
