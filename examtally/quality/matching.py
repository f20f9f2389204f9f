"""Mismatches between candidates and the registry, and their effect on the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from examtally.domain import ENTITY_KEY, REPORT_FIELDS, SCHOOL_KEY
from examtally.folders import materialize
from examtally.functions.text import or_empty
from examtally.operators.candidates import IDENTITY_COLUMNS
from examtally.operators.entities import COUNTY_LEVEL, ENTITY_COLUMNS, UPPER_GROUPINGS
from examtally.operators.reports import county_report, entity_report
from examtally.operators.schools import load_schools
from examtally.operators.statistics import mean_grade
from examtally.operators.years import distinct_years, find_missing_in_year
from examtally.plans.exam_data import ExamData


def orphan_schools(patched_registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return registered schools with no candidates, and the latest earlier year they had any."""
    schools = patched_registry.select(
        "exam_year",
        "school_id",
        "county",
        "locality",
        "school_type",
        "school_name",
        "origin",
    )
    return find_missing_in_year(schools, candidates, "school_id", "last_active_year")


def unknown_school_codes(
    candidates: DataFrame, patched_registry: DataFrame
) -> DataFrame:
    """Return unregistered school codes, with the results they exclude from the main report."""
    candidates_with_school = candidates.filter(col("school_id").isNotNull())
    school_results = mean_grade(candidates_with_school, ["exam_year", "school_id"])
    return find_missing_in_year(
        school_results, patched_registry, "school_id", "last_listed_year"
    )


def schools_across_counties(candidates: DataFrame, schools: DataFrame) -> DataFrame:
    """Return schools with candidates outside their county, and their most frequent county."""
    county, count = col("county"), col("count")
    county_counts = candidates.groupBy(
        *SCHOOL_KEY, or_empty("county").alias("county")
    ).count()
    school_counties = schools.select(
        *SCHOOL_KEY, or_empty("county").alias("school_county")
    )
    return (
        county_counts.join(school_counties, SCHOOL_KEY)
        .groupBy("exam_year", "school_id", "school_county")
        .agg(
            F.sum(count).alias("candidates"),
            F.sum(when(county != col("school_county"), count)).alias("outside"),
            F.count("*").alias("county_count"),
            min_by(county, struct(-count, county)).alias("main_county"),
        )
        .filter(col("outside") > 0)
    )


def reconcile_reports(
    main_report_df: DataFrame, county_report_df: DataFrame
) -> DataFrame:
    """Subtract the main report's metrics from the county report's, at nation and county level."""
    metrics = struct(*REPORT_FIELDS)
    upper_levels = main_report_df.filter(col("level") <= COUNTY_LEVEL)
    joined = upper_levels.select(*ENTITY_KEY, metrics.alias("main")).join(
        county_report_df.select(*ENTITY_KEY, metrics.alias("county")),
        ENTITY_KEY,
        "full",
    )
    main_metrics = col("main")
    county_metrics = col("county")
    status = (
        when(county_metrics.isNull(), "main_only")
        .when(main_metrics.isNull(), "county_only")
        .when(main_metrics == county_metrics, "equal")
        .otherwise("different")
    )
    diff_fields = ("present", "absent", "mean", "n10", "m10")
    differences = (
        (county_metrics[name] - main_metrics[name]).alias(f"{name}_diff")
        for name in diff_fields
    )
    return joined.select(*ENTITY_COLUMNS, status.alias("status"), *differences)


def run_orphan_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schools that a load drops because no candidate references them."""
    data = ExamData(spark, data_dir)
    return orphan_schools(data.patched, data.candidates)


def run_unknown_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates' school codes that are missing from the patched registry."""
    data = ExamData(spark, data_dir)
    return unknown_school_codes(data.candidates, data.patched)


def run_schools_across_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose candidates the two reports attribute to different counties."""
    data = ExamData(spark, data_dir)
    return schools_across_counties(data.candidates, data.patched)


def run_reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the main report with the county report."""
    data = ExamData(spark, data_dir)
    candidates = materialize(
        data.candidates.select(*IDENTITY_COLUMNS, "grade"), "candidates"
    )
    schools = materialize(load_schools(data.patched, candidates), "schools")
    inputs = (candidates, schools, data.counties, distinct_years(data.records))
    return reconcile_reports(
        entity_report(*inputs, UPPER_GROUPINGS), county_report(*inputs)
    )
