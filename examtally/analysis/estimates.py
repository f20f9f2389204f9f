"""Approximate quantiles and distinct counts computed from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from examtally.domain import ENTITY_KEY, TOP_PERCENTS
from examtally.folders import allocate_temp_folder
from examtally.functions.marks import from_points, to_points
from examtally.functions.text import or_empty
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    SCHOOL,
    explode_entities,
)
from examtally.plans.exam_data import ExamData
from examtally.sources.year_table import YearTable

# The quantile sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

ALL_YEARS = "ALL"

SKETCH_SUMMARY_SCHEMA = (
    "exam_year int, county string, records bigint, candidates binary, schools binary"
)


def estimate_top_cutoffs(
    grades: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate top-share cutoffs at national, county and school level in a single shuffle."""
    fractions = [percent / 100 for percent in percents]
    negated_cutoffs = percentile_approx(
        -to_points("grade"), fractions, PERCENTILE_ACCURACY
    )
    return (
        explode_entities(grades, [NATION, COUNTY, SCHOOL])
        .groupBy(*ENTITY_KEY)
        .agg(count("*").alias("grades"), negated_cutoffs.alias("cutoffs"))
        .select("*", posexplode(lit(list(percents))).alias("place", "percent"))
        .withColumn("cutoff", from_points(-get("cutoffs", "place")))
        .select(*ENTITY_COLUMNS, "percent", "grades", "cutoff")
    )


def count_summaries(records: DataFrame) -> DataFrame:
    """Compute the record count and HLL sketches of candidates and schools per year and county."""
    candidate_key = concat(col("exam_year").cast("string"), lit(":"), "candidate_id")
    return records.groupBy("exam_year", or_empty("county").alias("county")).agg(
        count("*").alias("records"),
        hll_sketch_agg(candidate_key, HLL_LG_CONFIG_K).alias("candidates"),
        hll_sketch_agg("school_id", HLL_LG_CONFIG_K).alias("schools"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate national and county distinct counts, per year and overall."""
    periods = explode(array(col("exam_year").cast("string"), lit(ALL_YEARS)))
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
        for sketch_col in ("candidates", "schools")
    )
    return (
        explode_entities(summaries.withColumn("period", periods), [NATION, COUNTY])
        .groupBy("period", "level", "entity_id")
        .agg(F.sum("records").alias("records"), *estimates)
    )


def update_distinct_counts(
    records: DataFrame, years: Sequence[int], path: str
) -> DataFrame:
    """Overwrite the summaries for ``years`` and estimate distinct counts from all stored years."""
    summary_table = YearTable(records.sparkSession, path, SKETCH_SUMMARY_SCHEMA)
    summary_table.replace(count_summaries(records), years)
    return estimate_distinct_counts(summary_table.read())


def run_approx_top_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 10%, 25% and 50% cutoffs with bounded rank error."""
    return estimate_top_cutoffs(ExamData(spark, data_dir).grades)


def run_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per year and county, and estimate distinct candidates and schools."""
    data = ExamData(spark, data_dir)
    return update_distinct_counts(
        data.records, data.years, allocate_temp_folder(spark, "summaries")
    )
