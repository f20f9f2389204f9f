"""Stratified sampling of candidates whose papers will be re-marked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from examtally.folders import materialize
from examtally.functions.marks import to_bucket, floor_divide, to_points
from examtally.functions.text import or_empty
from examtally.operators.ranking import top_n_per_group
from examtally.plans.exam_data import ExamData

STRATUM_KEY = ["exam_year", "county", "bucket"]

# Rows are counted per hash bucket, so only buckets that can contribute to the sample are sorted.
_NUM_HASH_BUCKETS = 128


def draw_remarking_sample(
    candidates: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` candidates per stratum and add sampling weights.

    Strata are defined by year, county and grade bucket. Candidates are ranked by a seeded hash of
    their year and id, and the top-ranked are selected. The sample is therefore uniform and
    deterministic, regardless of row order or partitioning.
    """

    def sample_size(stratum_size: Column) -> Column:
        return floor_divide(stratum_size + (one_in - 1), one_in)

    candidate_hash = xxhash64(lit(seed), "exam_year", "candidate_id")
    population = candidates.filter(col("grade") > 0).select(
        "exam_year",
        or_empty("county").alias("county"),
        to_bucket(to_points("grade")).alias("bucket"),
        "candidate_id",
        "grade",
        pmod(candidate_hash, _NUM_HASH_BUCKETS).alias("lot"),
        candidate_hash.alias("ticket"),
    )
    materialized = materialize(population, "entrants")
    sampled = top_n_per_group(
        materialized, STRATUM_KEY, "lot", ["ticket", "candidate_id"], sample_size
    )
    weight = col("group_size") / sample_size(col("group_size"))
    return sampled.select(
        *STRATUM_KEY,
        col("place").alias("draw_no"),
        "candidate_id",
        "grade",
        weight.alias("weight")
    )


def run_remarking_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample for quality-control re-marking."""
    return draw_remarking_sample(ExamData(spark, data_dir).candidates)
