"""School and candidate rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from examtally.domain import SCHOOL_KEY, TOP_PERCENTS
from examtally.folders import materialize
from examtally.functions.marks import (
    floor_divide,
    percentage,
    to_points,
    top_share_size,
)
from examtally.functions.text import or_empty
from examtally.operators.candidates import IDENTITY_COLUMNS
from examtally.operators.ranking import top_n_per_group, with_local_rank, with_ranks
from examtally.operators.skew import salted_repartition
from examtally.operators.statistics import (
    count_grades,
    grade_statistics,
    mean_grade,
    rollup_grade_counts,
)
from examtally.operators.years import join_per_year, previous_year_value
from examtally.plans.exam_data import ExamData

# Minimum sample size for ranking a school. Means of fewer grades are too noisy.
MIN_RANKED_GRADES = 10

_SCOPE_PARTITION_KEYS = {"national": ["exam_year"], "county": ["county", "exam_year"]}


def school_ranking(
    candidates: DataFrame, schools: DataFrame, min_grades: int = MIN_RANKED_GRADES
) -> DataFrame:
    """Rank schools by rounded mean grade at national, county and locality level."""
    means = mean_grade(candidates, SCHOOL_KEY).filter(col("present") >= min_grades)
    school_details = schools.select(*SCHOOL_KEY, "school_name", "county", "locality")
    school_means = means.join(school_details, SCHOOL_KEY).select(
        "exam_year", "school_id", "school_name", "county", "locality", "present", "mean"
    )
    materialized = materialize(school_means, "school-means")
    locality_key = ["locality", "county", "exam_year"]
    locality_ranks = with_local_rank(
        materialized, "locality", locality_key, "mean", ["school_id"]
    )
    ranked = with_ranks(
        materialized, _SCOPE_PARTITION_KEYS, "mean", ["school_id"], onto=locality_ranks
    )
    return ranked.select(
        *school_means.columns, "national_rank", "county_rank", "locality_rank"
    )


def league_table_moves(
    candidates: DataFrame,
    schools: DataFrame,
    num_bands: int = 5,
    min_grades: int = MIN_RANKED_GRADES,
) -> DataFrame:
    """Count year-over-year transitions of schools between bands of the national ranking.

    Band 1 is the highest, and tied schools share a band. ``share`` is the percentage of all schools
    with the same ``from_band``. If few schools stay in their band, a single year's rank is a poor
    indicator of school performance.
    """
    means = mean_grade(candidates, SCHOOL_KEY).filter(col("present") >= min_grades)
    materialized = materialize(
        means.join(schools, SCHOOL_KEY, "left_semi"), "school-means"
    )
    ranked = with_ranks(
        materialized, {"national": ["exam_year"]}, "mean", ["school_id"]
    )
    band = (
        floor_divide((col("national_rank") - 1) * num_bands, col("national_size")) + 1
    )
    transition_counts = (
        ranked.withColumn("to_band", band.cast("int"))
        .withColumn("from_band", previous_year_value(col("to_band"), ["school_id"]))
        .filter(col("from_band").isNotNull())
        .groupBy("exam_year", "from_band", "to_band")
        .agg(F.count("*").alias("schools"))
    )
    band_total = F.sum("schools").over(Window.partitionBy("exam_year", "from_band"))
    return transition_counts.withColumn("share", percentage("schools", band_total))


def candidate_ranking(candidates: DataFrame) -> DataFrame:
    """Rank present candidates by grade at national, county and school level."""
    graded = materialize(
        candidates.filter(col("grade") > 0).select(*IDENTITY_COLUMNS, "grade"), "grades"
    )
    school_ranks = with_local_rank(
        graded, "school", SCHOOL_KEY, "grade", ["candidate_id"]
    )
    return with_ranks(
        graded, _SCOPE_PARTITION_KEYS, "grade", ["candidate_id"], onto=school_ranks
    ).select(
        *graded.columns,
        "national_rank",
        when(col("county").isNotNull(), col("county_rank")).alias("county_rank"),
        when(col("school_id").isNotNull(), col("school_rank")).alias("school_rank"),
        percentage("national_rank", "national_size").alias("top_percent"),
    )


def top_candidates_per_county(candidates: DataFrame, percent: int = 10) -> DataFrame:
    """Return the top ``percent`` of candidates in each county, breaking ties by candidate id."""
    graded = candidates.filter(col("grade") > 0).select(*IDENTITY_COLUMNS, "grade")
    top_candidates = top_n_per_group(
        materialize(graded.withColumn("county", or_empty("county")), "grades"),
        by=["exam_year", "county"],
        value="grade",
        tie_break=["candidate_id"],
        quota=lambda size: top_share_size(size, percent, at_least=0),
    )
    return top_candidates.select(
        "exam_year", "county", "place", "candidate_id", "school_id", "grade"
    )


def national_top_by_school(
    candidates: DataFrame, schools: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Count each school's candidates at or above the national cutoffs, including ties.

    ``profile`` is an optional DataFrame with the candidates' school ids that is cheaper to scan
    for skew detection.
    """
    graded = salted_repartition(
        candidates.filter(col("grade") > 0), SCHOOL_KEY, ["grade"], profile
    )
    grade_counts = count_grades(graded, [*SCHOOL_KEY, "piece"]).drop("piece")
    school_keys = schools.select(*SCHOOL_KEY).hint("shuffle_hash")
    matched_counts = materialize(
        grade_counts.join(school_keys, SCHOOL_KEY, "left_semi"), "school-grades"
    )
    national_stats = grade_statistics(
        rollup_grade_counts(matched_counts, ["exam_year"]), ["exam_year"]
    )
    cutoffs = national_stats.select(
        "exam_year", *(to_points(f"n{p}").alias(f"cutoff{p}") for p in TOP_PERCENTS)
    )
    top_counts = {
        f"in_top{p}": when(col("points") >= col(f"cutoff{p}"), col("candidates"))
        for p in TOP_PERCENTS
    }
    sum_exprs = (
        F.sum(count.otherwise(0)).alias(name) for name, count in top_counts.items()
    )
    top10_share = percentage("in_top10", "present").alias("top10_share")
    return (
        join_per_year(matched_counts, cutoffs)
        .groupBy(*SCHOOL_KEY)
        .agg(F.sum("candidates").alias("present"), *sum_exprs)
        .join(schools.select(*SCHOOL_KEY, "school_name"), SCHOOL_KEY)
        .select(
            "exam_year", "school_id", "school_name", "present", *top_counts, top10_share
        )
    )


def run_school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by mean grade."""
    data = ExamData(spark, data_dir)
    return school_ranking(data.candidates, data.patched)


def run_league_table_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year transitions of schools between ranking quintiles."""
    data = ExamData(spark, data_dir)
    return league_table_moves(data.candidates, data.patched)


def run_candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every present candidate's national, county and school rank."""
    return candidate_ranking(ExamData(spark, data_dir).candidates)


def run_top_candidates_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10% of candidates in each county."""
    return top_candidates_per_county(ExamData(spark, data_dir).candidates)


def run_national_top_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each school's candidates in the national top 10%, 25% and 50%."""
    data = ExamData(spark, data_dir)
    return national_top_by_school(data.candidates, data.patched, profile=data.records)
