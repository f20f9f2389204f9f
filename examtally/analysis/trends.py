"""Year-over-year trend analysis of exam results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from examtally.domain import ENTITY_KEY, SCHOOL_KEY
from examtally.folders import materialize
from examtally.functions.marks import (
    floor_divide,
    from_points,
    mean_from_total,
    to_points,
)
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    SCHOOL,
    explode_entities,
)
from examtally.operators.statistics import count_grades, grade_statistics, rank_grades
from examtally.operators.years import join_per_year, year_array, previous_year_value
from examtally.plans.exam_data import ExamData
from examtally.schemas import WIDE_INTEGER_TYPE


def year_over_year(report: DataFrame) -> DataFrame:
    """Compute the change in each entity's published metrics from the immediately preceding year."""
    count_cols = ("present", "absent")
    stat_cols = ("mean", "n10", "m10")
    previous = col("previous")
    both_graded = (col("present") > 0) & (previous["present"] > 0)

    def delta(name: str) -> Column:
        return col(name) - previous[name]

    metrics = struct(*count_cols, *stat_cols)
    return report.withColumn(
        "previous", previous_year_value(metrics, ["entity_id", "level"])
    ).select(
        *ENTITY_COLUMNS,
        "name",
        "present",
        "mean",
        previous.isNotNull().alias("has_previous"),
        *(delta(name).alias(f"{name}_change") for name in count_cols),
        *(when(both_graded, delta(name)).alias(f"{name}_change") for name in stat_cols),
    )


def distribution_shift(grades: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each entity's grades in consecutive years.

    Cumulative proportions are compared by cross-multiplying integer counts, so ties are exact.
    """
    frequencies = count_grades(
        explode_entities(grades, [NATION, COUNTY, SCHOOL]), ENTITY_KEY
    )
    lag, count = col("lag"), col("candidates")
    both_years = frequencies.withColumn("lag", explode(lit([0, 1]))).withColumns(
        {
            "exam_year": col("exam_year") + lag,
            "now": count * (1 - lag),
            "then": count * lag,
        }
    )

    cumulative_window = Window.partitionBy(*ENTITY_KEY).orderBy("points")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = both_years.select(
        *ENTITY_KEY,
        "points",
        F.sum("now").over(cumulative_window).cast(WIDE_INTEGER_TYPE).alias("now"),
        F.sum("then").over(cumulative_window).cast(WIDE_INTEGER_TYPE).alias("then"),
        F.sum("now").over(total_window).alias("grades"),
        F.sum("then").over(total_window).alias("previous_grades"),
    ).filter(least("grades", "previous_grades") > 0)

    gap = col("now") * col("previous_grades") - col("then") * col("grades")
    max_gap = F.min(struct(-F.abs("gap"), "points", "gap"))
    shifts = (
        cumulative.withColumn("gap", gap)
        .groupBy(*ENTITY_KEY)
        .agg(
            F.max("grades").alias("grades"),
            F.max("previous_grades").alias("previous_grades"),
            max_gap["points"].alias("points"),
            max_gap["gap"].cast("double").alias("gap"),
        )
    )
    direction = (
        when(col("gap") > 0, "down").when(col("gap") < 0, "up").otherwise("none")
    )
    return shifts.select(
        *ENTITY_COLUMNS,
        "grades",
        "previous_grades",
        (F.abs("gap") / col("grades") / col("previous_grades")).alias("distance"),
        from_points("points").alias("at_grade"),
        direction.alias("direction"),
    )


def unusual_school_jumps(
    grades: DataFrame, min_grades: int = 10, min_z: float = 3.0
) -> DataFrame:
    """Find schools whose mean shifted at least ``min_z`` standard errors from the national trend."""
    points = to_points("grade")
    mean = (F.sum(points) / F.count("*") / 100).alias("mean")
    yearly_means = grades.groupBy("exam_year").agg(mean)
    previous_means = yearly_means.select(col("exam_year") + 1, "mean").toDF(
        "exam_year", "was"
    )
    national_changes = join_per_year(yearly_means, previous_means).select(
        "exam_year", (col("mean") - col("was")).alias("national_change")
    )

    variance_of_mean = var_samp(points) / 100**2 / F.count("*")
    school_stats = (
        grades.filter(col("school_id").isNotNull())
        .groupBy(*SCHOOL_KEY)
        .agg(F.count("*").alias("grades"), mean, variance_of_mean.alias("noise"))
        .filter(col("grades") >= min_grades)
        .withColumn(
            "previous",
            previous_year_value(struct("grades", "mean", "noise"), ["school_id"]),
        )
    )
    previous = col("previous")
    excess_change = col("mean") - previous["mean"] - col("national_change")
    z_score = try_divide(excess_change, sqrt(col("noise") + previous["noise"]))
    outliers = join_per_year(school_stats, national_changes).filter(
        F.abs(z_score) >= min_z
    )
    return outliers.select(
        "exam_year",
        "school_id",
        "grades",
        previous["grades"].alias("previous_grades"),
        "mean",
        previous["mean"].alias("previous_mean"),
        z_score.alias("z"),
    )


def build_equating_table(grades: DataFrame) -> DataFrame:
    """Map each year and grade to the ``equated`` grade at the same percentile in the latest year.

    Both grades are in points. Each grade's cumulative count is rescaled to the latest year's
    total; the equated grade is that year's lowest grade whose cumulative count is at least as high.
    """
    group_keys = ["exam_year"]
    ranked = materialize(
        rank_grades(count_grades(grades, group_keys), group_keys), "standings"
    )
    cumulative = ranked.withColumn("covers", col("present") - col("better"))
    counts_by_year = dict(ranked.select("exam_year", "present").distinct().collect())
    base_year = max(counts_by_year, default=0)

    base_distribution = cumulative.filter(col("exam_year") == base_year).select(
        explode(year_array(list(counts_by_year))).alias("exam_year"),
        "covers",
        col("points").alias("base_points"),
    )
    scaled = col("covers").cast(WIDE_INTEGER_TYPE) * counts_by_year.get(base_year, 0)
    target_rank = floor_divide(scaled + (col("present") - 1), col("present"))
    lookups = cumulative.select("exam_year", target_rank.alias("covers"), "points")

    descending_rank_window = Window.partitionBy("exam_year").orderBy(desc("covers"))
    return (
        lookups.unionByName(base_distribution, allowMissingColumns=True)
        .select(
            "exam_year",
            "points",
            F.min("base_points").over(descending_rank_window).alias("equated"),
        )
        .filter(col("points").isNotNull())
    )


def equate_grades(grades: DataFrame) -> DataFrame:
    """Compute each school's mean, both as published and equated to the latest year's scale."""
    school_grades = grades.filter(col("school_id").isNotNull()).withColumn(
        "points", to_points("grade")
    )
    # Safe to broadcast: at most one row per year and two-decimal grade, for any candidate count.
    equating_table = broadcast(build_equating_table(grades))
    count = F.count("*")
    return (
        school_grades.join(equating_table, ["exam_year", "points"])
        .groupBy("exam_year", "school_id")
        .agg(
            count.alias("grades"),
            mean_from_total(F.sum("points"), count).alias("mean"),
            mean_from_total(F.sum("equated"), count).alias("equated_mean"),
        )
    )


def school_trends(grades: DataFrame, pooled_years: int = 3) -> DataFrame:
    """Compute each school's rolling multi-year statistics and its streak of rising means."""
    frequencies = count_grades(grades.filter(col("school_id").isNotNull()), SCHOOL_KEY)
    year_offset = col("age")
    exploded = frequencies.withColumn(
        "age", explode(lit(list(range(pooled_years))))
    ).withColumn("exam_year", col("exam_year") + year_offset)
    current_count = when(year_offset == 0, col("candidates"))
    pooled = grade_statistics(
        exploded,
        SCHOOL_KEY,
        F.sum(current_count).alias("grades"),
        mean_from_total(
            F.sum(current_count * col("points")), F.sum(current_count)
        ).alias("own_mean"),
        percents=[10],
    ).filter(col("grades").isNotNull())

    has_risen = col("own_mean") > previous_year_value(col("own_mean"), ["school_id"])
    with_streak_start = pooled.withColumn(
        "run_start", when(has_risen, None).otherwise(col("exam_year"))
    )
    school_window = Window.partitionBy("school_id").orderBy("exam_year")
    return with_streak_start.select(
        "exam_year",
        "school_id",
        "grades",
        col("own_mean").alias("mean"),
        col("present").alias("pooled_grades"),
        col("mean").alias("pooled_mean"),
        col("n10").alias("pooled_n10"),
        (col("exam_year") - F.max("run_start").over(school_window)).alias(
            "rising_years"
        ),
    )


def run_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each entity's results."""
    return year_over_year(ExamData(spark, data_dir).report())


def run_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each grade distribution."""
    return distribution_shift(ExamData(spark, data_dir).grades)


def run_unusual_school_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose change in mean differs significantly from the national change."""
    return unusual_school_jumps(ExamData(spark, data_dir).grades)


def run_equate_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equate school means so that years of different difficulty are comparable."""
    return equate_grades(ExamData(spark, data_dir).grades)


def run_school_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's rolling three-year results and improvement streak."""
    return school_trends(ExamData(spark, data_dir).grades)
