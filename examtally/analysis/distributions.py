"""Grade distribution statistics: histograms, top-share curves, spread, variance and correlation."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    covar_pop,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from examtally.domain import ENTITY_KEY, SUBJECTS
from examtally.functions.marks import (
    floor_divide,
    from_points,
    mark_after_appeal,
    mean_from_total,
    to_points,
    top_share_size,
)
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    SCHOOL,
    UPPER_GROUPINGS,
    move_entity_key_first,
    explode_entities,
)
from examtally.operators.statistics import count_grades, grade_histogram, rank_grades
from examtally.plans.exam_data import ExamData
from examtally.schemas import WIDE_INTEGER_TYPE

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _has_multiple_values(column: str) -> Column:
    """Check whether a group's values differ. Unlike a floating-point variance, this is exact."""
    return F.min(column) < F.max(column)


def build_histogram_with_subtotals(tagged_candidates: DataFrame) -> DataFrame:
    """Build national and county histograms with half-point buckets, overall and by area."""
    base_histogram = grade_histogram(tagged_candidates, ["exam_year", "county", "area"])
    per_bucket = explode_entities(base_histogram, UPPER_GROUPINGS).groupBy(
        *ENTITY_COLUMNS, "bucket"
    )
    return per_bucket.agg(F.sum("grades").alias("grades"))


def top_share_curve(grades: DataFrame) -> DataFrame:
    """Compute size ``k``, cutoff and mean of the top 1% to 100%, nationally and per county.

    Each distinct grade yields a row for every percentage whose ``k``-th candidate has that grade.
    """
    ranked = rank_grades(
        count_grades(explode_entities(grades, [NATION, COUNTY]), ENTITY_COLUMNS),
        ENTITY_COLUMNS,
    )
    points = col("points")
    higher_count = col("better")
    k = col("k")
    cumulative_count = higher_count + col("candidates")
    running_window = Window.partitionBy(*ENTITY_COLUMNS).orderBy(
        desc_nulls_last(points)
    )
    min_percent = greatest(floor_divide(100 * higher_count, col("present")), lit(1))
    max_percent = least(
        floor_divide(100 * (cumulative_count + 1), col("present")) + 1, lit(100)
    )
    return (
        ranked.withColumn(
            "total", F.sum(points * col("candidates")).over(running_window)
        )
        .withColumn(
            "percent", explode(sequence(min_percent, max_percent).cast("array<int>"))
        )
        .withColumn("k", top_share_size("present", col("percent")))
        .filter((k > higher_count) & (k <= cumulative_count))
        .select(
            *ENTITY_COLUMNS,
            "percent",
            k,
            from_points(points).alias("cutoff"),
            mean_from_total(col("total") - (cumulative_count - k) * points, k).alias(
                "top_mean"
            ),
        )
    )


def _quantile(fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile of ranked grades."""
    position = (col("present") - 1) * fraction
    count_at_or_below = col("present") - col("better")
    lower = F.min(when(count_at_or_below > floor(position), col("points")))
    upper = F.min(when(count_at_or_below > ceil(position), col("points")))
    return (lower + (upper - lower) * F.max(position - floor(position))) / 100


def grade_spread(grades: DataFrame) -> DataFrame:
    """Compute min, max, exact quartiles, mode and stddev at national, county and school level."""
    frequencies = count_grades(
        explode_entities(grades, [NATION, COUNTY, SCHOOL]), ENTITY_KEY
    )
    count, points = F.max("present"), col("points")
    # Use zero-scale decimals to keep the sums of squares exact and avoid overflow.
    total = F.sum(col("candidates") * points).cast(WIDE_INTEGER_TYPE)
    sum_squares = F.sum(col("candidates").cast(WIDE_INTEGER_TYPE) * (points * points))
    variance = try_divide(
        (count * sum_squares - total * total).cast("double") / count, count - 1
    )
    per_entity = rank_grades(frequencies, ENTITY_KEY).groupBy(*ENTITY_KEY)
    return move_entity_key_first(
        per_entity.agg(
            count.alias("grades"),
            from_points(F.min(points)).alias("lowest"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            from_points(F.max(points)).alias("highest"),
            from_points(F.max(struct("candidates", points))["points"]).alias("mode"),
            (sqrt(variance) / 100).alias("std_dev"),
        )
    )


def between_school_variance(grades: DataFrame) -> DataFrame:
    """Decompose grade variance into within-school and between-school components."""
    school_grades = grades.filter(col("school_id").isNotNull()).withColumn(
        "points", to_points("grade")
    )
    school_stats = (
        explode_entities(school_grades, [NATION, COUNTY])
        .groupBy(*ENTITY_COLUMNS, "school_id")
        .agg(
            F.count("*").alias("size"),
            (F.sum("points") / F.count("*") / 100).alias("mean"),
            (var_pop("points") / 100**2).alias("variance"),
        )
    )

    def weighted_avg(value: Column) -> Column:
        return F.sum(col("size") * value) / F.sum("size")

    mean = col("mean")
    variance_of_means = greatest(
        weighted_avg(mean * mean) - weighted_avg(mean) ** 2, lit(0.0)
    )
    between_variance = when(_has_multiple_values("mean"), variance_of_means).otherwise(
        0.0
    )
    within_variance = weighted_avg(col("variance"))
    return school_stats.groupBy(*ENTITY_COLUMNS).agg(
        F.sum("size").alias("grades"),
        F.count("*").alias("schools"),
        (within_variance + between_variance).alias("total_variance"),
        within_variance.alias("within_variance"),
        between_variance.alias("between_variance"),
        try_divide(between_variance, within_variance + between_variance).alias(
            "between_share"
        ),
    )


def subject_correlation(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of marks for each subject pair, nationally and per county."""
    marks = records.withColumns(
        {subject.name: to_points(mark_after_appeal(subject)) for subject in SUBJECTS}
    )
    pair_structs = (
        struct(
            lit(f"{first.name}_{second.name}").alias("pair"),
            col(first.name).alias("first"),
            col(second.name).alias("second"),
        )
        for first, second in combinations(SUBJECTS, 2)
    )
    mark_pairs = marks.select("exam_year", "county", inline(array(*pair_structs)))
    stddev_product = stddev_pop("first") * stddev_pop("second")
    correlation = try_divide(covar_pop("first", "second"), stddev_product)
    return (
        explode_entities(
            mark_pairs.dropna(subset=["first", "second"]), [NATION, COUNTY]
        )
        .groupBy(*ENTITY_COLUMNS, "pair")
        .agg(
            F.count("*").alias("records"),
            (avg("first") / 100).alias("first_mean"),
            (avg("second") / 100).alias("second_mean"),
            when(
                _has_multiple_values("first") & _has_multiple_values("second"),
                correlation,
            ).alias("correlation"),
        )
    )


def run_grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report half-point histograms in long format, including buckets outside the grading scale."""
    return build_histogram_with_subtotals(ExamData(spark, data_dir).tagged_candidates)


def run_top_share_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact cutoff and mean of every top share from 1% to 100%."""
    return top_share_curve(ExamData(spark, data_dir).grades)


def run_grade_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report box plot statistics at national, county and school level."""
    return grade_spread(ExamData(spark, data_dir).grades)


def run_between_school_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the grade variance is between schools rather than within them."""
    return between_school_variance(ExamData(spark, data_dir).grades)


def run_subject_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations between subject marks."""
    return subject_correlation(ExamData(spark, data_dir).records)
