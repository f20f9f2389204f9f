"""Exact grade statistics for groups of any size.

Ranking candidates nationally would put them all in one partition. Grades have fewer than a
thousand distinct values, so they are pre-aggregated. A *frequency table* has one row per group and
grade, with the grade in ``points`` (null for absentees) and its count in ``candidates``. Window
functions then run over at most one row per possible grade, however large the group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    least,
    lit,
    when,
)

from examtally.domain import BUCKETS, TOP_PERCENTS
from examtally.functions.marks import (
    to_bucket,
    from_points,
    is_present,
    mean_from_total,
    to_points,
    top_share_size,
)
from examtally.schemas import MARK_TYPE


def attendance_counts(grade_col: str = "grade") -> list[Column]:
    """Return aggregate expressions that count the ``present`` and ``absent`` candidates."""
    present = is_present(grade_col)
    return [count_if(present).alias("present"), count_if(~present).alias("absent")]


def mean_grade(df: DataFrame, by: Sequence[str], grade_col: str = "grade") -> DataFrame:
    """Compute ``present``, ``absent`` and ``mean`` per group. The mean is null without grades."""
    points = to_points(grade_col)
    mean = mean_from_total(F.sum(points), count(points))
    return df.groupBy(*by).agg(*attendance_counts(grade_col), mean.alias("mean"))


def count_grades(
    df: DataFrame, by: Sequence[str], grade_col: str = "grade"
) -> DataFrame:
    """Build the grade frequency table for each group."""
    grouped = df.groupBy(*by, to_points(grade_col).alias("points"))
    return grouped.agg(count("*").alias("candidates"))


def rollup_grade_counts(
    frequencies: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up a frequency table to coarser groups, with optional extra aggregates."""
    return frequencies.groupBy(*by, "points").agg(
        F.sum("candidates").alias("candidates"), *extra_aggs
    )


def rank_grades(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``better``, the group's count of higher grades, and its total ``present`` count."""
    grade_window = Window.partitionBy(*by).orderBy(desc_nulls_last("points"))
    running_window = grade_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = grade_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    present_count = when(col("points").isNotNull(), col("candidates")).otherwise(0)
    return frequencies.withColumns(
        {
            "better": F.sum("candidates").over(running_window) - col("candidates"),
            "present": F.sum(present_count).over(full_window),
        }
    )


def _top_cutoff(top_n: Column) -> Column:
    """Aggregate ranked grades to the lowest grade among the ``top_n`` candidates."""
    return from_points(F.min(when(col("better") < top_n, col("points"))))


def _top_mean(top_n: Column) -> Column:
    """Aggregate ranked grades to the mean of exactly the ``top_n`` candidates, splitting ties."""
    included_count = least(greatest(top_n - col("better"), lit(0)), col("candidates"))
    return mean_from_total(F.sum(included_count * col("points")), F.max(top_n))


def bucket_counts(count_col: str) -> list[Column]:
    """Return aggregates ``p100`` to ``p10`` over a ``bucket`` column, ignoring other buckets."""
    return [
        expr(f"sum(if(bucket = {bucket}, {count_col}, 0)) AS p{bucket}")
        for bucket in BUCKETS
    ]


def grade_statistics(
    frequencies: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    percents: Sequence[int] = TOP_PERCENTS,
    min_top_size: int = 1,
    histogram: bool = False,
) -> DataFrame:
    """Compute attendance, mean and top-percent statistics per frequency table group in one pass.

    ``n<percent>`` is the lowest grade in the top ``percent`` and ``m<percent>`` is their mean.
    The cutoff is not a percentile: the top group is rounded to whole candidates and never
    interpolated. Both are null if the top group is empty, which ``min_top_size=0`` allows. If no
    candidates were present, all statistics are 0. ``extra_aggs`` are additional aggregates over
    the frequency rows.
    """
    top_sizes = {
        percent: top_share_size("present", percent, min_top_size)
        for percent in percents
    }
    ranked = rank_grades(frequencies, by).withColumns(
        {
            "bucket": to_bucket("points"),
            **{f"size{p}": size for p, size in top_sizes.items()},
        }
    )

    present = F.max("present")
    statistics = {
        "mean": mean_from_total(F.sum(col("points") * col("candidates")), present)
    }
    for percent in percents:
        statistics[f"n{percent}"] = _top_cutoff(col(f"size{percent}"))
        statistics[f"m{percent}"] = _top_mean(col(f"size{percent}"))

    zero_if_none_present = when(present == 0, lit(0).cast(MARK_TYPE))
    return ranked.groupBy(*by).agg(
        present.alias("present"),
        (F.sum("candidates") - present).alias("absent"),
        *(
            zero_if_none_present.otherwise(value).alias(name)
            for name, value in statistics.items()
        ),
        *(bucket_counts("candidates") if histogram else ()),
        *extra_aggs,
    )


def _top_fields(
    df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    prefixes: str,
    min_top_size: int,
) -> DataFrame:
    frequencies = count_grades(df.filter(col("grade") > 0), by)
    statistics = grade_statistics(
        frequencies, by, percents=percents, min_top_size=min_top_size
    )
    return statistics.select(
        *by, *(f"{prefix}{percent}" for percent in percents for prefix in prefixes)
    )


def top_cutoff(
    df: DataFrame, by: Sequence[str], percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the cutoff ``n<percent>`` per group with grades, using at least one candidate."""
    return _top_fields(df, by, percents, "n", min_top_size=1)


def top_mean(
    df: DataFrame, by: Sequence[str], percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the mean ``m<percent>`` per group with grades, using at least one candidate."""
    return _top_fields(df, by, percents, "m", min_top_size=1)


def top_limit(
    df: DataFrame, by: Sequence[str], percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute ``n<percent>`` and ``m<percent>`` per group with grades.

    Both are null when the percentage covers less than half a candidate.
    """
    return _top_fields(df, by, percents, "nm", min_top_size=0)


def grade_histogram(df: DataFrame, by: Sequence[str], width: float = 0.5) -> DataFrame:
    """Count ``grades`` per group and non-empty ``bucket``, including buckets outside the scale."""
    bucket = to_bucket(to_points("grade"), round(width * 100))
    graded = df.filter(col("grade") > 0)
    return graded.groupBy(*by, bucket.alias("bucket")).agg(count("*").alias("grades"))


def pivot_histogram(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot a half-point histogram to one row per group, with a zero-filled column per bucket."""
    return histogram.groupBy(*by).agg(*bucket_counts("grades"))
