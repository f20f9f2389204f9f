"""Exam year helpers. The exam is annual, so year lists and per-year tables are always small."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lit,
    when,
)


def distinct_years(*dfs: DataFrame) -> DataFrame:
    """Return the distinct years across all inputs, as a DataFrame."""
    return reduce(DataFrame.union, (df.select("exam_year") for df in dfs)).distinct()


def list_years(*dfs: DataFrame) -> list[int]:
    """Collect the distinct years across all inputs, in ascending order."""
    return sorted(row.exam_year for row in distinct_years(*dfs).collect())


def latest_year(df: DataFrame) -> int | None:
    """Return the latest year in ``df``, or ``None`` if it is empty."""
    return df.agg(F.max("exam_year")).first()[0]


def year_array(years: Sequence[int]) -> Column:
    """Convert a list of years to an array literal."""
    return lit(list(years)).cast("array<int>")


def year_table(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Create a DataFrame with one row per distinct year in ``years``."""
    exploded_years = explode(year_array(sorted(set(years))))
    return spark.range(1, numPartitions=1).select(exploded_years.alias("exam_year"))


def lookup_by_year(values_by_year: Mapping[int, object]) -> Column:
    """Look up the value for a row's ``exam_year``, returning null if there is none."""
    cases = (
        when(col("exam_year") == year, value) for year, value in values_by_year.items()
    )
    return coalesce(*cases, lit(None))


def filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter ``df`` to the given years."""
    return df.filter(col("exam_year").isin(list(years)))


def join_per_year(df: DataFrame, per_year_df: DataFrame) -> DataFrame:
    """Broadcast-join a table with one row per year, to avoid shuffling ``df``."""
    return df.join(broadcast(per_year_df), "exam_year")


def previous_year_value(value: Column, by: Sequence[str]) -> Column:
    """Return the value from exactly one year earlier, or null.

    Each group must have at most one row per year.
    """
    year_window = Window.partitionBy(*by).orderBy("exam_year")
    is_consecutive = lag("exam_year").over(year_window) == col("exam_year") - 1
    return when(is_consecutive, lag(value).over(year_window))


def find_missing_in_year(
    df: DataFrame, other: DataFrame, key: str, last_year_col: str
) -> DataFrame:
    """Return the rows whose key is missing from ``other`` in the same year.

    ``last_year_col`` names an added column with the latest earlier year in which ``other`` had the
    key. ``df`` must have at most one row per key and year.
    """
    grouped = other.select(key, "exam_year").distinct().groupBy(key)
    years_by_key = grouped.agg(collect_list("exam_year").alias("years"))
    year = col("exam_year")
    return (
        df.join(years_by_key, key, "left")
        .filter(col("years").isNull() | ~array_contains("years", year))
        .withColumn(last_year_col, array_max(F.filter("years", lambda y: y < year)))
        .select(*df.columns, last_year_col)
    )
