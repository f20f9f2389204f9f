"""Point-in-time snapshots of the published statistics for each day of the appeal period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lead

from examtally.functions.marks import to_points
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    explode_entities,
)
from examtally.operators.statistics import grade_statistics
from examtally.operators.updates import daily_revisions, publication_date, signed_deltas
from examtally.operators.years import join_per_year, list_years, filter_years
from examtally.sources.raw_tables import RawTables


def _get_publication_days(updates: DataFrame) -> DataFrame:
    """Return one row per year with its distinct publication dates in a ``days`` array."""
    days = (
        updates.select("exam_year", publication_date().alias("day")).dropna().distinct()
    )
    return days.groupBy("exam_year").agg(collect_list("day").alias("days"))


def compute_daily_statistics(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute national and county attendance, mean and top shares as of the end of each UTC day.

    The result shows which statistics were published on a given day and when they stabilized. To
    avoid replicating every candidate for each day, revisions are aggregated into grade count
    deltas, and only the running counts are carried forward.
    """
    revisions = daily_revisions(filter_years(records, list_years(updates)), updates)
    count_deltas = (
        explode_entities(signed_deltas(revisions, "day"), [NATION, COUNTY])
        .groupBy(
            *ENTITY_COLUMNS, to_points("mev").alias("points"), col("day").alias("since")
        )
        .agg(F.sum("sign").alias("move"))
    )
    valid_from = col("since")
    valid_to = col("until")
    running_window = Window.partitionBy(*ENTITY_COLUMNS, "points").orderBy(
        valid_from.asc_nulls_first()
    )
    intervals = count_deltas.withColumns(
        {
            "candidates": F.sum("move").over(running_window),
            "until": lead(valid_from).over(running_window),
        }
    ).filter(col("candidates") > 0)

    valid_days = F.filter(
        "days",
        lambda day: (valid_from.isNull() | (valid_from <= day))
        & (valid_to.isNull() | (day < valid_to)),
    )
    daily_counts = join_per_year(intervals, _get_publication_days(updates)).withColumn(
        "day", explode(valid_days)
    )
    return grade_statistics(daily_counts, [*ENTITY_COLUMNS, "day"])


def run_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national and county statistics as of each day on which results were republished."""
    raw_tables = RawTables(spark, data_dir)
    return compute_daily_statistics(raw_tables.records, raw_tables.updates)
