"""Ranks and row numbers within groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
)

from examtally.folders import materialize
from examtally.operators.skew import find_hot_keys, salted_join
from examtally.session import run_concurrently


def build_rank_table(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the descending ``rank`` of each value within its group, and the group's ``size``.

    The window holds one row per distinct value, so ``value`` must have low cardinality, as marks
    do. Ties share a rank and leave gaps.
    """
    desc_window = Window.partitionBy(*by).orderBy(desc(value))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*by, value).count()
    return counts.select(
        *by,
        value,
        (F.sum("count").over(desc_window) - col("count") + 1).alias("rank"),
        F.sum("count").over(full_window).alias("size"),
    )


def with_ranks(
    df: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    value: str,
    row_id: Sequence[str],
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add ``<scope>_rank`` and ``<scope>_size`` for low-cardinality groupings, such as counties.

    Ranks are joined from rank tables, so rows are never sorted within a group. Null keys form a
    group of their own. ``df`` is scanned several times, so it should be materialized. If ``onto``
    is given (the same rows with extra columns), the ranks are added to it instead.
    """
    rank_tables = (build_rank_table(df, by, value) for by in scopes.values())
    jobs = (partial(materialize, table, "ranks") for table in rank_tables)
    ranked = df if onto is None else onto
    for (scope, by), table in zip(
        scopes.items(), run_concurrently(df.sparkSession, *jobs)
    ):
        ranks = table.withColumnsRenamed(
            {"rank": f"{scope}_rank", "size": f"{scope}_size"}
        )
        join_key = [*by, value]
        ranked = salted_join(
            ranked, ranks, join_key, spread_by=row_id, profile=df, null_safe=True
        )
    return ranked


def with_local_rank(
    df: DataFrame, scope: str, by: Sequence[str], value: str, row_id: Sequence[str]
) -> DataFrame:
    """Add ``<scope>_rank`` for high-cardinality groupings of mostly small groups, such as schools.

    A full rank table would be almost as large as ``df``, so most groups are ranked by a plain
    window. Only hot keys, which are salted in the window, get their ranks from a rank table.
    """
    num_salts = find_hot_keys(df, by).pieces(*by)
    hot_key_ranks = materialize(
        build_rank_table(df.filter(num_salts > 1), by, value).drop("size"), "busy-ranks"
    )
    joined = salted_join(
        df, hot_key_ranks, [*by, value], "left", spread_by=row_id, null_safe=True
    )
    salted_window = Window.partitionBy(*by, pmod(F.hash(*row_id), num_salts)).orderBy(
        desc(value)
    )
    return joined.withColumn(
        f"{scope}_rank", coalesce("rank", rank().over(salted_window))
    ).drop("rank")


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, equivalent to ``row_number`` but without requiring a group to fit in one task.

    The rows are range partitioned, sorted and materialized with their position in their partition.
    A run is a group's rows within one partition, and a row's ``place`` is its position in its run
    plus the sizes of the group's preceding runs. The ``by`` columns must not be null.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed_df = materialize(sorted_df.withColumns(position_cols), "sorted")

    runs = indexed_df.groupBy(*by, "_block").agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*by).orderBy("_block")
    ) - col("size")
    offsets = runs.select(
        *by, "_block", (preceding_count - col("start") + 1).alias("_shift")
    )
    row_number = (col("_position") + col("_shift")).alias("place")
    return indexed_df.join(offsets, [*by, "_block"]).select(*df.columns, row_number)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_break: Sequence[str],
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Return the top ``quota(group_size)`` rows of each group by ``value``, with their ``place``.

    Rows are prefiltered by rank, so only those that can fall within the quota are sorted.
    ``tie_break`` must uniquely identify a row within its group. ``df`` should be materialized.
    """
    limit = quota(col("group_size"))
    ranked = with_ranks(df, {"group": by}, value, tie_break)
    top_ranked = ranked.filter(col("group_rank") <= limit).drop("group_rank")
    numbered = with_row_number(top_ranked, by, [desc(value), *tie_break])
    return numbered.filter(col("place") <= limit)
