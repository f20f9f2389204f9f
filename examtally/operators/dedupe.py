"""Deduplication by key, with reporting of the rejected rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, when, xxhash64

from examtally.folders import materialize
from examtally.functions.rules import any_of
from examtally.operators.skew import (
    HotKeys,
    is_broadcastable,
    profile_keys,
    salted_join,
    get_shuffle_partitions,
    estimate_task_count,
)

# Invalid keys are hashed into this many buckets to bound the size of the broadcast.
_HASH_SLOTS = 1 << 22


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark turns the filter into a window group limit that also runs before the shuffle, so each
    map task emits one row per key regardless of the number of duplicates. Unlike ``min_by`` over
    a struct, this form also lets unused columns be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    If ``keys_df`` is small enough to broadcast, return only ``df``, unfiltered.
    """
    if is_broadcastable(keys_df):
        return [df]
    bucket = pmod(xxhash64(*key), _HASH_SLOTS)
    key_buckets = broadcast(keys_df.select(bucket.alias("_slot")).distinct())
    return [
        df.join(key_buckets, bucket == col("_slot"), how)
        for how in ("left_semi", "left_anti")
    ]


def _find_invalid_keys(
    positions: DataFrame,
    key: Sequence[str],
    has_null: Column,
    busy: HotKeys,
    tasks: int,
) -> DataFrame:
    """Return the duplicate or null keys, each with its minimum ``_first`` position.

    Nearly all keys are unique, so map-side aggregation would save nothing and would hold every key
    of an input split in memory. Hot keys are salted and counted in two stages.
    """
    aggs = F.sum("_copies").alias("_copies"), F.min("_first").alias("_first")
    is_invalid = has_null | (col("_copies") > 1)
    num_salts = busy.pieces(*key)
    salted = positions.withColumn("_piece", pmod(F.hash("_first"), num_salts))
    repartitioned = salted.repartition(tasks, *key, "_piece").withColumn(
        "_copies", lit(1)
    )
    counts = repartitioned.groupBy(*key, "_piece").agg(*aggs)
    if busy.by_pieces:
        partial_counts = counts.filter(is_invalid | (num_salts > 1))
        counts = partial_counts.repartition(tasks, *key).groupBy(*key).agg(*aggs)
    return counts.filter(is_invalid).select(*key, "_first")


def split_duplicates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first row per non-null key and the rejected rows with a ``reason``.

    The ``order_by`` columns must uniquely identify a row. Invalid keys are computed once, from a
    narrow projection. If there are few of them, full rows are neither shuffled nor sorted.
    Otherwise, only rows that share a hash bucket with an invalid key are. The parallelism of both
    steps scales with the row count.
    """
    position = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    has_null = any_of(col(name).isNull() for name in key)
    profile = profile_keys(df, key)
    num_tasks = estimate_task_count(df, profile.rows)
    hot_keys = profile.busy(max(num_tasks, get_shuffle_partitions(df)))
    positions = df.select(*key, position.alias("_first"))
    invalid_keys = materialize(
        _find_invalid_keys(positions, key, has_null, hot_keys, num_tasks),
        "offending-keys",
    )
    maybe_invalid, *valid_dfs = _prefilter_by_keys(df, invalid_keys, key)
    joined = salted_join(
        maybe_invalid,
        invalid_keys,
        key,
        "left",
        spread_by=order_by,
        busy=hot_keys,
        tasks=num_tasks,
    )
    is_rejected = has_null | (col("_first").isNotNull() & (position != col("_first")))
    reason = when(has_null, "null_key").otherwise("duplicate_key").alias("reason")
    return (
        reduce(
            DataFrame.union,
            [*valid_dfs, joined.filter(~is_rejected).select(*df.columns)],
        ),
        joined.filter(is_rejected).select(*df.columns, reason),
    )
