"""Pair each document with its successor in ID order, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    desc_nulls_last,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
)

from examtally.llm.spans import text_or_empty
from examtally.operators.skew import get_shuffle_partitions

_RANGES_PER_PARTITION = 8
_MIN_DOC_ID = -(2**63)


def _find_range(key: Column, upper_bounds: list[int]) -> Column:
    """Binary search the descending ``upper_bounds`` for the index of the last bound >= ``key``."""
    bounds_array = lit(upper_bounds)
    steps = [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get(bounds_array, index + step) >= key, index + step
        ).otherwise(index),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in descending ID order, wrapping around.

    Rows are range-partitioned by ID, and the first row of each range is replicated to the end of
    the previous range, so texts are shuffled only once. Null IDs sort last, and duplicate IDs are
    ordered by text. Null text is treated as empty, long text is not truncated, and empty input
    gives empty output. Other columns are ignored.
    """
    key = coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID))
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    probabilities = [i / n_ranges for i in range(n_ranges)]
    quantiles = percentile_approx(key, probabilities, accuracy=20 * n_ranges)
    boundaries = docs.agg(array_append(quantiles, F.max(key))).first()[0]
    upper_bounds = sorted(set(boundaries or [0]), reverse=True)

    rows = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _find_range(key, upper_bounds).alias("home"),
    )
    range_id = col("home")
    prev_range_id = pmod(range_id - 1, lit(len(upper_bounds)))
    is_boundary = get(lit(upper_bounds), range_id) == key
    target_ranges = when(is_boundary, array(range_id, prev_range_id)).otherwise(
        array(range_id)
    )
    exploded = rows.select(
        "doc_id", "text", posexplode(target_ranges).alias("is_visit", "range")
    )
    window = Window.partitionBy("range").orderBy(
        "is_visit", desc_nulls_last("doc_id"), "text"
    )
    paired = exploded.withColumn("next_text", lead("text").over(window))
    return paired.filter(col("is_visit") == 0).select("doc_id", "text", "next_text")
