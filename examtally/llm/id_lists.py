"""Digests of id lists that may be too large to fit in memory."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    isnotnull,
    shiftright,
    sort_array,
)

from examtally.llm.batches import Batches, map_to_rows, iter_rows

EMPTY_DIGEST = hashlib.sha256().hexdigest()

# Ids that differ only in this many low bits form one range, sorted and concatenated by one task.
RANGE_BITS = 14


def digest_ids(
    df: DataFrame, key: str, id_col: str, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Compute the ``sha256`` of each ``key``'s distinct ids, as ascending comma-separated decimals.

    Id ranges are concatenated in parallel. SHA-256 is sequential, so a single task then hashes a
    key's ranges one at a time. Null ids are ignored, and keys with only null ids are omitted.
    """

    def hash_partition(batches: Batches) -> Iterator[tuple]:
        for key_value, ranges in groupby(iter_rows(batches), itemgetter(0)):
            hasher = hashlib.sha256(next(ranges)[-1].encode())
            for *_, ids_csv in ranges:
                hasher.update(f",{ids_csv}".encode())
            yield key_value, hasher.hexdigest()

    id_range = shiftright(col(id_col).cast("bigint"), range_bits).alias("range")
    ids_csv = array_join(sort_array(collect_set(id_col)).cast("array<string>"), ",")
    ranges = (
        df.filter(isnotnull(id_col)).groupBy(key, id_range).agg(ids_csv.alias("joined"))
    )
    sorted_ranges = ranges.repartition(key).sortWithinPartitions(key, "range")
    key_type = df.schema[key].dataType.simpleString()
    return map_to_rows(
        sorted_ranges, hash_partition, f"{key} {key_type}, sha256 string"
    )
