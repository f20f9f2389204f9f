"""A blocked Bloom filter built from native DataFrame functions, used to prefilter join input.

Each key sets one bit in each of the eight 64-bit words of one block, so a probe is a single lookup
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from examtally.functions.rules import all_of
from examtally.operators.skew import salted_join

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Caps the broadcast bit array at 32 MB. Beyond 16 million keys the false positive rate rises, which
# slows the join but never changes its result.
MAX_BLOCKS = 1 << 19


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return the single-bit mask that a key sets in each word of its block."""
    bit_hash = xxhash64(key_hash)
    shifts = (
        shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("long")
    return [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]


class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column of a DataFrame, which must be cheap to scan twice."""

    def __init__(self, members: DataFrame, key: str, max_blocks: int = MAX_BLOCKS):
        required_blocks = math.ceil(members.count() * BITS_PER_KEY / _BLOCK_BITS)
        self._key = key
        self._n_blocks = min(max(required_blocks, 1), max_blocks)
        words = (
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(col("_hash")))
        )
        self._blocks = self._with_block(members).groupBy("_block").agg(*words)

    def _with_block(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(self._key))
        return hashed.withColumn("_block", pmod("_hash", lit(self._n_blocks)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those whose key is not."""
        probed = self._with_block(df).join(broadcast(self._blocks), "_block", "left")
        masks = _bit_masks(col("_hash"))
        all_set = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in zip(_WORD_COLUMNS, masks)
        )
        is_hit = coalesce(all_set, lit(False))
        return probed.filter(is_hit).select(df.columns), probed.filter(~is_hit).select(
            df.columns
        )


def sparse_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    profile: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
    mark: str | None = None,
) -> DataFrame:
    """Left join optimized for few matches: only rows that pass a Bloom filter are shuffled.

    These candidates go through an exact hash join, where ``spread_by`` and ``profile`` are used to
    salt hot keys as in ``salted_join``. The join key must have the same type on both sides. If
    given, ``mark`` names an extra boolean column that flags the rows that passed the filter.
    """
    candidates, unmatched = BlockedBloomFilter(lookup, key, max_blocks).split(df)
    if mark is not None:
        candidates = candidates.withColumn(mark, lit(True))
        unmatched = unmatched.withColumn(mark, lit(False))
    joined = salted_join(
        candidates,
        lookup,
        [key],
        "left",
        spread_by=[spread_by],
        profile=profile,
        hashed=True,
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
