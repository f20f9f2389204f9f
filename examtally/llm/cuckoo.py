"""Cuckoo filters sharded across a table, so that no single machine has to hold all of them.

A filter stores a 16-bit fingerprint (tag) of each entry in one of the entry's two buckets (Fan et
al., "Cuckoo Filter: Practically Better Than Bloom", 2014). Unlike a Bloom filter it supports
deletion, provided only added entries are removed. The false positive rate is about 0.01%.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from examtally.llm.batches import Batches, map_to_rows, run_start_mask
from examtally.operators.skew import repartition_evenly

SHARD_SCHEMA = "shard int, n_shards int, n_buckets int, n_entries bigint, state binary"

# Caps a shard's state at 8 MB.
MAX_BUCKETS = 1 << 20

_SLOTS_PER_BUCKET = 4
_TAG_DTYPE = np.dtype("<u2")
_NUM_TAG_VALUES = 1 << 16
_MAX_KICKS = 200

# Initial and maximum load factors. Insertions start to fail near 95%.
_FIRST_LOAD, _MAX_LOAD = 0.5, 0.9

# Any large odd multiplier distributes the tags across the buckets.
_HASH_MULTIPLIER = 2_654_435_761


class CuckooFilter:
    """The cuckoo filter of a single shard, operating on arrays of 64-bit entries.

    Tags that cannot be placed overflow into a stash, so even an overloaded filter loses no entries.
    """

    def __init__(self, n_buckets: int, state: bytes | None = None):
        size = n_buckets * _SLOTS_PER_BUCKET * _TAG_DTYPE.itemsize
        state = state or bytes(size)
        self._slots = (
            np.frombuffer(state[:size], _TAG_DTYPE)
            .reshape(n_buckets, _SLOTS_PER_BUCKET)
            .copy()
        )
        self._stash = np.frombuffer(state[size:], "<i8").tolist()

    def __len__(self) -> int:
        return int(np.count_nonzero(self._slots)) + len(self._stash)

    def state(self) -> bytes:
        """Serialize the filter to bytes that the constructor can restore."""
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (tags * _HASH_MULTIPLIER - buckets) % len(self._slots)

    def _locate(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        quotients, tags = np.divmod(entries, _NUM_TAG_VALUES - 1)
        return quotients % len(self._slots), tags + 1

    def _names(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Return a canonical key for each tag that is the same in both of its buckets."""
        return np.minimum(buckets, self._other(buckets, tags)) * _NUM_TAG_VALUES + tags

    def contains(self, entries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the entries that may be in the filter."""
        buckets, tags = self._locate(entries)
        stored_tags = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, tags)]]
        )
        in_stash = np.isin(self._names(buckets, tags), self._stash)
        return (stored_tags == tags[:, None]).any(axis=1) | in_stash

    def add(self, entries: np.ndarray) -> None:
        """Insert entries. Each round, a bucket takes one pending tag, evicting another if full."""
        buckets, tags = self._locate(entries)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                return
            targets, first = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == 0
            victims = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victims)
            self._slots[targets, slots], tags[first] = (
                tags[first],
                self._slots[targets, slots],
            )
            pending = tags != 0
            buckets = self._other(buckets, tags)[pending]
            tags = tags[pending]
        self._stash += self._names(buckets, tags).tolist()

    def remove(self, entries: np.ndarray) -> None:
        """Remove one copy of each entry's tag. Colliding entries are handled in separate rounds."""
        keys = self._names(*self._locate(entries))
        while len(keys):
            unique_keys, first = np.unique(keys, return_index=True)
            keys, (buckets, tags) = np.delete(keys, first), np.divmod(
                unique_keys, _NUM_TAG_VALUES
            )
            for _ in range(2):
                matches = self._slots[buckets] == tags[:, None]
                found = matches.any(axis=1)
                self._slots[buckets[found], matches.argmax(axis=1)[found]] = 0
                buckets = self._other(buckets, tags)[~found]
                tags = tags[~found]
            for key in self._names(buckets, tags).tolist():
                self._stash.remove(key)


def _split_batches_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _iter_shards(
    batches: Batches, n_buckets: int
) -> Iterator[tuple[int, CuckooFilter, Batches]]:
    """Yield each shard's id, its filter restored from the first row, and its ``entry`` rows."""

    def iter_entries(first: pa.RecordBatch, rest: Batches) -> Batches:
        yield first.filter(first["entry"].is_valid())
        yield from rest

    for shard, chunks in groupby(
        _split_batches_by_shard(batches), lambda chunk: chunk["shard"][0].as_py()
    ):
        first = next(chunks)
        yield shard, CuckooFilter(n_buckets, first["state"][0].as_py()), iter_entries(
            first, chunks
        )


@dataclass(frozen=True)
class ShardedFilters:
    """Hash-partitioned cuckoo filters, stored as one row per shard that has ever had an entry."""

    shards: DataFrame
    n_shards: int
    n_buckets: int
    n_entries: int = 0

    @classmethod
    def stored_in(cls, shards: DataFrame) -> "ShardedFilters":
        """Load filters from a table of ``changed`` output. An empty table has zero capacity."""
        sizes = shards.agg(
            F.max("n_shards"), F.max("n_buckets"), F.sum("n_entries")
        ).first()
        return cls(shards, *(size or 0 for size in sizes))

    def has_room_for(self, n_new: int) -> bool:
        """Check whether ``n_new`` more entries fit below the maximum load factor."""
        n_slots = self.n_shards * self.n_buckets * _SLOTS_PER_BUCKET
        return self.n_entries + n_new < _MAX_LOAD * n_slots

    def emptied_for(self, n_entries: int, min_shards: int) -> "ShardedFilters":
        """Return empty filters sized to hold ``n_entries`` at a 50% load factor."""
        total_buckets = max(n_entries, 1) / _FIRST_LOAD / _SLOTS_PER_BUCKET
        n_shards = max(min_shards, math.ceil(total_buckets / MAX_BUCKETS))
        return ShardedFilters(
            self.shards.limit(0), n_shards, math.ceil(total_buckets / n_shards)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("entry"), lit(self.n_shards))
        return df.withColumn("shard", shard.cast("int"))

    @staticmethod
    def _meet(shards: DataFrame, sharded_df: DataFrame) -> DataFrame:
        """Co-partition filter states and entry rows by shard, sorting each shard's state first."""
        combined = sharded_df.unionByName(
            shards.select("shard", "state"), allowMissingColumns=True
        )
        return repartition_evenly(combined, ["shard"]).sortWithinPartitions(
            "shard", isnotnull("entry")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``entry`` may be in the filter. Avoid heavily duplicated entries."""
        n_buckets, columns = self.n_buckets, df.columns

        def probe(batches: Batches) -> Batches:
            for _, shard_filter, chunks in _iter_shards(batches, n_buckets):
                for chunk in chunks:
                    is_hit = shard_filter.contains(chunk["entry"].to_numpy())
                    yield chunk.select(columns).filter(is_hit)

        if not self.n_entries:
            return df.limit(0)
        return self._meet(self.shards, self._placed(df)).mapInArrow(probe, df.schema)

    def changed(self, changes: DataFrame) -> DataFrame:
        """Add each ``entry`` if ``is_new``, else remove it, and return the updated shard rows."""
        n_shards = self.n_shards
        n_buckets = self.n_buckets

        def apply_changes(batches: Batches) -> Iterator[tuple]:
            for shard, shard_filter, chunks in _iter_shards(batches, n_buckets):
                for chunk in chunks:
                    entries = chunk["entry"].to_numpy()
                    is_new = chunk["is_new"].to_numpy(zero_copy_only=False)
                    shard_filter.remove(entries[~is_new])
                    shard_filter.add(entries[is_new])
                yield shard, n_shards, n_buckets, len(
                    shard_filter
                ), shard_filter.state()

        sharded_df = self._placed(changes.select("entry", "is_new"))
        affected = self.shards.join(
            sharded_df.select("shard").distinct(), "shard", "left_semi"
        )
        return map_to_rows(
            self._meet(affected, sharded_df), apply_changes, SHARD_SCHEMA
        )
