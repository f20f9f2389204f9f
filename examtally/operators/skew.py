"""Key profiling, salted joins and repartitioning for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from examtally.functions.rules import all_of

# A key that can overload a task appears many times even in a small sample.
_PROFILE_SAMPLE_FRACTION = 0.01

# Hot keys are salted so that at least this many salt buckets fit an average shuffle partition.
_SALTS_PER_PARTITION = 4

# Keys below this fraction of a task are small enough for hash partitioning to balance.
_SMALL_KEY_FRACTION = 1 / 16

# A profile has room for at least this many of the most frequent keys, enough for 1,024 tasks.
_MAX_PROFILED_KEYS = 4096

# At this many rows, a task that keeps a few aggregation groups per row uses about 200 MB.
ROWS_PER_TASK = 400_000

# Fewer rows than this do not justify a separate task.
_MIN_ROWS_PER_TASK = 10_000

# Never use a single task, even for a table estimated to be tiny.
MIN_TASKS = 2


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's ``spark.sql.shuffle.partitions`` setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all shuffle partitions.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce them into one.
    """
    return df.repartition(get_shuffle_partitions(df), *by)


def _available_cores(df: DataFrame) -> int:
    return min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )


def estimate_task_count(df: DataFrame, row_count: int) -> int:
    """Return a task count that gives each at most ``ROWS_PER_TASK`` rows, rounded to full waves.

    AQE sizes partitions by compressed bytes and never adds any, so it would give a task millions
    of narrow rows.
    """
    tasks_per_wave = min(_available_cores(df), row_count // _MIN_ROWS_PER_TASK + 1)
    return max(
        tasks_per_wave * math.ceil(row_count / ROWS_PER_TASK / tasks_per_wave),
        MIN_TASKS,
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys too frequent for one task, grouped by the number of salts they need."""

    by_pieces: Mapping[int, Sequence[int]]

    def pieces(self, *key: Column | str) -> Column:
        """Return the number of salts for a row's key, which is 1 unless the key is hot."""
        num_salts = lit(1)
        for salt_count, key_hashes in self.by_pieces.items():
            num_salts = when(xxhash64(*key).isin(key_hashes), salt_count).otherwise(
                num_salts
            )
        return num_salts


@dataclass(frozen=True)
class KeyProfile:
    """A table's approximate row count and each frequent key's share of the rows, by key hash."""

    rows: int
    shares: Mapping[int, float]

    def busy(self, partitions: int) -> HotKeys:
        """Return the hot keys: those that would fill a large part of one of ``partitions``."""
        keys_by_salt_count = defaultdict(list)
        for key_hash, share in self.shares.items():
            if (min_salts := _SALTS_PER_PARTITION * partitions * share) > 1:
                keys_by_salt_count[2 ** math.ceil(math.log2(min_salts))].append(
                    key_hash
                )
        return HotKeys(keys_by_salt_count)

    def task_of(self, key: Sequence[str], salt_hash: Column, tasks: int) -> Column:
        """Return a row's partition id in ``range(tasks)``. ``salt_hash`` picks a hot key's salt.

        The salt buckets of frequent keys are assigned round-robin, largest first. Hash
        partitioning would give some tasks several times their share, and the imbalance grows with
        the number of tasks.
        """
        hot_keys = self.busy(tasks)
        salt_counts = {
            h: 1
            for h, share in self.shares.items()
            if share * tasks > _SMALL_KEY_FRACTION
        }
        salt_counts |= {
            h: count
            for count, key_hashes in hot_keys.by_pieces.items()
            for h in key_hashes
        }
        sorted_hashes = sorted(
            salt_counts, key=lambda h: (-self.shares[h] / salt_counts[h], h)
        )
        offsets = accumulate((salt_counts[h] for h in sorted_hashes), initial=0)
        base_offset = key_hash = xxhash64(*key)
        if map_entries := ", ".join(
            f"{h}L, {offset}L" for h, offset in zip(sorted_hashes, offsets)
        ):
            base_offset = coalesce(
                try_element_at(expr(f"map({map_entries})"), key_hash), base_offset
            )
        return pmod(base_offset + pmod(salt_hash, hot_keys.pieces(*key)), tasks).cast(
            "int"
        )


def profile_keys(df: DataFrame, *keys: Sequence[str]) -> KeyProfile:
    """Estimate the row count of ``df`` and the frequent values of each of its ``keys``.

    Runs one small job over a sample of the key columns. Sampling affects only load balancing,
    never results. The number of rows collected to the driver is bounded regardless of table size.
    """
    max_keys = len(keys) * max(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df), _MAX_PROFILED_KEYS
    )
    sample = df.select(*sorted(set().union(*keys))).sample(
        _PROFILE_SAMPLE_FRACTION, seed=0
    )
    key_hashes = explode(array(*(xxhash64(*key) for key in keys))).alias("fingerprint")
    key_counts = (
        sample.select(key_hashes).rollup("fingerprint").count().filter(col("count") > 1)
    )
    top_counts = dict(key_counts.orderBy(desc("count")).limit(max_keys + 1).collect())
    sample_size = top_counts.pop(None, 0) / len(keys)
    shares = {key_hash: count / sample_size for key_hash, count in top_counts.items()}
    return KeyProfile(round(sample_size / _PROFILE_SAMPLE_FRACTION), shares)


def profile_totals(totals: DataFrame, *keys: Sequence[str]) -> KeyProfile:
    """Like :func:`profile_keys`, but from pre-aggregated totals with row counts in ``weight``.

    The source table is not scanned. Keys too rare for :func:`profile_keys` are omitted here too.
    """
    max_keys = len(keys) * max(
        _SALTS_PER_PARTITION * get_shuffle_partitions(totals), _MAX_PROFILED_KEYS
    )
    key_hashes = explode(array(*(xxhash64(*key) for key in keys))).alias("fingerprint")
    key_counts = totals.select(key_hashes, "weight").rollup("fingerprint").sum("weight")
    frequent_keys = key_counts.toDF("fingerprint", "rows").filter(
        col("rows") > 1 / _PROFILE_SAMPLE_FRACTION
    )
    top_counts = dict(frequent_keys.orderBy(desc("rows")).limit(max_keys + 1).collect())
    row_count = top_counts.pop(None, 0) // len(keys)
    return KeyProfile(
        row_count,
        {key_hash: count / row_count for key_hash, count in top_counts.items()},
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find the keys of ``df`` that would each fill a large part of a shuffle partition."""
    return profile_keys(df, key).busy(get_shuffle_partitions(df))


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a shuffle sort-merge join.

    Spark's size estimate ignores the rows added by an explode, so it could otherwise broadcast a
    table many times larger than the threshold.
    """
    return df.hint("merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    busy: HotKeys,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row a salt, and replicate each lookup row for every salt of its key."""
    # Equal keys hash equally only if they have the same type.
    cast_key = [col(name).try_cast(facts.schema[name].dataType) for name in key]
    lookup_salts = explode(sequence(lit(0), busy.pieces(*cast_key) - 1))
    fact_salt = pmod(F.hash(*spread_by), busy.pieces(*key))
    return facts.withColumn(salt_col, fact_salt), lookup.withColumn(
        salt_col, lookup_salts
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
    busy: HotKeys | None = None,
    null_safe: bool = False,
    hashed: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    Salting is skipped if ``lookup`` is small enough to broadcast. Otherwise each fact row's salt
    is a hash of ``spread_by``, so it is deterministic across task retries, and the lookup rows of
    hot keys are replicated for each salt. Pass ``profile`` to detect hot keys from a table that
    has the same keys as ``facts`` but is cheaper to scan, or ``busy`` if the hot keys are already
    known. ``how`` must be an inner join or any kind of left join. ``hashed`` requests a shuffle
    hash join instead of a sort-merge join.

    ``tasks``, from :func:`estimate_task_count`, sets the partition count of a shuffle join that is
    not ``null_safe``. A join that fits in one wave of tasks is left for Spark to size, as it
    already uses all cores.
    """
    if not is_broadcastable(lookup):
        busy = busy or find_hot_keys(facts if profile is None else profile, key)
        facts, lookup = _salt_hot_keys(facts, lookup, key, busy, spread_by, "_piece")
        key = [*key, "_piece"]
        if tasks and tasks > max(_available_cores(facts), MIN_TASKS) and not null_safe:
            facts = facts.repartition(tasks, *key)
            lookup = lookup.repartition(tasks, *key)
        lookup = lookup.hint("shuffle_hash") if hashed else lookup
    aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) if null_safe else col(name) == col(alias)
        for name, alias in aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(aliases), join_condition, how)
    return joined.drop("_piece", *aliases.values())


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either side or both.

    Each side's hot keys are salted by a hash of its id column, and every pair of left and right
    salts is joined in exactly one task.
    """
    if not (is_broadcastable(right) or is_broadcastable(left)):
        hot_keys = find_hot_keys(right, key)
        right, left = _salt_hot_keys(
            right, left, key, hot_keys, [right_id], "_right_piece"
        )
        key = [*key, "_right_piece"]
    return salted_join(left, right, key, spread_by=[left_id]).drop("_right_piece")


def salted_repartition(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Repartition to bounded sizes so that grouping by key and ``piece`` needs no further shuffle.

    ``piece`` is the salt column: derived from a hash of ``spread_by`` for hot keys, else null.
    See :func:`salted_join` for ``profile``.
    """
    key_profile = profile_keys(df if profile is None else profile, key)
    tasks = estimate_task_count(df, key_profile.rows)
    num_salts = key_profile.busy(tasks).pieces(*key)
    salt = when(num_salts > 1, pmod(F.hash(*spread_by), num_salts))
    return df.withColumn("piece", salt).repartition(tasks, *key, "piece")
