"""Versioned Parquet tables with atomic commits."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
)
from pyspark.sql.types import StructType

from examtally.folders import create_empty_df, list_names, write_marker
from examtally.functions.rules import all_of, isin_with_pushdown
from examtally.sources.year_table import list_stored_years

# Appends are tier 0, and each compaction raises the tier by one. Snapshots have the highest tier.
SNAPSHOT_TIER = 99

# More buckets let a small batch prune more of a large table, at the cost of more files.
BUCKETS_SETTING = "spark.examtally.keyBuckets"
DEFAULT_BUCKETS = 16

# Up to this many keys are pushed down to Parquet's page index, and pages are kept small to make it
# selective. A larger batch scans its partitions in full.
_MAX_PUSHDOWN_KEYS = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "128"}


def partition_by_bucket(spark: SparkSession, key: str) -> dict[str, str]:
    """Return a partition spec that hashes a SQL expression into the configured number of buckets.

    The bucket count is part of the column name, so commits written with a different count are
    scanned in full.
    """
    n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    if n_buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be at least 1, not {n_buckets}")
    return {f"bucket_of_{n_buckets}": f"int(pmod(xxhash64({key}), {n_buckets}))"}


def partition_by_year_and_bucket(spark: SparkSession, key: str) -> dict[str, str]:
    """Return a partition spec by year, then by the hash buckets of :func:`partition_by_bucket`."""
    return {"exam_year": "exam_year", **partition_by_bucket(spark, key)}


class Commit(NamedTuple):
    """A completed write that covers all versions from ``since`` to ``version``."""

    version: int
    tier: int
    since: int
    folder: str


@dataclass(frozen=True)
class CommitLog:
    """A single-writer table whose writes are versioned, like a stream's micro-batch IDs.

    Every write goes to a new folder and becomes visible only once its commit marker exists, so an
    interrupted write leaves the table unchanged. Rewriting a committed version is a no-op. Every
    ``fold_every`` consecutive commits of the same tier are compacted into one, so reads open few
    folders while write amplification stays low. ``partitions`` maps each partition column to its
    SQL expression, which must be a non-null int. If ``sorted_by`` is set, files are sorted by a
    hash of that column, so looking up a few values reads only a few Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    partitions: Mapping[str, str] = field(default_factory=dict)
    sorted_by: str | None = None
    fold_every: int = 8

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max((commit.version for commit in self._commits()), default=-1) + 1

    def last_change(self) -> int:
        """Return the last version that appended rows, or -1. Requires partitioning by year first."""
        appends = (commit for commit in reversed(self._commits()) if commit.tier == 0)
        non_empty = (
            commit
            for commit in appends
            if list_stored_years(self.spark, f"{self.path}/{commit.folder}")
        )
        return next((commit.version for commit in non_empty), -1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` the given version."""
        return self._combine(self._current(before))

    def years(self) -> list[int]:
        """Return the years that have rows. Requires partitioning by year first."""
        folders = (f"{self.path}/{commit.folder}" for commit in self._current())
        return sorted(
            {
                year
                for folder in folders
                for year in list_stored_years(self.spark, folder)
            }
        )

    def read_near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read rows with their ``_version``, pruning partitions and pages unrelated to ``keys``."""
        commits = self._current(before)
        if not (commits and (self.partitions or self.sorted_by)):
            return self._scan(commits)
        partition_aggs = (collect_set(expr(sql)) for sql in self.partitions.values())
        n_rows, *partition_values = keys.agg(count("*"), *partition_aggs).first()
        partition_filters = zip(map(col, self.partitions), partition_values)
        conditions = [
            column.isNull() | column.isin(values)
            for column, values in partition_filters
        ]
        if self.sorted_by and n_rows <= _MAX_PUSHDOWN_KEYS:
            sort_column, sort_key = self._slot()
            sort_values = (row[0] for row in keys.select(sort_key).collect())
            conditions.append(
                isnull(sort_column) | isin_with_pushdown(sort_column, sort_values)
            )
        return self._scan(commits, *conditions)

    def _slot(self) -> tuple[str, Column]:
        """Return the sort column's name and expression. Each partition has its own value range."""
        partition_hash = F.hash(lit(0), *map(expr, self.partitions.values())).cast(
            "bigint"
        )
        key_hash = pmod(F.hash(self.sorted_by), lit(1 << 32))
        return (
            "_".join(["slot", *self.partitions]),
            shiftleft(partition_hash, 32) + key_hash,
        )

    def appended(self, since: int) -> DataFrame:
        """Return the rows appended in version ``since`` or later, exactly as they were written."""
        appends = [
            commit
            for commit in self._commits()
            if commit.tier == 0 and commit.version >= since
        ]
        return self._scan(appends).drop("_version")

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` as ``version``, compact if needed, and return that version's stored rows."""
        commit = self._write(df, version, tier=0, since=version)
        while True:
            recent = self._current()[-self.fold_every :]
            if [c.tier for c in recent] != [recent[0].tier] * self.fold_every:
                return self._scan([commit]).drop("_version")
            compacted = self._combine(recent).hint("rebalance")
            self._write(
                compacted, recent[-1].version, recent[0].tier + 1, recent[0].since
            )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table by committing ``df`` as a full snapshot at ``version``."""
        self._write(df, version, SNAPSHOT_TIER, since=0)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge consecutive commits into a single equivalent DataFrame."""
        return self._scan(commits).drop("_version")

    def _scan(self, commits: Sequence[Commit], *conditions: Column) -> DataFrame:
        """Read the rows of ``commits`` that meet all conditions, each with its ``_version``."""
        if not commits:
            return create_empty_df(self.spark, f"{self.schema}, _version int")
        schema = StructType.fromDDL(self.schema)
        derived_ddl = "".join(
            f", {name} int" for name in self.partitions if name not in schema.names
        )
        derived_ddl += f", {self._slot()[0]} bigint" if self.sorted_by else ""
        reader = self.spark.read.schema(self.schema + derived_ddl)
        commit_dfs = (
            reader.parquet(f"{self.path}/{commit.folder}")
            .filter(all_of(conditions))
            .select(*schema.names, lit(commit.version).alias("_version"))
            for commit in commits
        )
        return reduce(DataFrame.union, commit_dfs)

    def _write(self, df: DataFrame, version: int, tier: int, since: int) -> Commit:
        for commit in self._commits():
            if (commit.version, commit.tier) == (version, tier):
                return commit
        folder = f"{version:09d}-{tier:02d}-{since:09d}-{uuid.uuid4().hex}"
        df = df.select(*StructType.fromDDL(self.schema).names)
        if self.partitions:
            with_partitions = df.withColumns(
                {name: expr(sql) for name, sql in self.partitions.items()}
            )
            df = with_partitions.hint("rebalance", *self.partitions)
        if self.sorted_by:
            df = self._in_slot_order(df)
        writer = df.write.options(**_SMALL_PAGE_OPTIONS if self.sorted_by else {})
        writer.parquet(f"{self.path}/{folder}", partitionBy=list(self.partitions))
        write_marker(self.spark, f"{self.path}/committed/{folder}")
        return Commit(version, tier, since, folder)

    def _in_slot_order(self, df: DataFrame) -> DataFrame:
        """Add the sort column and sort by it within each partition.

        The writer discards the sort if a partition column is a constant, so each one is made to
        depend on the sort column to prevent constant folding.
        """
        sort_column, sort_key = self._slot()
        non_foldable = {
            name: (col(name) + col(sort_column) * 0).cast("int")
            for name in self.partitions
        }
        return (
            df.withColumn(sort_column, sort_key)
            .withColumns(non_foldable)
            .sortWithinPartitions(*non_foldable, sort_column)
        )

    def _commits(self) -> list[Commit]:
        folders = list_names(self.spark, f"{self.path}/committed")
        return sorted(
            Commit(*map(int, folder.split("-")[:3]), folder) for folder in folders
        )

    def _current(self, before: int | None = None) -> list[Commit]:
        """Return the fewest commits covering all versions, or those ``before`` one, oldest first."""
        active_commits = []
        for commit in reversed(self._commits()):
            if before is None or commit.version < before:
                active_commits.insert(0, commit)
                before = commit.since
        return active_commits
