"""A merge-on-read Parquet table whose upserts write only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead

from examtally.functions.rules import all_of
from examtally.sources.commit_log import Commit, CommitLog


def _filter_by_keys_null_safe(
    df: DataFrame, keys: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join ``df`` with ``keys`` using null-safe equality."""
    aliased_keys = keys.select(*(col(name).alias(f"_wanted_{name}") for name in by))
    return df.join(
        aliased_keys, all_of(expr(f"{name} <=> _wanted_{name}") for name in by), how
    )


@dataclass(frozen=True)
class KeyedTable(CommitLog):
    """A commit log in which a later row replaces earlier rows with the same key.

    If ``newest_by`` is set, the row with the highest values in those columns takes precedence
    regardless of write order. Rows matching the SQL condition ``deleted_when`` are tombstones
    that delete their key. Any ``partitions`` must depend only on the key.
    """

    key: Sequence[str]
    newest_by: Sequence[str] = ()
    deleted_when: str = "false"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally as it was ``before`` the given version."""
        return super().read(before).filter(~expr(self.deleted_when))

    def lookup(
        self,
        keys: DataFrame,
        before: int | None = None,
        by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but only rows matching ``keys`` on the full key or its subset ``by``.

        Only the partitions of those keys are scanned, and only the matching rows are shuffled.
        """
        by = by or self.key
        matched = _filter_by_keys_null_safe(
            self.read_near(keys, before), keys.select(*by).distinct(), by, "semi"
        )
        return self._newest(matched, len(self._current(before))).filter(
            ~expr(self.deleted_when)
        )

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Insert, update or delete rows, one per key, and return the version's stored rows."""
        return self.append(df, version)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key. The oldest, largest commit is filtered, not sorted."""
        if len(commits) < 2:
            return super()._combine(commits)
        base = self._scan(commits[:1])
        deltas = self._scan(commits[1:])
        unchanged = _filter_by_keys_null_safe(base, deltas, self.key, "anti").drop(
            "_version"
        )
        if not self.newest_by:
            return unchanged.union(self._newest(deltas, len(commits) - 1))
        rows_to_merge = deltas.union(
            _filter_by_keys_null_safe(base, deltas, self.key, "semi")
        )
        return unchanged.union(self._newest(rows_to_merge, len(commits)))

    def _newest(self, df: DataFrame, n_commits: int) -> DataFrame:
        """Deduplicate rows read from ``n_commits`` commits, keeping the latest row per key.

        This uses ``lead`` because filtering on a rank would make Spark add a sort before the
        shuffle to drop duplicates early. That is wasted work, as keys are unique within a commit.
        """
        if n_commits < 2:
            return df.drop("_version")
        key_window = Window.partitionBy(*self.key).orderBy(*self.newest_by, "_version")
        with_next_version = df.withColumn("_next", lead("_version").over(key_window))
        return with_next_version.filter(col("_next").isNull()).drop("_version", "_next")
