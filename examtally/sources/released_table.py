"""Versioned derived tables in which each year partition is replaced atomically.

In addition to its files, a year's manifest records a row count (``rows``) and a ``checksum``. Both
are observed during the write, so they need no extra job and do not depend on how rows are
distributed across files. Downstream consumers can use them to verify a release's contents.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from examtally.errors import DamagedReleaseError
from examtally.folders import create_empty_df
from examtally.operators.years import filter_years
from examtally.sources.releases import Release, ReleaseStore
from examtally.sources.year_table import YearTable


class SourceVersion(NamedTuple):
    """The version of a year's base tables: its load, late patches and merge count.

    A derived year records the source version it was computed from and is up to date as long as
    the base tables remain at that version.
    """

    load: str
    patches: str
    merges: int


def _with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``_row_hash``. Spark's hash functions skip nulls, so null flags are hashed too."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.withColumn("_row_hash", row_hash.cast("decimal(28, 0)"))


def _year_checksum_aggregates(years: Iterable[int]) -> list[Column]:
    """Build one aggregate per year, aliased to the year, with its row count and sum of hashes."""

    def aggregate_year(year: int) -> Column:
        row_hash = when(col("exam_year") == year, col("_row_hash"))
        return struct(
            count(row_hash).alias("rows"),
            F.sum(row_hash).cast("string").alias("checksum"),
        )

    return [aggregate_year(year).alias(str(year)) for year in years]


@dataclass(frozen=True)
class ReleasedTable:
    """A Parquet table whose year partitions are published as releases."""

    releases: ReleaseStore
    schema: str

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self.releases.path

    def years(self) -> list[int]:
        """Return the published years."""
        return self.releases.years()

    def basis(self, year: int) -> SourceVersion | None:
        """Return the year's source version; ``None`` if unknown or the year is missing or corrupt."""
        metadata = self.releases.about(year) or {}
        return (
            SourceVersion(*map(metadata.get, SourceVersion._fields))
            if "load" in metadata
            else None
        )

    def row_counts(self, years: Sequence[int]) -> dict[int, int] | None:
        """Return each published year's recorded row count, or ``None`` if any manifest lacks it."""
        current_releases = filter(None, map(self.releases.visible, years))
        counts = {
            release.exam_year: release.about.get("rows") for release in current_releases
        }
        return None if None in counts.values() else counts

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the given years (default: all), unaffected by later publishes.

        A missing file raises :class:`DamagedReleaseError` instead of returning partial data.
        """
        selected_years = self.years() if years is None else sorted({*years})
        return self._rows_of(map(self.releases.visible, selected_years))

    def history(self) -> DataFrame:
        """Read all retained releases, adding a ``releases_back`` column (0 for the current one)."""
        generations = zip_longest(*map(self.releases.kept, self.years()))
        dfs = [self._rows_of(releases) for releases in generations] or [
            self._rows_of([])
        ]
        tagged_dfs = (
            df.withColumn("releases_back", lit(age)) for age, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)

    def damaged(self, years: Sequence[int]) -> list[int]:
        """Return those of ``years`` whose published files or rows do not match their manifest.

        Unlike :meth:`basis`, this scans the data, all years in one pass. It therefore also detects
        files that have the expected size but are unreadable or were swapped, and files that were
        lost before the manifest was written.
        """
        current = [
            release for release in map(self.releases.visible, {*years}) if release
        ]
        corrupt_years = {
            release.exam_year for release in current if self.releases.damage(release)
        }
        to_verify = [
            r
            for r in current
            if "checksum" in r.about and r.exam_year not in corrupt_years
        ]
        if to_verify:
            hashed_df = _with_row_hash(
                self._rows_of(to_verify, ignoreCorruptFiles=True)
            )
            actual = hashed_df.agg(
                *_year_checksum_aggregates(release.exam_year for release in to_verify)
            ).first()
            for release, stats in zip(to_verify, actual):
                if tuple(stats) != (release.about["rows"], release.about["checksum"]):
                    corrupt_years.add(release.exam_year)
        return sorted(corrupt_years)

    def verify(self, years: Sequence[int]) -> None:
        """Raise :class:`DamagedReleaseError` if :meth:`damaged` reports any of the years."""
        if corrupt_years := self.damaged(years):
            raise DamagedReleaseError(
                f"{self.path} does not hold the rows published for {corrupt_years}"
            )

    def _rows_of(self, releases: Iterable[Release | None], **options) -> DataFrame:
        spark = self.releases.spark
        years_by_run = defaultdict(list)
        for release in map(self.releases.checked, filter(None, releases)):
            if release.files:
                run_dir = f"{self.path}/{release.folder}".rpartition("/")[0]
                years_by_run[run_dir].append(release.exam_year)
        dfs = [
            YearTable(spark, run_dir, self.schema).read(
                years_by_run[run_dir], **options
            )
            for run_dir in years_by_run
        ]
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(spark, self.schema)
        )

    def _write(
        self, df: DataFrame, run_dir: str, years: Sequence[int]
    ) -> dict[int, dict[str, Any]]:
        """Write to a run directory and return the ``rows`` and ``checksum`` of each written year."""
        if not years:
            return {}
        table = YearTable(self.releases.spark, run_dir, self.schema)
        observation = Observation()
        hashed_df = _with_row_hash(
            filter_years(df, years).to(StructType.fromDDL(self.schema))
        )
        table.replace(
            hashed_df.observe(observation, *_year_checksum_aggregates({*years})).drop(
                "_row_hash"
            ),
            years,
        )
        return {year: observation.get[str(year)].asDict() for year in table.years()}

    def replace(
        self,
        df: DataFrame,
        years: Sequence[int],
        source_versions: Mapping[int, SourceVersion] | None = None,
        allow_empty: bool = False,
    ) -> None:
        """Write the given years in one job and publish them with :meth:`ReleaseStore.publish`."""
        run_dir = self.releases.begin()
        metadata_by_year = {
            year: source_versions[year]._asdict() if source_versions else {}
            for year in years
        }
        for year, stats in self._write(df, run_dir, years).items():
            metadata_by_year[year] |= stats
        drafts = [
            self.releases.draft(run_dir, year, metadata)
            for year, metadata in metadata_by_year.items()
        ]
        self.releases.publish(drafts, allow_empty)
