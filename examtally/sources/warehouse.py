"""Warehouse directory layout, written by load jobs and read by report jobs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from examtally import schemas
from examtally.errors import DataError, EmptyDeliveryError
from examtally.folders import (
    create_empty_df,
    exists,
    remove_owned_folder,
    allocate_temp_folder,
)
from examtally.operators.patches import chosen_schools
from examtally.operators.updates import apply_revisions
from examtally.session import run_concurrently
from examtally.sources.findings import FindingsStore
from examtally.sources.keyed_table import KeyedTable
from examtally.sources.released_table import SourceVersion, ReleasedTable
from examtally.sources.releases import ReleaseStore
from examtally.sources.report_json import ReportExport
from examtally.sources.revisions import get_revision_table
from examtally.sources.runs import RunStore
from examtally.sources.year_table import YearTable, get_year_partition_path

# Number of loads, and of releases of each derived table, to retain per year. Defaults to all.
KEEP_VERSIONS_CONF_KEY = "spark.examtally.keepVersions"

_BASE_SCHEMAS = {
    "candidates": schemas.CANDIDATES,
    "schools": schemas.SCHOOLS,
    "patched_registry": schemas.PATCHED_REGISTRY,
    "registry": schemas.SCHOOL_REGISTRY,
    "claims": schemas.SCHOOL_CODE_ASSIGNMENTS,
    "cohorts": schemas.COHORTS,
}
_DERIVED_SCHEMAS = {
    "tagged_candidates": schemas.TAGGED_CANDIDATES,
    "report": schemas.REPORT,
    "county_report": schemas.COUNTY_REPORT,
}

_NO_LATE_PATCHES = "none"


class Load:
    """The base tables written by one run, invisible to readers until the load is committed.

    These tables are immutable. Later changes (merged updates, late patches and the school counts
    recomputed after either) are stored alongside them, so reloading a year discards those changes.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self.spark = spark
        self.folder = folder
        self.name = folder.rpartition("/")[2]
        self.number = int(self.name.partition("-")[0])
        self.candidates = self.table("candidates")
        self.schools = self.table("schools")
        self.patched_registry = self.table("patched_registry")
        self.registry = self.table("registry")
        self.claims = self.table("claims")
        self.cohorts = self.table("cohorts")
        self.later_claims, self.later_schools = (
            ReleasedTable(
                ReleaseStore(spark, f"{folder}/later_{name}", keep), _BASE_SCHEMAS[name]
            )
            for name in ("claims", "schools")
        )

    def table(self, name: str) -> YearTable:
        """Return the named base table as originally loaded."""
        return YearTable(self.spark, f"{self.folder}/{name}", _BASE_SCHEMAS[name])

    def updates_folder(self, year: int) -> str:
        """Return the folder that stores a year's merged updates."""
        return f"{self.folder}/updates/{year}"

    def folders_besides(self, years: Sequence[int]) -> list[str]:
        """List the data folders of all years except ``years``, candidate partitions first."""
        tables = [self.table(name) for name in _BASE_SCHEMAS]
        other_years = sorted(
            {year for table in tables for year in table.years()} - {*years}
        )
        partition_paths = (
            get_year_partition_path(table.path, year)
            for table in tables
            for year in other_years
        )
        folders = (*partition_paths, *map(self.updates_folder, other_years))
        return [folder for folder in folders if exists(self.spark, folder)]

    def revisions(self, year: int) -> KeyedTable:
        """Return the year's revision table: the latest merged update per updated candidate."""
        return get_revision_table(self.spark, self.updates_folder(year))

    def basis(self, year: int) -> SourceVersion:
        """Return a year's current source version, ignoring merges that revised no candidates."""
        patch_release = self.later_claims.releases.visible(year)
        patch_version = patch_release.run if patch_release else _NO_LATE_PATCHES
        return SourceVersion(
            self.name, patch_version, self.revisions(year).last_change() + 1
        )

    def schools_basis(self, year: int) -> SourceVersion | None:
        """Return the source version of the year's school counts, or ``None`` if corrupt."""
        if self.later_schools.releases.visible(year):
            return self.later_schools.basis(year)
        return SourceVersion(self.name, _NO_LATE_PATCHES, merges=0)

    def loaded(self, name: str, years: Sequence[int]) -> DataFrame:
        """Read the given years of a table as originally loaded; empty if it was not written."""
        table = self.table(name)
        return table.read(sorted({*years} & {*table.years()}))

    def _changed(self, name: str, year: int) -> DataFrame | None:
        if (
            name == "candidates"
            and (revisions := self.revisions(year)).last_change() >= 0
        ):
            return apply_revisions(self.loaded(name, [year]), revisions.read())
        if name == "schools" and self.later_schools.releases.visible(year):
            return self.later_schools.read([year])
        if name in (
            "claims",
            "patched_registry",
        ) and self.later_claims.releases.visible(year):
            claims = self.later_claims.read([year])
            return claims if name == "claims" else chosen_schools(claims)
        return None

    def current(self, name: str, years: Sequence[int]) -> DataFrame:
        """Read the given years of a table with all changes since the load applied."""
        changed_by_year = {
            year: df for year in years if (df := self._changed(name, year)) is not None
        }
        unchanged_df = self.loaded(
            name, [year for year in years if year not in changed_by_year]
        )
        return reduce(DataFrame.unionByName, changed_by_year.values(), unchanged_df)


@dataclass(frozen=True)
class BaseTable:
    """A table that reads each year from its last committed load, including later changes."""

    loads: RunStore
    name: str

    def _parts(self, years: Sequence[int] | None) -> list[tuple[Load, list[int]]]:
        years_by_folder = self.loads.years_by_folder(years).items()
        return [
            (Load(self.loads.spark, folder), load_years)
            for folder, load_years in years_by_folder
        ]

    def years(self) -> list[int]:
        """List the years that were loaded with at least one row."""
        year_sets = (
            {*load_years} & {*load.table(self.name).years()}
            for load, load_years in self._parts(None)
        )
        return sorted(set().union(*year_sets))

    def read(
        self, years: Sequence[int] | None = None, as_loaded: bool = False
    ) -> DataFrame:
        """Read the given years (all by default) without opening other years' files."""
        read_fn = Load.loaded if as_loaded else Load.current
        dfs = [
            read_fn(load, self.name, load_years)
            for load, load_years in self._parts(years)
        ]
        if not dfs:
            return create_empty_df(self.loads.spark, _BASE_SCHEMAS[self.name])
        return reduce(DataFrame.union, dfs)


class Warehouse:
    """The tables stored under one root folder. Supports a single writer at a time.

    ``keep`` overrides the session's ``spark.examtally.keepVersions``. Versions beyond that
    retention limit, and rejected or aborted loads, are deleted if this process wrote them. Data
    written by another process is never deleted, but is listed by :meth:`surplus`.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        keep = spark.conf.get(KEEP_VERSIONS_CONF_KEY, None) if keep is None else keep
        if keep is not None and int(keep) < 1:
            raise ValueError(f"a year must keep at least one version, not {keep}")
        self.spark = spark
        self.root = root
        self.keep = None if keep is None else int(keep)
        self._loads = RunStore(spark, f"{root}/loads")
        self.candidates = self.table("candidates")
        self.schools = self.table("schools")
        self.patched_registry = self.table("patched_registry")
        self.registry = self.table("registry")
        self.claims = self.table("claims")
        self.tagged_candidates = self.table("tagged_candidates")
        self.report = self.table("report")
        self.county_report = self.table("county_report")
        self.export_path = f"{root}/export"
        self.export = ReportExport(ReleaseStore(spark, self.export_path, self.keep))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared temp area, for runs that only need the result."""
        return cls(spark, allocate_temp_folder(spark, "warehouse"))

    def table(self, name: str) -> BaseTable | ReleasedTable:
        """Return the base or derived table with the given name."""
        if name in _BASE_SCHEMAS:
            return BaseTable(self._loads, name)
        releases = ReleaseStore(self.spark, f"{self.root}/{name}", self.keep)
        return ReleasedTable(releases, _DERIVED_SCHEMAS[name])

    def begin_load(self) -> Load:
        """Start a load with empty base tables, to be populated and then committed."""
        return Load(self.spark, self._loads.begin(), self.keep)

    def commit(self, load: Load, years: Sequence[int]) -> None:
        """Switch the given years of all base tables to a load, atomically per year.

        Any other year written by the load is treated as rejected.
        """
        self._loads.commit(load.folder, years)
        if self.keep is not None:
            for folder in self._surplus_loads():
                remove_owned_folder(self.spark, folder)

    def _surplus_loads(self) -> Iterator[str]:
        for folder, years in self._loads.keepers(self.keep).items():
            yield from (
                Load(self.spark, folder).folders_besides(years) if years else [folder]
            )

    def kept_loads(self, year: int) -> list[Load]:
        """List a year's active load and the loads available for rollback, latest first."""
        loads = [
            Load(self.spark, folder, self.keep)
            for folder in self._loads.kept(year, self.keep)
        ]
        return loads[:1] + [
            load for load in loads[1:] if year in load.candidates.years()
        ]

    def restore(self, year: int, load_number: int) -> None:
        """Atomically roll back a year of all base tables to one of its retained loads."""
        retained_loads = {load.number: load for load in self.kept_loads(year)}
        if load_number not in retained_loads:
            raise DataError(
                f"of {year}, {self.root} keeps only the loads {sorted(retained_loads)}"
            )
        self.commit(retained_loads[load_number], [year])

    def surplus(self) -> list[str]:
        """List the folders no retained load or release needs. Call only while no job is writing."""
        loads = self.loads_of(self.loaded_years()).values()
        post_load_tables = (
            table for load in loads for table in (load.later_claims, load.later_schools)
        )
        published_outputs = {
            self.export,
            *map(self.table, _DERIVED_SCHEMAS),
            *post_load_tables,
        }
        folders = (
            folder
            for output in published_outputs
            for folder in output.releases.surplus()
        )
        return sorted([*self._surplus_loads(), *folders])

    def loaded_years(self) -> list[int]:
        """List the years that have a committed load."""
        return sorted(self._loads.latest())

    def loads_of(self, years: Sequence[int]) -> dict[int, Load]:
        """Return the active load for each year, raising :class:`DataError` if any has none."""
        folders = self._loads.latest()
        if missing_years := [year for year in years if year not in folders]:
            raise DataError(f"{self.root} has no loaded results for {missing_years}")
        return {year: Load(self.spark, folders[year], self.keep) for year in years}

    def years_by_load(self, years: Sequence[int]) -> list[tuple[Load, list[int]]]:
        """Group the given years by their active load."""
        loads = self.loads_of(years)
        distinct_loads = {load.name: load for load in loads.values()}.values()
        return [
            (load, [year for year in loads if loads[year].name == load.name])
            for load in distinct_loads
        ]

    def bases(self, years: Sequence[int]) -> dict[int, SourceVersion]:
        """Return the current source version of each year. All the years must be loaded."""
        return {year: load.basis(year) for year, load in self.loads_of(years).items()}

    def loaded_cohorts(self, years: Sequence[int]) -> DataFrame | None:
        """Read the years' candidate counts by school code and county, as originally loaded.

        Return ``None`` if any of the years was loaded with candidates but without these counts.
        """
        cohorts = self.table("cohorts")
        years_without_counts = {*self.candidates.years()} - {*cohorts.years()}
        return (
            None
            if years_without_counts & {*years}
            else cohorts.read(years, as_loaded=True)
        )

    def outdated(self, table: ReleasedTable, years: Sequence[int]) -> list[int]:
        """Return the given years for which a derived table is missing, corrupt or stale."""
        return [
            year
            for year, version in self.bases(years).items()
            if table.basis(year) != version
        ]

    def quarantine(self, name: str) -> FindingsStore:
        """Return the store of quarantined input rows, each with a rejection reason."""
        return FindingsStore(self.spark, f"{self.root}/quarantine/{name}")

    def audit(self, name: str) -> FindingsStore:
        """Return the store of rows that were processed but flagged for review."""
        return FindingsStore(self.spark, f"{self.root}/audit/{name}")


def scan_year(spark: SparkSession, root: str, table_name: str, year: int) -> DataFrame:
    """Read one year of a warehouse table."""
    return Warehouse(spark, root).table(table_name).read([year])


def write_tables(
    schools: DataFrame,
    candidates: DataFrame,
    root: str,
    years: Sequence[int],
    keep: int | None = None,
) -> None:
    """Overwrite the given years of both base tables, or leave both unchanged.

    If either input has no rows for an already stored year, nothing is replaced and
    :class:`EmptyDeliveryError` is raised. See :class:`Warehouse` for ``keep``.
    """
    warehouse = Warehouse(schools.sparkSession, root, keep)
    load = warehouse.begin_load()

    def write_schools() -> None:
        load.schools.replace(schools, years)
        load.patched_registry.replace(
            load.schools.read().drop("present", "absent"), years
        )

    run_concurrently(
        warehouse.spark,
        write_schools,
        lambda: load.candidates.replace(candidates, years),
    )
    complete_years = {*load.schools.years()} & {*load.candidates.years()}
    incomplete_years = sorted(({*years} & {*warehouse.loaded_years()}) - complete_years)
    warehouse.commit(load, [] if incomplete_years else years)
    if incomplete_years:
        raise EmptyDeliveryError(
            f"schools or candidates of {incomplete_years} are missing; {root} is kept"
        )


def write_report_table(
    report: DataFrame, root: str, years: Sequence[int], keep: int | None = None
) -> None:
    """Publish the given years of the main report, atomically per year.

    No source version is recorded for these rows, so a refresh will rebuild these years.
    """
    Warehouse(report.sparkSession, root, keep).report.replace(report, years)
