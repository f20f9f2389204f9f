"""Incrementally refresh the schools table, both reports and the export from republished results.

Only entities affected by updates are recomputed. National and county rows come from stored grade
counts, which every update adjusts. Locality and school counts would have nearly as many rows as
there are candidates, so they are aggregated from the loaded candidates plus subsequent deltas. Each
derived table records how many merges it includes, so it catches up independently after a failure.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, substring_index, when

from examtally import schemas
from examtally.domain import ENTITY_KEY, SCHOOL_KEY
from examtally.folders import create_empty_df, materialize
from examtally.functions.marks import to_points
from examtally.functions.text import or_empty
from examtally.operators.entities import (
    ALL_GROUPINGS,
    LOCALITY,
    LOCALITY_LEVEL,
    SCHOOL,
    UPPER_GROUPINGS,
    explode_entity_members,
    explode_entities,
)
from examtally.operators.reports import (
    REPORT_COLUMNS,
    TERRITORY_KEY,
    compare_reports,
    pad_national_rows,
    count_by_entity,
    repartition_grades,
    with_school_location,
    profile_grades,
    school_grades,
    summarize_entities,
    summarize_territories,
    with_change_status,
)
from examtally.operators.schools import cohort_sizes, normalize_area
from examtally.operators.skew import HotKeys, salted_join, get_shuffle_partitions
from examtally.operators.statistics import rollup_grade_counts
from examtally.operators.updates import signed_deltas
from examtally.operators.years import (
    distinct_years,
    list_years,
    filter_years,
    year_table,
)
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import (
    export_report,
    read_exported_charts,
    find_stale_export_years,
)
from examtally.plans.ingest import Delivery
from examtally.plans.load import load_tables, create_loaded_warehouse, recount_schools
from examtally.plans.merge import ResultStore
from examtally.plans.publish import publish
from examtally.plans.reporting import build_county_report, build_report
from examtally.quality.matching import reconcile_reports
from examtally.session import run_concurrently
from examtally.sources.commit_log import CommitLog
from examtally.sources.released_table import ReleasedTable
from examtally.sources.warehouse import Load, Warehouse

_COHORT_KEY = [*SCHOOL_KEY, "county"]
_DELTAS_SCHEMA = (
    "exam_year int, school_id bigint, county string, points int, candidates bigint"
)
_TERRITORY_COUNTS_SCHEMA = (
    "exam_year int, county string, area string, is_registered boolean, "
    "points int, candidates bigint"
)


def _aggregate_school_deltas(deltas: DataFrame) -> DataFrame:
    """Sum signed result deltas by school, county and grade."""
    weighted = deltas.withColumns(
        {"points": to_points("mev"), "candidates": col("sign")}
    )
    return rollup_grade_counts(weighted, _COHORT_KEY)


class _YearGradeCounts:
    """Grade counts used to compute one loaded year's reports.

    Version n of either table includes the first n merges. ``moves`` holds their signed deltas per
    school. ``territories`` counts all candidates by county and school area; it feeds both reports
    and is rebuilt after late patches.
    """

    def __init__(self, load: Load, year: int):
        self.load, self.year = load, year
        self.results = ResultStore.of_load(load, year)
        self.loaded = load.candidates.read([year])
        self.registry = load.current("patched_registry", [year])
        folder = f"{load.updates_folder(year)}/grade_counts"
        self.moves = CommitLog(load.spark, f"{folder}/moves", _DELTAS_SCHEMA)
        self.territories = CommitLog(
            load.spark,
            f"{folder}/patches-{load.basis(year).patches}/areas",
            _TERRITORY_COUNTS_SCHEMA,
        )

    def can_amend(self, report: ReleasedTable) -> bool:
        """Return whether replacing only the entities affected by later merges is sufficient."""
        if not report.releases.visible(self.year):
            return self.year not in self.load.candidates.years()
        report_basis = report.basis(self.year)
        current_basis = self.load.basis(self.year)
        return (
            report_basis is not None
            and report_basis._replace(merges=current_basis.merges) == current_basis
        )

    def changes_after(self, merges: int) -> DataFrame:
        """Return the signed deltas of all merges after the first ``merges``."""
        return signed_deltas(self.results.revisions.appended(since=merges))

    def merge(self, updates: DataFrame) -> None:
        """Merge the year's valid updates and append the deltas of any merges not yet aggregated."""
        base_results = self.loaded.withColumnRenamed("grade", "mev")
        lists = create_empty_df(self.load.spark, schemas.RESULT).unionByName(
            base_results, True
        )
        self.results.merge(
            filter_years(updates, [self.year]), lists=lists, screened=True
        )
        merges = self.load.basis(self.year).merges
        aggregated_merges = self.moves.next_version() - 1
        if merges > aggregated_merges:
            self.moves.append(
                _aggregate_school_deltas(self.changes_after(aggregated_merges)), merges
            )

    def grades(self) -> DataFrame:
        """Return signed counts by school, county and grade that sum to the current candidates."""
        return school_grades(self.loaded).unionByName(self.moves.read())

    def territory_grades(self, busy: HotKeys | None = None) -> DataFrame:
        """Update and return the grade counts by county and area, including all merges.

        Only the first call scans the candidates. It needs just one scan if ``busy`` provides the
        hot school keys of :meth:`grades`.
        """
        merges = self.load.basis(self.year).merges
        next_version = self.territories.next_version()
        if merges >= next_version:
            deltas, busy = (
                (self.moves.appended(next_version), None)
                if next_version
                else (self.grades(), busy)
            )
            areas = self.registry.select(
                *SCHOOL_KEY, "area", lit(True).alias("is_registered")
            )
            salt_columns = ["county", "points"]
            area_deltas = salted_join(
                deltas,
                areas,
                SCHOOL_KEY,
                "left",
                spread_by=salt_columns,
                busy=busy,
                hashed=True,
            )
            combined = self.territories.read().unionByName(area_deltas, True)
            updated_counts = rollup_grade_counts(
                combined, [*TERRITORY_KEY, "is_registered"]
            )
            self.territories.replace(
                updated_counts.filter(col("candidates") > 0), merges
            )
        return self.territories.read()


class _IncrementalRefresh:
    """Recomputes the entities affected by merges that the main report does not yet include."""

    def __init__(self, warehouse: Warehouse, states: Sequence[_YearGradeCounts]):
        self.warehouse, self.states = warehouse, states
        self.years = [state.year for state in states]
        bases = ((state, warehouse.report.basis(state.year)) for state in states)
        self.reported = [
            (state, basis.merges if basis else 0) for state, basis in bases
        ]
        self.registry = warehouse.patched_registry.read(self.years)
        self.touched = materialize(self._touched_entities(), "touched")
        grades = reduce(DataFrame.union, (state.grades() for state in states))
        profile = profile_grades(grades, self._grade_sizes())
        locality_schools = materialize(self._schools_near(), "near")
        self.placed, self.lots = repartition_grades(grades, locality_schools, profile)
        # The profile covers all years, but each year's territory counts are shuffled separately,
        # so scale the partition count by the number of years.
        self.busy = profile.busy(get_shuffle_partitions(grades) * len(states))

    def _grade_sizes(self) -> DataFrame | None:
        """Return grade row counts by school and county, or None without stored cohort counts."""
        cohorts = self.warehouse.loaded_cohorts(self.years)
        if cohorts is None:
            return None
        deltas = reduce(DataFrame.union, (state.moves.read() for state in self.states))
        return cohort_sizes(cohorts).unionByName(
            deltas.select(*_COHORT_KEY, lit(1).alias("weight"))
        )

    def _touched_entities(self) -> DataFrame:
        """Return the keys of the national entities and of every entity affected by a delta."""
        deltas = (
            state.moves.appended(since=merges + 1) for state, merges in self.reported
        )
        cohorts = reduce(DataFrame.union, deltas).select(*_COHORT_KEY).distinct()
        members = explode_entities(
            with_school_location(cohorts, self.registry), ALL_GROUPINGS
        )
        years_df = year_table(self.warehouse.spark, self.years)
        return pad_national_rows(members, years_df, []).select(*ENTITY_KEY).distinct()

    def _schools_near(self) -> DataFrame:
        """Return the schools that may belong to an affected locality, including all affected ones.

        Names may contain colons, so only the last segment of an entity ID is a reliable join key
        for the locality.
        """
        localities = self.touched.filter(col("level") == LOCALITY_LEVEL)
        suffixes = localities.select("exam_year", substring_index("entity_id", ":", -1))
        schools = self.registry.withColumn(
            "end", substring_index(or_empty("locality"), ":", -1)
        )
        matched = schools.join(
            suffixes.toDF("exam_year", "end"), ["end", "exam_year"], "left_semi"
        )
        return matched.select(*SCHOOL_KEY, "locality", "area")

    def _entity_grades(self) -> DataFrame:
        """Return grade counts covering the affected entities. Territory counts must be current."""
        cohorts = rollup_grade_counts(
            self.placed, ["lot", *_COHORT_KEY, "locality", "area"]
        )
        local_members = explode_entity_members(
            cohorts.filter(col("candidates") > 0), [LOCALITY, SCHOOL]
        )
        territories = reduce(
            DataFrame.union, (state.territories.read() for state in self.states)
        )
        registered = territories.filter("is_registered").withColumn(
            "school_id", lit(None).cast("long")
        )
        upper_members = explode_entity_members(registered, UPPER_GROUPINGS)
        return count_by_entity(local_members, "lot").unionByName(
            count_by_entity(upper_members)
        )

    def _filled_years(self) -> DataFrame:
        """Return the years that need national rows: those with a report or an added result."""
        published = {*self.years} & {*self.warehouse.report.years()}
        unpublished = (
            (state, merges)
            for state, merges in self.reported
            if state.year not in published
        )
        additions = (
            state.changes_after(merges).filter(col("sign") > 0)
            for state, merges in unpublished
        )
        return distinct_years(
            year_table(self.warehouse.spark, sorted(published)), *additions
        )

    def upsert(self, counties: DataFrame) -> DataFrame:
        """Replace the report rows of the affected entities and return the diff."""
        warehouse = self.warehouse
        years = self.years
        affected_keys = self.touched
        stored = warehouse.report.read(years)
        grades = pad_national_rows(
            self._entity_grades(), self._filled_years(), ["candidates"]
        )
        after = summarize_entities(
            grades, self.registry, counties, self.lots, affected_keys
        )
        after = materialize(after, "entities")
        before = stored.join(affected_keys, ENTITY_KEY, "left_semi")
        diff = materialize(compare_reports(before, after), "differences")
        unaffected = stored.join(affected_keys, ENTITY_KEY, "left_anti")
        warehouse.report.replace(
            after.unionByName(unaffected), years, warehouse.bases(years)
        )
        return diff


def _plan_incremental_refresh(
    warehouse: Warehouse, states: Sequence[_YearGradeCounts]
) -> _IncrementalRefresh | None:
    years = warehouse.outdated(warehouse.report, [state.year for state in states])
    return (
        _IncrementalRefresh(
            warehouse, [state for state in states if state.year in years]
        )
        if years
        else None
    )


def _empty_report_diff(warehouse: Warehouse) -> DataFrame:
    return compare_reports(*[warehouse.report.read([])] * 2)


def _refresh_county_report(
    warehouse: Warehouse, grades: dict[int, DataFrame], counties: DataFrame
) -> None:
    """Bring the county report in sync for each year in ``grades`` that has a main report."""
    reported_years = sorted({*grades} & {*warehouse.report.years()})
    if years := warehouse.outdated(warehouse.county_report, reported_years):
        counts = reduce(DataFrame.union, (grades[year] for year in years))
        frequencies = counts.filter(isnotnull("points")).withColumn(
            "area", normalize_area()
        )
        schools = warehouse.schools.read(years)
        years_df = year_table(warehouse.spark, years)
        report = summarize_territories(frequencies, schools, counties, years_df)
        warehouse.county_report.replace(report, years, warehouse.bases(years))


def quarantine_invalid_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    years: Sequence[int],
    with_base: Sequence[int],
) -> DataFrame:
    """Quarantine the years' updates with no candidate ID or no base data, and return the rest."""
    incoming = filter_years(updates, years)
    reason = when(isnull("candidate_id"), "null_key").when(
        ~col("exam_year").isin(list(with_base)), "no_base"
    )
    rejected = (
        incoming.filter(reason.isNotNull()).distinct().withColumn("reason", reason)
    )
    warehouse.quarantine("updates").record(rejected, years)
    return incoming.filter(reason.isNull())


def refresh_tables(
    warehouse: Warehouse, updates: DataFrame, counties: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Apply the years' updates to candidates, schools and both reports, and return the diff.

    The diff has the key and ``change`` of each changed entity in the main report. Updates with a
    null candidate ID, or for a year that was never loaded, go to the ``updates`` quarantine table.
    Years without new updates are not rewritten. A report that is missing, corrupt or from another
    load is rebuilt first. After a failure at any point, rerunning completes the refresh.
    """
    spark = warehouse.spark
    valid_updates = quarantine_invalid_updates(
        warehouse, updates, years, warehouse.loaded_years()
    )
    states = [
        _YearGradeCounts(load, year)
        for year, load in warehouse.loads_of(list_years(valid_updates)).items()
    ]
    updated_years = [state.year for state in states]
    incompatible_years = {
        state.year for state in states if not state.can_amend(warehouse.report)
    }
    if rebuild_years := sorted(
        incompatible_years.union(warehouse.report.damaged(updated_years))
    ):
        build_report(warehouse, counties, rebuild_years)

    run_concurrently(spark, *(partial(state.merge, valid_updates) for state in states))
    refresh, _ = run_concurrently(
        spark,
        partial(_plan_incremental_refresh, warehouse, states),
        partial(recount_schools, warehouse, updated_years),
    )
    hot_keys_by_year = dict.fromkeys(refresh.years, refresh.busy) if refresh else {}
    count_tasks = (
        partial(state.territory_grades, hot_keys_by_year.get(state.year))
        for state in states
    )
    grades = run_concurrently(spark, *count_tasks)
    diff = refresh.upsert(counties) if refresh else _empty_report_diff(warehouse)
    _refresh_county_report(warehouse, dict(zip(updated_years, grades)), counties)
    return diff


def refresh_report(
    warehouse: Warehouse, updates: DataFrame, counties: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Run :func:`refresh_tables`, then export the updated years whose export is stale."""
    diff = refresh_tables(warehouse, updates, counties, years)
    if stale_years := find_stale_export_years(
        warehouse, list_years(filter_years(updates, years))
    ):
        export_report(warehouse, stale_years)
    return diff


def create_refreshable_warehouse(data: ExamData) -> tuple[Warehouse, list[int]]:
    """Create a temporary warehouse with base tables for every year that has records or updates."""
    years = list_years(data.records, data.updates)
    return create_loaded_warehouse(data, years), years


def run_refresh_report_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed and return the stored report with each entity's change status."""
    data = ExamData(spark, data_dir)
    warehouse, years = create_refreshable_warehouse(data)
    build_report(warehouse, data.counties, data.years)
    diff = refresh_tables(warehouse, data.updates, data.counties, years)
    return with_change_status(warehouse.report.read(), diff)


def run_updates_to_county_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed and return the county report, reconciled against the main report."""
    data = ExamData(spark, data_dir)
    warehouse, years = create_refreshable_warehouse(data)
    builders = (build_report, build_county_report)
    run_concurrently(
        spark,
        *(partial(build, warehouse, data.counties, data.years) for build in builders),
    )
    before = materialize(warehouse.county_report.read(), "earlier-report")
    refresh_tables(warehouse, data.updates, data.counties, years)

    after = warehouse.county_report.read()
    reconciled = reconcile_reports(warehouse.report.read(), after)
    statuses = reconciled.select(*ENTITY_KEY, col("status").alias("main_status"))
    compared = with_change_status(after, compare_reports(before, after)).join(
        statuses, ENTITY_KEY
    )
    return compared.select(*REPORT_COLUMNS, "row_id", "change", "main_status")


def run_updates_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every year's chart points after updates, with their originally published values."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    file_only_years = [
        year for year in list_years(data.candidate_files) if year not in data.years
    ]
    publish(
        Delivery.from_tables(data),
        file_only_years,
        warehouse.root,
        "files",
        allow_incomplete=True,
    )
    initial_charts = [
        materialize(read_exported_charts(warehouse, file_only_years), "first-charts")
    ]
    years_without_base = [
        year for year in list_years(data.updates) if year not in data.years
    ]
    quarantine_invalid_updates(
        warehouse, data.updates, years_without_base, with_base=[]
    )

    for years in filter(None, (data.years[:-1], data.years[-1:])):
        load_tables(warehouse, data, years, allow_incomplete=True)
        build_report(warehouse, data.counties, years)
        export_report(warehouse, years)
        initial_charts.append(
            materialize(read_exported_charts(warehouse, years), "first-charts")
        )
        refresh_report(warehouse, data.updates, data.counties, years)

    join_keys = ["exam_year", "position", "point"]
    initial_values = reduce(DataFrame.union, initial_charts).select(
        *join_keys, col("value").alias("first_value")
    )
    final_charts = read_exported_charts(warehouse, [*file_only_years, *data.years])
    return final_charts.join(initial_values, join_keys, "left").select(
        *final_charts.columns, "first_value"
    )
