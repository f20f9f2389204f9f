"""Build and write the reports from the stored base tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from examtally.operators.reports import (
    county_report,
    entity_directory,
    entity_report,
    grade_frequencies,
)
from examtally.operators.schools import cohort_sizes
from examtally.operators.years import distinct_years, year_table
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import export_report, find_stale_export_years
from examtally.plans.extracts import store_area_tags
from examtally.plans.load import create_loaded_warehouse, recount_schools
from examtally.session import run_concurrently
from examtally.sources.released_table import ReleasedTable
from examtally.sources.report_json import scan_report_json
from examtally.sources.warehouse import Warehouse, write_report_table


def _build_report_table(
    warehouse: Warehouse,
    table: ReleasedTable,
    report_fn: Callable[..., DataFrame],
    counties: DataFrame,
    years: Sequence[int],
) -> None:
    recount_schools(warehouse, years)
    bases = warehouse.bases(years)
    years_df = year_table(warehouse.spark, years)
    candidates = warehouse.candidates.read(years)
    schools = warehouse.schools.read(years)
    table.replace(report_fn(candidates, schools, counties, years_df), years, bases)


def _get_stored_cohort_sizes(
    warehouse: Warehouse, years: Sequence[int]
) -> DataFrame | None:
    """Return the cohort sizes stored at load time, or None if missing or outdated by updates."""
    if any(basis.merges for basis in warehouse.bases(years).values()):
        return None
    cohorts = warehouse.loaded_cohorts(years)
    return None if cohorts is None else cohort_sizes(cohorts)


def build_report(
    warehouse: Warehouse, counties: DataFrame, years: Sequence[int]
) -> None:
    """Publish the main report for the given years, including all post-load updates and patches."""
    report_fn = partial(entity_report, sizes=_get_stored_cohort_sizes(warehouse, years))
    _build_report_table(warehouse, warehouse.report, report_fn, counties, years)


def build_county_report(
    warehouse: Warehouse, counties: DataFrame, years: Sequence[int]
) -> None:
    """Publish the county report for the given years, using the main report's candidates."""
    _build_report_table(
        warehouse, warehouse.county_report, county_report, counties, years
    )


def rebuild_outdated(
    warehouse: Warehouse,
    counties: DataFrame,
    years: Sequence[int],
    label: str | None = None,
) -> None:
    """Rebuild any stale or corrupt derived tables and exports for the given years.

    Intact, up-to-date outputs are not rewritten, and outputs that were never published are not
    created. ``label`` is passed to :func:`export_report`.
    """
    recount_schools(warehouse, years)
    builders = {
        warehouse.report: partial(build_report, warehouse, counties),
        warehouse.county_report: partial(build_county_report, warehouse, counties),
        warehouse.tagged_candidates: partial(store_area_tags, warehouse),
    }
    exported_years = sorted({*years} & {*warehouse.export.releases.years()})
    years_by_table = {table: {*years} & {*table.years()} for table in builders}
    years_by_table[warehouse.report] |= {*exported_years}

    def rebuild_table(table: ReleasedTable) -> None:
        outdated_years = warehouse.outdated(table, sorted(years_by_table[table]))
        if rebuild_years := outdated_years + table.damaged(
            sorted(years_by_table[table] - {*outdated_years})
        ):
            builders[table](sorted(rebuild_years))

    run_concurrently(
        warehouse.spark, *(partial(rebuild_table, table) for table in builders)
    )
    stale_years = find_stale_export_years(warehouse, exported_years)
    corrupt_years = warehouse.export.damage(
        [year for year in exported_years if year not in stale_years]
    )
    if stale_years or corrupt_years:
        export_report(warehouse, [*stale_years, *corrupt_years], label)


def create_report_warehouse(data: ExamData) -> Warehouse:
    """Create a temporary warehouse containing only the main report, for downstream jobs."""
    warehouse = Warehouse.temporary(data.spark)
    write_report_table(data.report(), warehouse.root, data.years)
    return warehouse


def run_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base tables, build the main report from them and read it back."""
    data = ExamData(spark, data_dir)
    warehouse = create_loaded_warehouse(data)
    build_report(warehouse, data.counties, data.years)
    return warehouse.report.read()


def run_county_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base tables, build the county report from them and read it back."""
    data = ExamData(spark, data_dir)
    warehouse = create_loaded_warehouse(data)
    build_county_report(warehouse, data.counties, data.years)
    return warehouse.county_report.read()


def run_export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main report as keyed JSON and read the export back."""
    data = ExamData(spark, data_dir)
    warehouse = create_report_warehouse(data)
    export_report(warehouse, data.years)
    return scan_report_json(spark, warehouse.export_path, data.years)


def run_entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported entity with its key, display name, area and member count."""
    data = ExamData(spark, data_dir)
    years = distinct_years(data.records)
    return entity_directory(data.candidates, data.patched, data.counties, years)


def run_grade_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's grade frequencies, from which ranks and cutoffs are derived."""
    data = ExamData(spark, data_dir)
    return grade_frequencies(*data.report_inputs())
