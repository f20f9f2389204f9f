"""Load parsed records and registry entries into the candidates and schools tables.

A load writes to its own staging tables, validates each year, and then commits the years that pass.
If a year is rejected or the load is interrupted before its commit, both tables are left unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    regexp_extract,
    when,
)

from examtally.errors import EmptyDeliveryError
from examtally.folders import materialize
from examtally.operators.candidates import (
    RECORD_ORDER,
    to_candidates,
    split_rejected_records,
)
from examtally.operators.constraints import enforce_constraints
from examtally.operators.patches import (
    ENTRY_ORDER,
    amend_claims,
    chosen_schools,
    build_initial_claims,
    rejected_entries,
)
from examtally.operators.schools import (
    schools_with_attendance,
    count_cohorts,
    load_schools,
)
from examtally.operators.updates import apply_attendance_deltas, signed_deltas
from examtally.operators.years import list_years, filter_years, year_table
from examtally.plans.exam_data import ExamData
from examtally.session import run_concurrently
from examtally.sources.raw_tables import RawTables
from examtally.sources.released_table import SourceVersion
from examtally.sources.warehouse import Load, Warehouse

LOADED = "loaded"
NO_REGISTRY = "no_registry"
NO_RESULTS = "no_results"


def stage_candidates(
    warehouse: Warehouse,
    load: Load,
    records: DataFrame,
    years: Sequence[int],
    order: Sequence[str] = RECORD_ORDER,
) -> None:
    """Stage the candidates for the given years. Each record is either staged or quarantined."""
    valid_df, rejected_df = split_rejected_records(filter_years(records, years), order)
    run_concurrently(
        warehouse.spark,
        lambda: load.candidates.replace(to_candidates(valid_df), years),
        lambda: warehouse.quarantine("records").record(rejected_df, years),
    )


def stage_patched_registry(
    load: Load, registry: DataFrame, years: Sequence[int]
) -> None:
    """Stage the patched registry. Raises on a null or duplicate school code, aborting the load."""
    load.patched_registry.replace(registry, years)
    enforce_constraints(load.patched_registry.read(), "school_id")


def stage_registry(
    warehouse: Warehouse,
    load: Load,
    entries: DataFrame,
    remaps: DataFrame,
    extra_schools: DataFrame,
    years: Sequence[int],
    order: Sequence[str] = ENTRY_ORDER,
) -> list[int]:
    """Patch and stage the registry, and quarantine the rejected rows.

    Returns the years whose registry has at least one school code, ignoring manually added schools.
    """
    inputs = [filter_years(df, years) for df in (entries, remaps, extra_schools)]
    claims = materialize(
        amend_claims(build_initial_claims(inputs[0], order), *inputs[1:]), "claims"
    )
    return run_concurrently(
        warehouse.spark,
        lambda: list_years(inputs[0].filter(col("school_id").isNotNull())),
        lambda: load.claims.replace(claims, years),
        lambda: stage_patched_registry(load, chosen_schools(claims), years),
        lambda: warehouse.quarantine("entries").record(
            rejected_entries(*inputs, order), years
        ),
    )[0]


def stage_schools(load: Load, years: Sequence[int]) -> None:
    """Stage the schools table from the load's patched registry and candidates.

    The intermediate counts are stored in the cohorts table, which reports use to size their tasks.
    """
    load.cohorts.replace(count_cohorts(load.candidates.read()), years)
    schools = load_schools(
        load.patched_registry.read(), load.cohorts.read(), counted=True
    )
    load.schools.replace(schools, years)


def _recompute_school_attendance(
    load: Load, year: int, counted: SourceVersion | None
) -> DataFrame:
    registry = load.current("patched_registry", [year])
    if counted is None or counted.patches != load.basis(year).patches:
        return load_schools(registry, load.current("candidates", [year]))
    deltas = signed_deltas(load.revisions(year).appended(since=counted.merges))
    return schools_with_attendance(
        registry, apply_attendance_deltas(load.current("schools", [year]), deltas)
    )


def recount_schools(warehouse: Warehouse, years: Sequence[int]) -> None:
    """Refresh stale years of the schools table with merged updates and late-arriving patches.

    A school excluded for having no candidates is restored when it gains one. Updates are applied
    incrementally; the candidates are rescanned only after a patch or if the counts are corrupt.
    """
    for load, load_years in warehouse.years_by_load(years):
        current_versions = {year: load.basis(year) for year in load_years}
        corrupt_years = load.later_schools.damaged(load_years)
        stored_versions = {
            year: None if year in corrupt_years else load.schools_basis(year)
            for year in load_years
        }
        if stale_years := [
            year
            for year in load_years
            if stored_versions[year] != current_versions[year]
        ]:
            schools = reduce(
                DataFrame.union,
                (
                    _recompute_school_attendance(load, year, stored_versions[year])
                    for year in stale_years
                ),
            )
            load.later_schools.replace(
                schools, stale_years, current_versions, allow_empty=True
            )


def commit_load(
    warehouse: Warehouse,
    load: Load,
    years: Sequence[int],
    registry_years: Sequence[int],
    allow_incomplete: bool,
) -> dict[int, str]:
    """Commit the years that have both a registry and results, and return each year's outcome.

    Rejected years go to the ``years`` quarantine table with a reason. ``allow_incomplete`` accepts
    an incomplete year only on its first load, so it never overwrites a previously loaded year.
    """
    years_with_results = load.candidates.years()
    loaded_years = warehouse.loaded_years()

    def get_outcome(year: int) -> str:
        if allow_incomplete and year not in loaded_years:
            return LOADED
        if year not in registry_years:
            return NO_REGISTRY
        return LOADED if year in years_with_results else NO_RESULTS

    outcomes = {year: get_outcome(year) for year in years}
    rejected_df = year_table(
        warehouse.spark, [year for year in years if outcomes[year] != LOADED]
    )
    reason = when(col("exam_year").isin(list(registry_years)), NO_RESULTS).otherwise(
        NO_REGISTRY
    )
    run_concurrently(
        warehouse.spark,
        lambda: stage_schools(load, years),
        lambda: warehouse.quarantine("years").record(
            rejected_df.withColumn("reason", reason), years
        ),
    )
    warehouse.commit(load, [year for year in years if outcomes[year] == LOADED])
    return outcomes


def raise_if_rejected(outcomes: Mapping[int, str]) -> None:
    """Raise :class:`EmptyDeliveryError` if any year was rejected, listing each year's reason."""
    if rejected := {
        year: outcome for year, outcome in outcomes.items() if outcome != LOADED
    }:
        raise EmptyDeliveryError(
            f"these years were refused and stay as they were: {rejected}"
        )


def load_tables(
    warehouse: Warehouse,
    raw: RawTables,
    years: Sequence[int],
    *,
    allow_incomplete: bool = False,
    with_patches: bool = True,
) -> None:
    """Replace the given years of the base tables from already parsed raw tables.

    If :func:`commit_load` rejects any year, this raises after the other years are committed.
    Patches that are skipped, for example while awaiting review, can be backfilled later.
    """
    load = warehouse.begin_load()
    patches = [
        df if with_patches else df.limit(0) for df in (raw.remaps, raw.extra_schools)
    ]
    registry_years, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_registry(warehouse, load, raw.entries, *patches, years),
        lambda: stage_candidates(warehouse, load, raw.records, years),
    )
    raise_if_rejected(
        commit_load(warehouse, load, years, registry_years, allow_incomplete)
    )


def get_load_stats(warehouse: Warehouse, years: Sequence[int]) -> DataFrame:
    """Return each year's row counts as of load time, with the run number that wrote each table."""
    run_no = regexp_extract(input_file_name(), r".*/loads/runs/(\d+)-", 1).cast("int")
    schools, candidates = (
        table.read(years, as_loaded=True)
        .withColumn("run_no", run_no)
        .groupBy("exam_year")
        for table in (warehouse.schools, warehouse.candidates)
    )
    school_aggs = count("*").alias("stored_schools"), F.max("run_no").alias(
        "schools_run"
    )
    candidate_aggs = (
        count("*").alias("stored_candidates"),
        count_if("is_present").alias("present"),
        F.max("run_no").alias("candidates_run"),
    )
    count_cols = ["stored_schools", "stored_candidates", "present"]
    return (
        year_table(warehouse.spark, years)
        .join(schools.agg(*school_aggs), "exam_year", "left")
        .join(candidates.agg(*candidate_aggs), "exam_year", "left")
        .fillna(0, count_cols)
        .select("exam_year", *count_cols, "schools_run", "candidates_run")
    )


def create_loaded_warehouse(
    data: ExamData, years: Sequence[int] | None = None
) -> Warehouse:
    """Create a temporary warehouse with the base tables loaded, for downstream jobs to read."""
    warehouse, years = Warehouse.temporary(data.spark), (
        data.years if years is None else years
    )
    load = warehouse.begin_load()
    run_concurrently(
        data.spark,
        lambda: load.candidates.replace(data.candidates_in_place(), years),
        lambda: load.patched_registry.replace(data.patched, years),
    )
    stage_schools(load, years)
    warehouse.commit(load, years)
    return warehouse


def run_patch_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned registry, with stale codes remapped and missing schools added."""
    data = ExamData(spark, data_dir)
    years = list_years(data.entries, data.extra_schools)
    rejected_df = rejected_entries(
        data.entries, data.remaps, data.extra_schools, ENTRY_ORDER
    )
    Warehouse.temporary(spark).quarantine("entries").record(rejected_df, years)
    return data.patched


def run_load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidates table and return it as stored."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load = warehouse.begin_load()
    stage_candidates(warehouse, load, data.records, data.years)
    warehouse.commit(load, data.years)
    return warehouse.candidates.read()


def run_load_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schools table and return it as stored."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load = warehouse.begin_load()
    load.schools.replace(data.schools, data.years)
    enforce_constraints(load.schools.read(), "school_id")
    warehouse.commit(load, data.years)
    return warehouse.schools.read()
