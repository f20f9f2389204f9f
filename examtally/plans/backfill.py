"""Backfill code remaps and extra schools that arrive after their year was loaded.

Until the backfill runs, the main report omits those schools' candidates. A load stores each school
under its original registry code and patches always apply to that code, so reapplying a patch
cannot chain it with another. The candidates table is read but never written.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from examtally.domain import ENTITY_KEY, SCHOOL_KEY
from examtally.errors import DataError
from examtally.folders import materialize
from examtally.operators.entities import ALL_GROUPINGS, explode_entities
from examtally.operators.patches import amend_claims, chosen_schools, losing_claims
from examtally.operators.reports import REPORT_COLUMNS, UNCHANGED, compare_reports
from examtally.operators.years import list_years, filter_years
from examtally.plans.exam_data import ExamData
from examtally.plans.load import load_tables
from examtally.plans.reporting import build_report, rebuild_outdated
from examtally.session import run_concurrently
from examtally.sources.warehouse import Warehouse


def count_membership_changes(
    candidates: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the candidates each entity ``gained`` and ``lost`` between two registry versions.

    Candidates with the same school and county move together, so they are pre-aggregated. Schools
    whose location is unchanged net to zero and are dropped before the join.
    """
    location_cols = [*SCHOOL_KEY, "locality", "area"]
    sign = col("sign")
    retractions = before.select(*location_cols, lit(-1).alias("sign"))
    net_sign = F.sum(sign).alias("sign")
    school_deltas = (
        retractions.union(after.select(*location_cols, lit(1)))
        .groupBy(*location_cols)
        .agg(net_sign)
        .filter(sign != 0)
    )
    cohorts = candidates.groupBy(*SCHOOL_KEY, "county").agg(count("*").alias("members"))
    memberships = explode_entities(
        cohorts.join(school_deltas, SCHOOL_KEY), ALL_GROUPINGS
    )
    cohort_deltas = memberships.groupBy(
        *ENTITY_KEY, "school_id", "county", "members"
    ).agg(net_sign)
    return (
        cohort_deltas.filter(sign != 0)
        .groupBy(*ENTITY_KEY)
        .agg(
            F.sum(when(sign > 0, col("members")).otherwise(0)).alias("gained"),
            F.sum(when(sign < 0, col("members")).otherwise(0)).alias("lost"),
        )
    )


def _patchable_years(warehouse: Warehouse, requested_years: Sequence[int]) -> list[int]:
    years = sorted({*requested_years} & {*warehouse.loaded_years()})
    years_without_claims = {*warehouse.patched_registry.years()} - {
        *warehouse.claims.years()
    }
    if unpatchable_years := sorted(years_without_claims & {*years}):
        raise DataError(
            f"{unpatchable_years} were stored without the registry's own codes; load them again"
        )
    return years


def _store_claims(
    warehouse: Warehouse, claims: DataFrame, years: Sequence[int]
) -> None:
    """Quarantine the schools that lose a code conflict, then replace each year's claims."""
    if years:
        warehouse.quarantine("claims").record(losing_claims(claims), years)
    for load, load_years in warehouse.years_by_load(years):
        load.later_claims.replace(claims, load_years)


def backfill_patches(
    warehouse: Warehouse,
    remaps: DataFrame,
    extra_schools: DataFrame,
    counties: DataFrame,
) -> DataFrame:
    """Apply patches to the loaded years and rebuild their schools and all downstream outputs.

    Returns one row per reported entity whose values or membership changed, with its ``change``,
    ``mean_before`` and the members ``gained`` and ``lost``. Schools whose patched code is already
    in use go to the ``claims`` quarantine table.

    Patches are applied on top of those already stored. Unaffected years are not rewritten, and
    years that are not loaded are skipped. An interrupted backfill is completed by rerunning it.
    """
    spark = warehouse.spark
    years = _patchable_years(warehouse, list_years(remaps, extra_schools))
    stored_claims = warehouse.claims.read(years)
    amended_claims = amend_claims(
        stored_claims, filter_years(remaps, years), filter_years(extra_schools, years)
    )
    claims = materialize(amended_claims, "claims")
    changed_years = list_years(claims.subtract(stored_claims))

    registry = warehouse.patched_registry.read(changed_years)
    membership_changes = count_membership_changes(
        warehouse.candidates.read(changed_years), registry, chosen_schools(claims)
    )
    intact_years = sorted({*changed_years} - {*warehouse.report.damaged(changed_years)})
    membership_changes, previous_report = run_concurrently(
        spark,
        partial(
            materialize,
            filter_years(membership_changes, warehouse.report.years()),
            "moves",
        ),
        partial(materialize, warehouse.report.read(intact_years), "earlier-report"),
    )
    _store_claims(warehouse, claims, changed_years)
    rebuild_outdated(warehouse, counties, years)

    report_diff = compare_reports(previous_report, warehouse.report.read(changed_years))
    previous_means = previous_report.select(
        *ENTITY_KEY, col("mean").alias("mean_before")
    )
    changes = report_diff.join(membership_changes, ENTITY_KEY, "full").join(
        previous_means, ENTITY_KEY, "left"
    )
    return changes.fillna({"change": UNCHANGED, "gained": 0, "lost": 0})


def run_backfill_registry_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report without patches, backfill them, and return it with each entity's changes."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_tables(warehouse, data, data.years, allow_incomplete=True, with_patches=False)
    build_report(warehouse, data.counties, data.years)
    changes = backfill_patches(
        warehouse, data.remaps, data.extra_schools, data.counties
    )
    mean_before = when(isnull("change"), col("mean")).otherwise(col("mean_before"))
    return (
        warehouse.report.read()
        .join(changes, ENTITY_KEY, "full")
        .select(
            *REPORT_COLUMNS,
            "change",
            mean_before.alias("mean_before"),
            "gained",
            "lost",
        )
        .fillna({"change": UNCHANGED, "gained": 0, "lost": 0})
    )
