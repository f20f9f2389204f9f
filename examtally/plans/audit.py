"""Reconcile a warehouse's published outputs against its current candidates and registry.

Manifests verify file integrity but not that the correct rows were written, and incrementally
updated reports would propagate any error. The audit recomputes everything from scratch, without
the counts maintained by refreshes, and compares the results row by row.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, struct, when

from examtally.domain import ENTITY_KEY, SCHOOL_KEY
from examtally.folders import materialize
from examtally.operators.entities import ENTITY_COLUMNS, addressable_entities
from examtally.operators.reports import county_report, entity_report
from examtally.operators.schools import load_schools
from examtally.operators.years import filter_years, year_table
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import export_report, find_stale_export_years
from examtally.plans.refresh import refresh_tables, create_refreshable_warehouse
from examtally.plans.reporting import build_county_report, build_report
from examtally.session import run_concurrently
from examtally.sources.released_table import ReleasedTable
from examtally.sources.report_json import ReportExport, with_report_column_names
from examtally.sources.warehouse import Warehouse

VERDICT_OK = "right"


def _compare_to_expected(
    actual_df: DataFrame, expected_df: DataFrame, corrupt_years: Collection[int]
) -> DataFrame:
    fields = [name for name in expected_df.columns if name not in ENTITY_KEY]
    actual, expected = col("found"), col("due")
    joined = actual_df.select(*ENTITY_KEY, struct(*fields).alias("found")).join(
        expected_df.select(*ENTITY_KEY, struct(*fields).alias("due")),
        ENTITY_KEY,
        "full",
    )
    verdict = (
        when(col("exam_year").isin(list(corrupt_years)), "unreadable")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .when(actual == expected, VERDICT_OK)
        .otherwise("wrong")
    )
    mismatches = (
        when(~actual[name].eqNullSafe(expected[name]), name) for name in sorted(fields)
    )
    wrong_fields = when(actual != expected, concat_ws(",", *mismatches))
    return joined.select(
        *ENTITY_COLUMNS, verdict.alias("verdict"), wrong_fields.alias("wrong_fields")
    )


def _audit_table(
    table: ReleasedTable, expected_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    published_years = sorted({*years} & {*table.years()})
    corrupt_years = table.damaged(published_years)
    actual_df = table.read(
        [year for year in published_years if year not in corrupt_years]
    )
    return _compare_to_expected(
        actual_df, filter_years(expected_df, published_years), corrupt_years
    )


def _audit_export(
    export: ReportExport, report: DataFrame, years: Sequence[int]
) -> DataFrame:
    published_years = sorted({*years} & {*export.releases.years()})
    corrupt_years = export.damage(published_years)
    actual_df = with_report_column_names(
        export.read([year for year in published_years if year not in corrupt_years])
    )
    return _compare_to_expected(
        actual_df,
        addressable_entities(filter_years(report, published_years)),
        corrupt_years,
    )


def audit_published(
    warehouse: Warehouse, counties: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return a verdict for each entity in every ``output`` published for the given years.

    The outputs are ``report``, ``county_report`` and ``export``. The ``verdict`` is ``right``,
    ``missing``, ``surplus``, or ``wrong`` with the ``wrong_fields`` in alphabetical order. If a
    release does not match its manifest, all of its entities are ``unreadable``. The warehouse is
    not modified. Raises if a year was never loaded.
    """
    years = sorted(warehouse.loads_of(years))
    candidates, years_df = warehouse.candidates.read(years), year_table(
        warehouse.spark, years
    )
    if any(version.merges for version in warehouse.bases(years).values()):
        # Materialize to avoid rejoining the candidates to their updates on every scan.
        candidates = materialize(
            candidates.select(*SCHOOL_KEY, "county", "grade"), "due-grades"
        )
    registry = warehouse.patched_registry.read(years)
    expected_report, schools = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            entity_report(candidates, registry, counties, years_df), "due-report"
        ),
        lambda: materialize(load_schools(registry, candidates), "due-schools"),
    )
    expected_county_report = county_report(candidates, schools, counties, years_df)
    verdicts = {
        "report": _audit_table(warehouse.report, expected_report, years),
        "county_report": _audit_table(
            warehouse.county_report, expected_county_report, years
        ),
        "export": _audit_export(warehouse.export, expected_report, years),
    }
    labelled_dfs = (
        df.select(lit(name).alias("output"), "*") for name, df in verdicts.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def get_audit_failures(audit: DataFrame) -> DataFrame:
    """Return the audit rows whose verdict is not ``right``."""
    return audit.filter(col("verdict") != VERDICT_OK)


def republish_failed_outputs(
    warehouse: Warehouse,
    counties: DataFrame,
    years: Sequence[int],
    label: str | None = None,
) -> None:
    """Audit the given years and republish each output for the years in which it failed.

    An export is also republished when its report changes. No other files are rewritten, and an
    interrupted run is completed by the next call. ``label`` is passed to :func:`export_report`.
    """
    failures = get_audit_failures(audit_published(warehouse, counties, years))
    failed_years = defaultdict(
        list, failures.groupBy("output").agg(collect_set("exam_year")).collect()
    )
    unreported_years = {*failed_years["export"]} - {*warehouse.report.years()}
    if rebuild_years := sorted({*failed_years["report"], *unreported_years}):
        build_report(warehouse, counties, rebuild_years)
    if rebuild_years := sorted(failed_years["county_report"]):
        build_county_report(warehouse, counties, rebuild_years)
    exported_years = sorted({*years} & {*warehouse.export.releases.years()})
    if rebuild_years := sorted(
        {*failed_years["export"], *find_stale_export_years(warehouse, exported_years)}
    ):
        export_report(warehouse, rebuild_years, label)


def run_audit_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both refreshed reports and the pre-refresh export against a full rebuild."""
    data = ExamData(spark, data_dir)
    warehouse, years = create_refreshable_warehouse(data)

    def build_and_export_report() -> None:
        build_report(warehouse, data.counties, data.years)
        export_report(warehouse, data.years)

    run_concurrently(
        spark,
        build_and_export_report,
        lambda: build_county_report(warehouse, data.counties, data.years),
    )
    refresh_tables(warehouse, data.updates, data.counties, years)
    return audit_published(warehouse, data.counties, years)
