"""Warehouse version history: retained loads and earlier report releases."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from examtally.domain import ENTITY_KEY
from examtally.folders import create_empty_df
from examtally.operators.entities import ENTITY_COLUMNS
from examtally.operators.reports import REPORT_COLUMNS, UNCHANGED
from examtally.operators.years import lookup_by_year, year_table
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import export_report
from examtally.plans.refresh import (
    refresh_report,
    refresh_tables,
    create_refreshable_warehouse,
)
from examtally.plans.reporting import build_report, rebuild_outdated
from examtally.sources.released_table import ReleasedTable
from examtally.sources.report_json import DASHBOARD_FIELD_NAMES, ReportExport
from examtally.sources.warehouse import Load, Warehouse

_RETAINED_LOAD_SCHEMA = (
    "exam_year int, load_no int, is_current boolean, "
    "stored_schools bigint, stored_candidates bigint"
)


def kept_loads(warehouse: Warehouse) -> DataFrame:
    """List the retained loads that each year can be rolled back to, with their row counts."""

    def summarize_load(year: int, load: Load, is_current: bool) -> DataFrame:
        dfs = [year_table(warehouse.spark, [year])] + [
            load.loaded(name, [year]).select("exam_year", lit(1).alias(name))
            for name in ("schools", "candidates")
        ]
        unioned = reduce(lambda left, right: left.unionByName(right, True), dfs)
        load_columns = lit(load.number).alias("load_no"), lit(is_current).alias(
            "is_current"
        )
        counts = unioned.groupBy("exam_year").agg(count("schools"), count("candidates"))
        return counts.select("exam_year", *load_columns, *counts.columns[1:])

    summaries = (
        summarize_load(year, load, is_current=not loads_back)
        for year in warehouse.loaded_years()
        for loads_back, load in enumerate(warehouse.kept_loads(year))
    )
    return reduce(
        DataFrame.union,
        summaries,
        create_empty_df(warehouse.spark, _RETAINED_LOAD_SCHEMA),
    )


def restore_load(
    warehouse: Warehouse, year: int, load_no: int, counties: DataFrame
) -> None:
    """Roll a year back to an earlier load and republish its derived outputs.

    The restored load includes the updates and late patches that had been applied to it.
    """
    warehouse.restore(year, load_no)
    rebuild_outdated(warehouse, counties, [year])


def get_report_versions(report: ReleasedTable) -> DataFrame:
    """Return each entity's main metrics in every retained release, for tracing quoted values.

    ``releases_back`` is 0 for the current release. ``change`` is relative to the previous release:
    ``added``, ``changed`` or ``same``, and null in the oldest retained release.
    """
    current = struct(*(name for name in REPORT_COLUMNS if name not in ENTITY_KEY))
    releases_back = col("releases_back")
    window = Window.partitionBy(*ENTITY_KEY).orderBy(releases_back.desc())
    previous = when(
        lag(releases_back).over(window) == releases_back + 1, lag(current).over(window)
    )
    max_releases_back = lookup_by_year(
        {year: len(report.releases.kept(year)) - 1 for year in report.years()}
    )
    change = (
        when(previous.isNull(), "added")
        .when(previous == current, UNCHANGED)
        .otherwise("changed")
    )
    return report.history().select(
        *(*ENTITY_COLUMNS, releases_back, "name", "present", "absent", "mean"),
        when(releases_back < max_releases_back, change).alias("change"),
        (col("mean") - previous["mean"]).alias("mean_change"),
    )


def build_export_errata(export: ReportExport, years: Sequence[int]) -> DataFrame:
    """Diff each year's current export release against the previous one, field by field.

    This lets readers correct values they quoted from the previous release. Each row has an entity,
    its ``change`` (``added``, ``changed`` or ``removed``), one dashboard ``field`` name, and the
    ``old_value`` and ``new_value`` as strings. A year with only one retained release has no errata.
    Only files whose digests differ are read.
    """
    join_keys = ["entity_id", "exam_year"]
    fields = list(DASHBOARD_FIELD_NAMES.values())
    previous, current = export.read_changed(years)
    joined = previous.select(*join_keys, struct(*fields).alias("old")).join(
        current.select(*join_keys, struct(*fields).alias("new")), join_keys, "full"
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    # Cast values to strings only after the shuffle, and only for the entities that changed.
    string_arrays = (
        array(*(col(side)[field].cast("string") for field in fields)).alias(side)
        for side in ("old", "new")
    )
    changed = joined.filter(~equal_null("old", "new")).select(
        *join_keys, change.alias("change"), *string_arrays
    )
    exploded = changed.select("*", posexplode(lit(fields)).alias("place", "field"))
    return exploded.select(
        *("exam_year", "entity_id", "change", "field"),
        get("old", "place").alias("old_value"),
        get("new", "place").alias("new_value"),
    ).filter(~equal_null("old_value", "new_value"))


def run_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, apply the update feed and return each entity's retained versions."""
    data = ExamData(spark, data_dir)
    warehouse, years = create_refreshable_warehouse(data)
    build_report(warehouse, data.counties, data.years)
    refresh_tables(warehouse, data.updates, data.counties, years)
    return get_report_versions(warehouse.report)


def run_export_errata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each exported field that the update feed changed."""
    data = ExamData(spark, data_dir)
    warehouse, years = create_refreshable_warehouse(data)
    build_report(warehouse, data.counties, data.years)
    export_report(warehouse, data.years)
    refresh_report(warehouse, data.updates, data.counties, years)
    return build_export_errata(warehouse.export, data.years)
