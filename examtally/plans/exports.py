"""Publish the stored report as JSON releases, and read and validate those releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, when, zeroifnull

from examtally.domain import DEFAULT_ENTITIES
from examtally.folders import materialize
from examtally.operators.entities import shadowed_entities
from examtally.operators.series import resolve_selections, dashboard_charts
from examtally.operators.years import lookup_by_year, year_table
from examtally.schemas import MARK_TOTAL_TYPE
from examtally.session import run_concurrently
from examtally.sources.releases import Release
from examtally.sources.report_json import with_report_column_names
from examtally.sources.warehouse import Warehouse

WHOLE, DAMAGED = "whole", "damaged"


def _get_report_run(warehouse: Warehouse, year: int) -> str | None:
    release = warehouse.report.releases.visible(year)
    return release and release.run


def stage_export(
    warehouse: Warehouse, years: Sequence[int], label: str | None = None
) -> list[Release]:
    """Write new releases of the stored report for the given years, without publishing them.

    Entities whose id collides with a lower-level entity go to the ``shadowed_entities`` audit
    table. Raises if the report is corrupt, so its rows never get valid checksums in a new export.
    """
    metadata = {
        year: {"label": label, "report": _get_report_run(warehouse, year)}
        for year in years
    }
    report = warehouse.report.read(years)
    row_counts = warehouse.report.row_counts(years)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.export.stage(report, metadata, row_counts=row_counts),
        lambda: warehouse.audit("shadowed_entities").record(
            shadowed_entities(report), years
        ),
        lambda: warehouse.report.verify(years),
    )[0]


def export_report(
    warehouse: Warehouse, years: Sequence[int], label: str | None = None
) -> None:
    """Publish the stored report for the given years. ``label`` names the run in the manifests."""
    warehouse.export.releases.publish(stage_export(warehouse, years, label))


def read_exported_charts(
    warehouse: Warehouse, years: Sequence[int], ids: Sequence[str] = DEFAULT_ENTITIES
) -> DataFrame:
    """Return chart points for the given entities, reading only the export files containing them."""
    return dashboard_charts(
        with_report_column_names(warehouse.export.read(years, ids)), ids
    )


def resolve_exported_selections(
    warehouse: Warehouse, selections: DataFrame
) -> DataFrame:
    """Resolve saved selections from the export, pruning files by entity id."""
    lookup_keys = selections.select(
        "exam_year", explode("entity_ids").alias("entity_id")
    )
    # Materialize because Spark cannot estimate the size of parsed files to choose a join strategy.
    entities = materialize(
        with_report_column_names(warehouse.export.read_near(lookup_keys)), "entities"
    )
    return resolve_selections(selections, entities)


def find_stale_export_years(warehouse: Warehouse, years: Sequence[int]) -> list[int]:
    """Return the reported years whose export is missing, corrupt or from a different report run."""
    export_metadata = {
        year: warehouse.export.releases.about(year) or {} for year in years
    }
    report_runs = {
        year: run for year in years if (run := _get_report_run(warehouse, year))
    }
    return [
        year
        for year, run in report_runs.items()
        if export_metadata[year].get("report") != run
    ]


def find_corrupt_export_years(warehouse: Warehouse) -> list[int]:
    """Return the years whose current export does not match its manifest. Reads every file."""
    return sorted(warehouse.export.damage(warehouse.export.releases.years()))


def export_status(warehouse: Warehouse) -> DataFrame:
    """Return the status of each exported year as a new reader would see it.

    ``release_label`` and ``oldest_label`` identify the current and the oldest retained release.
    ``entities``, ``present_sum`` and ``mean_sum`` are null for a corrupt year. Each file is read
    once: corrupt files are skipped, so their year's entity count falls below the manifest's.
    """
    export = warehouse.export
    releases = warehouse.export.releases
    retained_releases = {year: releases.kept(year) for year in releases.years()}
    complete_years = [
        year
        for year, history in retained_releases.items()
        if not releases.damage(history[0])
    ]
    expected_count = lookup_by_year(export.entity_counts(complete_years))
    export_df = export.read(complete_years, fields=["prez", "med"], skip_altered=True)
    totals = export_df.groupBy("exam_year").agg(
        count("*").alias("entities"),
        F.sum("prez").alias("present_sum"),
        F.sum("med").cast(MARK_TOTAL_TYPE).alias("mean_sum"),
    )

    def get_label(index: int) -> Column:
        return lookup_by_year(
            {
                year: history[index].about.get("label")
                for year, history in retained_releases.items()
            }
        )

    labels = {
        "release_label": get_label(0).cast("string"),
        "oldest_label": get_label(-1).cast("string"),
    }
    is_intact = zeroifnull("entities") == expected_count
    status = when(is_intact, WHOLE).otherwise(DAMAGED).alias("status")
    years_df = year_table(warehouse.spark, list(retained_releases)).withColumns(labels)
    joined = years_df.join(totals.filter(is_intact), "exam_year", "left")
    return joined.select(
        "exam_year", status, *labels, "entities", "present_sum", "mean_sum"
    )
