"""Resumable pipeline from delivered files to the published report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from examtally.folders import list_names, write_marker
from examtally.operators.years import list_years
from examtally.plans.exports import export_report
from examtally.plans.ingest import Delivery, load_delivery
from examtally.plans.load import LOADED, raise_if_rejected
from examtally.plans.reporting import build_report
from examtally.sources.raw_tables import RawTables
from examtally.sources.warehouse import Warehouse


def publish(
    delivery: Delivery,
    years: Sequence[int],
    output_dir: str,
    run_id: str,
    *,
    allow_incomplete: bool = False,
) -> Warehouse:
    """Run the load, report and export stages for the given years, writing to ``output_dir``.

    Each stage overwrites whole years, then writes a marker per year under ``runs/<run_id>``.
    Rerunning with the same ``run_id`` resumes from those markers; a new delivery needs a new
    ``run_id``. Readers see a year's previous export until the new one is complete. Years rejected
    by the load are left unchanged and raise an error after the other years are published.
    """
    spark = delivery.counties.sparkSession
    warehouse = Warehouse(spark, output_dir)
    outcomes = dict.fromkeys(years, LOADED)

    def run_load(pending: Sequence[int]) -> None:
        outcomes.update(load_delivery(warehouse, delivery, pending, allow_incomplete))

    def filter_accepted(stage_years: Sequence[int]) -> list[int]:
        return [year for year in stage_years if outcomes[year] == LOADED]

    stages = {
        "load": run_load,
        "report": lambda pending: build_report(warehouse, delivery.counties, pending),
        "export": lambda pending: export_report(warehouse, pending, run_id),
    }
    for stage_name, run_stage in stages.items():
        marker_dir = f"{output_dir}/runs/{run_id}/{stage_name}"
        completed = list_names(spark, marker_dir)
        pending = filter_accepted(
            [year for year in years if str(year) not in completed]
        )
        if pending:
            run_stage(pending)
        for year in filter_accepted(pending):
            write_marker(spark, f"{marker_dir}/{year}")
    raise_if_rejected(outcomes)
    return warehouse


def run_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every year that has result files and return the stored report."""
    delivery = Delivery.from_tables(RawTables(spark, data_dir))
    years = list_years(delivery.candidate_files)
    root = Warehouse.temporary(spark).root
    return publish(delivery, years, root, "first", allow_incomplete=True).report.read(
        years
    )
