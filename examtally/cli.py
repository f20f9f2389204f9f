"""Command-line interface."""

import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from examtally.analysis.estimates import update_distinct_counts
from examtally.catalog import discover_queries
from examtally.domain import DEFAULT_ENTITIES
from examtally.models.absence import predict_absence
from examtally.models.appeal_gain import predict_appeal_gain
from examtally.models.linkage import link_recoded_schools
from examtally.models.profiles import cluster_school_profiles
from examtally.plans.audit import (
    audit_published,
    get_audit_failures,
    republish_failed_outputs,
)
from examtally.plans.backfill import backfill_patches
from examtally.plans.county_load import CountyStore, partition_by_county
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import (
    export_report,
    export_status,
    read_exported_charts,
    resolve_exported_selections,
)
from examtally.plans.extracts import extract_scope, store_area_tags
from examtally.plans.ingest import Delivery, ingest
from examtally.plans.load import load_tables
from examtally.plans.merge import build_merged_results
from examtally.plans.publish import publish
from examtally.plans.refresh import refresh_report
from examtally.plans.reporting import (
    build_county_report,
    build_report,
    rebuild_outdated,
)
from examtally.plans.strict_load import load_years_strictly
from examtally.plans.versions import (
    build_export_errata,
    kept_loads,
    get_report_versions,
    restore_load,
)
from examtally.registry.history import SchoolHistory
from examtally.session import get_session
from examtally.sources.hand_kept import (
    scan_code_remaps,
    scan_counties,
    scan_extra_schools,
)
from examtally.sources.warehouse import Warehouse
from examtally.streaming import monitors, results, totals

STREAMING_JOBS = {
    "candidate-files": results.CandidateFileLoader,
    "latest-results": results.LatestResults,
    "county-statistics": totals.CountyStatistics,
    "school-attendance": totals.SchoolAttendance,
    "hourly-publications": monitors.HourlyPublications,
    "result-alerts": monitors.ResultAlerts,
    "appeal-turnaround": monitors.AppealTurnaround,
}

MODELS = {
    "absence": lambda data, path: predict_absence(data.records, data.entries, path),
    "appeal-gain": lambda data, path: predict_appeal_gain(data.records, path),
    "links": lambda data, path: link_recoded_schools(
        data.entries, data.remaps, data.records, path
    ),
    "school-types": lambda data, path: cluster_school_profiles(data.grades, path),
}

_ARGUMENTS = {
    "name": {"help": "the query's name; see the command 'queries'"},
    "job": {"choices": list(STREAMING_JOBS)},
    "model": {"choices": list(MODELS)},
    "--model-dir": {
        "required": True,
        "help": "new folder in which to keep the fitted model",
    },
    "--source": {
        "required": True,
        "help": "folder with one folder of delivered files per year",
    },
    "--output": {"required": True, "help": "folder of the stored tables"},
    "--data": {"required": True, "help": "folder of the raw Parquet tables"},
    "--landing": {
        "required": True,
        "help": "folder in which Parquet files of the feed arrive",
    },
    "--years": {"required": True, "type": int, "nargs": "+", "metavar": "YEAR"},
    "--year": {"required": True, "type": int},
    "--allow-incomplete": {
        "action": "store_true",
        "help": "load a new year even if its registry or all its results are missing",
    },
    "--run-id": {"help": "give the id of a stopped run to finish it"},
    "--run-no": {
        "required": True,
        "type": int,
        "help": "labels this run's counties in the ledger",
    },
    "--counties-in": {
        "help": "folder whose counties.csv or .parquet replaces the built-in list"
    },
    "--patches": {
        "required": True,
        "help": "folder with code_remaps.csv and extra_schools.csv",
    },
    "--load": {
        "required": True,
        "type": int,
        "help": "a number from the command 'loads'",
    },
    "--label": {"help": "names this run in the manifests of the export"},
    "--recompute": {
        "action": "store_true",
        "help": "also compute all reports anew, and replace the years that differ",
    },
    "--keep": {
        "type": int,
        "help": "how many versions each year should keep; by default all",
    },
    "--county": {"help": "county code"},
    "--area": {"help": "URBAN or RURAL"},
    "--entities": {"nargs": "+", "default": DEFAULT_ENTITIES, "metavar": "ID"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "take a backlog in batches of this many files",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of previewing it"
    },
}


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Load delivered files, build the main report and export it."""
    run_id = options.run_id or uuid.uuid4().hex
    print(f"run id: {run_id}", flush=True)
    delivery = Delivery.from_folder(spark, options.source, options.years)
    allow_incomplete = options.allow_incomplete
    publish(
        delivery,
        options.years,
        options.output,
        run_id,
        allow_incomplete=allow_incomplete,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load delivered files into the schools and candidates tables."""
    delivery = Delivery.from_folder(spark, options.source, options.years)
    ingest(
        delivery,
        options.years,
        options.output,
        allow_incomplete=options.allow_incomplete,
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load raw tables into the schools and candidates tables."""
    data = ExamData(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    load_tables(
        warehouse, data, options.years, allow_incomplete=options.allow_incomplete
    )


def _load_strict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load only the years whose raw tables have no null or duplicate keys."""
    data = ExamData(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    return load_years_strictly(warehouse, data.records, data.entries, data.patched)


def _load_counties(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load candidates for the counties that earlier runs have not committed."""
    store = CountyStore(spark, options.output)
    store.load(
        partition_by_county(ExamData(spark, options.data).candidates), options.run_no
    )
    return store.ledger()


def _merge_updates(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the update feed into a result store, first loading any missing year's results."""
    return build_merged_results(ExamData(spark, options.data), options.output)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the update feed to the tables, both reports and the export, and list the changes."""
    data = ExamData(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    return refresh_report(warehouse, data.updates, data.counties, options.years)


def _build_report(spark: SparkSession, options: Namespace) -> None:
    """Build the main report from the stored tables."""
    counties = scan_counties(spark, options.counties_in)
    build_report(Warehouse(spark, options.output), counties, options.years)


def _build_county_report(spark: SparkSession, options: Namespace) -> None:
    """Build the county report from the stored tables."""
    counties = scan_counties(spark, options.counties_in)
    build_county_report(Warehouse(spark, options.output), counties, options.years)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the stored main report as JSON for the dashboard."""
    export_report(Warehouse(spark, options.output), options.years, options.label)


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill the loaded years with late registry patches and list the impact on each entity."""
    patches = scan_code_remaps(spark, options.patches), scan_extra_schools(
        spark, options.patches
    )
    counties = scan_counties(spark, options.counties_in)
    return backfill_patches(Warehouse(spark, options.output), *patches, counties)


def _list_releases(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the integrity status of each exported year."""
    return export_status(Warehouse(spark, options.output)).orderBy("exam_year")


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Republish only the reports and exports that are corrupt or stale."""
    warehouse = Warehouse(spark, options.output)
    counties = scan_counties(spark, options.counties_in)
    rebuild_outdated(warehouse, counties, warehouse.loaded_years(), options.label)
    if options.recompute:
        republish_failed_outputs(
            warehouse, counties, warehouse.loaded_years(), options.label
        )


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the published rows that differ from a full rebuild, without modifying any data."""
    counties = scan_counties(spark, options.counties_in)
    return get_audit_failures(
        audit_published(Warehouse(spark, options.output), counties, options.years)
    )


def _diff_releases(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the exported metrics that changed since the previous release for the given years."""
    return build_export_errata(Warehouse(spark, options.output).export, options.years)


def _roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back a year's dashboard export to the previous release."""
    restored = Warehouse(spark, options.output).export.roll_back(options.year)
    print(f"{options.year} is now served from {restored.folder}")


def _loads(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the retained loads that each year can be restored to."""
    return kept_loads(Warehouse(spark, options.output))


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a year to an earlier load and republish its reports and export."""
    counties = scan_counties(spark, options.counties_in)
    restore_load(Warehouse(spark, options.output), options.year, options.load, counties)


def _show_versions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the given entities' metrics in every retained release of the main report."""
    versions = get_report_versions(Warehouse(spark, options.output).report)
    return versions.filter(versions.entity_id.isin(list(options.entities)))


def _list_unreferenced_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the folders no retained load or release references, one per line. Nothing is deleted."""
    for folder in Warehouse(spark, options.output, options.keep).surplus():
        print(folder)


def _tag_areas(spark: SparkSession, options: Namespace) -> None:
    """Tag candidates with their urban or rural area and store the result."""
    store_area_tags(Warehouse(spark, options.output), options.years)


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """List one year's tagged candidates, filtered by county, area or both."""
    warehouse = Warehouse(spark, options.output)
    return extract_scope(warehouse, options.year, options.county, options.area)


def _build_charts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute the dashboard's chart points from the exported report."""
    return read_exported_charts(
        Warehouse(spark, options.output), options.years, options.entities
    )


def _evaluate_selections(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate users' saved selections against the exported report."""
    selections = ExamData(spark, options.data).selections
    return resolve_exported_selections(Warehouse(spark, options.output), selections)


def _update_school_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the given years' registries into the school history table."""
    history = SchoolHistory(spark, f"{options.output}/school_history")
    patched = ExamData(spark, options.data).patched
    for year in options.years:
        history.merge_year(patched, year)
    return history.read()


def _count_distinct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the given years' sketches, then estimate distinct candidates and schools from all sketches."""
    records = ExamData(spark, options.data).records
    return update_distinct_counts(
        records, options.years, f"{options.output}/count_summaries"
    )


def _fit_model(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit a model on the raw tables, save it and apply it."""
    return MODELS[options.model](ExamData(spark, options.data), options.model_dir)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over the raw tables."""
    return discover_queries()[options.name](spark, options.data)


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since its last run."""
    job = STREAMING_JOBS[options.job].over(
        ExamData(spark, options.data), options.output
    )
    input_stream = job.watch(options.landing, options.files_per_batch)
    job.start(input_stream, options.every).awaitTermination()
    return job.result()


_COMMANDS = {
    "publish": (
        _publish,
        ["--source", "--output", "--years", "--run-id", "--allow-incomplete"],
    ),
    "ingest": (_ingest, ["--source", "--output", "--years", "--allow-incomplete"]),
    "load": (_load, ["--data", "--output", "--years", "--allow-incomplete"]),
    "load-strictly": (_load_strict, ["--data", "--output", "--save"]),
    "load-counties": (_load_counties, ["--data", "--output", "--run-no", "--save"]),
    "merge": (_merge_updates, ["--data", "--output", "--save"]),
    "refresh": (_refresh, ["--data", "--output", "--years", "--save"]),
    "report": (_build_report, ["--output", "--years", "--counties-in"]),
    "county-report": (_build_county_report, ["--output", "--years", "--counties-in"]),
    "export": (_export, ["--output", "--years", "--label"]),
    "backfill": (_backfill, ["--patches", "--output", "--counties-in", "--save"]),
    "releases": (_list_releases, ["--output", "--save"]),
    "audit": (_audit, ["--output", "--years", "--counties-in", "--save"]),
    "repair": (_repair, ["--output", "--counties-in", "--label", "--recompute"]),
    "errata": (_diff_releases, ["--output", "--years", "--save"]),
    "roll-back": (_roll_back, ["--output", "--year"]),
    "loads": (_loads, ["--output", "--save"]),
    "restore": (_restore, ["--output", "--year", "--load", "--counties-in"]),
    "versions": (_show_versions, ["--output", "--entities", "--save"]),
    "surplus": (_list_unreferenced_folders, ["--output", "--keep"]),
    "tag-areas": (_tag_areas, ["--output", "--years"]),
    "extract": (_extract, ["--output", "--year", "--county", "--area", "--save"]),
    "charts": (_build_charts, ["--output", "--years", "--entities", "--save"]),
    "selections": (_evaluate_selections, ["--data", "--output", "--save"]),
    "history": (_update_school_history, ["--data", "--output", "--years", "--save"]),
    "count-distinct": (_count_distinct, ["--data", "--output", "--years", "--save"]),
    "fit": (_fit_model, ["model", "--data", "--model-dir", "--save"]),
    "query": (_run_query, ["name", "--data", "--save"]),
    "stream": (
        _run_stream,
        [
            "job",
            "--data",
            "--landing",
            "--output",
            "--every",
            "--files-per-batch",
            "--save",
        ],
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="examtally", description="Load and report exam results."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return
    if options.command == "query" and options.name not in discover_queries():
        parser.error(f"there is no query named {options.name!r}")

    result = options.handler(get_session(), options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(truncate=40)
