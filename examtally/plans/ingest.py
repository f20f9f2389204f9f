"""End-to-end ingestion from source CSV and JSON files into the base tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from examtally.folders import materialize
from examtally.operators.candidates import FILE_ORDER, audit_appeals
from examtally.operators.years import list_years, filter_years
from examtally.plans.load import (
    commit_load,
    raise_if_rejected,
    stage_candidates,
    stage_registry,
)
from examtally.session import run_concurrently
from examtally.sources.candidate_json import (
    parse_candidate_files,
    get_parsed_records,
    get_rejected_files,
    scan_candidate_files,
)
from examtally.sources.hand_kept import (
    scan_code_remaps,
    scan_counties,
    scan_extra_schools,
)
from examtally.sources.raw_tables import RawTables
from examtally.sources.registry_csv import read_registry_files, scan_registry_files
from examtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """The inputs to a load: unparsed files, the county lookup table and the registry patches.

    Files too large for one task are split into chunks and held in the ``*_pieces`` fields.
    """

    registry_files: DataFrame
    candidate_files: DataFrame
    counties: DataFrame
    remaps: DataFrame
    extra_schools: DataFrame
    registry_pieces: DataFrame | None = None
    candidate_pieces: DataFrame | None = None

    @classmethod
    def from_tables(cls, raw: RawTables) -> "Delivery":
        """Create a delivery from files archived as rows of the raw tables."""
        return cls(
            raw.registry_files,
            raw.candidate_files,
            raw.counties,
            raw.remaps,
            raw.extra_schools,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, years: Sequence[int]
    ) -> "Delivery":
        """Create a delivery from ``<root>/<year>`` and the manually maintained CSVs in ``root``."""
        registry_scan = scan_registry_files(spark, root, years)
        files, chunks = zip(registry_scan, scan_candidate_files(spark, root, years))
        patches = scan_code_remaps(spark, root), scan_extra_schools(spark, root)
        return cls(*files, scan_counties(spark, root), *patches, *chunks)

    def entries(self, years: Sequence[int]) -> DataFrame:
        """Parse the registry entries for the given years."""
        chunks = self.registry_pieces and filter_years(self.registry_pieces, years)
        return read_registry_files(
            filter_years(self.registry_files, years), pieces=chunks
        )

    def results(self, years: Sequence[int]) -> DataFrame:
        """Parse the result files for the given years, returning records and rejected files."""
        chunks = self.candidate_pieces and filter_years(self.candidate_pieces, years)
        return parse_candidate_files(
            filter_years(self.candidate_files, years), self.counties, chunks
        )


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int],
    allow_incomplete: bool = False,
) -> dict[int, str]:
    """Replace the given years in both base tables together and return each year's outcome.

    Years without a registry or without results are rejected; see :func:`commit_load`. Files and
    rows that cannot be loaded go to the quarantine tables. Records whose appeal and final marks
    differ are loaded and also written to the ``appeals`` audit table.
    """
    spark = warehouse.spark
    load = warehouse.begin_load()

    def ingest_registry() -> list[int]:
        entries = materialize(delivery.entries(years), "entries")
        patches = (delivery.remaps, delivery.extra_schools)
        return stage_registry(warehouse, load, entries, *patches, years, FILE_ORDER)

    def ingest_candidates() -> None:
        parsed = materialize(delivery.results(years), "records")
        records = get_parsed_records(parsed)
        rejected_files = get_rejected_files(parsed)
        run_concurrently(
            spark,
            lambda: stage_candidates(warehouse, load, records, years, FILE_ORDER),
            lambda: warehouse.quarantine("files").record(rejected_files, years),
            lambda: warehouse.audit("appeals").record(
                audit_appeals(records, FILE_ORDER), years
            ),
        )

    registry_years, _ = run_concurrently(spark, ingest_registry, ingest_candidates)
    return commit_load(warehouse, load, years, registry_years, allow_incomplete)


def ingest(
    delivery: Delivery,
    years: Sequence[int],
    output_dir: str,
    *,
    allow_incomplete: bool = False
) -> Warehouse:
    """Load the given years into ``output_dir``, then raise if any of them was rejected."""
    warehouse = Warehouse(delivery.counties.sparkSession, output_dir)
    raise_if_rejected(load_delivery(warehouse, delivery, years, allow_incomplete))
    return warehouse


def run_read_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry exports into typed rows."""
    return read_registry_files(RawTables(spark, data_dir).registry_files)


def run_read_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the result files into typed rows and quarantine unreadable files."""
    raw = RawTables(spark, data_dir)
    parsed = materialize(
        parse_candidate_files(raw.candidate_files, raw.counties), "records"
    )
    quarantine = Warehouse.temporary(spark).quarantine("files")
    quarantine.record(get_rejected_files(parsed), list_years(raw.candidate_files))
    return get_parsed_records(parsed).drop("fetched_at")


def run_ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files for all years and return the stored schools."""
    delivery = Delivery.from_tables(RawTables(spark, data_dir))
    years = list_years(delivery.registry_files, delivery.candidate_files)
    root = Warehouse.temporary(spark).root
    return ingest(delivery, years, root, allow_incomplete=True).schools.read()
