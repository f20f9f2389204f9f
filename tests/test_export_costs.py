"""Test that publishing and verifying a release reuse the row counts in the manifests.

All data corruption in these tests is synthetic.
"""

import json

import pytest

from examtally import schemas
from examtally.plans.exports import (
    find_corrupt_export_years,
    export_report,
    export_status,
)
from examtally.sources.report_json import ReportExport
from examtally.sources.warehouse import Warehouse
from tests.faults import replace_first_in_file, overwrite
from tests.metering import track_table_reads, with_row_counter
from tests.tables import read_manifest, list_released_files, collect_sorted_rows, table

YEARS = [2023, 2024]
SUMMARY_COLUMNS = ("exam_year", "status", "entities", "present_sum", "mean_sum")
EXPECTED_INTACT_ROWS = [(year, "whole", 2, 3, 7.5) for year in YEARS]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Build a warehouse where each year has an ID shared by two levels and an all-null entity."""
    entities = [
        {"level": 1, "entity_id": "AB:URBAN", "present": 3, "mean": 7.5},
        {"level": 2, "entity_id": "AB:URBAN", "present": 1, "mean": 9},
        {"level": 3, "entity_id": "2"},
    ]
    rows = [{**entity, "exam_year": year} for year in YEARS for entity in entities]
    store = Warehouse(spark, str(tmp_path))
    store.report.replace(table(spark, schemas.REPORT, rows), YEARS)
    return store


def test_export_scans_report_only_to_write_audit_and_verify(
    spark, warehouse, monkeypatch
):
    rows_read = track_table_reads(spark, monkeypatch, "report")
    export_report(warehouse, [*YEARS, 2025])
    assert rows_read.value == 3 * 6


def test_export_status_reads_each_file_once(spark, warehouse, monkeypatch):
    def read_texts_with_counter(*args, read_texts=ReportExport._texts, **kwargs):
        return with_row_counter(read_texts(*args, **kwargs), files_read)

    files_read = spark.sparkContext.accumulator(0)
    export_report(warehouse, YEARS)
    monkeypatch.setattr(ReportExport, "_texts", read_texts_with_counter)
    assert (
        collect_sorted_rows(export_status(warehouse), *SUMMARY_COLUMNS)
        == EXPECTED_INTACT_ROWS
    )
    assert files_read.value == 2


def test_export_counts_report_rows_when_manifest_has_no_row_count(warehouse, tmp_path):
    assert export_status(warehouse).isEmpty()
    legacy_manifest = {**read_manifest(tmp_path / "report", 2024), "about": {}}
    (tmp_path / "report/2024/manifest.json").write_text(json.dumps(legacy_manifest))
    export_report(warehouse, YEARS)
    assert (
        collect_sorted_rows(export_status(warehouse), *SUMMARY_COLUMNS)
        == EXPECTED_INTACT_ROWS
    )


@pytest.mark.parametrize(
    "harm", ["lost", "altered", "no_json", "unreadable", "manifest"]
)
def test_corruption_flags_only_the_affected_year(warehouse, tmp_path, harm):
    export = warehouse.export
    metadata_by_year = {year: {} for year in YEARS}
    export.releases.publish(
        export.stage(warehouse.report.read(), metadata_by_year, entities_per_file=1)
    )
    file, _ = list_released_files(tmp_path / "export", 2024)
    fault_injectors = {
        "lost": file.unlink,
        "altered": lambda: replace_first_in_file(file, '"nivel"', '"level"'),
        "no_json": lambda: overwrite(file, file.read_bytes()[::-1]),
        "unreadable": lambda: file.write_bytes(file.read_bytes()[::-1]),
        "manifest": lambda: (tmp_path / "export/2024/manifest.json").write_text("{"),
    }
    fault_injectors[harm]()
    expected = [EXPECTED_INTACT_ROWS[0], (2024, "damaged", None, None, None)]
    assert collect_sorted_rows(export_status(warehouse), *SUMMARY_COLUMNS) == expected
    assert find_corrupt_export_years(warehouse) == [2024]
