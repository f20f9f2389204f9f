"""Stored tables: replacing years, upserting keys, the JSON export and the work area."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from examtally.errors import EmptyDeliveryError
from examtally.folders import (
    CHECKPOINT_SETTING,
    list_names,
    materialize,
    allocate_temp_folder,
    write_marker,
)
from examtally.operators.entities import addressable_entities
from examtally.plans.exports import export_report
from examtally.plans.reporting import create_report_warehouse
from examtally.session import run_concurrently
from examtally.sources.commit_log import CommitLog
from examtally.sources.findings import FindingsStore
from examtally.sources.keyed_table import KeyedTable
from examtally.sources.report_json import (
    scan_report_json,
    with_report_column_names,
    write_report_json,
)
from examtally.sources.year_table import YearTable
from tests.comparing import assert_same_rows
from tests.faults import FAULT_MESSAGE, inject_task_failure
from tests.tables import list_files, list_released_files, collect_sorted_rows, table

PLACES_SCHEMA = "exam_year int, county string"
STOCK_SCHEMA = "item string, amount int, stamp int"


@pytest.fixture
def places(spark, tmp_path):
    stored = YearTable(spark, str(tmp_path), PLACES_SCHEMA)
    stored.replace(
        table(spark, PLACES_SCHEMA, [(2023, "AB"), (2024, "AB"), (2024, "B")]),
        [2023, 2024],
    )
    return stored


@pytest.fixture
def stock(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["item"], deleted_when="amount = 0"
    )


@pytest.fixture(scope="module")
def reported(dirty):
    return create_report_warehouse(dirty)


def test_replacing_a_year_does_not_rewrite_the_others(spark, places, tmp_path):
    untouched = list_files(tmp_path / "exam_year=2023")
    places.replace(table(spark, PLACES_SCHEMA, [(2023, "XX"), (2024, "MS")]), [2024])
    assert collect_sorted_rows(places.read()) == [(2023, "AB"), (2024, "MS")]
    assert list_files(tmp_path / "exam_year=2023") == untouched


def test_findings_come_from_the_last_run_that_covered_a_year(spark, tmp_path):
    findings = FindingsStore(spark, str(tmp_path))
    assert findings.read().isEmpty()
    years = [2022, 2023, 2024]
    findings.record(table(spark, PLACES_SCHEMA, [(year, "B") for year in years]), years)
    first_run = list_files(tmp_path)
    findings.record(table(spark, PLACES_SCHEMA, [(2023, "MS")]), [2023, 2024])
    assert collect_sorted_rows(findings.read()) == [(2022, "B"), (2023, "MS")]
    assert first_run < list_files(tmp_path)


def test_an_empty_delivery_is_refused(spark, places, tmp_path):
    before = list_files(tmp_path)
    with pytest.raises(EmptyDeliveryError):
        places.replace(table(spark, PLACES_SCHEMA, [(2023, "MS")]), [2024])
    assert list_files(tmp_path) == before


def test_a_failed_write_leaves_the_old_year(spark, places):
    before = collect_sorted_rows(places.read())
    rows = table(spark, PLACES_SCHEMA, [(2024, "MS"), (2024, "TM")])
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        places.replace(inject_task_failure(rows, col("county") == "TM"), [2024])
    assert collect_sorted_rows(places.read()) == before


def test_upserts_insert_replace_and_delete(spark, stock):
    assert collect_sorted_rows(stock.read()) == []
    stock.upsert(table(spark, STOCK_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), 0)
    stock.upsert(table(spark, STOCK_SCHEMA, [("a", 0), ("b", 5), ("d", 4)]), 1)
    assert collect_sorted_rows(stock.read(), "item", "amount") == [
        ("b", 5),
        ("c", 3),
        ("d", 4),
    ]
    earlier = stock.lookup(
        table(spark, STOCK_SCHEMA, [("a",), ("a",), ("d",)]), before=1
    )
    assert collect_sorted_rows(earlier, "item", "amount") == [("a", 1)]


def test_a_version_counts_once_and_only_when_complete(spark, stock):
    rows = table(spark, STOCK_SCHEMA, [("a", 1), ("b", 2)])
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        stock.upsert(inject_task_failure(rows, col("item") == "b"), 0)
    assert (stock.next_version(), collect_sorted_rows(stock.read())) == (0, [])
    stock.upsert(rows, 0)
    stock.upsert(table(spark, STOCK_SCHEMA, [("a", 9)]), 0)
    assert collect_sorted_rows(stock.read(), "item", "amount") == [("a", 1), ("b", 2)]


def test_folding_shortens_reads_and_keeps_the_newest_rows(spark, stock):
    stock = replace(stock, newest_by=["stamp"], fold_every=2)
    for version, stamp in enumerate([1, 7, 3, 2, 5]):
        stock.upsert(
            table(spark, STOCK_SCHEMA, [("a", version + 1, stamp)]).coalesce(1), version
        )
    assert collect_sorted_rows(stock.read()) == [("a", 2, 7)]
    assert len(stock.read().inputFiles()) == 2
    assert collect_sorted_rows(stock.read(before=1)) == [("a", 1, 1)]


def test_folding_keeps_deletions_and_never_rewrites_the_snapshot(spark, stock):
    stock = replace(stock, fold_every=2)
    stock.replace(table(spark, STOCK_SCHEMA, [(item, 1) for item in "abcde"]), 0)
    snapshot = set(stock.read().inputFiles())
    for version, item in enumerate("abcd", 1):
        stock.upsert(table(spark, STOCK_SCHEMA, [(item, 0)]), version)
    assert collect_sorted_rows(stock.read(), "item") == [("e",)]
    assert snapshot < set(stock.read().inputFiles())


def test_a_folded_log_still_shows_every_earlier_state(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "number int", fold_every=2)
    for version in range(6):
        log.append(table(spark, "number int", [(version,)]), version)
    for version in range(7):
        assert collect_sorted_rows(log.read(before=version)) == [
            (number,) for number in range(version)
        ]


def test_a_large_year_is_exported_as_many_complete_objects(
    spark, dirty, reported, tmp_path
):
    report = reported.report.read()
    write_report_json(report, str(tmp_path), dirty.years, entities_per_file=10)
    files = list_released_files(tmp_path, 2024)
    objects = [json.loads(file.read_text(encoding="utf-8")) for file in files]
    keys = [key for each in objects for key in each]
    assert len(objects) > 3 and len(keys) == len(set(keys))

    restored = with_report_column_names(
        scan_report_json(spark, str(tmp_path), dirty.years)
    )
    assert_same_rows(restored.select(*report.columns), addressable_entities(report))

    write_report_json(report.filter("level = 0"), str(tmp_path), [2024])
    assert set(
        collect_sorted_rows(scan_report_json(spark, str(tmp_path), [2024]), "nivel")
    ) == {(0,)}


def test_the_export_can_be_json_lines(spark, dirty, reported, tmp_path):
    report = reported.report.read()
    write_report_json(report, str(tmp_path), dirty.years, keyed=False)
    restored = with_report_column_names(
        scan_report_json(spark, str(tmp_path), dirty.years)
    )
    assert_same_rows(restored.select(*report.columns), addressable_entities(report))


def test_a_damaged_export_fails_its_reader(spark, reported, tmp_path):
    write_report_json(reported.report.read(), str(tmp_path), [2024])
    (file,) = list_released_files(tmp_path, 2024)
    # Made up: an export that was cut off while being copied, into a file of the right size.
    file.write_text('{"RO": {"prez": 1'.ljust(file.stat().st_size))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_report_json(spark, str(tmp_path), [2024]).collect()


def test_entities_left_out_of_the_export_are_listed(spark, dirty, reported):
    export_report(reported, dirty.years)
    left_out = reported.audit("shadowed_entities").read()
    assert (1, "RO", 0) in collect_sorted_rows(
        left_out, "level", "entity_id", "hidden_by_level"
    )
    exported = scan_report_json(spark, reported.export_path, dirty.years)
    assert exported.count() + left_out.count() == reported.report.read().count()


def test_listing_copes_with_awkward_names(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = ["[x]", "c, d", "ş"]
    assert list_names(spark, str(folder)) == []
    folder.mkdir()
    assert list_names(spark, str(folder)) == []
    for name in names:
        write_marker(spark, f"{folder}/{name}")
    assert list_names(spark, f"{folder}/") == names


def test_intermediate_tables_are_files_in_the_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert f"{spark.conf.get(CHECKPOINT_SETTING, '')}/examtally-numbers-" in file


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        allocate_temp_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
