"""Tests for merges and refreshes with batched, replayed or interrupted updates and missing years."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from examtally import schemas
from examtally.plain_sql import expand, plain_sql
from examtally.plans import refresh
from examtally.plans.exam_data import ExamData
from examtally.plans.load import load_tables, create_loaded_warehouse
from examtally.plans.merge import ResultStore
from examtally.plans.refresh import refresh_report, refresh_tables
from examtally.plans.reporting import build_report
from examtally.sources import releases
from examtally.sources.commit_log import BUCKETS_SETTING, partition_by_bucket
from examtally.sources.keyed_table import KeyedTable
from examtally.sources.report_json import scan_report_json
from tests.comparing import assert_matches_full_rebuild, assert_same_rows, run_sql
from tests.faults import FAULT_MESSAGE, stop
from tests.tables import (
    list_files,
    list_released_files,
    collect_sorted_rows,
    table,
    write_raw_tables,
)


def test_merge_handles_split_out_of_order_and_replayed_batches(spark, dirty, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.store_base(dirty.records)
    base_files = list_files(tmp_path)
    store.merge(
        dirty.updates.filter("change_kind <=> 'withdrawal' OR update_id > 3000")
    )
    store.merge(dirty.updates.filter("update_id < 4000"))
    assert store.merge(dirty.updates).isEmpty()

    assert_same_rows(
        store.current(), run_sql(plain_sql("merge_result_updates"), dirty.data_dir)
    )
    assert base_files <= list_files(tmp_path)
    assert not any(
        "exam_year=2022" in name for name in list_files(tmp_path) - base_files
    )
    null_key_df = dirty.updates.filter("candidate_id IS NULL").distinct()
    assert_same_rows(store.rejected_updates.read().drop("reason"), null_key_df)


def test_base_data_can_arrive_after_other_years_and_its_own_updates(
    spark, dirty, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    store.store_base(dirty.records.filter("exam_year < 2024"))
    store.merge(dirty.updates)
    store.store_base(dirty.records)
    assert_same_rows(
        store.current(), run_sql(plain_sql("merge_result_updates"), dirty.data_dir)
    )
    files_before_rerun = list_files(tmp_path)
    store.store_base(dirty.records)
    assert list_files(tmp_path) == files_before_rerun


def test_single_update_scans_one_bucket_and_does_not_shuffle_base(
    spark, dirty, tmp_path, plan_of
):
    store = ResultStore(spark, str(tmp_path))
    store.store_base(dirty.records)
    base_df = store.lists.read().filter("exam_year = 2024")
    update_df = table(
        spark, schemas.RESULT_UPDATES, [{"candidate_id": base_df.first().candidate_id}]
    )

    scanned_df = store.lists.read_near(update_df)
    assert scanned_df.select(input_file_name()).distinct().count() == 1
    assert scanned_df.count() < base_df.count() / 8

    store.merge(update_df)
    current_df = store.current()
    assert current_df.filter("action = 'updated'").count() == 1
    assert not re.search("hashpartitioning|Sort", plan_of(current_df))


def test_higher_bucket_count_reduces_rows_scanned(spark, tmp_path, configure):
    configure(BUCKETS_SETTING, "64")
    candidates = [{"candidate_id": f"C{i}"} for i in range(3200)]
    updates_df = table(spark, schemas.RESULT_UPDATES, candidates)
    store = ResultStore(spark, str(tmp_path))
    store.store_lists(updates_df, [2024])
    assert (
        0
        < store.lists.read_near(updates_df.filter("candidate_id = 'C7'")).count()
        < 3200 / 32
    )

    configure(BUCKETS_SETTING, "0")
    with pytest.raises(ValueError, match=BUCKETS_SETTING):
        ResultStore(spark, str(tmp_path))


def test_keyed_table_handles_bucket_count_change_without_shuffling_base(
    spark, tmp_path, configure, plan_of
):
    def open_table(num_buckets: int) -> KeyedTable:
        configure(BUCKETS_SETTING, str(num_buckets))
        schema = "item bigint, amount int"
        partitions = partition_by_bucket(spark, "item")
        return KeyedTable(spark, str(tmp_path), schema, ["item"], partitions=partitions)

    open_table(4).replace(spark.range(100).selectExpr("id AS item", "1 AS amount"), 0)
    open_table(8).upsert(spark.range(7, 8).selectExpr("id AS item", "2 AS amount"), 1)
    matched_df = open_table(8).lookup(spark.range(6, 8).toDF("item"))
    assert collect_sorted_rows(matched_df) == [(6, 1), (7, 2)]
    assert "hashpartitioning" not in plan_of(open_table(8).read())


@pytest.fixture
def town(spark, tmp_path):
    """Return two years of exam data, each with three schools, two of which have a candidate."""
    schools = [
        {"exam_year": year, "school_id": school_id, "locality": locality, "area": area}
        for year in (2023, 2024)
        for school_id, locality, area in (
            (1, "X", "URBAN"),
            (2, "X", "RURAL"),
            (3, "Y", "URBAN"),
        )
    ]
    results = [
        {
            "exam_year": year,
            "candidate_id": candidate_id,
            "county": county,
            "school_id": school_id,
            "mev": 8,
        }
        for year in (2023, 2024)
        for candidate_id, county, school_id in (("C1", "B", 1), ("C2", "AB", 3))
    ]
    data_dir = write_raw_tables(
        tmp_path, candidate_results=results, school_registry=schools
    )
    return ExamData(spark, data_dir)


SCHOOL_TRANSFER = {"candidate_id": "C1", "county": "B", "school_id": 2, "mev": 8}


def test_refresh_recomputes_only_affected_entities_and_is_idempotent(
    spark, town, monkeypatch
):
    def summarize_spy(*args, summarize_entities=refresh.summarize_entities):
        entities_df = summarize_entities(*args)
        recomputed_ids.extend(collect_sorted_rows(entities_df, "entity_id"))
        return entities_df

    recomputed_ids = []
    warehouse = create_loaded_warehouse(town)
    monkeypatch.setattr(refresh, "summarize_entities", summarize_spy)
    build_report(warehouse, town.counties, town.years)
    report_path = warehouse.report.path.removeprefix("file:")
    other_year_files = {
        name for name in list_files(report_path) if "exam_year=2023" in name
    }
    invalid_updates = [{"candidate_id": None}, {**SCHOOL_TRANSFER, "exam_year": 2025}]
    updates_df = table(
        spark, schemas.RESULT_UPDATES, [SCHOOL_TRANSFER, *invalid_updates]
    )
    refresh_args = warehouse, updates_df, town.counties, [2023, 2024, 2025]

    assert collect_sorted_rows(
        refresh_report(*refresh_args), "entity_id", "change"
    ) == [
        ("1", "removed"),
        ("2", "added"),
        ("B:RURAL", "added"),
        ("B:URBAN", "removed"),
        ("B:X", "changed"),
        ("RO:RURAL", "changed"),
        ("RO:URBAN", "changed"),
    ]
    affected_ids = ["2", "B", "B:RURAL", "B:X", "RO", "RO:RURAL", "RO:URBAN"]
    assert recomputed_ids == list(zip(affected_ids))
    quarantined_df = warehouse.quarantine("updates").read()
    assert collect_sorted_rows(quarantined_df, "exam_year", "reason") == [
        (2024, "null_key"),
        (2025, "no_base"),
    ]

    refreshed_files = list_files(report_path)
    assert refresh_report(*refresh_args).isEmpty()
    assert other_year_files < refreshed_files == list_files(report_path)


def test_reload_discards_updates_for_reloaded_year(spark, town):
    warehouse = create_loaded_warehouse(town)
    refresh_report(
        warehouse,
        table(spark, schemas.RESULT_UPDATES, [SCHOOL_TRANSFER]),
        town.counties,
        [2024],
    )
    load_tables(warehouse, town, [2024])
    withdrawal = {"candidate_id": "C2", "change_kind": "withdrawal"}
    updates_df = table(spark, schemas.RESULT_UPDATES, [withdrawal])
    refresh_report(warehouse, updates_df, town.counties, [2024])
    assert collect_sorted_rows(
        warehouse.report.read([2024]).filter("level = 3"), "entity_id"
    ) == [("1",)]


def test_batched_and_interrupted_refreshes_match_full_rebuild(
    spark, dirty, monkeypatch
):
    warehouse = create_loaded_warehouse(dirty)
    build_report(warehouse, dirty.counties, dirty.years)

    def apply_updates(condition: str) -> None:
        refresh_report(
            warehouse, dirty.updates.filter(condition), dirty.counties, [2024]
        )

    apply_updates("update_id % 3 = 0")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(refresh, "export_report", stop)
        apply_updates("update_id % 3 = 1")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(releases, "swap_text", stop)
        apply_updates("update_id % 3 = 2")
    apply_updates("update_id % 6 = 2")

    query = "SELECT * EXCLUDE (change) FROM {{refresh_report_after_updates}}"
    expected = run_sql(expand(f"{query} WHERE exam_year = 2024"), dirty.data_dir)
    assert_same_rows(warehouse.report.read([2024]), expected)
    exported_df = scan_report_json(spark, warehouse.export_path, [2024]).filter(
        "nivel = 3"
    )
    stored_df = warehouse.report.read([2024]).filter("level = 3")
    assert collect_sorted_rows(exported_df, "entity_id", "med") == collect_sorted_rows(
        stored_df, "entity_id", "mean"
    )
    assert_matches_full_rebuild(warehouse, dirty.data_dir, 2024)


@pytest.mark.parametrize("lost", ["file", "manifest"])
def test_refresh_rebuilds_report_with_missing_file_or_manifest(spark, town, lost):
    warehouse = create_loaded_warehouse(town)
    refresh_tables(
        warehouse,
        table(spark, schemas.RESULT_UPDATES, [SCHOOL_TRANSFER]),
        town.counties,
        [2024],
    )
    report_path = Path(warehouse.report.path.removeprefix("file:"))
    if lost == "file":
        list_released_files(report_path, 2024)[0].unlink()
    else:
        shutil.rmtree(report_path / "2024")

    appeal_df = table(
        spark, schemas.RESULT_UPDATES, [{**SCHOOL_TRANSFER, "update_id": 2, "mev": 9}]
    )
    refresh_tables(warehouse, appeal_df, town.counties, [2024])
    schools_df = warehouse.report.read([2024]).filter("level = 3")
    assert collect_sorted_rows(schools_df, "entity_id", "mean") == [("2", 9), ("3", 8)]
    assert collect_sorted_rows(
        warehouse.schools.read([2024]), "school_id", "present"
    ) == [(2, 1), (3, 1)]
    columns = ("entity_id", "present", "absent", "mean", "n50", "p90")
    upper_levels_df = warehouse.report.read([2024]).filter("level <= 1")
    assert collect_sorted_rows(
        warehouse.county_report.read(), *columns
    ) == collect_sorted_rows(upper_levels_df, *columns)


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and count the rows its Parquet scans output. The plan must not shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_rows_scanned_for_100_updates_stay_stable_as_state_grows_10x(spark, tmp_path):
    def make_candidates(count: int):
        keys_df = spark.range(count).selectExpr(
            "2024 AS exam_year", "'C' || id AS candidate_id"
        )
        return keys_df.unionByName(
            table(spark, schemas.RESULT, []), allowMissingColumns=True
        )

    scanned_counts = []
    for size in (100_000, 1_000_000):
        store = ResultStore(spark, str(tmp_path / str(size)))
        store.store_lists(make_candidates(size), [2024])
        scanned_df = store.lists.read_near(make_candidates(100))
        assert {*collect_sorted_rows(scanned_df, "candidate_id")} >= {
            *collect_sorted_rows(make_candidates(100), "candidate_id")
        }
        scanned_counts.append(count_scanned_rows(scanned_df))
    assert (
        scanned_counts[1] <= 100 * 128 and scanned_counts[1] < 1.3 * scanned_counts[0]
    )


def test_merge_can_look_up_candidates_in_external_base_data(spark, town, tmp_path):
    store = ResultStore(spark, str(tmp_path / "merged"))
    revised_df = store.merge(
        table(spark, schemas.RESULT_UPDATES, [SCHOOL_TRANSFER]), lists=town.records
    )
    assert collect_sorted_rows(revised_df, "school_id", "replaced.school_id") == [
        (2, 1)
    ]
    assert not store.lists.years()
