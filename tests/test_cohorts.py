"""Test that reports size their tasks from counts stored at load time, without an extra candidate scan."""

import pytest

from examtally.domain import SCHOOL_KEY
from examtally.operators.reports import profile_grades, school_grades
from examtally.operators.schools import cohort_sizes
from examtally.plans.exam_data import ExamData
from examtally.plans.load import load_tables
from examtally.plans.refresh import refresh_tables
from examtally.plans.reporting import build_report
from examtally.sources.warehouse import Warehouse, write_tables
from tests.comparing import assert_matches_full_rebuild
from tests.metering import track_table_reads
from tests.tables import collect_sorted_rows, write_raw_tables

UNKNOWN = 99


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> ExamData:
    """1,000 made-up candidates, a fifth each in an unknown school and in none, and bad records."""
    results = [
        {
            "candidate_id": f"C{n}",
            "county": ["AB", "B", None][n % 3],
            "school_id": {0: UNKNOWN, 1: None}.get(n % 5, n % 50),
            "mev": [8, 6.5, -1, None][n % 4],
        }
        for n in range(1000)
    ]
    appeal = {**results[12], "update_id": 1, "mev": 9}
    updates = [
        appeal,
        appeal,
        {**results[0], "school_id": 2},
        {**results[4], "school_id": None, "county": None},
        {**results[8], "change_kind": "withdrawal"},
        {"school_id": 2, "mev": 9},
    ]
    tables = {
        "result_updates": updates,
        "candidate_results": [*results, *results[:5], {"school_id": 2, "mev": 9}],
        "school_registry": [
            {"school_id": n, "locality": "X", "area": "URBAN"} for n in range(50)
        ],
    }
    return ExamData(spark, write_raw_tables(tmp_path_factory.mktemp("raw"), **tables))


@pytest.fixture(scope="module")
def warehouse(spark, data) -> Warehouse:
    store = Warehouse.temporary(spark)
    load_tables(store, data, [2024, 2025], allow_incomplete=True)
    return store


def test_report_reads_each_loaded_candidate_once(spark, data, warehouse, monkeypatch):
    rows_read = track_table_reads(spark, monkeypatch, "candidates")
    build_report(warehouse, data.counties, [2024, 2025])
    assert rows_read.value == 1000
    assert collect_sorted_rows(warehouse.report.read([2024])) == collect_sorted_rows(
        data.report()
    )
    assert (
        collect_sorted_rows(warehouse.report.read([2025]), "level", "present")
        == [(0, 0)] * 3
    )


def test_schools_from_cohorts_match_schools_from_candidates(data, warehouse):
    assert collect_sorted_rows(warehouse.schools.read()) == collect_sorted_rows(
        data.schools
    )


def test_detects_hot_keys_missing_from_registry(warehouse):
    sizes_df = cohort_sizes(warehouse.loaded_cohorts([2024]))
    profile = profile_grades(school_grades(warehouse.candidates.read()), sizes_df)
    hot_keys_df = sizes_df.filter(profile.busy(4).pieces(*SCHOOL_KEY) > 1)
    assert profile.rows == 1000
    assert {*collect_sorted_rows(hot_keys_df, "school_id")} == {(None,), (UNKNOWN,)}


def test_load_without_cohorts_produces_same_report(spark, data, tmp_path):
    write_tables(data.schools, data.candidates, str(tmp_path), [2024])
    store = Warehouse(spark, str(tmp_path))
    build_report(store, data.counties, [2024])
    assert store.loaded_cohorts([2024]) is None
    assert collect_sorted_rows(store.report.read()) == collect_sorted_rows(
        data.report()
    )


def test_refresh_does_not_scan_candidates_to_size_tasks(spark, data, monkeypatch):
    store = Warehouse.temporary(spark)
    load_tables(store, data, [2024])
    build_report(store, data.counties, [2024])
    rows_read = track_table_reads(spark, monkeypatch, "candidates")
    refresh_tables(store, data.updates, data.counties, [2024])
    # One scan each for the merge, the territories and the affected entities.
    assert rows_read.value == 3 * 1000
    assert_matches_full_rebuild(store, data.data_dir, 2024)
