"""Test backfilling late-arriving registry patches, including batched, repeated and interrupted runs."""

import pytest

from examtally import schemas
from examtally.errors import DataError
from examtally.operators.patches import (
    amend_claims,
    chosen_schools,
    build_initial_claims,
)
from examtally.plans import backfill
from examtally.plans.backfill import backfill_patches
from examtally.plans.exam_data import ExamData
from examtally.plans.exports import export_report
from examtally.plans.load import load_tables, create_loaded_warehouse
from examtally.plans.refresh import refresh_tables
from examtally.plans.reporting import build_report
from examtally.sources.warehouse import Warehouse
from tests.comparing import assert_matches_full_rebuild, assert_same_rows
from tests.faults import FAULT_MESSAGE, stop
from tests.tables import (
    list_files,
    read_manifest,
    collect_sorted_rows,
    table,
    write_raw_tables,
)


def test_backfill_with_chained_remaps_is_idempotent(spark, tmp_path):
    schools = [
        (1, "First", "X"),
        (2, "Second", "Y"),
        (4, "Fourth", "X"),
        (5, "Fifth", "X"),
    ]
    results = [(2, 6), (2, 8), (3, 9), (4, 5), (7, -2)]
    data_dir = write_raw_tables(
        tmp_path,
        school_registry=[
            {
                "exam_year": year,
                "school_id": code,
                "school_name": name,
                "locality": locality,
            }
            for year in (2023, 2024)
            for code, name, locality in schools
        ],
        candidate_results=[
            (year * 10 + n, year, f"C{n}", "B", code, mev)
            for year in (2023, 2024)
            for n, (code, mev) in enumerate(results)
        ],
        code_remaps=[
            (1, 2024, 1, 2),
            (2, 2024, 2, 3),
            (3, 2024, 5, 4),
            (4, 2026, 1, 9),
        ],
        extra_schools=[
            {"school_id": 7, "locality": "Z"},
            {"school_id": 3, "locality": "Z"},
        ],
    )
    data = ExamData(spark, data_dir)
    warehouse_dir = tmp_path / "store"
    warehouse = Warehouse(spark, str(warehouse_dir))
    load_tables(warehouse, data, data.years, with_patches=False)
    build_report(warehouse, data.counties, data.years)
    export_report(warehouse, data.years)
    files_after_load = list_files(warehouse_dir)
    manifest_2023 = read_manifest(warehouse_dir / "export", 2023)

    backfill_args = warehouse, data.remaps, data.extra_schools, data.counties
    changes_df = backfill_patches(*backfill_args).filter(
        "level > 1 OR entity_id = 'RO'"
    )
    assert collect_sorted_rows(
        changes_df, "entity_id", "change", "mean_before", "gained", "lost"
    ) == [
        ("2", "changed", 7, 0, 0),
        ("3", "added", None, 1, 0),
        ("7", "added", None, 1, 0),
        ("B:X", "changed", 5, 2, 0),
        ("B:Y", "changed", 7, 1, 2),
        ("B:Z", "added", None, 1, 0),
        ("RO", "changed", 6.33, 2, 0),
    ]
    assert collect_sorted_rows(
        warehouse.schools.read([2024]), "school_id", "school_name", "present"
    ) == [
        (2, "First", 2),
        (3, "Second", 1),
        (4, "Fourth", 1),
        (7, None, 0),
    ]
    quarantined = collect_sorted_rows(
        warehouse.quarantine("claims").read(), "school_id", "origin", "reason"
    )
    assert quarantined == [(3, "added", "code_taken"), (4, "remapped", "code_taken")]
    assert collect_sorted_rows(
        warehouse.export.read([2024], ["RO"]), "prez", "abs"
    ) == [(4, 1)]
    assert not any(
        "/candidates/" in name for name in list_files(warehouse_dir) - files_after_load
    )
    assert read_manifest(warehouse_dir / "export", 2023) == manifest_2023

    files_after_backfill = list_files(warehouse_dir)
    assert backfill_patches(*backfill_args).isEmpty()
    assert list_files(warehouse_dir) == files_after_backfill


def test_claims_are_independent_of_patch_order(spark, dirty):
    claims_df = build_initial_claims(dirty.entries)
    for batch in (1, 0, 1):
        remaps_df = dirty.remaps.filter(f"remap_id % 2 = {batch}")
        amended_df = amend_claims(
            claims_df, remaps_df, dirty.extra_schools.filter(f"extra_id % 2 = {batch}")
        )
        claims_df = spark.createDataFrame(amended_df.toArrow())
    assert_same_rows(chosen_schools(claims_df), dirty.patched.drop("origin"))


def test_retried_backfill_between_refreshes_matches_full_rebuild(
    spark, dirty, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), keep=1)
    patches = dirty.remaps, dirty.extra_schools
    load_tables(warehouse, dirty, [2023, 2024], with_patches=False)
    refresh_tables(
        warehouse, dirty.updates.filter("update_id % 2 = 0"), dirty.counties, [2024]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(backfill, "rebuild_outdated", stop)
        backfill_patches(warehouse, *patches, dirty.counties)
    backfill_patches(warehouse, *patches, dirty.counties)
    for report in (warehouse.report, warehouse.county_report):
        assert warehouse.outdated(report, [2024]) == []
    refresh_tables(
        warehouse, dirty.updates.filter("update_id % 2 = 1"), dirty.counties, [2024]
    )
    assert_matches_full_rebuild(warehouse, dirty.data_dir, 2024)
    assert warehouse.surplus() == []


def test_backfill_raises_if_warehouse_lacks_original_registry_codes(spark, dirty):
    remaps_df = table(spark, schemas.CODE_REMAPS, [(1, 2024, 1, 2)])
    warehouse = create_loaded_warehouse(dirty, [2024])
    with pytest.raises(DataError, match="load them again"):
        backfill_patches(warehouse, remaps_df, dirty.extra_schools, dirty.counties)
