"""Test that refresh writes scale with the number of updates, not the size of the updated year."""

from pathlib import Path

import pyarrow.parquet as pq

from examtally.plans.exam_data import ExamData
from examtally.plans.load import create_loaded_warehouse
from examtally.plans.refresh import refresh_tables
from tests.comparing import assert_matches_full_rebuild
from tests.tables import write_raw_tables


def test_single_update_writes_few_rows_and_handles_locality_id_collision(
    spark, tmp_path
):
    # The first two (county, locality) pairs deliberately collide on the same ID, A:B:C.
    locations = [("A", "B:C"), ("A:B", "C"), ("A", "D"), ("A", None)]
    schools = [
        {"school_id": n, "locality": locations[n % 4][1], "area": "URBAN"}
        for n in range(200)
    ]
    results = [
        {
            "candidate_id": f"C{n}",
            "county": locations[n % 4][0],
            "school_id": n,
            "mev": 8,
        }
        for n in range(200)
    ]
    tables = {
        "candidate_results": results,
        "result_updates": [{**results[0], "mev": 9}],
    }
    data = ExamData(
        spark, write_raw_tables(tmp_path, school_registry=schools, **tables)
    )
    warehouse = create_loaded_warehouse(data)
    refresh_tables(warehouse, data.updates, data.counties, [2024])

    updates_dir = Path(
        warehouse.loads_of([2024])[2024].updates_folder(2024).removeprefix("file:")
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows for file in updates_dir.rglob("*.parquet")
        )
        < 10
    )
    assert_matches_full_rebuild(warehouse, data.data_dir, 2024)
