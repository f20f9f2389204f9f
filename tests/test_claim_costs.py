"""Test that a load cleans and patches the registry only once for both tables derived from it."""

from examtally.plans import load
from examtally.plans.exam_data import ExamData
from examtally.sources.warehouse import Warehouse
from tests.tables import collect_sorted_rows, write_raw_tables


def test_patched_registry_reuses_materialized_claims(spark, tmp_path, monkeypatch):
    def spy_chosen_schools(claims_df, original_fn=load.chosen_schools):
        input_files.extend(claims_df.inputFiles())
        return original_fn(claims_df)

    input_files = []
    warehouse = Warehouse.temporary(spark)
    monkeypatch.setattr(load, "chosen_schools", spy_chosen_schools)
    tables = {
        "school_registry": [{"school_id": 1}],
        "code_remaps": [{"old_id": 1, "new_id": 2}],
    }
    data = ExamData(spark, write_raw_tables(tmp_path, **tables))
    load.load_tables(warehouse, data, [2024], allow_incomplete=True)
    assert input_files and not any("school_registry" in path for path in input_files)
    assert collect_sorted_rows(warehouse.patched_registry.read(), "school_id") == [(2,)]
