"""Building and auditing a report move each grade as seldom as they can."""

from examtally import schemas
from examtally.operators.reports import entity_report
from examtally.plans.audit import audit_published, get_audit_failures
from examtally.plans.exam_data import ExamData
from examtally.plans.load import create_loaded_warehouse
from examtally.plans.refresh import refresh_tables
from tests.countries import make_skewed_dataset
from tests.metering import collect_shuffles
from tests.tables import table, write_raw_tables


def test_the_grades_of_entities_are_shuffled_once(spark):
    report = entity_report(
        *make_skewed_dataset(spark, 2000), table(spark, schemas.COUNTIES, [])
    )
    assert (
        sum({"entity_id", "points"} <= it.columns for it in collect_shuffles(report))
        == 1
    )


def test_an_audit_does_not_apply_the_updates_again_for_each_output(
    spark, tmp_path, plan_of
):
    result = {"candidate_id": "C1", "county": "B", "school_id": 1, "mev": 8}
    tables = {"candidate_results": [result], "result_updates": [{**result, "mev": 9}]}
    data = ExamData(
        spark, write_raw_tables(tmp_path, school_registry=[{"school_id": 1}], **tables)
    )
    warehouse = create_loaded_warehouse(data)
    refresh_tables(warehouse, data.updates, data.counties, [2024])
    audit = audit_published(warehouse, data.counties, [2024])
    assert "LeftAnti" not in plan_of(audit)
    assert get_audit_failures(audit).isEmpty()
