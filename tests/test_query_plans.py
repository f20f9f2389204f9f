"""Test physical plan properties, and that results do not depend on the chosen plan."""

import re

import pytest

from examtally.catalog import discover_queries
from examtally.operators.candidates import split_rejected_records
from examtally.operators.reports import county_report, entity_report, hierarchy_counts
from examtally.operators.years import year_table
from examtally.plain_sql import plain_sql
from examtally.plans.extracts import extract_scope, store_area_tags
from examtally.plans.load import create_loaded_warehouse
from examtally.quality.deliveries import delivery_completeness
from examtally.sources.candidate_json import read_candidate_files
from examtally.sources.registry_csv import read_registry_files
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def warehouse(dirty):
    return create_loaded_warehouse(dirty)


def test_entity_report_runs_in_one_distributed_pass(
    spark, dirty, warehouse, plan_of, as_if_large
):
    tables = (warehouse.candidates.read(), warehouse.schools.read(), dirty.counties)
    report_df = entity_report(*tables, year_table(spark, dirty.years))
    report_df.collect()
    plan = plan_of(report_df).partition("== Initial Plan ==")[0]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|collect_list", plan
    )
    assert plan.count("BroadcastExchange") == 1
    (scan,) = (line for line in plan.splitlines() if "/candidates]" in line)
    assert (
        "ReadSchema: struct<county:string,school_id:bigint,grade:decimal(4,2)>" in scan
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_all_six_groupings_share_one_scan_and_one_join(
    spark, dirty, warehouse, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    configure("spark.sql.maxMetadataStringLength", "10000")
    tables = warehouse.candidates.read(), warehouse.schools.read()
    report_df = entity_report(*tables, dirty.counties, year_table(spark, dirty.years))
    for df in (hierarchy_counts(*tables), report_df):
        df.collect()
        final_plan = (
            df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
        )
        assert [
            final_plan.count(token) for token in ("/candidates]", ", Inner", "inline(")
        ] == [1, 1, 1]


def test_county_report_prunes_candidate_id_column(
    dirty, warehouse, plan_of, as_if_large
):
    tables = (warehouse.candidates.read(), warehouse.schools.read(), dirty.counties)
    assert "candidate_id" not in plan_of(county_report(*tables))


def test_duplicate_records_are_dropped_before_shuffle(dirty, plan_of):
    plan = plan_of(dirty.candidates.select("grade"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert (
        "struct<record_id:bigint,exam_year:int,candidate_id:string,mev:decimal(4,2)>"
        in plan
    )


def test_load_with_few_duplicate_keys_does_not_shuffle_or_sort_full_records(
    dirty, plan_of
):
    for df in split_rejected_records(dirty.records):
        assert not re.search("hashpartitioning|Sort", plan_of(df))


def test_extract_uses_partition_pruning_and_predicate_pushdown(
    dirty, warehouse, plan_of
):
    store_area_tags(warehouse, dirty.years)
    plan = plan_of(extract_scope(warehouse, 2024, "B", "RURAL"))
    assert re.search(r"PartitionFilters: \[[^]]*exam_year#\d+ = 2024", plan)
    assert "EqualTo(county,B)" in plan and "EqualTo(area,RURAL)" in plan
    assert "Exchange" not in plan


def test_each_file_is_parsed_once(dirty, plan_of):
    for reader in (read_candidate_files, delivery_completeness):
        assert (
            plan_of(reader(dirty.candidate_files, dirty.counties)).count("from_json")
            == 1
        )
    assert plan_of(read_registry_files(dirty.registry_files)).count("from_csv") == 1


@pytest.mark.parametrize(
    "name",
    [
        "entity_report",
        "county_report",
        "candidates_with_schools",
        "select_entities",
        "candidate_ranking",
        "top_candidates_per_county",
        "village_report",
        "stream_result_alerts",
    ],
)
def test_results_match_reference_sql_with_auto_broadcast_disabled(
    spark, medium_dir, as_if_large, name
):
    assert_same_rows(
        discover_queries()[name](spark, medium_dir),
        run_sql(plain_sql(name), medium_dir),
    )
