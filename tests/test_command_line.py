"""End-to-end CLI tests on the worked example, from input files to charts."""

import json
import shutil

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from examtally.catalog import discover_queries
from examtally.cli import main
from examtally.domain import BUCKETS, DEFAULT_ENTITIES, GRADE_FIELDS
from examtally.errors import DataError, EmptyDeliveryError
from examtally.models import appeal_gain
from examtally.plain_sql import expand, plain_sql
from examtally.sources.warehouse import Warehouse
from tests import worked_example
from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    list_files,
    read_manifest,
    list_released_files,
    collect_sorted_rows,
    write_raw_tables,
)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    source = worked_example.write_delivery(tmp_path_factory.mktemp("delivery"))
    main(
        ["publish", "--source", source, "--output", str(output_dir), "--years", "2024"]
    )
    return output_dir


@pytest.fixture(scope="module")
def warehouse(spark, output):
    return Warehouse(spark, str(output))


def test_schools_are_patched_classified_counted_and_pruned(warehouse):
    assert collect_sorted_rows(
        warehouse.schools.read(), "school_id", "school_type", "present", "absent"
    ) == [
        (101, "liceu", 6, 1),
        (102, "scoala", 2, 0),
        (103, "scoala", 1, 0),
        (201, "liceu", 3, 0),
        (202, "scoala", 1, 1),
        (203, "scoala", 0, 1),
        (205, "scoala", 1, 0),
    ]


def test_report_matches_hand_calculated_metrics(warehouse):
    rows = collect_sorted_rows(
        warehouse.report.read(), "entity_id", "present", "absent", *GRADE_FIELDS
    )
    assert {row[0]: row[1:] for row in rows} == worked_example.EXPECTED_REPORT


def test_report_entities_have_expected_names_and_areas(warehouse):
    rows = collect_sorted_rows(warehouse.report.read(), "entity_id", "name", "area")
    labels = {row[0]: row[1:] for row in rows}
    assert labels["RO"] == ("ROMÂNIA", "GLOBAL")
    assert labels["AB:RURAL"] == ("ALBA (RURAL)", "RURAL")
    assert labels["B"] == ("BUCUREȘTI", "GLOBAL")
    assert labels["AB:AIUD"] == ("AIUD, AB", "URBAN")
    assert labels["B:SECTORUL 1"] == ("SECTORUL 1", "URBAN")
    assert labels["102"] == ('Scoala "Beta", nr. 2', "URBAN")


def test_export_is_a_single_valid_json_object(output):
    (file,) = list_released_files(output / "export", 2024)
    exported = json.loads(file.read_text(encoding="utf-8"))
    assert exported.keys() == worked_example.EXPECTED_REPORT.keys()
    assert {len(record) for record in exported.values()} == {31}
    national_record = exported["RO"]
    assert [national_record[field] for field in ("nume", "nivel", "prez", "med")] == [
        "ROMÂNIA",
        0,
        14,
        7.2,
    ]
    nonzero_buckets = {
        bucket: national_record[f"p{bucket}"]
        for bucket in BUCKETS
        if national_record[f"p{bucket}"]
    }
    assert nonzero_buckets == worked_example.EXPECTED_NATIONAL_BUCKETS


def test_county_report_counts_unknown_school_as_urban(warehouse):
    main(["county-report", "--output", warehouse.root, "--years", "2024"])
    report_df = warehouse.county_report.read()
    rows = collect_sorted_rows(
        report_df, "row_id", "entity_id", "present", "absent", "mean", "n10", "m10"
    )
    assert rows[0] == (1, "RO", 15, 3, 7.12, 9.50, 9.75)
    assert rows[2] == (3, "RO:RURAL", 1, 2, 5.25, None, None)
    assert [row[1] for row in rows[3:]] == [
        "AB",
        "AB:URBAN",
        "AB:RURAL",
        "B",
        "B:URBAN",
    ]


def test_charts_are_built_from_export(spark, warehouse, tmp_path):
    save_path = str(tmp_path / "charts")
    main(["charts", "--output", warehouse.root, "--years", "2024", "--save", save_path])
    attendance_df = spark.read.parquet(save_path).filter("chart = 'attendance'")
    labels = ["82.35%", "92.86%", "33.33%", "90%", "85.71%", "100%"]
    expected = list(zip(range(6), DEFAULT_ENTITIES, labels))
    assert (
        collect_sorted_rows(attendance_df, "position", "entity_id", "annotation")
        == expected
    )


def test_extract_reads_tagged_candidates(spark, warehouse, tmp_path):
    save_path = str(tmp_path / "extract")
    for _ in range(2):
        main(["tag-areas", "--output", warehouse.root, "--years", "2024"])
    scope_args = ["--year", "2024", "--county", "AB", "--area", "URBAN"]
    main(["extract", "--output", warehouse.root, *scope_args, "--save", save_path])
    expected = [("AB:URBAN", school_id) for school_id in (201, 201, 201, 205, 999)]
    assert (
        collect_sorted_rows(spark.read.parquet(save_path), "scope", "school_id")
        == expected
    )


def test_running_stages_separately_matches_publish(spark, warehouse, tmp_path):
    source = worked_example.write_delivery(tmp_path / "delivery")
    common_args = ["--output", str(tmp_path / "out"), "--years", "2024"]
    main(["ingest", "--source", source, *common_args])
    main(["report", *common_args])
    main(["export", *common_args])
    assert_same_rows(
        Warehouse(spark, common_args[1]).report.read(), warehouse.report.read()
    )
    assert list_released_files(tmp_path / "out" / "export", 2024)[0].exists()


def test_backfill_repair_and_rollback_workflow(spark, warehouse, tmp_path, capsys):
    source = worked_example.write_delivery(tmp_path / "delivery")
    output_dir = tmp_path / "out"
    shutil.copytree(f"{source}/2024", tmp_path / "unpatched" / "2024")
    output_args = ["--output", str(output_dir)]
    year_args = ["--years", "2024"]
    main(
        [
            "publish",
            "--source",
            str(tmp_path / "unpatched"),
            *output_args,
            *year_args,
            "--run-id",
            "july",
        ]
    )
    main(["backfill", "--patches", source, *output_args])
    export_df = Warehouse(spark, str(output_dir)).export.read([2024])
    assert_same_rows(export_df, warehouse.export.read([2024]))

    list_released_files(output_dir / "export", 2024)[0].unlink()
    report_manifest = read_manifest(output_dir / "report", 2024)
    main(["releases", *output_args])
    assert "damaged" in capsys.readouterr().out
    main(["repair", *output_args, "--label", "mended"])
    assert read_manifest(output_dir / "export", 2024)["about"]["label"] == "mended"
    assert read_manifest(output_dir / "report", 2024) == report_manifest

    main(["roll-back", *output_args, "--year", "2024"])
    assert read_manifest(output_dir / "export", 2024)["about"]["label"] == "july"
    capsys.readouterr()
    main(["surplus", *output_args, "--keep", "1"])
    surplus_datasets = [
        line.split("/")[-3] for line in capsys.readouterr().out.splitlines()
    ]
    assert surplus_datasets == ["export", "export", "report"]


def test_restore_reverts_bad_reload_and_keeps_version_history(
    spark, output, warehouse, tmp_path, capsys
):
    output_dir = str(shutil.copytree(output, tmp_path / "out"))
    save_path = str(tmp_path / "versions")
    partial_source = worked_example.write_delivery(
        tmp_path / "partial", grades={"B": {101: [5]}}
    )
    main(
        [
            "publish",
            "--source",
            partial_source,
            "--output",
            output_dir,
            "--years",
            "2024",
        ]
    )
    main(["loads", "--output", output_dir])
    assert "|2024|1|false|7|18|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(DataError, match=r"only the loads \[1, 2\]"):
        main(["restore", "--output", output_dir, "--year", "2024", "--load", "3"])

    main(["restore", "--output", output_dir, "--year", "2024", "--load", "1"])
    assert_same_rows(
        Warehouse(spark, output_dir).export.read([2024]), warehouse.export.read([2024])
    )
    main(
        [
            "versions",
            "--output",
            output_dir,
            "--entities",
            "RO",
            "AB",
            "--save",
            save_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(save_path), "entity_id", "releases_back", "mean", "change"
    ) == [
        ("AB", 0, 5.35, "added"),
        ("AB", 2, 5.35, None),
        ("RO", 0, 7.2, "changed"),
        ("RO", 1, 5, "changed"),
        ("RO", 2, 7.2, None),
    ]


def test_raw_tables_are_loaded_reported_and_refreshed(spark, dirty, tmp_path):
    common_args = ["--output", str(tmp_path), "--years", "2023", "2024"]
    report_table = Warehouse(spark, str(tmp_path)).report

    def run_reference_query(statement):
        return run_sql(
            expand(f"{statement} WHERE exam_year IN (2023, 2024)"), dirty.data_dir
        )

    main(["load", "--data", dirty.data_dir, *common_args])
    main(["report", "--counties-in", dirty.data_dir, *common_args])
    assert_same_rows(
        report_table.read(), run_reference_query("SELECT * FROM {{entity_report}}")
    )
    main(["refresh", "--data", dirty.data_dir, *common_args])
    expected_refreshed = run_reference_query(
        "SELECT * EXCLUDE (change) FROM {{refresh_report_after_updates}}"
    )
    assert_same_rows(report_table.read(), expected_refreshed)

    main(
        ["charts", *common_args, "--entities", "RO", "--save", str(tmp_path / "charts")]
    )
    means_df = spark.read.parquet(str(tmp_path / "charts")).filter("point = 'mean'")
    national_df = report_table.read().filter("level = 0 AND entity_id = 'RO'")
    assert collect_sorted_rows(means_df, "exam_year", "value") == collect_sorted_rows(
        national_df, "exam_year", "mean"
    )
    main(["report", "--counties-in", dirty.data_dir, *common_args])
    assert_same_rows(report_table.read(), expected_refreshed)


def test_refresh_keeps_report_when_year_is_missing_from_source(output, tmp_path):
    files_before = list_files(output / "report"), list_files(output / "export")
    input_dir = write_raw_tables(tmp_path)
    main(["refresh", "--data", input_dir, "--output", str(output), "--years", "2024"])
    assert (
        list_files(output / "report"),
        list_files(output / "export"),
    ) == files_before


def test_second_merge_resumes_from_stored_results(spark, dirty_dir, tmp_path):
    output_dir = str(tmp_path / "results")
    save_path = str(tmp_path / "current")
    main(["merge", "--data", dirty_dir, "--output", output_dir])
    empty_input_dir = write_raw_tables(tmp_path)
    main(
        [
            "merge",
            "--data",
            empty_input_dir,
            "--output",
            output_dir,
            "--save",
            save_path,
        ]
    )
    expected = run_sql(plain_sql("merge_result_updates"), dirty_dir)
    assert_same_rows(spark.read.parquet(save_path), expected)


def test_strict_and_county_loads_print_their_results(
    spark, dirty_dir, tmp_path, capsys
):
    main(["load-strictly", "--data", dirty_dir, "--output", str(tmp_path / "strict")])
    assert "rejected" in capsys.readouterr().out
    main(
        [
            "load-counties",
            "--data",
            dirty_dir,
            "--output",
            str(tmp_path),
            "--run-no",
            "4711",
        ]
    )
    assert "4711" in capsys.readouterr().out


def test_named_query_result_can_be_saved(spark, dirty_dir, tmp_path):
    save_path = str(tmp_path / "audit")
    main(["query", "audit_appeals", "--data", dirty_dir, "--save", save_path])
    assert_same_rows(
        spark.read.parquet(save_path), run_sql(plain_sql("audit_appeals"), dirty_dir)
    )


def test_stream_processes_files_in_landing_directory(spark, dirty, tmp_path):
    landing_dir = str(tmp_path / "landing")
    save_path = str(tmp_path / "result")
    dirty.updates.write.parquet(landing_dir)
    path_args = [
        "--data",
        dirty.data_dir,
        "--landing",
        landing_dir,
        "--output",
        str(tmp_path / "job"),
    ]
    main(["stream", "hourly-publications", *path_args, "--save", save_path])
    expected = run_sql(plain_sql("stream_hourly_publications"), dirty.data_dir)
    assert_same_rows(spark.read.parquet(save_path), expected)


def test_stream_processes_backlog_in_multiple_micro_batches(spark, dirty, tmp_path):
    landing_dir = str(tmp_path / "landing")
    save_path = str(tmp_path / "result")
    dirty.updates.repartition(3).write.parquet(landing_dir)
    path_args = [
        "--data",
        dirty.data_dir,
        "--landing",
        landing_dir,
        "--output",
        str(tmp_path / "job"),
    ]
    main(
        [
            "stream",
            "appeal-turnaround",
            *path_args,
            "--files-per-batch",
            "2",
            "--save",
            save_path,
        ]
    )
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]"))) == 2
    expected = run_sql(plain_sql("stream_appeal_turnaround"), dirty.data_dir)
    assert_same_rows(spark.read.parquet(save_path), expected)


def test_history_updates_incrementally_and_rejects_empty_year(spark, tmp_path):
    names_by_year = {2022: "Old", 2023: "Old", 2024: "New"}
    records = [
        {"exam_year": year, "school_id": 7, "school_name": name}
        for year, name in names_by_year.items()
    ]
    output_dir = tmp_path / "store"
    save_path = str(tmp_path / "versions")
    input_dir = write_raw_tables(tmp_path, school_registry=records)
    command = ["history", "--data", input_dir, "--output", str(output_dir), "--years"]
    main([*command, "2022"])
    main([*command, "2024", "2023", "--save", save_path])
    versions = collect_sorted_rows(
        spark.read.parquet(save_path), "first_year", "last_year", "is_current"
    )
    assert versions == [(2022, 2023, False), (2024, 2024, True)]
    files_before = list_files(output_dir)
    with pytest.raises(EmptyDeliveryError):
        main([*command, "2025"])
    assert list_files(output_dir) == files_before


def test_sketches_from_separate_runs_are_merged(spark, tmp_path):
    records = [
        {"exam_year": year, "candidate_id": "C1", "school_id": 7}
        for year in (2023, 2024)
    ]
    input_dir = write_raw_tables(tmp_path, candidate_results=records)
    save_path = str(tmp_path / "counts")
    command = [
        "count-distinct",
        "--data",
        input_dir,
        "--output",
        str(tmp_path / "store"),
        "--years",
    ]
    main([*command, "2023"])
    main([*command, "2024", "--save", save_path])
    totals_df = spark.read.parquet(save_path).filter("period = 'ALL' AND level = 0")
    assert collect_sorted_rows(totals_df, "records", "candidates", "schools") == [
        (2, 2, 1)
    ]


def test_fitted_model_is_saved(spark, dirty_dir, tmp_path, capsys):
    model_dir = str(tmp_path / "model")
    main(["fit", "appeal-gain", "--data", dirty_dir, "--model-dir", model_dir])
    assert "probability" in capsys.readouterr().out
    assert LogisticRegressionModel.load(model_dir).numFeatures == len(
        appeal_gain.FEATURES
    )


def test_every_query_is_listed_with_a_one_line_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
