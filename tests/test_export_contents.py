"""Tests for export checksums, shard pruning and errata between releases.

All data corruption in these tests is synthetic.
"""

import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, udf

from examtally import folders, schemas
from examtally.errors import DamagedReleaseError
from examtally.plans.versions import build_export_errata
from examtally.sources.releases import ReleaseStore
from examtally.sources.report_json import (
    ReportExport,
    get_shard_index,
    write_report_json,
)
from tests.faults import replace_first_in_file, inject_file_loss
from tests.tables import read_manifest, list_released_files, collect_sorted_rows, table
from tests.test_releases import make_schools_report

LOOKUP_KEYS_SCHEMA = "exam_year int, entity_id string"


def publish_report(
    report_df, export_dir: Path, keyed: bool = True, entities_per_file: int = 10
) -> ReportExport:
    write_report_json(report_df, str(export_dir), [2024], keyed, entities_per_file)
    return ReportExport(ReleaseStore(report_df.sparkSession, str(export_dir)))


def read_checksums(export_dir: Path) -> list[str]:
    return [file["sha256"] for file in read_manifest(export_dir, 2024)["files"]]


@pytest.mark.parametrize("keyed", [True, False])
def test_checksums_match_files_regardless_of_row_order(spark, tmp_path, keyed):
    report_df = make_schools_report(spark, 40)
    publish_report(report_df, tmp_path, keyed)
    expected = [
        hashlib.sha256(file.read_bytes()).hexdigest()
        for file in list_released_files(tmp_path, 2024)
    ]
    assert read_checksums(tmp_path) == expected
    publish_report(
        report_df.repartition(5, "name").sortWithinPartitions(desc("name")),
        tmp_path,
        keyed,
    )
    assert read_checksums(tmp_path) == expected


@pytest.mark.parametrize("keyed", [True, False])
def test_checksum_mismatch_fails_read_and_is_reported(spark, tmp_path, keyed):
    export = publish_report(make_schools_report(spark, 30), tmp_path, keyed)
    assert export.damage([2024]) == {}
    replace_first_in_file(
        list_released_files(tmp_path, 2024)[1], '"nivel":3', '"nivel":2'
    )
    with pytest.raises(Exception, match="does not have the digest"):
        export.read([2024]).count()
    assert export.damage([2024]) == {
        2024: [read_manifest(tmp_path, 2024)["files"][1]["name"]]
    }


def test_missing_and_unreadable_files_are_reported_together(spark, tmp_path):
    export = publish_report(make_schools_report(spark, 30), tmp_path)
    missing_file, _, corrupt_file = list_released_files(tmp_path, 2024)
    missing_file.unlink()
    corrupt_file.write_bytes(corrupt_file.read_bytes()[::-1])
    assert export.damage([2024]) == {
        2024: [f"shard=0/{missing_file.name}", f"shard=2/{corrupt_file.name}"]
    }


def test_release_is_not_published_if_file_is_lost_before_manifest_write(
    spark, tmp_path
):
    export = publish_report(make_schools_report(spark, 25), tmp_path)
    with inject_file_loss(), pytest.raises(
        DamagedReleaseError, match="2 files for 3 shards"
    ):
        publish_report(make_schools_report(spark, 30), tmp_path)
    assert export.read([2024]).count() == 25


def test_rollback_skips_corrupt_release(spark, tmp_path):
    publish_report(make_schools_report(spark, 1), tmp_path)
    publish_report(make_schools_report(spark, 2), tmp_path)
    replace_first_in_file(
        list_released_files(tmp_path, 2024)[0], '"nivel":3', '"nivel":2'
    )
    export = publish_report(make_schools_report(spark, 3), tmp_path)
    export.roll_back(2024)
    assert collect_sorted_rows(export.read([2024]), "entity_id") == [("0",)]


def test_manifest_checksums_are_optional_but_malformed_manifest_is_rejected(
    spark, tmp_path
):
    export = publish_report(make_schools_report(spark, 3), tmp_path)
    manifest_path = tmp_path / "2024" / "manifest.json"
    manifest = read_manifest(tmp_path, 2024)
    del manifest["files"][0]["sha256"]
    manifest_path.write_text(json.dumps(manifest))
    assert export.read([2024]).count() == 3 and export.damage([2024]) == {}

    manifest_path.write_text("{")
    assert export.damage([2024]) == {2024: ["2024/manifest.json"]}
    with pytest.raises(DamagedReleaseError):
        export.read([2024], ["1"])
    with pytest.raises(DamagedReleaseError):
        export.read_near(table(spark, LOOKUP_KEYS_SCHEMA, [(2024, "1")]))


def test_entity_lookup_requires_only_its_own_shard(spark, tmp_path):
    export = publish_report(make_schools_report(spark, 50), tmp_path)
    files = list_released_files(tmp_path, 2024)
    shard_file = files.pop(get_shard_index("17", 5))
    for file in files:
        file.unlink()
    assert collect_sorted_rows(export.read([2024], ["17"]), "nume") == [("Școala 17",)]
    shard_file.unlink()
    with pytest.raises(DamagedReleaseError, match=shard_file.name):
        export.read([2024], ["17"])


def test_lookup_by_key_dataframe_reads_only_matching_shards(spark, tmp_path):
    export = publish_report(make_schools_report(spark, 100), tmp_path)
    lookup_keys = [(2024, "17")] * 500 + [(2024, "99"), (2024, None), (2023, "5")]
    result_df = export.read_near(table(spark, LOOKUP_KEYS_SCHEMA, lookup_keys))
    shards = {get_shard_index("17", 10), get_shard_index("99", 10)}
    expected = sorted(
        (str(code),) for code in range(100) if get_shard_index(str(code), 10) in shards
    )
    assert collect_sorted_rows(result_df, "entity_id") == expected
    assert len(result_df.inputFiles()) == len(shards)
    assert export.read_near(table(spark, LOOKUP_KEYS_SCHEMA, [])).isEmpty()
    empty_export = ReportExport(ReleaseStore(spark, str(tmp_path / "unused")))
    assert empty_export.read_near(
        table(spark, LOOKUP_KEYS_SCHEMA, lookup_keys)
    ).isEmpty()


def test_parallel_and_sequential_file_listing_match(spark, tmp_path, monkeypatch):
    folder = tmp_path / "a year"
    expected = {f"shard={n}/part": n + 1 for n in range(40)}
    for name, size in {
        **expected,
        "shard=0/.crc": 1,
        "_hidden/part": 1,
        "empty": 0,
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("x" * size)
    subfolders = [f"shard={n}" for n in range(5, 45)]
    for sequential_limit in (32, 99):
        monkeypatch.setattr(folders, "_MAX_LISTED_IN_TURN", sequential_limit)
        assert folders.list_file_sizes(spark, str(folder)) == expected
        assert folders.list_subfolder_file_sizes(
            spark, str(folder), subfolders
        ) == dict([*expected.items()][5:])


@pytest.mark.parametrize(
    "keyed, per_file", [(True, 10), (False, 25)], ids=["same", "other"]
)
def test_errata_list_each_changed_field_in_any_layout(spark, tmp_path, keyed, per_file):
    def make_report_with_rows(*rows):
        return make_schools_report(spark, 98).union(table(spark, schemas.REPORT, rows))

    national_row = {"level": 0, "entity_id": "RO", "present": 4}
    export = publish_report(
        make_report_with_rows({**national_row, "mean": 7.5, "n10": 9}, (2024, 1, "AB")),
        tmp_path,
    )
    assert build_export_errata(export, [2024]).isEmpty()

    publish_report(
        make_report_with_rows({**national_row, "mean": 7.55}, (2024, 1, "CJ", "CLUJ")),
        tmp_path,
        keyed,
        per_file,
    )
    errata_df = build_export_errata(export, [2024])
    assert collect_sorted_rows(errata_df.drop("exam_year")) == [
        ("AB", "removed", "nivel", "1", None),
        ("CJ", "added", "nivel", None, "1"),
        ("CJ", "added", "nume", None, "CLUJ"),
        ("RO", "changed", "med", "7.50", "7.55"),
        ("RO", "changed", "n10", "9.00", None),
    ]
    changed_shards = {
        get_shard_index(entity_id, 10) for entity_id in ("AB", "CJ", "RO")
    }
    assert len(errata_df.inputFiles()) == (2 * len(changed_shards) if keyed else 10 + 4)


@pytest.mark.parametrize("keyed", [True, False])
def test_projected_read_still_verifies_file_checksum(spark, tmp_path, keyed):
    export = publish_report(make_schools_report(spark, 30), tmp_path, keyed)
    projected_df = export.read([2024], fields=["nume"])
    assert collect_sorted_rows(projected_df) == collect_sorted_rows(
        export.read([2024]), "exam_year", "entity_id", "nume"
    )
    replace_first_in_file(
        list_released_files(tmp_path, 2024)[1], '"nivel":3', '"nivel":2'
    )
    with pytest.raises(Exception, match="does not have the digest"):
        export.read([2024], fields=["nume"]).count()


def test_files_and_checksums_are_produced_in_a_single_pass(spark, tmp_path):
    rows_processed = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda name: rows_processed.add(1) or name)
    publish_report(
        make_schools_report(spark, 30).withColumn("name", counting_udf("name")),
        tmp_path,
    )
    assert rows_processed.value == 30
