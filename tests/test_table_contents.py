"""The row counts and checksums of published tables. All damage here is made up for the tests."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from examtally.errors import DamagedReleaseError
from examtally.sources.released_table import ReleasedTable
from examtally.sources.releases import ReleaseStore
from tests.faults import replace_first_in_file, inject_file_loss, overwrite, stop
from tests.tables import read_manifest, list_released_files, collect_sorted_rows, table
from tests.test_releases import PLACES_SCHEMA, YEARS, make_places_table, version


def counties(spark, n_rows: int, n_files: int):
    numbers = spark.range(n_rows, numPartitions=n_files)
    return numbers.select(
        lit(2024).alias("exam_year"), F.hex(col("id") % 50).alias("county")
    )


def test_the_checksum_depends_on_the_rows_and_not_on_their_order_or_files(
    spark, tmp_path
):
    def noted(rows) -> dict:
        stored.replace(rows, [2024])
        assert stored.damaged(YEARS) == []
        return read_manifest(tmp_path, 2024)["about"]

    stored = make_places_table(spark, tmp_path)
    first = noted(counties(spark, 100, 1))
    assert first["rows"] == 100 and stored.basis(2024) is None
    shuffled = (
        counties(spark, 100, 3).repartition(5, "county").withColumn("more", lit(1))
    )
    assert noted(shuffled.select("more", "county", "exam_year")) == first
    assert (
        noted(counties(spark, 100, 2).replace("A", "B"))["checksum"]
        != first["checksum"]
    )


def test_a_value_in_another_column_gives_another_checksum(spark, tmp_path):
    schema = f"{PLACES_SCHEMA}, locality string"
    checksums = set()
    stored = ReleasedTable(ReleaseStore(spark, str(tmp_path)), schema)
    for row in [(2024, "AB", None), (2024, None, "AB")]:
        stored.replace(table(spark, schema, [row]), [2024])
        checksums.add(read_manifest(tmp_path, 2024)["about"]["checksum"])
    assert len(checksums) == 2


def test_the_rows_of_failed_attempts_are_not_counted(spark, tmp_path):
    def pass_on_then_fail(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            stop()

    stored = make_places_table(spark, tmp_path)
    stored.replace(
        counties(spark, 100, 2).mapInArrow(pass_on_then_fail, PLACES_SCHEMA), [2024]
    )
    assert read_manifest(tmp_path, 2024)["about"]["rows"] == 100
    stored.verify([2024])


def test_an_altered_value_fails_its_reader_and_marks_only_its_year(spark, tmp_path):
    stored = make_places_table(spark, tmp_path)
    stored.replace(version(spark, "ALBA"), YEARS)
    replace_first_in_file(list_released_files(tmp_path, 2024)[0], "ALBA", "ARAD")
    assert stored.damaged(YEARS) == [2024]
    assert collect_sorted_rows(stored.read([2023])) == [(2023, "ALBA")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stored.read([2024]).collect()


def test_a_valid_file_of_another_release_is_found(spark, tmp_path):
    stored = make_places_table(spark, tmp_path)
    stored.replace(version(spark, "ALBA"), [2024])
    earlier = list_released_files(tmp_path, 2024)[0].read_bytes()
    stored.replace(version(spark, "ARAD"), [2024])
    overwrite(list_released_files(tmp_path, 2024)[0], earlier)
    with pytest.raises(DamagedReleaseError, match="2024"):
        stored.verify([2024])


def test_a_file_that_was_lost_before_the_manifest_was_written_is_found(spark, tmp_path):
    stored = make_places_table(spark, tmp_path)
    with inject_file_loss():
        stored.replace(counties(spark, 100, 2), [2024])
    assert len(list_released_files(tmp_path, 2024)) == 1
    assert stored.damaged([2024]) == [2024]


def test_years_without_rows_or_without_a_checksum_are_judged_by_their_files(
    spark, tmp_path
):
    stored = make_places_table(spark, tmp_path)
    stored.replace(counties(spark, 5, 1), YEARS, allow_empty=True)
    older = {**read_manifest(tmp_path, 2024), "about": {}}
    (tmp_path / "2024" / "manifest.json").write_text(json.dumps(older))
    assert stored.years() == YEARS and stored.damaged([*YEARS, 2025]) == []
    list_released_files(tmp_path, 2024)[0].unlink()
    assert stored.damaged(YEARS) == [2024]
