"""Published tables and exports under stops, lost files, concurrent readers and retention."""

import json
import shutil
import threading
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from examtally import folders, schemas
from examtally.errors import DamagedReleaseError, DataError, EmptyDeliveryError
from examtally.folders import (
    move_owned_path,
    allocate_folder,
    remove_owned_folder,
    swap_text,
)
from examtally.sources import releases
from examtally.sources.released_table import ReleasedTable
from examtally.sources.releases import ReleaseStore
from examtally.sources.report_json import (
    scan_report_json,
    get_shard_index,
    write_report_json,
)
from examtally.sources.warehouse import KEEP_VERSIONS_CONF_KEY, Warehouse, write_tables
from tests.faults import FAULT_MESSAGE, inject_task_failure, stop
from tests.tables import (
    list_files,
    read_manifest,
    list_released_files,
    collect_sorted_rows,
    table,
)

PLACES_SCHEMA = "exam_year int, county string"
YEARS = [2023, 2024]


def make_places_table(spark, folder: Path, keep: int | None = None) -> ReleasedTable:
    return ReleasedTable(ReleaseStore(spark, str(folder), keep), PLACES_SCHEMA)


def version(spark, county: str):
    return table(spark, PLACES_SCHEMA, [(year, county) for year in YEARS]).coalesce(1)


def make_schools_report(spark, n_schools: int):
    rows = [(2024, 3, str(code), f"Școala {code}") for code in range(n_schools)]
    return table(spark, schemas.REPORT, rows).coalesce(2)


def list_year_partitions(folder: Path, year: int) -> list[Path]:
    return sorted(folder.glob(f"releases/*/exam_year={year}"))


@pytest.mark.parametrize("steps_done, switched", [(0, 0), (1, 0), (2, 1), (3, 1)])
def test_a_stop_at_any_step_of_the_swap_leaves_whole_years(
    spark, tmp_path, monkeypatch, steps_done, switched
):
    def swap_or_stop(*arguments) -> None:
        (swap_text if next(steps) < steps_done else stop)(*arguments)

    stored = make_places_table(spark, tmp_path)
    steps = count()
    stored.replace(version(spark, "old"), YEARS)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(releases, "swap_text", swap_or_stop)
        stored.replace(version(spark, "new"), YEARS)
    assert collect_sorted_rows(stored.read()) == list(
        zip(YEARS, ["new"] * switched + ["old"] * 2)
    )


def test_a_reader_never_finds_a_manifest_missing_or_half_written(spark, tmp_path):
    path = tmp_path / "manifest.json"
    texts = ["a" * 70_000, "b" * 90_000]
    seen = set()
    swap_text(spark, str(path), texts[0])
    writer = threading.Thread(
        target=lambda: [swap_text(spark, str(path), it) for it in texts * 25]
    )
    writer.start()
    while writer.is_alive():
        seen.add(path.read_text())
    assert seen == {*texts}
    assert list_files(tmp_path) == {"manifest.json"}


def test_a_file_system_whose_rename_does_not_replace_is_asked_to(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    folders._atomic_replace(spark, str(tmp_path / "new"), str(tmp_path / "old"))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["new"]


def test_a_failed_or_empty_write_changes_nothing_and_a_reader_keeps_its_version(
    spark, tmp_path
):
    stored = make_places_table(spark, tmp_path)
    stored.replace(version(spark, "old"), YEARS)
    reading = stored.read()
    other_year = read_manifest(tmp_path, 2023)
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        stored.replace(
            inject_task_failure(version(spark, "new"), col("exam_year") == 2024), YEARS
        )
    with pytest.raises(EmptyDeliveryError, match="2024"):
        stored.replace(version(spark, "new").limit(0), [2024, 2025])
    assert stored.years() == YEARS

    stored.replace(version(spark, "new"), [2024])
    assert collect_sorted_rows(stored.read()) == [(2023, "old"), (2024, "new")]
    assert collect_sorted_rows(reading) == [(2023, "old"), (2024, "old")]
    assert read_manifest(tmp_path, 2023) == other_year


def test_a_year_keeps_its_newest_releases_and_drops_unfinished_ones(
    spark, tmp_path, monkeypatch
):
    stored = make_places_table(spark, tmp_path, keep=2)
    stored.replace(version(spark, "1"), YEARS)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(ReleaseStore, "publish", stop)
        stored.replace(version(spark, "unfinished"), [2024])
    for name in "234":
        stored.replace(version(spark, name), [2024])
        assert len(list_year_partitions(tmp_path, 2024)) == 2
    assert len(list((tmp_path / "releases").iterdir())) == 3
    assert stored.releases.surplus() == []

    stored.releases.roll_back(2024)
    assert collect_sorted_rows(stored.read()) == [(2023, "1"), (2024, "3")]
    with pytest.raises(DataError, match="no earlier"):
        stored.releases.roll_back(2024)


def test_what_another_process_wrote_is_listed_but_never_removed(
    spark, tmp_path, monkeypatch
):
    stored = make_places_table(spark, tmp_path, keep=1)
    stored.replace(version(spark, "old"), YEARS)
    (foreign,) = list_year_partitions(tmp_path, 2024)
    monkeypatch.setattr(folders, "_own_folders", set())
    stored.replace(version(spark, "new"), [2024])
    assert stored.releases.surplus() == [str(foreign)]
    assert len(stored.releases.kept(2024)) == 1 and list_files(foreign)


def test_only_own_folders_are_removed_or_moved(spark, tmp_path):
    own = allocate_folder(f"{tmp_path}/work")
    (Path(own) / "inner").mkdir(parents=True)
    assert not remove_owned_folder(spark, str(tmp_path)) and not remove_owned_folder(
        spark, f"{own}/.."
    )
    with pytest.raises(ValueError):
        move_owned_path(spark, str(tmp_path), f"{own}/moved")
    with pytest.raises(OSError):
        move_owned_path(spark, f"{own}/inner", str(tmp_path))
    assert remove_owned_folder(spark, own) and list(tmp_path.iterdir()) == []


def test_rolling_back_passes_over_a_damaged_release(spark, tmp_path):
    stored = make_places_table(spark, tmp_path)
    for name in "123":
        stored.replace(version(spark, name), [2024])
    next(list_year_partitions(tmp_path, 2024)[1].glob("part-*")).unlink()
    stored.releases.roll_back(2024)
    assert collect_sorted_rows(stored.read()) == [(2024, "1")]


def test_a_garbled_manifest_counts_as_damage_until_the_next_release(spark, tmp_path):
    stored = make_places_table(spark, tmp_path)
    stored.replace(version(spark, "old"), [2024])
    (tmp_path / "2024" / "manifest.json").write_text('{"exam_year": 20')
    with pytest.raises(DamagedReleaseError, match="manifest.json"):
        stored.read()
    stored.replace(version(spark, "new"), [2024])
    assert collect_sorted_rows(stored.history()) == [(2024, "new", 0)]


def test_a_copied_store_works_at_its_new_path_unless_the_copy_lost_a_file(
    spark, tmp_path
):
    make_places_table(spark, tmp_path / "first").replace(version(spark, "AB"), YEARS)
    copy = Path(shutil.copytree(tmp_path / "first", tmp_path / "copy of it"))
    list_released_files(copy, 2024)[0].unlink()
    assert collect_sorted_rows(make_places_table(spark, copy).read([2023])) == [
        (2023, "AB")
    ]
    with pytest.raises(DamagedReleaseError):
        make_places_table(spark, copy).read()


def test_the_manifest_leads_to_every_entity_of_an_export(spark, tmp_path):
    write_report_json(
        make_schools_report(spark, 300), str(tmp_path), [2024], entities_per_file=10
    )
    manifest = read_manifest(tmp_path, 2024)
    assert manifest["about"]["shards"] == 30
    assert sum(file["entities"] for file in manifest["files"]) == 300
    for file, path in zip(
        manifest["files"], list_released_files(tmp_path, 2024), strict=True
    ):
        entities = json.loads(path.read_text(encoding="utf-8"))
        assert (len(entities), path.stat().st_size) == (file["entities"], file["bytes"])
        assert {get_shard_index(entity_id, 30) for entity_id in entities} == {
            file["shard"]
        }


@pytest.mark.parametrize("keyed", [True, False])
def test_six_entities_open_at_most_six_files(spark, tmp_path, keyed):
    write_report_json(make_schools_report(spark, 300), str(tmp_path), [2024], keyed, 10)
    ids = ["0", "17", "100", "101", "299", "unknown"]
    found = scan_report_json(spark, str(tmp_path), [2024], ids)
    assert collect_sorted_rows(found, "entity_id", "nume") == sorted(
        (it, f"Școala {it}") for it in ids[:-1]
    )
    assert len(found.inputFiles()) <= 6 < len(list_released_files(tmp_path, 2024))
    assert scan_report_json(spark, str(tmp_path), [2024], []).isEmpty()


@pytest.mark.parametrize(
    "harm",
    [
        Path.unlink,
        lambda file: file.write_text("{}"),
        lambda file: shutil.copy(file, f"{file}.2"),
    ],
    ids=["lost", "shortened", "unlisted"],
)
def test_an_export_that_does_not_match_its_manifest_is_refused(spark, tmp_path, harm):
    write_report_json(
        make_schools_report(spark, 30), str(tmp_path), [2024], entities_per_file=10
    )
    harm(list_released_files(tmp_path, 2024)[1])
    with pytest.raises(DamagedReleaseError, match="shard=1"):
        scan_report_json(spark, str(tmp_path), [2024])
    with pytest.raises(DataError, match="no export of .2023"):
        scan_report_json(spark, str(tmp_path), [2023])


def test_a_file_with_other_entities_than_listed_is_refused(spark, tmp_path):
    write_report_json(make_schools_report(spark, 5), str(tmp_path), [2024])
    manifest = tmp_path / "2024" / "manifest.json"
    manifest.write_text(manifest.read_text().replace('"entities": 5', '"entities": 6'))
    with pytest.raises(Exception, match="as many entities as its manifest"):
        scan_report_json(spark, str(tmp_path), [2024]).count()


def test_repeated_and_refused_reloads_leave_a_bounded_number_of_copies(
    spark, tmp_path, configure
):
    def load(name: str, years: list[int], n_schools: int = 2) -> None:
        schools = table(
            spark, schemas.SCHOOLS, [(year, 1) for year in YEARS][:n_schools]
        )
        candidates = table(spark, schemas.CANDIDATES, [(year, name) for year in YEARS])
        write_tables(schools.coalesce(1), candidates.coalesce(1), str(tmp_path), years)

    def copies(year: int) -> list[str]:
        stored = tmp_path.glob(f"loads/runs/*/candidates/exam_year={year}")
        return sorted(path.parts[-3][5] for path in stored)

    load("first", YEARS)
    load("second", [2024])
    load("third", [2024])
    assert copies(2024) == ["1", "2", "3"]
    unused = Warehouse(spark, str(tmp_path), keep=1).surplus()
    assert [Path(folder).name[:6] for folder in unused] == ["exam_y"] * 3 + ["000002"]

    configure(KEEP_VERSIONS_CONF_KEY, "2")
    load("fourth", [2024])
    with pytest.raises(EmptyDeliveryError):
        load("refused", [2024], n_schools=0)
    assert (copies(2023), copies(2024)) == (["1"], ["3", "4"])
    with pytest.raises(DataError, match="only the loads"):
        Warehouse(spark, str(tmp_path), keep=9).restore(2024, 1)
    stored = Warehouse(spark, str(tmp_path)).candidates.read()
    assert collect_sorted_rows(stored, "exam_year", "candidate_id") == [
        (2023, "first"),
        (2024, "fourth"),
    ]
    with pytest.raises(ValueError, match="at least one"):
        Warehouse(spark, str(tmp_path), keep=0)
