"""Versioned output, published atomically per year under a stable path.

    <path>/2024/manifest.json                          the current release and its files
    <path>/releases/000007-<id>/exam_year=2024/...     immutable output of one run

A run stages its files in an unreferenced directory, then atomically replaces each year's manifest.
If the run fails at any point, readers see either the old release or the new one.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from examtally.errors import DamagedReleaseError, DataError, EmptyDeliveryError
from examtally.folders import (
    exists,
    list_file_sizes,
    list_subfolder_file_sizes,
    list_names,
    read_text,
    remove_owned_folder,
    swap_text,
)
from examtally.sources.runs import begin_run
from examtally.sources.year_table import list_stored_years, get_year_partition_path

MANIFEST_FILE = "manifest.json"

# Each release stores a copy of its manifest. Spark's readers ignore underscore-prefixed files.
_RELEASE_MANIFEST_FILE = f"_{MANIFEST_FILE}"


@dataclass(frozen=True)
class Release:
    """One year's output, as described by its manifest.

    Each entry in ``files`` has a ``name`` relative to ``folder``, a size in ``bytes``, and any extra
    metadata from the writer. ``about`` holds release-level metadata, and ``earlier`` lists the
    directories of retained earlier releases, newest first. Directories are relative to the store.
    """

    exam_year: int
    folder: str
    files: Sequence[Mapping[str, Any]]
    about: Mapping[str, Any]
    earlier: Sequence[str] = ()

    @property
    def run(self) -> str:
        """The name of the run that wrote the release."""
        return self.folder.split("/")[1]


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases under ``path``. Supports a single writer and concurrent readers.

    If set, ``keep`` limits the completed releases retained per year. After each publish, expired
    and incomplete releases are deleted if this process wrote them. :meth:`surplus` lists the rest.
    """

    spark: SparkSession
    path: str
    keep: int | None = None

    def _manifest(self, year: int, path: str) -> Release | None:
        """Load a manifest. An unparsable one yields a release that reports it as a missing file."""
        text = read_text(self.spark, f"{self.path}/{path}")
        try:
            return None if text is None else Release(**json.loads(text))
        except (ValueError, TypeError):
            missing_file = {"name": path, "bytes": None}
            return Release(
                year,
                get_year_partition_path("releases/unknown", year),
                [missing_file],
                about={},
            )

    def _write_manifest(self, path: str, release: Release) -> None:
        swap_text(
            self.spark, f"{self.path}/{path}", json.dumps(asdict(release), indent=1)
        )

    def visible(self, year: int) -> Release | None:
        """Return the year's current release, if any."""
        return self._manifest(year, f"{year}/{MANIFEST_FILE}")

    def years(self) -> list[int]:
        """Return the years that have a published release."""
        years = map(int, filter(str.isdecimal, list_names(self.spark, self.path)))
        return sorted(
            year
            for year in years
            if exists(self.spark, f"{self.path}/{year}/{MANIFEST_FILE}")
        )

    def kept(self, year: int) -> list[Release]:
        """Return the year's current release and those retained for rollback, newest first."""
        earlier_paths = (
            f"{folder}/{_RELEASE_MANIFEST_FILE}"
            for folder in self._kept_folders(year)[1:]
        )
        releases = self.visible(year), *(
            self._manifest(year, path) for path in earlier_paths
        )
        return [release for release in releases if release]

    def _kept_folders(self, year: int) -> list[str]:
        current = self.visible(year)
        return [current.folder, *current.earlier][: self.keep] if current else []

    def damage(
        self, release: Release, subfolders: Collection[str] | None = None
    ) -> list[str]:
        """Return the files that are missing, not in the manifest, or of an unexpected size.

        If the release's file list was pruned to certain subdirectories, pass them as ``subfolders``.
        """
        location = self.spark, f"{self.path}/{release.folder}"
        actual = (
            list_file_sizes(*location)
            if subfolders is None
            else list_subfolder_file_sizes(*location, subfolders)
        )
        expected = {(file["name"], file["bytes"]) for file in release.files}
        return sorted({name for name, _ in expected ^ actual.items()})

    def checked(
        self, release: Release, subfolders: Collection[str] | None = None
    ) -> Release:
        """Return the release, raising :class:`DamagedReleaseError` if it fails the manifest check."""
        if mismatched_files := self.damage(release, subfolders):
            raise DamagedReleaseError(
                f"{self.path}/{release.folder} does not match its manifest in "
                f"{len(mismatched_files)} file(s), such as {mismatched_files[0]}"
            )
        return release

    def about(self, year: int) -> Mapping[str, Any] | None:
        """Return the current release's metadata, or ``None`` if the release is missing or corrupt."""
        current = self.visible(year)
        return current.about if current and not self.damage(current) else None

    def begin(self) -> str:
        """Allocate a new run directory, to be written with one partition per ``exam_year``."""
        return begin_run(self.spark, f"{self.path}/releases")

    def draft(self, run_dir: str, year: int, about: Mapping[str, Any]) -> Release:
        """Build an unpublished release from the files that a run wrote for a year."""
        folder = get_year_partition_path(run_dir, year)
        sizes = sorted(list_file_sizes(self.spark, folder).items())
        files = [{"name": name, "bytes": size} for name, size in sizes]
        return Release(year, folder.removeprefix(f"{self.path}/"), files, about)

    def publish(self, drafts: Sequence[Release], allow_empty: bool = False) -> None:
        """Publish each draft as its year's current release.

        Unless ``allow_empty`` is set, a draft with no files is treated as a failed job and skipped.
        If its year already has a release, :class:`EmptyDeliveryError` is raised after the other
        drafts are published.
        """
        accepted = [draft for draft in drafts if draft.files or allow_empty]
        for draft in accepted:
            previous = [
                path
                for path in self._kept_folders(draft.exam_year)
                if path != draft.folder
            ]
            retained = [draft.folder, *previous][: self.keep]
            self._write_manifest(f"{draft.folder}/{_RELEASE_MANIFEST_FILE}", draft)
            self._write_manifest(
                f"{draft.exam_year}/{MANIFEST_FILE}",
                replace(draft, earlier=retained[1:]),
            )
        if self.keep is not None:
            for folder in self.surplus([draft.exam_year for draft in accepted]):
                remove_owned_folder(self.spark, folder)

        skipped_years = (draft.exam_year for draft in drafts if draft not in accepted)
        if stale_years := [year for year in skipped_years if self.visible(year)]:
            raise EmptyDeliveryError(
                f"no rows came for {stale_years}; {self.path} keeps the old ones"
            )

    def roll_back(
        self,
        year: int,
        find_corrupt_files: Callable[[Release], list[str]] | None = None,
    ) -> Release:
        """Roll the year back to the latest intact release before the current one.

        Pass ``find_corrupt_files`` to use a stricter integrity check than :meth:`damage`.
        """
        find_corrupt_files = find_corrupt_files or self.damage
        intact_releases = [
            release
            for release in self.kept(year)[1:]
            if not find_corrupt_files(release)
        ]
        if not intact_releases:
            raise DataError(f"{self.path} keeps no earlier whole release of {year}")
        restored = replace(
            intact_releases[0],
            earlier=[release.folder for release in intact_releases[1:]],
        )
        self._write_manifest(f"{year}/{MANIFEST_FILE}", restored)
        return restored

    def surplus(self, years: Sequence[int] | None = None) -> list[str]:
        """List expired, rolled-back and incomplete release directories for ``years`` (default: all).

        A run that is still in progress also counts as incomplete.
        """
        retained = {
            f"{self.path}/{folder}"
            for year in self.years()
            for folder in self._kept_folders(year)
        }
        folders = []
        for name in list_names(self.spark, f"{self.path}/releases"):
            run_dir = f"{self.path}/releases/{name}"
            run_years = list_stored_years(self.spark, run_dir)
            partitions = (
                get_year_partition_path(run_dir, year)
                for year in run_years
                if years is None or year in years
            )
            unreferenced = [folder for folder in partitions if folder not in retained]
            folders += (
                [run_dir] if len(unreferenced) == len(run_years) else unreferenced
            )
        return folders
