"""Run directories shared by multiple tables and committed atomically per year."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from examtally.folders import exists, list_names, allocate_folder, write_marker


def _next_run_number(spark: SparkSession, parent_dir: str) -> str:
    numbers = (int(name.split("-")[0]) for name in list_names(spark, parent_dir))
    return f"{max(numbers, default=0) + 1:06d}"


def begin_run(spark: SparkSession, runs_dir: str) -> str:
    """Allocate the next numbered run directory under ``runs_dir`` and return its path."""
    return allocate_folder(f"{runs_dir}/{_next_run_number(spark, runs_dir)}")


@dataclass(frozen=True)
class RunStore:
    """Stores numbered run directories under ``runs`` and per-year commit markers under ``years``.

    A run can write any output to its directory. Readers see none of it until an empty marker file
    commits the run for a year, at which point all of it becomes visible.
    """

    spark: SparkSession
    path: str

    def begin(self) -> str:
        """Allocate a directory for a new run."""
        return begin_run(self.spark, f"{self.path}/runs")

    def commit(self, run_dir: str, years: Sequence[int]) -> None:
        """Commit a completed run as the current run for the given years."""
        run_name = run_dir.rpartition("/")[2]
        for marker_dir in (f"{self.path}/years/{year}" for year in years):
            write_marker(
                self.spark,
                f"{marker_dir}/{_next_run_number(self.spark, marker_dir)}-{run_name}",
            )

    def _committed(self, year: int) -> list[str]:
        """Return the directories of the runs committed for a year, latest first."""
        markers = reversed(list_names(self.spark, f"{self.path}/years/{year}"))
        return list(
            dict.fromkeys(
                f"{self.path}/runs/{marker.partition('-')[2]}" for marker in markers
            )
        )

    def _years(self) -> list[int]:
        return [int(name) for name in list_names(self.spark, f"{self.path}/years")]

    def latest(self) -> dict[int, str]:
        """Return the directory of the latest committed run for each year."""
        return {
            year: run_dir
            for year in self._years()
            for run_dir in self._committed(year)[:1]
        }

    def kept(self, year: int, keep: int | None) -> list[str]:
        """Return those of the year's last ``keep`` committed runs that still exist, latest first."""
        return [
            run_dir
            for run_dir in self._committed(year)[:keep]
            if exists(self.spark, run_dir)
        ]

    def keepers(self, keep: int | None) -> dict[str, list[int]]:
        """Map every run directory, committed or not, to the years that retain it."""
        retained = {year: self.kept(year, keep) for year in self._years()}
        run_dirs = (
            f"{self.path}/runs/{name}"
            for name in list_names(self.spark, f"{self.path}/runs")
        )
        return {
            run_dir: [year for year in retained if run_dir in retained[year]]
            for run_dir in run_dirs
        }

    def years_by_folder(
        self, years: Sequence[int] | None = None
    ) -> dict[str, list[int]]:
        """Group the given years (default: all) by the directory of their latest committed run."""
        years_by_run = defaultdict(list)
        for year, run_dir in self.latest().items():
            if years is None or year in years:
                years_by_run[run_dir].append(year)
        return years_by_run
