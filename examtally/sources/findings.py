"""Store the rows that jobs quarantined or flagged. Earlier runs are retained as an audit trail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examtally.folders import create_empty_df
from examtally.operators.years import filter_years
from examtally.sources.runs import RunStore


class FindingsStore(RunStore):
    """Stores findings as one Parquet table per run."""

    def record(self, findings: DataFrame, years: Sequence[int]) -> None:
        """Write and commit a run's findings for the given years, even if there are none."""
        folder = self.begin()
        filter_years(findings, years).write.parquet(folder)
        self.commit(folder, years)

    def read(self) -> DataFrame:
        """Read each year's findings from the latest run that covered it."""
        findings = create_empty_df(self.spark, "exam_year int")
        for folder, years in self.years_by_folder().items():
            run_findings = filter_years(self.spark.read.parquet(folder), years)
            findings = findings.unionByName(run_findings, allowMissingColumns=True)
        return findings
