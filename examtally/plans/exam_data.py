"""The cleaned tables and reports as views over the raw tables."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from examtally.folders import materialize
from examtally.operators.candidates import (
    to_candidates,
    load_candidates,
    split_rejected_records,
)
from examtally.operators.entities import ALL_GROUPINGS, Grouping
from examtally.operators.patches import patch_registry
from examtally.operators.reports import entity_report
from examtally.operators.schools import load_schools, tag_area
from examtally.operators.years import distinct_years, list_years
from examtally.session import run_concurrently
from examtally.sources.raw_tables import RawTables


class ExamData(RawTables):
    """Raw tables plus views of the tables a load would write.

    The views are not persisted, so a query reads only the columns and years it needs.
    """

    @cached_property
    def years(self) -> list[int]:
        """The years that have result records."""
        return list_years(self.records)

    @cached_property
    def grades(self) -> DataFrame:
        """All records with a ``grade``, including duplicate candidates."""
        return self.records.filter(col("mev") > 0).withColumnRenamed("mev", "grade")

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidates table."""
        return load_candidates(self.records)

    def candidates_in_place(self) -> DataFrame:
        """Return the same rows as ``candidates``, deduplicated by a job that reads only the keys.

        Rows keep their source order, clustered by county, so aggregations shuffle little data.
        """
        return to_candidates(split_rejected_records(self.records)[0])

    @cached_property
    def patched(self) -> DataFrame:
        """The patched registry, including schools without candidates."""
        return patch_registry(self.entries, self.remaps, self.extra_schools)

    @cached_property
    def schools(self) -> DataFrame:
        """The schools table."""
        return load_schools(self.patched, self.candidates)

    @cached_property
    def tagged_candidates(self) -> DataFrame:
        """The candidates with their urban or rural ``area``."""
        return tag_area(self.candidates, self.patched, profile=self.records)

    def report_inputs(self) -> list[DataFrame]:
        """Return the candidates and the patched registry, both cheap to scan repeatedly."""
        materialize_registry = partial(materialize, self.patched, "patched")
        return run_concurrently(
            self.spark, self.candidates_in_place, materialize_registry
        )

    def report(self, groupings: Sequence[Grouping] = ALL_GROUPINGS) -> DataFrame:
        """Build the main report for the given groupings."""
        years = distinct_years(self.records)
        return entity_report(*self.report_inputs(), self.counties, years, groupings)
