"""Merge republished results into the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from examtally import schemas
from examtally.domain import CANDIDATE_KEY, MARK_FIELDS
from examtally.folders import allocate_temp_folder
from examtally.operators.candidates import IDENTITY_COLUMNS, split_rejected_records
from examtally.operators.dedupe import first_per_key
from examtally.operators.skew import is_broadcastable
from examtally.operators.updates import (
    get_null_key_updates,
    compute_revisions,
    to_initial_results,
)
from examtally.operators.years import list_years, filter_years
from examtally.plans.exam_data import ExamData
from examtally.session import run_concurrently
from examtally.sources.commit_log import CommitLog
from examtally.sources.findings import FindingsStore
from examtally.sources.keyed_table import KeyedTable
from examtally.sources.revisions import get_candidate_table_layout, get_revision_table
from examtally.sources.warehouse import Load

# Result lists arrive once a year, so in practice they never reach this compaction threshold.
_LISTS_PER_COMPACTION = 100


def get_update_quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of quarantined updates under ``root``."""
    schema = f"{schemas.RESULT_UPDATES}, reason string"
    return KeyedTable(spark, f"{root}/quarantine/updates", schema, ["update_id"])


class ResultStore:
    """Store of each candidate's current result: the yearly lists with all merged updates applied.

    ``lists`` is the immutable base data. ``revisions`` holds the latest update per candidate, so
    merges are idempotent and order-independent, and may even run before their year's list arrives.
    Both are clustered by year and candidate, so a small merge reads only its candidates' pages.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        layout = get_candidate_table_layout(spark)
        self.lists = CommitLog(
            spark,
            f"{root}/lists",
            schemas.RESULT,
            fold_every=_LISTS_PER_COMPACTION,
            **layout,
        )
        self.revisions = get_revision_table(spark, root)
        self.rejected_updates = get_update_quarantine_table(spark, root)
        self.rejected_records = FindingsStore(spark, f"{root}/quarantine/records")

    @classmethod
    def of_load(cls, load: Load, year: int) -> "ResultStore":
        """Return the store for updates to a loaded year. Reloading the year starts a new store."""
        return cls(load.spark, load.updates_folder(year))

    def store_lists(self, results: DataFrame, years: Sequence[int]) -> None:
        """Append the years not yet stored. ``results`` must have one row per candidate."""
        if missing_years := sorted({*years} - {*self.lists.years()}):
            self.lists.append(
                filter_years(results, missing_years), self.lists.next_version()
            )

    def store_base(self, records: DataFrame) -> None:
        """Write the records of years not yet stored, and quarantine those with invalid keys."""
        years = sorted({*list_years(records)} - {*self.rejected_records.latest()})
        if not years:
            return
        valid, rejected = split_rejected_records(filter_years(records, years))
        findings_path = self.rejected_records.begin()
        run_concurrently(
            self.spark,
            lambda: self.store_lists(valid, years),
            lambda: rejected.write.parquet(findings_path),
        )
        self.rejected_records.commit(findings_path, years)

    def known_results(
        self,
        updates: DataFrame,
        before_version: int | None = None,
        lists: DataFrame | None = None,
    ) -> DataFrame:
        """Return stored results, including withdrawn ones, for at least the updated candidates.

        The first merge filters the lists to those candidates only if their keys can be broadcast,
        which avoids shuffling the lists.
        """
        update_keys = updates.select(*CANDIDATE_KEY).distinct()
        lists = self.lists.read_near(updates) if lists is None else lists
        if before_version == 0 and not is_broadcastable(update_keys):
            return to_initial_results(lists)
        base_results = to_initial_results(
            lists.join(update_keys, CANDIDATE_KEY, "left_semi")
        )
        if before_version == 0:
            return base_results
        combined = base_results.unionByName(
            self.revisions.lookup(updates, before_version)
        )
        return first_per_key(combined, CANDIDATE_KEY, [desc_nulls_last("update_id")])

    def merge(
        self,
        updates: DataFrame,
        version: int | None = None,
        lists: DataFrame | None = None,
        screened: bool = False,
    ) -> DataFrame:
        """Upsert updates as the given version (default: the next) and return the revised rows.

        Callers that already store the ``lists`` can pass them in to avoid copying them here.
        Set ``screened`` if updates with a null candidate ID have already been quarantined.
        """
        version = self.revisions.next_version() if version is None else version
        quarantine = self.rejected_updates

        def upsert_revisions() -> DataFrame:
            revised = compute_revisions(
                self.known_results(updates, version, lists), updates
            )
            return self.revisions.upsert(revised, version)

        def quarantine_null_keys() -> None:
            quarantine.upsert(get_null_key_updates(updates), quarantine.next_version())

        return (
            upsert_revisions()
            if screened
            else run_concurrently(self.spark, upsert_revisions, quarantine_null_keys)[0]
        )

    def current(self) -> DataFrame:
        """Return the non-withdrawn candidates, with the ``action`` that produced each row."""
        lists = self.lists.read()
        revisions = self.revisions.read()
        has_updates = col("exam_year").isin(self.revisions.years())
        updated_year_rows = lists.filter(has_updates)
        unchanged = updated_year_rows.join(
            revisions, CANDIDATE_KEY, "left_anti"
        ).unionByName(lists.filter(~has_updates))
        updated_keys = updated_year_rows.join(
            revisions, CANDIDATE_KEY, "left_semi"
        ).select(*CANDIDATE_KEY, lit("updated").alias("action"))
        revised = revisions.filter(~col("is_withdrawn")).join(
            updated_keys, CANDIDATE_KEY, "left"
        )
        merged = revised.fillna({"action": "inserted"}).unionByName(
            unchanged.withColumn("action", lit("kept")), allowMissingColumns=True
        )
        return merged.select(*IDENTITY_COLUMNS, *MARK_FIELDS, "action", "update_id")


def build_merged_results(data: ExamData, root: str | None = None) -> DataFrame:
    """Merge the full update feed into the result lists, under ``root`` or a temporary folder."""
    store = ResultStore(data.spark, root or allocate_temp_folder(data.spark, "results"))
    store.store_base(data.records)
    store.merge(data.updates)
    return store.current()


def run_merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results after applying inserts, corrections and withdrawals."""
    return build_merged_results(ExamData(spark, data_dir))
