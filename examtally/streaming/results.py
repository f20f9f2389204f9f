"""Streaming jobs that maintain each candidate's latest result as files and updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from examtally.domain import CANDIDATE_KEY
from examtally.folders import allocate_temp_folder
from examtally.operators.candidates import deduplicate_records, flag_presence
from examtally.operators.updates import (
    VERSION_COLUMNS,
    is_withdrawal,
    get_null_key_updates,
)
from examtally.plans.exam_data import ExamData
from examtally.plans.merge import get_update_quarantine_table
from examtally.schemas import CANDIDATE_FILES, MARK_TYPE
from examtally.session import run_concurrently
from examtally.sources.candidate_json import (
    parse_candidate_files,
    get_parsed_records,
    get_rejected_files,
)
from examtally.sources.keyed_table import KeyedTable
from examtally.sources.revisions import get_candidate_table_layout
from examtally.streaming.inbox import Inbox
from examtally.streaming.job import StreamingJob, replay

_FILE_VERSION_COLUMNS = ("fetched_at", "file_id")

_FILE_RESULT_SCHEMA = (
    "exam_year int, candidate_id string, county string, school_id bigint, "
    f"grade {MARK_TYPE}, is_present boolean, file_id bigint, fetched_at timestamp"
)
_REJECTED_FILE_SCHEMA = "file_id bigint, exam_year int, file_name string, fetched_at timestamp, reason string"
_UPDATE_SCHEMA = (
    "exam_year int, candidate_id string, update_id bigint, published_at timestamp, "
    f"county string, school_id bigint, grade {MARK_TYPE}, is_withdrawn boolean"
)
_LATEST_RESULT_SCHEMA = f"{_UPDATE_SCHEMA}, versions bigint"


class CandidateFileLoader(StreamingJob):
    """Ingests result files as they arrive, keeping each candidate's most recently fetched record."""

    feed_schema = CANDIDATE_FILES
    arrival_column = "fetched_at"

    def __init__(self, spark: SparkSession, root: str, counties: DataFrame):
        super().__init__(spark, root)
        self.counties = counties
        self.candidates = KeyedTable(
            spark,
            f"{root}/candidates",
            _FILE_RESULT_SCHEMA,
            CANDIDATE_KEY,
            newest_by=_FILE_VERSION_COLUMNS,
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine/files", _REJECTED_FILE_SCHEMA, ["file_id"]
        )

    @classmethod
    def over(cls, data: ExamData, root: str) -> "CandidateFileLoader":
        return cls(data.spark, root, data.counties)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a batch of files once, then upsert its candidates and rejected files."""
        parsed = parse_candidate_files(batch_df, self.counties).persist()
        latest_records = deduplicate_records(
            get_parsed_records(parsed), [*map(desc, _FILE_VERSION_COLUMNS), "record_no"]
        )
        candidates = flag_presence(latest_records.withColumnRenamed("mev", "grade"))
        try:
            run_concurrently(
                self.spark,
                lambda: self.candidates.upsert(candidates, batch_id),
                lambda: self.quarantine.upsert(
                    get_rejected_files(parsed).distinct(), batch_id
                ),
            )
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return self.candidates.read()


class LatestResults(StreamingJob):
    """Maintains the latest update and the number of distinct updates for each candidate."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.inbox = Inbox(spark, root, _UPDATE_SCHEMA, sorted_by="update_id")
        self.results = KeyedTable(
            spark,
            f"{root}/results",
            _LATEST_RESULT_SCHEMA,
            CANDIDATE_KEY,
            **get_candidate_table_layout(spark),
        )
        self.quarantine = get_update_quarantine_table(spark, root)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._fold_in(
                batch_df.filter(col("candidate_id").isNotNull()), batch_id
            ),
            lambda: self.quarantine.upsert(get_null_key_updates(batch_df), batch_id),
        )

    def _fold_in(self, updates: DataFrame, batch_id: int) -> None:
        """Merge previously unseen updates into their candidates' stored rows."""
        normalized = updates.withColumns(
            {"grade": col("mev"), "is_withdrawn": is_withdrawal()}
        )
        new_updates = self.inbox.admit(normalized, batch_id).withColumn(
            "versions", lit(1)
        )
        latest_update = F.max(
            struct(*VERSION_COLUMNS, "county", "school_id", "grade", "is_withdrawn")
        )
        merged = (
            new_updates.unionByName(self.results.lookup(new_updates, before=batch_id))
            .groupBy(*CANDIDATE_KEY)
            .agg(latest_update.alias("newest"), F.sum("versions").alias("versions"))
            .select(*CANDIDATE_KEY, "newest.*", "versions")
        )
        self.results.upsert(merged, batch_id)

    def result(self) -> DataFrame:
        return self.results.read()


def run_stream_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived result files in download order and return the candidates."""
    data = ExamData(spark, data_dir)
    job = CandidateFileLoader.over(data, allocate_temp_folder(spark, "candidate-files"))
    return replay(job, data.candidate_files)


def run_stream_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each candidate's latest result."""
    job = LatestResults(spark, allocate_temp_folder(spark, "latest-results"))
    return replay(job, ExamData(spark, data_dir).updates)
