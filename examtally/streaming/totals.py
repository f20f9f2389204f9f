"""Incremental aggregates that retract a result's previous contribution when it is revised.

Each batch is merged into a :class:`ResultStore`, which reports the removed and added rows. These
deltas are applied to the totals, so totals are never recomputed from the candidate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examtally import schemas
from examtally.domain import SCHOOL_KEY
from examtally.errors import DataError
from examtally.folders import allocate_temp_folder
from examtally.functions.marks import to_points
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    explode_entities,
)
from examtally.operators.schools import school_attendance
from examtally.operators.statistics import grade_statistics, rollup_grade_counts
from examtally.operators.updates import apply_attendance_deltas, signed_deltas
from examtally.operators.years import list_years
from examtally.plans.exam_data import ExamData
from examtally.plans.merge import ResultStore
from examtally.sources.commit_log import partition_by_year_and_bucket
from examtally.sources.keyed_table import KeyedTable
from examtally.streaming.job import StreamingJob, replay

_ENTITY_KEY_DDL = "exam_year int, level int, entity_id string"
_FREQUENCIES_SCHEMA = f"{_ENTITY_KEY_DDL}, points int, candidates bigint"
_STATISTICS_SCHEMA = f"{_ENTITY_KEY_DDL}, {schemas.STATISTICS}"
_ATTENDANCE_SCHEMA = "exam_year int, school_id bigint, present bigint, absent bigint"
_IS_EMPTY_CONDITION = "present + absent = 0"


class CountyStatistics(StreamingJob):
    """Maintains national and county attendance, mean and exact top shares from the feed alone."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.results = ResultStore(spark, root)
        self.frequencies = KeyedTable(
            spark,
            f"{root}/frequencies",
            _FREQUENCIES_SCHEMA,
            [*ENTITY_COLUMNS, "points"],
        )
        self.statistics = KeyedTable(
            spark, f"{root}/statistics", _STATISTICS_SCHEMA, ENTITY_COLUMNS
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's deltas to the grade counts and recompute the statistics from them."""
        deltas = signed_deltas(self.results.merge(batch_df, batch_id))
        count_deltas = explode_entities(deltas, [NATION, COUNTY]).select(
            *ENTITY_COLUMNS,
            to_points("mev").alias("points"),
            col("sign").alias("candidates"),
        )
        updated_counts = rollup_grade_counts(
            self.frequencies.read(before=batch_id).unionByName(count_deltas),
            ENTITY_COLUMNS,
        )
        self.frequencies.replace(updated_counts.filter(col("candidates") > 0), batch_id)
        self.statistics.replace(
            grade_statistics(self.frequencies.read(), ENTITY_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class SchoolAttendance(StreamingJob):
    """Maintains attendance per school, initialized from the result lists and updated by the feed.

    Counts are stored for every school code, so they are available as soon as a later patch adds a
    school to ``schools``.
    """

    def __init__(self, spark: SparkSession, root: str, schools: DataFrame):
        super().__init__(spark, root)
        self.schools = schools
        self.results = ResultStore(spark, root)
        self.attendance = KeyedTable(
            spark,
            f"{root}/attendance",
            _ATTENDANCE_SCHEMA,
            SCHOOL_KEY,
            deleted_when=_IS_EMPTY_CONDITION,
            partitions=partition_by_year_and_bucket(spark, "school_id"),
            sorted_by="school_id",
        )

    @classmethod
    def over(cls, data: ExamData, root: str) -> "SchoolAttendance":
        job = cls(data.spark, root, data.patched)
        job.store_base(data.records)
        return job

    def store_base(self, records: DataFrame) -> None:
        """Store the baseline results and their counts, unless an earlier run already did.

        Call this before the first batch. Adding another year's result list to a job that has
        already started raises :class:`DataError`.
        """
        if not self.attendance.next_version():
            self.results.store_base(records)
            baseline = self.results.lists.read().withColumnRenamed("mev", "grade")
            self.attendance.replace(school_attendance(baseline), 0)
        input_years = list_years(records.filter(col("candidate_id").isNotNull()))
        if missing_years := sorted({*input_years} - {*self.results.lists.years()}):
            raise DataError(
                f"{self.root} started without the lists of {missing_years}; start a new job"
            )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the schools affected by a batch, deleting those left with no candidates."""
        version = batch_id + 1
        deltas = signed_deltas(self.results.merge(batch_df, batch_id))
        stored_counts = self.attendance.lookup(deltas, before=version)
        self.attendance.upsert(apply_attendance_deltas(stored_counts, deltas), version)

    def result(self) -> DataFrame:
        school_names = self.schools.select(*SCHOOL_KEY, "school_name")
        joined = school_names.join(self.attendance.read(), SCHOOL_KEY)
        return joined.select(
            "exam_year", "school_id", "school_name", "present", "absent"
        )


def run_stream_county_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the national and county statistics."""
    job = CountyStatistics(spark, allocate_temp_folder(spark, "county-statistics"))
    return replay(job, ExamData(spark, data_dir).updates)


def run_stream_school_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed on top of the result lists and return attendance per school."""
    data = ExamData(spark, data_dir)
    job = SchoolAttendance.over(data, allocate_temp_folder(spark, "school-attendance"))
    return replay(job, data.updates)
