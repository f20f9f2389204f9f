"""Streaming jobs under redelivery, reversed arrival and failures in the middle of a batch."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from examtally import schemas
from examtally.errors import DataError
from examtally.plain_sql import plain_sql
from examtally.sources.commit_log import CommitLog
from examtally.streaming.job import replay
from examtally.streaming.monitors import (
    AppealTurnaround,
    HourlyPublications,
    ResultAlerts,
)
from examtally.streaming.results import CandidateFileLoader, LatestResults
from examtally.streaming.totals import CountyStatistics, SchoolAttendance
from tests.comparing import assert_same_rows, run_sql
from tests.faults import FAULT_MESSAGE, stop
from tests.tables import collect_sorted_rows, table

STATEMENTS = {
    CandidateFileLoader: "stream_candidate_files",
    LatestResults: "stream_latest_results",
    CountyStatistics: "stream_county_statistics",
    SchoolAttendance: "stream_school_attendance",
    HourlyPublications: "stream_hourly_publications",
    ResultAlerts: "stream_result_alerts",
    AppealTurnaround: "stream_appeal_turnaround",
}


class StreamingHarness:
    """Lands parts of the archive and runs the job, as a new instance each time."""

    def __init__(self, job_type, data, folder):
        self.job_type, self.data = job_type, data
        self.landing = str(folder / "landing")
        self.root = str(folder / "job")
        archive = (
            data.candidate_files if job_type is CandidateFileLoader else data.updates
        )
        part = pmod(F.hash(archive.columns[0]), 3)
        self.first = archive.filter(part != 0)
        self.second = archive.filter(part != 1)

    def land(self, rows):
        rows.write.mode("append").parquet(self.landing)

    def run(self):
        job = self.job_type.over(self.data, self.root)
        arrivals = self.data.spark.readStream.schema(job.feed_schema).parquet(
            self.landing
        )
        job.start(arrivals).awaitTermination()
        return job

    def expected(self):
        return run_sql(plain_sql(STATEMENTS[self.job_type]), self.data.data_dir)


@pytest.mark.parametrize(
    ("job_type", "last_table_written"),
    [
        (CandidateFileLoader, "candidates"),
        (LatestResults, "inbox"),
        (LatestResults, "results"),
        (CountyStatistics, "frequencies"),
        (SchoolAttendance, "results"),
        (HourlyPublications, "hours"),
        (ResultAlerts, "alerts"),
        (AppealTurnaround, "pairs"),
    ],
)
def test_a_batch_that_stopped_after_a_write_counts_once(
    dirty, tmp_path, monkeypatch, job_type, last_table_written
):
    def write_then_stop(log, *arguments, write=CommitLog._write, **options):
        commit = write(log, *arguments, **options)
        return stop() if log.path.endswith(last_table_written) else commit

    feed = StreamingHarness(job_type, dirty, tmp_path)
    job_type.over(dirty, feed.root)
    feed.land(feed.first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=FAULT_MESSAGE
    ):
        patch.setattr(CommitLog, "_write", write_then_stop)
        feed.run()
    feed.land(feed.second)
    assert_same_rows(feed.run().result(), feed.expected())


@pytest.mark.parametrize("job_type", [ResultAlerts, AppealTurnaround])
def test_redelivered_and_late_updates_are_appended_once(dirty, tmp_path, job_type):
    feed = StreamingHarness(job_type, dirty, tmp_path)
    feed.land(feed.first)
    feed.run()
    feed.land(feed.second)
    assert_same_rows(feed.run().result(), feed.expected())


def test_an_appeal_meets_only_its_candidates_updates_of_neighbouring_weeks(
    spark, tmp_path
):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    updates = [
        {"candidate_id": f"C{person}", "published_at": start + timedelta(weeks=week)}
        for person in range(40)
        for week in range(6)
    ]
    job = AppealTurnaround(spark, str(tmp_path))
    job.inbox.admit(table(spark, schemas.RESULT_UPDATES, updates), 0)
    arrived = table(spark, schemas.RESULT_UPDATES, [{**updates[3], "update_id": 0}])
    appeal = job.inbox.admit(arrived, 1)
    assert collect_sorted_rows(job.possible_partners(appeal, 1), "update_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert job.inbox.earlier(1, near=appeal).count() <= 6


def test_pairing_appeals_leaves_no_folder_per_batch(
    spark, dirty, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "examtally.folders._shared_root", lambda _: str(tmp_path / "shared")
    )
    job = AppealTurnaround(spark, str(tmp_path / "job"))
    job.store_batch(dirty.updates, 0)
    assert not job.result().isEmpty() and list((tmp_path / "shared").iterdir()) == []


def test_a_started_attendance_job_refuses_to_ignore_a_new_list(dirty, tmp_path):
    job = SchoolAttendance(dirty.spark, str(tmp_path), dirty.patched)
    job.store_base(dirty.records.filter("exam_year < 2024"))
    with pytest.raises(DataError, match="2024"):
        job.store_base(dirty.records)


def test_many_small_deliveries_give_the_same_result(dirty, tmp_path):
    job = CandidateFileLoader.over(dirty, str(tmp_path))
    job.candidates = replace(job.candidates, fold_every=2)
    expected = run_sql(plain_sql("stream_candidate_files"), dirty.data_dir)
    assert_same_rows(replay(job, dirty.candidate_files, deliveries=6), expected)


@pytest.mark.parametrize(
    ("job_type", "reasons"),
    [
        (CandidateFileLoader, {"stray_name", "no_text", "not_an_array_of_objects"}),
        (LatestResults, {"null_key"}),
    ],
)
def test_unusable_input_is_quarantined(dirty, tmp_path, job_type, reasons):
    feed = StreamingHarness(job_type, dirty, tmp_path)
    feed.land(feed.first.union(feed.second))
    quarantined = feed.run().quarantine.read()
    rows = collect_sorted_rows(quarantined, quarantined.columns[0], "reason")
    assert {reason for _, reason in rows} == reasons
    assert len(rows) == len(set(rows))


def test_a_running_stream_updates_its_table_after_each_batch(spark, dirty, tmp_path):
    feed = StreamingHarness(HourlyPublications, dirty, tmp_path)
    job = HourlyPublications.over(dirty, feed.root)
    feed.land(feed.first)
    arrivals = spark.readStream.schema(job.feed_schema).parquet(feed.landing)
    query = job.start(arrivals, every="100 milliseconds")
    try:
        query.processAllAvailable()
        counted = sum(
            updates for (updates,) in collect_sorted_rows(job.result(), "updates")
        )
        assert (
            counted == feed.first.filter("published_at IS NOT NULL").distinct().count()
        )
        feed.land(feed.second)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), feed.expected())
