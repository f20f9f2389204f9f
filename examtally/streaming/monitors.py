"""Feed monitoring: update volume, data quality alerts and appeal turnaround time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from examtally.domain import CANDIDATE_KEY, SCHOOL_KEY, SUBJECTS
from examtally.folders import materialize, materialized, allocate_temp_folder
from examtally.functions.marks import has_appeal_mismatch, floor_divide, is_out_of_range
from examtally.functions.rules import any_of, matching_condition_names
from examtally.functions.text import or_empty
from examtally.operators.counties import lookup_county_name
from examtally.operators.skew import salted_join, two_sided_salted_join
from examtally.operators.updates import APPEAL, INITIAL, is_withdrawal
from examtally.plans.exam_data import ExamData
from examtally.schemas import MARK_TYPE, MARK_DIFFERENCE_TYPE, columns_ddl
from examtally.sources.commit_log import CommitLog, partition_by_bucket
from examtally.sources.keyed_table import KeyedTable
from examtally.streaming.inbox import Inbox, deduplicate_updates
from examtally.streaming.job import StreamingJob, replay

# An update that takes longer than this to arrive counts as late.
LATENESS_THRESHOLD = timedelta(hours=1)

# Appeals are due within this period after the initial publication.
APPEAL_PERIOD = timedelta(days=7)

_PUBLICATION_SCHEMA = (
    "update_id bigint, published_at timestamp, received_at timestamp, change_kind string, "
    "county string"
)
_HOUR_KEY = ["hour_start", "county"]
_HOURLY_COUNT_COLUMNS = ("updates", "appeals", "withdrawals", "late_updates")
_HOURLY_SCHEMA = (
    f"hour_start timestamp, county string, {columns_ddl(_HOURLY_COUNT_COLUMNS, 'bigint')}, "
    "last_received_at timestamp"
)
_ALERT_SCHEMA = "update_id bigint, rule string, exam_year int, candidate_id string, published_at timestamp"
_APPEAL_EVENT_SCHEMA = (
    "update_id bigint, published_at timestamp, change_kind string, exam_year int, "
    f"candidate_id string, county string, mev {MARK_TYPE}"
)
_TURNAROUND_SCHEMA = (
    "initial_id bigint, appeal_id bigint, exam_year int, candidate_id string, county string, "
    f"wait_seconds bigint, grade_change {MARK_DIFFERENCE_TYPE}"
)


def hourly_publications(updates: DataFrame) -> DataFrame:
    """Count already deduplicated, timestamped updates by UTC publication hour and county."""
    hour = timestamp_seconds(floor(unix_seconds("published_at") / 3600) * 3600)
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    return updates.groupBy(
        hour.alias("hour_start"), or_empty("county").alias("county")
    ).agg(
        count("*").alias("updates"),
        count_if(col("change_kind") == APPEAL).alias("appeals"),
        count_if(is_withdrawal()).alias("withdrawals"),
        count_if(delay_micros > LATENESS_THRESHOLD // timedelta.resolution).alias(
            "late_updates"
        ),
        F.max("received_at").alias("last_received_at"),
    )


def result_alerts(
    updates: DataFrame, schools: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return one alert for each validation rule that a published result violates."""
    registered_schools = schools.select(*SCHOOL_KEY, lit(True).alias("is_registered"))
    results = lookup_county_name(updates.filter(~is_withdrawal()), counties)
    enriched = salted_join(
        results, registered_schools, SCHOOL_KEY, "left", spread_by=["update_id"]
    )
    rules = {
        "appeal_mismatch": any_of(has_appeal_mismatch(subject) for subject in SUBJECTS),
        "grade_range": is_out_of_range("mev"),
        "unknown_school": col("is_registered").isNull(),
        "unknown_county": col("county_name").isNull(),
        "null_key": col("candidate_id").isNull(),
    }
    violated_rule = explode(matching_condition_names(rules)).alias("rule")
    return enriched.select(
        "update_id", violated_rule, "exam_year", "candidate_id", "published_at"
    )


def appeal_turnaround(initials: DataFrame, appeals: DataFrame) -> DataFrame:
    """Join initial publications to the appeal outcomes published within ``APPEAL_PERIOD``.

    The join key includes a time bucket, so an update is only compared with the same candidate's
    updates that are close enough in time to match.
    """
    period_micros = APPEAL_PERIOD // timedelta.resolution
    published_micros = unix_micros("published_at")
    period = floor_divide(
        published_micros - pmod(published_micros, period_micros), period_micros
    )
    grade = when(col("mev") > 0, col("mev"))
    payload = struct(
        "update_id", "county", published_micros.alias("moment"), grade.alias("grade")
    )

    def prepare_join_side(
        updates: DataFrame, change_kind: str, period_col: Column
    ) -> DataFrame:
        filtered = updates.filter(col("change_kind") == change_kind).withColumn(
            change_kind, payload
        )
        return filtered.select(*CANDIDATE_KEY, period_col.alias("period"), change_kind)

    pairs = two_sided_salted_join(
        prepare_join_side(initials, INITIAL, period),
        prepare_join_side(appeals, APPEAL, explode(array(period - 1, period))),
        [*CANDIDATE_KEY, "period"],
        left_id=INITIAL,
        right_id=APPEAL,
    )
    initial, appeal = col(INITIAL), col(APPEAL)
    wait_micros = appeal["moment"] - initial["moment"]
    return pairs.filter(wait_micros.between(0, period_micros)).select(
        initial["update_id"].alias("initial_id"),
        appeal["update_id"].alias("appeal_id"),
        "exam_year",
        "candidate_id",
        appeal["county"].alias("county"),
        floor_divide(wait_micros, 1_000_000).alias("wait_seconds"),
        (appeal["grade"] - initial["grade"]).alias("grade_change"),
    )


class HourlyPublications(StreamingJob):
    """Maintains :func:`hourly_publications` in a table. Late data revises its publication hour."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.inbox = Inbox(spark, root, _PUBLICATION_SCHEMA)
        self.hours = KeyedTable(spark, f"{root}/hours", _HOURLY_SCHEMA, _HOUR_KEY)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's new updates to the counts for their publication hours."""
        new_updates = self.inbox.admit(
            batch_df.filter(col("published_at").isNotNull()), batch_id
        )
        batch_counts = hourly_publications(new_updates)
        grouped = batch_counts.unionByName(
            self.hours.lookup(batch_counts, before=batch_id)
        ).groupBy(*_HOUR_KEY)
        sums = (F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
        last_received_at = F.max("last_received_at").alias("last_received_at")
        self.hours.upsert(grouped.agg(*sums, last_received_at), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class ResultAlerts(StreamingJob):
    """Appends :func:`result_alerts` to a table, skipping updates that already raised alerts."""

    def __init__(
        self, spark: SparkSession, root: str, schools: DataFrame, counties: DataFrame
    ):
        super().__init__(spark, root)
        self.schools = schools
        self.counties = counties
        self.alerts = CommitLog(spark, f"{root}/alerts", _ALERT_SCHEMA)

    @classmethod
    def over(cls, data: ExamData, root: str) -> "ResultAlerts":
        schools = materialize(data.patched.select(*SCHOOL_KEY), "school-codes")
        return cls(data.spark, root, schools, data.counties)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a batch. Valid updates need no state, as they stay valid when redelivered."""
        unreported = deduplicate_updates(batch_df, self.alerts.read(before=batch_id))
        self.alerts.append(
            result_alerts(unreported, self.schools, self.counties), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class AppealTurnaround(StreamingJob):
    """Appends each :func:`appeal_turnaround` pair once both sides of the join have arrived."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        period_expr = (
            f"int(floor(unix_seconds(published_at) / {APPEAL_PERIOD.total_seconds()}))"
        )
        bucket_spec = partition_by_bucket(spark, "candidate_id")
        self.inbox = Inbox(
            spark,
            root,
            _APPEAL_EVENT_SCHEMA,
            partitions={"period": period_expr, **bucket_spec},
        )
        self.pairs = CommitLog(spark, f"{root}/pairs", _TURNAROUND_SCHEMA)

    def possible_partners(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Read the same candidates' updates from earlier batches, in the same or adjacent periods."""
        published_seconds = unix_seconds("published_at")
        period_seconds = int(APPEAL_PERIOD.total_seconds())
        timestamps = (
            timestamp_seconds(published_seconds + offset * period_seconds)
            for offset in (-1, 0, 1)
        )
        lookup_rows = updates.withColumn("published_at", explode(array(*timestamps)))
        candidate_keys = updates.select(*CANDIDATE_KEY).distinct()
        prior_updates = self.inbox.earlier(batch_id, near=lookup_rows).join(
            candidate_keys, CANDIDATE_KEY, "left_semi"
        )
        return prior_updates.select(updates.columns)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join new appeals to all initial publications, and new publications to prior appeals."""
        events = batch_df.filter(col("change_kind").isin(INITIAL, APPEAL))
        new_updates = self.inbox.admit(
            events.dropna(subset=["candidate_id", "published_at"]), batch_id
        )
        with materialized(
            self.possible_partners(new_updates, batch_id), "partners"
        ) as prior_updates:
            new_appeal_pairs = appeal_turnaround(
                prior_updates.union(new_updates), new_updates
            )
            self.pairs.append(
                new_appeal_pairs.union(appeal_turnaround(new_updates, prior_updates)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.pairs.read()


def run_stream_hourly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return its volume by hour and county."""
    job = HourlyPublications(spark, allocate_temp_folder(spark, "hourly-publications"))
    return replay(job, ExamData(spark, data_dir).updates)


def run_stream_result_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the alerts raised."""
    data = ExamData(spark, data_dir)
    return replay(
        ResultAlerts.over(data, allocate_temp_folder(spark, "alerts")), data.updates
    )


def run_stream_appeal_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the wait time and grade change of each matched appeal."""
    job = AppealTurnaround(spark, allocate_temp_folder(spark, "appeal-turnaround"))
    return replay(job, ExamData(spark, data_dir).updates)
