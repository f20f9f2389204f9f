"""Merge republished results into the existing results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    date_from_unix_date,
    desc_nulls_last,
    floor,
    inline,
    lag,
    lit,
    struct,
    unix_seconds,
    when,
)

from examtally.domain import CANDIDATE_KEY, MARK_FIELDS, SCHOOL_KEY
from examtally.functions.marks import is_present
from examtally.operators.candidates import IDENTITY_COLUMNS, RECORD_ORDER, to_candidates
from examtally.operators.dedupe import first_per_key

# Update kinds that jobs handle specially. Any other kind simply overwrites the result.
INITIAL = "initial"
APPEAL = "appeal"
WITHDRAWAL = "withdrawal"

# Updates are ordered by publication time (null is earliest), with ties won by the highest id.
VERSION_COLUMNS = ("published_at", "update_id")

# Columns that totals are grouped by, so a revision stores their values from the row it replaces.
_TOTALS_COLUMNS = ("county", "school_id", "mev")

_SECONDS_PER_DAY = 24 * 60 * 60


def is_withdrawal() -> Column:
    """Return whether an update withdraws its candidate; never null."""
    return col("change_kind").eqNullSafe(WITHDRAWAL)


def publication_date() -> Column:
    """Return an update's UTC publication date, regardless of the session time zone."""
    epoch_days = floor(unix_seconds("published_at") / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def get_null_key_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated updates with a null ``candidate_id``, tagged with a ``reason``."""
    null_key_updates = updates.filter(col("candidate_id").isNull()).distinct()
    return null_key_updates.withColumn("reason", lit("null_key"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each candidate and year."""
    valid_updates = updates.filter(col("candidate_id").isNotNull())
    return first_per_key(
        valid_updates,
        CANDIDATE_KEY,
        [desc_nulls_last(name) for name in VERSION_COLUMNS],
    )


def _totals_contribution() -> Column:
    return when(~col("is_withdrawn"), struct(*_TOTALS_COLUMNS))


def to_initial_results(first_records: DataFrame) -> DataFrame:
    """Convert the candidates' first records to initial results, with no updates applied."""
    return first_records.select(
        *IDENTITY_COLUMNS,
        *MARK_FIELDS,
        lit(None).cast("timestamp").alias("published_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit(False).alias("is_withdrawn"),
        when(lit(False), struct(*_TOTALS_COLUMNS)).alias("replaced"),
    )


def compute_revisions(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Return rows to upsert for candidates whose latest update is newer than any current result.

    Withdrawn candidates keep a tombstone row, so a late-arriving older update cannot restore them.
    ``replaced`` holds the candidate's previous contribution to the totals, if any.
    """
    current_results = results.select(
        *CANDIDATE_KEY,
        struct(*VERSION_COLUMNS).alias("known_version"),
        _totals_contribution().alias("replaced"),
    )
    known_version = col("known_version")
    return (
        get_latest_updates(updates)
        .join(current_results, CANDIDATE_KEY, "left")
        .filter(known_version.isNull() | (struct(*VERSION_COLUMNS) > known_version))
        .select(
            *IDENTITY_COLUMNS,
            *MARK_FIELDS,
            *VERSION_COLUMNS,
            is_withdrawal().alias("is_withdrawn"),
            "replaced",
        )
    )


def apply_revisions(candidates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the candidates table and delete withdrawn candidates."""
    unchanged = candidates.join(revisions, CANDIDATE_KEY, "left_anti").select(
        candidates.columns
    )
    return unchanged.unionByName(to_candidates(revisions.filter(~col("is_withdrawn"))))


def daily_revisions(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each candidate's final result for each ``day`` it changed, and what it ``replaced``.

    ``records`` and undated updates form the initial state, whose day is null. Each day's versions
    are deduplicated before the shuffle, so the window has one row per day no matter how many
    updates a candidate has.
    """
    versions = (
        records.unionByName(updates, allowMissingColumns=True)
        .filter(col("candidate_id").isNotNull())
        .withColumns({"day": publication_date(), "is_withdrawn": is_withdrawal()})
    )
    latest_first = [*map(desc_nulls_last, VERSION_COLUMNS), *RECORD_ORDER]
    latest_per_day = first_per_key(versions, [*CANDIDATE_KEY, "day"], latest_first)
    candidate_window = Window.partitionBy(*CANDIDATE_KEY).orderBy(
        asc_nulls_first("day")
    )
    return latest_per_day.withColumn(
        "replaced", lag(_totals_contribution()).over(candidate_window)
    )


def signed_deltas(revisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert revisions to deltas for totals: ``sign`` is -1 for old values and +1 for new ones."""
    retraction = struct(lit(-1).alias("sign"), col("replaced").alias("result"))
    addition = struct(lit(1).alias("sign"), _totals_contribution().alias("result"))
    deltas = revisions.select(
        "exam_year", *extra_cols, inline(array(retraction, addition))
    )
    return deltas.filter(col("result").isNotNull()).select(
        "exam_year", *extra_cols, "sign", "result.*"
    )


def apply_attendance_deltas(attendance: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed deltas to the ``present`` and ``absent`` counts per year and school id."""
    present_delta = when(is_present("mev"), col("sign")).otherwise(0)
    school_deltas = deltas.filter(col("school_id").isNotNull()).select(
        *SCHOOL_KEY,
        present_delta.alias("present"),
        (col("sign") - present_delta).alias("absent"),
    )
    sums = (F.sum(name).alias(name) for name in ("present", "absent"))
    return (
        attendance.select(school_deltas.columns)
        .union(school_deltas)
        .groupBy(*SCHOOL_KEY)
        .agg(*sums)
    )
