"""Joins and attendance aggregations between candidates and schools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from examtally.domain import RURAL, SCHOOL_ATTRIBUTES, SCHOOL_KEY, URBAN
from examtally.operators.skew import salted_join
from examtally.operators.statistics import attendance_counts


def count_cohorts(candidates: DataFrame) -> DataFrame:
    """Count ``present`` and ``absent`` per year, school id and county, including null keys."""
    return candidates.groupBy(*SCHOOL_KEY, "county").agg(*attendance_counts())


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Return each cohort's total candidate count as ``weight``."""
    weight = col("present") + col("absent")
    return cohorts.select(*SCHOOL_KEY, "county", weight.alias("weight"))


def school_attendance(candidates: DataFrame, counted: bool = False) -> DataFrame:
    """Count ``present`` and ``absent`` per year and school id, including unregistered schools.

    Set ``counted`` if ``candidates`` is already aggregated by :func:`count_cohorts`.
    """
    sums = [F.sum(name).alias(name) for name in ("present", "absent")]
    with_school_id = candidates.filter(col("school_id").isNotNull())
    return with_school_id.groupBy(*SCHOOL_KEY).agg(
        *(sums if counted else attendance_counts())
    )


def attach_attendance(schools: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add attendance counts to schools. They are null for a school without candidates."""
    return schools.join(attendance, SCHOOL_KEY, "left")


def find_orphan_schools(schools: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the schools that no candidate references in the same year."""
    return schools.join(
        candidates.select(*SCHOOL_KEY).distinct(), SCHOOL_KEY, "left_anti"
    )


def prune_orphan_schools(schools: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the schools with at least one candidate, present or absent, in the same year."""
    return schools.join(
        candidates.select(*SCHOOL_KEY).distinct(), SCHOOL_KEY, "left_semi"
    )


def schools_with_attendance(
    patched_schools: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Add attendance counts to the patched schools, dropping schools without candidates."""
    joined = attach_attendance(patched_schools, attendance)
    return joined.filter(col("present") + col("absent") > 0).select(
        "exam_year", "school_id", *SCHOOL_ATTRIBUTES, "present", "absent"
    )


def load_schools(
    patched_schools: DataFrame, candidates: DataFrame, counted: bool = False
) -> DataFrame:
    """Build the schools table: the patched schools that have candidates, with their attendance.

    See :func:`school_attendance` for ``counted``.
    """
    return schools_with_attendance(
        patched_schools, school_attendance(candidates, counted)
    )


def join_schools(
    candidates: DataFrame, schools: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Candidates with their school's attributes; those of unknown schools are dropped.

    ``county`` stays the candidate's. ``profile`` is as for :func:`salted_join`.
    """
    attributes = schools.select(*SCHOOL_KEY, *SCHOOL_ATTRIBUTES).drop("county")
    return salted_join(
        candidates, attributes, SCHOOL_KEY, spread_by=["candidate_id"], profile=profile
    )


def normalize_area(area_col: str = "area") -> Column:
    """Normalize an area to urban or rural. Anything but exactly ``RURAL`` counts as urban."""
    return when(col(area_col) == RURAL, RURAL).otherwise(URBAN)


def tag_area(
    candidates: DataFrame,
    schools: DataFrame,
    profile: DataFrame | None = None,
    row_id: str = "candidate_id",
) -> DataFrame:
    """Set every candidate's ``area``. Candidates of unknown schools count as urban.

    A busy school's rows are spread by ``row_id``. ``profile`` is as for :func:`salted_join`.
    """
    rural_schools = schools.filter(col("area") == RURAL).select(*SCHOOL_KEY, "area")
    untagged = candidates.drop("area")
    tagged = salted_join(
        untagged, rural_schools, SCHOOL_KEY, "left", spread_by=[row_id], profile=profile
    )
    return tagged.withColumn("area", normalize_area())
