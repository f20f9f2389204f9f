"""Anomaly detection on initial marks. Findings call for review but are not proof of misconduct."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from examtally.analysis.appeals import explode_papers
from examtally.domain import PASS_MARK, SCHOOL_KEY, SUBJECTS
from examtally.functions.marks import to_points
from examtally.operators.candidates import deduplicate_records
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    explode_entities,
)
from examtally.operators.skew import salted_repartition
from examtally.sources.raw_tables import RawTables

# Four adjacent bands of marks. Band 0 starts at the pass mark.
_BAND_OFFSETS = {"well_below": -2, "just_below": -1, "just_above": 0, "well_above": 1}

# Grouping set ids in the ``grouping`` column: by both marks, the first, the second or neither.
_BY_BOTH, _BY_FIRST, _BY_SECOND, _BY_NEITHER = range(4)


def detect_pass_mark_bunching(
    records: DataFrame, pass_mark: float = PASS_MARK, band_width: float = 0.5
) -> DataFrame:
    """Estimate how many papers were raised to a pass, per subject, nationally and by county.

    Papers are counted in four bands of ``band_width`` around the pass mark. In a smooth
    distribution the counts are roughly quadratic, so their third difference is about 0, and each
    paper raised from just below to just above adds 6 to its magnitude. ``lifted`` is the resulting
    estimate, and ``z`` is its z-score assuming Poisson counts.
    """
    band = floor(
        (to_points("initial") - round(pass_mark * 100)) / round(band_width * 100)
    )
    papers = explode_papers(deduplicate_records(records)).withColumn("band", band)
    near_pass_mark = papers.filter(col("band").isin(*_BAND_OFFSETS.values()))
    count_exprs = (
        count_if(col("band") == offset).alias(name)
        for name, offset in _BAND_OFFSETS.items()
    )
    band_counts = (
        explode_entities(near_pass_mark, [NATION, COUNTY])
        .groupBy(*ENTITY_COLUMNS, "subject")
        .agg(*count_exprs)
    )

    well_below, just_below, just_above, well_above = map(col, _BAND_OFFSETS)
    discontinuity = 3 * (just_above - just_below) - (well_above - well_below)
    variance = 9 * (just_above + just_below) + well_above + well_below
    return band_counts.withColumns(
        {"lifted": discontinuity / 6, "z": discontinuity / sqrt(variance)}
    )


def _count_equal_mark_groups(
    attendees: DataFrame, mark_columns: list[str], profile: DataFrame
) -> DataFrame:
    """Return the ``size`` of each school's groups per ``grouping``, omitting most singletons.

    Nearly all groups are singletons. An unsalted school is counted entirely within one task, so
    its singletons are filtered out before they are shuffled.
    """
    first_mark, second_mark = map(col, mark_columns)
    grouping_sets = {
        _BY_BOTH: (first_mark, second_mark),
        _BY_FIRST: (first_mark, None),
        _BY_SECOND: (None, second_mark),
        _BY_NEITHER: (None, None),
    }
    group_columns = ["grouping", "one", "other"]
    group_structs = (
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(group_columns, (grouping, *marks))
            )
        )
        for grouping, marks in grouping_sets.items()
    )
    salted = salted_repartition(attendees, SCHOOL_KEY, mark_columns, profile)
    exploded = salted.select(*SCHOOL_KEY, "piece", inline(array(*group_structs)))
    partial_counts = exploded.groupBy(exploded.columns).count()
    pruned_counts = partial_counts.filter((col("count") > 1) | col("piece").isNotNull())
    return pruned_counts.groupBy(*SCHOOL_KEY, *group_columns).agg(
        F.sum("count").alias("size")
    )


def detect_matching_marks(records: DataFrame) -> DataFrame:
    """Find schools where candidates have the same initial marks in both compulsory papers.

    Far more matches than expected by chance suggest copying, or one result recorded under several
    codes. ``matched`` counts the candidates with a match. ``expected_pairs`` is the baseline for
    ``matching_pairs`` if the two papers were independent; they are correlated through ability, so
    a modest excess is normal. Pair counts are derived from group sizes, without a self-join.
    """
    mark_columns = [subject.initial for subject in SUBJECTS[:2]]
    first_mark, second_mark = map(col, mark_columns)
    attendees = deduplicate_records(records).filter(
        col("school_id").isNotNull() & (first_mark > 0) & (second_mark > 0)
    )
    groups = _count_equal_mark_groups(attendees, mark_columns, profile=records)

    def group_size(grouping: int) -> Column:
        return when(col("grouping") == grouping, col("size"))

    def count_pairs(grouping: int) -> Column:
        return F.sum(group_size(grouping) / 2 * (group_size(grouping) - 1))

    expected_pairs = try_divide(
        count_pairs(_BY_FIRST) * count_pairs(_BY_SECOND), count_pairs(_BY_NEITHER)
    )
    return (
        groups.filter(col("size") > 1)
        .groupBy("exam_year", "school_id")
        .agg(
            F.sum(group_size(_BY_NEITHER)).alias("candidates"),
            F.sum(group_size(_BY_BOTH)).alias("matched"),
            F.max(group_size(_BY_BOTH)).alias("largest_group"),
            count_pairs(_BY_BOTH).alias("matching_pairs"),
            expected_pairs.alias("expected_pairs"),
        )
        .filter(col("matched").isNotNull())
    )


def run_pass_mark_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for fewer papers just below the pass mark than the adjacent bands predict."""
    return detect_pass_mark_bunching(RawTables(spark, data_dir).records)


def run_matching_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected matches on both compulsory marks within schools."""
    return detect_matching_marks(RawTables(spark, data_dir).records)
