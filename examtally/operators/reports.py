"""The two reports: the main report by entity and the county report.

The main report covers candidates of registered schools; the county report covers all candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    length,
    lit,
    row_number,
    spark_partition_id,
    struct,
    substring_index,
    when,
)

from examtally.domain import (
    ALL_AREAS,
    ENTITY_KEY,
    NATION_ID,
    REPORT_FIELDS,
    RURAL,
    SCHOOL_KEY,
    URBAN,
)
from examtally.functions.marks import from_points, to_points
from examtally.operators.entities import (
    ALL_GROUPINGS,
    ENTITY_COLUMNS,
    ENTITY_PARTITION_KEY,
    NATION_LEVEL,
    UPPER_GROUPINGS,
    Grouping,
    representative_school_aggs,
    with_entity_attributes,
    explode_entity_members,
    repartition_by_entity,
    label_entities,
    explode_entities,
)
from examtally.operators.schools import tag_area, normalize_area
from examtally.operators.skew import (
    MIN_TASKS,
    KeyProfile,
    profile_keys,
    profile_totals,
    salted_join,
    get_shuffle_partitions,
    estimate_task_count,
)
from examtally.operators.statistics import (
    attendance_counts,
    count_grades,
    grade_statistics,
    rank_grades,
    rollup_grade_counts,
)
from examtally.operators.years import distinct_years

REPORT_COLUMNS = (*ENTITY_COLUMNS, "name", "area", *REPORT_FIELDS)

# Grouping key for the finest granularity of the county report.
TERRITORY_KEY = ["exam_year", "county", "area"]

# Change status of an entity that is identical in both reports.
UNCHANGED = "same"

_COUNTY_KEY = ["county", "exam_year"]


def with_school_location(totals: DataFrame, schools: DataFrame) -> DataFrame:
    """Add locality and area to per-school totals, dropping those of unknown schools."""
    return totals.join(schools.select(*SCHOOL_KEY, "locality", "area"), SCHOOL_KEY)


def count_by_entity(members: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum ``candidates`` by entity and grade, keeping the inputs to pick a representative school.

    ``extra_group_cols`` are added to the grouping key and dropped from the result.
    """
    min_school_id = F.min("school_id").alias("school_id")
    group_cols = [*extra_group_cols, *ENTITY_KEY, "by_area", "county_length"]
    return rollup_grade_counts(members, group_cols, min_school_id).drop(
        *extra_group_cols
    )


def school_grades(candidates: DataFrame) -> DataFrame:
    """Project each candidate to their school, county and grade, with a count of 1."""
    points = to_points("grade").alias("points")
    unit_count = lit(1).alias("candidates")
    return candidates.select(*SCHOOL_KEY, "county", points, unit_count)


def profile_grades(grades: DataFrame, sizes: DataFrame | None = None) -> KeyProfile:
    """Profile the row count and the frequent school and county keys of ``grades``.

    Pass ``sizes``, with row counts by school and county in ``weight``, to avoid scanning ``grades``.
    """
    if sizes is not None:
        return profile_totals(sizes, SCHOOL_KEY, _COUNTY_KEY)
    return profile_keys(grades, SCHOOL_KEY, _COUNTY_KEY)


def repartition_grades(
    grades: DataFrame, schools: DataFrame, profile: KeyProfile | None = None
) -> tuple[DataFrame, int]:
    """Join grades to known schools and repartition, returning the result and its partition count.

    Each ``lot`` value is one partition of bounded size, so grouping by it needs no shuffle. A
    partition holds whole localities from a few counties, which leaves little to aggregate across
    partitions. An oversized locality or school is split by grade. Passing a ``profile`` from
    :func:`profile_grades` avoids a scan.
    """
    county_key = _COUNTY_KEY
    locality_key = ["locality", "exam_year"]
    profile = profile or profile_grades(grades)
    num_partitions = estimate_task_count(grades, profile.rows)
    locations = schools.select(*SCHOOL_KEY, "locality", "area")
    joined = salted_join(
        grades.withColumn("origin", spark_partition_id()),
        locations,
        SCHOOL_KEY,
        spread_by=["points", "origin"],
        busy=profile.busy(max(num_partitions, get_shuffle_partitions(grades))),
        tasks=num_partitions,
    )

    is_skewed = profile.busy(num_partitions).pieces(*SCHOOL_KEY) > 1
    if num_partitions > MIN_TASKS:
        is_skewed |= (
            profile_keys(locations, locality_key)
            .busy(num_partitions)
            .pieces(*locality_key)
            > 1
        )
    partition_id = profile.task_of(
        county_key, F.hash("locality", when(is_skewed, col("points"))), num_partitions
    )
    return (
        joined.drop("origin")
        .withColumn("lot", partition_id)
        .repartitionById(num_partitions, "lot"),
        num_partitions,
    )


def _entity_grades(
    candidates: DataFrame,
    schools: DataFrame,
    groupings: Sequence[Grouping],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return partial ``candidates`` counts by entity and grade, and the number of tasks they need.

    County comes from the candidate; locality and area come from the school. Pre-aggregating by
    grade keeps every entity small enough for one task. A grade has one row for each partition it
    occurs in, or several if entities share an id.
    """
    grades = school_grades(candidates)
    partitioned, num_partitions = repartition_grades(
        grades, schools, profile_grades(grades, sizes)
    )
    return (
        count_by_entity(explode_entity_members(partitioned, groupings), "lot"),
        num_partitions,
    )


def hierarchy_counts(
    candidates: DataFrame,
    schools: DataFrame,
    groupings: Sequence[Grouping] = ALL_GROUPINGS,
) -> DataFrame:
    """Build the grade frequency table for every entity."""
    grades, tasks = _entity_grades(candidates, schools, groupings)
    return rollup_grade_counts(
        repartition_by_entity(grades, tasks=tasks),
        ENTITY_KEY,
        *representative_school_aggs(),
    )


def pad_national_rows(
    counts: DataFrame, years: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Append zero-count rows for the three national entities in each of ``years``.

    This guarantees they exist after grouping by entity, as the dashboard shows them by default.
    """
    national_ids = [NATION_ID, f"{NATION_ID}:{URBAN}", f"{NATION_ID}:{RURAL}"]
    zero_rows = years.select(
        "exam_year", explode(lit(national_ids)).alias("entity_id")
    ).select(
        "*",
        lit(NATION_LEVEL).alias("level"),
        (col("entity_id") != NATION_ID).alias("by_area"),
        *(lit(0).alias(measure) for measure in measures),
    )
    return counts.unionByName(zero_rows, allowMissingColumns=True)


def rollup_totals(
    totals: DataFrame, measures: Sequence[str], years: DataFrame | None = None
) -> DataFrame:
    """Roll up totals by school and county to every entity.

    ``totals`` must already include the school's location. Any ``years`` given get national rows
    even if they have no candidates.
    """
    members = explode_entity_members(totals, ALL_GROUPINGS)
    if years is not None:
        members = pad_national_rows(members, years, measures)
    sums = [F.sum(measure).alias(measure) for measure in measures]
    partial_totals = members.groupBy(*ENTITY_KEY, "by_area", "county_length").agg(
        *sums, F.min("school_id").alias("school_id")
    )
    return (
        repartition_by_entity(partial_totals)
        .groupBy(*ENTITY_KEY)
        .agg(*sums, *representative_school_aggs())
    )


def rollup_attendance(
    candidates: DataFrame, schools: DataFrame, years: DataFrame | None = None
) -> DataFrame:
    """Count ``present`` and ``absent`` for every entity, counting a candidate once per entity."""
    totals = candidates.groupBy(*SCHOOL_KEY, "county").agg(*attendance_counts())
    return rollup_totals(
        with_school_location(totals, schools), ["present", "absent"], years
    )


def absentee_totals(schools: DataFrame) -> DataFrame:
    """Sum the schools' ``absent`` counts by school county and area, with subtotals."""
    members = explode_entities(
        schools.withColumn("area", normalize_area()), UPPER_GROUPINGS
    )
    return members.groupBy(*ENTITY_KEY).agg(
        F.sum("absent").alias("absent"), bool_and("by_area").alias("by_area")
    )


def entity_directory(
    candidates: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    years: DataFrame | None = None,
) -> DataFrame:
    """List every reported entity with its display name, area and number of ``members``."""
    years = distinct_years(candidates) if years is None else years
    entities = rollup_attendance(candidates, schools, years)
    member_count = (col("present") + col("absent")).alias("members")
    labelled = label_entities(with_entity_attributes(entities, schools), counties)
    return labelled.select(*ENTITY_COLUMNS, "name", "area", member_count)


def summarize_entities(
    grades: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    tasks: int | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Build one report row per entity from its candidate counts by grade.

    See :func:`repartition_by_entity` for ``tasks`` and ``among``.
    """
    partitioned = repartition_by_entity(
        grades, desc_nulls_last("points"), tasks=tasks, among=among
    )
    statistics = grade_statistics(
        partitioned, ENTITY_PARTITION_KEY, *representative_school_aggs(), histogram=True
    )
    return label_entities(with_entity_attributes(statistics, schools), counties).select(
        *REPORT_COLUMNS
    )


def entity_report(
    candidates: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    years: DataFrame | None = None,
    groupings: Sequence[Grouping] = ALL_GROUPINGS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build the main report: attendance, mean, top-percent statistics and histogram per entity.

    Candidates of unknown schools are excluded. ``years`` lists the years that always get national
    rows, and defaults to the years in ``candidates``. See :func:`profile_grades` for ``sizes``.
    """
    years = distinct_years(candidates) if years is None else years
    grades, tasks = _entity_grades(candidates, schools, groupings, sizes)
    padded = pad_national_rows(grades, years, ["candidates"])
    return summarize_entities(padded, schools, counties, tasks)


def grade_frequencies(candidates: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the candidate count per entity and grade, and the number who scored higher."""
    frequencies = hierarchy_counts(candidates.filter(col("grade") > 0), schools)
    return rank_grades(frequencies, ENTITY_KEY).select(
        *ENTITY_COLUMNS,
        from_points("points").alias("grade"),
        "candidates",
        "better",
        "present",
    )


def number_report_rows(report: DataFrame) -> DataFrame:
    """Add ``row_id`` to national and county rows: nation first, totals before area breakdowns.

    A year has only three rows per county, so a single window partition per year is safe.
    """
    area_order = array_position(lit([ALL_AREAS, URBAN, RURAL]), col("area"))
    year_window = Window.partitionBy("exam_year").orderBy("level", "county", area_order)
    return report.withColumn("row_id", row_number().over(year_window))


def label_territories(entities: DataFrame, counties: DataFrame) -> DataFrame:
    """Label national and county entities whose areas are normalized to urban or rural."""
    area_length = length(substring_index("entity_id", ":", -1)) + 1
    attributes = {
        "county_length": length("entity_id")
        - when(col("by_area"), area_length).otherwise(0),
        **dict.fromkeys(["area", "school_name"], lit(None).cast("string")),
    }
    return label_entities(entities.withColumns(attributes), counties)


def summarize_territories(
    grades: DataFrame, schools: DataFrame, counties: DataFrame, years: DataFrame
) -> DataFrame:
    """Build the county report from present candidates' grade counts by ``TERRITORY_KEY``."""
    by_area = bool_and("by_area").alias("by_area")
    absentees = absentee_totals(schools.filter(col("absent") > 0))
    present_counts = explode_entities(grades, UPPER_GROUPINGS)
    all_counts = rollup_grade_counts(present_counts, ENTITY_KEY, by_area).unionByName(
        absentees.withColumnRenamed("absent", "candidates"), allowMissingColumns=True
    )
    frequencies = pad_national_rows(all_counts, years, ["candidates"])
    statistics = grade_statistics(
        frequencies, ENTITY_KEY, by_area, min_top_size=0, histogram=True
    )
    labelled = label_territories(statistics, counties)
    return number_report_rows(labelled).select(*REPORT_COLUMNS, "row_id")


def county_report(
    candidates: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    years: DataFrame | None = None,
) -> DataFrame:
    """Build the county report: the main report's metrics for the nation and counties, with row ids.

    It differs from the main report in three ways. Candidates of unknown schools are included as
    urban. Absences come from the schools table, so they are attributed to the school's county.
    Top-percent statistics are null when the percentage covers less than half a candidate.
    """
    years = distinct_years(candidates) if years is None else years
    # Candidate ids would also work for salting hot schools, but are the largest column to read.
    salt_hash = F.hash("grade", spark_partition_id())
    present = candidates.filter(col("grade") > 0)
    tagged = tag_area(
        present.withColumn("spread", salt_hash), schools, present, row_id="spread"
    )
    return summarize_territories(
        count_grades(tagged, TERRITORY_KEY), schools, counties, years
    )


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the key of each entity that differs, with ``change``: added, changed or removed."""
    values = struct(*(name for name in REPORT_COLUMNS if name not in ENTITY_KEY))
    old, new = col("old"), col("new")
    joined = before.select(*ENTITY_KEY, values.alias("old")).join(
        after.select(*ENTITY_KEY, values.alias("new")), ENTITY_KEY, "full"
    )
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *ENTITY_KEY, change.alias("change")
    )


def with_change_status(report: DataFrame, differences: DataFrame) -> DataFrame:
    """Add each row's ``change`` from :func:`compare_reports`, defaulting to ``same``."""
    joined = report.join(differences, ENTITY_KEY, "left")
    return joined.select(
        *report.columns, coalesce("change", lit(UNCHANGED)).alias("change")
    )
