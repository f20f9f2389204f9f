"""Report statistics broken down by subject, school type, village and urban/rural area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    left,
    length,
    rank,
    struct,
    when,
)

from examtally.domain import (
    ENTITY_KEY,
    GRADE_FIELDS,
    RURAL,
    SCHOOL_KEY,
    SUBJECTS,
    URBAN,
)
from examtally.folders import materialize
from examtally.functions.marks import mean_from_total, to_points
from examtally.functions.text import or_empty
from examtally.operators.entities import (
    COUNTY,
    COUNTY_LEVEL,
    ENTITY_COLUMNS,
    NATION,
    SCHOOL,
    UPPER_GROUPINGS,
    move_entity_key_first,
    explode_entities,
)
from examtally.operators.skew import salted_join
from examtally.operators.statistics import (
    attendance_counts,
    count_grades,
    grade_statistics,
    rollup_grade_counts,
)
from examtally.plans.exam_data import ExamData


def subject_report(candidates: DataFrame) -> DataFrame:
    """Compute attendance, mean and top shares by subject at national, county and school level."""
    id_cols = ["exam_year", "county", "school_id"]
    papers = candidates.unpivot(
        id_cols, [subject.name for subject in SUBJECTS], "subject", "grade"
    )
    exploded = explode_entities(
        papers.filter(col("grade").isNotNull()), [NATION, COUNTY, SCHOOL]
    )
    group_cols = [*ENTITY_KEY, "subject"]
    return move_entity_key_first(
        grade_statistics(count_grades(exploded, group_cols), group_cols)
    )


def school_type_report(candidates: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute grade statistics and school counts by school type, nationally and per county."""
    school_types = schools.select(
        *SCHOOL_KEY, or_empty("school_type").alias("school_type")
    )
    grade_counts = count_grades(candidates, [*SCHOOL_KEY, "county"]).join(
        school_types, SCHOOL_KEY
    )
    exploded = explode_entities(
        materialize(grade_counts, "school-grades"), [NATION, COUNTY]
    )
    group_cols = [*ENTITY_KEY, "school_type"]
    school_counts = exploded.groupBy(*group_cols).agg(
        count_distinct("school_id").alias("schools")
    )
    statistics = grade_statistics(rollup_grade_counts(exploded, group_cols), group_cols)
    return statistics.join(school_counts, group_cols).select(
        *ENTITY_COLUMNS, "school_type", "schools", "present", "absent", *GRADE_FIELDS
    )


def village_report(candidates: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute attendance and mean grade per village and compare the mean with its locality's."""
    locality_key = ["exam_year", "county", "locality"]
    locations = schools.select(
        *SCHOOL_KEY,
        *(or_empty(name).alias(name) for name in ("county", "locality", "village")),
    )
    per_school = candidates.groupBy(*SCHOOL_KEY).agg(
        *attendance_counts(), F.sum(to_points("grade")).alias("total")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("present", "absent", "total"))
    per_village = per_school.join(locations, SCHOOL_KEY).groupBy(
        *locality_key, "village"
    )
    villages = materialize(
        per_village.agg(count("*").alias("schools"), *sum_exprs), "villages"
    )

    locality_mean = mean_from_total(F.sum("total"), F.sum("present")).alias(
        "locality_mean"
    )
    localities = villages.groupBy(*locality_key).agg(locality_mean)
    village_mean = mean_from_total("total", "present")
    return salted_join(
        villages, localities, locality_key, spread_by=["village"]
    ).select(
        *locality_key,
        "village",
        "schools",
        "present",
        "absent",
        village_mean.alias("mean"),
        "locality_mean",
        (village_mean - col("locality_mean")).alias("gap"),
    )


def urban_rural_gap(report: DataFrame) -> DataFrame:
    """Compute urban minus rural results nationally and per county, ranked by the gap in means."""
    metrics = struct("present", "mean", "m10", "n50")
    area = col("area")
    area_rows = report.filter(
        (col("level") <= COUNTY_LEVEL) & area.isin(URBAN, RURAL) & (col("present") > 0)
    )
    base_entity_id = left("entity_id", length("entity_id") - length(area) - 1)
    pivoted = area_rows.groupBy(
        "exam_year", "level", base_entity_id.alias("entity_id")
    ).agg(
        F.max(when(area == URBAN, metrics)).alias("urban"),
        F.max(when(area == RURAL, metrics)).alias("rural"),
    )
    urban, rural = col("urban"), col("rural")
    gaps = pivoted.filter(urban.isNotNull() & rural.isNotNull()).select(
        *ENTITY_COLUMNS,
        urban["present"].alias("urban_present"),
        rural["present"].alias("rural_present"),
        urban["mean"].alias("urban_mean"),
        rural["mean"].alias("rural_mean"),
        *(
            (urban[name] - rural[name]).alias(f"{name}_gap")
            for name in ("mean", "m10", "n50")
        ),
    )
    # Window partitions are small: at most one row per county.
    rank_window = Window.partitionBy("exam_year", "level").orderBy(desc("mean_gap"))
    return gaps.withColumn("gap_rank", rank().over(rank_window).cast("bigint"))


def run_subject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics for each subject instead of the overall grade."""
    return subject_report(ExamData(spark, data_dir).candidates)


def run_school_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high schools with ordinary schools, nationally and per county."""
    data = ExamData(spark, data_dir)
    return school_type_report(data.candidates, data.patched)


def run_village_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each village with its locality."""
    data = ExamData(spark, data_dir)
    return village_report(data.candidates, data.patched)


def run_urban_rural_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap between urban and rural results and rank counties by it."""
    return urban_rural_gap(ExamData(spark, data_dir).report(UPPER_GROUPINGS))
