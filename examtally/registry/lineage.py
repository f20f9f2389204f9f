"""Track each school's yearly results across changes of school code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from examtally.domain import GRADE_FIELDS, SCHOOL_KEY
from examtally.operators.statistics import (
    count_grades,
    grade_statistics,
    rollup_grade_counts,
)
from examtally.operators.years import previous_year_value
from examtally.plans.exam_data import ExamData
from examtally.registry.codes import school_identity_groups


def build_school_lineage_report(
    candidates: DataFrame, identity_groups: DataFrame
) -> DataFrame:
    """Compute report statistics per year and identity group, with the year-over-year mean change.

    Aggregating by identity group instead of by code keeps a recoded school's series continuous.
    ``school_id`` is the lowest code among the group's candidates that year, and ``previous_id``
    is the previous year's. A code missing from ``identity_groups`` forms its own group.
    """
    counts = count_grades(candidates.filter(col("school_id").isNotNull()), SCHOOL_KEY)
    recoded = identity_groups.filter(col("school_id") != col("group_id"))
    counts_with_group = counts.join(recoded, "school_id", "left").withColumn(
        "group_id", coalesce("group_id", "school_id")
    )
    keys = ["group_id", "exam_year"]
    min_code = F.min("school_id").alias("school_id")
    statistics = grade_statistics(
        rollup_grade_counts(counts_with_group, keys, min_code), keys, min_code
    )

    current = struct("school_id", "present", "mean")
    previous = col("previous")
    both_graded = (col("present") > 0) & (previous["present"] > 0)
    return statistics.withColumn(
        "previous", previous_year_value(current, ["group_id"])
    ).select(
        "exam_year",
        "group_id",
        "school_id",
        previous["school_id"].alias("previous_id"),
        "present",
        "absent",
        *GRADE_FIELDS,
        when(both_graded, col("mean") - previous["mean"]).alias("mean_change"),
    )


def run_school_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's yearly statistics, tracked across code changes and mergers."""
    data = ExamData(spark, data_dir)
    return build_school_lineage_report(
        data.candidates, school_identity_groups(data.entries, data.remaps)
    )
