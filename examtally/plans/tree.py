"""The report as a parent-child hierarchy, for drilling down from the nation to a school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from examtally.domain import ENTITY_KEY, NATION_ID, SCHOOL_KEY
from examtally.folders import materialize
from examtally.functions.marks import mean_from_total, to_points
from examtally.functions.text import or_empty
from examtally.operators.dedupe import first_per_key
from examtally.operators.entities import (
    COUNTY_LEVEL,
    ENTITY_COLUMNS,
    LOCALITY,
    LOCALITY_LEVEL,
    NATION_LEVEL,
    SCHOOL,
    SCHOOL_LEVEL,
    with_entity_attributes,
    label_entities,
    explode_entities,
)
from examtally.operators.ranking import with_local_rank
from examtally.operators.reports import with_school_location, rollup_totals
from examtally.operators.skew import salted_join
from examtally.operators.statistics import attendance_counts
from examtally.operators.years import distinct_years
from examtally.plans.exam_data import ExamData
from examtally.schemas import MARK_TYPE

_PARENT_KEY = ["exam_year", "parent_level", "parent_id"]


def _get_primary_localities(totals: DataFrame) -> DataFrame:
    """Return the locality with the most candidates for each school; ties go to the lowest id."""
    school_localities = totals.withColumn("home", LOCALITY.entity_id())
    order_by = [(col("present") + col("absent")).desc(), "home"]
    primary_localities = first_per_key(school_localities, SCHOOL_KEY, order_by)
    return explode_entities(primary_localities, [SCHOOL]).select(
        *ENTITY_COLUMNS, "home"
    )


def _with_parent_keys(entities: DataFrame) -> DataFrame:
    level = col("level")
    has_county_parent = (level == LOCALITY_LEVEL) | (
        (level == COUNTY_LEVEL) & col("by_area")
    )
    is_nation = (level == NATION_LEVEL) & ~col("by_area")
    parent_level = (
        when(level == SCHOOL_LEVEL, LOCALITY_LEVEL)
        .when(has_county_parent, COUNTY_LEVEL)
        .when(~is_nation, NATION_LEVEL)
    )
    parent_id = get(array(lit(NATION_ID), "county", "home"), parent_level)
    return entities.withColumns({"parent_level": parent_level, "parent_id": parent_id})


def build_report_tree(
    candidates: DataFrame, schools: DataFrame, counties: DataFrame, years: DataFrame
) -> DataFrame:
    """Return each reported entity with its parent, ``children`` count and comparison metrics.

    Counties and national areas are children of the nation, and a county's areas and localities are
    children of the county. A school's parent is the locality with most of its candidates.
    ``mean_gap`` is the entity's mean minus its parent's, and ``sibling_rank`` is its rank among
    siblings of the same level. Both are null when a mean they depend on has no present candidates.
    """
    totals = candidates.groupBy(*SCHOOL_KEY, or_empty("county").alias("county")).agg(
        *attendance_counts(), F.sum(to_points("grade")).alias("points")
    )
    totals = materialize(with_school_location(totals, schools), "school-totals")
    entities = rollup_totals(totals, ["present", "points"], years)
    labelled = label_entities(with_entity_attributes(entities, schools), counties)
    nodes = _with_parent_keys(
        labelled.join(_get_primary_localities(totals), ENTITY_KEY, "left")
    ).select(
        *ENTITY_COLUMNS,
        "name",
        *_PARENT_KEY[1:],
        "present",
        mean_from_total("points", "present").alias("mean"),
    )
    nodes = materialize(nodes, "nodes")

    child_counts = nodes.groupBy(*_PARENT_KEY).count().toDF(*ENTITY_COLUMNS, "children")
    parent_means = nodes.select(*ENTITY_COLUMNS, "mean").toDF(
        *_PARENT_KEY, "parent_mean"
    )
    ranked = with_local_rank(
        nodes, "sibling", [*_PARENT_KEY, "level"], "mean", ["entity_id"]
    )
    joined = salted_join(
        ranked,
        parent_means,
        _PARENT_KEY,
        "left",
        spread_by=["entity_id"],
        profile=nodes,
    )
    is_ranked = col("mean").isNotNull() & col("parent_id").isNotNull()
    return joined.join(child_counts, list(ENTITY_COLUMNS), "left").select(
        *ENTITY_COLUMNS,
        "name",
        *_PARENT_KEY[1:],
        coalesce("children", lit(0)).alias("children"),
        "present",
        coalesce("mean", lit(0).cast(MARK_TYPE)).alias("mean"),
        (col("mean") - col("parent_mean")).alias("mean_gap"),
        when(is_ranked, col("sibling_rank")).alias("sibling_rank"),
    )


def run_report_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report hierarchy, comparing each entity with its parent and siblings."""
    data = ExamData(spark, data_dir)
    return build_report_tree(
        data.candidates, data.patched, data.counties, distinct_years(data.records)
    )
