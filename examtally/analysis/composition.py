"""Decompose year-over-year changes in mean grade into performance and composition effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from examtally.domain import ENTITY_KEY, SCHOOL_KEY
from examtally.functions.marks import to_points
from examtally.operators.entities import (
    COUNTY,
    NATION,
    move_entity_key_first,
    explode_entities,
)
from examtally.plans.exam_data import ExamData

# Column prefixes for the current and previous year, mapped to their lag in years.
_PERIODS = {"now": 0, "then": 1}


def _aggregate_schools_by_period(candidates: DataFrame) -> DataFrame:
    """Compute ``<period>_size`` and ``<period>_mean`` per entity, year and school.

    The mean is null if the school has no grades in that period.
    """
    school_totals = (
        candidates.filter(col("grade") > 0)
        .groupBy(*SCHOOL_KEY, "county")
        .agg(count("*").alias("size"), F.sum(to_points("grade")).alias("total"))
    )
    lag, agg_exprs = col("lag"), []
    for period, years_back in _PERIODS.items():
        size = F.sum(when(lag == years_back, col("size")).otherwise(0))
        mean = try_divide(F.sum(when(lag == years_back, col("total"))), size) / 100
        agg_exprs += [size.alias(f"{period}_size"), mean.alias(f"{period}_mean")]
    return (
        explode_entities(school_totals, [NATION, COUNTY])
        .withColumn("lag", explode(lit(list(_PERIODS.values()))))
        .withColumn("exam_year", col("exam_year") + lag)
        .groupBy("school_id", *ENTITY_KEY)
        .agg(*agg_exprs)
    )


def _weighted_avg(value: Column, period: str) -> Column:
    """Average a per-school value, weighted by the period's grade counts. Nulls count as 0."""
    size = col(f"{period}_size")
    return try_divide(F.sum(size * coalesce(value, lit(0.0))), F.sum(size))


def decompose_mean_change(candidates: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in national and county means into four components.

    ``within_schools`` captures changes in each school's own mean, ``between_schools`` captures
    candidates shifting to stronger or weaker schools, and ``new_schools`` and ``gone_schools``
    capture school ids with grades in only one of the two years. The components sum to
    ``mean_change`` (Griliches and Regev, 1995). Candidates with a null school id are treated as a
    single school.
    """
    curr, prev = col("now_mean"), col("then_mean")
    current_mean = _weighted_avg(curr, "now")
    previous_mean = _weighted_avg(prev, "then")
    baseline = (current_mean + previous_mean) / 2

    def contribution(value: Column, period: str) -> Column:
        """Return how much schools with a non-null value raise a period's mean over the baseline."""
        non_null_share = _weighted_avg(when(value.isNotNull(), 1.0), period)
        return _weighted_avg(value, period) - baseline * non_null_share

    two_year_avg = (curr + prev) / 2
    agg_exprs = {
        "grades": F.sum("now_size"),
        "previous_grades": F.sum("then_size"),
        "mean_change": current_mean - previous_mean,
        "within_schools": (
            _weighted_avg(curr - prev, "now") + _weighted_avg(curr - prev, "then")
        )
        / 2,
        "between_schools": contribution(two_year_avg, "now")
        - contribution(two_year_avg, "then"),
        "new_schools": contribution(when(prev.isNull(), curr), "now"),
        "gone_schools": 0 - contribution(when(curr.isNull(), prev), "then"),
    }
    per_entity = _aggregate_schools_by_period(candidates).groupBy(*ENTITY_KEY)
    components = per_entity.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return move_entity_key_first(
        components.filter(least("grades", "previous_grades") > 0)
    )


def run_mean_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each change in mean is due to school performance versus school mix."""
    return decompose_mean_change(ExamData(spark, data_dir).candidates)
