"""Forecast each school's mean grade from earlier years.

A school's mean is modelled as the value predicted by its county, area and type, plus a persistent
school effect, plus a cohort effect and sampling noise that do not carry over between years. The
forecast is the posterior mean of the persistent part given the school's history (empirical Bayes),
with all variances estimated from earlier years. Forecasts for small and new schools are therefore
shrunk towards similar schools.
"""

from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from examtally.folders import materialize
from examtally.functions.text import or_empty
from examtally.models.effects import (
    school_kind_indicators,
    school_years,
    year_indicators,
)
from examtally.operators.patches import get_latest_listings
from examtally.operators.regression import fit_with_group_effects
from examtally.operators.skew import salted_join
from examtally.operators.years import latest_year, previous_year_value
from examtally.plans.exam_data import ExamData

LOWEST_GRADE, HIGHEST_GRADE = 1.0, 10.0

# A school with this many grades gets half the weight of a very large school.
_HALF_WEIGHT_GRADE_COUNT = 10

# Floor that keeps variance estimates positive on small samples, in squared grade points.
_MIN_VARIANCE = 0.01


class _VarianceComponents(NamedTuple):
    within_school: float
    cohort: float
    lasting: float


def _reliability_weight() -> Column:
    return col("grades") / (col("grades") + _HALF_WEIGHT_GRADE_COUNT)


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def _estimate_variances(history: DataFrame) -> _VarianceComponents:
    """Decompose the residual variance, using the lag-1 autocovariance as the persistent part."""
    residual = col("residual")
    within_var, total_var, mean_inverse_size, autocovariance = (
        history.withColumn("previous", previous_year_value(residual, ["school_id"]))
        .agg(
            _weighted_mean(col("variance"), col("grades") - 1),
            _weighted_mean(residual * residual, _reliability_weight()),
            _weighted_mean(1 / col("grades"), _reliability_weight()),
            _weighted_mean(residual * col("previous"), _reliability_weight()),
        )
        .first()
    )
    within_var = within_var or 0.0
    between_var = (total_var or 0.0) - within_var * (mean_inverse_size or 0.0)
    persistent_var = max(
        between_var if autocovariance is None else autocovariance, _MIN_VARIANCE
    )
    return _VarianceComponents(
        within_var, max(between_var - persistent_var, _MIN_VARIANCE), persistent_var
    )


def _with_expected_means(stats: DataFrame, is_past: Column) -> DataFrame:
    """Add the ``expected`` mean for similar schools and the ``residual`` from it.

    The difficulty of the forecast year is unknown, so the average year effect is used.
    """
    history = stats.filter(is_past)
    midpoint = (LOWEST_GRADE + HIGHEST_GRADE) / 2
    overall_mean = (
        history.agg(_weighted_mean(col("mean"), _reliability_weight())).first()[0]
        or midpoint
    )
    year_features = year_indicators(history)
    features = [*year_features, *school_kind_indicators()]
    deviation = col("mean") - overall_mean
    fit = fit_with_group_effects(
        history, "county", features, deviation, _reliability_weight(), penalty=1.0
    )
    imputed_year_effect = when(is_past, 0.0).otherwise(
        fmean(fit.coefficients[: len(year_features)] or [0.0])
    )
    county_effect = coalesce("group_effect", lit(0.0))
    expected = overall_mean + fit.feature_effect + imputed_year_effect + county_effect
    joined = salted_join(
        stats, fit.group_effects, ["county"], "left", spread_by=["school_id"]
    )
    return joined.withColumns(
        {"expected": expected, "residual": col("mean") - expected}
    )


def forecast_school_means(grades: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each school's ``forecast`` for the latest year, with its actual and previous means."""
    is_past = col("exam_year") < lit(latest_year(grades))
    school_attrs = get_latest_listings(entries).select(
        "school_id", "county", "area", "school_type"
    )
    enriched = school_years(grades).join(school_attrs, "school_id", "left")
    stats = materialize(
        enriched.withColumn("county", or_empty("county")), "school-years"
    )
    stats = materialize(_with_expected_means(stats, is_past), "residuals")

    variances = _estimate_variances(stats.filter(is_past))
    noise_var = variances.cohort + variances.within_school / col("grades")
    weighted_residual_sum = F.sum(
        when(is_past, col("residual") / noise_var).otherwise(0.0)
    )
    precision = (
        F.sum(when(is_past, 1 / noise_var).otherwise(0.0)) + 1 / variances.lasting
    )

    def latest_year_value(name: str) -> Column:
        return F.max(when(~is_past, col(name)))

    forecast = latest_year_value("expected") + weighted_residual_sum / precision
    clamped_forecast = least(greatest(forecast, lit(LOWEST_GRADE)), lit(HIGHEST_GRADE))
    forecasts = stats.groupBy("school_id").agg(
        latest_year_value("grades").alias("grades"),
        latest_year_value("mean").alias("actual_mean"),
        max_by("mean", when(is_past, col("exam_year"))).alias("last_mean"),
        clamped_forecast.alias("forecast"),
    )
    return forecasts.filter(col("grades").isNotNull())


def run_forecast_school_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each school's mean for the latest year and return it with the actual mean."""
    data = ExamData(spark, data_dir)
    return forecast_school_means(data.grades, data.entries)
