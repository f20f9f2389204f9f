"""Closed-form least squares with a few features and high-cardinality group fixed effects."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Singular values below this fraction of the largest indicate collinear features, not signal.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class AdditiveFit:
    """A fitted model that predicts ``feature_effect`` plus the row's ``group_effect``."""

    coefficients: list[float]
    feature_effect: Column
    group_effects: DataFrame


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def fit_with_group_effects(
    df: DataFrame,
    group_col: str,
    features: Sequence[Column],
    target: Column,
    weight: Column,
    penalty: float = 0.0,
) -> AdditiveFit:
    """Fit weighted least squares with an L2 ``penalty`` on the coefficients and group effects.

    Given the coefficients, a group's effect is its shrunken mean residual. Substituting that into
    the normal equations (a Schur complement) leaves one equation per feature, and one aggregation
    yields them all, with no iteration. ``df`` is scanned twice, so it should be materialized.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    regularized_weight = F.sum(weight) + penalty

    def compute_within_group_moment(x: Column, y: Column) -> Column:
        group_correction = F.sum(weight * x) * (F.sum(weight * y) / regularized_weight)
        return F.sum(weight * x * y) - group_correction

    moments = {
        f"moment_{i}_{j}": compute_within_group_moment(columns[i], columns[j])
        for i, j in index_pairs
    }
    group_moments = df.groupBy(group_col).agg(
        *(moment.alias(name) for name, moment in moments.items())
    )
    totals = group_moments.agg(
        *(coalesce(F.sum(name), lit(0.0)) for name in moments)
    ).first()

    moment_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(index_pairs, totals):
        moment_matrix[i, j] = moment_matrix[j, i] = total
    normal_matrix = moment_matrix[:-1, :-1] + penalty * np.eye(len(features))
    coefficients = np.linalg.lstsq(
        normal_matrix, moment_matrix[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
    )[0].tolist()

    terms = (
        feature * coefficient for feature, coefficient in zip(features, coefficients)
    )
    feature_effect = sum(terms, lit(0.0))
    group_effect = F.sum(weight * (target - feature_effect)) / regularized_weight
    group_effects = df.groupBy(group_col).agg(group_effect.alias("group_effect"))
    return AdditiveFit(coefficients, feature_effect, group_effects)
