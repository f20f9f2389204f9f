"""Logistic regression on aggregated outcome counts, and out-of-fold target encoding."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, pmod, posexplode, when

from examtally.operators.skew import salted_join

_NUM_FOLDS = 4

# The fold of the rows to score. Their outcomes are excluded from all features and from training.
SCORING_FOLD = -1

# Weight of the pseudo-observation added to each class so that training succeeds on any input.
_PRIOR_WEIGHT = 0.5


def assign_fold(scoring_year: int | None) -> Column:
    """Return each record's ``fold``: a hash bucket for earlier years, else :data:`SCORING_FOLD`."""
    is_training = col("exam_year") < lit(scoring_year)
    return (
        when(is_training, pmod(F.hash("record_id"), _NUM_FOLDS))
        .otherwise(SCORING_FOLD)
        .alias("fold")
    )


def with_target_encoding(
    df: DataFrame,
    source_df: DataFrame,
    group_cols: Sequence[str],
    targets: Mapping[str, tuple[Column, Column]],
    smoothing: float,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add out-of-fold target means per group, computed from the training rows of ``source_df``.

    Each target is given as a total and a count, and its mean is shrunk towards 0 as if the group
    had ``smoothing`` more rows. A row's own fold is excluded, which prevents target leakage and
    keeps the model from overfitting to these features.
    """
    is_training = col("fold") != SCORING_FOLD
    sums = {
        f"{name}_{suffix}": F.sum(when(is_training, value).otherwise(0))
        for name, values in targets.items()
        for suffix, value in zip(("total", "count"), values)
    }
    fold_sums = source_df.groupBy(*group_cols, "fold").agg(
        *(value.alias(name) for name, value in sums.items())
    )

    def out_of_fold_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*group_cols)) - col(name)

    features = (
        (
            out_of_fold_sum(f"{name}_total")
            / (out_of_fold_sum(f"{name}_count") + smoothing)
        ).alias(name)
        for name in targets
    )
    join_key = [*group_cols, "fold"]
    lookup = fold_sums.select(*join_key, *features)
    return salted_join(
        df, lookup, join_key, spread_by=salt_cols, profile=source_df, null_safe=True
    )


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    positive_count: Column,
    negative_count: Column,
    model_path: str,
    reg_param: float = 1e-4,
) -> None:
    """Fit a logistic regression and save it to a new folder.

    Each row carries a count of positive and of negative outcomes, so rows with identical features
    can be pre-aggregated.
    """
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    counts = df.select(
        feature_array.alias("x"),
        array(negative_count, positive_count).cast("array<double>"),
    )
    prior = df.sparkSession.range(1, numPartitions=1).select(
        lit([0.0] * len(feature_cols)), lit([_PRIOR_WEIGHT] * 2)
    )
    train_df = (
        counts.union(prior)
        .toDF("x", "outcomes")
        .select(
            array_to_vector(col("x")).alias("features"),
            posexplode("outcomes").alias("label", "weight"),
        )
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, family="binomial"
    )
    estimator.fit(train_df.filter(col("weight") > 0)).save(model_path)


def predict_probability(model_path: str, feature_cols: Sequence[str]) -> Column:
    """Return a saved model's positive-class probability as an expression over its features."""
    model = LogisticRegressionModel.load(model_path)
    weights = model.coefficients.toArray().tolist()
    terms = (
        col(name) * weight for name, weight in zip(feature_cols, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
