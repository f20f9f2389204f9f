"""Predict the probability that an appeal raises a mark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from examtally.analysis.appeals import get_appealed_papers
from examtally.domain import SUBJECTS
from examtally.folders import materialize, allocate_temp_folder
from examtally.functions.marks import to_points
from examtally.models.classifier import (
    SCORING_FOLD,
    fit_classifier,
    assign_fold,
    predict_probability,
    with_target_encoding,
)
from examtally.operators.regression import indicator
from examtally.operators.years import latest_year
from examtally.sources.raw_tables import RawTables

_SUBJECT_FEATURES = {f"is_{subject.name}": subject.name for subject in SUBJECTS[1:]}

FEATURES = (
    "mark",
    "against_own_papers",
    "county_gain",
    "school_gain",
    *_SUBJECT_FEATURES,
)

# Target encoding smoothing: a group's history gets half weight at this many appeals.
_SMOOTHING = {"county_gain": ("county", 10), "school_gain": ("school_id", 30)}


def build_appeal_features(records: DataFrame, scoring_year: int | None) -> DataFrame:
    """Return one materialized row per appeal, with the features known at filing time.

    A low mark has more room to increase, a mark below the candidate's other papers suggests a
    strict marker, and appeal outcomes vary by county board.
    """
    candidate_marks = [to_points(subject.initial) for subject in SUBJECTS]
    candidate_total = sum(coalesce(mark, lit(0)) for mark in candidate_marks)
    candidate_mean = candidate_total / sum(
        indicator(mark.isNotNull()) for mark in candidate_marks
    )
    base_features = get_appealed_papers(records).select(
        "record_id",
        "subject",
        "county",
        "school_id",
        assign_fold(scoring_year),
        col("initial").alias("initial_mark"),
        (col("final") > col("initial")).alias("was_raised"),
        col("initial").cast("double").alias("mark"),
        ((to_points("initial") - candidate_mean) / 100).alias("against_own_papers"),
        *(
            indicator(col("subject") == subject).alias(name)
            for name, subject in _SUBJECT_FEATURES.items()
        ),
    )
    appeals = materialize(base_features, "appeals")
    label = indicator(col("was_raised"))
    base_rate = (
        appeals.filter(col("fold") != SCORING_FOLD).agg(avg(label)).first()[0] or 0.0
    )

    df = appeals
    for name, (group_col, smoothing) in _SMOOTHING.items():
        targets = {name: (label - base_rate, lit(1))}
        df = with_target_encoding(
            df, appeals, [group_col], targets, smoothing, ["record_id"]
        )
    return materialize(df, "features")


def predict_appeal_gain(records: DataFrame, model_path: str) -> DataFrame:
    """Train on earlier appeals, save the model, and score the latest year's appeals."""
    features = build_appeal_features(records, latest_year(records))
    is_scoring_fold = col("fold") == SCORING_FOLD
    label = indicator(col("was_raised"))
    fit_classifier(
        features.filter(~is_scoring_fold), FEATURES, label, 1 - label, model_path
    )
    probability = predict_probability(model_path, FEATURES).alias("probability")
    return features.filter(is_scoring_fold).select(
        "record_id", "subject", "initial_mark", "was_raised", probability
    )


def run_predict_appeal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher mark for each appeal of the latest year."""
    model_path = f"{allocate_temp_folder(spark, 'appeal-gain')}/model"
    return predict_appeal_gain(RawTables(spark, data_dir).records, model_path)
