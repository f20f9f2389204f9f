"""Predict the probability that a candidate misses the exam.

All candidates of one school and county have the same features before the exam, so the model is
trained and scored on counts per school and county, and the scores are joined back to the records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from examtally.folders import materialize, allocate_temp_folder
from examtally.functions.marks import is_present, to_points
from examtally.models.classifier import (
    SCORING_FOLD,
    fit_classifier,
    assign_fold,
    predict_probability,
    with_target_encoding,
)
from examtally.models.effects import school_kind_indicators
from examtally.operators.patches import get_latest_listings
from examtally.operators.skew import salted_join
from examtally.operators.statistics import attendance_counts
from examtally.operators.years import latest_year
from examtally.sources.raw_tables import RawTables

FEATURES = (
    "school_absence",
    "school_grades",
    "county_absence",
    "is_rural",
    "is_high_school",
)

_GROUP_KEY = ["school_id", "county"]

# Target encoding smoothing: a group's history gets half weight at this many candidates.
_SCHOOL_DAMPING, _COUNTY_DAMPING = 20, 200


def build_absence_features(
    records: DataFrame, entries: DataFrame, scoring_year: int | None
) -> DataFrame:
    """Return materialized attendance counts and features per school, county and fold."""
    counts = records.groupBy(*_GROUP_KEY, assign_fold(scoring_year)).agg(
        *attendance_counts("mev"),
        coalesce(F.sum(to_points("mev")), lit(0)).alias("points"),
    )
    attendance = materialize(counts, "attendance")
    present = col("present")
    absent = col("absent")
    points = col("points")
    national_stats = attendance.filter(col("fold") != SCORING_FOLD).agg(
        try_divide(F.sum(absent), F.sum(present + absent)),
        try_divide(F.sum(points), F.sum(present)),
    )
    base_rate, mean_points = (value or 0.0 for value in national_stats.first())
    excess_absence = (absent - base_rate * (present + absent), present + absent)
    excess_grade = ((points - mean_points * present) / 100, present)

    school_targets = {"school_absence": excess_absence, "school_grades": excess_grade}
    df = with_target_encoding(
        attendance,
        attendance,
        ["school_id"],
        school_targets,
        _SCHOOL_DAMPING,
        _GROUP_KEY,
    )
    county_targets = {"county_absence": excess_absence}
    df = with_target_encoding(
        df, attendance, ["county"], county_targets, _COUNTY_DAMPING, _GROUP_KEY
    )
    school_attrs = get_latest_listings(entries).select(
        "school_id", "area", "school_type"
    )
    indicators = dict(zip(("is_rural", "is_high_school"), school_kind_indicators()))
    enriched = df.join(school_attrs, "school_id", "left").withColumns(indicators)
    return materialize(
        enriched.select(*_GROUP_KEY, "fold", present, absent, *FEATURES), "features"
    )


def predict_absence(
    records: DataFrame, entries: DataFrame, model_path: str
) -> DataFrame:
    """Train on earlier years, save the model, and score the latest year's records."""
    year = latest_year(records)
    features = build_absence_features(records, entries, year)
    is_scoring_fold = col("fold") == SCORING_FOLD
    train_df = features.filter(~is_scoring_fold)
    fit_classifier(train_df, FEATURES, col("absent"), col("present"), model_path)

    probability = predict_probability(model_path, FEATURES).alias("probability")
    scores = features.filter(is_scoring_fold).select(*_GROUP_KEY, probability)
    latest_records = records.filter(col("exam_year") == lit(year))
    scored = salted_join(
        latest_records, scores, _GROUP_KEY, spread_by=["record_id"], null_safe=True
    )
    is_absent = (~is_present("mev")).alias("is_absent")
    return scored.select("record_id", "school_id", is_absent, "probability")


def run_predict_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of absence for each record of the latest year."""
    raw = RawTables(spark, data_dir)
    return predict_absence(
        raw.records, raw.entries, f"{allocate_temp_folder(spark, 'absence')}/model"
    )
