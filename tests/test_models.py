"""Test fitted models against dense NumPy solutions, and predictions against held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from examtally import schemas
from examtally.domain import SUBJECTS
from examtally.models.absence import predict_absence
from examtally.models.appeal_gain import predict_appeal_gain
from examtally.models.effects import expected_school_means, school_and_year_effects
from examtally.models.forecast import forecast_school_means
from examtally.models.profiles import cluster_school_profiles, similar_schools
from examtally.plans.exam_data import ExamData
from tests.comparing import assert_same_rows
from tests.tables import collect_sorted_rows, table

GRADES_SCHEMA = "exam_year int, school_id bigint, grade decimal(4,2)"
SCHOOL_KEY = ["exam_year", "school_id"]


@pytest.fixture(params=["dirty_dir", "medium_dir"])
def data(spark, request):
    return ExamData(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return ExamData(spark, medium_dir)


def collect_grades(data: ExamData) -> pd.DataFrame:
    return (
        data.grades.select(*SCHOOL_KEY, col("grade").cast("double")).dropna().toPandas()
    )


def build_school_profiles(data: ExamData) -> pd.DataFrame:
    grades = collect_grades(data).set_index(SCHOOL_KEY).grade
    below_threshold = pd.DataFrame(
        {step: grades < step / 2 for step in range(3, 21)}
    ).groupby(SCHOOL_KEY)
    return below_threshold.mean()[below_threshold.size() >= 20]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def mirror_2024_marks(df, *mark_cols: str):
    """Replace each 2024 mark on the 1-10 scale with 11 minus the mark, in the given columns."""
    mirrored_cols = {
        name: when(
            (col("exam_year") == 2024) & col(name).between(1, 10), 11 - col(name)
        ).otherwise(col(name))
        for name in mark_cols
    }
    return df.withColumns(
        {name: value.cast(schemas.MARK_TYPE) for name, value in mirrored_cols.items()}
    )


def test_school_and_year_effects_match_ridge_regression(data):
    grades = collect_grades(data)
    dummies = {
        "school": pd.get_dummies(grades.school_id),
        "year": pd.get_dummies(grades.exam_year),
    }
    design = pd.concat(dummies, axis=1).astype(float)
    global_mean = grades.grade.mean()
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (grades.grade - global_mean))

    fitted = (
        school_and_year_effects(data.grades).toPandas().set_index(["kind", "member_id"])
    )
    assert sorted(fitted.index) == list(design.columns)
    fitted = fitted.loc[design.columns]
    assert np.allclose(fitted.adjusted_mean, global_mean + effects, rtol=0, atol=1e-9)
    assert np.allclose(fitted.grades, design.sum())
    assert np.allclose(fitted.raw_mean, design.T @ grades.grade / design.sum())


def test_expected_means_match_least_squares_fit(data):
    schools = data.schools.where("present >= 10").toPandas()
    fitted = expected_school_means(data.candidates, data.patched).toPandas()
    merged = schools.merge(fitted, on=[*SCHOOL_KEY, "present"])
    assert len(merged) == len(schools) == len(fitted)
    dummies = [
        pd.get_dummies(merged.exam_year),
        pd.get_dummies(merged.county.fillna("")),
    ]
    binary_features = [merged.area == "RURAL", merged.school_type == "liceu"]
    design = pd.concat(dummies + binary_features, axis=1).to_numpy(float)
    expected = design @ np.linalg.lstsq(design, merged["mean"])[0]
    assert np.allclose(merged.expected_mean, expected, rtol=0, atol=1e-9)


def test_expected_means_equal_global_mean_when_features_are_collinear(spark):
    candidates_df = table(
        spark, GRADES_SCHEMA, [(2024, code, code) for code in (4, 5, 9)] * 10
    )
    schools = [
        {"school_id": code, "area": "RURAL", "school_type": "liceu"}
        for code in (4, 5, 9)
    ]
    fitted_df = expected_school_means(
        candidates_df, table(spark, schemas.SCHOOLS, schools)
    )
    assert [
        mean for (mean,) in collect_sorted_rows(fitted_df, "expected_mean")
    ] == pytest.approx([6] * 3)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_absence_predictions_beat_chance_and_are_calibrated(
    spark, request, tmp_path, folder
):
    data = ExamData(spark, request.getfixturevalue(folder))
    scored = predict_absence(
        data.records, data.entries, str(tmp_path / "model")
    ).toPandas()
    assert area_under_curve(scored.is_absent, scored.probability) >= 0.62
    assert abs(scored.probability.mean() - scored.is_absent.mean()) <= 0.02


def test_appeal_gain_predictions_beat_chance_and_are_calibrated(medium, tmp_path):
    scored = predict_appeal_gain(medium.records, str(tmp_path / "model")).toPandas()
    assert area_under_curve(scored.was_raised, scored.probability) >= 0.65
    assert abs(scored.probability.mean() - scored.was_raised.mean()) <= 0.06


def test_forecasts_beat_last_mean_baseline(medium):
    forecasts = forecast_school_means(medium.grades, medium.entries).toPandas()
    eval_set = forecasts[forecasts.last_mean.notna() & (forecasts.grades >= 10)]
    errors = eval_set[["forecast", "last_mean"]].sub(eval_set.actual_mean, axis=0)
    assert np.linalg.norm(errors.forecast) <= 0.9 * np.linalg.norm(errors.last_mean)


def test_absence_model_scores_all_latest_year_records_without_target_leakage(
    dirty, tmp_path
):
    all_absent_df = dirty.records.withColumn(
        "mev", when(col("exam_year") < 2024, col("mev"))
    )
    scored_df, rescored_df = (
        predict_absence(records_df, dirty.entries, str(tmp_path / name)).drop(
            "is_absent"
        )
        for name, records_df in (("real", dirty.records), ("changed", all_absent_df))
    )
    assert_same_rows(scored_df, rescored_df)
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").select("record_id")
    assert_same_rows(
        valid_df, dirty.records.where("exam_year = 2024").select("record_id")
    )


def test_appeal_model_scores_all_latest_year_appeals_without_target_leakage(
    dirty, tmp_path
):
    mirrored_df = mirror_2024_marks(dirty.records, "mev", "rf", "mf", "lmf")
    scored_df, rescored_df = (
        predict_appeal_gain(records_df, str(tmp_path / name)).drop("was_raised")
        for name, records_df in (("real", dirty.records), ("changed", mirrored_df))
    )
    assert_same_rows(scored_df, rescored_df)
    latest_df = dirty.records.where("exam_year = 2024")
    appeal_count = sum(
        latest_df.where(f"{subject.initial} > 0 AND {subject.final} > 0").count()
        for subject in SUBJECTS
    )
    assert (
        scored_df.where("probability BETWEEN 0 AND 1").count()
        == scored_df.count()
        == appeal_count
    )


def test_forecasts_cover_all_latest_year_schools_without_target_leakage(dirty):
    forecasts_df, mirrored_forecasts_df = (
        forecast_school_means(grades_df, dirty.entries)
        for grades_df in (dirty.grades, mirror_2024_marks(dirty.grades, "grade"))
    )
    assert_same_rows(
        forecasts_df.drop("actual_mean"), mirrored_forecasts_df.drop("actual_mean")
    )

    means = (
        collect_grades(dirty)
        .groupby(SCHOOL_KEY)
        .grade.mean()
        .unstack()
        .dropna(axis=1, subset=[2024])
    )
    forecasts = forecasts_df.toPandas().set_index("school_id").sort_index()
    assert np.allclose(forecasts.actual_mean, means.loc[2024])
    assert np.allclose(forecasts.last_mean, means.ffill().iloc[-2], equal_nan=True)
    assert forecasts.forecast.between(1, 10).all()


def test_predictions_fall_back_to_defaults_without_prior_years(dirty, tmp_path):
    records_df = dirty.records.where("exam_year = 2024")
    absence_df = predict_absence(records_df, dirty.entries, str(tmp_path / "absence"))
    gain_df = predict_appeal_gain(records_df, str(tmp_path / "gain"))
    assert (
        set(collect_sorted_rows(absence_df, "probability"))
        == set(collect_sorted_rows(gain_df, "probability"))
        == {(0.5,)}
    )
    forecasts_df = forecast_school_means(
        dirty.grades.where("exam_year = 2024"), dirty.entries
    )
    assert set(collect_sorted_rows(forecasts_df, "forecast")) == {(5.5,)}


@pytest.mark.parametrize("folder", ["dirty_dir", "large_dir"])
def test_similar_schools_approximate_exact_nearest_neighbours(spark, request, folder):
    data = ExamData(spark, request.getfixturevalue(folder))
    neighbours = similar_schools(data.grades).toPandas()
    for year, profiles in build_school_profiles(data).groupby("exam_year"):
        peers = neighbours[neighbours.exam_year == year]
        codes = profiles.index.get_level_values("school_id")
        school_idx = codes.get_indexer(peers.school_id)
        peer_idx = codes.get_indexer(peers.peer_id)
        distances = np.array(
            [np.linalg.norm(profiles - row, axis=1) for row in profiles.values]
        )
        assert len(peers) == len(codes) * min(5, len(codes) - 1)
        assert np.allclose(peers.distance, distances[school_idx, peer_idx])
        assert (
            peers.distance <= 1.1 * np.sort(distances)[school_idx, peers.place] + 1e-9
        ).all()


def test_clusters_are_compact_ordered_saved_and_deterministic(spark, medium, tmp_path):
    clustered_df = cluster_school_profiles(medium.grades, str(tmp_path / "types"))
    assignments = clustered_df.toPandas().set_index(SCHOOL_KEY).sort_index()
    profiles = build_school_profiles(medium)
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(assignments.groupby("cluster")["mean"].mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster - 1],
    )
    assert (distances.argmin(axis=1) + 1 == assignments.cluster).mean() >= 0.97
    assert (assignments.distance**2).sum() <= 0.25 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "types")), "cluster", "centre"
    )
    assert np.allclose([centroid for _, centroid in saved_centroids], centroids)

    repartitioned_df = medium.grades.repartition(7, "grade")
    assert_same_rows(
        cluster_school_profiles(repartitioned_df, str(tmp_path / "again")), clustered_df
    )


@pytest.mark.parametrize("shapes", [0, 1, 3, 5])
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, tmp_path, shapes):
    school_grades = [1] * 60 + list(range(2, shapes + 1)) if shapes else []
    grades_df = table(
        spark,
        GRADES_SCHEMA,
        [(2024, code, grade) for code, grade in enumerate(school_grades)] * 20,
    )
    clustered_df = cluster_school_profiles(grades_df, str(tmp_path / "types"))
    assert collect_sorted_rows(clustered_df, "cluster", "distance") == [
        (grade, 0) for grade in school_grades
    ]
