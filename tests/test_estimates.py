"""Validate sketches, stratified samples and bootstrap intervals against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from examtally import schemas
from examtally.analysis.estimates import (
    run_approx_distinct_counts,
    run_approx_top_cutoffs,
)
from examtally.analysis.sampling import STRATUM_KEY, draw_remarking_sample
from examtally.domain import TOP_PERCENTS
from examtally.models.intervals import bootstrap_top_intervals
from examtally.operators.counties import official_counties
from examtally.operators.entities import ENTITY_COLUMNS
from examtally.plain_sql import expand
from examtally.plans.exam_data import ExamData
from tests.comparing import assert_same_rows, run_sql
from tests.tables import table


@pytest.fixture(params=["dirty_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cutoffs_are_within_one_percent_rank_error(spark, data_dir):
    statement = """
        SELECT exam_year, level, entity_id, list(mev ORDER BY mev DESC) AS best_first
        FROM {{scoped_records}} WHERE mev > 0 GROUP BY ALL
    """
    exact_rows = run_sql(expand(statement), data_dir).to_pylist()
    grades_by_entity = {
        tuple(row[name] for name in ENTITY_COLUMNS): row["best_first"]
        for row in exact_rows
    }
    estimates = run_approx_top_cutoffs(spark, data_dir).collect()
    assert len(estimates) == len(TOP_PERCENTS) * len(grades_by_entity)
    for row in estimates:
        grades_desc = grades_by_entity[row[:3]]
        target_rank = max(1, (row.grades * row.percent + 50) // 100)
        tolerance = 1 + row.grades // 100
        assert row.grades == len(grades_desc)
        assert (
            row.cutoff
            in grades_desc[
                max(0, target_rank - 1 - tolerance) : target_rank + tolerance
            ]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT
            coalesce(exam_year::VARCHAR, 'ALL') AS period, level, entity_id, count(*) AS records,
            count(DISTINCT exam_year || candidate_id) AS candidates,
            count(DISTINCT school_id) AS schools
        FROM {{scoped_records}} WHERE level <= 1 GROUP BY level, entity_id, ROLLUP (exam_year)
    """
    key_columns = ["period", "level", "entity_id"]
    exact_pdf = (
        run_sql(expand(statement), data_dir)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    approx_pdf = (
        run_approx_distinct_counts(spark, data_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert approx_pdf.records.equals(exact_pdf.records)
    tolerance = np.maximum(0.05 * exact_pdf, 2) * (exact_pdf > 0)
    assert ((approx_pdf - exact_pdf).abs() <= tolerance).all(axis=None)


def test_sample_meets_quota_for_every_stratum(spark, data_dir):
    candidates_df = ExamData(spark, data_dir).candidates
    sample_pdf = (
        draw_remarking_sample(candidates_df).toPandas().astype({"grade": float})
    )
    graded_df = candidates_df.where("is_present").select(
        "exam_year", "candidate_id", "county", "grade"
    )
    population_pdf = graded_df.toPandas().astype({"grade": float}).fillna("")
    population_pdf["bucket"] = (population_pdf.grade * 2).astype(int) * 5

    stratum_sizes = population_pdf.groupby(STRATUM_KEY).size()
    sample_strata = sample_pdf.groupby(STRATUM_KEY)
    assert sample_strata.draw_no.agg(sorted).to_dict() == {
        stratum: list(range(1, -(-size // 50) + 1))
        for stratum, size in stratum_sizes.items()
    }
    assert np.allclose(sample_strata.weight.sum(), stratum_sizes)
    assert len(
        sample_pdf.merge(population_pdf).drop_duplicates(list(population_pdf))
    ) == len(sample_pdf)
    assert (
        abs(
            np.average(sample_pdf.grade, weights=sample_pdf.weight)
            - population_pdf.grade.mean()
        )
        < 0.1
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    id_col = col("id")
    candidates_df = spark.range(50_000).select(
        lit(2024).alias("exam_year"),
        lit("B").alias("county"),
        id_col.cast("string").alias("candidate_id"),
        lit(7).cast(schemas.MARK_TYPE).alias("grade"),
    )
    sample_df = draw_remarking_sample(candidates_df)
    assert_same_rows(draw_remarking_sample(candidates_df.repartition(7)), sample_df)

    sampled_ids = sample_df.toPandas().candidate_id.astype(int)
    assert (np.abs(np.bincount(sampled_ids // 5000) - 100) < 40).all()
    reseeded_ids = (
        draw_remarking_sample(candidates_df, seed=1).toPandas().candidate_id.astype(int)
    )
    assert len(set(sampled_ids) & set(reseeded_ids)) < 50


def test_intervals_contain_published_metrics_and_are_deterministic(dirty, configure):
    intervals = bootstrap_top_intervals(
        dirty.candidates, dirty.patched, dirty.counties
    ).toArrow()
    published = run_sql(
        expand("SELECT * FROM {{top_series}} WHERE cutoff > 0"), dirty.data_dir
    )
    assert_same_rows(intervals.select(published.column_names), published)
    for row in intervals.to_pylist():
        assert row["cutoff_low"] <= row["cutoff"] <= row["cutoff_high"]
        assert row["top_mean_low"] <= row["top_mean"] <= row["top_mean_high"]

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rerun_df = bootstrap_top_intervals(
        dirty.candidates.repartition(5), dirty.patched, dirty.counties
    )
    assert_same_rows(rerun_df, intervals)


def test_intervals_match_naive_bootstrap(spark):
    rng = np.random.default_rng(0)
    grades_by_size = {
        size: rng.integers(100, 1001, size) / 100 for size in (1, 60, 300, 1500)
    }
    rows = [
        {"school_id": size, "grade": grade}
        for size, grades in grades_by_size.items()
        for grade in grades
    ]
    candidates_df = table(spark, schemas.CANDIDATES, rows)
    schools_df = table(
        spark, schemas.SCHOOLS, [{"school_id": size} for size in grades_by_size]
    )
    counties_df = official_counties(spark)
    intervals_df = bootstrap_top_intervals(
        candidates_df, schools_df, counties_df, replicates=4000
    )

    for row in intervals_df.where("level = 3").collect():
        resampled = np.sort(
            rng.choice(grades_by_size[row.present], (4000, row.present))
        )
        top_grades = resampled[:, -max(1, (row.present * row.percent + 50) // 100) :]
        for metric, values in (
            ("cutoff", top_grades[:, 0]),
            ("top_mean", top_grades.mean(axis=1)),
        ):
            for bound, quantile in (("low", 0.025), ("high", 0.975)):
                lower, upper = np.quantile(values, [quantile - 0.015, quantile + 0.015])
                assert lower - 0.006 <= row[f"{metric}_{bound}"] <= upper + 0.006
