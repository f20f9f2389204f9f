"""Additive models that separate school effects from year, county, area and type effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, var_samp

from examtally.domain import HIGH_SCHOOL, RURAL, SCHOOL_KEY
from examtally.folders import materialize
from examtally.functions.marks import to_points
from examtally.functions.text import or_empty
from examtally.operators.regression import fit_with_group_effects, indicator
from examtally.operators.skew import salted_join
from examtally.operators.years import list_years
from examtally.plans.exam_data import ExamData


def school_years(grades: DataFrame) -> DataFrame:
    """Return the ``grades`` count and unrounded ``mean`` and ``variance`` per school and year."""
    points = to_points("grade")
    return (
        grades.filter(col("school_id").isNotNull())
        .groupBy(*SCHOOL_KEY)
        .agg(
            F.count("*").alias("grades"),
            (F.sum(points) / F.count("*") / 100).alias("mean"),
            (var_samp(points) / 100**2).alias("variance"),
        )
    )


def year_indicators(df: DataFrame) -> list[Column]:
    """Return one indicator column for each year in ``df``."""
    return [indicator(col("exam_year") == year) for year in list_years(df)]


def school_kind_indicators() -> list[Column]:
    """Return indicator columns for rural schools and for high schools."""
    return [
        indicator(col("area") == RURAL),
        indicator(col("school_type") == HIGH_SCHOOL),
    ]


def school_and_year_effects(grades: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return school means adjusted for exam difficulty and year means adjusted for school mix.

    This is a ridge regression of all grades on school and year. The penalty acts like that many
    average grades added to every school, which shrinks small schools towards the overall mean.
    """
    stats = materialize(school_years(grades).drop("variance"), "school-years")
    count = F.sum("grades").alias("grades")
    raw_mean = (F.sum(col("grades") * col("mean")) / F.sum("grades")).alias("raw_mean")
    overall_mean = stats.agg(raw_mean).first()[0] or 0.0
    deviation = col("mean") - overall_mean
    weight = col("grades")
    fit = fit_with_group_effects(
        stats, "school_id", year_indicators(stats), deviation, weight, penalty
    )

    def select_adjusted_means(kind: str, df: DataFrame, effect: Column) -> DataFrame:
        member_id = col(df.columns[0]).cast("bigint").alias("member_id")
        adjusted_mean = (effect + overall_mean).alias("adjusted_mean")
        return df.select(
            lit(kind).alias("kind"), member_id, "grades", "raw_mean", adjusted_mean
        )

    schools = (
        stats.groupBy("school_id")
        .agg(count, raw_mean)
        .join(fit.group_effects, "school_id")
    )
    years = stats.groupBy("exam_year").agg(count, raw_mean)
    return select_adjusted_means("school", schools, col("group_effect")).union(
        select_adjusted_means("year", years, fit.feature_effect)
    )


def expected_school_means(
    candidates: DataFrame, schools: DataFrame, min_grades: int = 10
) -> DataFrame:
    """Return each school's mean and its least-squares estimate from year, county, area and type."""
    means = school_years(candidates.filter(col("grade") > 0)).drop("variance")
    school_attrs = schools.select(
        *SCHOOL_KEY, or_empty("county").alias("county"), "area", "school_type"
    )
    df = materialize(
        means.filter(col("grades") >= min_grades).join(school_attrs, SCHOOL_KEY),
        "means",
    )
    features = [*year_indicators(df), *school_kind_indicators()]
    fit = fit_with_group_effects(df, "county", features, col("mean"), lit(1.0))
    return salted_join(
        df, fit.group_effects, ["county"], spread_by=["school_id"]
    ).select(
        "exam_year",
        "school_id",
        col("grades").alias("present"),
        "mean",
        (fit.feature_effect + col("group_effect")).alias("expected_mean"),
    )


def run_school_and_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate school quality separately from exam difficulty."""
    return school_and_year_effects(ExamData(spark, data_dir).grades)


def run_expected_school_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each school's expected mean from its year, county, area and type."""
    data = ExamData(spark, data_dir)
    return expected_school_means(data.candidates, data.patched)
