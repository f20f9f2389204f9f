"""Synthetic nationwide exam datasets of configurable size."""

from pyspark.sql import DataFrame, SparkSession


def make_skewed_dataset(
    spark: SparkSession, n_candidates: int
) -> tuple[DataFrame, DataFrame]:
    """Return skewed candidate and school DataFrames.

    One school has a quarter of the candidates, and one locality has about half of both the
    candidates and the schools.
    """
    candidates_df = spark.range(n_candidates, numPartitions=2).selectExpr(
        "id AS record_id",
        "int(2023 + id % 2) AS exam_year",
        "'C' || id AS candidate_id",
        "'K' || id DIV 40 % 3 AS county",
        "if(id % 8 < 2, 0, id DIV 40) AS school_id",
        *(
            f"CAST(1 + pmod(hash(id, '{mark}'), 900) / 100 AS decimal(4, 2)) AS {mark}"
            for mark in ("grade", "ri", "mi")
        ),
    )
    schools_df = spark.range(n_candidates // 20, numPartitions=2).selectExpr(
        "int(2023 + id % 2) AS exam_year",
        "id DIV 2 AS school_id",
        "'School ' || id AS school_name",
        "if(id % 4 < 2, 'CITY', 'TOWN ' || id DIV 50) AS locality",
        "if(id % 6 < 2, 'RURAL', 'URBAN') AS area",
    )
    return candidates_df, schools_df
