"""Fuzzy matching to find schools registered twice under different codes and spellings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    xxhash64,
)

from examtally.folders import materialize
from examtally.functions.kernels import compute_deletion_hashes
from examtally.functions.text import normalize_name, is_one_edit_apart
from examtally.operators.patches import deduplicate_entries
from examtally.operators.skew import salted_join, repartition_evenly
from examtally.sources.raw_tables import RawTables

_LOCALITY_KEY = ["exam_year", "county", "locality"]
_NAME_KEY = ["name", *_LOCALITY_KEY]


def _extract_digits(column_name: str) -> Column:
    return regexp_replace(column_name, "[a-z]+", "")


def _find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Find pairs of names in the same locality with identical digits and an edit distance of 1.

    Such names become equal when at most one letter is deleted from each. Names are therefore
    blocked on hashes of their deletion variants, and only those sharing a hash are compared. The
    number of comparisons per name depends on its length, not on the size of the locality.
    """

    @arrow_udf("array<bigint>")
    def hash_deletions(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(*compute_deletion_hashes(texts.to_pylist()))

    name = col("name")
    blocking_key = xxhash64(*_LOCALITY_KEY, _extract_digits("name")).alias("block")
    signatures = (
        names.select(
            "exam_year",
            "name_id",
            blocking_key,
            hash_deletions(name).alias("deletions"),
        )
        .withColumn("deletion", explode(array_distinct("deletions")))
        .select(
            "exam_year", "name_id", xxhash64("block", "deletion").alias("signature")
        )
    )
    signature_window = Window.partitionBy("signature", "exam_year").orderBy("name_id")
    preceding_ids = collect_list("name_id").over(
        signature_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocked_pairs = (
        signatures.withColumn("earlier", preceding_ids)
        .select("exam_year", "name_id", explode("earlier").alias("other_id"))
        .distinct()
    )
    other_names = names.select(
        *_LOCALITY_KEY, col("name_id").alias("other_id"), name.alias("other_name")
    )
    is_similar = is_one_edit_apart(name, col("other_name"))
    return (
        blocked_pairs.join(names, ["name_id", "exam_year"])
        .join(other_names, ["other_id", *_LOCALITY_KEY])
        .filter(is_similar & (_extract_digits("name") == _extract_digits("other_name")))
        .select(*_NAME_KEY, "other_name", lit(1).alias("distance"))
    )


def duplicate_school_names(entries: DataFrame) -> DataFrame:
    """Return pairs of schools in one locality whose normalized names differ by at most one letter.

    Digits must match, since "No. 1" and "No. 2" are different schools. Matching runs on distinct
    names, and the matches are expanded to school pairs only for the output.
    """
    normalized_name = normalize_name("school_name").alias("name")
    normalized_entries = deduplicate_entries(entries).select(
        *_LOCALITY_KEY, "school_id", normalized_name
    )
    schools = materialize(
        normalized_entries.dropna().filter(col("name") != ""), "folded-names"
    )
    names = schools.groupBy(*_NAME_KEY).agg(
        F.min("school_id").alias("name_id"), count("*").alias("schools")
    )
    names = materialize(names, "distinct-names")
    exact_matches = names.filter(col("schools") > 1).select(
        *_NAME_KEY, col("name"), lit(0)
    )
    matches = materialize(
        _find_similar_name_pairs(names).union(exact_matches), "name-matches"
    )

    salt_options = {"spread_by": ["school_id"], "profile": schools}
    left_schools = salted_join(schools, matches, _NAME_KEY, **salt_options).withColumn(
        "name", col("other_name")
    )
    right_schools = schools.withColumnRenamed("school_id", "other_id")
    pairs = salted_join(
        repartition_evenly(left_schools, ["school_id"]),
        right_schools,
        _NAME_KEY,
        **salt_options
    )
    is_canonical_pair = (col("distance") > 0) | (col("school_id") < col("other_id"))
    return pairs.filter(is_canonical_pair).select(
        "exam_year",
        least("school_id", "other_id").alias("school_id"),
        greatest("school_id", "other_id").alias("other_id"),
        "county",
        "locality",
        "distance",
    )


def run_duplicate_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate school registrations within each locality."""
    return duplicate_school_names(RawTables(spark, data_dir).entries)
