"""School code changes: suggesting remaps, resolving remap chains and grouping related codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
)

from examtally.domain import SCHOOL_KEY
from examtally.folders import materialize
from examtally.functions.rules import all_of
from examtally.functions.text import digit_masks, pad_school_code
from examtally.operators.graph import connected_components
from examtally.operators.patches import effective_remaps
from examtally.operators.skew import force_shuffle_join, salted_join
from examtally.sources.raw_tables import RawTables

# Registry entries that match on all of these columns are treated as the same school.
IDENTITY_COLUMNS = ("county", "locality", "school_name", "address")


def suggest_code_remaps(
    records: DataFrame, entries: DataFrame, remaps: DataFrame
) -> DataFrame:
    """Pair unused registry codes with unknown candidate codes that differ in one digit.

    Codes are joined on their digit masks. At most ten codes share a mask, so the join stays linear.
    """
    occurrences = records.select(*SCHOOL_KEY, lit(True).alias("is_record")).union(
        entries.select(*SCHOOL_KEY, lit(False))
    )
    is_record = col("is_record")
    unmatched_codes = (
        occurrences.groupBy(*SCHOOL_KEY)
        .agg(
            count_if(is_record).alias("records"), count_if(~is_record).alias("entries")
        )
        .filter(
            pad_school_code("school_id").isNotNull()
            & (least("records", "entries") == 0)
        )
    )
    masked_codes = materialize(unmatched_codes, "unmatched-codes").select(
        "*", posexplode(digit_masks("school_id")).alias("digit", "mask")
    )
    code = col("school_id")
    unused_codes = masked_codes.filter(col("records") == 0).select(
        "exam_year", "mask", code.alias("old_id")
    )
    unknown_codes = masked_codes.filter(col("entries") == 0).withColumnRenamed(
        "school_id", "new_id"
    )

    remap_key = ["exam_year", "old_id", "new_id"]
    existing_remaps = remaps.select(*remap_key, lit(True).alias("is_listed")).distinct()
    uniqueness_checks = (
        count("*").over(Window.partitionBy(id_column, "exam_year")) == 1
        for id_column in remap_key[1:]
    )
    pairs = (
        force_shuffle_join(unused_codes)
        .join(unknown_codes, ["mask", "exam_year"])
        .join(existing_remaps, remap_key, "left")
    )
    return pairs.select(
        *remap_key,
        (col("digit") + 1).alias("digit_position"),
        "records",
        all_of(uniqueness_checks).alias("is_unambiguous"),
        col("is_listed").isNotNull().alias("already_listed"),
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved chain with its successor chain."""
    is_unresolved = col("next_year").isNotNull()
    successors = chains.select(
        col("old_id").alias("final_id"),
        col("exam_year").alias("next_year"),
        struct("final_id", "final_year", "hops", "next_year").alias("rest"),
    )
    successor = col("rest")
    extended = salted_join(
        chains.filter(is_unresolved),
        successors,
        ["final_id", "next_year"],
        spread_by=["old_id"],
    ).withColumns(
        {
            "hops": col("hops") + successor["hops"],
            **{
                name: successor[name]
                for name in ("final_id", "final_year", "next_year")
            },
        }
    )
    return chains.filter(~is_unresolved).unionByName(extended.drop("rest"))


def resolve_code_chains(remaps: DataFrame) -> DataFrame:
    """Resolve each effective patch to the final code in its chain of later patches.

    Chains move strictly forward in time, so they cannot form cycles. The resolved length doubles
    in each iteration, so the number of iterations is logarithmic in the longest chain's length.
    """
    patches = materialize(effective_remaps(remaps), "patches")
    patch_years = patches.groupBy(col("old_id").alias("new_id")).agg(
        collect_list("exam_year").alias("years")
    )
    year = col("exam_year")
    first_hops = salted_join(
        patches, patch_years, ["new_id"], "left", spread_by=["old_id"]
    ).select(
        year,
        "old_id",
        "new_id",
        col("new_id").alias("final_id"),
        year.alias("final_year"),
        lit(1).alias("hops"),
        array_min(F.filter("years", lambda patch_year: patch_year > year)).alias(
            "next_year"
        ),
    )
    chains = materialize(first_hops, "chains")
    while not chains.filter(col("next_year").isNotNull()).isEmpty():
        chains = materialize(_extend_chains(chains), "chains")
    return chains.drop("next_year")


def _build_same_school_edges(entries: DataFrame) -> DataFrame:
    """Link each code to the lowest code with the same identity columns, avoiding all-pairs edges."""
    complete_entries = entries.filter(
        col("school_id").isNotNull()
        & all_of(col(name) != "" for name in IDENTITY_COLUMNS)
    )
    digest = unhex(sha2(to_json(struct(*IDENTITY_COLUMNS)), 256)).alias("digest")
    code_digests = materialize(
        complete_entries.select(digest, "school_id").distinct(), "descriptions"
    )
    shared_digests = (
        code_digests.groupBy("digest")
        .agg(F.min("school_id").alias("lowest"), count("*").alias("codes"))
        .filter(col("codes") > 1)
    )
    edges = salted_join(
        code_digests, shared_digests, ["digest"], spread_by=["school_id"]
    )
    return edges.select("school_id", "lowest")


def school_identity_groups(entries: DataFrame, remaps: DataFrame) -> DataFrame:
    """Group codes into connected components, linked by patches or matching identity columns."""
    edges = remaps.select("old_id", "new_id").union(_build_same_school_edges(entries))
    components = connected_components(edges, "old_id", "new_id").toDF(
        "school_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    grouped_codes = salted_join(
        components, group_sizes, ["group_id"], spread_by=["school_id"]
    )

    patched_codes = remaps.select(explode(array("old_id", "new_id")))
    all_codes = entries.select("school_id").union(patched_codes).dropna().distinct()
    return all_codes.join(grouped_codes, "school_id", "left").select(
        "school_id",
        coalesce("group_id", "school_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def run_suggest_code_remaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registry patches from codes that differ in one digit."""
    raw = RawTables(spark, data_dir)
    return suggest_code_remaps(raw.records, raw.entries, raw.remaps)


def run_resolve_code_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final code of every patched school."""
    return resolve_code_chains(RawTables(spark, data_dir).remaps)


def run_school_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that belong to the same school across code changes and mergers."""
    raw = RawTables(spark, data_dir)
    return school_identity_groups(raw.entries, raw.remaps)
