"""Cleaning the school registry and applying manually maintained patches to it."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    lpad,
    min_by,
    struct,
    substr,
    when,
)

from examtally.domain import (
    CAPITAL_PREFIX,
    HIGH_SCHOOL,
    HIGH_SCHOOL_PREFIXES,
    ORDINARY_SCHOOL,
    SCHOOL_ATTRIBUTES,
    SCHOOL_KEY,
)
from examtally.operators.dedupe import first_per_key

ENTRY_ORDER = ("entry_id",)

# Sources of a school record, in priority order: if records share a code, the earlier origin wins.
LISTED, REMAPPED, ADDED = ORIGINS = ("registry", "remapped", "added")

# Columns that distinguish claims, i.e. records competing for the same school code.
_CLAIM_COLUMNS = ("origin", "position", "patch_id")


def deduplicate_entries(
    entries: DataFrame, order_by: Sequence[str] = ENTRY_ORDER
) -> DataFrame:
    """Return the first registry entry for each non-null school code and year."""
    return first_per_key(
        entries.filter(col("school_id").isNotNull()), SCHOOL_KEY, order_by
    )


def normalize_sector(schools: DataFrame, prefix: str = CAPITAL_PREFIX) -> DataFrame:
    """Set ``locality`` and ``village`` in the capital to the sector name, without the city prefix."""
    in_capital = col("locality").startswith(prefix)
    sector = substr("locality", lit(len(prefix) + 2))
    location_cols = ("locality", "village")
    return schools.withColumns(
        {name: when(in_capital, sector).otherwise(col(name)) for name in location_cols}
    )


def classify_school(
    schools: DataFrame, prefixes: Sequence[str] = HIGH_SCHOOL_PREFIXES
) -> DataFrame:
    """Add ``school_type`` based on the name's prefix, ignoring the case of ASCII letters."""
    pattern = f"(?i)^(?:{'|'.join(map(re.escape, prefixes))})"
    school_type = when(col("school_name").rlike(pattern), HIGH_SCHOOL)
    return schools.withColumn("school_type", school_type.otherwise(ORDINARY_SCHOOL))


def get_latest_listings(entries: DataFrame) -> DataFrame:
    """Return the latest registry entry for each school code, with its ``school_type``."""
    valid_entries = entries.filter(col("school_id").isNotNull())
    return classify_school(
        first_per_key(valid_entries, ["school_id"], [desc("exam_year"), *ENTRY_ORDER])
    )


def effective_remaps(remaps: DataFrame) -> DataFrame:
    """Return one ``new_id`` per year and ``old_id``. On conflict, the lowest ``remap_id`` wins."""
    return remaps.groupBy("old_id", "exam_year").agg(
        min_by("new_id", "remap_id").alias("new_id")
    )


def remap_school_codes(schools: DataFrame, remaps: DataFrame) -> DataFrame:
    """Remap school codes to those used in candidate records, in one pass, and set ``origin``.

    ``schools`` has one row per code and year, so the join has no hot keys.
    """
    patches = effective_remaps(remaps).withColumnRenamed("old_id", "school_id")
    updates = {
        "school_id": coalesce("new_id", "school_id"),
        "origin": when(col("new_id").isNull(), LISTED).otherwise(REMAPPED),
    }
    return schools.join(patches, SCHOOL_KEY, "left").withColumns(updates).drop("new_id")


def append_schools(schools: DataFrame, extra_schools: DataFrame) -> DataFrame:
    """Append the manually added schools. They are entered clean, so no cleaning rules apply."""
    added = extra_schools.withColumn("origin", lit(ADDED))
    return schools.unionByName(added, allowMissingColumns=True)


def _origin_priority() -> Column:
    return array_position(lit(list(ORIGINS)), col("origin"))


def _resolve_schools(
    entries: DataFrame,
    remaps: DataFrame,
    extra_schools: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    cleaned = classify_school(normalize_sector(deduplicate_entries(entries, order_by)))
    claims = append_schools(remap_school_codes(cleaned, remaps), extra_schools)
    return first_per_key(
        claims, SCHOOL_KEY, [_origin_priority(), *order_by, "extra_id"]
    )


def patch_registry(
    entries: DataFrame,
    remaps: DataFrame,
    extra_schools: DataFrame,
    order_by: Sequence[str] = ENTRY_ORDER,
) -> DataFrame:
    """Clean and patch the registry, returning one row per year and school code with its ``origin``."""
    resolved = _resolve_schools(entries, remaps, extra_schools, order_by)
    return resolved.select("exam_year", "school_id", *SCHOOL_ATTRIBUTES, "origin")


def rejected_entries(
    entries: DataFrame,
    remaps: DataFrame,
    extra_schools: DataFrame,
    order_by: Sequence[str] = ENTRY_ORDER,
) -> DataFrame:
    """Return the raw entries and manually added schools that :func:`patch_registry` drops."""
    source_key = struct(*order_by, "extra_id").alias("_source")
    accepted_keys = _resolve_schools(entries, remaps, extra_schools, order_by).select(
        source_key
    )
    all_entries = append_schools(
        entries.withColumn("origin", lit(LISTED)), extra_schools
    )
    reason = when(col("school_id").isNull(), "null_key").otherwise("code_taken")
    rejected = all_entries.select("*", source_key).join(
        accepted_keys, "_source", "left_anti"
    )
    return rejected.select(*all_entries.columns, reason.alias("reason"))


def build_initial_claims(
    entries: DataFrame, order_by: Sequence[str] = ENTRY_ORDER
) -> DataFrame:
    """Clean the registry and convert it to unpatched claims for :func:`amend_claims`.

    ``position`` encodes the input order as sortable strings, for both numeric and path columns.
    """

    def to_sortable_string(name: str) -> Column:
        if dict(entries.dtypes)[name] == "string":
            return col(name)
        return lpad(F.hex(col(name).cast("bigint").bitwiseXOR(-(2**63))), 16, "0")

    return classify_school(
        normalize_sector(deduplicate_entries(entries, order_by))
    ).withColumns(
        {
            "origin": lit(LISTED),
            "listed_id": col("school_id"),
            "position": array(*map(to_sortable_string, order_by)),
            "patch_id": lit(None).cast("bigint"),
        }
    )


def _upsert_patches(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the lowest ``patch_id`` per key. An incoming version of a patch replaces the stored one."""
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    return first_per_key(combined, key, ["patch_id", "is_stored"]).drop("is_stored")


def amend_claims(
    claims: DataFrame, remaps: DataFrame, extra_schools: DataFrame
) -> DataFrame:
    """Apply new patches and return every registry and manually added school with its claimed code.

    Each claim keeps its original ``listed_id`` and the ``patch_id`` that assigned its code, so
    patching is idempotent and patches may arrive in any number of batches, in any order.
    """
    origin = col("origin")
    school_cols = ["exam_year", "school_id", *SCHOOL_ATTRIBUTES]
    listing_key = ["listed_id", "exam_year"]
    remap_cols = ["patch_id", *listing_key, "school_id"]
    incoming_remaps = remaps.select("remap_id", "old_id", "exam_year", "new_id").toDF(
        *remap_cols
    )
    merged_remaps = _upsert_patches(
        claims.filter(origin == REMAPPED).select(remap_cols),
        incoming_remaps,
        listing_key,
    )
    listed = claims.filter(origin != ADDED).drop("school_id", "patch_id")
    listed = listed.join(merged_remaps, listing_key, "left").withColumns(
        {
            "school_id": coalesce("school_id", "listed_id"),
            "origin": when(isnull("school_id"), LISTED).otherwise(REMAPPED),
        }
    )
    incoming_schools = extra_schools.select(
        *school_cols, col("extra_id").alias("patch_id")
    )
    added = claims.filter(origin == ADDED).select(incoming_schools.columns)
    added = _upsert_patches(added, incoming_schools, ["patch_id", *SCHOOL_KEY])
    return append_schools(
        listed.select(*school_cols, "listed_id", *_CLAIM_COLUMNS), added
    )


def _winning_claims(claims: DataFrame) -> DataFrame:
    return first_per_key(
        claims, SCHOOL_KEY, [_origin_priority(), "position", "patch_id"]
    )


def chosen_schools(claims: DataFrame) -> DataFrame:
    """Return the winning school per code and year, as :func:`patch_registry` would for all patches."""
    return _winning_claims(claims).select("exam_year", "school_id", *SCHOOL_ATTRIBUTES)


def losing_claims(claims: DataFrame) -> DataFrame:
    """Return the remapped and added schools whose code is already taken, with a ``reason``."""
    keyed_claims = claims.withColumn("claim", struct(*SCHOOL_KEY, *_CLAIM_COLUMNS))
    rejected = keyed_claims.join(
        _winning_claims(keyed_claims), "claim", "left_anti"
    ).drop("claim", "position")
    return rejected.withColumn("reason", lit("code_taken"))
