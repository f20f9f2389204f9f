"""Record linkage for schools whose code changed, trained on the manually maintained patches.

In a given year, a code is *leaving* if the registry lists it but no candidate record uses it or
the next registry drops it. A code is *new* if the registry lacks it but candidate records use it
or the next registry lists it. A classifier matches leaving codes to new codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from examtally.domain import SCHOOL_KEY
from examtally.folders import materialize, allocate_temp_folder
from examtally.functions.text import (
    CODE_DIGITS,
    digit_masks,
    normalize_name,
    or_empty,
    pad_school_code,
    trigram_similarity,
)
from examtally.models.classifier import fit_classifier, predict_probability
from examtally.operators.dedupe import first_per_key
from examtally.operators.patches import effective_remaps, deduplicate_entries
from examtally.operators.regression import indicator
from examtally.operators.skew import force_shuffle_join, salted_join
from examtally.operators.years import list_years
from examtally.sources.raw_tables import RawTables

_OLD = ["old_id", "exam_year"]
_NEW = ["new_id", "exam_year"]
_PAIR_KEY = ["exam_year", "old_id", "new_id"]
_BLOCKING_KEY = ["clue", "prefix", "exam_year"]

# There are few patches to train on, so regularize to keep any single feature from dominating.
_PENALTY = 0.01

# Negative pairs are sampled within batches of about this many patches.
_NEGATIVE_SAMPLE_BATCH_SIZE = 100


def build_code_timeline(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per code and year in which it is listed, used or about to be listed.

    ``listing`` and ``next_listing`` are its entries in the current and next registry, ``records``
    is its record count, and ``earlier_records`` is that count in the last earlier year it was used.
    """
    listing = struct(
        "county",
        "locality",
        "school_name",
        nullif(normalize_name("school_name"), lit("")).alias("name"),
        nullif(normalize_name("address"), lit("")).alias("address"),
    )
    listings = deduplicate_entries(entries).select(
        *SCHOOL_KEY, listing.alias("listing")
    )
    current_listings = materialize(listings, "listings")
    next_listings = current_listings.select(
        "school_id",
        (col("exam_year") - 1).alias("exam_year"),
        col("listing").alias("next_listing"),
    )
    records_by_school = records.filter(col("school_id").isNotNull()).groupBy(
        *SCHOOL_KEY
    )
    years = list_years(current_listings)
    school_window = Window.partitionBy("school_id").orderBy("exam_year")
    prior_years_window = school_window.rowsBetween(Window.unboundedPreceding, -1)
    is_dropped = col("next_listing").isNull() & (col("exam_year") + 1).isin(years)
    return (
        current_listings.join(next_listings, SCHOOL_KEY, "full")
        .join(records_by_school.agg(count("*").alias("records")), SCHOOL_KEY, "full")
        .withColumns(
            {
                "earlier_records": last("records", ignorenulls=True).over(
                    prior_years_window
                ),
                "is_leaving": col("listing").isNotNull()
                & (isnull("records") | is_dropped),
                "is_new": col("listing").isNull(),
            }
        )
        .filter(col("exam_year").isin(years))
    )


def _description_hashes(listing_col: str) -> Column:
    """Hash the name, the address and their concatenation, each scoped to county and locality."""
    entry = col(listing_col)
    location = (entry["county"], entry["locality"])
    name = entry["name"]
    address = entry["address"]
    texts = (name, address, concat(name, lit(" "), address))
    hashes = (
        when(text.isNotNull(), xxhash64(lit(i), *location, text))
        for i, text in enumerate(texts)
    )
    return array_compact(array(*hashes))


def _digit_mask_hashes() -> Column:
    return transform(
        array_compact(digit_masks("school_id")), lambda mask: xxhash64(mask)
    )


def _pairs_one_digit_apart(timeline: DataFrame) -> DataFrame:
    """Pair leaving codes with codes one digit away. At most ten codes share a digit mask."""
    exploded = timeline.withColumn("clue", explode(_digit_mask_hashes()))
    old_codes = exploded.filter("is_leaving").selectExpr(
        "exam_year", "clue", "school_id AS old_id"
    )
    new_codes = exploded.selectExpr("exam_year", "clue", "school_id AS new_id")
    return old_codes.join(force_shuffle_join(new_codes), ["clue", "exam_year"]).select(
        *_PAIR_KEY
    )


def _explode_blocking_keys(df: DataFrame, listing_col: str) -> DataFrame:
    """Explode each code into one row per description hash and even-length code prefix."""
    digits = or_empty(pad_school_code("school_id"))
    prefixes = array_distinct(
        array(*(digits.substr(1, n) for n in range(0, CODE_DIGITS, 2)))
    )
    exploded = df.withColumn("clue", explode(_description_hashes(listing_col)))
    return exploded.withColumn("prefix", explode(prefixes))


def _group_by_blocking_keys(timeline: DataFrame) -> DataFrame:
    """Assign each code in the next registry to one ``group`` per blocking key."""
    next_codes = _explode_blocking_keys(timeline, "next_listing").withColumn(
        "in_use", isnotnull("records")
    )
    return next_codes.withColumn("group", xxhash64(*_BLOCKING_KEY, "is_new", "in_use"))


def _pairs_by_description(timeline: DataFrame) -> DataFrame:
    """Pair each leaving code with the best-matching group for each of its description hashes.

    A group's lowest code represents all its ``members``, so the pair count is linear in the number
    of schools rather than quadratic in locality size. Groups used by candidate records rank first,
    then those with the longest prefix in common with the leaving code.
    """
    groups = _group_by_blocking_keys(timeline).groupBy(
        *_BLOCKING_KEY, "is_new", "in_use", "group"
    )
    groups = groups.agg(F.min("school_id").alias("new_id"), count("*").alias("members"))
    old_codes = _explode_blocking_keys(timeline.filter("is_leaving"), "listing")
    old_codes = old_codes.select(*_BLOCKING_KEY, col("school_id").alias("old_id"))
    matches = salted_join(
        old_codes, force_shuffle_join(groups), _BLOCKING_KEY, spread_by=["old_id"]
    )
    rank_order = [desc("in_use"), length("prefix").desc()]
    best_matches = first_per_key(matches, [*_OLD, "clue", "is_new"], rank_order)
    return best_matches.select(*_PAIR_KEY, "members", "group")


def _sample_negative_pairs(patches: DataFrame) -> DataFrame:
    """Build negative examples by pairing patched codes with the new code of an unrelated patch."""
    batch_key = ["exam_year", "lot"]
    num_batches = max(1, patches.count() // _NEGATIVE_SAMPLE_BATCH_SIZE)
    batched = patches.withColumn("lot", pmod(F.hash("old_id"), num_batches))
    negative_ids = batched.groupBy(*batch_key).agg(F.min("patched_id").alias("new_id"))
    return batched.join(negative_ids, batch_key).select(*_PAIR_KEY)


def candidate_pairs(timeline: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the pairs to compare. A new code with no unique match represents a ``tied_group``."""
    direct_pairs = (
        _pairs_one_digit_apart(timeline)
        .union(_sample_negative_pairs(patches))
        .withColumn("members", lit(1))
    )
    pairs = _pairs_by_description(timeline).unionByName(
        direct_pairs, allowMissingColumns=True
    )
    non_self_pairs = pairs.filter(col("old_id") != col("new_id"))
    is_tied = F.min("members") > 1
    smallest_group = when(is_tied, F.min(struct("members", "group"))["group"])
    return non_self_pairs.groupBy(*_PAIR_KEY).agg(
        is_tied.alias("is_tied"), smallest_group.alias("tied_group")
    )


def _pair_features() -> dict[str, Column]:
    """Return pair features ranging from -1 (mismatch) to 1 (match), with 0 where unknown."""
    old, new = col("listing"), col("next_listing")

    def to_signed_score(similarity: Column) -> Column:
        return coalesce(2 * similarity.cast("double") - 1, lit(0.0))

    old_code = pad_school_code("old_id")
    new_code = pad_school_code("new_id")
    is_one_digit_apart = levenshtein(old_code, new_code) == 1
    # Official recodings change specific digit positions, while a typo can affect any position.
    digit_features = {
        f"digit_{pos}": indicator(
            is_one_digit_apart & (old_code.substr(pos, 1) != new_code.substr(pos, 1))
        )
        for pos in range(1, CODE_DIGITS + 1)
    }
    old_size = col("old_earlier_records")
    new_size = col("records")
    return {
        "name_likeness": to_signed_score(trigram_similarity(old["name"], new["name"])),
        "address_likeness": to_signed_score(
            trigram_similarity(old["address"], new["address"])
        ),
        "same_locality": to_signed_score(old["locality"] == new["locality"]),
        "size_likeness": coalesce(
            least(old_size / new_size, new_size / old_size), lit(0.0)
        ),
        "both_in_use": -indicator(
            col("old_records").isNotNull() & new_size.isNotNull()
        ),
        "one_digit": to_signed_score(is_one_digit_apart),
        **digit_features,
    }


def _compare_pairs(
    pairs: DataFrame, timeline: DataFrame, patches: DataFrame
) -> DataFrame:
    """Return the pairs used for scoring or training, with their features and any ``patched_id``."""
    old_codes = timeline.filter("is_leaving").select(
        "exam_year",
        col("school_id").alias("old_id"),
        "listing",
        col("records").alias("old_records"),
        col("earlier_records").alias("old_earlier_records"),
    )
    new_codes = timeline.select(
        "exam_year",
        col("school_id").alias("new_id"),
        "next_listing",
        "records",
        "is_new",
    )
    pairs_with_old = pairs.join(old_codes, _OLD).join(patches, _OLD, "left")
    joined = salted_join(
        pairs_with_old, new_codes, _NEW, spread_by=["old_id"], profile=pairs
    )
    return joined.filter(col("is_new") | col("patched_id").isNotNull()).select(
        *_PAIR_KEY,
        "is_new",
        "is_tied",
        "tied_group",
        "patched_id",
        "listing.county",
        col("listing.school_name").alias("old_name"),
        col("next_listing.school_name").alias("new_name"),
        coalesce("records", lit(0)).alias("new_records"),
        *(value.alias(name) for name, value in _pair_features().items()),
    )


def _most_probable_links(links: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the highest-probability links per ``key_cols``, marking them as tied if several remain."""
    score_key = [*key_cols, "probability"]
    score_counts = links.groupBy(*score_key).agg(count("*").alias("rivals"))
    top_scores = first_per_key(score_counts, key_cols, [desc("probability")])
    top_links = salted_join(links, top_scores, score_key, spread_by=_PAIR_KEY)
    return top_links.withColumn("is_tied", col("is_tied") | (col("rivals") > 1)).drop(
        "rivals"
    )


def _with_tied_partners(links: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add ``tied_partners``, and link each tied group's lowest old code to its other members.

    For m leaving and n indistinguishable new codes, this produces m + n - 1 rows instead of m * n.
    """
    members = _group_by_blocking_keys(timeline).select(
        col("group").alias("tied_group"),
        col("school_id").alias("member"),
        col("next_listing.school_name").alias("new_name"),
        coalesce("records", lit(0)).alias("new_records"),
    )
    first_links = first_per_key(
        links.filter(isnotnull("tied_group")), ["tied_group"], ["old_id"]
    )
    first_links = materialize(
        first_links.drop("new_name", "new_records"), "tied-groups"
    )
    joined = salted_join(members, first_links, ["tied_group"], spread_by=["member"])
    extra_links = joined.filter(col("member") != col("new_id")).withColumn(
        "new_id", col("member")
    )
    extra_links = materialize(extra_links.select(links.columns), "tied-partners")
    group_sizes = extra_links.groupBy("tied_group").agg(
        (count("*") + 1).alias("tied_partners")
    )
    return salted_join(
        links.union(extra_links),
        group_sizes,
        ["tied_group"],
        "left",
        spread_by=_PAIR_KEY,
    )


def link_recoded_schools(
    entries: DataFrame, remaps: DataFrame, records: DataFrame, model_path: str
) -> DataFrame:
    """Return one-to-one links from leaving to new codes with a match probability above 0.5.

    The model is trained on patched codes: the patch gives the true match, so the code's other
    pairs are negative examples. ``status`` is ``patched`` if a patch agrees with the link,
    ``conflict`` if it disagrees, ``proposed`` if candidate records already use the new code and so
    need a patch, and ``recoded`` if the registry and the records changed together. It is
    ``ambiguous`` if another code matches equally well; such rows give a possible match and need
    not be one-to-one. Rows with indistinguishable new codes share a ``tied_group``: each of its old
    codes may map to any of its new codes, and ``tied_partners`` is the number of those new codes.
    """
    timeline = materialize(build_code_timeline(entries, records), "timeline")
    patches = effective_remaps(remaps).withColumnRenamed("new_id", "patched_id")
    pairs = materialize(candidate_pairs(timeline, patches), "pairs")
    comparisons = materialize(_compare_pairs(pairs, timeline, patches), "comparisons")

    feature_cols = list(_pair_features())
    matches_patch = col("patched_id") == col("new_id")
    train_df = comparisons.filter(matches_patch | (~matches_patch & ~col("is_tied")))
    fit_classifier(
        train_df,
        feature_cols,
        indicator(matches_patch),
        indicator(~matches_patch),
        model_path,
        _PENALTY,
    )

    scored = comparisons.withColumn(
        "probability", predict_probability(model_path, feature_cols)
    )
    likely_links = materialize(
        scored.filter(col("is_new") & (col("probability") > 0.5)), "likely"
    )
    best_links = materialize(_most_probable_links(likely_links, _OLD), "chosen")
    links = _most_probable_links(best_links.filter("NOT is_tied"), _NEW).unionByName(
        best_links.filter("is_tied")
    )
    status = (
        when(matches_patch, "patched")
        .when(col("is_tied"), "ambiguous")
        .when(~matches_patch, "conflict")
        .when(col("new_records") > 0, "proposed")
        .otherwise("recoded")
    )
    links_with_status = links.select(
        *(*_PAIR_KEY, "county", "old_name", "new_name", "new_records", "probability"),
        status.alias("status"),
        when(status == "ambiguous", col("tied_group")).alias("tied_group"),
    )
    return _with_tied_partners(materialize(links_with_status, "links"), timeline)


def run_link_recoded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link schools across code changes and propose the missing patches."""
    raw = RawTables(spark, data_dir)
    model_path = f"{allocate_temp_folder(spark, 'linkage')}/model"
    return link_recoded_schools(raw.entries, raw.remaps, raw.records, model_path)
