"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Similar texts have fingerprints with a small Hamming distance. Fingerprints are deduplicated before
the similarity search, so a text with millions of copies costs no more to search than any other.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from examtally.folders import materialize
from examtally.llm.batches import map_texts
from examtally.llm.bloom import BlockedBloomFilter
from examtally.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from examtally.operators.graph import connected_components
from examtally.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text without words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(raw, shingle_words) for raw in raw_texts], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "long")


def _row_identity_hash() -> Column:
    """Build a null-safe key that is equal for rows with the same ID and text."""
    return concat_ws(":", col("doc_id"), xxhash64("text")).alias("identity")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ID, identity and fingerprint with its group's ``first`` row and size."""
    rows = docs.select(
        "doc_id",
        _row_identity_hash(),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    rows = materialize(rows, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "identity")
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    fingerprints = materialize(fingerprints, "distinct-fingerprints")

    components = connected_components(
        find_spanning_edges(fingerprints, max_distance), "fingerprint", "other"
    )
    members = fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint",
        "first",
        "n",
        coalesce("component", "fingerprint").alias("component"),
    )
    # Most documents are singletons, so filter them out before the joins below.
    members = materialize(members.filter(isnotnull("node") | (col("n") > 1)), "members")
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("group_size")
    )
    assignments = members.select("fingerprint", "component")
    labels = salted_join(assignments, groups, ["component"], spread_by=["fingerprint"])
    labels = materialize(labels.drop("component"), "groups")
    labelled = salted_join(
        rows, labels, ["fingerprint"], "left", spread_by=["identity"]
    )
    return labelled.withColumn("first", coalesce("first", sort_key)).fillna(
        {"group_size": 1}
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each document.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ID in the group, and is null only if all its IDs are null.
    Texts are not truncated, and those without words are matched like any other. IDs may be null or
    duplicated, and a shared ID does not imply a match. There is one output row per input row, and
    empty input gives empty output. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ID is kept. Null IDs sort last, and a row hash breaks ties. Only rows
    that may have duplicates are shuffled. Empty input gives empty output.
    """
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("group_size") > 1
    )
    is_canonical = (col("identity") == col("first.identity")).alias("stays")
    duplicate_keys = materialize(
        duplicates.select("identity", is_canonical).distinct(), "contested"
    )

    rows = docs.select(struct("*").alias("row"), _row_identity_hash())
    candidates, singletons = BlockedBloomFilter(duplicate_keys, "identity").split(rows)
    deduplicated = candidates.groupBy("identity").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    canonical = deduplicated.join(
        duplicate_keys.filter(~col("stays")), "identity", "left_anti"
    )
    return canonical.unionByName(singletons).select("row.*")
