"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

A signature consists of a stop word (the anchor) and a chain of the content words that follow it.
Anchors are frequent in prose but rare in menus and tables, so two pages with the same article and
different boilerplate get nearly the same signature set.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    concat_ws,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    md5,
    struct,
    transform,
    when,
)

from examtally.llm.batches import (
    group_values_by_row,
    map_texts,
    run_start_mask,
    split_words,
    slice_texts,
)
from examtally.llm.common_words import STOP_WORDS

SIMILARITY_THRESHOLD = 0.8

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
EPSILON = 1e-9

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"

# Base of the polynomial hash modulo 2**64. Any large odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Parameters for extracting spot signatures.

    A chain starts at each anchor, and at any word with no anchor within ``reach`` words. It then
    takes every ``distance``-th content word, up to ``chain_length`` words.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    reach: int = 10


def _hash_words(
    texts: pa.Array, spots: SpotSignatureConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the hash, row index and anchor flag of each word."""
    words, row_indices = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.dictionary), _PUNCTUATION)
    word_bytes = normalized.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(normalized)
    )
    is_anchor = pc.is_in(normalized, pa.array(sorted(spots.anchors), normalized.type))
    indices = words.indices.to_numpy()
    is_nonempty = pc.not_equal(normalized, "").to_numpy(zero_copy_only=False)[indices]
    indices = indices[is_nonempty]
    return (
        hashes[indices],
        row_indices[is_nonempty],
        is_anchor.to_numpy(zero_copy_only=False)[indices],
    )


def _hash_chains(
    hashes: np.ndarray,
    row_indices: np.ndarray,
    is_start: np.ndarray,
    is_content: np.ndarray,
    spots: SpotSignatureConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and row index of the content-word chain at each ``is_start`` word."""
    signatures = hashes[is_start]
    signature_rows = row_indices[is_start]
    content_hashes = np.append(hashes[is_content], np.uint64(0))
    content_rows = np.append(row_indices[is_content], -1)
    positions = np.cumsum(is_content)[is_start] - 1
    for _ in range(spots.chain_length):
        positions = np.minimum(positions + spots.distance, len(content_rows) - 1)
        signatures = signatures * _HASH_BASE + content_hashes[positions] * (
            content_rows[positions] == signature_rows
        )
    return signatures.view(np.int64), signature_rows


def _lacks_nearby_anchor(
    row_indices: np.ndarray, is_anchor: np.ndarray, radius: int
) -> np.ndarray:
    """Flag words with no anchor in the same text within ``radius`` words on either side."""
    positions = np.arange(len(row_indices)) + row_indices.astype(np.int64) * radius
    anchor_positions = positions[is_anchor]
    lower, upper = (
        np.searchsorted(anchor_positions, positions + offset)
        for offset in (-radius, radius + 1)
    )
    return lower == upper


def _signature_sets(texts: pa.Array, spots: SpotSignatureConfig) -> pa.ListArray:
    hashes, row_indices, is_anchor = _hash_words(texts, spots)
    is_start = is_anchor | _lacks_nearby_anchor(row_indices, is_anchor, spots.reach)
    signatures, signature_rows = _hash_chains(
        hashes, row_indices, is_start, ~is_anchor, spots
    )
    order = np.lexsort((signatures, signature_rows))
    signatures = signatures[order]
    signature_rows = signature_rows[order]
    is_first = run_start_mask(signatures) | run_start_mask(signature_rows)
    return group_values_by_row(
        pa.array(signatures[is_first]), signature_rows[is_first], len(texts)
    )


def spot_signatures(
    text: Column | str, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Compute a text's distinct signatures as a sorted array of 64-bit hashes.

    Words are lowercased and stripped of surrounding punctuation. Chains are truncated at the end of
    the text. Long passages without anchors also produce chains, so they are not represented by an
    isolated anchor alone. Null text or text without words gives an empty array.
    """
    return map_texts(text, lambda texts: _signature_sets(texts, spots), "array<long>")


def _compute_signatures(text_cols: Sequence[str], spots: SpotSignatureConfig) -> Column:
    """Return an array with one signature set per column, computed once per distinct batch text."""

    @arrow_udf("array<array<long>>")
    def signatures_udf(text_lists: pa.Array) -> pa.Array:
        encoded = text_lists.flatten().fill_null("").dictionary_encode()
        chunks = (
            encoded.dictionary[chunk_slice]
            for chunk_slice in slice_texts(encoded.dictionary)
        )
        sets = pa.concat_arrays([_signature_sets(chunk, spots) for chunk in chunks])
        row_indices = pc.list_parent_indices(text_lists).to_numpy()
        return group_values_by_row(
            sets.take(encoded.indices), row_indices, len(text_lists)
        )

    return signatures_udf(array(*text_cols))


def digest(signatures: Column | str) -> Column:
    """Return the MD5 hex digest of a signature set."""
    return md5(
        concat_ws(",", transform(signatures, lambda signature: F.hex(signature)))
    )


def likeness(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Compute the Jaccard similarity of two signature sets. Two empty sets have similarity 1.

    Returns null without intersecting the sets if their sizes alone rule out ``min_similarity``.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    overlap = F.size(array_intersect(left, right))
    return when(max_size == 0, 1.0).when(
        min_size / max_size >= min_similarity, overlap / (min_size + max_size - overlap)
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a partition so that similar sets fall in the same or adjacent partitions.

    Partition widths grow by a factor of ``1 / threshold``. The empty set maps to partition -1.
    """
    return coalesce(floor(log(size) / (EPSILON - math.log(threshold))), lit(-1))


def pruned_likeness(
    left: Column | str, right: Column | str, threshold: float
) -> Column:
    """Return the Jaccard similarity of two sets if it is at least ``threshold``, otherwise 0.

    The intersection is skipped if the sets' length partitions or sizes rule out the threshold.
    """
    left_partition, right_partition = (
        length_partition(F.size(col), threshold) for col in (left, right)
    )
    similarity_array = array(
        when(
            F.abs(left_partition - right_partition) <= 1,
            likeness(left, right, threshold),
        )
    )
    return coalesce(
        get(F.filter(similarity_array, lambda value: value >= threshold), 0), lit(0.0)
    )


def are_similar(left: Column | str, right: Column | str, threshold: float) -> Column:
    """Check whether two sets' Jaccard similarity meets ``threshold``, which must be positive."""
    return pruned_likeness(left, right, threshold) > 0


def fingerprint_documents(
    docs: DataFrame, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its text's ``signatures`` and their digest, ``fingerprint``.

    Texts are not truncated, and identical texts get identical fingerprints. IDs may be null or
    duplicated: there is one output row per input row, and empty input gives empty output. Other
    columns are ignored.
    """
    with_signatures = docs.select(
        "doc_id", spot_signatures("text", spots).alias("signatures")
    )
    return with_signatures.withColumn("fingerprint", digest("signatures"))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    threshold: float = SIMILARITY_THRESHOLD,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as earlier crawls.

    The input row is nested in a ``row`` struct to avoid column name collisions. The other output
    columns are the text's ``fingerprint``, its length ``partition``, and ``versus``, which holds
    one struct per compared column. Each struct has that column's ``fingerprint``, its
    ``pruned_likeness``, whether it meets the threshold (``is_alike``), and the unpruned Jaccard
    similarity (``likeness``). Only ``likeness`` requires intersecting every pair of sets, and only
    when it is selected.

    Texts are not truncated, and null is treated as empty. There is one output row per input row,
    with no shuffle, and empty input gives empty output.
    """
    sets = _compute_signatures(["text", *other_cols], spots)
    with_signatures = df.select(struct("*").alias("row"), sets.alias("sets"))
    base_set = F.col("sets")[0]

    def compare_with(index: int) -> Column:
        other_set = F.col("sets")[index]
        return struct(
            digest(other_set).alias("fingerprint"),
            pruned_likeness(base_set, other_set, threshold).alias("pruned_likeness"),
            are_similar(base_set, other_set, threshold).alias("is_alike"),
            likeness(base_set, other_set).alias("likeness"),
        )

    return with_signatures.select(
        "row",
        digest(base_set).alias("fingerprint"),
        length_partition(F.size(base_set), threshold).alias("partition"),
        struct(
            *(compare_with(i).alias(name) for i, name in enumerate(other_cols, 1))
        ).alias("versus"),
    )
