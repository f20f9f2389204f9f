"""Document clustering by Jaccard similarity of spot signature sets, with no false negatives.

Candidate pairs are pruned in three stages. Sets are partitioned by length so that similar sets fall
in the same or adjacent partitions. Prefix filtering then indexes only each set's rarest signatures,
just enough that any similar set must share one. Finally, two sets are intersected only if their
length, positional and bitmap bounds show that they could reach the threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from examtally.folders import materialize
from examtally.llm.spot_signatures import (
    EPSILON,
    SIMILARITY_THRESHOLD,
    SpotSignatureConfig,
    are_similar,
    fingerprint_documents,
    length_partition,
)
from examtally.operators.graph import connected_components
from examtally.operators.skew import salted_join, two_sided_salted_join

_BITMAP_WORDS = 16


def _build_signature_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures.

    A bucket (``cell``) covers one signature across two adjacent length partitions. ``rest`` counts
    the set's signatures from this one onward, in ascending order of frequency.
    """
    size = col("size")
    postings = sets.select(
        "set_id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies = postings.groupBy("signature").agg(count("*").alias("frequency"))
    shared_signatures = materialize(
        frequencies.filter(col("frequency") > 1), "shared-signatures"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("frequency"), "signature"
    )
    prefix_postings = (
        salted_join(postings, shared_signatures, ["signature"], spread_by=["set_id"])
        .withColumn("rest", row_number().over(frequency_window))
        .filter(col("rest") / size >= threshold)
    )
    partition = length_partition(size, threshold)
    buckets = array(*(xxhash64("signature", partition + offset) for offset in (0, 1)))
    return materialize(
        prefix_postings.select(explode(buckets).alias("cell"), "set_id", size, "rest"),
        "index",
    )


def _bucket_representatives(index: DataFrame) -> DataFrame:
    """Select a representative set, as ``other_id``, for each bucket with multiple sets.

    The representative has the smallest fraction of signatures rarer than the bucket's own.
    """
    representative = F.max(struct(col("rest") / col("size"), "set_id"))["set_id"]
    buckets = index.groupBy("cell").agg(
        representative.alias("other_id"), count("*").alias("n")
    )
    return materialize(buckets.filter(col("n") > 1).drop("n"), "leaders")


def _with_component(sets: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "set_id", "other_id").withColumnRenamed(
        "node", "set_id"
    )
    joined = sets.join(components, "set_id", "left")
    return materialize(
        joined.withColumn("component", coalesce("component", "set_id")), "classes"
    )


def _parity_bitmaps(sets: pa.Array) -> pa.Array:
    """Build a bitmap for each set by flipping one bit per signature.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    signatures = sets.flatten().to_numpy()
    row_indices = pc.list_parent_indices(sets).to_numpy()
    word_indices = row_indices * _BITMAP_WORDS + (signatures >> 6) % _BITMAP_WORDS
    bitmaps = np.zeros(len(sets) * _BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (signatures & 63))
    return pa.FixedSizeListArray.from_arrays(bitmaps, _BITMAP_WORDS).cast(
        pa.list_(pa.int64())
    )


def _may_be_similar(threshold: float) -> Column:
    """Check whether a pair's positional and bitmap bounds allow the required overlap."""
    total_size = col("size") + col("other_size")
    left = col("bitmap")
    right = col("other_bitmap")
    hamming_distance = sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(_BITMAP_WORDS)
    )
    min_overlap = total_size * threshold / (1 + threshold) * (1 - EPSILON)
    return (least("rest", "other_rest") >= min_overlap) & (
        (total_size - hamming_distance) / 2 >= min_overlap
    )


def _cross_component_pairs(
    index: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs of sets that share a bucket but are in different components.

    A bucket's largest component appears on only one side of the join, so its members are never
    paired with each other.
    """
    sizes_by_bucket = index.groupBy("cell", "component").count().groupBy("cell")
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    mixed_buckets = (
        sizes_by_bucket.agg(largest, count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    members = salted_join(
        index, materialize(mixed_buckets, "mixed-cells"), ["cell"], spread_by=["set_id"]
    )
    bitmap = arrow_udf(_parity_bitmaps, "array<long>")("signatures").alias("bitmap")
    members = materialize(
        members.join(sets.select("set_id", bitmap), "set_id"), "members"
    )

    aliases = {
        name: f"other_{name}" for name in ("component", "size", "rest", "bitmap")
    }
    right = members.drop("largest").withColumnsRenamed(
        {"set_id": "other_id", **aliases}
    )
    left = members.filter(col("component") != col("largest"))
    pairs = two_sided_salted_join(left, right, ["cell"], "set_id", "other_id")
    return pairs.filter(
        (col("component") != col("other_component")) & _may_be_similar(threshold)
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = pairs.select("set_id", "other_id").filter(col("set_id") != col("other_id"))
    pairs = materialize(pairs.distinct(), "pairs")
    left = sets.select("set_id", "signatures")
    right = left.toDF("other_id", "other_signatures")
    with_left = salted_join(pairs, left, ["set_id"], spread_by=["other_id"])
    with_both = salted_join(
        with_left, right, ["other_id"], spread_by=["set_id"], profile=pairs
    )
    similar_pairs = with_both.filter(
        are_similar("signatures", "other_signatures", threshold)
    )
    return materialize(similar_pairs.select("set_id", "other_id"), "links")


def _find_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Find enough edges to connect all similar sets.

    The first pass compares each set with its bucket representatives, connecting most near
    duplicates at linear cost. The second pairs only sets that are still in different components,
    which avoids all-pairs comparisons within a large component.
    """
    index = _build_signature_index(sets, threshold)
    representative_pairs = salted_join(
        index, _bucket_representatives(index), ["cell"], spread_by=["set_id"]
    )
    initial_edges = _verify_pairs(representative_pairs, sets, threshold)
    remaining_pairs = _cross_component_pairs(
        _with_component(index, initial_edges), sets, threshold
    )
    return initial_edges.union(_verify_pairs(remaining_pairs, sets, threshold))


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents and return the ``doc_id``, ``fingerprint`` and ``class_id`` of each.

    Documents match if the Jaccard similarity of their signatures is at least ``threshold``, which
    must be in (0, 1]. Clusters are the connected components of these matches, and ``class_id`` is
    the smallest ID in the cluster. Null texts and texts without words form a single cluster; long
    texts are not truncated. IDs may be null or duplicated, and a shared ID does not imply a match.
    There is one output row per input row, and empty input gives empty output. Other columns are
    ignored.
    """
    fingerprinted = materialize(fingerprint_documents(docs, config), "signatures")
    distinct_sets = fingerprinted.select("fingerprint", "signatures").dropDuplicates(
        ["fingerprint"]
    )
    sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id()), "sets"
    )
    components = _with_component(
        sets.select("set_id", "fingerprint"), _find_links(sets, threshold)
    )

    rows = salted_join(
        fingerprinted.drop("signatures"),
        components,
        ["fingerprint"],
        spread_by=["doc_id"],
    )
    members = materialize(rows, "members")
    cluster_ids = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    labelled = salted_join(members, cluster_ids, ["component"], spread_by=["doc_id"])
    return labelled.select("doc_id", "fingerprint", "class_id")
