"""Test SimHash fingerprints, pigeonhole search and near-duplicate grouping against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from examtally.folders import materialize
from examtally.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    choose_partition_count,
    count_bit_pairs,
    count_chunk_values,
    group_correlated_bits,
    find_spanning_edges,
)
from examtally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    brute_force_connected_components,
    documents,
    replace_random_words,
    generate_text,
    min_doc_ids_by_label,
)

QUARTERS = [list(range(start, start + 16)) for start in range(0, 64, 16)]


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def test_allocate_thresholds_returns_lowest_cost_valid_allocation():
    costs = np.random.default_rng(0).random((3, 5, 200)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        best = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )
        assert tuple(thresholds + 1) == best


def test_skewed_partition_is_skipped_only_for_values_in_hot_bucket():
    values = np.random.default_rng(1).integers(0, 2**64, 6000, np.uint64)
    values[:3000] &= ~np.uint64(0xFFFF)
    thresholds = ProbePlanner(
        QUARTERS, count_chunk_values(values, QUARTERS), 3
    ).thresholds(values)
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, :3000] == -1).all()
    assert (thresholds[:, 3000:] == 0).mean() > 0.99


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    correlated_mask = np.uint64(0x1111_1111_1111_1111)
    values = rng.integers(0, 2**64, 2000, np.uint64) & ~correlated_mask
    values |= rng.integers(0, 2, 2000, np.uint64) * correlated_mask
    partitions = group_correlated_bits(count_bit_pairs(values), len(values), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(partitions, [])) == list(range(64))


def test_partition_count_decreases_with_corpus_size():
    sizes = 0, 10**6, 3 * 10**7, 10**10
    assert [choose_partition_count(size, 3) for size in sizes] == [4, 4, 3, 2]


@pytest.mark.parametrize(
    "max_distance, n_partitions", [(3, 2), (3, 3), (3, 4), (5, None)]
)
def test_connected_components_match_brute_force_for_any_partitioning(
    spark, max_distance, n_partitions
):
    rng, values = random.Random(3), [0]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(
            rng.choice([values[0], rng.choice(values), rng.getrandbits(64)]) ^ flip_mask
        )
    values = sorted(set(map(signed, values)))
    fingerprints_df = materialize(
        spark.createDataFrame(zip(values), "fingerprint long").coalesce(2), "test"
    )
    edges = set(
        to_multiset(
            find_spanning_edges(
                fingerprints_df, max_distance, n_partitions=n_partitions, tile_side=8
            )
        )
    )
    expected = brute_force_connected_components(
        values, lambda a, b: distance(a, b) <= max_distance
    )
    assert (
        brute_force_connected_components(values, lambda low, high: (high, low) in edges)
        == expected
    )


def test_dense_cluster_produces_few_edges(spark):
    values = {signed(1 << a | 1 << b) for a, b in product(range(64), repeat=2)}
    fingerprints_df = materialize(
        spark.createDataFrame(zip(values), "fingerprint long").coalesce(2), "test"
    )
    assert (
        len(values) - 1
        <= find_spanning_edges(fingerprints_df, 3).count()
        < 6 * len(values)
    )


@pytest.fixture(scope="module")
def corpus():
    texts = [
        (n, replace_random_words(generate_text(n % 4, 600), n % 7, n))
        for n in range(80)
    ]
    texts += [(100 + n, "A Text With MANY copies") for n in range(60)]
    texts += [
        (99, "a text\twith many\ncopies "),
        (200, "É"),
        (201, "é"),
        (202, "a b"),
        *EDGE_CASE_TEXTS,
    ]
    texts += [(None, generate_text(908, 40)), (None, "é")]
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    labels = brute_force_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= 3
    )
    assert len(set(labels)) < len(set(fingerprints))
    return texts, fingerprints, labels


def test_groups_match_brute_force(spark, corpus, as_if_large):
    texts, fingerprints, labels = corpus
    doc_ids = [doc_id for doc_id, _ in texts]
    expected = zip(
        doc_ids,
        fingerprints,
        min_doc_ids_by_label(doc_ids, labels),
        map(labels.count, labels),
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts))
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    texts, _, labels = corpus
    docs = documents(spark, texts)
    deduplicated_rows = drop_near_duplicates(docs).collect()
    label_by_text = {text: label for (_, text), label in zip(texts, labels)}
    expected = set(
        zip(labels, min_doc_ids_by_label([doc_id for doc_id, _ in texts], labels))
    )
    assert to_multiset(
        (label_by_text[row.text], row.doc_id) for row in deduplicated_rows
    ) == to_multiset(expected)
    assert to_multiset(deduplicated_rows) <= to_multiset(docs)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
