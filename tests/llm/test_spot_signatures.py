"""Test spot signatures and similarity matching against a pure Python reference implementation."""

import random
import string

import pytest

from examtally.llm.common_words import STOP_WORDS
from examtally.llm.spot_matching import cluster_similar_documents
from examtally.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_texts,
    fingerprint_documents,
    likeness,
    spot_signatures,
)
from examtally.llm.successors import with_next_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    brute_force_connected_components,
    documents,
    replace_random_words,
    generate_text,
    min_doc_ids_by_label,
    with_clashing_columns,
)


def plain_signatures(
    text: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple[str, ...]]:
    raw_words = (word.decode().lower() for word in (text or "").encode().split())
    words = [
        stripped for word in raw_words if (stripped := word.strip(string.punctuation))
    ]
    content_words = [word for word in words if word not in STOP_WORDS]
    signatures, offset = set(), 0
    for i, word in enumerate(words):
        offset += word not in STOP_WORDS
        window = words[max(i - spots.reach, 0) : i + spots.reach + 1]
        if word in STOP_WORDS or STOP_WORDS.isdisjoint(window):
            following = content_words[
                offset : offset + spots.distance * spots.chain_length
            ]
            signatures.add((word, *following[spots.distance - 1 :: spots.distance]))
    return signatures


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def test_chains_skip_stop_words_and_truncate_at_end_of_text():
    assert plain_signatures("At a rally, to kick off the campaign.") == {
        ("at", "rally", "kick"),
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "campaign"),
    }


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=3, distance=2)]
)
def test_similarity_equals_jaccard_index_of_signatures(spark, spots):
    pairs = [
        (
            generate_text(n, 5 * n),
            replace_random_words(generate_text(n, 5 * n), n // 4, n),
        )
        for n in range(40)
    ]
    pairs += [
        (None, " "),
        (None, "the"),
        ("one two", "three four"),
        ("The End!", "the end"),
    ]
    pairs += [
        ("Home | News | " + generate_text(1, 50), "Login Shop " + generate_text(1, 50))
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    actual_df = pairs_df.select(
        likeness(spot_signatures("a", spots), spot_signatures("b", spots))
    )
    expected = [
        jaccard(plain_signatures(a, spots), plain_signatures(b, spots))
        for a, b in pairs
    ]
    assert [row[0] for row in actual_df.collect()] == expected
    assert expected[-5:] == [1.0, 0.0, 0.0, 1.0, 1.0]


def test_single_stop_word_does_not_dominate_similarity(spark):
    text_a, text_b = (" ".join(f"{letter}{n}" for n in range(2000)) for letter in "xy")
    pairs = [(text_a, f"{text_a} the end"), (f"{text_a} the end", f"{text_b} the end")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    extended, unrelated = pairs_df.select(
        likeness(*map(spot_signatures, "ab"))
    ).collect()
    assert extended[0] > 0.99 and unrelated[0] < 0.001


@pytest.mark.parametrize("rows", [[], [(None, "only one")], EDGE_CASE_TEXTS], ids=len)
def test_next_text_follows_descending_id_order(spark, rows):
    filled = ((doc_id, text or "") for doc_id, text in rows)
    descending = sorted(
        filled, key=lambda row: (row[0] is None, -(row[0] or 0), row[1].encode())
    )
    expected = (
        (*row, next_row[1])
        for row, next_row in zip(descending, [*descending[1:], *descending[:1]])
    )
    assert to_multiset(with_next_text(documents(spark, rows))) == to_multiset(expected)


def test_fingerprints_match_iff_signature_sets_match(spark):
    rows = fingerprint_documents(documents(spark, EDGE_CASE_TEXTS)).collect()
    signature_sets = [plain_signatures(text) for _, text in EDGE_CASE_TEXTS]
    assert [len(row.signatures) for row in rows] == [
        len(sigs) for sigs in signature_sets
    ]
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        signature_sets.index(sigs) for sigs in signature_sets
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_keeps_all_pairs_at_or_above_threshold(spark, threshold):
    prefixes = [" ".join(f"the x{n} y{n}" for n in range(size)) for size in range(26)]
    pairs = [(text, other) for text in prefixes for other in prefixes]
    pairs += [(text, other) for _, text in EDGE_CASE_TEXTS for other in (text, None)]
    pairs_df = with_clashing_columns(
        spark.createDataFrame(pairs, "text string, own string")
    )
    compared_df = compare_texts(pairs_df.coalesce(2), ["own"], threshold)
    actual_df = compared_df.select(
        "versus.own.likeness", "versus.own.is_alike", "row.fingerprint"
    )
    expected = [jaccard(*map(plain_signatures, pair)) for pair in pairs]
    assert actual_df.collect() == [
        (value, value >= threshold, "fingerprint") for value in expected
    ]
    assert threshold in expected
    pruned = [
        value for (value,) in compared_df.select("versus.own.pruned_likeness").collect()
    ]
    assert pruned == [value * (value >= threshold) for value in expected]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force(spark, threshold):
    rng = random.Random(2)
    texts = list(EDGE_CASE_TEXTS)
    for group in range(12):
        text = generate_text(group, 40 + 20 * group)
        for variant in range(15):
            words = replace_random_words(
                text, rng.randrange(len(text) // 40), len(texts)
            ).split()
            texts.append((len(texts), " ".join(words[rng.randrange(variant + 1) :])))
    doc_ids = [doc_id for doc_id, _ in texts]
    signature_sets = [plain_signatures(text) for _, text in texts]
    labels = brute_force_connected_components(
        signature_sets, lambda a, b: jaccard(a, b) >= threshold
    )
    actual_df = cluster_similar_documents(documents(spark, texts), threshold).select(
        "doc_id", "class_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        zip(doc_ids, min_doc_ids_by_label(doc_ids, labels))
    )
    assert 20 < len(set(labels)) < len(set(map(frozenset, signature_sets)))


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
