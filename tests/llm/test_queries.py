"""Test the corpus queries against Python references, on the smallest dataset plus edge cases."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from examtally.llm import queries
from examtally.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING
from examtally.llm.mixing import LEVELS
from examtally.llm.repetition import evaluate_repetition
from examtally.plain_sql import plain_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm import (
    test_alignment,
    test_line_dedup,
    test_packing,
    test_personal_data,
    test_prefix_trie,
    test_repetition,
    test_secret_scan,
    test_simhash,
)
from tests.llm.corpus import (
    to_multiset,
    brute_force_connected_components,
    documents,
    min_doc_ids_by_label,
    token_ids,
)
from tests.llm.test_prefix_trie import sha256
from tests.llm.test_spot_signatures import jaccard, plain_signatures


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory) -> str:
    """Copy each table, appending a duplicate of its first row and a null row, both with new IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "conversations"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        id_column = table.column_names[0]
        first_row = table.slice(0, 1).to_pylist()[0]
        edge_cases = pa.Table.from_pylist(
            [{**first_row, id_column: 10**6}, {id_column: 10**6 + 1}], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_parquet_rows(data_dir, "documents")
    )


@pytest.mark.parametrize(
    "query, scan, kinds",
    [
        (
            queries.run_secret_scan,
            test_secret_scan.plain_scan,
            ["assign", "access", "hex"],
        ),
        (
            queries.run_personal_data,
            test_personal_data.plain_scan,
            "email ip card phone".split(),
        ),
    ],
)
def test_base_spans_counts_and_digests_match_reference(
    spark, data_dir, texts, query, scan, kinds
):
    rows = sorted(query(spark, data_dir).collect())
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        base_spans = scan(text)
        assert row[:-1] == (doc_id, *map(base_spans.count, kinds), sha256(base_spans))
        assert (
            ",".join(re.findall(rf"\b(?:{'|'.join(kinds)}):[0-9:]+", row.spans))
            == base_spans
        )


def test_repetition_rules(spark, data_dir, texts):
    rows = sorted(queries.run_repetition_rules(spark, data_dir).collect())
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        assert (*row[:6], *row[-2:]) == (
            doc_id,
            *test_repetition.reference_metrics(text),
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_spot_signature_classes(spark, data_dir, texts):
    doc_ids = [doc_id for doc_id, _ in texts]
    signature_sets = [plain_signatures(text) for _, text in texts]
    labels = brute_force_connected_components(
        signature_sets, lambda left, right: jaccard(left, right) >= 0.8
    )
    actual = queries.run_spot_signature_classes(spark, data_dir).drop("fingerprint")
    assert to_multiset(actual) == to_multiset(
        zip(doc_ids, min_doc_ids_by_label(doc_ids, labels))
    )


def test_simhash_groups(spark, data_dir, texts):
    doc_ids = [doc_id for doc_id, _ in texts]
    fingerprints = [
        test_simhash.reference_fingerprint(text) % 2**64 for _, text in texts
    ]
    labels = brute_force_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        min_doc_ids_by_label(doc_ids, labels),
    )
    assert to_multiset(
        queries.run_simhash_groups(spark, data_dir).drop("group_size")
    ) == to_multiset(expected)


def test_sequence_packing(spark, data_dir, texts):
    rows = queries.run_sequence_packing(spark, data_dir).collect()
    sequence_lengths = test_packing.validate_and_get_sequence_lengths(rows, texts, 2048)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048 + 1


def test_url_verdicts(spark, data_dir):
    rules = {
        "com/": "allow",
        "example.com/en/": "block",
        "www.example.com/en/": "allow",
    }
    rules |= {"net/es/": "block", "net/fr/": "block"}
    pages = read_parquet_rows(data_dir, "pages")
    blocked_urls = [page["url"] for page in pages[1:-2:3]]

    def canonicalize(url: str | None) -> tuple:
        parts = urlsplit(url or "")
        query_params = {
            param
            for param in parse_qsl(parts.query)
            if not re.fullmatch("utm_.*|ref", param[0])
        }
        return (
            (parts.hostname or "").removeprefix("www."),
            parts.path.rstrip("/"),
            query_params,
        )

    def classify_page(page: dict) -> tuple:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        labels = host.lower().split(".")
        url_variants = [".".join(labels[start:]) + path for start in range(len(labels))]
        matching_rules = [
            rule
            for rule in rules
            if any(variant.startswith(rule) for variant in url_variants)
        ]
        rule = max(matching_rules, key=len, default=None)
        blocklist_verdict = (
            "block"
            if canonicalize(page["url"]) in map(canonicalize, blocked_urls)
            else "allow"
        )
        return (
            page["page_id"],
            host.lower(),
            path,
            rule,
            rules.get(rule, blocklist_verdict),
        )

    blocklist_df = spark.createDataFrame(zip(blocked_urls), "url string")
    actual = queries.run_url_verdicts(spark, data_dir, blocklist_df).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        map(classify_page, pages)
    )


def test_warc_round_trip(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_parquet_rows(data_dir, "pages")
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = canonical_ids.get(payload, page_id)
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert any(row[3] == "revisit" for row in expected)
    assert to_multiset(queries.run_warc_round_trip(spark, data_dir)) == to_multiset(
        expected
    )


def reference_budgets(
    capacities: dict[tuple, int], budget: Fraction, level: int = 0
) -> dict:
    """Split the budget by weight, capping each branch at capacity and redistributing the excess."""
    if level == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    branches = defaultdict(dict)
    for leaf, capacity in capacities.items():
        branches[leaf[level]][leaf] = capacity
    configured_weights = queries.TRAINING_MIX.weights.get(LEVELS[level], {})
    weights, shares = {name: configured_weights.get(name, 1) for name in branches}, {}
    while weights:
        unit_share = Fraction(budget - sum(shares.values())) / sum(weights.values())
        branch_capacities = {name: sum(branches[name].values()) for name in weights}
        capped = {
            name: capacity
            for name, capacity in branch_capacities.items()
            if capacity <= unit_share * weights[name]
        }
        shares |= capped or {
            name: unit_share * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in shares
        }
    child_budgets = (
        reference_budgets(branches[name], share, level + 1)
        for name, share in shares.items()
    )
    return {leaf: share for budgets in child_budgets for leaf, share in budgets.items()}


def test_source_mix(spark, data_dir):
    mix_config = queries.TRAINING_MIX
    token_counts = Counter()
    max_doc_tokens = Counter()
    for row in read_parquet_rows(data_dir, "documents"):
        leaf = (
            mix_config.domains.get(row["source"], "web"),
            row["lang"] or "",
            row["source"] or "",
        )
        n_words = len((row["text"] or "").encode().split())
        token_counts[leaf] += n_words
        max_doc_tokens[leaf] = max(max_doc_tokens[leaf], n_words)
    capacities = {
        leaf: count * mix_config.max_epochs
        for leaf, count in token_counts.items()
        if count
    }
    budgets = reference_budgets(
        capacities, round(mix_config.corpus_share * token_counts.total())
    )

    sampled_tokens = Counter()
    for row in queries.run_source_mix(spark, data_dir).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.n_tokens
        assert abs(row.leaf_budget - budgets[row.domain, row.lang, row.source]) < len(
            LEVELS
        )
    for leaf, budget in budgets.items():
        assert abs(sampled_tokens[leaf] - budget) <= max_doc_tokens[leaf] / 2 + len(
            LEVELS
        )


def test_token_files(spark, data_dir, texts):
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array([*token_ids(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.run_token_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_line_dedup_query(spark, data_dir, texts):
    deduplicated = test_line_dedup.reference_dedup(texts)
    expected = (
        (doc_id, *counts, sha256(text)) for doc_id, text, *counts in deduplicated
    )
    actual = queries.run_line_dedup(spark, data_dir)
    assert to_multiset(actual) == to_multiset(expected)
    assert_same_rows(actual, run_sql(plain_sql("unshared_lines"), data_dir))


def test_takedown_matches_deduplicating_remaining_documents(spark, medium_dir):
    expected = run_sql(plain_sql("lines_after_takedown"), medium_dir)
    assert {*expected["regained_lines"].to_pylist()} == {True, False}
    assert_same_rows(queries.run_lines_after_takedown(spark, medium_dir), expected)


def test_prefix_trie_query(spark, data_dir):
    chats = defaultdict(list)
    for row in sorted(
        read_parquet_rows(data_dir, "conversations"), key=lambda row: row["turn"] or 0
    ):
        chats[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    actual = queries.run_prefix_trie(spark, data_dir)
    assert to_multiset(actual) == to_multiset(test_prefix_trie.reference_trie(chats))
    assert_same_rows(actual, run_sql(plain_sql("conversation_trie"), data_dir))


def test_tokenizer_alignment(spark, data_dir, texts):
    rows, _ = test_alignment.build_reference_corpus(texts)
    expected = ((*metrics, groups and sha256(groups)) for *metrics, groups in rows)
    assert to_multiset(queries.run_tokenizer_alignment(spark, data_dir)) == to_multiset(
        expected
    )


def test_only_entry_points_set_batch_size(spark, data_dir):
    spark.conf.unset(BATCH_BYTES_SETTING)
    evaluate_repetition(documents(spark, []))
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    queries.run_repetition_rules(spark, data_dir)
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
