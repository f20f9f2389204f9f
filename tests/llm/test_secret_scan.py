"""Test that the secret ledger matches a reference regex scan and scans incrementally."""

import re
from collections import Counter

import pytest

from examtally.llm import secret_scan
from examtally.llm.secret_scan import GENERIC_RULES, RULES, SecretRule, SecretLedger
from examtally.llm.spans import as_text
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents

# All credentials in this file are fake.
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef01234567"
TEXTS = [
    f'😀 Token = "{HEX}" and {ACCESS_KEY}.',
    f"{HEX[:-1]} {ACCESS_KEY[:-1]} password: short",
    "token=token = abcdefgh API_KEY':'abcdef apikey=a.b-c/d+e=",
    "ſecret=abcdefgh to\u212aen=abcdefgh token\t=abcdefgh",
    f"{ACCESS_KEY}{'7' * 24}abc",
]


def plain_scan(text: str | None) -> str:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def count_scanned_pairs(ledger: SecretLedger) -> Counter:
    entries = ledger.entries().collect()
    return Counter(
        (bytes(row.blob), version) for row in entries for version in row.rule_versions
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "ledger")


def test_spans_match_reference_for_every_row(spark, folder, as_if_large):
    texts = [
        *enumerate(TEXTS),
        *EDGE_CASE_TEXTS,
        *((100 + i, TEXTS[0]) for i in range(300)),
    ]
    ledger = SecretLedger(spark, folder)
    actual = ledger.scan(documents(spark, texts)).select("doc_id", as_text("spans"))
    assert to_multiset(actual) == to_multiset(
        (doc_id, plain_scan(text)) for doc_id, text in texts
    )
    assert plain_scan(TEXTS[0]) == "assign:2:35,hex:11:35,access:41:61"
    assert ledger.entries().count() == len({text or "" for _, text in texts})


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, folder):
    def make_history_df(*rows):
        return spark.createDataFrame(rows, "file string, revision int, text string")

    initial_rows = [
        ("a", 1, "secret=abcdefgh"),
        ("a", 2, "clean"),
        ("b", 1, "secret=abcdefgh"),
    ]
    path_columns = ["file", "revision"]
    ledger = SecretLedger(spark, folder, GENERIC_RULES)
    ledger.scan(make_history_df(*initial_rows), path_columns)
    extended_df = make_history_df(
        *initial_rows, ("a", 3, "secret=abcdefgh"), ("c", 1, f"pin 1234 {HEX}")
    )
    ledger.scan(extended_df, path_columns)
    assert list(count_scanned_pairs(ledger).values()) == [1] * 3 * 3

    updated_ledger = SecretLedger(
        spark, folder, [*GENERIC_RULES[:2], SecretRule("pin", r"pin \d{4}")]
    )
    actual = updated_ledger.scan(extended_df, path_columns).select(
        *path_columns, as_text("spans")
    )
    assert list(count_scanned_pairs(updated_ledger).values()) == [1] * 3 * 4
    assert sorted(to_multiset(actual)) == [
        ("a", 1, "assign:0:15"),
        ("a", 2, ""),
        ("a", 3, "assign:0:15"),
        ("b", 1, "assign:0:15"),
        ("c", 1, "pin:0:8"),
    ]


def test_incremental_scan_fetches_new_texts_in_one_pass(
    spark, folder, tmp_path, monkeypatch, plan_of
):
    def spy_scan_blobs(texts, rules, scan_blobs=secret_scan._scan_blobs):
        calls.append((plan_of(texts).count("/corpus]"), texts.count()))
        return scan_blobs(texts, rules)

    documents(spark, [(n, f"text {n}") for n in range(20)]).write.parquet(
        str(tmp_path / "corpus")
    )
    docs = spark.read.parquet(str(tmp_path / "corpus"))
    calls = []
    SecretLedger(spark, folder).scan(docs.filter("doc_id > 0"))
    monkeypatch.setattr(secret_scan, "_scan_blobs", spy_scan_blobs)
    SecretLedger(spark, folder).scan(docs)
    assert calls == [(1, 1)]


def test_duplicate_ledger_entries_are_deduplicated(spark, folder):
    ledger = SecretLedger(spark, folder)
    docs = documents(spark, [(1, TEXTS[0])])
    ledger.scan(docs)
    ledger.entries().write.mode("append").parquet(folder)
    assert to_multiset(ledger.scan(docs).select(as_text("spans"))) == to_multiset(
        [[plain_scan(TEXTS[0])]]
    )


@pytest.mark.parametrize(
    "kind, before, secret, after",
    [
        (
            "private_key",
            "",
            "-----BEGIN PRIVATE KEY-----\nA-b\n-----END PRIVATE KEY-----",
            "",
        ),
        ("github", "use ", "ghp_" + "X" * 36, "."),
        ("slack", "", "xoxb-" + "made-up-0000", " "),
        ("jwt", "Bearer ", "eyJmadeupXX.eyJmadeupYY.madeupZZ", "\n"),
        ("url_password", "https://", "someone:madeup", "@example.org/"),
    ],
)
def test_detects_known_formats(kind, before, secret, after):
    spans = [
        (rule.kind, *bounds)
        for rule in RULES
        for bounds in rule.find(before + secret + after)
    ]
    assert spans == [(kind, len(before), len(before + secret))]


def test_redaction_changes_only_texts_with_secrets(spark, folder, as_if_large):
    docs = documents(
        spark, [(1, TEXTS[0]), (1, TEXTS[0]), (None, HEX), *EDGE_CASE_TEXTS]
    )
    redacted_df = SecretLedger(spark, folder).redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    redacted_text = '😀 [REDACTED]" and [REDACTED].'
    changed = [(1, redacted_text, 29, "spans")] * 2 + [
        (None, "[REDACTED]", 10, "spans")
    ]
    unchanged = [(doc_id, text, None, "spans") for doc_id, text in EDGE_CASE_TEXTS]
    assert to_multiset(
        redacted_df.select("doc_id", "text", "n_chars", "spans")
    ) == to_multiset(changed + unchanged)


def test_path_columns_colliding_with_output_columns_are_prefixed(spark, folder):
    path_columns = ["doc_id", "blob", "spans"]
    result = SecretLedger(spark, folder).scan(
        documents(spark, [(1, HEX)]), path_columns
    )
    assert result.columns == ["doc_id", "path_blob", "path_spans", "blob", "spans"]
    assert result.first()[:3] == (1, "blob", "spans")


def test_empty_input(spark, folder):
    assert SecretLedger(spark, folder).scan(documents(spark, [])).collect() == []
    assert SecretLedger(spark, folder).redact(documents(spark, [])).collect() == []
