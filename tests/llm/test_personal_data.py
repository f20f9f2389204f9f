"""Tests for format-based PII detection and for bootstrapping patterns and identifiers from seeds.

All addresses and numbers in this file are synthetic.
"""

import random
import re
from collections import Counter, defaultdict

import pytest

from examtally.llm.common_words import STOP_WORDS
from examtally.llm.personal_data import FORMAT_KINDS, LEARNED_KIND, find_personal_data
from examtally.llm.queries import read_documents
from examtally.llm.spans import as_text, filter_spans_by_kind
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
]


def plain_scan(text: str | None) -> str:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, is_valid) in enumerate(REFERENCE_FORMATS)
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def select_format_spans(docs):
    annotated_df = find_personal_data(docs).documents
    return annotated_df.select(
        "doc_id", as_text(filter_spans_by_kind("spans", FORMAT_KINDS))
    )


def test_format_spans_match_reference_on_random_and_edge_case_texts(spark, as_if_large):
    fragments = [
        *(
            "a@b.c",
            "x.y@example.org",
            "10.0.0.1",
            "256.1.1.1",
            "00000000001.2.3.4",
            "99999999999",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-0000",
            "+40.555",
            "é",
            "😀",
        ),
        *"@.-+ 7\nk",
    ]
    rng = random.Random(0)
    texts = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(600)
    ]
    texts += EDGE_CASE_TEXTS
    expected = [(doc_id, plain_scan(text)) for doc_id, text in texts]
    assert to_multiset(select_format_spans(documents(spark, texts))) == to_multiset(
        expected
    )
    assert all(any(kind in spans for _, spans in expected) for kind in FORMAT_KINDS)


def test_long_runs_and_many_matches_do_not_overflow(spark):
    many_emails = "é a@b.c" * 20_000
    texts = [
        (1, "1" * 200_000),
        (2, "1 " * 100_000),
        (3, "a@b" + ".c" * 100_000),
        (4, many_emails),
    ]
    expected = [(1, ""), (2, ""), (3, "email:0:200003"), (4, plain_scan(many_emails))]
    assert to_multiset(select_format_spans(documents(spark, texts))) == to_multiset(
        expected
    )


@pytest.fixture
def chain():
    """Texts that bootstrap in order: seed emails, "reach me", nine IDs, "member no.", a new ID."""
    return [
        *(f"reach me user{n}@example.org" for n in range(90)),
        *(f"Reach me ID-7000{n}" for n in range(9)),
        *(f"member no. ID-7000{n}" for n in range(9)),
        "member no. ZZ-12345",
        "once more, ZZ-12345!",
        *(f"order number 5500{n}" for n in range(10)),
        *["order number user1@example.org"] * 50,
    ]


def test_confidence_propagates_across_iterations_and_ignores_duplicates(spark, chain):
    result = find_personal_data(documents(spark, enumerate(chain)))
    assert {row.pattern for row in result.patterns.collect()} == {
        *("me _", "reach me _", "no. _", "member no. _")
    }
    learned_identifiers = {row.value for row in result.identifiers.collect()}
    assert learned_identifiers == {"ZZ-12345", *(f"ID-7000{n}" for n in range(9))}
    spans = dict(result.documents.select("doc_id", as_text("spans")).collect())
    assert spans[chain.index("once more, ZZ-12345!")] == "contextual:11:19"
    assert spans[chain.index("order number 55003")] == ""
    assert spans[0] == "email:9:26"


def reference_bootstrap(
    texts: list[str], seeds=()
) -> tuple[dict[str, int], dict[str, int]]:
    """Return pattern and identifier confidences, assuming one single-word identifier per text."""
    values_by_pattern = defaultdict(set)
    context_counts = Counter()
    for words in (text.lower().split() for text in texts):
        for i, word in enumerate(words):
            if "@" in word or len(extract_digits(word)) >= 5:
                template = [*words[:i], "_", *words[i + 1 :]]
                windows = ((i - 1, i + 1), (i - 2, i + 1), (i - 1, i + 2), (i, i + 3))
                patterns = [
                    template[a:b] for a, b in windows if a >= 0 and b <= len(words)
                ]
                context_counts.update(
                    {token for pattern in patterns for token in pattern}
                )
                for pattern in patterns:
                    values_by_pattern[" ".join(pattern)].add(word.strip("!").upper())

    word_counts = Counter(" ".join(texts).lower().split())
    letters_by_word = {
        word: "".join(filter(str.isalpha, word)) for word in context_counts
    }
    content_words = {
        word
        for word, letters in letters_by_word.items()
        if len(letters) > 1 and letters not in STOP_WORDS
    }
    cue_words = {
        word
        for word in content_words
        if context_counts[word] >= 0.05 * word_counts[word]
    }
    known = dict.fromkeys(seeds, 100)
    while True:
        trusted_patterns, identifiers = {}, dict.fromkeys(seeds, 100)
        for pattern, values in values_by_pattern.items():
            candidates = [value for value in values if "@" not in value]
            votes = [100] * (len(values) - len(candidates))
            votes += [known[value] for value in candidates if value in known]
            confidence = sum(votes) // (len(values) + 1)
            if cue_words & {*pattern.split()} and len(votes) >= 3 and confidence >= 70:
                trusted_patterns[pattern] = confidence
                identifiers |= {
                    value: max(confidence, identifiers.get(value, 0))
                    for value in candidates
                }
        if identifiers == known:
            return trusted_patterns, identifiers
        known = identifiers


def assert_matches_reference(result, texts, seeds=()):
    patterns, identifiers = reference_bootstrap(texts, seeds)
    assert dict(result.patterns.drop("support").collect()) == patterns
    assert dict(result.identifiers.collect()) == identifiers
    return identifiers


def get_flagged_doc_ids(result) -> set[int]:
    learned_df = result.documents.select(
        "doc_id", as_text(filter_spans_by_kind("spans", [LEARNED_KIND]))
    )
    return {doc_id for doc_id, spans in learned_df.collect() if spans}


def test_custom_seeds_bootstrap_patterns_and_learned_numbers_require_context(
    spark, chain
):
    seeds = [f"5500{n}" for n in range(9)]
    texts = [*chain, "it costs 55009", "it costs 55003"]
    seeds_df = spark.createDataFrame(zip([None, *seeds]), "value string")
    result = find_personal_data(documents(spark, enumerate(texts)), seeds_df)
    assert "55009" in assert_matches_reference(result, texts, seeds)
    flagged_texts = {texts[doc_id] for doc_id in get_flagged_doc_ids(result)}
    assert {"order number 55009", "it costs 55003"} <= flagged_texts
    assert "it costs 55009" not in flagged_texts


def test_bootstrap_converges_on_six_step_chain(spark):
    values_by_step = [[f"user{n}@example.org" for n in range(400)]]
    values_by_step += [
        [f"ID-{step}00{n:02}" for n in range(40)] for step in range(1, 7)
    ]
    texts = [f"first {value}" for value in (*values_by_step[0], *values_by_step[1])]
    for step in range(1, 6):
        # Each of the 20 patterns matches 40 known IDs and 2 new ones.
        for cue_index in range(20):
            cue = f"cue{'abcdef'[step]}{chr(ord('a') + cue_index)}"
            texts += [
                f"{cue} {value}"
                for value in (
                    *values_by_step[step],
                    *values_by_step[step + 1][cue_index::20],
                )
            ]
    result = find_personal_data(documents(spark, enumerate(texts)))
    assert len(assert_matches_reference(result, texts)) == 6 * 40


def test_flags_injected_identifiers_but_not_ordinary_numbers(spark, medium_dir):
    rng = random.Random(4)

    def embed_in_text(phrase: str) -> str:
        return f"{generate_text(rng.random(), 30)} {phrase} {generate_text(rng.random(), 30)}"

    cues = ("reach me at", "my handle:", "customer")
    seed_texts = [
        embed_in_text(f"{rng.choice(cues)} user{n}@example.org") for n in range(600)
    ]
    seed_texts += [
        embed_in_text(f"{rng.choice(['the', 'of', '|'])} 10.0.0.{n}")
        for n in range(200)
    ]
    positives = [
        embed_in_text(f"{rng.choice(cues)} {'K-' * (n % 2)}{70_000 + n}")
        for n in range(90)
    ]
    negatives = [
        "a town of 125000 people, founded in 1999-04-01",
        "price: 125000 euros",
    ]
    negatives += [
        embed_in_text(f"{rng.choice(['the', 'of', 'costs'])} {70_000 + n}")
        for n in range(30)
    ]
    texts = dict(enumerate([*positives, *negatives, *seed_texts], 10**9))
    corpus = read_documents(spark, medium_dir).select("doc_id", "text")
    result = find_personal_data(
        corpus.union(documents(spark, texts.items()).select(corpus.columns))
    )
    assert get_flagged_doc_ids(result) == {
        doc_id for doc_id, text in texts.items() if text in positives
    }


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).documents.collect() == []
