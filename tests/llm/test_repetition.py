"""Test suffix arrays and the repetition rules built on them against brute-force references."""

import os
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from examtally.llm.repetition import drop_repetitive, evaluate_repetition
from examtally.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words repeat_chars longest_repeat"
).split()


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_suffix_and_lcp_arrays(alphabet):
    rng = random.Random(alphabet)
    for size in range(80):
        symbols = [rng.randint(1, alphabet) for _ in range(size)] + [0]
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        suffix_array = build_suffix_array(np.array(symbols))
        assert suffix_array.tolist() == expected
        adjacent_pairs = zip(expected, expected[1:])
        lcp_lengths = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in adjacent_pairs
        ]
        assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
            0,
            *lcp_lengths,
        ]


def find_repeated_windows(words: list[str], width: int) -> list[int]:
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(windows)
    return [start for start, window in enumerate(windows) if counts[window] > 1]


def reference_metrics(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    repeated_positions = {
        start + offset
        for start in find_repeated_windows(words, 8)
        for offset in range(8)
    }
    widths = range(8, len(repeated_positions) + 1)
    longest_repeat = 7 + bisect_left(
        widths, True, key=lambda width: not find_repeated_windows(words, width)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(len(words[i]) for i in repeated_positions),
        longest_repeat if repeated_positions else 0,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "é# ",
        "a\n",
        "\n",
        " \r\n",
        generate_text(1, 5) + "\n",
        generate_text(2, 9) + "\t",
    ]
    texts = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(300)
    ]
    texts += [(300, "go " * 8), (301, "go " * 9), (302, "go " * 300), *EDGE_CASE_TEXTS]
    metrics_df = evaluate_repetition(documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in texts
    )


def make_numbered_words(prefix: str, count: int) -> str:
    return "".join(f"{prefix}{number:04d} " for number in range(count))


def test_rules_at_and_beyond_each_threshold(spark):
    def make_repeated_text(prefix: str, n_repeated: int, n_between: int) -> str:
        return (
            make_numbered_words(prefix, n_repeated)
            + make_numbered_words("u", n_between)
            + make_numbered_words(prefix, n_repeated)
        )

    cases = [
        (make_numbered_words("u", 19), True, False, []),
        (make_numbered_words("u", 20), False, True, []),
        (make_repeated_text("r", 15, 70), False, True, [(0, 15), (85, 100)]),
        (make_repeated_text("r", 15, 69), True, False, [(0, 15), (84, 99)]),
        (make_repeated_text("long", 15, 70), False, False, [(0, 15), (85, 100)]),
        (make_repeated_text("r", 200, 2000), False, True, [(0, 200), (2200, 2400)]),
        (make_repeated_text("r", 201, 2000), False, False, [(0, 201), (2201, 2402)]),
        ("again " * 200_000, True, False, [(0, 200_000)]),
    ]
    evaluated_df = evaluate_repetition(
        documents(spark, enumerate(text for text, *_ in cases))
    )
    rows = sorted(evaluated_df.collect())
    actual = [
        (row.base_failed, row.kept, list(map(tuple, row.repeats))) for row in rows
    ]
    assert actual == [case[1:] for case in cases]


def test_kept_rows_are_unchanged(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    long_texts = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_TEXTS
        if (text or "").count(" ") >= 20
    ]
    filtered_df = drop_repetitive(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df) == to_multiset(documents(spark, long_texts))


def test_empty_input_and_null_text(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []
    assert to_multiset(
        evaluate_repetition(documents(spark, [(1, None)])).select("kept")
    ) == to_multiset([[False]])
