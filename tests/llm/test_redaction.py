"""Test that span replacement matches Python string slicing and leaves other data unchanged.

All addresses and numbers in this file are synthetic.
"""

import random

from pyspark.sql.functions import col, upper

from examtally.llm.personal_data import mask_personal_data
from examtally.llm.spans import SPANS_TYPE, replace_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents


def reference_replace(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], kind.upper()]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_replaces_overlapping_adjacent_and_cross_block_spans(spark):
    rng, rows = random.Random(0), []
    for size in [1, 2, 1023, 1024, 1025, 2048, *rng.choices(range(3, 6000), k=60)]:
        text = "".join(rng.choices("ab é😀\r\n\x00", k=size))
        starts = sorted(rng.choices(range(size), k=rng.randrange(1, 12)))
        ends = (min(start + rng.choice([1, 5, 300, 1500]), size) for start in starts)
        rows.append(
            (text, [(rng.choice("xy"), *bounds) for bounds in zip(starts, ends)])
        )
        rows.append((text, [("x", 0, 1), ("y", size - 1, size)]))
    rows.append(("abcd", [("x", 0, 2), ("y", 2, 4)]))
    rows.append(
        (
            "😀é abc" * 100_000,
            [("x", start, start + 3) for start in range(3, 600_000, 6)],
        )
    )
    expected = [reference_replace(*row) for row in rows]

    rows += [("abc", []), ("abc", None), (None, None)]
    df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}").coalesce(2)
    replaced_df = df.select(replace_spans(col("text"), col("spans"), upper))
    assert [row[0] for row in replaced_df.collect()] == [*expected, "abc", "abc", None]


def test_masking_changes_only_texts_with_personal_data(spark, as_if_large, plan_of):
    text = "😀 Write to a@example.org from 10.0.0.1, member ZZ-12345, order 55001."
    masked = "😀 Write to [EMAIL] from [IP], member [CONTEXTUAL], order 55001."
    pii_doc_ids = [None, 906, 906, *range(200)]
    docs = documents(
        spark, [*((doc_id, text) for doc_id in pii_doc_ids), *EDGE_CASE_TEXTS]
    )
    result = mask_personal_data(
        docs, spark.createDataFrame([["ZZ-12345"]], "value string")
    )

    assert result.dtypes == docs.dtypes
    changed = [(doc_id, masked, len(masked), "blob") for doc_id in pii_doc_ids]
    unchanged = [(doc_id, text, None, "blob") for doc_id, text in EDGE_CASE_TEXTS]
    assert to_multiset(
        result.select("doc_id", "text", "n_chars", "blob")
    ) == to_multiset(changed + unchanged)
    assert "Python" not in plan_of(result)


def test_masking_empty_input(spark):
    assert mask_personal_data(documents(spark, [])).collect() == []
