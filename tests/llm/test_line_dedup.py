"""Test line deduplication against an in-memory reference across inserts, deletes and crashes."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from examtally.llm.cuckoo import CuckooFilter, ShardedFilters
from examtally.llm.line_dedup import LineIndex
from examtally.sources.keyed_table import KeyedTable
from tests.faults import FAULT_MESSAGE, stop
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text


def plain_key(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def reference_docs_by_line(texts) -> dict[str, set]:
    docs_by_line = defaultdict(set)
    for doc_id, text in texts:
        for key in map(plain_key, (text or "").split("\n")):
            if len(key) >= 10:
                docs_by_line[key].add(doc_id)
    return docs_by_line


def reference_dedup(texts) -> list[tuple]:
    """Return the expected (doc_id, deduplicated text, n_lines, n_dropped) for each document."""
    docs_by_line = reference_docs_by_line(texts)
    owners = {
        key: min(doc_ids - {None})
        for key, doc_ids in docs_by_line.items()
        if len(doc_ids) > 1
    }
    cleaned_rows = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owners.get(plain_key(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned_rows


def collect_dedup_results(cleaned_df):
    return to_multiset(
        cleaned_df.select("document.doc_id", "text", "n_lines", "n_dropped")
    )


def generate_mixed_texts(doc_ids, seed: int = 0) -> list[tuple[int, str]]:
    """Generate documents that mix unique lines with lines from a small pool. Most share a footer."""
    rng = random.Random(seed)

    def generate_line() -> str:
        return generate_text(
            rng.randrange(60) if rng.random() < 0.5 else rng.getrandbits(40), 5
        )

    footer = "\nAll rights reserved"
    return [
        (n, "\n".join(generate_line() for _ in range(6)) + footer * (n % 9 > 0))
        for n in doc_ids
    ]


def make_ids_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture
def index(spark, tmp_path):
    return LineIndex(spark, str(tmp_path))


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark, index):
    texts = [
        (
            3,
            "Shared LINE one\nshort\nonly in three, twice\nonly in three, twice\nÉcole primaire",
        ),
        (
            1,
            "shared line one\n\nshared line one\nshort\nnine char\nten chars!\nécole primaire",
        ),
        (2, " \tshared line one\r\n  nine char \nTEN CHARS!\n"),
        (4, "shared line one"),
    ]
    assert collect_dedup_results(index.insert(documents(spark, texts))) == to_multiset(
        [
            (1, texts[1][1], 7, 0),
            (2, "  nine char \n", 4, 2),
            (3, texts[0][1].partition("\n")[2], 5, 1),
            (4, "", 1, 1),
        ]
    )


def test_handles_edge_cases_and_skewed_lines(spark, index, as_if_large):
    many_lines = "\n".join(f"line number {n}" for n in range(30_000))
    texts = [
        *generate_mixed_texts(range(300)),
        *EDGE_CASE_TEXTS,
        (1000, many_lines),
        (1001, many_lines + "\nend"),
    ]
    texts += [(None, texts[5][1]), (7, texts[2][1]), (7, texts[2][1])]
    docs_df = documents(spark, texts)
    cleaned_df = index.insert(docs_df)
    assert collect_dedup_results(cleaned_df) == to_multiset(reference_dedup(texts))
    assert to_multiset(cleaned_df.select("document.*")) == to_multiset(docs_df)


def test_empty_input_returns_no_rows_and_empty_index_drops_nothing(spark, index):
    assert index.insert(documents(spark, [])).collect() == []
    index.delete(make_ids_df(spark, [1]))
    assert index.handovers().collect() == []
    assert collect_dedup_results(
        index.clean(documents(spark, [(1, "a\nb")]))
    ) == to_multiset([(1, "a\nb", 2, 0)])


def test_deleting_owner_restores_line_in_next_document(spark, index):
    texts = [(n, f"own line of {n:04}\nthe shared line") for n in (2, 3, 4)]
    docs_df = documents(spark, texts)
    index.insert(docs_df)
    index.insert(documents(spark, [(1, "The shared line")]))
    assert to_multiset(index.handovers().drop("key")) == to_multiset([(2, 1)])
    assert [row.n_dropped for row in index.clean(docs_df).collect()] == [1, 1, 1]

    index.delete(make_ids_df(spark, [1, 2]))
    assert to_multiset(index.handovers().drop("key")) == to_multiset([(1, 3)])
    assert collect_dedup_results(
        index.clean(documents(spark, texts[1:]))
    ) == to_multiset(reference_dedup(texts[1:]))


def test_scans_all_references_only_when_line_needs_new_owner(spark, index, monkeypatch):
    def read_spy(table, before=None):
        if table is index.references and before is None:
            full_scan_versions.append(index.version())
        return original_read(table, before)

    texts = [(n, f"own line of {n:04}\nthe shared line") for n in range(1, 5)]
    full_scan_versions = []
    original_read = KeyedTable.read
    monkeypatch.setattr(KeyedTable, "read", read_spy)
    index.insert(documents(spark, texts))
    index.delete(make_ids_df(spark, [2]))
    assert full_scan_versions == []
    index.delete(make_ids_df(spark, [1]))
    assert full_scan_versions == [3]
    assert to_multiset(index.counts.read().select("n_docs", "owner")) == to_multiset(
        [(1, 3), (1, 4), (2, 3)]
    )


def test_incremental_updates_match_full_rebuild(spark, index):
    corpus, bucket_counts = {}, set()
    steps = [
        generate_mixed_texts(range(40, 80), 1),
        generate_mixed_texts(range(35, 45), 2),
        [*range(30, 50), 999],
        generate_mixed_texts(range(0, 400, 2), 3),
    ]
    for step in steps:
        if isinstance(step[0], int):
            index.delete(make_ids_df(spark, step))
            corpus = {
                doc_id: text for doc_id, text in corpus.items() if doc_id not in step
            }
        else:
            index.insert(documents(spark, step))
            corpus |= dict(step)
        doc_counts = [
            len(doc_ids) for doc_ids in reference_docs_by_line(corpus.items()).values()
        ]
        filters = ShardedFilters.stored_in(index.filters.read())
        assert filters.n_entries == sum(min(count, 2) for count in doc_counts)
        bucket_counts.add(filters.n_buckets)

    assert len(bucket_counts) == 2
    assert to_multiset(index.counts.read().select("n_docs")) == to_multiset(
        zip(doc_counts)
    )
    texts = list(corpus.items())
    assert collect_dedup_results(index.clean(documents(spark, texts))) == to_multiset(
        reference_dedup(texts)
    )


def test_incremental_clean_applies_changes_from_multiple_versions(
    spark, index, as_if_large
):
    texts = [
        *generate_mixed_texts(range(10, 60)),
        (None, "only with eleven"),
        (11, "only with eleven"),
    ]
    initial_results = collect_dedup_results(index.insert(documents(spark, texts)))
    base_version = index.version()
    new_doc = (1, texts[-3][1])
    deleted_ids = {10, 11, 12}
    index.delete(make_ids_df(spark, deleted_ids))
    index.insert(documents(spark, [new_doc]))

    remaining = [row for row in texts if row[0] not in deleted_ids]
    recleaned_df = index.clean_again(documents(spark, remaining), since=base_version)
    expected = reference_dedup([*remaining, new_doc])[:-1]
    changed = to_multiset(expected) - initial_results
    # The first remaining document gained and then lost ownership of the footer, so it is
    # reprocessed even though its text is unchanged.
    assert (
        collect_dedup_results(recleaned_df) == changed + to_multiset(expected[:1])
        and 2 < len(changed) < len(remaining) / 2
    )
    assert (
        index.clean_again(documents(spark, remaining), since=index.version()).collect()
        == []
    )


def test_index_rejects_mismatched_min_chars(spark, tmp_path):
    LineIndex(spark, str(tmp_path), min_chars=5)
    with pytest.raises(ValueError, match="from 5 characters, not 10"):
        LineIndex(spark, str(tmp_path))


def test_interrupted_update_is_completed_by_next_call(spark, tmp_path, monkeypatch):
    texts = generate_mixed_texts(range(40))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=FAULT_MESSAGE
    ):
        patch.setattr(ShardedFilters, "changed", stop)
        LineIndex(spark, str(tmp_path)).insert(documents(spark, texts[:20]))
    cleaned_df = LineIndex(spark, str(tmp_path)).insert(documents(spark, texts[20:]))
    assert collect_dedup_results(cleaned_df) == to_multiset(reference_dedup(texts)[20:])


def test_exact_counts_eliminate_filter_false_positives(spark, index, monkeypatch):
    monkeypatch.setattr(ShardedFilters, "passing", lambda _, df: df)
    texts = generate_mixed_texts(range(40))
    index.insert(documents(spark, texts[:20]))
    assert collect_dedup_results(
        index.insert(documents(spark, texts[20:]))
    ) == to_multiset(reference_dedup(texts)[20:])


@pytest.mark.parametrize("load", [0.5, 0.9, 1.5])
def test_cuckoo_filter_has_no_false_negatives_and_supports_removal(load):
    rng, n_buckets = np.random.default_rng(1), 1001
    entries = rng.integers(-(2**63), 2**63, int(load * 4 * n_buckets))
    entries[1::100] = entries[::100][: len(entries[1::100])]
    original = CuckooFilter(n_buckets)
    original.add(entries)
    restored = CuckooFilter(n_buckets, original.state())
    assert restored.contains(entries).all() and len(restored) == len(entries)
    assert restored.contains(rng.integers(-(2**63), 2**63, 100_000)).mean() < 0.0005

    restored.remove(entries[::2])
    assert restored.contains(entries[1::2]).all()
    restored.remove(entries[1::2])
    assert restored.state() == CuckooFilter(n_buckets).state()
