"""Test that jobs writing files or a ledger produce complete, duplicate-free output on task retry."""

import numpy as np
import pytest
from pyspark import TaskContext

from examtally.llm.cuckoo import ShardedFilters
from examtally.llm.line_dedup import LineIndex
from examtally.llm.secret_scan import SecretLedger
from examtally.llm.spans import as_text
from examtally.llm.token_files import TokenShardStore
from examtally.llm.tokenizing import ID_TYPE
from examtally.llm.warc import WarcArchive
from tests.faults import FAULT_MESSAGE
from tests.llm.corpus import to_multiset, documents, generate_text, token_ids

# The passwords are dummy values, not real credentials.
TEXTS = [(n, f"password=made-up {generate_text(n, 50)}") for n in range(90)]


@pytest.fixture(autouse=True)
def first_attempts_die(spark, monkeypatch):
    """Fail the first attempt of every mapInArrow task after it has processed its batches."""
    dataframe_cls = type(spark.range(0))

    def flaky_map_in_arrow(df, func, schema, map_in_arrow=dataframe_cls.mapInArrow):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError(FAULT_MESSAGE)

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_archive_contains_each_page_exactly_once(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    columns = "doc_id AS page_id", "source AS url", "text AS html"
    archive.write(documents(spark, TEXTS).selectExpr(*columns))
    assert to_multiset(
        archive.read().selectExpr("page_id", "string(payload)")
    ) == to_multiset(TEXTS)
    assert {path.name for path in tmp_path.iterdir()} == {"index", "records"}
    reindexed = WarcArchive(spark, str(tmp_path / "again"), str(tmp_path / "records"))
    reindexed.index_files()
    assert to_multiset(reindexed.index().drop("url")) == to_multiset(
        archive.index().drop("url")
    )


def test_line_filters_contain_each_line_exactly_once(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    cleaned_df = index.insert(documents(spark, [*TEXTS, (1000, TEXTS[0][1])]))
    assert to_multiset(
        cleaned_df.filter("n_dropped > 0").select("document.doc_id")
    ) == to_multiset([[1000]])
    assert ShardedFilters.stored_in(index.filters.read()).n_entries == len(TEXTS) + 1


def test_token_shards_contain_each_document_exactly_once(spark, tmp_path):
    store = TokenShardStore(spark, str(tmp_path))
    store.write(documents(spark, TEXTS), shard_tokens=1000)
    token_stream = b"".join(
        row.ids for row in store.read_documents().orderBy("start").collect()
    )
    expected = [token_id for _, text in TEXTS for token_id in (*token_ids(text), 1)]
    assert np.frombuffer(token_stream, ID_TYPE).tolist() == expected
    assert {path.name for path in tmp_path.iterdir()} == {"index", "shards"}
    indexed_files = {row.file for row in store.index().collect()}
    assert {path.name for path in (tmp_path / "shards").iterdir()} == indexed_files


def test_ledger_contains_each_blob_exactly_once(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    findings_df = ledger.scan(documents(spark, TEXTS)).select(
        "doc_id", as_text("spans")
    )
    assert to_multiset(findings_df) == to_multiset(
        (doc_id, "assign:0:16") for doc_id, _ in TEXTS
    )
    assert ledger.entries().count() == len(TEXTS)
