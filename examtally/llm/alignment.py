"""Alignment of two tokenizers over a corpus, for distillation and vocabulary transfer.

Texts are deduplicated by their full content, so each distinct text is encoded and aligned once and
its links are weighted by its duplicate count. The metrics are then joined back to every document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)

from examtally.folders import materialize
from examtally.llm.batches import map_texts
from examtally.llm.redaction import content_address
from examtally.llm.spans import text_or_empty
from examtally.llm.token_pairs import (
    ALIGNMENT_SCHEMA,
    ID_BITS,
    broadcast_vocabularies,
    get_cached_aligner,
)
from examtally.operators.skew import salted_join

# Broadcasting this many pairs takes about 60 MB. Larger tables use a shuffle join.
MAX_BROADCAST_PAIRS = 1_000_000


@dataclass(frozen=True)
class Alignment:
    """Token pair and per-document statistics from aligning two tokenizers, A and B.

    A text is split into groups at the token boundaries that both tokenizers share. Two tokens are
    linked if their byte ranges overlap.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its document frequency ``n_docs``
    and ``is_best``, which is true if that is the highest count for the ``a_id``, including ties.

    ``documents`` has ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``,
    ``n_best`` (the number of links that are best pairs), ``count_sum`` (the sum of ``n_docs`` over
    all links) and ``groups`` (the token ids in order, such as ``a1,a2|b1;a3|b2,b3``).
    """

    documents: DataFrame
    pairs: DataFrame


def _count_pairs(texts: DataFrame) -> DataFrame:
    """Compute ``n_docs`` for each ``pair``, weighting each distinct text by its duplicate count."""
    links = texts.select("copies", explode("links.pair").alias("pair"))
    counts = materialize(
        links.groupBy("pair").agg(F.sum("copies").alias("n_docs")), "pairs"
    )
    counts = counts.withColumn("a_id", shiftright("pair", ID_BITS).cast("int"))
    # Safe to broadcast: the row count is bounded by the vocabulary size.
    max_counts = broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")))
    is_best = col("n_docs") == col("highest")
    return counts.join(max_counts, "a_id").withColumn("is_best", is_best)


def _score_links(texts: DataFrame, pairs: DataFrame, max_broadcast: int) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each distinct text that has links."""
    links = texts.select("blob", inline("links"))
    scores = pairs.select("pair", "n_docs", "is_best")
    if pairs.count() <= max_broadcast:
        scored = links.join(broadcast(scores), "pair")
    else:
        scored = salted_join(
            links, materialize(scores, "scores"), ["pair"], spread_by=["blob"]
        )
    occurrences = col("times").cast("bigint")
    return scored.groupBy("blob").agg(
        F.sum(when(col("is_best"), occurrences)).alias("n_best"),
        F.sum(occurrences * col("n_docs")).alias("count_sum"),
    )


def align_tokenizers(
    docs: DataFrame,
    vocabulary_a: str | None = None,
    vocabulary_b: str | None = None,
    *,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    max_broadcast: int = MAX_BROADCAST_PAIRS,
) -> Alignment:
    """Align a byte-level BPE tokenizer (A) with a SentencePiece model (B) on the ``text`` column.

    Both encode the text with a leading space and treat special token names as plain text. The
    groups are about four times as long as their text, so ``keep_groups`` can be used to reduce them
    before they are materialized. ``max_broadcast`` only affects the join strategy, not the result.

    A text gets no tokens, zero counts and empty groups if it is null or empty, or if it does not
    round-trip through both tokenizers. Long texts are processed whole. Ids may be null or
    duplicated: every input row counts as a document and produces one output row, so empty input
    produces empty output. Other columns are ignored.
    """
    vocabs = broadcast_vocabularies(docs.sparkSession, vocabulary_a, vocabulary_b)
    aligned = map_texts(
        "text",
        lambda batch: get_cached_aligner(vocabs).align(batch),
        f"struct<{ALIGNMENT_SCHEMA}>",
    )
    distinct = docs.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies")
    )
    texts = distinct.select(content_address(), "copies", aligned.alias("aligned"))
    texts = texts.select("blob", "copies", "aligned.*")
    texts = materialize(
        texts.withColumn("groups", keep_groups(col("groups"))), "aligned"
    )

    pairs = _count_pairs(texts)
    scores = _score_links(texts, pairs, max_broadcast)
    metrics = texts.drop("copies", "links").join(scores, "blob", "left")
    metrics = materialize(metrics.fillna(0, ["n_best", "count_sum"]), "measures")
    doc_hashes = docs.select(
        "doc_id", content_address(), spark_partition_id().alias("origin")
    )
    doc_hashes = materialize(doc_hashes, "holders")
    documents = salted_join(
        doc_hashes, metrics, ["blob"], spread_by=["doc_id", "origin"]
    )

    n_links = (col("n_a") + col("n_b") - col("n_groups")).alias("n_links")
    b_id = pmod("pair", lit(1 << ID_BITS)).cast("int").alias("b_id")
    return Alignment(
        documents.select(
            "doc_id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", "groups"
        ),
        pairs.select("a_id", b_id, "n_docs", "is_best"),
    )
