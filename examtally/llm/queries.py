"""Queries that run the operators with production settings on a directory of corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    when,
)

from examtally.folders import materialize, allocate_temp_folder
from examtally.llm.alignment import align_tokenizers
from examtally.llm.batches import with_small_batches
from examtally.llm.id_lists import EMPTY_DIGEST, digest_ids
from examtally.llm.junk_pages import find_junk_pages
from examtally.llm.line_dedup import LineIndex
from examtally.llm.mixing import Recipe, mix_sources
from examtally.llm.packing import pack_documents
from examtally.llm.personal_data import FORMAT_KINDS, find_personal_data
from examtally.llm.prefix_trie import build_prefix_trie
from examtally.llm.repetition import evaluate_repetition
from examtally.llm.secret_scan import GENERIC_RULES, SecretLedger
from examtally.llm.simhash import find_near_duplicate_groups
from examtally.llm.spans import as_text, filter_spans_by_kind
from examtally.llm.spot_matching import cluster_similar_documents
from examtally.llm.token_files import TokenShardStore
from examtally.llm.tokenizing import ID_TYPE
from examtally.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from examtally.llm.warc import WarcArchive

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# 50% web with books and reference upweighted; 50% English with three other languages upweighted.
TRAINING_MIX = Recipe(
    domains={
        f"src{source_id}": "books" if source_id < 15 else "reference"
        for source_id in range(10, 20)
    },
    weights={
        "domain": {"web": 5, "books": 3, "reference": 2},
        "lang": {"en": 10, "de": 4, "fr": 3, "es": 3},
    },
    corpus_share=0.75,
    max_epochs=2,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _summarize_spans(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return a span count for each of ``kinds``, a digest of those spans, and all spans as text."""
    spans = col("spans")
    return findings.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(as_text(filter_spans_by_kind(spans, kinds)), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
    )


@with_small_batches
def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials using a new ledger."""
    ledger = SecretLedger(spark, f"{allocate_temp_folder(spark, 'secrets')}/ledger")
    findings = ledger.scan(read_documents(spark, data_dir))
    return _summarize_spans(findings, [rule.kind for rule in GENERIC_RULES])


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data (PII) in each document by format and by learned context."""
    findings = find_personal_data(read_documents(spark, data_dir))
    return _summarize_spans(findings.documents, FORMAT_KINDS)


@with_small_batches
def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


@with_small_batches
def run_spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that have nearly identical spot signatures."""
    return cluster_similar_documents(read_documents(spark, data_dir))


@with_small_batches
def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


@with_small_batches
def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(read_documents(spark, data_dir))


def run_url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules and a blocklist (default: the crawl's junk pages)."""
    pages = read_pages(spark, data_dir)
    return judge_urls(
        pages, find_junk_pages(pages) if blocklist is None else blocklist, URL_RULES
    )


@with_small_batches
def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarize each record."""
    archive = WarcArchive(spark, allocate_temp_folder(spark, "archive"))
    archive.write(read_pages(spark, data_dir))
    return archive.read().select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mix, with one row per document for each epoch in which it is sampled."""
    sampled = mix_sources(read_documents(spark, data_dir), TRAINING_MIX)
    return sampled.select("document.doc_id", *sampled.drop("document").columns)


@with_small_batches
def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, read them back and summarize each document."""
    store = TokenShardStore(spark, allocate_temp_folder(spark, "tokens"))
    store.write(read_documents(spark, data_dir))
    return store.read_documents().select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _summarize_line_dedup(cleaned: DataFrame) -> DataFrame:
    text_digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", text_digest)


@with_small_batches
def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the corpus into a new line index and summarize each deduplicated document."""
    index = LineIndex(spark, allocate_temp_folder(spark, "line-index"))
    return _summarize_line_dedup(index.insert(read_documents(spark, data_dir)))


@with_small_batches
def run_lines_after_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete toxic documents from the corpus's line index and summarize the remaining documents.

    Only documents that regain lines from a deleted document (``regained_lines``) are reprocessed.
    """
    docs = read_documents(spark, data_dir)
    index = LineIndex(spark, allocate_temp_folder(spark, "line-index"))
    initial = _summarize_line_dedup(index.insert(docs)).withColumn(
        "regained_lines", lit(False)
    )
    toxic_ids = read_labels(spark, data_dir).filter(col("toxic") == 1).select("doc_id")
    index.delete(toxic_ids)
    reprocessed = materialize(
        _summarize_line_dedup(index.clean_again(docs)), "cleaned-again"
    )
    unchanged = materialize(initial, "cleaned").join(reprocessed, "doc_id", "left_anti")
    combined = unchanged.union(reprocessed.withColumn("regained_lines", lit(True)))
    return combined.join(toxic_ids, "doc_id", "left_anti")


def describe_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conv_ids)
    return trie.nodes.join(
        digest_ids(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("sha256", lit(EMPTY_DIGEST)).alias("ends_sha256"),
    )


@with_small_batches
def run_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared conversation prefixes and the tokens saved by training on each only once."""
    return describe_trie(read_conversations(spark, data_dir))


@with_small_batches
def run_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report how common the token alignments are."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = align_tokenizers(read_documents(spark, data_dir), keep_groups=hash_groups)
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")
