"""Incremental line-level deduplication across documents, with support for inserts and deletes.

A shared line is kept in one document, its owner. The index never stores or modifies document text,
so deduplication is reversible: when the owner is deleted, the line is restored in the next document.

The index consists of three tables. ``references`` maps lines to the documents that contain them,
``counts`` stores each line's document count and owner, and ``filters`` stores cuckoo filters of
known lines and shared lines. Only lines that pass a filter are looked up in the counts. The counts
in turn determine when a line is added to or removed from a filter, so a deletion never removes
another line's fingerprint.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    signum,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from examtally.folders import materialize, read_text, swap_text
from examtally.llm.batches import map_texts
from examtally.llm.bloom import BlockedBloomFilter, sparse_left_join
from examtally.llm.cuckoo import SHARD_SCHEMA, ShardedFilters
from examtally.llm.spans import text_or_empty
from examtally.operators.skew import salted_join, get_shuffle_partitions
from examtally.sources.commit_log import partition_by_bucket
from examtally.sources.keyed_table import KeyedTable

# Shorter lines, such as blank lines and closing brackets, are formatting rather than content.
MIN_CHARS = 10

# Document-count thresholds at which a line gets each of its two filter entries.
KNOWN, SHARED = 1, 2

_KEY_BYTES = 16
_REFERENCE_SCHEMA = "key binary, doc_id bigint, change int"
_COUNT_SCHEMA = (
    "key binary, n_docs bigint, owner bigint, n_before bigint, owner_before bigint"
)


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.ListArray:
    lines = pc.split_pattern(texts, "\n")
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_lines = pc.if_else(
        pc.greater_equal(pc.utf8_length(normalized), min_chars), normalized, None
    )
    keys = [
        None if line is None else hashlib.sha256(line).digest()[:_KEY_BYTES]
        for line in eligible_lines.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
    ]
    return pa.ListArray.from_arrays(lines.offsets, pa.array(keys, pa.binary()))


def _doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _text_hash() -> Column:
    """Build a (doc_id, text hash) key that distinguishes rows with the same id but different text."""
    composite_key = struct(_doc_id(), xxhash64(text_or_empty()))
    return composite_key.cast("struct<doc_id: bigint, text_hash: bigint>").alias(
        "edition"
    )


def _filter_entry(threshold: Column) -> Column:
    return xxhash64("key", threshold).alias("entry")


def _compute_filter_changes(counts: DataFrame) -> DataFrame:
    """Return an ``entry`` for each threshold that a line's count has reached or dropped below."""
    threshold = col("level")
    exploded = counts.select("*", explode(lit([KNOWN, SHARED])).alias("level"))
    is_member = col("n_docs") >= threshold
    was_member = col("n_before") >= threshold
    return exploded.filter(is_member != was_member).select(
        _filter_entry(threshold), is_member.alias("is_new")
    )


class LineIndex:
    """Incremental index of corpus lines, stored under ``folder``. Supports one writer at a time.

    Texts are split on line feeds. Lines are compared after trimming whitespace and ASCII
    lowercasing, and are indexed only if at least ``min_chars`` code points remain. Reopening an
    index with a different ``min_chars`` raises an error. A line's key is 128 bits of its SHA-256.

    An insert or delete is committed once its references are written. If the job fails after that,
    the next call brings the counts and filters up to date.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = MIN_CHARS):
        stored_min_chars = read_text(spark, f"{folder}/min_chars")
        if stored_min_chars is None:
            swap_text(spark, f"{folder}/min_chars", str(min_chars))
        elif int(stored_min_chars) != min_chars:
            raise ValueError(
                f"{folder} has lines from {stored_min_chars} characters, not {min_chars}"
            )
        self.min_chars = min_chars
        self.references = KeyedTable(
            spark,
            f"{folder}/references",
            _REFERENCE_SCHEMA,
            ["key", "doc_id"],
            deleted_when="change < 0",
            partitions=partition_by_bucket(spark, "doc_id"),
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            _COUNT_SCHEMA,
            ["key"],
            deleted_when="n_docs = 0",
            partitions=partition_by_bucket(spark, "key"),
        )
        self.filters = KeyedTable(spark, f"{folder}/filters", SHARD_SCHEMA, ["shard"])

    def insert(self, docs: DataFrame) -> DataFrame:
        """Upsert documents into the index by id and return them with duplicate lines removed.

        The output is the same as for :meth:`clean`. This operation is idempotent.
        """
        lines = self._read_lines(docs)
        self._replace(docs.select(_doc_id()), lines.select("key", "edition.doc_id"))
        return self._without_repeats(docs, lines)

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove the documents listed in the ``doc_id`` column from the index, ignoring unknown ids."""
        self._replace(
            doc_ids.select(_doc_id()), self.references.read(before=0).drop("change")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Each document without the shared lines that another one owns.

        A line is shared if two indexed documents hold it, and the smallest id owns it, with all
        its copies there. A row has the whole input row as the struct ``document``, so that no
        column can clash, then the remaining ``text``, ``n_lines`` before, and ``n_dropped``.

        A null or empty text is one empty line, and a long one is read whole. Rows that share an
        id are one document, and so are those with a null id, which comes after all others. Every
        row in gives one row out, and an empty table gives none.
        """
        self._settle()
        return self._without_repeats(docs, self._read_lines(docs))

    def version(self) -> int:
        """Return the number of inserts and deletes so far. Record it when storing cleaned texts."""
        return self.references.next_version()

    def handovers(self, since: int | None = None) -> DataFrame:
        """Return line ownership changes as ``key``, ``owner_before`` and ``owner``.

        Covers changes ``since`` a given :meth:`version`, or by default the last insert or delete.
        Apart from inserted documents, only these owners produce different text when cleaned again.
        """
        self._settle()
        owner_changes = self.counts.appended(
            self.version() - 1 if since is None else since
        ).filter(
            (least("n_docs", "n_before") > 0) & ~equal_null("owner", "owner_before")
        )
        return owner_changes.select("key", "owner_before", "owner")

    def clean_again(self, docs: DataFrame, since: int | None = None) -> DataFrame:
        """Run :meth:`clean` on only the documents reported by :meth:`handovers`.

        Overwriting their stored texts with the result is equivalent to re-cleaning the full corpus.
        Other documents are not split, and only rows that pass a Bloom filter are shuffled.
        """
        owners = explode(array("owner_before", "owner")).alias("doc_id")
        affected_ids = materialize(
            self.handovers(since).select(owners).distinct(), "moved"
        )
        partition_id = spark_partition_id().alias("origin")
        keyed_docs = docs.select(struct("*").alias("document"), _doc_id(), partition_id)
        candidates, _ = BlockedBloomFilter(affected_ids, "doc_id").split(keyed_docs)
        stale_docs = salted_join(
            candidates,
            affected_ids,
            ["doc_id"],
            "semi",
            spread_by=["origin"],
            null_safe=True,
        )
        return self.clean(
            materialize(stale_docs.select("document"), "due").select("document.*")
        )

    def _read_lines(self, docs: DataFrame) -> DataFrame:
        min_chars = self.min_chars
        keys = map_texts(
            "text", lambda texts: _hash_lines(texts, min_chars), "array<binary>"
        )
        hashed_docs = docs.select(_text_hash(), keys.alias("keys"))
        lines = hashed_docs.select(
            "edition", posexplode_outer("keys").alias("line_no", "key")
        )
        return materialize(lines.filter(isnotnull("key")), "lines")

    def _replace(self, doc_ids: DataFrame, new_refs: DataFrame) -> None:
        """Replace all references of the given documents with ``new_refs``."""
        self._settle()
        old_refs = self.references.lookup(doc_ids, by=["doc_id"]).withColumn(
            "change", lit(-1)
        )
        all_refs = new_refs.withColumn("change", lit(1)).unionByName(old_refs)
        net_change = (
            signum(F.min("change") + F.max("change")).cast("int").alias("change")
        )
        changes = (
            all_refs.groupBy("key", "doc_id").agg(net_change).filter(col("change") != 0)
        )
        self.references.upsert(changes, self.references.next_version())
        self._settle()

    def _look_up(
        self, keys: DataFrame, min_docs: int, before: int | None = None
    ) -> DataFrame:
        """Return the counts for the given distinct keys that occur in at least ``min_docs`` documents."""
        filters = ShardedFilters.stored_in(self.filters.read(before))
        if not filters.n_entries:
            return self.counts.read(before=0)
        candidates = materialize(
            filters.passing(keys.select("key", _filter_entry(lit(min_docs)))), "hits"
        )
        return self.counts.lookup(candidates, before).filter(col("n_docs") >= min_docs)

    def _settle(self) -> None:
        """Propagate the latest reference changes to the counts and then to the filters."""
        version = self.filters.next_version()
        if version == self.references.next_version():
            return
        changes = _compute_filter_changes(
            self.counts.upsert(self._recount(version), version)
        )
        net_growth = changes.agg(count_if("is_new") - count_if(~col("is_new"))).first()[
            0
        ]
        filters = ShardedFilters.stored_in(self.filters.read())
        if filters.has_room_for(net_growth):
            self.filters.upsert(filters.changed(changes), version)
        else:
            resized = filters.emptied_for(
                filters.n_entries + net_growth, get_shuffle_partitions(changes)
            )
            all_entries = _compute_filter_changes(
                self.counts.read().withColumn("n_before", lit(0))
            )
            self.filters.replace(resized.changed(all_entries), version)

    def _recount(self, version: int) -> DataFrame:
        """Compute updated counts for the lines whose references changed in ``version``."""
        doc_id = col("doc_id")
        is_added = col("change") > 0
        changes = self.references.appended(since=version)
        deltas = changes.groupBy("key").agg(
            F.sum("change").alias("gain"),
            F.min(when(is_added, doc_id)).alias("first_added"),
            F.min(when(~is_added, doc_id)).alias("first_removed"),
        )
        previous_counts = self._look_up(deltas, KNOWN, before=version).select(
            "key", col("n_docs").alias("n_before"), col("owner").alias("owner_before")
        )
        joined = deltas.join(previous_counts, "key", "left").fillna({"n_before": 0})
        n_docs = col("n_before") + col("gain")
        owner = when(n_docs > 0, least("owner_before", "first_added"))
        counts = joined.withColumns({"n_docs": n_docs, "owner": owner})
        return (
            counts if changes.filter(~is_added).isEmpty() else self._with_heirs(counts)
        )

    def _with_heirs(self, counts: DataFrame) -> DataFrame:
        """Reassign each orphaned line to the smallest document id that still contains it.

        Only these lines need other documents' references. Most lines are deleted with their owner.
        """
        counts = materialize(counts, "counts")
        is_orphan = (col("first_removed") == col("owner_before")) & (col("n_docs") > 0)
        orphans = materialize(counts.filter(is_orphan).select("key"), "orphans")
        if orphans.isEmpty():
            return counts
        current_refs = self.references.read()
        orphan_refs = salted_join(
            current_refs, orphans, ["key"], "semi", spread_by=["doc_id"]
        )
        new_owners = orphan_refs.groupBy("key").agg(F.min("doc_id").alias("heir"))
        owner = when(is_orphan, col("heir")).otherwise(col("owner"))
        return counts.join(new_owners, "key", "left").withColumn("owner", owner)

    def _without_repeats(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Drop lines owned by other documents, shuffling only the texts that may be affected."""
        line_owners = self._look_up(lines.select("key").distinct(), SHARED).select(
            "key", "owner"
        )
        salt_cols = ["edition", "line_no"]
        shared_lines = salted_join(
            lines, materialize(line_owners, "owners"), ["key"], spread_by=salt_cols
        )
        duplicates = shared_lines.filter(~equal_null("edition.doc_id", "owner"))
        lines_to_drop = duplicates.groupBy("edition").agg(
            collect_set("line_no").alias("dropped")
        )

        keyed_docs = docs.select(
            struct("*").alias("document"),
            _text_hash(),
            spark_partition_id().alias("origin"),
        )
        joined = sparse_left_join(
            keyed_docs,
            materialize(lines_to_drop, "losses"),
            "edition",
            spread_by="origin",
            profile=lines,
        )
        text = text_or_empty("document.text")
        text_lines = col("split")
        retained_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), "dropped"
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda line_no: text_lines[line_no]), "\n"
        )
        return joined.withColumn("split", split(text, "\n")).select(
            "document",
            when(isnull("dropped"), text).otherwise(cleaned_text).alias("text"),
            size(text_lines).cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        )
