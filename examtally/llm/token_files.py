"""Random-access storage for a tokenized corpus, as binary files of Re-Pair grammars.

Documents are sorted by id and split into shards, and each shard is compressed with its own grammar.
A file is a sequence of shards. A shard consists of the magic bytes ``RPG1``, seven arrays and a
CRC-32 of the preceding bytes. Each array is stored as a one-byte item width, an eight-byte item
count and the items, all as little-endian unsigned integers. The arrays hold:

1. the document ids, in two's complement,
2. the indices of the documents with a null id,
3. the document lengths,
4. the token id of each terminal symbol,
5. the two symbols of each rule,
6. the number of token ids that each rule expands to,
7. the compressed sequence.

A Parquet index records each shard's file location, document id range and starting token offset.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from examtally.folders import (
    exists,
    get_qualified_uri,
    materialize,
    move_owned_path,
    allocate_folder,
    remove_owned_folder,
)
from examtally.llm.batches import Batches, map_to_rows, iter_rows
from examtally.llm.byte_files import read_records, write_records
from examtally.llm.grammar import Grammar, compress
from examtally.llm.tokenizing import ID_TYPE, Encoder, broadcast_tokenizer
from examtally.operators.skew import get_shuffle_partitions

END_ID = 1

# Larger shards compress slightly better, but overflow the CPU cache and slow down random reads.
SHARD_TOKENS = 250_000

_MAGIC = b"RPG1"
_ARRAY_HEADER_FORMAT = "<BQ"
_CHECKSUM_BYTES = 4
_SHARD_INDEX_SCHEMA = (
    "file string, offset long, length long, first_doc_id long, last_doc_id long, "
    "n_documents long, n_tokens long"
)

_Document = tuple[int | None, bytes]


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


@dataclass(frozen=True)
class Shard:
    """A batch of whole documents: their ids, lengths and grammar-compressed tokens."""

    doc_ids: list[int | None]
    doc_lengths: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        arrays = (
            np.array([doc_id or 0 for doc_id in self.doc_ids], np.int64).view(
                np.uint64
            ),
            np.flatnonzero([doc_id is None for doc_id in self.doc_ids]),
            self.doc_lengths,
            self.grammar.terminals,
            self.grammar.rules.ravel(),
            self.grammar.lengths,
            self.grammar.sequence,
        )
        body = _MAGIC
        for array in arrays:
            width = np.min_scalar_type(array.max(initial=0)).itemsize
            body += struct.pack(_ARRAY_HEADER_FORMAT, width, len(array))
            body += array.astype(f"<u{width}").tobytes()
        return body + _checksum(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard, raising ``ValueError`` if the data is corrupt."""
        body = data[:-_CHECKSUM_BYTES]
        checksum = data[-_CHECKSUM_BYTES:]
        if not body.startswith(_MAGIC) or checksum != _checksum(body):
            raise ValueError("a shard of token ids is damaged")
        arrays, offset = [], len(_MAGIC)
        while offset < len(body):
            width, count = struct.unpack_from(_ARRAY_HEADER_FORMAT, body, offset)
            offset += struct.calcsize(_ARRAY_HEADER_FORMAT)
            arrays.append(np.frombuffer(body, f"<u{width}", count, offset))
            offset += width * count
        raw_doc_ids, null_indices, doc_lengths, terminals, rules, lengths, sequence = (
            arrays
        )
        doc_ids = raw_doc_ids.astype(np.int64).astype(object)
        doc_ids[null_indices] = None
        grammar = Grammar(terminals, rules.reshape(-1, 2), lengths, sequence)
        return cls(doc_ids.tolist(), doc_lengths.astype(np.int64), grammar)


def _batch_into_shards(
    documents: Iterable[_Document], shard_tokens: int
) -> Iterator[list[_Document]]:
    batch, batch_bytes = [], 0
    for doc_id, ids in documents:
        if batch and batch_bytes + len(ids) > shard_tokens * ID_TYPE.itemsize:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((doc_id, ids))
        batch_bytes += len(ids)
    if batch:
        yield batch


def _serialize_shard(documents: list[_Document]) -> tuple[bytes, tuple]:
    doc_ids, encoded_docs = map(list, zip(*documents))
    ids = np.frombuffer(b"".join(encoded_docs), ID_TYPE)
    lengths = np.array([len(doc) for doc in encoded_docs]) // ID_TYPE.itemsize
    non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    shard_stats = non_null_doc_ids[0], non_null_doc_ids[-1], len(doc_ids), len(ids)
    return Shard(doc_ids, lengths, compress(ids)).to_bytes(), shard_stats


def _with_token_offsets(shards: DataFrame) -> DataFrame:
    """Add ``start``, each shard's global token offset. Assumes file names sort in corpus order."""
    n_tokens = col("n_tokens")
    file_totals = shards.groupBy("file").agg(F.sum(n_tokens).alias("n_tokens"))
    # The only unpartitioned window runs over just one row per file.
    file_start = F.sum(n_tokens).over(Window.orderBy("file")) - n_tokens
    start_in_file = (
        F.sum(n_tokens).over(Window.partitionBy("file").orderBy("offset")) - n_tokens
    )
    joined = shards.join(file_totals.select("file", file_start.alias("start")), "file")
    return joined.withColumn("start", col("start") + start_in_file)


class TokenShardStore:
    """A folder containing ``.rpg`` files under ``shards`` and a Parquet index under ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._index_path = f"{folder}/index"
        self._shards_uri = get_qualified_uri(spark, f"{folder}/shards")

    def write(
        self,
        docs: DataFrame,
        *,
        vocabulary: str | None = None,
        end_id: int = END_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each ``text``, append ``end_id`` and write a new store sorted by ``doc_id``.

        A null or empty text produces only ``end_id``, and a text longer than ``shard_tokens`` gets
        its own shard. Every row is written. Null ids sort last, and ties are broken by a hash of
        the text. Empty input produces an empty index and no shard files. Other columns are ignored.

        Tasks write to a staging folder. Only files listed in the index are moved into place, so
        failed task attempts leave no orphaned files. The index is moved last.
        """
        if exists(self.spark, self._index_path):
            raise FileExistsError(
                f"there are already token files with index {self._index_path}"
            )
        staging = allocate_folder(f"{self._folder}/_staging")
        tokenizer_broadcast = broadcast_tokenizer(self.spark, vocabulary)
        staging_uri = get_qualified_uri(self.spark, staging)

        def write_shards(batches: Batches) -> Iterator[tuple]:
            documents = Encoder(*tokenizer_broadcast.value).encode_documents(
                batches, end_id
            )
            records = map(_serialize_shard, _batch_into_shards(documents, shard_tokens))
            return write_records(staging_uri, ".rpg", records)

        # The source partition id only breaks ties between identical rows, to spread out hot keys.
        tiebreakers = xxhash64("text").alias("tie"), spark_partition_id().alias(
            "origin"
        )
        sort_keys = asc_nulls_last("doc_id"), "tie", "origin"
        keyed_docs = docs.select("doc_id", "text", *tiebreakers)
        sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        try:
            shards = materialize(
                map_to_rows(sorted_docs, write_shards, _SHARD_INDEX_SCHEMA), "shards"
            )
            _with_token_offsets(shards).write.parquet(f"{staging}/index")
            for (name,) in shards.filter(col("offset") == 0).select("file").collect():
                move_owned_path(
                    self.spark, f"{staging}/{name}", f"{self._folder}/shards/{name}"
                )
            move_owned_path(self.spark, f"{staging}/index", self._index_path)
        finally:
            remove_owned_folder(self.spark, staging)

    def index(self) -> DataFrame:
        """Return one row per shard with its location, id range, counts and ``start`` offset."""
        return self.spark.read.schema(f"{_SHARD_INDEX_SCHEMA}, start long").parquet(
            self._index_path
        )

    @staticmethod
    def _in_reading_order(shards: DataFrame) -> DataFrame:
        partitioned = shards.repartitionByRange(get_shuffle_partitions(shards), "start")
        return partitioned.sortWithinPartitions("start").select(
            "file", "offset", "length", "start"
        )

    def read_documents(self, doc_ids: range | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for all documents, or for an ascending id range.

        Shards outside the range are pruned, and only the needed slice of a shard is decompressed.
        """
        shards = self.index()
        shards_uri = self._shards_uri
        if doc_ids is not None:
            shards = shards.filter(
                (col("last_doc_id") >= doc_ids.start)
                & (col("first_doc_id") < doc_ids.stop)
            )

        def is_selected(doc_id: int | None) -> bool:
            return doc_ids is None or doc_id is not None and doc_id in doc_ids

        def decompress_shards(batches: Batches) -> Iterator[tuple]:
            for data, (shard_start,) in read_records(shards_uri, iter_rows(batches)):
                shard = Shard.from_bytes(data)
                ends = np.cumsum(shard.doc_lengths).tolist()
                doc_spans = zip(shard.doc_ids, [0, *ends], ends)
                if selected_spans := [
                    span for span in doc_spans if is_selected(span[0])
                ]:
                    slice_start = selected_spans[0][1]
                    ids = shard.grammar.expand(slice_start, selected_spans[-1][2])
                    for doc_id, start, end in selected_spans:
                        doc_tokens = ids[start - slice_start : end - slice_start]
                        yield doc_id, shard_start + start, doc_tokens.tobytes()

        schema = "doc_id long, start long, ids binary"
        return map_to_rows(self._in_reading_order(shards), decompress_shards, schema)

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard."""
        shards_uri = self._shards_uri
        overlap_start = greatest("start", lit(start))
        overlap_stop = least(col("start") + col("n_tokens"), lit(stop))

        def decompress_shards(batches: Batches) -> Iterator[tuple]:
            for data, (shard_start,) in read_records(shards_uri, iter_rows(batches)):
                shard = Shard.from_bytes(data)
                slice_start = max(start - shard_start, 0)
                slice_stop = min(stop - shard_start, int(shard.doc_lengths.sum()))
                yield shard_start + slice_start, shard.grammar.expand(
                    slice_start, slice_stop
                ).tobytes()

        shards = self._in_reading_order(
            self.index().filter(overlap_start < overlap_stop)
        )
        return map_to_rows(shards, decompress_shards, "start long, ids binary")
