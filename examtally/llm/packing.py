"""Pack documents into fixed-length training sequences without splitting any document that fits.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing (Ding et
al., "Fewer Truncations Improve Language Modeling", 2024). Nearly full bins are final. The others
become the items of the next level, where adjacent groups are merged and repacked.
"""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from examtally.folders import materialize
from examtally.llm.batches import Batches, map_to_rows
from examtally.llm.tokenizing import ID_TYPE, Encoder, broadcast_tokenizer
from examtally.operators.skew import repartition_evenly

# A bin id stores the bin's number within its group in this many low bits, and the group above them.
_BIN_BITS = 32

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, item long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length in tokens, end-of-document token id, and merge tree settings.

    Each task packs about ``group_size`` items at a time. A bin is final once its fill ratio reaches
    ``nearly_full``.
    """

    capacity: int = 2048
    end_id: int = 0
    group_size: int = 20_000
    nearly_full: float = 0.995


class _BinIndex:
    """The bins of one group, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._count = 0
        self._with_room: dict[int, list[int]] = defaultdict(list)
        # Bitmask: bit r is set while some bin has exactly r tokens of free space.
        self._rooms = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it and return the bin number and offset."""
        if fit_mask := self._rooms >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_number = self._with_room[free_space].pop()
            if not self._with_room[free_space]:
                self._rooms ^= 1 << free_space
        else:
            free_space = self._capacity
            bin_number = self._count
            self._count += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_number)
            self._rooms |= 1 << free_space - length
        return bin_number, self._capacity - free_space


def _pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``bin`` and ``offset`` to items that have a ``group``, ``length`` and ``item`` id."""

    def assign_bins(batches: Batches) -> Batches:
        current_group, bins = None, None
        for batch in batches:
            bin_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group, bins = group, _BinIndex(capacity)
                bin_number, offset = bins.place(length)
                bin_ids.append(group << _BIN_BITS | bin_number)
                offsets.append(offset)
            binned = batch.append_column("bin", pa.array(bin_ids))
            yield binned.append_column("offset", pa.array(offsets))

    sorted_items = repartition_evenly(items, ["group"]).sortWithinPartitions(
        "group", desc("length"), "item"
    )
    schema = StructType(list(items.schema)).add("bin", "long").add("offset", "long")
    return materialize(sorted_items.mapInArrow(assign_bins, schema), "bins")


def _merge_underfull(
    packed: DataFrame, groups: range, settings: PackingConfig
) -> DataFrame:
    """Recursively repack the underfull bins of ``groups`` as items and remap their contents."""
    bin_sizes = packed.groupBy("group", col("bin").alias("item")).agg(
        F.sum("length").alias("length")
    )
    underfull = bin_sizes.filter(
        col("length") < settings.nearly_full * settings.capacity
    )
    if len(groups) == 1:
        return packed
    underfull = materialize(underfull, "underfull")
    min_length = underfull.agg(F.min("length")).first()[0] or settings.capacity
    items = underfull.filter(col("length") + min_length <= settings.capacity)
    n_items = items.count()
    parent_groups = range(
        groups.stop, groups.stop + math.ceil(n_items / settings.group_size)
    )
    if n_items < 2 or len(parent_groups) >= len(groups):
        return packed

    parent_group = parent_groups.start + floor(
        (col("group") - groups.start) * len(parent_groups) / len(groups)
    )
    merged = _pack_best_fit(items.withColumn("group", parent_group), settings.capacity)
    bin_mapping = _merge_underfull(merged, parent_groups, settings).select(
        col("item").alias("bin"),
        col("bin").alias("new_bin"),
        col("offset").alias("shift"),
    )
    remapped_cols = {
        "bin": coalesce("new_bin", "bin"),
        "offset": col("offset") + coalesce("shift", lit(0)),
    }
    return (
        packed.join(bin_mapping, "bin", "left")
        .withColumns(remapped_cols)
        .select(packed.columns)
    )


def _split_documents(
    docs: DataFrame, settings: PackingConfig, vocabulary: str | None, keep_ids: bool
) -> DataFrame:
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, vocabulary)
    token_bytes = ID_TYPE.itemsize
    piece_bytes = settings.capacity * ID_TYPE.itemsize

    def tokenize_and_split(batches: Batches) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        seen_counts = Counter()
        for doc_id, ids in Encoder(*tokenizer_bc.value).encode_documents(
            batches, settings.end_id
        ):
            # Salt the item ids of duplicate rows so that they spread across groups and avoid skew.
            doc_key = f"{doc_id}:{zlib.crc32(ids)}"
            seen_counts[doc_key] += 1
            doc_key += (
                f":{partition_id}:{seen_counts[doc_key]}"
                if seen_counts[doc_key] > 1
                else ""
            )
            for piece, start in enumerate(range(0, len(ids), piece_bytes)):
                chunk = ids[start : start + piece_bytes]
                item_id = xxhash.xxh64_intdigest(doc_key.encode(), piece) >> 1
                metadata = (
                    doc_id,
                    piece,
                    start // token_bytes,
                    len(chunk) // token_bytes,
                )
                yield *metadata, zlib.crc32(chunk), chunk if keep_ids else None, item_id

    return map_to_rows(docs.select("doc_id", "text"), tokenize_and_split, _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    settings: PackingConfig = PackingConfig(),
    *,
    vocabulary: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    A document is encoded as the token ids of its ``text`` followed by the end id. Only documents
    longer than a sequence are split, into full pieces and a remainder. Each row has ``doc_id``,
    ``piece`` (zero-based), its ``start`` in the document, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``; sequences have no gaps. ``keep_ids`` adds the ``ids`` for ``assemble_sequences``.

    Null or empty text is encoded as just the end id. Document ids may be null or duplicated, and
    every row is packed. Ties in piece length are broken by hash, so the layout of distinct rows does
    not depend on input partitioning. Empty input returns no rows. Other columns are ignored.
    """
    groups = range(max(math.ceil(docs.count() / settings.group_size), 1))
    pieces = _split_documents(docs, settings, vocabulary, keep_ids)
    grouped_pieces = pieces.withColumn("group", col("item") % len(groups))
    packed = _merge_underfull(
        _pack_best_fit(grouped_pieces, settings.capacity), groups, settings
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    return packed.withColumnRenamed("bin", "sequence_id").select(
        columns + ["ids"] * keep_ids
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces.

    ``pieces`` must come from ``pack_documents`` with ``keep_ids``, so no group exceeds one sequence.
    Null and duplicate document ids are preserved. Empty input returns no rows, and other columns are
    ignored.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )
