"""Read a large text file in parallel, as chunks aligned to record boundaries.

Spark can split a file only at a delimiter, and a task cannot know whether its split starts inside
quotes or inside a nested value. The pieces between delimiters are therefore grouped into blocks,
and each block is scanned speculatively for both initial quote states. A prefix scan over one
summary row per block then resolves the actual state and where the block's last record ends. The
remainder carries over to the next block. A task holds at most a few blocks or one very long record.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from examtally.folders import materialize

PIECES_PER_BLOCK = 1024

# Spark reads thousands of rows per batch, but never more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}

# Longer text without a record boundary cannot be parsed and suggests a corrupt file.
MAX_RECORD_BYTES = 256 << 20

_FILE_COLUMNS = ["file_id", "exam_year", "file_name", "fetched_at"]
_BLOCK_KEY = ["file_id", "block"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_SCAN_STATE_SCHEMA = (
    "struct<quoted: boolean, depth: bigint, passed: int, lowest: bigint, cut: int>"
)


class RecordSyntax(NamedTuple):
    """Defines a format's record boundary: a ``delimiter`` outside double quotes and any nesting.

    ``follow`` takes a piece that starts outside quotes, including its delimiter. It returns a
    struct of whether the piece ends inside quotes (``quoted``) and its net change in ``depth``.
    """

    delimiter: str
    follow: Callable[[Column], Column]


def _file_window() -> Window:
    return Window.partitionBy("file_id").orderBy("block")


def _sum_preceding(value: Column) -> Column:
    preceding_window = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def _group_into_blocks(pieces: DataFrame) -> DataFrame:
    indexed = pieces.withColumn("place", monotonically_increasing_id())
    block_id = struct("split", expr(f"place div {PIECES_PER_BLOCK}").alias("run"))
    blocks = indexed.groupBy(*_FILE_COLUMNS, "file_bytes", block_id.alias("block")).agg(
        sort_array(collect_list(struct("place", "piece")))["piece"].alias("pieces"),
        count("*").alias("n_pieces"),
        F.sum(octet_length("piece") + 1).alias("n_bytes"),
    )
    return materialize(blocks, "blocks", **_SMALL_ROW_GROUP_OPTIONS)


def _drop_leading_pieces(blocks: DataFrame, skip: int) -> DataFrame:
    n_to_skip = (skip - _sum_preceding(col("n_pieces"))).alias("skipped")
    leading_blocks = materialize(
        blocks.select(*_BLOCK_KEY, n_to_skip).filter("skipped > 0"), "leading-blocks"
    )
    remaining = F.slice("pieces", coalesce("skipped", lit(0)) + 1, size("pieces"))
    return blocks.join(leading_blocks, _BLOCK_KEY, "left").withColumn(
        "pieces", remaining
    )


def _scan_block_state(syntax: RecordSyntax, starts_quoted: bool) -> Column:
    """Return a block's end state and ``cut``, the last piece ending unquoted at minimum depth."""

    def scan_piece(acc: Column, piece: Column) -> Column:
        def update_state(piece_state: Column) -> Column:
            depth = acc["depth"] + piece_state["depth"]
            n_scanned = acc["passed"] + 1
            is_min_depth = ~piece_state["quoted"] & (
                depth <= coalesce(acc["lowest"], depth)
            )
            min_depth = when(is_min_depth, depth).otherwise(acc["lowest"])
            boundary = when(is_min_depth, n_scanned).otherwise(acc["cut"])
            return struct(
                piece_state["quoted"], depth, n_scanned, min_depth, boundary
            ).cast(_SCAN_STATE_SCHEMA)

        opening_quote = when(acc["quoted"], '"').otherwise("")
        piece_state = syntax.follow(concat(opening_quote, piece, lit(syntax.delimiter)))
        return transform(array(piece_state), update_state)[0]

    initial_state = struct(*map(lit, (starts_quoted, 0, 0, None, None))).cast(
        _SCAN_STATE_SCHEMA
    )
    return aggregate("pieces", initial_state, scan_piece)


def _find_chunk_boundaries(blocks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Resolve each block's last record boundary (``cut``), if any, and the ``chunk`` it starts in."""
    block_states = blocks.select(
        *_BLOCK_KEY,
        *("file_bytes", "n_bytes"),
        _scan_block_state(syntax, starts_quoted=False).alias("outside"),
        _scan_block_state(syntax, starts_quoted=True).alias("inside"),
    )
    running_window = _file_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves the quote state, toggles it, or resets it regardless of the initial state.
    quoted_if_outside = col("outside.quoted")
    quoted_if_inside = col("inside.quoted")
    with_toggles = block_states.withColumn(
        "turns", count_if(quoted_if_outside & ~quoted_if_inside).over(running_window)
    )
    reset_parity = when(
        quoted_if_outside == quoted_if_inside,
        quoted_if_outside.cast("int") + col("turns"),
    )
    last_reset_parity = coalesce(
        last(reset_parity, ignorenulls=True).over(running_window), lit(0)
    )
    with_quote_state = with_toggles.withColumn(
        "quoted", (last_reset_parity + col("turns")) % 2 == 1
    )
    starts_quoted = lag("quoted", default=False).over(_file_window())
    resolved_state = when(starts_quoted, col("inside")).otherwise(col("outside"))

    has_boundary = _sum_preceding(col("own.depth")) + col("own.lowest") <= 0
    is_last = lead("block").over(_file_window()).isNull()
    boundary = when(has_boundary & ~is_last, col("own.cut"))
    with_boundary = with_quote_state.withColumn("own", resolved_state).withColumns(
        {"cut": boundary, "is_last": is_last}
    )
    with_chunk = with_boundary.withColumn(
        "chunk", _sum_preceding(isnotnull("cut").cast("int"))
    )
    unsplit_bytes = when(isnull("cut") & ~col("is_last"), col("n_bytes")).otherwise(0)
    record_bytes = F.sum(unsplit_bytes).over(Window.partitionBy("file_id", "chunk"))
    return with_chunk.select(
        *(*_BLOCK_KEY, "cut", "chunk", "is_last"),
        (record_bytes > MAX_RECORD_BYTES).alias("is_too_long"),
        (col("file_bytes") - F.sum("n_bytes").over(full_window)).alias("unseen_bytes"),
    )


def _reconstruct_text(syntax: RecordSyntax, skip: int) -> Column:
    """Rebuild a chunk's original text from its pieces.

    Spark's text reader strips the byte-order mark and any trailing delimiter, so both are inferred
    from the difference between the file size and the bytes read.
    """
    size_diff = col("unseen_bytes")
    bom_bytes = len(_BYTE_ORDER_MARK.encode())
    has_bom = (size_diff > 0) & (col("chunk") == 0) & lit(not skip)
    is_unterminated = col("is_last") & size_diff.isin(-1, bom_bytes - 1)
    return concat(
        when(has_bom, _BYTE_ORDER_MARK).otherwise(""),
        array_join("pieces", syntax.delimiter),
        when(is_unterminated, "").otherwise(syntax.delimiter),
    )


def assemble_chunks(
    pieces: DataFrame, syntax: RecordSyntax, skip: int = 0
) -> DataFrame:
    """Assemble the pieces of large files into chunks of whole records, shaped like small-file rows.

    ``file_id`` is a struct of the file's ``path`` and the ``chunk`` number, and ``is_last`` marks
    the final chunk. Concatenated in order, the texts reproduce the file without its first ``skip``
    pieces. A chunk's text is null if it would contain a record larger than ``MAX_RECORD_BYTES``.
    """
    blocks = _group_into_blocks(pieces)
    blocks = _drop_leading_pieces(blocks, skip) if skip else blocks
    boundaries = materialize(_find_chunk_boundaries(blocks, syntax), "cuts")

    boundary = col("cut")
    n_pieces = size("pieces")
    head_and_tail = array(
        F.slice("pieces", 1, boundary), F.slice("pieces", boundary + 1, n_pieces)
    )
    segments = when(boundary.isNull(), array("pieces")).otherwise(head_and_tail)
    exploded = blocks.join(boundaries, _BLOCK_KEY).select(
        "*", posexplode(segments).alias("onward", "share")
    )
    is_too_long = col("is_too_long") & (col("onward") == 0)
    sorted_segments = sort_array(
        collect_list(when(~is_too_long, struct("block", "share")))
    )
    chunk_no = (col("chunk") + col("onward")).alias("chunk")
    chunks = exploded.groupBy(*_FILE_COLUMNS, "unseen_bytes", chunk_no).agg(
        when(~bool_or(is_too_long), flatten(sorted_segments["share"])).alias("pieces"),
        bool_or("is_last").alias("is_last"),
    )
    return chunks.select(
        struct(col("file_id").alias("path"), "chunk").alias("file_id"),
        *_FILE_COLUMNS[1:],
        "is_last",
        _reconstruct_text(syntax, skip).alias("file_text"),
    )


def renumber_chunk_records(records: DataFrame) -> DataFrame:
    """Convert ``file_id`` and ``record_no`` of materialized records from per-chunk to per-file."""
    chunk_sizes = records.groupBy("file_id").agg(count("record_no").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy("file_id.path").orderBy("file_id.chunk")
    )
    offsets = chunk_sizes.select(
        "file_id", (running_total - col("size")).alias("offset")
    )
    with_offsets = records.join(materialize(offsets, "chunk-offsets"), "file_id")
    record_no = (col("record_no") + col("offset")).cast("int")
    renumbered = with_offsets.withColumns(
        {"file_id": col("file_id.path"), "record_no": record_no}
    )
    return renumbered.select(records.columns)
