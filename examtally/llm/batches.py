"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# Processing a text takes many times its size in memory, so batches are sliced to this size.
SLICE_BYTES = 1 << 20

# Each batch has several off-heap copies, so Spark's 64 MB default is too large for text.
BATCH_BYTES = 3 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices over all rows, each weighing at most ``limit`` or with one row."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        max_stop = np.searchsorted(
            cum_weights, cum_weights[start] - weights[start] + limit, side="right"
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each within ``max_bytes`` or with a single text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to set the Arrow batch size to ``BATCH_BYTES`` unless already set.

    The operators themselves never modify the session configuration.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply an Arrow array function to small slices of whole texts. Nulls become empty strings."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = (texts[row_slice].fill_null("") for row_slice in slice_texts(texts))
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return apply_in_chunks(text)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return words.filter(non_empty).dictionary_encode(), row_indices.to_numpy()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples, converting only a few to Python at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
        for start in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, step)))


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator and emit its tuples in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_batches(func(batches), arrow_schema), schema
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no key spans two batches."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
