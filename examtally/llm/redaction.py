"""Redact detected spans from their source documents using built-in DataFrame functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, sha2, struct, unhex, when, xxhash64

from examtally.llm.bloom import sparse_left_join
from examtally.llm.spans import replace_spans, text_or_empty


def content_address() -> Column:
    """Return the SHA-256 of ``text`` as ``blob``, a key shared by all identical texts."""
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def redact_documents(
    docs: DataFrame,
    findings: DataFrame,
    placeholder: Callable[[Column], Column],
    salt_columns: Sequence[str] = ("doc_id",),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, keeping all rows and columns.

    ``findings`` is a materialized table with the ``spans`` of each ``blob`` that has any. Only
    texts that may match a finding are shuffled, and ``salt_columns`` distribute duplicate texts
    across tasks. ``profile`` may list every row's blob, which avoids hashing the texts to detect
    hot keys.

    If there is an ``n_chars`` column, it is recomputed for redacted rows. Other rows are unchanged.
    """
    salt = xxhash64(*salt_columns).alias("holder")
    keyed_docs = docs.select(struct("*").alias("row"), salt, content_address())
    joined = sparse_left_join(
        keyed_docs, findings, "blob", spread_by="holder", profile=profile
    )
    redacted_text = replace_spans(col("row.text"), col("spans"), placeholder)

    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(isnull("spans"), columns["n_chars"]).otherwise(length)
    redacted = joined.withColumn("text", redacted_text)
    return redacted.select(*(column.alias(name) for name, column in columns.items()))
