"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is checkpointed to Parquet and read back, so losing an executor recomputes at most part of one
stage. All stages except the last preserve their input columns, whatever their names. Every stage
processes long texts without truncation, accepts null and duplicate ids, and returns no rows for
empty input.
"""

from argparse import ArgumentParser
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from examtally.folders import allocate_temp_folder
from examtally.llm.batches import with_small_batches
from examtally.llm.mixing import mix_sources
from examtally.llm.packing import assemble_sequences, pack_documents
from examtally.llm.queries import TRAINING_MIX, read_documents
from examtally.llm.repetition import drop_repetitive
from examtally.llm.secret_scan import SecretLedger
from examtally.llm.simhash import drop_near_duplicates
from examtally.session import get_session


@with_small_batches
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive.

    Null and empty texts count as too short. Texts exactly at a threshold are kept, and duplicate
    rows are not removed.
    """
    return drop_repetitive(docs)


@with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Null ids sort last, and identical rows are reduced
    to one.
    """
    return drop_near_duplicates(docs)


@with_small_batches
def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Redact credentials in each document and update its length, without dropping any rows.

    Null and empty texts are unchanged, and duplicate rows are preserved.
    """
    return SecretLedger(
        spark, ledger or f"{allocate_temp_folder(spark, 'secrets')}/ledger"
    ).redact(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix, capped at one epoch so that duplicates are not reintroduced.

    Null and empty texts are never sampled, a null language or source is its own category, and
    duplicate rows are either all sampled or all dropped.
    """
    return mix_sources(docs, replace(TRAINING_MIX, max_epochs=1)).select("document.*")


@with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks, with their token ``ids``, into 2,048-token sequences.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mix_sources", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks with token ids.

    ``output_dir`` is a new directory that receives each stage's table, named after the stage, and
    the assembled training ``sequences``. If it is omitted, the stage tables are temporary and last
    until the application ends. ``ledger`` is a directory that persists secret scan results across
    runs.
    """
    base_dir = output_dir or allocate_temp_folder(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(
            spark,
            docs,
            sf_dir,
            **({"ledger": ledger} if stage is redact_secrets else {}),
        )
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    if output_dir:
        assemble_sequences(docs).write.parquet(f"{output_dir}/sequences")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument(
        "output", help="new folder for the stages' tables and the sequences"
    )
    parser.add_argument("--ledger", help="folder that remembers scans for secrets")
    options = parser.parse_args()
    run(get_session(), options.data, options.output, options.ledger)
