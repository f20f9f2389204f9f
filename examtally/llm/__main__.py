"""Command-line interface for corpus jobs: ``python -m examtally.llm``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from examtally.llm import queries
from examtally.llm.alignment import align_tokenizers
from examtally.llm.batches import with_small_batches
from examtally.llm.line_dedup import LineIndex
from examtally.llm.mixing import Recipe, mix_sources
from examtally.llm.packing import assemble_sequences, pack_documents
from examtally.llm.personal_data import mask_personal_data
from examtally.llm.prefix_trie import build_prefix_trie, with_turn_texts
from examtally.llm.queries import read_conversations, read_documents, read_pages
from examtally.llm.repetition import drop_repetitive
from examtally.llm.secret_scan import SecretLedger
from examtally.llm.simhash import drop_near_duplicates
from examtally.llm.token_files import TokenShardStore
from examtally.llm.warc import WarcArchive
from examtally.session import get_session

QUERIES = {
    name.removeprefix("run_"): query
    for name, query in vars(queries).items()
    if name.startswith("run_")
}

_ARGUMENTS = {
    "name": {"choices": sorted(QUERIES)},
    "--data": {
        "required": True,
        "help": "folder with documents.parquet and the other tables",
    },
    "--ledger": {
        "required": True,
        "help": "folder that remembers scans from run to run",
    },
    "--blocklist": {
        "help": "text files with one URL per line; by default the crawl's junk pages"
    },
    "--lines": {
        "required": True,
        "help": "folder that keeps the line index from run to run",
    },
    "--ids": {"required": True, "help": "text files with one doc_id per line"},
    "--since": {
        "required": True,
        "type": int,
        "help": "the version of the last cleaning",
    },
    "--output": {"required": True, "help": "new folder for the files and their index"},
    "--records": {"required": True, "help": "folder with the .warc.gz files"},
    "--archive": {
        "required": True,
        "help": "folder that holds the index of the records",
    },
    "--where": {"default": "true", "help": "SQL condition on the columns of the index"},
    "--recipe": {
        "required": True,
        "help": "local JSON file with the fields of mixing.Recipe",
    },
    "--vocabulary": {
        "help": "tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR"
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of previewing it"
    },
}


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one operator with its production settings, keeping no state besides the result."""
    return QUERIES[options.name](spark, options.data)


def _drop_repetitive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Filter out documents that are too short or repetitive."""
    return drop_repetitive(read_documents(spark, options.data))


def _deduplicate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(read_documents(spark, options.data))


def _mask_pii(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return mask_personal_data(read_documents(spark, options.data))


def _mix_sources(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sample documents by a recipe's weights, emitting one row per document and epoch."""
    recipe = Recipe(**json.loads(Path(options.recipe).read_text(encoding="utf-8")))
    return mix_sources(read_documents(spark, options.data), recipe).select("document.*")


def _redact_secrets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Redact credentials, scanning only texts and rules not yet recorded in the ledger."""
    return SecretLedger(spark, options.ledger).redact(
        read_documents(spark, options.data)
    )


def _classify_urls(spark: SparkSession, options: Namespace) -> DataFrame:
    """Classify each page as allowed or blocked using the standard rules and a blocklist."""
    blocklist = options.blocklist and spark.read.text(options.blocklist).toDF("url")
    return queries.run_url_verdicts(spark, options.data, blocklist)


def _to_documents(cleaned: DataFrame) -> DataFrame:
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = cleaned.schema["document"].dataType.names
    return cleaned.select(
        *(overrides.get(c, col("document")[c]).alias(c) for c in columns)
    )


def _deduplicate_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add documents to a line index and return them without lines owned by other documents."""
    index = LineIndex(spark, options.lines)
    cleaned = index.insert(read_documents(spark, options.data))
    print(f"cleaned at version {index.version()}", flush=True)
    return _to_documents(cleaned)


def _delete_from_line_index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete documents from a line index and list the lines reassigned to other documents."""
    index = LineIndex(spark, options.lines)
    index.delete(spark.read.csv(options.ids, "doc_id long", mode="FAILFAST"))
    return index.handovers()


def _reclean_changed_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reprocess only the original documents that gained or lost a line since a given version."""
    index = LineIndex(spark, options.lines)
    print(f"cleaned at version {index.version()}", flush=True)
    return _to_documents(
        index.clean_again(read_documents(spark, options.data), options.since)
    )


def _merge_prefixes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge conversations into a trie of turns that stores each shared prefix once."""
    turns = read_conversations(spark, options.data)
    return with_turn_texts(build_prefix_trie(turns).nodes, turns)


def _align_tokens(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the overlapping token pairs of two tokenizers with their document frequencies."""
    return align_tokenizers(
        read_documents(spark, options.data), keep_groups=length
    ).pairs


def _write_warc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write pages as WARC files and return their index."""
    archive = WarcArchive(spark, options.output)
    archive.write(read_pages(spark, options.data))
    return archive.index()


def _index_warc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Index WARC files written by another tool and return the index."""
    archive = WarcArchive(spark, options.archive, options.records)
    archive.index_files()
    return archive.index()


def _fetch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the WARC records whose index entries match a filter."""
    archive = WarcArchive(spark, options.archive, options.records)
    return archive.read(archive.index().filter(options.where))


def _tokenize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write documents as compressed token shards and return their index."""
    store = TokenShardStore(spark, options.output)
    store.write(read_documents(spark, options.data), vocabulary=options.vocabulary)
    return store.index()


def _pack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Pack documents into training sequences with their token ids."""
    docs = read_documents(spark, options.data)
    return assemble_sequences(
        pack_documents(docs, vocabulary=options.vocabulary, keep_ids=True)
    )


_COMMANDS = {
    "query": (_run_query, ["name", "--data"]),
    "drop-repetitive": (_drop_repetitive, ["--data"]),
    "drop-copies": (_deduplicate, ["--data"]),
    "mask": (_mask_pii, ["--data"]),
    "mix": (_mix_sources, ["--data", "--recipe"]),
    "redact": (_redact_secrets, ["--data", "--ledger"]),
    "judge-urls": (_classify_urls, ["--data", "--blocklist"]),
    "drop-shared-lines": (_deduplicate_lines, ["--data", "--lines"]),
    "forget-lines": (_delete_from_line_index, ["--ids", "--lines"]),
    "clean-again": (_reclean_changed_documents, ["--data", "--lines", "--since"]),
    "merge-prefixes": (_merge_prefixes, ["--data"]),
    "match-tokens": (_align_tokens, ["--data"]),
    "archive": (_write_warc, ["--data", "--output"]),
    "index": (_index_warc, ["--records", "--archive"]),
    "fetch": (_fetch, ["--records", "--archive", "--where"]),
    "tokenize": (_tokenize, ["--data", "--output", "--vocabulary"]),
    "pack": (_pack, ["--data", "--vocabulary"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="examtally.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, command_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in (*command_args, "--save"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    options = parser.parse_args(argv)
    result = with_small_batches(options.handler)(get_session(), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
