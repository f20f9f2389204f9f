"""Incremental secret scanning across corpus versions, with each distinct text scanned once.

Each text is content-addressed by its SHA-256 hash (``blob``). A ledger records the rule versions
applied to each blob and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins all findings back to every path that references the blob.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from examtally.folders import create_empty_df, exists, materialize
from examtally.llm.batches import Batches, map_to_rows, iter_rows
from examtally.llm.bloom import BlockedBloomFilter
from examtally.llm.redaction import content_address, redact_documents
from examtally.llm.spans import sort_spans, empty_spans, text_or_empty
from examtally.operators.skew import salted_join

PLACEHOLDER = "[REDACTED]"

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret.

    A match of ``pattern`` is reported if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Editing a rule rescans every blob with that rule only."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return (start, end) of the leftmost, non-overlapping matches that meet ``min_length``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of private keys, access tokens and passwords in URLs.
RULES = (
    *GENERIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-?[^-])*?-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@)"),
)


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's text with its pending (``due``) rule versions and return ledger entries."""
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_partition(batches: Batches) -> Iterator[tuple]:
        seen_blobs = set()
        for blob, pending_versions, text in iter_rows(batches):
            if blob not in seen_blobs:
                seen_blobs.add(blob)
                findings = [
                    (version, rules_by_version[version].kind, *offsets)
                    for version in pending_versions
                    for offsets in rules_by_version[version].find(text)
                ]
                yield blob, pending_versions, findings

    return map_to_rows(
        texts.select("blob", "due", "text"), scan_partition, _LEDGER_SCHEMA
    )


class SecretLedger:
    """Scan history stored as a Parquet table in ``folder``. It holds offsets, never secret values.

    The table is append-only and each entry is self-contained, so interrupted or concurrent runs
    may duplicate work but cannot produce incorrect or missing findings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with its ``rule_versions`` and ``findings``."""
        if not exists(self.spark, self.folder):
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def _current_versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<string>")

    def _describe_blobs(self, index: DataFrame) -> DataFrame:
        """Return the scan status of each ``blob``.

        ``holder`` is the hash of one representative path, ``due`` lists the pending rule versions,
        and ``is_fresh`` marks blobs that occur exactly once and have never been scanned.
        """
        blob_stats = index.groupBy("blob").agg(
            F.min("holder").alias("holder"), count("*").alias("copies")
        )
        history = (
            self.entries()
            .groupBy("blob")
            .agg(collect_set("rule_versions").alias("met"))
        )
        pending_versions = array_except(
            self._current_versions(), coalesce(flatten("met"), array())
        )
        is_fresh = (col("copies") == 1) & isnull("met")
        blobs = blob_stats.join(history, "blob", "left")
        return blobs.select(
            "blob", "holder", pending_versions.alias("due"), is_fresh.alias("is_fresh")
        )

    def _catch_up(self, versions: DataFrame, path_cols: Sequence[str]) -> DataFrame:
        """Scan pending blobs into the ledger and return the ``path`` and ``blob`` of every row.

        Bloom filters keep most texts out of the shuffle. On an initial run most blobs are new and
        unique, so a filter over the remaining blobs identifies them and they are scanned map-side.
        On incremental runs few blobs are pending, and one extra pass selects them by path hash.
        """
        hashed = versions.select(
            struct(*path_cols).alias("path"),
            xxhash64(*path_cols).alias("holder"),
            content_address(),
            text_or_empty().alias("text"),
        )
        index = materialize(hashed.drop("text"), "paths")
        blobs = materialize(self._describe_blobs(index), "blobs")
        pending = materialize(
            blobs.filter(size("due") > 0).drop("is_fresh"), "pending-blobs"
        )
        if n_pending := pending.count():
            # Join on one representative path per blob, so duplicate texts spread across all tasks.
            if 2 * n_pending <= blobs.count():
                maybe_pending, _ = BlockedBloomFilter(pending, "holder").split(hashed)
                to_scan = maybe_pending.join(pending, ["blob", "holder"])
            else:
                non_fresh_filter = BlockedBloomFilter(
                    blobs.filter(~col("is_fresh")), "blob"
                )
                maybe_non_fresh, fresh = non_fresh_filter.split(hashed)
                representatives = maybe_non_fresh.join(pending, ["blob", "holder"])
                to_scan = representatives.unionByName(
                    fresh.withColumn("due", self._current_versions())
                )
            _scan_blobs(to_scan, self.rules).write.mode("append").parquet(self.folder)
        return index

    def findings(self) -> DataFrame:
        """Return the ``spans`` of each ``blob`` that has findings under the current rules."""
        exploded = self.entries().select("blob", explode("findings").alias("finding"))
        is_current = array_contains(
            self._current_versions(), col("finding.rule_version")
        )
        spans = sort_spans(collect_set("finding"), [rule.kind for rule in self.rules])
        return materialize(
            exploded.filter(is_current).groupBy("blob").agg(spans.alias("spans")),
            "found",
        )

    def scan(
        self, versions: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan the ``text`` column and return ``path_cols``, ``blob`` and ``spans`` for every row.

        Spans are sorted by start offset, then by rule order. Null text is treated as empty and has
        no spans; long text is not truncated. Paths may be null or duplicated: there is one output
        row per input row, and empty input gives empty output. Other columns are ignored. A path
        column named ``blob`` or ``spans`` is returned with the prefix ``path_``.
        """
        index = self._catch_up(versions, path_cols)
        joined = salted_join(
            index, self.findings(), ["blob"], "left", spread_by=["holder"]
        )
        aliases = {
            name: f"path_{name}" if name in ("blob", "spans") else name
            for name in path_cols
        }
        path_fields = (
            col("path")[name].alias(alias) for name, alias in aliases.items()
        )
        return joined.select(
            *path_fields, "blob", coalesce("spans", empty_spans()).alias("spans")
        )

    def redact(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Replace every secret in ``text`` with ``[REDACTED]``, keeping all rows and columns.

        ``n_chars``, if present, is updated for redacted rows. Rows without secrets, including
        those with null text, are unchanged. Empty input gives empty output.
        """
        index = self._catch_up(docs, path_cols)
        return redact_documents(
            docs, self.findings(), lambda kind: lit(PLACEHOLDER), path_cols, index
        )
