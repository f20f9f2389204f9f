"""Detect personal data (PII) by its format and by its surrounding context.

Email addresses, IP addresses, card numbers and phone numbers are detected by format. They seed a
Snowball-style bootstrap (Agichtein and Gravano, 2000). Every candidate identifier is linked to the
word patterns around it. A pattern is trusted if most of its identifiers are known PII, and its
other identifiers are then marked as known too, iterating until convergence. When most identifiers
are seeds, any frequent word would pass that test, so a pattern must also contain a cue: a content
word that often appears next to an identifier across the corpus.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from examtally.folders import create_empty_df, materialize
from examtally.functions.rules import any_of
from examtally.llm.bloom import BlockedBloomFilter
from examtally.llm.common_words import STOP_WORDS
from examtally.llm.redaction import content_address, redact_documents
from examtally.llm.spans import (
    find_matches,
    sort_spans,
    empty_spans,
    span,
    text_or_empty,
)
from examtally.operators.skew import salted_join

LEARNED_KIND = "contextual"
MAX_CONFIDENCE = 100


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class _PiiFormat:
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return transform(valid_matches, lambda match: span(lit(self.kind), match))

    def fits(self, value: Column) -> Column:
        return value.rlike(rf"\A(?:{self.pattern})\z") & self.is_valid(value)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and prevent stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_PII_FORMATS = (
    _PiiFormat("email", _EMAIL_PATTERN, lambda value: lit(True)),
    _PiiFormat("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    _PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    _PiiFormat("phone", _PHONE_PATTERN, _is_valid_phone),
)
FORMAT_KINDS = tuple(pii_format.kind for pii_format in _PII_FORMATS)

# Alphanumeric codes with a digit near the start, joined by punctuation or followed by digit groups.
_CODE_PATTERN = (
    r"\b(?=[A-Za-z_-]{0,8}+[0-9])\w++(?:[./-]\w++| [0-9]{2,4}+(?![\w.@]\w|\w))*+"
)
_IDENTIFIER_PATTERN = f"{_EMAIL_PATTERN}|{_PHONE_PATTERN}|{_CODE_PATTERN}"

# Shorter numbers are years, prices and versions rather than identifiers.
_MIN_DIGITS = 5

# Size of the context window on each side of an identifier, in characters.
_CONTEXT_WIDTH = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    Confidences are integer percentages, so sums are exact and the iteration reaches a fixed point.
    A pattern's confidence is the sum of its distinct identifiers' confidences divided by (their
    count + 1). It must reach ``min_confidence``, with at least ``min_support`` known identifiers.
    Seeds have confidence 100, and other identifiers take that of their best trusted pattern. A word
    is a cue if at least ``min_cue_share`` of its occurrences are next to an identifier.
    """

    min_confidence: int = 70
    min_support: int = 3
    min_cue_share: float = 0.05


@dataclass(frozen=True)
class PersonalDataResult:
    """Detected PII spans, along with the learned patterns and identifiers.

    ``documents`` has ``doc_id`` and ``spans``. ``patterns`` has each trusted ``pattern``, such as
    ``account no. _``, with its ``support`` and ``confidence``. ``identifiers`` has each supplied or
    discovered ``value`` with its ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame
    identifiers: DataFrame


def _extract_context_patterns(match: Column) -> Column:
    """Build an identifier's patterns: one or two words before, one on each side, and two after."""
    left_context = lower(right(match["before"], lit(_CONTEXT_WIDTH)))
    right_context = lower(left(match["after"], lit(_CONTEXT_WIDTH)))
    words_before = reverse(regexp_extract_all(left_context, lit(r"\S+"), 0))
    words_after = regexp_extract_all(right_context, lit(r"\S+"), 0)
    templates = (
        (get(words_before, 0), lit(" _")),
        (get(words_before, 1), lit(" "), get(words_before, 0), lit(" _")),
        (get(words_before, 0), lit(" _ "), get(words_after, 0)),
        (lit("_ "), get(words_after, 0), lit(" "), get(words_after, 1)),
    )
    return F.filter(
        array(*(concat(*template) for template in templates)), lambda x: x.isNotNull()
    )


def _extract_mentions(text: Column) -> Column:
    """Extract every candidate identifier with its context patterns and whether it is a seed."""

    def is_candidate(match: Column) -> Column:
        return match["value"].contains("@") | (
            length(_extract_digits(match["value"])) >= _MIN_DIGITS
        )

    def build_mention(match: Column) -> Column:
        return struct(
            match["value"].alias("value"),
            span(lit(LEARNED_KIND), match).alias("span"),
            any_of(
                pii_format.fits(match["value"]) for pii_format in _PII_FORMATS
            ).alias("is_seed"),
            _extract_context_patterns(match).alias("patterns"),
        )

    return transform(
        F.filter(find_matches(text, _IDENTIFIER_PATTERN), is_candidate), build_mention
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Extract format matches and mentions in a single pass. ``row`` disambiguates duplicate ids."""
    text = col("text")
    prefiltered_text = when(text_or_empty().rlike("[0-9@]"), text).otherwise("")
    scanned = docs.select("doc_id", prefiltered_text.alias("text")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        concat(*(pii_format.spans(text) for pii_format in _PII_FORMATS)).alias(
            "by_format"
        ),
        _extract_mentions(text).alias("mentions"),
    )
    return materialize(scanned, "mentions")


def _extract_content_words(pattern: Column) -> Column:
    """Return the distinct words that have at least two letters and are not stop words."""

    def is_content_word(word: Column) -> Column:
        letters = regexp_replace(word, r"\P{L}+", "")
        return (length(letters) > 1) & ~letters.isin(*sorted(STOP_WORDS))

    return F.filter(array_distinct(split(pattern, " ")), is_content_word)


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build the identifier-pattern graph for patterns that have a cue and can reach ``min_support``."""
    edges = mentions.select(explode("patterns").alias("pattern"), "value", "is_seed")
    graph = materialize(edges.distinct(), "graph")
    frequent_patterns = (
        graph.groupBy("pattern").count().filter(col("count") >= settings.min_support)
    )
    words = frequent_patterns.select(
        "pattern", explode(_extract_content_words(col("pattern"))).alias("word")
    )
    words = materialize(words, "pattern-words")

    context = _extract_content_words(array_join("patterns", " "))
    context_words = mentions.select(
        explode(context).alias("word"), lit(True).alias("is_beside")
    )
    tokens = split(lower(text_or_empty()), r"\s+")
    corpus_words = docs.select(
        explode(tokens).alias("word"), lit(False).alias("is_beside")
    )
    candidates, _ = BlockedBloomFilter(words, "word").split(
        context_words.union(corpus_words)
    )
    is_cue = count_if("is_beside") >= settings.min_cue_share * count_if(
        ~col("is_beside")
    )
    cues = candidates.groupBy("word").agg(is_cue.alias("is_cue")).filter("is_cue")
    cued_patterns = salted_join(
        words, materialize(cues, "cues"), ["word"], spread_by=["pattern"]
    )
    cued_patterns = materialize(
        cued_patterns.select("pattern").distinct(), "cued-patterns"
    )
    return materialize(
        salted_join(graph, cued_patterns, ["pattern"], spread_by=["value"]),
        "cued-graph",
    )


def _select_trusted_patterns(
    graph: DataFrame, known_ids: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    scored_edges = salted_join(
        graph, known_ids, ["value"], "left", spread_by=["pattern"]
    )
    confidence = when(col("is_seed"), MAX_CONFIDENCE).otherwise(col("confidence"))
    patterns = scored_edges.groupBy("pattern").agg(
        count(confidence).alias("support"),
        call_function("div", F.sum(confidence), count("*") + 1)
        .cast("int")
        .alias("confidence"),
    )
    supported = patterns.filter(col("support") >= settings.min_support)
    return materialize(
        supported.filter(col("confidence") >= settings.min_confidence), "patterns"
    )


def _bootstrap(
    graph: DataFrame, supplied_ids: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and identifiers until convergence.

    Confidences never decrease, so an unchanged count and sum indicate a fixed point.
    """

    def compute_totals(identifiers: DataFrame) -> tuple:
        return identifiers.agg(count("*"), F.sum("confidence")).first()

    known_ids = supplied_ids
    totals = compute_totals(supplied_ids)
    non_seed_edges = graph.filter(~col("is_seed"))
    while True:
        patterns = _select_trusted_patterns(graph, known_ids, settings)
        trusted_edges = salted_join(
            non_seed_edges, patterns, ["pattern"], spread_by=["value"]
        )
        scores_by_value = (
            trusted_edges.select("value", "confidence")
            .union(supplied_ids)
            .groupBy("value")
        )
        known_ids = materialize(
            scores_by_value.agg(F.max("confidence").alias("confidence")), "identifiers"
        )
        previous_totals = totals
        totals = compute_totals(known_ids)
        if totals == previous_totals:
            return patterns, known_ids


def _find_learned_spans(
    mentions: DataFrame,
    patterns: DataFrame,
    identifiers: DataFrame,
    supplied_ids: DataFrame,
) -> DataFrame:
    """Return the ``row`` and ``span`` of each non-seed mention matched by value or trusted pattern."""
    non_seed_mentions = mentions.filter(~col("is_seed"))
    unambiguous_ids = identifiers.filter(col("value").rlike("[A-Za-z]")).union(
        supplied_ids
    )
    value_matches = salted_join(
        non_seed_mentions, unambiguous_ids, ["value"], "left_semi", spread_by=["row"]
    )
    contexts = non_seed_mentions.withColumn("pattern", explode("patterns"))
    pattern_matches = salted_join(
        contexts, patterns, ["pattern"], "left_semi", spread_by=["row"]
    )
    return value_matches.select("row", "span").union(
        pattern_matches.select("row", "span")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Find personal data in the ``text`` of every document.

    ``seeds`` may supply additional known identifiers in a ``value`` column. A supplied or discovered
    identifier is reported wherever it occurs, as a span of kind ``contextual``. However, a
    discovered identifier with no letters could be a price or a date elsewhere, so it is reported
    only within a trusted pattern. Spans are sorted by start, then by kind (email, ip, card, phone,
    contextual); spans of different kinds may overlap.

    Null text is treated as empty and has no spans, and long text is not truncated. Ids may be null
    or duplicated: each input row produces one output row, and empty input returns no rows. Duplicate
    texts add no support, because a pattern counts each identifier once. Other columns are ignored.
    """
    scanned = _scan_documents(docs)
    mentions = scanned.select("row", inline("mentions"))
    seeds = (
        create_empty_df(docs.sparkSession, "value string") if seeds is None else seeds
    )
    supplied_ids = (
        seeds.select("value", lit(MAX_CONFIDENCE).alias("confidence"))
        .dropna()
        .distinct()
    )
    patterns, identifiers = _bootstrap(
        _build_pattern_graph(docs, mentions, settings), supplied_ids, settings
    )

    learned_spans = _find_learned_spans(mentions, patterns, identifiers, supplied_ids)
    spans_by_row = learned_spans.groupBy("row").agg(
        collect_set("span").alias("by_context")
    )
    spans = concat("by_format", coalesce("by_context", empty_spans()))
    documents = scanned.join(spans_by_row, "row", "left").select(
        "doc_id", sort_spans(spans, [*FORMAT_KINDS, LEARNED_KIND]).alias("spans")
    )
    return PersonalDataResult(documents, patterns, identifiers)


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with its kind, keeping all rows and columns.

    An email address becomes ``[EMAIL]``, and overlapping spans merge into one mask named after the
    first. ``n_chars``, if present, is updated when the text changes. Rows without personal data,
    including null texts, are unchanged. Findings are joined back to rows by text content, so ids may
    be null or duplicated. Empty input returns no rows.
    """
    docs_by_content = docs.select(content_address().alias("doc_id"), "text")
    doc_spans = find_personal_data(docs_by_content, seeds, settings).documents.toDF(
        "blob", "spans"
    )
    findings = materialize(doc_spans.filter(size("spans") > 0).distinct(), "found")
    return redact_documents(
        docs, findings, lambda kind: format_string("[%s]", upper(kind))
    )
