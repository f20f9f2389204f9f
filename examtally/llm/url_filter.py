"""Allow or block pages by URL, using only built-in DataFrame functions.

A few manual host and path rules take precedence. Any other URL is blocked if its canonical form is
on the blocklist, which can be arbitrarily large. A blocked Bloom filter of the blocklist clears
most URLs map-side, and an exact hash join removes the false positives among the rest.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from examtally.folders import materialize
from examtally.llm.bloom import MAX_BLOCKS, sparse_left_join
from examtally.llm.spans import text_or_empty

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, as in ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Drops the scheme, user info, default port, ``www.``, fragment, tracking parameters, and
    redundant slashes and ``.`` segments. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url``, ``listed``
    and ``passed_filter``. Both inputs need a ``url`` column. The longest matching rule determines
    the verdict. If none matches, ``rule`` is null and the page is blocked if it is ``listed``. A
    row with ``passed_filter`` but not ``listed`` is a Bloom filter false positive. ``max_blocks``
    caps the filter size and never affects a verdict.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; as a blocklist
    entry it matches nothing. Long URLs are compared in full. Ids and URLs may be null or
    duplicated: each input page produces exactly one row, and empty input produces none. Other
    columns are ignored.
    """
    url = text_or_empty("url")
    blocked_urls = (
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    blocked_urls = materialize(blocked_urls, "blocklist").withColumn(
        "listed", lit(True)
    )
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    joined = sparse_left_join(
        materialize(parsed, "urls"),
        blocked_urls,
        "canonical_url",
        spread_by="page_id",
        max_blocks=max_blocks,
        mark="passed_filter",
    )
    with_rule = joined.fillna({"listed": False}).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return with_rule.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", blocklist_verdict).alias("verdict"),
        "canonical_url",
        "listed",
        "passed_filter",
    )
