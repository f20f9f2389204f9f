"""Test that URL rules override the blocklist and that the Bloom filter never changes a verdict."""

import pytest
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from examtally.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from examtally.llm.junk_pages import find_junk_pages
from examtally.llm.queries import URL_RULES, run_url_verdicts
from examtally.llm.url_filter import UrlRule, canonical_url, judge_urls
from tests.llm.corpus import to_multiset, generate_text, with_clashing_columns


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string")
    return with_clashing_columns(df.coalesce(3))


def test_longest_rule_wins_with_blocklist_as_fallback(spark):
    long_path = "/" + "x/" * 100_000
    cases = [
        (
            "http://WWW.Example.COM/en/1",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "ws://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/?q",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/#/en/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("x?u=a://É.net/fr/b://c", "É.net", "/fr/b://c", "net/fr/", "block"),
        ("http://example.com/listed", "example.com", "/listed", "com/", "allow"),
        (
            "https://www.example.org/listed/",
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        (f"http://example.org{long_path}", "example.org", long_path, None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://example.com/listed",
        *["http://example.org/listed"] * 2,
        "",
        None,
    ]
    rows = [(page_id, case) for n, case in enumerate(cases) for page_id in (n, n, None)]
    pages_df = pages(spark, [(page_id, case[0]) for page_id, case in rows])
    verdicts_df = judge_urls(pages_df, pages(spark, enumerate(blocklist)), URL_RULES)
    actual_df = verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    assert to_multiset(actual_df) == to_multiset(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/bc")]
    verdicts_df = judge_urls(
        pages(spark, [(1, "http://a.org/bc")]), pages(spark, []), rules
    )
    assert to_multiset(verdicts_df.select("rule", "verdict")) == to_multiset(
        [("org/bc", "block")]
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Example.org.:443//a/./B/#top": "example.org/a/B",
        "http://example.org/a?utm_source=x&z=1&&a=2": "example.org/a?a=2&z=1",
        "http://example.org/?ref=feed": "example.org",
        "http://example.org:8080/.a?refer=1": "example.org:8080/.a?refer=1",
        "http:///a": None,
        "example.org": None,
    }
    actual_df = pages(spark, enumerate(expected)).select(
        "url", canonical_url(col("url"))
    )
    assert dict(actual_df.collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(110_000).select("id", concat(lit("page/"), "id").alias("key"))
    passed_df, absent_df = BlockedBloomFilter(
        keys_df.filter("id < 10000"), "key"
    ).split(keys_df)
    true_positives, passed_count = passed_df.agg(
        count_if(col("id") < 10_000), count("*")
    ).first()
    assert true_positives == 10_000
    assert passed_count - true_positives < 300
    assert absent_df.count() == 110_000 - passed_count


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_removes_false_positives_even_if_filter_is_saturated(
    spark, as_if_large, plan_of, max_blocks
):
    url_id = when(col("id") < 6000, col("id")).otherwise(0)
    url = concat(lit("http://example.org/"), url_id)
    pages_df = spark.range(9000).select(col("id").alias("page_id"), url.alias("url"))
    verdicts_df = judge_urls(
        pages_df, pages_df.filter("page_id % 3 = 0"), max_blocks=max_blocks
    )
    expected = [
        (n, "block" if n % 3 == 0 or n >= 6000 else "allow") for n in range(9000)
    ]
    assert to_multiset(verdicts_df.select("page_id", "verdict")) == to_multiset(
        expected
    )
    false_positives = verdicts_df.filter("passed_filter AND NOT listed").count()
    assert false_positives == 4000 if max_blocks == 1 else false_positives < 40
    plan = plan_of(verdicts_df)
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_default_blocklist_is_built_from_content_and_matches_url_variants(
    spark, tmp_path
):
    article = f"<script>a = '###$$$'</script><p>{generate_text(1, 30)} &#38; 5%</p><!-- *** *** -->"
    # The junk page content is synthetic test data.
    rows = [
        (1, "http://example.org/a", "<p>buy*** now### cheap$$$ offer</p>", "block"),
        (2, "https://www.example.org/a/?utm_source=x", article, "block"),
        (3, "http://example.org/b", f"<p>{generate_text(2, 9)}</p>" * 3, "block"),
        (4, "http://casino.example.org/c", article + "<td>1</td>" * 50_000, "allow"),
        (5, "http://example.org/d", None, "allow"),
        (6, "http://example.org/e", "<" * 100_000 + "<script" * 10_000, "allow"),
        (None, None, "*** ***", "allow"),
    ]
    crawl_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )
    with_clashing_columns(crawl_df.coalesce(1)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts_df = run_url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert to_multiset(verdicts_df) == to_multiset((row[0], row[3]) for row in rows)
    assert find_junk_pages(crawl_df.limit(0)).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(pages(spark, []), pages(spark, []), URL_RULES).collect() == []
