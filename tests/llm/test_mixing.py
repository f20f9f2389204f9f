"""Test hierarchical token budget allocation and seeded sampling up to each leaf's budget."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import desc, explode, lit, xxhash64

from examtally.llm.mixing import Recipe, allocate_budgets, mix_sources
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, to_multiset, documents

LEAVES = [
    ("web", "en", "small", 50),
    ("web", "en", "large", 10_000),
    ("web", "de", "large", 10_000),
    ("books", "en", "shelf", 150),
    ("books", "de", "shelf", 10_000),
    ("books", "xx", "shelf", 10_000),
]
WEIGHTS = {"domain": {"web": 3, "books": 2}, "lang": {"en": 0.75, "de": 0.25, "xx": 0}}


@pytest.mark.parametrize(
    "total, max_epochs, budgets",
    [
        # web/en keeps its 450 tokens and books keeps its 400, although each has an undersized leaf.
        (1000, 1, [50, 400, 150, 150, 250]),
        (1000, 2, [100, 350, 150, 300, 100]),
        # Here the entire books domain is exhausted, so its shortfall is reallocated to web.
        (28_000, 1, [50, 10_000, 7800, 150, 10_000]),
        (10**15, 1, [50, 10_000, 10_000, 150, 10_000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, budgets
):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens long"
    )
    recipe = Recipe(weights=WEIGHTS, total_tokens=total, max_epochs=max_epochs)
    expected = [(*leaf, budget) for leaf, budget in zip(LEAVES, budgets)]
    assert to_multiset(allocate_budgets(leaves_df.coalesce(1), recipe)) == to_multiset(
        expected
    )


def test_samples_shuffled_prefix_closest_to_each_leaf_budget(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randint(1, 60),
            rng.choice(["en", "de", None]),
            rng.choice("hhhhhab"),
            0,
        )
        for n in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    recipe = Recipe({"b": "books"}, WEIGHTS, total_tokens=90_001, max_epochs=3, seed=5)
    sampled_rows = mix_sources(docs_df, recipe).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in sampled_rows}
    assert sum(budgets.values()) == 90_001

    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2])))
    hashed_df = epochs_df.withColumn(
        "turn", xxhash64(lit(5), "epoch", xxhash64("doc_id", "text"))
    )
    cumulative_tokens, expected = defaultdict(int), []
    for row in sorted(hashed_df.collect(), key=lambda row: (row.epoch, row.turn)):
        leaf = (row.lang or "", row.source)
        n_tokens = len(row.text) // 2
        if cumulative_tokens[leaf] + n_tokens / 2 <= budgets[leaf]:
            expected.append((row.doc_id, row.epoch, n_tokens))
        cumulative_tokens[leaf] += n_tokens
    assert to_multiset(
        (row.document.doc_id, row.epoch, row.n_tokens) for row in sampled_rows
    ) == to_multiset(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    books_tokens = sum(row.n_tokens for row in sampled_rows if row.domain == "books")
    assert books_tokens == pytest.approx(0.4 * 90_001, rel=0.005)


def test_sample_depends_on_seed_but_not_row_order(spark):
    docs_df = documents(spark, ((n, "a b") for n in range(200)))
    recipe = Recipe(corpus_share=0.5)

    def sample_doc_ids(df, mix_recipe):
        return to_multiset(
            mix_sources(df, mix_recipe, n_tokens=lit(7)).select("document.doc_id")
        )

    baseline = sample_doc_ids(docs_df, recipe)
    assert baseline.total() == 100
    assert baseline == sample_doc_ids(docs_df.orderBy(desc("doc_id")), recipe)
    assert baseline != sample_doc_ids(docs_df, replace(recipe, seed=1))


def test_two_full_epochs_include_each_non_blank_edge_case_twice(spark):
    sampled_df = mix_sources(documents(spark, EDGE_CASE_TEXTS), Recipe(corpus_share=2))
    non_blank_texts = [
        (doc_id, text) for doc_id, text in EDGE_CASE_TEXTS if (text or "").strip()
    ]
    assert to_multiset(sampled_df.select("document.*")) == to_multiset(
        documents(spark, non_blank_texts * 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), Recipe()).collect() == []


@pytest.mark.parametrize("weights", [{"language": {"en": 1}}, {"lang": {"en": -1}}])
def test_recipe_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights=weights)
