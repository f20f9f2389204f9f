"""Sample a training data mix with target weights for domains, languages and sources.

The token budget is allocated top-down over a tree of domain, language and source. Siblings split
their parent's budget by weight. A node's shortfall is redistributed to its siblings, and only
their combined shortfall is redistributed to the parent's siblings. Each leaf then samples its
documents in seeded epochs until its budget is exhausted.

Only built-in DataFrame functions are used, and document text is not shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from examtally.folders import materialize
from examtally.functions.rules import all_of
from examtally.llm.spans import text_or_empty
from examtally.operators.skew import salted_join

LEVELS = ("domain", "lang", "source")

# Weights are stored as integer millionths so that budgets are exact and sum to the total.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class Recipe:
    """Sampling configuration for a training mix.

    ``domains`` maps each source to its domain; unlisted sources use ``default_domain``.
    ``weights`` maps each of the levels ``domain``, ``lang`` and ``source`` to the weight of each
    name relative to its siblings. Unlisted names have weight 1, and weight 0 excludes a name.
    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens. No
    document is sampled more than ``max_epochs`` times, even if that leaves budget unused.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if unknown_levels := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights are given for unknown levels: {sorted(unknown_levels)}"
            )
        if any(
            weight < 0
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ):
            raise ValueError("weights must not be negative")


def count_words(text_col: str = "text") -> Column:
    """Count the words in a text column, as a proxy for tokens when no token count is stored."""
    return regexp_count(text_or_empty(text_col), lit(r"[^\x20\x09-\x0D]+"))


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str | int], default: str | int
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _weight(level: str, recipe: Recipe) -> Column:
    level_weights = recipe.weights.get(level, {})
    scaled_weights = {
        name: round(weight * _WEIGHT_SCALE) for name, weight in level_weights.items()
    }
    return _lookup_or_default(col(level), scaled_weights, _WEIGHT_SCALE).cast(
        "decimal(18, 0)"
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _allocate_sibling_budgets(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capping each node at its ``supply``.

    Nodes are ordered by supply per unit of weight. A node is capped if its share of the budget left
    by the preceding nodes reaches its supply. Uncapped nodes split the remainder in whole tokens.
    """
    budget = col("budget")
    supply = col("supply")
    weight = col("weight")
    sibling_window = Window.partitionBy(*path[:-1]).orderBy(supply / weight, path[-1])
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = budget - F.sum(supply).over(running_window) + supply
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged = nodes.withColumn(
        "is_short", supply * remaining_weight <= remaining_budget * weight
    )

    is_capped = col("is_short")
    remainder = budget - F.sum(when(is_capped, supply).otherwise(0)).over(full_window)
    uncapped_weight = F.sum(when(~is_capped, weight))
    cumulative = uncapped_weight.over(running_window)
    total = uncapped_weight.over(full_window)
    share = _integer_divide(remainder * cumulative, total) - _integer_divide(
        remainder * (cumulative - weight), total
    )
    return flagged.withColumn(
        "budget", when(is_capped, supply).otherwise(least(share, supply))
    )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` to a materialized table of ``domain``, ``lang``, ``source`` and ``tokens``.

    Leaves with no tokens, or with weight 0 at any level, are excluded.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    is_eligible = all_of(_weight(level, recipe) > 0 for level in LEVELS) & (
        col("tokens") > 0
    )
    supply = (F.sum("tokens") * recipe.max_epochs).alias("supply")

    def allocate_level(path: Sequence[str]) -> DataFrame:
        nodes = leaves.filter(is_eligible).groupBy(*path).agg(supply)
        if parent_path := list(path[:-1]):
            with_parent_budget = nodes.join(allocate_level(parent_path), parent_path)
        else:
            with_parent_budget = nodes.withColumn(
                "budget", lit(total_budget).cast("long")
            )
        weighted = with_parent_budget.withColumn("weight", _weight(path[-1], recipe))
        return _allocate_sibling_budgets(weighted, path).select(*path, "budget")

    return leaves.join(allocate_level(LEVELS), list(LEVELS))


def _shuffle_key(seed: int) -> Column:
    """Return the seeded sort key that orders documents in their leaf's final, partial epoch."""
    return xxhash64(lit(seed), "full_epochs", "identity")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find, per leaf, the ``order_col`` value at which the remaining budget ``rest`` is exhausted.

    The result includes that value's token count as ``size`` and the budget left for it as ``rest``.
    """
    sizes = df.groupBy(*LEVELS, "rest", order_col).agg(F.sum("n_tokens").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy(*LEVELS).orderBy(order_col))
    remaining = sizes.withColumn("rest", col("rest") - cumulative_size + col("size"))
    return remaining.filter((col("rest") >= 0) & (col("rest") < col("size")))


def _plan_epochs(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's ``budget``, ``full_epochs`` and partial-epoch cutoff key ``last_turn``.

    A leaf of n documents is split into about sqrt(n) slices by shuffle key. Cumulative sums locate
    the slice where the budget ends, and only that slice is sorted, so no task sorts a whole source.
    """
    aggregations = F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    leaves = materialize(sizes.groupBy(*LEVELS).agg(*aggregations), "leaves")
    plans = allocate_budgets(leaves, recipe).select(
        *LEVELS,
        "budget",
        _integer_divide(col("budget"), col("tokens")).cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("rest"),
        (63 - log2("documents") / 2).cast("int").alias("slice_bits"),
    )
    plans = materialize(plans, "budgets")

    keyed_sizes = salted_join(sizes, plans, LEVELS, spread_by=["identity"])
    keyed_sizes = keyed_sizes.withColumn("turn", _shuffle_key(recipe.seed)).withColumn(
        "slice", call_function("shiftright", col("turn"), col("slice_bits"))
    )
    cutoff_slices = materialize(
        _find_budget_cutoff(keyed_sizes, "slice").drop("size"), "last-slices"
    )
    cutoff_keys = _find_budget_cutoff(
        keyed_sizes.drop("rest").join(cutoff_slices, [*LEVELS, "slice"]), "turn"
    )
    cutoffs = cutoff_keys.select(
        *LEVELS,
        col("turn").alias("last_turn"),
        (2 * col("rest") >= col("size")).alias("takes_last"),
    )
    epoch_plans = plans.select(*LEVELS, "budget", "full_epochs").join(
        cutoffs, list(LEVELS)
    )
    return materialize(epoch_plans, "prefixes")


def mix_sources(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled occurrence.

    The input row is nested in a ``document`` struct to avoid name collisions with the other columns:
    ``domain``, ``lang``, ``source``, ``epoch`` (zero-based), ``n_tokens`` and ``leaf_budget``. Tokens
    are counted as words unless ``n_tokens`` is given. Documents are never split, and each leaf takes
    the prefix of its epochs whose size is closest to its budget; ties favor the longer prefix.

    A null language or source is treated as "". Documents with no tokens, such as null texts, are
    never sampled. Ids may be null or duplicated, and rows with the same id and text are sampled
    together. The sample depends on the seed, not on row order. Long text is not truncated, so a
    single document may push a leaf over its budget. Empty input returns no rows.
    """
    source = text_or_empty("source")
    token_count = count_words() if n_tokens is None else n_tokens
    keyed_docs = docs.select(
        struct("*").alias("document"),
        _lookup_or_default(source, recipe.domains, recipe.default_domain).alias(
            "domain"
        ),
        text_or_empty("lang").alias("lang"),
        source.alias("source"),
        token_count.cast("long").alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )
    has_tokens = col("n_tokens") > 0
    sizes = materialize(keyed_docs.drop("document"), "sizes").filter(has_tokens)
    epoch_plans = _plan_epochs(sizes, recipe)
    planned = salted_join(
        keyed_docs, epoch_plans, LEVELS, spread_by=["identity"], profile=sizes
    )

    sort_key = _shuffle_key(recipe.seed)
    cutoff_key = col("last_turn")
    in_partial_epoch = (sort_key < cutoff_key) | (
        (sort_key == cutoff_key) & col("takes_last")
    )
    n_epochs = col("full_epochs") + in_partial_epoch.cast("int")
    if n_tokens is None:
        planned = planned.withColumn(
            "n_tokens", when(n_epochs > 0, count_words("document.text"))
        )
    epoch = explode(when(has_tokens & (n_epochs > 0), sequence(lit(0), n_epochs - 1)))
    return planned.select(
        "document",
        *LEVELS,
        epoch.alias("epoch"),
        "n_tokens",
        col("budget").alias("leaf_budget"),
    )
