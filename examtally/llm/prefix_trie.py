"""Build a prefix trie of conversations and count the tokens saved by deduplicating prefixes.

Conversations are split into blocks of a few turns and grouped by the cumulative digest of their
blocks. A block without siblings is a non-branching path in the trie, so all its turns have the same
members as the block. Turns are grouped individually only where sibling blocks diverge.

A digest is the XOR of the 120-bit hashes of each turn and its depth. This allows one conversation's
blocks to be hashed across many tasks, and keeps the number of jobs independent of depth.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from examtally.folders import materialize
from examtally.llm.spans import text_or_empty
from examtally.operators.skew import salted_join

BLOCK_TURNS = 4

# Maximum number of turn numbers, or blocks, of one conversation that a single task processes.
SEGMENT_SIZE = 4096

_DIGEST_FIELDS = ("high", "low")
_HEX_DIGITS = 15
_BLOCK_COLUMNS = ["block_end", "parent", "first_depth", "tokens_before", "turns"]
_NODE_COLUMNS = ["node", "parent", "depth", "n_tokens", "tokens_before"]

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix and its members are the conversations with it.

    ``nodes`` holds the ``node`` and ``parent`` digests, the ``depth``, the smallest member
    ``conv_id`` (whose turn at that depth is the node's last turn) and the parent's
    ``parent_conv_id``. It also has the member count ``n_convs``, ``n_children`` and the last turn's
    ``n_tokens``. ``n_leaves`` and ``saved_tokens``, the tokens of all members but one, are summed
    over the node's subtree.

    ``ends`` holds the terminal ``node`` of each ``conv_id``, with its ``n_tokens`` and
    ``shared_tokens``, the token count of the prefix it shares with a smaller id.
    """

    nodes: DataFrame
    ends: DataFrame


def _add_prior_segment_totals(
    df: DataFrame, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add an ``earlier`` struct with totals over the conversation's preceding segments, if any."""
    window = Window.partitionBy("conv_id").orderBy("segment")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    keys = ["conv_id", "segment"]
    segment_totals = df.groupBy(*keys).agg(
        *(agg(name).alias(name) for name, agg in aggregates.items())
    )
    prior_totals = struct(
        *(agg(name).over(window).alias(name) for name, agg in aggregates.items())
    )
    offsets = segment_totals.select(
        *keys, when(count("*").over(window) > 0, prior_totals).alias("earlier")
    )
    offsets = materialize(offsets.filter(isnotnull("earlier")), "segments")
    return salted_join(df, offsets, keys, "left", spread_by=df.columns, null_safe=True)


def number_turns(
    turns: DataFrame, tiebreakers: Sequence[str], segment: int = SEGMENT_SIZE
) -> DataFrame:
    """Add a 1-based ``depth``, ordered by ``turn`` (nulls first) and then by ``tiebreakers``."""
    segmented = turns.withColumns(
        {"segment": expr(f"turn div {segment}"), "depth": lit(1)}
    )
    window = Window.partitionBy("conv_id", "segment").orderBy("turn", *tiebreakers)
    depth = row_number().over(window) + coalesce("earlier.depth", lit(0))
    return _add_prior_segment_totals(segmented, {"depth": F.sum}).select(
        *turns.columns, depth.alias("depth")
    )


def _build_digest(field_fn: Callable[[str], Column]) -> Column:
    return struct(*(field_fn(name).alias(name) for name in _DIGEST_FIELDS))


def _extend_digest(digest: Column, turn: Column) -> Column:
    return _build_digest(lambda name: digest[name].bitwiseXOR(turn[name]))


def _content_hash() -> Column:
    role = text_or_empty("role")
    return unhex(sha2(concat_ws(":", length(role), role, text_or_empty()), 256))


def _hash_turns(
    turns: DataFrame, conv_ids: DataFrame, n_tokens: Column, segment: int
) -> DataFrame:
    """Hash each turn and add a depth-0 root per conversation. This is the only pass over texts."""
    content_columns = _content_hash().alias("content"), n_tokens.cast("bigint").alias(
        "n_tokens"
    )
    numbered = number_turns(
        turns.select("conv_id", "turn", *content_columns), ["content"], segment
    )
    with_roots = numbered.unionByName(conv_ids, allowMissingColumns=True)
    turn_hash = sha2(concat_ws(":", "depth", F.hex("content")), 256)
    halves = (
        conv(substring(turn_hash, 1 + _HEX_DIGITS * i, _HEX_DIGITS), 16, 10).cast(
            "bigint"
        )
        for i in range(len(_DIGEST_FIELDS))
    )
    return with_roots.fillna(0, ["depth", "n_tokens"]).select(
        "conv_id",
        "depth",
        "n_tokens",
        *(half.alias(name) for half, name in zip(halves, _DIGEST_FIELDS)),
    )


def _split_into_blocks(hashed: DataFrame, block_turns: int, segment: int) -> DataFrame:
    """Split conversations into blocks, with the prefix digest before and after each block."""
    aggregates = {**dict.fromkeys(_DIGEST_FIELDS, bit_xor), "n_tokens": F.sum}
    assigned = hashed.withColumn(
        "block", expr(f"(depth + {block_turns - 1}) div {block_turns}")
    )
    assigned = assigned.withColumn("segment", expr(f"block div {segment}"))
    blocks = assigned.repartition("conv_id", "segment").groupBy(
        "conv_id", "segment", "block"
    )
    blocks = blocks.agg(
        F.min("depth").alias("first_depth"),
        sort_array(collect_list(struct("depth", *aggregates))).alias("turns"),
        *(agg(name).alias(name) for name, agg in aggregates.items()),
    )
    window = Window.partitionBy("conv_id", "segment").orderBy("block")
    running_totals = struct(
        *(agg(name).over(window).alias(name) for name, agg in aggregates.items())
    )
    blocks = materialize(blocks.withColumn("running", running_totals), "blocks")

    def get_prior_total(name: str) -> Column:
        return coalesce(col("earlier")[name], lit(0))

    block_end = _extend_digest(col("running"), _build_digest(get_prior_total))
    return _add_prior_segment_totals(blocks, aggregates).withColumns(
        {
            "block_end": block_end,
            "parent": _extend_digest(block_end, _build_digest(col)),
            "tokens_before": get_prior_total("n_tokens")
            + col("running.n_tokens")
            - col("n_tokens"),
        }
    )


def _group_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks, aggregate their members and set ``diverges`` on those with siblings."""
    member_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    groups = materialize(
        blocks.groupBy(*_BLOCK_COLUMNS).agg(*member_aggs), "block-groups"
    )
    branch_points = (
        groups.groupBy("parent")
        .agg((count("*") > 1).alias("diverges"))
        .filter("diverges")
    )
    branch_points = materialize(branch_points, "forks")
    flagged = salted_join(
        groups, branch_points, ["parent"], "left", spread_by=["block_end"]
    )
    return flagged.fillna({"diverges": False})


def _refine(groups: DataFrame, measures: Mapping[str, Aggregate]) -> DataFrame:
    """Explode blocks into one node per turn, merging the common prefixes of sibling blocks."""
    position, turn = col("at"), col("turn")
    prior_turns = F.slice("turns", 1, position)
    parent = aggregate(prior_turns, col("parent"), _extend_digest)
    tokens_before = aggregate(
        prior_turns["n_tokens"], col("tokens_before"), lambda acc, x: acc + x
    )
    exploded = groups.select("*", posexplode("turns").alias("at", "turn")).select(
        _extend_digest(parent, turn).alias("node"),
        parent.alias("parent"),
        turn["depth"].alias("depth"),
        turn["n_tokens"].alias("n_tokens"),
        tokens_before.alias("tokens_before"),
        *measures,
        "diverges",
    )
    agg_columns = (agg(name).alias(name) for name, agg in measures.items())
    merged = exploded.filter("diverges").groupBy(*_NODE_COLUMNS).agg(*agg_columns)
    return merged.unionByName(exploded.filter("NOT diverges").drop("diverges"))


def _count_children(nodes: DataFrame) -> DataFrame:
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return nodes.join(child_counts, "node", "left").fillna({"n_children": 0})


def _summarize_terminal_nodes(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each conversation's terminal node with its token and leaf counts.

    Each node is attributed to its smallest member, so subtree totals become sums over members.
    """
    block_counts = blocks.select(
        "conv_id", "n_tokens", col("n_tokens").alias("shared_tokens"), *_DIGEST_FIELDS
    ).withColumn("n_leaves", lit(0))
    node_counts = nodes.select(
        "conv_id",
        (-col("n_tokens")).alias("shared_tokens"),
        (col("n_children") == 0).cast("int").alias("n_leaves"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_tokens", "shared_tokens", "n_leaves")
    )
    combined = block_counts.unionByName(node_counts, allowMissingColumns=True)
    return combined.groupBy("conv_id").agg(_build_digest(bit_xor).alias("node"), *sums)


def _sum_subtrees(blocks: DataFrame, groups: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the subtree leaf count and saved tokens of every node with multiple members."""
    measures = {
        "n_convs": F.sum,
        "n_leaves": F.sum,
        "shared_tokens": F.sum,
        "least_shared": F.min,
    }
    conv_totals = ends.select("conv_id", "n_leaves", "shared_tokens")
    members = blocks.select("conv_id", "block_end")
    members = salted_join(
        members, conv_totals, ["conv_id"], spread_by=["block_end"], null_safe=True
    )
    members = members.withColumns(
        {"n_convs": lit(1), "least_shared": col("shared_tokens")}
    )
    block_totals = members.groupBy("block_end").agg(
        *(agg(name).alias(name) for name, agg in measures.items())
    )
    nodes = _refine(groups.drop("n_convs").join(block_totals, "block_end"), measures)

    # The smallest member has the fewest shared tokens. Tokens that the other members share above
    # this node do not count towards its savings.
    shared_by_others = col("shared_tokens") - col("least_shared")
    saved_tokens = shared_by_others - (col("n_convs") - 1) * col("tokens_before")
    return nodes.filter(col("n_convs") > 1).select(
        "node", "n_leaves", saved_tokens.alias("saved_tokens")
    )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    *,
    count_tokens: Callable[[Column], Column] = length,
    block_turns: int = BLOCK_TURNS,
    segment: int = SEGMENT_SIZE,
) -> PrefixTrie:
    """Build the trie from a table with ``conv_id``, an integer ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations. One without turns ends at the root, which has
    depth 0 and no text. ``count_tokens`` returns the length of a text, in code points by default.
    Neither ``block_turns`` nor ``segment`` affects the result.

    Texts are never truncated, and a null role or text is treated as empty. Null turn numbers sort
    first, ties are broken by content hash, and a duplicate row counts as an additional turn. Rows
    with a null id form one conversation, which sorts last. With no conversations, the trie is empty
    and has no root. Other columns are ignored.
    """
    if min(block_turns, segment) < 1:
        raise ValueError("a block and a segment must hold at least one turn")
    all_ids = turns.select("conv_id")
    all_ids = all_ids if conv_ids is None else all_ids.union(conv_ids.select("conv_id"))
    hashed = _hash_turns(
        turns, all_ids.distinct(), count_tokens(text_or_empty()), segment
    )

    blocks = _split_into_blocks(hashed, block_turns, segment)
    groups = _group_blocks(blocks)
    nodes = _refine(groups, {"conv_id": F.min, "n_convs": F.sum})
    nodes = materialize(_count_children(nodes), "nodes")
    ends = materialize(_summarize_terminal_nodes(blocks, nodes), "ends")

    parents = nodes.filter(col("n_children") > 0).select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    with_parents = salted_join(nodes, parents, ["parent"], "left", spread_by=["node"])
    with_totals = with_parents.join(_sum_subtrees(blocks, groups, ends), "node", "left")
    trie_nodes = with_totals.fillna({"n_leaves": 1, "saved_tokens": 0}).select(
        "node",
        when(col("depth") > 0, col("parent")).alias("parent"),
        *("depth", "conv_id", "parent_conv_id"),
        *("n_convs", "n_children", "n_tokens", "n_leaves", "saved_tokens"),
    )
    return PrefixTrie(trie_nodes, ends.drop("n_leaves"))


def with_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, from the trie's input ``turns``.

    The result is the deduplicated training corpus, with each shared prefix stored once. Both
    columns are null at the root, and empty where the turn's value was null. Empty ``nodes``
    produce no rows.
    """
    text_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    hashed_turns = turns.select(
        "conv_id", "turn", *text_columns, _content_hash().alias("content")
    )
    join_key = struct("conv_id", "depth").alias("place")
    texts = number_turns(hashed_turns, ["content"]).select(join_key, "role", "text")
    return nodes.select("*", join_key).join(texts, "place", "left").drop("place")
