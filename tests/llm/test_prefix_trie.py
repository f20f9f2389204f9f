"""Test the prefix trie against a reference built from tuples of turns. All chats are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import size, split

from examtally.llm import prefix_trie as module
from examtally.llm.id_lists import digest_ids
from examtally.llm.prefix_trie import build_prefix_trie, with_turn_texts
from examtally.llm.queries import describe_trie
from tests.llm.corpus import to_multiset, generate_text, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie(chats: dict) -> list[tuple]:
    """Return each distinct prefix's metrics and a digest of the conversation IDs ending there."""
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    n_children, n_leaves, saved_tokens = (defaultdict(int) for _ in range(3))
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        n_leaves[node] += not n_children[node]
        if node:
            saved_tokens[node] += (len(conv_ids_by_node[node]) - 1) * len(node[-1][1])
            n_children[node[:-1]] += 1
            n_leaves[node[:-1]] += n_leaves[node]
            saved_tokens[node[:-1]] += saved_tokens[node]

    def min_conv_id(node):
        return min(set(conv_ids_by_node[node]) - {None}, default=None)

    def digest_terminal_ids(node):
        ids = sorted(
            conv_id
            for conv_id in set(conv_ids_by_node[node]) - {None}
            if len(chats[conv_id]) == len(node)
        )
        return sha256(",".join(map(str, ids)))

    return [
        (
            min_conv_id(node),
            len(node),
            min_conv_id(node[:-1]) if node else None,
            len(conv_ids_by_node[node]),
        )
        + (
            n_children[node],
            n_leaves[node],
            saved_tokens[node],
            digest_terminal_ids(node),
        )
        for node in conv_ids_by_node
    ]


def make_turns_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, TURN_SCHEMA).coalesce(3))


def make_chats_df(spark, chats: dict):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows)


def random_chats(n_chats: int) -> dict:
    rng = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "héllo 😀")]
    chats = {
        n: rng.choices(turns, [6, 1, 1], k=rng.randint(1, 14)) for n in range(n_chats)
    }
    return chats | {
        n_chats + n: [("system", generate_text(1, 9))] * 11 for n in range(n_chats // 2)
    }


def test_small_trie_matches_hand_computed_values(spark):
    question = ("user", "Ready?")
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    chats = {7: [question], 8: [question, yes], 9: [question, no], 10: [question, yes]}
    trie = build_prefix_trie(
        make_chats_df(spark, chats), spark.range(5, 8, 2).toDF("conv_id")
    )
    assert to_multiset(trie.nodes.select(*METRIC_COLUMNS)) == to_multiset(
        [
            (5, 0, None, 5, 1, 2, 21),
            (7, 1, 5, 4, 2, 2, 21),
            (8, 2, 7, 2, 0, 1, 3),
            (9, 2, 7, 1, 0, 1, 0),
        ]
    )
    ends_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop("node")
    expected = [(5, 0, 0, 0), (7, 6, 0, 1), (8, 9, 6, 2), (9, 8, 6, 2), (10, 9, 9, 2)]
    assert to_multiset(ends_df) == to_multiset(expected)


@pytest.mark.parametrize("block_turns, segment", [(1, 4096), (3, 2), (20, 1)])
def test_trie_is_independent_of_block_and_segment_size(spark, block_turns, segment):
    chats = random_chats(120)
    trie = build_prefix_trie(
        make_chats_df(spark, chats), block_turns=block_turns, segment=segment
    )
    assert to_multiset(trie.nodes.select(*METRIC_COLUMNS)) == to_multiset(
        row[:-1] for row in reference_trie(chats)
    )


def test_handles_edge_case_rows_and_many_duplicates(spark, as_if_large):
    long_text = generate_text(5, 50_000)
    edge_case_rows = [
        (-4, 1, "user", long_text),
        (-4, None, None, None),
        (500, 9, "user", long_text),
        (500, -9, "", ""),
        (500, 9, "user", long_text),
        (501, 0, "1:a", "b"),
        (502, 0, "1", "a:b"),
        (None, 0, "user", "hi"),
        (None, 1, "user", "only here"),
    ]
    chats = random_chats(60)
    turns_df = make_chats_df(spark, chats).union(make_turns_df(spark, edge_case_rows))
    chats |= {
        -4: [("", ""), ("user", long_text)],
        500: [("", ""), ("user", long_text), ("user", long_text)],
        501: [("1:a", "b")],
        502: [("1", "a:b")],
        None: [("user", "hi"), ("user", "only here")],
    }
    assert to_multiset(describe_trie(turns_df)) == to_multiset(reference_trie(chats))


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counter(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c"),
        (2, 5, "user", "c"),
        (2, 5, "user", "a b"),
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), count_tokens=lambda text: size(split(text, " "))
    )
    root = trie.nodes.filter("depth = 0").first()
    assert (root.parent, root.n_leaves, root.saved_tokens) == (None, 1, 3)


def test_conversations_can_be_reconstructed_from_trie(spark):
    chats = random_chats(30) | {None: [("user", "no id"), ("assistant", "still kept")]}
    turns_df = make_chats_df(spark, chats)
    trie = build_prefix_trie(turns_df)
    nodes = {row.node: row for row in with_turn_texts(trie.nodes, turns_df).collect()}

    def reconstruct_turns(row) -> list[tuple]:
        return (
            [*reconstruct_turns(nodes[row.parent]), (row.role, row.text)]
            if row.parent
            else []
        )

    assert {
        end.conv_id: reconstruct_turns(nodes[end.node]) for end in trie.ends.collect()
    } == chats
    saved_tokens = max(row.saved_tokens for row in nodes.values())
    total_tokens = sum(len(text) for chat in chats.values() for _, text in chat)
    assert (
        sum(len(row.text or "") for row in nodes.values())
        == total_tokens - saved_tokens
    )


def test_only_blocks_with_siblings_are_refined(spark, monkeypatch):
    def spy_refine(groups, metrics, refine=module._refine):
        calls.append(to_multiset(groups.select("first_depth", "diverges")))
        return refine(groups, metrics)

    calls = []
    prefix = [("user", str(n)) for n in range(9)]
    monkeypatch.setattr(module, "_refine", spy_refine)
    build_prefix_trie(
        make_chats_df(spark, {1: [*prefix, ("user", "x")], 2: prefix * 2})
    )
    non_diverging = [(depth, False) for depth in (0, 1, 5, 13, 17)]
    assert calls[0] == to_multiset([*non_diverging, (9, True), (9, True)])


def test_empty_input_has_no_nodes_and_zero_block_size_raises(spark):
    assert describe_trie(make_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        build_prefix_trie(make_turns_df(spark, []), block_turns=0)


def test_digest_ids_uses_numeric_order_across_ranges(spark):
    ids = [*range(-40, 300, 3), 2**62]
    rows = [("a", id_) for id_ in ids] + [
        ("a", None),
        ("a", 2),
        ("b", 10),
        ("b", 9),
        ("c", None),
    ]
    digests = digest_ids(
        spark.createDataFrame(rows, "name string, id long"), "name", "id", 4
    )
    assert dict(digests.collect()) == {
        "a": sha256(",".join(map(str, ids))),
        "b": sha256("9,10"),
    }
