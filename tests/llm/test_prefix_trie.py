"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm import prefix_trie
from broadsheet.llm.radix_tree import RadixTree
from broadsheet.llm.tables import CORPUS_TABLES
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_extra_columns,
    split_words,
)

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"\xff", b"long stretch"]), max_size=6
        ).map(b"".join)
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    def collect_items(node, parent_depth, child_items):
        assert node.depth > parent_depth and (
            parent_depth < 0 or node.value is not None or len(child_items) > 1
        )
        node_items = (
            [] if node.value is None else [(node.key[: node.depth], node.value)]
        )
        return node_items + [pair for pairs in child_items for pair in pairs]

    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    assert tree.fold(collect_items) == sorted(
        {key: i for i, key in enumerate(keys)}.items()
    )


def test_node_uses_smallest_layout_that_fits_children():
    tree = RadixTree()
    insert_order = random.Random(1).sample(range(256), 256)
    for count, byte in enumerate(insert_order, 1):
        tree.insert(bytes([byte]), byte)
        children = tree.root.children
        assert children.capacity == min(
            size for size in (4, 16, 48, 256) if size >= count
        )
        assert [child.value for _, child in children.items()] == sorted(
            insert_order[:count]
        )
        assert [value for value in range(256) if children.get(value)] == sorted(
            insert_order[:count]
        )


def group_ordered_turns(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Return each conversation's (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent_conv_id: int | None
    ) -> tuple[int, int]:
        ids_by_next_turn = defaultdict(list)
        for conv_id in conv_ids:
            ids_by_next_turn[tuple(conversations[conv_id][depth : depth + 1])].append(
                conv_id
            )
        ends_sha256 = hashlib.sha256(
            ",".join(map(str, ids_by_next_turn.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_conv_ids, depth + 1, conv_ids[0])
            for child_conv_ids in ids_by_next_turn.values()
        ]
        n_words = (
            len(split_words(conversations[conv_ids[0]][depth - 1][1])) if depth else 0
        )
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_tokens = sum(n for _, n in child_stats) + (len(conv_ids) - 1) * n_words
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent_conv_id,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
        return n_leaves, saved_tokens

    if conversations:
        visit(sorted(conversations), 0, None)
    return nodes


def make_edge_case_turns() -> list[tuple]:
    """Build turns covering a shared first turn, duplicates, prefixes of other conversations, ties, nulls and very long inputs."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "hello there", generate_text(1, 20_000)]
    rows = [
        (None, 0, "user", "lost"),
        *((77, turn, "user", f"step {turn % 3}") for turn in range(300)),
    ]
    rows += [
        (conv_id, turn, "user", f"step {turn % 3 * (turn < 230)}")
        for conv_id in (73, 79)
        for turn in range(250)
    ]
    for conv_id in range(-30, 200, 2):
        rows += [(conv_id, -1, "system", "be brief")] * (conv_id % 3 > 0)
        for turn in range(rng.randrange(4) if conv_id % 5 else 0):
            message = (rng.choice(["user", "assistant", None, ""]), rng.choice(texts))
            rows += [
                (conv_id, rng.choice([turn, turn, 0, None]), *message)
            ] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def make_conversations_df(spark, rows: list[tuple]):
    return with_extra_columns(feed.make_df(spark, CORPUS_TABLES["conversations"], rows))


def collect_trie_nodes(trie: prefix_trie.Trie) -> list[tuple]:
    nodes_df = trie.nodes.join(
        prefix_trie.compute_ending_digests(trie.endings), "node_id", "left"
    )
    return sorted_rows(
        nodes_df.fillna(hashlib.sha256().hexdigest(), "ends_sha256").select(COLUMNS)
    )


@pytest.mark.parametrize(
    ("block_turns", "stretch_turns"),
    [(1, 999), (9, 999), (999, 999), (9, 1), (999, 2), (5, 100)],
)
def test_trie_matches_reference_regardless_of_partitioning(
    spark, block_turns, stretch_turns
):
    rows = make_edge_case_turns()
    extra_ids_df = feed.make_df(
        spark, "conv_id long", [(-99,), (5,), (5,), (77,), (None,)]
    )
    trie = prefix_trie.build_trie(
        make_conversations_df(spark, rows), extra_ids_df, block_turns, stretch_turns
    )
    assert collect_trie_nodes(trie) == sorted_rows(
        reference_trie({-99: [], 5: []} | group_ordered_turns(rows))
    )
    ending_counts_df = trie.endings.groupBy("node_id").count()
    assert sorted_rows(
        trie.nodes.filter("n_ends > 0").select("node_id", "n_ends")
    ) == sorted_rows(ending_counts_df)


def test_role_and_text_boundary_is_unambiguous(spark):
    rows = [
        (1, 0, "ab", "c"),
        (2, 0, "a", "bc"),
        (3, 0, None, "abc"),
        (4, 5, "", "abc"),
    ]
    assert collect_trie_nodes(
        prefix_trie.build_trie(make_conversations_df(spark, rows))
    ) == sorted_rows(reference_trie(group_ordered_turns(rows)))


def test_ending_digest_hashes_ids_in_order_for_skewed_node(spark):
    endings_df = spark.range(-20_000, 30_000).select(
        (F.col("id") * 7).alias("conv_id"), F.lit(b"node").alias("node_id")
    )
    serialized_ids = ",".join(map(str, range(-140_000, 210_000, 7)))
    actual = collect_rows(prefix_trie.compute_ending_digests(endings_df.repartition(5)))
    assert actual == [(b"node", hashlib.sha256(serialized_ids.encode()).hexdigest())]


def test_empty_input(spark):
    assert (
        collect_trie_nodes(prefix_trie.build_trie(make_conversations_df(spark, [])))
        == []
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_turns()], ids=["turnless", "odd"])
def test_shared_prefix_stats_match_brute_force(spark, rows):
    conversations = {-99: []} | group_ordered_turns(rows)

    def expected_stats(conv_id: int, turns: list[tuple]) -> tuple:
        prefix_length = max(
            (
                len(commonprefix([turns, conversations[other_id]]))
                for other_id in conversations
                if other_id < conv_id
            ),
            default=0,
        )
        ids_with_prefix = [
            other_id
            for other_id in conversations
            if conversations[other_id][: len(turns)] == turns
        ]
        is_maximal = min(ids_with_prefix) == conv_id and all(
            conversations[other_id] == turns for other_id in ids_with_prefix
        )
        return (
            conv_id,
            len(turns),
            prefix_length,
            sum(len(split_words(text)) for _, text in turns[prefix_length:]),
            is_maximal,
        )

    trie = prefix_trie.build_trie(
        make_conversations_df(spark, rows),
        feed.make_df(spark, "conv_id long", [(-99,)]),
    )
    assert sorted_rows(prefix_trie.compute_shared_prefix_stats(trie)) == sorted_rows(
        [expected_stats(*item) for item in conversations.items()]
    )
