"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import bag, collect_dicts, create_df
from tieout.llm import prefix_trie
from tieout.llm.prefix_trie import build_trie, with_ending_digests
from tieout.llm.queries import shared_prefixes

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def build_reference_trie(conversations):
    """Build a trie turn by turn from ``{conv_id: [(role, text), ...]}`` and return the expected node rows."""
    node_ids = {}
    node_attrs = [(None, 0, "")]
    conv_ids = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if (node, turn) not in node_ids:
                node_ids[node, turn] = len(node_attrs)
                node_attrs.append((node, depth, turn[1]))
            node = node_ids[node, turn]
            conv_ids[node].append(conv_id)
        terminal_conv_ids[node].append(str(conv_id))
    rows = Counter()
    n_children = Counter()
    n_leaves = Counter()
    saved_tokens = Counter()
    for node in sorted(conv_ids, reverse=True):
        parent, depth, text = node_attrs[node]
        n_leaves[node] += not n_children[node]
        saved_tokens[node] += (len(conv_ids[node]) - 1) * len(text)
        metrics = (
            len(conv_ids[node]),
            n_children[node],
            n_leaves[node],
            saved_tokens[node],
        )
        digest = hashlib.sha256(",".join(terminal_conv_ids[node]).encode()).hexdigest()
        rows[
            conv_ids[node][0],
            depth,
            conv_ids[parent][0] if node else None,
            *metrics,
            digest,
        ] += 1
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    return rows


def frames(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, TURNS_SCHEMA), create_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )


@pytest.mark.parametrize("shard_turns", [1, 17, 10**6])
def test_trie_matches_reference_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é😀"),
        ("use", "rhi"),
        ("user", ""),
    ]
    conversations = {
        conv_id: rng.choices(turn_pool, [9, 3, 1, 1, 1], k=rng.randrange(8))
        for conv_id in rng.sample(range(-50, 2000), 400)
    }
    trie = build_trie(*frames(spark, conversations), shard_turns=shard_turns)
    assert bag(with_ending_digests(trie).select(*NODE_COLUMNS)) == build_reference_trie(
        conversations
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    common_turns = [("user", "hello"), ("assistant", "welcome")]
    conversations = {
        i: common_turns if i % 2 else [common_turns[0], ("user", str(i))]
        for i in range(1200)
    }
    trie = build_trie(*frames(spark, conversations), shard_turns=90)
    assert max(len(row["ended"]) for row in collect_dicts(trie.endings)) == 30
    assert bag(with_ending_digests(trie).select(*NODE_COLUMNS)) == build_reference_trie(
        conversations
    )


def test_long_conversations_and_texts_are_compared_without_truncation(spark):
    turns = [("user", str(i % 7)) for i in range(3000)]
    text = "x" * 2_000_000
    conversations = {
        1: turns,
        2: turns[:256],
        3: turns[:257],
        4: [*turns[:2999], ("user", "other")],
        5: turns,
    }
    conversations |= {
        6: [("user", text + "a")],
        7: [("user", text + "b")],
        8: [("user", text + "a")],
    }
    conversations |= {
        conv_id: [("user", "filler")] * 300 for conv_id in range(10, 1000)
    }
    assert bag(
        shared_prefixes(*frames(spark, conversations)).select(*NODE_COLUMNS)
    ) == build_reference_trie(conversations)


def test_chunked_sort_finds_same_nodes_as_single_matrix(monkeypatch):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 12, 300)
    turn_ids = rng.integers(1, 3, lengths.sum())

    def compute_nodes():
        sorted_indices, is_node_start = prefix_trie._sort_into_nodes(turn_ids, lengths)
        return [
            sorted(node)
            for node in np.split(
                sorted_indices, np.flatnonzero(is_node_start[sorted_indices])
            )
        ]

    expected = compute_nodes()
    monkeypatch.setattr(prefix_trie, "_PANEL_CELLS", 500)
    assert compute_nodes() == expected


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "b"),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "user", "again")] * 2
    turns = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "step", "path", "shard", "depth"
    )
    shared_turns = [("", ""), ("user", "b")]
    expected = build_reference_trie(
        {1: shared_turns, 2: shared_turns, 3: [("user", "again")] * 2}
    )
    assert bag(shared_prefixes(turns).select(*NODE_COLUMNS)) == expected
    assert shared_prefixes(turns.limit(0)).count() == 0


def test_breaks_turn_ties_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "a b c"),
        (1, 0, "user", "d e"),
        (2, 7, "user", "d e"),
        (2, 7, "user", "a b c"),
    ]
    turns = create_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "size(split(text, ' ')) AS n_words"
    )
    nodes = build_trie(turns, n_tokens=turns.n_words).nodes
    assert bag(nodes.select("conv_id", "n_convs")) == {(1, 2): 3}
    assert nodes.filter("depth = 0").first().saved_tokens == 5
