"""Test the double-array and sharded tries against dict-based references, using synthetic chats."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm.double_array import ABSENT, DoubleArrayTrie, TrieLevel
from nextread.llm.prefix_trie import build_trie, collect_turns, with_terminal_digests
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    CORPUS_SCHEMAS,
    with_extra_columns,
)
from tests.support import create_df, session_options

CHATS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def build_levels(sequences: list[list[int]]) -> list[TrieLevel]:
    depths = range(max(map(len, sequences), default=0))
    entries = (
        [(i, s[d]) for i, s in enumerate(sequences) if len(s) > d] for d in depths
    )
    return [TrieLevel(*np.array(level).T) for level in entries]


def reference_trie(chats: list[tuple[int, list]]) -> Counter:
    members = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_words = Counter()
    for conv_id, turns in sorted(chats):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    nodes = Counter()
    for prefix in sorted(members, key=len, reverse=True):
        word_count = len(prefix[-1][1].encode().split()) if prefix else 0
        leaf_counts[prefix] += not child_counts[prefix]
        saved_words[prefix] += (len(members[prefix]) - 1) * word_count
        terminal_ids = ",".join(
            str(conv_id) for conv_id, is_terminal in members[prefix] if is_terminal
        )
        node_key = (
            members[prefix][0][0],
            len(prefix),
            members[prefix[:-1]][0][0] if prefix else None,
        )
        stats = (
            len(members[prefix]),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_words[prefix],
        )
        nodes[
            *node_key,
            *stats,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
            word_count,
        ] += 1
        if prefix:
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_words[prefix[:-1]] += saved_words[prefix]
    return nodes


def collect_trie_nodes(trie) -> Counter:
    return Counter(map(tuple, with_terminal_digests(trie).collect()))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 1, 2, 70, 500]), max_size=5), max_size=60))
def test_prefixes_get_unique_slots_and_unknown_prefixes_are_absent(sequences):
    levels, slots = build_levels(sequences), {}
    trie = DoubleArrayTrie(len(sequences), levels)
    for depth, (level, nodes) in enumerate(
        zip(levels, trie.walk(len(sequences), levels)), 1
    ):
        for seq_index, node in zip(level.sequences, nodes):
            assert (
                slots.setdefault(tuple(sequences[seq_index][:depth]), node) == node > 0
            )
    assert len(set(slots.values())) == len(slots) == (trie.check != ABSENT).sum() - 1
    probes = [
        [*prefix, code, 0] for prefix in [(), *slots] for code in (0, 1, 3, 70, 9999)
    ]
    levels = build_levels(probes)
    for depth, (level, nodes) in enumerate(
        zip(levels, trie.walk(len(probes), levels)), 1
    ):
        expected = [
            slots.get(tuple(probes[i][:depth]), ABSENT) for i in level.sequences
        ]
        assert nodes.tolist() == expected


def test_high_fanout_nodes_with_sparse_codes_pack_without_collisions():
    sequences = (
        np.random.default_rng(0).integers(0, [5, 3000, 3000], (4000, 3)).tolist()
    )
    trie = DoubleArrayTrie(4000, build_levels(sequences))
    *_, leaf_nodes = trie.walk(4000, build_levels(sequences))
    assert leaf_nodes.min() > 0 and len(set(leaf_nodes)) == len(
        set(map(tuple, sequences))
    )
    assert len(trie.check) < 4 * (trie.check != ABSENT).sum()


@pytest.mark.parametrize(
    "shard_turns, options", [(1, {}), (37, NO_BROADCAST_CONF), (100_000, {})]
)
def test_sharded_trie_matches_reference_for_any_shard_size(spark, shard_turns, options):
    """Use skewed input: a third of the chats are identical, and others truncate or extend that chat."""
    rng = random.Random(shard_turns)
    turns = [
        (role, text) for role in ("user", "us") for text in ("hi", "er hi", "a b\tc")
    ]
    common_chat = rng.choices(turns, k=4)
    chats = [common_chat] * 200 + [
        rng.choices(turns, k=rng.randrange(5)) for _ in range(200)
    ]
    chats += [
        common_chat[: rng.randrange(5)] + rng.choices(turns, k=i % 4)
        for i in range(200)
    ]
    chats = list(zip(rng.sample(range(-500, 5000), 600), chats, strict=True))
    with session_options(
        spark, options | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        trie = build_trie(create_df(spark, chats, CHATS_SCHEMA), shard_turns)
        assert collect_trie_nodes(trie) == reference_trie(chats)
    terminal_id_lists = [row.ended for row in trie.endings.collect()]
    assert sorted(sum(terminal_id_lists, [])) == sorted(conv_id for conv_id, _ in chats)
    assert max(map(len, terminal_id_lists)) < 1.5 * shard_turns


def test_handles_edge_case_conversations(spark):
    long_chat = [("user", str(turn % 3)) for turn in range(1500)]
    chats = [
        (i, [("user", text), (None, "next")])
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    chats += [
        (50, None),
        (51, []),
        (52, long_chat),
        (52, long_chat),
        (53, long_chat[:900]),
        (None, long_chat[:2]),
    ]
    normalized_chats = [
        (i, [(r or "", t or "") for r, t in turns or []]) for i, turns in chats[:-1]
    ]
    conversations_df = with_extra_columns(
        create_df(spark, chats, CHATS_SCHEMA), "path", "depth", "words"
    )
    assert collect_trie_nodes(build_trie(conversations_df, 1000)) == reference_trie(
        normalized_chats
    )


def test_collect_turns_sorts_nulls_first_and_breaks_ties_by_content(spark):
    rows = [
        (1, 2, "b", "x"),
        (1, 2, "a", "z"),
        (1, 10, None, None),
        (1, None, "z", "z"),
    ]
    conversation = collect_turns(
        create_df(spark, [*rows, rows[0]], CORPUS_SCHEMAS["conversations"])
    ).first()
    assert ["".join(turn) for turn in conversation.turns] == [
        "zz",
        "az",
        "bx",
        "bx",
        "",
    ]
