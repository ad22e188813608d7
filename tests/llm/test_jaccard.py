"""Tests for the Jaccard similarity join against an all-pairs reference, using synthetic data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nextread.llm import voronoi
from nextread.llm.components import min_component_labels
from nextread.llm.jaccard import (
    JaccardSettings,
    link_sets_in_regions,
    find_similarity_clusters,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_words,
    with_extra_columns,
)
from tests.support import create_df, session_options

SMALL_SETS = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), max_size=60, unique=True
)


def reference_shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def label_components(num_nodes: int, edges: list) -> list[int]:
    return min_component_labels(
        num_nodes, *np.array(edges, int).reshape(-1, 2).T
    ).tolist()


def reference_cluster_labels(sets: list[frozenset], threshold: Fraction) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]
    return label_components(len(sets), edges)


def generate_near_duplicate_sets(num_groups: int, group_size: int) -> list[frozenset]:
    """Generate groups of sets, each set a small mutation of an earlier one in its group."""
    rng, sets = random.Random(num_groups), []
    for group_id in range(num_groups):
        sets.append(frozenset(range(1000 * group_id, 1000 * group_id + 40)))
        for size in range(1, group_size):
            parent = sorted(rng.choice(sets[-min(size, 3) :]))
            num_changes = rng.randint(1, 5)
            added = rng.sample(
                range(1000 * group_id, 1000 * group_id + 1000), num_changes
            )
            sets.append(
                frozenset(rng.sample(parent, len(parent) - num_changes) + added)
            )
    return list(dict.fromkeys(sets))


def run_region_join(
    sets: list[frozenset], threshold: Fraction, num_pivots: int
) -> list[int]:
    shingle_lists = pa.array(
        [sorted(shingles) for shingles in sets], pa.list_(pa.int64())
    )
    return voronoi.cluster_region(
        shingle_lists, np.arange(len(sets)), threshold, num_pivots
    ).tolist()


@settings(deadline=None)
@given(SMALL_SETS, st.sampled_from(["1/2", "4/5", "17/20", "9/10"]), st.integers(1, 6))
def test_region_join_matches_reference(sets, threshold, num_pivots):
    threshold = Fraction(threshold)
    assert run_region_join(sets, threshold, num_pivots) == reference_cluster_labels(
        sets, threshold
    )


def test_pivots_prune_most_pairs(monkeypatch):
    original_measure = voronoi.JaccardDistances.measure
    comparison_counts = []

    def measure_and_count(distances, pivot):
        comparison_counts.append(len(distances.deviations))
        return original_measure(distances, pivot)

    monkeypatch.setattr(voronoi.JaccardDistances, "measure", measure_and_count)
    sets = generate_near_duplicate_sets(15, 12)
    threshold = Fraction(17, 20)
    assert run_region_join(sets, threshold, 32) == reference_cluster_labels(
        sets, threshold
    )
    assert sum(comparison_counts) < len(sets) ** 2 / 3


def test_oversized_region_is_split_recursively(spark):
    sets = generate_near_duplicate_sets(3, 60)
    small_task_settings = JaccardSettings(min_similarity=0.85, task_shingles=900)
    rows = [
        (set_id, len(shingles), sorted(shingles))
        for set_id, shingles in enumerate(sets)
    ]
    sets_df = create_df(spark, rows, "set_id long, size int, shingles array<long>")
    members_df = sets_df.withColumns(
        {"region": lit(0).cast("long"), "oddity": F.hash("set_id")}
    )
    groups = [
        row.nodes
        for row in link_sets_in_regions(
            members_df.drop("shingles"), sets_df, small_task_settings
        ).collect()
    ]
    edges = [(nodes[0], node) for nodes in groups for node in nodes]
    assert label_components(len(sets), edges) == reference_cluster_labels(
        sets, small_task_settings.similarity()
    )


@pytest.mark.parametrize(
    "rule, options",
    [
        (JaccardSettings(), {}),
        (JaccardSettings(4, 0.85, 3, task_shingles=3000), NO_BROADCAST_CONF),
    ],
)
def test_clusters_match_all_pairs_reference(spark, rule, options):
    rng, texts = random.Random(7), []
    for group_id, (num_copies, length) in enumerate(
        [(150, 150), (30, 60), *[(4, 90), (3, 9)] * 15]
    ):
        versions = [generate_words(group_id, length)]
        for _ in range(num_copies):
            words = list(rng.choice([versions[0], versions[-1]]))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = generate_words(
                    rng.random(), rng.randrange(3)
                )
            versions.append(words)
        texts += [
            " ".join(words + generate_words(-1, 12) * (group_id % 2))
            for words in versions
        ]
    rng.shuffle(texts)
    sets = [reference_shingles(text, rule.shingle_words) for text in texts]
    labels = reference_cluster_labels(sets, rule.similarity())
    with session_options(spark, options):
        actual = collect_by_id(
            find_similarity_clusters(create_docs_df(spark, texts), rule)
        )
    assert 30 < len(set(labels)) < len(set(sets))
    for doc_id, (shingles, label) in enumerate(zip(sets, labels, strict=True)):
        expected = (
            doc_id,
            len(shingles),
            label,
            sets.count(shingles),
            labels.count(label),
        )
        assert tuple(actual[doc_id].values()) == expected


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    a, b, c, long_words = ([f"{letter}{i}" for i in range(30_000)] for letter in "abcd")
    words_by_id = {
        20: a[:23],
        21: a[:20],
        22: b[:24],
        23: b[:20],
        24: long_words,
        25: long_words[900:],
        26: c[:23],
    }
    rows = [
        (i, " ".join(words))
        for i, words in [*words_by_id.items(), (27, c[:18]), (None, c[:20])]
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (30, "TWO\nwords"),
        (30, "two words"),
        (30, "other"),
        (31, ""),
    ]
    docs = with_extra_columns(
        create_df(spark, [*rows, (None, "alone")], DOCS_SCHEMA),
        "size",
        "digest",
        "wanted",
    )
    clusters_df = find_similarity_clusters(docs, JaccardSettings(4, 0.85))
    labels = [
        20,
        20,
        22,
        23,
        24,
        24,
        26,
        26,
        26,
        *range(len(EDGE_CASE_TEXTS)),
        4,
        4,
        30,
        31,
    ]
    expected = [
        (i, len(reference_shingles(text, 4)), label)
        for (i, text), label in zip(rows, labels)
    ]
    assert Counter(row[:3] for row in clusters_df.collect()) == Counter(
        [*expected, (None, 1, None)]
    )
