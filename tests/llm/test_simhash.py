"""Test SimHash near-duplicate clustering and connected components against brute force."""

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql.functions import collect_list

from nextread.llm import jobs, simhash
from nextread.llm.components import connected_components
from nextread.llm.simhash import SimHashSettings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    extra_columns_unchanged,
    read_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, session_options


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges: Iterable[Iterable[int]]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def collect_components(df, member_col: str) -> set[frozenset]:
    components_df = df.groupBy("component").agg(collect_list(member_col))
    return {frozenset(members) for _, members in components_df.collect()}


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 300)]
    actual = create_docs_df(spark, texts).select(simhash.fingerprint("text")).collect()
    assert [row[0] % 2**64 for row in actual] == [
        reference_fingerprint(text) for text in texts
    ]


def test_job_matches_brute_force(spark, sample):
    docs = read_rows(sample, "documents")
    actual = collect_by_id(jobs.near_duplicates(spark, sample))
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = {
        node: min(nodes) for nodes in reference_components(edges) for node in nodes
    }
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == {
        doc_id: (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(("distance", "limit"), [(2, 1024), (2, 60), (3, 200), (0, 60)])
def test_splitting_oversized_groups_preserves_components(spark, distance, limit):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(2)]
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for center in centers
        for _ in range(350)
    }
    fingerprints = [
        value - 2**63 for value in neighbors | {rng.getrandbits(64) for _ in range(50)}
    ]
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    settings = SimHashSettings(max_distance=distance, group_limit=limit)
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = simhash.link_fingerprints(fingerprints_df, settings)
    assert collect_components(components_df, "fingerprint") == reference_components(
        edges
    )


def test_connected_components_handles_long_path_and_high_degree_node(spark):
    node_sets = [
        *pairwise(range(600)),
        *((-1, node) for node in range(1000, 1300)),
        (7000,),
        (),
    ]
    random.Random(0).shuffle(node_sets)
    node_sets_df = create_df(
        spark, [(list(nodes),) for nodes in node_sets], "nodes array<long>"
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components_df = connected_components(node_sets_df, share_nodes=200)
    assert collect_components(components_df, "node") == reference_components(node_sets)


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_deduplication_keeps_one_row_per_cluster(spark, options):
    a, b, c, d, e = (generate_text(seed, 3000) for seed in range(5))
    rows = [(doc_id, a) for doc_id in range(100, 140)] + [
        (50, a + " more"),
        (1, b),
        (1, b),
        (2, b),
    ]
    rows += [
        (None, b),
        (None, c),
        (None, c),
        (3, d),
        (3, e),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCS_SCHEMA), "fingerprint", "component_id", "stays", "n"
    )
    with session_options(spark, options):
        deduplicated = simhash.drop_near_duplicates(docs_df).toArrow().to_pylist()
        cluster_rows = simhash.find_near_duplicate_clusters(docs_df).collect()
    expected = {(50, a + " more"), (1, b), (None, c), (3, d), (3, e), (4, None)}
    assert (
        len(deduplicated) == 6
        and {(row["doc_id"], row["text"]) for row in deduplicated} == expected
    )
    assert all(
        extra_columns_unchanged(row, "fingerprint", "component_id", "stays", "n")
        for row in deduplicated
    )
    assert len(cluster_rows) == len(rows)
    assert {row.component_id for row in cluster_rows if row.doc_id is None} == {1, None}
