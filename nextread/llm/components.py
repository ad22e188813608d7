"""Connected components by randomised contraction (Lacki, Mirrokni and Wlodarczyk 2018).

The input is sets of connected nodes. In each round, tasks merge overlapping sets in bounded-size
chunks and label each merged set with one of its nodes. A node that receives multiple labels links
those labels, and the links are the next round's input. Labels are chosen at random in every round,
so even a long path converges in logarithmically many rounds. Each round is one shuffle, in which
a node appears once per chunk regardless of how many sets contain it.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, when, zeroifnull

from nextread.llm.words import splitmix64_mix
from nextread.operators.joins import join_lookup
from nextread.operators.tasks import choose_block_count
from nextread.sources.scratch import ScratchTable, materialize

NODES_PER_PARTITION = 1_000_000


def connected_components(
    sets_df: DataFrame, share_nodes: int = NODES_PER_PARTITION
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the ``nodes`` column (``array<long>``).

    Nodes are in the same component if a series of overlapping sets connects them. The component id
    is one of its nodes, but which one may differ between runs. Each round and the final result are
    materialized.
    """
    spark, round_tables = sets_df.sparkSession, []
    for round_index in count():
        observation = Observation()
        labels_df = _label_local_components(sets_df, round_index, share_nodes)
        labels_df = labels_df.groupBy("node").agg(collect_set("name").alias("names"))
        is_link = F.size("names") > 1
        linked_count = zeroifnull(F.sum(when(is_link, F.size("names")))).alias("linked")
        round_tables.append(
            ScratchTable(labels_df.observe(observation, linked_count), "contraction")
        )
        if not observation.get["linked"]:
            break
        sets_df = (
            round_tables[-1].rows.filter(is_link).select(col("names").alias("nodes"))
        )
        sets_df = sets_df.coalesce(
            choose_block_count(
                spark, observation.get["linked"], share_nodes, share_nodes
            )
        )
    round_dfs = [
        table.rows.select("node", col("names")[0].alias("component"))
        for table in round_tables
    ]
    components_df = round_dfs.pop()
    for round_df in reversed(round_dfs):
        lookup_df = components_df.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined_df = join_lookup(round_df, lookup_df, "component", "left")
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    components_df = materialize(components_df, "components")
    for table in round_tables:
        table.drop()
    return components_df


def min_component_labels(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``size`` - 1 with the smallest node in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _label_local_components(
    sets_df: DataFrame, seed: int, share_nodes: int
) -> DataFrame:
    """Return each ``node`` with its local component label (``name``), once per chunk it occurs in."""

    def label_chunk(chunk: list[pa.Array]) -> pa.RecordBatch:
        node_sets = pa.concat_arrays(chunk)
        nodes = node_sets.flatten().to_numpy()
        sizes = node_sets.value_lengths().to_numpy()
        priorities = splitmix64_mix(
            splitmix64_mix(nodes.view(np.uint64)) + np.uint64(seed)
        )
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        representatives = ranks[np.repeat(np.cumsum(sizes) - sizes, sizes)]
        roots = min_component_labels(len(first_indices), ranks, representatives)
        return pa.record_batch(
            {"node": nodes[first_indices], "name": nodes[first_indices[roots]]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_nodes = [], 0
        for batch in batches:
            chunk.append(batch["nodes"])
            num_nodes += len(batch["nodes"].flatten())
            if num_nodes >= share_nodes:
                yield label_chunk(chunk)
                chunk, num_nodes = [], 0
        if num_nodes:
            yield label_chunk(chunk)

    return sets_df.select("nodes").mapInArrow(label_partition, "node long, name long")
