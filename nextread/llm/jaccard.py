"""Exact Jaccard similarity join in metric space (Jacox and Samet 2008; Wang et al. 2013).

Jaccard distance satisfies the triangle inequality, so a region of sets can be partitioned by
nearest pivot, replicating only the sets near a boundary, and each partition joined recursively.
Spark partitions a region until it fits in a single task, which then finishes the join locally.

The initial regions come from prefix filtering in ``shingles``. Identical sets are deduplicated
first, and sets already known to be in the same cluster are not compared again, so a million
duplicates or near-duplicates cost about a million comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from nextread.functions.numbers import hash_bucket
from nextread.llm import shingles, voronoi
from nextread.llm.components import connected_components
from nextread.llm.frames import (
    add_struct_fields,
    left_join_as_struct,
    broadcast_if_small,
    list_array,
)
from nextread.operators.joins import join_lookup, union_all
from nextread.operators.ordering import top_k
from nextread.sources.scratch import materialize, materialize_result

# Members of a region that share a label are known to be in the same cluster.
_MEMBER_COLUMNS = ["region", "set_id", "size", "label"]
# Fixed cost per set, added to its shingle count so that regions of tiny sets are also bounded.
_SET_OVERHEAD = 64


@dataclass(frozen=True)
class JaccardSettings:
    """Texts are linked if their shingle sets have a Jaccard index of ``min_similarity`` or more.

    Each split of a region uses up to ``pivots`` pivots, and each task holds about
    ``task_shingles`` shingles. These two settings affect the execution plan but never the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    pivots: int = 16
    task_shingles: int = 300_000

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def similarity(self) -> Fraction:
        """Return the threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.min_similarity).limit_denominator(1_000_000)


def find_similarity_clusters(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component),
    ``n_copies`` (the number of rows with an identical set) and ``component_size`` (the number of
    rows in the cluster). A set consists of the distinct 64-bit hashes from
    ``shingles.shingle_sets``.

    There is one output row per input row, including duplicates, so empty input gives empty output.
    Null and blank texts are never linked. Rows with a null id are linked as usual, and a cluster
    with only null ids has a null ``component_id``. Other columns are ignored. Each text is hashed
    in full, which takes about 100 bytes of memory per word.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    profiles = add_struct_fields(
        texts, shingles.shingle_set_profile(settings.shingle_words)
    ).drop("text")
    profiles = materialize(profiles, "profiles")
    clusters = materialize_result(
        lambda: _cluster_digests(texts, profiles, settings), "classes"
    )
    return join_lookup(profiles, clusters, "digest", "left").select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        *(
            coalesce(name, lit(1)).alias(name)
            for name in ("n_copies", "component_size")
        ),
    )


def link_sets_in_regions(
    members: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return hyperedges that connect all similar sets sharing a ``region``.

    Each hyperedge is an array of set ids in the ``nodes`` column. ``members`` has ``region``,
    ``set_id``, ``size`` and ``oddity``, a score that is low for good initial pivots. ``sets`` must
    be materialized and have ``set_id`` and distinct ``shingles``.
    """

    def join_region(region: pa.Table) -> pa.Table:
        ids = region["set_id"].to_numpy()
        labels = region["label"].to_numpy()
        shingle_sets = region["shingles"].combine_chunks()
        clusters = np.unique_inverse(labels)[1]
        clusters = voronoi.cluster_region(
            shingle_sets, clusters, settings.similarity(), settings.pivots
        )
        return pa.table(
            {"nodes": list_array(np.bincount(clusters), ids[np.argsort(clusters)])}
        )

    members = members.withColumn("label", col("set_id"))
    pivot_order = col("oddity")
    small_regions = []
    links = []
    fits_in_task = col("load") <= settings.task_shingles
    for depth in count():
        members = materialize(_filter_unresolved_regions(members), "regions")
        small_regions.append(members.filter(fits_in_task).select(_MEMBER_COLUMNS))
        if members.filter(~fits_in_task).isEmpty():
            break
        assignments = materialize(
            _place(members.filter(~fits_in_task), sets, pivot_order, settings), "placed"
        )
        links.append(assignments.select("nodes"))
        members, unsplit_members = _split_regions(assignments.filter(size("cells") > 0))
        small_regions.append(_pair_blocks(unsplit_members, settings.task_shingles // 2))
        pivot_order = xxhash64("set_id", lit(depth))
    with_shingles = join_lookup(
        union_all(small_regions), sets.select("set_id", "shingles"), "set_id"
    )
    links.append(
        with_shingles.groupBy("region").applyInArrow(join_region, "nodes array<long>")
    )
    return union_all(links).filter(size("nodes") > 1)


def _cluster_digests(
    texts: DataFrame, profiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the cluster id and counts for each ``digest`` that may have duplicates or links."""
    candidates = materialize(
        _filter_linkable_sets(texts, profiles, settings), "distinct"
    )
    lookup_df = broadcast_if_small(candidates.select("doc_id", "digest", "set_id"), 16)
    matched_df = left_join_as_struct(
        texts, lookup_df, "wanted", doc_id=col("doc_id")
    ).dropna(subset="wanted")
    sets = add_struct_fields(
        matched_df,
        shingles.shingle_set_profile(settings.shingle_words, with_shingles=True),
    )
    sets = sets.filter("digest = wanted.digest").select(
        "wanted.set_id", "size", "shingles"
    )
    sets = materialize(sets.dropDuplicates(["set_id"]), "sets")
    regions = shingles.assign_prefix_regions(sets, settings.similarity())
    components = connected_components(link_sets_in_regions(regions, sets, settings))
    members = candidates.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    members = members.withColumn("component", coalesce("component", "set_id"))
    cluster_stats = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.sum("n_copies").alias("component_size")
    )
    return join_lookup(
        members.select("digest", "n_copies", "component"), cluster_stats, "component"
    )


def _filter_linkable_sets(
    texts: DataFrame, profiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Deduplicate the sets and prune those with too many exclusive shingles to be linked."""
    nonempty_df = profiles.filter(col("size") > 0)
    total_shingles = nonempty_df.agg(F.sum("size")).first()[0] or 0
    doc_stats = nonempty_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("size").alias("size")
    )
    counts_df = doc_stats.join(
        shingles.count_exclusive_shingles(
            texts, settings.shingle_words, total_shingles
        ),
        "doc_id",
    )
    max_missing = shingles.max_missing_shingles(settings.similarity())
    is_singleton = (col("rows") == 1) & (col("own") > max_missing)
    return (
        join_lookup(
            nonempty_df,
            counts_df.filter(is_singleton).select("doc_id"),
            "doc_id",
            "left_anti",
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _region_load() -> Column:
    return F.sum(col("size") + _SET_OVERHEAD)


def _filter_unresolved_regions(members: DataFrame) -> DataFrame:
    """Keep the members of regions with more than one cluster, and add the region's ``load``."""
    is_unresolved = (F.min("label") < F.max("label")).alias("is_open")
    regions = members.groupBy("region").agg(_region_load().alias("load"), is_unresolved)
    return join_lookup(members, regions.filter("is_open").drop("is_open"), "region")


def _place(
    members: DataFrame, sets: DataFrame, pivot_order: Column, settings: JaccardSettings
) -> DataFrame:
    """Assign members to Voronoi cells by pivot distance, processing one region slice per task.

    Each member gets its linked ``nodes``, an updated ``label``, and its ``cells``, identified by
    pivot id. Pivots get no cells because they have already been compared with every member.
    """
    radius = float(1 - settings.similarity())

    def assign_cells(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        num_pivots = len(rows) - rows["position"].null_count
        ids = rows["set_id"].to_numpy()
        metric = voronoi.JaccardDistances(
            rows["shingles"].combine_chunks(), settings.similarity()
        )
        distances, is_similar = map(
            np.array, zip(*map(metric.measure, range(num_pivots)))
        )
        clusters = np.arange(len(rows))
        for link_mask in is_similar:
            voronoi.merge_clusters(clusters, link_mask)
        separated_pivots = voronoi.select_separated_pivots(
            distances[:, :num_pivots], radius
        )
        cell_mask = voronoi.voronoi_windows(distances[separated_pivots], radius).T
        cell_mask[:num_pivots] = False
        new_columns = {
            "label": np.where(clusters < num_pivots, ids[clusters], rows["label"]),
            "nodes": list_array(
                np.full(len(rows), 2), np.c_[ids, ids[clusters]].ravel()
            ),
            "cells": list_array(
                cell_mask.sum(axis=1), ids[separated_pivots][np.nonzero(cell_mask)[1]]
            ),
        }
        return pa.table(
            {name: rows[name] for name in ("region", "set_id", "size", "load")}
            | new_columns
        )

    members = members.withColumn("slices", ceil(col("load") / settings.task_shingles))
    pivots = materialize(
        top_k(members, ["region"], [pivot_order, "set_id"], settings.pivots), "pivots"
    )
    non_pivots = members.join(pivots, ["region", "set_id"], "left_anti")
    sliced_dfs = [
        pivots.withColumn("slice", explode(sequence(lit(0), col("slices") - 1))),
        non_pivots.withColumn("slice", hash_bucket("set_id", col("slices"))),
    ]
    with_shingles = join_lookup(
        union_all(sliced_dfs), sets.select("set_id", "shingles"), "set_id"
    )
    return with_shingles.groupBy("region", "slice").applyInArrow(
        assign_cells,
        "region long, set_id long, size int, load long, label long, nodes array<long>, "
        "cells array<long>",
    )


def _split_regions(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of the new subregions, and those of regions not worth splitting."""
    cells = assignments.withColumn("cell", explode("cells"))
    load_fractions = cells.groupBy("region", "cell").agg(
        (_region_load() / F.max("load")).alias("share")
    )
    cost_ratios = load_fractions.groupBy("region").agg(
        F.sum(col("share") ** 2).alias("left")
    )
    splittable = materialize(
        cost_ratios.filter(col("left") <= voronoi.MAX_SPLIT_COST_RATIO), "splits"
    )
    subregions = join_lookup(cells, splittable, "region", "left_semi")
    subregions = subregions.withColumn("region", xxhash64("region", "cell"))
    return subregions.select(_MEMBER_COLUMNS), join_lookup(
        assignments.select(_MEMBER_COLUMNS), splittable, "region", "left_anti"
    )


def _pair_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Break unsplit regions into block pairs for a block nested-loop join.

    Each pair of blocks becomes a small region, and together they cover every unresolved pair of
    sets. Blocks from a region's largest cluster are never paired with each other.
    """
    clusters = members.groupBy("region", "label").agg(_region_load().alias("load"))
    regions = clusters.groupBy("region").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil(F.max("load") / block_load).alias("settled"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("open"),
    )
    in_largest_cluster = col("label") == col("largest")
    num_open_blocks = col("open")
    block_id = when(
        in_largest_cluster, num_open_blocks + hash_bucket("set_id", col("settled"))
    )
    block_id = block_id.otherwise(hash_bucket("set_id", num_open_blocks))
    num_partners = when(in_largest_cluster, num_open_blocks).otherwise(
        num_open_blocks + col("settled")
    )
    paired_df = join_lookup(members, regions.filter(num_open_blocks > 0), "region")
    paired_df = paired_df.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    pair_key = xxhash64(
        "region", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return paired_df.withColumn("region", pair_key).select(_MEMBER_COLUMNS)
