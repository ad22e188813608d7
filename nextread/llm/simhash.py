"""Near-duplicate detection by SimHash (Charikar 2002) and pigeonhole blocks (Manku et al. 2007).

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint blocks of bits.
Distinct fingerprints are therefore grouped by each block, and distances are verified only within
a group. Oversized groups are split recursively on the bits not yet in their grouping key. This
loses no matches and keeps the work per fingerprint bounded however dense the corpus is.

Identical fingerprints are deduplicated before grouping, and the texts themselves are never
shuffled to find duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from nextread.functions.matrices import positions_in_runs
from nextread.llm.components import connected_components, min_component_labels
from nextread.llm.frames import (
    left_join_as_struct,
    broadcast_if_small,
    list_array,
    batched_text_udf,
    temp_column_name,
)
from nextread.llm.words import WHITE_SPACE, split_words
from nextread.llm.xxh64 import xxh64_ranges
from nextread.operators.joins import join_lookup, union_all
from nextread.operators.ordering import top_k
from nextread.sources.scratch import ScratchTable, materialize

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``group_limit`` is the maximum number of fingerprints compared pairwise in one group. It affects
    the execution plan but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    group_limit: int = 1024


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased, and joined by spaces into shingles.
    A text shorter than a shingle yields one shingle. Null and blank texts give 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        text_idx, (joined, offsets) = words.owners(), words.spaced()
        sizes = np.minimum(words.counts(), settings.shingle_words)[text_idx]
        first_words = np.flatnonzero(words.remaining() >= sizes)
        starts = offsets[first_words]
        ends = offsets[first_words + sizes[first_words]] - 1
        hashes = xxh64_ranges(joined, starts, ends, settings.seed)
        counts = np.bincount(text_idx[first_words], minlength=len(texts))
        return pa.array(_majority_bits(hashes, counts).view(np.int64))

    return batched_text_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_clusters(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the row's cluster.

    Clusters are connected components of matching texts. The output has one row per row of ``docs``,
    including duplicates, so empty input gives empty output. Null and blank texts have fingerprint 0
    and are matched like any other. Rows with a null id still connect other rows; a cluster with
    only null ids has a null ``component_id``. Each text is hashed whole, using about 300 bytes of
    memory per word.
    """
    fingerprints, clusters = _cluster_documents(docs, settings)
    component_ids = clusters.select("fingerprint", "component_id")
    return join_lookup(fingerprints, component_ids, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the lowest-id row of each cluster from ``find_near_duplicate_clusters``, unchanged.

    Ties between equal or null ids are broken by the lowest fingerprint, then the lowest text.
    """
    fingerprints, clusters = _cluster_documents(docs, settings)
    clustered = join_lookup(fingerprints, clusters, "fingerprint", "left")
    should_keep = col("kept_fingerprint").isNull() | (
        (col("fingerprint") == col("kept_fingerprint"))
        & col("doc_id").eqNullSafe(col("component_id"))
    )
    id_stats = clustered.groupBy("doc_id").agg(
        count("*").alias("n"), bool_or(should_keep).alias("stays")
    )
    # Filtering by id is enough, unless an id has several rows and one of them must be kept.
    flagged_ids = materialize(
        id_stats.filter((col("n") > 1) | ~col("stays")), "duplicates"
    )
    flag_col = temp_column_name()
    marked = left_join_as_struct(
        docs, broadcast_if_small(flagged_ids), flag_col, doc_id=col("doc_id")
    )
    unflagged = marked.filter(col(flag_col).isNull()).drop(flag_col)
    if flagged_ids.filter("stays").isEmpty():
        return unflagged
    fingerprint_col = temp_column_name()
    match_col = temp_column_name()
    rank_col = temp_column_name()
    ambiguous = marked.filter(col(flag_col)["stays"]).withColumn(
        fingerprint_col, fingerprint("text", settings)
    )
    keys_to_keep = materialize(
        clustered.filter(should_keep).select("doc_id", "fingerprint").distinct(),
        "winners",
    )
    matched = left_join_as_struct(
        ambiguous,
        keys_to_keep,
        match_col,
        doc_id=col("doc_id"),
        fingerprint=col(fingerprint_col),
    )
    resolved = top_k(
        matched.filter(col(match_col).isNotNull()),
        [fingerprint_col],
        ["text"],
        1,
        rank_col,
    )
    return unflagged.union(
        resolved.drop(flag_col, fingerprint_col, match_col, rank_col)
    )


def link_fingerprints(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each fingerprint that has a near duplicate.

    ``fingerprints`` must be a materialised table of distinct fingerprints.
    """
    num_blocks, levels = settings.max_distance + 1, []
    to_split = fingerprints.select(
        "fingerprint", lit(-1).cast("long").alias("free_bits")
    )
    masks = [-1]
    # A group with fewer free bits than blocks can't be split, but all its members already match.
    needs_split = (col("size") > settings.group_limit) & (
        bit_count("free_bits") >= num_blocks
    )
    while masks:
        submasks = _submask_map(masks, num_blocks)[col("free_bits")]
        keyed = to_split.select("fingerprint", explode(submasks).alias("free_bits"))
        shared_bits = col("fingerprint").bitwiseAND(bitwise_not("free_bits"))
        keyed = keyed.withColumn("shared", shared_bits)
        group_keys = ["free_bits", "shared"]
        group_sizes = (
            keyed.groupBy(group_keys)
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        observation = Observation()
        with_sizes = join_lookup(keyed, group_sizes, group_keys).observe(
            observation, collect_set(when(needs_split, col("free_bits"))).alias("masks")
        )
        levels.append(ScratchTable(with_sizes, "blocks"))
        to_split = levels[-1].rows.filter(needs_split)
        masks = observation.get["masks"]
    leaf_rows = union_all(level.rows for level in levels).filter(~needs_split)
    groups = leaf_rows.groupBy(group_keys).agg(
        collect_list("fingerprint").alias("nodes")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "nodes": cluster_by_hamming_distance(
                        batch["nodes"], settings.max_distance
                    )
                }
            )

    components = connected_components(
        groups.mapInArrow(verify_candidates, "nodes array<long>")
    )
    for level in levels:
        level.drop()
    return components.withColumnRenamed("node", "fingerprint")


def cluster_by_hamming_distance(
    groups: pa.ListArray, max_distance: int
) -> pa.ListArray:
    """Return the connected components of two or more matching fingerprints within each group."""
    fingerprints = groups.flatten().to_numpy().view(np.uint64)
    sizes = groups.value_lengths().to_numpy()
    remaining = np.repeat(sizes, sizes) - 1 - positions_in_runs(sizes)
    roots = active = np.arange(len(fingerprints))
    edges, num_pending = [], 0
    for offset in range(1, sizes.max(initial=0)):
        active = active[remaining[active] >= offset]
        matches = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
            <= max_distance
        ]
        edges.append(roots[[matches, matches + offset]])
        num_pending += len(matches)
        if num_pending > len(fingerprints) or offset == sizes.max() - 1:
            roots = min_component_labels(len(fingerprints), *np.hstack(edges))[roots]
            edges, num_pending = [], 0
    cluster_sizes = np.bincount(roots)
    linked = np.flatnonzero(cluster_sizes[roots] > 1)
    sorted_by_cluster = fingerprints[linked[np.argsort(roots[linked])]]
    return list_array(
        cluster_sizes[cluster_sizes > 1], sorted_by_cluster.view(np.int64)
    )


def _cluster_documents(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``fingerprint``, and the clusters with more than one row.

    The second DataFrame maps each fingerprint in those clusters to the id and fingerprint of the
    cluster's representative row: ``component_id`` and ``kept_fingerprint``.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", settings).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), count("*").alias("n")
    )
    deduped = ScratchTable(deduped, "copies")
    linked = deduped.rows.join(
        link_fingerprints(deduped.rows, settings), "fingerprint", "left"
    )
    members = linked.filter((col("n") > 1) | col("component").isNotNull())
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    min_member = F.min(struct(col("id").isNull(), "id", "fingerprint"))
    representatives = members.groupBy("component").agg(
        min_member["id"].alias("component_id"),
        min_member["fingerprint"].alias("kept_fingerprint"),
    )
    clusters = join_lookup(
        members.select("fingerprint", "component"), representatives, "component"
    )
    clusters = materialize(clusters.drop("component"), "classes")
    deduped.drop()
    return fingerprints, clusters


def _submask_map(masks: list[int], num_blocks: int) -> Column:
    """Build a map from each free-bit mask to its submasks, each with one block of bits cleared."""
    entries = []
    for mask in masks:
        bits = [bit for bit in range(64) if mask >> bit & 1]
        block_masks = [
            sum(1 << bit for bit in bits[block::num_blocks])
            for block in range(num_blocks)
        ]
        submasks = mask & ~np.array(block_masks, np.uint64).view(np.int64)
        entries.append(
            f"{mask}L, array({', '.join(f'{submask}L' for submask in submasks)})"
        )
    return expr(f"map({', '.join(entries)})")


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, return the bits that are set in more than half of them."""
    run_starts = (np.cumsum(counts) - counts)[counts > 0]
    run_lengths = counts[counts > 0]
    # Each 64-bit sum acts as eight one-byte counters; chunks of at most 255 prevent overflow.
    chunk_starts = np.union1d(run_starts, np.arange(0, len(hashes), 255))
    packed_sums = [
        np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in packed_sums], axis=1
    ).reshape(-1, 64)
    bit_counts = np.add.reduceat(
        bit_counts, np.searchsorted(chunk_starts, run_starts), dtype=np.int64
    )
    fingerprints = np.zeros(len(counts), np.uint64)
    fingerprints[counts > 0] = np.packbits(
        2 * bit_counts > run_lengths[:, None], bitorder="little"
    ).view("<u8")
    return fingerprints
