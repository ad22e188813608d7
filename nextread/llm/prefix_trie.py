"""Build a prefix trie of conversations and count the words that prefix sharing would save.

1. **Sort.** Each conversation is encoded as a path of turn digests. Sorting the paths makes those
   with a common prefix adjacent.
2. **Shard.** The sorted paths are split into ranges with a bounded number of turns. Skewed data,
   such as a common first turn or a million copies of one conversation, spans as many shards as
   needed.
3. **Pack.** Each shard assigns dense ids to its turns, packs them into a double-array trie, and
   traverses it to compute node statistics.
4. **Merge.** Only nodes on a shard's first and last path can appear in another shard. These
   boundary nodes are aggregated across shards; all other nodes are already final.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    element_at,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from nextread.functions.matrices import flatten_values, list_lengths, positions_in_runs
from nextread.llm.double_array import ABSENT, ROOT, DoubleArrayTrie, TrieLevel
from nextread.llm.frames import broadcast_if_small, list_array
from nextread.llm.words import chunk_by_size, concat_text_bytes
from nextread.operators.joins import join_lookup
from nextread.sources.scratch import ScratchTable, materialize

TURNS_PER_SHARD = 1 << 17

_DIGEST_BYTES = 16
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Boundary nodes are keyed by a digest of their prefix; all other nodes have a null key.
_SHARD_NODES_SCHEMA = """
    shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long,
    n_words long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended array<long>
"""


class PrefixTrie(NamedTuple):
    """A trie stored as two tables. A node is keyed by its minimum ``conv_id`` and its ``depth``.

    ``nodes`` also has ``parent_conv_id``, ``n_words`` (in the node's last turn), ``n_convs``
    (conversations sharing the prefix) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are
    totals over the node's subtree, including the node itself. Each node saves
    ``(n_convs - 1) * n_words`` words.

    ``endings`` lists in ``ended`` the conversations that end at a node, in ascending order. A node
    with very many of them spans several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def collect_turns(turns_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate one row per ``turn`` into a ``turns`` array per ``conv_id`` and any extra ``keys``.

    Each turn has ``role`` and ``text``, with nulls replaced by empty strings. Turns are sorted by
    ``turn`` (nulls first), then by role and text. Duplicate rows are kept as separate turns.
    """
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    sorted_turns = sort_array(collect_list(struct("turn", *filled_cols)))
    turns = transform(sorted_turns, lambda turn: turn.dropFields("turn"))
    return turns_df.groupBy("conv_id", *keys).agg(turns.alias("turns"))


def build_trie(
    conversations: DataFrame, shard_turns: int = TURNS_PER_SHARD
) -> PrefixTrie:
    """Build a trie from rows with an integer ``conv_id`` and ``turns`` of ``role`` and ``text``.

    Each distinct prefix of turns is a node, under a root at depth 0. Turns are compared by 128 bits
    of their SHA-256, and words are split on ASCII whitespace. A null role or text is treated as
    empty, and a conversation with null or empty ``turns`` ends at the root. Rows with a null id are
    skipped, duplicate rows are counted separately, and empty input gives no nodes. Other columns
    are ignored.

    A task holds about ``shard_turns`` turns in memory at a time, without their text; longer
    conversations are not split. This limit affects only execution, never the result.
    """

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(_shards(batches, shard_turns), first_shard_id):
            yield _build_shard_nodes(shard, shard_id)

    paths = ScratchTable(_encode_paths(conversations), "paths")
    sort_cols = ("path", "conv_id")
    sorted_df = paths.rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    shard_nodes_df = materialize(
        sorted_df.mapInArrow(build_partition_nodes, _SHARD_NODES_SCHEMA), "nodes"
    )
    paths.drop()
    interior_df = shard_nodes_df.filter(col("key").isNull())
    boundary_df = shard_nodes_df.filter(col("key").isNotNull())
    merged_df = materialize(_merge_shard_nodes(boundary_df), "upper")
    min_ids_df = broadcast_if_small(
        merged_df.select("key", col("conv_id").alias("lowest")), _DIGEST_BYTES
    )
    nodes_df = (
        interior_df.select(merged_df.columns)
        .union(merged_df)
        .withColumn("key", col("parent_key"))
    )
    parent_conv_id = coalesce("lowest", "parent_conv_id").alias("parent_conv_id")
    nodes_df = join_lookup(nodes_df, min_ids_df, "key", "left").select(
        "conv_id", "depth", parent_conv_id, "n_words", *_TOTAL_COLUMNS
    )
    boundary_endings_df = join_lookup(boundary_df, min_ids_df, "key").select(
        "lowest", "depth", "ended"
    )
    endings_df = interior_df.select("conv_id", "depth", "ended").union(
        boundary_endings_df
    )
    return PrefixTrie(nodes_df, endings_df.filter(size("ended") > 0))


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

    The ids are hashed incrementally, one row at a time, so a node may have any number of them.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(completed: dict) -> pa.RecordBatch:
            digests = [hasher.hexdigest() for hasher in completed.values()]
            return pa.record_batch(
                [*map(list, zip(*completed)), digests], [*key_cols, "ends_sha256"]
            )

        hashers = {}
        for batch in batches:
            for conv_id, depth, joined_ids in zip(*batch.to_pydict().values()):
                if (conv_id, depth) in hashers:
                    hashers[conv_id, depth].update(b"," + joined_ids)
                else:
                    hashers[conv_id, depth] = hashlib.sha256(joined_ids)
            if len(hashers) > 1:
                pending = hashers.popitem()
                yield to_record_batch(hashers)
                hashers = dict([pending])
        if hashers:
            yield to_record_batch(hashers)

    key_cols = ["conv_id", "depth"]
    digests_df = (
        trie.endings.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, col("ended")[0], element_at("ended", -1))
        .select(
            *key_cols,
            array_join(col("ended").cast("array<string>"), ",").cast("binary"),
        )
        .toDF(*key_cols, "listed")
        .mapInArrow(hash_partition, "conv_id long, depth long, ends_sha256 string")
    )
    hashed_df = trie.nodes.join(digests_df, key_cols, "left").fillna(
        hashlib.sha256().hexdigest()
    )
    return hashed_df.select(
        *key_cols, "parent_conv_id", *_TOTAL_COLUMNS, "ends_sha256", "n_words"
    )


def _encode_paths(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``path`` (concatenated turn digests) and ``words`` (counts per turn)."""

    def hash_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(""))
        serialized = concat_ws(":", length(role), role, coalesce(turn["text"], lit("")))
        return substring(sha2(serialized, 256), 1, 2 * _DIGEST_BYTES)

    def count_words(turn: Column) -> Column:
        return zeroifnull(regexp_count(turn["text"], lit(_WORD_PATTERN)))

    turns = coalesce("turns", array())
    return conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        unhex(array_join(transform(turns, hash_turn), "")).alias("path"),
        transform(turns, count_words).alias("words"),
    )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about ``shard_turns`` turns, preserving their order."""
    buffer, buffered_size = [], 0
    for batch in batches:
        row_sizes = list_lengths(batch["words"]) + 1
        for chunk in chunk_by_size(row_sizes, max(shard_turns // 4, 1)):
            buffer.append(batch[chunk])
            buffered_size += row_sizes[chunk].sum()
            if buffered_size >= shard_turns:
                yield pa.concat_batches(buffer)
                buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.concat_batches(buffer)


def _build_levels(shard: pa.RecordBatch) -> tuple[list[TrieLevel], list[np.ndarray]]:
    """Return a shard's dense turn ids and per-turn word counts, grouped by depth.

    Ids are also assigned in depth order, so siblings tend to get consecutive ids and pack well.
    """
    lengths = list_lengths(shard["words"])
    digest_buffer = pa.py_buffer(concat_text_bytes(shard["path"])[0])
    depths = positions_in_runs(lengths)
    order = np.argsort(depths, kind="stable")
    turn_digests = pa.Array.from_buffers(
        pa.binary(_DIGEST_BYTES), len(depths), [None, digest_buffer]
    )
    turn_ids = turn_digests.take(order).dictionary_encode().indices.to_numpy()
    row_indices = np.repeat(np.arange(len(shard)), lengths)[order]
    word_counts = flatten_values(shard["words"])[order]
    level_slices = [
        slice(*bounds)
        for bounds in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()])
    ]
    return [TrieLevel(row_indices[s], turn_ids[s]) for s in level_slices], [
        word_counts[s] for s in level_slices
    ]


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build a shard's local trie and return its nodes as a ``_SHARD_NODES_SCHEMA`` batch."""
    conv_ids, (levels, level_word_counts) = shard["conv_id"].to_numpy(), _build_levels(
        shard
    )
    trie = DoubleArrayTrie(len(conv_ids), levels)
    nodes = np.flatnonzero(trie.check != ABSENT)
    parents = trie.check
    depth, n_words, n_convs = np.zeros((3, len(parents)), np.int64)
    min_ids = np.full(len(parents), conv_ids.max())
    terminal_nodes = np.full(len(conv_ids), ROOT)
    layers = []
    n_convs[ROOT], min_ids[ROOT] = len(conv_ids), conv_ids.min()
    for level, visited, word_counts in zip(
        levels, trie.walk(len(conv_ids), levels), level_word_counts, strict=True
    ):
        layers.append(np.unique(visited))
        depth[visited], n_words[visited], terminal_nodes[level.sequences] = (
            len(layers),
            word_counts,
            visited,
        )
        np.add.at(n_convs, visited, 1)
        np.minimum.at(min_ids, visited, conv_ids[level.sequences])
    n_children = np.bincount(parents[nodes[1:]], minlength=len(parents))
    n_leaves = (n_children == 0).astype(np.int64)
    saved_tokens = (n_convs - 1) * n_words
    for layer in reversed(layers):
        for total in n_leaves, saved_tokens:
            np.add.at(total, parents[layer], total[layer])
    keys = np.full(len(parents), None)
    for boundary_row in 0, -1:
        node = terminal_nodes[boundary_row]
        for key in reversed(_prefix_keys(shard["path"][boundary_row].as_py())):
            keys[node], node = key, parents[node]
    is_root = nodes == ROOT
    n_ended = np.bincount(terminal_nodes, minlength=len(parents))[nodes]
    stats = dict(
        zip(
            ("n_words", *_TOTAL_COLUMNS),
            (n_words, n_convs, n_children, n_leaves, saved_tokens),
        )
    )
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard_id),
            "key": pa.array(keys[nodes], pa.binary()),
            "parent_key": pa.array(keys[parents[nodes]], pa.binary(), mask=is_root),
            "conv_id": min_ids[nodes],
            "depth": depth[nodes],
            "parent_conv_id": pa.array(min_ids[parents[nodes]], mask=is_root),
            **{name: values[nodes] for name, values in stats.items()},
            "ended": list_array(
                n_ended, conv_ids[np.lexsort((conv_ids, terminal_nodes))]
            ),
        }
    )


def _prefix_keys(path: bytes) -> list[bytes]:
    """Return a digest of each prefix of ``path``, starting with the empty prefix."""
    hasher = hashlib.blake2b(digest_size=_DIGEST_BYTES)
    keys = [hasher.digest()]
    for start in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        keys.append(hasher.digest())
    return keys


def _merge_shard_nodes(boundary_df: DataFrame) -> DataFrame:
    """Aggregate the per-shard rows of each boundary node into a single row.

    Each shard's statistics are corrected for double counting with adjacent shards before they are
    summed. This relies on the nodes shared with earlier shards forming a single path from the root,
    as do those shared with later shards.
    """
    shard_ranges_df = boundary_df.groupBy("key").agg(
        F.min("shard").alias("first"), F.max("shard").alias("last")
    )
    in_earlier_shard = col("shard") > col("first")
    in_later_shard = col("shard") < col("last")
    shard_window = Window.partitionBy("shard")
    bottom_up_window = shard_window.orderBy(desc("depth"))
    has_duplicate_child = count_if(in_earlier_shard).over(bottom_up_window) > 1
    has_false_leaf = bool_or(in_later_shard & (col("n_children") == 0)).over(
        shard_window
    )
    duplicate_words = F.sum(when(in_earlier_shard, col("n_words"))).over(
        bottom_up_window
    )
    adjusted_stats = {
        "n_children": col("n_children")
        - (in_earlier_shard & has_duplicate_child).cast("long"),
        "n_leaves": col("n_leaves") - (in_later_shard & has_false_leaf).cast("long"),
        "saved_tokens": col("saved_tokens")
        + when(in_earlier_shard, duplicate_words).otherwise(0),
    }
    return (
        join_lookup(boundary_df, shard_ranges_df, "key")
        .withColumns(adjusted_stats)
        .groupBy("key", "parent_key", "depth", "n_words")
        .agg(
            *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        )
    )
