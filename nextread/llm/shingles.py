"""Word shingle sets and candidate blocking for Jaccard similarity search.

Most pairs of texts share no shingles. They are then at the maximum Jaccard distance from each
other and from every pivot, so the triangle inequality prunes nothing. Two exact filters therefore
split the corpus into candidate regions, within which distances vary enough to prune.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from nextread.functions.matrices import positions_in_runs
from nextread.functions.numbers import integer_divide
from nextread.llm.exchange import (
    BLOCKS,
    Exchange,
    buffers,
    rebatch_by_text_size,
    to_structured_array,
)
from nextread.llm.frames import list_array, batched_text_udf
from nextread.llm.words import WHITE_SPACE, splitmix64_mix, split_words, window_hashes
from nextread.operators.joins import join_lookup
from nextread.sources.scratch import materialize

_SHINGLE_RECORD_DTYPE = np.dtype(
    [("shingle", "u8"), ("doc_id", "i8"), ("is_shared", "?")]
)


def shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``size`` words
    yields one shingle; null and blank texts yield none.
    """
    words = split_words(texts, WHITE_SPACE)
    padded = np.insert(words.hashes(), np.repeat(words.first_word[1:], size - 1), 0)
    counts = np.maximum(words.counts() - size + 1, np.minimum(words.counts(), 1))
    text_starts = words.first_word[:-1] + (size - 1) * np.arange(len(texts))
    positions = positions_in_runs(counts)
    offsets = np.cumulative_sum(counts, include_initial=True)
    hashes = window_hashes(padded, size)[
        np.repeat(text_starts, counts) + positions
    ].view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
    set_sizes = np.diff(np.cumulative_sum(is_first, include_initial=True)[offsets])
    return list_array(set_sizes, hashes[is_first])


def shingle_set_profile(size: int, with_shingles: bool = False) -> Column:
    """Return a struct with the ``size`` and 128-bit ``digest`` of the shingle set of ``text``.

    If ``with_shingles`` is true, the struct also includes the set as ``shingles``.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        hashes = sets.values.to_numpy()
        ranges = pairwise(sets.offsets.to_pylist())
        digests = [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in ranges]
        columns = {
            "size": sets.value_lengths(),
            "digest": pa.array(digests, pa.binary()),
        }
        columns |= {"shingles": sets} if with_shingles else {}
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    schema = "size int, digest binary" + ", shingles array<long>" * with_shingles
    return batched_text_udf(profile_batch, schema)("text")


def count_exclusive_shingles(
    docs: DataFrame, size: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``own``, a lower bound on the number of shingles unique to that row.

    ``total_shingles`` is the shingle count across all rows. Shingles are deduplicated within each
    buffer before the shuffle, so frequent ones don't skew a tile.
    """
    # Shingles that collide on tile and low 32 bits count as shared, which only prunes fewer sets.
    shingle_exchange = Exchange(
        docs.sparkSession, total_shingles, shingle="u4", doc_id="i8", is_shared="?"
    )
    count_exchange = Exchange(docs.sparkSession, total_shingles, doc_id="i8", own="u4")

    def to_records(batch: pa.RecordBatch) -> np.ndarray:
        sets = shingle_sets(batch["text"], size)
        ids = batch["doc_id"].take(sets.value_parent_indices())
        return to_structured_array(
            _SHINGLE_RECORD_DTYPE, sets.values, ids.fill_null(0), ids.is_null()
        )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for deduped in map(
            _deduplicate_shingles,
            buffers(map(to_records, rebatch_by_text_size(batches))),
        ):
            yield shingle_exchange.pack(
                shingle_exchange.tile_of(deduped["shingle"]),
                *(deduped[name] for name in _SHINGLE_RECORD_DTYPE.names)
            )

    def count_exclusive(blocks: pa.Table) -> pa.Table:
        deduped = _deduplicate_shingles(shingle_exchange.unpack(blocks))
        ids, counts = np.unique_counts(deduped["doc_id"][~deduped["is_shared"]])
        return pa.table(
            count_exchange.pack(
                count_exchange.tile_of(splitmix64_mix(ids.view(np.uint64))), ids, counts
            )
        )

    def sum_counts(blocks: pa.Table) -> pa.Table:
        counts = count_exchange.unpack(blocks)
        ids, inverse = np.unique_inverse(counts["doc_id"])
        return pa.table(
            {"doc_id": ids, "own": np.bincount(inverse, counts["own"]).astype(np.int64)}
        )

    partial_counts = shingle_exchange.deliver(
        docs.mapInArrow(pack_shingles, BLOCKS)
    ).applyInArrow(count_exclusive, BLOCKS)
    return count_exchange.deliver(partial_counts).applyInArrow(
        sum_counts, "doc_id long, own long"
    )


def max_missing_shingles(similarity: Fraction) -> Column:
    """Return the maximum number of a set's ``size`` shingles that a similar set can be missing."""
    distance = 1 - similarity
    return integer_divide(
        col("size").cast("long") * distance.numerator, distance.denominator
    )


def assign_prefix_regions(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign sets to regions by prefix filtering, so that any two similar sets share a region.

    Returns ``region``, ``set_id``, ``size`` and ``oddity``, the fraction of a set's shingles that
    appear in no other set.

    With shingles ordered by ascending frequency, the prefixes of two similar sets share a shingle,
    and its position bounds their sizes (Xiao et al. 2008). Sets that share a prefix shingle join
    the region of the one with the lowest ``oddity``. A group of near duplicates therefore forms a
    few regions rather than one per shingle, and candidate pairs are never enumerated.
    """
    exploded = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shared_shingles = exploded.groupBy("shingle").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    by_set = join_lookup(exploded, shared_shingles, "shingle").groupBy("set_id", "size")
    num_exclusive = col("size") - F.size("shared")
    size = col("size").cast("long")
    prefix = F.slice(
        "shared",
        1,
        greatest(max_missing_shingles(similarity) + 1 - num_exclusive, lit(0)),
    )
    scaled_max_overlap = (size - col("own") - col("place")) * (1 + similarity).numerator
    max_candidate_size = integer_divide(scaled_max_overlap, similarity.numerator) - size
    prefixes = (
        by_set.agg(rarest_first.alias("shared"))
        .withColumn("own", num_exclusive)
        .select("set_id", "size", "own", posexplode(prefix).alias("place", "shingle"))
        .withColumns({"oddity": col("own") / size, "partner": max_candidate_size})
    )
    prefixes = materialize(prefixes.drop("own", "place"), "prefixes")
    groups = prefixes.groupBy("shingle").agg(
        F.min(struct("oddity", "set_id"))["set_id"].alias("region"),
        F.min("size").alias("smallest"),
        F.max("partner").alias("largest"),
        count("*").alias("holders"),
    )
    size_filter = (col("smallest") <= col("partner")) & (size <= col("largest"))
    members = join_lookup(
        prefixes, groups.filter(col("holders") > 1), "shingle"
    ).filter(size_filter)
    return members.select("region", "set_id", "size", "oddity").distinct()


def _deduplicate_shingles(records: np.ndarray) -> np.ndarray:
    """Keep one record per shingle, in input order, and mark repeated shingles as shared in place."""
    order = np.argsort(records["shingle"])
    shingles = records["shingle"][order]
    keep_mask = np.ones(len(records), bool)
    duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
    records["is_shared"][order[duplicates]], keep_mask[order[duplicates + 1]] = (
        True,
        False,
    )
    return records[keep_mask]
