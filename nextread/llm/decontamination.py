"""Detect benchmark contamination in training documents by word n-gram overlap.

The hashes of all benchmark n-grams are broadcast. Every document n-gram is looked up in this
index, and each match is verified against the benchmark text. The corpus is never materialized, and
is shuffled only to join the matches from earlier passes when they are too large to broadcast.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from nextread.llm.frames import (
    add_struct_fields,
    arrow_schema,
    left_join_as_struct,
    broadcast_if_small,
    batched_text_udf,
    temp_column_name,
)
from nextread.llm.spans import SPANS, remove_spans
from nextread.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    merge_ranges,
    split_words,
    window_hashes,
)
from nextread.operators.joins import union_all
from nextread.sources.scratch import materialize, materialize_result

_FINDINGS = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS}, word_ranges array<int>"
_EARLIER_HITS = "struct<item_ids: array<string>, word_ranges: array<int>>"
_SIEVE_BITS = 24


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for n-gram overlap detection.

    ``window`` is the n-gram length in words. A text is contaminated if at least one in every
    ``one_in`` words is matched.

    A benchmark larger than ``broadcast_bytes`` is hash-partitioned into shards of about that size.
    Each shard takes one pass over the corpus, and only its matches are materialized. A shard's
    index is about five times the size of its text.
    """

    window: int = 13
    one_in: int = 20
    broadcast_bytes: int = 16 << 20


class WindowIndex(NamedTuple):
    """Benchmark n-grams sorted by hash, with their offsets in ``words`` and their source items.

    ``sieve`` is a bitmap prefilter with one bit per hash prefix, set if any n-gram has that prefix.
    """

    sizes: list[int]
    sieve: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    words: bytes
    item_ids: list[str | None]

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the ``hashes`` that are present in the index."""
        prefixes = (hashes >> (64 - _SIEVE_BITS)).astype(np.int32)
        candidates = np.flatnonzero(self.sieve[prefixes >> 3] >> (prefixes & 7) & 1)
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def items_with(
        self, window: bytes, window_hash: np.uint64
    ) -> frozenset[str | None]:
        """Return the ids of the items containing this exact n-gram, ruling out hash collisions."""
        start, stop = (
            self.hashes.searchsorted(window_hash, side) for side in ("left", "right")
        )
        return frozenset(
            self.item_ids[self.items[entry]]
            for entry in range(start, stop)
            if self.words[self.starts[entry] : self.ends[entry]] == window
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, a-z and
    non-ASCII characters, after lower-casing A-Z. An item shorter than the window is treated as a
    single n-gram, unless it has no words. The added columns are:

    - ``n_words``: the number of words in the text;
    - ``n_hit``: the number of words covered by a matching n-gram;
    - ``item_ids``: the distinct matching items, as sorted strings;
    - ``spans``: the ranges of matched words, in code points;
    - ``contaminated``: whether the overlap reaches the threshold.

    A null text has no words. An item with a null id still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing. Rows are evaluated independently, so duplicate
    rows get the same result and empty input gives empty output. Each text is processed in full,
    which takes about 150 bytes of memory per word.
    """
    scanned_df, findings_col = _scan(docs, benchmark, settings)
    is_flagged = _is_contaminated(col(findings_col), settings)
    findings = (
        col(findings_col)
        .dropFields("word_ranges")
        .withField("contaminated", is_flagged)
    )
    return add_struct_fields(scanned_df, findings).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the rest unchanged."""
    scanned_df, findings_col = _scan(docs, benchmark, settings)
    return scanned_df.filter(~_is_contaminated(col(findings_col), settings)).drop(
        findings_col
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, keeping all rows."""
    df, findings_col = _scan(docs, benchmark, settings)
    return df.withColumn(
        "text", remove_spans(col("text"), col(findings_col)["spans"])
    ).drop(findings_col)


def build_window_index(items: pa.Table, window: int) -> WindowIndex:
    """Build an n-gram index from a table with ``item_id`` and ``text`` columns."""
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    item_indices = words.owners()
    word_hashes = words.hashes()
    ngram_sizes = np.minimum(words.counts(), window)[item_indices]
    starts = np.flatnonzero(words.remaining() >= ngram_sizes)
    distinct_sizes = np.unique(ngram_sizes).tolist()
    hashes = np.zeros(len(item_indices), np.uint64)
    for size in distinct_sizes:
        np.copyto(hashes, window_hashes(word_hashes, size), where=ngram_sizes == size)
    starts = starts[np.argsort(hashes[starts])]
    prefix_bitmap = np.zeros(1 << _SIEVE_BITS, bool)
    prefix_bitmap[hashes[starts] >> (64 - _SIEVE_BITS)] = True
    joined_words, offsets = words.spaced()
    entry_columns = [
        offsets[starts],
        offsets[starts + ngram_sizes[starts]],
        item_indices[starts],
    ]
    return WindowIndex(
        distinct_sizes,
        np.packbits(prefix_bitmap, bitorder="little"),
        hashes[starts],
        *(column.astype(np.uint32) for column in entry_columns),
        joined_words,
        items["item_id"].to_pylist(),
    )


def find_hits(
    words: TokenizedTexts, index: WindowIndex
) -> dict[int, tuple[list[int], set]]:
    """Map each text with verified matches to its flattened word ranges and sets of item ids."""
    hits, get_joined_words = {}, cache(words.spaced)
    word_hashes = words.hashes()
    lookup_items = cache(index.items_with)
    for size in index.sizes:
        hashes = window_hashes(word_hashes, size)
        candidates = index.may_hold(hashes)
        text_indices = np.searchsorted(words.first_word, candidates, "right") - 1
        in_bounds = candidates + size <= words.first_word[text_indices + 1]
        for pos, text_idx in zip(
            candidates[in_bounds].tolist(),
            text_indices[in_bounds].tolist(),
            strict=True,
        ):
            joined, offsets = get_joined_words()
            if item_ids := lookup_items(
                joined[offsets[pos] : offsets[pos + size]], hashes[pos]
            ):
                ranges, item_sets = hits.setdefault(text_idx, ([], set()))
                start = pos - int(words.first_word[text_idx])
                ranges += [start, start + size]
                item_sets.add(item_ids)
    return hits


def _is_contaminated(findings: Column, settings: OverlapSettings) -> Column:
    return (findings["n_hit"] > 0) & (
        settings.one_in * findings["n_hit"] >= findings["n_words"]
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> tuple[DataFrame, str]:
    """Add a struct column of findings and return the DataFrame and that column's name."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / settings.broadcast_bytes)
    findings_col = temp_column_name()

    def build_index(shard: int) -> WindowIndex:
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        return build_window_index(shard_df.toArrow(), settings.window)

    if num_shards == 1:
        return (
            docs.withColumn(
                findings_col, _contamination_findings(docs, build_index(0))
            ),
            findings_col,
        )
    hits = materialize_result(
        lambda: _hits_by_text(docs, map(build_index, range(1, num_shards))), "hits"
    )
    row_bytes = expr("32 + 4 * size(word_ranges) + 16 * size(item_ids)")
    hits = broadcast_if_small(
        hits, row_bytes + octet_length(array_join("item_ids", ""))
    )
    joined_df = left_join_as_struct(docs, hits, findings_col, digest=_text_digest())
    return (
        joined_df.withColumn(
            findings_col,
            _contamination_findings(docs, build_index(0), col(findings_col)),
        ),
        findings_col,
    )


def _hits_by_text(docs: DataFrame, indexes: Iterable[WindowIndex]) -> DataFrame:
    """Aggregate the matched item ids and word ranges of each distinct text, keyed by ``digest``.

    Each pass is materialized before the next begins, so executors use one index at a time.
    """
    pass_dfs = []
    array_cols = ("item_ids", "word_ranges")
    for index in indexes:
        matched_df = docs.select(
            "text", _contamination_findings(docs, index).alias("own")
        ).filter("own.n_hit > 0")
        hits = matched_df.select(
            _text_digest().alias("digest"), *(f"own.{name}" for name in array_cols)
        )
        pass_dfs.append(materialize(hits.dropDuplicates(["digest"]), "hits"))
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in array_cols]
    return union_all(pass_dfs).groupBy("digest").agg(*agg_exprs)


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _contamination_findings(
    docs: DataFrame, index: WindowIndex, prior_hits: Column | None = None
) -> Column:
    """Return a column of each text's matches against ``index``, merged with any ``prior_hits``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
    result_type = pa.struct(arrow_schema(_FINDINGS))

    def match_batch(texts: pa.Array, prior_batch: pa.StructArray) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        hits = find_hits(words, WindowIndex(*broadcast_index.value))
        for text_idx, row in enumerate(prior_batch.to_pylist()):
            if row:
                ranges, item_sets = hits.setdefault(text_idx, ([], set()))
                ranges += row["word_ranges"]
                item_sets.add(frozenset(row["item_ids"]))
        defaults = {"n_hit": 0, "item_ids": [], "spans": [], "word_ranges": []}
        rows = [{"n_words": count, **defaults} for count in words.counts().tolist()]
        for text_idx, (ranges, item_sets) in hits.items():
            row = rows[text_idx]
            starts, ends = merge_ranges(*np.reshape(ranges, (-1, 2)).T)
            row["n_hit"] = (ends - starts).sum()
            row["item_ids"] = sorted(set().union(*item_sets) - {None})
            row["spans"] = words.characters(text_idx, starts, ends)
            row["word_ranges"] = np.c_[starts, ends].ravel().tolist()
        return pa.array(rows, result_type)

    prior_hits = lit(None).cast(_EARLIER_HITS) if prior_hits is None else prior_hits
    return batched_text_udf(match_batch, _FINDINGS)("text", prior_hits)
