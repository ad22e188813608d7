"""Detect and collapse consecutive repetitions in text, such as a text generator's loops.

In a run of period q, each word equals the word q positions later, over a range long enough that an
evenly spaced grid of positions must intersect it. Across all periods, the number of grid positions
per word is a harmonic number (Main and Lorentz 1984), and each needs a few longest common extension
(LCE) queries. A text of n words therefore takes O(n log n) time regardless of its periods, and the
corpus is scanned once.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.functions.matrices import positions_in_runs
from nextread.llm.extensions import LceIndex
from nextread.llm.frames import (
    add_struct_fields,
    list_array,
    batched_text_udf,
    temp_column_name,
)
from nextread.llm.spans import SPANS, remove_spans
from nextread.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    merge_ranges,
    chunk_by_size,
    split_words,
)

_FINDINGS_SCHEMA = f"""
    n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_dropped long, dropped {SPANS}, collapsed string
"""
_GRID_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class RunSettings:
    """Minimum size of a run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must hold its period at least twice")


class Runs(NamedTuple):
    """Runs sorted by ``text``, ``start`` and ``period``, with offsets relative to each text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Add columns describing the periodic runs in each row's ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic sequence
    of words, reported with its smallest period. All words after its first period are dropped, even
    if another run would keep them. The added columns are:

    - ``n_words``: the word count;
    - ``runs``: the runs, sorted by ``start`` (a zero-based word index) and then by ``period``;
    - ``n_dropped`` and ``dropped``: the number of dropped words and their code point spans;
    - ``collapsed``: the remaining words, joined by single spaces.

    Null and blank texts have no words, no runs and an empty ``collapsed``. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Each text is
    searched in full, which takes about 200 bytes of memory per word.
    """
    return add_struct_fields(
        docs,
        batched_text_udf(
            lambda texts: _summarize_runs(texts, settings), _FINDINGS_SCHEMA
        )("text"),
    )


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Remove the spans that ``find_runs`` drops from ``text``, leaving all else unchanged."""
    findings_col = temp_column_name()
    summarize_udf = batched_text_udf(
        lambda texts: _summarize_runs(texts, settings), _FINDINGS_SCHEMA
    )
    collapsed_text = remove_spans(col("text"), col(findings_col)["dropped"])
    return (
        docs.withColumn(findings_col, summarize_udf("text"))
        .withColumn("text", collapsed_text)
        .drop(findings_col)
    )


def enumerate_runs(
    token_ids: np.ndarray, word_counts: np.ndarray, settings: RunSettings
) -> Runs:
    """Find all runs in concatenated, dictionary-encoded texts of ``word_counts`` words each."""
    text_ends = np.cumsum(word_counts)
    # Append a unique separator to each text so that no LCE query crosses a text boundary.
    separators = token_ids.max(initial=0) + 1 + np.arange(len(text_ends))
    index = LceIndex(np.insert(token_ids, text_ends, separators))
    text_starts = text_ends - word_counts + np.arange(len(text_ends))
    grid_text_ids = np.repeat(
        np.arange(len(text_ends)), word_counts // settings.min_repeats
    )
    periods = positions_in_runs(word_counts // settings.min_repeats) + 1
    strides = np.maximum(settings.min_words, settings.min_repeats * periods) - periods
    grid_sizes = (word_counts[grid_text_ids] - periods) // strides
    batch_runs = []
    for batch in chunk_by_size(grid_sizes, _GRID_BATCH_SIZE):
        grid_ids = np.repeat(np.arange(batch.start, batch.stop), grid_sizes[batch])
        first_indices, stride = text_starts[grid_text_ids[grid_ids]], strides[grid_ids]
        positions = (
            first_indices + (positions_in_runs(grid_sizes[batch]) + 1) * stride - 1
        )
        batch_runs.append(
            _find_runs_at_positions(
                index, positions, periods[grid_ids], stride, first_indices
            )
        )
    start, end, period = np.hstack(batch_runs)
    # Deduplicate: a run is also found for multiples of its smallest period, which appear later.
    first_indices = np.unique(start << 32 | end, return_index=True)[1]
    start, end, period = (values[first_indices] for values in (start, end, period))
    order = np.lexsort((period, start))
    text_ids = np.searchsorted(text_starts, start[order], "right") - 1
    return Runs(
        text_ids,
        start[order] - text_starts[text_ids],
        (end - start)[order],
        period[order],
    )


def _find_runs_at_positions(
    index: LceIndex,
    positions: np.ndarray,
    periods: np.ndarray,
    strides: np.ndarray,
    text_starts: np.ndarray,
) -> np.ndarray:
    """Return start, end and period of long enough runs whose last grid position is in ``positions``."""
    forward_lce = index.lengths(positions, positions + periods)
    is_last = (forward_lce > 0) & (forward_lce <= strides)
    ends, periods, low = (
        (positions + forward_lce)[is_last],
        periods[is_last],
        text_starts[is_last],
    )
    high = ends - strides[is_last]
    is_long_enough = high + index.lengths(high, high + periods) >= ends
    ends, periods, low, high = (
        values[is_long_enough] for values in (ends, periods, low, high)
    )
    while (low < high).any():
        middle = (low + high) // 2
        reaches_end = middle + index.lengths(middle, middle + periods) >= ends
        low, high = np.where(reaches_end, low, middle + 1), np.where(
            reaches_end, middle, high
        )
    return np.array([high, ends + periods, periods])


def _summarize_runs(texts: pa.Array, settings: RunSettings) -> pa.StructArray:
    words = split_words(texts, WHITE_SPACE, lower=False)
    tokens = words.strings()
    word_counts = words.counts()
    runs = enumerate_runs(
        tokens.dictionary_encode().indices.to_numpy(), word_counts, settings
    )
    run_starts = words.first_word[runs.text] + runs.start
    starts, ends = merge_ranges(run_starts + runs.period, run_starts + runs.length)
    keep_mask = np.ones(len(tokens), bool)
    keep_mask[np.repeat(starts, ends - starts) + positions_in_runs(ends - starts)] = (
        False
    )
    kept_counts = np.diff(
        np.cumulative_sum(keep_mask, include_initial=True)[words.first_word]
    )
    run_structs = pa.StructArray.from_arrays(runs[1:], Runs._fields[1:])
    columns = {
        "n_words": word_counts,
        "runs": list_array(np.bincount(runs.text, minlength=len(texts)), run_structs),
        "n_dropped": word_counts - kept_counts,
        "dropped": _to_char_spans(words, starts, ends),
        "collapsed": pc.binary_join(
            list_array(kept_counts, tokens.filter(keep_mask)), " "
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _to_char_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert sorted word index ranges to a list of code point spans per text."""
    offsets = np.searchsorted(starts, words.first_word)
    spans = []
    for text_id in np.flatnonzero(np.diff(offsets)):
        text_slice = slice(*offsets[text_id : text_id + 2])
        first_word = words.first_word[text_id]
        spans += words.characters(
            text_id, starts[text_slice] - first_word, ends[text_slice] - first_word
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return list_array(np.diff(offsets), pa.array(spans, span_type))
