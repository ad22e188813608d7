"""Deduplicate passages that repeat across documents, verbatim or lightly edited.

1. **Seed.** Hash every word k-mer of each text. The k-mers are short enough that some survive
   edits.
2. **Join.** Match each seed to its first occurrence in the corpus. A passage shared by a million
   documents therefore yields a million matches per seed rather than a quadratic number.
3. **Chain.** Chain the matches between two documents in order, with gap costs.
4. **Align.** Fetch the word hashes along each chain, then align and extend them.

All of a passage's seeds may first occur in other documents that contain only fragments of it. So
where shared seeds are still dense, a second pass repeats these steps with two longer key types.
The first is every window of ``min_words`` words, which ensures that no such window remains in two
documents. The second is every bracket (pair of seeds), which matches the first document containing
both. No step compares all pairs of documents that share a key, so the cost stays linear even for
heavily templated text.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from nextread.llm.alignment import (
    ROUNDING_TOLERANCE,
    WORD_CODE_DTYPE,
    Anchor,
    AlignmentCriteria,
    SequencePair,
    align_chain,
    chain_anchors,
    merge_seeds,
    prefilter_pairs,
    split_at_gaps,
)
from nextread.llm.brackets import is_passage_candidate, pack_runs, shared_seeds
from nextread.llm.exchange import buffers, rebatch_by_text_size, to_structured_array
from nextread.llm.frames import (
    add_struct_fields,
    arrow_schema,
    left_join_as_struct,
    broadcast_if_small,
    batched_text_udf,
    release_shuffles,
    temp_column_name,
)
from nextread.llm.occurrences import (
    OCCURRENCE_DTYPE,
    find_first_occurrences,
    match_first_occurrences,
)
from nextread.llm.spans import SPANS, remove_spans
from nextread.llm.words import (
    WHITE_SPACE,
    merge_ranges,
    splitmix64_mix,
    split_words,
    chunk_texts,
    window_hashes,
)
from nextread.operators.joins import join_lookup
from nextread.sources.scratch import materialize, materialize_result

logger = logging.getLogger(__name__)

PASSAGES_SCHEMA = """
    doc_id long, text_hash long, start int, end int,
    source_id long, source_hash long, source_start int, source_end int, identity double
"""
_REMOVALS_SCHEMA = f"n_words long, n_repeated long, n_removed long, source_ids array<long>, removed {SPANS}"
_CHAINS_SCHEMA = "doc_id long, source_id long, anchors array<int>"
_CODE_BYTES = WORD_CODE_DTYPE.itemsize
# Only used to estimate the seed count, which determines the number of partitions (tiles).
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class PassageSettings:
    """Settings for detecting repeated passages.

    A passage has at least ``min_words`` words, with at least a ``min_identity`` fraction unedited.
    A seed is ``seed_words`` long. With the defaults, every passage has some unedited seeds.

    Chaining costs ``gap_cost`` per skipped word, and a gap spans at most ``max_gap`` words. A gap
    needing more than ``max_gap_edits`` edits stays in the text if there are passages on both sides.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    gap_cost: float = 0.05
    max_gap: int = 64
    max_gap_edits: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.seed_span() <= np.iinfo(OCCURRENCE_DTYPE["width"]).max:
            raise ValueError(
                "a passage must hold a seed, and the shortest at most 32,768"
            )

    def seed_span(self) -> int:
        """Return the offset between the first and last seeds of a minimum-length passage."""
        return self.min_words - self.seed_words

    def max_edits(self) -> int:
        """Return the maximum number of edited words in a minimum-length passage."""
        return int(self.min_words * (1 - self.min_identity) + ROUNDING_TOLERANCE)

    def min_seeds(self) -> int:
        """Return the minimum number of seeds a passage shares with its source.

        Each edit invalidates up to ``seed_words`` seeds.
        """
        return max(self.seed_span() + 1 - self.seed_words * self.max_edits(), 1)

    def rule(self) -> AlignmentCriteria:
        """Return the alignment criteria, including the maximum extension beyond a chain."""
        max_extension = max(self.max_gap, self.min_words + self.max_edits())
        return AlignmentCriteria(
            self.min_words, self.min_identity, self.max_gap_edits, max_extension
        )


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage of ``text`` that also occurs under a lower integer ``doc_id``.

    The result has ``doc_id``, ``text_hash``, the word offsets ``start`` and ``end``, their
    counterparts in the earlier text (``source_id``, ``source_hash``, ``source_start`` and
    ``source_end``), and ``identity``. Words are split on ASCII whitespace, with A-Z lowercased.
    Passages may overlap.

    A passage starts and ends with matching words. All verbatim passages are found. An edited one is
    found if its source is the first document to contain at least ``min_seeds`` / 2 of its seeds, or
    some pair of them. It is missed if every such pair occurs in earlier documents that do not
    contain the passage.

    Rows with a null id or text are ignored, and empty input gives empty output. Rows with the same
    id count as one document, and repetition within a single document is not reported. Each text is
    seeded in one piece, which takes about 300 bytes of memory per word.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").dropna()
    align = partial(
        _align_chains, texts, settings=settings, ids_repeat=not duplicate_ids.isEmpty()
    )

    def run_both_passes() -> DataFrame:
        seed_matches = materialize(_match_seeds(texts, settings), "seeds")
        first_pass = align(
            seed_matches.filter("anchors IS NOT NULL").drop("seeds", "runs")
        )
        runs = seed_matches.filter("runs IS NOT NULL").drop("source_id", "anchors")
        chains = materialize(
            _match_boundary_seeds(runs, first_pass, settings), "chains"
        )
        return first_pass.union(align(chains)).distinct()

    return materialize_result(run_both_passes, "passages")


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the passages found by ``find_passages`` from ``text``, keeping first occurrences.

    All rows are returned, with added columns that describe the original text:

    - ``n_words``: the total word count;
    - ``removed`` and ``n_removed``: the removed spans, in code points, and their word count;
    - ``n_repeated``: the number of words removed here or repeated in a later document;
    - ``source_ids``: the documents that contain the removed passages.

    Ignored rows and rows without passages keep their text. Null text has zero words, and empty
    input gives empty output.
    """
    passages = find_passages(docs, settings)
    duplicates = passages.select("doc_id", "text_hash", "start", "end", "source_id")
    originals = passages.groupBy("source_id", "source_hash", "source_start").agg(
        F.max("source_end")
    )
    spans = duplicates.union(originals.select("*", lit(None))).groupBy(
        "doc_id", "text_hash"
    )
    spans = spans.agg(collect_set(struct("start", "end", "source_id")).alias("marks"))
    spans = broadcast_if_small(materialize(spans, "marks"), 40 * size("marks"))

    def compute_removals(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        rows = [(count, 0, 0, [], []) for count in words.counts().tolist()]
        for i in np.flatnonzero(span_lists.is_valid()):
            starts, ends, sources = span_lists[i].values.flatten()
            starts, ends, is_removed = (
                np.asarray(arr) for arr in (starts, ends, sources.is_valid())
            )
            repeated, removed = merge_ranges(starts, ends), merge_ranges(
                starts[is_removed], ends[is_removed]
            )
            word_counts = [(end - start).sum() for start, end in (repeated, removed)]
            source_ids = np.unique(sources.drop_null()).tolist()
            rows[i] = (
                rows[i][0],
                *word_counts,
                source_ids,
                words.characters(i, *removed),
            )
        return pa.array(rows, result_type)

    result_type = pa.struct(arrow_schema(_REMOVALS_SCHEMA))
    spans_col = temp_column_name()
    with_spans = left_join_as_struct(
        docs, spans, spans_col, doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    with_removals = add_struct_fields(
        with_spans,
        batched_text_udf(compute_removals, _REMOVALS_SCHEMA)(
            "text", col(spans_col)["marks"]
        ),
    )
    return with_removals.withColumn(
        "text", remove_spans(col("text"), col("removed"))
    ).drop(spans_col)


def _match_seeds(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return ``_CHAINS_SCHEMA`` rows, plus rows with ``runs`` of candidate passage seeds."""
    seed_words = settings.seed_words
    half_min_seeds = (settings.min_seeds() + 1) // 2

    def extract_seeds(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"], WHITE_SPACE)
        starts = np.flatnonzero(words.remaining() >= seed_words)
        keys = window_hashes(words.hashes(), seed_words)[starts]
        row_idx = words.owners()[starts]
        ids = batch["doc_id"].to_numpy()[row_idx]
        positions = starts - words.first_word[row_idx]
        return to_structured_array(OCCURRENCE_DTYPE, keys, ids, positions, 0)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return buffers(map(extract_seeds, rebatch_by_text_size(batches)))

    def process_matches(matches: np.ndarray) -> pa.Table:
        position_keys = np.unique_inverse(matches["doc_id"])[1] << 32 | matches["place"]
        order = np.argsort(position_keys)
        order = order[
            np.r_[
                True,
                (np.diff(position_keys[order]) | np.diff(matches["key"][order])) != 0,
            ]
        ]
        matches = matches.take(order)
        is_chained = np.zeros(len(order), bool)
        is_dense = is_passage_candidate(
            position_keys[order], settings.seed_span() + 1, max_edits, seed_words
        )
        indices, labels = _cluster_matches(matches, half_min_seeds, settings)
        # Half the seeds suffice in dense regions, where the rest may first occur elsewhere.
        has_enough_seeds = (
            np.bincount(labels, 1 + is_dense[indices])[labels] >= settings.min_seeds()
        )
        is_chained[indices[has_enough_seeds]] = True
        chains = _chain_matches(
            matches.take(indices[has_enough_seeds]), labels[has_enough_seeds], settings
        )
        runs = pa.table(pack_runs(matches.compress(is_dense), is_chained[is_dense]))
        return pa.concat_tables([chains, runs], promote_options="default")

    max_edits = settings.max_edits()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    output_schema = f"{_CHAINS_SCHEMA}, seeds long, runs binary"
    return match_first_occurrences(
        texts,
        emit_occurrences,
        total_bytes // _BYTES_PER_WORD,
        process_matches,
        output_schema,
    )


def _match_boundary_seeds(
    runs: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Chain the seeds at both ends of keys not covered by ``passages``, as ``_CHAINS_SCHEMA``."""
    read_seeds = partial(
        shared_seeds, size=settings.seed_words, span=settings.seed_span()
    )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"keys": [sum(seeds.most_keys() for seeds in read_seeds(batches))]}
        )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return buffers(keys for seeds in read_seeds(batches) for keys in seeds.keys())

    def process_matches(matches: np.ndarray) -> pa.Table:
        has_similar_width = (
            np.abs(matches["width"] - matches["source_width"]) <= settings.max_edits()
        )
        left_seeds = matches.compress(has_similar_width)
        right_seeds = left_seeds.copy()
        right_seeds["place"] += left_seeds["width"]
        right_seeds["source_place"] += left_seeds["source_width"]
        boundary_seeds = np.concatenate([left_seeds, right_seeds])
        indices, labels = _cluster_matches(boundary_seeds, 1, settings)
        # Both ends of a key belong in the same chain, so the gap between them is not penalized.
        return _chain_matches(
            boundary_seeds.take(indices), labels, replace(settings, gap_cost=0.0)
        )

    covered_spans = sort_array(collect_set(struct("start", "end"))).alias("cuts")
    covered_spans = materialize(passages.groupBy("doc_id").agg(covered_spans), "cuts")
    joined = runs.join(
        broadcast_if_small(covered_spans, 32 * size("cuts")), "doc_id", "left"
    )
    max_keys = (
        joined.mapInArrow(count_keys, "keys long").agg(F.sum("keys")).first()[0] or 0
    )
    logger.info("matching up to %d brackets and windows", max_keys)
    return match_first_occurrences(
        joined, emit_occurrences, max_keys, process_matches, _CHAINS_SCHEMA
    )


def _cluster_matches(
    matches: np.ndarray, min_size: int, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster matches that are close together in both texts.

    Return the indices and cluster labels of the matches in clusters of at least ``min_size``.
    """
    indices = np.flatnonzero(matches["source_id"] < matches["doc_id"])
    indices = indices[~_is_interior_match(matches.take(indices), settings.min_words)]
    labels = splitmix64_mix(matches["doc_id"][indices].view(np.uint64)).view(np.int64)
    labels ^= matches["source_id"][indices]
    for coordinate in matches["place"] - matches["source_place"], matches["place"]:
        keys = (np.unique_inverse(labels)[1] << 33) + coordinate[indices]
        order = np.argsort(keys)
        labels = np.cumsum(np.diff(keys[order], prepend=0) > settings.max_gap)
        is_large = np.bincount(labels)[labels] >= min_size
        indices = indices[order[is_large]]
        labels = labels[is_large]
    return indices, labels


def _is_interior_match(matches: np.ndarray, block_size: int) -> np.ndarray:
    """Flag matches that share a source position with an earlier and a later match in their block.

    Periodic text produces such a match at every word. Extending the first and last match covers
    the words between them.
    """
    ids = matches["doc_id"]
    positions = matches["place"]
    keys = np.zeros(len(matches), np.uint64)
    for key_part in (
        ids,
        positions // block_size,
        matches["source_id"],
        matches["source_place"],
    ):
        keys = splitmix64_mix(keys + key_part.astype(np.uint64))
    dup_idx, first_idx = find_first_occurrences(keys, ids, positions)
    order, last_idx = find_first_occurrences(
        keys[dup_idx], ids[dup_idx], -positions[dup_idx]
    )
    is_interior = np.zeros(len(matches), bool)
    is_interior[dup_idx[order[order != last_idx]]], is_interior[first_idx] = True, False
    return is_interior


def _chain_matches(
    matches: np.ndarray, labels: np.ndarray, settings: PassageSettings
) -> pa.Table:
    """Chain label-sorted matches into ``_CHAINS_SCHEMA`` rows, with ``anchors`` flattened."""
    groups = merge_seeds(
        labels, matches["place"], matches["source_place"], settings.seed_words
    )
    group_starts, chains = [], []
    for group_start, anchors in zip(
        np.flatnonzero(np.diff(labels, prepend=-1)), groups, strict=True
    ):
        for chain in (
            _build_chains(anchors, settings) if len(anchors) > 1 else [anchors]
        ):
            group_starts.append(group_start)
            chains.append([value for anchor in chain for value in anchor])
    id_columns = {name: matches[name][group_starts] for name in ("doc_id", "source_id")}
    return pa.table(id_columns | {"anchors": pa.array(chains, pa.list_(pa.int32()))})


def _extract_word_codes(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each text's id, hash, and the offset and packed word codes spanning its ``ranges``."""

    def encode(batch: pa.Array) -> pa.Array:
        words = split_words(batch, WHITE_SPACE)
        offsets = pa.py_buffer((_CODE_BYTES * words.first_word).astype(np.int32))
        packed = pa.py_buffer(words.hashes().astype(WORD_CODE_DTYPE))
        return pa.Array.from_buffers(pa.binary(), len(batch), [None, offsets, packed])

    spans = ranges.groupBy("doc_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    with_spans = join_lookup(
        texts, broadcast_if_small(materialize(spans, "spans")), "doc_id"
    )
    codes = _slice_codes(
        batched_text_udf(encode, "binary")("text"), col("start"), col("end")
    )
    return with_spans.select("doc_id", xxhash64("text"), "start", codes)


def _slice_codes(codes: Column, start: Column, end: Column) -> Column:
    return substring(codes, _CODE_BYTES * start + 1, _CODE_BYTES * (end - start))


def _align_chains(
    texts: DataFrame, chains: DataFrame, settings: PassageSettings, ids_repeat: bool
) -> DataFrame:
    """Align already materialized chains and materialize the resulting passages.

    Each chain carries only the words around it, not the full texts.
    """
    criteria = settings.rule()
    schema = arrow_schema(PASSAGES_SCHEMA)

    def extract_passages(row: dict, pair: SequencePair) -> Iterator[dict]:
        offset = row["start"]
        source_offset = row["source_start"]
        triples = batched(row["anchors"], 3)
        anchors = [
            Anchor(pos - offset, source_pos - source_offset, n)
            for pos, source_pos, n in triples
        ]
        for alignment in align_chain(pair, anchors, criteria):
            yield row | {
                "start": offset + alignment.start,
                "end": offset + alignment.end,
                "source_start": source_offset + alignment.source_start,
                "source_end": source_offset + alignment.source_end,
                "identity": alignment.identity(),
            }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["codes"])
        ):
            if pairs := prefilter_pairs(
                chunk["codes"], chunk["source_codes"], criteria
            ):
                rows = (
                    chunk.drop_columns(["codes", "source_codes"])
                    .take(list(pairs))
                    .to_pylist()
                )
                passages = [
                    passage
                    for group in map(extract_passages, rows, pairs.values())
                    for passage in group
                ]
                yield pa.RecordBatch.from_pylist(passages, schema)

    release_shuffles(texts.sparkSession)
    logger.info("aligning %d chains", chains.count())
    side_columns = [
        ("doc_id", "text_hash", "codes", "start"),
        ("source_id", "source_hash", "source_codes", "source_start"),
    ]
    enriched = broadcast_if_small(chains, _CODE_BYTES * size("anchors"))
    for side, (join_key, hash_col, codes_col, start_col) in enumerate(side_columns):
        start = greatest(col("anchors")[side] - criteria.reach, lit(0))
        end = (
            element_at("anchors", side - 3) + element_at("anchors", -1) + criteria.reach
        )
        ranges = chains.select(join_key, start, end).toDF("doc_id", "start", "end")
        encoded = _extract_word_codes(texts, ranges).toDF(
            join_key, hash_col, start_col, codes_col
        )
        context_codes = _slice_codes(
            col(codes_col), start - col(start_col), end - col(start_col)
        )
        # Deduplicate first, since duplicate rows on both sides would cause join fan-out.
        enriched = join_lookup(
            enriched, encoded.distinct() if ids_repeat else encoded, join_key
        )
        enriched = enriched.withColumns({start_col: start, codes_col: context_codes})
    return materialize(enriched.mapInArrow(align_batches, PASSAGES_SCHEMA), "passages")


def _build_chains(
    anchors: list[Anchor], settings: PassageSettings
) -> list[list[Anchor]]:
    chains = chain_anchors(anchors, settings.gap_cost)
    return [
        segment
        for chain in chains
        for segment in split_at_gaps(chain, settings.max_gap)
    ]
