"""Word-level seed-chain-extend alignment of a query text against a source text."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextread.llm.words import concat_text_bytes

WORD_CODE_DTYPE = np.dtype(np.uint32)
# Prevents floating-point error from rejecting an identity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6

# An alignment may end this far below its best score if that lets it reach the minimum length.
_END_SLACK = 2
_WORD_SLOTS = 1 << 22

# (query position, source position, cumulative edits)
_Point = tuple[int, int, int]


class Anchor(NamedTuple):
    """A match of ``size`` words, starting at ``ours`` in the query and ``theirs`` in the source."""

    ours: int
    theirs: int
    size: int


class SequencePair(NamedTuple):
    """Query and source word codes, with a mask of the query words that may occur in the source."""

    ours: np.ndarray
    theirs: np.ndarray
    is_shared: np.ndarray


class Alignment(NamedTuple):
    """Aligned query and source word ranges, with an upper bound on their edit distance."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        """Return the fraction of the longer range that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class AlignmentCriteria(NamedTuple):
    """Acceptance thresholds: an alignment needs ``min_words`` query words and ``min_identity``."""

    min_words: int
    min_identity: float
    max_edits: int
    reach: int

    def accepts(
        self, query_len: np.ndarray, source_len: np.ndarray, edits: np.ndarray
    ) -> np.ndarray:
        """Check whether ranges with the given lengths and edit counts meet the thresholds."""
        max_len = np.maximum(query_len, source_len)
        return (query_len >= self.min_words) & (
            max_len - edits >= self.min_identity * max_len - ROUNDING_TOLERANCE
        )


class PrefixMaxTree:
    """A Fenwick tree that answers prefix-maximum queries in logarithmic time."""

    def __init__(self, num_slots: int, min_entry: tuple):
        self._nodes = [min_entry] * (num_slots + 1)

    def offer(self, slot: int, entry: tuple) -> None:
        """Update the zero-based ``slot`` to the maximum of its current value and ``entry``."""
        node = slot + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best(self, prefix_len: int) -> tuple:
        """Return the largest entry in the first ``prefix_len`` slots."""
        max_entry = self._nodes[0]
        while prefix_len:
            max_entry = max(max_entry, self._nodes[prefix_len])
            prefix_len &= prefix_len - 1
        return max_entry


def merge_seeds(
    groups: np.ndarray, query_pos: np.ndarray, source_pos: np.ndarray, size: int
) -> Iterator[list[Anchor]]:
    """Merge same-diagonal seeds at most one word apart, yielding each group's sorted anchors."""
    order = np.lexsort((query_pos, query_pos - source_pos, groups))
    groups = groups[order]
    query_pos = query_pos[order]
    source_pos = source_pos[order]
    is_group_start = np.diff(groups, prepend=-1) != 0
    is_anchor_start = is_group_start.copy()
    is_anchor_start[1:] |= (np.diff(query_pos - source_pos) != 0) | (
        np.diff(query_pos) > size + 1
    )
    sizes = query_pos[np.roll(is_anchor_start, -1)] + size - query_pos[is_anchor_start]
    anchors = list(
        map(
            Anchor,
            query_pos[is_anchor_start].tolist(),
            source_pos[is_anchor_start].tolist(),
            sizes.tolist(),
        )
    )
    offsets = [*np.flatnonzero(is_group_start[is_anchor_start]).tolist(), len(anchors)]
    return (sorted(anchors[start:end]) for start, end in pairwise(offsets))


def chain_anchors(anchors: Sequence[Anchor], gap_cost: float) -> list[list[Anchor]]:
    """Partition sorted anchors into collinear chains, with the highest-scoring chain first.

    A chain's score is the number of words in its anchors, minus ``gap_cost`` for each word skipped
    in either text. The gap penalty decomposes into one term per anchor, so the best predecessor is
    a prefix maximum over the anchors that have already ended (Abouelhoda and Ohlebusch 2005).
    """
    query_starts, source_starts, sizes = np.array(anchors).T
    query_ends = query_starts + sizes
    source_ends = source_starts + sizes
    unique_ends = np.unique(source_ends)
    slots = np.searchsorted(unique_ends, source_ends).tolist()
    prefix_lengths = np.searchsorted(unique_ends, source_starts, "right").tolist()
    tree = PrefixMaxTree(len(unique_ends), (-np.inf, -1))
    pending = np.argsort(-query_ends, kind="stable").tolist()
    scores, predecessors = [], []
    for index, anchor in enumerate(anchors):
        while query_ends[pending[-1]] <= anchor.ours:
            ended_index = pending.pop()
            gap_offset = gap_cost * (query_ends[ended_index] + source_ends[ended_index])
            tree.offer(
                slots[ended_index], (scores[ended_index] + gap_offset, ended_index)
            )
        score, predecessor = tree.best(prefix_lengths[index])
        score -= gap_cost * (anchor.ours + anchor.theirs)
        scores.append(anchor.size + max(score, 0))
        predecessors.append(predecessor if score > 0 else -1)
    chains, visited = [], {-1}
    for index in np.argsort(np.negative(scores), kind="stable").tolist():
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_gaps(chain: Sequence[Anchor], max_gap: int) -> Iterator[Sequence[Anchor]]:
    """Split a chain wherever the gap between anchors exceeds ``max_gap`` words in either text."""
    split_indices = [
        index
        for index, (prev, curr) in enumerate(pairwise(chain), 1)
        if max(curr.ours - prev.ours, curr.theirs - prev.theirs) - prev.size > max_gap
    ]
    return (
        chain[start:end] for start, end in pairwise([0, *split_indices, len(chain)])
    )


def prefilter_pairs(
    queries: pa.Array, sources: pa.Array, criteria: AlignmentCriteria
) -> dict[int, SequencePair]:
    """Return the rows of packed word codes that could meet ``criteria``, ignoring word order."""

    def unpack(
        packed: pa.Array,
    ) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        data, offsets = concat_text_bytes(packed)
        codes = np.frombuffer(data, WORD_CODE_DTYPE)
        offsets = offsets // WORD_CODE_DTYPE.itemsize
        row_ids = np.repeat(
            np.arange(len(packed), dtype=WORD_CODE_DTYPE), np.diff(offsets)
        )
        return codes, offsets.tolist(), row_ids, (codes + row_ids) % _WORD_SLOTS

    def is_in(slots: np.ndarray, other_slots: np.ndarray) -> np.ndarray:
        """Test membership by hash slot. Collisions are false positives that only keep extra rows."""
        is_occupied = np.zeros(_WORD_SLOTS, bool)
        is_occupied[other_slots] = True
        return is_occupied[slots]

    codes, offsets, row_ids, slots = unpack(queries)
    source_codes, source_offsets, source_row_ids, source_slots = unpack(sources)
    is_shared = is_in(slots, source_slots)
    shared_counts = np.bincount(
        source_row_ids[is_in(source_slots, slots)], minlength=len(queries)
    )
    word_scores = is_shared - criteria.min_identity
    prefix_sums = np.cumsum(word_scores) - float(len(word_scores)) * row_ids
    prefix_mins = np.minimum.accumulate(prefix_sums - word_scores)
    prefix_sums = prefix_sums[criteria.min_words - 1 :]
    meets_identity = (
        prefix_sums - prefix_mins[: len(prefix_sums)] >= -ROUNDING_TOLERANCE
    )
    has_range = (
        np.bincount(row_ids[: len(prefix_sums)][meets_identity], minlength=len(queries))
        > 0
    )
    is_candidate = has_range & (
        shared_counts >= criteria.min_identity * criteria.min_words - ROUNDING_TOLERANCE
    )
    return {
        row: SequencePair(
            codes[offsets[row] : offsets[row + 1]],
            source_codes[source_offsets[row] : source_offsets[row + 1]],
            is_shared[offsets[row] : offsets[row + 1]],
        )
        for row in np.flatnonzero(is_candidate).tolist()
    }


def align_chain(
    pair: SequencePair, chain: Sequence[Anchor], criteria: AlignmentCriteria
) -> list[Alignment]:
    """Align two word code arrays along a chain and return the alignments that meet ``criteria``.

    Anchors are compared word by word, and the gaps between them are aligned exactly. The chain is
    split at gaps that need more than ``max_edits`` edits, so that unique text is not included in a
    duplicate span, but only if every segment then yields an accepted alignment. Otherwise the chain
    is evaluated as a whole. Alignments are extended by up to ``reach`` words in both directions.
    """
    (query, source, _), path, split_indices, edits = pair, [], [], 0
    for start, source_start, size in chain:
        end = start + size
        source_end = source_start + size
        if end > len(query) or source_end > len(source):
            break
        if path:
            prev_end, prev_source_end, _ = path[-1]
            gap_edits = edit_distance(
                query[prev_end:start].tolist(),
                source[prev_source_end:source_start].tolist(),
            )
            edits += gap_edits
            if gap_edits > criteria.max_edits:
                split_indices.append(len(path))
        path.append((start, source_start, edits))
        edits += int(
            np.count_nonzero(query[start:end] != source[source_start:source_end])
        )
        path.append((end, source_end, edits))
    if split_indices:
        bounds = pairwise([0, *split_indices, len(path)])
        segments = [
            list(_extend_path(path[lo:hi], pair, criteria)) for lo, hi in bounds
        ]
        if all(segments):
            return [alignment for segment in segments for alignment in segment]
    return list(_extend_path(path, pair, criteria)) if path else []


def edit_distance(query: Sequence[int], source: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if query == source:
        return 0
    match_masks = {}
    for position, word in enumerate(query):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(query)) - 1
    # Bit vectors of the positive and negative vertical (v) and horizontal (h) deltas in the DP table.
    v_pos, v_neg = column_mask, 0
    for word in source:
        matches = match_masks.get(word, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & column_mask
        v_neg = h_pos & diag_zero & column_mask
    return len(source) + v_pos.bit_count() - v_neg.bit_count()


def _extend_path(
    path: list[_Point], pair: SequencePair, criteria: AlignmentCriteria
) -> Iterator[Alignment]:
    """Extend a path of anchor endpoints and yield it if accepted, or else its accepted subranges."""

    def extend(origin: _Point, direction: int, slack: int) -> list[_Point]:
        def get_flank(values: np.ndarray, position: int) -> np.ndarray:
            return (values[position:] if direction > 0 else values[:position][::-1])[
                : criteria.reach
            ]

        query_pos, source_pos, edits = origin
        flanks = SequencePair(*map(get_flank, pair, (query_pos, source_pos, query_pos)))
        endpoints = _find_extension_endpoints(flanks, criteria.max_edits, slack)
        return [
            (
                query_pos + direction * i,
                source_pos + direction * j,
                edits + direction * cost,
            )
            for i, j, cost in endpoints
        ]

    def to_alignment(start: _Point, end: _Point) -> Alignment:
        return Alignment(
            *map(int, (start[0], end[0], start[1], end[1], end[2] - start[2]))
        )

    best = to_alignment(
        extend(path[0], -1, slack=-1)[-1], extend(path[-1], 1, slack=-1)[-1]
    )
    if criteria.accepts(
        best.end - best.start, best.source_end - best.source_start, best.edits
    ):
        yield best
        return
    starts = extend(path[0], -1, _END_SLACK)
    ends = extend(path[-1], 1, _END_SLACK)
    if max(ends)[0] - min(starts)[0] < criteria.min_words:
        return
    ends = np.array(path[1::2] + ends)
    for start in starts[::-1] + path[::2]:
        accepted = np.flatnonzero(criteria.accepts(*(ends - start).T))
        if len(accepted):
            yield to_alignment(start, ends[accepted[-1]])
            ends = ends[ends[:, 0] > ends[accepted[-1], 0]]


def _find_extension_endpoints(
    pair: SequencePair, max_drop: int, slack: int
) -> list[_Point]:
    """Find the endpoints of an X-drop extension from the start of both sequences, by edit count.

    The score is matches minus edits. An extension may end on a matching word whose score is at most
    ``slack`` below the best so far. Each additional edit greedily advances every diagonal. A
    diagonal is pruned once its score is more than ``max_drop`` below the best (Zhang et al. 2000),
    or the remaining shared words can't make up the difference.
    """
    query = pair.ours.tolist()
    source = pair.theirs.tolist()
    max_gains = [0, 0]
    for is_shared in reversed(pair.is_shared.tolist()):
        max_gains.append(
            max_gains[-1] + 1 if is_shared else max_gains[-1] and max_gains[-1] - 1
        )
    max_gains.reverse()
    endpoints = []
    best_score = 0
    edits = 0
    frontier = {0: (0, 0)}
    while frontier:
        next_frontier = {}
        for diag, (start, score) in frontier.items():
            pos = start
            end = min(len(query), len(source) - diag)
            while pos < end and query[pos] == source[pos + diag]:
                pos += 1
            score += pos - start
            if not edits or (pos > start and score >= best_score - slack):
                best_score = max(best_score, score)
                endpoints.append((pos, pos + diag, edits))
            if score > best_score - max_drop and pos < end:
                for next_diag, next_pos in (
                    (diag, pos + 1),
                    (diag - 1, pos + 1),
                    (diag + 1, pos),
                ):
                    is_viable = score - 1 + max_gains[next_pos] >= best_score - slack
                    if is_viable and (next_pos, score - 1) > next_frontier.get(
                        next_diag, ()
                    ):
                        next_frontier[next_diag] = next_pos, score - 1
        frontier, edits = next_frontier, edits + 1
    return endpoints
