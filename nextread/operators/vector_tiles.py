"""Score a query block against an item shard by tiled matrix multiplication; see ``vector_search``."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from nextread.functions.matrices import (
    top_k_per_run,
    flatten_values,
    to_matrix,
    unit_rows,
)
from nextread.operators.shards import Tables

# Maximum number of scores that a task holds in memory at once.
MAX_SCORES_IN_MEMORY = 1 << 20
# Each pass grows the total number of probed cells by up to this factor.
_SPAN_GROWTH_FACTOR = 4
# Thresholds rise slowly after a shard's first part, so merging is deferred until pending
# candidates exceed this fraction of the retained ones.
_UNRESOLVED_FRACTION = 0.25
_MIN_SCORE = np.finfo(float).min

# Maps query vectors to their cells in probe order and each cell's score upper bound.
CellRouter = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def arrange_shard(items: pa.Table) -> Tables:
    """Sort a shard's items by cell, then item id."""
    return [items.sort_by([("cell", "ascending"), ("item_id", "ascending")])]


def arrange_block(queries: pa.Table, *pairs: pa.Table) -> Tables:
    """Sort a block's queries and index its excluded and any flagged pairs by query ``row``."""
    queries = queries.sort_by("query_id")

    def index_by_row(table: pa.Table) -> pa.Table:
        rows = pc.index_in(table["query_id"], queries["query_id"].combine_chunks())
        return table.select(["item_id"]).append_column("row", rows).drop_null()

    return queries, *map(index_by_row, pairs)


@dataclass(frozen=True)
class TileSearch:
    """Probes the ``cells`` that ``route`` selects for each query, or all items if it is None.

    Each score matrix has up to ``tile_items`` columns. ``scored`` counts all scored pairs.
    With ``cosine``, queries and items are L2-normalized first.
    """

    route: CellRouter | None
    cells: int
    decimals: int | None
    tile_items: int
    scored: Accumulator
    cosine: bool = False

    def __call__(self, k: int, block: Tables, shard: Tables) -> Iterator[pa.Table]:
        """Return each query's top ``k`` items among those scoring at least its ``floor``."""
        scan = self.start(k, block)
        scan.visit(shard)
        return scan.results()

    def start(self, k: int, block: Tables) -> "BlockScan":
        """Start an incremental search over a shard that is read in parts."""
        return BlockScan(self, k, block)


class BlockScan:
    """Tracks the top ``k`` items per query in a block across the shard parts scanned so far."""

    def __init__(self, search: TileSearch, k: int, block: Tables):
        self.block = block
        self._search = search
        self._is_first = True
        self._step = max(MAX_SCORES_IN_MEMORY // max(search.cells, 2 * k), 1)
        thresholds = block[0]["floor"].fill_null(_MIN_SCORE).to_numpy()
        self._best = {
            start: _Best(thresholds[start : start + self._step], k, search.decimals)
            for start in range(0, len(thresholds), self._step)
        }

    def visit(self, part: Tables) -> None:
        """Score the items in a shard part that could enter the top k."""
        (queries, excluded, *_), [items], search, batch_size = (
            self.block,
            part,
            self._search,
            self._step,
        )
        ids = items["item_id"].to_numpy()
        vectors = flatten_values(items["vector"])
        cells = items["cell"].to_numpy() if search.route else np.zeros(len(items), int)
        cell_offsets = np.searchsorted(cells, np.arange(search.cells + 1))
        exclusions = excluded.append_column(
            "column", pc.index_in(excluded["item_id"], pa.array(ids))
        )
        exclusions = exclusions.drop_null().sort_by("column")
        exclusions = np.array(
            [exclusions["row"].to_numpy(), exclusions["column"].to_numpy()], int
        )
        preprocess = unit_rows if search.cosine else np.asarray
        item_matrix = preprocess(vectors.reshape(len(items), -1))
        for start, top_k in self._best.items():
            batch = queries.slice(start, batch_size)
            batch_exclusions = exclusions[
                :, (exclusions[0] >= start) & (exclusions[0] < start + batch_size)
            ] - [[start], [0]]
            query_matrix = preprocess(to_matrix(batch["vector"]))
            for cell, query_rows in self._visits(query_matrix, top_k):
                for tile_start in range(
                    cell_offsets[cell], cell_offsets[cell + 1], search.tile_items
                ):
                    tile = slice(
                        tile_start,
                        min(tile_start + search.tile_items, cell_offsets[cell + 1]),
                    )
                    for rows, scores in _iter_score_blocks(
                        query_matrix, query_rows, item_matrix, tile, batch_exclusions
                    ):
                        top_k.offer(rows, ids[tile], scores)
                        search.scored.add(scores.size)
            top_k.settle(_UNRESOLVED_FRACTION)
        self._is_first = False

    def results(self) -> Iterator[pa.Table]:
        """Yield the top-k results, one batch of queries at a time."""
        queries, _, *flagged = self.block
        for start in list(self._best):
            rows, item_ids, scores = self._best.pop(start).settle()
            query_ids = queries["query_id"].take(rows + start)
            flags = (
                {"flagged": _is_in_pairs(rows + start, item_ids, *flagged)}
                if flagged
                else {}
            )
            yield pa.table(
                {"query_id": query_ids, "item_id": item_ids, "score": scores} | flags
            )

    def _visits(
        self, queries: np.ndarray, top_k: "_Best"
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each pass, yield each cell with the query rows whose threshold doesn't prune it."""
        route = self._search.route
        cell_dtype = np.min_scalar_type(self._search.cells)
        if not route:
            yield 0, np.arange(len(queries))
            return
        order, bounds = route(queries)
        for start, stop in _geometric_spans(order.shape[1]):
            top_k.settle(0.0 if self._is_first else _UNRESOLVED_FRACTION)
            rows, offsets = np.nonzero(
                bounds[:, start:stop] + top_k.slack >= top_k.floors[:, None]
            )
            cells = order[rows, start + offsets]
            cell_order = np.argsort(cells.astype(cell_dtype), kind="stable")
            rows_by_cell = np.split(rows[cell_order], np.cumsum(np.bincount(cells)))
            yield from (
                (cell, query_rows)
                for cell, query_rows in enumerate(rows_by_cell)
                if len(query_rows)
            )


class _Best:
    """Running top ``k`` items for a query batch. The ``floors`` rise to each query's k-th score."""

    def __init__(self, thresholds: np.ndarray, k: int, decimals: int | None):
        self.floors = thresholds
        self._k = k
        self._decimals = decimals
        self.slack = 0.0 if decimals is None else 10.0**-decimals
        self._found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._unsettled = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the entries of a score matrix that could enter the top k."""
        thresholds = self.floors[rows]
        is_candidate = scores >= (thresholds - self.slack)[:, None]
        if np.count_nonzero(is_candidate) > 2 * self._k * len(rows):
            is_candidate &= (
                scores
                >= (_kth_score_lower_bound(scores, self._k) - 2 * self.slack)[:, None]
            )
        row_idx, col_idx = np.divmod(np.flatnonzero(is_candidate), len(ids))
        values = scores[row_idx, col_idx]
        if self._decimals is not None:
            values = values.round(self._decimals) + 0.0  # Adding 0 turns -0.0 into 0.0.
        selected = np.flatnonzero(values >= thresholds[row_idx])
        self._found.append(
            (rows[row_idx[selected]], ids[col_idx[selected]], values[selected])
        )
        self._unsettled += len(selected)
        if self._unsettled > 2 * self._k * len(self.floors):
            self.settle()

    def settle(
        self, min_fraction: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge pending candidates into the top k and return its rows, ids and scores.

        The merge is skipped unless pending candidates exceed ``min_fraction`` of the retained ones.
        """
        if self._unsettled > min_fraction * len(self._found[0][0]):
            rows, ids, scores = (
                np.concatenate(parts) for parts in zip(*self._found, strict=True)
            )
            order = np.argsort(
                rows.astype(np.min_scalar_type(len(self.floors))), kind="stable"
            )
            counts = np.bincount(rows, minlength=len(self.floors))
            is_top_k, kth_scores = top_k_per_run(
                scores[order], ids[order], counts, self._k, -np.inf
            )
            selected, self.floors = order[is_top_k], np.maximum(self.floors, kth_scores)
            self._found, self._unsettled = [
                (rows[selected], ids[selected], scores[selected])
            ], 0
        return self._found[0]


def _iter_score_blocks(
    query_matrix: np.ndarray,
    query_rows: np.ndarray,
    item_matrix: np.ndarray,
    tile: slice,
    exclusions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the ascending ``query_rows`` with their scores for one tile of items.

    ``exclusions`` holds row and column indices, sorted by column, whose scores are set to ``-inf``.
    """
    items = item_matrix[tile].astype(np.float64).T
    batch_size = MAX_SCORES_IN_MEMORY // (tile.stop - tile.start)
    excluded_rows, excluded_cols = exclusions[
        :, slice(*np.searchsorted(exclusions[1], [tile.start, tile.stop]))
    ]
    for start in range(0, len(query_rows), max(batch_size, 1)):
        rows = query_rows[start : start + max(batch_size, 1)]
        scores = query_matrix[rows] @ items
        row_idx = np.minimum(np.searchsorted(rows, excluded_rows), len(rows) - 1)
        in_batch = rows[row_idx] == excluded_rows
        scores[row_idx[in_batch], excluded_cols[in_batch] - tile.start] = -np.inf
        yield rows, scores


def _is_in_pairs(rows: np.ndarray, ids: np.ndarray, pairs: pa.Table) -> pa.Array:
    """Return whether each (row, id) matches a ``row`` and ``item_id`` in ``pairs``."""
    unique_ids = pc.unique(pairs["item_id"])

    def encode_keys(row_idx: np.ndarray, item_ids: np.ndarray) -> pa.Array:
        codes = pc.index_in(item_ids, unique_ids).fill_null(len(unique_ids)).to_numpy()
        return pa.array(row_idx.astype(np.int64) * (len(unique_ids) + 1) + codes)

    return pc.is_in(
        encode_keys(rows, ids),
        encode_keys(pairs["row"].to_numpy(), pairs["item_id"].to_numpy()),
    )


def _geometric_spans(count: int) -> list[tuple[int, int]]:
    """Split ``[0, count)`` into geometrically growing spans, one per pass. The first has size 1."""
    boundaries = [0, 1]
    while boundaries[-1] < count:
        boundaries.append(min(boundaries[-1] * _SPAN_GROWTH_FACTOR, count))
    return list(pairwise(boundaries))


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th score: the k-th largest of 4k group maxima."""
    num_rows, num_cols = scores.shape
    num_groups = min(4 * k, num_cols)
    maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]
