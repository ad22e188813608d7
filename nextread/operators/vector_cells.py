"""Partition item vectors into index cells that a search can probe or prune; see ``vector_search``."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, avg, col

from nextread.functions.matrices import to_matrix, to_vectors, unit_rows
from nextread.functions.numbers import hash_bucket
from nextread.operators.tasks import compute_gram_matrix
from nextread.operators.vector_tiles import MAX_SCORES_IN_MEMORY
from nextread.session import run_concurrently
from nextread.settings import IndexSettings
from nextread.sources.scratch import materialize

# Upper bounds are padded by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-6
# Fraction of a Gram matrix's mean eigenvalue added to its diagonal to keep it invertible.
_RIDGE = 1e-4
# Norms are quantized on a log scale, with this many steps per doubling.
_STEPS_PER_OCTAVE = 4
_TINY = np.finfo(float).tiny


class CellAssignments(NamedTuple):
    """Materialized items with their zero-based ``cell``, and the item count of each cell."""

    items: DataFrame
    sizes: list[int]


class ConeBounds(NamedTuple):
    """The bounding cone of each cell: its axis index, minimum cosine to that axis and maximum norm.

    Cones are defined in a balanced basis; ``query_basis`` transforms queries into that basis.
    """

    query_basis: np.ndarray
    axes: np.ndarray
    axis: np.ndarray
    cosines: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query and cell, the score upper bound and a max-norm on-axis item's score."""
        # Multiply each query separately so its results are identical across passes and batches.
        directions, norms = _normalize_rows((queries[:, None] @ self.query_basis)[:, 0])
        axis_cos = (directions[:, None] @ self.axes.T)[:, 0, self.axis].clip(-1, 1)
        edge_cos = axis_cos * self.cosines + np.sqrt(
            (1 - axis_cos**2) * (1 - self.cosines**2)
        )
        max_cos = np.where(axis_cos >= self.cosines, 1, edge_cos.clip(0))
        max_scores = norms[:, None] * self.longest
        return max_scores * (max_cos + _ROUNDING_TOLERANCE), max_scores * axis_cos

    def open_share(self, queries: DataFrame, cell_sizes: list[int]) -> float:
        """Return the mean fraction of items in cells whose bound is at least a query's ``floor``."""

        def unpruned_fraction(vectors: np.ndarray, thresholds: np.ndarray) -> pa.Array:
            return pa.array(
                (self.bounds(vectors)[0] >= thresholds[:, None])
                @ cell_sizes
                / sum(cell_sizes)
            )

        fractions = queries.select(
            _apply_in_chunks(
                unpruned_fraction, len(cell_sizes), "double", "floor"
            ).alias("share")
        )
        return fractions.agg(avg("share")).first()[0] or 0.0

    def promising(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's cells in probe order, best first, with their score upper bounds."""
        bounds, axis_scores = self.bounds(queries)
        order = np.argsort(-bounds - axis_scores, axis=1)
        return order, np.take_along_axis(bounds, order, 1)


def count_per_cell(df: DataFrame, num_cells: int) -> list[int]:
    """Return the row count of each ``cell``, including empty cells."""
    counts = dict(df.groupBy("cell").count().collect())
    return [counts.get(cell, 0) for cell in range(num_cells)]


def cluster_items(
    items: DataFrame, size: int, index_settings: IndexSettings, cosine: bool = False
) -> tuple[np.ndarray, Column]:
    """Cluster ``size`` materialized items; return the centroids and a nearest-centroid column.

    With ``cosine``, vectors are L2-normalized first.
    """
    direction = _apply_in_chunks(
        lambda vectors: to_vectors(unit_rows(vectors)), 1, "array<double>"
    )
    features = direction if cosine else col("vector")
    centroids = _fit_centroids(
        items, features, size, _choose_cell_count(size, index_settings), index_settings
    )
    return (
        centroids,
        top_cells(centroids, 1, -0.5 * (centroids**2).sum(axis=1), cosine)[0],
    )


def top_cells(
    centroids: np.ndarray, k: int, bias: np.ndarray | float = 0.0, cosine: bool = False
) -> Column:
    """Return the top ``k`` cells for each ``vector``, by centroid dot product plus ``bias``.

    With ``cosine``, vectors are L2-normalized first.
    """
    preprocess = unit_rows if cosine else np.asarray

    def rank_cells(vectors: np.ndarray) -> pa.Array:
        order = np.argsort(-(preprocess(vectors) @ centroids.T + bias), axis=1)
        return to_vectors(order[:, :k].astype(np.int32))

    return _apply_in_chunks(rank_cells, len(centroids), "array<int>")


def build_cone_index(
    queries: DataFrame, items: DataFrame, size: int, index_settings: IndexSettings
) -> tuple[ConeBounds, CellAssignments]:
    """Bucket ``size`` materialized items by norm, then split each bucket into cells by direction.

    Learned vectors vary mostly in norm, since popular items have large norms (Teflioudi, Gemulla
    and Mykytiuk, 2015). Each bucket uses as many axes as it needs to keep cell sizes even.
    """
    query_basis, item_basis = _compute_balanced_bases(queries, items)
    items_per_cell = math.ceil(size / _choose_cell_count(size, index_settings))
    dim = len(item_basis)

    def decompose(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        directions, norms = _normalize_rows(vectors @ item_basis)
        return directions, norms, np.floor(-_STEPS_PER_OCTAVE * np.log2(norms + _TINY))

    norm_step = _apply_in_chunks(
        lambda vectors: pa.array(decompose(vectors)[2]), dim, "double"
    )
    counts = items.select(norm_step.alias("step")).groupBy("step").count()
    first_steps, bucket_sizes = _build_norm_buckets(
        sorted(counts.collect()), items_per_cell
    )
    cells_per_bucket = -(-bucket_sizes // items_per_cell)
    cell_offsets = np.cumsum(cells_per_bucket) - cells_per_bucket
    direction = _apply_in_chunks(
        lambda vectors: to_vectors(decompose(vectors)[0]), dim, "array<double>"
    )
    axes = _normalize_rows(
        _fit_centroids(
            items, direction, size, max(int(cells_per_bucket.max()), 2), index_settings
        )
    )[0]

    def assign_cells(vectors: np.ndarray) -> pa.Array:
        directions, norms, steps = decompose(vectors)
        buckets = np.searchsorted(first_steps[1:], steps, "right")
        axis_cos = np.where(
            np.arange(len(axes)) < cells_per_bucket[buckets, None],
            directions @ axes.T,
            -2,
        )
        axis = axis_cos.argmax(axis=1)
        columns = (
            (cell_offsets[buckets] + axis).astype(np.int32),
            axis,
            axis_cos.max(axis=1),
            norms,
        )
        return pa.StructArray.from_arrays(columns, ["cell", "axis", "cosine", "length"])

    cone = _apply_in_chunks(
        assign_cells,
        len(axes) + dim,
        "cell int, axis long, cosine double, length double",
    )
    assigned = items.withColumn("cone", cone).select("item_id", "vector", "cone.*")
    assigned = materialize(assigned, "cells")
    cell_stats = np.zeros((cells_per_bucket.sum(), 4))
    aggregates = F.count("*"), F.max("axis"), F.min("cosine"), F.max("length")
    for cell, *stats in assigned.groupBy("cell").agg(*aggregates).collect():
        cell_stats[cell] = stats
    sizes, axis, min_cosines, max_norms = cell_stats.T
    cones = ConeBounds(
        query_basis, axes, axis.astype(int), min_cosines.clip(-1, 1), max_norms
    )
    return cones, CellAssignments(assigned, sizes.astype(int).tolist())


def _compute_balanced_bases(
    queries: DataFrame, items: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return a query basis and an item basis that together preserve all dot products.

    Training doesn't determine how a direction's scale is split between queries and items, so an
    item can have large components in directions that no query uses. In these bases both sides have
    the same diagonal Gram matrix, so norms predict scores much better (Li et al., 2017).
    """
    dim = items.select(array_size("vector")).first()[0]
    grams = run_concurrently(
        items.sparkSession,
        lambda: compute_gram_matrix(queries, dim),
        lambda: compute_gram_matrix(items, dim),
    )
    query_gram, item_gram = (
        g * dim / (g.trace() + _TINY) + _RIDGE * np.eye(dim) for g in grams
    )
    cholesky_factor = np.linalg.cholesky(query_gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        cholesky_factor.T @ item_gram @ cholesky_factor
    )
    item_basis = cholesky_factor @ eigenvectors * eigenvalues**-0.25
    return np.linalg.inv(item_basis).T, item_basis


def _build_norm_buckets(
    counts: list[tuple[float, int]], min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive norm steps into buckets and return each bucket's first step and size.

    Every bucket but the last has at least ``min_size`` items.
    """
    first_steps, sizes = [], []
    for step, count in counts:
        if sizes and sizes[-1] < min_size:
            sizes[-1] += count
        else:
            first_steps.append(step)
            sizes.append(count)
    return np.array(first_steps), np.array(sizes)


def _choose_cell_count(size: int, index_settings: IndexSettings) -> int:
    return max(min(math.isqrt(size) // 4, index_settings.max_cells), 2)


def _fit_centroids(
    items: DataFrame, features: Column, size: int, k: int, index_settings: IndexSettings
) -> np.ndarray:
    """Fit up to ``k`` k-means centroids on a sample of the items.

    Uses random initialization because k-means|| seeding is quadratic in ``k``.
    """
    stride = max(size // (k * index_settings.sample_per_cell), 1)
    sample = items.filter(hash_bucket("item_id", stride) == 0)
    points = sample.select(array_to_vector(features).alias("features"))
    model = KMeans(k=k, initMode="random", maxIter=6, seed=1).fit(points)
    return np.array(model.clusterCenters())


def _normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / (norms[:, None] + _TINY), norms


def _apply_in_chunks(
    func: Callable[..., pa.Array],
    entries_per_row: int,
    return_type: str,
    *extra_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to the ``vector`` column, as a matrix, and ``extra_cols``.

    Batches are chunked to bound memory, given that ``func`` needs ``entries_per_row`` values a row.
    """
    chunk_size = max(MAX_SCORES_IN_MEMORY // entries_per_row, 1)

    def process_batch(vectors: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        columns = to_matrix(vectors), *(array.to_numpy() for array in extra_arrays)
        chunks = (
            np.split(column, range(chunk_size, len(vectors), chunk_size))
            for column in columns
        )
        return pa.concat_arrays(list(map(func, *chunks)))

    return arrow_udf(process_batch, return_type).asNondeterministic()(
        "vector", *extra_cols
    )
