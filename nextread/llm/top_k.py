"""Exact top-k search by inner product, with columnar branch and bound (de Vries et al. 2002).

Each task holds a bounded block of vectors in columnar layout. For each query it accumulates scores
a few dimensions at a time, starting where the query's norm is largest. The remaining dimensions
can add at most the product of the two vectors' residual norms, so candidates that can no longer
reach the k-th best score are pruned, and their remaining dimensions are skipped.

Blocks are searched in rounds of increasing size, and each query's current k-th best score is its
pruning threshold for the next round. Later blocks therefore prune earlier and return few rows, so
the rows shuffled per query grow only logarithmically with the number of blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nextread.functions.matrices import positions_in_runs
from nextread.operators.ordering import top_k
from nextread.operators.tasks import apply_to_tiles, choose_block_count
from nextread.sources.scratch import ScratchTable

# Bounds are widened by this fraction of the maximum possible score to allow for rounding error.
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings that control how the work is partitioned; they never affect the result.

    A block of vectors or queries holds about ``block_values`` values, each step reads
    ``step_dimensions`` dimensions, and each round covers ``wave_growth`` times as many blocks as
    all previous rounds combined.
    """

    block_values: int = 1 << 20
    step_dimensions: int = 8
    wave_growth: int = 8


class ColumnBlock:
    """A block of vectors in columnar layout: ``steps[s]`` has one row per dimension of step s."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step_dimensions: int):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.steps = np.ascontiguousarray(vectors[order].T).reshape(
            -1, step_dimensions, len(ids)
        )
        self.masses = _squared_norms(self.steps)
        self.total_masses = self.masses.sum(0)
        self.values_read = 0

    def search(
        self, query: np.ndarray, k: int, threshold: float, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, omitting any below ``threshold``."""
        subvectors = query.reshape(len(self.steps), -1)
        query_sq_norms = _squared_norms(subvectors)
        order = np.argsort(-query_sq_norms)
        candidates = np.flatnonzero(self.ids != excluded_id)
        scores = np.zeros(len(candidates), query.dtype)
        residual_sq_norms = self.total_masses[candidates] * (1 + _SCORE_TOLERANCE)
        tolerance = _SCORE_TOLERANCE * np.sqrt(
            query_sq_norms.sum() * residual_sq_norms.max(initial=0)
        )
        for steps_done, step in enumerate(order, 1):
            scores += self._partial_scores(subvectors[step], step, candidates)
            residual_sq_norms -= self.masses[step][candidates]
            if len(candidates) > k and steps_done.bit_count() == 1:
                # After 1, 2, 4, ... steps, fully score the top candidates to raise the threshold.
                top_candidates = candidates[
                    np.argpartition(scores, -min(4 * k, len(candidates)))[-4 * k :]
                ]
                full_scores = np.einsum(
                    "sd,sdn->n", subvectors, self.steps[..., top_candidates]
                )
                threshold = max(threshold, np.sort(full_scores)[-k])
            upper_bounds = scores + np.sqrt(
                query_sq_norms[order[steps_done:]].sum()
                * np.maximum(residual_sq_norms, 0)
            )
            keep_mask = upper_bounds >= threshold - tolerance
            if not keep_mask.all():
                candidates = candidates[keep_mask]
                scores = scores[keep_mask]
                residual_sq_norms = residual_sq_norms[keep_mask]
        top_idx = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_idx]], scores[top_idx]

    def _partial_scores(
        self, subvector: np.ndarray, step: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute the candidates' inner products over the dimensions of one step.

        While most vectors are still candidates, scanning whole columns is cheaper than gathering.
        """
        if 2 * len(candidates) > len(self.ids):
            self.values_read += self.steps[step].size
            return (subvector @ self.steps[step])[candidates]
        self.values_read += len(subvector) * len(candidates)
        return subvector @ self.steps[step].take(candidates, 1)


def is_finite_vector(vector: Column) -> Column:
    """Return whether an array is non-null and has no null, NaN or infinite elements."""
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    return coalesce(is_finite, lit(False))


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = False,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. With ``exclude_self``, a query
    never matches the vector with the same id. Ties are broken by the lower ``vec_id``, and if there
    are fewer than ``k`` vectors, all are returned. If both embeddings hold integers, scores are
    exact longs, clamped to the long range; otherwise they are doubles.

    Rows with a null id or a null, NaN or infinite component are ignored. Shorter vectors are
    zero-padded. Rows with the same id are deduplicated, keeping the lexicographically lowest vector.
    """
    spark = vectors.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_queries = _materialize_valid_vectors(queries, score_type)
    valid_vectors = _materialize_valid_vectors(vectors, score_type)
    shape_aggs = count("*"), F.max(size("embedding"))
    num_queries, query_dim = valid_queries.rows.agg(*shape_aggs).first()
    num_vectors, dim = valid_vectors.rows.agg(*shape_aggs).first()
    dim = max(min(query_dim or 0, dim or 0), 1)
    block_rows = max(settings.block_values // dim, 1)
    num_vector_blocks = choose_block_count(spark, num_vectors, block_rows, block_rows)
    num_query_blocks = choose_block_count(spark, num_queries, block_rows, 64)

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return search_tile(
            query_block, vector_block, k, exclude_self, dim, settings.step_dimensions
        )

    def block_id(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1))).alias("other")

    results, start = None, 0
    while start < num_vector_blocks:
        end = min(num_vector_blocks, max(start * (1 + settings.wave_growth), start + 1))
        with_thresholds = _with_floors(valid_queries.rows, results and results.rows, k)
        query_tiles = with_thresholds.select("*", explode_block_ids(end - start))
        query_tiles = query_tiles.withColumn(
            "tile", col("other") * num_query_blocks + block_id(num_query_blocks)
        )
        vector_tiles = valid_vectors.rows.where(
            block_id(num_vector_blocks).between(start, end - 1)
        )
        vector_tiles = vector_tiles.select("*", explode_block_ids(num_query_blocks))
        tile = (block_id(num_vector_blocks) - start) * num_query_blocks + col("other")
        vector_tiles = vector_tiles.withColumn("tile", tile)
        schema = f"query_id long, vec_id long, score {score_type}"
        candidates = apply_to_tiles(
            query_tiles, vector_tiles, (end - start) * num_query_blocks, search, schema
        )
        candidates = (
            candidates.unionByName(results.rows.drop("rank")) if results else candidates
        )
        ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        results, prev_results, start = ScratchTable(ranked, "neighbours"), results, end
        if prev_results:
            prev_results.drop()
    valid_queries.drop()
    valid_vectors.drop()
    return results.rows.select("query_id", "rank", "vec_id", "score")


def search_tile(
    queries: pa.Table,
    vectors: pa.Table,
    k: int,
    exclude_self: bool,
    dim: int,
    step_dimensions: int,
) -> pa.Table:
    """Search a block of vectors for each query in a block, using the first ``dim`` dimensions."""
    score_type = vectors.schema.field("embedding").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(queries) or not len(vectors):
        return schema.empty_table()
    query_matrix, vector_matrix = (
        _to_embedding_matrix(table, -(-dim // step_dimensions) * step_dimensions)
        for table in (queries, vectors)
    )
    if pa.types.is_integer(score_type):
        # Use the fastest dtype that represents every possible score exactly.
        max_score = np.sqrt(
            _squared_norms(query_matrix).max() * _squared_norms(vector_matrix).max()
        )
        dtype = (
            float if max_score < 2**52 else np.int64 if max_score < 2**62 else object
        )
        query_matrix, vector_matrix = query_matrix.astype(dtype), vector_matrix.astype(
            dtype
        )
    block = ColumnBlock(vectors["vec_id"].to_numpy(), vector_matrix, step_dimensions)
    query_ids = queries["vec_id"]
    thresholds = queries["floor"].fill_null(-np.inf).to_numpy()
    results = [
        block.search(query, k, threshold, query_id if exclude_self else None)
        for query_id, query, threshold in zip(
            query_ids.to_pylist(), query_matrix, thresholds, strict=True
        )
    ]
    ids, scores = (np.concatenate(column) for column in zip(*results, strict=True))
    if scores.dtype == object:
        scores = scores.clip(-(2**63), 2**63 - 1)
    result_query_ids = np.repeat(
        query_ids.to_numpy(), [len(top_ids) for top_ids, _ in results]
    )
    return pa.table(
        [result_query_ids, ids, scores.astype(score_type.to_pandas_dtype())],
        schema=schema,
    )


def _squared_norms(values: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along axis 1."""
    return np.square(values.astype(float)).sum(1)


def _materialize_valid_vectors(df: DataFrame, element_type: str) -> ScratchTable:
    valid = df.where(col("vec_id").isNotNull() & is_finite_vector(col("embedding")))
    min_embedding = F.min(col("embedding").cast(f"array<{element_type}>")).alias(
        "embedding"
    )
    by_id = valid.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return ScratchTable(by_id.agg(min_embedding), "vectors")


def _with_floors(queries: DataFrame, results: DataFrame | None, k: int) -> DataFrame:
    """Add ``floor``: the query's current k-th best score, or null with fewer than ``k`` results."""
    if results is None:
        return queries.withColumn("floor", lit(None).cast("double"))
    kth_scores = results.where(col("rank") == k).select(
        "query_id", col("score").cast("double")
    )
    return queries.join(kth_scores.toDF("vec_id", "floor"), "vec_id", "left")


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the embeddings as a matrix, truncated or zero-padded to ``dim`` columns."""
    sizes = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    column_idx = positions_in_runs(sizes)
    matrix = np.zeros((len(table), dim), values.dtype)
    matrix[np.arange(dim) < sizes[:, None]] = values[column_idx < dim]
    return matrix
