"""Scoring and persistence for the regression tree ensemble ranker."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, lit

from nextread.functions.matrices import to_matrix, to_vectors
from nextread.settings import FULL_SETTINGS, RankerSettings
from nextread.sources import files
from nextread.sources.inputs import (
    SCHEMAS,
    InvalidInputError,
    read_validated,
    require_completion_markers,
)
from nextread.sources.sinks import create_small_table, write_table

# Maps a feature name to its values for all rows, with NaN for missing values.
FeatureColumns = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A regression tree with one list entry per split, root first. Child c < 0 is leaf -c-1."""

    tree_id: int
    features: list[str]
    thresholds: list[float]
    missing_left: list[bool]
    left_child: list[int]
    right_child: list[int]
    leaf_values: list[float]

    def leaves(self, get_feature: FeatureColumns, num_rows: int) -> np.ndarray:
        """Return the leaf index for each row."""
        return (
            self._reached(0, get_feature)
            if self.features
            else np.zeros(num_rows, np.int32)
        )

    def predict(self, get_feature: FeatureColumns, num_rows: int) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.take(self.leaf_values, self.leaves(get_feature, num_rows))

    def _reached(self, node: int, get_feature: FeatureColumns) -> np.ndarray:
        # A recursive closure would create a reference cycle and keep each batch's features in memory.
        if node < 0:
            return np.int32(~node)
        values = get_feature(self.features[node])
        threshold = self.thresholds[node]
        goes_left = (
            ~(values > threshold) if self.missing_left[node] else values <= threshold
        )
        left = self._reached(self.left_child[node], get_feature)
        right = self._reached(self.right_child[node], get_feature)
        return right + goes_left * (left - right)


@dataclass(frozen=True)
class Ranker:
    """An additive tree ensemble that scores ``features`` arrays in ``feature_names`` order."""

    feature_names: tuple[str, ...]
    trees: tuple[Tree, ...] = ()

    def __post_init__(self) -> None:
        unknown = {name for tree in self.trees for name in tree.features} - set(
            self.feature_names
        )
        if unknown:
            raise InvalidInputError(
                f"the model names unknown features: {sorted(unknown)}"
            )

    def prediction(self, features: Column | str = "features") -> Column:
        """Return a score column. Each row is scored independently."""

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            get_feature = self.columns_of(vectors)
            scores = np.zeros(len(vectors))
            for tree in self.trees:
                scores += tree.predict(get_feature, len(vectors))
            return pa.array(scores)

        return predict(features) if self.trees else lit(0.0)

    def predictions_without(self, names: Sequence[str], features: Column) -> Column:
        """Return an array of the baseline score, then the score with each named feature ablated.

        An ablated feature is treated as missing. Only trees that use it are re-evaluated, but the
        summation order is preserved, so a feature with no effect on a row gives an identical score.
        """

        @arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            get_feature = self.columns_of(vectors)
            num_rows = len(vectors)
            scores = np.zeros((len(names) + 1, num_rows))
            missing = np.full(num_rows, np.nan)
            for tree in self.trees:
                baseline = tree.predict(get_feature, num_rows)
                for total, ablated in zip(scores, (None, *names), strict=True):
                    if ablated in tree.features:
                        total += tree.predict(
                            lambda n: missing if n == ablated else get_feature(n),
                            num_rows,
                        )
                    else:
                        total += baseline
            return to_vectors(scores.T)

        return predict(features)

    def columns_of(self, vectors: pa.Array) -> FeatureColumns:
        """Return a lookup from feature name to values for a batch of ``features`` arrays."""
        by_feature = np.ascontiguousarray(to_matrix(vectors).T)
        return dict(zip(self.feature_names, by_feature, strict=True)).__getitem__

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``<path>/trees`` table and the ordered feature names."""
        rows = [asdict(tree) for tree in self.trees]
        write_table(
            create_small_table(spark, rows, SCHEMAS["ranker_trees"]), f"{path}/trees"
        )
        save_feature_names(spark, path, self.feature_names)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        settings: RankerSettings = FULL_SETTINGS.ranker,
    ) -> "Ranker":
        """Load a ranker written by ``save``, raising an error if it is incomplete."""
        require_completion_markers(spark, path, "feature_names.json", "trees/_SUCCESS")
        trees_df = read_validated(spark, f"{path}/trees", SCHEMAS["ranker_trees"])
        return cls.from_table(
            trees_df, files.read_json(spark, f"{path}/feature_names.json"), settings
        )

    @classmethod
    def from_table(
        cls,
        trees_df: DataFrame,
        feature_names: Sequence[str],
        settings: RankerSettings = FULL_SETTINGS.ranker,
    ) -> "Ranker":
        """Build a ranker from a table of trees, resolving features against ``feature_names``.

        The model is serialized to every task, so its size is validated first.
        """
        num_leaves = trees_df.agg(F.sum(array_size("leaf_values"))).first()[0] or 0
        if num_leaves > settings.max_model_leaves:
            raise InvalidInputError(
                f"the model has {num_leaves} leaves, more than max_model_leaves"
            )
        rows = sorted(trees_df.collect(), key=lambda row: row.tree_id)
        return cls(tuple(feature_names), tuple(Tree(**row.asDict()) for row in rows))


def save_feature_names(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> None:
    """Write the ordered feature names alongside a model or its input table."""
    files.write_json(spark, f"{directory}/feature_names.json", list(names))
