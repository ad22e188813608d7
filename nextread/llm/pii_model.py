"""Gradient-boosted trees that separate true PII spans from false positives.

Candidate generation, feature extraction and labeling run in Spark. One small ensemble per PII kind
is trained on a bounded sample of the candidates and evaluated as a column expression.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from nextread.llm.fitting import log_loss, minimize, sigmoid
from nextread.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    describe,
    generate_candidates,
)

# Larger feature values are clipped to the last bin.
_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training and calibration.

    Training samples at most ``sample_rows`` candidates and holds out one in ``held_out`` texts.
    The holdout set is used to calibrate probabilities and to select each kind's threshold: the
    lowest that achieves ``min_precision``, but no lower than ``min_probability``.
    """

    sample_rows: int = 100_000
    held_out: int = 3
    trees: int = 24
    depth: int = 4
    learning_rate: float = 0.4
    l2: float = 1.0
    min_precision: float = 0.95
    min_probability: float = 0.3


class Tree(NamedTuple):
    """A full binary tree. Node n leads to 2n + 2 if its feature exceeds its limit, else 2n + 1."""

    features: list[int]
    limits: list[int]
    leaves: list[float]


class Ensemble(NamedTuple):
    """A calibrated tree ensemble with log-odds of ``slope * sum(leaf values) + offset``."""

    trees: list[Tree]
    slope: float
    offset: float
    threshold: float


class SpanModel(NamedTuple):
    """One ensemble per entry in ``PII_KINDS``. All trees have the same ``depth``."""

    depth: int
    ensembles: list[Ensemble]

    def probability(self, kind: Column, features: Column) -> Column:
        """Return a candidate's calibrated probability. ``features`` should be cheap to evaluate."""

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = features[tree["features"][node]] > tree["limits"][node]
                return 2 * node + 1 + goes_right.cast("int")

            leaf = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return acc + tree["leaves"][leaf - (2**self.depth - 1)]

        trees_by_kind = from_json(
            lit(
                json.dumps(
                    [
                        [tree._asdict() for tree in ensemble.trees]
                        for ensemble in self.ensembles
                    ]
                )
            ),
            "array<array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>>",
        )
        margin = aggregate(trees_by_kind[kind], lit(0.0), add_leaf_value)
        return 1 / (
            1
            + exp(-self.setting("slope", kind) * margin - self.setting("offset", kind))
        )

    def setting(self, name: str, kind: Column) -> Column:
        """Look up the ``slope``, ``offset`` or ``threshold`` for a PII kind."""
        return lit([float(getattr(ensemble, name)) for ensemble in self.ensembles])[
            kind
        ]


def fit_span_model(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> SpanModel:
    """Train on rows of ``text`` and labeled ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labeled span. Null ``spans`` are treated as
    empty, and a kind with no positive candidates is never accepted.
    """
    candidates_df = examples.select(
        xxhash64("text").alias("draw"),
        "spans",
        explode(generate_candidates(col("text"))).alias("match"),
    )
    match = col("match")

    def is_match(span: Column) -> Column:
        same_kind = span["kind"] == lit(list(PII_KINDS))[match["kind"]]
        return (
            same_kind
            & (span["start"] == match["start"])
            & (span["end"] == match["end"])
        )

    label = coalesce(exists("spans", is_match), lit(False)).cast("int")
    is_held_out = (pmod("draw", lit(settings.held_out)) == 0).cast("int")
    training_row = concat(array(match["kind"], label, is_held_out), describe(match))
    ordered_df = candidates_df.select("draw", training_row.alias("numbers")).orderBy(
        "draw", "numbers"
    )
    matrix = np.array(
        [row.numbers for row in ordered_df.take(settings.sample_rows)], np.int64
    )
    matrix = matrix.reshape(-1, 3 + len(FEATURES))
    rows_by_kind = (matrix[matrix[:, 0] == kind] for kind in range(len(PII_KINDS)))
    ensembles = [
        fit_ensemble(rows[:, 3:], rows[:, 1] > 0, rows[:, 2] > 0, settings)
        for rows in rows_by_kind
    ]
    return SpanModel(settings.depth, ensembles)


def fit_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    is_held_out: np.ndarray,
    settings: BoostingSettings,
) -> Ensemble:
    """Fit trees by Newton boosting on the log loss, then calibrate them on the held-out rows."""
    if not labels[~is_held_out].any():
        return Ensemble([], 0.0, 0.0, np.inf)
    binned_features = np.minimum(features, _NUM_BINS - 1)
    margins = np.zeros(len(features))
    trees = []
    for _ in range(settings.trees):
        predictions = sigmoid(margins)
        grad_hess = (
            np.array([predictions - labels, predictions * (1 - predictions)])
            * ~is_held_out
        )
        tree, leaf_indices = _grow_tree(binned_features, grad_hess, settings)
        trees.append(tree)
        margins += np.array(tree.leaves)[leaf_indices]
    margins = margins[is_held_out]
    labels = labels[is_held_out]
    slope, offset = _calibrate(margins, labels)
    threshold = _select_threshold(sigmoid(slope * margins + offset), labels, settings)
    return Ensemble(trees, slope, offset, threshold)


def _grow_tree(
    binned_features: np.ndarray, grad_hess: np.ndarray, settings: BoostingSettings
) -> tuple[Tree, np.ndarray]:
    """Fit a tree to per-row gradients and Hessians, and return it with each row's leaf index."""
    n_rows, n_features = binned_features.shape
    node_ids, features, limits = np.zeros(n_rows, np.int64), [], []

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    for n_nodes in (2**level for level in range(settings.depth)):
        bin_indices = (
            (node_ids[:, None] * n_features + np.arange(n_features)) * _NUM_BINS
            + binned_features
        ).ravel()
        histograms = [
            np.bincount(
                bin_indices,
                weights.repeat(n_features),
                n_nodes * n_features * _NUM_BINS,
            )
            for weights in grad_hess
        ]
        left_sums = np.reshape(histograms, (2, n_nodes, n_features, _NUM_BINS)).cumsum(
            -1
        )
        gains = score_node(left_sums) + score_node(left_sums[..., -1:] - left_sums)
        # Splitting at the last bin sends every row left. Prefer that to a split with zero gain.
        gains[..., -1] += 1e-6
        best_feature, best_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(1), _NUM_BINS
        )
        node_ids = 2 * node_ids + (
            binned_features[np.arange(n_rows), best_feature[node_ids]]
            > best_bin[node_ids]
        )
        features += best_feature.tolist()
        limits += np.where(
            best_bin == _NUM_BINS - 1, np.iinfo(np.int32).max, best_bin
        ).tolist()
    grad_sums, hess_sums = (
        np.bincount(node_ids, weights, 2**settings.depth) for weights in grad_hess
    )
    leaf_values = -settings.learning_rate * grad_sums / (hess_sums + settings.l2)
    return Tree(features, limits, leaf_values.tolist()), node_ids


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and offset mapping margins to log-odds, with smoothed targets (Platt 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.c_[margins, np.ones(len(margins))]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        return (
            log_loss(inputs @ params, targets).sum(),
            (sigmoid(inputs @ params) - targets) @ inputs,
        )

    return minimize(objective, np.array([1.0, 0.0]))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> float:
    """Return the lowest threshold that satisfies ``min_precision`` and ``min_probability``."""
    order = np.argsort(probabilities)
    sorted_probabilities = probabilities[order]
    thresholds = np.r_[settings.min_probability, np.nextafter(sorted_probabilities, 2)]
    n_rejected = np.searchsorted(sorted_probabilities, thresholds)
    true_positives = labels.sum() - np.r_[0, np.cumsum(labels[order])][n_rejected]
    meets_precision = true_positives >= settings.min_precision * (
        len(order) - n_rejected
    )
    return thresholds[meets_precision & (thresholds >= settings.min_probability)].min()
