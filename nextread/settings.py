"""Recommender sizes, limits and random seeds, with production values as defaults."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

logger = logging.getLogger(__name__)

# ALS matrix factorization, cross-occurrence, and logged responses from a remote recommender.
RETRIEVERS = ("als", "cco", "replies")


@dataclass(frozen=True)
class SplitSettings:
    """Sample size and random seed for sampling validation users with replacement."""

    draws: int = 250_000
    seed: int = 42


@dataclass(frozen=True)
class FactorSettings:
    """Implicit-feedback ALS settings. ``regularization`` is scaled by each vector's pair count."""

    factors: int = 700
    rounds: int = 100
    regularization: float = 0.01
    save_every: int = 20
    seed: int = 42


@dataclass(frozen=True)
class CooccurrenceSettings:
    """Cross-occurrence settings. The model predicts the ``primary`` event from all indicators."""

    primary: str = "read-big"
    # Maximum number of correlators per item, keyed by indicator.
    correlators: Mapping[str, int] = field(
        default_factory=lambda: {
            "read-big": 512,
            "read-small": 512,
            "like": 512,
            "dislike": 256,
            "author": 256,
            "non_act": 256,
        }
    )
    # Events that permanently exclude an item from that user's recommendations.
    blacklist: tuple[str, ...] = ("read-big", "read-small", "like", "dislike")
    training_targets: int = 512
    query_events: int = 100
    trending_days: int = 180
    trending_indicators: tuple[str, ...] = ()

    def trending_events(self) -> tuple[str, ...]:
        """Return the indicators used for trending scores, defaulting to the primary indicator."""
        return self.trending_indicators or (self.primary,)


@dataclass(frozen=True)
class RankerSettings:
    """Settings for gradient-boosted trees with the LambdaRank objective.

    Retraining starts from scratch, and reports that it did, if it could exceed ``max_trees``.
    To avoid overloading a task, jobs fail if a user has more than ``max_group_size`` labelled
    candidates or a saved model has more than ``max_model_leaves`` leaves (about 50 MB).
    """

    rounds: int = 1000
    patience: int = 250
    metric_depth: int = 100
    learning_rate: float = 0.04
    l1: float = 0.98
    l2: float = 7.84
    feature_fraction: float = 0.6
    row_fraction: float = 0.6
    max_leaves: int = 31
    max_depth: int = 8
    min_leaf_rows: int = 20
    max_trees: int = 3_000
    max_group_size: int = 10_000
    max_model_leaves: int = 1_000_000
    save_every: int = 10
    seed: int = 42


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the k-means index used to prune vector search. Every item is assigned a cell.

    Up to ``max_cells`` cells are fitted on about ``sample_per_cell`` items each. Approximate search
    probes enough cells to reach ``recall``, measured against exact results for
    ``calibration_queries`` queries. These settings do not affect exact search results.
    """

    max_cells: int = 16_384
    sample_per_cell: int = 256
    calibration_queries: int = 512
    recall: float = 0.95


@dataclass(frozen=True)
class Settings:
    """Top-level recommender settings.

    Each retriever in ``sources`` returns ``retrieved`` items per user and passes its top
    ``shortlist`` eligible items to the ranker. The top ``list_length`` ranked items are published.
    """

    sources: tuple[str, ...] = ("als",)
    retrieved: int = 250
    shortlist: int = 50
    list_length: int = 20
    embedding_width: int = 64
    components: int = 50
    split: SplitSettings = field(default_factory=SplitSettings)
    als: FactorSettings = field(default_factory=FactorSettings)
    cco: CooccurrenceSettings = field(default_factory=CooccurrenceSettings)
    ranker: RankerSettings = field(default_factory=RankerSettings)
    index: IndexSettings = field(default_factory=IndexSettings)

    def __post_init__(self) -> None:
        if not self.sources or not set(self.sources) <= set(RETRIEVERS):
            raise ValueError(f"sources must be among {RETRIEVERS}, not {self.sources}")

    def with_seed(self, seed: int) -> "Settings":
        """Return a copy that uses ``seed`` for user sampling, ALS and the ranker."""
        return apply_overrides(
            self, {section: {"seed": seed} for section in ("split", "als", "ranker")}
        )


S = TypeVar("S")


def apply_overrides(settings: S, overrides: Mapping[str, Any]) -> S:
    """Return a copy of ``settings`` with nested overrides (e.g. from a JSON file) applied."""
    unknown_keys = set(overrides) - {f.name for f in fields(settings)}
    if unknown_keys:
        raise ValueError(
            f"{type(settings).__name__} has no setting {sorted(unknown_keys)}"
        )
    updates = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            updates[name] = apply_overrides(current, value)
        else:
            updates[name] = tuple(value) if isinstance(current, tuple) else value
    return replace(settings, **updates)


def warn_if_reduced(
    settings: FactorSettings | RankerSettings, *field_names: str
) -> None:
    """Log a warning if any of the given fields is below its production default."""
    defaults = type(settings)()
    reduced = [
        f"{name} {getattr(settings, name)} instead of {getattr(defaults, name)}"
        for name in field_names
        if getattr(settings, name) < getattr(defaults, name)
    ]
    if reduced:
        logger.warning(
            "training with reduced %s: %s", type(settings).__name__, ", ".join(reduced)
        )


FULL_SETTINGS = Settings()

# For trial runs: FULL_SETTINGS with fewer factors and rounds, and lower early-stopping patience.
QUICK_SETTINGS = Settings(
    als=FactorSettings(factors=16, rounds=6),
    ranker=RankerSettings(rounds=5, patience=3),
)
