"""Toxicity classification with a classifier chain (Read et al. 2011).

Each category has a linear model whose features are a text's hashed words, its recurring stems and
the probabilities of all preceding categories. Training uses out-of-fold predictions for those
probabilities, so each model learns how reliable its predecessors are on unseen texts.

The chain is fitted on a bounded sample. Scoring is a single scan with no shuffle.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, xxhash64

from nextread.llm.fitting import log_loss, minimize, sigmoid
from nextread.llm.frames import (
    add_struct_fields,
    sample_labelled_docs,
    list_array,
    batched_text_udf,
)
from nextread.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_ranges,
    split_words,
)
from nextread.operators.ordering import top_k
from nextread.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# Keywords that assign a category to texts already labelled toxic. They are not used for scoring.
CATEGORY_TERMS = {
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
    "profanity": ("asshole", "bastard", "bitch", "fuck", "fucking", "shit"),
    "insult": (
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
        "ugly",
    ),
}
# Lengths in bytes of the word prefixes used as stems.
STEM_BYTES = (4, 5, 6, 7)
# Batch size for vocabulary lookups, which keeps intermediate arrays small.
_BLOCK_WORDS = 1 << 18


@dataclass(frozen=True)
class ChainSettings:
    """Sampling limits and hyperparameters for a classifier chain.

    Training reads at most ``sample_rows`` labelled texts and ``sample_bytes`` in total.

    Each model keeps up to ``vocabulary`` words: those most over-represented in its category whose
    G statistic is at least ``min_evidence``. Without this test, spurious weights on the many rare
    words in a long text would accumulate and determine the prediction.

    A stem is recurring if it is shared by two words at most ``stem_window`` words apart.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 96 << 20
    folds: int = 4
    vocabulary: int = 20_000
    min_evidence: float = 15.0
    l2: float = 1.0
    stem_window: int = 100


class WordBags(NamedTuple):
    """Sparse bag-of-words matrix for ``size`` texts: distinct (row, code) pairs in parallel arrays."""

    size: int
    rows: np.ndarray
    codes: np.ndarray

    def restrict(self, vocabulary: np.ndarray) -> "WordBags":
        """Filter to the words in a sorted vocabulary and re-encode them as vocabulary indices."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        matches = []
        splits = range(_BLOCK_WORDS, len(self.codes), _BLOCK_WORDS)
        for rows, codes in zip(
            np.split(self.rows, splits), np.split(self.codes, splits)
        ):
            candidates = np.flatnonzero(prefilter[codes.astype(np.uint16)])
            indices = np.searchsorted(vocabulary, codes[candidates]).astype(np.int32)
            in_vocab = vocabulary.take(indices, mode="clip") == codes[candidates]
            matches.append((rows[candidates[in_vocab]], indices[in_vocab]))
        return WordBags(self.size, *map(np.concatenate, zip(*matches, strict=True)))


class CategoryModel(NamedTuple):
    """Logistic regression for one category, over words and preceding categories' probabilities."""

    vocabulary: np.ndarray
    word_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, bags: WordBags, upstream_probs: np.ndarray) -> np.ndarray:
        """Return the probability of this category for each text."""
        features = bags.restrict(self.vocabulary)
        word_scores = np.bincount(
            features.rows, self.word_weights[features.codes], bags.size
        )
        return sigmoid(word_scores + upstream_probs @ self.earlier_weights + self.bias)


class ClassifierChain(NamedTuple):
    """Category models in prediction order; the last category is the overall label."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]
    stem_window: int

    def without_examples(self) -> list[str]:
        """Return the categories with no positive examples, which always get probability 0."""
        return [
            name
            for name, model in zip(self.categories, self.links)
            if model.bias == -np.inf
        ]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct column with the probability of each category."""

        def predict(texts: pa.Array) -> pa.Array:
            bags = build_word_bags(texts, self.stem_window)
            probs = np.empty((len(texts), 0))
            for model in self.links:
                probs = np.c_[probs, model.predict(bags, probs)]
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return batched_text_udf(
            predict, ", ".join(f"`{name}` double" for name in self.categories)
        )(text)


def build_word_bags(
    texts: pa.Array, stem_window: int = ChainSettings.stem_window
) -> WordBags:
    """Return each text's distinct words and recurring stems as 31-bit hashes, ordered by text.

    Stems pool evidence across the inflections of a word and generalize to forms absent from the
    training data. A stem must recur, because harmless words occasionally share the same prefix.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    stems = [_recurring_stems(words, size, stem_window) for size in STEM_BYTES]
    keys = np.sort(np.concatenate([_pack_keys(words.owners(), words.hashes()), *stems]))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return WordBags(len(texts), keys >> 32, keys.astype(np.int32))


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Mapping[str, Sequence[str]] = CATEGORY_TERMS,
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain from binary ``labels`` (``doc_id``, ``toxic``), deriving categories by keyword.

    A toxic text is assigned to every category in ``terms`` with a matching keyword, or to
    ``implicit`` if none match. The chain predicts these categories followed by ``toxic``.
    """
    sample = sample_labelled_docs(
        docs, labels, ["toxic"], settings.sample_rows, settings.sample_bytes
    )
    is_toxic = col("toxic") > 0

    def contains_any(words: Sequence[str]) -> Column:
        return col("text").rlike(
            rf"(?i)\b(?:{'|'.join(rf'\Q{word}\E' for word in words)})\b"
        )

    targets = {name: is_toxic & contains_any(words) for name, words in terms.items()}
    targets["implicit"] = is_toxic & ~contains_any(
        [word for words in terms.values() for word in words]
    )
    targets["toxic"] = is_toxic
    return _fit_classifier_chain(sample, targets, settings)


@scratch_scope()
def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain on ``labels``, which has ``doc_id`` and a 0/1 column for each of ``categories``.

    Rows with a null id or label are ignored. A category with no positive examples always gets
    probability 0, so with no labels nothing is classified as toxic.
    """
    sample = sample_labelled_docs(
        docs, labels, categories, settings.sample_rows, settings.sample_bytes
    )
    return _fit_classifier_chain(
        sample, {name: col(name) > 0 for name in categories}, settings
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<category>`` column for each category and a ``rejected`` flag.

    A row is rejected if the last category's probability exceeds ``threshold``. Scores depend only
    on the row's full ``text``, so duplicate rows score the same. Null and empty texts have no words
    and get the models' base rates. Empty input yields empty output.
    """
    prob_cols = [f"p_{name}" for name in chain.categories]
    scored = add_struct_fields(
        docs, chain._replace(categories=tuple(prob_cols)).probabilities("text")
    )
    return scored.withColumn("rejected", col(prob_cols[-1]) > threshold)


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, keeping the input schema."""
    return docs.filter(chain.probabilities("text")[chain.categories[-1]] <= threshold)


def _pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack a text index into the high half of an int64 and a 31-bit hash into the low half."""
    return text_indices << 32 | (hashes >> 33).astype(np.int64)


def _recurring_stems(words: TokenizedTexts, size: int, window: int) -> np.ndarray:
    """Return the packed keys of recurring stems of ``size`` bytes.

    Hashes are inverted so that a stem does not collide with a whole word of the same spelling.
    """
    long_words = np.flatnonzero(words.ends - words.starts > size)
    hashes = ~hash_ranges(
        words.data, words.starts[long_words], words.starts[long_words] + size
    )
    sorted_stems = np.sort((hashes >> 33 << 33) | long_words.astype(np.uint64))
    keys = _pack_keys(words.owners()[sorted_stems % (1 << 33)], sorted_stems)
    return keys[1:][(np.diff(keys) == 0) & (np.diff(sorted_stems) <= window)]


def _fit_classifier_chain(
    sample: DataFrame, targets: Mapping[str, Column], settings: ChainSettings
) -> ClassifierChain:
    bags, y_true = _gather(sample, targets.values(), settings.stem_window)
    chain = ClassifierChain(
        tuple(targets),
        fit_category_models(bags, y_true, settings),
        settings.stem_window,
    )
    if empty_categories := chain.without_examples():
        logger.warning(
            "no labelled text is %s, so that is never predicted",
            " or ".join(empty_categories),
        )
    return chain


def _gather(
    sample: DataFrame, targets: Collection[Column], stem_window: int
) -> tuple[WordBags, np.ndarray]:
    """Collect the sample's word bags and targets to the driver in a deterministic order.

    Texts are deduplicated, since duplicates would inflate word statistics and leak across folds.
    """

    def encode_words(texts: pa.Array) -> pa.Array:
        bags = build_word_bags(texts, stem_window)
        return list_array(np.bincount(bags.rows, minlength=bags.size), bags.codes)

    encoded = sample.select(
        xxhash64("text").alias("text_hash"),
        "draw",
        array(*targets).alias("targets"),
        batched_text_udf(encode_words, "array<int>")("text").alias("codes"),
    )
    table = top_k(encoded, ["text_hash"], ["draw"], 1).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    sizes = pc.list_value_length(table["codes"]).to_numpy()
    rows = np.repeat(np.argsort(order).astype(np.int32), sizes)
    y_true = pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(targets))
    return (
        WordBags(len(table), rows, pc.list_flatten(table["codes"]).to_numpy()),
        y_true[order],
    )


def fit_category_models(
    bags: WordBags, y_true: np.ndarray, settings: ChainSettings
) -> tuple[CategoryModel, ...]:
    """Fit one model per column of ``y_true``, using preceding models' out-of-fold predictions."""
    fold_ids = np.arange(bags.size) % settings.folds
    models = []
    upstream_probs = np.empty((bags.size, 0))
    for target in y_true.T:
        words = _candidate_words(bags, target)
        features = bags.restrict(words)
        oof_probs = np.zeros(bags.size)
        for held_out in (fold_ids == fold for fold in range(settings.folds)):
            model = _fit_category_model(
                features, upstream_probs, target, ~held_out, settings
            )
            oof_probs[held_out] = model.predict(features, upstream_probs)[held_out]
        model = _fit_category_model(
            features, upstream_probs, target, np.ones(bags.size, bool), settings
        )
        models.append(model._replace(vocabulary=words[model.vocabulary]))
        upstream_probs = np.c_[upstream_probs, oof_probs]
    return tuple(models)


def _candidate_words(bags: WordBags, target: np.ndarray) -> np.ndarray:
    """Return the words found in at least two positive texts; no fold can select any others."""
    words, counts = np.unique(bags.codes[target[bags.rows]], return_counts=True)
    return words[counts > 1]


def _fit_category_model(
    bags: WordBags,
    upstream_probs: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
    settings: ChainSettings,
) -> CategoryModel:
    """Fit a logistic regression on the texts selected by ``train_mask``.

    Word features are scaled by their log-count ratio (Wang and Manning 2012), so words that are
    nearly exclusive to the category are regularized less.
    """
    if not target[train_mask].any():
        return CategoryModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(upstream_probs.shape[1]),
            -np.inf,
        )
    vocabulary, scale = _select_discriminative_words(
        bags, target & train_mask, ~target & train_mask, settings
    )
    sparse = bags.restrict(vocabulary)
    dense = np.c_[upstream_probs, np.ones(bags.size)]
    vocab_size = len(vocabulary)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = dense @ weights[vocab_size:]
        margins += np.bincount(
            sparse.rows, (scale * weights[:vocab_size])[sparse.codes], bags.size
        )
        errors = (sigmoid(margins) - target) * train_mask
        gradient = np.r_[
            scale * np.bincount(sparse.codes, errors[sparse.rows], vocab_size),
            errors @ dense,
        ]
        loss = log_loss(margins, target) @ train_mask + settings.l2 / 2 * (
            weights @ weights
        )
        return loss, gradient + settings.l2 * weights

    weights = minimize(objective, np.zeros(vocab_size + dense.shape[1]))
    return CategoryModel(
        vocabulary, scale * weights[:vocab_size], weights[vocab_size:-1], weights[-1]
    )


def _select_discriminative_words(
    bags: WordBags,
    positive_mask: np.ndarray,
    negative_mask: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted words over-represented in positive texts and their log-count ratios."""
    num_codes = bags.codes.max(initial=0) + 1
    counts = np.array(
        [
            np.bincount(bags.codes[mask[bags.rows]], minlength=num_codes)
            for mask in (positive_mask, negative_mask)
        ]
    )
    proportions = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = proportions * np.maximum(counts.sum(0), 1)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(0)
    log_ratio = np.subtract(*np.log(counts / proportions + 1))
    significant = np.flatnonzero(
        (counts[0] > 1) & (log_ratio > 0) & (g_statistic >= settings.min_evidence)
    )
    selected = np.sort(
        significant[
            np.argsort(-g_statistic[significant], kind="stable")[: settings.vocabulary]
        ]
    )
    return selected, log_ratio[selected]
