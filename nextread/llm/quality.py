"""Document quality scoring with a linear-chain CRF over lines (Lafferty et al. 2001).

Each line is labelled good or bad. Its potential depends on its own features and on those of the
previous and next lines, and a pairwise term favours equal labels on adjacent lines. A document's
score is the length-weighted mean of its lines' forward-backward probabilities of being good.

Only documents are labelled, so line labels are latent and training minimises the cross-entropy
of that score. The model is fitted on a bounded sample; scoring is a single scan with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.functions.matrices import positions_in_runs
from nextread.llm.fitting import minimize, sigmoid
from nextread.llm.frames import (
    add_struct_fields,
    sample_labelled_docs,
    list_array,
    batched_text_udf,
)
from nextread.llm.words import WHITE_SPACE, hash_ranges, splitmix64_mix, split_words
from nextread.sources.scratch import scratch_scope

# Each byte class yields one feature, based on the fraction of a line's bytes in that class.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "sentence_ends": b".!?",
    "punctuation": b",;:'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "stuttered_words",
    "reused_words",
    "starts_with_capital",
    "ends_sentence",
    "repeats_earlier_line",
)
# Added to each likelihood to keep it away from 0, which bounds the loss from a wrong label.
_LABEL_NOISE = 1e-3


@dataclass(frozen=True)
class CrfSettings:
    """Training settings. The sample is capped at ``sample_rows`` texts and ``sample_bytes``."""

    sample_rows: int = 5_000
    sample_bytes: int = 16 << 20
    l2: float = 0.3
    max_steps: int = 60


class LineFeatures(NamedTuple):
    """Line counts per text, and lengths and features per line, for a batch of texts in order."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean of per-line values, or 0 if it has no lines."""
        text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        num_texts = len(self.counts)
        total_lengths = np.bincount(text_idx, self.lengths, num_texts)
        return np.bincount(text_idx, self.lengths * values, num_texts) / np.maximum(
            total_lengths, 1
        )


class LineCrf(NamedTuple):
    """CRF parameters: ``weights`` give unary log-odds; ``coupling`` rewards equal adjacent labels."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def inputs(self, lines: LineFeatures) -> np.ndarray:
        """Build the design matrix: standardised line and neighbour features, edge flags and bias."""
        scaled = np.clip((lines.features - self.center) / self.spread, -8, 8)
        is_first = positions_in_runs(lines.counts) == 0
        is_last = np.roll(is_first, -1)
        prev_scaled = np.roll(scaled, 1, axis=0) * ~is_first[:, None]
        next_scaled = np.roll(scaled, -1, axis=0) * ~is_last[:, None]
        return np.c_[
            scaled, prev_scaled, next_scaled, is_first, is_last, np.ones(len(scaled))
        ]

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole text."""
        return chain_marginals(
            self.inputs(lines) @ self.weights, self.coupling, lines.counts
        )[0]


@scratch_scope()
def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: CrfSettings = CrfSettings()
) -> LineCrf:
    """Fit the CRF to ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Rows with a null id or label and texts with no lines are ignored. With no training data, the
    model gives every line a probability of 0.5.
    """

    def pack_line_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        rows = np.c_[lines.lengths, lines.features].astype(np.float32)
        return list_array(lines.counts * rows.shape[1], rows.ravel())

    sample = sample_labelled_docs(
        docs, labels, ["quality"], settings.sample_rows, settings.sample_bytes
    )
    packed = batched_text_udf(pack_line_features, "array<float>")("text").alias("lines")
    table = sample.select("draw", "quality", packed).toArrow().sort_by("draw")
    rows = (
        pc.list_flatten(table["lines"])
        .to_numpy()
        .reshape(-1, len(FEATURES) + 1)
        .astype(float)
    )
    counts = pc.list_value_length(table["lines"]).to_numpy() // rows.shape[1]
    is_good = table["quality"].to_numpy() > 0
    return fit_line_crf(
        LineFeatures(counts, rows[:, 0], rows[:, 1:]), is_good, settings
    )


def score_quality(docs: DataFrame, model: LineCrf, threshold: float = 0.7) -> DataFrame:
    """Add ``line_scores``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``).

    ``line_scores`` has one probability per non-blank line of ``text``. Null, empty and blank texts
    score 0. A row's result depends only on its text, so duplicate rows get the same result. Empty
    input gives empty output. Each text is scored whole, using about 100 bytes of memory per word
    and 1,000 per line.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        probs = model.marginals(lines)
        columns = [
            list_array(lines.counts, probs),
            np.minimum(lines.weighted_mean(probs), 1),
        ]
        return pa.StructArray.from_arrays(columns, ["line_scores", "score"])

    scored = add_struct_fields(
        docs,
        batched_text_udf(score_batch, "line_scores array<double>, score double")(
            "text"
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute ``FEATURES`` for every non-blank line."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    text_idx = np.repeat(
        np.arange(len(texts)), lines_by_text.value_lengths().to_numpy()
    )[is_non_blank]
    words = split_words(lines, WHITE_SPACE, lower=False)
    line_idx = words.owners()
    hashes = words.hashes()
    word_counts = words.counts()
    starts = words.first_byte[:-1]
    ends = words.first_byte[1:]
    data = words.data.tobytes()

    def byte_fraction(byte_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(code in byte_class for code in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.first_byte)) / (
            ends - starts
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx[mask], minlength=len(lines)) / word_counts

    def is_in_byte_class(offsets: np.ndarray, byte_class: bytes) -> np.ndarray:
        return np.isin(words.data[offsets], list(byte_class))

    features = [
        *(np.sqrt(byte_fraction(byte_class)) for byte_class in _BYTE_CLASSES.values()),
        np.log(word_counts),
        np.log((ends - starts) / word_counts),
        word_fraction(words.ends - words.starts <= 3),
        word_fraction((hashes == np.roll(hashes, -1)) & (words.remaining() > 1)),
        word_fraction(_is_duplicate(hashes, line_idx)),
        is_in_byte_class(starts, _BYTE_CLASSES["capitals"]),
        is_in_byte_class(ends - 1, _BYTE_CLASSES["sentence_ends"]),
        _is_duplicate(hash_ranges(words.data, starts, ends), text_idx, "stable"),
    ]
    counts = np.bincount(text_idx, minlength=len(texts))
    return LineFeatures(
        counts, pc.utf8_length(lines).to_numpy(), np.column_stack(features)
    )


def chain_marginals(
    log_odds: np.ndarray, coupling: float, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run forward-backward over consecutive chains whose lengths are given by ``counts``.

    Returns each line's probability of being good, and the expected number of adjacent pairs with
    equal labels, summed over all chains.
    """
    log_odds = np.clip(log_odds, -30, 30)
    positions = positions_in_runs(counts)
    remaining_lines = np.repeat(counts, counts) - 1 - positions
    forward = _filtered_log_odds(log_odds, coupling, positions)
    backward = _filtered_log_odds(log_odds[::-1], coupling, remaining_lines[::-1])[::-1]
    left = forward[remaining_lines > 0]
    right = backward[positions > 0]
    agreement = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - log_odds), agreement.sum()


def fit_line_crf(
    lines: LineFeatures, is_good: np.ndarray, settings: CrfSettings
) -> LineCrf:
    """Fit the CRF by minimising the cross-entropy of the document scores.

    The gradient is a finite difference of the marginals, with the potentials perturbed along the
    loss's gradient with respect to the marginals (Domke 2010). This costs one extra
    forward-backward pass.
    """
    num_features = len(FEATURES)
    model = LineCrf(
        np.zeros(num_features),
        np.ones(num_features),
        np.zeros(3 * num_features + 3),
        0.0,
    )
    if not len(lines.lengths):
        return model
    model = model._replace(
        center=lines.features.mean(0), spread=lines.features.std(0) + 0.05
    )
    inputs, eps = model.inputs(lines), 1e-6
    text_idx = np.repeat(np.arange(len(is_good)), lines.counts)
    line_weights = lines.lengths / np.bincount(text_idx, lines.lengths)[text_idx]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs @ params[:-1]
        coupling = params[-1]
        probs, agreement = chain_marginals(log_odds, coupling, lines.counts)
        scores = lines.weighted_mean(probs)
        likelihood = np.where(is_good, scores, 1 - scores) + _LABEL_NOISE
        prob_grad = (np.where(is_good, -1, 1) / likelihood)[text_idx] * line_weights
        perturbed_probs, perturbed_agreement = chain_marginals(
            log_odds + eps * prob_grad, coupling, lines.counts
        )
        gradient = (
            np.r_[(perturbed_probs - probs) @ inputs, perturbed_agreement - agreement]
            / eps
        )
        loss = settings.l2 / 2 * (params @ params) - np.log(likelihood).sum()
        return loss, gradient + settings.l2 * params

    params = minimize(objective, np.r_[model.weights, 1.0], settings.max_steps)
    return model._replace(weights=params[:-1], coupling=params[-1])


def _filtered_log_odds(
    log_odds: np.ndarray, coupling: float, place: np.ndarray
) -> np.ndarray:
    """Return each line's log-odds given that line and the preceding lines in its chain.

    ``place`` is each line's position in its chain. Prefix products of the 2 x 2 transfer matrices
    are computed by recursive doubling, so a million-line text takes twenty vectorised steps
    instead of a million.
    """
    p_same = sigmoid(np.clip(coupling, -20, 20))
    odds = np.exp(log_odds)
    transitions = np.where(
        place > 0, np.array([[p_same, 1 - p_same], [1 - p_same, p_same]])[..., None], 1
    )
    products = transitions * np.array([np.ones(len(odds)), odds])
    stride, active = 1, np.flatnonzero(place)
    while len(active):
        left = products.take(active - stride, 2)
        right = products.take(active, 2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., active] = combined / combined.sum((0, 1))
        stride *= 2
        active = active[place[active] >= stride]
    return np.log(products[0, 1] / products[0, 0])


def _is_duplicate(
    hashes: np.ndarray, groups: np.ndarray, kind: str | None = None
) -> np.ndarray:
    """Flag all but one occurrence of each hash per group; a stable sort leaves the first unflagged."""
    keys = hashes + splitmix64_mix(groups.astype(np.uint64))
    order = np.argsort(keys, kind=kind)
    mask = np.zeros(len(keys), bool)
    mask[order[1:]] = np.diff(keys[order]) == 0
    return mask
