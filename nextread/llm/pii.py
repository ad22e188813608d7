"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Strict formats that pass validation, such as a Luhn-valid card number, are always detected. In
addition, loose generators produce overlapping candidate spans, gradient-boosted trees score them by
format and context, and a calibrated threshold per PII kind filters them. Each row depends only on
its own text, so there is no shuffle and no risk of key skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from nextread.llm.frames import temp_column_name
from nextread.llm.pii_candidates import (
    PII_KINDS,
    find_strict_matches,
    describe,
    generate_candidates,
)
from nextread.llm.pii_examples import generate_synthetic_examples
from nextread.llm.pii_model import SpanModel, fit_span_model
from nextread.llm.spans import let, preceding_max_end, replace_spans


def fit_on_synthetic_examples(
    spark: SparkSession, num_examples: int = 8_000
) -> SpanModel:
    """Train a span model on synthetic data, for corpora without labeled spans."""
    return fit_span_model(generate_synthetic_examples(spark, num_examples))


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans in ``text``, sorted by ``start`` and then in ``PII_KINDS`` order.

    Each span has ``kind``, ``start`` and ``end`` in code points, ``probability``, and ``is_base``,
    which is true for strict matches. Strict matches are always kept. Any other span is dropped if
    another span contains it; among spans with equal offsets, the most probable is kept. Null and
    empty texts return an empty array.
    """

    def to_sortable_span(match: Column, is_added: bool, probability: Column) -> Column:
        """Build a span struct that sorts after every span containing it."""
        return struct(
            match["start"].alias("start"),
            (-match["end"]).alias("shortness"),
            lit(is_added).alias("is_added"),
            (-probability).alias("doubt"),
            match["kind"].alias("kind"),
            match["end"].alias("end"),
        )

    def score_candidate(match: Column) -> Column:
        probability = let(
            describe(match), lambda features: model.probability(match["kind"], features)
        )
        return to_sortable_span(match, True, probability)

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            preceding_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: ~s["is_added"] | (s["end"] > max_ends[i])
            ),
        )

    def to_keyed_output(span: Column) -> Column:
        output_span = struct(
            lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (-span["doubt"]).alias("probability"),
            (~span["is_added"]).alias("is_base"),
        )
        return struct(span["start"], span["kind"], output_span.alias("shown"))

    strict_spans = transform(
        find_strict_matches(text),
        lambda match: to_sortable_span(match, False, lit(1.0)),
    )
    accepted_spans = F.filter(
        transform(generate_candidates(text), score_candidate),
        lambda span: -span["doubt"] >= model.setting("threshold", span["kind"]),
    )
    selected_spans = let(
        sort_array(concat(strict_spans, accepted_spans)), drop_nested_spans
    )
    return sort_array(transform(selected_spans, to_keyed_output))["shown"]


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the result of ``detect_pii_spans`` on each row's ``text``.

    Duplicate rows get identical spans, and empty input gives empty output. Texts are searched in
    full regardless of length.
    """
    return docs.withColumn("spans", detect_pii_spans(col("text"), model))


def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. If given, ``length_column`` is set
    to the new length of each redacted text. Rows without PII, including null texts, are unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    spans_col = temp_column_name()
    annotated_df = docs.withColumn(spans_col, detect_pii_spans(col("text"), model))
    redacted_df = annotated_df.withColumn(
        "text", replace_spans(col("text"), col(spans_col), build_placeholder)
    )
    if length_column:
        length = when(size(spans_col) > 0, F.length("text")).otherwise(
            col(length_column)
        )
        redacted_df = redacted_df.withColumn(length_column, length)
    return redacted_df.drop(spans_col)
