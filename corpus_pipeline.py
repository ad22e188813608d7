"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` has ``doc_id``, ``text`` and
``source``; other columns pass through. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Empty input yields empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from nextread.llm import decontamination, mixing, pii, simhash, toxicity
from nextread.llm.frames import read_table
from nextread.llm.jobs import SOURCE_WEIGHTS
from nextread.sources.scratch import ScratchTable, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled documents.

    Null and empty texts are scored as having no words. If there are no toxic labels, all rows are
    kept. Duplicate rows are either all kept or all dropped.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_dfs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the lowest id, even if that row is duplicated.

    Null and blank texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and leaving null texts unchanged.

    If an ``n_chars`` column exists, it is updated to the new length of each modified text.
    Duplicate rows are redacted identically.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact(docs, pii.fit_on_synthetic_examples(spark), length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and add a ``copy`` index.

    A null source is treated as a separate source. Null and blank texts contribute nothing and are
    dropped. Duplicate rows count as separate documents. If a ``copy`` column already exists, the
    new column is named ``copy_``.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        with scratch_scope():
            stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
