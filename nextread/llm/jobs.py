"""Jobs that run each corpus operator on a full input table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from nextread.llm import (
    decontamination,
    jaccard,
    mixing,
    passages,
    periodic_runs,
    pii,
    prefix_trie,
    quality,
    simhash,
    top_k,
    toxicity,
    urls,
    warc,
)
from nextread.llm.frames import read_table
from nextread.sources import files
from nextread.sources.scratch import resolve_output_dir

URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
CLOSE_COPIES = jaccard.JaccardSettings(shingle_words=4, min_similarity=0.85)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-category toxicity probabilities and a verdict for each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).drop("text")


def nearest_vectors(
    spark: SparkSession, sf_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbors of every n-th vector, with components quantized to 1/256."""
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = read_table(spark, sf_dir, "embeddings")
    vectors = vectors.filter(top_k.is_finite_vector(col("embedding")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(col("vec_id") % every == 0)
    return top_k.search_top_k(queries, vectors, k, exclude_self=True)


def archive_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and return the records read back."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format matches."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, sf_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii.find_pii(docs, pii.fit_on_synthetic_examples(spark)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document and report what was removed."""
    cleaned = passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (col("n_repeated") > 0).alias("has_repeat"),
        "n_words",
        "n_repeated",
        "n_removed",
        "source_ids",
        "removed",
        "text",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near-duplicates."""
    clusters = simhash.find_near_duplicate_clusters(
        read_table(spark, sf_dir, "documents")
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(
    spark: SparkSession, sf_dir: str, rules: Sequence[urls.UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its URL, using the ``url_terms`` table if it exists."""
    has_terms = files.exists(spark, f"{sf_dir}/url_terms.parquet")
    vocab = (
        urls.Vocabulary.from_table(read_table(spark, sf_dir, "url_terms"))
        if has_terms
        else None
    )
    return urls.classify_urls(read_table(spark, sf_dir, "pages"), rules, vocab).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        array_join(concat("strict_terms", "soft_terms"), ",").alias("terms"),
        "soft_weight",
    )


def source_mix(
    spark: SparkSession, sf_dir: str, weights: mixing.Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many copies of each document to sample to meet the target source weights."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"), weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def similar_documents(
    spark: SparkSession, sf_dir: str, settings: jaccard.JaccardSettings = CLOSE_COPIES
) -> DataFrame:
    """Cluster documents by exact Jaccard similarity, labeling each cluster with its lowest id."""
    return jaccard.find_similarity_clusters(
        read_table(spark, sf_dir, "documents"), settings
    )


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the number of words saved by sharing it."""
    conversations = prefix_trie.collect_turns(
        read_table(spark, sf_dir, "conversations")
    )
    return prefix_trie.with_terminal_digests(prefix_trie.build_trie(conversations))


def repetition_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetition removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return periodic_runs.find_runs(docs).drop("text")
