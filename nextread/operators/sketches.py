"""Approximate article statistics computed in bounded memory with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from nextread.operators.joins import join_lookup, union_all
from nextread.sources.scratch import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
# Quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this size has a count error below 1/35000 of the total row count.
_TRACKED_ITEMS = 90_000
# Per-task sketches are first merged into this many groups to keep the final merge small.
_SKETCH_GROUPS = 64


def estimate_audiences(impressions: DataFrame) -> DataFrame:
    """Return exact counts and approximate distinct users and reading-time quantiles per article."""
    minutes = when(col("timespent") > 0, col("timespent"))
    quantiles = percentile_approx(minutes, [0.5, 0.9], _QUANTILE_ACCURACY)
    return impressions.groupBy("item_id").agg(
        count("*").alias("row_count"),
        count(minutes).alias("read_count"),
        hll_sketch_estimate(hll_sketch_agg("user_id", _REGISTER_BITS)).alias("users"),
        quantiles[0].alias("median_minutes"),
        quantiles[1].alias("p90_minutes"),
    )


def estimate_frequent_ids(
    df: DataFrame, id_col: str, size: int, tracked: int = _TRACKED_ITEMS
) -> DataFrame:
    """Estimate the ``size`` most frequent IDs, with approximate ``freq`` and a 0-based ``code``."""
    ids = df.select(col(id_col).alias("item"))
    sketches = (
        ids.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(expr(f"approx_top_k_accumulate(item, {tracked}) AS sketch"))
    )
    # Spark can't combine zero sketches; grouping by a constant yields no rows for empty input.
    single_group = sketches.groupBy(lit(True))
    merged = single_group.agg(
        expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch")
    )
    estimates = merged.select(inline(expr(f"approx_top_k_estimate(sketch, {size})")))
    top_ids = materialize(estimates.toDF("item", "freq"), "frequent")
    if top_ids.count() < size:
        # The sketch omits IDs whose frequency is below its error bound. Those are interchangeable,
        # so pad the result with the ``size`` lowest remaining IDs and count them exactly.
        padding = (
            ids.distinct()
            .join(top_ids, "item", "left_anti")
            .orderBy("item")
            .limit(size)
        )
        counts = (
            join_lookup(ids, padding, "item")
            .groupBy("item")
            .agg(count("*").alias("freq"))
        )
        top_ids = union_all([top_ids, counts])
    entry = struct((-col("freq")).alias("rarity"), "item", "freq")
    ranked = top_ids.agg(
        F.slice(sort_array(collect_list(entry)), 1, size).alias("entries")
    )
    return ranked.select(posexplode("entries").alias("code", "entry")).select(
        col("entry.item").alias(id_col), "entry.freq", col("code").cast("bigint")
    )
