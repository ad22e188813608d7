"""The 28 reading-time and reaction statistics computed per user or article.

All of them, including exact medians and modes, are derived from the counts of each combination
of minutes read and reaction. These counts are aggregated map-side, stay small even for the
article with the most impressions, and are additive across batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from nextread.functions.engagement import reaction

USER_PREFIX = "us_"
ITEM_PREFIX = "it_"

# Each statistic is computed over all rows and, tagged "cl_", over engaged rows only.
_POPULATIONS = {"shown": "", "engaged": "cl_"}
# Minutes read (tm); reactions other than dislikes (lk); reactions other than likes (dis).
_MEASURES = {
    "tm": ("mean", "median", "min", "max", "mode", "ratio"),
    "lk": ("mean", "median", "sum", "mode"),
    "dis": ("mean", "median", "sum", "mode"),
}
_TYPES = {
    "mean": "double",
    "median": "double",
    "ratio": "double",
    "min": "int",
    "max": "int",
    "mode": "int",
    "sum": "bigint",
}
_STATISTICS = {
    f"{tag}read_ratio" if stat == "ratio" else f"{measure}_{tag}{stat}": (
        weight,
        measure,
        stat,
    )
    for weight, tag in _POPULATIONS.items()
    for measure, stats in _MEASURES.items()
    for stat in stats
}

# SQL aggregates over a histogram. The weight column {w} is null for values that don't occur.
_FORMULAS = {
    "mean": "sum(value * {w}) / sum({w})",
    "median": (
        "(min(if(2 * {w}_so_far >= {w}_total, double(value), NULL))"
        " + min(if(2 * {w}_so_far > {w}_total, double(value), NULL))) / 2"
    ),
    "ratio": "sum(if(value != 0, {w}, NULL)) / sum(if(value = 0, {w}, NULL))",
    "min": "min(if({w} > 0, value, NULL))",
    "max": "max(if({w} > 0, value, NULL))",
    "mode": "min(if({w} = {w}_most, value, NULL))",
    "sum": "sum(value * {w})",
}


def statistic_names(prefix: str = "") -> list[str]:
    """Return the statistic names in column order."""
    return [prefix + name for name in _STATISTICS]


def statistics_schema(prefix: str = "") -> str:
    """Return the DDL schema of the statistic columns."""
    return ", ".join(
        f"{prefix}{name} {_TYPES[stat]}" for name, (*_, stat) in _STATISTICS.items()
    )


def value_counts(impressions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count impressions per key, ``timespent`` and ``reaction``, as ``shown``."""
    grouped = impressions.groupBy(*keys, "timespent", reaction().alias("reaction"))
    return grouped.agg(count("*").alias("shown"))


def statistics_from_counts(
    counts: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Compute one row of statistics per key from the output of ``value_counts``.

    Mode ties resolve to the smallest value. ``read_ratio`` is the ratio of read to unread rows.
    Any statistic over zero rows is null, including sums.
    """
    histograms = _with_running_weights(_build_histograms(counts, keys), keys)
    per_measure = histograms.groupBy(*keys, "measure").agg(
        *[
            expr(f"{formula.format(w=weight)} AS {weight}_{stat}")
            for weight in _POPULATIONS
            for stat, formula in _FORMULAS.items()
        ]
    )
    return per_measure.groupBy(*keys).agg(
        *[
            expr(
                f"max(if(measure = '{measure}', {weight}_{stat}, NULL)) AS {prefix}{name}"
            )
            for name, (weight, measure, stat) in _STATISTICS.items()
        ]
    )


def compute_entity_statistics(
    impressions: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Compute one row of statistics per key from the impression log."""
    return statistics_from_counts(value_counts(impressions, keys), keys, prefix)


def user_statistics(impressions: DataFrame) -> DataFrame:
    """Compute one row of statistics per user."""
    return compute_entity_statistics(impressions, ["user_id"], USER_PREFIX)


def compute_item_statistics(impressions: DataFrame) -> DataFrame:
    """Compute one row of statistics per article."""
    return compute_entity_statistics(impressions, ["item_id"], ITEM_PREFIX)


def _build_histograms(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total and engaged rows per key, measure and value.

    Repartitioning by key once lets this aggregate and all downstream windows and aggregates share
    a single shuffle.
    """
    unpivoted = counts.repartition(*keys).selectExpr(
        *keys,
        "shown",
        "if(timespent != 0 OR reaction != 0, shown, NULL) AS engaged",
        "stack(3, 'tm', timespent, 'lk', nullif(reaction, -1), 'dis', nullif(reaction, 1))"
        " AS (measure, value)",
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy(*keys, "measure", "value")
        .agg(*[F.sum(weight).alias(weight) for weight in _POPULATIONS])
    )


def _with_running_weights(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)}, measure ORDER BY value"
    cumulative_window = f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    full_window = f"({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    window_exprs = []
    for weight in _POPULATIONS:
        window_exprs += [
            f"sum({weight}) OVER {cumulative_window} AS {weight}_so_far",
            f"sum({weight}) OVER {full_window} AS {weight}_total",
            f"max({weight}) OVER {full_window} AS {weight}_most",
        ]
    return histograms.selectExpr("*", *window_exprs)
