"""Mix sources to target weights using pivotal sampling (Deville and Tille 1998).

All documents in a source have the same, usually fractional, expected number of copies. Rounding
them independently would let the source's total drift. Instead, two undecided documents at a time
randomly redistribute their fractions until one is an integer, preserving their expected copies and
combined word count. The other is then paired with the next document. Bounded groups are reduced in
parallel and each passes its one undecided document up a tree, so a source that makes up most of
the corpus does not cause skew.

Only built-in Spark functions are used. Random draws are derived from hashes, so results are
deterministic across reruns, task retries and partitionings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from nextread.llm.frames import (
    left_join_as_struct,
    broadcast_if_small,
    temp_column_name,
)
from nextread.operators.joins import union_all
from nextread.operators.ordering import add_global_row_number
from nextread.sources.scratch import ScratchTable, materialize, materialize_result

Weights = Mapping[str | None, float] | Sequence[float]

_UNDECIDED_SCHEMA = "struct<unit: long, size: long, mass: double>"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix has ``total`` times the corpus word count and at most ``max_copies`` of any document.
    Each node of the reduction tree combines about ``fan_in`` documents.
    """

    total: float = 1.5
    max_copies: int = 2
    seed: int = 42
    fan_in: int = 256


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the copy count for each row of ``docs`` from its ``doc_id``, ``source`` and ``text``.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin
    to the sources in code point order. Null is treated as a regular source and sorts last. The mix
    is split by weight; any amount a source can't supply within ``max_copies`` is redistributed
    among the others.

    The result has ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (words sampled). A source misses its target by at most half
    a document. Null and blank texts have size 0 and are never sampled. Duplicate rows are treated
    as separate documents, so their copy counts may differ by one. Empty input gives empty output.
    Only the word counts of the texts are stored, so text length is not a constraint.
    """
    sizes, sources, rounded_up = _round_copies(docs, weights, settings)
    with_copies = _add_copy_counts(
        sizes.rows, col("unit"), sources, rounded_up, "share", "copies"
    )
    copies = when(col("size") > 0, col("copies")).otherwise(0)
    return with_copies.select(
        "doc_id",
        "source",
        "size",
        "share.source_size",
        "share.target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    copy_column: str = "copy",
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, numbering copies from 1 in ``copy_column``.

    All columns of ``docs`` are preserved. If ``copy_column`` collides with one of them,
    underscores are appended until the name is unique.
    """
    while copy_column.lower() in map(str.lower, docs.columns):
        copy_column += "_"
    sizes, sources, rounded_up = _round_copies(docs, weights, settings)
    sizes.drop()
    share_col = temp_column_name()
    copies_col = temp_column_name()
    non_blank = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    with_copies = _add_copy_counts(
        non_blank,
        _rounding_unit_key(settings),
        sources,
        rounded_up,
        share_col,
        copies_col,
    )
    copy_numbers = explode(sequence(lit(1), col(copies_col)))
    return (
        with_copies.filter(col(copies_col) > 0)
        .withColumn(copy_column, copy_numbers)
        .drop(share_col, copies_col)
    )


def compute_source_targets(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Add a ``target`` column to a table with one row per ``source`` and its ``source_size``.

    Uses water-filling: each target is a common level times the source's weight, capped at its
    capacity. Each iteration raises the level to redistribute the shortfall of the capped sources,
    until no more sources reach their cap.
    """
    ordered = add_global_row_number(sizes, [asc_nulls_last("source")], "place").rows
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(key), value) for key, value in weights.items()
        ]
        weight = coalesce(*cases, lit(0)).cast("double")
    else:
        weight = lit([float(value) for value in weights])[col("place") % len(weights)]
    capacity = settings.max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        remaining = settings.total * F.sum("source_size") - F.sum(
            capacity * is_capped.cast("int")
        )
        next_level = ordered.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return ordered.withColumn("target", least(capacity, level * weight)).drop(
                "place"
            )
        level = next_level


def pivot(entries: Column, seed: int) -> Column:
    """Apply pivotal sampling to an array of undecided (``unit``, ``size``, ``mass``) structs.

    A document's mass is the expected word count of its extra copy, between 0 and its size. The
    result holds the units rounded up to their full size (``raised``) and the one document that is
    still undecided (``open``). All others were rounded down to 0.
    """

    def pivot_step(acc: Column, incoming: Column) -> Column:
        current = acc["open"]
        total = current["mass"] + incoming["mass"]
        # Move the current mass to one end of its range, with probabilities that preserve its mean.
        low = greatest(total - incoming["size"], lit(0.0))
        high = least(total, current["size"])
        draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), current["unit"], incoming["unit"]), 11
            )
            / 2**53
        )
        current_wins = draw * (high - low) < current["mass"] - low

        def transfer_mass(winner: Column, loser: Column) -> Column:
            def build_state(
                document: Column, mass: Column, rounded_up: Column
            ) -> Column:
                undecided = document.withField("mass", mass)
                return struct(undecided.alias("open"), rounded_up.alias("raised"))

            with_winner = array_append(acc["raised"], winner["unit"])
            return when(
                total >= winner["size"],
                build_state(loser, total - winner["size"], with_winner),
            ).otherwise(build_state(winner, total, acc["raised"]))

        return when(current_wins, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    initial = struct(entries[0], array()).cast(
        f"struct<open: {_UNDECIDED_SCHEMA}, raised: array<long>>"
    )
    return aggregate(F.slice(entries, 2, F.size(entries)), initial, pivot_step)


def _rounding_unit_key(settings: MixSettings) -> Column:
    """Return the hash key that identifies a row for rounding and sets its position in the tree."""
    prefixed_source = concat(lit(":"), "source")
    return xxhash64(lit(settings.seed), "doc_id", prefixed_source, "text")


def _round_copies(
    docs: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[ScratchTable, DataFrame, DataFrame]:
    """Return the row sizes, per-source targets and sampling rates, and units with an extra copy.

    A ``unit`` is a group of duplicate rows: ``rows`` in total, of which ``raised`` are rounded up.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or settings.fan_in < 2:
        raise ValueError(
            "mixing needs weights, none negative, and a fan_in of at least 2"
        )
    size = word_count("text").alias("size")
    unit = _rounding_unit_key(settings).alias("unit")
    sizes = ScratchTable(docs.select("doc_id", "source", size, unit), "sizes")
    totals = sizes.rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / settings.fan_in).alias("leaves"),
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    sources = materialize(
        compute_source_targets(totals, weights, settings).withColumn("rate", rate),
        "mix",
    )
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    sources = broadcast_if_small(sources, octet_length("source"))

    units = sizes.rows.filter(col("size") > 0).groupBy("source", "unit", "size")
    units = left_join_as_struct(
        units.agg(count("*").alias("rows")), sources, "share", source=col("source")
    )
    rounded_up = materialize_result(
        lambda: _select_rounded_up_units(units, max_leaves, settings), "raised"
    )
    return sizes, sources, broadcast_if_small(rounded_up)


def _select_rounded_up_units(
    units: DataFrame, num_nodes: int, settings: MixSettings
) -> DataFrame:
    """Return the units that get extra copies and how many of their rows are rounded up.

    Duplicate rows pool their fractions first, so at most one of them enters the reduction tree.
    """
    expected_extra = col("share.rate") % 1 * col("rows")
    mass = expected_extra % 1 * col("size")
    undecided = units.filter(mass > 0).select(
        "source",
        pmod("unit", "share.leaves").alias("node"),
        struct("unit", "size", mass).cast(_UNDECIDED_SCHEMA).alias("open"),
    )
    pooled = units.filter(col("rows") > 1).select(
        "unit", "rows", floor(expected_extra).alias("raised")
    )
    sampled = _reduce_tree(undecided, num_nodes, settings).select(
        "unit", lit(1), lit(1)
    )
    aggregations = F.max("rows").alias("rows"), F.sum("raised").alias("raised")
    return (
        pooled.union(sampled)
        .groupBy("unit")
        .agg(*aggregations)
        .filter(col("raised") > 0)
    )


def _reduce_tree(
    undecided: DataFrame, num_nodes: int, settings: MixSettings
) -> DataFrame:
    """Tree-reduce at most ``num_nodes`` leaves per source and return each rounded-up ``unit``."""
    levels = []
    while True:
        groups = undecided.groupBy("source", "node").agg(
            sort_array(collect_list("open"))
        )
        reduced = groups.toDF("source", "node", "entries").select(
            "source",
            "node",
            pivot(col("entries"), settings.seed + len(levels)).alias("fold"),
        )
        levels.append(materialize(reduced, "pivots"))
        if num_nodes == 1:
            break
        parent = floor(col("node") / settings.fan_in).alias("node")
        undecided = levels[-1].select("source", parent, "fold.open")
        num_nodes = -(-num_nodes // settings.fan_in)
    root_rounded_up = (
        levels[-1].select("fold.open.*").filter(2 * col("mass") >= col("size"))
    )
    rounded_up = [
        level.select(explode("fold.raised").alias("unit")) for level in levels
    ]
    return union_all([*rounded_up, root_rounded_up.select("unit")])


def _add_copy_counts(
    df: DataFrame,
    unit: Column,
    sources: DataFrame,
    rounded_up: DataFrame,
    share_col: str,
    copies_col: str,
) -> DataFrame:
    """Add the source's statistics as the struct ``share_col`` and the count as ``copies_col``."""
    extra_col = temp_column_name()
    rate = col(share_col)["rate"]
    df = left_join_as_struct(df, rounded_up, extra_col, unit=unit)
    if not rounded_up.filter(col("raised") < col("rows")).isEmpty():
        df = _allocate_extra_copies(df, extra_col)
    df = left_join_as_struct(df, sources, share_col, source=col("source"))
    rounded = when(col(extra_col).isNull(), floor(rate)).otherwise(ceil(rate))
    return df.withColumn(copies_col, rounded.cast("int")).drop(extra_col)


def _allocate_extra_copies(df: DataFrame, extra_col: str) -> DataFrame:
    """Keep the ``extra_col`` struct on exactly ``raised`` rows per unit and null it on the rest.

    Rows are numbered over sorted range partitions, so large units are spread across tasks. Arrival
    order only breaks ties between rows that match in every column, so it never affects the result.
    """
    is_partial = coalesce(col(extra_col)["raised"] < col(extra_col)["rows"], lit(False))
    tiebreaker = monotonically_increasing_id().alias("arrival")
    partial_rows = df.filter(is_partial).select(struct("*").alias("row"), tiebreaker)
    partial_rows = ScratchTable(partial_rows, "repeats")
    row = col("row")
    sort_keys = [row[extra_col]["unit"], xxhash64(row.cast("string")), "arrival"]
    numbered = add_global_row_number(partial_rows.rows, sort_keys, "turn").rows
    partial_rows.drop()
    extra_or_null = when(
        col("turn") % row[extra_col]["rows"] < row[extra_col]["raised"], row[extra_col]
    )
    allocated = numbered.select(
        row.withField(extra_col, extra_or_null).alias("row")
    ).select("row.*")
    return df.filter(~is_partial).union(allocated)
