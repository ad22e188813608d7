"""Tests for per-source mixing targets and pivotal rounding."""

import random
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, lit, struct

from nextread.llm import jobs, mixing
from nextread.llm.mixing import MixSettings
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    extra_columns_unchanged,
    read_rows,
    with_extra_columns,
)
from tests.support import (
    create_df,
    get_physical_plan,
    session_options,
    to_pandas,
    collect_sorted,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def targets(spark, sizes: dict, weights, settings=MixSettings()) -> dict:
    sizes_df = create_df(spark, list(sizes.items()), "source string, source_size long")
    targets_df = mixing.compute_source_targets(sizes_df, weights, settings)
    return dict(targets_df.select("source", "target").collect())


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {None: 400, "é": 0, "b": 500, "a": 90, "B": 10}
    expected = {"B": 20, "a": 180, "b": 500, "é": 0, None: 800}
    assert targets(spark, sizes, (5, 2, 1)) == pytest.approx(expected)
    assert targets(
        spark, sizes, {"b": 1, None: 3}, MixSettings(total=0.4)
    ) == pytest.approx({"B": 0, "a": 0, "b": 100, "é": 0, None: 300})
    assert targets(spark, {"a": 1, "b": 9}, [1], MixSettings(total=5)) == {
        "a": 2,
        "b": 18,
    }


def test_rounding_preserves_total_and_expected_copies_per_document(spark):
    sizes = [5, 40, 1, 17, 17]
    probabilities = [0.9, 0.3, 0.5, 0.1, 0.6]
    num_trials = 20_000
    entries = [
        struct(col("id") * 10 + unit, lit(size), lit(size * probability))
        for unit, (size, probability) in enumerate(
            zip(sizes, probabilities, strict=True)
        )
    ]
    entries = array(*entries).cast(
        "array<struct<unit: long, size: long, mass: double>>"
    )
    mean_copies = [0.0] * len(sizes)
    for ((residual, rounded_up),) in (
        spark.range(num_trials).select(mixing.pivot(entries, 1)).collect()
    ):
        masses = {unit % 10: sizes[unit % 10] for unit in rounded_up} | {
            residual.unit % 10: residual.mass
        }
        assert (
            sum(masses.values()) == pytest.approx(28.9)
            and 0 <= residual.mass <= residual["size"]
        )
        for unit, mass in masses.items():
            mean_copies[unit] += mass / sizes[unit] / num_trials
    assert mean_copies == pytest.approx(probabilities, abs=0.015)


def test_skewed_source_meets_target_with_deep_aggregation_tree(spark):
    rng = random.Random(1)
    sources = ["hot"] * 2000 + ["mild"] * 300 + [None] * 900
    rows = [(i, source, "w " * rng.randint(1, 30)) for i, source in enumerate(sources)]
    docs = create_df(spark, rows, DOCS_SCHEMA)
    settings = MixSettings(total=1.1, fan_in=8)
    plan = mixing.plan_mix(docs, (5, 2, 1), settings)
    errors_df = plan.groupBy("source").agg(
        F.sum("taken") - F.max("target"), collect_set("copies")
    )
    actual = {
        source: (abs(error) <= 15, set(copies))
        for source, error, copies in errors_df.collect()
    }
    assert actual == {"hot": (True, {1, 2}), "mild": (True, {2}), None: (True, {0, 1})}
    with session_options(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        repartitioned_plan = mixing.plan_mix(docs.repartition(7), (5, 2, 1), settings)
        assert collect_sorted(
            repartitioned_plan.select("doc_id", "copies")
        ) == collect_sorted(plan.select("doc_id", "copies"))


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [(i, "a" if i % 2 else None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "b", "no id"),
        (50, "b", "twice over"),
        (50, "b", "twice over"),
        (51, "c", ""),
    ]
    docs = with_extra_columns(
        create_df(spark, rows, DOCS_SCHEMA), "size", "unit", "share", "copies"
    )
    plan = to_pandas(mixing.plan_mix(docs, (5, 2, 1))).fillna({"doc_id": -1})
    assert sorted(plan["size"]) == sorted(
        len((row[2] or "").encode().split()) for row in rows
    )
    mixed_rows = mixing.mix_sources(docs, (5, 2, 1)).toArrow().to_pylist()
    doc_ids = sorted(
        -1 if row["doc_id"] is None else row["doc_id"] for row in mixed_rows
    )
    assert doc_ids == sorted(plan.doc_id.repeat(plan.copies)) and doc_ids.count(50) == 4
    assert {row["copy"] for row in mixed_rows} == {1, 2}
    assert all(
        extra_columns_unchanged(row, "size", "unit", "share", "copies")
        for row in mixed_rows
    )


@pytest.mark.parametrize("repeated_id", [0, None])
def test_meets_targets_with_many_duplicate_documents(spark, repeated_id):
    rows = [(repeated_id, "x", "a b c d", i) for i in range(1000)]
    rows += [(i // 3, "y", "a b c d", i) for i in range(1000, 3000)]
    docs = with_extra_columns(
        create_df(spark, rows, f"{DOCS_SCHEMA}, turn int"), "row", "arrival", "_range"
    )
    grouped_plan = mixing.plan_mix(docs, [1, 2]).groupBy("source", "target")
    totals_df = grouped_plan.agg(
        F.sum("taken"), count("*"), F.min("copies"), F.max("copies")
    )
    assert collect_sorted(totals_df) == [
        ("x", 6000, 6000, 1000, 1, 2),
        ("y", 12_000, 12_000, 2000, 1, 2),
    ]
    mixed_df = mixing.mix_sources(docs, [1, 2])
    assert collect_sorted(mixed_df.groupBy("source").count()) == [
        ("x", 1500),
        ("y", 3000),
    ]
    assert extra_columns_unchanged(
        mixed_df.where("source = 'x'").first().asDict(), "row", "arrival", "_range"
    )
    with session_options(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        repartitioned_df = mixing.mix_sources(docs.repartition(7), [1, 2])
        assert collect_sorted(
            repartitioned_df.select("turn", "copy")
        ) == collect_sorted(mixed_df.select("turn", "copy"))


def test_job_meets_all_targets_without_python_udfs(spark, sample):
    result_df = jobs.source_mix(spark, sample)
    plan = to_pandas(result_df)
    docs = read_rows(sample, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in docs}
    assert dict(zip(plan.doc_id, plan["size"], strict=True)) == sizes
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert (plan.taken <= 2 * plan["size"]).all()
    for _, rows in plan.groupby("source"):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_job_targets_match_iterative_redistribution(spark, sample):
    plan = to_pandas(jobs.source_mix(spark, sample))
    sizes = plan.groupby("source")["size"].sum().to_dict()
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    expected = dict.fromkeys(sizes, 0.0)
    excess = 1.5 * sum(sizes.values())
    while excess > 1e-6:
        active_weights = {
            source: weights[source]
            for source in sizes
            if expected[source] < 2 * sizes[source]
        }
        share = excess / sum(active_weights.values())
        excess = 0
        for source, weight in active_weights.items():
            uncapped_target = expected[source] + share * weight
            expected[source] = min(uncapped_target, 2 * sizes[source])
            excess += uncapped_target - expected[source]
    assert plan.source_size.tolist() == plan.source.map(sizes).tolist()
    assert plan.target.tolist() == pytest.approx(plan.source.map(expected).tolist())
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1)[
        plan["size"] > 0
    ].all()
    assert (plan.taken == plan.copies * plan["size"]).all()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mixing.plan_mix(create_df(spark, [], DOCS_SCHEMA), [1, -1])
