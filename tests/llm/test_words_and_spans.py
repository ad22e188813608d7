"""Test the tokenization, span, optimization and DataFrame helpers shared by the operators."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from nextread.llm import frames
from nextread.llm.fitting import minimize
from nextread.llm.spans import SPANS, replace_spans, prefix_scan
from nextread.llm.words import (
    WHITE_SPACE,
    merge_ranges,
    split_words,
    chunk_texts,
    window_hashes,
)
from tests.llm.support import DOCS_SCHEMA, create_docs_df
from tests.support import create_df, get_physical_plan, session_options, collect_sorted

TEXTS = st.lists(
    st.none() | st.text("abAB é\n\t\x00\U0001f600", max_size=30), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_words_hashes_and_offsets_match_python_split(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], WHITE_SPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    all_words = sum(expected, [])
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert words.spaced()[0] == b"".join(word + b" " for word in all_words)
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )
    for index, text in enumerate(texts):
        word_indices = np.arange(len(expected[index]))
        spans = [
            tuple(span.values())
            for span in words.characters(index, word_indices, word_indices + 1)
        ]
        assert spans == [
            match.span() for match in re.finditer(r"[^ \n\t]+", text or "")
        ]


@pytest.mark.parametrize("size", [1, 2, 3, 8, 13, 50])
def test_window_hashes_are_equal_iff_windows_are_equal(size):
    tokens = np.tile(np.random.default_rng(1).integers(0, 2, 400), 2)
    hashes = split_words(pa.array([" ".join(map(str, tokens))]), WHITE_SPACE).hashes()
    windows = [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]
    actual = window_hashes(hashes, size)[: len(windows)]
    assert len(set(zip(windows, actual))) == len(set(windows)) == len(set(actual))


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 3, None, "b" * 50, "c", "d" * 9, ""])
    chunks = [texts[rows].to_pylist() for rows in chunk_texts(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) == 3


def test_merges_overlapping_and_adjacent_ranges():
    starts, ends = merge_ranges(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.array([1.0, 50, 2000])
    optimum = np.array([3.0, -2, 1])
    actual = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    np.testing.assert_allclose(actual, optimum, atol=1e-2)


def test_prefix_scan_computes_cumulative_sums_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 20, 21, 22, 43, 5000)]
    df = create_df(spark, [(values,) for values in arrays], "values array<int>")
    actual = df.select(prefix_scan(col("values"), lambda acc, x: acc + x)).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(values, initial=0)) for values in arrays
    ]


def test_replace_spans_uses_code_point_offsets_and_merges_overlaps(spark):
    cases = [
        (
            "\U0001f600bc\ufeffefgh",
            [(1, 3), (5, 7), (5, 6), (6, 8)],
            "\U0001f600_\ufeffe_",
        ),
        ("abc", [(0, 1), (1, 3)], "__"),
        ("abc", [], "abc"),
        ("abc", None, "abc"),
        (None, [], None),
    ]
    df = create_df(spark, cases, f"text string, spans {SPANS}, expected string")
    replaced = replace_spans(col("text"), col("spans"), lambda span: lit("_"))
    assert all(
        actual == expected
        for actual, expected in df.select(replaced, "expected").collect()
    )


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    df = spark.range(100)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" in get_physical_plan(
            spark.range(9).join(frames.broadcast_if_small(df), "id")
        )
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
        wide_df = frames.broadcast_if_small(df, lit(100))
        assert "Broadcast" not in get_physical_plan(spark.range(9).join(wide_df, "id"))


def test_labelled_sample_is_bounded_deterministic_and_complete(spark):
    docs_df = create_docs_df(spark, [f"{doc_id:010d}" for doc_id in range(60)])
    docs_df = docs_df.union(
        create_df(spark, [(3, "repeated")] * 50 + [(None, "no id")], DOCS_SCHEMA)
    )
    rows = [(doc_id, None if doc_id == 7 else doc_id % 2) for doc_id in range(40)]
    labels_df = create_df(spark, [*rows, (2, 1), (None, 1)], "doc_id long, toxic int")

    def collect_sample(df, max_rows, max_bytes):
        sampled_df = frames.sample_labelled_docs(
            df, labels_df, ["toxic"], max_rows, max_bytes
        )
        return collect_sorted(sampled_df.select("text", "toxic"))

    assert len(collect_sample(docs_df, 1000, 10**6)) == 39
    assert ("0000000002", 1) in collect_sample(docs_df, 1000, 10**6)
    assert len(collect_sample(docs_df, 1000, 55)) == 5
    assert len(collect_sample(docs_df, 10, 10**6)) == 10
    assert collect_sample(docs_df, 10, 10**6) == collect_sample(
        docs_df.repartition(5), 10, 10**6
    )
