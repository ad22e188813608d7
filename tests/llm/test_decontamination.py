"""Tests for benchmark decontamination, checked against a brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from nextread.llm import decontamination
from nextread.llm.decontamination import OverlapSettings
from nextread.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    extra_columns_unchanged,
    generate_words,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, session_options

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM_WORDS = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[5:18])),
    (3, "Two, words"),
    (None, "same same same"),
    (4, "?!"),
    (5, None),
    (6, "ÉCOLE primaire"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ñ " + ", ".join(ITEM_WORDS[2:20]) + " ...end",
    " ".join(ITEM_WORDS[:12]),
    " ".join(ITEM_WORDS[12:15]),
    " ".join(ITEM_WORDS[:13]) + " " + generate_text(2, 247),
    " ".join(ITEM_WORDS[:13]) + " " + generate_text(2, 248),
    generate_text(3, 60_000) + " two_words",
    "école primaire",
    "ÉCOLE PRIMAIRE",
]


def brute_force(text: str | None) -> dict:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(str(item_id) for item_id in matched_ids - {None}),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@pytest.mark.parametrize(
    "settings", [OverlapSettings(), OverlapSettings(broadcast_bytes=150)]
)
def test_matches_brute_force_regardless_of_broadcast_size(spark, settings):
    docs = with_extra_columns(
        create_docs_df(spark, TEXTS), "n_hit", "word_ranges", "item_id"
    )
    benchmark = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    actual = collect_by_id(
        decontamination.find_contamination(docs, benchmark, settings)
    )
    for doc_id, expected in enumerate(map(brute_force, TEXTS)):
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert extra_columns_unchanged(actual[doc_id], "word_ranges", "item_id")
    assert [actual[len(EDGE_CASE_TEXTS) + case]["contaminated"] for case in (3, 4)] == [
        True,
        False,
    ]


def test_removes_documents_or_spans_without_shuffle(spark):
    docs = create_docs_df(spark, TEXTS)
    benchmark = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    clean_df = decontamination.drop_contaminated(docs.union(docs), benchmark)
    expected_texts = [text for text in TEXTS if not brute_force(text)["contaminated"]]
    assert [row.text for row in clean_df.collect()] == expected_texts * 2
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    redacted = collect_by_id(decontamination.remove_contamination(docs, benchmark))
    assert [redacted[doc_id]["text"] for doc_id in (0, 3, 4, 8)] == [
        None,
        "One",
        "",
        "ñ  ...end",
    ]


def test_multi_pass_search_materializes_hits_without_text(spark, monkeypatch):
    written_tables = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        written_tables.append(spark.read.parquet(path).toArrow())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    docs = with_extra_columns(create_docs_df(spark, TEXTS), "digest", "own")
    benchmark = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    multi_pass_settings = OverlapSettings(broadcast_bytes=100)
    with session_options(spark, NO_BROADCAST_CONF):
        actual = decontamination.find_contamination(
            docs.union(docs), benchmark, multi_pass_settings
        ).collect()
    single_pass = collect_by_id(decontamination.find_contamination(docs, benchmark))
    assert len(actual) == 2 * len(TEXTS)
    assert [row.asDict(recursive=True) for row in actual] == [
        single_pass[row.doc_id] for row in actual
    ]
    assert len(written_tables) > 2 and not any(
        "text" in table.column_names for table in written_tables
    )
    assert (
        0
        < max(map(len, written_tables))
        <= sum(row["n_hit"] > 0 for row in single_pass.values())
    )


def test_hash_collisions_are_not_hits(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, size: np.ones_like(hashes)
    )
    index = decontamination.build_window_index(
        pa.table({"item_id": ["a"], "text": ["b c"]}), 13
    )
    words = split_words(pa.array(["x y z", "a b c"]), NOT_ALPHANUMERIC)
    assert decontamination.find_hits(words, index) == {1: ([1, 3], {frozenset("a")})}


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = decontamination.drop_contaminated(
        create_docs_df(spark, TEXTS), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert clean_df.count() == len(TEXTS)
