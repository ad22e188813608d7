"""Test the line-level conditional random field (CRF) quality model. Junk lines are synthetic."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from nextread.llm import jobs, quality
from nextread.llm.frames import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    extra_columns_unchanged,
    generate_words,
    read_rows,
    generate_text,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_df, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(seed: int, words: int = 12) -> str:
    return generate_text(seed, words).capitalize() + "."


def junk_line(seed: int, words: int = 12) -> str:
    return " | ".join(generate_words(seed, words))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "\n".join(
            (good_line if n % 3 else junk_line)(9 * n + line) for line in range(n % 5)
        )
        for n in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (None, 1),
        (4, None),
    ]
    return quality.fit_quality(
        create_docs_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_enumeration(coupling):
    counts = np.array([1, 0, 7, 2, 0])
    log_odds = np.random.default_rng(3).normal(0, 2, counts.sum())
    expected_marginals, expected_agreements = [], 0
    for chain in np.split(log_odds, np.cumsum(counts[counts > 0])[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        agreements = (np.diff(paths) == 0).sum(1)
        path_weights = np.exp(paths @ chain + coupling * agreements)
        expected_marginals += list(path_weights @ paths / path_weights.sum())
        expected_agreements += path_weights @ agreements / path_weights.sum()
    actual = quality.chain_marginals(log_odds, coupling, counts)
    np.testing.assert_allclose(actual[0], expected_marginals)
    assert actual[1] == pytest.approx(expected_agreements)


def test_training_gradient_matches_finite_differences(monkeypatch):
    def check_gradient(objective, start, max_steps):
        point = start + np.random.default_rng(0).normal(0, 0.2, len(start))
        steps = 1e-5 * np.eye(len(point))
        numeric_gradient = [
            (objective(point + h)[0] - objective(point - h)[0]) / 2e-5 for h in steps
        ]
        np.testing.assert_allclose(objective(point)[1], numeric_gradient, atol=1e-3)
        return point

    monkeypatch.setattr(quality, "minimize", check_gradient)
    texts = [
        f"{good_line(1)}\n{junk_line(2)}\nhm",
        junk_line(3),
        None,
        f"{good_line(4)}\nYes.",
    ]
    lines = quality.extract_line_features(pa.array(texts))
    quality.fit_line_crf(
        lines, np.array([False, False, True, True]), quality.CrfSettings()
    )


def test_extracts_line_features():
    texts = ["Go go go far, go.\r\n\n Go go go far, go.", "€5 ##"]
    lines = quality.extract_line_features(pa.array(texts))
    first, repeated, symbol_line = (
        dict(zip(quality.FEATURES, row)) for row in lines.features
    )
    assert (lines.counts.tolist(), lines.lengths.tolist()) == ([2, 1], [17, 17, 5])
    assert [first[f"{kind}_words"] for kind in ("stuttered", "reused", "short")] == [
        0.2,
        0.2,
        0.8,
    ]
    assert first | {"repeats_earlier_line": 1} == repeated != first
    assert (first["ends_sentence"], symbol_line["ends_sentence"]) == (1, 0)
    assert symbol_line["symbols"] ** 2 == pytest.approx(2 / 7)


def test_score_is_the_length_weighted_mean_of_line_marginals(spark, model):
    lines = [good_line(seed, 10 + seed) for seed in range(4)] + [
        junk_line(s) for s in range(4)
    ]
    row = quality.score_quality(
        create_docs_df(spark, ["\n".join(lines)]), model
    ).first()
    assert min(row.line_scores[:2]) > 0.9 and max(row.line_scores[-2:]) < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{good_line(1)}\n" * 100_000]
    docs_df = with_extra_columns(
        create_docs_df(spark, texts), "score", "lines", "quality"
    )
    scored_df = quality.score_quality(docs_df, model)
    rows = list(collect_by_id(scored_df).values())
    assert [(row["score"], row["predicted"]) for row in rows[:3]] == [(0, 0)] * 3
    assert all(
        0 <= row["score"] <= 1 and extra_columns_unchanged(row, "lines", "quality")
        for row in rows
    )
    duplicated_rows = (
        quality.score_quality(docs_df.union(docs_df), model).select("score").collect()
    )
    assert [row.score for row in duplicated_rows] == [row["score"] for row in rows] * 2
    assert len(
        rows[-1]["line_scores"]
    ) == 100_000 and "Exchange" not in get_physical_plan(scored_df)


def test_score_is_one_half_without_labels(spark):
    docs_df = create_docs_df(spark, ["A line.\nAnother."])
    model = quality.fit_quality(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert quality.score_quality(docs_df, model).first().score == pytest.approx(0.5)


def test_job_matches_reference_forward_backward(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    crf = quality.fit_quality(
        docs_df, labels_df.filter("crc32(string(doc_id)) % 4 != 2")
    )
    actual = collect_by_id(jobs.quality_scores(spark, sample))
    transitions = np.exp(crf.coupling * np.eye(2))
    for doc in read_rows(sample, "documents"):
        lines = quality.extract_line_features(pa.array([doc["text"]]))
        emissions = [
            np.exp([0, logit])
            for logit in np.clip(crf.inputs(lines) @ crf.weights, -30, 30)
        ]
        forward, backward = [np.ones(2)], [np.ones(2)]
        for messages, potentials in (forward, emissions[:-1]), (
            backward,
            emissions[:0:-1],
        ):
            for potential in potentials:
                messages.append(
                    (message := messages[-1] * potential @ transitions) / message.sum()
                )
        beliefs = np.array(forward) * emissions * backward[::-1]
        score = np.average(beliefs[:, 1] / beliefs.sum(axis=1), weights=lines.lengths)
        is_held_out = zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
        expected = [doc["doc_id"], is_held_out, score, int(score >= 0.7)]
        assert list(actual[doc["doc_id"]].values()) == pytest.approx(expected, abs=1e-9)


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, sample, tmp_path):
    scored_df = jobs.quality_scores(spark, sample)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.1
    baseline = collect_by_id(scored_df)
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ baseline[row["doc_id"]]["held_out"], 0)
        for row in read_rows(sample, "labels")
    ]
    documents = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    rescored = collect_by_id(jobs.quality_scores(spark, corpus_dir))
    assert [rescored[doc_id]["score"] for doc_id in baseline] == pytest.approx(
        [row["score"] for row in baseline.values()]
    )
