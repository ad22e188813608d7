"""Test the toxicity classifier chain. All abusive texts here are synthetic."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from nextread.llm import jobs, toxicity
from nextread.llm.frames import read_table
from nextread.llm.words import hash_ranges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    extra_columns_unchanged,
    read_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, get_sample_folder

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    flags = [(doc_id % 5 == 0, doc_id % 7 == 0) for doc_id in range(400)]
    texts = [
        generate_text(doc_id, 30) + " Nitwit!" * insult + " smite" * threat
        for doc_id, (insult, threat) in enumerate(flags)
    ]
    rows = [
        (doc_id, int(a), int(b), int(a or b)) for doc_id, (a, b) in enumerate(flags)
    ]
    labels_df = create_df(
        spark,
        [*rows, (1, None, None, None), (None, 1, 1, 1), (999, 1, 1, 1)],
        LABELS_SCHEMA,
    )
    return toxicity.fit_chain(create_docs_df(spark, texts), labels_df, CATEGORIES)


def test_each_category_is_learned_and_contributes_to_final_prediction(spark, chain):
    long_text = generate_text(900, 50_000)
    texts = ["you nitwit", "I will SMITE you", long_text, f"{long_text} nitwit"]
    actual = collect_by_id(toxicity.score_toxicity(create_docs_df(spark, texts), chain))
    assert [row["p_insult"] > 0.5 for row in actual.values()] == [
        True,
        False,
        False,
        True,
    ]
    assert [row["p_threat"] > 0.5 for row in actual.values()] == [
        False,
        True,
        False,
        False,
    ]
    assert [row["rejected"] for row in actual.values()] == [True, True, False, True]
    assert [len(classifier.earlier_weights) for classifier in chain.links] == [0, 1, 2]
    assert (chain.links[-1].earlier_weights > 0).all()


def test_later_models_train_on_out_of_fold_predictions():
    # The first model can only overfit these random labels, so the second must not rely on it.
    target = np.random.default_rng(0).random(400) < 0.5
    bags = toxicity.build_word_bags(
        pa.array([generate_text(seed, 200) for seed in range(400)])
    )
    settings = toxicity.ChainSettings(min_evidence=0)
    first, second = toxicity.fit_category_models(bags, np.c_[target, target], settings)
    assert ((first.predict(bags, np.empty((400, 0))) > 0.5) == target).mean() > 0.95
    assert second.earlier_weights[0] < 0


def test_unseen_word_forms_count_only_when_stem_repeats_within_window(spark):
    # Each word form occurs only once, so whole-word features carry no signal.
    texts = [
        generate_text(n, 30) + f" grunk{n}a grunk{n}b" * (n % 5 == 0)
        for n in range(200)
    ]
    labels_df = create_df(
        spark, [(n, 0, 0, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = toxicity.fit_chain(create_docs_df(spark, texts), labels_df, CATEGORIES)
    unseen_texts = [
        f"{generate_text(900, 30)} Grunkish grunkery",
        f"{generate_text(901, 30)} grunkish",
        f"grunkish {generate_text(902, 5_000)} grunkery",
        f"{generate_text(900, 30)} Grunkish grunkery {generate_text(903, 5_000)}",
    ]
    actual = collect_by_id(
        toxicity.score_toxicity(create_docs_df(spark, unseen_texts), model)
    )
    assert [row["rejected"] for row in actual.values()] == [True, False, False, True]


def test_stem_window_does_not_cross_document_boundaries():
    assert toxicity.build_word_bags(
        pa.array(["grunkish", "grunkery"])
    ).rows.tolist() == [0, 1]


def test_held_out_accuracy_on_the_sample_corpus(spark):
    docs_df, labels_df = (
        read_table(spark, get_sample_folder("sf0.1"), n)
        for n in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = toxicity.fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    held_out_df = toxicity.score_toxicity(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    rejection_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert model.categories == ("threat", "profanity", "insult", "implicit", "toxic")
    assert model.without_examples() == ["threat", "profanity"]
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_job_matches_word_by_word_reference(spark, sample):
    @cache
    def hash_token(token: bytes, is_stem: bool) -> int:
        hashes = hash_ranges(
            np.frombuffer(token, np.uint8), *np.array([[0], [len(token)]])
        )
        return int((~hashes if is_stem else hashes)[0]) >> 33

    model = toxicity.fit_toxicity(
        *(read_table(spark, sample, n) for n in ("documents", "labels"))
    )
    actual = collect_by_id(jobs.toxicity_scores(spark, sample))
    for doc in read_rows(sample, "documents"):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", doc["text"].encode().lower())
        features, last_seen, probabilities = (
            {hash_token(word, False) for word in words},
            {},
            [],
        )
        for position, word in enumerate(words):
            for stem in (
                word[:size] for size in toxicity.STEM_BYTES if len(word) > size
            ):
                if position - last_seen.get(stem, -np.inf) <= model.stem_window:
                    features.add(hash_token(stem, True))
                last_seen[stem] = position
        for classifier in model.links:
            margin = sum(
                w
                for word, w in zip(classifier.vocabulary, classifier.word_weights)
                if word in features
            )
            margin += classifier.bias + classifier.earlier_weights @ probabilities
            probabilities.append(1 / (1 + np.exp(-margin)))
        expected = [doc["doc_id"], *probabilities, bool(probabilities[-1] > 0.5)]
        assert list(actual[doc["doc_id"]].values()) == pytest.approx(expected)


def test_edge_case_rows_keep_their_columns_and_are_not_rejected(spark, chain):
    docs_df = with_extra_columns(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "nitwit"]), "toxic", "draw", "rejected"
    )
    scored_rows = (
        toxicity.score_toxicity(docs_df.union(docs_df), chain).toArrow().to_pylist()
    )
    assert [row["rejected"] for row in scored_rows] == (
        [False] * len(EDGE_CASE_TEXTS) + [True]
    ) * 2
    assert all(extra_columns_unchanged(row, "toxic", "draw") for row in scored_rows)
    filtered_df = toxicity.drop_toxic(docs_df, chain)
    assert (
        filtered_df.columns == docs_df.columns
        and [row.text for row in filtered_df.collect()] == EDGE_CASE_TEXTS
    )
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_model_fitted_without_labels_or_documents_rejects_nothing(spark):
    docs_df = create_docs_df(spark, ["nitwit", None])
    labels_df = create_df(spark, [(0, 1, 1, 1)], LABELS_SCHEMA)
    for model in (
        toxicity.fit_toxicity(docs_df, labels_df.limit(0)),
        toxicity.fit_toxicity(docs_df.limit(0), labels_df),
    ):
        assert toxicity.drop_toxic(docs_df, model).count() == 2
        assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0
