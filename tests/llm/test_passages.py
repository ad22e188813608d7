"""Tests for passage deduplication, using brute-force references and injected duplicates."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm import jobs, passages
from nextread.llm.alignment import Anchor, chain_anchors, edit_distance
from nextread.llm.brackets import is_passage_candidate
from nextread.llm.occurrences import find_first_occurrences
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    extra_columns_unchanged,
    generate_words,
    read_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, session_options

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


def reference_edit_distance(query, source) -> int:
    row = list(range(len(source) + 1))
    for i, query_word in enumerate(query, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (query_word != source_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def min_window_edit_distance(query: list, source: list) -> int:
    """Return the minimum edit distance between any 50-word query window and any source span."""
    codes = np.unique_inverse(np.array(query + source))[1]
    windows = np.lib.stride_tricks.sliding_window_view(codes[: len(query)], 50)
    source_codes = codes[len(query) :]
    offsets = np.arange(len(source) + 1, dtype=np.int16)
    row = np.zeros((len(windows), len(offsets)), np.int16)
    for query_codes in windows.T:
        prev_row, row = row, row + 1
        np.minimum(
            row[:, 1:],
            prev_row[:, :-1] + (query_codes[:, None] != source_codes),
            out=row[:, 1:],
        )
        row = np.minimum.accumulate(row - offsets, axis=1) + offsets
    return row.min()


def changed(passage: list, edit_positions, seed: int) -> list:
    """Replace the words at ``edit_positions`` and pad both ends with seed-specific words."""
    edited = [
        f"edit{seed}-{i}" if i in edit_positions else word
        for i, word in enumerate(passage)
    ]
    return [
        *generate_words(f"before {seed}", 15),
        *edited,
        *generate_words(f"after {seed}", 15),
    ]


def hash_ngrams(words: list, size: int) -> set[int]:
    return {hash(tuple(words[i : i + size])) for i in range(len(words) - size + 1)}


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_edit_distance_matches_reference(query, source):
    assert edit_distance(query, source) == reference_edit_distance(query, source)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(-3, 3), st.integers(0, 5)), min_size=1
    )
)
def test_duplicate_keys_map_to_first_occurrence(entries):
    duplicate_indices, first_indices = find_first_occurrences(*np.array(entries).T)
    counts = Counter(key for key, *_ in entries)
    assert sorted(duplicate_indices) == [
        i for i, (key, *_) in enumerate(entries) if counts[key] > 1
    ]
    for index, first_index in zip(duplicate_indices, first_indices, strict=True):
        assert entries[first_index] == min(
            other for other in entries if other[0] == entries[index][0]
        )


@settings(deadline=None)
@given(st.sets(st.integers(0, 60), min_size=1))
def test_window_is_candidate_if_unmatched_seeds_fit_edit_budget(matched_positions):
    candidate_positions = set()
    for start in range(-11, 61):
        window = set(range(start, start + 11))
        edits = ({a, a + 1, a + 2, b, b + 1, b + 2} for a, b in product(window, window))
        candidate_positions |= (
            window
            if any(window <= matched_positions | affected for affected in edits)
            else set()
        )
    actual = is_passage_candidate(
        np.array(sorted(matched_positions)), window=11, edits=2, size=3
    )
    assert actual.tolist() == [
        position in candidate_positions for position in sorted(matched_positions)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_first_chain_has_optimal_score(seed):
    def gap_penalty(before: Anchor, after: Anchor) -> float:
        gaps = (
            after.ours - before.ours - before.size,
            after.theirs - before.theirs - before.size,
        )
        return 0.2 * sum(gaps) if min(gaps) >= 0 else np.inf

    points = np.random.default_rng(seed).integers(1, [300, 300, 20], (120, 3))
    anchors = sorted({Anchor(*point) for point in points.tolist()})
    best_scores = []
    for anchor in anchors:
        best_scores.append(
            anchor.size
            + max(
                [0, *(s - gap_penalty(a, anchor) for a, s in zip(anchors, best_scores))]
            )
        )
    chains = chain_anchors(anchors, 0.2)
    scores = [
        sum(a.size for a in chain) - sum(map(gap_penalty, chain, chain[1:]))
        for chain in chains
    ]
    assert scores[0] == pytest.approx(max(best_scores)) and np.isfinite(scores).all()
    assert sorted(sum(chains, [])) == anchors


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF])
def test_removes_only_injected_duplicates(spark, options):
    long = generate_words(1, 200)
    exact = generate_words(2, 50)
    short = generate_words(3, 49)
    other = generate_words(4, 80)
    edited = [
        *long[:40],
        "changed",
        *long[41:90],
        "two",
        "more",
        *long[90:150],
        *long[153:],
    ]
    bodies = [
        [*long, "-", *exact, "--", *short, "---", *other],
        [word.replace("a", "A") + "\n" for word in exact],
        short,
        edited,
        [*other, *generate_words(5, 30), *exact],
        [*long[:90], *generate_words(6, 20), *long[110:]],
        [*generate_words(7, 60), *generate_words(7, 60)],
    ]
    texts = [
        " ".join([*generate_words(10 + i, 70), *body, *generate_words(20 + i, 70)])
        for i, body in enumerate(bodies)
    ]
    with session_options(spark, options):
        actual = collect_by_id(
            passages.remove_repeated_passages(create_docs_df(spark, texts))
        )
    rows = [actual[doc_id] for doc_id in range(len(texts))]
    assert [row["n_removed"] for row in rows] == [0, 50, 0, 199, 130, 180, 0]
    assert [row["n_repeated"] for row in rows] == [330, 50, 0, 199, 130, 180, 0]
    assert [row["source_ids"] for row in rows] == [[], [0], [], [0], [0], [0], []]
    assert [rows[i]["text"] for i in (0, 2, 6)] == [texts[i] for i in (0, 2, 6)]
    assert rows[3]["text"] == f"{generate_text(13, 70)}  {generate_text(23, 70)}"
    assert rows[5]["text"].split() == [
        *generate_words(15, 70),
        *generate_words(6, 20),
        *generate_words(25, 70),
    ]


def test_finds_duplicate_when_fragments_occur_in_earlier_documents(spark):
    passage = generate_words(1, 55)
    fragments = [" ".join(passage[start : start + 12]) for start in range(0, 50, 4)]
    full_copies = [
        f"{generate_text(seed, 40)} {' '.join(passage)} {generate_text(-seed, 9)}"
        for seed in (2, 3)
    ]
    matches_df = passages.find_passages(
        create_docs_df(spark, [*fragments, *full_copies])
    )
    spans_df = matches_df.select(
        "doc_id", "start", "end", "source_id", "source_start", "identity"
    )
    assert [tuple(row) for row in spans_df.collect()] == [
        (len(fragments) + 1, 40, 95, len(fragments), 40, 1)
    ]


@pytest.mark.parametrize("decoys", [0, 2])
def test_finds_near_duplicate_when_fragments_occur_in_earlier_documents(spark, decoys):
    """The edits are synthetic. Each decoy contains only the passage's prefix and suffix."""
    passage = generate_words(1, 55)
    earlier_docs = [passage[start : start + 30] for start in range(0, 50, 4)]
    earlier_docs += [
        [*passage[:12], *generate_words(30 + i, 31), *passage[-12:]]
        for i in range(decoys)
    ]
    edited = [*passage[:18], "added", *passage[18:27], "changed", *passage[28:]]
    full_copies = [
        [*generate_words(2, 40), *passage, *generate_words(4, 9)],
        [*generate_words(3, 40), *edited, *generate_words(5, 9)],
    ]
    docs = create_docs_df(
        spark, [" ".join(words) for words in earlier_docs + full_copies]
    )
    matches_df = passages.find_passages(docs).select(
        "doc_id", "start", "end", "source_id"
    )
    assert [tuple(row) for row in matches_df.collect()] == [
        (len(earlier_docs) + 1, 40, 96, len(earlier_docs))
    ]


def test_finds_duplicate_crossing_removed_span_boundary(spark):
    texts, cases = [], [(45, 10), (48, 3), (60, 3)]
    for seed, (words_inside, words_outside) in enumerate(cases):
        passage = generate_words(seed, 80)
        suffix = generate_words(10 + seed, 30)
        texts += [
            passage,
            passage + suffix,
            passage[-words_inside:] + suffix[:words_outside],
        ]
    actual = collect_by_id(
        passages.remove_repeated_passages(
            create_docs_df(spark, [" ".join(words) for words in texts])
        )
    )
    removed_counts = [actual[doc_id]["n_removed"] for doc_id in range(len(texts))]
    assert removed_counts == [0, 80, 55, 0, 80, 51, 0, 80, 63]


def test_frequent_passage_matches_once_per_document_despite_edits(spark):
    rng = random.Random(0)
    passage = generate_words(1, 150)
    texts = [passage] + [
        [f"edit{copy_index}" if rng.random() < 0.03 else word for word in passage]
        for copy_index in range(200)
    ]
    matches = passages.find_passages(
        create_docs_df(spark, [" ".join(words) for words in texts])
    ).collect()
    assert len({row.doc_id for row in matches if row.end - row.start > 120}) >= 195
    assert len(matches) < 230
    for row in matches[::10]:
        query = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        true_identity = 1 - reference_edit_distance(query, source) / max(
            len(query), len(source)
        )
        assert 0.8 <= row.identity <= true_identity + 1e-9


def test_finds_short_passages_with_many_edits(spark):
    """The texts and edits are synthetic."""
    rng, texts, sizes = random.Random(0), [], []
    for size, edit_rate, edit_mode, _ in product(
        (50, 60, 100), (0.1, 0.15, 0.2), range(3), range(8)
    ):
        passage, num_edits = generate_words(100 + len(texts), size), int(
            size * edit_rate
        )
        evenly_spaced = range(2, size, size // num_edits)[:num_edits]
        edited = [[word] for word in passage]
        for edit_index, position in enumerate(
            rng.sample(range(4, size - 4), num_edits) if edit_mode else evenly_spaced
        ):
            insertion_or_deletion = (
                [] if edit_index % 2 else ["added", passage[position]]
            )
            edited[position] = insertion_or_deletion if edit_mode == 2 else ["changed"]
        sizes.append(sum(map(len, edited)))
        for body in passage, sum(edited, []):
            padding = generate_words(1000 + len(texts), 60)
            texts.append(" ".join([*padding[:30], *body, *padding[30:]]))
    actual = collect_by_id(
        passages.remove_repeated_passages(create_docs_df(spark, texts))
    )
    for pair_index, size in enumerate(sizes):
        assert actual[2 * pair_index]["n_removed"] == 0
        assert actual[2 * pair_index + 1]["source_ids"] == [2 * pair_index]
        assert actual[2 * pair_index + 1]["n_removed"] == pytest.approx(size, rel=0.1)


def test_recall_stays_high_with_contiguous_edits_and_scattered_seeds(spark):
    """Each passage either has contiguous edits or has fragments in earlier documents."""
    rng, texts, duplicate_ids_by_case = random.Random(0), [], {}
    contiguous_cases = [
        (size, num_edits, 0)
        for size, num_edits in [(50, 9), (60, 10), (80, 12), (100, 12)]
    ]
    scattered_cases = product([(50, 1), (50, 5), (50, 10), (55, 8), (60, 12)], (12, 24))
    for case, _ in product(
        contiguous_cases
        + [(*params, fragment_size) for params, fragment_size in scattered_cases],
        range(50),
    ):
        (size, num_edits, fragment_size), seed = case, len(texts)
        passage, start = generate_words(seed, size), rng.randrange(
            4, size - num_edits - 4
        )
        edit_positions = (
            rng.sample(range(1, size - 1), num_edits)
            if fragment_size
            else range(start, start + num_edits)
        )
        texts += [
            passage[offset : offset + fragment_size]
            for offset in range(0, size, 4)
            if fragment_size
        ]
        texts += rng.sample(
            [changed(passage, (), seed), changed(passage, edit_positions, seed + 1)], 2
        )
        duplicate_ids_by_case.setdefault(case, []).append(len(texts) - 1)
    matches = passages.find_passages(
        create_docs_df(spark, [" ".join(words) for words in texts])
    ).collect()
    matched_ids = {row.doc_id for row in matches}
    assert all(row.source_id == row.doc_id - 1 for row in matches)
    recalls = {
        case: np.isin(ids, list(matched_ids)).mean()
        for case, ids in duplicate_ids_by_case.items()
    }
    assert min(recalls.values()) >= 0.9, recalls


def test_detected_documents_match_all_pairs_alignment(spark):
    rng, texts = random.Random(1), []
    for seed in range(48):
        size = rng.choice([25, 30, 60, 70, 80])
        passage = generate_words(rng.randrange(5), 80)
        start = rng.randint(0, 80 - size)
        num_edits = rng.choice([0, 2, 4, size // 2])
        edit_positions = rng.sample(range(1, size - 1), num_edits)
        texts.append(changed(passage[start : start + size], edit_positions, seed))
    matches = passages.find_passages(
        create_docs_df(spark, [" ".join(words) for words in texts])
    ).collect()
    expected_ids = {
        i
        for i in range(1, len(texts))
        if min_window_edit_distance(texts[i], sum(texts[:i], [])) <= 10
    }
    assert len(expected_ids) > 10 and {row.doc_id for row in matches} == expected_ids
    for row in matches:
        query = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert len(query) >= 50 and reference_edit_distance(query, source) <= 0.2 * max(
            len(query), len(source)
        )


def test_chain_count_scales_linearly_with_templated_documents(spark, caplog):
    """The header and footer first occur in separate documents. Only the last two bodies match."""
    header = generate_words("head", 14)
    footer = generate_words("tail", 14)
    chain_counts = []
    for num_docs in 400, 800:
        bodies = [generate_words(seed, 24) for seed in range(num_docs)]
        bodies.append(
            ["changed" if i % 6 == 0 else word for i, word in enumerate(bodies[-1])]
        )
        texts = [header, footer, *([*header, *body, *footer] for body in bodies)]
        caplog.clear()
        with caplog.at_level("INFO", "nextread.llm.passages"):
            matches_df = passages.find_passages(
                create_docs_df(spark, [" ".join(words) for words in texts])
            )
        assert [(row.doc_id, row.source_id) for row in matches_df.collect()] == [
            (num_docs + 2, num_docs + 1)
        ]
        chain_counts.append(
            sum(
                record.args[0]
                for record in caplog.records
                if record.msg.startswith("aligning")
            )
        )
    assert 400 < chain_counts[0] < 6 * 400 and chain_counts[1] < 2.1 * chain_counts[0]


def test_handles_edge_case_rows(spark):
    a, b = generate_text(1, 90), generate_text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "same " * 3000),
        (21, a),
        (21, a),
        (22, a),
        (22, a),
    ]
    rows += [(22, b), (None, a), (23, "x" * 70_000)]
    docs = with_extra_columns(
        create_df(spark, rows, DOCS_SCHEMA), "marks", "text_hash", "start", "n_words"
    )
    actual = passages.remove_repeated_passages(docs).toArrow().to_pylist()
    expected = [
        (20, " "),
        (21, a),
        (21, a),
        (22, ""),
        (22, ""),
        *rows[-3:],
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert all(
        extra_columns_unchanged(row, "marks", "text_hash", "start") for row in actual
    )


def test_job_leaves_no_duplicate_50_grams_across_documents(spark, sample):
    actual = collect_by_id(jobs.repeated_passages(spark, sample))
    seen_ngrams = set()
    seen_seeds = set()
    retained_ngrams = set()
    for doc in sorted(read_rows(sample, "documents"), key=lambda doc: doc["doc_id"]):
        row, words = actual[doc["doc_id"]], doc["text"].encode().lower().split()
        assert row["n_removed"] >= 50 or not hash_ngrams(words, 50) & seen_ngrams
        assert (
            row["n_removed"] <= 4 * len(hash_ngrams(words, 8) & seen_seeds)
            or row["text"] == ""
        )
        assert len(row["text"].encode().split()) == len(words) - row["n_removed"]
        boundaries = [
            0,
            *(offset for span in row["removed"] for offset in span.values()),
            None,
        ]
        segments = [
            doc["text"][a:b]
            for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        segment_ngrams = set().union(
            *(hash_ngrams(segment.encode().lower().split(), 50) for segment in segments)
        )
        assert "".join(segments) == row["text"] and not segment_ngrams & retained_ngrams
        retained_ngrams |= segment_ngrams
        seen_ngrams |= hash_ngrams(words, 50)
        seen_seeds |= hash_ngrams(words, 8)
