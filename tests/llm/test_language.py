"""Tests for forward-backward against brute-force enumeration, and for language identification on held-out text."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from aidlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_words,
)
from aidlens.llm.linear_chain import forward_backward
from aidlens.llm.ragged import Ragged
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, rows_of


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = 2 * rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    chains = Ragged.of_lengths(rng.integers(6, size=15), [3, 0, 5, 1, 5, 1, 0])
    exact_marginals = np.zeros((15, 3))
    exact_counts = np.zeros((3, 3))
    for row in range(len(chains)):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(chains[row]))
        ]
        weights = np.exp(
            [
                scores[chains[row], path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            exact_marginals[
                chains.offsets[row] + np.arange(len(path)), path
            ] += probability
            np.add.at(exact_counts, (path[:-1], path[1:]), probability)
    posterior, transition_counts = forward_backward(chains, scores, transitions)
    assert posterior == pytest.approx(
        exact_marginals
    ) and transition_counts == pytest.approx(exact_counts)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    languages = ["north"] * 150 + ["south"] * 20 + ["east"] * 3
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(languages)
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents())),
        60,
        50_000,
    )


def test_identifies_held_out_languages_regardless_of_input_label(spark, model):
    rng = Random(11)
    languages = [*SYLLABLES] * 100
    rows = [
        (n, generate_text(rng, rng.randint(3, 30), language), "wrong")
        for n, language in enumerate(languages)
    ]
    predictions = index_by_key(
        identify_languages(documents(spark, rows), model), "doc_id"
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == language
                for doc_id, language in enumerate(languages)
            ]
        )
        >= 0.99
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_labels_code_switched_text_and_disambiguates_shared_words_by_context(
    spark, model
):
    rng = Random(12)
    segments = [
        (language, generate_text(rng, rng.randint(4, 15), language))
        for language in [*SYLLABLES] * 40
    ]
    texts = [
        " ".join(segment for _, segment in segments),
        "skvo hjør tane ørld ijsk",
        "cióll 😀 queño tane mañoez óncill",
        None,
    ]
    rows = index_by_key(
        label_words(documents(spark, list(enumerate(texts))), model), "doc_id"
    )
    spans = rows[0]["language_spans"]
    labels = [
        span["lang"]
        for span in spans
        for _ in texts[0][span["start"] : span["end"]].split()
    ]
    expected_labels = [
        language for language, segment in segments for _ in segment.split()
    ]
    assert (
        np.mean(
            [
                label == expected
                for label, expected in zip(labels, expected_labels, strict=True)
            ]
        )
        >= 0.97
    )
    assert all(
        previous["lang"] != current["lang"] for previous, current in pairwise(spans)
    )
    assert [rows[doc_id]["language_spans"] for doc_id in (1, 2, 3)] == [
        [{"lang": "north", "start": 0, "end": len(texts[1])}],
        [{"lang": "south", "start": 0, "end": len(texts[2])}],
        [],
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    evenly_mixed = (
        1,
        " ".join(generate_text(Random(1), 30, language) for language in SYLLABLES),
    )
    rows = [*make_edge_case_documents(), evenly_mixed]
    df = with_conflicting_columns(documents(spark, rows))
    predictions = rows_of(identify_languages(df, model))
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row[0] for row in rows
    )
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        elif row["doc_id"] == 1:
            assert (row["n_switches"], row["score"]) == (
                2,
                pytest.approx(1 / 3, abs=0.03),
            )
        elif row["doc_id"] != 9006:
            assert row["lang_pred"] == "north" and 0.9 < row["score"] <= 1
    filtered_df = filter_by_language_score(df, model)
    assert filtered_df.columns == df.columns
    assert {row["doc_id"] for row in rows_of(filtered_df)} - {9006} == {
        9003,
        9004,
        9005,
        None,
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    row = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(documents(spark, []))
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
