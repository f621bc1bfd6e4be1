"""Tests for the ordinal quality model. The toxic words and low-quality text are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aidlens.llm.quality import fit_grade_model, grade_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, rows_of

RATED_SCHEMA = "text string, grade double"


def generate_graded_text(rng, grade):
    words = generate_text(rng, rng.choice([20, 60, 300])).split()
    if grade == 0:
        words.insert(
            rng.randrange(len(words)), rng.choice(["Blorp!", "snarg", "grukk,"])
        )
    elif grade == 1:
        words = rng.choice(
            [[f"{word.upper()}!!" for word in words], words[:4] * (len(words) // 4)]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    rows = [
        (generate_graded_text(rng, grade), grade)
        for grade in [0.0, 1.0, 4.0, 4.0] * 150
    ]
    rows += [
        (None, 0.0),
        ("", 4.0),
        ("unrated", None),
        ("odd", float("nan")),
        rows[0],
        (rows[2][0], 1.0),
    ]
    return fit_grade_model(
        with_conflicting_columns(spark.createDataFrame(rows, RATED_SCHEMA))
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    rng, grades = Random(14), [0, 1, 4] * 100
    df = documents(
        spark,
        [
            (doc_id, generate_graded_text(rng, grade))
            for doc_id, grade in enumerate(grades)
        ],
    )
    predictions = index_by_key(grade_documents(df, model, min_grade=4), "doc_id")
    assert model.grades.tolist() == [0, 1, 4]
    assert (
        np.mean(
            [
                predictions[doc_id]["keep"] == (grade == 4)
                for doc_id, grade in enumerate(grades)
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id]["expected_grade"] - grade)
                for doc_id, grade in enumerate(grades)
            ]
        )
        < 0.15
    )


def test_fit_recovers_cumulative_link_probabilities(spark):
    rng = np.random.default_rng(1)
    thresholds = np.array([-1.0, 0.3, 2.0])
    effects = {"dull": -1, "plain": 0, "fine": 1.5}
    words = rng.choice(list(effects), 6000)
    grades = np.searchsorted(
        thresholds, [effects[word] for word in words] + rng.logistic(size=6000)
    )
    training_rows = [
        (f"{word} {i}", float(grade))
        for i, (word, grade) in enumerate(zip(words, grades))
    ]
    fitted_model = fit_grade_model(spark.createDataFrame(training_rows, RATED_SCHEMA))
    assert np.diff(fitted_model.thresholds) == pytest.approx(
        np.diff(thresholds), abs=0.12
    )
    tail_probs = fitted_model.tails(pa.array([f"{word} 0" for word in effects]))
    expected = 1 / (1 + np.exp(thresholds - np.array([*effects.values()])[:, None]))
    assert (
        tail_probs[:, 1:] == pytest.approx(expected, abs=0.03)
        and (np.diff(tail_probs) < 0).all()
    )


def test_grades_edge_case_rows(spark, model):
    long_text = generate_text(Random(15), 20_000)
    rows = [*make_edge_case_documents(), (1, long_text), (2, f"{long_text} snarg")]
    predictions = rows_of(
        grade_documents(
            with_conflicting_columns(documents(spark, rows)), model, min_grade=1
        )
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row[0] for row in rows
    )
    by_id = {
        row["doc_id"]: (row["expected_grade"], row["tail_probability"], row["keep"])
        for row in predictions
    }
    assert by_id[9000] == by_id[9001] == by_id[9002] == (0, 0, False)
    assert (by_id[1][2], by_id[2][2]) == (True, False)
    assert (
        len({row["expected_grade"] for row in predictions if row["doc_id"] == 9004})
        == 1
    )


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, None, False)), ([("only", 3.0)], (3, 1, True))]
)
def test_handles_fewer_than_two_training_grades(spark, rated, expected):
    fitted_model = fit_grade_model(spark.createDataFrame(rated, RATED_SCHEMA))
    assert (
        grade_documents(documents(spark, [(1, "text")]), fitted_model, 2).first()[-3:]
        == expected
    )
    assert grade_documents(documents(spark, []), fitted_model, 2).isEmpty()
