"""Tests for PII patterns, belief propagation and the tagger. All names, addresses, numbers and secrets are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aidlens.llm.belief import Edges, propagate_beliefs
from aidlens.llm.pii import (
    SPANS_SCHEMA,
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from aidlens.llm.pii_examples import make_examples
from aidlens.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def test_pattern_spans_match_reference_regexes():
    rng, kind_counts = Random(16), Counter()
    fragments = "a|b.c|@|@x.y|.|.|1|25|256|0007|1.2.|+1|+| |-|(5)|4111 1111|11111111|é|😀|٣|\n|_".split(
        "|"
    )
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        assert find_pattern_spans(text) == expected, text
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in REFERENCE_PATTERNS) > 20


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@", "@a", "+1("])
def test_patterns_take_linear_time(unit):
    assert find_pattern_spans(unit * 300_000 + " 9.1.1.") == []


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(0, 4)], 0.005), ([(0, 4), (0, 3), (2, 4)], 0.06)]
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(5, 3))
    edge_sets = [
        Edges(np.arange(3), np.arange(1, 4), rng.normal(size=(3, 3))),
        Edges(*np.array(skips).T, np.eye(3)),
    ]
    paths = np.array(list(product(range(3), repeat=5)))
    label_pairs = [
        (paths[:, edges.first], paths[:, edges.second]) for edges in edge_sets
    ]
    weights = np.exp(
        scores[range(5), paths].sum(1)
        + sum(
            edges.potentials[pair].sum(1) for edges, pair in zip(edge_sets, label_pairs)
        )
    )
    beliefs, pair_counts = propagate_beliefs(scores, np.zeros(5, int), edge_sets)
    assert beliefs == pytest.approx(
        np.average(np.eye(3)[paths], 0, weights), abs=tolerance
    )
    for counts, (first, second) in zip(pair_counts, label_pairs):
        exact_counts = np.average(np.eye(9)[3 * first + second].sum(1), 0, weights)
        assert counts.ravel() == pytest.approx(exact_counts, abs=3 * tolerance)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(17)
    return bootstrap_tagger(
        documents(
            spark,
            [(doc_id, generate_text(rng, 300)) for doc_id in range(200)]
            + make_edge_case_documents(),
        )
    )


def extract_mentions(tagger, text):
    return [
        text[start:end] for _, start, end in tagger.tag(pa.array([text])).get(0, [])
    ]


def test_tags_held_out_mentions_and_ignores_clean_text(tagger):
    rng = Random(18)
    texts, spans = zip(*make_examples([generate_text(rng, 20_000)], 300, seed=1))
    expected = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    predicted = {
        (row, *span)
        for row, row_spans in tagger.tag(pa.array(texts)).items()
        for span in row_spans
    }
    assert len(expected & predicted) >= 0.9 * len(predicted) and len(
        expected & predicted
    ) >= 0.85 * len(expected)

    clean_texts = [
        generate_text(rng, 200, language)
        for language in ("north", "south", "east") * 30
    ]
    hard_negatives = [
        clean_texts[0].upper(),
        "Skvold " * 900,
        "Hjorta ne.\n" * 900,
        "Licensed under the Apache License, Version 2.0.",
    ]
    assert tagger.tag(pa.array(clean_texts + hard_negatives)) == {}


def test_skip_edges_propagate_labels_to_distant_similar_mentions(tagger):
    filler = generate_text(Random(19), 3000)
    text = f"ta Okafor's ne {filler} Dr. Okafor {filler} ta (OKAFOR), ne Lagos"
    assert extract_mentions(tagger, text) == ["Okafor", "Okafor", "OKAFOR"]
    assert extract_mentions(
        replace(tagger, penalties=tagger.penalties * [1, 0]), text
    ) == ["Okafor"]
    assert extract_mentions(tagger, text.replace("Dr. ", "")) == []
    assert set(
        tagger.tag(pa.array(["ta Dr. Okafor", "ta Okafor ne Dr.", "Okafor"]))
    ) == {0}
    assert extract_mentions(tagger, f"call 555-010-4477 {filler} 5550104477") == [
        "555-010-4477",
        "5550104477",
    ]
    assert (
        len(extract_mentions(tagger, "Ms. Quill ta. " + "ne Quill ka. " * 2000)) == 2001
    )


def test_detects_and_redacts_pii_with_edge_case_rows(spark, tagger):
    text = "😀 Mr. Tavish Brennok, tb@example.org, 10.0.0.1, card 4111-1111-1111-1111 +1 10.20.30.40"
    text += ' token = "9f2c41d07be6a35f"'
    df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (1, text), (1, text)])
    )
    results = rows_of(find_personal_data(df, tagger))
    assert len(results) == len(make_edge_case_documents()) + 2
    spans, duplicate_spans = (row["spans"] for row in results if row["spans"] != [])
    assert spans == duplicate_spans and [
        (span["kind"], text[span["start"] : span["end"]]) for span in spans
    ] == [
        ("email", "tb@example.org"),
        ("ip", "10.0.0.1"),
        ("ip", "10.20.30.40"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 10.20.30.40"),
        ("name", "Tavish Brennok"),
        ("secret", "9f2c41d07be6a35f"),
    ]
    redacted_df = redact_personal_data(df, tagger)
    masked_text = '😀 Mr. [NAME], [EMAIL], [IP], card [CARD] [PHONE] token = "[SECRET]"'
    assert redacted_df.columns == df.columns
    unchanged_texts = [row[1] for row in make_edge_case_documents()]
    assert Counter(row["text"] for row in rows_of(redacted_df)) == Counter(
        [masked_text, masked_text, *unchanged_texts]
    )
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


def test_learns_new_entity_types_from_custom_annotations(spark):
    rows = [
        (f"the plate X{number}7 left bay Y{number}7", [("plate", 10, 15)])
        for number in range(100, 160)
    ]
    annotated_df = spark.createDataFrame(
        [*rows, (None, []), ("unmarked", None)], f"text string, spans {SPANS_SCHEMA}"
    )
    assert extract_mentions(
        fit_tagger(annotated_df), "a Q9997 and bay R5557 with the plate Q9997"
    ) == ["Q9997", "Q9997"]
    assert extract_mentions(fit_tagger(annotated_df.limit(0)), "the plate Q9997") == []


def test_bootstraps_tagger_from_empty_corpus(spark):
    assert extract_mentions(
        bootstrap_tagger(documents(spark, [])), "and Dr. Okafor and so on"
    ) == ["Okafor"]
