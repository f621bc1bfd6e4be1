"""Tests for the inverted multi-index against brute-force k-NN search."""

import math

import numpy as np
import pytest

from aidlens.llm.multi_index import Quantiser, build_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows_of

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        neighbours = sorted(
            (math.dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        for rank, (score, vec_id) in enumerate(neighbours[:k], 1):
            results.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            )
    return results


def test_traversal_visits_all_cells_by_ascending_distance():
    rng = np.random.default_rng(0)
    first_codebook = rng.normal(size=(7, 2))
    second_codebook = rng.normal(size=(5, 3))
    query = rng.normal(size=5)
    distances = [
        math.dist([*head, *tail], query)
        for head in first_codebook
        for tail in second_codebook
    ]
    quantiser = Quantiser(first_codebook, second_codebook)
    assert list(quantiser.traverse(query)) == np.argsort(distances).tolist()
    assert quantiser.cells_of(query[None]).tolist() == [np.argmin(distances)]


@pytest.mark.parametrize(
    ("spread", "most_scanned"), [(4, 0.2), (0, 0.8)], ids=["clustered", "uniform"]
)
def test_recall_generalises_beyond_calibration_queries(spark, spread, most_scanned):
    rng = np.random.default_rng(1)
    points = spread * rng.normal(size=(40, 16))[
        rng.integers(40, size=4000)
    ] + rng.normal(size=(4000, 16))
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(df, rows_per_segment=500, sample_rows=1500)
    queries_df = df.filter("vec_id % 10 = 0")
    n_candidates = index.candidates_for(queries_df, 10, sample_queries=60)
    assert index.sizes.sum() == 4000 and n_candidates < most_scanned * 4000

    results = rows_of(index.search(queries_df, 10, n_candidates))
    expected_pairs = {
        (row["query_id"], row["vec_id"])
        for row in brute_force_knn(vectors, range(0, 4000, 10), 10)
    }
    assert len(results) == len(expected_pairs)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in expected_pairs for row in results])
        >= 0.95
    )
    for row in results:
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-12
        )


def test_splits_skewed_cell_across_segments_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    random_vectors = ([1e6, 0, 0] + rng.normal(size=(900, 3))).tolist()
    vectors = {
        n: [1e6, 2.0, 3.0] if n % 2 else vector
        for n, vector in enumerate(random_vectors)
    }
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(df, rows_per_segment=50)
    assert index.segments.selectExpr("max(size(entries))").first()[0] < 100
    assert_same_rows(
        index.search(df.filter("vec_id < 6"), 5, 900),
        brute_force_knn(vectors, range(6), 5),
    )


def test_ignores_invalid_vectors(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, -1.0], 2: [0.0, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    index = build_index(df)
    assert_same_rows(
        index.search(df, 10, index.candidates_for(df, 10)),
        brute_force_knn(valid, valid, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_is_empty_with_fewer_than_two_vectors(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(df)
    assert index.search(df, 10, index.candidates_for(df, 10)).isEmpty()
