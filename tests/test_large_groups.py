"""Tests that operators designed for large or skewed groups match naive reference implementations."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from aidlens.errors import SizeLimitError
from aidlens.operators import counting
from aidlens.operators.counting import COPIES_PER_CHUNK, repeat_rows, with_key_counts
from aidlens.operators.ordering import quantile, running_totals
from aidlens.sources.workspace import collect_bounded
from tests.support import assert_same_rows, group_by_key, index_by_key, rows_of


@pytest.fixture(scope="module")
def counts(spark):
    rng = Random(1)
    values_by_group = {
        "spread": [rng.uniform(-50, 50) for _ in range(700)]
        + [None, float("inf"), float("-inf")],
        "crowded": [0.5 + step * 1e-15 for step in range(900)],
        "single": [3.0],
    }
    rows = [
        (group, value, rng.randint(1, 9))
        for group, values in values_by_group.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "name string, value double, n bigint")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("rows_per_slice", [40, 10_000])
def test_running_totals(counts, descending, rows_per_slice):
    expected = []
    for rows in group_by_key(rows_of(counts), "name").values():
        rows.sort(
            key=lambda row: (row["value"] is not None, row["value"]), reverse=descending
        )
        sums = np.cumsum([row["n"] for row in rows]).tolist()
        expected += [
            {**row, "n_running": running_sum, "n_total": sums[-1]}
            for row, running_sum in zip(rows, sums)
        ]
    actual_df = running_totals(
        counts, ["name"], "value", ["n"], descending, rows_per_slice
    )
    assert index_by_key(actual_df, "name", "value") == {
        (row["name"], row["value"]): row for row in expected
    }


def test_quantiles_across_slices(counts):
    finite_df = counts.filter("name = 'spread' and abs(value) < 99").drop("name")
    probabilities = [Fraction(step, 10) for step in range(11)]
    actual = (
        running_totals(finite_df, [], "value", ["n"], rows_per_slice=40)
        .agg(*map(quantile, probabilities))
        .first()
    )
    values = [row["value"] for row in rows_of(finite_df) for _ in range(row["n"])]
    assert list(actual) == pytest.approx(np.quantile(values, np.linspace(0, 1, 11)))


@pytest.mark.parametrize("broadcast_keys", [2, 100])
def test_key_counts_above_and_below_broadcast_limit(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(counting, "BROADCAST_KEYS", broadcast_keys)
    keys = ["hot"] * 500 + [str(i % 30) for i in range(50)] + [None, None]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    key_counts = Counter(keys)
    expected = [
        {"key": key, "id": row_id, "copies": key_counts[key] if key else 1}
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows(with_key_counts(df, ["key"]), expected)


def test_repeat_rows_assigns_consecutive_indices_across_chunks(spark):
    n_copies = {"once": 1, "chunk": COPIES_PER_CHUNK, "hot": 20 * COPIES_PER_CHUNK + 3}
    counts_df = spark.createDataFrame(
        list(n_copies.items()), "name string, copies bigint"
    )
    repeated_rows = repeat_rows(counts_df).collect()
    assert sorted(map(tuple, repeated_rows)) == sorted(
        (name, i) for name, n in n_copies.items() for i in range(n)
    )


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(6), 5, "numbers")
