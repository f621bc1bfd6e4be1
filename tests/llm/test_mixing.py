"""Tests for per-source targets, the splitting tree and source mixing."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidlens.llm import splitting_tree
from aidlens.llm.mixing import (
    WORD_PATTERN,
    Mixture,
    mix_sources,
    compute_source_targets,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_by_key, index_by_key, rows_of


def compute_expected_targets(sizes, weights, scale=1):
    targets, remaining = {}, {source for source in sizes if weights.get(source)}
    while remaining:
        unit_share = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if unit_share * weights[source] > 3 * sizes[source]
        }
        targets |= {
            source: min(3 * sizes[source], unit_share * weights[source])
            for source in capped or remaining
        }
        remaining -= set(targets)
    return {source: targets.get(source, 0) for source in sizes}


@pytest.mark.parametrize(
    ("weights", "scale"),
    [
        ((1, 2, 3), 1),
        ((1, 2, 3), 5),
        ({"a": 0.7, None: 0.2, "é": 0.1, "b": 0, "absent": 9}, 0.5),
    ],
)
def test_targets_match_iterative_redistribution(spark, weights, scale):
    sizes = {"B": 5000, "a": 900, "b": 20, "c": 0, "d": 420, "é": 700, None: 1000}
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    targets = dict(
        compute_source_targets(sizes_df, Mixture(weights, scale))
        .select("source", "target")
        .collect()
    )
    weights_by_source = (
        weights if isinstance(weights, dict) else dict(zip(sizes, weights * 3))
    )
    assert targets == pytest.approx(
        compute_expected_targets(sizes, weights_by_source, scale)
    )


def test_hypergeometric_quantiles_are_exact(spark):
    param_sets = [
        (20, 7, 12),
        (10, 10, 4),
        (10, 0, 4),
        (9, 4, 9),
        (9, 4, 0),
        (0, 0, 0),
        (3000, 1000, 1500),
        (3000, 3, 1500),
    ]
    cases = [
        (*params, step / 17 + 0.003) for params in param_sets for step in range(17)
    ]
    df = spark.createDataFrame(
        [*cases, (10**10, 4 * 10**9, 5 * 10**9, 0.8413)],
        "n long, k long, m long, u double",
    )
    *quantiles, large_population_row = df.select(
        splitting_tree.hypergeometric(*map(F.col, df.columns))
    ).collect()
    for (n, k, m, uniform), (count,) in zip(cases, quantiles, strict=True):
        outcome_counts = [
            math.comb(k, x) * math.comb(n - k, m - x) for x in range(count + 1)
        ]
        assert (
            sum(outcome_counts[:-1]) / math.comb(n, m)
            < uniform
            <= sum(outcome_counts) / math.comb(n, m)
        )
    assert (large_population_row[0] - 2 * 10**9) / math.sqrt(
        5e9 * 0.4 * 0.6 * 0.5
    ) == pytest.approx(1, abs=0.01)


def test_permutations_are_key_dependent_bijections(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 7, 100)
        for key in (0, 1)
        for index in range(size)
    ]
    positions_df = spark.createDataFrame(cases, "size long, key long, at long")
    permuted_df = positions_df.withColumn(
        "image", splitting_tree.permute(F.col("at"), F.col("size"), F.col("key"))
    )
    orders = {
        key: [row["image"] for row in rows]
        for key, rows in group_by_key(rows_of(permuted_df), "size", "key").items()
    }
    assert all(
        sorted(order) == list(range(size)) for (size, _), order in orders.items()
    )
    assert list(range(100)) != orders[100, 0] != orders[100, 1]


def test_shard_assignment_meets_quotas_with_hypergeometric_variance(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "LEVELS_PER_STAGE", 4)
    quotas = {0: 6000, 1: 3, 2: 0, 3: 4001}
    n_shards = 100
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_no int, n_blocks bigint"
    )
    assignments = splitting_tree.assign_blocks_to_shards(
        quotas_df, n_shards, 1
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, draw) for source, n in quotas.items() for draw in range(n)
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {100, 101}
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 0], minlength=n_shards
    )
    assert first_source_counts.std() == pytest.approx(
        math.sqrt(100 * 0.6 * 0.4), rel=0.25
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    sources = rng.choices(["hot", "b", "c", "tiny", None], [60, 15, 15, 1, 9], k=600)
    return [
        (doc_id, generate_text(rng, rng.randrange(400)), "north", source)
        for doc_id, source in enumerate(sources)
    ]


def test_mix_meets_word_targets_and_is_deterministic(spark, rows):
    rows, config = rows + make_edge_case_documents(), Mixture(block_words=500)
    mix = mix_sources(documents(spark, rows), config)
    usage = rows_of(mix.usage())
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (doc_id, len(re.findall(WORD_PATTERN, text or ""))) for doc_id, text, *_ in rows
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in usage)
    docs_by_source = group_by_key(rows_of(mix.documents()), "source")
    for source, source_rows in group_by_key(usage, "source").items():
        assert sum(row["size"] for row in source_rows) == source_rows[0]["source_size"]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], abs=0.5
        )
        assert sum(row["taken"] for row in source_rows) == sum(
            len(row["text"].split()) for row in docs_by_source[source]
        )
    assert_same_rows(
        mix_sources(documents(spark, rows[::-1], 5), config).usage(), usage
    )


def test_whole_document_mode_shuffles_rows_and_preserves_columns(spark, rows):
    df = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(
        df,
        Mixture({"hot": 1, "b": 1}, scale=0.5, whole_documents=True, block_words=200),
    )
    assert mix.documents().columns == df.columns
    mixed = index_by_key(mix.documents(numbered=True), "shard", "position")
    assert all(
        row["text"] == rows[row["doc_id"]][1] and row["size"] == [("own", "size")]
        for row in mixed.values()
    )
    shards = group_by_key([mixed[key] for key in sorted(mixed)], "shard")
    assert len(shards) == 8
    for shard_rows in shards.values():
        assert [row["position"] for row in shard_rows] == list(range(len(shard_rows)))
        n_switches = sum(
            previous["source"] != current["source"]
            for previous, current in zip(shard_rows, shard_rows[1:])
        )
        assert n_switches > len(shard_rows) / 5


def test_handles_empty_input_and_rejects_negative_weights(spark):
    mix = mix_sources(documents(spark, []))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
    with pytest.raises(ValueError):
        Mixture({"a": -1})
