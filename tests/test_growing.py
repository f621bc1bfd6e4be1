"""Tests for training trees on aggregated profile counts: exact splits, and cost independent of the case count."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidlens.operators import growing, splits
from aidlens.operators.training import FINAL_FOREST, TrainingSet, fit_trees
from aidlens.sources.tables import read_table
from tests.support import write_table

SMALL_FOREST = replace(FINAL_FOREST, n_trees=6, max_depth=3)


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic labelled cases."""
    rng, records = np.random.default_rng(3), []
    cardinalities = {
        "nem": 300,
        "edad": 30,
        "quintil_se4": 5,
        "cod_depe": 6,
        "genero": 2,
        "nacionalidad": 3,
    }
    for case_id in range(3000):
        case = {
            name: int(rng.integers(cardinality))
            for name, cardinality in cardinalities.items()
        }
        probability = (
            case["nem"] / 700 + case["quintil_se4"] / 15 + (case["cod_depe"] == 2) / 4
        )
        records.append(
            {
                **case,
                "case_id": case_id,
                "anio": 2024,
                "obtuvo_beneficio": int(rng.random() < probability),
            }
        )
    return records


@pytest.fixture(scope="module")
def cases(spark, rows, tmp_path_factory):
    return read_table(
        spark,
        write_table(tmp_path_factory.mktemp("cases"), "labelled_cases", rows),
        "labelled_cases",
    )


@pytest.fixture(scope="module")
def training(cases):
    return TrainingSet.of(cases)


def test_forest_bootstraps_billions_of_cases_from_aggregated_counts(training):
    scale = 10**6
    profiles_df = training.profiles.withColumns(
        {name: F.col(name) * scale for name in ("positives", "negatives")}
    )
    counts = {
        name: [
            Counter({label: n * scale for label, n in counter.items()})
            for counter in counters
        ]
        for name, counters in training.summary.counts.items()
    }
    scaled_training = replace(
        training, profiles=profiles_df, summary=replace(training.summary, counts=counts)
    )
    roots = fit_trees(
        scaled_training, scaled_training.summary.coding(), SMALL_FOREST
    ).table.query("node_no == 0")
    assert (
        roots.cover.to_numpy() == pytest.approx(3e9, rel=2e-4)
        and roots.cover.nunique() == 6
    )
    assert roots.p1.to_numpy() == pytest.approx(0.5, abs=1e-4)


def test_forest_respects_max_bins_max_depth_and_min_leaf_size(training):
    settings = replace(SMALL_FOREST, balanced=False, max_bins=4, min_leaf_cases=200)
    nodes = fit_trees(training, training.summary.coding(), settings).table
    thresholds = set(nodes.query("feature == 'NEM'").threshold)
    assert 0 < len(thresholds) <= 3 and all(
        abs(value - 75 * round(value / 75)) < 10 for value in thresholds
    )
    assert (
        nodes.cover.min() >= 200 and nodes.query("node_no == 0").feature.nunique() > 1
    )
    for _, tree in nodes.groupby("tree_no"):
        cover = tree.cover.to_numpy()
        parents = tree.query("feature != ''")
        assert len(tree) <= 15 and list(parents.cover) == list(
            cover[parents.left_no] + cover[parents.right_no]
        )


@pytest.mark.parametrize("spare_blocks", [-1, 1])
def test_blocks_and_trees_are_balanced_across_cores(spark, monkeypatch, spare_blocks):
    monkeypatch.setattr(growing, "CELLS_PER_BLOCK", 100)
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(2, n_cores + spare_blocks)
    n_trees = 20
    cells_df = spark.range(100 * n_blocks).selectExpr(
        "id as nem", "1 as positives", "1 as negatives"
    )
    blocks_df = growing._partition_into_blocks(cells_df, n_trees).withColumn(
        "task", F.spark_partition_id()
    )
    pairs = blocks_df.select(
        "task", "block", F.explode("trees").alias("tree")
    ).collect()
    assert sorted((pair.block, pair.tree) for pair in pairs) == list(
        np.ndindex(n_blocks, n_trees)
    )
    task_sizes = Counter(pair.task for pair in pairs).values()
    assert (
        len(task_sizes) % n_cores == 0
        and max(task_sizes) - min(task_sizes) <= 1
        and max(task_sizes) <= n_trees
    )


def test_block_is_resampled_once_per_tree_regardless_of_depth(
    spark, training, monkeypatch
):
    n_resamples = spark.sparkContext.accumulator(0)

    class CountingBootstrap:
        def __bool__(self):
            n_resamples.add(1)
            return True

    def grow_trees_spy(cells_df, rules, *args):
        return growing.grow_trees(
            cells_df, rules._replace(bootstrap=CountingBootstrap()), *args
        )

    monkeypatch.setattr("aidlens.operators.training.grow_trees", grow_trees_spy)
    nodes = fit_trees(training, training.summary.coding(), SMALL_FOREST).table
    assert (
        nodes.node_no.max() > 6
        and n_resamples.value == SMALL_FOREST.n_trees * growing.MIN_BLOCKS
    )


@pytest.mark.parametrize(
    ("largest", "n_bytes"), [(0, 1), (255, 1), (256, 2), (2**40, 8)]
)
def test_packed_counts_are_compressed_and_round_trip(largest, n_bytes):
    counts = np.tile([[0, largest], [largest // 2, 0]], 5000)
    packed = splits.pack_counts(counts)
    assert len(packed) < counts.size * n_bytes / 10 and np.array_equal(
        splits.unpack_counts(packed), counts
    )
