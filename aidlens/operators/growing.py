"""Level-wise tree training on aggregated feature profiles, growing all trees by one level per pass.

Profiles are binned into cells (distinct combinations of bins), the cells are hash-partitioned into blocks of bounded
size, and each block is bootstrapped once per tree. In each pass, tasks build per-node histograms for their block, a
shuffle merges the histograms by tree, and only the best splits are collected to the driver. Cost scales with the number
of cells, not the number of cases. MLlib can only resample rows, so it would need one row per case.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.expressions import collect_sorted, alias_columns
from aidlens.operators import splits
from aidlens.operators.evaluation import merge_counts
from aidlens.operators.features import NUMERIC_FEATURES, FeatureEncoding
from aidlens.operators.ordering import running_totals
from aidlens.operators.splits import TOTAL_SLOT, GrowthParams, SplitSlots
from aidlens.sources.workspace import checkpoint, checkpoint_counted, collect_bounded

# Pickle the splits module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(splits)

CELLS_PER_BLOCK, MIN_BLOCKS = 50_000, 2
_COUNT_COLUMNS = ("negatives", "positives")


def bin_profiles(
    profiles: DataFrame, coding: FeatureEncoding, max_bins: int
) -> tuple[DataFrame, SplitSlots]:
    """Bin profiles into cells and return the cells (slot indices and class counts) and the slot metadata."""
    imputed = profiles.withColumns(
        {name: coding.filled(name) for name in NUMERIC_FEATURES}
    )
    slots = [(0, -1, 0.0, 1, 0)]
    columns = {"whole": F.lit(TOTAL_SLOT)}
    for feature, (name, cuts) in enumerate(
        _find_split_thresholds(imputed, max_bins).items()
    ):
        first, last = len(slots), len(slots) + len(cuts)
        slots += [
            (len(columns), feature, cut, slot + 1, last)
            for slot, cut in enumerate([*cuts, math.inf], first)
        ]
        columns[name] = F.lit(first)
        if cuts:
            # Bucketizer includes the lower bound, but a value equal to a threshold must go to the left child.
            bin_edges = [
                -math.inf,
                *[math.nextafter(cut, math.inf) for cut in cuts],
                math.inf,
            ]
            imputed = Bucketizer(
                splits=bin_edges, inputCol=name, outputCol=f"_{name}"
            ).transform(imputed)
            columns[name] += F.col(f"_{name}").cast("int")
    feature = len(NUMERIC_FEATURES)
    for name, labels in coding.categories.items():
        first, features = len(slots), [*range(feature, feature + len(labels)), -1]
        slots += [
            (len(columns), indicator, 0.5, slot, slot)
            for slot, indicator in enumerate(features, first)
        ]
        columns[name], feature = first + coding.position(name), feature + len(labels)
    return merge_counts(imputed, alias_columns(columns)), SplitSlots(
        *map(np.array, zip(*slots))
    )


def grow_trees(
    cells: DataFrame,
    params: GrowthParams,
    n_trees: int,
    max_depth: int,
    feature_names: Sequence[str],
) -> pd.DataFrame:
    """Train the trees and return their nodes in order.

    The result depends on the cells and the seed, not on the partitioning or the cluster.
    """
    blocks = _with_bootstrap_samples(_partition_into_blocks(cells, n_trees), params)
    levels = [[] for _ in range(n_trees)]
    node_counts = [[] for _ in range(n_trees)]
    # Even a tree without splits needs one pass to compute the root's class counts.
    params = params if max_depth else params._replace(features_per_node=0)
    for depth in range(max(max_depth, 1)):
        active_trees = {
            tree: tree_levels
            for tree, tree_levels in enumerate(levels)
            if splits.count_open_nodes(tree_levels)
        }
        if not active_trees:
            break
        for tree, best_splits in _find_next_level_splits(
            blocks, params, active_trees
        ).items():
            (split,), counts, right = np.split(best_splits, [1, 3])
            child_counts = np.stack([counts - right, right], axis=2)[
                :, split != TOTAL_SLOT
            ].reshape(2, -1)
            levels[tree].append(split)
            node_counts[tree] += [child_counts] if depth else [counts, child_counts]
    names = np.array([*feature_names, ""], dtype=object)
    trees = [
        _build_tree_nodes(
            params, tree, levels[tree], np.hstack(node_counts[tree]), names
        )
        for tree in range(n_trees)
    ]
    return pd.concat(trees, ignore_index=True)


def _find_split_thresholds(
    profiles: DataFrame, max_bins: int
) -> dict[str, list[float]]:
    """Return candidate split thresholds for each numeric feature.

    Thresholds lie between adjacent distinct values, or between quantile bins if there are more than `max_bins` values.
    """
    unpivoted = profiles.withColumn("n", sum(map(F.col, _COUNT_COLUMNS))).unpivot(
        "n", list(NUMERIC_FEATURES), "name", "value"
    )
    value_counts = unpivoted.groupBy("name", "value").agg(
        F.sum("n").alias("n"), F.lit(1).alias("rank")
    )
    ranked = running_totals(value_counts, ["name"], "value", ["n", "rank"])
    bin_id = F.expr(
        f"if(rank_total <= {max_bins}, rank_running, (2 * n_running - n) * {max_bins} div (2 * n_total))"
    )
    bins = ranked.groupBy("name", bin_id).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    thresholds = {name: [] for name in NUMERIC_FEATURES}
    for lower, upper in pairwise(
        sorted(collect_bounded(bins, len(NUMERIC_FEATURES) * max_bins, "bins"))
    ):
        if lower.name == upper.name:
            midpoint = (lower.highest + upper.lowest) / 2
            thresholds[lower.name].append(
                midpoint if lower.highest <= midpoint < upper.lowest else lower.highest
            )
    return thresholds


def _partition_into_blocks(cells: DataFrame, n_trees: int) -> DataFrame:
    """Hash-partition cells into blocks, returning one or two (`block`, `cells`, `trees`) rows per task.

    The (block, tree) pairs are divided into equal ranges, with the same number per core, to avoid stragglers.
    """
    cells, n_cells = checkpoint_counted(cells)
    n_blocks = max(MIN_BLOCKS, math.ceil(n_cells / CELLS_PER_BLOCK))
    n_pairs = n_blocks * n_trees
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_pairs, n_cores * math.ceil(n_blocks / n_cores))
    slot_cols = cells.drop(*_COUNT_COLUMNS).columns
    with_block_id = cells.withColumn(
        "block", F.pmod(F.xxhash64(*slot_cols), F.lit(n_blocks)).cast("int")
    )
    grouped = with_block_id.repartitionById(n_blocks, F.col("block")).groupBy("block")
    blocks = grouped.agg(
        collect_sorted(F.struct(*slot_cols, *_COUNT_COLUMNS)).alias("cells")
    )

    def get_task_id(tree: Column | int) -> Column:
        return (
            (F.col("block").cast("long") * n_trees + tree) * n_tasks / n_pairs
        ).cast("int")

    tasks = blocks.withColumn(
        "task", F.explode(F.sequence(get_task_id(0), get_task_id(n_trees - 1)))
    )
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda tree: get_task_id(tree) == F.col("task"),
    )
    return tasks.repartitionById(n_tasks, F.col("task")).select(
        "block", "cells", trees.alias("trees")
    )


def _with_bootstrap_samples(blocks: DataFrame, params: GrowthParams) -> DataFrame:
    """Bootstrap each block once per tree and checkpoint the result for reuse in every pass.

    Each row holds the packed slot indices in `cells`, the `trees`, and their packed `samples`.
    """

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, cell_structs, trees in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            cells, counts = np.split(
                np.array([field.to_numpy() for field in cell_structs.values.flatten()]),
                [-2],
            )
            samples = [
                splits.pack_counts(splits.resample(params, tree, block.as_py(), counts))
                for tree in trees.as_py()
            ]
            yield pa.record_batch(
                {
                    "cells": [splits.pack_counts(cells)],
                    "trees": [trees.as_py()],
                    "samples": [samples],
                }
            )

    return checkpoint(
        blocks.mapInArrow(
            sample_blocks, "cells binary, trees array<bigint>, samples array<binary>"
        )
    )


def _find_next_level_splits(
    blocks: DataFrame,
    params: GrowthParams,
    active_trees: Mapping[int, list[np.ndarray]],
) -> dict[int, np.ndarray]:
    """Run `find_best_splits` for each active tree, given the splits of its existing levels."""
    sc = blocks.sparkSession.sparkContext
    levels_bc = sc.broadcast(active_trees)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_cells, trees, samples in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            cells = splits.unpack_counts(packed_cells.as_py(), dtype=None)
            for tree, sample in zip(trees.as_py(), samples.values):
                if tree in levels_bc.value:
                    counts = splits.unpack_counts(sample.as_py(), dtype=None)
                    histogram = splits.build_split_histogram(
                        params, tree, levels_bc.value[tree], cells, counts
                    )
                    yield pa.record_batch(
                        {"tree": [tree], "counts": [splits.pack_counts(histogram)]}
                    )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for tree, histograms in groupby(rows, lambda row: row[0].as_py()):
            sums = np.zeros(
                (
                    2,
                    splits.count_open_nodes(levels_bc.value[tree]),
                    len(params.slots.column),
                ),
                dtype=np.int64,
            )
            for _, packed_histogram in histograms:
                index_deltas, *counts = splits.unpack_counts(packed_histogram.as_py())
                sums.reshape(2, -1)[:, index_deltas.cumsum()] += counts
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "counts": [
                        splits.pack_counts(splits.find_best_splits(params, sums))
                    ],
                }
            )

    schema = "tree bigint, counts binary"
    n_tasks = min(len(active_trees), sc.defaultParallelism)
    by_tree = (
        blocks.mapInArrow(build_histograms, schema)
        .repartition(n_tasks, "tree")
        .sortWithinPartitions("tree")
    )
    best_splits = by_tree.mapInArrow(select_splits, schema).collect()
    levels_bc.destroy()
    return {
        tree: splits.unpack_counts(packed_splits) for tree, packed_splits in best_splits
    }


def _build_tree_nodes(
    params: GrowthParams,
    tree: int,
    levels: list[np.ndarray],
    counts: np.ndarray,
    names: np.ndarray,
) -> pd.DataFrame:
    """Build the node table for one tree, numbered in breadth-first order."""
    split = np.concatenate(
        [*levels, np.full(splits.count_open_nodes(levels), TOTAL_SLOT)]
    )
    right_child = np.where(split == TOTAL_SLOT, -1, 2 * np.cumsum(split != TOTAL_SLOT))
    neg_weight, pos_weight = counts * np.array(params.class_weights)[:, None]
    return pd.DataFrame(
        {
            "tree_no": tree,
            "node_no": np.arange(len(split)),
            "left_no": np.maximum(right_child - 1, -1),
            "right_no": right_child,
            "feature": names[params.slots.feature[split]],
            "threshold": params.slots.threshold[split],
            "cover": neg_weight + pos_weight,
            "p1": np.divide(
                pos_weight,
                neg_weight + pos_weight,
                out=np.zeros(len(split)),
                where=pos_weight > 0,
            ),
        }
    )
