"""Task-level tree training: bootstrap a block of cells, build its histogram for one level, and find the best splits.

A slot is one numeric bin or one category. A cell groups all cases that have the same slot in every variable.
The first axis of a count array is the class: outcome 0, then outcome 1.
"""

from collections.abc import Sequence
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Every cell has this slot, so its count is the node size. Used as a node's split, it marks a leaf.
TOTAL_SLOT = 0


class SplitSlots(NamedTuple):
    """Per-slot metadata: column index within a cell, feature index (-1 for none), and candidate split."""

    column: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    # The split routes slots from `low` to `high`, inclusive, to the right child.
    low: np.ndarray
    high: np.ndarray


class GrowthParams(NamedTuple):
    """Training parameters shared by all trees in a forest."""

    slots: SplitSlots
    n_features: int
    features_per_node: int
    min_leaf_cases: int
    class_weights: Sequence[float]
    bootstrap: bool
    seed: int


def resample(
    params: GrowthParams, tree: int, block_id: int, counts: np.ndarray
) -> np.ndarray:
    """Return a block's cell counts for one tree, resampled if bootstrapping is enabled.

    The bootstrap samples each case Poisson(1) times, which for a cell of n cases is equivalent to a single
    Poisson(n) draw. It is seeded by tree and block, so the result does not depend on which task runs it.
    """
    return (
        np.random.default_rng([params.seed, 1, tree, block_id]).poisson(counts)
        if params.bootstrap
        else counts
    )


def build_split_histogram(
    params: GrowthParams,
    tree: int,
    levels: Sequence[np.ndarray],
    cells: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Build a block's sparse histogram of class counts per node and candidate slot for the level after `levels`.

    The first row holds the keys, delta-encoded for better compression. The remaining rows hold the counts.
    """
    sampled_idx = np.flatnonzero(counts.any(axis=0))
    cells = cells.take(sampled_idx, axis=1)
    # Store each pair of counts as a complex number to accumulate both classes in one operation.
    count_pairs = np.empty(len(sampled_idx), dtype=complex)
    count_pairs.real, count_pairs.imag = counts.take(sampled_idx, axis=1)
    candidate_mask = _candidate_slot_mask(params, tree, levels)
    # Cells that have already reached a leaf accumulate in an extra first row, which is discarded.
    n_slots = candidate_mask.shape[1]
    row_offsets = (_descend(params.slots, levels, cells) + 1) * n_slots
    histogram = np.zeros(n_slots + candidate_mask.size, dtype=complex)
    for slots in cells:
        np.add.at(histogram, row_offsets + slots, count_pairs)
    keys = np.flatnonzero(candidate_mask)
    histogram = histogram[n_slots:].take(keys)
    nonzero_idx = np.flatnonzero(histogram != 0)
    return np.array(
        [
            np.diff(keys[nonzero_idx], prepend=0),
            histogram.real[nonzero_idx],
            histogram.imag[nonzero_idx],
        ],
        dtype=np.int64,
    )


def find_best_splits(params: GrowthParams, histogram: np.ndarray) -> np.ndarray:
    """Return each node's best split, class counts and right-child class counts, stacked as rows.

    The best split maximises the decrease in weighted Gini impurity; ties go to the lowest slot index.
    """
    node, slot = np.nonzero(
        (histogram[0] + histogram[1] > 0) & (params.slots.feature >= 0)
    )
    cum_counts = histogram.cumsum(axis=2)
    node_counts = histogram[:, :, TOTAL_SLOT]
    right_counts = (
        cum_counts[:, node, params.slots.high[slot]]
        - cum_counts[:, node, params.slots.low[slot] - 1]
    )
    left_counts = node_counts[:, node] - right_counts
    is_valid = (
        np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0))
        >= params.min_leaf_cases
    ) & node_counts.all(axis=0)[node]

    parent_weight, gain = _impurity(
        node_counts[:, node[is_valid]], params.class_weights
    )
    for child_counts in (left_counts, right_counts):
        child_weight, impurity = _impurity(
            child_counts[:, is_valid], params.class_weights
        )
        gain = gain - child_weight / parent_weight * impurity
    gains = np.zeros(histogram.shape[1:])
    gains[node[is_valid], slot[is_valid]] = gain

    best_slots = gains.argmax(axis=1)
    all_nodes = np.arange(len(gains))
    best_right_counts = (
        cum_counts[:, all_nodes, params.slots.high[best_slots]]
        - cum_counts[:, all_nodes, params.slots.low[best_slots] - 1]
    )
    return np.vstack([best_slots, node_counts, best_right_counts])


def count_open_nodes(levels: Sequence[np.ndarray]) -> int:
    """Return the number of nodes on a tree's next level."""
    return 2 * np.count_nonzero(levels[-1] != TOTAL_SLOT) if levels else 1


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialise non-negative integers in the smallest dtype that fits and compress them with zstd."""
    np.save(
        buffer := BytesIO(), counts.astype(np.min_scalar_type(counts.max(initial=0)))
    )
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def unpack_counts(payload: bytes, dtype: type | None = np.int64) -> np.ndarray:
    """Deserialise the output of `pack_counts`. A `dtype` of None keeps the stored unsigned dtype."""
    counts = np.load(
        BytesIO(
            pa.decompress(
                payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True
            )
        )
    )
    return np.asarray(counts, dtype)


def _candidate_slot_mask(
    params: GrowthParams, tree: int, levels: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of the slots to count for each node. Every block samples the same features for a given node."""
    feature_mask = np.tile(
        np.arange(params.n_features) < params.features_per_node,
        (count_open_nodes(levels), 1),
    )
    feature_mask = np.random.default_rng([params.seed, 2, tree, len(levels)]).permuted(
        feature_mask, axis=1
    )
    slot_mask = feature_mask.take(params.slots.feature, axis=1) & (
        params.slots.feature >= 0
    )
    slot_mask[:, TOTAL_SLOT] = True
    return slot_mask


def _descend(
    slots: SplitSlots, levels: Sequence[np.ndarray], cells: np.ndarray
) -> np.ndarray:
    """Return each cell's node index on the next level, or -1 (a sentinel leaf added to every level) if it has none."""
    cell_idx = np.arange(cells.shape[1])
    node = np.zeros_like(cell_idx)
    low, high = np.array(
        [slots.low, slots.high], dtype=np.min_scalar_type(len(slots.low))
    )
    for level in levels:
        split = np.append(level, TOTAL_SLOT)
        left_child = np.where(
            split == TOTAL_SLOT, -1, 2 * np.cumsum(split != TOTAL_SLOT) - 2
        )
        slot = cells.ravel()[(slots.column[split] * len(cell_idx))[node] + cell_idx]
        node = left_child[node] + (
            (low[split][node] <= slot) & (slot <= high[split][node])
        )
    return node


def _impurity(
    counts: np.ndarray, class_weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of the cases and their outcome variance, which is half the Gini impurity."""
    positive_weight = counts[1] * class_weights[1]
    total_weight = counts[0] * class_weights[0] + positive_weight
    return (
        total_weight,
        (positive_weight - positive_weight * positive_weight / total_weight)
        / total_weight,
    )
