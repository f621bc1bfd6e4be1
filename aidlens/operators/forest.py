"""A forest as flat arrays, and the two calculations that tasks run on a batch of profiles.

A batch is a matrix with one row per case, one column per variable and NaN for null. Both calculations share
work between neighbouring rows, so they are fastest on sorted batches, but any order gives the same numbers.
"""

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Leaves and rows are taken in blocks of these sizes so that the working arrays fit the processor's cache.
_LEAF_BATCH_SIZE = 5_000
_ROW_BATCH_SIZE = 512


class Forest(NamedTuple):
    """All nodes of all trees. A leaf is its own child, so a walk may simply go on once it has arrived."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    cover: np.ndarray
    p1: np.ndarray
    # Per feature: the profile column behind it, and the code that it indicates (NaN for a plain number).
    feature_column: np.ndarray
    feature_code: np.ndarray


class LeafPaths(NamedTuple):
    """What the way to each leaf asks of each feature, as arrays of features by leaves."""

    above: np.ndarray
    at_most: np.ndarray
    takes_null: np.ndarray
    # The share of training weight that the splits on the feature send towards the leaf.
    share: np.ndarray
    # What each leaf adds to the forest's estimate.
    worth: np.ndarray


def max_depth(forest: Forest) -> int:
    """The largest number of splits on the way from a root to a leaf."""
    level, depth = forest.roots, -1
    while len(level):
        level = forest.children[level[forest.children[level, 0] != level]].ravel()
        depth = depth + 1
    return depth


def estimates(forest: Forest, profiles: np.ndarray) -> np.ndarray:
    """The mean `p1` of the leaves that each profile reaches; the same leaves give the very same number."""
    is_new = _differs_from_previous(profiles)
    distinct = profiles[is_new]
    column = forest.feature + forest.missing_left * len(forest.feature_code)
    means = np.empty(len(distinct))
    for start in range(0, len(distinct), _ROW_BATCH_SIZE):
        block = slice(start, start + _ROW_BATCH_SIZE)
        means[block] = _predict_leaf_probabilities(
            forest, column, distinct[block]
        ).mean(axis=1)
    return means[np.cumsum(is_new) - 1]


def build_leaf_paths(forest: Forest) -> LeafPaths:
    """Collect the conditions from the roots down to the leaves, one level of all trees at a time."""
    node = forest.roots
    state = np.tile(
        np.array([-np.inf, np.inf, 1.0, 1.0])[:, None, None],
        (1, len(forest.feature_code), len(node)),
    )
    leaves, states = [], []
    while len(node):
        is_leaf = forest.children[node, 0] == node
        leaves.append(node[is_leaf])
        states.append(state[..., is_leaf])
        parent = node[~is_leaf].repeat(2)
        state = state[..., ~is_leaf].repeat(2, axis=-1)
        position = np.arange(len(parent))
        node = forest.children[parent, position % 2]
        is_left = position % 2 == 0
        above, at_most, takes_null, share = state[:, forest.feature[parent], position]
        state[:, forest.feature[parent], position] = (
            np.where(is_left, above, np.maximum(above, forest.threshold[parent])),
            np.where(is_left, np.minimum(at_most, forest.threshold[parent]), at_most),
            takes_null * (forest.missing_left[parent] == is_left),
            share * forest.cover[node] / forest.cover[parent],
        )
    return LeafPaths(
        *np.concatenate(states, axis=-1),
        forest.p1[np.concatenate(leaves)] / len(forest.roots),
    )


def base_value(paths: LeafPaths) -> float:
    """The estimate when nothing is known: every split weighs both children by their cover."""
    return float((paths.share.prod(axis=0) * paths.worth).sum())


def contributions(forest: Forest, paths: LeafPaths, profiles: np.ndarray) -> np.ndarray:
    """The exact Shapley value of each profile column, summed over the column's features.

    A leaf counts for a coalition with one factor per feature: whether the profile follows the path if the
    feature is in the coalition, else the path's share. Let each feature be in it with probability t. The
    Shapley value is then the integral over t of the product's derivative for that feature (Owen, 1972), and
    as that is a polynomial, a few Gauss-Legendre points give it exactly.
    """
    result = np.zeros(profiles.shape)
    for start in range(0, len(paths.worth), _LEAF_BATCH_SIZE):
        block = LeafPaths(
            *(part[..., start : start + _LEAF_BATCH_SIZE] for part in paths)
        )
        result += _block_contributions(forest, block, profiles)
    # A column that no tree splits on gets exactly 0 rather than what rounding leaves over.
    split_on = forest.feature_column[(paths.share < 1).any(axis=1)]
    return np.where(np.isin(np.arange(profiles.shape[1]), split_on), result, 0.0)


def _predict_leaf_probabilities(
    forest: Forest, column: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Per profile and tree, the `p1` of its leaf.

    A run of profiles that differ only in a rising last column walks a tree as one, until a split falls inside it.
    """
    n_rows, values = len(profiles), _feature_values(forest, profiles).T
    # With nulls once as the lowest and once as the highest value, a split only has to pick the right `column`.
    values = np.concatenate(
        [
            np.where(np.isnan(values), extreme, values).ravel()
            for extreme in (np.inf, -np.inf)
        ]
    )
    number = profiles[:, -1]
    is_plain = np.isnan(
        forest.feature_code[forest.feature_column == profiles.shape[1] - 1]
    ).all()
    opens = _differs_from_previous(profiles[:, :-1])
    opens[1:] |= ~(is_plain & (number[1:] > number[:-1]))
    # The keys rise from row to row, so one search finds the place of a threshold in any run.
    numbers, rank = np.unique(number, return_inverse=True)
    run_key = np.cumsum(opens) * n_rows

    starts = np.flatnonzero(opens)
    tree, run = np.divmod(np.arange(len(forest.roots) * len(starts)), len(starts))
    first = starts[run]
    last = np.append(starts[1:], n_rows)[run] - 1
    previous, node = None, forest.roots[tree]
    while not np.array_equal(previous, node):
        offset = column.take(node) * n_rows
        threshold = forest.threshold.take(node)
        goes_right = values.take(offset + first) > threshold
        parted = np.flatnonzero((values.take(offset + last) > threshold) != goes_right)
        cut = np.searchsorted(
            run_key + rank,
            run_key[first[parted]] + numbers.searchsorted(threshold[parted], "right"),
        )
        previous = node
        node = forest.children.take(
            np.append(2 * node + goes_right, 2 * node[parted] + 1)
        )
        tree = np.append(tree, tree[parted])
        first = np.append(first, cut)
        last = np.append(last, last[parted])
        last[parted] = cut - 1
    order = np.argsort(tree * n_rows + first)
    return (
        forest.p1.take(node[order])
        .repeat((last - first + 1)[order])
        .reshape(-1, n_rows)
        .T.copy()
    )


def _block_contributions(
    forest: Forest, paths: LeafPaths, profiles: np.ndarray
) -> np.ndarray:
    """Solve once per run of profiles that differ only in the last column, for all its values together.

    The last column must be a plain number and the last feature. Each leaf accepts one interval of it, so the
    leaves' amounts are entered at the intervals' ends and summed up along the number line.
    """
    n_columns = profiles.shape[1]
    points, weights = np.polynomial.legendre.leggauss(
        (paths.share < 1).sum(axis=0).max() // 2 + 1
    )
    t = (points[:, None] + 1) / 2

    @lru_cache(maxsize=2 * n_columns)
    def integrands(prefix: bytes) -> np.ndarray:
        """Per column, point and leaf: the product over the leading columns, differentiated for that column."""
        values = np.frombuffer(prefix)
        if not len(values):
            return np.broadcast_to(
                weights[:, None] / 2 * paths.worth,
                (n_columns, len(t), len(paths.worth)),
            )
        column = len(values) - 1
        factor, derivative = 1.0, 0.0
        for feature in np.flatnonzero(forest.feature_column == column):
            code = forest.feature_code[feature]
            value = values[-1] if np.isnan(code) else float(values[-1] == code)
            inside = (paths.above[feature] < value) & (value <= paths.at_most[feature])
            slope = (
                paths.takes_null[feature] if np.isnan(value) else inside
            ) - paths.share[feature]
            term = paths.share[feature] + slope * t
            factor, derivative = factor * term, derivative * term + factor * slope
        earlier = integrands(values[:-1].tobytes())
        products = earlier * factor
        products[column] = earlier[column] * derivative
        return products

    edges = np.unique([-np.inf, *paths.above[-1], *paths.at_most[-1], np.inf])
    opens = np.searchsorted(edges, paths.above[-1])
    closes = np.maximum(np.searchsorted(edges, paths.at_most[-1]), opens)
    # NaN sorts after everything, which gives nulls the otherwise unused last interval.
    interval = np.searchsorted(edges[1:], profiles[:, -1])

    result = np.empty(profiles.shape)
    for start, stop in pairwise(
        [*np.flatnonzero(_differs_from_previous(profiles[:, :-1])), len(profiles)]
    ):
        products = integrands(profiles[start, :-1].tobytes())
        by_share, if_inside = (1 - t[:, 0]) @ products, t[:, 0] @ products
        if_inside[-1] += by_share[-1]
        by_share[-1] = -if_inside[-1]
        steps = [
            np.bincount(opens, row, len(edges)) - np.bincount(closes, row, len(edges))
            for row in if_inside
        ]
        table = np.cumsum(steps, axis=1)
        table[:, -1] = (if_inside * paths.takes_null[-1]).sum(axis=1)
        result[start:stop] = table.T[interval[start:stop]] + (
            by_share * paths.share[-1]
        ).sum(axis=1)
    # The function refers to itself, so its arrays would otherwise pile up until Python next looks for cycles.
    integrands.cache_clear()
    return result


def _feature_values(forest: Forest, profiles: np.ndarray) -> np.ndarray:
    values = profiles[:, forest.feature_column]
    return np.where(
        np.isnan(forest.feature_code), values, values == forest.feature_code
    )


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    # Comparing bit patterns makes NaN equal to NaN.
    bits = np.ascontiguousarray(rows).view(np.int64)
    differs = np.ones(len(rows), dtype=bool)
    differs[1:] = (bits[1:] != bits[:-1]).any(axis=1)
    return differs
