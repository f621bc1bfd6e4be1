"""Tests that similar feature profiles share tree traversal without affecting their individual predictions."""

from itertools import product

import numpy as np
import pytest

from aidlens.operators.forest import Forest, estimates


def random_forest(feature_column, feature_code, n_trees=5, depth=4):
    """Build a synthetic forest of complete binary trees with split thresholds from 0 to 5 in steps of 0.5."""
    rng = np.random.default_rng(5)
    size = 2 ** (depth + 1) - 1
    nodes = np.arange(n_trees * size)
    return Forest(
        roots=nodes[::size],
        children=np.column_stack(
            [
                np.where(nodes % size < size // 2, nodes + nodes % size + n, nodes)
                for n in (1, 2)
            ]
        ),
        feature=rng.integers(len(feature_column), size=len(nodes)),
        threshold=rng.integers(11, size=len(nodes)) / 2,
        missing_left=rng.random(len(nodes)) < 0.5,
        cover=np.ones(len(nodes)),
        p1=rng.random(len(nodes)),
        feature_column=np.array(feature_column),
        feature_code=np.array(feature_code),
    )


def predict_single_profile(forest, profile):
    leaves = []
    for node in forest.roots:
        while forest.children[node, 0] != node:
            feature = forest.feature[node]
            value = profile[forest.feature_column[feature]]
            code = forest.feature_code[feature]
            value = value if np.isnan(code) else float(value == code)
            goes_left = (
                forest.missing_left[node]
                if np.isnan(value)
                else value <= forest.threshold[node]
            )
            node = forest.children[node, 0 if goes_left else 1]
        leaves.append(node)
    return forest.p1[leaves].mean()


@pytest.mark.parametrize("last_code", [np.nan, 2.0])
def test_batch_predictions_match_single_profile_predictions_in_any_order(last_code):
    forest = random_forest([0, 0, 1, 1], [np.nan, 1.0, last_code, np.nan], n_trees=40)
    profiles = np.array(
        list(
            product(
                [np.nan, *range(5)],
                [np.nan, -np.inf, -1, *np.arange(-16, 96) / 16, np.inf],
            )
        )
    )
    expected = np.array(
        [predict_single_profile(forest, profile) for profile in profiles]
    )
    indices = np.arange(len(profiles))
    for order in (
        indices,
        indices[::-1],
        np.random.default_rng(1).permutation(indices),
        indices[:1],
        indices[:0],
    ):
        assert np.array_equal(estimates(forest, profiles[order]), expected[order])


def test_profiles_differing_only_in_last_feature_share_traversal():
    visit_counts = []

    class CountingThresholds(np.ndarray):
        def take(self, nodes):
            visit_counts.append(nodes.size)
            return np.asarray(self).take(nodes)

    forest = random_forest([0, 1], [np.nan, np.nan])
    profiles = np.column_stack([np.ones(500), np.linspace(0, 5, 500)])
    estimates(
        forest._replace(threshold=forest.threshold.view(CountingThresholds)), profiles
    )
    assert 0 < sum(visit_counts) < len(profiles)
