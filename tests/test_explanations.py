"""Tests for Shapley feature contributions and feature importance."""

import gc
import tracemalloc

import numpy as np
import pytest

from aidlens.errors import ModelNotFoundError
from aidlens.operators.forest import contributions, build_leaf_paths
from aidlens.operators.scoring import FrozenModel, rank_contributions
from aidlens.plans import scoring, serving
from aidlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_json_file,
    index_by_key,
    rows_of,
    read_table_rows,
    write_table,
)


def test_explain_requests_returns_top_n_factors(spark, small_dir, tmp_path):
    top_factors_df = serving.explain_requests(
        spark, small_dir, str(tmp_path), n_factors=2
    )
    assert {row["factor_rank"] for row in rows_of(top_factors_df)} == {1, 2}
    assert (
        max(
            row["additivity_error"]
            for row in rows_of(spark.read.parquet(f"{tmp_path}/explanations"))
        )
        < 1e-12
    )


def test_explanations_are_independent_of_partitioning(spark, small_dir):
    model = FrozenModel.load(spark, small_dir)
    cases_df = read_table(spark, small_dir, "labelled_cases")
    assert index_by_key(model.explain(cases_df), "case_id") == index_by_key(
        model.explain(cases_df.repartition(7)), "case_id"
    )


def test_unused_feature_has_zero_contribution(spark, awkward_dir, tmp_path):
    nodes = read_table_rows(awkward_dir, "forest_nodes")
    nodes_without_nem = [
        {**node, "feature": node["feature"].replace("NEM", "EDAD")} for node in nodes
    ]
    model = FrozenModel.load(
        spark, write_table(tmp_path, "forest_nodes", nodes_without_nem)
    )
    explanations = rows_of(
        model.explain(read_table(spark, awkward_dir, "labelled_cases"))
    )
    assert {
        (row["nem_contribution"], row["nacionalidad_contribution"])
        for row in explanations
    } == {(0, 0)}


def test_sampled_importance_approximates_cohort_and_is_deterministic(
    spark, small_dir, tmp_path
):
    sampled_df = scoring.global_importance_sampled(
        spark, small_dir, str(tmp_path / "out")
    )
    expected = index_by_key(
        scoring.cohort_importance(spark, small_dir, years=[2024]), "variable"
    )
    for feature, row in index_by_key(sampled_df, "variable").items():
        assert row["n_sampled"] == 3000
        assert row["mean_abs_contribution"] == pytest.approx(
            expected[feature]["mean_abs_contribution"], rel=0.1
        )
    summary = read_json_file(tmp_path / "out/reports/importance.json")
    assert (summary["sample_size"], summary["seed"], len(summary["ranking"])) == (
        3000,
        42,
        6,
    )
    reversed_dir = write_table(
        tmp_path,
        "labelled_cases",
        reversed(read_table_rows(small_dir, "labelled_cases")),
    )
    assert_same_rows(
        scoring.global_importance_sampled(spark, reversed_dir, model_dir=small_dir),
        sampled_df,
    )


@pytest.mark.parametrize("job", [scoring.score_cohort, serving.score_requests])
def test_missing_or_empty_model_raises_model_not_found(spark, tiny_dir, tmp_path, job):
    with pytest.raises(ModelNotFoundError, match="no frozen model"):
        job(spark, tiny_dir, model_dir=str(tmp_path))
    with pytest.raises(ModelNotFoundError, match="no trees"):
        job(spark, tiny_dir, model_dir=write_table(tmp_path, "forest_nodes", []))


def test_computing_contributions_does_not_leak_memory(spark, tmp_path):
    split = {
        "node_no": 0,
        "left_no": 1,
        "right_no": 2,
        "feature": "EDAD",
        "threshold": 5.0,
        "cover": 2.0,
        "p1": 0.5,
    }
    leaf = {
        "left_no": -1,
        "right_no": -1,
        "feature": "",
        "threshold": 0.0,
        "cover": 1.0,
    }
    stump = [
        split,
        {**leaf, "node_no": 1, "p1": 0.0},
        {**leaf, "node_no": 2, "p1": 1.0},
    ]
    nodes = [
        {**node, "tree_no": tree, "missing_left": False}
        for tree in range(1000)
        for node in stump
    ]
    forest = FrozenModel.load(
        spark, write_table(tmp_path, "forest_nodes", nodes)
    ).forest
    paths = build_leaf_paths(forest)
    profiles = np.arange(24.0).reshape(4, 6)
    contributions(forest, paths, profiles)
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(20):
            contributions(forest, paths, profiles)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < 1_000_000
