"""Tests comparing fitted models with exact solutions or independently trained trees on held-out cases."""

from dataclasses import replace

import numpy as np
import pytest

from aidlens.domain import MODEL_VARIABLES
from aidlens.operators.scoring import FrozenModel, load_forest
from aidlens.operators.training import FINAL_FOREST, TrainingSet, fit_trees
from aidlens.plans import training
from aidlens.sources.tables import read_table
from tests.support import read_table_rows, write_table

QUICK_FOREST = replace(FINAL_FOREST, n_trees=20)


def read_cases(data_dir, year, complete_only=False):
    cases = [
        case
        for case in read_table_rows(data_dir, "labelled_cases")
        if case["anio"] == year
    ]
    return [
        case
        for case in cases
        if not complete_only
        or None not in (case["nem"], case["edad"], case["quintil_se4"])
    ]


def fit_logistic_newton(x, y):
    """Minimise L2-regularised log loss and return the coefficients (intercept first) and the loss function."""
    x, penalty = np.column_stack([np.ones(len(x)), x]), np.diag(
        [0.0] + [1.0] * x.shape[1]
    )
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta
        )
    return (
        beta,
        lambda coef: np.sum(np.logaddexp(0, x @ coef) - y * (x @ coef))
        + coef @ penalty @ coef / 2,
    )


def select_best_threshold(rows):
    def ranking_key(row):
        recall, *other_metrics = (
            float(row[name])
            for name in ("recall", "f1", "balanced_accuracy", "precision")
        )
        return recall >= 0.8, other_metrics, -int(row["threshold_pct"])

    return int(max(rows, key=ranking_key)["threshold_pct"])


@pytest.mark.parametrize(
    "job", [training.logistic_regression_fit, training.gaussian_nb_scores]
)
def test_single_class_input_returns_empty_result(spark, awkward_dir, tmp_path, job):
    cases = [
        {**case, "obtuvo_beneficio": 1}
        for case in read_table_rows(awkward_dir, "labelled_cases")
    ]
    assert job(spark, write_table(tmp_path, "labelled_cases", cases)).isEmpty()


@pytest.mark.parametrize(
    ("min_leaf_cases", "max_cases"), [(1, None), (10, None), (10, 10_000)]
)
def test_bootstrap_resamples_individual_cases_within_a_profile(
    spark, min_leaf_cases, max_cases
):
    constant_features = [f"1 as {name}" for name in MODEL_VARIABLES]
    training_set = TrainingSet.of(
        spark.range(1_000_000).selectExpr(
            *constant_features, "int(id % 10 = 0) as obtuvo_beneficio"
        )
    )
    settings = replace(
        QUICK_FOREST, balanced=False, min_leaf_cases=min_leaf_cases, max_cases=max_cases
    )
    roots_pdf = (
        fit_trees(training_set, training_set.summary.coding(), settings)
        .nodes(spark)
        .toPandas()
    )
    n_cases = max_cases or 1_000_000
    assert roots_pdf.p1.mean() == pytest.approx(0.1, abs=0.002)
    assert roots_pdf.p1.std() == pytest.approx((0.09 / n_cases) ** 0.5, rel=0.5)
    assert roots_pdf.cover.to_numpy() == pytest.approx(n_cases, rel=0.05)


def test_node_table_scores_match_fitted_forest_regardless_of_partitioning(
    spark, awkward_dir
):
    cases_df = read_table(spark, awkward_dir, "labelled_cases")
    scores_per_model = []
    for input_df in (cases_df, cases_df.repartition(5)):
        training_set = TrainingSet.of(input_df.where("anio = 2024"))
        fitted_model = fit_trees(
            training_set, training_set.summary.coding(null_category=False), QUICK_FOREST
        )
        for model in (
            fitted_model,
            FrozenModel(load_forest(fitted_model.nodes(spark))),
        ):
            scores_per_model.append(
                dict(model.score(cases_df).select("case_id", "probability").collect())
            )
    assert all(
        scores == pytest.approx(scores_per_model[0], abs=1e-12)
        for scores in scores_per_model
    )
