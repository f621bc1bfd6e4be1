"""Jobs that evaluate candidate models using their scores on labelled cases.

Scores are deduplicated, and only those in [0, 1] that match a known case are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidlens.domain import (
    DEFAULT_THRESHOLD,
    DEVELOPMENT_YEAR,
    FROZEN_THRESHOLD,
    HOLDOUT_YEAR,
    YEAR,
)
from aidlens.operators import evaluation, selection
from aidlens.operators.degradation import compare_years
from aidlens.operators.health import build_performance_reports
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_table
from aidlens.sources.workspace import checkpoint

__all__ = [
    "confusion_metrics",
    "ranking_metrics",
    "approx_ranking_metrics",
    "roc_pr_curves",
    "threshold_sweep",
    "threshold_choice",
    "model_leaderboard",
    "best_model_picks",
    "variant_impact",
    "performance_comparison",
]

MODEL_KEYS = ["variant_name"]
MODEL_YEAR_KEYS = ["variant_name", YEAR]


def confusion_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts and rates per model and year. Scores >= `threshold` predict a benefit."""
    return evaluation.compute_threshold_metrics(
        _read_scored_cases(spark, data_dir), MODEL_YEAR_KEYS, threshold
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per model and year."""
    metrics = evaluation.compute_all_metrics(
        _score_counts(spark, data_dir, MODEL_YEAR_KEYS), MODEL_YEAR_KEYS
    )
    return metrics.select(
        *MODEL_YEAR_KEYS, "n_positive", "n_negative", *evaluation.RANKING_METRICS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.002 and average precision within 0.005, without sorting the scores."""
    return evaluation.estimate_ranking_metrics(
        _read_scored_cases(spark, data_dir), MODEL_YEAR_KEYS
    )


def roc_pr_curves(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute every point of each model's ROC and precision-recall curves."""
    return evaluation.compute_curve_points(
        _score_counts(spark, data_dir, MODEL_KEYS, [year]), MODEL_KEYS
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
) -> DataFrame:
    """Evaluate every model at each threshold from 0.25 to 0.70.

    Writes `reports/thresholds` as CSV.
    """
    sweep_metrics = checkpoint(_sweep_thresholds(spark, data_dir, year))
    out = OutputFolder(spark, output_dir, "threshold_sweep")
    out.write_csv("reports/thresholds", sweep_metrics, *MODEL_KEYS, "threshold_pct")
    return sweep_metrics


def threshold_choice(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    recall_floor: float = evaluation.RECALL_FLOOR,
) -> DataFrame:
    """Select the threshold that maximises each model's F1 among those that meet `recall_floor`."""
    best_thresholds = evaluation.select_best_threshold(
        _sweep_thresholds(spark, data_dir, year), MODEL_KEYS, recall_floor
    )
    return best_thresholds.select(
        *MODEL_KEYS,
        "threshold_pct",
        "recall",
        "precision",
        "f1",
        "balanced_accuracy",
        "meets_recall",
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
) -> DataFrame:
    """Rank the models that scored cases of both classes, and flag which project goals each meets.

    Writes `reports/leaderboard` as CSV.
    """
    leaderboard = checkpoint(_leaderboard(spark, data_dir, year))
    OutputFolder(spark, output_dir, "model_leaderboard").write_csv(
        "reports/leaderboard", leaderboard, "place"
    )
    return leaderboard


def best_model_picks(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Select the best non-dummy model by AUC, by recall and by balance, overall and within each family."""
    return selection.select_best_models(
        _leaderboard_with_variants(spark, data_dir, year)
    )


def variant_impact(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Measure how grouping school types or adding the ethnicity code affects the metrics of each model family."""
    return selection.factor_effects(_leaderboard_with_variants(spark, data_dir, year))


def performance_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
    threshold: float = FROZEN_THRESHOLD,
    metrics: Sequence[str] = evaluation.METRICS,
) -> DataFrame:
    """Compare each model's metrics between two years and assign a degradation status.

    Writes `reports/performance`, one JSON document per model.
    """
    counts = _score_counts(
        spark, data_dir, MODEL_YEAR_KEYS, [baseline_year, current_year]
    )
    yearly_metrics = evaluation.compute_all_metrics(counts, MODEL_YEAR_KEYS, threshold)
    metric_changes = checkpoint(
        compare_years(yearly_metrics, MODEL_KEYS, baseline_year, current_year, metrics)
    )
    reports = build_performance_reports(
        metric_changes, MODEL_KEYS, baseline_year, current_year, threshold
    )
    OutputFolder(spark, output_dir, "performance_comparison").write_json(
        "reports/performance", reports
    )
    return metric_changes


def _read_scored_cases(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    return evaluation.label_scores(
        scores, read_table(spark, data_dir, "labelled_cases", years)
    )


def _score_counts(
    spark: SparkSession,
    data_dir: str,
    by: list[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    return evaluation.count_outcomes(
        _read_scored_cases(spark, data_dir, years), [*by, "score"]
    )


def _sweep_thresholds(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return evaluation.sweep_thresholds(
        evaluation.with_outcome_counts(_read_scored_cases(spark, data_dir, [year])),
        MODEL_KEYS,
    )


def _leaderboard(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    metrics = evaluation.compute_all_metrics(
        _score_counts(spark, data_dir, MODEL_KEYS, [year]), MODEL_KEYS
    )
    leaderboard = selection.with_ranks(
        selection.with_goals(metrics.filter("roc_auc is not null")), MODEL_KEYS
    )
    return leaderboard.select(
        *MODEL_KEYS,
        "place",
        *selection.HEADLINE_METRICS,
        "fnr",
        *selection.GOAL_FLAGS,
        "goals_met",
    )


def _leaderboard_with_variants(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    return _leaderboard(spark, data_dir, year).join(
        read_table(spark, data_dir, "model_variants"), MODEL_KEYS
    )
