"""Measure model performance degradation between a baseline year and a later year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import YEAR
from aidlens.operators.evaluation import METRICS
from aidlens.operators.status import HIGH_DEGRADATION, classify_status

WATCH_FROM, HIGH_FROM = 0.02, 0.05

HIGHER_IS_BETTER = (
    "recall",
    "precision",
    "f1",
    "accuracy",
    "balanced_accuracy",
    "roc_auc",
    "average_precision",
)
LOWER_IS_BETTER = ("fnr",)


def degradation_status(degradation: Column) -> Column:
    """Classify degradation as 'stable', 'watch' or 'high_degradation', or 'unknown' if it is null."""
    return classify_status(degradation, WATCH_FROM, HIGH_FROM, HIGH_DEGRADATION)


def compare_years(
    metrics_df: DataFrame,
    by: Sequence[str],
    baseline_year: int,
    current_year: int,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compare two years of `compute_all_metrics` output, returning one row per group and metric.

    Only groups with both classes in both years are included. An improvement counts as a degradation of 0.
    `overall_status` is based on the group's maximum degradation.
    """
    unknown_metrics = sorted(set(metrics) - {*HIGHER_IS_BETTER, *LOWER_IS_BETTER})
    if unknown_metrics:
        raise ValueError(
            f"it is not known whether higher or lower is better for {', '.join(unknown_metrics)}"
        )

    def value_for_year(year: int) -> Column:
        return F.max(F.when(F.col(YEAR) == year, F.col("value")))

    delta = F.col("raw_delta")
    degradation = F.col("degradation")
    signed_degradation = F.when(
        F.col("metric").isin(*LOWER_IS_BETTER), delta
    ).otherwise(-delta)
    return (
        metrics_df.filter("n_positive > 0 and n_negative > 0")
        .unpivot([*by, YEAR], list(metrics), "metric", "value")
        .groupBy(*by, "metric")
        .agg(
            value_for_year(baseline_year).alias("baseline_value"),
            value_for_year(current_year).alias("current_value"),
        )
        .dropna()
        .withColumn("raw_delta", F.col("current_value") - F.col("baseline_value"))
        .withColumn(
            "degradation",
            F.when(signed_degradation > 0, signed_degradation).otherwise(0.0),
        )
        .withColumn("status", degradation_status(degradation))
        .withColumn(
            "overall_status",
            degradation_status(F.max(degradation).over(Window.partitionBy(*by))),
        )
    )
