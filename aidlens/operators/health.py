"""Drift and performance reports, and the model health summary that combines them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.expressions import collect_map, collect_sorted, make_struct
from aidlens.operators import degradation, drift
from aidlens.operators.monitoring import DRIFT_ALERT, PERFORMANCE_ALERT, build_alert
from aidlens.operators.status import worst_status


def build_drift_reports(
    feature_drift: DataFrame, by: Sequence[str], baseline_year: int, current_year: int
) -> DataFrame:
    """Build one nested report per segment from the output of `drift.compute_psi`."""
    details = F.struct(
        F.col("feature_type").alias("type"),
        "psi",
        "status",
        "baseline_missing_rate",
        "current_missing_rate",
    )
    return feature_drift.groupBy(*by).agg(
        F.lit(baseline_year).alias("baseline_year"),
        F.lit(current_year).alias("current_year"),
        F.max("n_baseline").alias("baseline_rows"),
        F.max("n_current").alias("current_rows"),
        make_struct(watch=drift.WATCH_FROM, high=drift.HIGH_FROM).alias("status_from"),
        collect_map("feature", details).alias("features"),
        F.max("psi").alias("max_psi"),
        drift.drift_status(F.max("psi")).alias("overall_status"),
    )


def build_performance_reports(
    metric_changes: DataFrame,
    by: Sequence[str],
    baseline_year: int,
    current_year: int,
    threshold: float,
) -> DataFrame:
    """Build one nested report per model or segment from the output of `degradation.compare_years`."""
    lower_is_better = F.col("metric").isin(*degradation.LOWER_IS_BETTER)
    details = F.struct(
        F.col("baseline_value").alias("baseline"),
        F.col("current_value").alias("current"),
        "raw_delta",
        "degradation",
        F.when(lower_is_better, "lower_is_better")
        .otherwise("higher_is_better")
        .alias("direction"),
        "status",
    )
    return metric_changes.groupBy(*by).agg(
        make_struct(year=baseline_year).alias("baseline"),
        make_struct(year=current_year).alias("current"),
        F.lit(threshold).alias("threshold"),
        make_struct(watch=degradation.WATCH_FROM, high=degradation.HIGH_FROM).alias(
            "status_from"
        ),
        collect_map("metric", details).alias("metrics"),
        F.max("degradation").alias("max_degradation"),
        degradation.degradation_status(F.max("degradation")).alias("overall_status"),
    )


def summarize_health(
    feature_drift: DataFrame, metric_changes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Summarize case counts, maximum drift and degradation, statuses and alerts per segment."""
    status = F.col("status")
    combined = feature_drift.withColumn(
        "alert", build_alert(DRIFT_ALERT, F.col("feature"), F.col("psi"), status)
    ).unionByName(
        metric_changes.withColumn(
            "alert",
            build_alert(
                PERFORMANCE_ALERT, F.col("metric"), F.col("degradation"), status
            ),
        ),
        allowMissingColumns=True,
    )
    summary = combined.groupBy(*by).agg(
        F.max("n_baseline").alias("n_baseline"),
        F.max("n_current").alias("n_current"),
        F.max("psi").alias("max_psi"),
        drift.drift_status(F.max("psi")).alias("drift_status"),
        F.max("degradation").alias("max_degradation"),
        degradation.degradation_status(F.max("degradation")).alias(
            "performance_status"
        ),
        collect_sorted("alert").alias("alerts"),
    )
    return summary.withColumn(
        "overall_status",
        worst_status(F.col("drift_status"), F.col("performance_status")),
    )
