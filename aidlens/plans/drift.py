"""Jobs that measure feature drift between years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.domain import (
    APPLICATIONS,
    DEVELOPMENT_YEAR,
    HOLDOUT_YEAR,
    MISSING,
    MODEL_VARIABLES,
    YEAR,
)
from aidlens.functions.text import parse_decimal
from aidlens.operators import drift
from aidlens.operators.health import build_drift_reports
from aidlens.operators.layers import population
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_raw_table, read_table, require_columns
from aidlens.sources.workspace import checkpoint

__all__ = ["drift_report", "drift_bins", "drift_by_region", "drift_year_over_year"]

REGION = "nombre_region"


def read_monitored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled cases. Raises on a missing feature column, which would otherwise look like zero drift."""
    cases = read_raw_table(spark, data_dir, "labelled_cases")
    require_columns(cases, [YEAR, *MODEL_VARIABLES], "labelled_cases")
    return cases


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two years, with per-feature and overall status.

    Writes `reports/drift`.
    """
    counts = drift.compare_year_counts(
        read_monitored_cases(spark, data_dir), baseline_year, current_year
    )
    psi_df = checkpoint(drift.compute_psi(counts))
    out = OutputFolder(spark, output_dir, "drift_report")
    out.write_json(
        "reports/drift", build_drift_reports(psi_df, [], baseline_year, current_year)
    )
    max_psi = F.max("psi").over(Window.partitionBy())
    return psi_df.drop("n_baseline", "n_current").withColumn(
        "overall_status", drift.drift_status(max_psi)
    )


def drift_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Break down each feature's PSI by bin or category to show where the drift occurs."""
    return drift.compute_psi_terms(
        drift.compare_year_counts(
            read_monitored_cases(spark, data_dir), baseline_year, current_year
        )
    )


def drift_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Measure drift per region to detect shifts masked by the national aggregate."""
    cases = read_monitored_cases(spark, data_dir).fillna({REGION: MISSING})
    psi_df = drift.compute_psi(
        drift.compare_year_counts(cases, baseline_year, current_year, [REGION]),
        [REGION],
    )
    return psi_df.select(REGION, "feature", "n_baseline", "n_current", "psi", "status")


def drift_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift across the full history of raw applications."""
    raw_value_counts = drift.count_feature_values(
        population(read_table(spark, data_dir, APPLICATIONS)), [YEAR]
    )
    counts = drift.compare_consecutive_year_counts(
        raw_value_counts.withColumn("value", parse_decimal("value"))
    )
    psi_df = drift.compute_psi(counts, [YEAR]).filter(
        "n_baseline > 0 and n_current > 0"
    )
    return psi_df.select(
        YEAR,
        "feature",
        "psi",
        "status",
        "baseline_missing_rate",
        "current_missing_rate",
    )
