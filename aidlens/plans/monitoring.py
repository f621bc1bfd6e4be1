"""Jobs that monitor deployed models and decide whether they may stay in use. None retrains or replaces a model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import DEVELOPMENT_YEAR, HOLDOUT_YEAR, MISSING, YEAR
from aidlens.errors import DataContractError, InconsistentReportsError
from aidlens.functions.expressions import alias_columns
from aidlens.operators import drift, health, monitoring
from aidlens.operators.degradation import compare_years
from aidlens.operators.monitoring import REBUILT, RELEASED
from aidlens.operators.scoring import FrozenModel, profile_counts
from aidlens.operators.status import UNKNOWN, policy_for_status
from aidlens.plans.drift import REGION, read_monitored_cases
from aidlens.session import run_concurrently, session_setting
from aidlens.sources.outputs import PART, OutputFolder
from aidlens.sources.reports import read_report_files
from aidlens.sources.tables import (
    create_literal_df,
    filter_by_years,
    read_table,
    repartition_small_scan,
)
from aidlens.sources.workspace import checkpoint

__all__ = [
    "monitoring_artifact_build",
    "read_artefacts",
    "monitoring_alerts",
    "model_policy_report",
    "monitoring_consistency_check",
    "model_health_check",
    "regional_model_health",
]

ARTEFACTS_DIR = "artefacts"
# Runs per JSON Lines partition, to avoid one small file per artefact. A rerun rewrites its runs' partitions.
RUNS_PER_PARTITION = 10_000


def monitoring_artifact_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drift_path: str | None = None,
    performance_path: str | None = None,
    model_version: str = UNKNOWN,
) -> DataFrame:
    """Merge each run's released drift and performance reports into one monitoring artefact.

    Reads the reports from `monitoring_reports`, or from the JSON files at the two paths, in which case they are
    attributed to `model_version`. Writes `artefacts`, one document per complete run, overwriting the run's previous
    document. Records what is missing from the other runs in `reports/incomplete_runs`.
    """
    out = OutputFolder(spark, output_dir, "monitoring_artifact_build")
    report_paths = {
        ("drift", RELEASED): drift_path,
        ("performance", RELEASED): performance_path,
    }
    runs = checkpoint(
        monitoring.merge_runs(
            _load_input_reports(out, data_dir, report_paths, model_version)
        )
    )
    outputs = {
        ARTEFACTS_DIR: monitoring.build_artefacts(runs.filter("complete"), ["run_id"]),
        "reports/incomplete_runs": runs.filter("not complete").select(
            "run_id", "lacks"
        ),
    }
    overwrite_runs = partial(
        out.replace_rows,
        scope=runs.select("run_id"),
        file_format="json",
        ids_per_part=RUNS_PER_PARTITION,
    )
    run_concurrently(
        spark, *[partial(overwrite_runs, name, df) for name, df in outputs.items()]
    )
    status_columns = [
        "drift_status",
        "max_psi",
        "performance_status",
        "max_degradation",
        "overall_status",
    ]
    return runs.select(
        "run_id",
        "complete",
        "model_version",
        *status_columns,
        F.array_size("alerts").alias("n_alerts"),
    )


def read_artefacts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored monitoring artefacts, raising `DataContractError` if any is missing a required field."""
    path = OutputFolder(spark, output_dir).path(ARTEFACTS_DIR)
    required_fields = F.lit(list(monitoring.ARTEFACT_FIELDS))
    missing_fields = F.coalesce(
        F.array_except(required_fields, F.json_object_keys("value")), required_fields
    )
    invalid_row = (
        spark.read.text(path)
        .select(missing_fields.alias("lacks"))
        .filter(F.size("lacks") > 0)
        .first()
    )
    if invalid_row:
        raise DataContractError(
            f"a monitoring artefact in {path} lacks {', '.join(invalid_row.lacks)}"
        )
    return spark.read.json(path).drop(PART)


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature and metric whose status is not stable in a complete run's released reports."""
    runs = monitoring.merge_runs(_read_monitoring_reports(spark, data_dir))
    return runs.select("run_id", F.inline("alerts"), "model_version")


def model_policy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each monitoring run's overall status to a policy decision for its model.

    Writes `reports/policy`, one document per run.
    """
    reports = checkpoint(
        monitoring.build_policy_reports(
            monitoring.merge_runs(_read_monitoring_reports(spark, data_dir)), ["run_id"]
        )
    )
    OutputFolder(spark, output_dir, "model_policy_report").write_json(
        "reports/policy", reports
    )
    return reports.select("run_id", "monitoring_status", "policy.*").drop("action")


def monitoring_consistency_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    released_path: str | None = None,
    rebuilt_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compare each released monitoring document with its rebuilt copy by content, ignoring formatting.

    Reads the documents from `monitoring_reports`, or from the JSON files at the two paths, which are paired
    by name. Writes both documents of each differing pair to `reports/differences`. With `strict`, the job then
    fails if there are no pairs or any pair is not equal.
    """
    out = OutputFolder(spark, output_dir, "monitoring_consistency_check")
    reports = _load_input_reports(
        out,
        data_dir,
        {("file", RELEASED): released_path, ("file", REBUILT): rebuilt_path},
    )
    is_different = F.col("status") == "different"
    differing_bodies = {
        origin: F.when(is_different, F.col(origin)) for origin in (RELEASED, REBUILT)
    }
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        pairs = checkpoint(
            monitoring.compare_report_copies(reports).withColumns(differing_bodies)
        )
    out.write_json("reports/differences", pairs.filter(is_different))
    results = pairs.drop(RELEASED, REBUILT)
    n_mismatches = results.filter(F.col("status") != "equal").count() if strict else 0
    if strict and results.isEmpty():
        raise InconsistentReportsError("there were no documents to compare")
    if n_mismatches:
        raise InconsistentReportsError(
            f"{n_mismatches} pairs are not equal; see {out.path('reports/differences')}"
        )
    return results


def model_health_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Compute drift and performance degradation between two years, and derive a policy decision for the frozen model.

    Metrics on training data are optimistic, so if the model was frozen with validation metrics for the baseline
    year, those are used as the baseline. Writes `drift`, `performance`, `monitoring` and `policy` under `reports`.
    """
    out = OutputFolder(spark, output_dir, "model_health_check")
    model = FrozenModel.load(spark, model_dir or data_dir)
    health_summary = _check_health(
        out,
        model,
        read_monitored_cases(spark, data_dir),
        [],
        baseline_year,
        current_year,
    )
    return health_summary.drop("n_baseline", "n_current")


def regional_model_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    baseline_year: int = DEVELOPMENT_YEAR,
    current_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Check the frozen model's health per region, to find where it needs review.

    Both years are scored, so degradation is overstated if the model was trained on the baseline year's cases.
    Writes the same reports as `model_health_check` with one document per region; alerts are in `monitoring`.
    """
    out = OutputFolder(spark, output_dir, "regional_model_health")
    model = FrozenModel.load(spark, model_dir or data_dir)
    cases = read_monitored_cases(spark, data_dir).fillna({REGION: MISSING})
    return _check_health(out, model, cases, [REGION], baseline_year, current_year)


def _read_monitoring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "monitoring_reports"))


def _load_input_reports(
    out: OutputFolder,
    data_dir: str,
    report_paths: dict[tuple[str, str], str | None],
    model_version: str = UNKNOWN,
) -> DataFrame:
    """Load reports from the two `report_paths`, keyed by (kind, origin), or `monitoring_reports` if neither is set.

    When reading from files, also writes the file-to-run mapping to `reports/report_files`.
    """
    if not any(report_paths.values()):
        return _read_monitoring_reports(out.spark, data_dir)
    if not all(report_paths.values()):
        raise ValueError("give the paths of both sets of reports, or neither")
    first_df, second_df = (
        read_report_files(out.spark, path, *kind_and_origin, model_version)
        for kind_and_origin, path in report_paths.items()
    )
    reports = first_df.unionByName(second_df)
    out.write_json(
        "reports/report_files", reports.select("run_id", "kind", "origin", "path")
    )
    return reports


def _check_health(
    out: OutputFolder,
    model: FrozenModel,
    cases: DataFrame,
    group_cols: Sequence[str],
    baseline_year: int,
    current_year: int,
) -> DataFrame:
    """Write the health reports and return the summary. Drift and performance share one scan via the profile counts."""
    years = (baseline_year, current_year)
    profiles = checkpoint(
        profile_counts(filter_by_years(cases, years), [*group_cols, YEAR])
    )

    def compute_drift() -> DataFrame:
        counts = drift.compare_year_counts(
            profiles, *years, group_cols, F.col("positives") + F.col("negatives")
        )
        return checkpoint(drift.compute_psi(counts, group_cols))

    def compute_degradation() -> DataFrame:
        return checkpoint(
            compare_years(
                _yearly_metrics(model, profiles, group_cols, baseline_year),
                group_cols,
                *years,
            )
        )

    feature_psi, metric_changes = run_concurrently(
        out.spark, compute_drift, compute_degradation
    )
    metadata = {
        "model_version": model.version or UNKNOWN,
        "baseline_year": baseline_year,
        "monitoring_year": current_year,
    }
    health_summary = checkpoint(
        health.summarize_health(feature_psi, metric_changes, group_cols).select(
            "*", *alias_columns(metadata)
        )
    )
    reports = {
        "drift": health.build_drift_reports(feature_psi, group_cols, *years),
        "performance": health.build_performance_reports(
            metric_changes, group_cols, *years, model.threshold
        ),
        "monitoring": monitoring.build_artefacts(health_summary, group_cols),
        "policy": monitoring.build_policy_reports(health_summary, group_cols),
    }
    run_concurrently(
        out.spark,
        *[
            partial(out.write_json, f"reports/{name}", df)
            for name, df in reports.items()
        ],
    )
    policy = policy_for_status(F.col("overall_status"))
    result_columns = {
        "n_alerts": F.size("alerts"),
        "decision": policy.decision,
        "allow_current_model": policy.allow_current_model,
    }
    return health_summary.withColumns(result_columns).drop("alerts", *metadata)


def _yearly_metrics(
    model: FrozenModel,
    profiles: DataFrame,
    group_cols: Sequence[str],
    baseline_year: int,
) -> DataFrame:
    validation_metrics = model.validation_in(baseline_year)
    if group_cols or not validation_metrics:
        return model.evaluate(profiles, [*group_cols, YEAR])
    class_sizes = {
        "n_positive": validation_metrics["tp"] + validation_metrics["fn"],
        "n_negative": validation_metrics["tn"] + validation_metrics["fp"],
    }
    baseline_metrics = create_literal_df(
        profiles.sparkSession,
        [{YEAR: baseline_year, **class_sizes, **validation_metrics}],
    )
    current_metrics = model.evaluate(
        profiles.filter(F.col(YEAR) != baseline_year), [YEAR]
    )
    return current_metrics.unionByName(baseline_metrics, allowMissingColumns=True)
