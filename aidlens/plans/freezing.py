"""Jobs that validate the final forest, refit it on the full development year and freeze it.

A frozen model is a `model` directory containing `forest_nodes.parquet` and `metadata.json`. Every scoring job
accepts this directory as its `model_dir`.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    ALLOCATIONS,
    APPLICATIONS,
    DEVELOPMENT_YEAR,
    FROZEN_THRESHOLD,
    HOLDOUT_YEAR,
    KEY,
    MODEL_VARIABLES,
    OUTCOME,
    SEED,
)
from aidlens.errors import DataContractError
from aidlens.functions.expressions import alias_columns, make_struct
from aidlens.operators import data_contract, evaluation, layers, sampling, scoring
from aidlens.operators.benefits import Catalog
from aidlens.operators.evaluation import CONFUSION_COLUMNS, METRICS
from aidlens.operators.lineage import fingerprints
from aidlens.operators.scoring import (
    METADATA_FILE,
    MODEL_TYPE,
    NODES_TABLE,
    PROFILE_GROUP_KEYS,
    FrozenModel,
)
from aidlens.operators.training import (
    FINAL_FOREST,
    TrainingSet,
    TreeModel,
    TreeSettings,
    fit_trees,
    build_validation_profiles,
    score_counts,
)
from aidlens.plans.exploration import (
    read_development_cases,
    check_year_not_reserved,
    report_exploration,
)
from aidlens.plans.layers import write_quality_reports, store_analytic, store_staging
from aidlens.plans.scoring import SAMPLE_SIZE, explain_sample, write_holdout_report
from aidlens.session import run_concurrently, session_setting
from aidlens.sources.deliveries import file_rows, parse_file, record_rows
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    create_literal_df,
    filter_by_years,
    read_table,
    require_columns,
    repartition_small_scan,
    table_path,
)
from aidlens.sources.workspace import checkpoint, working_table

__all__ = [
    "train_and_freeze_from_raw",
    "train_and_freeze_from_analytic",
    "forest_freeze_reload_score",
    "trained_forest_explanations",
    "describe_model",
]

MODEL_FOLDER = "model"
SUMMARY_PATH = "reports/freeze_summary.json"

# Baseline validation metrics of the accepted forest, and the tolerance for reproducing them in a new run.
EXPECTED_METRICS = {
    "roc_auc": 0.8007,
    "recall": 0.8485,
    "fnr": 0.1515,
    "f1": 0.7195,
    "balanced_accuracy": 0.7169,
}
TOLERANCE = 0.01

# Spark sizes input splits from the total bytes of all years, so a single-year scan would otherwise get few tasks.
RAW_BYTES_PER_TASK = 16 << 20

_RUN_SCHEMA = """
    status string, raw_rows bigint, analytic_rows bigint, positive_rate double,
    tp bigint, fp bigint, tn bigint, fn bigint, recall double, precision double, f1 double, fnr double,
    accuracy double, balanced_accuracy double, roc_auc double, average_precision double"""


@dataclass(frozen=True)
class _FreezeConfig:
    """Training and scoring parameters saved with a frozen model."""

    training_year: int
    holdout_year: int
    settings: TreeSettings
    threshold: float


def train_and_freeze_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    applications_path: str | None = None,
    allocations_path: str | None = None,
    year: int = DEVELOPMENT_YEAR,
    holdout_year: int = HOLDOUT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
    threshold: float = FROZEN_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Build, check and profile the development year's layers, then validate and freeze the model.

    The raw inputs are the tables in `data_dir`, unless both paths are given (Parquet or delivered CSV files).
    A contract violation, duplicate key, quality alarm or single-class outcome results in status 'stopped' and no
    model; with `strict`, the error is re-raised. Writes the layers, their reports, `model`, and
    `reports/freeze_summary.json`, which records the reason if the job stopped.
    """
    if (applications_path is None) != (allocations_path is None):
        raise ValueError("give both applications_path and allocations_path, or neither")
    check_year_not_reserved(year, [holdout_year])
    out = OutputFolder(spark, output_dir, "train_and_freeze_from_raw")
    catalog = Catalog.from_table(read_table(spark, data_dir, "benefit_catalog"))
    try:
        applications = _read_raw_input(
            spark,
            applications_path or table_path(data_dir, APPLICATIONS),
            APPLICATIONS,
            year,
        )
        allocations = _read_raw_input(
            spark,
            allocations_path or table_path(data_dir, ALLOCATIONS),
            ALLOCATIONS,
            year,
        )
        with session_setting(
            spark, "spark.sql.files.maxPartitionBytes", str(RAW_BYTES_PER_TASK)
        ):
            data_contract.fail_on_errors(data_contract.check_values(applications))
            staging, scope = store_staging(
                out, applications, allocations, catalog, strict=True
            )
            analytic = store_analytic(out, staging, scope)
            layer_stats = _validate_training_data(
                write_quality_reports(out, applications, allocations, catalog, staging)
            )
    except DataContractError as error:
        out.write_document(
            SUMMARY_PATH,
            {"status": "stopped", "training_year": year, "reason": str(error)},
        )
        if strict:
            raise
        return conform_to_schema(
            create_literal_df(spark, [{"status": "stopped"}]), _RUN_SCHEMA
        )

    sources = {
        APPLICATIONS: applications,
        ALLOCATIONS: allocations,
        "analytic": filter_by_years(analytic, [year]),
    }
    # The key is only used for the train/validation split; it is neither a feature nor stored with the model.
    cases = layers.to_analytic(staging, keep=[KEY])
    validation, _ = run_concurrently(
        spark,
        partial(
            _validate_and_freeze,
            out,
            cases,
            KEY,
            sources,
            _FreezeConfig(year, holdout_year, settings, threshold),
        ),
        partial(report_exploration, out, sources["analytic"]),
    )
    return conform_to_schema(
        validation.select("*", *alias_columns({"status": "frozen", **layer_stats})),
        _RUN_SCHEMA,
    )


def train_and_freeze_from_analytic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    analytic_path: str | None = None,
    year: int = DEVELOPMENT_YEAR,
    holdout_year: int = HOLDOUT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Validate and freeze the forest from stored cases, and compare its metrics with the expected values.

    Skips layer builds, quality checks and profiling. Reads `labelled_cases`, or the analytic layer at `analytic_path`.
    Metrics outside the tolerance do not fail the job. Writes `model` and `reports/freeze_summary.json`.
    """
    out = OutputFolder(spark, output_dir, "train_and_freeze_from_analytic")
    check_year_not_reserved(year, [holdout_year])
    cases = filter_by_years(
        spark.read.parquet(analytic_path or table_path(data_dir, "labelled_cases")),
        [year],
    )
    keyed_cases = (
        cases
        if "case_id" in cases.columns
        else layers.with_case_ids(cases.select(*MODEL_VARIABLES, OUTCOME))
    )
    config = _FreezeConfig(year, holdout_year, settings, threshold)
    return _compare_expected_metrics(
        _validate_and_freeze(out, keyed_cases, "case_id", {"analytic": cases}, config)
    )


def forest_freeze_reload_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    holdout_year: int = HOLDOUT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Train and freeze the final forest, then score the holdout year using only the reloaded model.

    Writes `model` and `reports/holdout`.
    """
    out = OutputFolder(spark, output_dir, "forest_freeze_reload_score")
    model, _ = _fit(
        read_development_cases(spark, data_dir, year, [holdout_year]), settings
    )
    _freeze(out, model, _FreezeConfig(year, holdout_year, settings, threshold), {})
    reloaded = FrozenModel.load(spark, out.path(MODEL_FOLDER))
    holdout = read_table(spark, data_dir, "labelled_cases", [holdout_year])
    write_holdout_report(out, reloaded, holdout)
    return reloaded.score(repartition_small_scan(holdout, *PROFILE_GROUP_KEYS)).select(
        "case_id", "probability", "predicted"
    )


def trained_forest_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Train the final forest and explain its predictions for a seeded sample of the training cases.

    Writes `reports/importance.json`.
    """
    out = OutputFolder(spark, output_dir, "trained_forest_explanations")
    cases = read_development_cases(spark, data_dir, year)
    model, _ = _fit(cases, settings)
    explanations, _ = explain_sample(
        out,
        FrozenModel(scoring.load_forest(model.nodes(spark))),
        cases,
        sample_size,
        seed,
    )
    return scoring.rank_contributions(explanations).select(
        "case_id", "variable", "probability", "base_value", "contribution"
    )


def describe_model(spark: SparkSession, model_dir: str) -> dict:
    """Return a frozen model's metadata, its current forest fingerprint and whether that matches the recorded one."""
    model = FrozenModel.load(spark, model_dir)
    fingerprint = _fingerprint(read_table(spark, model_dir, NODES_TABLE))
    recorded_fingerprint = model.metadata.get("fingerprints", {}).get("model")
    return {
        **model.metadata,
        "threshold": model.threshold,
        "n_trees": len(model.forest.roots),
        "stored_fingerprint": fingerprint,
        "unchanged": (
            None
            if recorded_fingerprint is None
            else recorded_fingerprint == fingerprint
        ),
    }


def _read_raw_input(
    spark: SparkSession, path: str, dataset: str, year: int
) -> DataFrame:
    """Read one year of a raw dataset and check that it has the required columns."""
    if not path.lower().endswith(".csv"):
        df = spark.read.option("mergeSchema", "true").parquet(path)
        require_columns(df, data_contract.REQUIRED_COLUMNS[dataset], dataset)
        return filter_by_years(conform_to_schema(df, SCHEMAS[dataset]), [year])
    parsed = working_table(parse_file(spark, path, dataset, year))
    file_checks = data_contract.check_files(file_rows(parsed), record_rows(parsed))
    invalid_file = (
        file_checks.filter(~F.col("valid"))
        .select("file_name", "status", "errors")
        .first()
    )
    if invalid_file:
        raise DataContractError(
            f"the data contract is broken: {invalid_file.asDict(recursive=True)}"
        )
    return record_rows(parsed, dataset).drop("file_id", "delivery_id", "loaded_at")


def _validate_training_data(quality_metrics: DataFrame) -> dict:
    """Return one year's row counts and positive rate; raise on quality alarms or a missing outcome class."""
    stats = quality_metrics.first()
    if stats and stats.alarms:
        raise DataContractError(f"quality alarms: {', '.join(stats.alarms)}")
    if not (stats and stats.matched_valid and stats.no_record):
        raise DataContractError("the analytic layer does not have both outcomes")
    analytic_rows = stats.matched_valid + stats.no_record
    positive_rate = stats.matched_valid / analytic_rows
    return {
        "raw_rows": stats.raw_rows,
        "analytic_rows": analytic_rows,
        "positive_rate": positive_rate,
    }


def _fit(cases: DataFrame, settings: TreeSettings) -> tuple[TreeModel, TrainingSet]:
    training_set = TrainingSet.of(cases)
    return (
        fit_trees(
            training_set, training_set.summary.coding(null_category=False), settings
        ),
        training_set,
    )


def _validate_and_freeze(
    out: OutputFolder,
    cases: DataFrame,
    case_id: str,
    sources: Mapping[str, DataFrame],
    terms: _FreezeConfig,
) -> DataFrame:
    """Freeze a forest fitted on all cases; return the validation metrics of a second forest fitted on 80% of them."""

    def validate() -> DataFrame:
        train_cases, validation_cases = sampling.train_validation_split(cases, case_id)
        validation_model, _ = _fit(train_cases, terms.settings)
        counts = score_counts(
            validation_model, build_validation_profiles(validation_cases)
        )
        return checkpoint(evaluation.compute_all_metrics(counts, [], terms.threshold))

    validation, (model, training_set), *source_fingerprints = run_concurrently(
        out.spark,
        validate,
        partial(_fit, cases, terms.settings),
        *[partial(_fingerprint, df) for df in sources.values()],
    )
    validation = validation.withColumn(
        "n_refit", F.lit(training_set.n_cases).cast("bigint")
    )
    checks = [row.asDict() for row in _compare_expected_metrics(validation).collect()]
    run_metadata = {
        "training_rows": training_set.n_cases,
        "positive_rate": training_set.summary.class_sizes[1] / training_set.n_cases,
        "validation": validation.select(*CONFUSION_COLUMNS, *METRICS).first().asDict(),
        "reproduction": checks,
        "reproduced": all(check["within_tolerance"] for check in checks),
        "fingerprints": dict(zip(sources, source_fingerprints)),
    }
    metadata = _freeze(out, model, terms, run_metadata)
    out.write_document(SUMMARY_PATH, {**metadata, "model_dir": out.path(MODEL_FOLDER)})
    return validation


def _freeze(
    out: OutputFolder, model: TreeModel, terms: _FreezeConfig, run_metadata: Mapping
) -> dict:
    """Save the forest with its scoring and lineage metadata, and return that metadata."""
    nodes = out.write_table(
        table_path(MODEL_FOLDER, NODES_TABLE), model.nodes(out.spark)
    )
    fingerprint = _fingerprint(nodes)
    metadata = {
        "status": "frozen",
        "model_version": f"forest-{terms.training_year}-{fingerprint[:12]}",
        "model_type": MODEL_TYPE,
        **asdict(terms),
        "variables": [name.upper() for name in MODEL_VARIABLES],
        "features": model.coding.feature_names,
        "coding": model.coding.to_document(),
        **run_metadata,
        "fingerprints": {**run_metadata.get("fingerprints", {}), "model": fingerprint},
    }
    out.write_document(f"{MODEL_FOLDER}/{METADATA_FILE}", metadata)
    return metadata


def _compare_expected_metrics(validation: DataFrame) -> DataFrame:
    pairs = [
        make_struct(metric=name, expected=value, actual=F.col(name))
        for name, value in EXPECTED_METRICS.items()
    ]
    abs_diff = F.abs(F.col("actual") - F.col("expected"))
    return validation.select("*", F.inline(F.array(*pairs))).select(
        "metric",
        "expected",
        "actual",
        abs_diff.alias("abs_diff"),
        (abs_diff <= TOLERANCE).alias("within_tolerance"),
        sum(map(F.col, CONFUSION_COLUMNS)).alias("n_validation"),
        "n_refit",
    )


def _fingerprint(rows: DataFrame) -> str:
    return fingerprints(rows).first().fingerprint
