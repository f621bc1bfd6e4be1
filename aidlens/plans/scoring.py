"""Batch jobs that apply the frozen model to stored cases, without any fitting or tuning.

The model is loaded from `model_dir`, defaulting to the `forest_nodes` table in `data_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    DEVELOPMENT_YEAR,
    HOLDOUT_YEAR,
    MODEL_VARIABLES,
    NOMINAL,
    ORDINAL,
    PREDICTORS,
    SEED,
    YEAR,
)
from aidlens.errors import LeakageError
from aidlens.functions.expressions import alias_columns, make_struct
from aidlens.operators import evaluation, layers, sampling, scoring
from aidlens.operators.evaluation import CONFUSION_COLUMNS, METRICS
from aidlens.operators.features import category_label
from aidlens.operators.scoring import PROFILE_GROUP_KEYS, FrozenModel, profile_counts
from aidlens.plans.layers import read_inputs
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import filter_by_years, read_table, repartition_small_scan
from aidlens.sources.workspace import checkpoint

__all__ = [
    "score_cohort",
    "temporal_holdout_test",
    "frozen_model_backtest",
    "subgroup_performance",
    "score_calibration",
    "cohort_importance",
    "contribution_profile",
    "global_importance_sampled",
    "extreme_case_explanations",
]

SAMPLE_SIZE = 3_000
SUBGROUP_COLUMNS = (*ORDINAL, *NOMINAL, "etnia")
CALIBRATION_BIN_PCT = 10


def score_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Predict the benefit probability for every stored case. Nulls and unexpected values are scored as is.

    Writes `scores` by year, without the feature columns.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    cases_df = read_table(spark, data_dir, "labelled_cases", years)
    scores_df = model.score(
        repartition_small_scan(cases_df, *PROFILE_GROUP_KEYS)
    ).select("case_id", YEAR, "probability", "predicted")
    stored_df = OutputFolder(spark, output_dir, "score_cohort").replace_rows(
        "scores", scores_df, cases_df.select(YEAR)
    )
    return filter_by_years(stored_df, years)


def temporal_holdout_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Evaluate the frozen model at its frozen threshold on the holdout year.

    Raises `LeakageError` unless `year` is later than the model's training year. Writes `reports/holdout`.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    if year <= model.metadata.get("training_year", DEVELOPMENT_YEAR):
        raise LeakageError(
            f"{year} is not later than the year that the model was trained on"
        )
    out = OutputFolder(spark, output_dir, "temporal_holdout_test")
    return write_holdout_report(
        out, model, read_table(spark, data_dir, "labelled_cases", [year])
    )


def frozen_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build the analytic layer from the raw tables and backtest the frozen model on each year."""
    model = FrozenModel.load(spark, model_dir or data_dir)
    analytic_df = layers.to_analytic(
        layers.build_staging(*read_inputs(spark, data_dir, years))
    )
    metrics_df = model.evaluate(profile_counts(analytic_df, [YEAR]), [YEAR])
    summary_exprs = [
        "n_cases",
        "n_positive / n_cases as positive_rate",
        "mean_score as mean_probability",
    ]
    return metrics_df.selectExpr(YEAR, *summary_exprs, *CONFUSION_COLUMNS, "roc_auc")


def subgroup_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Compute the frozen model's metrics for each quintile, school type, gender, nationality and ethnicity.

    High overall recall can mask low recall within a subgroup.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    profiles_df = evaluation.count_outcomes(
        read_table(spark, data_dir, "labelled_cases", [year]), PREDICTORS
    )
    scored_df = model.score_profiles(profiles_df).withColumnRenamed(
        "probability", "score"
    )
    unpivoted_df = scored_df.unpivot(
        ["score", "positives", "negatives"],
        list(SUBGROUP_COLUMNS),
        "column_name",
        "code",
    )
    group_keys = ["column_name", "category"]
    counts_df = evaluation.merge_counts(
        unpivoted_df.withColumn("category", category_label(F.col("code"))),
        [*group_keys, "score"],
    )
    return evaluation.compute_all_metrics(
        counts_df, group_keys, model.threshold
    ).select(*group_keys, "n_cases", *CONFUSION_COLUMNS, *METRICS)


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    band_pct: int = CALIBRATION_BIN_PCT,
) -> DataFrame:
    """Compare the frozen model's predicted probabilities with the observed benefit rate, by year and probability bin.

    Calibration matters because applicants are shown the predicted probability as a percentage.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    scored_df = model.score_profiles(
        profile_counts(read_table(spark, data_dir, "labelled_cases"), [YEAR])
    )
    return evaluation.compute_calibration(
        scored_df.withColumnRenamed("probability", "score"), [YEAR], band_pct
    )


def cohort_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute feature contributions for every stored case and rank features by mean absolute contribution per year.

    Writes `contributions` by year, with one row per case.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    cases_df = read_table(spark, data_dir, "labelled_cases", years).select(
        "case_id", YEAR, *MODEL_VARIABLES
    )
    out = OutputFolder(spark, output_dir, "cohort_importance")
    contributions_df = model.explain(
        repartition_small_scan(cases_df, *PROFILE_GROUP_KEYS)
    ).drop(*MODEL_VARIABLES)
    stored_df = out.replace_rows(
        "contributions", contributions_df, cases_df.select(YEAR)
    )
    return scoring.feature_importance(filter_by_years(stored_df, years), [YEAR])


def contribution_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    year: int = DEVELOPMENT_YEAR,
) -> DataFrame:
    """Summarise how each feature value raises or lowers the frozen model's prediction across one year of cases."""
    model = FrozenModel.load(spark, model_dir or data_dir)
    profiles_df = (
        read_table(spark, data_dir, "labelled_cases", [year])
        .groupBy(*MODEL_VARIABLES)
        .count()
    )
    repartitioned_df = profiles_df.repartition(
        spark.sparkContext.defaultParallelism, *PROFILE_GROUP_KEYS
    )
    return scoring.contributions_by_value(model.explain(repartitioned_df))


def global_importance_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    year: int = DEVELOPMENT_YEAR,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Rank the frozen model's features by mean absolute contribution in a seeded sample of one year.

    Writes `reports/importance.json`.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    out = OutputFolder(spark, output_dir, "global_importance_sampled")
    _, importance_df = explain_sample(
        out,
        model,
        read_table(spark, data_dir, "labelled_cases", [year]),
        sample_size,
        seed,
    )
    sample_metadata = {"n_sampled": F.col("n_cases"), "base_value": model.base_value}
    return importance_df.select(
        "variable",
        "mean_abs_contribution",
        "importance_rank",
        *alias_columns(sample_metadata),
    )


def extreme_case_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    year: int = DEVELOPMENT_YEAR,
) -> DataFrame:
    """Return example explanations for the year's highest- and lowest-scoring cases, breaking ties by lowest ID."""
    model = FrozenModel.load(spark, model_dir or data_dir)
    cases_df = read_table(spark, data_dir, "labelled_cases", [year])
    profiles_df = model.score_profiles(
        cases_df.groupBy(*MODEL_VARIABLES).agg(F.min("case_id").alias("case_id"))
    )
    case_struct = F.struct("case_id", *MODEL_VARIABLES)
    extreme_cases = F.array(
        make_struct(
            example="positive",
            case=F.min_by(case_struct, F.struct(-F.col("probability"), "case_id")),
        ),
        make_struct(
            example="negative",
            case=F.min_by(case_struct, F.struct("probability", "case_id")),
        ),
    )
    examples_df = (
        profiles_df.agg(extreme_cases.alias("extremes"))
        .select(F.inline("extremes"))
        .dropna()
    )
    return scoring.rank_contributions(
        model.explain(examples_df.select("example", "case.*"))
    ).select(
        "example",
        "variable",
        "case_id",
        "probability",
        "input_value",
        "contribution",
        "base_value",
    )


def write_holdout_report(
    out: OutputFolder, model: FrozenModel, cases_df: DataFrame
) -> DataFrame:
    """Write and return the model's metrics for each year in `cases_df`."""
    metrics_df = model.evaluate(profile_counts(cases_df, [YEAR]), [YEAR])
    results_df = checkpoint(
        metrics_df.select(YEAR, "n_cases", *CONFUSION_COLUMNS, *METRICS)
    )
    report_fields = {
        "model_version": F.lit(model.version).cast("string"),
        "threshold": model.threshold,
        "refitted": False,
        "features": [name.upper() for name in MODEL_VARIABLES],
        "metrics": F.struct(*METRICS),
        "confusion": F.struct(*CONFUSION_COLUMNS),
    }
    out.write_json(
        "reports/holdout",
        results_df.select(YEAR, "n_cases", *alias_columns(report_fields)),
    )
    return results_df


def explain_sample(
    out: OutputFolder,
    model: FrozenModel,
    cases_df: DataFrame,
    sample_size: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Explain a sample of cases, write a summary, and return the contributions and feature importance ranking."""
    sample_df = sampling.sample_cases(
        cases_df.select("case_id", *MODEL_VARIABLES), sample_size, seed
    )
    repartitioned_df = sample_df.repartition(
        out.spark.sparkContext.defaultParallelism, *PROFILE_GROUP_KEYS
    )
    contributions_df = checkpoint(model.explain(repartitioned_df))
    importance_df = scoring.feature_importance(contributions_df, [])
    n_sampled, max_additivity_error = contributions_df.agg(
        F.count("*"), F.max("additivity_error")
    ).first()
    summary = {
        "sample_size": n_sampled,
        "seed": seed,
        "base_value": model.base_value,
        "max_additivity_error": max_additivity_error,
        "ranking": [
            row.asDict()
            for row in importance_df.drop("n_cases")
            .orderBy("importance_rank")
            .collect()
        ],
    }
    out.write_document("reports/importance.json", summary)
    return contributions_df, importance_df
