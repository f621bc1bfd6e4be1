"""Jobs that train candidate models, compare them on a single train/validation split and tune the final forest."""

import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import DEFAULT_THRESHOLD, DEVELOPMENT_YEAR, HOLDOUT_YEAR, NOMINAL
from aidlens.functions.expressions import flag, alias_columns, make_struct
from aidlens.operators import evaluation, sampling, selection
from aidlens.operators.counting import top_n_per_group
from aidlens.operators.evaluation import (
    CONFUSION_COLUMNS,
    METRICS,
    RATIO_METRICS,
    count_outcomes,
)
from aidlens.operators.features import NUMERIC_FEATURES, TrainingSummary
from aidlens.operators.selection import (
    SCHOOLS_GROUPED,
    SCHOOLS_ORIGINAL,
    WITH_ETHNICITY,
    WITHOUT_ETHNICITY,
)
from aidlens.operators.training import (
    BASELINE_FOREST,
    FINAL_FOREST,
    SINGLE_TREE,
    Model,
    TrainingSet,
    TreeSettings,
    fit_logistic,
    fit_naive_bayes,
    fit_trees,
    build_validation_profiles,
    score_counts,
)
from aidlens.plans.exploration import read_development_cases
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import create_empty_df, read_table
from aidlens.sources.workspace import checkpoint

__all__ = [
    "logistic_regression_fit",
    "gaussian_nb_scores",
    "decision_tree_scores",
    "baseline_model_comparison",
    "forest_variant_tuning",
    "forest_threshold_tuning",
]

MODEL_FAMILIES = {
    "random_forest": partial(fit_trees, settings=BASELINE_FOREST),
    "logistic_regression": fit_logistic,
    "decision_tree": partial(fit_trees, settings=SINGLE_TREE),
    "gaussian_nb": lambda training, encoding: fit_naive_bayes(
        training.summary, encoding
    ),
}
SCHOOL_MODES = (SCHOOLS_ORIGINAL, SCHOOLS_GROUPED)
NOMINAL_BY_MODE = {WITHOUT_ETHNICITY: NOMINAL, WITH_ETHNICITY: (*NOMINAL, "etnia")}
CLASS_WEIGHTS = {"none": False, "balanced": True}
NOT_APPLICABLE = "N/A"


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Fit the regularised logistic regression baseline and return its coefficients.

    Drops cases with a missing numeric feature. Returns an empty DataFrame unless the training data has both classes.
    """
    training = TrainingSet.of(
        read_development_cases(spark, data_dir, year).dropna(subset=NUMERIC_FEATURES)
    )
    if not all(training.summary.class_sizes):
        return create_empty_df(
            spark, "term string, coefficient double, n_train bigint, objective double"
        )
    model = fit_logistic(training, training.summary.coding())
    coefficients = {"intercept": model.intercept, **model.coefficients}
    terms = F.array(
        *[
            make_struct(term=term, coefficient=value)
            for term, value in coefficients.items()
        ]
    )
    return model.objective(training.profiles).select(F.inline(terms), "*")


def gaussian_nb_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    scored_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train the Gaussian naive Bayes baseline on `year` and score the cases in `scored_year`.

    Drops cases with a missing numeric feature. Returns an empty DataFrame unless the training data has both classes.
    """
    summary = TrainingSummary.of(
        read_development_cases(spark, data_dir, year, [scored_year]).dropna(
            subset=NUMERIC_FEATURES
        )
    )
    if not all(summary.class_sizes):
        return create_empty_df(
            spark, "case_id bigint, probability double, predicted int"
        )
    holdout_df = read_table(spark, data_dir, "labelled_cases", [scored_year]).dropna(
        subset=NUMERIC_FEATURES
    )
    return _predict(fit_naive_bayes(summary, summary.coding()), holdout_df)


def decision_tree_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    scored_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train the decision tree baseline on `year` and score every case in `scored_year`."""
    training = TrainingSet.of(
        read_development_cases(spark, data_dir, year, [scored_year])
    )
    model = fit_trees(training, training.summary.coding(), SINGLE_TREE)
    return _predict(model, read_table(spark, data_dir, "labelled_cases", [scored_year]))


def baseline_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
) -> DataFrame:
    """Train four model families on four feature variants and rank them with two dummy classifiers on the same split.

    Writes `reports/leaderboard` as CSV with fit times in seconds, `reports/baselines.json` with the best models
    and the effect of each feature choice, and `figures/curves` for each family's best variant.
    """
    out = OutputFolder(spark, output_dir, "baseline_model_comparison")
    train_df, validation_df = sampling.train_validation_split(
        read_development_cases(spark, data_dir, year)
    )
    training = TrainingSet.of(train_df, NOMINAL_BY_MODE[WITH_ETHNICITY])
    validation_profiles_df = build_validation_profiles(
        validation_df, NOMINAL_BY_MODE[WITH_ETHNICITY]
    )

    trials = [partial(_dummy_score_counts, validation_df, training)]
    for (family, fit), school_mode, ethnicity_mode in product(
        MODEL_FAMILIES.items(), SCHOOL_MODES, NOMINAL_BY_MODE
    ):
        encoding = training.summary.coding(
            NOMINAL_BY_MODE[ethnicity_mode],
            group_schools=school_mode == SCHOOLS_GROUPED,
        )
        labels = {
            "modelo": family,
            "cod_depe_mode": school_mode,
            "etnia_mode": ethnicity_mode,
        }
        trials.append(
            partial(
                _run_trial,
                partial(fit, training, encoding),
                validation_profiles_df,
                labels,
            )
        )
    counts_df = reduce(DataFrame.unionByName, run_concurrently(spark, *trials))

    variant_keys = ["modelo", "cod_depe_mode", "etnia_mode"]
    metrics_df = selection.with_goals(
        evaluation.compute_all_metrics(counts_df, [*variant_keys, "fit_seconds"])
    )
    leaderboard_df = checkpoint(
        selection.with_ranks(metrics_df, variant_keys).withColumn(
            "variant_name", F.concat_ws("|", *variant_keys)
        )
    )
    best_per_family_df = top_n_per_group(
        selection.exclude_dummy_models(leaderboard_df), ["modelo"], ["place"]
    )

    def write_summary() -> None:
        sections = {
            "best_models": selection.select_best_models(leaderboard_df),
            "feature_effects": selection.factor_effects(leaderboard_df),
        }
        summary = {
            name: [row.asDict() for row in df.collect()]
            for name, df in sections.items()
        }
        out.write_document(
            "reports/baselines.json",
            {"year": year, "n_train": training.n_cases, **summary},
        )

    def write_curves() -> None:
        out.write_table(
            "figures/curves",
            evaluation.compute_curve_points(
                counts_df.join(best_per_family_df, variant_keys, "semi"), variant_keys
            ),
        )

    run_concurrently(
        spark,
        write_summary,
        write_curves,
        partial(out.write_csv, "reports/leaderboard", leaderboard_df, "place"),
    )
    return leaderboard_df.select(
        *variant_keys, *CONFUSION_COLUMNS, *METRICS, "goals_met", "place"
    )


def forest_variant_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
) -> DataFrame:
    """Grid-search the forest over school grouping and class weighting, then tune the best variant's threshold.

    Writes `reports/forest_variants` and the best variant's `reports/thresholds` as CSV, and `reports/tuning.json`.
    """
    out = OutputFolder(spark, output_dir, "forest_variant_tuning")
    training, validation_profiles_df = _split_for_tuning(spark, data_dir, year)
    trials = []
    for school_mode, (class_weight, balanced) in product(
        SCHOOL_MODES, CLASS_WEIGHTS.items()
    ):
        encoding = training.summary.coding(
            group_schools=school_mode == SCHOOLS_GROUPED, null_category=False
        )
        fit = partial(
            fit_trees, training, encoding, replace(settings, balanced=balanced)
        )
        trials.append(
            partial(
                _run_trial,
                fit,
                validation_profiles_df,
                {"cod_depe_mode": school_mode, "class_weight": class_weight},
            )
        )
    counts_df = reduce(DataFrame.unionByName, run_concurrently(spark, *trials))

    variant_keys = ["cod_depe_mode", "class_weight"]
    leaderboard_df = checkpoint(
        selection.with_ranks(
            evaluation.compute_all_metrics(counts_df, [*variant_keys, "fit_seconds"]),
            variant_keys,
        )
    )
    out.write_csv("reports/forest_variants", leaderboard_df, "place")
    is_best = F.col("place") == 1
    best_variant = leaderboard_df.filter(is_best).first()
    best_settings = {
        **asdict(replace(settings, balanced=CLASS_WEIGHTS[best_variant.class_weight])),
        "cod_depe_mode": best_variant.cod_depe_mode,
    }
    _, best_threshold_pct = _tune_threshold(
        out,
        counts_df.join(leaderboard_df.filter(is_best), variant_keys, "semi"),
        best_variant,
        best_settings,
    )
    selection_columns = {
        "winner": is_best,
        "chosen_threshold": F.when(is_best, best_threshold_pct / 100),
    }
    return leaderboard_df.select(
        *variant_keys, *CONFUSION_COLUMNS, *METRICS, *alias_columns(selection_columns)
    )


def forest_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    settings: TreeSettings = FINAL_FOREST,
) -> DataFrame:
    """Train the final forest on the training split and evaluate each threshold on the validation split.

    Selects the threshold with the highest F1 subject to recall of at least 0.80. Writes `reports/thresholds` as CSV
    and `reports/tuning.json`.
    """
    out = OutputFolder(spark, output_dir, "forest_threshold_tuning")
    training, validation_profiles_df = _split_for_tuning(spark, data_dir, year)
    counts_df = _run_trial(
        partial(
            fit_trees, training, training.summary.coding(null_category=False), settings
        ),
        validation_profiles_df,
        {},
    )
    thresholds_df, best_threshold_pct = _tune_threshold(
        out,
        counts_df,
        evaluation.compute_all_metrics(counts_df, []).first(),
        asdict(settings),
    )
    return thresholds_df.withColumn(
        "chosen", F.col("threshold_pct") == best_threshold_pct
    )


def _predict(model: Model, cases_df: DataFrame) -> DataFrame:
    predicted = flag(F.col("probability") >= DEFAULT_THRESHOLD)
    return model.score(cases_df).select(
        "case_id", "probability", predicted.alias("predicted")
    )


def _split_for_tuning(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[TrainingSet, DataFrame]:
    train_df, validation_df = sampling.train_validation_split(
        read_development_cases(spark, data_dir, year)
    )
    return TrainingSet.of(train_df), build_validation_profiles(validation_df)


def _run_trial(
    fit: Callable[[], Model], held_out: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Fit one model and return its score counts on the validation profiles, tagged with `labels` and `fit_seconds`.

    `fit_seconds` is wall-clock time, so it is affected by other trials running concurrently on the cluster.
    """
    start_time = time.perf_counter()
    model = fit()
    trial_metadata = {**labels, "fit_seconds": time.perf_counter() - start_time}
    return checkpoint(
        score_counts(model, held_out).select(*alias_columns(trial_metadata), "*")
    )


def _dummy_score_counts(validation: DataFrame, training: TrainingSet) -> DataFrame:
    """Return score counts for the most-frequent and stratified dummy classifiers, using the training class priors."""
    n_negative, n_positive = training.summary.class_sizes
    dummy_predictions = F.array(
        make_struct(modelo="dummy_most_frequent", guess=n_positive > n_negative),
        make_struct(
            modelo="dummy_stratified",
            guess=sampling.uniform("case_id", "dummy") * training.n_cases < n_positive,
        ),
    )
    trial_metadata = {
        "cod_depe_mode": NOT_APPLICABLE,
        "etnia_mode": NOT_APPLICABLE,
        "fit_seconds": 0.0,
    }
    group_keys = [
        "modelo",
        *alias_columns(trial_metadata),
        F.col("guess").cast("double").alias("score"),
    ]
    return checkpoint(
        count_outcomes(validation.select("*", F.inline(dummy_predictions)), group_keys)
    )


def _tune_threshold(
    out: OutputFolder, counts: DataFrame, metrics: Row, settings: Mapping
) -> tuple[DataFrame, int]:
    """Write one model's threshold table and tuning report; return the table and the best threshold as a percentage."""
    sweep_df = evaluation.sweep_thresholds(counts, []).withColumn(
        "roc_auc", F.lit(metrics.roc_auc).cast("double")
    )
    thresholds_df = checkpoint(
        sweep_df.select("threshold_pct", *CONFUSION_COLUMNS, *RATIO_METRICS, "roc_auc")
    )
    out.write_csv("reports/thresholds", thresholds_df, "threshold_pct")
    best_row = selection.with_goals(
        evaluation.select_best_threshold(thresholds_df, [])
    ).first()
    report = {
        "settings": settings,
        "threshold": best_row.threshold_pct / 100,
        "validation": {name: best_row[name] for name in thresholds_df.columns},
        "goals": {name: best_row[name] for name in selection.GOAL_FLAGS},
        "goals_met": best_row.goals_met,
    }
    out.write_document("reports/tuning.json", report)
    return thresholds_df, best_row.threshold_pct
