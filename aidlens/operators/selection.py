"""Model comparison and selection. Inputs have one row per model, regardless of how many cases were scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.expressions import flag, make_struct

# Model performance goals: minimum metric values and a maximum false negative rate.
GOAL_MINIMUMS = {"roc_auc": 0.80, "balanced_accuracy": 0.75, "recall": 0.80, "f1": 0.75}
GOAL_MAX_FNR = 0.20
GOAL_FLAGS = (
    "meets_auc",
    "meets_balanced_accuracy",
    "meets_recall",
    "meets_f1",
    "meets_fnr",
)

HEADLINE_METRICS = tuple(GOAL_MINIMUMS)
RANK_BY_METRICS = ("roc_auc", "balanced_accuracy", "f1")
CRITERIA = {
    "best_auc": ("roc_auc",),
    "best_recall": ("recall", "roc_auc"),
    "best_balance": ("goals_met", "balanced_accuracy", "f1", "roc_auc"),
}
DUMMY_PREFIX = "dummy_"

SCHOOLS_ORIGINAL = "original_1_6"
SCHOOLS_GROUPED = "agrupado_3"
WITHOUT_ETHNICITY, WITH_ETHNICITY = "sin", "con"
# Maps each feature option to (column name, value when enabled, value when disabled).
FACTORS = {
    "cod_depe": ("cod_depe_mode", SCHOOLS_GROUPED, SCHOOLS_ORIGINAL),
    "etnia": ("etnia_mode", WITH_ETHNICITY, WITHOUT_ETHNICITY),
}


def with_goals(metrics: DataFrame) -> DataFrame:
    """Add one flag per goal and `goals_met`, the number of goals achieved."""
    conditions = [
        *[F.col(name) >= minimum for name, minimum in GOAL_MINIMUMS.items()],
        F.col("fnr") <= GOAL_MAX_FNR,
    ]
    return metrics.withColumns(
        {**dict(zip(GOAL_FLAGS, conditions)), "goals_met": sum(map(flag, conditions))}
    )


def with_ranks(metrics: DataFrame, name_columns: Sequence[str]) -> DataFrame:
    """Add each model's 1-based rank as `place`, breaking ties by `name_columns`."""
    return metrics.withColumn(
        "place",
        F.row_number().over(
            Window.orderBy(*map(F.desc, RANK_BY_METRICS), *name_columns)
        ),
    )


def exclude_dummy_models(leaderboard: DataFrame) -> DataFrame:
    """Filter out the dummy models, which only serve as chance-level baselines."""
    return leaderboard.filter(~F.col("modelo").startswith(DUMMY_PREFIX))


def select_best_models(leaderboard: DataFrame) -> DataFrame:
    """Select the best model for each criterion, overall (`scope` 'all') and within each model family."""
    model_summary = F.struct("variant_name", *HEADLINE_METRICS, "goals_met")
    best_models = [
        make_struct(
            criterion=criterion,
            pick=F.max_by(model_summary, F.struct(*ranking_metrics, -F.col("place"))),
        )
        for criterion, ranking_metrics in CRITERIA.items()
    ]
    scoped = exclude_dummy_models(leaderboard).withColumn(
        "scope", F.explode(F.array(F.lit("all"), "modelo"))
    )
    per_scope = scoped.groupBy("scope").agg(F.array(*best_models).alias("picks"))
    return per_scope.select("scope", F.inline("picks")).select(
        "scope", "criterion", "pick.*"
    )


def factor_effects(leaderboard: DataFrame) -> DataFrame:
    """Compute each metric's mean with and without each feature option, and the difference, per model family."""
    factor_flags = [
        make_struct(
            factor=factor,
            has=F.col(column) == enabled_value,
            lacks=F.col(column) == disabled_value,
        )
        for factor, (column, enabled_value, disabled_value) in FACTORS.items()
    ]
    means = (
        exclude_dummy_models(leaderboard)
        .select("modelo", *HEADLINE_METRICS, F.inline(F.array(*factor_flags)))
        .unpivot(
            ["modelo", "factor", "has", "lacks"],
            list(HEADLINE_METRICS),
            "metric",
            "value",
        )
        .groupBy("modelo", "factor", "metric")
        .agg(
            F.avg(F.when(F.col("has"), F.col("value"))).alias("mean_with"),
            F.avg(F.when(F.col("lacks"), F.col("value"))).alias("mean_without"),
        )
    )
    return means.withColumn("impact", F.col("mean_with") - F.col("mean_without"))
