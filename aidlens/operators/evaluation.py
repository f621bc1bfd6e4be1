"""Classification metrics for any number of models, years or regions at once.

Metrics are derived from score counts: the `positives` and `negatives` per group and distinct `score`. Tied scores
are aggregated before any shuffle, and ordering is delegated to `running_totals`, which splits large groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import DEFAULT_THRESHOLD, OUTCOME, YEAR
from aidlens.functions.expressions import first_match, alias_columns, sum_where
from aidlens.operators.counting import broadcast_if_small, top_n_per_group
from aidlens.operators.ordering import running_totals
from aidlens.sources.workspace import checkpoint_counted

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
RATIO_METRICS = ("recall", "precision", "f1", "fnr", "accuracy", "balanced_accuracy")
RANKING_METRICS = ("roc_auc", "average_precision")
METRICS = (*RATIO_METRICS, *RANKING_METRICS)

# Threshold sweep range, in percent, and the minimum recall that the selected threshold should reach.
LOWEST_THRESHOLD_PCT = 25
HIGHEST_THRESHOLD_PCT = 70
RECALL_FLOOR = 0.80

# Approximate metrics bin scores by log-odds and are used only if their error bounds are within these tolerances.
BINS_PER_LOG_ODDS = 512
TOLERANCES = {"roc_auc": 0.002, "average_precision": 0.005}


def label_scores(df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Deduplicate scores and join each case's year and outcome, dropping unknown cases and scores outside [0, 1].

    Map-side aggregation into one set per case removes duplicates before the shuffle, which the join then reuses.
    """
    record = F.struct(*df.drop("case_id").columns)
    per_case_df = (
        df.filter(F.col("score").between(0, 1))
        .groupBy("case_id")
        .agg(F.collect_set(record).alias("given"))
    )
    labelled_df = per_case_df.join(cases_df.select("case_id", YEAR, OUTCOME), "case_id")
    return labelled_df.select("case_id", F.inline("given"), YEAR, OUTCOME)


def with_outcome_counts(cases_df: DataFrame) -> DataFrame:
    """Add 0/1 `positives` and `negatives` columns based on each case's outcome."""
    return cases_df.withColumns(
        {"positives": F.col(OUTCOME), "negatives": 1 - F.col(OUTCOME)}
    )


def count_outcomes(cases_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Count the `positives` and `negatives` in each group."""
    return merge_counts(with_outcome_counts(cases_df), by)


def merge_counts(counts_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Roll up `positives` and `negatives` to coarser groups."""
    return counts_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def compute_threshold_metrics(
    df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute confusion counts and ratio metrics for scored cases, predicting 1 when `score >= threshold`."""
    return _with_ratios(
        with_outcome_counts(df)
        .groupBy(*by)
        .agg(*_confusion_aggregates(F.col("score") >= threshold))
    )


def compute_all_metrics(
    counts_df: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute class sizes, mean score, confusion counts, ratio metrics and exact ranking metrics from score counts.

    ROC AUC and average precision are null unless both classes are present. Average precision is the sum of
    precision times the increase in recall, not the interpolated area that MLlib reports.
    """
    cumulative_df = running_totals(
        counts_df, by, "score", ["positives", "negatives"], descending=True
    )
    totals_df = cumulative_df.groupBy(*by).agg(
        F.expr("sum(positives + negatives) as n_cases"),
        *_ranking_aggregates(),
        F.expr(
            "sum(score * (positives + negatives)) / sum(positives + negatives) as mean_score"
        ),
        *_confusion_aggregates(F.col("score") >= threshold),
    )
    return _with_ratios(totals_df)


def estimate_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC and average precision to within `TOLERANCES` using a score histogram.

    The histogram has a few thousand bins per group regardless of input size. The error can be bounded because
    only the order within a bin is unknown. Groups whose bound exceeds the tolerance are recomputed exactly.
    """
    score, outcome = F.col("score"), F.col(OUTCOME)
    log_odds = first_match(
        [(score == 0, -1000.0), (score == 1, 1000.0)], F.log(score) - F.log1p(-score)
    )
    histogram_df = scored_df.groupBy(
        *by, F.floor(log_odds * BINS_PER_LOG_ODDS).alias("bar")
    ).agg(
        F.count_if(outcome == 1).alias("positives"),
        F.count_if(outcome == 0).alias("negatives"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    cumulative_df = running_totals(
        histogram_df, by, "bar", ["positives", "negatives"], descending=True
    )

    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    tp = F.col("positives_running")
    fp = F.col("negatives_running")
    best_precision = tp / (tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    error_bounds = {
        "roc_auc": F.try_divide(negatives, 2 * F.col("negatives_total")),
        "average_precision": best_precision - worst_precision,
    }
    contributes_error = F.col("mixed") & (positives > 0)
    excess_errors = [
        F.sum(
            F.when(
                contributes_error,
                positives / F.col("positives_total") * error_bounds[name],
            )
        )
        - tolerance
        for name, tolerance in TOLERANCES.items()
    ]
    in_tolerance = F.coalesce(F.greatest(*excess_errors) <= 0, F.lit(True))
    approx_df, n_groups = checkpoint_counted(
        cumulative_df.groupBy(*by).agg(
            *_ranking_aggregates(), in_tolerance.alias("proven")
        )
    )

    accepted_df = approx_df.filter("proven").drop("proven")
    rejected_df = approx_df.filter("not proven")
    if rejected_df.isEmpty():
        return accepted_df
    fallback_scores_df = scored_df.join(
        broadcast_if_small(rejected_df.select(*by), n_groups), list(by), "semi"
    )
    exact_df = compute_all_metrics(
        count_outcomes(fallback_scores_df, [*by, "score"]), by
    )
    return accepted_df.unionByName(exact_df.select(*accepted_df.columns))


def compute_curve_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one ROC and precision-recall curve point per distinct score, numbered by descending score."""
    weight_cols = ["positives", "negatives", "point"]
    cumulative_df = running_totals(
        counts_df.withColumn("point", F.lit(1)),
        by,
        "score",
        weight_cols,
        descending=True,
    )
    tp = F.col("positives_running")
    fp = F.col("negatives_running")
    point_cols = {
        "point_no": F.col("point_running"),
        "threshold": F.col("score"),
        "tp": tp,
        "fp": fp,
        "recall": F.try_divide(tp, "positives_total"),
        "fpr": F.try_divide(fp, "negatives_total"),
        "precision": tp / (tp + fp),
    }
    return cumulative_df.select(*by, *alias_columns(point_cols))


def threshold_step(score: Column) -> Column:
    """Return the highest whole-percent threshold that the score meets."""
    # In floating point, 0.29 * 100 is just under 29, so round first and check with the comparison predictions use.
    nearest_pct = F.floor(score * 100 + 0.5)
    return F.when(score >= nearest_pct / 100, nearest_pct).otherwise(nearest_pct - 1)


def sweep_thresholds(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and ratio metrics at each `threshold_pct`. The input may contain duplicate scores.

    Scores are first aggregated into at most 101 bins per group to avoid replicating the full data per threshold.
    """
    binned_df = merge_counts(
        counts_df, [*by, threshold_step(F.col("score")).alias("step")]
    )
    thresholds = F.explode(
        F.sequence(F.lit(LOWEST_THRESHOLD_PCT), F.lit(HIGHEST_THRESHOLD_PCT))
    )
    grouped = binned_df.withColumn("threshold_pct", thresholds).groupBy(
        *by, "threshold_pct"
    )
    return _with_ratios(
        grouped.agg(*_confusion_aggregates(F.col("step") >= F.col("threshold_pct")))
    )


def select_best_threshold(
    sweep_df: DataFrame, by: Sequence[str], min_recall: float = RECALL_FLOOR
) -> DataFrame:
    """Select each group's `sweep_thresholds` row with the best F1 among those that meet `min_recall`.

    If none do, all rows are considered. Recall takes priority as missing a likely beneficiary is the costlier error.
    """
    sort_order = [
        *map(F.desc, ["meets_recall", "f1", "balanced_accuracy", "precision"]),
        F.asc("threshold_pct"),
    ]
    return top_n_per_group(
        sweep_df.withColumn("meets_recall", F.col("recall") >= min_recall),
        by,
        sort_order,
    )


def compute_calibration(
    counts_df: DataFrame, by: Sequence[str], bin_width_pct: int
) -> DataFrame:
    """Compute the case count, mean score, observed positive rate and calibration gap per group and score bin.

    Each bin is `bin_width_pct` wide and starts at `from_pct`. The last bin also includes a score of 1.
    """
    score_pct = F.least(threshold_step(F.col("score")), F.lit(99))
    n_cases = F.col("positives") + F.col("negatives")
    bins_df = counts_df.groupBy(
        *by, (score_pct - score_pct % bin_width_pct).cast("int").alias("from_pct")
    ).agg(
        F.sum(n_cases).alias("n_cases"),
        (F.sum(n_cases * F.col("score")) / F.sum(n_cases)).alias("mean_probability"),
        (F.sum("positives") / F.sum(n_cases)).alias("observed_rate"),
    )
    return bins_df.withColumn(
        "overestimate", F.col("mean_probability") - F.col("observed_rate")
    )


def _confusion_aggregates(predicted_positive: Column) -> list[Column]:
    return [
        sum_where(predicted_positive, "positives").alias("tp"),
        sum_where(predicted_positive, "negatives").alias("fp"),
        sum_where(~predicted_positive, "negatives").alias("tn"),
        sum_where(~predicted_positive, "positives").alias("fn"),
    ]


def _with_ratios(confusion_df: DataFrame) -> DataFrame:
    return confusion_df.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fn), 0d) as recall",
        "coalesce(try_divide(tp, tp + fp), 0d) as precision",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0d) as f1",
        "1 - coalesce(try_divide(tp, tp + fn), 0d) as fnr",
        "try_divide(tp + tn, tp + fp + tn + fn) as accuracy",
        """coalesce((try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
                    try_divide(tp, tp + fn), try_divide(tn, tn + fp)) as balanced_accuracy""",
    )


def _ranking_aggregates() -> list[Column]:
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    # Count pairs as exact decimals: the count can overflow 64 bits, and identical rankings must give identical AUCs.
    twice_u_statistic = F.expr(
        "sum(cast(negatives as decimal(18, 0)) * (2 * positives_running - positives))"
    )
    precision_sum = F.expr(
        "sum(positives * (positives_running / (positives_running + negatives_running)))"
    )
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.when(
            has_both_classes,
            twice_u_statistic.cast("double") / (2.0 * n_positive * n_negative),
        ).alias("roc_auc"),
        F.when(has_both_classes, precision_sum / n_positive).alias("average_precision"),
    ]
