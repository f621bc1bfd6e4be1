"""DuckDB SQL reference queries for the evaluation jobs."""

from aidlens.plans.shared_sql import count_where, classify_status, unpivot_sql

CONFUSION_COLUMNS = (
    "tp, fp, tn, fn, recall, precision, f1, fnr, accuracy, balanced_accuracy"
)

_SCORED = """(
    SELECT variant_name, anio, score, obtuvo_beneficio AS truth
    FROM (SELECT DISTINCT * FROM model_scores WHERE score BETWEEN 0 AND 1) JOIN labelled_cases USING (case_id))"""
_DEVELOPMENT_SCORES = f"(SELECT * FROM {_SCORED} WHERE anio = 2024)"


def degradation_status(degradation_expr: str) -> str:
    """Return a SQL expression that classifies a metric's degradation by severity."""
    return classify_status(degradation_expr, 0.02, 0.05, "high_degradation")


def _confusion_metrics_sql(source: str, keys: str, threshold: str) -> str:
    return f"""
    SELECT *, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, 1 - recall AS fnr,
           (tp + tn) / (tp + fp + tn + fn) AS accuracy,
           (recall + coalesce(tn / nullif(tn + fp, 0), 0)) / (sign(tp + fn) + sign(tn + fp)) AS balanced_accuracy
    FROM (SELECT {keys}, {count_where(f"truth = 1 AND score >= {threshold}")} AS tp,
                 {count_where(f"truth = 0 AND score >= {threshold}")} AS fp,
                 {count_where(f"truth = 0 AND score < {threshold}")} AS tn,
                 {count_where(f"truth = 1 AND score < {threshold}")} AS fn
          FROM {source} GROUP BY {keys})"""


def _ranking_metrics_sql(source: str, keys: str) -> str:
    """Build a query for ROC AUC (from the rank sum of positives) and average precision (mean over positives)."""
    return f"""
    SELECT {keys}, {count_where("truth = 1")} AS n_positive, {count_where("truth = 0")} AS n_negative,
           (sum(truth * mean_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
           CASE WHEN n_negative > 0 THEN avg(hit_rate) FILTER (truth = 1) END AS average_precision
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank,
                 avg(truth) OVER (PARTITION BY {keys} ORDER BY score DESC) AS hit_rate
          FROM {source})
    GROUP BY {keys}"""


def all_metrics(source: str, keys: str, threshold: float) -> str:
    """Build a query for the counts and all eight metrics per group. `source` must have `score` and `truth` columns."""
    confusion_sql = _confusion_metrics_sql(source, keys, f"{threshold}::DOUBLE")
    return f"SELECT * FROM ({confusion_sql}) JOIN ({_ranking_metrics_sql(source, keys)}) USING ({keys})"


def metric_changes(source: str, key: str) -> str:
    """Build a query for each metric's 2024 and 2025 values and degradation, for groups with both classes each year."""
    metrics = (
        "recall precision f1 fnr accuracy balanced_accuracy roc_auc average_precision"
    )
    return f"""
    WITH yearly AS (SELECT * FROM ({all_metrics(source, f"{key}, anio", 0.42)}) WHERE roc_auc IS NOT NULL),
    figures AS ({unpivot_sql("yearly", metrics, f"{key}, anio", "metric")})
    SELECT {key}, metric, earlier.val AS baseline_value, later.val AS current_value,
           later.val - earlier.val AS raw_delta,
           greatest(if(metric = 'fnr', raw_delta, -raw_delta), 0) AS degradation,
           {degradation_status("degradation")} AS status
    FROM figures earlier JOIN figures later USING ({key}, metric) WHERE earlier.anio = 2024 AND later.anio = 2025"""


CONFUSION_METRICS = _confusion_metrics_sql(_SCORED, "variant_name, anio", "0.5")

RANKING_METRICS = _ranking_metrics_sql(_SCORED, "variant_name, anio")

CURVE_POINTS = f"""
SELECT DISTINCT variant_name, dense_rank() OVER falling AS point_no, score AS threshold,
       (sum(truth) OVER falling)::BIGINT AS tp, (sum(1 - truth) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(truth) OVER whole, 0) AS recall, fp / nullif(sum(1 - truth) OVER whole, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM {_DEVELOPMENT_SCORES}
WINDOW whole AS (PARTITION BY variant_name), falling AS (PARTITION BY variant_name ORDER BY score DESC)
"""

THRESHOLD_SWEEP = _confusion_metrics_sql(
    f"(SELECT *, unnest(range(25, 71))::INT AS threshold_pct FROM {_DEVELOPMENT_SCORES})",
    "variant_name, threshold_pct",
    "threshold_pct / 100",
)

THRESHOLD_CHOICE = f"""
SELECT variant_name, threshold_pct, recall, precision, f1, balanced_accuracy, recall >= 0.8 AS meets_recall
FROM ({THRESHOLD_SWEEP})
QUALIFY row_number() OVER (
    PARTITION BY variant_name ORDER BY meets_recall DESC, f1 DESC, balanced_accuracy DESC, precision DESC, threshold_pct
) = 1
"""

MODEL_LEADERBOARD = f"""
SELECT variant_name,
       (row_number() OVER (ORDER BY roc_auc DESC, balanced_accuracy DESC, f1 DESC, variant_name))::INT AS place,
       roc_auc, balanced_accuracy, recall, f1, fnr, roc_auc >= 0.8 AS meets_auc,
       balanced_accuracy >= 0.75 AS meets_balanced_accuracy, recall >= 0.8 AS meets_recall, f1 >= 0.75 AS meets_f1,
       fnr <= 0.2 AS meets_fnr,
       meets_auc::INT + meets_balanced_accuracy::INT + meets_recall::INT + meets_f1::INT + meets_fnr::INT AS goals_met
FROM ({all_metrics(_DEVELOPMENT_SCORES, "variant_name", 0.5)}) WHERE roc_auc IS NOT NULL
"""

_CANDIDATES = f"""
    SELECT * FROM ({MODEL_LEADERBOARD}) JOIN model_variants USING (variant_name)
    WHERE NOT starts_with(modelo, 'dummy_')"""

BEST_MODEL_PICKS = f"""
WITH scoped AS (SELECT *, unnest(['all', modelo]) AS scope FROM ({_CANDIDATES})),
judged AS (
    SELECT *, unnest(['best_auc', 'best_recall', 'best_balance']) AS criterion,
           unnest([[roc_auc], [recall, roc_auc], [goals_met, balanced_accuracy, f1, roc_auc]]) AS merit
    FROM scoped)
SELECT scope, criterion, variant_name, roc_auc, balanced_accuracy, recall, f1, goals_met
FROM judged QUALIFY row_number() OVER (PARTITION BY scope, criterion ORDER BY merit DESC, place) = 1
"""

VARIANT_IMPACT = f"""
WITH candidates AS (
    SELECT *, unnest(['cod_depe', 'etnia']) AS factor, unnest([cod_depe_mode, etnia_mode]) AS side FROM ({_CANDIDATES}))
SELECT modelo, factor, metric, avg(val) FILTER (side IN ('agrupado_3', 'con')) AS mean_with,
       avg(val) FILTER (side IN ('original_1_6', 'sin')) AS mean_without,
       mean_with - mean_without AS impact
FROM ({unpivot_sql("candidates", "roc_auc balanced_accuracy recall f1", "modelo, factor, side", "metric")})
GROUP BY modelo, factor, metric
"""

PERFORMANCE_COMPARISON = f"""
SELECT *, {degradation_status("max(degradation) OVER (PARTITION BY variant_name)")} AS overall_status
FROM ({metric_changes(_SCORED, "variant_name")})
"""
