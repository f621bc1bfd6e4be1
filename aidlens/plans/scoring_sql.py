"""DuckDB reference queries for the scoring jobs that can be expressed in SQL."""

from aidlens.plans.evaluation_sql import CONFUSION_COLUMNS, all_metrics
from aidlens.plans.layers_sql import ANALYTIC_LAYER
from aidlens.plans.shared_sql import unpivot_sql


def score_cases_sql(cases_query: str) -> str:
    """Build a subquery that adds the forest's `score` to each case, traversing every tree once per distinct profile."""
    return f"""(
    WITH RECURSIVE profiled AS (
        SELECT *, [nem, edad, quintil_se4, cod_depe, genero, nacionalidad]::DOUBLE[] AS profile FROM ({cases_query})),
    nodes AS (
        SELECT *, try_cast(regexp_extract(feature, '_([0-9]+)$', 1) AS DOUBLE) AS code,
               list_position(['NEM', 'EDAD', 'QUINTIL_SE4', 'COD_DEPE', 'GENERO', 'NACIONALIDAD'],
                             regexp_replace(feature, '_[0-9]+$', '')) AS place
        FROM forest_nodes),
    roots AS (SELECT tree_no, min(node_no) AS node_no FROM nodes GROUP BY tree_no),
    walk AS (
        SELECT profile, unnest((SELECT list(roots) FROM roots), recursive := true)
        FROM (SELECT DISTINCT profile FROM profiled)
        UNION ALL
        SELECT profile, tree_no,
               if(coalesce(if(code IS NULL, profile[place], (profile[place] IS NOT DISTINCT FROM code)::INT)
                           <= threshold, missing_left), left_no, right_no)
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature <> ''),
    estimates AS (
        SELECT profile, list_sum(list(p1 ORDER BY tree_no)) / count(*) AS score
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature = '' GROUP BY profile)
    SELECT * EXCLUDE (profile) FROM profiled JOIN estimates USING (profile))"""


COHORT_SCORES = f"""
SELECT case_id, anio, score AS probability, (score >= 0.42)::INT AS predicted
FROM {score_cases_sql("SELECT * FROM labelled_cases")}
"""

HOLDOUT_METRICS = f"""
WITH holdout AS {score_cases_sql("SELECT *, obtuvo_beneficio AS truth FROM labelled_cases WHERE anio = 2025")}
SELECT anio, n_positive + n_negative AS n_cases, {CONFUSION_COLUMNS}, roc_auc, average_precision
FROM ({all_metrics("holdout", "anio", 0.42)})
"""

BACKTEST_METRICS = f"""
WITH history AS {score_cases_sql(f"SELECT *, obtuvo_beneficio AS truth FROM ({ANALYTIC_LAYER})")},
years AS (
    SELECT anio, count(*) AS n_cases, avg(truth) AS positive_rate, avg(score) AS mean_probability
    FROM history GROUP BY anio)
SELECT years.*, tp, fp, tn, fn, roc_auc FROM years JOIN ({all_metrics("history", "anio", 0.42)}) USING (anio)
"""

SUBGROUP_METRICS = f"""
WITH holdout AS MATERIALIZED {score_cases_sql("SELECT *, obtuvo_beneficio AS truth FROM labelled_cases WHERE anio = 2025")},
members AS (
    SELECT *, coalesce(val::VARCHAR, 'NA') AS category
    FROM ({unpivot_sql("holdout", "quintil_se4 cod_depe genero nacionalidad etnia", "score, truth")}))
SELECT column_name, category, n_positive + n_negative AS n_cases, {CONFUSION_COLUMNS}, roc_auc, average_precision
FROM ({all_metrics("members", "column_name, category", 0.42)})
"""

SCORE_CALIBRATION = f"""
SELECT anio, list_max([pct FOR pct IN range(0, 100, 10) IF score >= pct / 100])::INT AS from_pct, count(*) AS n_cases,
       avg(score) AS mean_probability, avg(obtuvo_beneficio) AS observed_rate,
       mean_probability - observed_rate AS overestimate
FROM {score_cases_sql("SELECT * FROM labelled_cases")} GROUP BY anio, from_pct
"""
