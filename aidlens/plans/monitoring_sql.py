"""DuckDB SQL equivalents of the monitoring jobs that can be expressed in SQL."""

from aidlens.plans.drift_sql import REGION_SEGMENT, drift_status, two_year_ctes
from aidlens.plans.evaluation_sql import degradation_status, metric_changes
from aidlens.plans.scoring_sql import score_cases_sql
from aidlens.plans.shared_sql import count_where

_HIGH_STATUSES = "('high_drift', 'high_degradation')"
_WORST_STATUS = f"""
    CASE WHEN drift_status IN {_HIGH_STATUSES} THEN drift_status WHEN performance_status IN {_HIGH_STATUSES} THEN performance_status
         WHEN performance_status = 'watch' THEN 'watch' ELSE drift_status END"""
_DECISION = """CASE overall_status WHEN 'stable' THEN 'continue' WHEN 'watch' THEN 'continue_with_monitoring'
                                   ELSE 'manual_review_required' END"""
_SEVERITY = f"""CASE WHEN overall_status = 'stable' THEN 'normal' WHEN overall_status = 'watch' THEN 'warning'
                     WHEN overall_status IN {_HIGH_STATUSES} THEN 'critical' ELSE 'unknown' END"""

_RUN_CTES = f"""
released AS (
    SELECT run_id, kind, model_version, if(json_valid(body), body, NULL) AS doc,
           if(kind = 'drift', 'features', 'metrics') AS entries, if(kind = 'drift', 'psi', 'degradation') AS measure
    FROM monitoring_reports WHERE origin = 'release'),
whole AS (
    SELECT * FROM released WHERE list_has_all(json_keys(doc), ['overall_status', 'max_' || measure, entries])
    QUALIFY count(*) OVER (PARTITION BY run_id) = 2),
alerts AS (
    SELECT run_id, if(kind = 'drift', 'data_drift', 'performance') AS alert_type, subject,
           try_cast(json_extract_string(entry, measure) AS DOUBLE) AS amount,
           json_extract_string(entry, 'status') AS status
    FROM (SELECT *, unnest(json_keys(doc, entries)) AS subject,
                 unnest(json_extract(json_extract(doc, entries), '$.*')) AS entry FROM whole)
    WHERE status IS DISTINCT FROM 'stable'),
merged AS (
    SELECT run_id, d.model_version, json_extract_string(d.doc, 'overall_status') AS drift_status,
           try_cast(json_extract_string(d.doc, 'max_psi') AS DOUBLE) AS max_psi,
           json_extract_string(p.doc, 'overall_status') AS performance_status,
           try_cast(json_extract_string(p.doc, 'max_degradation') AS DOUBLE) AS max_degradation,
           {_WORST_STATUS} AS overall_status, (SELECT count(*) FROM alerts WHERE run_id = d.run_id)::INT AS n_alerts
    FROM whole d JOIN whole p USING (run_id) WHERE d.kind = 'drift' AND p.kind = 'performance'),
runs AS (
    SELECT run_id, n_alerts IS NOT NULL AS complete, merged.* EXCLUDE (run_id)
    FROM (SELECT DISTINCT run_id FROM released) LEFT JOIN merged USING (run_id))"""

MONITORING_ARTEFACTS = f"WITH {_RUN_CTES} SELECT * FROM runs"

MONITORING_ALERTS = f"WITH {_RUN_CTES} SELECT alerts.*, model_version FROM alerts JOIN runs USING (run_id)"

POLICY_DECISIONS = f"""
WITH {_RUN_CTES}
SELECT run_id, coalesce(overall_status, 'unknown') AS monitoring_status, {_DECISION} AS decision,
       {_SEVERITY} AS severity, severity <> 'unknown' AS allow_current_model,
       decision = 'manual_review_required' AS manual_review_required,
       false AS automatic_retraining, false AS automatic_model_replacement
FROM runs
"""


def _model_health_sql(segment: str) -> str:
    cases_sql = f"SELECT *, {segment} AS segment, obtuvo_beneficio AS truth FROM labelled_cases WHERE anio IN (2024, 2025)"
    alert_count_sql = count_where("status <> 'stable'")
    return f"""
    WITH {two_year_ctes(segment)},
    scored_cases AS {score_cases_sql(cases_sql)},
    shifts AS (
        SELECT segment, max(n_baseline) AS n_baseline, max(n_current) AS n_current, max(psi) AS max_psi,
               {alert_count_sql} AS drift_alerts
        FROM indices GROUP BY segment),
    losses AS (
        SELECT segment, max(degradation) AS max_degradation, {alert_count_sql} AS metric_alerts
        FROM ({metric_changes("scored_cases", "segment")}) GROUP BY segment)
    SELECT segment AS nombre_region, n_baseline, n_current, max_psi, {drift_status("max_psi")} AS drift_status,
           max_degradation, {degradation_status("max_degradation")} AS performance_status,
           {_WORST_STATUS} AS overall_status, (drift_alerts + coalesce(metric_alerts, 0))::INT AS n_alerts,
           {_DECISION} AS decision, {_SEVERITY} <> 'unknown' AS allow_current_model
    FROM shifts LEFT JOIN losses USING (segment)"""


MODEL_HEALTH = f"""
SELECT * EXCLUDE (nombre_region, n_baseline, n_current) FROM ({_model_health_sql("0")})
UNION ALL
SELECT NULL, 'unknown', NULL, 'unknown', 'unknown', 6, 'manual_review_required', false
WHERE NOT EXISTS (FROM labelled_cases WHERE anio IN (2024, 2025))
"""

REGIONAL_MODEL_HEALTH = _model_health_sql(REGION_SEGMENT)
