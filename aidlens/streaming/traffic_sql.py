"""DuckDB reference queries for the final results of the request and log streams, where expressible in SQL."""

from aidlens.plans.drift_sql import FEATURES, stability_ctes
from aidlens.plans.exploration_sql import DEVELOPMENT_CASES
from aidlens.plans.serving_sql import (
    OUTCOME_COUNTS,
    REQUEST_LINES,
    REQUEST_SCORES,
    VALIDATED_REQUESTS,
)
from aidlens.plans.shared_sql import unpivot_sql

REQUEST_RESPONSES = f"""
SELECT request_id, if(reason IS NULL, 200, 422) AS status_code, reason, probabilidad, clasificacion
FROM {VALIDATED_REQUESTS} LEFT JOIN ({REQUEST_SCORES}) USING (request_id) WHERE url_path = '/predict'
"""

HOURLY_FIGURES = f"""
SELECT date_trunc('hour', make_timestamp(micros)) AS hour_start, url_path, {OUTCOME_COUNTS},
       avg(latency) AS mean_ms, max(latency) AS max_ms
FROM {REQUEST_LINES} GROUP BY hour_start, url_path
"""

_DAILY_OBSERVATIONS = f"""
    {unpivot_sql("accepted", FEATURES, "request_day AS segment, false AS is_baseline", "feature")}
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT request_day) FROM accepted)), true, feature, val
    FROM ({unpivot_sql(DEVELOPMENT_CASES, FEATURES, name="feature")}) WHERE val IS NOT NULL"""

DAILY_REQUEST_DRIFT = f"""
WITH accepted AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS request_day
    FROM {VALIDATED_REQUESTS} WHERE reason IS NULL),
{stability_ctes(_DAILY_OBSERVATIONS)}
SELECT segment AS request_day, feature, n_current AS n_requests, psi, status FROM indices
"""
