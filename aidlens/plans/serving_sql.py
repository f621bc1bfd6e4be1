"""DuckDB reference queries for the request and log jobs that can be expressed in SQL."""

from aidlens.plans.scoring_sql import score_cases_sql
from aidlens.plans.shared_sql import DECIMAL_PATTERN, count_where

_BOUNDS = {
    "NEM": "BETWEEN 100 AND 700",
    "QUINTIL_SE4": "IN (1, 2, 3, 4, 5)",
    "COD_DEPE": "IN (1, 2, 3, 4, 5, 6)",
    "EDAD": "BETWEEN 10 AND 130 AND edad = floor(edad)",
    "GENERO": "IN (1, 2)",
    "NACIONALIDAD": "IN (0, 1, 2)",
}


def _request_number(name: str) -> str:
    field_expr = f"texts[list_position(names, '{name}')]"
    return f"if(regexp_full_match({field_expr}, '{DECIMAL_PATTERN}'), try_cast({field_expr} AS DOUBLE), NULL) AS {name.lower()}"


_INVALID_FIELDS = ", ".join(
    f"if({name} {bounds}, [], ['{name}'])" for name, bounds in _BOUNDS.items()
)

VALIDATED_REQUESTS = f"""(
    WITH bodies AS (
        SELECT DISTINCT request_id, received_at, url_path,
               CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
        FROM api_requests WHERE url_path IN ('/predict', '/explain')),
    fields AS (
        SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract_string(doc, '$.*')) AS texts
        FROM bodies),
    numbers AS (SELECT *, {", ".join(map(_request_number, _BOUNDS))} FROM fields),
    faults AS (
        SELECT *, [name FOR name IN {list(_BOUNDS)} IF NOT list_contains(names, name)] AS absent,
               [name FOR name IN list_distinct(names) IF name NOT IN {tuple(_BOUNDS)}] AS extra,
               flatten([{_INVALID_FIELDS}]) AS bad
        FROM numbers)
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN len(absent) > 0 THEN 'missing_field'
                   WHEN len(extra) > 0 THEN 'extra_field' WHEN len(bad) > 0 THEN 'bad_value' END AS reason
    FROM faults)"""

REQUEST_VALIDATION = f"""
SELECT request_id, reason IS NULL AS accepted, reason,
       array_to_string(list_sort(
           CASE reason WHEN 'missing_field' THEN absent WHEN 'extra_field' THEN extra WHEN 'bad_value' THEN bad END
       ), '|') AS bad_fields
FROM {VALIDATED_REQUESTS}
"""

REQUEST_SCORES = f"""
SELECT request_id, score AS probabilidad, round(100 * score, 2) AS probabilidad_pct,
       (score >= 0.42)::INT AS clasificacion, score >= 0.42 AS sobre_umbral
FROM {score_cases_sql(f"SELECT * FROM {VALIDATED_REQUESTS} WHERE reason IS NULL AND url_path = '/predict'")}
"""


def _extract_log_field(name: str, json_types: str, target_type: str) -> str:
    return f"if(json_type(doc, '{name}') IN ({json_types}), try_cast(json_extract_string(doc, '{name}') AS {target_type}), NULL)"


_TEXT = "'VARCHAR'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

REQUEST_LINES = f"""(
    SELECT epoch_us({_extract_log_field("timestamp", _TEXT, "TIMESTAMP")}) AS micros,
           {_extract_log_field("path", _TEXT, "VARCHAR")} AS url_path,
           {_extract_log_field("status_code", _NUMBER, "DOUBLE")} AS status_code,
           if(status_code = 200, {_extract_log_field("duration_ms", _NUMBER, "DOUBLE")}, NULL) AS latency
    FROM (SELECT DISTINCT line_id, if(json_valid(line), line, NULL) AS doc FROM service_logs)
    WHERE json_extract_string(doc, 'event') IN ('request_completed', 'request_failed', 'rate_limit_exceeded')
          AND micros IS NOT NULL AND url_path IS NOT NULL)"""

OUTCOME_COUNTS = f"""count(*) AS requests, {count_where("status_code = 200")} AS ok,
    {count_where("status_code = 429")} AS rate_limited, requests - ok - rate_limited AS technical_failures"""

SERVICE_LOG_SUMMARY = f"""
SELECT url_path, {OUTCOME_COUNTS}, 100 * ok / requests AS success_pct,
       100 * (ok + rate_limited) / requests AS controlled_pct, avg(latency) AS mean_ms, median(latency) AS median_ms,
       list(latency ORDER BY latency NULLS LAST)[1 + round_even(95 * (count(latency) - 1) / 100, 0)::BIGINT] AS p95_ms,
       max(latency) AS max_ms, requests / (nullif(max(micros) - min(micros), 0) / 1000000) AS requests_per_second
FROM {REQUEST_LINES} GROUP BY url_path
"""
