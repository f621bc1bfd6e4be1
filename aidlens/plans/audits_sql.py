"""DuckDB reference queries for the audit jobs."""

from aidlens.plans.shared_sql import count_where, unpivot_sql, number, trimmed

TEXT_HEALTH = f"""
SELECT anio, column_name, count(val) AS n_values,
       {count_where("contains(val, 'Ã') OR contains(val, ' Â')")} AS n_mojibake,
       {count_where("regexp_matches(val, 'Región|Ñuble|Ñuñoa|Biobío|Los Ríos|Araucanía')")} AS n_canary,
       n_mojibake = 0 AS clean
FROM ({unpivot_sql("applications", "proceso nombre_region nombre_comuna", "anio")})
GROUP BY anio, column_name
"""

CONTRACT_VALUE_FINDINGS = f"""
WITH domains(column_name, low, high) AS (
    VALUES ('quintil_se4', 1, 5), ('cod_depe', 1, 6), ('genero', 0, 2), ('nacionalidad', 0, 2)),
codes AS (
    SELECT anio, column_name, trunc({number("val")}) AS code
    FROM ({unpivot_sql("applications", "quintil_se4 cod_depe genero nacionalidad", "anio")})),
processes AS (SELECT DISTINCT anio, upper({trimmed("proceso")}) AS process FROM applications)
SELECT anio, column_name, 'invalid_domain' AS finding, 'error' AS severity, count(*) AS n_rows,
       array_to_string(list_sort(list(DISTINCT code::HUGEINT))[:20], '|') AS bad_values
FROM codes JOIN domains USING (column_name) WHERE code NOT BETWEEN low AND high GROUP BY anio, column_name
UNION ALL
SELECT anio, 'nem', 'nem_outside_expected_range', 'warning', count(*), NULL
FROM applications WHERE {number("nem")} NOT BETWEEN 100 AND 700 GROUP BY anio
UNION ALL
SELECT anio, 'proceso', 'missing_required_process', 'error', NULL,
       coalesce(array_to_string(list_sort(list(process) FILTER (process IS NOT NULL))[:20], '|'), '')
FROM processes GROUP BY anio HAVING {count_where("process = 'GENERAL'")} = 0
"""

KEY_HEALTH = f"""
WITH both_sides AS (
    SELECT 'applications' AS dataset, anio, mrun FROM applications
    UNION ALL SELECT 'allocations', anio, mrun FROM allocations),
per_key AS (SELECT dataset, anio, nullif({trimmed("mrun")}, '') AS person, count(*) AS n FROM both_sides GROUP BY ALL)
SELECT dataset, anio, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (person IS NULL), 0)::BIGINT AS missing_keys,
       count(person) AS distinct_keys,
       n_rows - missing_keys - distinct_keys AS repeated_rows,
       count(person) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (person IS NOT NULL), 0) AS max_rows_per_key
FROM per_key GROUP BY dataset, anio
"""

POPULATION_COUNTS = """
SELECT anio, proceso, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY anio) AS share_pct,
       proceso = 'GENERAL' AS in_population
FROM (SELECT anio, coalesce(proceso, '__MISSING__') AS proceso FROM applications)
GROUP BY anio, proceso
"""

BENEFIT_CODE_CENSUS = f"""
WITH cleaned AS (
    SELECT anio, coalesce(upper({trimmed("beneficio_beca_fscu")}), '') AS code,
           nullif({trimmed("mrun")}, '') AS person
    FROM allocations)
SELECT anio, code,
       CASE WHEN code = '' THEN 'empty' WHEN kind IS NULL THEN 'unknown_new'
            WHEN kind = 'EN_REVISION' THEN 'unknown_seen' ELSE 'valid' END AS code_class,
       count(*) AS n_rows, count(DISTINCT person) AS n_persons
FROM cleaned LEFT JOIN benefit_catalog USING (code) GROUP BY ALL
"""

NUMERIC_CAST_LOSSES = f"""
SELECT anio, column_name, count(val) AS non_null_before, count({number("val")}) AS non_null_after,
       non_null_before - non_null_after AS n_lost
FROM ({unpivot_sql("applications", "edad nem quintil_se4 decil_se4 cod_depe genero nacionalidad etnia", "anio")})
GROUP BY anio, column_name
"""
