"""DuckDB SQL reference queries for the history jobs."""

from aidlens.plans.layers_sql import collapse_allocations_sql
from aidlens.plans.shared_sql import count_where, unpivot_sql, number, trimmed

HISTORY_DASHBOARD = f"""
WITH applicants AS (
    SELECT anio, {trimmed("mrun")} AS mrun, {number("genero")} AS gender, {number("quintil_se4")} AS quintile,
           {number("edad")} AS years
    FROM applications WHERE proceso = 'GENERAL'),
members AS (
    SELECT anio, mrun, 'total' AS dimension, 'all' AS category FROM applicants
    UNION SELECT anio, mrun, 'genero', gender::INT::VARCHAR FROM applicants WHERE gender IN (0, 1, 2)
    UNION SELECT anio, mrun, 'quintil', quintile::INT::VARCHAR FROM applicants WHERE quintile IN (1, 2, 3, 4, 5)
    UNION SELECT anio, mrun, 'edad',
                 CASE WHEN years < 20 THEN '<20' WHEN years < 25 THEN '20-24' WHEN years < 30 THEN '25-29'
                      WHEN years < 40 THEN '30-39' ELSE '40+' END
          FROM applicants WHERE years IS NOT NULL)
SELECT anio, dimension, category, count(*) AS applicants, {count_where("tiene_valido IS DISTINCT FROM 0")} AS resolved,
       {count_where("tiene_valido = 1")} AS beneficiaries, 100 * beneficiaries / nullif(resolved, 0) AS rate_pct
FROM members LEFT JOIN ({collapse_allocations_sql()}) USING (anio, mrun) WHERE mrun <> '' GROUP BY anio, dimension, category
"""

HISTORY_COVERAGE = f"""
WITH applicants AS (SELECT * FROM applications WHERE proceso = 'GENERAL'),
cells AS (
    SELECT anio, column_name, {number("val")} IS NOT NULL AS usable
    FROM ({unpivot_sql("applicants", "nem quintil_se4 decil_se4 cod_depe edad genero nacionalidad etnia", "anio")})
    UNION ALL SELECT anio, 'fec_nac', fec_nac IS NOT NULL OR fec_nac_alu IS NOT NULL FROM applicants)
SELECT anio, column_name AS variable, count(*) AS n_rows, {count_where("usable")} AS n_usable,
       n_usable > 0 AS available, 100 * nullif(n_usable, 0) / n_rows AS coverage_pct
FROM cells GROUP BY anio, column_name
"""

RETURNING_APPLICANTS = f"""
WITH persons AS (
    SELECT anio, mrun,
           CASE tiene_valido WHEN 1 THEN 'beneficiary' WHEN 0 THEN 'unresolved' ELSE 'no_benefit' END AS outcome
    FROM (SELECT DISTINCT anio, {trimmed("mrun")} AS mrun FROM applications WHERE proceso = 'GENERAL')
    LEFT JOIN ({collapse_allocations_sql()}) USING (anio, mrun) WHERE mrun <> '')
SELECT later.anio, coalesce(earlier.outcome, 'first_application') AS last_outcome, count(*) AS applicants,
       {count_where("later.outcome <> 'unresolved'")} AS resolved,
       {count_where("later.outcome = 'beneficiary'")} AS beneficiaries,
       100 * beneficiaries / nullif(resolved, 0) AS rate_pct
FROM persons later ASOF LEFT JOIN persons earlier ON later.mrun = earlier.mrun AND later.anio > earlier.anio
GROUP BY later.anio, last_outcome
"""
