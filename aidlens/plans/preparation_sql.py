"""DuckDB SQL equivalents of the preparation jobs."""

from aidlens.plans.exploration_sql import DEVELOPMENT_CASES, SCHOOL_GROUP
from aidlens.plans.shared_sql import count_where, unpivot_sql

IMPLAUSIBLE_RULES = f"""
WITH flagged AS (
    SELECT case_id, nem, edad, coalesce(nem < 300 OR nem > 700, false)::INT AS nem_implausible,
           coalesce(edad < 15 OR edad > 90, false)::INT AS edad_implausible
    FROM {DEVELOPMENT_CASES})
SELECT 'flag' AS rule_name, * FROM flagged
UNION ALL SELECT 'drop_train', * FROM flagged WHERE nem_implausible + edad_implausible = 0
UNION ALL SELECT 'clip', * REPLACE (if(nem IS NULL, NULL, least(greatest(nem, 300), 700)) AS nem,
                                    if(edad IS NULL, NULL, least(greatest(edad, 15), 90)) AS edad) FROM flagged
"""

RARE_CATEGORY_GROUPING = f"""
SELECT column_name, coalesce(val::VARCHAR, 'NA') AS category, {count_where("anio = 2024")} AS n_train,
       {count_where("anio = 2025")} AS n_applied,
       if(n_train > 0 AND 100 * n_train >= (SELECT count(*) FROM {DEVELOPMENT_CASES}), category, '-999')
           AS mapped_category
FROM ({unpivot_sql("labelled_cases", "cod_depe genero nacionalidad", "anio")})
WHERE anio IN (2024, 2025) GROUP BY column_name, val
"""


def _standardize_sql(column: str) -> str:
    return f"""({column} - (SELECT avg({column}) FROM {DEVELOPMENT_CASES}))
               / (SELECT coalesce(nullif(stddev_pop({column}), 0), 1) FROM {DEVELOPMENT_CASES}) AS {column}_scaled"""


TRAINING_MATRIX = f"""
WITH labels AS (
    SELECT case_id, anio, unnest([1, 2, 3, 4]) AS place,
           unnest(['COD_DEPE', 'GENERO', 'NACIONALIDAD', 'ETNIA']) AS prefix,
           unnest([{SCHOOL_GROUP}, coalesce(genero::VARCHAR, 'NA'), coalesce(nacionalidad::VARCHAR, 'NA'),
                   coalesce(etnia::VARCHAR, 'NA')]) AS label
    FROM labelled_cases),
frequent AS (
    SELECT prefix, label, label AS kept FROM labels WHERE anio = 2024 GROUP BY prefix, label
    HAVING 100 * count(*) >= (SELECT count(*) FROM {DEVELOPMENT_CASES})),
grouped AS (
    SELECT case_id, anio, place, prefix || '_' || if(prefix = 'ETNIA', label, coalesce(kept, '-999')) AS indicator
    FROM labels LEFT JOIN frequent USING (prefix, label)),
learnt AS (SELECT DISTINCT indicator FROM grouped WHERE anio = 2024),
lists AS (
    SELECT case_id, string_agg(indicator, '|' ORDER BY place) AS indicators
    FROM grouped JOIN learnt USING (indicator) GROUP BY case_id)
SELECT case_id, {_standardize_sql("nem")}, {_standardize_sql("edad")}, quintil_se4, coalesce(indicators, '') AS indicators,
       (SELECT 3 + count(*) FROM learnt)::INT AS n_features
FROM labelled_cases LEFT JOIN lists USING (case_id)
"""
