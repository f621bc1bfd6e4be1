"""DuckDB SQL equivalents of the layer jobs."""

from aidlens.plans.shared_sql import count_where, unpivot_sql, number, trimmed

_PREDICTORS = "nem quintil_se4 cod_depe edad genero nacionalidad etnia".split()
_FLAGS = "tiene_gratuidad tiene_fscu tiene_beca tiene_otro".split()


def collapse_allocations_sql(
    condition: str = "true", catalog: str = "benefit_catalog"
) -> str:
    """Return SQL that aggregates the allocations matching `condition` into one row per person and year."""
    return f"""
    SELECT anio, mrun,
           coalesce(string_agg(DISTINCT code, '|' ORDER BY code) FILTER (kind <> 'EN_REVISION'), '')
               AS beneficios_validos,
           string_agg(DISTINCT code, '|' ORDER BY code) AS beneficios_asignados_raw,
           ({count_where("kind = 'GRATUIDAD'")} > 0)::INT AS tiene_gratuidad,
           ({count_where("kind = 'FSCU'")} > 0)::INT AS tiene_fscu,
           ({count_where("kind = 'BECA'")} > 0)::INT AS tiene_beca,
           ({count_where("kind = 'OTRO'")} > 0)::INT AS tiene_otro,
           CASE 1 WHEN tiene_gratuidad THEN 'GRATUIDAD' WHEN tiene_fscu THEN 'FSCU' WHEN tiene_beca THEN 'BECA'
                  WHEN tiene_otro THEN 'OTRO' ELSE 'BENEFICIO_DESCONOCIDO' END AS tipo_beneficio,
           ({count_where("kind <> 'EN_REVISION'")} > 0)::INT AS tiene_valido,
           max(loaded_at) AS last_loaded_at
    FROM (SELECT anio, {trimmed("mrun")} AS mrun, upper({trimmed("beneficio_beca_fscu")}) AS code, loaded_at
          FROM allocations WHERE {condition})
    LEFT JOIN {catalog} USING (code)
    WHERE mrun <> '' AND code <> '' GROUP BY anio, mrun"""


def staging_sql(condition: str = "true", catalog: str = "benefit_catalog") -> str:
    """Return SQL that builds the staging rows using the allocations matching `condition`."""
    cast_loss_exprs = [
        f"(a.{name} IS NOT NULL AND {number(f'a.{name}')} IS NULL)::INT"
        for name in [*_PREDICTORS, "decil_se4"]
    ]
    return f"""
    SELECT anio, mrun, {", ".join(f"{number(f'a.{name}')} AS {name}" for name in _PREDICTORS)},
           coalesce(b.beneficios_validos, '') AS beneficios_validos,
           coalesce(b.beneficios_asignados_raw, '') AS beneficios_asignados_raw,
           {", ".join(f"coalesce(b.{name}, 0) AS {name}" for name in _FLAGS)},
           coalesce(b.tipo_beneficio, 'SIN_BENEFICIO') AS tipo_beneficio,
           CASE WHEN tiene_valido IS NULL THEN 0 WHEN tiene_valido = 1 THEN 1 END AS obtuvo_beneficio_raw,
           anio_proceso, nombre_region, nombre_comuna, {" + ".join(cast_loss_exprs)} AS lost
    FROM (SELECT * FROM (SELECT * REPLACE ({trimmed("mrun")} AS mrun) FROM applications WHERE proceso = 'GENERAL')
          WHERE mrun <> '' QUALIFY count(*) OVER (PARTITION BY anio, mrun) = 1) a
    LEFT JOIN ({collapse_allocations_sql(condition, catalog)}) b USING (anio, mrun)"""


ALLOCATION_COLLAPSE = f"SELECT * EXCLUDE (last_loaded_at), 1 - tiene_valido AS solo_desconocido FROM ({collapse_allocations_sql()})"

STAGING_LAYER = f"SELECT * EXCLUDE (anio_proceso, nombre_region, nombre_comuna, lost) FROM ({staging_sql()})"

ANALYTIC_LAYER = f"""
SELECT anio, {", ".join(_PREDICTORS)}, obtuvo_beneficio_raw AS obtuvo_beneficio, anio_proceso, tipo_beneficio,
       beneficios_validos, beneficios_asignados_raw, {", ".join(_FLAGS)}, nombre_region, nombre_comuna
FROM ({staging_sql()}) WHERE obtuvo_beneficio_raw IS NOT NULL
"""

UNKNOWN_CODE_IMPACT = f"""
WITH held AS (
    SELECT anio, mrun, code, coalesce(kind <> 'EN_REVISION', false) AS valid,
           bool_or(valid) OVER (PARTITION BY anio, mrun) AS has_valid
    FROM (SELECT anio, {trimmed("mrun")} AS mrun, upper({trimmed("beneficio_beca_fscu")}) AS code FROM allocations)
    LEFT JOIN benefit_catalog USING (code) WHERE mrun <> '' AND code <> ''),
unknown AS (
    SELECT anio, mrun, unnest([code, 'all']) AS code, has_valid FROM held WHERE NOT valid
    UNION SELECT anio, NULL, 'all', NULL FROM allocations)
SELECT anio, code, count(mrun) AS n_persons, {count_where("NOT has_valid")} AS only_unknown,
       {count_where("NOT has_valid AND tipo_beneficio IS NOT NULL")} AS excluded_applicants
FROM unknown LEFT JOIN ({staging_sql()}) USING (anio, mrun) GROUP BY ALL
"""

_ALLOWED_VALUES = "CASE column_name WHEN 'quintil_se4' THEN [1, 2, 3, 4, 5] WHEN 'genero' THEN [1, 2] ELSE [0, 1] END"

STORED_LAYER_CHECKS = f"""
WITH cells AS ({unpivot_sql("labelled_cases", " ".join([*_PREDICTORS, "obtuvo_beneficio"]), "anio")}),
years AS (SELECT anio, count(*) AS n_rows FROM labelled_cases GROUP BY anio)
SELECT anio, 'nulls' AS check_name, column_name, count(*) AS n_rows, count(*) - count(val) AS n_found,
       n_found > 0 AND column_name = 'obtuvo_beneficio' AS alarm
FROM cells GROUP BY anio, column_name
UNION ALL
SELECT anio, 'domain', column_name, count(*), {count_where(f"NOT list_contains({_ALLOWED_VALUES}, val)")} AS n, n > 0
FROM cells WHERE column_name IN ('quintil_se4', 'genero', 'obtuvo_beneficio') GROUP BY anio, column_name
UNION ALL
SELECT anio, 'person_key', 'mrun', n_rows, 0, false FROM years
UNION ALL
SELECT anio, 'identical_rows', 'all', n_rows, n_rows - count(*), false
FROM (SELECT DISTINCT * EXCLUDE (case_id) FROM labelled_cases) JOIN years USING (anio) GROUP BY anio, n_rows
"""

MATCH_BREAKDOWN = f"""
WITH persons AS (
    SELECT DISTINCT anio, {trimmed("mrun")} AS mrun, coalesce(proceso, '__MISSING__') AS proceso FROM applications)
SELECT anio, proceso, count(*) AS n_persons, {count_where("tiene_valido = 1")} AS matched_valid,
       {count_where("tiene_valido = 0")} AS only_unknown, {count_where("tiene_valido IS NULL")} AS no_record,
       100 * matched_valid / n_persons AS valid_pct,
       100 * matched_valid / nullif(matched_valid + no_record, 0) AS resolved_rate_pct
FROM persons LEFT JOIN ({collapse_allocations_sql()}) USING (anio, mrun) WHERE mrun <> '' GROUP BY anio, proceso
"""

QUALITY_REPORT = f"""
WITH raw AS (
    SELECT anio, count(*) AS raw_rows, {count_where("proceso = 'GENERAL'")} AS population_rows
    FROM applications GROUP BY anio),
staged AS (
    SELECT anio, count(mrun) AS staging_rows, {count_where("obtuvo_beneficio_raw = 1")} AS matched_valid,
           count(mrun) - count(obtuvo_beneficio_raw) AS only_unknown,
           {count_where("obtuvo_beneficio_raw = 0")} AS no_record,
           {count_where("contains(beneficios_validos, '|')")} AS multi_code_keys,
           coalesce(sum(lost), 0)::BIGINT AS cast_losses, 100 * avg(obtuvo_beneficio_raw) AS positive_rate_pct
    FROM raw LEFT JOIN ({staging_sql()}) USING (anio) GROUP BY anio),
analytic AS (SELECT *, count(*) AS n FROM ({ANALYTIC_LAYER}) GROUP BY ALL),
checked AS (
    SELECT anio,
           coalesce(sum(n * ({" + ".join(f"({name} IS NULL)::INT" for name in _PREDICTORS)})), 0)::BIGINT
               AS null_predictors,
           coalesce(sum(n) FILTER (quintil_se4 NOT IN (1, 2, 3, 4, 5)), 0)::BIGINT AS quintil_violations,
           coalesce(sum(n) FILTER (genero NOT IN (1, 2)), 0)::BIGINT AS genero_violations,
           coalesce(sum(n - 1), 0)::BIGINT AS identical_rows
    FROM raw LEFT JOIN analytic USING (anio) GROUP BY anio)
SELECT *, quintil_violations + genero_violations > 0 AS alarm
FROM raw JOIN staged USING (anio) JOIN checked USING (anio)
"""

ALLOCATION_RECONCILIATION = f"""
WITH applied AS (SELECT anio, {trimmed("mrun")} AS mrun, proceso FROM applications)
SELECT anio,
       CASE WHEN EXISTS (FROM applied a WHERE a.anio = r.anio AND a.mrun = r.mrun AND proceso = 'GENERAL')
                THEN 'modelled'
            WHEN EXISTS (FROM applied a WHERE a.anio = r.anio AND a.mrun = r.mrun) THEN 'other_process'
            ELSE 'none' END AS application,
       count(*) AS n_persons, {count_where("tiene_valido = 1")} AS with_valid_code,
       {count_where("tiene_valido = 0")} AS only_unknown
FROM ({collapse_allocations_sql()}) r GROUP BY anio, application
"""

BENEFIT_TYPE_SUMMARY = f"""
SELECT anio, tipo_beneficio, count(*) AS applicants,
       {count_where("contains(beneficios_validos, '|')")} AS with_several_benefits,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY anio) AS share_pct
FROM ({staging_sql()}) GROUP BY anio, tipo_beneficio
"""
