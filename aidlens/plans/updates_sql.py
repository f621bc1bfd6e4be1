"""DuckDB SQL equivalents of the update jobs' results, computed as the diff between two full builds."""

from aidlens.plans.layers_sql import staging_sql

LATE_ALLOCATION_CHANGES = f"""
SELECT anio, mrun, earlier.beneficios_asignados_raw AS codes_before, later.beneficios_asignados_raw AS codes_after,
       earlier.tipo_beneficio AS tipo_before, later.tipo_beneficio AS tipo_after,
       earlier.obtuvo_beneficio_raw AS outcome_before, later.obtuvo_beneficio_raw AS outcome_after
FROM ({staging_sql("year(make_timestamp(epoch_us(loaded_at))) <= anio")}) earlier
JOIN ({staging_sql()}) later USING (anio, mrun)
WHERE codes_before <> codes_after
"""

_REVISED = (
    "(SELECT code, replace(kind, 'EN_REVISION', 'BECA') AS kind FROM benefit_catalog)"
)

CATALOG_REVISION_CHANGES = f"""
SELECT anio, mrun, earlier.beneficios_validos AS valid_before, later.beneficios_validos AS valid_after,
       earlier.tipo_beneficio AS tipo_before, later.tipo_beneficio AS tipo_after,
       earlier.obtuvo_beneficio_raw AS outcome_before, later.obtuvo_beneficio_raw AS outcome_after
FROM ({staging_sql()}) earlier JOIN ({staging_sql(catalog=_REVISED)}) later USING (anio, mrun)
WHERE valid_before <> valid_after OR tipo_before <> tipo_after
"""
