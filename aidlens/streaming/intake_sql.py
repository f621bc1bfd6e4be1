"""DuckDB SQL equivalent of the allocation stream's final result."""

from aidlens.plans.layers_sql import collapse_allocations_sql

PERSON_BENEFITS = f"""
SELECT anio, mrun, beneficios_validos, beneficios_asignados_raw, tipo_beneficio,
       make_timestamp(epoch_us(last_loaded_at)) AS last_loaded_at
FROM ({collapse_allocations_sql()})
"""
