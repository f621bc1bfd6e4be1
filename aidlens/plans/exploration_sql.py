"""DuckDB SQL reference queries for the exploration jobs."""

from itertools import product

from aidlens.plans.shared_sql import count_where, unpivot_sql

DEVELOPMENT_CASES = "(SELECT * FROM labelled_cases WHERE anio = 2024)"
SCHOOL_GROUP = """CASE WHEN cod_depe IN (1, 2, 6) THEN 'PUBLICO_MUNICIPAL'
                       WHEN cod_depe IN (3, 5) THEN 'PARTICULAR_SUBVENCIONADO'
                       WHEN cod_depe = 4 THEN 'PARTICULAR_PAGADO' ELSE 'DESCONOCIDO' END"""

_CODED_COLUMNS = "quintil_se4 cod_depe genero nacionalidad etnia obtuvo_beneficio"
_NUMERIC_VALUES = f"""(
    SELECT obtuvo_beneficio, column_name, val::DOUBLE AS val
    FROM ({unpivot_sql(DEVELOPMENT_CASES, "nem edad", "obtuvo_beneficio")}) WHERE val IS NOT NULL)"""
_QUARTILES = "quantile_cont(val, 0.25) AS q1, quantile_cont(val, 0.5) AS median_value, quantile_cont(val, 0.75) AS q3"


def _column_profile_sql(column: str) -> str:
    codes = f"coalesce(array_to_string(list_sort(list(DISTINCT {column}) FILTER ({column} IS NOT NULL)), '|'), '')"
    return f"""
    SELECT '{column}' AS column_name, '{"string" if column.startswith("nombre") else "int"}' AS data_type,
           count(*) AS n_rows, count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           {codes if column in _CODED_COLUMNS.split() else "NULL::VARCHAR"} AS observed_values
    FROM {DEVELOPMENT_CASES}"""


def _correlations_sql(columns: str, expr_template: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
                   CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
            FROM (SELECT {expr_template.format(a)} AS x, {expr_template.format(b)} AS y
                  FROM {DEVELOPMENT_CASES} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
        for a, b in product(columns.split(), repeat=2)
    )


def _report_section_sql(name: str, query: str, keys: str, metrics: str) -> str:
    values = ", ".join(f"{metric}::DOUBLE" for metric in metrics.split())
    return f"""SELECT '{name}' AS section, concat_ws('|', {keys}) AS item, unnest({metrics.split()}) AS metric,
                      unnest([{values}]) AS metric_value FROM ({query})"""


COLUMN_PROFILE = " UNION ALL ".join(
    map(
        _column_profile_sql,
        f"nem edad nombre_region nombre_comuna {_CODED_COLUMNS}".split(),
    )
)

NUMERIC_DESCRIBE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{outcome}' AS outcome, count(*) AS n, avg(val) AS mean_value,
               stddev_samp(val) AS std_value, min(val) AS min_value, {_QUARTILES}, max(val) AS max_value
        FROM {_NUMERIC_VALUES} numbers
        WHERE numbers.column_name = '{column}' AND '{outcome}' IN ('all', obtuvo_beneficio::VARCHAR)"""
    for column, outcome in product(("nem", "edad"), ("all", "0", "1"))
)

IQR_OUTLIERS = f"""
WITH quartiles AS (SELECT column_name, {_QUARTILES} FROM {_NUMERIC_VALUES} GROUP BY column_name),
fences AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT column_name, lower_fence, upper_fence, {count_where("val < lower_fence OR val > upper_fence")} AS n_outliers,
       100 * n_outliers / count(*) AS outlier_pct, min(val) AS min_value, max(val) AS max_value
FROM {_NUMERIC_VALUES} JOIN fences USING (column_name) GROUP BY column_name, lower_fence, upper_fence
"""

CLASS_SEPARATION = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(without) AS n_0, count(awarded) AS n_1,
               avg(without) AS mean_0, avg(awarded) AS mean_1,
               coalesce((mean_1 - mean_0) / sqrt(nullif(
                   ((n_0 - 1) * var_samp(without) + (n_1 - 1) * var_samp(awarded)) / (n_0 + n_1 - 2), 0)), 0)
           AS cohens_d
        FROM (SELECT if(obtuvo_beneficio = 0, {column}, NULL) AS without,
                     if(obtuvo_beneficio = 1, {column}, NULL) AS awarded FROM {DEVELOPMENT_CASES})"""
    for column in ("nem", "edad")
)

GRADE_BOX_PLOT = f"""
WITH grades AS (SELECT * FROM {_NUMERIC_VALUES} WHERE column_name = 'nem'),
boxes AS (SELECT obtuvo_beneficio, count(*) AS n, {_QUARTILES} FROM grades GROUP BY obtuvo_beneficio)
SELECT obtuvo_beneficio, n, least(min(val) FILTER (val >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       q1, median_value, q3, greatest(max(val) FILTER (val <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
FROM grades JOIN boxes USING (obtuvo_beneficio) GROUP BY obtuvo_beneficio, n, q1, median_value, q3
"""

CATEGORY_REPORT = f"""
SELECT column_name, coalesce(val::VARCHAR, 'NA') AS category, count(*) AS n_cases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
       CASE WHEN val IS NOT NULL THEN 100 * avg(obtuvo_beneficio) END AS benefit_rate_pct, share_pct < 1 AS is_rare
FROM ({unpivot_sql(DEVELOPMENT_CASES, _CODED_COLUMNS, "obtuvo_beneficio")}) GROUP BY column_name, val
"""

GRADE_RANGE_RATES = f"""
SELECT CASE WHEN nem < 400 THEN '<400' WHEN nem >= 750 THEN '750+'
            ELSE concat(nem - nem % 50, '-', nem - nem % 50 + 49) END AS nem_range,
       count(*) AS n_cases, 100 * avg(obtuvo_beneficio) AS benefit_rate_pct
FROM {DEVELOPMENT_CASES} WHERE nem BETWEEN 0 AND 999 GROUP BY nem_range
"""

SCHOOL_GROUP_RATES = f"""
SELECT {SCHOOL_GROUP} AS school_group, count(*) AS n_cases, 100 * avg(obtuvo_beneficio) AS benefit_rate_pct
FROM {DEVELOPMENT_CASES} GROUP BY school_group
"""

NUMERIC_HISTOGRAMS = f"""
WITH taken AS (SELECT * FROM {_NUMERIC_VALUES} WHERE column_name = 'nem' OR val <= 60),
axes AS (
    SELECT column_name, if(column_name = 'nem', 60, 45) AS n_bins, if(min(val) = max(val), 0.5, 0) AS margin,
           min(val) - margin AS low, max(val) + margin AS high
    FROM taken GROUP BY column_name),
bins AS (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM axes)
SELECT column_name, bin_no, low + (high - low) * bin_no / n_bins AS lower_edge,
       low + (high - low) * (bin_no + 1) / n_bins AS upper_edge,
       count(*) FILTER ((val - low) * n_bins >= (high - low) * bin_no
                        AND ((val - low) * n_bins < (high - low) * (bin_no + 1) OR bin_no = n_bins - 1)) AS n_cases
FROM bins JOIN taken USING (column_name) GROUP BY ALL
"""

PEARSON_MATRIX = _correlations_sql("nem edad obtuvo_beneficio", "{0}")

SPEARMAN_MATRIX = _correlations_sql(
    "nem edad quintil_se4 obtuvo_beneficio",
    "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2",
)

IMPLAUSIBLE_AUDIT = f"""
SELECT {count_where("edad < 15")} AS edad_under_15, {count_where("edad >= 60")} AS edad_from_60,
       {count_where("edad >= 80")} AS edad_from_80, {count_where("edad >= 90")} AS edad_from_90,
       {count_where("edad >= 100")} AS edad_from_100, {count_where("edad < 15 OR edad > 90")} AS edad_implausible,
       {count_where("nem = 100")} AS nem_sentinel, {count_where("nem < 300")} AS nem_under_300,
       {count_where("nem < 300 OR nem > 700")} AS nem_out_of_range,
       min(edad) AS edad_min, max(edad) AS edad_max, min(nem) AS nem_min, max(nem) AS nem_max
FROM {DEVELOPMENT_CASES}
"""

_STATISTICS = "n mean_value std_value min_value q1 median_value q3 max_value"
_OUTLIER_METRICS = "lower_fence upper_fence n_outliers outlier_pct min_value max_value"
_CATEGORY_METRICS = "n_cases share_pct benefit_rate_pct is_rare"

EXPLORATORY_REPORT = " UNION ALL ".join(
    [
        _report_section_sql(
            "column_profile", COLUMN_PROFILE, "column_name", "n_rows n_null n_distinct"
        ),
        _report_section_sql(
            "numeric_describe", NUMERIC_DESCRIBE, "column_name, outcome", _STATISTICS
        ),
        _report_section_sql(
            "iqr_outliers", IQR_OUTLIERS, "column_name", _OUTLIER_METRICS
        ),
        _report_section_sql(
            "category_report",
            CATEGORY_REPORT,
            "column_name, category",
            _CATEGORY_METRICS,
        ),
        _report_section_sql(
            "nem_range_rates",
            GRADE_RANGE_RATES,
            "nem_range",
            "n_cases benefit_rate_pct",
        ),
        _report_section_sql(
            "class_separation",
            CLASS_SEPARATION,
            "column_name",
            "n_0 n_1 mean_0 mean_1 cohens_d",
        ),
        _report_section_sql(
            "pearson_matrix",
            PEARSON_MATRIX,
            "column_a, column_b",
            "n_pairs correlation",
        ),
        _report_section_sql(
            "spearman_matrix",
            SPEARMAN_MATRIX,
            "column_a, column_b",
            "n_pairs correlation",
        ),
    ]
)
