"""DuckDB reference queries for the drift jobs."""

from aidlens.plans.shared_sql import count_where, classify_status, unpivot_sql, number

FEATURES = "nem edad quintil_se4 cod_depe genero nacionalidad"
REGION_SEGMENT = "coalesce(nombre_region, '__MISSING__')"


def drift_status(psi: str) -> str:
    """Build a SQL expression that maps a population stability index (PSI) to a drift status."""
    return classify_status(psi, 0.10, 0.25, "high_drift")


def stability_ctes(observations: str) -> str:
    """Build the PSI CTEs up to `terms` and `indices` from a query of `segment`, `is_baseline`, `feature` and `val`."""
    return f"""
    observations AS ({observations}),
    used AS (SELECT * FROM observations WHERE val IS NOT NULL OR feature NOT IN ('nem', 'edad')),
    sorted AS (
        SELECT segment, feature, list(val::DOUBLE ORDER BY val) AS vals, count(*) - 1 AS gaps
        FROM used WHERE is_baseline AND feature IN ('nem', 'edad') GROUP BY segment, feature),
    deciles AS (
        SELECT DISTINCT segment, feature,
               vals[1 + step // 10] + (vals[1 + (step + 9) // 10] - vals[1 + step // 10]) * (step % 10) / 10 AS edge
        FROM (SELECT *, gaps * unnest(range(11)) AS step FROM sorted)),
    edges AS (
        SELECT *, row_number() OVER rising - 1 AS place, count(*) OVER (PARTITION BY segment, feature) AS n_edges,
               lag(edge) OVER rising AS previous
        FROM deciles WINDOW rising AS (PARTITION BY segment, feature ORDER BY edge)),
    ranges AS (
        SELECT segment, feature, place::VARCHAR AS bin_name, if(place > 1, previous, NULL) AS lower_edge,
               if(place < n_edges - 1, edge, NULL) AS upper_edge
        FROM edges WHERE n_edges >= 3 AND place > 0),
    placed AS (
        SELECT segment, feature, bin_name, upper_edge, is_baseline,
               coalesce(val > lower_edge, true) AND coalesce(val <= upper_edge, true) AS inside
        FROM used JOIN ranges USING (segment, feature)
        UNION ALL
        SELECT segment, feature, coalesce(val::VARCHAR, '__MISSING__'), NULL, is_baseline, true
        FROM used ANTI JOIN ranges USING (segment, feature)),
    bins AS (
        SELECT segment, feature, bin_name, upper_edge, {count_where("inside AND is_baseline")} AS n_baseline,
               {count_where("inside AND NOT is_baseline")} AS n_current
        FROM placed GROUP BY ALL),
    floored AS (
        SELECT *, greatest(n_baseline / sum(n_baseline) OVER whole, 1e-6) AS b,
               greatest(n_current / sum(n_current) OVER whole, 1e-6) AS c
        FROM bins WINDOW whole AS (PARTITION BY segment, feature)
        QUALIFY sum(n_baseline) OVER whole > 0 AND sum(n_current) OVER whole > 0),
    terms AS (
        SELECT * EXCLUDE (b, c), b / sum(b) OVER whole AS baseline_share, c / sum(c) OVER whole AS current_share,
               (current_share - baseline_share) * ln(current_share / baseline_share) AS psi_term
        FROM floored WINDOW whole AS (PARTITION BY segment, feature)),
    sides AS (
        SELECT segment, feature, {count_where("is_baseline")} AS n_baseline,
               {count_where("NOT is_baseline")} AS n_current,
               avg((val IS NULL)::INT) FILTER (is_baseline) AS baseline_missing_rate,
               avg((val IS NULL)::INT) FILTER (NOT is_baseline) AS current_missing_rate
        FROM observations GROUP BY ALL),
    indices AS (
        SELECT *, {drift_status("psi")} AS status
        FROM sides LEFT JOIN (SELECT segment, feature, sum(psi_term) AS psi FROM terms GROUP BY ALL)
             USING (segment, feature))"""


def two_year_ctes(segment: str) -> str:
    """Build `stability_ctes` for the labelled cases of 2024 (baseline) and 2025."""
    cases = "(SELECT * FROM labelled_cases WHERE anio IN (2024, 2025))"
    return stability_ctes(
        unpivot_sql(
            cases,
            FEATURES,
            f"{segment} AS segment, anio = 2024 AS is_baseline",
            "feature",
        )
    )


DRIFT_REPORT = f"""
WITH {two_year_ctes("0")}
SELECT feature, if(feature IN ('nem', 'edad'), 'numeric', 'categorical') AS feature_type, psi,
       {drift_status("psi")} AS status, baseline_missing_rate, current_missing_rate,
       {drift_status("max(psi) OVER ()")} AS overall_status
FROM (SELECT unnest({FEATURES.split()}) AS feature) LEFT JOIN indices USING (feature)
"""

DRIFT_BINS = f"WITH {two_year_ctes('0')} SELECT * EXCLUDE (segment) FROM terms"

DRIFT_BY_REGION = f"""
WITH {two_year_ctes(REGION_SEGMENT)}
SELECT segment AS nombre_region, feature, n_baseline, n_current, psi, status FROM indices
"""

_YEARLY_OBSERVATIONS = f"""
    SELECT anio + unnest([0, 1]) AS segment, unnest([false, true]) AS is_baseline, feature, {number("val")} + 0 AS val
    FROM ({unpivot_sql("(SELECT * FROM applications WHERE proceso = 'GENERAL')", FEATURES, "anio", "feature")})"""

DRIFT_YEAR_OVER_YEAR = f"""
WITH {stability_ctes(_YEARLY_OBSERVATIONS)}
SELECT segment AS anio, feature, psi, status, baseline_missing_rate, current_missing_rate
FROM indices WHERE n_baseline > 0 AND n_current > 0
"""
