"""Shared DuckDB SQL fragments used to build the jobs' reference queries."""

_WHITESPACE_PATTERN = r"[\x{9}-\x{d}\x{85}\p{Z}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trimmed(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build an expression that trims a string and parses it as a finite decimal number, or null if invalid."""
    cast_expr = f"try_cast({trimmed(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trimmed(expr)}, '{DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def count_where(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching `condition`."""
    return f"count(*) FILTER ({condition})"


def unpivot_sql(
    source: str, value_columns: str, id_columns: str = "", name: str = "column_name"
) -> str:
    """Build a query that unpivots the space-separated `value_columns` into rows of column name and `val`."""
    select_prefix = f"{id_columns}, " if id_columns else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{column}' AS {name}, {column} AS val FROM {source}"
        for column in value_columns.split()
    )


def classify_status(
    metric_expr: str, watch_threshold: float, high_threshold: float, high_label: str
) -> str:
    """Build a CASE expression that maps a drift or degradation metric to a status."""
    return f"""CASE WHEN {metric_expr} IS NULL THEN 'unknown' WHEN {metric_expr} < {watch_threshold} THEN 'stable'
                    WHEN {metric_expr} < {high_threshold} THEN 'watch' ELSE '{high_label}' END"""
