"""Helpers for building test tables and comparing results."""

import csv
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from aidlens.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], part: int = 0
) -> str:
    """Write rows as one Parquet part file of an input table and return the data directory. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part}.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return _normalize_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    )


def rows_of(result: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, converting timestamps to naive UTC datetimes."""
    return _normalize_rows(result.toArrow().to_pylist())


def index_by_key(result: DataFrame, *keys: str) -> dict:
    """Index a DataFrame's rows by the key columns, asserting that each key is unique."""
    rows = rows_of(result)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def select_columns(rows: Iterable[Mapping], columns: Iterable[str]) -> list[dict]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def group_by_key(rows: Iterable[Mapping], *keys: str) -> dict[tuple, list]:
    """Group rows by the key columns."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory and return its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return _normalize_rows(
            dict(zip(result.columns, row)) for row in result.fetchall()
        )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            approx_row = {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
            assert (
                actual_row == approx_row
            ), f"got {actual_row}, expected {expected_row}"


def read_json_lines(output_dir: Path) -> list[dict]:
    """Read all records from the JSON Lines part files under a directory."""
    files = sorted(Path(output_dir).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_json_file(path: Path) -> dict:
    """Parse a single JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def read_csv_rows(output_dir: Path) -> list[dict]:
    """Read rows from a CSV output directory, which must contain exactly one part file."""
    (file,) = Path(output_dir).glob("part-*.csv")
    return list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))


def list_data_files(output_dir: Path) -> set[Path]:
    """List the part files under a directory. Their names change whenever they are rewritten."""
    return set(Path(output_dir).rglob("part-*"))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if isinstance(value, float) else value
    )


def _normalize_rows(rows: Iterable[dict]) -> list[dict]:
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in values
    ]
