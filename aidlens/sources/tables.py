"""Input table schemas and readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.domain import YEAR
from aidlens.errors import DataContractError
from aidlens.sources.filesystem import exists

SCHEMAS = {
    "applications": """
        mrun string, anio int, proceso string, nem string, quintil_se4 string, decil_se4 string,
        cod_depe string, edad string, genero string, nacionalidad string, etnia string, anio_proceso string,
        nombre_region string, nombre_comuna string, fec_nac string, fec_nac_alu string""",
    "allocations": """
        mrun string, anio int, beneficio_beca_fscu string, tipo_alumno string, quintil_ingreso string,
        decil_dfe string, loaded_at timestamp""",
    "benefit_catalog": "code string, kind string",
    "raw_files": """
        file_id bigint, delivery_id bigint, anio int, dataset string, file_name string,
        delivered_at timestamp, file_bytes binary""",
    "labelled_cases": """
        case_id bigint, anio int, nem int, quintil_se4 int, cod_depe int, edad int, genero int,
        nacionalidad int, etnia int, nombre_region string, nombre_comuna string, obtuvo_beneficio int""",
    "model_variants": "variant_name string, modelo string, cod_depe_mode string, etnia_mode string",
    "model_scores": "case_id bigint, variant_name string, score double",
    "forest_nodes": """
        tree_no bigint, node_no bigint, left_no bigint, right_no bigint, feature string, threshold double,
        missing_left boolean, cover double, p1 double""",
    "api_requests": """
        request_id bigint, received_at timestamp, client_host string, forwarded_for string,
        http_method string, url_path string, body string""",
    "service_logs": "line_id bigint, line string",
    "monitoring_reports": "run_id bigint, model_version string, origin string, kind string, body string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered to the given years.

    Columns missing from a year's files are read as null for that year.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return filter_by_years(df, years)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files instead of the declared schema."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    if not exists(spark, table_path(data_dir, name)):
        raise DataContractError(
            f"there is no table to follow at {table_path(data_dir, name)}"
        )
    # A file stream can only read a partition column from directory names if it comes last in the schema.
    fields = sorted(
        StructType.fromDDL(SCHEMAS[name]), key=lambda field: field.name == YEAR
    )
    # Unlike a plain path, a glob pattern can match a single file as well as a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(StructType(fields)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns in `schema`, filling missing columns with null."""
    existing_cols = {name.lower() for name in df.columns}
    return df.select(
        *[
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def create_literal_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a small DataFrame from literal rows, such as the categories a report must show even without data."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def filter_by_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Filter to the given years, or return all rows if `years` is None."""
    return df if years is None else df.filter(F.col(YEAR).isin(list(years)))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise `DataContractError` if any required column is missing."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = sorted(set(required_cols) - existing_cols)
    if missing_cols:
        raise DataContractError(
            f"{table_name} lacks the required columns {', '.join(missing_cols)}"
        )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few input splits across all cores before expensive per-row work.

    When repartitioned, rows with equal `keys` share a partition. Large inputs already have more splits than cores
    and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, *keys)
    )
