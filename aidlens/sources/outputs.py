"""Read and write job output tables and reports."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.domain import YEAR
from aidlens.errors import LayerIntegrityError
from aidlens.operators.counting import broadcast_if_small
from aidlens.session import session_setting
from aidlens.sources.filesystem import exists, list_names, write_text
from aidlens.sources.tables import filter_by_years, create_empty_df
from aidlens.sources.workspace import checkpoint_counted, collect_bounded, new_temp_path

logger = logging.getLogger(__name__)

MAX_PARTITIONS = 100_000
PART = "part"
IDS_PER_PART = 256
# A task writes to up to this many partitions at once and buffers at most one row group for each.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 8 << 20


def get_partition_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a partition column, such as years or days."""
    rows = collect_bounded(
        df.select(column).distinct(), MAX_PARTITIONS, f"values of {column}"
    )
    return [row[0] for row in rows]


def partition_path(partition_cols: Sequence[str]) -> Column:
    """Build each row's Hive-style partition path, relative to the table root."""
    return F.concat_ws(
        "/", *[F.concat(F.lit(f"{column}="), column) for column in partition_cols]
    )


def _part_name(scope: DataFrame, id_cols: list[str], ids_per_part: int) -> Column:
    """Build the `part` value from a hash of the year's IDs in this run and the hash bucket of the row's ID.

    The value is deterministic, so an identical rerun reuses the same partitions.
    """
    year = F.col(YEAR) if YEAR in scope.columns else F.lit(0)
    id_hash = F.xxhash64(*id_cols)
    per_year = (
        scope.distinct()
        .groupBy(year.alias(YEAR))
        .agg(F.hex(F.bit_xor(id_hash)), F.count("*"))
    )
    name = F.when(F.lit(False), "")
    for value, run_hash, n_ids in collect_bounded(per_year, MAX_PARTITIONS, "years"):
        name = name.when(
            year == value,
            F.concat(
                F.lit(f"{run_hash}_"), F.pmod(id_hash, F.lit(-(-n_ids // ids_per_part)))
            ),
        )
    return name


class OutputFolder:
    """A job's directory of named outputs. Writing to an existing name overwrites the earlier run's output."""

    def __init__(self, spark: SparkSession, root: str | None, job_name: str = "job"):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, job_name)
        if not root:
            logger.info(
                "no output folder was given; %s writes to %s", job_name, self.root
            )

    def path(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output exists."""
        return exists(self.spark, self.path(name))

    def has_files(self, name: str) -> bool:
        """Return whether a table contains anything besides the marker files left by an empty write."""
        return any(
            not entry.startswith((".", "_"))
            for entry in list_names(self.spark, self.path(name))
        )

    def read_table(
        self, name: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read an output table. Pass `schema` if the table may be empty."""
        df = self.spark.read.load(self.path(name), file_format, schema)
        return df.drop(PART) if schema is None else df.select(*schema.names)

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite an entire Parquet table and read it back."""
        self._writer(df, "static").partitionBy(*partition_by).parquet(self.path(name))
        return self.read_table(name, df.schema)

    def write_partitions(
        self, name: str, df: DataFrame, *partition_by: str, file_format: str = "parquet"
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Concurrent output writers avoid Spark's default per-task sort by the partition columns.
        """
        with session_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        ):
            self._writer(df, "dynamic").partitionBy(*partition_by).save(
                self.path(name), file_format
            )

    def replace_rows(
        self,
        name: str,
        df: DataFrame,
        scope: DataFrame,
        file_format: str = "parquet",
        ids_per_part: int = IDS_PER_PART,
    ) -> DataFrame:
        """Replace the existing rows that match `scope` with `df` and return the full table.

        `scope` contains the year, an ID such as the delivery ID, or both. Matching rows are deleted even if they have
        no replacement. With an ID, each year is split into subpartitions of about `ids_per_part` IDs: new IDs go to
        new subpartitions, and only those containing a replaced ID are rewritten. Raises `LayerIntegrityError` if the
        existing table has different columns or partitioning.
        """
        schema = df.schema
        id_cols = [column for column in scope.columns if column != YEAR]
        partition_cols = [YEAR] * (YEAR in scope.columns) + [PART] * bool(id_cols)
        if id_cols:
            df = df.withColumn(PART, _part_name(scope, id_cols, ids_per_part))
        if not self.has_files(name):
            self.write_partitions(name, df, *partition_cols, file_format=file_format)
            return self.read_table(name, schema, file_format)

        self._refuse_other_layout(name, df, partition_cols, file_format)
        if id_cols:
            existing_df = self.read_table(name, df.schema, file_format)
            scope_keys = broadcast_if_small(*checkpoint_counted(scope.distinct()))
            if YEAR in partition_cols:
                existing_df = filter_by_years(
                    existing_df, get_partition_values(scope, YEAR)
                )
            affected_dirs = get_partition_values(
                existing_df.join(scope_keys, scope.columns, "left_semi"),
                partition_path(partition_cols),
            )
            unchanged_df = existing_df.filter(
                partition_path(partition_cols).isin(affected_dirs)
            ).join(scope_keys, scope.columns, "left_anti")
            df = df.unionByName(unchanged_df)
        else:
            affected_dirs = get_partition_values(scope, partition_path(partition_cols))
        self.replace_folders(name, df, partition_cols, affected_dirs, file_format)
        return self.read_table(name, schema, file_format)

    def replace_folders(
        self,
        name: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        partition_dirs: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Like `write_partitions`, but also truncate any of `partition_dirs` for which `df` has no rows."""
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(partition_path(partition_cols)).alias("folders")
        )
        self.write_partitions(
            name, observed_df, *partition_cols, file_format=file_format
        )
        empty_df = create_empty_df(self.spark, df.drop(*partition_cols).schema)
        for stale_dir in set(partition_dirs) - set(observation.get["folders"]):
            if self.has(f"{name}/{stale_dir}"):
                self.write_partitions(
                    f"{name}/{stale_dir}", empty_df, file_format=file_format
                )

    def _refuse_other_layout(
        self, name: str, df: DataFrame, partition_cols: list[str], file_format: str
    ) -> None:
        """Raise if the existing table has different columns or partitioning.

        Rows written by another kind of job could not be matched and would remain alongside their replacements.
        """
        existing_partition_cols = self.spark.read.text(self.path(name)).columns[1:]
        existing_cols = (
            self.spark.read.parquet(self.path(name)).columns
            if file_format == "parquet"
            else df.columns
        )
        if mismatched_cols := {*existing_cols} ^ {*df.columns} | {
            *existing_partition_cols
        } ^ {*partition_cols}:
            raise LayerIntegrityError(
                f"{self.path(name)} is laid out for another job: see {sorted(mismatched_cols)}"
            )

    def write_json(self, name: str, documents: DataFrame, *partition_by: str) -> None:
        """Write JSON Lines output, one document per row."""
        self.write_partitions(name, documents, *partition_by, file_format="json")

    def write_csv(self, name: str, df: DataFrame, *order_by: str) -> None:
        """Write a small report (a few rows per model) as a single sorted CSV file."""
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
        self._writer(sorted_df, "static").csv(self.path(name), header=True, escape='"')

    def write_document(self, name: str, document: Mapping) -> None:
        """Write settings or a summary as a single JSON file."""
        write_text(
            self.spark,
            self.path(name),
            json.dumps(document, ensure_ascii=False, indent=2) + "\n",
        )

    @staticmethod
    def _writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "timeZone": "UTC",
            "ignoreNullFields": False,
        }
        return (
            df.write.mode("overwrite")
            .options(**options)
            .option("parquet.block.size", ROW_GROUP_BYTES)
        )
