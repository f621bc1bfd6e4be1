"""Read monitoring reports stored as JSON files rather than as rows of the `monitoring_reports` table."""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.errors import DataContractError
from aidlens.functions.expressions import alias_columns
from aidlens.operators.counting import broadcast_if_small
from aidlens.sources.filesystem import list_files

_LISTING_SCHEMA = pa.schema(
    {"run_id": pa.int64(), "path": pa.string(), "size": pa.int64()}
)


def read_report_files(
    spark: SparkSession, path: str, kind: str, origin: str, model_version: str
) -> DataFrame:
    """Read each file at or under a path as a `monitoring_reports` row with an extra `path` column.

    Empty files have body ''. Files in different directories belong to the same run if `parse_run_id` returns the
    same ID for their names. Raises `DataContractError` if a directory contains two files for the same run.
    """
    files = list_files(spark, path)
    if any(file.size and _is_spark_part(file.name) for file in files):
        files = [file for file in files if file.size or not _is_spark_part(file.name)]
    files_by_run = {}
    for file in files:
        if (
            existing_file := files_by_run.setdefault(parse_run_id(file.name), file)
        ) is not file:
            raise DataContractError(
                f"{existing_file.path} and {file.path} are reports of the same run"
            )

    entries = [
        {"run_id": run_id, **file._asdict()} for run_id, file in files_by_run.items()
    ]
    listing_df = spark.createDataFrame(pa.Table.from_pylist(entries, _LISTING_SCHEMA))
    contents_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    non_empty_df = contents_df.join(
        broadcast_if_small(listing_df.filter("size > 0"), len(files_by_run)), "path"
    )
    metadata = {"model_version": model_version, "origin": origin, "kind": kind}
    return non_empty_df.unionByName(
        listing_df.filter("size = 0"), allowMissingColumns=True
    ).select(
        "run_id",
        *alias_columns(metadata),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body"),
        "path",
    )


def parse_run_id(name: str) -> int:
    """Derive a run ID from a file name.

    Returns the number in `<number>.json`, 0 for a Spark part file or a file passed directly (empty name), and
    otherwise a negative hash of the name.
    """
    if match := re.fullmatch(r"([0-9]{1,18})\.json", name):
        return int(match[1])
    if not name or _is_spark_part(name):
        return 0
    return -1 - (int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) >> 1)


def _is_spark_part(name: str) -> bool:
    """Return whether this is a Spark part file name.

    Spark names part files randomly and may write an empty one alongside the one containing the report.
    """
    return bool(re.match(r"part-[0-9]{5}-", name))
