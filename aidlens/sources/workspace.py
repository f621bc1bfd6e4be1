"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from aidlens.errors import JobError, SizeLimitError
from aidlens.sources.filesystem import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temp directory if it is unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aidlens-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/aidlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `checkpoint`, but also return the row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, F.count("*").alias("n")))
    return checkpointed_df, observation.get["n"]


def working_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialize to Parquet so that later reads of wide rows benefit from column pruning."""
    return _materialize_to_parquet(rows, new_temp_path(rows.sparkSession, "working"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a `working_table` that is deleted on exit. Nothing used after the block may depend on it."""
    with temporary_folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ) as temp_dir:
        yield _materialize_to_parquet(rows, f"{temp_dir}/rows")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising `SizeLimitError` if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return collected
