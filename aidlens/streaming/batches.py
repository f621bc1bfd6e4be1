"""Micro-batch stream execution and idempotent table sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.sources.filesystem import list_names, write_text
from aidlens.sources.outputs import OutputFolder, partition_path, get_partition_values
from aidlens.sources.tables import create_empty_df

BATCH_ID = "batch_id"
FILES_PER_BATCH = 1_000
POLL_INTERVAL = "30 seconds"
PROGRESS = "progress"
_END_OF_LIST_MARKER = "end of list"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table in which each micro-batch writes its own `batch_id` subpartitions.

    Retries are idempotent: a batch replayed after a failure overwrites its own subpartitions and reads only
    those of earlier batches.
    """

    out: OutputFolder
    name: str
    schema: StructType
    partition: str | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows under its `batch_id`."""
        batch_df = df.select(*self.schema.names, F.lit(batch_id).alias(BATCH_ID))
        partition_by = [self.partition] if self.partition else []
        self.out.write_partitions(
            self.name,
            batch_df.hint("rebalance", *partition_by),
            *partition_by,
            BATCH_ID,
        )

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, including `batch_id`. File listing is limited to `partitions` if given."""
        partition_dirs = (
            None
            if partitions is None
            else [f"{self.partition}={value}" for value in partitions]
        )
        return _read_folders(
            self.out,
            self.name,
            StructType(list(self.schema)).add(BATCH_ID, "long"),
            partition_dirs,
        )

    def before(self, batch_id: int, partitions: Sequence | None = None) -> DataFrame:
        """Read the rows that batches before `batch_id` wrote to the given partitions."""
        return self.read(partitions).filter(F.col(BATCH_ID) < batch_id)

    def partitions(self) -> list[str]:
        """List the existing partition values using only the table's top-level directory names."""
        names = (
            name.partition("=")
            for name in list_names(self.out.spark, self.out.path(self.name))
        )
        return [value for column, _, value in names if column == self.partition]


@dataclass(frozen=True)
class SnapshotTable:
    """A directly readable Parquet table of current state. Each micro-batch rewrites the partitions it changes.

    Updates must be idempotent, such as a set union, so that replaying a batch is safe.
    """

    out: OutputFolder
    name: str
    schema: StructType
    levels: tuple[str, ...]

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition directories that the rows of `df` belong to."""
        return get_partition_values(df, partition_path(self.levels))

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows. File listing is limited to `partition_dirs` if given."""
        return _read_folders(self.out, self.name, self.schema, partition_dirs)

    def rewrite(self, partition_dirs: Sequence[str], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`.

        The overwrite is not atomic and the old rows have no other copy, so the new rows go to a write-ahead journal.
        """
        if partition_dirs:
            self.out.write_table(self._journal("rows"), df.select(*self.schema.names))
            write_text(
                self.out.spark,
                self.out.path(self._journal("folders")),
                "\n".join([*partition_dirs, _END_OF_LIST_MARKER]),
            )
            self._swap_in(partition_dirs)

    def recover(self) -> None:
        """Replay the journal to complete an interrupted rewrite. Jobs call this before reading the table."""
        if self.out.has(self._journal("folders")):
            manifest = self.out.spark.read.text(
                self.out.path(self._journal("folders")), wholetext=True
            ).first()
            if manifest and manifest.value.endswith(_END_OF_LIST_MARKER):
                self._swap_in(manifest.value.splitlines()[:-1])

    def _journal(self, entry: str) -> str:
        return f"{PROGRESS}/journal/{self.name}/{entry}"

    def _swap_in(self, partition_dirs: Sequence[str]) -> None:
        journal_df = self.out.read_table(self._journal("rows"), self.schema)
        self.out.replace_folders(
            self.name,
            journal_df.hint("rebalance", *self.levels),
            self.levels,
            partition_dirs,
        )
        write_text(self.out.spark, self.out.path(self._journal("folders")), "")
        self.out.write_table(
            self._journal("rows"), create_empty_df(self.out.spark, self.schema)
        )


def _read_folders(
    out: OutputFolder,
    name: str,
    schema: StructType,
    partition_dirs: Sequence[str] | None,
) -> DataFrame:
    names = (
        [name]
        if partition_dirs is None or not out.has(name)
        else [f"{name}/{subdir}" for subdir in partition_dirs]
    )
    paths = [out.path(name) for name in names if out.has(name)]
    if not paths:
        return create_empty_df(out.spark, schema)
    return (
        out.spark.read.schema(schema)
        .option("basePath", out.path(name))
        .parquet(*paths)
        .select(*schema.names)
    )


def run_stream(
    stream: DataFrame,
    out: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    """Call `process_batch` on each new micro-batch, resuming from the checkpoint in the output directory."""
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", out.path(PROGRESS)
    )
    writer.trigger(**trigger).start().awaitTermination()
