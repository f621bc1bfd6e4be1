"""Streaming ingestion of delivered files and allocation rows."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.domain import ALLOCATIONS, KEY, YEAR
from aidlens.errors import LayerIntegrityError
from aidlens.functions.expressions import first_match, sum_where
from aidlens.operators import benefits
from aidlens.operators.benefits import CODE_LISTS, Catalog
from aidlens.operators.counting import broadcast_if_small
from aidlens.operators.data_contract import check_files
from aidlens.session import run_concurrently
from aidlens.sources.decoding import READABLE
from aidlens.sources.deliveries import (
    DATASET_FIELDS,
    file_rows,
    parse_files,
    record_rows,
)
from aidlens.sources.filesystem import read_text
from aidlens.sources.outputs import OutputFolder, get_partition_values
from aidlens.sources.tables import read_table, repartition_small_scan, stream_table
from aidlens.sources.workspace import checkpoint, checkpoint_counted, temporary_table
from aidlens.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    SnapshotTable,
    run_stream,
)

__all__ = ["stream_file_intake", "stream_allocation_upsert", "read_person_benefits"]

VERDICTS = ACCEPTED, UNREADABLE, INVALID = ("accepted", "unreadable", "invalid")

KEY_BUCKETS = 8

_FILES_SCHEMA = "file_id bigint, dataset string, anio int, delivered_at timestamp, verdict string, n_records bigint"
_PERSONS_SCHEMA = """
    anio int, mrun string, beneficios_validos string, beneficios_asignados_raw string, tipo_beneficio string,
    last_loaded_at timestamp, codes array<string>, bucket int"""


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Decode and validate delivered files as they arrive, and return verdict counts per dataset and year.

    Appends the records of accepted files to `applications.parquet` and `allocations.parquet`, quarantines unreadable
    and invalid files in `refused_files` with the rejection reason, and logs every file in `files`.
    """
    out = OutputFolder(spark, output_dir, "stream_file_intake")
    file_log = BatchTable(out, "files", StructType.fromDDL(_FILES_SCHEMA), YEAR)
    verdict = F.col("verdict")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_files = file_log.before(
            batch_id, get_partition_values(batch_df, YEAR)
        )
        with temporary_table(
            parse_files(_filter_new_files(batch_df, processed_files))
        ) as parsed_df:
            validate_and_write(parsed_df, batch_id)

    def validate_and_write(parsed_df: DataFrame, batch_id: int) -> None:
        verdict_expr = first_match(
            [(F.col("status") != READABLE, UNREADABLE), (F.col("valid"), ACCEPTED)],
            INVALID,
        )
        validated_df = check_files(
            file_rows(parsed_df), record_rows(parsed_df)
        ).withColumn("verdict", verdict_expr)
        results_df, n_files = checkpoint_counted(validated_df)
        accepted_ids = broadcast_if_small(
            results_df.filter(verdict == ACCEPTED).select("file_id"), n_files
        )
        outputs = {
            "refused_files": results_df.filter(verdict != ACCEPTED).drop("valid"),
            **{
                f"{name}.parquet": record_rows(parsed_df, name).join(
                    accepted_ids, "file_id", "semi"
                )
                for name in DATASET_FIELDS
            },
        }
        run_concurrently(
            spark,
            partial(file_log.add, results_df, batch_id),
            *[
                partial(BatchTable(out, name, df.schema, YEAR).add, df, batch_id)
                for name, df in outputs.items()
            ],
        )

    run_stream(
        stream_table(spark, data_dir, "raw_files", files_per_batch),
        out,
        ingest_batch,
        follow,
    )
    return (
        file_log.read()
        .groupBy("dataset", YEAR)
        .agg(
            F.count("*").alias("n_files"),
            *[F.count_if(verdict == name).alias(f"n_{name}") for name in VERDICTS],
            sum_where(verdict == ACCEPTED, "n_records").alias("n_records"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def stream_allocation_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert incoming allocation rows into each person's yearly benefits and return the current table.

    `person_benefits` has one row per year and person, in `key_buckets` hash partitions per year. A micro-batch reads
    and rewrites only the partitions containing its person keys. The bucket count cannot be changed later, so choose
    it to keep each partition at a few hundred megabytes. Rows without a person key go to `quarantine`.
    """
    out = OutputFolder(spark, output_dir, "stream_allocation_upsert")
    catalog = Catalog.from_table(read_table(spark, data_dir, "benefit_catalog"))
    stream = benefits.normalise_allocations(
        stream_table(spark, data_dir, ALLOCATIONS, files_per_batch)
    )
    snapshot = _person_table(out)
    quarantine = BatchTable(out, "quarantine", stream.drop("code").schema, YEAR)
    _pin_bucket_layout(out, {"key_buckets": key_buckets})
    snapshot.recover()

    def merge_allocations(df: DataFrame) -> None:
        per_person = df.groupBy(
            YEAR, F.pmod(F.hash(KEY), F.lit(key_buckets)).alias("bucket"), KEY
        )
        updates_df = checkpoint(
            per_person.agg(
                F.collect_set("code").alias("new"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )
        partition_dirs = snapshot.folders_of(updates_df)
        merged_df = updates_df.join(
            snapshot.read(partition_dirs), [*snapshot.levels, KEY], "full"
        ).withColumns(
            {
                "codes": benefits.merge_codes("codes", "new"),
                "last_loaded_at": F.greatest("last_loaded_at", "loaded_at"),
            }
        )
        snapshot.rewrite(
            partition_dirs, benefits.with_benefit_columns(merged_df, catalog)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_key = F.col(KEY) != ""
        run_concurrently(
            spark,
            partial(
                merge_allocations, batch_df.filter(has_key & (F.col("code") != ""))
            ),
            partial(quarantine.add, batch_df.filter(~has_key), batch_id),
        )

    run_stream(stream, out, upsert_batch, follow)
    return read_person_benefits(spark, out.root)


def read_person_benefits(
    spark: SparkSession, output_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the table maintained by `stream_allocation_upsert` without running the stream."""
    partition_dirs = None if years is None else [f"{YEAR}={year}" for year in years]
    current_df = _person_table(OutputFolder(spark, output_dir)).read(partition_dirs)
    return current_df.select(YEAR, KEY, *CODE_LISTS, "tipo_beneficio", "last_loaded_at")


def _person_table(out: OutputFolder) -> SnapshotTable:
    return SnapshotTable(
        out, "person_benefits", StructType.fromDDL(_PERSONS_SCHEMA), (YEAR, "bucket")
    )


def _pin_bucket_layout(out: OutputFolder, layout: dict) -> None:
    """Save the bucket layout on the first run and raise if a later run uses a different one.

    With a different bucket count, the upsert would miss existing persons and insert duplicates.
    """
    if not out.has("layout.json"):
        out.write_document("layout.json", layout)
    elif (
        stored_layout := json.loads(read_text(out.spark, out.path("layout.json")))
    ) != layout:
        raise LayerIntegrityError(f"{out.root} was begun with {stored_layout}")


def _filter_new_files(batch_df: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Deduplicate by `file_id` and drop already processed files. The deduplication shuffle runs only if an ID repeats."""
    id_counts = (
        batch_df.select("file_id")
        .union(processed_files.select("file_id"))
        .groupBy("file_id")
        .count()
    )
    if id_counts.filter(F.col("count") > 1).isEmpty():
        return repartition_small_scan(batch_df)
    return batch_df.dropDuplicates(["file_id"]).join(processed_files, "file_id", "anti")
