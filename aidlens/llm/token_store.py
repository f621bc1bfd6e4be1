"""Storage for a tokenised corpus as wavelet-matrix shards that can be read, counted and searched in place.

A store is a directory with the shard files in `shards` and a Parquet table `manifest` that lists them in corpus
order. Each task attempt writes uniquely named files, and only files from successful attempts enter the manifest, so
executor loss or speculative execution can leave orphaned files but cannot corrupt the store. Tasks access the
directory through `pyarrow.fs`, so it must be a shared mount or a URI that PyArrow supports.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.errors import JobError
from aidlens.llm.ragged import Ragged
from aidlens.llm.rows import with_row_ids, sanitise_text
from aidlens.llm.tokens import EncodingConfig
from aidlens.llm.wavelet import WaveletMatrix, write_shard
from aidlens.llm.words import iter_slices
from aidlens.operators.ordering import running_totals
from aidlens.sources.filesystem import exists, resolve_uri

TOKENS_PER_SHARD = 8 << 20
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint, first_doc_id bigint, last_doc_id bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, write the ids in ascending `doc_id` order and return the manifest.

    A null or empty text is stored as just `end_id`. Duplicate rows are preserved; ties on `doc_id` are broken by a
    hash of the text, and null ids sort last. A shard is closed after the document that brings it to
    `tokens_per_shard`, so documents are never split, regardless of length. Empty input gives a store with no shards.
    Other columns are ignored. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise JobError(f"there is a token store at {path} already")
    encoding = EncodingConfig(spark, end_id, tokenizer_path)
    shards_uri = resolve_uri(spark, f"{path}/shards")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        for shard_no, (doc_ids, tokens) in enumerate(
            _split_into_shards(encoding.encode(batches), tokens_per_shard)
        ):
            name = f"{partition_id:07}-{shard_no:03}-{uuid.uuid4().hex}.wavelet"
            with fs.open_output_stream(f"{root}/{name}") as file:
                write_shard(file, doc_ids, tokens)
            entry = [
                [name],
                [partition_id << 24 | shard_no],
                tokens.offsets[-1:],
                [len(tokens)],
                doc_ids[:1],
                doc_ids[-1:],
            ]
            yield pa.record_batch(entry, columns)

    columns = StructType.fromDDL(_MANIFEST_SCHEMA).names
    texts = with_row_ids(documents.select("doc_id", "text")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        sanitise_text("row.text").alias("text"),
        "row_id",
    )
    sort_cols = [F.asc_nulls_last("doc_id"), "row_id"]
    partitioned = texts.repartitionByRange(*sort_cols)
    entries = (
        partitioned.sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    # At this point `start` is only a sort key for the shards, not yet a token offset.
    with_totals = running_totals(entries, [], "start", ["n_tokens"])
    manifest = with_totals.withColumn(
        "start", F.col("n_tokens_running") - F.col("n_tokens")
    ).select(*columns)
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard: its `file`, corpus offset `start`, token and document counts, and `doc_id` range."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""

    def decode_shard(shard: WaveletMatrix, start: int) -> Iterator[list]:
        tokens = shard.documents()
        ids = tokens.with_values(tokens.values.astype("<u4")).to_bytes()
        starts = start + tokens.offsets[:-1]
        lengths = tokens.lengths
        for row_slice in iter_slices(ids):
            yield [
                shard.doc_ids[row_slice],
                starts[row_slice],
                lengths[row_slice],
                ids[row_slice],
            ]

    return _map_shards(
        spark,
        path,
        decode_shard,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def lookup_tokens(
    spark: SparkSession, path: str, positions: Sequence[int]
) -> DataFrame:
    """Return the `token_id` at each distinct corpus `position`, skipping positions that are out of range."""
    unique_positions = np.unique(np.asarray(positions, np.int64))

    def lookup_in_shard(shard: WaveletMatrix, start: int) -> Iterator[list]:
        shard_positions = unique_positions[
            (unique_positions >= start) & (unique_positions < start + shard.n_tokens)
        ]
        yield [shard_positions, shard.access(shard_positions - start).astype(np.int64)]

    return _map_shards(spark, path, lookup_in_shard, "position bigint, token_id bigint")


def count_tokens(spark: SparkSession, path: str, token_ids: Sequence[int]) -> DataFrame:
    """Count the occurrences (`n`) of each given `token_id` in the store, using only rank queries."""
    unique_ids = np.unique(np.asarray(token_ids, np.int64))

    def count_in_shard(shard: WaveletMatrix, _: int) -> Iterator[list]:
        yield [
            unique_ids,
            np.array([shard.count(token_id) for token_id in unique_ids], np.int64),
        ]

    return (
        _map_shards(spark, path, count_in_shard, "token_id bigint, n bigint")
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
    )


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Return the corpus `position`, `doc_id` and in-document `offset` of every occurrence of a token."""

    def find_in_shard(shard: WaveletMatrix, start: int) -> Iterator[list]:
        positions = shard.occurrences(token_id)
        doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
        yield [
            start + positions,
            shard.doc_ids.take(doc_indices),
            positions - shard.doc_offsets[doc_indices],
        ]

    return _map_shards(
        spark, path, find_in_shard, "position bigint, doc_id bigint, offset bigint"
    )


def _split_into_shards(
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]], shard_size: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    doc_ids, chunks, remaining = [], [], shard_size
    for batch, tokens in encoded:
        start = 0
        while start < len(tokens):
            end = min(
                int(np.searchsorted(tokens.offsets, tokens.offsets[start] + remaining)),
                len(tokens),
            )
            doc_ids += batch["doc_id"][start:end].to_pylist()
            chunks.append(tokens.take(np.arange(start, end)))
            start = end
            remaining = remaining - len(chunks[-1].values)
            if remaining <= 0:
                yield pa.array(doc_ids, pa.int64()), Ragged.stack(chunks)
                doc_ids, chunks, remaining = [], [], shard_size
    if chunks:
        yield pa.array(doc_ids, pa.int64()), Ragged.stack(chunks)


def _map_shards(
    spark: SparkSession,
    path: str,
    shard_fn: Callable[[WaveletMatrix, int], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Call `shard_fn` with each open shard and its corpus offset, and return the yielded columns as a DataFrame."""
    shards_uri = resolve_uri(spark, f"{path}/shards")
    column_names = StructType.fromDDL(schema).names

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                for columns in shard_fn(WaveletMatrix(file), entry["start"]):
                    yield pa.record_batch(columns, column_names)

    manifest = read_manifest(spark, path).select("file", "start")
    # Each row represents a whole shard, so set the partition count to stop Spark from sizing tasks by bytes.
    return manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).mapInArrow(scan_partition, schema)
