"""Shared helpers for corpus operators: deterministic row ids, derived columns and training samples."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.llm.words import iter_slices
from aidlens.operators.counting import broadcast_if_small, repeat_rows, repeated_keys
from aidlens.sources.workspace import checkpoint, checkpoint_counted


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_text_fields(
    df: DataFrame,
    schema: str,
    compute_fields: Callable[[pa.Array], list],
    text_col: str = "text",
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fields` to batches of `text_col`, without a shuffle.

    Existing columns with the same names are replaced. Only the text is sent to Python, with nulls as empty strings.
    """
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def compute_fields_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield pa.StructArray.from_arrays(
                    compute_fields(texts[batch_slice]), output_schema.names
                )

    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(compute_fields_udf(sanitise_text(text_col))))
    )


def with_row_ids(documents: DataFrame, content_col: str = "text") -> DataFrame:
    """Nest each row in a `row` struct and add a unique 16-byte `row_id` and a `copy` index among duplicate rows.

    Both depend only on the row's values, so they are stable across partitionings and retries, even when `doc_id` is
    null or duplicated. Nesting avoids collisions between the caller's column names and an operator's own. Only
    duplicate rows are shuffled, unless there are too many to broadcast their hashes.
    """
    row_json = F.to_json(
        F.col("row").withField(content_col, F.md5(F.col("row")[content_col])),
        {"timeZone": "UTC"},
    )
    hashed_df = documents.select(F.struct("*").alias("row")).select(
        F.unhex(F.md5(row_json)).alias("row_id"), "row"
    )
    first_copy = F.lit(0).cast("long")
    duplicate_keys, n_duplicate_keys = checkpoint_counted(
        repeated_keys(hashed_df, ["row_id"])
    )
    if not n_duplicate_keys:
        return hashed_df.withColumn("copy", first_copy)

    with_counts_df = hashed_df.join(
        broadcast_if_small(duplicate_keys, n_duplicate_keys), "row_id", "left"
    )
    unique_df = with_counts_df.filter(F.col("copies").isNull()).select(
        "row_id", "row", first_copy.alias("copy")
    )
    duplicates_df = repeat_rows(
        with_counts_df.filter(F.col("copies").isNotNull()).dropDuplicates(["row_id"])
    )
    copy_row_id = F.unhex(F.md5(F.concat_ws(":", F.hex("row_id"), "copy")))
    return unique_df.unionByName(duplicates_df.withColumn("row_id", copy_row_id))


def sample_by_hash(
    df: DataFrame, hash_col: Column, n_rows: Column | int, sample_size: int
) -> DataFrame:
    """Return the first `sample_size` rows, ranked by the 64-bit `hash_col` scaled to the range [0, `n_rows`).

    Rows ranked well past the cutoff are filtered out first, as each task would otherwise send its own top `sample_size`.
    """
    approx_rank = F.shiftrightunsigned(hash_col, 11) / 2.0**53 * n_rows
    return (
        df.filter(approx_rank <= 2 * sample_size + 100)
        .orderBy(approx_rank, hash_col)
        .limit(sample_size)
    )


def collect_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, balanced: bool = False
) -> pa.Table:
    """Collect a reproducible random sample of distinct (`text`, `label`) pairs to the driver for model fitting.

    The sample has at most `max_rows` whole texts totalling at most `max_bytes`. Texts that exceed the remaining budget
    are skipped. With `balanced`, each label gets roughly the same number of rows. Null and empty texts are excluded.
    """
    valid_df = examples.select(sanitise_text().alias("text"), "label").filter(
        "text != '' and label is not null"
    )
    keyed_df = valid_df.withColumn("key", F.xxhash64("text", "label"))
    stratum = F.col("label") if balanced else F.lit("")
    text_sizes = checkpoint(
        keyed_df.select(
            "key", stratum.alias("stratum"), F.octet_length("text").alias("size")
        ).distinct()
    )
    with_counts_df = text_sizes.join(
        broadcast_if_small(*checkpoint_counted(text_sizes.groupBy("stratum").count())),
        "stratum",
    )
    candidates = sample_by_hash(with_counts_df, F.col("key"), F.col("count"), max_rows)

    selected_keys, remaining_bytes = [], max_bytes
    for key, size in candidates.select("key", "size").collect():
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample = keyed_df.join(F.broadcast(keys_df), "key", "left_semi").distinct()
    return sample.toArrow().sort_by("key").select(["text", "label"])
