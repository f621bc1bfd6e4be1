"""Checksums and fingerprints that trace a model to its exact source files and rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.operators.counting import with_key_counts
from aidlens.sources.workspace import checkpoint


def file_checksums(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `n_bytes`, `sha256` and `copies`, the number of files with the same content."""
    checksum_cols = {
        "n_bytes": F.octet_length("file_bytes").cast("bigint"),
        "sha256": F.sha2("file_bytes", 256),
    }
    return with_key_counts(
        checkpoint(files.withColumns(checksum_cols).drop("file_bytes")), ["sha256"]
    )


def fingerprints(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows` and a content `fingerprint` for each group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), fingerprint(df.columns).alias("fingerprint")
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate digest of the rows, including duplicates, independent of row order and file layout.

    Two independent 64-bit hashes of each row are summed exactly, so duplicate rows do not cancel out.
    """
    hash_sums = [
        F.sum(row_hash(columns, seed).cast("decimal(28, 0)")) for seed in (1, 2)
    ]
    return F.sha2(
        F.concat_ws(":", F.lit(",".join(sorted(columns))), F.count("*"), *hash_sums),
        256,
    )


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit row hash. Spark's `xxhash64` skips nulls, so each value is hashed with a null indicator."""
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in sorted(columns))
    return F.expr(f"xxhash64({seed}, {hash_args})")
