"""Skew-tolerant counting of values and keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.sources.workspace import checkpoint_counted

# Maximum number of keys to broadcast. Any remaining key accounts for at most 1/100,000 of the rows.
BROADCAST_KEYS = 100_000
COPIES_PER_CHUNK = 1024


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (`n`) of each `value` per group and `column_name` in one scan, including nulls.

    Counts are partially aggregated before the shuffle, so later stages process distinct values rather than rows.
    """
    unpivoted = df.unpivot(list(group_by), list(columns), "column_name", "value")
    return unpivoted.groupBy(*group_by, "column_name", "value").agg(
        F.count("*").alias("n")
    )


def broadcast_if_small(lookup_df: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most `n_keys` rows if it is small enough.

    Broadcasting avoids shuffling the other, possibly skewed, side of the join. Larger tables fall back to a
    shuffle join, where adaptive query execution splits the skewed partitions.
    """
    return F.broadcast(lookup_df) if n_keys <= BROADCAST_KEYS else lookup_df


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts as `copies`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def with_key_counts(
    df: DataFrame, keys: list[str], duplicates: tuple[DataFrame, int] | None = None
) -> DataFrame:
    """Add `copies`, the number of rows with the same keys. Rows with a null key get a count of 1.

    A window function would send all rows of a hot key to one task. Instead, hot key counts are broadcast, and the
    remaining rows use a shuffle join only if there are too many duplicate keys to broadcast. Pass `duplicates` to
    reuse a materialised `repeated_keys` result, along with an upper bound on its row count.
    """
    counts, n_duplicate_keys = duplicates or checkpoint_counted(repeated_keys(df, keys))
    if n_duplicate_keys <= BROADCAST_KEYS:
        return df.join(F.broadcast(counts), keys, "left").fillna({"copies": 1})

    # At most `BROADCAST_KEYS` keys can each exceed 1/`BROADCAST_KEYS` of the total, which bounds the broadcast size.
    total_copies = counts.agg(F.sum("copies")).first()[0] or 0
    hot_keys = F.broadcast(
        counts.filter(F.col("copies") > total_copies / BROADCAST_KEYS)
    )
    non_skewed_df = df.join(hot_keys, keys, "left_anti").join(counts, keys, "left")
    return df.join(hot_keys, keys).unionByName(non_skewed_df).fillna({"copies": 1})


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times with a zero-based `copy` index, spreading large expansions across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("copy", F.explode(chunk_starts))
    overflow = chunks.filter(
        (F.col("copies") > COPIES_PER_CHUNK) & (F.col("copy") > 0)
    ).repartition("copies", "copy")
    chunks = df.withColumn("copy", F.lit(0).cast("long")).unionByName(overflow)
    chunk_end = F.least(F.col("copy") + COPIES_PER_CHUNK, F.col("copies")) - 1
    return chunks.withColumn("copy", F.explode(F.sequence("copy", chunk_end))).drop(
        "copies"
    )


def top_n_with_rank(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Spark limits each group to `n` rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top `n` rows per group, like `top_n_with_rank` but without the `rank` column."""
    return top_n_with_rank(df, group_by, order, n).drop("rank")
