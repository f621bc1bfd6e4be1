"""Salted joins for arbitrarily skewed keys, such as a large duplicate group or a frequently revisited page.

Adaptive query execution (AQE) splits a partition only when it reaches hundreds of megabytes and feeds a join directly,
and it cannot tell that a join will widen narrow rows. When row counts per key are already known, salting avoids both
limitations.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.operators.counting import BROADCAST_KEYS
from aidlens.sources.workspace import checkpoint_counted

ROWS_PER_SALT = 4096


class HotKeys:
    """Join key values, including null, whose row count (column `n_rows` of `counts`) exceeds `ROWS_PER_SALT`.

    Only the hashes of the top `BROADCAST_KEYS` keys are stored and broadcast. Any other key accounts for less than
    1 / `BROADCAST_KEYS` of all rows and is joined without salting.
    """

    def __init__(self, counts: DataFrame, join_keys: Sequence[str], n_rows: str):
        self._keys = list(join_keys)
        n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_key_groups = counts.filter(F.col(n_rows) > ROWS_PER_SALT).groupBy(
            F.xxhash64(*join_keys).alias("digest")
        )
        top_keys = (
            hot_key_groups.agg(F.sum(n_rows).alias("n"))
            .orderBy(F.desc("n"), "digest")
            .limit(BROADCAST_KEYS)
        )
        n_salts = F.least(
            F.ceil(F.col("n") / ROWS_PER_SALT), F.lit(n_partitions)
        ).alias("n_salts")
        self._salts, self._n_hot = checkpoint_counted(
            top_keys.select("digest", n_salts)
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, left semi or left anti join. Key types must match those in `counts`.

        Hot-key rows in `skewed_df` are salted by source partition ID, which also spreads out identical rows. The
        matching row in `lookup_df` is replicated for every salt.
        """
        if not self._n_hot:
            return skewed_df.join(lookup_df, self._keys, how)
        # Make the name longer than any existing column name to avoid a collision.
        salt_col = "salt".ljust(
            1 + max(map(len, [*skewed_df.columns, *lookup_df.columns])), "_"
        )

        def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
            salt_counts = F.broadcast(
                self._salts.select(F.struct("digest", "n_salts").alias(salt_col))
            )
            joined_df = df.join(
                salt_counts,
                F.xxhash64(*self._keys) == F.col(salt_col)["digest"],
                "left",
            )
            return joined_df.withColumn(
                salt_col, salt_fn(F.coalesce(F.col(salt_col)["n_salts"], F.lit(1)))
            )

        salted_df = add_salt(
            skewed_df, lambda n_salts: F.spark_partition_id() % n_salts
        )
        replicated_df = add_salt(
            lookup_df, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, salt_col], how).drop(
            salt_col
        )
