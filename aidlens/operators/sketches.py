"""Approximate aggregations using fixed-size sketches: a single scan that shuffles sketches instead of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.domain import KEY, YEAR
from aidlens.functions.text import trim_whitespace

# A theta sketch retains the 2^14 smallest key hashes: exact up to that many keys, then a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of an approximate quantile is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000


def approx_distinct_persons(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows with a key and estimate distinct persons per group and `period` (each year, plus 'all').

    The 'all' estimate merges the yearly sketches to avoid a second scan.
    """
    keys_df = df.select(*by, YEAR, F.nullif(trim_whitespace(KEY), F.lit("")).alias(KEY))
    yearly_sketches = keys_df.groupBy(*by, YEAR).agg(
        F.count(KEY).alias("n_rows"),
        F.theta_sketch_agg(KEY, SKETCH_BITS).alias("sketch"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", F.explode(F.array(F.col(YEAR).cast("string"), F.lit("all")))
    )
    return period_sketches.groupBy(*by, "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "approx_persons"
        ),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles per group, with exact `n`, `min_value` and `max_value`. Drops all-null groups."""
    summary = df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.percentile_approx(
            value_col, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.filter(F.col("n") > 0).select(
        *by, "n", "min_value", *quantile_cols, "max_value"
    )
