"""Running totals and exact quantiles over groups that may be too large for one task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import SEED
from aidlens.sources.workspace import checkpoint_counted, collect_bounded

ROWS_PER_BUCKET = 500_000
# Bucket boundaries are sampled and copied to every task, so their number is capped. Past the cap, buckets get larger.
MAX_BUCKETS = 50_000
SAMPLES_PER_BUCKET = 20


def running_totals(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    descending: bool = False,
    rows_per_slice: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add `<weight>_running`, the cumulative sum ordered by `value`, and `<weight>_total`, the group total.

    `counts` must have one row per group (with non-null keys) and distinct numeric value; nulls sort lowest. It is
    checkpointed and counted. If it exceeds `rows_per_slice`, it is range-partitioned into buckets of roughly equal
    size. Each bucket's running sum is computed independently, then offset by the totals of the preceding buckets.
    """
    counts, n_rows = checkpoint_counted(counts)
    sort_order = F.desc if descending else F.asc
    if n_rows <= rows_per_slice:
        return _with_window_sums(counts, by, sort_order(value), weights)

    bucket_keys = [*by, "_slice"]
    bucketed = _with_range_buckets(
        counts, value, n_rows, min(math.ceil(8 * n_rows / rows_per_slice), MAX_BUCKETS)
    )
    bucket_sums = bucketed.groupBy(bucket_keys).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offsets = _with_window_sums(bucket_sums, by, sort_order("_slice"), weights).select(
        *bucket_keys,
        *[
            (F.col(f"{weight}_running") - F.col(weight)).alias(f"{weight}_running")
            for weight in weights
        ],
        *[f"{weight}_total" for weight in weights],
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(sort_order(value))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{weight}_running": F.col(f"{weight}_running")
        + F.sum(weight).over(running_window)
        for weight in weights
    }
    return bucketed.join(offsets, bucket_keys).withColumns(running_sums).drop("_slice")


def value_at(position: str, value: str = "value", weight: str = "n") -> Column:
    """Return an aggregate for the value at a zero-based `position`, given as a SQL expression.

    Requires ascending running totals.
    """
    return F.expr(
        f"min(if({weight} > 0 and {weight}_running > {position}, cast({value} as double), null))"
    )


def quantile(p: Fraction, value: str = "value", weight: str = "n") -> Column:
    """Return an aggregate for the exact, linearly interpolated p-quantile. Requires ascending running totals.

    The position p * (n - 1) uses integer arithmetic, so a quantile that falls on an observed value equals it exactly.
    """
    scaled_position = f"({weight}_total - 1) * {p.numerator}"
    lower = value_at(f"{scaled_position} div {p.denominator}", value, weight)
    upper = value_at(
        f"({scaled_position} + {p.denominator - 1}) div {p.denominator}", value, weight
    )
    return (
        lower
        + (upper - lower)
        * F.expr(f"max({scaled_position} % {p.denominator})")
        / p.denominator
    )


def _with_window_sums(
    df: DataFrame, by: Sequence[str], order: Column, weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(weight).over(running_window).alias(f"{weight}_running")
            for weight in weights
        ],
        *[
            F.sum(weight).over(total_window).alias(f"{weight}_total")
            for weight in weights
        ],
    )


def _with_range_buckets(
    counts: DataFrame, value: str, n_rows: int, n_buckets: int
) -> DataFrame:
    """Add `_slice`, a bucket index that is non-decreasing in `value`. The sampled boundaries only affect load balance."""
    with_sort_key = counts.withColumn(
        "_number", F.coalesce(F.col(value).cast("double"), F.lit(-math.inf))
    )
    sample_size = n_buckets * SAMPLES_PER_BUCKET
    sample = with_sort_key.select("_number").sample(
        fraction=min(1.0, sample_size / n_rows), seed=SEED
    )
    sampled_values = sorted(
        number
        for (number,) in collect_bounded(sample, 3 * sample_size, "sampled values")
    )
    splits = sorted({-math.inf, 0.0, *sampled_values[::SAMPLES_PER_BUCKET], math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_bucket"
    ).transform(with_sort_key)
    return bucketed.select(
        *counts.columns, F.col("_bucket").cast("int").alias("_slice")
    )
