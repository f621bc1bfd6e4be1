"""Measure feature drift from a baseline distribution with the population stability index (PSI).

All features and segments are processed together. The input is always a frequency table with the columns
`feature`, `value`, `n_baseline` and `n_current`, so the source rows are scanned only once.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import CONTINUOUS, MISSING, MODEL_VARIABLES, YEAR
from aidlens.functions.expressions import flag, make_struct, sum_where
from aidlens.functions.text import number_to_label
from aidlens.operators.ordering import quantile, running_totals
from aidlens.operators.status import HIGH_DRIFT, classify_status
from aidlens.sources.tables import create_literal_df
from aidlens.sources.workspace import checkpoint

WATCH_FROM, HIGH_FROM = 0.10, 0.25
N_BINS = 10
# A numeric feature with fewer distinct quantiles than this gets one bin per value.
MIN_EDGES = 3
# Lower bound on bin shares, to avoid log(0) for empty bins.
MIN_SHARE = 1e-6

SIDES = ("baseline", "current")


def drift_status(psi: Column) -> Column:
    """Classify PSI as 'stable', 'watch' or 'high_drift', or 'unknown' if it is null."""
    return classify_status(psi, WATCH_FROM, HIGH_FROM, HIGH_DRIFT)


def count_feature_values(
    df: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count cases (`n`) per model `feature` and `value`, weighting each row by `weight`."""
    weighted_df = df.withColumn("n", F.lit(weight))
    unpivoted_df = weighted_df.unpivot(
        [*by, "n"], list(MODEL_VARIABLES), "feature", "value"
    )
    return unpivoted_df.groupBy(*by, "feature", "value").agg(F.sum("n").alias("n"))


def compare_subset_counts(
    cases_df: DataFrame,
    is_baseline: Column,
    is_current: Column,
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Build a per-segment frequency table comparing two subsets of cases, weighting each row by `weight`."""
    count_cols = {
        "n_baseline": flag(is_baseline) * weight,
        "n_current": flag(is_current) * weight,
    }
    return (
        cases_df.filter(is_baseline | is_current)
        .withColumns(count_cols)
        .unpivot([*by, *count_cols], list(MODEL_VARIABLES), "feature", "value")
        .groupBy(*by, "feature", "value")
        .agg(*_sum_side_counts())
    )


def compare_year_counts(
    cases_df: DataFrame,
    baseline_year: int,
    current_year: int,
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Build a per-segment frequency table comparing two years of cases."""
    return compare_subset_counts(
        cases_df, F.col(YEAR) == baseline_year, F.col(YEAR) == current_year, by, weight
    )


def compare_feature_counts(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a per-segment frequency table comparing two `count_feature_values` results."""
    keys = [*by, "feature", "value"]
    combined_df = baseline_df.selectExpr(
        *keys, "n as n_baseline", "0 as n_current"
    ).unionByName(current_df.selectExpr(*keys, "0 as n_baseline", "n as n_current"))
    return combined_df.groupBy(keys).agg(*_sum_side_counts())


def compare_consecutive_year_counts(counts_df: DataFrame) -> DataFrame:
    """Build a year-over-year frequency table from yearly `count_feature_values` output."""
    year, n = F.col(YEAR), F.col("n")
    zero = F.lit(0).cast("bigint")
    side_structs = F.array(
        make_struct(anio=year, n_baseline=zero, n_current=n),
        make_struct(anio=year + 1, n_baseline=n, n_current=zero),
    )
    exploded_df = counts_df.select("feature", "value", F.inline(side_structs))
    return exploded_df.groupBy(YEAR, "feature", "value").agg(*_sum_side_counts())


def compute_psi(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute PSI per segment and feature.

    Each row has `feature_type`, `psi`, `status`, and the baseline and current row counts and null rates.
    PSI is null if either side has no values to compare.
    """
    keys = [*by, "feature"]
    if not by:
        defaults = [
            {"feature": name, "n_baseline": 0, "n_current": 0}
            for name in MODEL_VARIABLES
        ]
        counts_df = counts_df.unionByName(
            create_literal_df(counts_df.sparkSession, defaults),
            allowMissingColumns=True,
        )

    # A bin that is empty on both sides has no row. Its log ratio is 0, but it still adds MIN_SHARE to the share totals.
    log_ratio = F.log(F.col("current_share") / F.col("baseline_share"))
    n_empty = F.coalesce(F.max(_n_bins()) - F.count("baseline_share"), F.lit(0))
    baseline_mean, current_mean = (
        F.sum(F.col(f"{side}_share") * log_ratio)
        / (F.sum(f"{side}_share") + n_empty * MIN_SHARE)
        for side in SIDES
    )
    psi_df = (
        _compute_nonempty_bins(counts_df, keys)
        .groupBy(keys)
        .agg(
            # Normalising the shares shifts every log ratio by the same constant, which cancels in this difference.
            F.abs(current_mean - baseline_mean).alias("psi"),
            *[_null_rate(side).alias(f"{side}_missing_rate") for side in SIDES],
            *_sum_side_counts(),
        )
    )
    return psi_df.select(
        *keys,
        F.when(_is_numeric(), "numeric").otherwise("categorical").alias("feature_type"),
        "psi",
        drift_status(F.col("psi")).alias("status"),
        *[f"{side}_missing_rate" for side in SIDES],
        *[f"n_{side}" for side in SIDES],
    )


def compute_psi_terms(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the counts, shares and PSI contribution of each bin, including empty bins."""
    keys = [*by, "feature"]
    cuts = F.col("cuts")
    nonempty_df = checkpoint(
        _compute_nonempty_bins(counts_df, keys).filter(F.isnotnull("baseline_share"))
    )
    spine_df = (
        nonempty_df.select(*keys, cuts)
        .distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(1), _n_bins())))
    )
    bins_df = (
        nonempty_df.unionByName(spine_df, allowMissingColumns=True)
        .fillna(
            {
                "n_baseline": 0,
                "n_current": 0,
                "baseline_share": MIN_SHARE,
                "current_share": MIN_SHARE,
            }
        )
        .groupBy(*keys, cuts, "bin")
        .agg(
            *_sum_side_counts(),
            *[F.max(f"{side}_share").alias(f"{side}_share") for side in SIDES],
        )
    )
    totals_df = bins_df.groupBy(keys).agg(
        *[F.sum(f"{side}_share").alias(f"{side}_sum") for side in SIDES]
    )
    baseline_share, current_share = (
        F.col(f"{side}_share") / F.col(f"{side}_sum") for side in SIDES
    )
    return bins_df.join(totals_df, keys).select(
        *keys,
        F.coalesce(number_to_label(F.col("bin")), F.lit(MISSING)).alias("bin_name"),
        F.try_element_at(
            cuts, F.when(cuts.isNotNull(), F.col("bin")).cast("int")
        ).alias("upper_edge"),
        "n_baseline",
        "n_current",
        baseline_share.alias("baseline_share"),
        current_share.alias("current_share"),
        (
            (current_share - baseline_share) * F.log(current_share / baseline_share)
        ).alias("psi_term"),
    )


def _is_numeric() -> Column:
    return F.col("feature").isin(*CONTINUOUS)


def _n_bins() -> Column:
    """Return the number of bins defined by `cuts`, or null for a feature with one bin per value."""
    return F.array_size("cuts") + 1


def _null_rate(side: str) -> Column:
    return F.try_divide(sum_where(F.isnull("bin"), f"n_{side}"), F.sum(f"n_{side}"))


def _sum_side_counts() -> list[Column]:
    return [F.sum(f"n_{side}").alias(f"n_{side}") for side in SIDES]


def _compute_nonempty_bins(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each non-empty `bin` with its feature's interior `cuts`, its counts and its shares floored at `MIN_SHARE`.

    Numeric features use right-closed bins between the distinct baseline deciles, numbered from 1, with the first
    and last unbounded. Other features get one bin per value. Null values go into a null bin. Shares are null for
    bins excluded from the PSI: a numeric feature's null bin, and all bins of a feature with no values on one side.
    """
    value, cuts = F.col("value"), F.col("cuts")
    is_compared = value.isNotNull() | ~_is_numeric()
    decile_weight = F.when(_is_numeric() & is_compared, F.col("n_baseline")).otherwise(
        0
    )
    counts_df = counts_df.withColumns(
        {"value": value.cast("double"), "n": decile_weight, "compared": is_compared}
    )
    cumulative_df = running_totals(counts_df, keys, "value", ["n"])

    deciles = F.array(*[quantile(Fraction(step, N_BINS)) for step in range(N_BINS + 1)])
    totals = [
        sum_where(F.col("compared"), f"n_{side}").alias(f"{side}_total")
        for side in SIDES
    ]
    bin_specs_df = (
        cumulative_df.groupBy(keys)
        .agg(F.array_distinct(deciles).alias("edges"), *totals)
        .withColumn(
            "cuts",
            F.when(
                F.size("edges") >= MIN_EDGES, F.slice("edges", 2, F.size("edges") - 2)
            ),
        )
        .drop("edges")
    )
    quantile_bin = F.size(F.filter(cuts, lambda cut: cut < value)) + 1
    bin_id = F.when(cuts.isNull() | value.isNull(), value).otherwise(quantile_bin)
    has_shares = F.expr(
        "compared and n_baseline + n_current > 0 and baseline_total > 0 and current_total > 0"
    )
    shares = {
        f"{side}_share": F.when(
            has_shares,
            F.greatest(F.try_divide(f"n_{side}", f"{side}_total"), F.lit(MIN_SHARE)),
        )
        for side in SIDES
    }
    binned_df = cumulative_df.join(bin_specs_df, keys).withColumn("bin", bin_id)
    return (
        binned_df.groupBy(*bin_specs_df.columns, "bin", "compared")
        .agg(*_sum_side_counts())
        .withColumns(shares)
    )
