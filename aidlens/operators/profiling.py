"""Descriptive statistics for the labelled cases.

Most are derived from `outcome_counts`, which aggregates the cases into a frequency table in a single scan.
Exact statistics can then be computed without rescanning the source rows.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import NO_CATEGORY, OUTCOME, RARE_PERCENT
from aidlens.functions.expressions import (
    first_match,
    join_sorted,
    alias_columns,
    percent,
    make_struct,
    sum_where,
)
from aidlens.functions.text import number_to_label
from aidlens.operators.ordering import quantile, running_totals
from aidlens.sources.tables import create_literal_df

QUARTILES = {"q1": Fraction(1, 4), "median_value": Fraction(1, 2), "q3": Fraction(3, 4)}
IQR_MULTIPLIER = 1.5
GRADE_EDGES = (0, 400, 450, 500, 550, 600, 650, 700, 750, 1000)


def outcome_counts(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count all cases (`n`) and those with outcome 1 (`n_1`) per `column_name` and `value`, including nulls."""
    unpivoted = cases.withColumn("outcome", F.col(OUTCOME)).unpivot(
        "outcome", list(columns), "column_name", "value"
    )
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.count_if(F.col("outcome") == 1).alias("n_1")
    )


def profile_columns(
    cases: DataFrame,
    counts: DataFrame,
    columns: Sequence[str],
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Return each column's data type and row, null and distinct counts, plus observed values if `categorical`."""
    column = F.col("column_name")
    value = F.col("value")
    dtypes = dict(cases.dtypes)
    return (
        _with_placeholders(counts, columns)
        .groupBy(
            column,
            first_match((column == name, dtypes[name]) for name in columns).alias(
                "data_type"
            ),
        )
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            join_sorted(
                F.collect_list(F.when(column.isin(list(categorical)), value))
            ).alias("observed_values"),
        )
        .withColumn(
            "observed_values",
            F.when(column.isin(list(categorical)), F.col("observed_values")),
        )
    )


def cumulative_distributions(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute cumulative counts over each column's sorted values, for `outcome` 'all', '0' and '1'."""
    n, n_1 = F.col("n"), F.col("n_1")
    outcome_structs = F.array(
        make_struct(outcome="all", n=n),
        make_struct(outcome="0", n=n - n_1),
        make_struct(outcome="1", n=n_1),
    )
    per_outcome = (
        _with_placeholders(counts.filter(F.col("value").isNotNull()), columns)
        .select("column_name", F.col("value").cast("double"), F.inline(outcome_structs))
        .filter((n > 0) | F.col("value").isNull())
        .withColumn("mass", n * F.col("value"))
    )
    return running_totals(
        per_outcome, ["column_name", "outcome"], "value", ["n", "mass"]
    )


def describe(distribution: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per column and outcome."""
    n = F.sum("n")
    sum_of_squares = F.sum(
        F.col("n") * (F.col("value") - F.try_divide("mass_total", "n_total")) ** 2
    )
    return distribution.groupBy("column_name", "outcome").agg(
        n.alias("n"),
        F.try_divide(F.sum("mass"), n).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_value"),
        F.min("value").alias("min_value"),
        *_quartiles(),
        F.max("value").alias("max_value"),
    )


def separation(summary_stats: DataFrame) -> DataFrame:
    """Compute Cohen's d between the outcomes for each column in the `describe` output; 0 where undefined."""

    def get_stat(outcome: int, statistic: str) -> Column:
        return F.max(F.when(F.col("outcome") == str(outcome), F.col(statistic)))

    sum_of_squares = sum(
        (get_stat(outcome, "n") - 1) * get_stat(outcome, "std_value") ** 2
        for outcome in (0, 1)
    )
    pooled_variance = F.try_divide(
        sum_of_squares, get_stat(0, "n") + get_stat(1, "n") - 2
    )
    cohens_d = F.try_divide(
        get_stat(1, "mean_value") - get_stat(0, "mean_value"), F.sqrt(pooled_variance)
    )
    return summary_stats.groupBy("column_name").agg(
        *[get_stat(outcome, "n").alias(f"n_{outcome}") for outcome in (0, 1)],
        *[
            get_stat(outcome, "mean_value").alias(f"mean_{outcome}")
            for outcome in (0, 1)
        ],
        F.coalesce(cohens_d, F.lit(0.0)).alias("cohens_d"),
    )


def count_iqr_outliers(distribution: DataFrame) -> DataFrame:
    """Return the IQR fences and outlier count for each column that has non-null values."""
    n_outliers = sum_where(
        ~F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    )
    return (
        _with_fences(distribution.filter(F.col("outcome") == "all"))
        .groupBy("column_name", "lower_fence", "upper_fence")
        .agg(
            n_outliers.alias("n_outliers"),
            percent(n_outliers, F.sum("n")).alias("outlier_pct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def box_plot_stats(distribution: DataFrame, column: str) -> DataFrame:
    """Compute the quartiles and whiskers of one column for each observed outcome."""
    value = F.col("value")
    min_inlier = F.min(F.when(value >= F.col("lower_fence"), value))
    max_inlier = F.max(F.when(value <= F.col("upper_fence"), value))
    return (
        _with_fences(
            distribution.filter(
                (F.col("column_name") == column) & (F.col("outcome") != "all")
            )
        )
        .groupBy("outcome", *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.least(min_inlier, "q1").alias("whisker_low"),
            F.greatest(max_inlier, "q3").alias("whisker_high"),
        )
        .select(
            F.col("outcome").cast("int").alias(OUTCOME),
            "n",
            "whisker_low",
            *QUARTILES,
            "whisker_high",
        )
    )


def categories(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's case count, share, benefit rate and rarity flag; the null category has no rate."""
    counts = counts.filter(F.col("column_name").isin(*columns))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("n_total"))
    value = F.col("value")
    return counts.join(totals, "column_name").select(
        "column_name",
        F.coalesce(number_to_label(value), F.lit(NO_CATEGORY)).alias("category"),
        F.col("n").alias("n_cases"),
        percent("n", "n_total").alias("share_pct"),
        F.when(value.isNotNull(), percent("n_1", "n")).alias("benefit_rate_pct"),
        (100 * F.col("n") < RARE_PERCENT * F.col("n_total")).alias("is_rare"),
    )


def benefit_rates_by_group(
    counts: DataFrame, column: str, group_name: str, group_expr: Column
) -> DataFrame:
    """Return the case count and benefit rate per non-null `group_expr`, an expression on the column's `value`."""
    grouped = (
        counts.filter(F.col("column_name") == column)
        .withColumn(group_name, group_expr)
        .filter(F.col(group_name).isNotNull())
    )
    return grouped.groupBy(group_name).agg(
        F.sum("n").alias("n_cases"),
        percent(F.sum("n_1"), F.sum("n")).alias("benefit_rate_pct"),
    )


def grade_range(grade: Column) -> Column:
    """Return the grade's bin label, or null if out of range. Bins include the lower edge and exclude the upper."""
    inner_labels = [f"{low}-{high - 1}" for low, high in pairwise(GRADE_EDGES[1:-1])]
    labels = [f"<{GRADE_EDGES[1]}", *inner_labels, f"{GRADE_EDGES[-2]}+"]
    return first_match(
        ((grade >= low) & (grade < high), label)
        for (low, high), label in zip(pairwise(GRADE_EDGES), labels)
    )


def histograms(
    counts: DataFrame, n_bins: Mapping[str, int], upper_limits: Mapping[str, float]
) -> DataFrame:
    """Count cases in equal-width bins from each column's min to its max inclusive, keeping empty bins.

    Values above a column's entry in `upper_limits` are excluded to trim long tails.
    """
    column = F.col("column_name")
    value = F.col("value").cast("double")
    in_range = first_match(
        [(column == name, value <= limit) for name, limit in upper_limits.items()],
        value.isNotNull(),
    )
    filtered = counts.filter(column.isin(*n_bins) & in_range)
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bin_specs = filtered.groupBy(column).agg(
        (F.min(value) - margin).alias("start"),
        (F.max(value) - F.min(value) + 2 * margin).alias("span"),
        F.max(
            first_match((column == name, bins) for name, bins in n_bins.items())
        ).alias("bins"),
    )
    start = F.col("start")
    span = F.col("span")
    bins = F.col("bins")
    bin_no = F.col("bin_no")
    # Multiply before dividing so rounding error cannot move an integer on a bin edge into the wrong bin.
    bin_index = F.least(F.floor((value - start) * bins / span), bins - 1).cast("int")
    binned = filtered.join(bin_specs, "column_name").select(
        *bin_specs.columns, bin_index.alias("bin_no"), "n"
    )
    empty_bins = bin_specs.select(
        "*",
        F.explode(F.sequence(F.lit(0), bins - 1)).alias("bin_no"),
        F.lit(0).alias("n"),
    )
    edges = {
        "lower_edge": start + span * bin_no / bins,
        "upper_edge": start + span * (bin_no + 1) / bins,
    }
    return (
        binned.unionByName(empty_bins)
        .groupBy(column, bin_no, *alias_columns(edges))
        .agg(F.sum("n").alias("n_cases"))
    )


def _quartiles() -> list[Column]:
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def _with_fences(distribution: DataFrame) -> DataFrame:
    keys = ["column_name", "outcome"]
    observed = distribution.filter(F.col("n") > 0)
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {
        "lower_fence": F.col("q1") - fence_offset,
        "upper_fence": F.col("q3") + fence_offset,
    }
    return observed.join(
        observed.groupBy(keys).agg(*_quartiles()).withColumns(fences), keys
    )


def _with_placeholders(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter the counts to `columns` and add a zero-count row for each, so columns without data still appear."""
    placeholders = create_literal_df(
        counts.sparkSession,
        [{"column_name": name, "n": 0, "n_1": 0} for name in columns],
    )
    return counts.filter(F.col("column_name").isin(*columns)).unionByName(
        placeholders, allowMissingColumns=True
    )
