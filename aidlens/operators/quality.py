"""Data quality metrics for the raw tables and the layers derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import (
    KEY,
    MISSING,
    MODELLED_PROCESS,
    NUMBER_COLUMNS,
    OUTCOME,
    PREDICTORS,
    RAW_OUTCOME,
    YEAR,
)
from aidlens.functions.expressions import (
    collect_sorted,
    alias_columns,
    percent,
    make_struct,
    sum_where,
)
from aidlens.functions.text import (
    parse_decimal,
    has_canary,
    has_mojibake,
    trim_whitespace,
)
from aidlens.operators.benefits import Catalog, has_multiple_benefits
from aidlens.operators.counting import value_counts
from aidlens.operators.layers import ANALYTIC_COLUMNS

# Allowed values in the analytic layer. Gender 0 (unknown) is valid in source files but not here.
ANALYTIC_DOMAINS = {"quintil_se4": (1, 2, 3, 4, 5), "genero": (1, 2), OUTCOME: (0, 1)}


def count_encoding_issues(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values that look double-encoded and those that look correctly decoded, per year and column."""
    value = F.col("value")
    counts = (
        value_counts(df, columns, [YEAR])
        .groupBy(YEAR, "column_name")
        .agg(
            sum_where(value.isNotNull()).alias("n_values"),
            sum_where(has_mojibake(value)).alias("n_mojibake"),
            sum_where(has_canary(value)).alias("n_canary"),
        )
    )
    return counts.withColumn("clean", F.col("n_mojibake") == 0)


def key_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count missing, distinct and duplicate person keys per group."""
    per_key = df.groupBy(
        *by, F.coalesce(trim_whitespace(KEY), F.lit("")).alias(KEY)
    ).agg(F.count("*").alias("n"))
    has_key, n = F.col(KEY) != "", F.col("n")
    return per_key.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        sum_where(~has_key).alias("missing_keys"),
        F.count_if(has_key).alias("distinct_keys"),
        (sum_where(has_key) - F.count_if(has_key)).alias("repeated_rows"),
        F.count_if(has_key & (n > 1)).alias("repeated_keys"),
        F.max(F.when(has_key, n).otherwise(0)).alias("max_rows_per_key"),
    )


def process_counts(applications: DataFrame) -> DataFrame:
    """Return the application count and share per year and exact process value, flagging the modelled process."""
    counts = applications.groupBy(
        YEAR, F.coalesce("proceso", F.lit(MISSING)).alias("proceso")
    ).agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy(YEAR).agg(F.sum("n_rows").alias("year_rows"))
    return counts.join(totals, YEAR).select(
        *counts.columns,
        percent("n_rows", "year_rows").alias("share_pct"),
        (F.col("proceso") == MODELLED_PROCESS).alias("in_population"),
    )


def cast_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, and non-null values before and after a numeric cast, per year and string column."""
    return (
        value_counts(df, columns, [YEAR])
        .groupBy(YEAR, "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(F.col("value").isNotNull()).alias("non_null_before"),
            sum_where(parse_decimal("value").isNotNull()).alias("non_null_after"),
        )
    )


def cast_losses() -> dict[str, Column]:
    """Return aggregate expressions over staging rows that count failed casts for each numeric column."""
    return {
        name: F.expr(f"count_if(find_in_set('{name}', lost_in_cast) > 0)")
        for name in NUMBER_COLUMNS
    }


def compute_layer_metrics(
    applications: DataFrame, staging: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row of layer quality metrics per application year.

    Per-column counts are named `lost_<column>`, `null_<column>` and `violations_<column>`. Staging is scanned
    once: grouping by the analytic columns both finds duplicate rows and pre-aggregates the other counts.
    """
    staging_aggs = {
        "staging_rows": F.count("*"),
        "multi_code_keys": F.count_if(has_multiple_benefits(catalog)),
        "with_unknown_code": F.count_if(
            F.exists("codes", lambda code: ~catalog.is_valid(code))
        ),
        **{f"lost_{name}": n_failed for name, n_failed in cast_losses().items()},
    }
    distinct_rows = (
        staging.withColumnRenamed(RAW_OUTCOME, OUTCOME)
        .groupBy(*ANALYTIC_COLUMNS)
        .agg(*alias_columns(staging_aggs))
    )

    outcome = F.col(OUTCOME)
    has_outcome = outcome.isNotNull()
    conditions = {
        "matched_valid": outcome == 1,
        "only_unknown": ~has_outcome,
        "no_record": outcome == 0,
        **{f"null_{name}": has_outcome & F.isnull(name) for name in PREDICTORS},
        **{
            f"violations_{name}": has_outcome & ~F.col(name).isin(*allowed)
            for name, allowed in ANALYTIC_DOMAINS.items()
        },
    }
    staging_counts = distinct_rows.groupBy(YEAR).agg(
        *alias_columns({name: F.sum(name) for name in staging_aggs}),
        *alias_columns(
            {
                name: sum_where(condition, "staging_rows")
                for name, condition in conditions.items()
            }
        ),
        (sum_where(has_outcome, "staging_rows") - F.count_if(has_outcome)).alias(
            "identical_rows"
        ),
    )
    raw_counts = applications.groupBy(YEAR).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("proceso") == MODELLED_PROCESS).alias("population_rows"),
    )
    positive_rate = percent(
        "matched_valid", F.col("staging_rows") - F.col("only_unknown")
    )
    return (
        raw_counts.join(staging_counts, YEAR, "left")
        .fillna(0)
        .withColumn("positive_rate_pct", positive_rate)
    )


def domain_alarms() -> Column:
    """Return an array of the domain violation alarms raised by a `compute_layer_metrics` row."""
    alarms = [
        F.when(F.col(f"violations_{name}") > 0, f"{name}_outside_domain")
        for name in ANALYTIC_DOMAINS
    ]
    return F.array_compact(F.array(*alarms))


def run_layer_checks(layer: DataFrame) -> DataFrame:
    """Check an analytic layer and return `n_rows`, `n_found` and an `alarm` flag per year, check and column.

    Makes no assumptions about the layer's columns, their casing or their types. The layer is scanned once:
    grouping by all columns except `case_id` finds duplicates, and the other checks run on the distinct rows.
    """
    column_names = {name.lower() for name in layer.columns}
    value_columns = [
        F.col(f"`{name}`").alias(name.lower())
        for name in layer.columns
        if name.lower() != "case_id"
    ]
    distinct_rows = layer.groupBy(F.struct(*value_columns).alias("row")).agg(
        F.count("*").alias("n")
    )
    row = F.col("row")

    def is_outside_domain(name: str) -> Column:
        return row[name].isNotNull() & ~row[name].try_cast("double").isin(
            *ANALYTIC_DOMAINS[name]
        ).eqNullSafe(True)

    issue_counts = {
        **{
            ("nulls", name): sum_where(row[name].isNull())
            for name in (*PREDICTORS, OUTCOME)
            if name in column_names
        },
        **{
            ("domain", name): sum_where(is_outside_domain(name))
            for name in ANALYTIC_DOMAINS
            if name in column_names
        },
        ("person_key", KEY): sum_where(F.lit(KEY in column_names)),
        ("identical_rows", "all"): F.sum("n") - F.count("*"),
    }
    checks = [
        make_struct(check_name=check, column_name=name, n_found=count)
        for (check, name), count in issue_counts.items()
    ]
    by_year = distinct_rows.groupBy(row[YEAR].cast("int").alias(YEAR))
    results = by_year.agg(
        F.sum("n").alias("n_rows"), F.array(*checks).alias("checks")
    ).select("*", F.inline("checks"))
    is_critical = F.col("check_name").isin("domain", "person_key") | (
        F.col("column_name") == OUTCOME
    )
    alarm = (is_critical & (F.col("n_found") > 0)).alias("alarm")
    return results.select(YEAR, "check_name", "column_name", "n_rows", "n_found", alarm)


def raised_alarms() -> Column:
    """Return an aggregate expression that collects the names of the alarms raised by `run_layer_checks`."""
    check = F.col("check_name")
    column = F.col("column_name")
    alarm_name = (
        F.when(check == "domain", F.concat(column, F.lit("_outside_domain")))
        .when(check == "nulls", F.concat(column, F.lit("_unresolved")))
        .otherwise("person_key_in_analytic_layer")
    )
    return collect_sorted(F.when(F.col("alarm"), alarm_name))
