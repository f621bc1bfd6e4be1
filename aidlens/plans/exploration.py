"""Exploratory data analysis (EDA) jobs for the development year. None of them reads the holdout year."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    CONTINUOUS,
    DEVELOPMENT_YEAR,
    HOLDOUT_YEAR,
    NOMINAL,
    ORDINAL,
    OUTCOME,
    PLACES,
)
from aidlens.errors import LeakageError
from aidlens.functions.expressions import LIST_SEPARATOR, collect_map, collect_sorted
from aidlens.operators import correlation, plausibility, profiling
from aidlens.operators.features import school_group
from aidlens.operators.profiling import outcome_counts
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_table
from aidlens.sources.workspace import checkpoint

__all__ = [
    "column_profile",
    "numeric_describe",
    "iqr_outliers",
    "class_separation",
    "nem_boxplot",
    "category_report",
    "nem_range_rates",
    "school_group_rates",
    "numeric_histograms",
    "pearson_matrix",
    "spearman_matrix",
    "implausible_audit",
    "eda_report",
]

CODED_COLUMNS = (*ORDINAL, *NOMINAL, "etnia", OUTCOME)
PEARSON_COLUMNS = (*CONTINUOUS, OUTCOME)
SPEARMAN_COLUMNS = (*CONTINUOUS, *ORDINAL, OUTCOME)
HISTOGRAM_BINS = {"nem": 60, "edad": 45}
HISTOGRAM_LIMITS = {"edad": 60}
RESERVED_YEARS = (HOLDOUT_YEAR,)


def read_development_cases(
    spark: SparkSession,
    data_dir: str,
    year: int,
    reserved_years: Sequence[int] = RESERVED_YEARS,
) -> DataFrame:
    """Read one year of labelled cases, rejecting years reserved for the final test."""
    check_year_not_reserved(year, reserved_years)
    return read_table(spark, data_dir, "labelled_cases", [year])


def check_year_not_reserved(
    year: int, reserved_years: Sequence[int] = RESERVED_YEARS
) -> None:
    """Raise `LeakageError` if the year is reserved for the final test."""
    if year in reserved_years:
        raise LeakageError(
            f"{year} is reserved for the final test and must stay unseen"
        )


def column_profile(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Profile each column's type, null count and distinct count, and list the observed values of coded columns."""
    cases = read_development_cases(spark, data_dir, year)
    return _build_column_profile(
        cases, outcome_counts(cases, CONTINUOUS + CODED_COLUMNS)
    )


def numeric_describe(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Summarise grade and age with exact quartiles, overall and by outcome."""
    return profiling.describe(
        _distributions(read_development_cases(spark, data_dir, year))
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Count grade and age outliers using the 1.5 * IQR rule, without removing them."""
    return profiling.count_iqr_outliers(
        _distributions(read_development_cases(spark, data_dir, year))
    )


def class_separation(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute Cohen's d for grade and age between beneficiaries and non-beneficiaries."""
    return profiling.separation(numeric_describe(spark, data_dir, year=year))


def nem_boxplot(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute the box plot quartiles and whiskers of the school grade for each outcome."""
    return profiling.box_plot_stats(
        _distributions(read_development_cases(spark, data_dir, year), ["nem"]), "nem"
    )


def category_report(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute each category's share and benefit rate, and flag categories with a share under 1% as rare."""
    return profiling.categories(
        outcome_counts(read_development_cases(spark, data_dir, year), CODED_COLUMNS),
        CODED_COLUMNS,
    )


def nem_range_rates(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute the benefit rate for each school grade range."""
    return _grade_rates(
        outcome_counts(read_development_cases(spark, data_dir, year), ["nem"])
    )


def school_group_rates(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute the benefit rate for public, subsidised and private schools."""
    return _school_rates(
        outcome_counts(read_development_cases(spark, data_dir, year), ["cod_depe"])
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute equal-width histograms of grades (60 bins) and ages up to 60 (45 bins)."""
    counts = outcome_counts(read_development_cases(spark, data_dir, year), CONTINUOUS)
    return profiling.histograms(counts, HISTOGRAM_BINS, HISTOGRAM_LIMITS)


def pearson_matrix(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute the Pearson correlations between grade, age and outcome."""
    return correlation.pearson(
        read_development_cases(spark, data_dir, year), PEARSON_COLUMNS
    )


def spearman_matrix(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Compute the Spearman rank correlations between grade, age, income quintile and outcome."""
    return correlation.spearman(
        read_development_cases(spark, data_dir, year), SPEARMAN_COLUMNS
    )


def implausible_audit(
    spark: SparkSession, data_dir: str, *, year: int = DEVELOPMENT_YEAR
) -> DataFrame:
    """Count ages and grades that are likely data errors, without removing them."""
    return plausibility.audit_implausible_values(
        read_development_cases(spark, data_dir, year)
    )


def eda_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    reserved_years: Sequence[int] = RESERVED_YEARS,
) -> DataFrame:
    """Build the full EDA report in long format: section, item, metric and value.

    Writes the same metrics as one nested document to `reports/exploration`. Also writes `reports/rare_categories`
    and, under `figures`, the data for the histograms, the box plot and the rate charts.
    """
    cases = read_development_cases(spark, data_dir, year, reserved_years)
    return report_exploration(OutputFolder(spark, output_dir, "eda_report"), cases)


def report_exploration(out: OutputFolder, cases: DataFrame) -> DataFrame:
    """Write the EDA report and chart data for the cases, and return the report in long format."""

    def compute_counts_and_distributions() -> tuple[DataFrame, DataFrame]:
        checkpointed_counts = checkpoint(
            outcome_counts(cases, CONTINUOUS + CODED_COLUMNS)
        )
        return checkpointed_counts, profiling.cumulative_distributions(
            checkpointed_counts, CONTINUOUS
        )

    (counts, distribution), spearman = run_concurrently(
        out.spark,
        compute_counts_and_distributions,
        partial(correlation.spearman, cases, SPEARMAN_COLUMNS),
    )
    summary_stats = profiling.describe(distribution)
    categories = profiling.categories(counts, CODED_COLUMNS)
    sections = [
        _to_report_section(
            "column_profile", _build_column_profile(cases, counts), ["column_name"]
        ),
        _to_report_section(
            "numeric_describe", summary_stats, ["column_name", "outcome"]
        ),
        _to_report_section(
            "iqr_outliers", profiling.count_iqr_outliers(distribution), ["column_name"]
        ),
        _to_report_section("category_report", categories, ["column_name", "category"]),
        _to_report_section("nem_range_rates", _grade_rates(counts), ["nem_range"]),
        _to_report_section(
            "class_separation", profiling.separation(summary_stats), ["column_name"]
        ),
        _to_report_section(
            "pearson_matrix",
            correlation.pearson(cases, PEARSON_COLUMNS),
            correlation.PAIR_KEYS,
        ),
        _to_report_section("spearman_matrix", spearman, correlation.PAIR_KEYS),
    ]
    rare = F.when(F.col("is_rare"), F.col("category"))
    extra_outputs = {
        "reports/rare_categories": categories.groupBy("column_name").agg(
            collect_sorted(rare).alias("categories")
        ),
        "figures/histograms": profiling.histograms(
            counts, HISTOGRAM_BINS, HISTOGRAM_LIMITS
        ),
        "figures/grade_box_plot": profiling.box_plot_stats(distribution, "nem"),
        "figures/rate_by_category": categories,
        "figures/rate_by_grade": _grade_rates(counts),
        "figures/rate_by_school_group": _school_rates(counts),
    }

    def write_report() -> DataFrame:
        report = checkpoint(reduce(DataFrame.union, sections))
        items = report.groupBy("section", "item").agg(
            collect_map("metric", "metric_value").alias("metrics")
        )
        nested = items.groupBy("section").agg(
            collect_map("item", "metrics").alias("items")
        )
        out.write_json(
            "reports/exploration",
            nested.agg(collect_map("section", "items").alias("sections")),
        )
        return report

    write_tasks = [
        partial(out.write_json, name, df) for name, df in extra_outputs.items()
    ]
    return run_concurrently(out.spark, write_report, *write_tasks)[0]


def _distributions(cases: DataFrame, columns: Sequence[str] = CONTINUOUS) -> DataFrame:
    return profiling.cumulative_distributions(outcome_counts(cases, columns), columns)


def _build_column_profile(cases: DataFrame, numeric_counts: DataFrame) -> DataFrame:
    numeric_profile = profiling.profile_columns(
        cases, numeric_counts, CONTINUOUS + CODED_COLUMNS, CODED_COLUMNS
    )
    return numeric_profile.unionByName(
        profiling.profile_columns(cases, outcome_counts(cases, PLACES), PLACES)
    )


def _grade_rates(counts: DataFrame) -> DataFrame:
    return profiling.benefit_rates_by_group(
        counts, "nem", "nem_range", profiling.grade_range(F.col("value"))
    )


def _school_rates(counts: DataFrame) -> DataFrame:
    return profiling.benefit_rates_by_group(
        counts, "cod_depe", "school_group", school_group(F.col("value"))
    )


def _to_report_section(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics = [
        F.col(column).cast("double")
        for column, data_type in df.dtypes
        if data_type != "string"
    ]
    wide = df.select(
        F.lit(name).alias("section"),
        F.concat_ws(LIST_SEPARATOR, *keys).alias("item"),
        *metrics,
    )
    return wide.unpivot(["section", "item"], None, "metric", "metric_value")
