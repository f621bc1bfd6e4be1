"""Jobs that build and validate the staging and analytic layers for the loaded years."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    ALLOCATIONS,
    APPLICATIONS,
    KEY,
    NUMBER_COLUMNS,
    PREDICTORS,
    RAW_OUTCOME,
    YEAR,
)
from aidlens.errors import DataContractError, LayerIntegrityError
from aidlens.functions.expressions import collect_sorted, flag, make_struct
from aidlens.operators import benefits, layers, quality
from aidlens.operators.benefits import CODE_LISTS, KIND_FLAGS, Catalog
from aidlens.operators.counting import top_n_per_group
from aidlens.session import run_concurrently
from aidlens.sources.outputs import MAX_PARTITIONS, OutputFolder, get_partition_values
from aidlens.sources.tables import filter_by_years, read_table, table_path
from aidlens.sources.workspace import checkpoint, checkpoint_counted, collect_bounded

__all__ = [
    "allocation_collapse",
    "match_breakdown",
    "allocation_reconciliation",
    "benefit_type_summary",
    "staging_layer_build",
    "analytic_layer_build",
    "labelled_cases_build",
    "unknown_code_impact",
    "stored_layer_check",
    "quality_report",
]

UNKNOWN_CODES_PATH = "reports/unknown_codes"
# Maximum example codes per class in a yearly report. The report also has total counts and the path to the full list.
MAX_UNKNOWN_CODES_SHOWN = 200


def read_inputs(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame, Catalog]:
    """Read the applications and allocations for the given years, and the benefit catalogue."""
    return (
        read_table(spark, data_dir, APPLICATIONS, years),
        read_table(spark, data_dir, ALLOCATIONS, years),
        Catalog.from_table(read_table(spark, data_dir, "benefit_catalog")),
    )


def allocation_collapse(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate the allocation rows into one classified record per person and year."""
    _, allocations, catalog = read_inputs(spark, data_dir, years)
    return benefits.with_benefit_columns(
        benefits.person_codes(allocations), catalog
    ).select(
        YEAR,
        KEY,
        *CODE_LISTS,
        *KIND_FLAGS,
        "tipo_beneficio",
        flag(F.col(RAW_OUTCOME) == 1).alias("tiene_valido"),
        flag(F.isnull(RAW_OUTCOME)).alias("solo_desconocido"),
    )


def match_breakdown(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Count applicants by allocation match status per year and process, including the special processes."""
    return benefits.match_counts(*read_inputs(spark, data_dir, years))


def allocation_reconciliation(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Reconcile allocations against applications: count how many recipients applied, and in which process.

    The layers silently drop recipients who did not apply, so a spike in their count suggests bad join keys or files.
    """
    return benefits.recipient_counts(*read_inputs(spark, data_dir, years))


def benefit_type_summary(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Count staged applicants by year and benefit type, including how many have multiple benefits."""
    applications, allocations, catalog = read_inputs(spark, data_dir, years)
    return benefits.type_counts(
        layers.build_staging(applications, allocations, catalog), catalog
    )


def staging_layer_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    all_processes: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the staging layer: each applicant with their benefits, typed predictors and three-state outcome.

    Writes `staging` and `quarantine`, overwriting only the years that are built. Applications with a missing
    or duplicate key are quarantined. With `strict`, years with duplicate keys are skipped entirely, and
    the job fails after building the remaining years.
    """
    out = OutputFolder(spark, output_dir, "staging_layer_build")
    staging, _ = store_staging(
        out, *read_inputs(spark, data_dir, years), all_processes, strict
    )
    return staging.select(
        YEAR, KEY, *PREDICTORS, *CODE_LISTS, *KIND_FLAGS, "tipo_beneficio", RAW_OUTCOME
    )


def analytic_layer_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build the anonymised analytic layer: predictors, resolved outcome and descriptive columns.

    Writes `analytic`, overwriting only the years that are built.
    """
    out = OutputFolder(spark, output_dir, "analytic_layer_build")
    applications, allocations, catalog = read_inputs(spark, data_dir, years)
    staging = layers.build_staging(applications, allocations, catalog)
    return filter_by_years(
        store_analytic(out, staging, applications.select(YEAR)), years
    )


def labelled_cases_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build the analytic layer and publish it as labelled cases for profiling, training and monitoring.

    Writes `analytic` and `labelled_cases.parquet`, overwriting only the years that are built, so the output folder
    can serve as the data folder of those jobs. A case's id is stable while its values are unchanged. Predictors
    are converted to integers, and `reports/case_conversion` counts the values this changes per year.
    """
    out = OutputFolder(spark, output_dir, "labelled_cases_build")
    scope = read_table(spark, data_dir, APPLICATIONS, years).select(YEAR)
    target_years = get_partition_values(scope, YEAR)
    analytic = analytic_layer_build(spark, data_dir, out.root, years=target_years)
    out.replace_rows(
        "reports/case_conversion", layers.conversion_counts(analytic), scope, "json"
    )
    return filter_by_years(
        out.replace_rows("labelled_cases.parquet", layers.to_cases(analytic), scope),
        target_years,
    )


def unknown_code_impact(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Count recipients, and applicants excluded from the analytic layer, per year and unknown benefit code.

    This shows which codes are worth resolving. The code `all` aggregates over all unknown codes.
    """
    applications, allocations, catalog = read_inputs(spark, data_dir, years)
    key_counts = (
        layers.population(applications)
        .filter(layers.has_key())
        .groupBy(YEAR, KEY)
        .count()
    )
    return benefits.unknown_code_counts(
        allocations, key_counts.filter("count = 1"), catalog
    )


def stored_layer_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    analytic_path: str | None = None,
    years: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check a stored analytic layer for nulls, domain violations, a leaked person key and duplicate rows.

    Reads the layer at `analytic_path` (default: `labelled_cases`) without modifying it. Writes `reports/layer_check`,
    one document per year with its alarms. With `strict`, any alarm then fails the job.
    """
    out = OutputFolder(spark, output_dir, "stored_layer_check")
    layer = read_layer(
        spark, analytic_path or table_path(data_dir, "labelled_cases"), years
    )
    checks = checkpoint(quality.run_layer_checks(layer))
    check_details = collect_sorted(
        F.struct("check_name", "column_name", "n_found", "alarm")
    ).alias("checks")
    reports = checks.groupBy(YEAR, "n_rows").agg(
        quality.raised_alarms().alias("alarms"), check_details
    )
    out.write_json("reports/layer_check", reports, YEAR)
    if strict and (failed_years := get_partition_values(checks.filter("alarm"), YEAR)):
        raise LayerIntegrityError(
            f"{len(failed_years)} years raise alarms; see {out.path('reports/layer_check')}"
        )
    return checks


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    analytic_path: str | None = None,
) -> DataFrame:
    """Summarise each year's layers: matches, outcome rate, nulls, cast losses, violations and alarms.

    Metrics are computed from a fresh build. Alarms also cover the stored analytic layer at `analytic_path`, falling
    back to the one in the output folder if it exists. Writes `reports/quality`, one document per year with
    per-column metrics, and `reports/unknown_codes` for each year.
    """
    out = OutputFolder(spark, output_dir, "quality_report")
    applications, allocations, catalog = read_inputs(spark, data_dir, years)
    staging = layers.build_staging(applications, allocations, catalog)
    return write_quality_reports(
        out, applications, allocations, catalog, staging, analytic_path
    ).select(
        YEAR,
        "raw_rows",
        "population_rows",
        "staging_rows",
        "matched_valid",
        "only_unknown",
        "no_record",
        "multi_code_keys",
        sum(F.col(f"lost_{name}") for name in NUMBER_COLUMNS).alias("cast_losses"),
        "positive_rate_pct",
        sum(F.col(f"null_{name}") for name in PREDICTORS).alias("null_predictors"),
        F.col("violations_quintil_se4").alias("quintil_violations"),
        F.col("violations_genero").alias("genero_violations"),
        "identical_rows",
        (F.size("alarms") > 0).alias("alarm"),
    )


def read_layer(
    spark: SparkSession, path: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read a stored layer for the given years, merging the schemas of its Parquet files."""
    return filter_by_years(
        spark.read.option("mergeSchema", "true").parquet(path), years
    )


def store_staging(
    out: OutputFolder,
    applications: DataFrame,
    allocations: DataFrame,
    catalog: Catalog,
    all_processes: bool = False,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write `staging` and `quarantine` for the years in `applications`; return the stored staging rows and those years.

    The applications are scanned three times: once to count keys, then once for each output table.
    """
    key_counts, n_key_count_rows = checkpoint_counted(
        layers.count_duplicate_keys(applications, all_processes)
    )
    year_stats = collect_bounded(
        key_counts.groupBy(YEAR).agg(F.sum("copies"), F.count(KEY)),
        MAX_PARTITIONS,
        "years",
    )
    skipped_years = sorted(
        year for year, _, n_duplicate_keys in year_stats if strict and n_duplicate_keys
    )
    expected_counts = {
        year: n_applicants
        for year, n_applicants, _ in year_stats
        if year not in skipped_years
    }
    years = list(expected_counts)
    scope = filter_by_years(key_counts, years).select(YEAR)
    duplicate_keys = (key_counts.filter(F.isnotnull(KEY)), n_key_count_rows)
    valid_rows, rejected_rows = layers.split_by_key_validity(
        layers.population(filter_by_years(applications, years), all_processes),
        duplicate_keys,
    )
    stored_tables = run_concurrently(
        out.spark,
        partial(
            out.replace_rows,
            "staging",
            layers.to_staging(valid_rows, allocations, catalog),
            scope,
        ),
        partial(out.replace_rows, "quarantine", rejected_rows.hint("rebalance"), scope),
    )
    staging, quarantine = (filter_by_years(table, years) for table in stored_tables)
    stored_counts = dict(
        staging.select(YEAR)
        .union(quarantine.select(YEAR))
        .groupBy(YEAR)
        .count()
        .collect()
    )
    for year, n_expected in expected_counts.items():
        if (n_stored := stored_counts.get(year, 0)) != n_expected:
            raise LayerIntegrityError(
                f"matching added or lost applicants of {year}: {n_stored} of {n_expected}"
            )
    if skipped_years:
        raise DataContractError(
            f"not built because person keys repeat: years {skipped_years}"
        )
    return staging, scope


def store_analytic(
    out: OutputFolder, staging: DataFrame, scope: DataFrame
) -> DataFrame:
    """Write `analytic` for the years or deliveries in `scope` from their staging rows, and return the stored table."""
    analytic = layers.to_analytic(staging, keep=layers.get_provenance_columns(staging))
    return out.replace_rows("analytic", layers.validate_analytic(analytic), scope)


def write_quality_reports(
    out: OutputFolder,
    applications: DataFrame,
    allocations: DataFrame,
    catalog: Catalog,
    staging: DataFrame,
    analytic_path: str | None = None,
) -> DataFrame:
    """Write the yearly quality reports, and return the underlying metrics with their `alarms`."""
    scope = applications.select(YEAR).union(allocations.select(YEAR))

    def compute_metrics() -> DataFrame:
        layer_metrics = quality.compute_layer_metrics(
            applications, staging, catalog
        ).withColumn("alarms", quality.domain_alarms())
        if analytic_path or out.has_files("analytic"):
            layer = read_layer(
                out.spark,
                analytic_path or out.path("analytic"),
                get_partition_values(applications, YEAR),
            )
            stored_alarms = (
                quality.run_layer_checks(layer)
                .groupBy(YEAR)
                .agg(quality.raised_alarms().alias("stored"))
            )
            merged_alarms = F.array_union("alarms", F.coalesce("stored", "alarms"))
            layer_metrics = (
                layer_metrics.join(stored_alarms, YEAR, "left")
                .withColumn("alarms", merged_alarms)
                .drop("stored")
            )
        return checkpoint(layer_metrics)

    write_unknown_codes = partial(
        out.replace_rows,
        UNKNOWN_CODES_PATH,
        benefits.unknown_codes(allocations, catalog),
        scope,
    )
    metrics, unknown_codes = run_concurrently(
        out.spark, compute_metrics, write_unknown_codes
    )
    out.write_json(
        "reports/quality",
        _build_quality_reports(metrics, unknown_codes, out.path(UNKNOWN_CODES_PATH)),
        YEAR,
    )
    return metrics


def _build_quality_reports(
    metrics: DataFrame, unknown_codes: DataFrame, codes_path: str
) -> DataFrame:
    """Build one report per year, with per-column counts nested in structs and a summary of the unknown codes."""
    reports = metrics
    for section, prefix in {
        "cast_losses": "lost_",
        "nulls": "null_",
        "domain_violations": "violations_",
    }.items():
        section_columns = [name for name in metrics.columns if name.startswith(prefix)]
        section_struct = make_struct(
            **{name.removeprefix(prefix): F.col(name) for name in section_columns}
        )
        reports = reports.withColumn(section, section_struct).drop(*section_columns)

    def aggregate_by_class(agg_func: Callable[[Column], Column]) -> Column:
        seen_code, new_code = (
            F.when(F.col("code_class") == name, F.col("code"))
            for name in ("unknown_seen", "unknown_new")
        )
        return make_struct(already_seen=agg_func(seen_code), new=agg_func(new_code))

    top_codes = top_n_per_group(
        unknown_codes,
        [YEAR, "code_class"],
        [F.desc("n_rows"), "code"],
        MAX_UNKNOWN_CODES_SHOWN,
    )
    examples = top_codes.groupBy(YEAR).agg(
        aggregate_by_class(collect_sorted).alias("commonest_unknown_codes")
    )
    totals = unknown_codes.groupBy(YEAR).agg(
        aggregate_by_class(F.count).alias("n_unknown_codes"),
        F.concat(F.lit(f"{codes_path}/{YEAR}="), YEAR).alias("all_unknown_codes"),
    )
    return reports.join(examples.join(totals, YEAR), YEAR, "left")
