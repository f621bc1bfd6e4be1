"""Build the staging and analytic layers from applications and allocations.

Staging keeps the person key and a three-state outcome. Analytic is anonymous and has resolved outcomes only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import (
    KEY,
    MODELLED_PROCESS,
    NUMBER_COLUMNS,
    OUTCOME,
    PLACES,
    PREDICTORS,
    RAW_OUTCOME,
    SEED,
    YEAR,
)
from aidlens.errors import LayerIntegrityError
from aidlens.functions.expressions import make_struct
from aidlens.functions.text import parse_decimal, trim_whitespace
from aidlens.operators.benefits import (
    CODE_LISTS,
    KIND_FLAGS,
    Catalog,
    with_benefit_columns,
    merge_codes,
    person_codes,
)
from aidlens.operators.counting import repeat_rows, with_key_counts
from aidlens.operators.lineage import row_hash
from aidlens.session import session_setting
from aidlens.sources.workspace import checkpoint

MISSING_KEY = "missing_key"
REPEATED_KEY = "repeated_key"

# Kept in the analytic layer for descriptive analysis; these must not be used as model features.
ANALYSIS_COLUMNS = ("anio_proceso", "tipo_beneficio", *CODE_LISTS, *KIND_FLAGS, *PLACES)
ANALYTIC_COLUMNS = (YEAR, *PREDICTORS, OUTCOME, *ANALYSIS_COLUMNS)

# Keep input partitions small: a case takes a few bytes on disk but about 200 in memory when counting duplicates.
KEY_COUNT_BYTES_PER_TASK = 12 << 20


def population(applications: DataFrame, all_processes: bool = False) -> DataFrame:
    """Filter to the modelled process unless `all_processes` is set, trim the key and coalesce the birth-date columns."""
    if not all_processes:
        applications = applications.filter(F.col("proceso") == MODELLED_PROCESS)
    if "fec_nac_alu" in applications.columns:
        applications = applications.withColumn(
            "fec_nac", F.coalesce("fec_nac", "fec_nac_alu")
        )
    return applications.withColumn(KEY, trim_whitespace(KEY)).drop("fec_nac_alu")


def has_key() -> Column:
    """Check whether a `population` row has a non-null, non-empty person key."""
    return F.coalesce(KEY, F.lit("")) != ""


def count_duplicate_keys(
    applications: DataFrame, all_processes: bool = False
) -> DataFrame:
    """Count the `copies` of each duplicate key in the `population` in one scan, grouping other rows under a null key.

    Every input year appears in the result, and each year's `copies` sum to its population size.
    """
    in_population = (
        F.lit(True) if all_processes else F.col("proceso") == MODELLED_PROCESS
    )
    key = F.when(in_population, trim_whitespace(KEY)).alias(KEY)
    key_counts = applications.groupBy(YEAR, key).agg(
        F.count_if(in_population).alias("copies")
    )
    duplicate_key = F.when(has_key() & (F.col("copies") > 1), F.col(KEY)).alias(KEY)
    return key_counts.groupBy(YEAR, duplicate_key).agg(F.sum("copies").alias("copies"))


def split_by_key_validity(
    applicants: DataFrame, duplicate_keys: tuple[DataFrame, int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split applications into valid rows (key present and unique within its year) and invalid rows with a `reason`."""
    with_counts = with_key_counts(applicants, [YEAR, KEY], duplicate_keys)
    with_reason = with_counts.withColumn(
        "reason",
        F.when(~has_key(), MISSING_KEY).when(F.col("copies") > 1, REPEATED_KEY),
    )
    is_valid = has_key() & (F.col("copies") == 1)
    return with_counts.filter(is_valid).select(*applicants.columns), with_reason.filter(
        ~is_valid
    ).drop("copies")


def to_staging(
    applicants: DataFrame,
    allocations: DataFrame,
    catalog: Catalog,
    scope: Sequence[str] = (YEAR,),
) -> DataFrame:
    """Join applicants to their benefits and cast numeric columns. Applicant keys must be unique within `scope`.

    Both sides have one row per join key, so the join cannot be skewed. Both also grow with the data, so it is
    always a sort-merge join, which leaves the rows sorted by year as the partitioned write requires.
    """
    joined = applicants.join(
        person_codes(allocations, scope).hint("merge"), [*scope, KEY], "left"
    )
    empty_codes = F.array().cast("array<string>")
    return with_benefit_columns(
        _cast_numeric_columns(joined).withColumn(
            "codes", F.coalesce("codes", empty_codes)
        ),
        catalog,
    )


def build_staging(
    applications: DataFrame, allocations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build the staging layer for the modelled population, for jobs that do not need the quarantined rows."""
    return to_staging(
        split_by_key_validity(population(applications))[0], allocations, catalog
    )


def to_analytic(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the person key and the applicants whose outcome is unresolved."""
    resolved = staging.filter(F.col(RAW_OUTCOME).isNotNull()).withColumnRenamed(
        RAW_OUTCOME, OUTCOME
    )
    return resolved.select(*keep, *ANALYTIC_COLUMNS)


def get_provenance_columns(df: DataFrame) -> list[str]:
    """Return the columns identifying a row's source delivery. A layer built from full years has none."""
    return [name for name in df.columns if name == "delivery_id"]


def validate_analytic(analytic: DataFrame) -> DataFrame:
    """Return the rows unchanged, raising immediately on a person key column and lazily on a null outcome."""
    if KEY in (name.lower() for name in analytic.columns):
        raise LayerIntegrityError("the analytic layer must not hold the person key")
    unresolved_error = F.raise_error(
        "the analytic layer must not hold an unresolved outcome"
    )
    return analytic.withColumn(OUTCOME, F.coalesce(OUTCOME, unresolved_error))


def to_cases(analytic: DataFrame) -> DataFrame:
    """Convert the analytic layer to labelled cases: integer predictors, locations, outcome and an anonymous `case_id`.

    Decimals are truncated, as in the data contract, and values that overflow become null; see `conversion_counts`.
    """
    int_predictors = [F.col(name).try_cast("int").alias(name) for name in PREDICTORS]
    return with_case_ids(analytic.select(YEAR, *int_predictors, *PLACES, OUTCOME))


def conversion_counts(analytic: DataFrame) -> DataFrame:
    """Count the values changed by the integer cast in `to_cases`, per year and predictor."""
    changed_counts = {
        name: F.count_if(~F.col(name).try_cast("int").eqNullSafe(F.col(name)))
        for name in PREDICTORS
    }
    return analytic.groupBy(YEAR).agg(
        make_struct(**changed_counts).alias("changed_values")
    )


def with_case_ids(df: DataFrame) -> DataFrame:
    """Prepend a `case_id` column: a 64-bit hash of the row's values and its index among duplicate rows.

    The ID is independent of storage location and layout, and reveals nothing beyond the row's own values.
    """
    with session_setting(
        df.sparkSession,
        "spark.sql.files.maxPartitionBytes",
        str(KEY_COUNT_BYTES_PER_TASK),
    ):
        row_counts = checkpoint(
            df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        )
    numbered = repeat_rows(row_counts)
    return numbered.select(
        row_hash(numbered.columns, SEED).alias("case_id"), *df.columns
    )


def merge_allocations(
    staging: DataFrame, new_codes: DataFrame, catalog: Catalog
) -> DataFrame:
    """Merge new `person_codes` into the staging rows. The merge is idempotent."""
    joined = staging.join(
        new_codes.withColumnRenamed("codes", "new_codes"), [YEAR, KEY], "left"
    )
    merged = joined.withColumn("codes", merge_codes("codes", "new_codes"))
    return with_benefit_columns(merged, catalog).select(*staging.columns)


def benefit_changes(
    staging: DataFrame, new_codes: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the before and after codes, benefit type and outcome for applicants who receive a new code."""
    affected = staging.join(
        new_codes.withColumnRenamed("codes", "new_codes"), [YEAR, KEY]
    )
    affected = affected.filter(F.size(F.array_except("new_codes", "codes")) > 0)
    merged = affected.withColumn("codes", merge_codes("codes", "new_codes"))
    return _compare_benefits(merged, catalog, codes="beneficios_asignados_raw")


def reclassification_changes(staging: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the before and after valid codes, benefit type and outcome for applicants affected by a new catalogue."""
    comparison = _compare_benefits(staging, catalog, valid="beneficios_validos")
    return comparison.filter("valid_before != valid_after or tipo_before != tipo_after")


def _compare_benefits(
    staging: DataFrame, catalog: Catalog, **code_cols: str
) -> DataFrame:
    """Return the current benefit columns alongside those recomputed from `codes` with the given catalogue."""
    tracked_cols = {**code_cols, "tipo": "tipo_beneficio", "outcome": RAW_OUTCOME}
    before = staging.withColumnsRenamed(
        {column: f"{name}_before" for name, column in tracked_cols.items()}
    )
    after = with_benefit_columns(before, catalog)
    after = after.withColumnsRenamed(
        {column: f"{name}_after" for name, column in tracked_cols.items()}
    )
    return after.select(
        YEAR,
        KEY,
        *[
            f"{name}_{suffix}"
            for name in tracked_cols
            for suffix in ("before", "after")
        ],
    )


def _cast_numeric_columns(applicants: DataFrame) -> DataFrame:
    """Parse the numeric columns and add `lost_in_cast`, a comma-separated list of those that failed to parse."""
    as_text = applicants.withColumnsRenamed(
        {name: f"{name}_text" for name in NUMBER_COLUMNS}
    )
    typed = as_text.withColumns(
        {name: parse_decimal(f"{name}_text") for name in NUMBER_COLUMNS}
    )
    cast_failures = [
        F.expr(f"if({name}_text is not null and {name} is null, '{name}', null)")
        for name in NUMBER_COLUMNS
    ]
    return typed.select(
        *applicants.columns, F.concat_ws(",", *cast_failures).alias("lost_in_cast")
    )
