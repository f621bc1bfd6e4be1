"""Data quality jobs that audit the loaded applications and allocations before downstream processing."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    ALLOCATIONS,
    APPLICATIONS,
    CONTINUOUS,
    KEY,
    NUMBER_COLUMNS,
    YEAR,
)
from aidlens.functions.text import parse_decimal
from aidlens.operators import data_contract, quality, sketches
from aidlens.operators.benefits import Catalog, summarise_codes
from aidlens.operators.lineage import fingerprints
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import (
    filter_by_years,
    read_raw_table,
    read_table,
    require_columns,
)
from aidlens.sources.workspace import checkpoint

__all__ = [
    "text_health",
    "contract_value_findings",
    "key_health",
    "population_counts",
    "benefit_code_census",
    "numeric_cast_losses",
    "layer_fingerprints",
    "approx_person_counts",
    "approx_numeric_quantiles",
]

logger = logging.getLogger(__name__)

TEXT_COLUMNS = ("proceso", "nombre_region", "nombre_comuna")
FINGERPRINTED_TABLES = (APPLICATIONS, ALLOCATIONS, "labelled_cases")
MAX_NEW_CODES_LOGGED = 10


def text_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-encoded text in the applications, per year and column."""
    return quality.count_encoding_issues(
        read_table(spark, data_dir, APPLICATIONS), TEXT_COLUMNS
    )


def contract_value_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each year of applications against the process, domain and range rules of the data contract.

    Raises if a required column is missing or, with `strict`, if any finding is an error.
    """
    applications = read_raw_table(spark, data_dir, APPLICATIONS)
    require_columns(
        applications, data_contract.REQUIRED_COLUMNS[APPLICATIONS], APPLICATIONS
    )
    findings = data_contract.check_values(filter_by_years(applications, years))
    if strict:
        data_contract.fail_on_errors(findings)
    return findings


def key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and duplicate person keys in applications and allocations, per year."""
    return quality.key_counts(_read_person_keys(spark, data_dir), ["dataset", YEAR])


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per year and process, flagging those in the modelled population."""
    return quality.process_counts(read_table(spark, data_dir, APPLICATIONS))


def benefit_code_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each year's benefit codes as valid, empty, under review or new.

    A new code leaves outcomes unresolved until it is catalogued, so all new codes are written to
    `alerts/new_benefit_codes` and the most frequent are logged as a warning.
    """
    out = OutputFolder(spark, output_dir, "benefit_code_census")
    catalog = Catalog.from_table(read_table(spark, data_dir, "benefit_catalog"))
    code_summary = checkpoint(
        summarise_codes(read_table(spark, data_dir, ALLOCATIONS), catalog)
    )
    new_codes = code_summary.filter(F.col("code_class") == "unknown_new").drop(
        "code_class"
    )
    out.write_json("alerts/new_benefit_codes", new_codes)
    top_new_codes = new_codes.orderBy(F.desc("n_rows"), YEAR, "code").take(
        MAX_NEW_CODES_LOGGED
    )
    if top_new_codes:
        examples = ", ".join(f"{row.code} ({row[YEAR]})" for row in top_new_codes)
        logger.warning(
            "new benefit codes such as %s; see %s",
            examples,
            out.path("alerts/new_benefit_codes"),
        )
    return code_summary


def numeric_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed string-to-number casts per year and numeric column."""
    counts = quality.cast_counts(
        read_table(spark, data_dir, APPLICATIONS), NUMBER_COLUMNS
    )
    return counts.drop("n_rows").withColumn(
        "n_lost", F.col("non_null_before") - F.col("non_null_after")
    )


def layer_fingerprints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = FINGERPRINTED_TABLES,
) -> DataFrame:
    """Fingerprint every year of the given tables, so that a model can be traced to its exact data.

    Writes `lineage/tables`.
    """
    out = OutputFolder(spark, output_dir, "layer_fingerprints")
    table_fingerprints = [
        fingerprints(read_raw_table(spark, data_dir, name), [YEAR]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return out.write_table(
        "lineage/tables", reduce(DataFrame.unionByName, table_fingerprints)
    )


def approx_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct person count of each dataset, per year and overall, without shuffling keys."""
    return sketches.approx_distinct_persons(
        _read_person_keys(spark, data_dir), ["dataset"]
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of grade and age for each year of raw applications."""
    unpivoted_df = read_table(spark, data_dir, APPLICATIONS).unpivot(
        YEAR, list(CONTINUOUS), "column_name", "text"
    )
    return sketches.approx_quantiles(
        unpivoted_df.withColumn("value", parse_decimal("text")),
        [YEAR, "column_name"],
        "value",
        {"q1": 0.25, "median_value": 0.5, "q3": 0.75},
    )


def _read_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    applications, allocations = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("dataset"), YEAR, KEY
        )
        for name in (APPLICATIONS, ALLOCATIONS)
    )
    return applications.unionByName(allocations)
