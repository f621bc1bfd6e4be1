"""Jobs that build the data for the history dashboard, which compares all years."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import APPLICATIONS, MODELLED_PROCESS, YEAR
from aidlens.functions.expressions import collect_sorted, make_struct
from aidlens.operators import history
from aidlens.operators.layers import population
from aidlens.plans.layers import read_inputs
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_table
from aidlens.sources.workspace import checkpoint

__all__ = [
    "history_coverage",
    "history_dashboard",
    "dashboard_for_year",
    "returning_applicants",
]

DASHBOARD_PATH = "reports/history_dashboard"
SECTIONS = {
    "yearly_summary": "total",
    "by_gender": "genero",
    "by_quintile": "quintil",
    "by_age": "edad",
}


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which variables are available each year, so that a missing variable is not mistaken for zero."""
    return history.variable_coverage(
        population(read_table(spark, data_dir, APPLICATIONS))
    )


def history_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    age_cuts: Sequence[int] = history.AGE_CUTS,
) -> DataFrame:
    """Count applicants and beneficiaries per year, in total and by gender, income quintile and age band.

    Writes `reports/history_dashboard`, one document with these breakdowns, the coverage of every variable and
    methodology notes. A variable missing from a year has no breakdown for that year and is marked as unavailable.
    """
    out = OutputFolder(spark, output_dir, "history_dashboard")
    applications, allocations, catalog = read_inputs(spark, data_dir, years)
    applicants = population(applications)
    rates, coverage = run_concurrently(
        spark,
        partial(
            checkpoint,
            history.benefit_rates(applicants, allocations, catalog, age_cuts),
        ),
        partial(checkpoint, history.variable_coverage(applicants)),
    )
    out.write_json(DASHBOARD_PATH, _build_dashboard(rates, coverage, age_cuts))
    return rates


def dashboard_for_year(spark: SparkSession, output_dir: str, year: int) -> DataFrame:
    """Read the stored dashboard document and filter each array of structs to one year."""
    document = spark.read.json(OutputFolder(spark, output_dir).path(DASHBOARD_PATH))
    array_columns = [
        name
        for name, data_type in document.dtypes
        if data_type.startswith("array<struct")
    ]
    return document.withColumns(
        {
            name: F.filter(name, lambda entry: entry[YEAR] == year)
            for name in array_columns
        }
    )


def returning_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly applicant counts and benefit rates, grouped by the outcome of the previous application.

    The result also shows how many applicants in a holdout year already appear in earlier years.
    """
    applications, allocations, catalog = read_inputs(spark, data_dir)
    return history.returning_applicant_rates(
        population(applications), allocations, catalog
    )


def _build_dashboard(
    rates: DataFrame, coverage: DataFrame, age_cuts: Sequence[int]
) -> DataFrame:
    def collect_breakdown(dimension: str) -> Column:
        return collect_sorted(F.when(F.col("dimension") == dimension, F.col("rates")))

    entries = rates.select(
        YEAR, "dimension", F.struct(rates.drop("dimension").columns).alias("rates")
    ).unionByName(
        coverage.select(YEAR, F.struct("*").alias("coverage")), allowMissingColumns=True
    )
    metadata = make_struct(
        first_year=F.min(YEAR),
        last_year=F.max(YEAR),
        process=MODELLED_PROCESS,
        age_cuts=list(age_cuts),
        beneficiary="A person with at least one recognised benefit code in the year.",
        rate="Beneficiaries as a percentage of the applicants whose outcome is resolved.",
    )
    return entries.agg(
        *[
            collect_breakdown(dimension).alias(section)
            for section, dimension in SECTIONS.items()
        ],
        collect_sorted("coverage").alias("coverage"),
        metadata.alias("metadata"),
    )
