"""Applicant counts and benefit rates by year."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import KEY, NUMBER_COLUMNS, YEAR
from aidlens.functions.expressions import first_match, percent, make_struct, sum_where
from aidlens.functions.text import parse_decimal
from aidlens.operators.benefits import (
    NO_RECORD,
    ONLY_UNKNOWN,
    VALID,
    Catalog,
    get_person_standings,
    get_valid_allocations,
)
from aidlens.operators.quality import cast_counts

# The ages at which a new band starts.
AGE_CUTS = (20, 25, 30, 40)
# Source column for each dimension.
DIMENSIONS = {"genero": "genero", "quintil": "quintil_se4", "edad": "edad"}
GENDERS = (0, 1, 2)
QUINTILES = (1, 2, 3, 4, 5)
FIRST_APPLICATION = "first_application"

_MASK_BITS = 63


def benefit_rates(
    applicants: DataFrame,
    allocations: DataFrame,
    catalog: Catalog,
    age_cuts: Sequence[int] = AGE_CUTS,
) -> DataFrame:
    """Compute distinct applicants, resolved cases, beneficiaries and benefit rate per year, dimension and category.

    A person counts in every category that any of their applications falls in. Category membership is stored
    as a bitmask, so a single aggregation over both tables replaces a join and four distinct counts.
    """
    categories = _category_conditions(age_cuts)
    bits = [F.lit(1 << position).cast("bigint") for position in range(len(categories))]
    category_mask = sum(
        F.when(condition, bit).otherwise(0)
        for condition, bit in zip(categories.values(), bits)
    )
    applicant_masks = (
        applicants.filter(F.col(KEY) != "")
        .withColumns({name: parse_decimal(name) for name in DIMENSIONS.values()})
        .select(
            YEAR,
            KEY,
            category_mask.alias("memberships"),
            F.lit(NO_RECORD).alias("standing"),
        )
    )
    allocation_standings = get_valid_allocations(allocations).select(
        YEAR,
        KEY,
        F.lit(0).alias("memberships"),
        catalog.standing(F.col("code")).alias("standing"),
    )
    person_years = (
        applicant_masks.unionByName(allocation_standings)
        .groupBy(YEAR, KEY)
        .agg(
            F.bit_or("memberships").alias("memberships"),
            F.max("standing").alias("standing"),
        )
    )
    category_lookup = [
        make_struct(dimension=name, category=label, bit=bit)
        for (name, label), bit in zip(categories, bits)
    ]
    return (
        person_years.groupBy(YEAR, "memberships", "standing")
        .agg(F.count("*").alias("n"))
        .select("*", F.inline(F.array(*category_lookup)))
        .filter(F.col("memberships").bitwiseAND(F.col("bit")) != 0)
        .groupBy(YEAR, "dimension", "category")
        .agg(*_rate_aggregates())
    )


def returning_applicant_rates(
    applicants: DataFrame, allocations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute distinct applicants, resolved cases, beneficiaries and benefit rate per year and `last_outcome`.

    `last_outcome` is the person's outcome in their most recent prior application year: 'beneficiary', 'unresolved'
    or 'no_benefit', or 'first_application' if they have not applied before.
    """
    person_years = (
        applicants.filter(F.col(KEY) != "")
        .select(YEAR, KEY)
        .distinct()
        .join(get_person_standings(allocations, catalog), [YEAR, KEY], "left")
        .fillna({"standing": NO_RECORD})
    )
    # There is one row per person and year here, even if the input has duplicate keys.
    previous_standing = F.lag("standing").over(Window.partitionBy(KEY).orderBy(YEAR))
    labels = {VALID: "beneficiary", ONLY_UNKNOWN: "unresolved", NO_RECORD: "no_benefit"}
    last_outcome = first_match(
        [(F.col("earlier") == standing, label) for standing, label in labels.items()],
        FIRST_APPLICATION,
    )
    with_previous = person_years.withColumns(
        {"earlier": previous_standing, "n": F.lit(1)}
    )
    return with_previous.groupBy(YEAR, last_outcome.alias("last_outcome")).agg(
        *_rate_aggregates()
    )


def variable_coverage(applicants: DataFrame) -> DataFrame:
    """Count rows with a usable value per year and variable. Coverage is null, not 0, when there are none."""
    # Birth dates are never parsed and any non-null string is usable, so substitute a numeric placeholder.
    with_placeholder = applicants.withColumn(
        "fec_nac", F.when(F.col("fec_nac").isNotNull(), "1")
    )
    n_usable = F.col("non_null_after")
    return cast_counts(with_placeholder, [*NUMBER_COLUMNS, "fec_nac"]).select(
        YEAR,
        F.col("column_name").alias("variable"),
        "n_rows",
        n_usable.alias("n_usable"),
        (n_usable > 0).alias("available"),
        F.when(n_usable > 0, percent(n_usable, "n_rows")).alias("coverage_pct"),
    )


def _rate_aggregates() -> list[Column]:
    """Return count and rate aggregates for rows that each represent `n` persons with the same `standing`."""
    resolved = sum_where(F.col("standing") != ONLY_UNKNOWN)
    beneficiaries = sum_where(F.col("standing") == VALID)
    return [
        F.sum("n").alias("applicants"),
        resolved.alias("resolved"),
        beneficiaries.alias("beneficiaries"),
        percent(beneficiaries, resolved).alias("rate_pct"),
    ]


def _category_conditions(age_cuts: Sequence[int]) -> dict[tuple[str, str], Column]:
    """Return the filter condition for each (dimension, category) pair."""
    if not age_cuts or any(low >= high for low, high in pairwise(age_cuts)):
        raise ValueError("age_cuts must be a non-empty list of rising ages")
    labels = [
        f"<{age_cuts[0]}",
        *[f"{low}-{high - 1}" for low, high in pairwise(age_cuts)],
        f"{age_cuts[-1]}+",
    ]
    bands = zip(labels, pairwise([-math.inf, *age_cuts, math.inf]))
    age = F.col("edad")
    categories = {
        ("total", "all"): F.lit(True),
        **{("genero", str(code)): F.col("genero") == code for code in GENDERS},
        **{("quintil", str(code)): F.col("quintil_se4") == code for code in QUINTILES},
        **{
            ("edad", label): (age >= low) & (age < high) for label, (low, high) in bands
        },
    }
    if len(categories) > _MASK_BITS:
        raise ValueError(
            f"the dashboard has room for {_MASK_BITS} categories; use fewer age bands"
        )
    return categories
