"""Classify benefit codes and aggregate each person's allocations into one record."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import KEY, MISSING, MODELLED_PROCESS, RAW_OUTCOME, YEAR
from aidlens.errors import DataContractError
from aidlens.functions.expressions import (
    LIST_SEPARATOR,
    first_match,
    flag,
    evaluate_once,
    percent,
)
from aidlens.functions.text import normalise_code, trim_whitespace
from aidlens.sources.workspace import collect_bounded

CODE_COLUMN = "beneficio_beca_fscu"

# Valid benefit kinds, in order of precedence for determining a person's benefit type.
KINDS = ("GRATUIDAD", "FSCU", "BECA", "OTRO")
# Kind assigned to codes that have been seen before but are not recognised as benefits.
UNDER_REVIEW = "EN_REVISION"

KIND_FLAGS = tuple(f"tiene_{kind.lower()}" for kind in KINDS)
CODE_LISTS = ("beneficios_validos", "beneficios_asignados_raw")

# Benefit match statuses. A person's status is the maximum across their allocations.
NO_RECORD, ONLY_UNKNOWN, VALID = 0, 1, 2

MAX_CATALOG_CODES = 100_000
# Sentinel for any unknown code. It cannot collide with real codes, which are uppercase.
ANY_CODE = "all"


@dataclass(frozen=True)
class Catalog:
    """Mapping of known benefit codes to their kinds, small enough to inline in column expressions."""

    kinds: Mapping[str, str]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Catalog":
        """Load the catalogue from a table with `code` and `kind` columns."""
        return cls(
            dict(
                collect_bounded(
                    table.select("code", "kind"), MAX_CATALOG_CODES, "catalogued codes"
                )
            )
        )

    def revised(self, overrides: Mapping[str, str] | None) -> "Catalog":
        """Return a copy with `overrides` applied. If None, reclassify codes under review as scholarships."""
        if overrides is None:
            overrides = {
                code: "BECA"
                for code, kind in self.kinds.items()
                if kind == UNDER_REVIEW
            }
        for code, kind in overrides.items():
            if kind not in (*KINDS, UNDER_REVIEW) or not code.strip():
                raise DataContractError(
                    f"a revision cannot give the code {code!r} the kind {kind!r}"
                )
        return Catalog(
            {
                **self.kinds,
                **{code.strip().upper(): kind for code, kind in overrides.items()},
            }
        )

    def is_kind(self, code: Column, *kinds: str) -> Column:
        """Check whether the code belongs to one of the given kinds."""
        return code.isin(
            sorted(
                known_code for known_code, kind in self.kinds.items() if kind in kinds
            )
        )

    def is_valid(self, code: Column) -> Column:
        """Check whether the code is a recognised benefit."""
        return self.is_kind(code, *KINDS)

    def standing(self, code: Column) -> Column:
        """Return the match status of a non-empty code: `VALID` or `ONLY_UNKNOWN`."""
        return F.when(self.is_valid(code), VALID).otherwise(ONLY_UNKNOWN)

    def code_class(self, code: Column) -> Column:
        """Classify a code as 'empty', 'valid', 'unknown_seen' (under review) or 'unknown_new'."""
        cases = [
            (code == "", "empty"),
            (self.is_valid(code), "valid"),
            (self.is_kind(code, UNDER_REVIEW), "unknown_seen"),
        ]
        return first_match(cases, "unknown_new")


def normalise_allocations(allocations: DataFrame) -> DataFrame:
    """Trim the key and add `code`, the trimmed, uppercased benefit code. Nulls in either become empty strings."""
    trimmed = allocations.withColumn(
        KEY, evaluate_once(F.coalesce(trim_whitespace(KEY), F.lit("")))
    )
    return trimmed.withColumn(
        "code", evaluate_once(F.coalesce(normalise_code(CODE_COLUMN), F.lit("")))
    )


def get_valid_allocations(allocations: DataFrame) -> DataFrame:
    """Return the normalised allocations with a non-empty key and code."""
    return normalise_allocations(allocations).filter(
        (F.col(KEY) != "") & (F.col("code") != "")
    )


def person_codes(allocations: DataFrame, scope: Sequence[str] = (YEAR,)) -> DataFrame:
    """Collect the sorted, distinct `codes` for each person and scope.

    Partial aggregation reduces rows to sets before the shuffle, so even a placeholder key with millions of rows
    shuffles only one small set per task.
    """
    grouped = get_valid_allocations(allocations).groupBy(*scope, KEY)
    return grouped.agg(F.sort_array(F.collect_set("code")).alias("codes"))


def get_person_standings(allocations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the highest match status (`standing`) for each person and year with at least one code."""
    grouped = get_valid_allocations(allocations).groupBy(YEAR, KEY)
    return grouped.agg(F.max(catalog.standing(F.col("code"))).alias("standing"))


def merge_codes(*code_columns: str) -> Column:
    """Merge code arrays into one sorted, deduplicated array, treating null arrays as empty."""
    arrays = [
        F.coalesce(column, F.array().cast("array<string>")) for column in code_columns
    ]
    return F.sort_array(F.array_distinct(F.concat(*arrays)))


def with_benefit_columns(persons: DataFrame, catalog: Catalog) -> DataFrame:
    """Derive the code lists, kind flags, benefit type and three-state outcome from `codes`.

    The outcome is 1 if any code is valid and 0 if there are no codes. It is null if all codes are unknown,
    to avoid mislabelling the person as unsuccessful.
    """

    def has_kind(kind: str) -> Column:
        return flag(F.exists("codes", lambda code: catalog.is_kind(code, kind)))

    flagged = persons.withColumns(
        {
            "beneficios_validos": F.array_join(
                F.filter("codes", catalog.is_valid), LIST_SEPARATOR
            ),
            "beneficios_asignados_raw": F.array_join("codes", LIST_SEPARATOR),
            **{name: has_kind(kind) for name, kind in zip(KIND_FLAGS, KINDS)},
        }
    )
    has_no_codes = F.size("codes") == 0
    type_cases = [(F.col(name) == 1, kind) for name, kind in zip(KIND_FLAGS, KINDS)]
    return flagged.withColumns(
        {
            "tipo_beneficio": first_match(
                [*type_cases, (has_no_codes, "SIN_BENEFICIO")], "BENEFICIO_DESCONOCIDO"
            ),
            RAW_OUTCOME: first_match(
                [(F.greatest(*KIND_FLAGS) == 1, 1), (has_no_codes, 0)]
            ),
        }
    )


def has_multiple_benefits(catalog: Catalog) -> Column:
    """Check whether `codes` contains more than one valid code."""
    return F.size(F.filter("codes", catalog.is_valid)) > 1


def summarise_codes(allocations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the code class, row count and distinct person count for each year and code."""
    per_person = normalise_allocations(allocations).groupBy(YEAR, "code", KEY).count()
    per_code = per_person.groupBy(YEAR, "code").agg(
        F.sum("count").alias("n_rows"), F.count_if(F.col(KEY) != "").alias("n_persons")
    )
    code_class = catalog.code_class(F.col("code")).alias("code_class")
    return per_code.select(YEAR, "code", code_class, "n_rows", "n_persons")


def unknown_codes(allocations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the class and row count, per year, of each non-empty code that is not a valid benefit."""
    raw_counts = allocations.groupBy(YEAR, CODE_COLUMN).count()
    per_code = raw_counts.groupBy(YEAR, normalise_code(CODE_COLUMN).alias("code")).agg(
        F.sum("count").alias("n_rows")
    )
    code = F.col("code")
    return per_code.filter((code != "") & ~catalog.is_valid(code)).withColumn(
        "code_class", catalog.code_class(code)
    )


def unknown_code_counts(
    allocations: DataFrame, staging: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count the persons with each unknown code per year.

    `only_unknown` counts those with no valid code, and `excluded_applicants` the subset of those found in `staging`.
    `staging` must be unique by year and key. Every year in `allocations` also gets an `ANY_CODE` rollup row.
    """
    unknown = F.filter("codes", lambda code: ~catalog.is_valid(code))
    persons = (
        person_codes(allocations)
        .withColumn("unknown", evaluate_once(unknown))
        .filter(F.size("unknown") > 0)
    )
    has_only_unknown = F.size("unknown") == F.size("codes")
    flagged = persons.join(
        staging.select(YEAR, KEY, F.lit(True).alias("staged")), [YEAR, KEY], "left"
    ).select(
        YEAR,
        F.explode(F.array_append("unknown", ANY_CODE)).alias("code"),
        F.lit(1).alias("n_persons"),
        flag(has_only_unknown).alias("only_unknown"),
        flag(has_only_unknown & F.col("staged")).alias("excluded_applicants"),
    )
    count_columns = flagged.columns[2:]
    zero_counts = allocations.select(
        YEAR, F.lit(ANY_CODE), *[F.lit(0).alias(name) for name in count_columns]
    )
    return (
        flagged.union(zero_counts)
        .groupBy(YEAR, "code")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def match_counts(
    applications: DataFrame, allocations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count distinct applicants with a valid code, only unknown codes or no code, per year and process."""
    process = F.coalesce("proceso", F.lit(MISSING)).alias("proceso")
    persons = (
        applications.select(YEAR, trim_whitespace(KEY).alias(KEY), process)
        .filter(F.col(KEY) != "")
        .distinct()
    )
    match_status = F.coalesce("standing", F.lit(NO_RECORD))
    counts = (
        persons.join(get_person_standings(allocations, catalog), [YEAR, KEY], "left")
        .groupBy(YEAR, "proceso")
        .agg(
            F.count("*").alias("n_persons"),
            F.count_if(match_status == VALID).alias("matched_valid"),
            F.count_if(match_status == ONLY_UNKNOWN).alias("only_unknown"),
            F.count_if(match_status == NO_RECORD).alias("no_record"),
        )
    )
    return counts.withColumns(
        {
            "valid_pct": percent("matched_valid", "n_persons"),
            "resolved_rate_pct": percent(
                "matched_valid", F.col("n_persons") - F.col("only_unknown")
            ),
        }
    )


def recipient_counts(
    applications: DataFrame, allocations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count distinct persons with a code by year and `application` category.

    The category is 'modelled' if any of the person's applications that year was in the modelled process,
    'other_process' if they applied only outside it, and 'none' if they did not apply.
    """
    has_modelled = F.bool_or(F.col("proceso").eqNullSafe(MODELLED_PROCESS))
    applicants = applications.groupBy(YEAR, trim_whitespace(KEY).alias(KEY)).agg(
        has_modelled.alias("modelled")
    )
    category = first_match(
        [(F.col("modelled"), "modelled"), (~F.col("modelled"), "other_process")], "none"
    )
    match_status = F.col("standing")
    return (
        get_person_standings(allocations, catalog)
        .join(applicants, [YEAR, KEY], "left")
        .groupBy(YEAR, category.alias("application"))
        .agg(
            F.count("*").alias("n_persons"),
            F.count_if(match_status == VALID).alias("with_valid_code"),
            F.count_if(match_status == ONLY_UNKNOWN).alias("only_unknown"),
        )
    )


def type_counts(staging: DataFrame, catalog: Catalog) -> DataFrame:
    """Count applicants, and those with multiple valid codes, by year and benefit type, and add their yearly share."""
    counts = staging.groupBy(YEAR, "tipo_beneficio").agg(
        F.count("*").alias("applicants"),
        F.count_if(has_multiple_benefits(catalog)).alias("with_several_benefits"),
    )
    # Each year has one row per benefit type at this point, so the window partitions are tiny.
    return counts.withColumn(
        "share_pct",
        percent("applicants", F.sum("applicants").over(Window.partitionBy(YEAR))),
    )
