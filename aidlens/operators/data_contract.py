"""Validate source data against the data contract before any downstream processing.

Errors fail the build. Warnings are only reported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import ALLOCATIONS, APPLICATIONS, KEY, MODELLED_PROCESS, YEAR
from aidlens.errors import DataContractError
from aidlens.functions.expressions import (
    LIST_SEPARATOR,
    collect_sorted,
    first_match,
    evaluate_once,
    make_struct,
)
from aidlens.functions.text import parse_decimal, normalise_code
from aidlens.operators.benefits import CODE_COLUMN
from aidlens.operators.counting import top_n_per_group, value_counts
from aidlens.sources.decoding import READABLE
from aidlens.sources.workspace import checkpoint

ERROR, WARNING = "error", "warning"

REQUIRED_COLUMNS = {
    APPLICATIONS: (
        KEY,
        "proceso",
        "nem",
        "quintil_se4",
        "cod_depe",
        "genero",
        "nacionalidad",
    ),
    ALLOCATIONS: (KEY, CODE_COLUMN),
}
CHECKED_COLUMNS = (*REQUIRED_COLUMNS[APPLICATIONS], CODE_COLUMN)
YEARS_WITH_BIRTH_DATE = (2024, 2025)
# Inclusive (min, max) code ranges. Values are truncated first, so 2.7 is validated as 2.
CODE_DOMAINS = {
    "quintil_se4": (1, 5),
    "cod_depe": (1, 6),
    "genero": (0, 2),
    "nacionalidad": (0, 2),
}
GRADE_RANGE = (100, 700)

MISSING_PROCESS = "missing_required_process"
INVALID_DOMAIN = "invalid_domain"
GRADE_OUT_OF_RANGE = "nem_outside_expected_range"

MAX_BAD_VALUES_SHOWN = 20
MAX_ERRORS_SHOWN = 5

_FINDING_KEYS = [YEAR, "column_name", "finding"]


@dataclass(frozen=True)
class _RecordRule:
    """A record-level validation rule. `offenders` is the aggregate expression that counts a file's violations."""

    dataset: str
    finding: str
    column: str
    severity: str
    offenders: Column


def check_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Validate each file and add `errors`, `warnings` and `valid` (readable and free of errors).

    Each finding has `finding`, `column_name`, `severity` and, for record-level rules, `n_rows`. Unreadable files
    have no findings, and a rule is skipped if its column is missing from the file.
    """
    rules = _build_record_rules()
    parsed = records.withColumns(
        {name: parse_decimal(name) for name in ("nem", *CODE_DOMAINS)}
    )
    file_stats = parsed.groupBy("file_id").agg(
        F.array(*[rule.offenders for rule in rules]).alias("offenders"),
        F.bool_or(normalise_code("proceso") == MODELLED_PROCESS).alias("has_process"),
    )

    def has_column(dataset: str, column: str, expected: bool = True) -> Column:
        return (F.col("dataset") == dataset) & (
            F.array_contains("header", column.upper()) == expected
        )

    missing_birth_date = has_column(APPLICATIONS, "fec_nac", False) & F.col(YEAR).isin(
        *YEARS_WITH_BIRTH_DATE
    )
    missing_process = has_column(APPLICATIONS, "proceso") & ~F.col(
        "has_process"
    ).eqNullSafe(True)
    findings = [
        _make_finding(
            has_column(dataset, column, False), "missing_columns", column, ERROR
        )
        for dataset, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    findings.append(
        _make_finding(missing_birth_date, "missing_birth_date_column", "fec_nac", ERROR)
    )
    findings.append(_make_finding(missing_process, MISSING_PROCESS, "proceso", ERROR))
    for index, rule in enumerate(rules):
        n_rows = F.col("offenders")[index]
        is_violated = has_column(rule.dataset, rule.column) & (n_rows > 0)
        findings.append(
            _make_finding(is_violated, rule.finding, rule.column, rule.severity, n_rows)
        )

    checked = files.join(file_stats, "file_id", "left").withColumn(
        "findings", F.array(*findings)
    )
    return checked.select(
        *files.columns,
        F.filter("findings", lambda finding: finding.severity == ERROR).alias("errors"),
        F.filter("findings", lambda finding: finding.severity == WARNING).alias(
            "warnings"
        ),
    ).withColumn("valid", (F.col("status") == READABLE) & (F.size("errors") == 0))


def check_values(applications: DataFrame) -> DataFrame:
    """Return the process, domain and range findings for each loaded year, with examples of invalid values."""
    candidates = checkpoint(_count_suspect_values(applications))
    violations = (
        candidates.groupBy(_FINDING_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.count_if(F.col("example.process") == MODELLED_PROCESS).alias("modelled"),
        )
        .filter(F.col("modelled") == 0)
    )
    is_warning = F.col("finding") == GRADE_OUT_OF_RANGE
    return violations.join(_collect_examples(candidates), _FINDING_KEYS, "left").select(
        *_FINDING_KEYS,
        F.when(is_warning, WARNING).otherwise(ERROR).alias("severity"),
        F.when(F.col("finding") != MISSING_PROCESS, F.col("n")).alias("n_rows"),
        F.when(~is_warning, F.concat_ws(LIST_SEPARATOR, "examples")).alias(
            "bad_values"
        ),
    )


def fail_on_errors(findings: DataFrame) -> None:
    """Raise `DataContractError` if any finding is an error, listing up to `MAX_ERRORS_SHOWN` of them."""
    errors = (
        findings.filter(F.col("severity") == ERROR)
        .drop("severity")
        .take(MAX_ERRORS_SHOWN)
    )
    if errors:
        raise DataContractError(
            "the data contract is broken: "
            + "; ".join(str(row.asDict()) for row in errors)
        )


def _count_suspect_values(applications: DataFrame) -> DataFrame:
    """Count the rows (`n`) for each potentially invalid value (`example`) by year, column and finding.

    All process values are included, because a missing modelled process can only be detected across a whole year.
    """
    column = F.col("column_name")
    number = F.col("number")
    finding = first_match(
        [
            (column == "proceso", MISSING_PROCESS),
            ((column == "nem") & ~number.between(*GRADE_RANGE), GRADE_OUT_OF_RANGE),
            *[
                ((column == name) & _outside_domain(number, name), INVALID_DOMAIN)
                for name in CODE_DOMAINS
            ],
        ]
    )
    # Codes sort numerically and processes lexicographically; the unused struct field is null.
    example = make_struct(
        code=F.when(column.isin(*CODE_DOMAINS), _truncate(number)),
        process=F.when(column == "proceso", normalise_code("value")),
    )
    return (
        value_counts(applications, ["proceso", "nem", *CODE_DOMAINS], [YEAR])
        .withColumn("number", evaluate_once(parse_decimal("value")))
        .withColumns({"finding": finding, "example": example})
        .filter(F.col("finding").isNotNull())
        .groupBy(*_FINDING_KEYS, "example")
        .agg(F.sum("n").alias("n"))
    )


def _collect_examples(candidates: DataFrame) -> DataFrame:
    """Collect each finding's first codes or processes, in ascending order, into the string array `examples`."""
    non_null_df = candidates.filter(
        F.col("example.code").isNotNull() | F.col("example.process").isNotNull()
    )
    formatted = F.transform(
        collect_sorted("example"),
        lambda x: F.nvl(x.process, F.format_string("%.0f", x.code)),
    )
    top_examples = top_n_per_group(
        non_null_df, _FINDING_KEYS, ["example"], MAX_BAD_VALUES_SHOWN
    )
    return top_examples.groupBy(_FINDING_KEYS).agg(formatted.alias("examples"))


def _build_record_rules() -> list[_RecordRule]:
    def count_out_of_domain(name: str) -> Column:
        return F.count_if(_outside_domain(F.col(name), name))

    n_out_of_range = F.count_if(~F.col("nem").between(*GRADE_RANGE))
    return [
        *[
            _RecordRule(
                APPLICATIONS, INVALID_DOMAIN, name, ERROR, count_out_of_domain(name)
            )
            for name in CODE_DOMAINS
        ],
        _RecordRule(APPLICATIONS, GRADE_OUT_OF_RANGE, "nem", WARNING, n_out_of_range),
        _RecordRule(
            APPLICATIONS,
            "duplicated_mrun",
            KEY,
            WARNING,
            F.count(KEY) - F.count_distinct(KEY),
        ),
        _RecordRule(APPLICATIONS, "null_mrun", KEY, WARNING, F.count_if(F.isnull(KEY))),
        _RecordRule(ALLOCATIONS, "null_mrun", KEY, WARNING, F.count_if(F.isnull(KEY))),
        _RecordRule(
            ALLOCATIONS,
            "empty_benefit_code",
            CODE_COLUMN,
            WARNING,
            F.count_if(F.isnull(CODE_COLUMN)),
        ),
    ]


def _make_finding(
    condition: Column,
    finding: str,
    column: str,
    severity: str,
    n_rows: Column | None = None,
) -> Column:
    n_rows = F.lit(n_rows).cast("bigint")
    return F.when(
        condition,
        make_struct(
            finding=finding,
            column_name=column.upper(),
            severity=severity,
            n_rows=n_rows,
        ),
    )


def _truncate(number: Column) -> Column:
    return F.when(number == F.rint(number), number).otherwise(number - number % 1)


def _outside_domain(number: Column, name: str) -> Column:
    return ~_truncate(number).between(*CODE_DOMAINS[name])
