"""Merge each run's drift and performance reports, and compare released reports with rebuilt ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.documents import TEXT_FIELDS, field, parse_json_object
from aidlens.functions.expressions import (
    first_match,
    join_sorted,
    alias_columns,
    evaluate_once,
    make_struct,
)
from aidlens.functions.text import parse_decimal
from aidlens.operators.status import STABLE, UNKNOWN, policy_for_status, worst_status

RELEASED, REBUILT = "release", "ci"
DRIFT_ALERT = "data_drift"
PERFORMANCE_ALERT = "performance"

ARTEFACT_FIELDS = (
    "model_version",
    "baseline_year",
    "monitoring_year",
    "data_drift",
    "performance",
    "overall_status",
    "alerts",
)
NOTE = "Statuses follow operational rules of thumb; they are not statistical tests."

# Matches one token of a JSON-serialized variant: a string, a number, or any other single character.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|.'


class _ReportLayout(NamedTuple):
    """JSON field names and alert type for one kind of report."""

    kind: str
    largest: str
    entries: str
    amount: str
    alert_type: str


_DRIFT_LAYOUT = _ReportLayout("drift", "max_psi", "features", "psi", DRIFT_ALERT)
_PERFORMANCE_LAYOUT = _ReportLayout(
    "performance", "max_degradation", "metrics", "degradation", PERFORMANCE_ALERT
)


def build_alert(
    alert_type: str, subject: Column, amount: Column, status: Column
) -> Column:
    """Build an alert struct for a feature or metric, or null if its status is stable."""
    alert = make_struct(
        alert_type=alert_type, subject=subject, amount=amount, status=status
    )
    return F.when(~status.eqNullSafe(STABLE), alert)


def merge_runs(reports: DataFrame) -> DataFrame:
    """Merge released reports into one row per run, with a `complete` flag and any missing parts listed in `lacks`.

    Metrics and statuses are copied from the reports, never recomputed; they are null unless the run is complete.
    """
    released = reports.filter(F.col("origin") == RELEASED)
    joined = _parse_reports(released, _DRIFT_LAYOUT).join(
        _parse_reports(released, _PERFORMANCE_LAYOUT), "run_id", "full"
    )
    drift = F.col("drift")
    performance = F.col("performance")
    missing = F.concat(
        F.coalesce(drift.lacks, F.lit(["drift: report"])),
        F.coalesce(performance.lacks, F.lit(["performance: report"])),
    )
    report_cols = {
        "model_version": drift.model_version,
        "baseline_year": drift.baseline_year,
        "monitoring_year": drift.current_year,
        "drift_status": drift.status,
        "max_psi": drift.largest,
        "performance_status": performance.status,
        "max_degradation": performance.largest,
        "overall_status": worst_status(drift.status, performance.status),
        "alerts": F.concat(drift.alerts, performance.alerts),
    }
    is_complete = F.size(missing) == 0
    cols_if_complete = {
        name: F.when(is_complete, value) for name, value in report_cols.items()
    }
    return joined.select(
        "run_id",
        *alias_columns({"lacks": missing, "complete": is_complete, **cols_if_complete}),
    )


def build_artefacts(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the monitoring artefact for each run."""
    return runs.withColumns(
        {
            "data_drift": make_struct(
                status=F.col("drift_status"), max_psi=F.col("max_psi")
            ),
            "performance": make_struct(
                status=F.col("performance_status"),
                max_degradation=F.col("max_degradation"),
            ),
        }
    ).select(*keys, *ARTEFACT_FIELDS, F.lit(NOTE).alias("note"))


def build_policy_reports(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each run's statuses, alerts and resulting `policy`. A null overall status defaults to 'unknown'."""
    status = F.coalesce("overall_status", F.lit(UNKNOWN))
    return runs.select(
        *keys,
        "model_version",
        "baseline_year",
        "monitoring_year",
        status.alias("monitoring_status"),
        "drift_status",
        "performance_status",
        "alerts",
        policy_for_status(status).alias("policy"),
    )


def compare_report_copies(reports: DataFrame) -> DataFrame:
    """Compare the released and rebuilt report for each run and kind.

    The result holds both bodies, the comparison `status` and the top-level keys that differ. Parsing into variants
    normalizes key order and whitespace at every depth, so formatting does not affect the comparison.
    """

    def select_reports(origin: str) -> DataFrame:
        return reports.filter(F.col("origin") == origin).select(
            "run_id", "kind", F.col("body").alias(origin)
        )

    def normalize_body(origin: str) -> Column:
        values = parse_json_object(F.col(origin), "map<string, variant>")
        return evaluate_once(
            F.transform_values(
                values, lambda _, value: F.coalesce(F.to_json(value), F.lit("null"))
            )
        )

    left, right = F.col("one"), F.col("other")
    differing_keys = F.filter(
        F.array_union(F.map_keys(left), F.map_keys(right)),
        lambda key: ~_json_equal(field(left, key), field(right, key)),
    )
    pairs = (
        select_reports(RELEASED)
        .join(select_reports(REBUILT), ["run_id", "kind"], "full")
        .withColumn("one", normalize_body(RELEASED))
        .withColumn("other", normalize_body(REBUILT))
        .withColumn("differing", evaluate_once(differing_keys))
    )
    has_differences = F.size("differing") > 0
    status_rules = [
        (F.isnull(RELEASED) | F.isnull(REBUILT), "missing"),
        (F.isnull("differing"), "unreadable"),
        (has_differences, "different"),
    ]
    return pairs.select(
        "run_id",
        "kind",
        first_match(status_rules, "equal").alias("status"),
        F.when(has_differences, join_sorted("differing")).alias("differing_fields"),
        RELEASED,
        REBUILT,
    )


def _json_equal(left: Column, right: Column) -> Column:
    """Check two JSON-serialized variants for equality, comparing numbers such as 1.0E-5 and 0.00001 by value."""

    def tokens_equal(a: Column, b: Column) -> Column:
        same_value = a.try_cast("double") == b.try_cast("double")
        for decimal_type in ("decimal(38, 0)", "decimal(38, 24)"):
            same_value &= a.try_cast(decimal_type).eqNullSafe(b.try_cast(decimal_type))
        return ((a == b) | same_value).eqNullSafe(True)

    tokens = [
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
        for text in (left, right)
    ]
    return (
        (left == right) | F.array_min(F.zip_with(*tokens, tokens_equal))
    ).eqNullSafe(True)


def _parse_reports(reports: DataFrame, layout: _ReportLayout) -> DataFrame:
    """Parse reports of one kind into `run_id` and a summary struct column named after that kind."""
    fields = F.col("fields")
    entries = F.col("entries")
    parsed = (
        reports.filter(F.col("kind") == layout.kind)
        .withColumn("fields", evaluate_once(parse_json_object(F.col("body"))))
        .withColumn(
            "entries",
            evaluate_once(F.from_json(field(fields, layout.entries), TEXT_FIELDS)),
        )
    )
    required = F.lit(["overall_status", layout.largest, layout.entries])
    missing = F.coalesce(
        F.array_except(required, F.map_keys(fields)), F.lit(["a complete JSON object"])
    )

    def parse_entry(name: Column) -> Column:
        return make_struct(
            subject=name,
            says=F.from_json(
                field(entries, name), f"status string, {layout.amount} string"
            ),
        )

    def to_alert(entry: Column) -> Column:
        amount = parse_decimal(entry.says[layout.amount], padded=False)
        return build_alert(layout.alert_type, entry.subject, amount, entry.says.status)

    entry_names = F.array_distinct(F.coalesce(F.map_keys(entries), F.array()))
    summary = make_struct(
        lacks=F.transform(
            missing, lambda item: F.concat(F.lit(f"{layout.kind}: "), item)
        ),
        model_version=F.col("model_version"),
        baseline_year=field(fields, "baseline_year").try_cast("int"),
        current_year=field(fields, "current_year").try_cast("int"),
        status=field(fields, "overall_status"),
        largest=parse_decimal(field(fields, layout.largest), padded=False),
        alerts=F.array_compact(
            F.transform(F.transform(entry_names, parse_entry), to_alert)
        ),
    )
    return parsed.select("run_id", evaluate_once(summary).alias(layout.kind))
