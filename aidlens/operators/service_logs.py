"""Request outcome and latency metrics from the scoring service's JSON Lines logs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.documents import json_number, parse_json_object, json_string
from aidlens.functions.expressions import (
    first_match,
    evaluate_once,
    percent,
    make_struct,
)
from aidlens.functions.times import SECOND, parse_iso_timestamp
from aidlens.operators.ordering import quantile, running_totals, value_at

REQUEST_EVENTS = ("request_completed", "request_failed", "rate_limit_exceeded")
OK, RATE_LIMITED = 200, 429
OUTCOME_COUNTS = ("requests", "ok", "rate_limited", "technical_failures")

# String fields coerce any JSON value to text, so fields whose JSON type matters are read as variants.
_LOG_SCHEMA = """struct<
    timestamp: string, event: string, error_type: string, path: variant, status_code: variant, duration_ms: variant>"""
_REQUEST = "request"
_OTHER_EVENT = "other_event"
_UNPARSABLE = "unparsable"


def parse_lines(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate log lines; split the result with `filter_request_lines` and `filter_unparsable_lines`.

    Lines are parsed before deduplication, so raw text is only shuffled for unparsable lines.
    """
    entry = F.col("entry")
    typed_entry = make_struct(
        **{name: entry[name] for name in ("event", "error_type")},
        logged_at=parse_iso_timestamp(entry.timestamp),
        path=json_string(entry.path),
        status_code=json_number(entry.status_code),
        duration_ms=json_number(entry.duration_ms),
    )
    parsed = logs.withColumn(
        "entry", evaluate_once(parse_json_object(F.col("line"), _LOG_SCHEMA))
    ).withColumn("entry", evaluate_once(typed_entry))
    is_request = entry.event.isin(*REQUEST_EVENTS)
    has_required_fields = entry.logged_at.isNotNull() & entry.path.isNotNull()
    kind = first_match(
        [(is_request & has_required_fields, _REQUEST), (~is_request, _OTHER_EVENT)],
        _UNPARSABLE,
    )
    return parsed.select(
        "line_id",
        kind.alias("kind"),
        F.when(kind == _UNPARSABLE, F.col("line")).alias("line"),
        "entry.logged_at",
        entry.path.alias("url_path"),
        F.when(entry.status_code % 1 == 0, entry.status_code.try_cast("int")).alias(
            "status_code"
        ),
        "entry.error_type",
        F.when(entry.status_code == OK, entry.duration_ms).alias("latency_ms"),
    ).distinct()


def filter_request_lines(parsed: DataFrame) -> DataFrame:
    """Return the request log lines; `latency_ms` is only set for successful requests."""
    return parsed.filter(F.col("kind") == _REQUEST).drop("kind", "line")


def filter_unparsable_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that are not JSON objects or are missing a required event, timestamp or path."""
    return parsed.filter(F.col("kind") == _UNPARSABLE).select("line_id", "line")


def is_technical_failure() -> Column:
    """Return whether a request's status code is null or anything other than 200 (OK) or 429 (rate limited)."""
    return ~F.coalesce(F.col("status_code").isin(OK, RATE_LIMITED), F.lit(False))


def outcome_counts() -> list[Column]:
    """Return the aggregate expressions for the `OUTCOME_COUNTS` columns."""
    status = F.col("status_code")
    counts = [
        F.count("*"),
        *map(
            F.count_if, [status == OK, status == RATE_LIMITED, is_technical_failure()]
        ),
    ]
    return [count.alias(name) for count, name in zip(counts, OUTCOME_COUNTS)]


def summarise(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute outcome counts and percentages, exact latency statistics and throughput per group.

    The 95th percentile is the latency at the nearest rank, rounding half to even.
    """
    timestamp_micros = F.unix_micros("logged_at")
    per_latency = requests.groupBy(*by, F.col("latency_ms").alias("value")).agg(
        *outcome_counts(),
        F.count("latency_ms").alias("n"),
        F.min(timestamp_micros).alias("first"),
        F.max(timestamp_micros).alias("last"),
    )
    n_requests, n_ok = F.sum("requests"), F.sum("ok")
    return (
        running_totals(per_latency, by, "value", ["n"])
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in OUTCOME_COUNTS],
            percent(n_ok, n_requests).alias("success_pct"),
            percent(n_ok + F.sum("rate_limited"), n_requests).alias("controlled_pct"),
            F.try_divide(F.sum(F.col("n") * F.col("value")), F.sum("n")).alias(
                "mean_ms"
            ),
            quantile(Fraction(1, 2)).alias("median_ms"),
            value_at("bround(0.95BD * (n_total - 1))").alias("p95_ms"),
            F.max("value").alias("max_ms"),
            F.try_divide(n_requests, (F.max("last") - F.min("first")) / SECOND).alias(
                "requests_per_second"
            ),
        )
    )
