"""Jobs that process the scoring service's recorded requests and logs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import MODEL_VARIABLES
from aidlens.functions.times import utc_date
from aidlens.operators import admission, requests, service_logs
from aidlens.operators.admission import RateLimit
from aidlens.operators.counting import top_n_per_group
from aidlens.operators.requests import EXPLAIN, MODEL_PATHS, PREDICT
from aidlens.operators.scoring import (
    PROFILE_GROUP_KEYS,
    FrozenModel,
    rank_contributions,
)
from aidlens.operators.sketches import approx_quantiles
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_table, repartition_small_scan
from aidlens.sources.workspace import checkpoint

__all__ = [
    "request_validation",
    "score_requests",
    "explain_requests",
    "request_admission",
    "serving_replay",
    "service_log_summary",
    "approx_latency_quantiles",
]

MAX_FAILURES_LISTED = 10


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each scoring request and report its missing, extra or invalid fields.

    Writes `rejected_requests`, without the submitted values.
    """
    validated_df = requests.validate_requests(
        repartition_small_scan(_read_requests(spark, data_dir, MODEL_PATHS))
    )
    results_df = checkpoint(validated_df.drop(*MODEL_VARIABLES))
    OutputFolder(spark, output_dir, "request_validation").write_table(
        "rejected_requests", requests.rejected(results_df)
    )
    return results_df.select(
        "request_id", F.isnull("reason").alias("accepted"), "reason", "bad_fields"
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every valid prediction request with the frozen model.

    Writes `answers` and `rejected_requests`; neither contains feature values or client addresses.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    out = OutputFolder(spark, output_dir, "score_requests")
    responses_df = checkpoint(
        requests.respond(
            repartition_small_scan(_read_requests(spark, data_dir, [PREDICT])), model
        )
    )
    predictions_df, _ = run_concurrently(
        spark,
        partial(
            out.write_table, "answers", requests.format_responses(responses_df, model)
        ),
        partial(out.write_table, "rejected_requests", requests.rejected(responses_df)),
    )
    return predictions_df.select(
        "request_id",
        "probabilidad",
        "probabilidad_pct",
        "clasificacion",
        "sobre_umbral",
    )


def explain_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    n_factors: int = len(MODEL_VARIABLES),
) -> DataFrame:
    """Return the top `n_factors` feature contributions by magnitude for every valid explanation request.

    Writes `explanations`, which also includes each request's additivity error, and `rejected_requests`.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    out = OutputFolder(spark, output_dir, "explain_requests")
    validated_df = checkpoint(
        requests.validate_requests(
            repartition_small_scan(_read_requests(spark, data_dir, [EXPLAIN]))
        )
    )
    top_contributions_df = (
        rank_contributions(
            model.explain(
                repartition_small_scan(
                    requests.filter_accepted(validated_df), *PROFILE_GROUP_KEYS
                )
            )
        )
        .filter(F.col("factor_rank") <= n_factors)
        .withColumnRenamed("probability", "probabilidad")
        .withColumn("note", F.lit(requests.EXPLANATION_NOTE))
    )
    explanations_df, _ = run_concurrently(
        spark,
        partial(out.write_table, "explanations", top_contributions_df),
        partial(out.write_table, "rejected_requests", requests.rejected(validated_df)),
    )
    output_columns = [
        "input_value",
        "probabilidad",
        "base_value",
        "contribution",
        "direction",
        "factor_rank",
        "intensity",
    ]
    return explanations_df.select("request_id", "variable", *output_columns)


def request_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Mapping[str, int] = admission.LIMITS,
    window_seconds: float = admission.WINDOW_SECONDS,
) -> DataFrame:
    """Apply the per-client rate limit and return each request's admission status and, if throttled, retry delay."""
    arrivals_df = admission.select_arrivals(read_table(spark, data_dir, "api_requests"))
    decisions_df = admission.apply_rate_limit(
        arrivals_df, RateLimit(limits, window_seconds)
    )
    return decisions_df.select(
        "request_id",
        *admission.CALLER_KEYS,
        F.isnull("retry_after").alias("admitted"),
        "retry_after",
    )


def serving_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    limits: Mapping[str, int] = admission.LIMITS,
    window_seconds: float = admission.WINDOW_SECONDS,
) -> DataFrame:
    """Replay requests through rate limiting, validation and scoring, and aggregate the responses by day and path.

    Rate limiting takes precedence, as in the service, so invalid requests also count against the quota.
    """
    model = FrozenModel.load(spark, model_dir or data_dir)
    requests_df = admission.with_client_id(
        repartition_small_scan(_read_requests(spark, data_dir, MODEL_PATHS))
    )
    # Each response is independent of other requests, so score first and drop the request bodies before rate limiting.
    responses_df = checkpoint(
        requests.respond(requests_df, model, [*admission.CALLER_KEYS, "received_at"])
    )
    is_admitted = F.isnull("retry_after")
    is_valid = F.isnull("reason")
    return (
        admission.with_retry_after(responses_df, RateLimit(limits, window_seconds))
        .groupBy(utc_date("received_at").alias("request_day"), "url_path")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~is_admitted).alias("n_rate_limited"),
            F.count_if(is_admitted & ~is_valid).alias("n_invalid"),
            F.count_if(is_admitted & is_valid).alias("n_answered"),
            F.count_if(is_admitted & is_valid & (F.col("predicted") == 1)).alias(
                "n_above_threshold"
            ),
            F.avg(F.when(is_admitted & is_valid, F.col("probability"))).alias(
                "mean_probability"
            ),
        )
    )


def service_log_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise outcomes, latency and throughput per endpoint from the service logs.

    Writes `unparsable_lines` and, under `reports`, `line_counts` by line type, `status_counts` and
    the first ten `technical_failures` per endpoint.
    """
    out = OutputFolder(spark, output_dir, "service_log_summary")
    parsed_df = checkpoint(
        service_logs.parse_lines(
            repartition_small_scan(read_table(spark, data_dir, "service_logs"))
        )
    )
    request_lines_df = service_logs.filter_request_lines(parsed_df)
    failures_df = request_lines_df.filter(service_logs.is_technical_failure()).drop(
        "latency_ms"
    )
    reports = {
        "line_counts": parsed_df.groupBy("kind").count(),
        "status_counts": request_lines_df.groupBy("url_path", "status_code").count(),
        "technical_failures": top_n_per_group(
            failures_df, ["url_path"], ["logged_at", "line_id"], MAX_FAILURES_LISTED
        ),
    }
    return run_concurrently(
        spark,
        partial(service_logs.summarise, request_lines_df, ["url_path"]),
        partial(
            out.write_table,
            "unparsable_lines",
            service_logs.filter_unparsable_lines(parsed_df),
        ),
        *[
            partial(out.write_json, f"reports/{name}", df)
            for name, df in reports.items()
        ],
    )[0]


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and p95 latency of successful requests, by day and endpoint."""
    parsed_df = service_logs.parse_lines(
        repartition_small_scan(read_table(spark, data_dir, "service_logs"))
    )
    latencies_df = (
        service_logs.filter_request_lines(parsed_df)
        .dropna(subset="latency_ms")
        .withColumn("log_day", utc_date("logged_at"))
    )
    quantiles_df = approx_quantiles(
        latencies_df,
        ["log_day", "url_path"],
        "latency_ms",
        {"median_ms": 0.5, "p95_ms": 0.95},
    )
    return quantiles_df.drop("min_value").withColumnRenamed("max_value", "max_ms")


def _read_requests(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "api_requests").filter(
        F.col("url_path").isin(*paths)
    )
