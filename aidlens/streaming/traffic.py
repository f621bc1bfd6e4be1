"""Streaming jobs over the scoring service's requests and logs.

Duplicate requests and log lines share a timestamp, so each batch deduplicates against its own date partitions only.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidlens.domain import DEVELOPMENT_YEAR
from aidlens.functions.times import utc_date, utc_hour_start
from aidlens.operators import admission, drift, requests, service_logs
from aidlens.operators.admission import CALLER_KEYS, RateLimit
from aidlens.operators.counting import broadcast_if_small
from aidlens.operators.requests import MODEL_PATHS, PREDICT
from aidlens.operators.scoring import FrozenModel
from aidlens.operators.service_logs import OUTCOME_COUNTS
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder, get_partition_values
from aidlens.sources.tables import (
    create_empty_df,
    read_table,
    repartition_small_scan,
    stream_table,
)
from aidlens.sources.workspace import checkpoint, checkpoint_counted
from aidlens.streaming.batches import (
    BATCH_ID,
    FILES_PER_BATCH,
    BatchTable,
    SnapshotTable,
    run_stream,
)

__all__ = [
    "stream_score_requests",
    "stream_request_admission",
    "stream_request_drift",
    "stream_log_windows",
]

DAY = "request_day"
ANSWERED, UNPROCESSABLE = 200, 422

_SCHEMAS = {
    "answers": """
        request_id bigint, probabilidad double, probabilidad_pct double, clasificacion int, sobre_umbral boolean,
        threshold double, message string, disclaimer string""",
    "rejected_requests": "request_id bigint, reason string, bad_fields string",
    "arrivals": "request_id bigint, client_id string, url_path string, received_at timestamp",
    "refusals": "request_id bigint, client_id string, url_path string, received_at timestamp, retry_after int",
    "seen_requests": "request_id bigint",
    "value_counts": "feature string, value double, n bigint",
    "daily_drift": "feature string, n_requests bigint, psi double, status string",
    "seen_lines": "line_id bigint",
    "hourly_sums": """
        hour_start timestamp, url_path string, requests bigint, ok bigint, rate_limited bigint,
        technical_failures bigint, n_timed bigint, total_ms double, max_ms double""",
    "hourly": """
        hour_start timestamp, url_path string, requests bigint, ok bigint, rate_limited bigint,
        technical_failures bigint, mean_ms double, max_ms double""",
}
# Unparsable lines have no timestamp, so they are partitioned and deduplicated by ID range.
_UNPARSABLE_SCHEMA = "id_block int, line_id bigint, line string"
_ID_BLOCK_EXPR = "int(pmod(shiftright(line_id, 24), 256))"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Validate and score a stream of prediction requests, deduplicated by `request_id`.

    Appends to `answers` and `rejected_requests`; neither contains profile values or client addresses.
    """
    out = OutputFolder(spark, output_dir, "stream_score_requests")
    model = FrozenModel.load(spark, model_dir or data_dir)
    answers = _daily_table(out, "answers")
    rejections = _daily_table(out, "rejected_requests")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = checkpoint(
            requests.respond(repartition_small_scan(batch_df), model, [DAY])
        )
        days = get_partition_values(responses, DAY)

        def append_new_rows(table: BatchTable, rows: DataFrame) -> None:
            table.add(
                rows.join(table.before(batch_id, days), "request_id", "anti"), batch_id
            )

        run_concurrently(
            spark,
            partial(
                append_new_rows,
                answers,
                requests.format_responses(responses, model, [DAY]),
            ),
            partial(append_new_rows, rejections, requests.rejected(responses, [DAY])),
        )

    stream = _read_request_stream(spark, data_dir, [PREDICT], files_per_batch)
    run_stream(stream.select("request_id", DAY, "body"), out, process_batch, follow)
    all_responses = answers.read().unionByName(
        rejections.read(), allowMissingColumns=True
    )
    status_code = F.when(F.isnull("reason"), ANSWERED).otherwise(UNPROCESSABLE)
    return all_responses.select(
        "request_id",
        status_code.alias("status_code"),
        "reason",
        "probabilidad",
        "clasificacion",
    )


def stream_request_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: Mapping[str, int] = admission.LIMITS,
    window_seconds: float = admission.WINDOW_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Apply the per-client rate limit to the request stream and return the rate-limited requests.

    A late-arriving request can change the decisions for subsequent ones. Each batch therefore re-evaluates its
    clients' requests from their earliest new request onward, seeded with the requests admitted in the preceding
    window. It reads only those date partitions, appends to `arrivals`, and overwrites the `refusals` partitions
    whose decisions changed.
    """
    out = OutputFolder(spark, output_dir, "stream_request_admission")
    rate_limit = RateLimit(limits, window_seconds)
    arrivals = _daily_table(out, "arrivals")
    refusals = SnapshotTable(out, "refusals", _schema("refusals"), (DAY,))
    refusals.recover()

    def merge_refusals(decisions: DataFrame) -> None:
        changed = checkpoint(
            decisions.filter("not retry_after <=> earlier_retry_after").select(
                *refusals.schema.names
            )
        )
        partitions = refusals.folders_of(changed)
        unchanged = refusals.read(partitions).join(changed, "request_id", "anti")
        refusals.rewrite(
            partitions,
            changed.filter(F.isnotnull("retry_after")).unionByName(unchanged),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = checkpoint(
            batch_df.unionByName(
                _read_relevant_history(
                    batch_df, batch_id, arrivals, refusals, rate_limit
                ),
                allowMissingColumns=True,
            )
            .groupBy(*batch_df.columns, utc_date("received_at").alias(DAY))
            .agg(
                (F.count(BATCH_ID) == 0).alias("is_new"),
                F.max("earlier_retry_after").alias("earlier_retry_after"),
            )
        )
        decisions = admission.with_retry_after(affected, rate_limit)
        run_concurrently(
            spark,
            partial(arrivals.add, affected.filter("is_new"), batch_id),
            partial(merge_refusals, decisions),
        )

    run_stream(
        admission.select_arrivals(
            _read_request_stream(spark, data_dir, list(limits), files_per_batch)
        ),
        out,
        process_batch,
        follow,
    )
    return refusals.read().drop(DAY)


def stream_request_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_year: int = DEVELOPMENT_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Compute the daily feature drift (PSI) of accepted requests against the training population.

    Incrementally updates `daily_drift`. State consists of the IDs in `seen_requests` and the daily per-feature
    `value_counts`, so no individual profile is stored.
    """
    out = OutputFolder(spark, output_dir, "stream_request_drift")
    seen_requests = _daily_table(out, "seen_requests")
    value_counts = _daily_table(out, "value_counts")
    # Requests cannot contain nulls, so nulls in the baseline would always register as drift.
    baseline = checkpoint(
        drift.count_feature_values(
            read_table(spark, data_dir, "labelled_cases", [baseline_year])
        ).dropna()
    )

    def publish_drift(days: list[date], current_counts: DataFrame) -> None:
        daily_baseline = baseline.withColumn(
            DAY, F.explode(F.lit(days).cast("array<date>"))
        )
        feature_psi = drift.compute_psi(
            drift.compare_feature_counts(daily_baseline, current_counts, [DAY]), [DAY]
        )
        _publish(
            out,
            "daily_drift",
            feature_psi.withColumnRenamed("n_current", "n_requests").filter(
                "n_requests > 0"
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = get_partition_values(batch_df, DAY)
        accepted = requests.filter_accepted(
            requests.validate_requests(repartition_small_scan(batch_df), [DAY])
        )
        # Cache instead of checkpointing to avoid writing profiles to the shared directory.
        new_requests = accepted.join(
            seen_requests.before(batch_id, days), "request_id", "anti"
        ).persist()
        try:
            batch_counts = checkpoint(drift.count_feature_values(new_requests, [DAY]))
            run_concurrently(
                spark,
                partial(
                    publish_drift,
                    days,
                    batch_counts.unionByName(
                        value_counts.before(batch_id, days).drop(BATCH_ID)
                    ),
                ),
                partial(seen_requests.add, new_requests, batch_id),
                partial(value_counts.add, batch_counts, batch_id),
            )
        finally:
            new_requests.unpersist()

    stream = _read_request_stream(spark, data_dir, list(MODEL_PATHS), files_per_batch)
    run_stream(stream.select("request_id", DAY, "body"), out, process_batch, follow)
    return _read_published(out, "daily_drift")


def stream_log_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Aggregate outcome counts and latency per endpoint and UTC hour from the service log stream.

    Incrementally updates `hourly`, counting late lines by event time, and quarantines malformed lines in
    `unparsable_lines`. State consists of the IDs in `seen_lines` and each batch's partial aggregates in `hourly_sums`.
    """
    out = OutputFolder(spark, output_dir, "stream_log_windows")
    seen_lines = _daily_table(out, "seen_lines")
    hourly_sums = _daily_table(out, "hourly_sums")
    quarantine = BatchTable(
        out, "unparsable_lines", StructType.fromDDL(_UNPARSABLE_SCHEMA), "id_block"
    )
    group_keys = [DAY, "hour_start", "url_path"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(service_logs.parse_lines(repartition_small_scan(batch_df)))
        lines = service_logs.filter_request_lines(parsed).withColumns(
            {DAY: utc_date("logged_at"), "hour_start": utc_hour_start("logged_at")}
        )
        days = get_partition_values(lines, DAY)
        new_lines = lines.join(seen_lines.before(batch_id, days), "line_id", "anti")
        batch_sums = new_lines.groupBy(group_keys).agg(
            *service_logs.outcome_counts(),
            F.count("latency_ms").alias("n_timed"),
            F.sum("latency_ms").alias("total_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
        batch_sums = checkpoint(batch_sums)
        hourly = (
            batch_sums.unionByName(hourly_sums.before(batch_id, days).drop(BATCH_ID))
            .groupBy(group_keys)
            .agg(
                *[F.sum(name).alias(name) for name in OUTCOME_COUNTS],
                F.try_divide(F.sum("total_ms"), F.sum("n_timed")).alias("mean_ms"),
                F.max("max_ms").alias("max_ms"),
            )
        )
        unparsable = service_logs.filter_unparsable_lines(parsed).withColumn(
            "id_block", F.expr(_ID_BLOCK_EXPR)
        )
        quarantined = quarantine.before(
            batch_id, get_partition_values(unparsable, "id_block")
        )
        appends = [
            (seen_lines, new_lines),
            (hourly_sums, batch_sums),
            (quarantine, unparsable.join(quarantined, "line_id", "anti")),
        ]
        run_concurrently(
            spark,
            partial(_publish, out, "hourly", hourly),
            *[partial(table.add, rows, batch_id) for table, rows in appends],
        )

    run_stream(
        stream_table(spark, data_dir, "service_logs", files_per_batch),
        out,
        process_batch,
        follow,
    )
    return _read_published(out, "hourly").drop(DAY)


def _read_relevant_history(
    batch_df: DataFrame,
    batch_id: int,
    arrivals: BatchTable,
    refusals: SnapshotTable,
    rate_limit: RateLimit,
) -> DataFrame:
    """Read the stored requests that a batch may affect or depends on, each with its `earlier_retry_after`.

    For each caller in the batch, returns all requests from their earliest new request onward, plus those admitted
    in the preceding window. Replaying the latter admits them again, which restores the rate limiter's state.
    """
    window = timedelta(microseconds=rate_limit.window)
    received_at = F.col("received_at")
    start = F.col("start")
    caller_starts, n_callers = checkpoint_counted(
        batch_df.groupBy(CALLER_KEYS).agg(F.min(received_at).alias("start"))
    )
    first_day = (
        caller_starts.agg(utc_date(F.min(start) - window)).first()[0] or date.max
    )
    days = [day for day in arrivals.partitions() if day >= first_day.isoformat()]

    def filter_recent(stored: DataFrame) -> DataFrame:
        return stored.join(
            broadcast_if_small(caller_starts, n_callers), CALLER_KEYS
        ).filter(received_at > start - window)

    recent_refusals = filter_recent(refusals.read([f"{DAY}={day}" for day in days]))
    prior_decisions = recent_refusals.selectExpr(
        "request_id", "retry_after as earlier_retry_after"
    )
    history = filter_recent(arrivals.before(batch_id, days)).join(
        prior_decisions, "request_id", "left"
    )
    return history.filter((received_at >= start) | F.isnull("earlier_retry_after"))


def _schema(name: str) -> StructType:
    return StructType.fromDDL(f"{DAY} date, {_SCHEMAS[name]}")


def _daily_table(out: OutputFolder, name: str) -> BatchTable:
    return BatchTable(out, name, _schema(name), DAY)


def _publish(out: OutputFolder, name: str, rows: DataFrame) -> None:
    """Overwrite the date partitions of a result table that are present in `rows`."""
    out.write_partitions(
        name, rows.select(*_schema(name).names).hint("rebalance", DAY), DAY
    )


def _read_published(out: OutputFolder, name: str) -> DataFrame:
    return (
        out.read_table(name, _schema(name))
        if out.has(name)
        else create_empty_df(out.spark, _schema(name))
    )


def _read_request_stream(
    spark: SparkSession, data_dir: str, paths: list[str], files_per_batch: int
) -> DataFrame:
    stream = stream_table(spark, data_dir, "api_requests", files_per_batch)
    return stream.filter(F.col("url_path").isin(paths)).withColumn(
        DAY, utc_date("received_at")
    )
