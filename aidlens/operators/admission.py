"""Exact replay of the service's sliding-window rate limiter at any traffic volume.

Rejected requests do not count against the limit, so each decision depends on earlier decisions and cannot be
expressed as a window function. Instead, the sequential work is kept to a minimum:

1. Count requests per client, path and slot, where a slot is one window long. A rejection requires more than `limit`
   requests in two adjacent slots, so only slots exceeding half the limit, and their neighbours, are candidates.
2. Aggregate each candidate slot, in parallel, into one bucket row of distinct timestamps and their request counts.
3. Partition by run of consecutive candidate slots. A gap resets the quota, so a client's runs are independent and
   can go to different tasks. Each task scans a run's buckets, skipping from one admission to the next in at most
   `limit` steps per slot. Even for a gateway with continuous traffic, the step count grows only with the time span.
4. Join the requests to the throttled periods emitted by the scan, during which the quota was exhausted.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aidlens.functions.expressions import collect_sorted, first_match
from aidlens.functions.text import trim_whitespace
from aidlens.functions.times import SECOND, period_index
from aidlens.operators.counting import broadcast_if_small, top_n_with_rank
from aidlens.sources.workspace import checkpoint, checkpoint_counted

LIMITS = {"/predict": 30, "/explain": 20}
WINDOW_SECONDS = 60
# Larger slots are split into one-second buckets, so no bucket row holds more than a million timestamps.
REQUESTS_PER_BUCKET = 1_000_000

CALLER_KEYS = ["client_id", "url_path"]
_SLOT_KEYS = [*CALLER_KEYS, "slot"]
_RUN_KEYS = [*CALLER_KEYS, "run"]
_BUCKET_KEYS = [*CALLER_KEYS, "pack_start"]
_INSTANT_KEYS = [*_BUCKET_KEYS, "micros"]
_ARRIVAL_ORDER = ["micros", "request_id"]
# The request with this `rank` at `micros` exhausted the quota; later requests are throttled until `full_until`.
_THROTTLED_PERIOD_SCHEMA = pa.schema(
    {
        "client_id": pa.string(),
        "url_path": pa.string(),
        "pack_start": pa.int64(),
        "micros": pa.int64(),
        "rank": pa.int32(),
        "full_until": pa.int64(),
    }
)


@dataclass(frozen=True)
class RateLimit:
    """Maximum admitted requests per client and path within a sliding window. Unlisted paths are unlimited."""

    limits: Mapping[str, int] = field(default_factory=LIMITS.copy)
    window_seconds: float = WINDOW_SECONDS

    def __post_init__(self):
        if not self.limits or min(self.limits.values()) < 1 or self.window < 1:
            raise ValueError(
                "a rate limit needs a positive window and a limit of at least 1 for some path"
            )

    @property
    def window(self) -> int:
        """The window length in microseconds."""
        return round(self.window_seconds * SECOND)

    def limit(self) -> Column:
        """Return the limit for a request's path, or null if the path is unlimited."""
        return first_match(
            (F.col("url_path") == path, limit) for path, limit in self.limits.items()
        )


def with_client_id(requests: DataFrame) -> DataFrame:
    """Add `client_id`: the first forwarded address for proxied requests, otherwise the peer address."""
    forwarded = F.when(
        F.col("forwarded_for") != "",
        trim_whitespace(F.substring_index("forwarded_for", ",", 1)),
    )
    return requests.withColumn(
        "client_id", F.coalesce(forwarded, "client_host", F.lit("unknown"))
    )


def select_arrivals(requests: DataFrame) -> DataFrame:
    """Select the columns the rate limiter needs: request id, client id, path and arrival time."""
    return with_client_id(requests).select("request_id", *CALLER_KEYS, "received_at")


def apply_rate_limit(
    requests: DataFrame, rule: RateLimit, bucket_size: int = REQUESTS_PER_BUCKET
) -> DataFrame:
    """Deduplicate the output of `select_arrivals` and add `retry_after`."""
    return with_retry_after(checkpoint(requests.distinct()), rule, bucket_size)


def with_retry_after(
    requests: DataFrame, rule: RateLimit, bucket_size: int = REQUESTS_PER_BUCKET
) -> DataFrame:
    """Add `retry_after`: null for admitted requests, otherwise the wait in whole seconds (at least 1).

    `requests` must be deduplicated and have the columns returned by `select_arrivals`. It is scanned three times,
    so it should be materialised first.
    """
    micros, wait = F.col("micros"), F.col("wait")
    timestamped = requests.withColumn("micros", F.unix_micros("received_at"))
    slotted = timestamped.withColumn("slot", period_index(micros, rule.window))
    periods = _find_throttled_periods(
        _find_throttle_candidates(slotted, rule, bucket_size), rule
    )
    active_periods = F.filter(
        "periods",
        lambda p: (micros < p.full_until) & (p.after < F.struct(*_ARRIVAL_ORDER)),
    )
    wait_seconds = (
        F.when(wait < SECOND, 1).otherwise(F.floor(wait / SECOND)).cast("int")
    )
    return (
        slotted.join(periods, _SLOT_KEYS, "left")
        .withColumn("wait", F.get(active_periods, 0).full_until - micros)
        .select(*requests.columns, wait_seconds.alias("retry_after"))
    )


def _find_throttle_candidates(
    requests: DataFrame, rule: RateLimit, bucket_size: int
) -> DataFrame:
    """Return requests in or next to slots above half the limit, with their bucket start and consecutive-slot `run`."""
    slot = F.col("slot")
    offset = F.col("step")
    n_requests = F.col("count")
    limited = requests.where(F.col("url_path").isin(*rule.limits))
    slot_offsets = F.when(n_requests > rule.limit() / 2, F.lit([-1, 0, 1])).otherwise(
        F.lit([0])
    )
    slots, n_slots = checkpoint_counted(
        limited.groupBy(_SLOT_KEYS)
        .count()
        .withColumn("step", F.explode(slot_offsets))
        .groupBy(*CALLER_KEYS, (slot + offset).alias("slot"))
        .agg(
            F.max(n_requests).alias("busiest"),
            F.max(F.when(offset == 0, n_requests)).alias("own"),
        )
        .where((F.col("busiest") > rule.limit() / 2) & F.isnotnull("own"))
        .withColumn(
            "run",
            slot - F.row_number().over(Window.partitionBy(CALLER_KEYS).orderBy(slot)),
        )
        .select(*_SLOT_KEYS, "run", (F.col("own") > bucket_size).alias("crowded"))
    )
    second_start = F.when(
        F.col("crowded"), period_index(F.col("micros"), SECOND) * SECOND
    )
    bucket = F.greatest(slot * rule.window, second_start).alias("pack_start")
    return limited.join(broadcast_if_small(slots, n_slots), _SLOT_KEYS).select(
        *_RUN_KEYS, bucket, *_ARRIVAL_ORDER
    )


def _find_throttled_periods(candidates: DataFrame, rule: RateLimit) -> DataFrame:
    """Return the throttled `periods` for each client, path and slot, at most `limit + 1` per slot."""
    # At most `limit` requests with the same timestamp can be admitted, so the rest cannot affect other decisions.
    ranked = top_n_with_rank(
        candidates, _INSTANT_KEYS, ["request_id"], max(rule.limits.values())
    )
    counts = ranked.groupBy(*_INSTANT_KEYS, "run").agg(F.max("rank").alias("n"))
    buckets = counts.groupBy(*_BUCKET_KEYS, "run").agg(
        collect_sorted(F.struct("micros", "n")).alias("instants")
    )
    sorted_df = buckets.repartition(*_RUN_KEYS).sortWithinPartitions(*_BUCKET_KEYS)
    first_slot, last_slot = (
        period_index(ts, rule.window)
        for ts in (F.col("micros"), F.col("full_until") - 1)
    )
    return (
        sorted_df.mapInArrow(
            _make_partition_scanner(dict(rule.limits), rule.window),
            from_arrow_schema(_THROTTLED_PERIOD_SCHEMA),
        )
        .join(ranked, [*_INSTANT_KEYS, "rank"])
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .groupBy(_SLOT_KEYS)
        .agg(
            F.collect_list(
                F.struct(F.struct(*_ARRIVAL_ORDER).alias("after"), "full_until")
            ).alias("periods")
        )
    )


def _make_partition_scanner(
    limits: dict[str, int], window: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that finds throttled periods in buckets sorted by caller and time."""

    def scan_bucket(
        timestamps: np.ndarray, counts: np.ndarray, expiries: deque
    ) -> Iterator[dict]:
        """Yield a bucket's throttled periods. `expiries` tracks when the caller's last `limit` admissions expire."""
        position = bisect_left(timestamps, expiries[0])
        while position < len(timestamps):
            now, n_admitted = int(timestamps[position]), 0
            while n_admitted < counts[position] and expiries[0] <= now:
                expiries.append(now + window)
                n_admitted += 1
            if expiries[0] > now:
                yield {"micros": now, "rank": n_admitted, "full_until": expiries[0]}
            position = bisect_left(timestamps, expiries[0], position + 1)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller, expiries = None, None
        for batch in batches:
            periods = []
            for bucket, timestamp_counts in zip(
                batch.select(_BUCKET_KEYS).to_pylist(), batch["instants"]
            ):
                if caller != (bucket["client_id"], bucket["url_path"]):
                    caller = (bucket["client_id"], bucket["url_path"])
                    limit = limits[bucket["url_path"]]
                    expiries = deque([-np.inf] * limit, maxlen=limit)
                timestamps, counts = (
                    column.to_numpy() for column in timestamp_counts.values.flatten()
                )
                periods += [
                    bucket | period
                    for period in scan_bucket(timestamps, counts, expiries)
                ]
            yield pa.RecordBatch.from_pylist(periods, _THROTTLED_PERIOD_SCHEMA)

    return scan_partition
