"""Resolve not-modified WARC revisit records to their original content.

When a server answers a crawler's conditional request with 304, the WARC stores a revisit record with no payload. Its
content comes from the latest earlier full response for the same URL, provided their validators match. Its headers
update the stored response's headers following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only ids and timestamps and is partitioned by time slice to handle skew, so even a URL with a third
of all records is spread across tasks. Payloads are shuffled once, except that those of hot keys are replicated to
every task that holds their revisits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.llm.hot_keys import HotKeys
from aidlens.llm.rows import with_row_ids
from aidlens.llm.urls import canonical_url
from aidlens.sources.workspace import checkpoint

RECORDS_SCHEMA = """
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, truncated boolean,
    status int, headers array<struct<name: string, value: string>>, payload binary"""
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. Excludes payload metadata and hop-by-hop headers.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
SLICE_SECONDS = 900


def resolve_revisits(
    records: DataFrame, permitted_headers: tuple[str, ...] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the columns of `RECORDS_SCHEMA`.

    A revisit qualifies if it has the not-modified profile, or a null profile and status 304. A full response has
    status 200 and a non-null payload of any size (including empty), and is not truncated. The result has `record_id`,
    `url`, `warc_date`, the `response_id` and `response_date` of the latest strictly earlier full response, and an
    `outcome`:

    - `resolved`: the validators match. Only these rows have merged `headers` and a `payload`.
    - `validator_mismatch`: the validators differ. There is no fallback to older responses, as the page has changed.
    - `no_validator`: only the response has a validator, so the match cannot be confirmed. If neither has one, the
      revisit is resolved.
    - `no_response`: there is no earlier full response.
    - `invalid`: the revisit has no URL or no date.

    Ties between responses with the same timestamp are broken by highest `record_id`. Duplicate revisits are preserved,
    null headers are treated as absent, and empty input returns no rows. Other columns are ignored.
    """
    is_full_response = F.expr(
        "lower(warc_type) = 'response' and status = 200 and payload is not null and truncated is not true"
    )
    is_not_modified = F.coalesce(
        F.col("profile").endswith(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    headers = F.coalesce(
        F.filter("headers", lambda header: header["name"].isNotNull()), F.array()
    ).alias("headers")
    columns = ["record_id", "warc_date", headers]
    url = canonical_url(F.col("target_uri")).alias("url")
    revisits = checkpoint(
        records.filter((F.lower("warc_type") == "revisit") & is_not_modified).select(
            *columns, url
        )
    )
    responses = with_row_ids(
        records.filter(is_full_response).select(*columns, "target_uri", "payload"),
        "payload",
    )

    latest_responses = _get_latest_responses(responses, revisits)
    matched_df = HotKeys(latest_responses, ["url", "warc_date"], "n_revisits").join(
        revisits, latest_responses.drop("n_revisits"), "left"
    )
    response_hot_keys = HotKeys(
        latest_responses.groupBy("row_id").agg(F.sum("n_revisits").alias("n")),
        ["row_id"],
        "n",
    )
    validated_df = response_hot_keys.join(matched_df, responses, "left").withColumn(
        "outcome", _validation_outcome()
    )
    is_resolved = F.col("outcome") == "resolved"
    return validated_df.select(
        *("record_id", "url", "warc_date", "outcome"),
        F.col("row.record_id").alias("response_id"),
        F.col("row.warc_date").alias("response_date"),
        F.when(
            is_resolved,
            _merge_headers(F.col("row.headers"), F.col("headers"), permitted_headers),
        ).alias("headers"),
        F.when(is_resolved, F.col("row.payload")).alias("payload"),
    )


def _get_latest_responses(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return `n_revisits` and the latest earlier response's `row_id` for each revisit `url` and `warc_date`.

    Null keys are included. One window runs over a URL's distinct timestamps within a time slice, and another
    carries forward the latest response from earlier slices.
    """
    candidate = F.struct("row.warc_date", "row.record_id", "row_id").alias("response")
    candidates = responses.select(
        canonical_url(F.col("row.target_uri")).alias("url"), "row.warc_date", candidate
    )
    events = candidates.unionByName(
        revisits.select("url", "warc_date"), allowMissingColumns=True
    )
    # Not applied as a filter, because predicate pushdown would canonicalise every URL twice.
    has_join_keys = F.isnotnull("url") & F.isnotnull("warc_date")
    timeline = events.groupBy("url", "warc_date").agg(
        F.when(has_join_keys, F.max("response").dropFields("record_id")).alias(
            "response"
        ),
        F.count_if(F.isnull("response")).alias("n_revisits"),
    )
    timeline = checkpoint(
        timeline.withColumn(
            "slice", F.floor(F.unix_seconds("warc_date") / SLICE_SECONDS)
        )
    )

    def get_previous_row_id(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(window)["row_id"]

    latest_per_slice = timeline.groupBy("url", "slice").agg(
        F.max("response").alias("response")
    )
    carry_forward_df = latest_per_slice.select(
        "url", "slice", get_previous_row_id("slice", "url").alias("carried")
    )
    within_slice_df = timeline.withColumn(
        "within", get_previous_row_id("warc_date", "url", "slice")
    ).filter("n_revisits > 0")
    latest_row_id = F.coalesce("within", "carried").alias("row_id")
    return checkpoint(
        within_slice_df.join(carry_forward_df, ["url", "slice"], "left").select(
            "url", "warc_date", "n_revisits", latest_row_id
        )
    )


def _header_name(header: Column) -> Column:
    return F.lower(F.trim(header["name"]))


def _header_value(headers_col: str, name: str) -> Column:
    """Return the first value of a header, or null if it is absent or blank."""
    return F.nullif(
        F.trim(
            F.get(
                F.filter(headers_col, lambda header: _header_name(header) == name), 0
            )["value"]
        ),
        F.lit(""),
    )


def _validation_outcome() -> Column:
    """Build the `outcome` column by comparing the revisit's validators with the stored response's.

    ETag takes precedence over Last-Modified. A strong ETag must match exactly; a weak one may differ by its `W/` prefix.
    """
    etag = _header_value("headers", "etag")
    stored_etag = _header_value("row.headers", "etag")
    last_modified = _header_value("headers", "last-modified")
    stored_last_modified = _header_value("row.headers", "last-modified")
    validators_match = F.coalesce(
        (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag)),
        last_modified == stored_last_modified,
    )
    return (
        F.when(F.isnull("url") | F.isnull("warc_date"), "invalid")
        .when(F.isnull("row"), "no_response")
        .when(validators_match, "resolved")
        .when(F.coalesce(etag, last_modified).isNotNull(), "validator_mismatch")
        .when(F.coalesce(stored_etag, stored_last_modified).isNotNull(), "no_validator")
        .otherwise("resolved")
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, permitted_headers: tuple[str, ...]
) -> Column:
    """Append the permitted revisit headers to the stored headers, replacing all stored values with the same name."""
    updates = F.filter(
        revisit_headers,
        lambda header: _header_name(header).isin(
            [name.lower() for name in permitted_headers]
        ),
    )
    unchanged = F.filter(
        stored_headers,
        lambda header: ~F.array_contains(
            F.transform(updates, _header_name), _header_name(header)
        ),
    )
    return F.concat(unchanged, updates)
