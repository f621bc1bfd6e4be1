"""Tests for URL canonicalisation and WARC revisit record resolution. The archive records are synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from aidlens.llm.revisits import NOT_MODIFIED_PROFILE, RECORDS_SCHEMA, resolve_revisits
from aidlens.llm.urls import canonical_url
from tests.llm.corpus import with_conflicting_columns
from tests.support import index_by_key, rows_of

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_record(record_id, url, offset_seconds, headers, **fields):
    timestamp = (
        None if offset_seconds is None else START + timedelta(seconds=offset_seconds)
    )
    header_pairs = list(headers.items()) if isinstance(headers, dict) else headers
    return {
        "record_id": record_id,
        "target_uri": url,
        "warc_date": timestamp,
        "headers": header_pairs,
        **fields,
    }


def make_response(record_id, url, offset_seconds, headers=None, **fields):
    return (
        make_record(
            record_id,
            url,
            offset_seconds,
            headers,
            warc_type="response",
            status=200,
            payload=record_id.encode(),
        )
        | fields
    )


def make_revisit(record_id, url, offset_seconds, headers=None, **fields):
    return (
        make_record(
            record_id,
            url,
            offset_seconds,
            headers,
            warc_type="revisit",
            status=304,
            profile=NOT_MODIFIED_PROFILE,
        )
        | fields
    )


def resolve(spark, records):
    return resolve_revisits(
        with_conflicting_columns(
            spark.createDataFrame(records, RECORDS_SCHEMA).coalesce(2)
        )
    )


def test_canonical_urls(spark):
    expected = {
        " <HTTP://Example.COM:80> ": "http://example.com/",
        "https://example.com:443/a/./b/../c#part": "https://example.com/a/c",
        "https://example.com:80/A//b/..": "https://example.com:80/A//",
        "http://example.com/../%7e%41%2f%c3%a9%zz%": "http://example.com/~A%2F%C3%A9%zz%",
        "http://example.com?b=2&utm_source=x&a=9&&a=1&gclid=3": "http://example.com/?a=9&a=1&b=2",
        "http://www.example.com/a/?utm_medium=x": "http://www.example.com/a/",
        "http://User@[::1]:08080/x": "http://User@[::1]:8080/x",
        "dns:Example.com": "dns:Example.com",
        "  ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_cache_validators_determine_outcome(spark):
    monday, tuesday = (
        {"Last-Modified": f"{day} Jan 2024 00:00:00 GMT"}
        for day in ("Mon, 01", "Tue, 02")
    )
    cases = {
        "same-tag": ({"ETag": '"1"'}, {"etag": ' "1" '}, "resolved"),
        "other-tag": (
            {"ETag": '"1"', **monday},
            {"ETag": '"2"', **monday},
            "validator_mismatch",
        ),
        "weak-answer": ({"ETag": '"1"'}, {"ETag": 'W/"1"'}, "resolved"),
        "strong-answer": ({"ETag": 'W/"1"'}, {"ETag": '"1"'}, "validator_mismatch"),
        "tag-first": (
            {"ETag": '"1"', **monday},
            {"ETag": '"1"', **tuesday},
            "resolved",
        ),
        "same-date": ({"ETag": '"1"', **monday}, monday, "resolved"),
        "other-date": (monday, tuesday, "validator_mismatch"),
        "unknown-tag": (None, {"ETag": '"1"'}, "validator_mismatch"),
        "silent": ({"ETag": '"1"'}, {"ETag": None}, "no_validator"),
        "neither": (None, [(None, "x"), None], "resolved"),
    }
    records = [
        make_response("stored", f"http://a/{name}", 0, headers)
        for name, (headers, _, _) in cases.items()
    ]
    records += [
        make_revisit(name, f"HTTP://A:80/{name}#x", 5, headers)
        for name, (_, headers, _) in cases.items()
    ]
    records.append(make_response("older", "http://a/other-tag", -5, {"ETag": '"2"'}))
    for name, row in index_by_key(resolve(spark, records), "record_id").items():
        assert (row["outcome"], row["response_id"]) == (
            cases.pop(name)[2],
            "stored",
        ), name
        assert row["payload"] == (b"stored" if row["outcome"] == "resolved" else None)
    assert not cases


def test_merges_only_allowed_headers_and_handles_edge_case_records(spark):
    response_headers = [
        ("Content-Length", "3000000"),
        ("Vary", "a"),
        ("vary", "b"),
        ("Expires", "soon"),
        ("ETag", "1"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("Connection", "close"),
        ("VARY", "c"),
        ("VARY", "d"),
        ("ETag", "1"),
    ]
    records = [
        *[
            make_response(
                "big", "http://a/", 0, response_headers, payload=b"x" * 3_000_000
            )
        ]
        * 2,
        make_response("cut", "http://a/", 1, truncated=True),
        make_response("gone", "http://a/", 2, status=404),
        make_response("lost", "http://a/", 3, payload=None),
        make_response("undated", "http://a/", None),
        make_response("nowhere", None, 0),
        make_response("empty", "http://b/", 0, payload=b""),
        *[make_revisit("twice", "http://a/", 9, revisit_headers)] * 2,
        make_revisit("at-once", "http://a/", 0),
        make_revisit(None, "http://b/", 1, profile=None),
        make_revisit("no-url", None, 9),
        make_revisit("no-date", "http://a/", None),
        make_revisit(
            "by-digest", "http://a/", 9, profile="/revisit/identical-payload-digest"
        ),
        make_record(None, None, None, None),
    ]
    rows = sorted(
        rows_of(resolve(spark, records)), key=lambda row: row["record_id"] or ""
    )
    assert [(row["record_id"], row["outcome"], row["response_id"]) for row in rows] == [
        (None, "resolved", "empty"),
        ("at-once", "no_response", None),
        ("no-date", "invalid", None),
        ("no-url", "invalid", None),
        *[("twice", "resolved", "big")] * 2,
    ]
    assert (rows[0]["payload"], len(rows[-1]["payload"])) == (b"", 3_000_000)
    assert [tuple(header.values()) for header in rows[-1]["headers"]] == [
        response_headers[0],
        response_headers[3],
        *revisit_headers[2:],
    ]


def test_as_of_join_matches_linear_scan_across_time_slices_and_ties(spark):
    rng = Random(9)

    def make_record_args(index):
        return (
            f"{index:04}",
            f"http://a/{rng.choice([0] * 9 + [*range(20)])}",
            rng.randrange(-300, 300) * 37.5,
        )

    responses = [make_record_args(n) for n in range(200)]
    revisits = [make_record_args(n) for n in range(900)]
    resolved_df = resolve(
        spark,
        [make_response(*args) for args in responses]
        + [make_revisit(*args) for args in revisits],
    )
    assert dict(resolved_df.select("record_id", "response_id").collect()) == {
        revisit_id: max(
            [
                (ts, response_id)
                for response_id, url, ts in responses
                if url == revisit_url and ts < revisit_ts
            ],
            default=[0, None],
        )[1]
        for revisit_id, revisit_url, revisit_ts in revisits
    }


def test_salting_preserves_all_rows_for_hot_keys_and_unmatched_revisits(
    spark, monkeypatch
):
    monkeypatch.setattr("aidlens.llm.hot_keys.ROWS_PER_SALT", 3)
    records = [
        make_response("page", "http://a/", 0),
        make_response("nowhere", None, 0),
        make_response("undated", "http://a/", None),
    ]
    records += [make_revisit("later", "http://a/", 1 + n % 2 * n) for n in range(40)]
    unmatched = [
        make_revisit("early", "http://a/", -1),
        make_revisit("no-url", None, 9),
        make_revisit("no-date", "http://a/", None),
    ]
    counts_df = (
        resolve(spark, records + unmatched * 9)
        .groupBy("record_id", "outcome", "response_id")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("early", "no_response", None, 9),
        ("later", "resolved", "page", 40),
        ("no-date", "invalid", None, 9),
        ("no-url", "invalid", None, 9),
    ]


def test_canonical_url_ignores_fragment(spark):
    rng = Random(12)
    parts = ["/", "/", ".", "..", "a", "B", "~", "-", "%41", ":80", "?", "\u2028"]
    origins = ["http://a/", "https://a.b/", "http://A/", "http://a:80/", "HTTP://a/"]
    urls = [
        (origin + "".join(rng.choices(parts, k=rng.randrange(6))),)
        for origin in origins * 600
    ]
    canonical_cols = [
        canonical_url(F.concat("url", F.lit(fragment))) for fragment in ("", "#top")
    ]
    assert all(
        left == right
        for left, right in spark.createDataFrame(urls, "url string")
        .select(canonical_cols)
        .collect()
    )


def test_empty_archive(spark):
    assert resolve(spark, []).isEmpty()
