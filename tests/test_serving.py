"""Tests for rate limiting, service replay and serving job outputs."""

from datetime import UTC, timedelta
from random import Random

import pytest

from aidlens.domain import MODEL_VARIABLES
from aidlens.operators import admission
from aidlens.operators.admission import LIMITS, RateLimit
from aidlens.plans import scoring, serving
from aidlens.sources.tables import SCHEMAS
from tests.awkward_tables import START
from tests.support import group_by_key, read_json_lines, index_by_key


def make_request(request_id, offset_seconds, client="a", path="/predict"):
    received_at = START.replace(tzinfo=UTC) + timedelta(seconds=offset_seconds)
    metadata = {"client_host": client, "forwarded_for": None, "url_path": path}
    return {"request_id": request_id, "received_at": received_at, **metadata}


def decide_admission(spark, requests, rate_limit, **options):
    arrivals_df = admission.select_arrivals(
        spark.createDataFrame(requests, SCHEMAS["api_requests"])
    )
    return admission.apply_rate_limit(arrivals_df, rate_limit, **options)


@pytest.mark.parametrize(
    ("limit", "seconds", "waits"),
    [
        (2, [100, 101, 102], [None, None, 58]),
        (1, [100, 159.999, 160], [None, 1, None]),
        (1, [100, 130, 161], [None, 30, None]),
        (2, [5, 5, 5, 5, 5], [None, None, 60, 60, 60]),
    ],
    ids=["over the limit", "expiry is exact", "refusals do not count", "ties go by id"],
)
def test_rate_limit_window_sets_retry_after(spark, limit, seconds, waits):
    decisions_df = decide_admission(
        spark,
        [make_request(*arrival) for arrival in enumerate(seconds)],
        RateLimit({"/predict": limit}),
    )
    assert [
        row["retry_after"]
        for _, row in sorted(index_by_key(decisions_df, "request_id").items())
    ] == waits


def test_zero_rate_limit_is_rejected():
    with pytest.raises(ValueError):
        RateLimit({"/predict": 0})


@pytest.mark.parametrize(
    "job", [serving.request_validation, serving.score_requests, scoring.score_cohort]
)
def test_outputs_exclude_model_inputs_and_client_identifiers(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    output_dfs = [spark.read.parquet(str(path)) for path in tmp_path.iterdir()]
    assert output_dfs and not any(df.isEmpty() for df in output_dfs)
    for df in output_dfs:
        assert not set(df.columns) & {
            *MODEL_VARIABLES,
            "body",
            "client_id",
            "client_host",
            "forwarded_for",
        }


def test_log_reports_match_summary(spark, awkward_dir, tmp_path):
    summary = index_by_key(
        serving.service_log_summary(spark, awkward_dir, str(tmp_path)), "url_path"
    )
    line_counts = {
        row["kind"]: row["count"]
        for row in read_json_lines(tmp_path / "reports/line_counts")
    }
    assert line_counts == {
        "request": sum(row["requests"] for row in summary.values()),
        "other_event": 1,
        "unparsable": 11,
    }
    assert spark.read.parquet(f"{tmp_path}/unparsable_lines").count() == 11
    statuses = group_by_key(
        read_json_lines(tmp_path / "reports/status_counts"), "url_path"
    )
    failures = group_by_key(
        read_json_lines(tmp_path / "reports/technical_failures"), "url_path"
    )
    for path, row in summary.items():
        assert sum(status["count"] for status in statuses[(path,)]) == row["requests"]
        assert len(failures.get((path,), [])) == min(row["technical_failures"], 10)
