"""Tests for strict data contract checks, fingerprints and sketch-based estimates."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from aidlens.errors import DataContractError
from aidlens.operators import sketches
from aidlens.operators.lineage import fingerprints
from aidlens.plans import audits, evaluation, evaluation_sql, serving, serving_sql
from aidlens.session import session_setting
from tests.support import (
    assert_same_rows,
    group_by_key,
    read_json_lines,
    index_by_key,
    rows_of,
    run_sql,
    read_table_rows,
)


def assert_approx_quantiles(row, values, probabilities):
    values = sorted(values)
    assert row["n"] == len(values)
    for column, probability in probabilities.items():
        left = bisect_left(values, row[column])
        right = bisect_right(values, row[column])
        rank_tolerance = 0.005 * len(values) + 1
        assert (
            left < right
            and left + 1 - rank_tolerance
            <= probability * len(values)
            <= right + rank_tolerance
        )


def test_strict_value_check(spark, awkward_dir, small_dir):
    with pytest.raises(DataContractError, match="missing_required_process"):
        audits.contract_value_findings(spark, awkward_dir, years=[2010], strict=True)
    findings_df = audits.contract_value_findings(
        spark, small_dir, years=[2024], strict=True
    )
    assert {row["severity"] for row in rows_of(findings_df)} <= {"warning"}


def test_value_check_raises_on_missing_required_column(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/applications.parquet").drop("nem").write.parquet(
        f"{tmp_path}/applications.parquet"
    )
    with pytest.raises(DataContractError, match="nem"):
        audits.contract_value_findings(spark, str(tmp_path))


def test_unknown_benefit_codes_trigger_alerts(spark, awkward_dir, tmp_path, caplog):
    audits.benefit_code_census(spark, awkward_dir, str(tmp_path))
    assert {alert["code"] for alert in read_json_lines(tmp_path / "alerts")} == {
        "BECA  ÑU",
        "NUEVO",
        "Ü|X",
    }
    assert "NUEVO" in caplog.text


def test_fingerprint_detects_data_changes_and_ignores_row_order(spark):
    timestamp = datetime(2024, 1, 1)
    first = ("x", None, timestamp)
    second = ("ab", "c", timestamp)
    versions = {
        "original": [first, second],
        "reordered": [second, first],
        "null becomes empty": [("x", "", timestamp), second],
        "value moves": [(None, "x", timestamp), second],
        "boundary moves": [first, ("a", "bc", timestamp)],
        "values swap rows": [("ab", None, timestamp), ("x", "c", timestamp)],
        "a microsecond later": [first, ("ab", "c", timestamp.replace(microsecond=1))],
        "row removed": [first],
        "one pair added": [first, second, first, first],
        "another pair added": [first, second, second, second],
    }
    digests = {
        name: fingerprints(
            spark.createDataFrame(rows, "a string, b string, at timestamp")
        )
        .first()
        .fingerprint
        for name, rows in versions.items()
    }
    assert digests["original"] == digests["reordered"]
    assert len(set(digests.values())) == len(versions) - 1


def test_fingerprints_ignore_partitioning_time_zone_and_other_years(
    spark, awkward_dir, tmp_path
):
    for table_name in audits.FINGERPRINTED_TABLES:
        df = spark.read.parquet(f"{awkward_dir}/{table_name}.parquet").filter(
            "anio >= 2024"
        )
        df.repartition(3).write.partitionBy("anio").parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    original_df = audits.layer_fingerprints(spark, awkward_dir).filter("anio >= 2024")
    with session_setting(spark, "spark.sql.session.timeZone", "America/Santiago"):
        assert_same_rows(audits.layer_fingerprints(spark, str(tmp_path)), original_df)
    assert (
        index_by_key(original_df, "table_name", "anio")["allocations", 2024]["n_rows"]
        == 500
    )


def test_approx_person_counts(spark, data_dir):
    estimates = index_by_key(
        audits.approx_person_counts(spark, data_dir), "dataset", "period"
    )
    for dataset in ("applications", "allocations"):
        rows = read_table_rows(data_dir, dataset)
        for (period,), group in {("all",): rows, **group_by_key(rows, "anio")}.items():
            keys = [row["mrun"].strip() for row in group if (row["mrun"] or "").strip()]
            estimate = estimates.pop((dataset, str(period)))
            assert estimate["n_rows"] == len(keys)
            assert estimate["approx_persons"] == pytest.approx(
                len(set(keys)), rel=0.05, abs=3
            )
    assert not estimates


def test_approx_distinct_persons_ignores_duplicates_above_sketch_capacity(spark):
    persons_df = spark.range(300_000).selectExpr(
        "string(id div 2) as mrun", "int(id % 3) as anio"
    )
    expected_df, actual_df = (
        sketches.approx_distinct_persons(df, []).drop("n_rows")
        for df in (persons_df, persons_df.union(persons_df).repartition(5))
    )
    assert_same_rows(actual_df, expected_df)
    assert index_by_key(expected_df, "period")["all"][
        "approx_persons"
    ] == pytest.approx(150_000, rel=0.05)


def test_approx_latency_quantiles(spark, data_dir):
    estimates = index_by_key(
        serving.approx_latency_quantiles(spark, data_dir), "log_day", "url_path"
    )
    query = f"SELECT make_timestamp(micros)::DATE AS log_day, * FROM {serving_sql.REQUEST_LINES} WHERE latency NOTNULL"
    for key, requests in group_by_key(
        run_sql(data_dir, query), "log_day", "url_path"
    ).items():
        row = estimates.pop(key)
        latencies = [request["latency"] for request in requests]
        assert_approx_quantiles(row, latencies, {"median_ms": 0.5, "p95_ms": 0.95})
        assert row["max_ms"] == max(latencies)
    assert not estimates


def test_approx_ranking_metrics_are_accurate_even_with_all_scores_in_one_bin(
    spark, data_dir
):
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "variant_name", "anio"
    )
    for exact in run_sql(data_dir, evaluation_sql.RANKING_METRICS):
        approx_metrics = {
            "roc_auc": pytest.approx(exact["roc_auc"], abs=0.002),
            "average_precision": pytest.approx(exact["average_precision"], abs=0.005),
        }
        assert (
            estimates.pop((exact["variant_name"], exact["anio"]))
            == exact | approx_metrics
        )
    assert not estimates
