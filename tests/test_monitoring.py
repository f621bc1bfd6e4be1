"""Tests for drift and performance reports, monitoring artefacts and consistency checks."""

import json
from itertools import product
from pathlib import Path

import pytest

from aidlens.errors import DataContractError, InconsistentReportsError
from aidlens.plans import drift, evaluation, monitoring
from tests.support import (
    group_by_key,
    read_json_lines,
    index_by_key,
    rows_of,
    write_table,
)


def make_run_reports(run_id, drift_status="stable", kinds=("drift", "performance")):
    bodies = {
        "drift": {
            "overall_status": drift_status,
            "max_psi": 0.2,
            "features": {"NEM": {"psi": 0.2, "status": drift_status}},
        },
        "performance": {
            "overall_status": "stable",
            "max_degradation": 0,
            "metrics": {},
        },
    }
    metadata = {"run_id": run_id, "model_version": "v1", "origin": "release"}
    years = {"baseline_year": 2024, "current_year": 2025}
    return [
        {**metadata, "kind": kind, "body": json.dumps(bodies[kind] | years)}
        for kind in kinds
    ]


def test_drift_report_flags_only_changed_distributions(spark, tmp_path):
    cases = [
        {
            "anio": year,
            "nem": i % 100,
            "edad": i + age_shift,
            "genero": majority_gender if i % 10 else 3 - majority_gender,
        }
        for year, age_shift, majority_gender in [(2024, 0, 1), (2025, 1000, 2)]
        for i in range(1000)
    ]
    data_dir = write_table(tmp_path, "labelled_cases", cases)
    features = index_by_key(
        drift.drift_report(spark, data_dir, str(tmp_path / "out")), "feature"
    )
    assert features["nem"]["psi"] == 0
    assert [features[name]["status"] for name in ("nem", "edad", "genero")] == [
        "stable",
        "high_drift",
        "high_drift",
    ]
    (report,) = read_json_lines(tmp_path / "out/reports/drift")
    assert (
        report["baseline_rows"],
        report["current_year"],
        report["overall_status"],
    ) == (1000, 2025, "high_drift")
    assert (
        report["max_psi"]
        == report["features"]["edad"]["psi"]
        == features["edad"]["psi"]
    )


def test_drift_report_requires_all_feature_columns(spark, tiny_dir, tmp_path):
    cases_df = spark.read.parquet(f"{tiny_dir}/labelled_cases.parquet")
    cases_df.drop("genero").write.parquet(f"{tmp_path}/labelled_cases.parquet")
    with pytest.raises(DataContractError, match="genero"):
        drift.drift_report(spark, str(tmp_path))


def test_performance_comparison_reports_max_degradation_and_rejects_unknown_metrics(
    spark, awkward_dir, tmp_path
):
    changes = group_by_key(
        rows_of(evaluation.performance_comparison(spark, awkward_dir, str(tmp_path))),
        "variant_name",
    )
    reports = read_json_lines(tmp_path / "reports/performance")
    assert {
        (report["variant_name"],): report["max_degradation"] for report in reports
    } == {
        model: max(row["degradation"] for row in rows)
        for model, rows in changes.items()
    }
    with pytest.raises(ValueError, match="mean_score"):
        evaluation.performance_comparison(
            spark, awkward_dir, metrics=["f1", "mean_score"]
        )


def test_strict_consistency_check_compares_parsed_json(spark, tmp_path):
    released_path = tmp_path / "released.json"
    rebuilt_path = tmp_path / "rebuilt.json"
    paths = {"released_path": str(released_path), "rebuilt_path": str(rebuilt_path)}
    released_path.write_text('{"a": {"x": 0, "x": 100, "y": -0.0}, "b": [true]}')
    rebuilt_path.write_text('{\n"b": [true],\n"a": {"y": 0, "x": 1e2}\n}')
    assert (
        monitoring.monitoring_consistency_check(spark, "", strict=True, **paths)
        .first()
        .status
        == "equal"
    )
    rebuilt_path.write_text('{"a": {"x": 100, "y": 0}, "b": [1]}')
    with pytest.raises(InconsistentReportsError):
        monitoring.monitoring_consistency_check(spark, "", strict=True, **paths)


def test_consistency_check_matches_files_by_name_and_skips_none(spark, tmp_path):
    paths = {
        "released_path": f"{tmp_path}/as released",
        "rebuilt_path": f"{tmp_path}/rebuilt",
    }

    def write_and_check(files, strict):
        for folder, (name, text) in product(paths.values(), files.items()):
            Path(folder, name).write_text(text)
        results_df = monitoring.monitoring_consistency_check(
            spark, "", strict=strict, **paths
        )
        return sorted(
            row["status"] for row in index_by_key(results_df, "run_id").values()
        )

    for folder in paths.values():
        Path(folder).mkdir()
    with pytest.raises(InconsistentReportsError, match="no documents"):
        write_and_check({}, strict=True)
    valid_files = {
        f"{month}.json": json.dumps({"month": month}) for month in ("jan", "feb", "7")
    }
    assert write_and_check(valid_files, strict=True) == ["equal"] * 3
    with pytest.raises(InconsistentReportsError, match="1 pairs"):
        write_and_check({"mar.json": ""}, strict=True)
    assert write_and_check({}, strict=False) == ["equal"] * 3 + ["unreadable"]
    with pytest.raises(DataContractError, match="same run"):
        write_and_check({"007.json": "{}"}, strict=False)


def test_rerun_replaces_only_artefacts_of_reprocessed_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    initial_reports = [
        report for run_id in range(12) for report in make_run_reports(run_id)
    ]
    rerun_reports = make_run_reports(3, "watch") + make_run_reports(4, kinds=["drift"])
    for name, reports in {"first": initial_reports, "second": rerun_reports}.items():
        monitoring.monitoring_artifact_build(
            spark, write_table(tmp_path / name, "monitoring_reports", reports), out
        )
    artefacts = index_by_key(monitoring.read_artefacts(spark, out), "run_id")
    assert set(artefacts) == set(range(12)) - {4}
    assert (artefacts[3]["overall_status"], artefacts[3]["monitoring_year"]) == (
        "watch",
        2025,
    )
    assert artefacts[3]["alerts"] == [
        {"alert_type": "data_drift", "subject": "NEM", "amount": 0.2, "status": "watch"}
    ]
    assert read_json_lines(tmp_path / "out/reports/incomplete_runs") == [
        {"run_id": 4, "lacks": ["performance: report"]}
    ]


def test_incomplete_artefact_is_rejected_on_read(spark, tmp_path):
    (tmp_path / "artefacts").mkdir()
    (tmp_path / "artefacts/part-0.json").write_text(
        '{"model_version": "v1", "overall_status": "stable"}'
    )
    with pytest.raises(DataContractError, match="alerts"):
        monitoring.read_artefacts(spark, str(tmp_path))


def test_artefact_built_from_saved_reports_matches_health_check(
    spark, small_dir, tmp_path
):
    health = monitoring.model_health_check(spark, small_dir, str(tmp_path)).first()
    artefact = monitoring.monitoring_artifact_build(
        spark,
        "",
        drift_path=f"{tmp_path}/reports/drift",
        performance_path=f"{tmp_path}/reports/performance",
    ).first()
    for name in (
        "max_psi",
        "drift_status",
        "max_degradation",
        "performance_status",
        "overall_status",
        "n_alerts",
    ):
        assert artefact[name] == health[name]
    (policy_report,) = read_json_lines(tmp_path / "reports/policy")
    assert policy_report["policy"]["decision"] == health.decision
    assert not policy_report["policy"]["automatic_retraining"]


def test_alerts_are_reported_for_every_region(spark, awkward_dir, tmp_path):
    health_by_region = index_by_key(
        monitoring.regional_model_health(spark, awkward_dir, str(tmp_path)),
        "nombre_region",
    )
    alert_counts = {
        report["nombre_region"]: len(report["alerts"])
        for report in read_json_lines(tmp_path / "reports/monitoring")
    }
    assert alert_counts == {
        region: health["n_alerts"] for region, health in health_by_region.items()
    }
    assert (
        alert_counts["only later"],
        health_by_region["only later"]["allow_current_model"],
    ) == (6, False)
