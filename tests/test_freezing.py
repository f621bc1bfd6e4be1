"""Tests for freezing the final random forest, scoring with the frozen model and tracking its lineage."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aidlens.errors import DataContractError, LeakageError
from aidlens.operators.layers import to_analytic
from aidlens.operators.training import FINAL_FOREST
from aidlens.plans import freezing, layers_sql, monitoring, registry, scoring
from tests.awkward_tables import CATALOG
from tests.support import (
    assert_same_rows,
    group_by_key,
    read_json_file,
    read_json_lines,
    index_by_key,
    rows_of,
    run_sql,
    read_table_rows,
    write_table,
)

QUICK_FOREST = replace(FINAL_FOREST, n_trees=8, max_depth=5)


def clean_year():
    """Build valid 2024 applications and allocations in which the two lowest quintiles receive a benefit."""
    common = {
        "anio": 2024,
        "proceso": "GENERAL",
        "cod_depe": "1",
        "genero": "1",
        "nacionalidad": "0",
        "fec_nac": "x",
    }
    applications = [
        {**common, "mrun": str(n), "nem": str(400 + n), "quintil_se4": str(1 + n % 5)}
        for n in range(200)
    ]
    allocations = [
        {"anio": 2024, "mrun": str(n), "beneficio_beca_fscu": "FSCU"}
        for n in range(200)
        if n % 5 < 2
    ]
    return applications, allocations


def test_model_frozen_from_raw_is_reproducible_from_analytic_layer(
    spark, small_dir, tmp_path
):
    (run,) = rows_of(
        freezing.train_and_freeze_from_raw(spark, small_dir, str(tmp_path / "raw"))
    )
    labels = [
        row["obtuvo_beneficio"]
        for row in run_sql(small_dir, layers_sql.ANALYTIC_LAYER)
        if row["anio"] == 2024
    ]
    assert (run["status"], run["analytic_rows"]) == ("frozen", len(labels))
    assert run["positive_rate"] == sum(labels) / len(labels)
    assert run["tp"] + run["fn"] == pytest.approx(0.2 * labels.count(1), abs=1)
    assert run["tn"] + run["fp"] == pytest.approx(0.2 * labels.count(0), abs=1)
    assert run["roc_auc"] > 0.75
    assert read_json_lines(tmp_path / "raw/reports/quality") and read_json_lines(
        tmp_path / "raw/reports/exploration"
    )
    model_card = freezing.describe_model(spark, str(tmp_path / "raw/model"))
    assert (
        model_card["n_trees"],
        model_card["training_rows"],
        model_card["unchanged"],
    ) == (160, len(labels), True)
    assert set(model_card["fingerprints"]) == {
        "applications",
        "allocations",
        "analytic",
        "model",
    }

    freezing.train_and_freeze_from_analytic(
        spark, "", f"{tmp_path}/again", analytic_path=f"{tmp_path}/raw/analytic"
    )
    retrained_metadata = read_json_file(tmp_path / "again/model/metadata.json")
    assert (
        retrained_metadata["fingerprints"].items() <= model_card["fingerprints"].items()
    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"cod_depe": "9"}, "invalid_domain"),
        ({"mrun": " 5"}, "keys repeat"),
        ({"genero": "0"}, "alarms"),
        (None, "both"),
    ],
)
def test_invalid_training_data_stops_run_without_saving_model(
    spark, tmp_path, change, reason
):
    applications, allocations = clean_year()
    write_table(tmp_path, "benefit_catalog", CATALOG)
    write_table(
        tmp_path, "applications", [applications[0] | (change or {}), *applications[1:]]
    )
    write_table(tmp_path, "allocations", allocations if change else [])
    (run,) = rows_of(
        freezing.train_and_freeze_from_raw(spark, str(tmp_path), str(tmp_path / "out"))
    )
    assert run == dict.fromkeys(run) | {"status": "stopped"}
    assert (
        reason in read_json_file(tmp_path / "out/reports/freeze_summary.json")["reason"]
    )
    assert not (tmp_path / "out/model").exists()


@pytest.mark.parametrize(("column", "value"), [("mrun", "1"), ("obtuvo_beneficio", 2)])
def test_corrupted_analytic_layer_aborts_freeze(
    spark, tmp_path, monkeypatch, column, value
):
    def store_corrupted(out, staging_df, scope):
        return out.replace_rows(
            "analytic", to_analytic(staging_df).withColumn(column, F.lit(value)), scope
        )

    monkeypatch.setattr(freezing, "store_analytic", store_corrupted)
    for name, rows in zip(
        ("applications", "allocations", "benefit_catalog"), (*clean_year(), CATALOG)
    ):
        write_table(tmp_path, name, rows)
    with pytest.raises(DataContractError, match="quality alarms"):
        freezing.train_and_freeze_from_raw(
            spark, str(tmp_path), f"{tmp_path}/out", strict=True
        )
    assert not (tmp_path / "out/model").exists()


def test_repartitioned_layer_yields_same_validation_metrics_and_registrable_model(
    spark, tiny_dir, tmp_path
):
    analytic_df = spark.read.parquet(f"{tiny_dir}/labelled_cases.parquet").drop(
        "case_id"
    )
    results = []
    for n_files in (1, 3):
        analytic_df.repartition(n_files).write.parquet(
            path := f"{tmp_path}/layer{n_files}"
        )
        options = {"analytic_path": path, "settings": QUICK_FOREST}
        results.append(
            rows_of(
                freezing.train_and_freeze_from_analytic(
                    spark, "", str(tmp_path), **options
                )
            )
        )
    assert_same_rows(*results)

    metadata = read_json_file(tmp_path / "model/metadata.json")
    assert (metadata["model_type"], metadata["holdout_year"]) == ("random_forest", 2025)
    assert metadata["settings"]["max_cases"] is None
    assert (
        registry.frozen_model_register(spark, tiny_dir, model_dir=f"{tmp_path}/model")
        .first()
        .n_trees
        == 8
    )
    with pytest.raises(LeakageError):
        scoring.temporal_holdout_test(
            spark, tiny_dir, model_dir=f"{tmp_path}/model", year=2024
        )


def test_stopped_run_raises_in_strict_mode(spark, awkward_dir, tmp_path):
    with pytest.raises(DataContractError):
        freezing.train_and_freeze_from_raw(
            spark, awkward_dir, str(tmp_path), strict=True
        )
    assert (
        read_json_file(tmp_path / "reports/freeze_summary.json")["status"] == "stopped"
    )


def test_raw_input_paths_must_be_provided_together(spark, tmp_path):
    data_dir = write_table(tmp_path, "benefit_catalog", CATALOG)
    paths = {}
    for name, rows in zip(("applications", "allocations"), clean_year()):
        lines = [rows[0].keys(), *[row.values() for row in rows]]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(";".join(map(str, line)) for line in lines)
        )
        paths[f"{name}_path"] = str(tmp_path / f"{name}.csv")
    with pytest.raises(ValueError, match="or neither"):
        freezing.train_and_freeze_from_raw(
            spark, data_dir, applications_path=paths["applications_path"]
        )
    run = freezing.train_and_freeze_from_raw(
        spark, data_dir, settings=QUICK_FOREST, **paths
    ).first()
    assert (run.status, run.raw_rows, run.positive_rate) == ("frozen", 200, 0.4)


def test_out_of_tolerance_metrics_are_reported_without_blocking_freeze(
    spark, awkward_dir, tmp_path
):
    result_df = freezing.train_and_freeze_from_analytic(
        spark, awkward_dir, str(tmp_path), settings=QUICK_FOREST, threshold=0.6
    )
    checks = index_by_key(result_df, "metric")
    n_cases = sum(
        case["anio"] == 2024 for case in read_table_rows(awkward_dir, "labelled_cases")
    )
    assert checks["recall"]["actual"] + checks["fnr"]["actual"] == pytest.approx(1)
    for check in checks.values():
        assert check["within_tolerance"] == (
            abs(check["actual"] - check["expected"]) <= 0.01
        )
        assert (check["n_refit"], check["n_validation"]) == (
            n_cases,
            pytest.approx(0.2 * n_cases, abs=1),
        )
    assert (
        read_json_file(tmp_path / "reports/freeze_summary.json")["reproduced"] is False
    )
    scores = rows_of(
        scoring.score_cohort(spark, awkward_dir, model_dir=str(tmp_path / "model"))
    )
    assert all(row["predicted"] == (row["probability"] >= 0.6) for row in scores)


def test_health_check_uses_validation_metrics_as_baseline(spark, awkward_dir, tmp_path):
    freezing.train_and_freeze_from_analytic(
        spark, awkward_dir, str(tmp_path), settings=QUICK_FOREST
    )
    monitoring.model_health_check(
        spark, awkward_dir, str(tmp_path), model_dir=f"{tmp_path}/model"
    )
    (holdout,) = rows_of(
        scoring.temporal_holdout_test(spark, awkward_dir, model_dir=f"{tmp_path}/model")
    )
    (report,) = read_json_lines(tmp_path / "reports/performance")
    validation = read_json_file(tmp_path / "model/metadata.json")["validation"]
    assert len(report["metrics"]) == 8
    for name, metric in report["metrics"].items():
        assert (metric["baseline"], metric["current"]) == pytest.approx(
            (validation[name], holdout[name])
        )


def test_modified_forest_fails_fingerprint_check(spark, awkward_dir, tmp_path):
    freezing.forest_freeze_reload_score(
        spark, awkward_dir, str(tmp_path), settings=QUICK_FOREST
    )
    model_dir = tmp_path / "model"
    assert freezing.describe_model(spark, str(model_dir))["unchanged"] is True
    extra_tree = [
        {**node, "tree_no": 99}
        for node in read_table_rows(model_dir, "forest_nodes")
        if node["tree_no"] == 0
    ]
    write_table(model_dir, "forest_nodes", extra_tree)
    assert freezing.describe_model(spark, str(model_dir))["unchanged"] is False


def test_trained_forest_explanations_are_additive(spark, data_dir, tmp_path):
    explanations = group_by_key(
        rows_of(freezing.trained_forest_explanations(spark, data_dir, str(tmp_path))),
        "case_id",
    )
    n_cases = sum(
        case["anio"] == 2024 for case in read_table_rows(data_dir, "labelled_cases")
    )
    assert len(explanations) == min(n_cases, 3000)
    for first, *rest in explanations.values():
        total = first["base_value"] + sum(row["contribution"] for row in (first, *rest))
        assert len(rest) == 5 and abs(total - first["probability"]) < 1e-9
        assert abs(first["base_value"] - 0.5) < 0.05
    summary = read_json_file(tmp_path / "reports/importance.json")
    assert (
        summary["ranking"][0]["variable"] == "QUINTIL_SE4"
        and summary["max_additivity_error"] < 1e-9
    )
