"""Check job outputs against hand-calculated results for small input tables."""

from math import log, sqrt

import pytest

from aidlens.plans import (
    audits,
    drift,
    evaluation,
    exploration,
    history,
    layers,
    monitoring,
    preparation,
    scoring,
)
from tests.awkward_tables import CATALOG
from tests.support import assert_same_rows, write_table
from tests.test_monitoring import make_run_reports

N = None
TABLES = {
    "labelled_cases": (
        "case_id anio nem edad quintil_se4 cod_depe genero nombre_region obtuvo_beneficio",
        (1, 2024, 100, 18, 5, 4, 1, "A", 0),
        (2, 2024, 500, 20, 3, 1, 1, "A", 0),
        (3, 2024, 550, 18, 3, 2, 2, "A", 1),
        (4, 2024, 600, 100, 1, 3, 2, "A", 1),
        (5, 2024, 650, N, 1, N, 2, N, 1),
        (6, 2025, 400, 18, 1, 1, 1, "A", 0),
        (7, 2025, 400, 18, 1, 1, 1, "A", 1),
        (8, 2025, 600, 18, 1, 1, 1, "A", 1),
        (9, 2025, 600, 18, 1, 1, 2, "A", 1),
    ),
    "model_variants": (
        "variant_name modelo cod_depe_mode etnia_mode",
        ("bold", "tree", "agrupado_3", "sin"),
        ("shy", "tree", "original_1_6", "sin"),
    ),
    "model_scores": (
        "case_id variant_name score",
        *[
            (case_id, "bold", score)
            for case_id, score in enumerate(
                [0.1, 0.6, 0.5, 0.6, 0.9, 0.3, 0.41, 0.42, 0.9], 1
            )
        ],
        *[
            (case_id, "shy", score)
            for case_id, score in enumerate([0.1, 0.15, 0.2, 0.3, 0.5], 1)
        ],
        *[(5, "bold", 0.9), (99, "bold", 0.5), (6, "shy", 1.5)],
    ),
    "forest_nodes": (
        "tree_no node_no left_no right_no feature threshold missing_left cover p1",
        (0, 0, 1, 2, "NEM", 500.0, True, 4.0, 0.65),
        (0, 1, -1, -1, "", 0.0, False, 1.0, 0.2),
        (0, 2, -1, -1, "", 0.0, False, 3.0, 0.8),
    ),
    # The double-encoded region name is synthetic test data.
    "applications": (
        "anio mrun proceso nem genero nombre_region",
        (2023, "1", "GENERAL", "600", "1", N),
        (2023, "2", "GENERAL", "5,8", "2", N),
        (2024, "1", "GENERAL", " 6e2", "1", "Región"),
        (2024, "2", "GENERAL", "400", "1.0", "RegiÃ³n"),
        (2024, "3", "GENERAL", N, "1", N),
        (2024, " 3", "ESPECIAL", N, N, N),
        (2024, "", "GENERAL", N, "2", N),
    ),
    "allocations": (
        "anio mrun beneficio_beca_fscu",
        *[
            (2023, "1", "FSCU"),
            (2024, "1", "b2"),
            (2024, "1", "FSCU"),
            (2024, "3", "DUDA"),
            (2024, "9", "B2"),
        ],
    ),
}

# Maps each job to (filter condition, selected columns, expected rows).
EXAMPLES = {
    exploration.column_profile: (
        "column_name in ('edad', 'cod_depe')",
        "column_name n_rows n_null n_distinct observed_values",
        [("edad", 5, 1, 3, N), ("cod_depe", 5, 1, 4, "1|2|3|4")],
    ),
    exploration.numeric_describe: (
        "column_name = 'edad' and outcome != '1'",
        "n mean_value std_value min_value q1 median_value q3 max_value",
        [
            (4, 39.0, sqrt(4964 / 3), 18.0, 18.0, 19.0, 40.0, 100.0),
            (2, 19.0, sqrt(2), 18.0, 18.5, 19.0, 19.5, 20.0),
        ],
    ),
    exploration.iqr_outliers: (
        "true",
        "column_name lower_fence upper_fence n_outliers outlier_pct",
        [("nem", 350.0, 750.0, 1, 20.0), ("edad", -15.0, 73.0, 1, 25.0)],
    ),
    exploration.class_separation: (
        "column_name = 'nem'",
        "n_0 n_1 mean_0 mean_1 cohens_d",
        [(2, 3, 300.0, 600.0, 300 / sqrt(85_000 / 3))],
    ),
    exploration.nem_boxplot: (
        "true",
        "obtuvo_beneficio n whisker_low q1 median_value q3 whisker_high",
        [
            (0, 2, 100.0, 200.0, 300.0, 400.0, 500.0),
            (1, 3, 550.0, 575.0, 600.0, 625.0, 650.0),
        ],
    ),
    exploration.category_report: (
        "column_name in ('quintil_se4', 'etnia')",
        "category n_cases share_pct benefit_rate_pct",
        [
            ("1", 2, 40.0, 100.0),
            ("3", 2, 40.0, 50.0),
            ("5", 1, 20.0, 0.0),
            ("NA", 5, 100.0, N),
        ],
    ),
    exploration.nem_range_rates: (
        "true",
        "nem_range benefit_rate_pct",
        [
            ("<400", 0.0),
            ("500-549", 0.0),
            ("550-599", 100.0),
            ("600-649", 100.0),
            ("650-699", 100.0),
        ],
    ),
    exploration.school_group_rates: (
        "school_group != 'PARTICULAR_SUBVENCIONADO'",
        "school_group n_cases benefit_rate_pct",
        [
            ("PUBLICO_MUNICIPAL", 2, 50.0),
            ("PARTICULAR_PAGADO", 1, 0.0),
            ("DESCONOCIDO", 1, 100.0),
        ],
    ),
    exploration.numeric_histograms: (
        "column_name = 'edad' and n_cases > 0",
        "bin_no lower_edge upper_edge n_cases",
        [(0, 18.0, 18 + 2 / 45, 2), (44, 20 - 2 / 45, 20.0, 1)],
    ),
    exploration.pearson_matrix: (
        "column_a = 'edad' and column_b != 'nem'",
        "column_b n_pairs correlation",
        [("edad", 4, 1.0), ("obtuvo_beneficio", 4, 40 / sqrt(4964))],
    ),
    exploration.spearman_matrix: (
        "column_a = 'nem' and column_b in ('edad', 'quintil_se4')",
        "column_b n_pairs correlation",
        [("edad", 4, 3 / sqrt(5 * 4.5)), ("quintil_se4", 5, -9 / sqrt(10 * 9))],
    ),
    exploration.implausible_audit: (
        "true",
        "edad_under_15 edad_from_100 edad_implausible nem_sentinel nem_out_of_range edad_min nem_max",
        [(0, 1, 1, 1, 1, 18, 650)],
    ),
    preparation.implausible_rules: (
        "case_id in (1, 4)",
        "rule_name nem edad nem_implausible edad_implausible",
        [
            ("flag", 100, 18, 1, 0),
            ("flag", 600, 100, 0, 1),
            ("clip", 300, 18, 1, 0),
            ("clip", 600, 90, 0, 1),
        ],
    ),
    evaluation.confusion_metrics: (
        "anio = 2024",
        "variant_name tp fp tn fn recall precision f1 fnr accuracy balanced_accuracy",
        [
            ("bold", 3, 1, 1, 0, 1.0, 0.75, 6 / 7, 0.0, 0.8, 0.75),
            ("shy", 1, 0, 2, 2, 1 / 3, 1.0, 0.5, 2 / 3, 0.6, 2 / 3),
        ],
    ),
    evaluation.ranking_metrics: (
        "anio = 2024",
        "variant_name n_positive n_negative roc_auc average_precision",
        [("bold", 3, 2, 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3), ("shy", 3, 2, 1.0, 1.0)],
    ),
    evaluation.roc_pr_curves: (
        "variant_name = 'bold'",
        "point_no threshold tp fp fpr",
        [
            (1, 0.9, 1, 0, 0.0),
            (2, 0.6, 2, 1, 0.5),
            (3, 0.5, 3, 1, 0.5),
            (4, 0.1, 3, 2, 1.0),
        ],
    ),
    evaluation.threshold_sweep: (
        "variant_name = 'bold' and threshold_pct in (50, 51, 60, 61)",
        "threshold_pct tp fp",
        [(50, 3, 1), (51, 2, 1), (60, 2, 1), (61, 1, 0)],
    ),
    evaluation.threshold_choice: (
        "true",
        "variant_name threshold_pct recall f1 meets_recall",
        [("bold", 25, 1.0, 6 / 7, True), ("shy", 25, 2 / 3, 0.8, False)],
    ),
    evaluation.model_leaderboard: (
        "true",
        "variant_name place meets_auc meets_balanced_accuracy goals_met",
        [("shy", 1, True, False, 1), ("bold", 2, False, True, 4)],
    ),
    evaluation.best_model_picks: (
        "scope = 'tree'",
        "criterion variant_name",
        [("best_auc", "shy"), ("best_recall", "bold"), ("best_balance", "bold")],
    ),
    evaluation.variant_impact: (
        "metric = 'roc_auc'",
        "factor mean_with mean_without impact",
        [("cod_depe", 0.75, 1.0, -0.25), ("etnia", N, 0.875, N)],
    ),
    evaluation.performance_comparison: (
        "metric in ('fnr', 'roc_auc')",
        "metric baseline_value current_value degradation status",
        [
            ("fnr", 0.0, 1 / 3, 1 / 3, "high_degradation"),
            ("roc_auc", 0.75, 1.0, 0.0, "stable"),
        ],
    ),
    drift.drift_bins: (
        "feature = 'genero'",
        "bin_name n_baseline n_current psi_term",
        [("1", 2, 3, 0.35 * log(0.75 / 0.4)), ("2", 3, 1, 0.35 * log(0.6 / 0.25))],
    ),
    drift.drift_by_region: (
        "feature = 'genero'",
        "nombre_region n_baseline n_current psi status",
        [("A", 4, 4, log(3) / 4, "high_drift"), ("__MISSING__", 1, 0, N, "unknown")],
    ),
    drift.drift_year_over_year: (
        "feature in ('genero', 'cod_depe', 'edad')",
        "anio feature psi status",
        [
            (2024, "genero", log(3) / 4, "high_drift"),
            (2024, "cod_depe", 0.0, "stable"),
            (2024, "edad", N, "unknown"),
        ],
    ),
    monitoring.monitoring_alerts: (
        "run_id != 3",
        "run_id alert_type subject amount status",
        [
            (1, "data_drift", "NEM", 0.2, "watch"),
            (2, "data_drift", "NEM", 0.2, "high_drift"),
        ],
    ),
    monitoring.model_policy_report: (
        "not automatic_retraining and not automatic_model_replacement",
        "monitoring_status decision severity allow_current_model manual_review_required",
        [
            ("stable", "continue", "normal", True, False),
            ("watch", "continue_with_monitoring", "warning", True, False),
            ("high_drift", "manual_review_required", "critical", True, True),
            ("Stable", "manual_review_required", "unknown", False, True),
            ("unknown", "manual_review_required", "unknown", False, True),
        ],
    ),
    scoring.subgroup_performance: (
        "column_name = 'genero'",
        "category tp fp tn fn roc_auc",
        [("1", 1, 0, 1, 1, 0.75), ("2", 1, 0, 0, 0, N)],
    ),
    scoring.score_calibration: (
        "anio = 2025",
        "from_pct n_cases mean_probability observed_rate overestimate",
        [(20, 2, 0.2, 0.5, -0.3), (80, 2, 0.8, 1.0, -0.2)],
    ),
    scoring.frozen_model_backtest: (
        "true",
        "anio n_cases positive_rate mean_probability tp fp tn fn roc_auc",
        [(2023, 2, 0.5, 0.5, 1, 0, 1, 0, 1.0), (2024, 2, 0.5, 0.5, 1, 0, 1, 0, 1.0)],
    ),
    audits.text_health: (
        "column_name = 'nombre_region'",
        "anio n_values n_mojibake n_canary clean",
        [(2023, 0, 0, 0, True), (2024, 2, 1, 1, False)],
    ),
    audits.key_health: (
        "anio = 2024",
        "dataset n_rows missing_keys distinct_keys repeated_rows repeated_keys max_rows_per_key",
        [("applications", 5, 1, 3, 1, 1, 2), ("allocations", 4, 0, 3, 1, 1, 2)],
    ),
    audits.population_counts: (
        "anio = 2024",
        "proceso n_rows share_pct in_population",
        [("GENERAL", 4, 80.0, True), ("ESPECIAL", 1, 20.0, False)],
    ),
    audits.numeric_cast_losses: (
        "column_name = 'nem'",
        "anio non_null_before non_null_after n_lost",
        [(2023, 2, 1, 1), (2024, 2, 2, 0)],
    ),
    layers.allocation_collapse: (
        "anio = 2024 and mrun != '9'",
        "mrun beneficios_validos beneficios_asignados_raw tiene_beca tipo_beneficio solo_desconocido",
        [
            ("1", "B2|FSCU", "B2|FSCU", 1, "FSCU", 0),
            ("3", "", "DUDA", 0, "BENEFICIO_DESCONOCIDO", 1),
        ],
    ),
    layers.match_breakdown: (
        "anio = 2024",
        "proceso n_persons matched_valid only_unknown no_record valid_pct resolved_rate_pct",
        [("GENERAL", 3, 1, 1, 1, 100 / 3, 50.0), ("ESPECIAL", 1, 0, 1, 0, 0.0, N)],
    ),
    layers.allocation_reconciliation: (
        "anio = 2024",
        "application n_persons with_valid_code only_unknown",
        [("modelled", 2, 1, 1), ("none", 1, 1, 0)],
    ),
    layers.benefit_type_summary: (
        "tipo_beneficio = 'FSCU'",
        "anio applicants with_several_benefits share_pct",
        [(2023, 1, 0, 50.0), (2024, 1, 1, 100 / 3)],
    ),
    history.history_coverage: (
        "anio = 2023 and variable in ('nem', 'edad')",
        "variable n_rows n_usable available coverage_pct",
        [("nem", 2, 1, True, 50.0), ("edad", 2, 0, False, N)],
    ),
    history.returning_applicants: (
        "anio = 2024",
        "last_outcome applicants resolved beneficiaries rate_pct",
        [
            ("beneficiary", 1, 1, 1, 100.0),
            ("no_benefit", 1, 1, 0, 0.0),
            ("first_application", 1, 0, 0, N),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (columns, *rows) in TABLES.items():
        write_table(data_dir, name, [dict(zip(columns.split(), row)) for row in rows])
    run_reports = [
        make_run_reports(*run)
        for run in enumerate(["stable", "watch", "high_drift", "Stable"])
    ]
    write_table(
        data_dir,
        "monitoring_reports",
        sum(run_reports, make_run_reports(4, kinds=["drift"])),
    )
    return write_table(data_dir, "benefit_catalog", CATALOG)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, worked_dir, job):
    condition, columns, rows = EXAMPLES[job]
    expected = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert_same_rows(
        job(spark, worked_dir).filter(condition).select(columns.split()), expected
    )
