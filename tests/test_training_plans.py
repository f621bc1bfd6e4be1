"""Tests that tree training jobs use aggregated profile counts without exploding them into one row per case."""

from dataclasses import replace

from aidlens.errors import DataContractError
from aidlens.operators.training import FINAL_FOREST
from aidlens.plans import freezing, training
from tests.awkward_tables import CATALOG
from tests.support import write_table
from tests.test_freezing import clean_year

STUMPS = replace(FINAL_FOREST, n_trees=2, max_depth=1)


def assert_trained_from_counts(plans):
    assert "copy#" not in plans and "cells#" in plans


def test_freeze_from_analytic_trains_from_counts(spark, awkward_dir, executed_plans):
    plans = executed_plans(
        lambda: freezing.train_and_freeze_from_analytic(
            spark, awkward_dir, settings=STUMPS
        )
    )
    assert_trained_from_counts(plans)


def test_baseline_comparison_trains_from_counts(spark, awkward_dir, executed_plans):
    assert_trained_from_counts(
        executed_plans(lambda: training.baseline_model_comparison(spark, awkward_dir))
    )


def test_freeze_from_raw_trains_from_counts(spark, tmp_path, executed_plans):
    for name, rows in zip(
        ("applications", "allocations", "benefit_catalog"), (*clean_year(), CATALOG)
    ):
        write_table(tmp_path, name, rows)
    plans = executed_plans(
        lambda: freezing.train_and_freeze_from_raw(
            spark, str(tmp_path), settings=STUMPS
        )
    )
    assert_trained_from_counts(plans)


def test_freeze_from_raw_uses_small_input_splits_and_restores_config(
    spark, tmp_path, monkeypatch
):
    for name, rows in zip(
        ("applications", "allocations", "benefit_catalog"), (*clean_year(), CATALOG)
    ):
        write_table(tmp_path, name, rows)
    partition_counts = []
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def count_partitions_and_fail(out, applications, allocations, *args, **kwargs):
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (applications, allocations)
        )
        raise DataContractError("stopped by the test")

    monkeypatch.setattr(freezing, "RAW_BYTES_PER_TASK", 512, raising=False)
    monkeypatch.setattr(freezing, "store_staging", count_partitions_and_fail)
    assert (
        freezing.train_and_freeze_from_raw(spark, str(tmp_path)).first().status
        == "stopped"
    )
    assert len(partition_counts) == 2 and min(partition_counts) > 2
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_forest_explanation_job_trains_from_counts(spark, awkward_dir, executed_plans):
    plans = executed_plans(
        lambda: freezing.trained_forest_explanations(
            spark, awkward_dir, settings=STUMPS
        )
    )
    assert_trained_from_counts(plans)


def test_forest_reload_job_trains_from_counts(spark, awkward_dir, executed_plans):
    plans = executed_plans(
        lambda: freezing.forest_freeze_reload_score(spark, awkward_dir, settings=STUMPS)
    )
    assert_trained_from_counts(plans)
