"""Tests for scan pruning, join strategies and checkpoint locations."""

import re
from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from aidlens.errors import JobError
from aidlens.operators.evaluation import label_scores
from aidlens.plans import (
    audits,
    drift,
    evaluation,
    exploration,
    history,
    layers,
    monitoring,
    scoring,
    serving,
)
from aidlens.session import session_setting
from aidlens.sources import workspace
from aidlens.sources.tables import read_table
from tests.support import list_data_files


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_scan_pushes_down_year_filter_and_prunes_columns(spark, tiny_dir, plan_of):
    plan = plan_of(exploration.nem_range_rates(spark, tiny_dir))
    assert "EqualTo(anio,2024)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<anio:int,nem:int,obtuvo_beneficio:int>"
    ]


def test_year_filter_prunes_partitions(spark, tiny_dir, tmp_path, plan_of):
    cases_df = read_table(spark, tiny_dir, "labelled_cases")
    cases_df.write.partitionBy("anio").parquet(f"{tmp_path}/labelled_cases.parquet")
    assert re.search(
        r"PartitionFilters: .*anio#\d+ = 2024",
        plan_of(exploration.pearson_matrix(spark, str(tmp_path))),
    )


def test_rate_limit_does_not_read_request_bodies(spark, tiny_dir, executed_plans):
    plans = executed_plans(partial(serving.request_admission, spark, tiny_dir))
    assert "forwarded_for" in plans and "body" not in plans


def test_staging_scans_applications_three_times(spark, tiny_dir, executed_plans):
    plans = executed_plans(partial(layers.staging_layer_build, spark, tiny_dir))
    # With AQE, a scan can appear twice: in the initial plan and in the final plan.
    scans = [
        len(re.findall(r"Location: .*applications\.parquet", plan))
        for plan in plans.split("== Physical Plan")
    ]
    assert (sum(map(bool, scans)), max(scans)) == (
        3,
        2,
    ) and "SortAggregate" not in plans


def test_scores_are_shuffled_once(spark, tiny_dir, plan_of):
    scores_df, cases_df = (
        read_table(spark, tiny_dir, name) for name in ("model_scores", "labelled_cases")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            len(re.findall(r"\) Exchange", plan_of(label_scores(scores_df, cases_df))))
            == 2
        )


@pytest.mark.parametrize(
    "job",
    [
        audits.population_counts,
        layers.benefit_type_summary,
        layers.match_breakdown,
        history.returning_applicants,
        exploration.numeric_histograms,
        exploration.spearman_matrix,
        evaluation.threshold_choice,
        scoring.score_calibration,
        drift.drift_by_region,
        monitoring.monitoring_alerts,
        serving.serving_replay,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_joins_single_partition_shuffles_or_row_wise_python_udfs(
    spark, tiny_dir, executed_plans, job
):
    expensive_ops_pattern = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    assert not re.findall(
        expensive_ops_pattern, executed_plans(partial(job, spark, tiny_dir))
    )


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = partial(setattr, context, "folder")
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for materialize in (workspace.working_table, workspace.checkpoint):
        files_before = list_data_files(checkpoint_dir)
        materialized_df = materialize(spark.range(3))
        assert (
            list_data_files(checkpoint_dir) - files_before
            and materialized_df.count() == 3
        )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_session_sets_and_reuses_default_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    assert (
        workspace.get_checkpoint_dir(session)
        == workspace.get_checkpoint_dir(session)
        == session.sparkContext.folder
    )


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_setting(spark, conf_key, "77"))
        with session_setting(spark, conf_key, "77"):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "77"
    assert spark.conf.get(conf_key) == original_value
