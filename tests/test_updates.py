"""Tests for applying late-arriving allocations and catalogue revisions to stored layers."""

import pytest
from pyspark.sql import functions as F

from aidlens.errors import DataContractError
from aidlens.plans import layers, layers_sql, updates, updates_sql
from aidlens.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    list_data_files,
    read_table_rows,
    write_table,
)
from tests.test_layers import write_inputs, read_sorted_rows


def interrupt_before_analytic_layer(monkeypatch, job):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(updates, "store_analytic", raise_interrupted)
        job()


def assert_layers_match_full_rebuild(out, data_dir):
    for name, query in {
        "staging": layers_sql.STAGING_LAYER,
        "analytic": layers_sql.ANALYTIC_LAYER,
    }.items():
        expected = run_sql(data_dir, query)
        assert_same_rows(out.read_table(name).select(*expected[0]), expected)


def test_late_allocation_retry_recovers_changes_and_preserves_other_years(
    spark, awkward_dir, tmp_path, monkeypatch
):
    applications_df, allocations_df, catalog = layers.read_inputs(spark, awkward_dir)
    out = OutputFolder(spark, str(tmp_path))
    on_time_df = allocations_df.filter(
        F.col("loaded_at") < F.expr("make_timestamp(anio + 1, 1, 1, 0, 0, 0, 'UTC')")
    )
    layers.store_analytic(
        out, *layers.store_staging(out, applications_df, on_time_df, catalog)
    )
    unchanged_files = {
        file
        for file in list_data_files(tmp_path)
        if file.parent.name in ("anio=2021", "anio=2022")
    }

    interrupt_before_analytic_layer(
        monkeypatch,
        lambda: updates.apply_late_allocations(spark, awkward_dir, out.root),
    )
    changes_df = updates.apply_late_allocations(spark, awkward_dir, out.root)
    assert_same_rows(
        changes_df, run_sql(awkward_dir, updates_sql.LATE_ALLOCATION_CHANGES)
    )
    assert unchanged_files and unchanged_files <= list_data_files(tmp_path)
    assert_layers_match_full_rebuild(out, awkward_dir)


def test_revision_retry_matches_full_rebuild(spark, awkward_dir, tmp_path, monkeypatch):
    out = OutputFolder(spark, f"{tmp_path}/out")
    assert updates.catalog_revision_backfill(
        spark, awkward_dir, out.root, revision={}
    ).isEmpty()
    interrupt_before_analytic_layer(
        monkeypatch,
        lambda: updates.apply_catalog_revision(spark, awkward_dir, out.root),
    )
    changes_df = updates.apply_catalog_revision(spark, awkward_dir, out.root)
    assert_same_rows(
        changes_df, run_sql(awkward_dir, updates_sql.CATALOG_REVISION_CHANGES)
    )

    for name in ("applications", "allocations"):
        write_table(tmp_path, name, read_table_rows(awkward_dir, name))
    revised_dir = write_table(
        tmp_path, "benefit_catalog", rows_of(out.read_table("revised_catalog"))
    )
    assert_layers_match_full_rebuild(out, revised_dir)


def test_revisions_are_cumulative_and_rewrite_only_affected_years(spark, tmp_path):
    allocations = [
        (2023, "A", "FSCU"),
        (2024, "A", "DUDA"),
        (2025, "A", "ZZ"),
        (2025, "A", "B2"),
    ]
    data_dir = write_inputs(
        tmp_path, [(year, "A") for year in (2023, 2024, 2025)], allocations
    )
    out = tmp_path / "out"
    first_changes_df = updates.catalog_revision_backfill(spark, data_dir, str(out))
    assert list(map(tuple, first_changes_df.collect())) == [
        (2024, "A", "", "DUDA", "BENEFICIO_DESCONOCIDO", "BECA", None, 1)
    ]
    unchanged_files = {
        file
        for file in list_data_files(out)
        if file.parent.name in ("anio=2023", "anio=2024")
    }
    second_changes_df = updates.apply_catalog_revision(
        spark, data_dir, str(out), revision={" zz": "GRATUIDAD"}
    )
    assert list(map(tuple, second_changes_df.collect())) == [
        (2025, "A", "B2", "B2|ZZ", "BECA", "GRATUIDAD", 1, 1)
    ]
    assert unchanged_files <= list_data_files(out)
    with pytest.raises(DataContractError, match="PREMIO"):
        updates.apply_catalog_revision(
            spark, data_dir, str(out), revision={"ZZ": "PREMIO"}
        )


@pytest.mark.parametrize(
    "job", [updates.late_allocation_reload, updates.catalog_revision_backfill]
)
def test_empty_input_produces_no_changes(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path, [])).isEmpty()


def test_replace_rows_rewrites_only_affected_part_file(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    df = spark.range(40).selectExpr("2024 as anio", "id", "'old' as age")
    out.replace_rows("table", df.coalesce(1), df.drop("age"), ids_per_part=10)
    files_before = list_data_files(tmp_path)
    update_df = df.filter("id = 7").withColumn("age", F.lit("new"))
    result_df = out.replace_rows(
        "table", update_df, update_df.drop("age"), ids_per_part=10
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (2024, n, "new" if n == 7 else "old") for n in range(40)
    ]
    assert (len(files_before), len(files_before - list_data_files(tmp_path))) == (4, 1)


def test_revision_rewrites_layers_without_sorting(spark, tmp_path, executed_plans):
    applicants = [(2023, "A"), (2024, "A")]
    data_dir = write_inputs(
        tmp_path, applicants, [(*applicant, "DUDA") for applicant in applicants]
    )
    out = f"{tmp_path}/out"
    updates.catalog_revision_backfill(spark, data_dir, out, revision={})
    plans = executed_plans(lambda: updates.apply_catalog_revision(spark, data_dir, out))
    assert f"{out}/analytic" in plans and ") Sort" not in plans
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
