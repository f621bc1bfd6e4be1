"""Tests for building, rebuilding and updating the stored layers and their reports."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from aidlens.errors import DataContractError, LayerIntegrityError
from aidlens.operators import layers as layer_operators
from aidlens.plans import drift, history, layers, layers_sql
from aidlens.session import session_setting
from aidlens.sources.tables import read_table
from tests.awkward_tables import CATALOG
from tests.support import (
    assert_same_rows,
    read_json_lines,
    index_by_key,
    select_columns,
    rows_of,
    run_sql,
    list_data_files,
    write_table,
)


def write_inputs(data_dir, applications, allocations=()):
    """Write the input tables from (year, key) applications and (year, key, code) allocations."""
    write_table(data_dir, "benefit_catalog", CATALOG)
    write_table(
        data_dir,
        "applications",
        [
            {"anio": year, "mrun": key, "proceso": "GENERAL"}
            for year, key in applications
        ],
    )
    columns = ("anio", "mrun", "beneficio_beca_fscu")
    rows = [
        {**dict(zip(columns, allocation)), "loaded_at": datetime(2024, 6, 1)}
        for allocation in allocations
    ]
    return write_table(data_dir, "allocations", rows)


def read_sorted_rows(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(str(path)).select(*columns).collect()))


def test_staging_derives_benefit_type_and_nullable_label(spark, tmp_path):
    codes_by_key = {
        "A": [" gratuidad ", "B2", "B2"],
        "B": ["APORTE", "FSCU"],
        "C": ["B2", "DUDA"],
        "D": ["ZZ"],
        "E": [None],
    }
    allocations = [
        (2024, key, code) for key, codes in codes_by_key.items() for code in codes
    ] + [(2023, "F", "FSCU")]
    staging_df = layers.staging_layer_build(
        spark, write_inputs(tmp_path, [(2024, key) for key in "ABCDEF"], allocations)
    )
    columns = [
        "mrun",
        "beneficios_validos",
        "beneficios_asignados_raw",
        "tipo_beneficio",
        "obtuvo_beneficio_raw",
    ]
    assert sorted(map(tuple, staging_df.select(columns).collect())) == [
        ("A", "B2|GRATUIDAD", "B2|GRATUIDAD", "GRATUIDAD", 1),
        ("B", "APORTE|FSCU", "APORTE|FSCU", "FSCU", 1),
        ("C", "B2", "B2|DUDA", "BECA", 1),
        ("D", "", "ZZ", "BENEFICIO_DESCONOCIDO", None),
        ("E", "", "", "SIN_BENEFICIO", 0),
        ("F", "", "", "SIN_BENEFICIO", 0),
    ]


def test_rebuild_overwrites_only_selected_year_partition(spark, tmp_path):
    out = tmp_path / "out"
    initial_dir = write_inputs(
        tmp_path / "before",
        [(2023, "1"), (2023, ""), (2024, "2"), (2024, "3"), (2024, " 3")],
    )
    updated_dir = write_inputs(
        tmp_path / "after", [(2023, "8"), (2024, "3"), (2024, "4")]
    )
    layers.staging_layer_build(spark, initial_dir, str(out))
    layers.analytic_layer_build(spark, initial_dir, str(out))
    assert (
        read_sorted_rows(spark, out / "quarantine", "anio", "reason")
        == [(2023, "missing_key")] + [(2024, "repeated_key")] * 2
    )

    unchanged_files = {
        file for file in list_data_files(out) if file.parent.name == "anio=2023"
    }
    layers.staging_layer_build(spark, updated_dir, str(out), years=[2024])
    layers.analytic_layer_build(spark, updated_dir, str(out), years=[2024])
    assert read_sorted_rows(spark, out / "staging", "anio", "mrun") == [
        (2023, "1"),
        (2024, "3"),
        (2024, "4"),
    ]
    assert read_sorted_rows(spark, out / "analytic", "anio") == [
        (2023,),
        (2024,),
        (2024,),
    ]
    assert read_sorted_rows(spark, out / "quarantine", "anio", "reason") == [
        (2023, "missing_key")
    ]
    assert unchanged_files <= list_data_files(out)


def test_strict_build_fails_only_for_year_with_duplicate_key(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        [(2023, "1"), (2023, "1"), (2023, "2"), (2024, "1"), (2024, ""), (2024, "")],
    )
    with pytest.raises(DataContractError, match=r"\[2023\]"):
        layers.staging_layer_build(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert read_sorted_rows(spark, tmp_path / "out/staging", "anio", "mrun") == [
        (2024, "1")
    ]


def test_staging_keeps_all_columns_except_redundant_birth_date(
    spark, awkward_dir, tmp_path
):
    layers.staging_layer_build(spark, awkward_dir, str(tmp_path))
    columns = set(spark.read.parquet(str(tmp_path / "staging")).columns)
    assert set(
        spark.read.parquet(f"{awkward_dir}/applications.parquet").columns
    ) - columns == {"fec_nac_alu"}


def test_join_fanout_raises_integrity_error(spark, tmp_path, monkeypatch):
    person_codes = layer_operators.person_codes

    def duplicate_person_codes(*args):
        return person_codes(*args).union(person_codes(*args))

    monkeypatch.setattr(layer_operators, "person_codes", duplicate_person_codes)
    with pytest.raises(LayerIntegrityError, match="added or lost"):
        layers.staging_layer_build(
            spark, write_inputs(tmp_path, [(2024, "1")], [(2024, "1", "FSCU")])
        )


def test_analytic_layer_rejects_person_keys_and_null_labels(spark):
    with pytest.raises(LayerIntegrityError):
        layer_operators.validate_analytic(
            spark.sql("SELECT '1' AS MRUN, 1 AS obtuvo_beneficio")
        )
    with pytest.raises(Exception, match="unresolved outcome"):
        layer_operators.validate_analytic(
            spark.sql("SELECT CAST(NULL AS INT) AS obtuvo_beneficio")
        ).collect()


def test_labelled_cases_match_analytic_rows_with_surrogate_keys(
    spark, data_dir, tmp_path
):
    layers.labelled_cases_build(spark, data_dir, str(tmp_path))
    rebuilt_df = layers.labelled_cases_build(
        spark, data_dir, str(tmp_path), years=[2024]
    )
    assert {row["anio"] for row in rows_of(rebuilt_df)} == {2024}
    cases_df = read_table(spark, str(tmp_path), "labelled_cases")
    columns = cases_df.drop("case_id").columns
    expected = [
        {
            name: int(value) if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in select_columns(run_sql(data_dir, layers_sql.ANALYTIC_LAYER), columns)
    ]
    assert_same_rows(
        select_columns(index_by_key(cases_df, "case_id").values(), columns), expected
    )
    assert {
        row["status"] for row in rows_of(drift.drift_report(spark, str(tmp_path)))
    } - {"unknown"}


def test_case_ids_are_independent_of_partitioning_and_key_order(spark, tmp_path):
    write_table(tmp_path, "benefit_catalog", CATALOG)
    write_table(tmp_path, "allocations", [])
    base_row = {"anio": 2024, "proceso": "GENERAL", "quintil_se4": "2.7"}
    write_table(
        tmp_path,
        "applications",
        [{**base_row, "mrun": f"{n:03}", "nem": str(min(n, 300))} for n in range(400)],
    )
    cases = index_by_key(
        layers.labelled_cases_build(spark, str(tmp_path), f"{tmp_path}/out"), "case_id"
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert (
            index_by_key(layers.labelled_cases_build(spark, str(tmp_path)), "case_id")
            == cases
        )
    assert (
        len(cases) == 400
        and abs(np.corrcoef([cases[n]["nem"] for n in sorted(cases)], range(400))[0, 1])
        < 0.2
    )
    (report,) = read_json_lines(tmp_path / "out/reports/case_conversion")
    assert {name: n for name, n in report["changed_values"].items() if n} == {
        "quintil_se4": 400
    }


def test_stored_layer_check_validates_values_as_stored(spark, tmp_path):
    rows = [
        (1, 2024, 2.7, "x", 2),
        (2, 2024, 2.7, "x", 2),
        (3, 2024, None, "1", None),
        (4, 2025, 5.0, None, 1),
    ]
    schema = (
        "case_id int, ANIO int, quintil_se4 double, Genero string, obtuvo_beneficio int"
    )
    spark.createDataFrame(rows, schema).write.parquet(path := f"{tmp_path}/layer")
    checks_df = layers.stored_layer_check(
        spark, "", f"{tmp_path}/out", analytic_path=path
    )
    assert checks_df.count() == 2 * 8
    assert sorted(map(tuple, checks_df.filter("n_found > 0 or alarm").collect())) == [
        (2024, "domain", "genero", 3, 2, True),
        (2024, "domain", "obtuvo_beneficio", 3, 2, True),
        (2024, "domain", "quintil_se4", 3, 2, True),
        (2024, "identical_rows", "all", 3, 1, False),
        (2024, "nulls", "obtuvo_beneficio", 3, 1, True),
        (2024, "nulls", "quintil_se4", 3, 1, False),
        (2025, "nulls", "genero", 1, 1, False),
    ]
    assert [
        len(report["alarms"])
        for report in read_json_lines(tmp_path / "out/reports/layer_check")
    ] == [4, 0]
    layers.stored_layer_check(spark, "", analytic_path=path, years=[2025], strict=True)
    with pytest.raises(LayerIntegrityError):
        layers.stored_layer_check(spark, "", analytic_path=path, strict=True)


@pytest.mark.parametrize(
    ("columns", "alarm"),
    [
        ("1 as obtuvo_beneficio, '1' as MRUN", "person_key_in_analytic_layer"),
        ("2 as obtuvo_beneficio", "obtuvo_beneficio_outside_domain"),
    ],
)
def test_quality_report_includes_stored_layer_alarms(spark, tmp_path, columns, alarm):
    spark.sql(f"select 2024 as anio, {columns}").write.parquet(
        f"{tmp_path}/out/analytic"
    )
    assert (
        layers.quality_report(
            spark, write_inputs(tmp_path, [(2024, "1")]), f"{tmp_path}/out"
        )
        .first()
        .alarm
    )
    assert read_json_lines(tmp_path / "out/reports/quality")[0]["alarms"] == [alarm]


def test_quality_report_preserves_unknown_codes_from_other_years(spark, tmp_path):
    allocations = [(2023, "1", f"X{n}") for n in range(250)] + [
        (2023, "1", "FSCU"),
        (2024, "1", "DUDA"),
    ]
    data_dir = write_inputs(tmp_path, [(2023, "1"), (2024, "1")], allocations)
    for years in (None, [2024]):
        layers.quality_report(spark, data_dir, f"{tmp_path}/out", years=years)
    (report,) = read_json_lines(tmp_path / "out/reports/quality/anio=2023")
    assert (report["n_unknown_codes"], report["with_unknown_code"]) == (
        {"already_seen": 0, "new": 250},
        1,
    )
    assert spark.read.parquet(report["all_unknown_codes"]).count() == 250


def test_unknown_code_impact(spark, tmp_path):
    codes_by_key = {
        "A": ["duda", "DUDA", "ZZ"],
        "B": ["DUDA", "FSCU"],
        "twice": ["ZZ"],
        "absent": ["ZZ"],
        " ": ["YY"],
    }
    allocations = [
        (2024, key, code) for key, codes in codes_by_key.items() for code in codes
    ] + [(2023, "A", None)]
    data_dir = write_inputs(
        tmp_path, [(2024, key) for key in ("A", "B", "twice", "twice")], allocations
    )
    assert sorted(
        map(tuple, layers.unknown_code_impact(spark, data_dir).collect())
    ) == [
        (2023, "all", 0, 0, 0),
        (2024, "DUDA", 2, 1, 1),
        (2024, "ZZ", 3, 3, 1),
        (2024, "all", 4, 3, 1),
    ]


def test_yearly_quality_reports_match_summary(spark, awkward_dir, tmp_path):
    summary = index_by_key(
        layers.quality_report(spark, awkward_dir, str(tmp_path)), "anio"
    )
    for year, row in summary.items():
        (report,) = read_json_lines(tmp_path / f"reports/quality/anio={year}")
        assert sum(report["cast_losses"].values()) == row["cast_losses"]
        assert sum(report["nulls"].values()) == row["null_predictors"]
        assert ("genero_outside_domain" in report["alarms"]) == (
            row["genero_violations"] > 0
        )
    (report,) = read_json_lines(tmp_path / "reports/quality/anio=2024")
    assert report["commonest_unknown_codes"] == {
        "already_seen": ["DUDA"],
        "new": ["BECA  ÑU", "NUEVO", "Ü|X"],
    }


def test_dashboard_marks_unavailable_variables_and_filters_by_year(
    spark, awkward_dir, tmp_path
):
    history.history_dashboard(spark, awkward_dir, str(tmp_path), age_cuts=[19, 30])
    (dashboard,) = rows_of(history.dashboard_for_year(spark, str(tmp_path), 2023))
    assert [entry["anio"] for entry in dashboard["yearly_summary"]] == [2023]
    assert {entry["category"] for entry in dashboard["by_age"]} == {
        "<19",
        "19-29",
        "30+",
    }
    assert dashboard["by_quintile"] == []
    (quintile,) = [
        entry for entry in dashboard["coverage"] if entry["variable"] == "quintil_se4"
    ]
    assert (quintile["available"], quintile["coverage_pct"]) == (False, None)


def test_case_id_assignment_uses_small_input_splits_and_restores_config(
    spark, tmp_path
):
    spark.range(640, numPartitions=64).write.parquet(path := f"{tmp_path}/rows")
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Spark counts each ten-row file as 4 MB (spark.sql.files.openCostInBytes) when planning splits.
    df = spark.read.parquet(path).selectExpr("id", "spark_partition_id() as task")
    cases = index_by_key(layer_operators.with_case_ids(df), "case_id").values()
    assert sorted(case["id"] for case in cases) == list(range(640))
    assert max(Counter(case["task"] for case in cases).values()) <= 30
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
