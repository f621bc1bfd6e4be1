"""Tests for the EDA report, the train/validation split and feature preparation outputs."""

import numpy as np
import pytest

from aidlens.errors import LeakageError
from aidlens.operators import features, plausibility, sampling
from aidlens.operators.features import FeatureEncoding, apply_category_mapping
from aidlens.plans import drift_sql, exploration, preparation
from aidlens.sources.tables import read_table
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


def test_eda_json_outputs_match_report_rows(spark, awkward_dir, tmp_path):
    report = rows_of(exploration.eda_report(spark, awkward_dir, str(tmp_path)))
    (document,) = read_json_lines(tmp_path / "reports/exploration")
    for row in report:
        assert (
            document["sections"][row["section"]][row["item"]][row["metric"]]
            == row["metric_value"]
        )
    rare_categories = read_json_lines(tmp_path / "reports/rare_categories")
    assert {
        f"{column['column_name']}|{category}"
        for column in rare_categories
        for category in column["categories"]
    } == {
        row["item"]
        for row in report
        if row["metric"] == "is_rare" and row["metric_value"]
    }
    assert len(read_json_lines(tmp_path / "figures/histograms")) == 60 + 45
    assert len(read_json_lines(tmp_path / "figures/grade_box_plot")) == 2


def test_eda_report_rejects_holdout_year(spark, tiny_dir):
    with pytest.raises(LeakageError):
        exploration.eda_report(spark, tiny_dir, year=2025)


def test_split_is_stratified_and_independent_of_file_layout(spark, data_dir, tmp_path):
    cases = [
        case
        for case in read_table_rows(data_dir, "labelled_cases")
        if case["anio"] == 2024
    ]
    split_df = preparation.stratified_split(spark, data_dir)
    assert set(index_by_key(split_df, "case_id")) == {case["case_id"] for case in cases}
    for rows in group_by_key(rows_of(split_df), "obtuvo_beneficio").values():
        n_validation = sum(row["split_name"] == "validation" for row in rows)
        assert abs(n_validation - 0.2 * len(rows)) <= max(1, 0.001 * len(rows))
    for part in range(3):
        write_table(tmp_path, "labelled_cases", cases[::-1][part::3], part)
    assert_same_rows(preparation.stratified_split(spark, str(tmp_path)), split_df)


@pytest.mark.parametrize("n_cases", [0, 1, 3, 7, 1500, 1700, 1900, 200_000])
def test_split_ratio_is_within_tolerance_for_any_size(spark, n_cases):
    cases_df = spark.range(n_cases).selectExpr(
        "id as case_id", "int(id % 2) as obtuvo_beneficio"
    )
    for seed in range(4):
        split_pdf = sampling.with_split(cases_df, seed=seed).toPandas()
        is_validation = split_pdf.split_name == "validation"
        for _, stratum_mask in is_validation.groupby(split_pdf.obtuvo_beneficio):
            assert abs(stratum_mask.sum() - 0.2 * len(stratum_mask)) <= max(
                0.5, 0.0005 * len(stratum_mask)
            )
        if n_cases > 1000:
            assert (
                abs(np.corrcoef(is_validation, split_pdf.case_id)[0, 1])
                < 4 / n_cases**0.5
            )


def test_split_balance_matches_drift_between_train_and_validation(
    spark, data_dir, tmp_path
):
    assignments = index_by_key(preparation.stratified_split(spark, data_dir), "case_id")
    year_by_split = {"train": 2024, "validation": 2025}
    cases = [
        case
        for case in read_table_rows(data_dir, "labelled_cases")
        if case["case_id"] in assignments
    ]
    drift_cases = [
        {
            **case,
            "anio": year_by_split[assignments[case["case_id"]]["split_name"]],
            "nombre_region": "",
        }
        for case in cases
    ]
    query = f"""
        SELECT feature, n_baseline AS n_train, n_current AS n_validation, psi, status
        FROM ({drift_sql.DRIFT_BY_REGION})"""
    expected = run_sql(write_table(tmp_path, "labelled_cases", drift_cases), query)
    assert_same_rows(preparation.split_balance(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("n_cases", "size"), [(0, 5), (3, 5), (150, 50), (200_000, 1), (200_000, 3000)]
)
def test_sample_selects_cases_with_lowest_hashes(spark, n_cases, size):
    cases_df = spark.range(n_cases).withColumnRenamed("id", "case_id")
    assert_same_rows(
        sampling.sample_cases(cases_df, size),
        cases_df.orderBy(sampling.sampling_hash("case_id", "sample")).limit(size),
    )


def test_plausibility_applies_default_rule_and_rejects_unknown_rule(spark):
    cases_df = spark.createDataFrame([(100, 18), (None, 95)], "nem int, edad int")
    assert list(map(tuple, plausibility.apply_rule(cases_df).collect())) == [
        (100, 18, 1, 0),
        (None, 95, 0, 1),
    ]
    with pytest.raises(ValueError, match="unknown rule"):
        plausibility.apply_rule(cases_df, "guess")


def test_saved_category_mapping_applies_to_new_data(spark, awkward_dir, tmp_path):
    preparation.rare_category_grouping(spark, awkward_dir, str(tmp_path))
    new_df = spark.createDataFrame(
        [(3, None, 77)], "cod_depe int, genero int, nacionalidad int"
    )
    mapped_df = apply_category_mapping(
        new_df, spark.read.parquet(f"{tmp_path}/category_mapping")
    )
    assert tuple(mapped_df.first()) == ("3", "NA", "-999")


def test_vectors_and_saved_encoding_match_training_matrix(spark, awkward_dir, tmp_path):
    matrix = index_by_key(
        preparation.training_matrix_prepare(spark, awkward_dir, str(tmp_path)),
        "case_id",
    )
    metadata = read_json_file(tmp_path / "feature_coding.json")
    vectors = dict(spark.read.parquet(f"{tmp_path}/feature_vectors").collect())
    for case_id, row in matrix.items():
        values = dict(
            zip(metadata["features"], vectors[case_id].toArray(), strict=True)
        )
        assert values["NEM"] == (row["nem_scaled"] or 0)
        assert (
            "|".join(name for name in metadata["features"][3:] if values[name])
            == row["indicators"]
        )
    reencoded_df = FeatureEncoding(**metadata["coding"]).with_vector(
        read_table(spark, awkward_dir, "labelled_cases"), scale=True
    )
    assert dict(reencoded_df.select("case_id", "features").collect()) == vectors


def test_high_cardinality_rare_categories_are_grouped_and_vectors_are_sparse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "MAX_CATEGORIES", 1000)
    base_row = {
        "anio": 2024,
        "nem": 500,
        "edad": 19,
        "quintil_se4": 1,
        "genero": 1,
        "obtuvo_beneficio": 1,
    }
    cases = [
        {
            **base_row,
            "case_id": n,
            "nacionalidad": n * (n <= 22_000),
            "cod_depe": n % 250,
            "etnia": n % 500,
        }
        for n in range(30_000)
    ]
    matrix_df = preparation.training_matrix_prepare(
        spark, write_table(tmp_path, "labelled_cases", cases), str(tmp_path)
    )
    rows = index_by_key(matrix_df.where("case_id in (1, 29999)"), "case_id")
    assert (
        rows[1]["indicators"]
        == "COD_DEPE_PUBLICO_MUNICIPAL|GENERO_1|NACIONALIDAD_-999|ETNIA_1"
    )
    assert (
        rows[29_999]["indicators"]
        == "COD_DEPE_DESCONOCIDO|GENERO_1|NACIONALIDAD_0|ETNIA_499"
    )
    vector = spark.read.parquet(f"{tmp_path}/feature_vectors").first().features
    assert (
        (vector.size, len(vector.values))
        == (rows[1]["n_features"], 5)
        == (3 + 3 + 1 + 2 + 500, 5)
    )


@pytest.mark.parametrize(
    "column", ["case_id", "MRUN", "nombre_comuna", "tiene_beca", "obtuvo_beneficio"]
)
def test_key_location_and_label_columns_are_rejected_as_features(
    spark, tiny_dir, column
):
    with pytest.raises(LeakageError, match=column.lower()):
        preparation.training_matrix_prepare(spark, tiny_dir, nominal=["genero", column])
