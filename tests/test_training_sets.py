"""Tests that cases are aggregated into profiles once and reused to fit and compare all models."""

import pytest
from pyspark.sql import functions as F

from aidlens.operators.features import RARE_CATEGORY, FeatureEncoding
from aidlens.operators.training import TrainingSet, build_validation_profiles


@pytest.fixture(scope="module")
def cases(spark):
    """Return a DataFrame of synthetic labelled cases."""
    feature_cardinalities = {
        "nem": 101,
        "edad": 7,
        "quintil_se4": 5,
        "cod_depe": 3,
        "genero": 2,
        "nacionalidad": 1,
    }
    cardinalities = {**feature_cardinalities, "obtuvo_beneficio": 2}
    return spark.range(3000).selectExpr(
        *[f"int(id % {n_values}) as {name}" for name, n_values in cardinalities.items()]
    )


def test_unsampled_profiles_need_no_extra_shuffle(cases, executed_plans):
    training_set = TrainingSet.of(cases)
    profiles_df = training_set.sampled_profiles(
        training_set.summary.coding(["genero"]), None, seed=1
    )
    assert "Exchange" not in executed_plans(lambda: profiles_df)
    assert tuple(profiles_df.agg(F.sum("negatives"), F.sum("positives")).first()) == (
        1500,
        1500,
    )


def test_validation_profiles_differing_only_in_grade_share_a_partition(cases):
    profiles_df = build_validation_profiles(cases).drop("nem", "positives", "negatives")
    rows_with_partition_id = profiles_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert (
        len(rows_with_partition_id) == 3000
        and len(set(rows_with_partition_id)) == 7 * 5 * 3 * 2
    )


@pytest.mark.parametrize(("group_rare", "unseen"), [(False, 3), (True, 0)])
def test_unseen_categories_map_to_rare_or_out_of_vocabulary_index(
    spark, group_rare, unseen
):
    encoding = FeatureEncoding(
        {}, {}, {"genero": [RARE_CATEGORY, "1", "2"]}, group_rare=group_rare
    )
    codes_df = spark.sql("select explode(array(2, 1, 7, null)) as genero")
    assert [
        index for (index,) in codes_df.select(encoding.position("genero")).collect()
    ] == [2, 1, unseen, unseen]
