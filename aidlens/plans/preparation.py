"""Jobs that preprocess the cases for training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    CONTINUOUS,
    DEVELOPMENT_YEAR,
    HOLDOUT_YEAR,
    NOMINAL,
    ORDINAL,
    OUTCOME,
    SEED,
)
from aidlens.functions.expressions import LIST_SEPARATOR
from aidlens.operators import drift, plausibility, sampling
from aidlens.operators.features import TrainingSummary, rare_category_mapping
from aidlens.plans.exploration import read_development_cases
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import read_table

__all__ = [
    "implausible_rules",
    "rare_category_grouping",
    "stratified_split",
    "split_balance",
    "training_matrix_prepare",
]


def implausible_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    rules: Sequence[str] = plausibility.RULES,
) -> DataFrame:
    """Compare the per-case results of flagging, dropping or clipping implausible ages and grades.

    To prepare training data under one rule, call `plausibility.apply_rule`, which flags by default.
    """
    cases = read_development_cases(spark, data_dir, year).select("case_id", *CONTINUOUS)
    results = [
        plausibility.apply_rule(cases, rule).select(F.lit(rule).alias("rule_name"), "*")
        for rule in rules
    ]
    return reduce(DataFrame.unionByName, results)


def rare_category_grouping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_year: int = DEVELOPMENT_YEAR,
    applied_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Fit a rare-category mapping on the training year, and show how it maps a later year's categories.

    Writes `category_mapping`, which can be applied to any cases with `features.apply_category_mapping`.
    """
    mapping = rare_category_mapping(
        read_table(spark, data_dir, "labelled_cases"), training_year, applied_year
    )
    return OutputFolder(spark, output_dir, "rare_category_grouping").write_table(
        "category_mapping", mapping
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    validation_share: float = sampling.VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically assign each case to the training or validation set, stratified by outcome."""
    cases = read_development_cases(spark, data_dir, year).select("case_id", OUTCOME)
    return sampling.with_split(cases, share=validation_share, seed=seed)


def split_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEVELOPMENT_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training and validation sets."""
    split_cases = sampling.with_split(
        read_development_cases(spark, data_dir, year), seed=seed
    )
    split_name = F.col("split_name")
    feature_psi = drift.compute_psi(
        drift.compare_subset_counts(
            split_cases, split_name == sampling.TRAIN, split_name == sampling.VALIDATION
        )
    )
    return feature_psi.selectExpr(
        "feature", "n_baseline as n_train", "n_current as n_validation", "psi", "status"
    )


def training_matrix_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEVELOPMENT_YEAR,
    nominal: Sequence[str] = (*NOMINAL, "etnia"),
) -> DataFrame:
    """Fit scaling, school and rare-category grouping, and one-hot encoding on one year, then transform all cases.

    Writes `feature_coding.json`, with the fitted parameters and feature names, and `feature_vectors`, with one
    sparse MLlib vector per case in which numeric nulls are imputed with the training mean.
    """
    out = OutputFolder(spark, output_dir, "training_matrix_prepare")
    summary = TrainingSummary.of(
        read_development_cases(spark, data_dir, year), nominal, pool_rare=True
    )
    encoder = summary.coding(nominal, group_schools=True, group_rare=True)
    cases = read_table(spark, data_dir, "labelled_cases")
    out.write_document(
        "feature_coding.json",
        {"coding": encoder.to_document(), "features": encoder.feature_names},
    )
    out.write_table(
        "feature_vectors",
        encoder.with_vector(cases, scale=True).select("case_id", "features"),
    )
    indicators = [
        F.concat(F.lit(f"{name.upper()}_"), encoder.category(name)) for name in nominal
    ]
    return cases.select(
        "case_id",
        *[encoder.number(name).alias(f"{name}_scaled") for name in CONTINUOUS],
        *ORDINAL,
        F.concat_ws(LIST_SEPARATOR, *indicators).alias("indicators"),
        F.lit(len(encoder.feature_names)).alias("n_features"),
    )
