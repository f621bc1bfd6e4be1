"""Training for the benefit models.

The predictors are a few codes and two integers, so there are far fewer distinct profiles (feature combinations) than
cases. Cases are aggregated into profiles once, and every model is fitted on those profiles, weighted by case count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import CONTINUOUS, NOMINAL, SEED
from aidlens.errors import DataContractError
from aidlens.functions.expressions import make_struct
from aidlens.operators.evaluation import count_outcomes, merge_counts
from aidlens.operators.features import (
    NUMERIC_FEATURES,
    FeatureEncoding,
    Moments,
    TrainingSummary,
    check_forbidden_features,
)
from aidlens.operators.growing import bin_profiles, grow_trees
from aidlens.operators.lineage import row_hash
from aidlens.operators.scoring import NODES_TABLE, as_forest, with_probabilities
from aidlens.operators.splits import GrowthParams
from aidlens.session import run_concurrently
from aidlens.sources.tables import SCHEMAS, conform_to_schema
from aidlens.sources.workspace import checkpoint, checkpoint_counted

EXAMPLES_PER_TASK, MIN_TASKS = 50_000, 2

LOGISTIC_ITERATIONS = 500
# Naive Bayes adds this fraction of the largest feature variance to every variance to avoid zero variances.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree or random forest. A single tree uses all cases and all features.

    A forest is trained on all cases, unless `max_cases` limits it to a random sample of approximately that size.
    """

    n_trees: int
    max_depth: int
    min_leaf_cases: int
    balanced: bool = False
    max_bins: int = 128
    seed: int = SEED
    max_cases: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.min_leaf_cases) < 1
            or self.max_depth < 0
            or self.max_bins < 2
        ):
            raise ValueError(f"no forest can be grown with {self}")


SINGLE_TREE = TreeSettings(n_trees=1, max_depth=10, min_leaf_cases=20, max_bins=512)
BASELINE_FOREST = TreeSettings(n_trees=50, max_depth=12, min_leaf_cases=10)
FINAL_FOREST = TreeSettings(n_trees=160, max_depth=12, min_leaf_cases=10, balanced=True)


@dataclass(frozen=True)
class TrainingSet:
    """Training cases aggregated into distinct profiles with positive and negative counts."""

    profiles: DataFrame
    n_profiles: int
    summary: TrainingSummary

    @classmethod
    def of(
        cls, cases: DataFrame, nominal_cols: Sequence[str] = NOMINAL
    ) -> "TrainingSet":
        """Aggregate the cases by the numeric features and the given nominal columns."""
        check_forbidden_features(nominal_cols)
        (profiles, n_profiles), summary = run_concurrently(
            cases.sparkSession,
            partial(
                checkpoint_counted,
                count_outcomes(cases, [*NUMERIC_FEATURES, *nominal_cols]),
            ),
            partial(TrainingSummary.of, cases, nominal_cols),
        )
        return cls(profiles, n_profiles, summary)

    @property
    def n_cases(self) -> int:
        """The number of training cases."""
        return sum(self.summary.class_sizes)

    def weighted_examples(self, coding: FeatureEncoding) -> DataFrame:
        """Return rows of scaled `features`, `label` and `weight` (the case count).

        Partitioning and row order depend only on the data, so a fit is reproducible on any input layout or cluster.
        """
        key_cols = [*coding.variables, "label"]
        n_partitions = max(MIN_TASKS, math.ceil(self.n_profiles / EXAMPLES_PER_TASK))
        partitioned_df = (
            self._counted(coding)
            .repartition(n_partitions, *key_cols)
            .sortWithinPartitions(*key_cols)
        )
        features_df = coding.with_vector(
            partitioned_df, scale=True, sparse=coding.is_wide
        )
        return checkpoint(
            features_df.select(
                "features", "label", F.col("n").cast("double").alias("weight")
            )
        )

    def sampled_profiles(
        self, coding: FeatureEncoding, max_cases: int | None, seed: int
    ) -> DataFrame:
        """Return the encoding's variables with `positives` and `negatives`, downsampled to about `max_cases` if set.

        A profile may span several rows, whose counts must be summed.
        """
        fraction = min(1.0, (max_cases or math.inf) / max(self.n_cases, 1))
        if self.n_cases and fraction == 1:
            return self.profiles.select(*coding.variables, "positives", "negatives")
        uniform_draw = (
            F.shiftrightunsigned(row_hash([*coding.variables, "label"], seed), 40)
            / 2.0**24
        )
        n_sampled = F.floor(F.col("n") * fraction + uniform_draw)
        label = F.col("label").cast("int")
        counts = {"positives": n_sampled * label, "negatives": n_sampled * (1 - label)}
        return (
            self._counted(coding)
            .where(n_sampled > 0)
            .withColumns(counts)
            .drop("label", "n")
        )

    def _counted(self, coding: FeatureEncoding) -> DataFrame:
        """Return the case count `n` per profile and `label`."""
        if not self.n_cases:
            raise DataContractError("there are no cases to train on")
        label_counts = F.array(
            make_struct(label=0.0, n=F.col("negatives")),
            make_struct(label=1.0, n=F.col("positives")),
        )
        return (
            merge_counts(self.profiles, coding.variables)
            .select(*coding.variables, F.inline(label_counts))
            .where("n > 0")
        )


class Model(Protocol):
    """Interface for models that estimate the probability of a benefit."""

    def score(self, cases: DataFrame) -> DataFrame:
        """Add a `probability` column."""


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A fitted decision tree or random forest; `table` holds its nodes in order."""

    coding: FeatureEncoding
    table: pd.DataFrame

    def score(self, cases: DataFrame) -> DataFrame:
        """Add a `probability` column: the positive-class fraction in the case's leaf, averaged over the trees."""
        # Grade has the highest cardinality and goes last, so profiles that differ only in grade share computation.
        column_order = [*self.coding.categories, *reversed(NUMERIC_FEATURES)]
        feature_sources = [
            (column_order.index(name), math.nan) for name in NUMERIC_FEATURES
        ]
        for column_idx, labels in enumerate(self.coding.categories.values()):
            feature_sources += [
                (column_idx, category_idx) for category_idx in range(len(labels))
            ]
        forest = as_forest(
            self.table, dict(zip(self.coding.feature_names, feature_sources)).get
        )
        return with_probabilities(
            cases,
            forest,
            [
                *map(self.coding.position, self.coding.categories),
                *reversed(NUMERIC_FEATURES),
            ],
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the forest as the node table that `FrozenModel` loads."""
        return conform_to_schema(
            spark.createDataFrame(pa.Table.from_pandas(self.table)),
            SCHEMAS[NODES_TABLE],
        )


@dataclass(frozen=True, eq=False)
class LogOddsModel:
    """A model whose log-odds are a column expression on the predictors."""

    log_odds: Column

    def score(self, cases: DataFrame) -> DataFrame:
        """Add a `probability` column."""
        return cases.withColumn("probability", 1 / (1 + F.exp(-self.log_odds)))


@dataclass(frozen=True, eq=False)
class LogisticModel(LogOddsModel):
    """A fitted logistic regression."""

    intercept: float
    coefficients: Mapping[str, float]

    def objective(self, profiles: DataFrame) -> DataFrame:
        """Return one row with `n_train` (the case count) and `objective` (total log loss plus the L2 penalty)."""
        log_odds = F.col("log_odds")
        positives = F.col("positives")
        negatives = F.col("negatives")
        loss_if_negative = F.greatest(log_odds, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(log_odds))
        )
        loss = (positives + negatives) * loss_if_negative - positives * log_odds
        l2_penalty = (
            sum(coefficient**2 for coefficient in self.coefficients.values()) / 2
        )
        return profiles.withColumn("log_odds", self.log_odds).agg(
            F.sum(positives + negatives).alias("n_train"),
            (F.sum(loss) + l2_penalty).alias("objective"),
        )


def build_validation_profiles(
    cases: DataFrame, nominal_cols: Sequence[str] = NOMINAL
) -> DataFrame:
    """Aggregate validation cases into distinct profiles with positive and negative counts for `score_counts`.

    Profiles that differ only in grade are scored together, so they are placed in the same partition.
    """
    n_partitions = cases.sparkSession.sparkContext.defaultParallelism
    partition_cols = [
        name for name in (*NUMERIC_FEATURES, *nominal_cols) if name != "nem"
    ]
    return checkpoint(
        count_outcomes(cases, [*NUMERIC_FEATURES, *nominal_cols]).repartition(
            n_partitions, *partition_cols
        )
    )


def score_counts(model: Model, profiles: DataFrame) -> DataFrame:
    """Score the profiles and sum the positive and negative counts per distinct score."""
    return merge_counts(model.score(profiles), [F.col("probability").alias("score")])


def fit_trees(
    training: TrainingSet, coding: FeatureEncoding, settings: TreeSettings
) -> TreeModel:
    """Fit a decision tree or random forest that estimates the positive-class probability.

    Splits minimise Gini impurity. In a forest, each tree gets its own bootstrap sample of the cases, and each
    node considers sqrt(n_features) candidate features.
    """
    is_forest = settings.n_trees > 1
    n_features = len(coding.feature_names)
    class_sizes = training.summary.class_sizes
    profiles = training.sampled_profiles(
        coding, settings.max_cases if is_forest else None, settings.seed
    )
    cells, slots = bin_profiles(profiles, coding, settings.max_bins)
    params = GrowthParams(
        slots=slots,
        n_features=n_features,
        features_per_node=math.ceil(math.sqrt(n_features)) if is_forest else n_features,
        min_leaf_cases=settings.min_leaf_cases,
        class_weights=[
            (
                sum(class_sizes) / (2 * size)
                if settings.balanced and all(class_sizes)
                else 1.0
            )
            for size in class_sizes
        ],
        bootstrap=is_forest,
        seed=settings.seed % 2**64,
    )
    nodes = grow_trees(
        cells, params, settings.n_trees, settings.max_depth, coding.feature_names
    )
    fill_values = nodes.feature.map(
        {name.upper(): coding.fill_value(name) for name in NUMERIC_FEATURES}
    ).fillna(0.0)
    return TreeModel(
        coding,
        nodes.assign(
            missing_left=(nodes.feature != "") & (fill_values <= nodes.threshold)
        ),
    )


def fit_logistic(training: TrainingSet, coding: FeatureEncoding) -> LogisticModel:
    """Fit a logistic regression, minimising total log loss plus half the squared L2 norm (intercept excluded)."""
    # MLlib minimises the mean loss, so the penalty is divided by the number of cases as well.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / training.n_cases,
        standardization=False,
        maxIter=LOGISTIC_ITERATIONS,
    )
    model = estimator.fit(training.weighted_examples(coding))
    coefficients = dict(
        zip(coding.feature_names, model.coefficients.toArray().tolist())
    )
    fill_values = {
        name: 0.0 if name in CONTINUOUS else coding.fill_value(name)
        for name in NUMERIC_FEATURES
    }
    terms = [
        F.coalesce(coding.number(name), F.lit(fill_values[name]))
        * coefficients[name.upper()]
        for name in NUMERIC_FEATURES
    ]
    for name, labels in coding.categories.items():
        terms.append(
            _lookup_by_category(
                coding,
                name,
                {label: coefficients[f"{name.upper()}_{label}"] for label in labels},
            )
        )
    return LogisticModel(
        sum(terms, F.lit(model.intercept)), model.intercept, coefficients
    )


def fit_naive_bayes(summary: TrainingSummary, coding: FeatureEncoding) -> LogOddsModel:
    """Fit a Gaussian naive Bayes model that ignores null numeric values.

    All means and variances come from the training summary, so fitting does not scan the data.
    """
    class_sizes = summary.class_sizes
    if not all(class_sizes):
        return LogOddsModel(F.lit(math.inf if class_sizes[1] else -math.inf))
    # Grade and age are treated as standardised, which only affects variance smoothing.
    variance_scales = {
        name: coding.deviations[name] ** 2 if name in CONTINUOUS else 1.0
        for name in NUMERIC_FEATURES
    }
    indicator_moments = {
        name: _indicator_moments(summary, coding, name) for name in coding.categories
    }
    variances = [
        Moments.merged(*summary.moments[name]).variance / scale
        for name, scale in variance_scales.items()
    ]
    variances += [
        Moments.merged(*moments).variance
        for category_moments in indicator_moments.values()
        for moments in category_moments.values()
    ]
    smoothing = VARIANCE_SMOOTHING * (max(variances) or 1.0)

    log_odds = F.lit(math.log(class_sizes[1] / class_sizes[0]))
    for name, scale in variance_scales.items():
        log_odds += F.coalesce(
            _log_likelihood_ratio(
                F.col(name), summary.moments[name], smoothing * scale
            ),
            F.lit(0.0),
        )
    for name, category_moments in indicator_moments.items():
        # Categories are one-hot encoded; an unseen category (None) has every indicator set to 0.
        log_ratios = {
            category: math.fsum(
                _log_likelihood_ratio(float(label == category), moments, smoothing)
                for label, moments in category_moments.items()
            )
            for category in (None, *category_moments)
        }
        unseen_log_ratio = log_ratios.pop(None)
        log_odds += _lookup_by_category(coding, name, log_ratios, unseen_log_ratio)
    return LogOddsModel(log_odds)


def _indicator_moments(
    summary: TrainingSummary, coding: FeatureEncoding, name: str
) -> dict[str, list[Moments]]:
    """Return the per-class moments of the one-hot indicator for each category of a nominal column."""
    class_counts = list(
        zip(summary.category_counts(name, coding.group_schools), summary.class_sizes)
    )
    return {
        label: [
            Moments(n, counts[label], counts[label] * (n - counts[label]) / n**2)
            for counts, n in class_counts
        ]
        for label in coding.categories[name]
    }


def _log_likelihood_ratio(
    value: Column | float, class_moments: Sequence[Moments], smoothing: float
) -> Column | float:
    """Return the Gaussian log-likelihood ratio of a value for outcome 1 versus outcome 0."""
    gaussians = [
        (moments.mean, moments.variance + smoothing) for moments in class_moments
    ]
    deviance_0, deviance_1 = (
        (value - mean) ** 2 / variance + math.log(variance)
        for mean, variance in gaussians
    )
    return (deviance_0 - deviance_1) / 2


def _lookup_by_category(
    coding: FeatureEncoding,
    name: str,
    mapping: Mapping[str, float],
    default: float = 0.0,
) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(
        F.try_element_at(lookup_map, coding.category(name)), F.lit(default)
    )
