"""Batch scoring and feature contributions for a frozen random forest.

The forest is broadcast and each task scores its own partition, so there is no shuffle and no profile (feature
vector) can become a hot key. Rows are sorted within partitions so identical and similar profiles share computation.
"""

import hashlib
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.domain import FROZEN_THRESHOLD, MODEL_VARIABLES
from aidlens.errors import (
    DataContractError,
    ModelIntegrityError,
    ModelNotFoundError,
    SizeLimitError,
)
from aidlens.functions.expressions import as_column, first_match, make_struct
from aidlens.operators import forest as kernels
from aidlens.operators.evaluation import (
    compute_all_metrics,
    count_outcomes,
    merge_counts,
)
from aidlens.operators.forest import Forest, LeafPaths
from aidlens.sources.filesystem import exists, read_text
from aidlens.sources.tables import read_table, table_path

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

NODES_TABLE = "forest_nodes"
METADATA_FILE = "metadata.json"
MODEL_TYPE = "random_forest"
# 160 complete trees of depth 12 have 1.3 million nodes.
MAX_NODES = 2_000_000
# Ordered from lowest to highest cardinality, as `kernels.contributions` expects.
PROFILE_ORDER = ("genero", "nacionalidad", "cod_depe", "quintil_se4", "edad", "nem")
# Profiles that share these keys are scored and explained together, so they are best kept in one partition.
PROFILE_GROUP_KEYS = PROFILE_ORDER[:-1]

# Minimum magnitude for each intensity label, relative to the case's largest absolute contribution.
INTENSITY_THRESHOLDS = {"Alta": 0.66, "Media": 0.33, "Baja": 0.0}


@dataclass(frozen=True, eq=False)
class FrozenModel:
    """A random forest and the metadata recorded when it was frozen."""

    forest: Forest
    metadata: Mapping = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FrozenModel":
        """Load `forest_nodes.parquet` and, if present, `metadata.json` from a model directory.

        A registered model must match the checksum in its metadata.
        """
        if not exists(spark, table_path(model_dir, NODES_TABLE)):
            raise ModelNotFoundError(
                f"there is no frozen model at {table_path(model_dir, NODES_TABLE)}"
            )
        metadata_path = f"{model_dir}/{METADATA_FILE}"
        metadata = (
            json.loads(read_text(spark, metadata_path))
            if exists(spark, metadata_path)
            else {}
        )
        nodes = read_table(spark, model_dir, NODES_TABLE)
        if (
            "model_sha256" in metadata
            and model_digest(nodes) != metadata["model_sha256"]
        ):
            raise ModelIntegrityError(
                f"the model at {model_dir} has changed since it was registered"
            )
        return cls(load_forest(nodes), metadata)

    @property
    def threshold(self) -> float:
        """The probability at or above which a benefit is predicted."""
        return self.metadata.get("threshold", FROZEN_THRESHOLD)

    @property
    def version(self) -> str | None:
        """The model version recorded in the metadata, if any."""
        return self.metadata.get("model_version")

    def validation_in(self, year: int) -> Mapping | None:
        """Return the holdout confusion counts and metrics if the model was trained and validated on `year`."""
        return (
            self.metadata.get("validation")
            if self.metadata.get("training_year") == year
            else None
        )

    @cached_property
    def base_value(self) -> float:
        """The expected prediction when no features are known; contributions are relative to this baseline."""
        return kernels.base_value(self._paths)

    @cached_property
    def _paths(self) -> LeafPaths:
        return kernels.build_leaf_paths(self.forest)

    def score(self, cases: DataFrame) -> DataFrame:
        """Add `probability` and the 0/1 class label `predicted`."""
        scored = with_probabilities(cases, self.forest)
        return scored.withColumn(
            "predicted", (F.col("probability") >= self.threshold).cast("int")
        )

    def score_profiles(self, profiles: DataFrame) -> DataFrame:
        """Repartition and score rows that have been aggregated to distinct profiles.

        The data is small but compute-heavy, so Spark's size-based partitioning would create too few tasks.
        """
        n_partitions = profiles.sparkSession.sparkContext.defaultParallelism
        return self.score(profiles.repartition(n_partitions, *PROFILE_GROUP_KEYS))

    def evaluate(self, profiles: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute all metrics per group at the model's threshold, from the output of `profile_counts`."""
        counts = merge_counts(
            self.score_profiles(profiles), [*by, F.col("probability").alias("score")]
        )
        return compute_all_metrics(counts, by, self.threshold)

    def explain(self, cases: DataFrame) -> DataFrame:
        """Add `probability`, `<variable>_contribution` for each variable, `base_value` and `additivity_error`."""
        broadcast_model = cases.sparkSession.sparkContext.broadcast(
            (tuple(self.forest), tuple(self._paths))
        )

        def predict_and_explain(profiles: np.ndarray) -> np.ndarray:
            forest = Forest(*broadcast_model.value[0])
            paths = LeafPaths(*broadcast_model.value[1])
            contributions = kernels.contributions(forest, paths, profiles)
            return np.column_stack([kernels.estimates(forest, profiles), contributions])

        contribution_columns = [
            f"{variable}_contribution" for variable in PROFILE_ORDER
        ]
        reconstructed_probability = sum(
            map(F.col, contribution_columns), F.lit(self.base_value)
        )
        return _map_profile_batches(
            cases, predict_and_explain, ["probability", *contribution_columns]
        ).withColumns(
            {
                "base_value": F.lit(self.base_value),
                "additivity_error": F.abs(
                    F.col("probability") - reconstructed_probability
                ),
            }
        )


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect and sort the nodes on the driver, raising if there are none or more than `MAX_NODES`."""
    nodes_pdf = (
        nodes.limit(MAX_NODES + 1)
        .toArrow()
        .to_pandas()
        .sort_values(["tree_no", "node_no"], ignore_index=True)
    )
    if nodes_pdf.empty:
        raise ModelNotFoundError("the frozen model has no trees")
    if len(nodes_pdf) > MAX_NODES:
        raise SizeLimitError(f"the forest has more than {MAX_NODES:,} nodes")
    return nodes_pdf


def model_digest(nodes: DataFrame) -> str:
    """Return the SHA-256 digest of all node values, independent of row order and file layout."""
    return hashlib.sha256(
        json.dumps(_collect_nodes(nodes).to_dict("list"), sort_keys=True).encode()
    ).hexdigest()


def load_forest(nodes: DataFrame) -> Forest:
    """Convert a DataFrame with one row per node into `Forest` arrays."""
    return as_forest(_collect_nodes(nodes), _feature_source)


def as_forest(
    nodes_pdf: pd.DataFrame, resolve_feature: Callable[[str], tuple[int, float]]
) -> Forest:
    """Build a `Forest` from sorted nodes; `resolve_feature` gives a feature's profile column and category code."""
    is_leaf = (nodes_pdf.feature == "").to_numpy()
    node_index = pd.MultiIndex.from_frame(nodes_pdf[["tree_no", "node_no"]])
    children = [
        np.where(
            is_leaf,
            nodes_pdf.index,
            node_index.get_indexer(
                pd.MultiIndex.from_frame(nodes_pdf[["tree_no", child_column]])
            ),
        )
        for child_column in ("left_no", "right_no")
    ]
    last_feature = PROFILE_ORDER[-1].upper()
    features = [*sorted(set(nodes_pdf.feature) - {"", last_feature}), last_feature]
    column_indices, codes = zip(*map(resolve_feature, features))
    return Forest(
        roots=np.flatnonzero(~nodes_pdf.tree_no.duplicated()),
        children=np.column_stack(children),
        feature=pd.Index(features).get_indexer(nodes_pdf.feature).clip(0),
        feature_column=np.array(column_indices),
        feature_code=np.array(codes),
        **{
            name: nodes_pdf[name].to_numpy()
            for name in ("threshold", "missing_left", "cover", "p1")
        },
    )


def with_probabilities(
    cases: DataFrame,
    forest: Forest,
    profile_columns: Sequence[Column | str] = PROFILE_ORDER,
) -> DataFrame:
    """Add `probability`, the forest's prediction from `profile_columns`."""
    broadcast_forest = cases.sparkSession.sparkContext.broadcast(tuple(forest))

    def predict(profiles: np.ndarray) -> np.ndarray:
        return kernels.estimates(Forest(*broadcast_forest.value), profiles)[:, None]

    return _map_profile_batches(cases, predict, ["probability"], profile_columns)


def profile_counts(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct profile, so scoring runs once per profile instead of per case."""
    return count_outcomes(cases, [*by, *MODEL_VARIABLES])


def rank_contributions(explained: DataFrame) -> DataFrame:
    """Rank each case's contributions, returning one row per case and `variable`.

    Each row has `input_value`, `contribution`, `direction`, `factor_rank` (1 for the largest absolute contribution)
    and `intensity`. Ranking sorts an array within each row, which avoids a shuffle.
    """
    contributions = {name: F.col(f"{name}_contribution") for name in MODEL_VARIABLES}
    entries = [
        make_struct(
            order=-F.abs(contribution),
            variable=name.upper(),
            input_value=F.col(name),
            contribution=contribution,
        )
        for name, contribution in contributions.items()
    ]
    passthrough_columns = [
        name
        for name in explained.columns
        if name.removesuffix("_contribution") not in MODEL_VARIABLES
    ]
    ranked = explained.select(
        *passthrough_columns,
        F.greatest(*map(F.abs, contributions.values())).alias("largest"),
        F.posexplode(F.sort_array(F.array(*entries))).alias("position", "factor"),
    )
    contribution = F.col("factor.contribution")
    relative_magnitude = F.try_divide(F.abs(contribution), "largest")
    return ranked.select(
        *passthrough_columns,
        "factor.variable",
        "factor.input_value",
        "factor.contribution",
        first_match(
            [(contribution > 0, "aumenta"), (contribution < 0, "disminuye")], "neutral"
        ).alias("direction"),
        (F.col("position") + 1).alias("factor_rank"),
        first_match(
            [
                (relative_magnitude >= threshold, label)
                for label, threshold in INTENSITY_THRESHOLDS.items()
            ],
            "Nula",
        ).alias("intensity"),
    )


def feature_importance(explained: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the case count, mean signed and absolute contribution, and importance rank per group and variable."""
    contributions = [
        F.col(f"{name}_contribution").alias(name.upper()) for name in MODEL_VARIABLES
    ]
    means = (
        explained.select(*by, *contributions)
        .unpivot(list(by), None, "variable", "contribution")
        .groupBy(*by, "variable")
        .agg(
            F.count("*").alias("n_cases"),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        )
    )
    importance_window = Window.partitionBy(*by).orderBy(
        F.desc("mean_abs_contribution"), "variable"
    )
    return means.withColumn("importance_rank", F.row_number().over(importance_window))


def contributions_by_value(explained: DataFrame) -> DataFrame:
    """Return the case count and mean, min and max contribution per variable and `input_value`, including nulls.

    Each input row is weighted by `count`, the number of cases it represents.
    """
    entries = [
        make_struct(
            variable=name.upper(),
            input_value=F.col(name),
            contribution=F.col(f"{name}_contribution"),
        )
        for name in MODEL_VARIABLES
    ]
    return (
        explained.select("count", F.inline(F.array(*entries)))
        .groupBy("variable", "input_value")
        .agg(
            F.sum("count").alias("n_cases"),
            (F.sum(F.col("count") * F.col("contribution")) / F.sum("count")).alias(
                "mean_contribution"
            ),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def _map_profile_batches(
    cases: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    output_columns: list[str],
    profile_columns: Sequence[Column | str] = PROFILE_ORDER,
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch of profiles and add the results as `output_columns`."""

    @F.arrow_udf(", ".join(f"{name} double" for name in output_columns))
    def apply_forest(*columns: pa.Array) -> pa.Array:
        profiles = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.StructArray.from_arrays(list(batch_fn(profiles).T), output_columns)

    # Mark the UDF nondeterministic so Spark neither evaluates it twice nor optimises away the preceding sort.
    results = apply_forest.asNondeterministic()(
        *[as_column(column).cast("double") for column in profile_columns]
    )
    sorted_cases = cases.sortWithinPartitions(*profile_columns)
    return sorted_cases.withColumn("_results", results).select(
        *cases.columns, "_results.*"
    )


def _feature_source(feature: str) -> tuple[int, float]:
    """Map a feature such as EDAD or GENERO_2 to its profile column index and category code (NaN if not one-hot)."""
    for column_index, variable in enumerate(PROFILE_ORDER):
        match = re.fullmatch(rf"{variable}(?:_(-?[0-9][0-9.e-]*))?", feature.lower())
        if match:
            return column_index, float(match[1] or "nan")
    raise DataContractError(f"the forest splits on the unknown feature {feature}")
