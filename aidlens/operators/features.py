"""Build model features from cases, with scaling and categorical encoding fitted on training data only."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import (
    CONTINUOUS,
    KEY,
    NO_CATEGORY,
    NOMINAL,
    ORDINAL,
    OUTCOME,
    RARE_PERCENT,
    RAW_OUTCOME,
    SCHOOL_GROUPS,
    UNKNOWN_SCHOOL_GROUP,
    YEAR,
)
from aidlens.errors import LeakageError
from aidlens.functions.expressions import LIST_SEPARATOR, first_match
from aidlens.functions.text import number_to_label
from aidlens.operators.layers import ANALYSIS_COLUMNS
from aidlens.sources.workspace import checkpoint, collect_bounded

NUMERIC_FEATURES = (*CONTINUOUS, *ORDINAL)
RARE_CATEGORY = "-999"
# Ethnicity is deliberately excluded: the meaning of its codes is unconfirmed, so they are never merged.
GROUPABLE = NOMINAL

# Identifiers, locations, and columns that leak the target (derived from the outcome or only known after the award).
FORBIDDEN_FEATURES = frozenset(
    {
        KEY,
        "case_id",
        YEAR,
        *ANALYSIS_COLUMNS,
        OUTCOME,
        RAW_OUTCOME,
        "codes",
        "tiene_valido",
        "solo_desconocido",
    }
    | {"beneficio_beca_fscu", "tipo_alumno", "quintil_ingreso", "decil_dfe"}
)
# Every category left after merging rare ones becomes a feature, so this limit bounds the model size.
MAX_CATEGORIES = 1_000_000
DENSE_FEATURES = 64


def check_forbidden_features(columns: Iterable[str]) -> None:
    """Raise `LeakageError` if any column is in `FORBIDDEN_FEATURES`."""
    forbidden = sorted(
        FORBIDDEN_FEATURES.intersection(name.lower() for name in columns)
    )
    if forbidden:
        raise LeakageError(f"not allowed as features: {', '.join(forbidden)}")


def school_group(school_type: Column) -> Column:
    """Map a school type to its funding group."""
    branches = [
        (school_type.isin(*types), group) for group, types in SCHOOL_GROUPS.items()
    ]
    return first_match(branches, UNKNOWN_SCHOOL_GROUP)


def category_label(code: Column) -> Column:
    """Convert a code to a category label, mapping null to `NO_CATEGORY`."""
    return F.coalesce(number_to_label(code), F.lit(NO_CATEGORY))


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted feature encoding: three numeric features followed by a one-hot indicator per known category."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    group_schools: bool = False
    group_rare: bool = False

    @property
    def variables(self) -> list[str]:
        """The input column names."""
        return [*NUMERIC_FEATURES, *self.categories]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        indicators = [
            f"{name.upper()}_{label}"
            for name, labels in self.categories.items()
            for label in labels
        ]
        return [*map(str.upper, NUMERIC_FEATURES), *indicators]

    def to_document(self) -> dict:
        """Serialise the encoding to a dict that `FeatureEncoding(**document)` can restore."""
        return asdict(self)

    def fill_value(self, name: str) -> float:
        """Return the imputation value for a numeric column: its training mean, or 0 if there is none."""
        return self.means[name] or 0.0

    def filled(self, name: str) -> Column:
        """Return an unscaled numeric column with nulls imputed using `fill_value`."""
        return F.coalesce(F.col(name).cast("double"), F.lit(self.fill_value(name)))

    def number(self, name: str) -> Column:
        """Standardise grade or age with the training mean and standard deviation. Ordinals are left unscaled."""
        if name in ORDINAL:
            return F.col(name).cast("double")
        return (F.col(name) - F.lit(self.means[name]).cast("double")) / self.deviations[
            name
        ]

    def category(self, name: str) -> Column:
        """Map a nominal column to its fitted category, or null if none applies."""
        label = self._label(name)
        return F.when(
            F.array_contains(_string_array_literal(self.categories[name]), label), label
        ).otherwise(self._pool(name))

    def position(self, name: str) -> Column:
        """Return the zero-based index of `category`, or the number of categories if none applies."""
        labels = self.categories[name]
        index = (
            F.nullif(
                F.array_position(_string_array_literal(labels), self._label(name)),
                F.lit(0),
            )
            - 1
        )
        return F.coalesce(index, F.lit([*labels, None].index(self._pool(name))))

    def _label(self, name: str) -> Column:
        return (
            school_group
            if self.group_schools and name == "cod_depe"
            else category_label
        )(F.col(name))

    def _pool(self, name: str) -> str | None:
        """Return the fallback category for rare or unseen labels, if there is one."""
        has_rare_category = (
            self.group_rare
            and name in GROUPABLE
            and RARE_CATEGORY in self.categories[name]
        )
        return RARE_CATEGORY if has_rare_category else None

    @property
    def is_wide(self) -> bool:
        """Whether there are enough features that models should use sparse vectors."""
        return len(self.feature_names) > DENSE_FEATURES

    def with_vector(
        self, cases_df: DataFrame, scale: bool, sparse: bool = True
    ) -> DataFrame:
        """Add a `features` MLlib vector with feature names in its metadata. `scale` standardises grade and age."""
        numeric_cols = [
            (
                F.coalesce(self.number(name), F.lit(0.0))
                if scale and name in CONTINUOUS
                else self.filled(name)
            )
            for name in NUMERIC_FEATURES
        ]
        attributes = [
            {"idx": index, "name": name}
            for index, name in enumerate(self.feature_names)
        ]
        metadata = {
            "ml_attr": {"num_attrs": len(attributes), "attrs": {"numeric": attributes}}
        }
        if sparse:
            vector = F.col("_all").alias("features", metadata=metadata)
            return self._assembled(cases_df, numeric_cols).select(
                *cases_df.columns, vector
            )
        categorised_df = cases_df.withColumns(
            {f"_{name}": self.category(name) for name in self.categories}
        )
        indicators = [
            F.expr(f"double(_{name} <=> '{label}')")
            for name, labels in self.categories.items()
            for label in labels
        ]
        vector = array_to_vector(F.array(*numeric_cols, *indicators)).alias(
            "features", metadata=metadata
        )
        return categorised_df.select(*cases_df.columns, vector)

    def _assembled(self, cases_df: DataFrame, numeric_cols: list[Column]) -> DataFrame:
        """One-hot encode and assemble the features, using one expression per column rather than per category.

        Unknown categories map to an extra last index, which the encoder drops.
        """
        index_cols = {}
        for name, labels in self.categories.items():
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels) + 1}}
            if labels:
                index_cols[name] = self.position(name).alias(
                    f"_{name}", metadata=metadata
                )
        indexed_df = cases_df.select(
            "*",
            *[
                col.alias(f"_{name}")
                for name, col in zip(NUMERIC_FEATURES, numeric_cols)
            ],
        )
        inputs = [f"_{name}" for name in index_cols]
        outputs = [f"_{name}_set" for name in index_cols]
        if index_cols:
            indexed_df = indexed_df.select("*", *index_cols.values())
            indexed_df = (
                OneHotEncoder(inputCols=inputs, outputCols=outputs)
                .fit(indexed_df)
                .transform(indexed_df)
            )
        assembler = VectorAssembler(
            inputCols=[*(f"_{name}" for name in NUMERIC_FEATURES), *outputs],
            outputCol="_all",
        )
        return assembler.transform(indexed_df)


def _string_array_literal(labels: Sequence[str]) -> Column:
    """Build a constant array from one delimited string to avoid a call to Spark per literal."""
    return F.split(F.lit(LIST_SEPARATOR.join(labels)), f"[{LIST_SEPARATOR}]")


class Moments(NamedTuple):
    """The count, sum and population variance of a set of values."""

    n: int = 0
    total: float = 0.0
    variance: float = 0.0

    @property
    def mean(self) -> float:
        """The mean, or 0 if there are no values."""
        return self.total / max(self.n, 1)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of values."""
        combined = Moments(self.n + other.n, self.total + other.total)
        sum_of_squares = sum(
            part.n * (part.variance + (part.mean - combined.mean) ** 2)
            for part in (self, other)
        )
        return combined._replace(variance=sum_of_squares / max(combined.n, 1))


@dataclass(frozen=True)
class TrainingSummary:
    """Summary statistics of the training data, sufficient to build any feature encoding.

    Each entry is a pair indexed by outcome (0, 1): moments for numeric columns, category counts for nominal ones.
    """

    moments: Mapping[str, Sequence[Moments]]
    counts: Mapping[str, Sequence[Counter]]

    @classmethod
    def of(
        cls,
        cases_df: DataFrame,
        nominal: Sequence[str] = NOMINAL,
        pool_rare: bool = False,
    ) -> "TrainingSummary":
        """Summarise the numeric features and the given nominal columns in one scan.

        `pool_rare` merges rare categories before collecting to the driver. Use it only for encodings with `group_rare`.
        """
        check_forbidden_features(nominal)
        value = F.col("value")
        stats_df = (
            cases_df.unpivot(OUTCOME, [*NUMERIC_FEATURES, *nominal], "name", "value")
            .groupBy(
                "name",
                OUTCOME,
                F.when(~F.col("name").isin(*NUMERIC_FEATURES), value).alias("code"),
            )
            .agg(
                F.count("*").alias("n"),
                F.struct(F.count(value), F.sum(value), F.var_pop(value)).alias(
                    "moments"
                ),
            )
            .withColumn("code", category_label(F.col("code")))
        )
        if pool_rare:
            stats_df = _merge_rare_categories(checkpoint(stats_df))
        moments = {name: [Moments(), Moments()] for name in NUMERIC_FEATURES}
        counts = {
            name: [Counter(), Counter()] for name in (*NUMERIC_FEATURES, *nominal)
        }
        for name, outcome, label, n_cases, stats in collect_bounded(
            stats_df, 2 * MAX_CATEGORIES, "category counts"
        ):
            counts[name][outcome][label] = n_cases
            if name in NUMERIC_FEATURES and None not in tuple(stats):
                moments[name][outcome] = Moments(*stats)
        return cls(moments, counts)

    @property
    def class_sizes(self) -> list[int]:
        """The number of cases with outcome 0 and with outcome 1."""
        return [counts.total() for counts in self.counts[NUMERIC_FEATURES[0]]]

    def category_counts(self, name: str, group_schools: bool) -> list[Counter]:
        """Return a column's category counts per outcome, optionally merging school types into funding groups."""
        if not (group_schools and name == "cod_depe"):
            return list(self.counts[name])
        group_by_code = {
            str(code): group for group, codes in SCHOOL_GROUPS.items() for code in codes
        }
        merged_counts = [Counter(), Counter()]
        for outcome, counts in enumerate(self.counts[name]):
            for label, n_cases in counts.items():
                merged_counts[outcome][
                    group_by_code.get(label, UNKNOWN_SCHOOL_GROUP)
                ] += n_cases
        return merged_counts

    def coding(
        self,
        nominal: Sequence[str] = NOMINAL,
        group_schools: bool = False,
        group_rare: bool = False,
        null_category: bool = True,
    ) -> FeatureEncoding:
        """Build a feature encoding with the given options. Nulls get their own indicator only with `null_category`."""
        categories = {}
        for name in nominal:
            counts = sum(self.category_counts(name, group_schools), Counter())
            threshold = (
                RARE_PERCENT * counts.total() if group_rare and name in GROUPABLE else 0
            )
            labels = {
                label if 100 * n_cases >= threshold else RARE_CATEGORY
                for label, n_cases in counts.items()
            }
            categories[name] = sorted(
                labels if null_category else labels - {NO_CATEGORY}
            )
        overall_moments = {
            name: Moments.merged(*pair) for name, pair in self.moments.items()
        }
        means = {
            name: moments.mean if moments.n else None
            for name, moments in overall_moments.items()
        }
        stddevs = {
            name: math.sqrt(moments.variance) or 1.0
            for name, moments in overall_moments.items()
        }
        return FeatureEncoding(means, stddevs, categories, group_schools, group_rare)


def _merge_rare_categories(stats_df: DataFrame) -> DataFrame:
    """Merge the counts of rare categories. Known school types are exempt, as they may be frequent once grouped."""
    name, code = F.col("name"), F.col("code")
    n_cases = stats_df.filter(name == NUMERIC_FEATURES[0]).agg(F.sum("n")).scalar()
    is_school = (name == "cod_depe") & code.isin(
        [str(kind) for kinds in SCHOOL_GROUPS.values() for kind in kinds]
    )
    totals_df = stats_df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("name", "code"))
    )
    is_rare = (
        name.isin(*GROUPABLE)
        & ~is_school
        & (100 * F.col("total") < RARE_PERCENT * n_cases)
    )
    recoded_df = totals_df.withColumn(
        "code", F.when(is_rare, RARE_CATEGORY).otherwise(code)
    )
    return recoded_df.groupBy("name", OUTCOME, "code").agg(
        F.sum("n"), F.any_value("moments")
    )


def rare_category_mapping(
    cases_df: DataFrame, training_year: int, applied_year: int
) -> DataFrame:
    """Count each groupable category in both years and map those rare in the training year to `RARE_CATEGORY`."""
    year = F.col(YEAR)
    counts_df = (
        cases_df.filter(year.isin(training_year, applied_year))
        .unpivot(YEAR, list(GROUPABLE), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(
            F.count_if(year == training_year).alias("n_train"),
            F.count_if(year == applied_year).alias("n_applied"),
        )
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n_train").alias("n_total"))
    label = category_label(F.col("code"))
    n_train = F.col("n_train")
    is_frequent = (n_train > 0) & (100 * n_train >= RARE_PERCENT * F.col("n_total"))
    mapped_category = F.when(is_frequent, label).otherwise(RARE_CATEGORY)
    return counts_df.join(totals_df, "column_name").select(
        "column_name",
        label.alias("category"),
        "n_train",
        "n_applied",
        mapped_category.alias("mapped_category"),
    )


def apply_category_mapping(cases_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Recode the groupable columns using a stored `rare_category_mapping` result."""
    frequent_df = mapping_df.filter(F.col("mapped_category") != RARE_CATEGORY)
    frequent_rows = collect_bounded(
        frequent_df, len(GROUPABLE) * 100 // RARE_PERCENT, "frequent categories"
    )

    def map_category(name: str) -> Column:
        label = category_label(F.col(name))
        is_frequent = label.isin(
            [row.category for row in frequent_rows if row.column_name == name]
        )
        return F.when(is_frequent, label).otherwise(RARE_CATEGORY)

    return cases_df.withColumns({name: map_category(name) for name in GROUPABLE})
