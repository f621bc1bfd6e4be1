"""Correlation matrices over pairwise complete observations (rows where both columns are non-null)."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.expressions import make_struct
from aidlens.operators.ordering import running_totals
from aidlens.sources.tables import create_literal_df
from aidlens.sources.workspace import checkpoint

PAIR_KEYS = ["column_a", "column_b"]


def pearson(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns in a single aggregation."""

    def build_cell(a: str, b: str) -> Column:
        coefficient = _coefficient(F.regr_sxy(a, b), F.regr_sxx(a, b), F.regr_syy(a, b))
        return make_struct(
            column_a=a, column_b=b, n_pairs=F.regr_count(a, b), correlation=coefficient
        )

    cells = [build_cell(a, b) for a, b in combinations_with_replacement(columns, 2)]
    return _mirror_pairs(
        rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    )


def spearman(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation for every ordered pair of columns, using average ranks for ties.

    To avoid sorting the input, rows are aggregated into counts per value pair, and each value's average rank is
    derived from the cumulative counts.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    numeric = {name: F.col(name).cast("double") for name in columns}
    cells = F.array(
        *[
            make_struct(column_a=a, column_b=b, a=numeric[a], b=numeric[b])
            for a, b in pairs
        ]
    )
    joint_counts = checkpoint(
        rows.groupBy(*columns)
        .count()
        .select(F.inline(cells), "count")
        .dropna()
        .groupBy(*PAIR_KEYS, "a", "b")
        .agg(F.sum("count").alias("n"))
    )
    marginal_counts = joint_counts.unpivot(
        [*PAIR_KEYS, "n"], ["a", "b"], "side", "value"
    )
    marginal_counts = marginal_counts.groupBy(*PAIR_KEYS, "side", "value").agg(
        F.sum("n").alias("n")
    )
    cumulative_counts = running_totals(
        marginal_counts, [*PAIR_KEYS, "side"], "value", ["n"]
    )
    # Twice the difference between a value's average rank and the overall mean rank.
    centred_rank = (2 * F.col("n_running") - F.col("n") - F.col("n_total")).cast(
        "double"
    )
    for side in ("a", "b"):
        ranks = cumulative_counts.filter(F.col("side") == side)
        ranks = ranks.select(
            *PAIR_KEYS, F.col("value").alias(side), centred_rank.alias(f"rank_{side}")
        )
        joint_counts = joint_counts.join(ranks, [*PAIR_KEYS, side])

    all_pairs = create_literal_df(
        rows.sparkSession, [{"column_a": a, "column_b": b, "n": 0} for a, b in pairs]
    )
    moments = [F.expr(f"sum(n * rank_{x} * rank_{y})") for x, y in ("ab", "aa", "bb")]
    return _mirror_pairs(
        joint_counts.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(PAIR_KEYS)
        .agg(F.sum("n").alias("n_pairs"), _coefficient(*moments).alias("correlation"))
    )


def _coefficient(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    return F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b))


def _mirror_pairs(upper_triangle: DataFrame) -> DataFrame:
    a, b = F.col("column_a"), F.col("column_b")
    pairs = F.array_distinct(
        F.array(
            make_struct(column_a=a, column_b=b), make_struct(column_a=b, column_b=a)
        )
    )
    return upper_triangle.select(F.inline(pairs), "n_pairs", "correlation")
