"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aidlens.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node (`root`), omitting the roots themselves.

    Input edges must point from a `node` to a smaller `root`. The edge count never grows, and a path of n nodes takes
    about log n iterations. Neighbourhoods are only aggregated and joined, never collected, so node degrees can be
    arbitrarily skewed. Each iteration is checkpointed.
    """
    while True:
        small_star = edges.join(_get_min_neighbours(edges, "node"), "node").selectExpr(
            "if(root = lowest, node, root) as node",
            "lowest as root",
            "root != lowest as moved",
        )
        # Spark can split a hot root's skewed partition only if the other join side comes directly from its own shuffle.
        large_star = small_star.join(
            _get_min_neighbours(small_star, "root").hint("rebalance"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(lowest, root) as root",
            "moved or lowest is not null as moved",
        )
        observation = Observation()
        deduplicated = large_star.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges = checkpoint(
            deduplicated.observe(observation, F.count_if("moved").alias("n")).drop(
                "moved"
            )
        )
        if not observation.get["n"]:
            return edges


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
