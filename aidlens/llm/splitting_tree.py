"""Random assignment of blocks to shards with exact per-source quotas, using only Spark SQL functions.

Shuffling all blocks of a mix and splitting the result into shards would require a global sort. Instead, each shard's
block count per source is sampled directly: the left half of any shard range gets a multivariate hypergeometric
sample of the range's blocks, and the right half gets the rest. Splitting recursively down to single shards keeps
every quota exact, and nodes on the same level can be processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.sources.workspace import checkpoint

# Nodes are repartitioned and checkpointed after this many tree levels.
LEVELS_PER_STAGE = 8
# The probability mass beyond this many standard deviations, plus as many counts, is below double precision.
_TAIL = 10
_SWAP_ROUNDS = 12


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a `shard` to each of a source's `n_blocks` draws, returning one row per `source_no` and `draw`.

    Shard sizes differ by at most one block, and each shard gets a contiguous run of draws from a source.
    """
    runs = F.collect_list(
        F.struct(
            "source_no",
            F.lit(0).cast("long").alias("first"),
            F.col("n_blocks").alias("n"),
        )
    )
    nodes = quotas.filter(F.col("n_blocks") > 0).agg(F.sort_array(runs).alias("runs"))
    nodes = nodes.select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("n_shards"), "runs"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = checkpoint(
                nodes.repartition(
                    min(1 << level, quotas.sparkSession.sparkContext.defaultParallelism)
                )
            )
        nodes = _split_nodes(nodes, seed)
    leaves = checkpoint(nodes.select("shard", F.inline("runs"))).repartition(
        "shard", "source_no"
    )
    draws = F.sequence("first", F.col("first") + F.col("n") - 1)
    return leaves.select("source_no", F.explode(draws).alias("draw"), "shard")


def hypergeometric(
    population: Column, successes: Column, n_draws: Column, quantile: Column
) -> Column:
    """Evaluate the hypergeometric inverse CDF at `quantile`: the success count in `n_draws` without replacement.

    Probabilities are computed relative to the first one from the ratio of consecutive terms, which avoids factorials.
    """
    p = successes / F.greatest(population, F.lit(1))
    margin = _TAIL * (
        F.sqrt(
            n_draws
            * p
            * (1 - p)
            * (population - n_draws)
            / F.greatest(population, F.lit(1))
        )
        + 1
    )
    lower_bound = F.greatest(
        F.lit(0), n_draws - (population - successes), F.floor(n_draws * p - margin)
    )
    support = F.sequence(
        lower_bound, F.least(successes, n_draws, F.ceil(n_draws * p + margin))
    )

    def accumulate_terms(threshold: Column) -> Column:
        """Sum the terms and count the partial sums below `threshold`."""

        def add_term(acc: Column, k: Column) -> Column:
            ratio = (
                (successes - k)
                / (k + 1)
                * (n_draws - k)
                / (population - successes - n_draws + k + 1)
            )
            total = acc["total"] + acc["term"]
            return _walk_state(
                acc["term"] * ratio,
                total,
                acc["below"] + (total < threshold).cast("long"),
            )

        return F.aggregate(
            support,
            _walk_state(F.lit(1.0), F.lit(0.0), F.lit(0).cast("long")),
            add_term,
        )

    threshold = F.array(quantile * accumulate_terms(F.lit(0.0))["total"])
    return (
        lower_bound
        + F.transform(threshold, lambda value: accumulate_terms(value)["below"])[0]
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the permutation of [0, `size`) determined by `key`, using a swap-or-not shuffle."""

    def swap(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap
    )


def _walk_state(term: Column, total: Column, n_below: Column) -> Column:
    return F.struct(term.alias("term"), total.alias("total"), n_below.alias("below"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its children. Sources are sampled in order, each conditional on the previous ones."""

    def build_state(population: Column, n_draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"),
            n_draws.alias("wanted"),
            counts.alias("taken"),
        )

    def sample_source(acc: Column, run: Column) -> Column:
        quantile = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "shard", "n_shards", run["source_no"]), 11
            )
            / 2.0**53
        )
        count = F.array(
            hypergeometric(acc["population"], run["n"], acc["wanted"], quantile)
        )
        remaining = acc["population"] - run["n"]
        return F.transform(
            count,
            lambda n: build_state(
                remaining, acc["wanted"] - n, F.array_append(acc["taken"], n)
            ),
        )[0]

    def build_child(shard: Column, n_shards: Column, runs: Column) -> Column:
        non_empty_runs = F.filter(runs, lambda run: run["n"] > 0)
        return F.struct(
            shard.alias("shard"),
            n_shards.alias("n_shards"),
            non_empty_runs.alias("runs"),
        )

    sized_nodes = nodes.withColumns(
        {
            "n_left": F.shiftright("n_shards", 1),
            "n_blocks": F.aggregate(
                "runs.n", F.lit(0).cast("long"), lambda acc, n: acc + n
            ),
        }
    )
    initial = build_state(
        F.col("n_blocks"),
        F.expr("n_blocks * n_left div n_shards"),
        F.array().cast("array<bigint>"),
    )
    # Use a generator so the sample is evaluated only once, even though both children reference it.
    sampled_nodes = sized_nodes.select(
        "*", F.inline(F.array(F.aggregate("runs", initial, sample_source)))
    )
    left_runs = F.zip_with("runs", "taken", lambda run, n: run.withField("n", n))
    right_runs = F.zip_with(
        "runs",
        "taken",
        lambda run, n: run.withField("first", run["first"] + n).withField(
            "n", run["n"] - n
        ),
    )
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    n_left = F.col("n_left")
    children = F.array(
        build_child(shard, n_left, left_runs),
        build_child(shard + n_left, n_shards - n_left, right_runs),
    )
    return sampled_nodes.select(F.inline(children)).filter(F.size("runs") > 0)
