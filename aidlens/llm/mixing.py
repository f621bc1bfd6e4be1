"""Mix sources according to target weights, using only Spark SQL functions.

Each source's documents are put in a seeded random order and split into blocks of roughly equal word count. The source
is repeated for as many epochs as its target allows, the last one possibly partial, which determines its block quota.
A splitting tree distributes the quotas across the output shards. Each shard takes its own range of every source's
permuted blocks and then shuffles its rows locally. Only ids and sizes are shuffled until the texts are joined back.
The per-source summary is computed in a single task, which scales to roughly ten thousand sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlens.domain import SEED
from aidlens.llm.rows import with_row_ids, sanitise_text
from aidlens.llm.splitting_tree import assign_blocks_to_shards, permute
from aidlens.operators.counting import broadcast_if_small
from aidlens.sources.workspace import checkpoint, checkpoint_counted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_SHARDS = 8


@dataclass(frozen=True)
class Mixture:
    """Settings for mixing sources. Sizes are word counts, with words delimited by ASCII whitespace.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a sequence of weights
    cycled over the sources in code point order, nulls last. The total word budget is `scale` times the corpus size.
    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.
    With `whole_documents`, the document that crosses a source's target is kept or dropped in full; otherwise it is
    truncated so that the target word count is met exactly.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    scale: float = 1.0
    max_epochs: float = 3.0
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 2_000_000
    seed: int = SEED

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("there must be weights, all finite and none negative")
        if not all(
            0 < size < math.inf
            for size in (
                self.scale,
                self.max_epochs,
                self.block_words,
                self.shard_words,
            )
        ):
            raise ValueError(
                "scale, max_epochs, block_words and shard_words must be positive and finite"
            )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. `placements` has one row per document occurrence, with its `shard`, sort key `lot` and `words`."""

    identified: DataFrame
    sizes: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, source size and `target`, words `taken` and output `shards`."""
        usage_by_row = self.placements.groupBy("row_id").agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return self.sizes.join(usage_by_row, "row_id", "left").select(
            *("doc_id", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        )

    def documents(self, numbered: bool = False) -> DataFrame:
        """Return the mixed corpus: one input row per occurrence, partitioned by shard and randomly ordered within it.

        With `numbered`, add or replace the columns `shard` and `position` (the row's index within its shard).
        """
        joined = self.placements.select("row_id", "shard", "lot", "words", "size").join(
            self.identified, "row_id"
        )
        shuffled = joined.repartition("shard").sortWithinPartitions(
            "shard", "lot", "row_id"
        )
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
        )
        truncated_text = F.array_join(
            F.slice(words_with_whitespace, 1, F.col("words").cast("int")), ""
        )
        text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        )
        row = F.col("row").withField("text", text)
        if numbered:
            position = (
                F.row_number().over(
                    Window.partitionBy("shard").orderBy("lot", "row_id")
                )
                - 1
            )
            row = row.withField("shard", F.col("shard")).withField("position", position)
        return shuffled.select(row.alias("row")).select("row.*")


def mix_sources(documents: DataFrame, config: Mixture = Mixture()) -> MixPlan:
    """Plan how many times each (`doc_id`, `text`, `source`) row is sampled and which shards it is assigned to.

    A null source is treated as its own source. Null or blank text has size 0 and is never sampled, and long texts are
    not split across blocks. Duplicate rows and rows without a `doc_id` count as separate documents. Empty input gives
    an empty mix. The result depends only on the row values and the seed. `MixPlan.documents` preserves other columns.
    """
    docs_with_ids = with_row_ids(documents)
    word_counts = checkpoint(
        docs_with_ids.select(
            "row_id",
            "row.doc_id",
            F.col("row.source").cast("string").alias("source"),
            F.regexp_count(sanitise_text("row.text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(config.seed), "row_id").alias("lot"),
        )
    )
    sources, n_sources = checkpoint_counted(
        _with_block_quotas(compute_source_targets(word_counts, config), config)
    )
    n_words = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(n_words / config.shard_words))

    source_lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), n_sources
    )
    sizes = word_counts.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
    sampled = _sample_blocks(
        _with_start_offsets(sizes.filter("size > 0 and quota > 0")), config
    )
    # Force a sort-merge join: Spark estimates the assignments' size from the tree's root and would broadcast them.
    sharded = sampled.join(
        assign_blocks_to_shards(sources, n_shards, config.seed).hint("merge"),
        ["source_no", "draw"],
    )
    sort_key = F.xxhash64("lot", "epoch").alias("lot")
    return MixPlan(
        docs_with_ids,
        sizes,
        sharded.select(
            "row_id", "doc_id", "source", "size", "words", "epoch", "shard", sort_key
        ),
    )


def compute_source_targets(sizes: DataFrame, config: Mixture) -> DataFrame:
    """Return one row per `source` with `source_no`, `n_documents`, `source_size`, `weight` and `target` word count.

    This is a water-filling allocation: redistributing the excess of capped sources until none exceeds its cap
    converges to a single level of words per unit weight. With sources sorted by ascending cap-to-weight ratio, each
    gives a candidate level that assumes exactly the preceding sources are capped. The final level is the maximum.
    """
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn("weight", _source_weight(config.weights))

    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(config.max_epochs)).otherwise(
        0.0
    )
    window = Window.orderBy(F.try_divide(cap, weight), "source_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(all_rows) * float(
        config.scale
    ) - F.zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    candidate_levels = sources.withColumn(
        "level", F.try_divide(words_left, weight_left)
    )
    target = F.least(cap, weight * F.max("level").over(all_rows))
    return candidate_levels.withColumn("target", target).drop("level")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    pairs = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*pairs).cast("map<string, double>"), "source"
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.zeroifnull(mapped_weight)
    )


def _with_block_quotas(targets: DataFrame, config: Mixture) -> DataFrame:
    """Add `quota` (an integer word count), `epoch_blocks` (blocks per full epoch) and `n_blocks` (total blocks)."""
    quota = F.least(
        F.round("target"), F.floor(F.col("source_size") * float(config.max_epochs))
    ).cast("long")
    quotas = targets.withColumns(
        {
            "quota": quota,
            "epoch_blocks": F.ceil(F.col("source_size") / config.block_words),
        }
    )
    full_epochs = F.expr("quota div greatest(source_size, 1)")
    remainder = F.expr("quota % greatest(source_size, 1)")
    return quotas.withColumn(
        "n_blocks",
        full_epochs * F.col("epoch_blocks") + F.ceil(remainder / config.block_words),
    )


def _with_start_offsets(sizes: DataFrame) -> DataFrame:
    """Add `start`, the total word count of the source's preceding documents when sorted by `lot`.

    `lot` is a uniform hash, so splitting its range into sqrt(n) equal buckets spreads n documents evenly. This limits
    each window partition to about sqrt(n) rows.
    """
    keys = ["source_no", "stretch"]
    bucketed = sizes.withColumn(
        "stretch", F.floor((F.col("lot") / 2.0**64 + 0.5) * F.sqrt("n_documents"))
    )
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum("size").alias("size"))

    def sum_preceding(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    offsets = bucket_totals.select(
        *keys, sum_preceding(["source_no"], "stretch").alias("start")
    )
    return bucketed.join(offsets, keys).withColumn(
        "start", F.col("start") + sum_preceding(keys, "lot", "row_id")
    )


def _sample_blocks(doc_offsets: DataFrame, config: Mixture) -> DataFrame:
    """Return one row per document occurrence, with its `epoch`, `words` and `draw` (its block's permuted index)."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1 - start) div source_size"))
    sampled = doc_offsets.filter("start < quota").withColumn("epoch", F.explode(epochs))
    sampled = sampled.withColumn(
        "words", F.expr("least(size, quota - epoch * source_size - start)")
    )
    if config.whole_documents:
        sampled = sampled.filter("2 * words >= size").withColumn("words", F.col("size"))
    epoch_start = F.col("epoch") * F.col("epoch_blocks")
    n_in_epoch = F.least("epoch_blocks", F.col("n_blocks") - epoch_start)
    key = F.xxhash64(F.lit(config.seed), "source_no", "epoch")
    return sampled.withColumn(
        "draw",
        epoch_start
        + permute(F.expr(f"start div {config.block_words}"), n_in_epoch, key),
    )
