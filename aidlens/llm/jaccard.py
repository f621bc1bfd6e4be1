"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

1. Deduplicate texts with identical shingle sets, so a duplicate group costs the same as one document.
2. Range-partition and sort the signatures. In sorted order they are the leaves of the forest's tries, and a leaf's
   longest common prefix with any other leaf is the one it shares with an adjacent leaf.
3. For each set, start at its leaves and shorten the prefix across all trees until the target recall is reached.
   Sets in larger leaf buckets have more matches to miss, so they search further up the tries.
4. Assign candidate sets to blocks of bounded size, keeping similar sets together. Two blocks that share a trie node
   form a tile, whose candidate pairs are verified exactly by one task. A large bucket is thus split into many tiles
   instead of being expanded to one row per pair, and shingles are shuffled only for sets that have a candidate.

Joins on a duplicate group, trie node or duplicate class are salted for hot keys.
See Bawa, Condie and Ganesan, "LSH forest" (2005).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.llm.components import connected_components
from aidlens.llm.hot_keys import HotKeys
from aidlens.llm.minhash import BYTES_PER_LEVEL, Forest, compute_set_digests
from aidlens.llm.ragged import Ragged
from aidlens.llm.rows import with_row_ids, with_text_fields
from aidlens.operators.counting import broadcast_if_small
from aidlens.sources.workspace import checkpoint, checkpoint_counted

# Approximate number of sets per block. Blocks hold fewer when the sets are larger than `_SHINGLES_PER_SLOT`.
SETS_PER_BLOCK = 512
_SHINGLES_PER_SLOT = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join candidates: each row's shingle set `key`, the distinct `sets`, and the `tiles` to verify."""

    forest: Forest
    identified: DataFrame
    rows: DataFrame
    sets: DataFrame
    tiles: DataFrame

    def classes(self) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` (match count), `class_size` and `is_first` for each input row.

        A class is a connected component of the similarity graph. Its row with the lowest ID is flagged `is_first` and
        provides the `class_id`.
        """
        return self._classified().drop("row_id")

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct shingle sets once: their lowest IDs (`doc_id`, `other_id`) and `jaccard`."""

        def format_pairs(
            members: pa.StructArray,
            one: np.ndarray,
            other: np.ndarray,
            similarity: np.ndarray,
        ) -> dict:
            ids = members.field("doc_id")
            return {
                "doc_id": ids.take(one),
                "other_id": ids.take(other),
                "jaccard": similarity,
            }

        links = self._verify(
            format_pairs, "doc_id bigint, other_id bigint, jaccard double"
        )
        ids = F.array_sort(F.array("doc_id", "other_id"))
        return links.withColumns({"doc_id": ids[0], "other_id": ids[1]})

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate the input, keeping the first row of each class with its original columns."""
        duplicates_and_count = checkpoint_counted(
            self._classified().filter("not is_first").select("row_id")
        )
        return self.identified.join(
            broadcast_if_small(*duplicates_and_count), "row_id", "left_anti"
        ).select("row.*")

    def _classified(self) -> DataFrame:
        link_summary = checkpoint(
            self._verify(_summarise_links, "key binary, root binary, n_links bigint")
        )
        roots = connected_components(
            link_summary.filter("key != root").selectExpr("key as node", "root")
        )
        degrees = link_summary.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        sets = self.sets.join(degrees, "key", "left").join(
            roots.withColumnRenamed("node", "key"), "key", "left"
        )
        sets = sets.selectExpr(
            "key",
            "first",
            "copies",
            "coalesce(root, key) as root",
            "zeroifnull(n_links) + copies - 1 as n_links",
        )
        classes = sets.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size")
        )
        classes = checkpoint(classes)
        hot_classes = HotKeys(classes, ["root"], "class_size")
        hot_sets = HotKeys(self.sets, ["key"], "copies")
        set_classes = checkpoint(
            hot_classes.join(sets.drop("first", "copies"), classes).drop("root")
        )
        return hot_sets.join(self.rows, set_classes).selectExpr(
            "row_id",
            "doc_id",
            "first.doc_id as class_id",
            "n_links",
            "class_size",
            "row_id = first.row_id as is_first",
        )

    def _verify(self, output_fn: Callable[..., dict], schema: str) -> DataFrame:
        """Verify the candidate pairs in each batch of tiles and apply `output_fn` to its members and matching pairs."""
        forest = self.forest

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    output_fn(
                        batch["members"].flatten(),
                        *_find_verified_links(batch["members"], forest),
                    )
                )

        return self.tiles.mapInArrow(verify_batches, schema)


def jaccard_join(
    documents: DataFrame,
    forest: Forest = Forest(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> JaccardJoin:
    """Match (`doc_id`, `text`) rows whose full-text Jaccard similarity is at least the forest's threshold.

    Text is lowercased and split on ASCII whitespace. A text too short for one shingle matches only its duplicates;
    null or blank text matches nothing. Repeated rows are treated like any other duplicates. Rows with a null `doc_id`
    are included and sort last, so a class ID is null only if every `doc_id` in the class is null. Empty input gives
    empty results. Other columns are ignored for matching and preserved by `one_of_each_class`.
    """

    def compute_signatures(texts: pa.Array) -> list:
        shingles = forest.shingle_sets(texts)
        return [
            compute_set_digests(shingles),
            shingles.lengths,
            forest.signatures(shingles),
        ]

    with_ids = with_row_ids(documents)
    with_signatures = with_text_fields(
        with_ids,
        "key binary, size bigint, signature binary",
        compute_signatures,
        "row.text",
    )
    key_expr = "if(size > 0, key, row_id) as key"
    rows = checkpoint(
        with_signatures.selectExpr(
            "row_id", "bigint(row.doc_id) as doc_id", key_expr, "size", "signature"
        )
    )
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id"))
    sets = rows.groupBy("key").agg(
        first_row.alias("first"),
        F.count("*").alias("copies"),
        *[F.any_value(name).alias(name) for name in ("size", "signature")],
    )
    sets = checkpoint(sets)
    nodes, hot_nodes = _find_shared_nodes(sets.filter("size > 0"), forest)
    candidates = checkpoint(_find_stop_nodes(nodes, hot_nodes, forest))
    assignments, n_assigned = checkpoint_counted(
        _assign_blocks(candidates, hot_nodes, sets.drop("signature"), sets_per_block)
    )
    texts = with_ids.join(
        broadcast_if_small(assignments.select("row_id"), n_assigned),
        "row_id",
        "left_semi",
    )
    tiles = _build_tiles(
        texts,
        assignments.join(_get_block_pairs(candidates, assignments), "block"),
        forest,
    )
    return JaccardJoin(
        forest,
        with_ids,
        rows.select("row_id", "doc_id", "key"),
        sets.drop("signature"),
        tiles,
    )


def _find_shared_nodes(sets: DataFrame, forest: Forest) -> tuple[DataFrame, HotKeys]:
    """Return each set's shared trie nodes, along with the hot nodes that need salting.

    Each row has a set `key`, a `node` at a search or leaf `depth`, and the node's bucket size (`crowd`). A leaf is
    encoded as a one-byte tree index followed by the labels on its path from the root.
    """
    path_bytes = forest.height * BYTES_PER_LEVEL

    def find_longest_prefixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = Ragged.of_bytes(batch["leaf"], np.uint8).values.reshape(
                -1, 1 + path_bytes
            )
            prefix_bytes = np.logical_and.accumulate(
                leaves[1:] == leaves[:-1], axis=1
            ).sum(axis=1)
            prefix_depths = (prefix_bytes - 1) // BYTES_PER_LEVEL
            # Neighbours across batch boundaries are unknown, so assume they could match in full.
            max_depths = np.maximum(
                np.append(prefix_depths, forest.height),
                np.insert(prefix_depths, 0, forest.height),
            )
            yield batch.append_column("longest", pa.array(max_depths)).filter(
                max_depths >= forest.depths[-1]
            )

    trees = sets.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    leaf_expr = f"concat(unhex(hex(tree)), substr(signature, 1 + tree * {path_bytes}, {path_bytes})) as leaf"
    sorted_leaves = (
        trees.selectExpr(leaf_expr, "key")
        .repartitionByRange("leaf", "key")
        .sortWithinPartitions("leaf")
    )
    matched_leaves = sorted_leaves.mapInArrow(
        find_longest_prefixes, "leaf binary, key binary, longest bigint"
    )
    paths = matched_leaves.withColumn(
        "depth", F.explode(F.lit(sorted({*forest.depths, forest.height})))
    )
    node_hash = F.expr(f"xxhash64(substr(leaf, 1, 1 + depth * {BYTES_PER_LEVEL}))")
    nodes = checkpoint(
        paths.filter("depth <= longest").select("key", "depth", node_hash.alias("node"))
    )
    bucket_sizes = checkpoint(
        nodes.groupBy("node").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    hot_nodes = HotKeys(bucket_sizes, ["node"], "crowd")
    return hot_nodes.join(nodes, bucket_sizes), hot_nodes


def _find_stop_nodes(nodes: DataFrame, hot_nodes: HotKeys, forest: Forest) -> DataFrame:
    """Return the members of every node where any set's search ends, each with its own stop depth (`stop`)."""

    def get_stop_depth(bucket_size: Column) -> Column:
        eligible_depths = [
            F.when(bucket_size <= forest.tolerated_crowd(depth), depth)
            for depth in forest.depths
        ]
        return F.coalesce(*eligible_depths, F.lit(forest.depths[-1]))

    leaves = nodes.filter(F.col("depth") == forest.height)
    avg_collisions = leaves.groupBy("key").agg(
        (F.sum(F.col("crowd") - 1) / forest.trees).alias("company")
    )
    with_stop = (
        nodes.join(avg_collisions, "key", "left")
        .withColumn("stop", get_stop_depth(1 + F.zeroifnull("company")))
        .drop("company")
    )
    with_stop = checkpoint(with_stop.filter(F.col("depth") <= forest.depths[0]))
    return hot_nodes.join(
        with_stop,
        checkpoint(with_stop.filter("depth = stop").select("node").distinct()),
        "left_semi",
    )


def _assign_blocks(
    candidates: DataFrame, hot_nodes: HotKeys, sets: DataFrame, sets_per_block: int
) -> DataFrame:
    """Assign each candidate set to a `block`, a hash partition of its anchor (the largest bucket within two hops)."""
    one_hop = candidates.groupBy("key", "stop").agg(
        F.max(F.struct("crowd", "node")).alias("home")
    )
    two_hop = (
        candidates.join(one_hop, ["key", "stop"])
        .groupBy("node")
        .agg(F.max("home")["node"].alias("home"))
    )
    with_anchors = hot_nodes.join(
        one_hop.select("key", "stop", "home.node"), checkpoint(two_hop)
    ).join(sets, "key")
    anchor_sizes = checkpoint(
        with_anchors.groupBy("home").agg(
            F.sum(1 + F.col("size") / _SHINGLES_PER_SLOT).alias("slots")
        )
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("key"), F.ceil(F.col("slots") / sets_per_block))
    ).alias("block")
    with_sizes = HotKeys(anchor_sizes, ["home"], "slots").join(
        with_anchors, anchor_sizes
    )
    return with_sizes.select(
        block, "key", "stop", "copies", "first.doc_id", "first.row_id"
    )


def _get_block_pairs(candidates: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair each `block` with itself and with every `partner` block that shares a trie node with it."""
    blocks = checkpoint(
        candidates.join(assignments.select("key", "block"), "key")
        .select("node", "block")
        .distinct()
    )
    block_pairs = (
        blocks.join(blocks.withColumnRenamed("block", "partner"), "node")
        .filter("block < partner")
        .drop("node")
    )
    symmetric_pairs = block_pairs.distinct().selectExpr(
        "stack(2, block, partner, partner, block) as (block, partner)"
    )
    return symmetric_pairs.unionByName(
        assignments.selectExpr("block", "block as partner").distinct()
    )


def _build_tiles(
    texts: DataFrame, tile_assignments: DataFrame, forest: Forest
) -> DataFrame:
    """Build one row per tile, containing the `members` of its one or two blocks and their shingles."""

    def compute_shingles(batch: pa.Array) -> list:
        shingles = forest.shingle_sets(batch)
        return [shingles.to_bytes(), forest.signatures(shingles)]

    with_shingles = with_text_fields(
        texts, "shingles binary, signature binary", compute_shingles, "row.text"
    )
    side = (F.col("block") > F.col("partner")).alias("side")
    member = F.struct("key", "doc_id", "copies", "stop", side, "shingles", "signature")
    tiles = with_shingles.join(tile_assignments, "row_id").groupBy(
        F.least("block", "partner"), F.greatest("block", "partner")
    )
    return tiles.agg(F.sort_array(F.collect_list(member)).alias("members")).select(
        "members"
    )


def _find_verified_links(tiles: pa.ListArray, forest: Forest) -> list[np.ndarray]:
    """Return the verified pairs in a batch of tiles, as indices into the flattened members, and their similarities."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    offset = 0
    for members in (tile.values for tile in tiles):
        side = members.field("side").to_numpy(zero_copy_only=False)
        one, other, similarity = forest.links(
            Ragged.of_bytes(members.field("shingles"), np.uint64),
            Ragged.of_bytes(members.field("signature"), "<u2").values,
            members.field("stop").to_numpy(),
            np.flatnonzero(~side),
            np.flatnonzero(side == side.any()),
        )
        results.append((offset + one, offset + other, similarity))
        offset += len(members)
    return [np.concatenate(parts) for parts in zip(*results)]


def _summarise_links(
    members: pa.StructArray, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> dict:
    """Return each matched member's count of matching rows and its component's minimum key, both within its tile."""
    src = np.concatenate([one, other])
    dst = np.concatenate([other, one])
    n_links = np.bincount(
        src, members.field("copies").to_numpy()[dst], len(members)
    ).astype(np.int64)
    roots = np.arange(len(members))
    while np.any(roots[one] != roots[other]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    keys = members.field("key")
    matched = np.flatnonzero(n_links)
    return {
        "key": keys.take(matched),
        "root": keys.take(roots[matched]),
        "n_links": n_links[matched],
    }
