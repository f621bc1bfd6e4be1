"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, so two codebooks of K centroids give K ** 2 cells. A query uses a
heap to probe cells in ascending order of summed distance to their two centroids until it has enough candidates, which
are then reranked by exact distance.

The index is a table of bounded-size segments, each holding consecutive cells or part of an oversized cell. Queries are
grouped into blocks and joined to the segments they probe, so neither side is broadcast or has to fit in memory.
"""

import heapq
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.domain import SEED
from aidlens.llm.rows import sample_by_hash
from aidlens.operators.counting import broadcast_if_small, top_n_with_rank
from aidlens.sources.workspace import checkpoint, checkpoint_counted

logger = logging.getLogger(__name__)

MAX_CENTROIDS = 1024
QUERIES_PER_BLOCK = 256
_KMEANS_ROUNDS = 10
_ROWS_PER_PRODUCT = 4096
_PROBES_SCHEMA = (
    "vec_id bigint, embedding array<double>, segment bigint, cells array<int>"
)
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook per vector half. A cell id encodes a pair of centroid indices."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        """The length of the vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        head, tail = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(head, self.first) * len(
            self.second
        ) + _find_nearest_centroids(tail, self.second)

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the summed squared distance from `query` to each cell's two centroids."""
        head, tail = np.split(query, [self.first.shape[1]])
        return np.add.outer(
            ((self.first - head) ** 2).sum(axis=1),
            ((self.second - tail) ** 2).sum(axis=1),
        ).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending summed distance. The heap holds only the frontier of the visited pairs."""
        head, tail = np.split(query, [self.first.shape[1]])
        rows = _rank_centroids(self.first, head)
        columns = _rank_centroids(self.second, tail)
        frontier = [(0.0, 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index stored as `segments`. Cell c has `sizes[c]` entries, in segments `spans[0, c]` through `spans[1, c]`."""

    quantiser: Quantiser
    sizes: np.ndarray
    spans: np.ndarray
    segments: DataFrame

    def candidates_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.98,
        sample_queries: int = 256,
    ) -> int:
        """Estimate how many candidates a search needs to reach `recall` on the true `k` nearest neighbours.

        Uses at most `sample_queries` queries, with a brute-force scan of all entries as ground truth. A true neighbour
        is found once the candidate count exceeds the total size of all cells closer than its own.
        """
        valid_queries, n_queries = self._usable_queries(queries)
        sample = sample_by_hash(
            valid_queries, F.xxhash64("vec_id"), n_queries, sample_queries
        ).toArrow()
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["embedding"].combine_chunks())
        true_cells = dict(
            self._brute_force(ids, vectors, k)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
        )
        min_counts = []
        for query_id, vector in zip(ids, vectors):
            distances = self.quantiser.cell_distances(vector)
            min_counts += [
                1 + self.sizes[distances < distances[cell]].sum()
                for cell in true_cells.get(query_id, [])
            ]
        n_candidates = max(
            k + 1, int(np.quantile(min_counts or [0], recall, method="higher"))
        )
        sample_recall = np.mean(np.array(min_counts or [0]) <= n_candidates)
        logger.info(
            "%d of %d entries give the sampled queries a recall of %.3f",
            n_candidates,
            self.sizes.sum(),
            sample_recall,
        )
        return n_candidates

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Find the `k` nearest neighbours of each query (`vec_id`, `embedding`) among at least `n_candidates` entries.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (Euclidean distance), with ties broken by lowest id.
        Entries with the query's own id are excluded. Queries are validated like index entries and deduplicated by id,
        keeping the lexicographically smallest vector.
        """
        quantiser = self.quantiser
        sizes = self.sizes
        spans = self.spans

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["embedding"])):
                    segment_cells, n_entries = {}, 0
                    for cell in quantiser.traverse(query):
                        for segment in (
                            range(spans[0, cell], spans[1, cell] + 1)
                            if sizes[cell]
                            else ()
                        ):
                            segment_cells.setdefault(segment, []).append(cell)
                        n_entries += sizes[cell]
                        if n_entries >= max(n_candidates, k + 1):
                            break
                    probes = batch.take([row] * len(segment_cells)).append_column(
                        "segment", pa.array(segment_cells, pa.int64())
                    )
                    yield probes.append_column(
                        "cells", pa.array(segment_cells.values(), pa.list_(pa.int32()))
                    )

        def rerank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entries, probes in zip(batch["entries"], batch["probes"]):
                    ids, vectors, cells = probes.values.flatten()
                    yield _rerank(
                        entries.values, ids.to_numpy(), _to_matrix(vectors), k, cells
                    )

        valid_queries, n_queries = self._usable_queries(queries)
        repartitioned = valid_queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
        )
        probes = repartitioned.mapInArrow(generate_probes, _PROBES_SCHEMA)
        block_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(n_queries // QUERIES_PER_BLOCK + 1)
        )
        blocks = probes.groupBy("segment", block_id).agg(
            F.collect_list(F.struct("vec_id", "embedding", "cells")).alias("probes")
        )
        # Force a sort-merge join: both sides grow with the data, but Spark may underestimate and broadcast the probes.
        joined = blocks.join(self.segments.hint("merge"), "segment").select(
            "entries", "probes"
        )
        nearest = top_n_with_rank(
            joined.mapInArrow(rerank, _RESULTS_SCHEMA),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )
        return nearest.select("query_id", "rank", "vec_id", "score")

    def _usable_queries(self, queries: DataFrame) -> tuple[DataFrame, int]:
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.quantiser.dimension
        )
        return checkpoint_counted(
            valid_queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )

    def _brute_force(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
        """Return the exact `k` nearest entries and their cells for a small query set shipped in the task closure."""

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _rerank(entries.values, ids, vectors, k)
                    for entries in batch["entries"]
                    if len(ids)
                )

        return top_n_with_rank(
            self.segments.mapInArrow(scan, _RESULTS_SCHEMA),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )


def build_index(
    vectors: DataFrame,
    rows_per_cell: int = 16,
    rows_per_segment: int = 2048,
    sample_rows: int = 20_000,
) -> MultiIndex:
    """Index all (`vec_id`, `embedding`) rows. Only codebook training uses a sample, of at most `sample_rows` rows.

    Rows are dropped if the id is null, or if the vector is null, empty or all zeros, has a null or non-finite
    component, or does not have the most common dimension. Identical rows are deduplicated, but equal vectors with
    different ids are all kept. Empty input gives an index that returns no results. Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    dimension, n_rows = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    row_hash = F.xxhash64("vec_id", "embedding")
    sampled = (
        sample_by_hash(valid_vectors, row_hash, n_rows, sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample_matrix = _to_matrix(sampled).reshape(len(sampled), dimension)
    n_centroids = min(MAX_CENTROIDS, math.ceil(math.sqrt(n_rows / rows_per_cell)))
    quantiser = Quantiser(
        *(
            _kmeans(half, n_centroids)
            for half in np.hsplit(sample_matrix, [dimension // 2])
        )
    )

    @F.arrow_udf("bigint")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells_of(_to_matrix(embeddings)))

    def count_rows_per_cell(df: DataFrame) -> np.ndarray:
        counts = df.groupBy("cell").count().toArrow()
        n_cells = len(quantiser.first) * len(quantiser.second)
        return np.bincount(
            counts["cell"].to_numpy(), counts["count"].to_numpy(), n_cells
        ).astype(np.int64)

    # Give cells consecutive offset ranges, hash each row to an offset in its cell, and split the offsets into segments.
    assigned = valid_vectors.withColumn("cell", assign_cells("embedding"))
    widths = count_rows_per_cell(assigned)
    starts = np.cumsum(widths) - widths
    cell_ranges = spark.createDataFrame(
        pa.table({"cell": np.arange(len(widths)), "start": starts, "width": widths})
    )
    joined = assigned.join(broadcast_if_small(cell_ranges, len(widths)), "cell")
    segment = F.floor(
        (F.col("start") + F.pmod(row_hash, "width")) / rows_per_segment
    ).alias("segment")
    entry = F.struct("cell", "vec_id", "embedding")
    segments = checkpoint(
        joined.groupBy(segment).agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    )
    sizes = count_rows_per_cell(
        segments.select(F.explode("entries.cell").alias("cell"))
    )
    return MultiIndex(
        quantiser,
        sizes,
        np.array([starts, starts + widths - 1]) // rows_per_segment,
        segments,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) as vec_id", "cast(embedding as array<double>) as embedding"
    )
    # Spark orders NaN above infinity, and array_contains returns null if the value is absent and any element is null.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = ~F.array_contains("embedding", math.inf)
    return typed.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def _rank_centroids(
    centroids: np.ndarray, point: np.ndarray
) -> list[tuple[float, int]]:
    """Return (squared distance, centroid index) pairs, nearest first."""
    return sorted(
        zip(((centroids - point) ** 2).sum(axis=1).tolist(), range(len(centroids)))
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_PRODUCT + 1)
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from distinct random points. Empty clusters keep their previous centroid."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(SEED).permutation(np.unique(points, axis=0))[:k]
    for _ in range(_KMEANS_ROUNDS):
        nearest = _find_nearest_centroids(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _rerank(
    entries: pa.StructArray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    probed: pa.ListArray | None = None,
) -> pa.RecordBatch:
    """Return each query's `k` nearest entries in one segment, restricted to its `probed` cells if given.

    Candidates are prefiltered using inner products, with a margin for rounding error. Exact distances are then
    computed from element-wise differences.
    """
    vectors = _to_matrix(entries.field("embedding"))
    ids = entries.field("vec_id").to_numpy()
    cells = entries.field("cell").to_numpy()
    sq_norms, results = (vectors**2).sum(axis=1), []
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        is_probed = (
            True if probed is None else np.isin(cells, probed[i].values.to_numpy())
        )
        rows = np.flatnonzero(is_probed & (ids != query_id))
        if len(rows) > k:
            approx_dists = sq_norms[rows] - 2 * (vectors[rows] @ query)
            margin = 1e-9 * (sq_norms[rows] + query @ query)
            rows = rows[
                ~(
                    approx_dists - margin
                    > np.partition(approx_dists + margin, k - 1)[k - 1]
                )
            ]
        distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[rows], distances))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                distances[top_k],
                cells[rows[top_k]],
            )
        )
    return pa.record_batch(
        [np.concatenate(parts) for parts in zip(*results)],
        ["query_id", "vec_id", "score", "cell"],
    )
