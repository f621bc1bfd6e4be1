"""Pack documents into training sequences balanced by token count and estimated compute cost.

With per-document attention masking, a piece of n tokens costs `n + n^2 / break_even`: a linear term for the
feed-forward layers and a quadratic term for attention. The most expensive sequence determines the step time, so
pieces are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

The algorithm is sequential, so it runs independently per pool. Pools are hash partitions of the corpus, each large
enough for thousands of sequences and small enough for one task. Only token ids are shuffled, and only once.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.ragged import Ragged
from aidlens.llm.rows import with_row_ids, sanitise_text
from aidlens.llm.tokens import EncodingConfig
from aidlens.llm.words import iter_slices

_PIECES_SCHEMA = (
    "doc_id bigint, copy bigint, doc_tokens bigint, start bigint, ids binary"
)
_PACKED_SCHEMA = (
    f"{_PIECES_SCHEMA}, length bigint, sequence_id bigint, offset bigint, cost double"
)
# Per-row overhead, so that rows without text still count towards the pool size.
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Packing:
    """Sequence packing settings.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        break_even: Piece length at which the attention cost equals the linear cost.
        pool_bytes: Approximate size of the input text per pool.
    """

    capacity: int = 4096
    break_even: float = 12_288
    pool_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.capacity, self.break_even, self.pool_bytes) <= 0:
            raise ValueError("capacity, break_even and pool_bytes must be positive")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece, in units of the linear cost per token."""
        return length + length * length / self.break_even


def pack_documents(
    documents: DataFrame,
    end_id: int,
    config: Packing = Packing(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each `text`, append `end_id` and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, `copy` (index among duplicate rows), `doc_tokens`, `start` and `length` within
    the document, `ids` as little-endian 32-bit integers, `sequence_id`, contiguous `offset` within the sequence, and
    `cost`. Sequence ids are unique but not consecutive. Total padding per pool is less than one sequence.

    A null or empty text yields only `end_id`. Texts over the capacity are split into full sequences and a remainder.
    Duplicate rows and rows with a null `doc_id` are all packed. Length ties are broken by hash, so the result does
    not depend on partitioning. Empty input returns no rows. Other columns are ignored.
    """
    encoding = EncodingConfig(documents.sparkSession, end_id, tokenizer_path)
    dtype = encoding.dtype

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in encoding.encode(batches):
            yield _split_into_pieces(batch, tokens, config.capacity)

    def pack_group(
        pool_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _pack_pool(
            pool_key[0].as_py(), pa.concat_batches(list(batches)), config, dtype
        )

    n_bytes = (
        documents.agg(F.sum(F.octet_length(sanitise_text()) + _BYTES_PER_ROW)).first()[
            0
        ]
        or 1
    )
    n_pools = math.ceil(n_bytes / config.pool_bytes)
    texts = with_row_ids(documents.select("doc_id", "text")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "copy",
        sanitise_text("row.text").alias("text"),
    )
    pieces = texts.mapInArrow(encode_and_split, _PIECES_SCHEMA).withColumn(
        "lot", F.xxhash64("doc_id", "copy", "start", "ids")
    )
    return (
        pieces.withColumn("pool", F.pmod("lot", F.lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_group, _PACKED_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = Packing.capacity
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `capacity`, `n_tokens`, `cost` and attention mask `lengths`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", "cost", lengths
    )


def assign_pieces(
    lengths: Sequence[int], config: Packing
) -> list[tuple[int, int, int, int, int]]:
    """Assign pieces to the minimum number of sequences and return (piece, start, length, sequence, offset) tuples.

    `lengths` must be sorted in descending order. Sequences that fit the current piece are kept in a min-heap by cost.
    The others move to a max-heap by free space and become eligible again as pieces get shorter. Pieces that fit no
    sequence are deferred, then split to fill the largest remaining gaps.
    """
    n_sequences = math.ceil(sum(lengths) / config.capacity)
    cost_heap = [(0.0, sequence, config.capacity) for sequence in range(n_sequences)]
    space_heap, assignments, deferred = [], [], []
    for piece, length in enumerate(lengths):
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
        while cost_heap and cost_heap[0][2] < length:
            cost, sequence, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, cost, sequence))
        if not cost_heap:
            deferred.append(piece)
            continue
        cost, sequence, free_space = cost_heap[0]
        heapq.heapreplace(
            cost_heap, (cost + config.cost(length), sequence, free_space - length)
        )
        assignments.append((piece, 0, length, sequence, config.capacity - free_space))

    gaps = sorted(
        space_heap
        + [(-free_space, cost, sequence) for cost, sequence, free_space in cost_heap]
    )
    for piece in deferred:
        start = 0
        while start < lengths[piece]:
            neg_free_space, cost, sequence = gaps[0]
            length = min(-neg_free_space, lengths[piece] - start)
            heapq.heapreplace(
                gaps, (neg_free_space + length, cost + config.cost(length), sequence)
            )
            assignments.append(
                (piece, start, length, sequence, config.capacity + neg_free_space)
            )
            start += length
    return assignments


def _split_into_pieces(
    batch: pa.RecordBatch, tokens: Ragged, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-tokens.lengths // capacity)
    pieces = Ragged.of_lengths(np.repeat(np.arange(len(tokens)), n_pieces), n_pieces)
    row_indices = pieces.values
    starts = pieces.positions() * capacity
    ids = Ragged(
        tokens.values,
        np.append(tokens.offsets[row_indices] + starts, len(tokens.values)),
    )
    columns = {name: batch[name].take(row_indices) for name in ("doc_id", "copy")}
    return pa.record_batch(
        {
            **columns,
            "doc_tokens": tokens.lengths[row_indices],
            "start": starts,
            "ids": ids.to_bytes(),
        }
    )


def _pack_pool(
    pool_id: int, pieces: pa.RecordBatch, config: Packing, dtype: str
) -> Iterator[pa.RecordBatch]:
    tokens = Ragged.of_bytes(pieces["ids"], dtype)
    order = np.lexsort((pieces["doc_tokens"], pieces["lot"], -tokens.lengths))
    assignments = np.array(assign_pieces(tokens.lengths[order].tolist(), config))
    assignments[:, 0] = order[assignments[:, 0]]
    # Sort by (piece, start) to match the flat token array, so it can be re-sliced without reordering tokens.
    row_indices, starts, lengths, sequences, offsets = assignments[
        np.lexsort((assignments[:, 1], assignments[:, 0]))
    ].T
    ids = Ragged.of_lengths(tokens.values.astype("<u4"), lengths).to_bytes()
    packed = pa.record_batch(
        {
            **{
                name: pieces[name].take(row_indices)
                for name in ("doc_id", "copy", "doc_tokens")
            },
            "start": pieces["start"].to_numpy()[row_indices] + starts,
            "ids": ids,
            "length": lengths,
            "sequence_id": pool_id << 32 | sequences,
            "offset": offsets,
            "cost": config.cost(lengths),
        }
    )
    return (packed[batch_slice] for batch_slice in iter_slices(ids))
