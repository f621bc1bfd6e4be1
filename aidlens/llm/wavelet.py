"""Token shard file format: a wavelet matrix with block-compressed bit planes.

Plane 0 holds the most significant bit of every token id. Each subsequent plane holds the next bit, after the ids are
stably partitioned by their bit in the previous plane, zeros first. Rank (counting ones) maps a position to the next
plane and select (finding the n-th one) maps it back, so a lookup reads only a few blocks per plane regardless of
shard size. See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).

All integers are little-endian. File layout:

- Header: the magic bytes, then token count, document count, plane count, bits per block and directory size as
  64-bit integers.
- Directory: one Zstandard frame of 64-bit integers holding the block popcounts, block sizes in bytes, document ids,
  document id validity flags and document lengths in tokens.
- Blocks: ordered by plane, each a Zstandard frame with a checksum.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from aidlens.llm.ragged import Ragged

MAGIC = b"WAVEMAT1"
BLOCK_BITS = 1 << 16
_HEADER_FORMAT = "<8s5Q"


def write_shard(
    file: BinaryIO, doc_ids: pa.Array, tokens: Ragged, block_bits: int = BLOCK_BITS
) -> None:
    """Write documents to a shard in input order. `tokens` holds one row of unsigned token ids per document."""
    ids = tokens.values
    n_planes = max(1, int(ids.max(initial=0)).bit_length())
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks, popcounts = [], []
    for shift in reversed(range(n_planes)):
        bits = (ids & (1 << shift)) != 0
        for start in range(0, len(ids), block_bits):
            block = bits[start : start + block_bits]
            blocks.append(compressor.compress(np.packbits(block)))
            popcounts.append(np.count_nonzero(block))
        ids = np.concatenate(
            [ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))]
        )

    tables = (
        popcounts,
        [len(block) for block in blocks],
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        tokens.lengths,
    )
    directory = compressor.compress(
        np.concatenate([np.asarray(table).astype("<i8") for table in tables])
    )
    file.write(
        struct.pack(
            _HEADER_FORMAT,
            MAGIC,
            len(ids),
            len(tokens),
            n_planes,
            block_bits,
            len(directory),
        )
    )
    file.write(b"".join([directory, *blocks]))


class WaveletMatrix:
    """Token shard reader. Keeps only the directory in memory and reads and decompresses blocks on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(
            MAGIC
        ):
            raise ValueError("not a token shard")
        _, self.n_tokens, n_documents, self._n_planes, self._block_bits, size = (
            struct.unpack(_HEADER_FORMAT, header)
        )
        self._n_blocks = -(-self.n_tokens // self._block_bits)
        directory = np.frombuffer(self._decompressor.decompress(file.read(size)), "<i8")
        block_table, doc_table = np.split(
            directory, [2 * self._n_planes * self._n_blocks]
        )
        popcounts, block_sizes = block_table.reshape(2, self._n_planes, self._n_blocks)
        self._ones_before = np.cumulative_sum(popcounts, axis=1, include_initial=True)
        self._block_starts = (
            len(header)
            + size
            + np.cumulative_sum(block_sizes.ravel(), include_initial=True)
        )
        doc_ids, has_id, lengths = doc_table.reshape(3, n_documents)
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.doc_offsets = np.cumulative_sum(lengths, include_initial=True)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.n_tokens)):
            raise IndexError(f"the shard has {self.n_tokens} tokens")
        ids = np.zeros(len(positions), np.uint32)
        for plane in range(self._n_planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            bits = next_ranks > ranks
            ids = (ids << 1) | bits
            positions = np.where(bits, self._zeros(plane) + ranks, positions - ranks)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in `[start, stop)`, which defaults to the whole shard."""
        lower, upper = self._descend(
            token, start, self.n_tokens if stop is None else stop
        )
        return max(0, upper - lower)

    def occurrences(self, token: int, selection: slice = slice(None)) -> np.ndarray:
        """Return a token's positions in ascending order, sliced by `selection` (e.g. `slice(9, 10)` for the tenth)."""
        selected = range(*self._descend(token, 0, self.n_tokens))[selection]
        positions = np.arange(selected.start, selected.stop, selected.step)
        for plane in reversed(range(self._n_planes)):
            bit = self._bit_of(token, plane)
            positions = self._select(plane, bit, positions - bit * self._zeros(plane))
        return positions

    def documents(self) -> Ragged:
        """Decode the token ids of every document, plane by plane, starting from the least significant bit."""
        ids = np.zeros(self.n_tokens, "<u2" if self._n_planes <= 16 else "<u4")
        for plane in reversed(range(self._n_planes if self.n_tokens else 0)):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._n_blocks)]
            )
            zero_bit_ids, one_bit_ids = np.split(ids, [self._zeros(plane)])
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = zero_bit_ids
            ids[np.flatnonzero(bits)] = one_bit_ids | (
                1 << (self._n_planes - 1 - plane)
            )
        return Ragged(ids, self.doc_offsets)

    def _bit_of(self, token: int, plane: int) -> int:
        return (int(token) >> (self._n_planes - 1 - plane)) & 1

    def _zeros(self, plane: int) -> int:
        return self.n_tokens - int(self._ones_before[plane, -1])

    def _descend(self, token: int, start: int, stop: int) -> list[int]:
        """Map the token's occurrences in `[start, stop)` to their contiguous range after the last plane."""
        if not 0 <= token < 1 << self._n_planes:
            return [0, 0]
        bounds = np.clip([start, stop], 0, self.n_tokens)
        for plane in range(self._n_planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros(plane) + ranks
                if self._bit_of(token, plane)
                else bounds - ranks
            )
        return bounds.tolist()

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, offsets = np.divmod(positions, self._block_bits)
        ranks = self._ones_before[plane, blocks]
        for block, indices in _group_indices(blocks):
            if block < self._n_blocks:
                ranks[indices] += np.searchsorted(
                    np.flatnonzero(self._block(plane, block)), offsets[indices]
                )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(self._n_blocks) * self._block_bits - ones_before
        )
        positions = np.empty_like(ranks)
        for block, indices in _group_indices(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            offsets = np.flatnonzero(self._block(plane, block) == bool(bit))
            positions[indices] = (
                block * self._block_bits + offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        flat_index = plane * self._n_blocks + block
        start, end = self._block_starts[flat_index : flat_index + 2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read(end - start)), np.uint8
        )
        return np.unpackbits(
            packed,
            count=min(self._block_bits, self.n_tokens - block * self._block_bits),
        ).view(bool)


def _group_indices(keys: np.ndarray) -> zip:
    """Return a `(key, indices)` pair for each distinct key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
