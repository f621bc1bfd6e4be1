"""Split text batches into words within a task, so that expensive operations run once per distinct word."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidlens.llm.ragged import Ragged

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices.
BYTES_PER_SLICE = 1 << 20


def iter_slices(texts: pa.Array, n_bytes: int = BYTES_PER_SLICE) -> Iterator[slice]:
    """Yield consecutive slices of about `n_bytes` each without splitting a text. `texts` must not contain nulls.

    After the last slice, release unused Arrow memory, which the pool would otherwise hold for the worker's lifetime.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word indices and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    words = Ragged.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty_index < 0 else words.keep(words.values != empty_index)
    ), encoded.dictionary


def to_code_points(words: pa.Array) -> Ragged:
    """Return the Unicode code points of each word."""
    joined = Ragged.of_bytes(words, np.uint8).values.tobytes().decode()
    return Ragged.of_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(words).to_numpy(),
    )


def to_characters(code_points: Ragged) -> np.ndarray:
    """View code points as characters for use with `numpy.strings` predicates."""
    return code_points.values.view("<U1")


def extract_letters(words: pa.Array) -> Ragged:
    """Return the lowercased letters of each word as code points."""
    code_points = to_code_points(pc.utf8_lower(words))
    return code_points.keep(np.strings.isalpha(to_characters(code_points)))


def compute_word_shapes(code_points: Ragged) -> Ragged:
    """Compute the shape of each word, e.g. `AaAa-0!` for `McCoy-42!!`.

    Uppercase letters map to `A`, other letters to `a` and digits to `0`; consecutive repeats are then collapsed.
    """
    chars = to_characters(code_points)
    masks = [
        np.strings.isupper(chars),
        np.strings.isalpha(chars),
        np.strings.isdigit(chars),
    ]
    classes = np.select(
        masks, [ord("A"), ord("a"), ord("0")], code_points.values.view("<i4")
    )
    is_run_start = classes != np.roll(classes, 1)
    is_run_start[code_points.offsets[:-1][code_points.lengths > 0]] = True
    return code_points.with_values(classes).keep(is_run_start)


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into 64-bit hashes, mixing in each part with the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = state + np.asarray(part).astype(np.uint64, copy=False)
        state += 0x9E3779B97F4A7C15
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def hash_words(code_points: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes. Empty words hash to 0."""
    return code_points.sums(
        combine_hashes(code_points.positions() << 21 | code_points.values)
    )


def find_word_bounds(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets, in code points, of the words produced by `split_words`."""
    return [word.span() for word in re.finditer(r"[^ \t-\r]+", text)]


def is_in_lexicon(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes found in `lexicon`, which must be sorted."""
    if not len(lexicon):
        return np.zeros(len(hashes), bool)
    return lexicon.take(np.searchsorted(lexicon, hashes), mode="clip") == hashes
