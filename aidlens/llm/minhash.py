"""Shingle sets, their MinHash signatures and their exact comparison, for a batch of texts inside a task."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidlens.llm.ragged import Ragged
from aidlens.llm.words import (
    combine_hashes,
    hash_words,
    is_in_lexicon,
    to_code_points,
    split_words,
)

BYTES_PER_LEVEL = 2
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds texts whose sets of `shingle_words` words have a Jaccard similarity of `threshold`.

    Each of its `trees` is a trie over `height` MinHash values. `recall` is the wanted probability that a text keeps
    all of its links, even if they lie exactly on the threshold. Prefixes are never shortened by more than
    `spare_levels` beyond what a text without close neighbours needs, as they would soon match unrelated texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    height: int = 8
    spare_levels: int = 2

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 0 < self.trees <= 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and there can be up to 256 trees"
            )
        if (
            min(self.shingle_words, self.height, self.spare_levels + 1) < 1
            or self.tolerated_crowd(1) < 1
        ):
            raise ValueError("these trees cannot reach the recall at this threshold")

    def tolerated_crowd(self, depth: int) -> float:
        """Up to how many texts per leaf a search by prefixes of this length reaches the recall.

        A link shares a prefix of length d with a probability of at least threshold ** d per tree. That bounds both
        the chance of missing it in all trees and, from the size of a text's leaves, the number of its links.
        """
        missed = (1 - self.threshold**depth) ** self.trees
        return (
            (1 - self.recall) * self.threshold**self.height / missed
            if missed
            else float("inf")
        )

    @property
    def depths(self) -> range:
        """The prefix lengths at which a search can stop, from the longest down."""
        longest = max(
            depth
            for depth in range(1, self.height + 1)
            if self.tolerated_crowd(depth) >= 1
        )
        return range(longest, max(0, longest - self.spare_levels - 1), -1)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """The sorted, distinct 64-bit hashes of each text's runs of lower-cased words; a shorter text is one run."""
        words, distinct = split_words(texts)
        hashes = hash_words(to_code_points(pc.utf8_lower(distinct)))[words.values]
        remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(len(hashes))
        runs = hashes.copy()
        for ahead in range(1, self.shingle_words):
            runs *= 0x9E3779B97F4A7C15
            runs[:-ahead] += hashes[ahead:] * (remaining[:-ahead] > ahead)
        whole = remaining >= self.shingle_words
        whole[words.offsets[:-1][words.lengths > 0]] = True
        shingles = words.with_values(combine_hashes(runs)).keep(whole)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_new = shingles.values != np.roll(shingles.values, 1)
        is_new[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.keep(is_new)

    def signatures(self, sets: Ragged) -> pa.Array:
        """Tree by tree, 16 bits of each set's least element under `height` permutations; zeros for an empty set."""
        filled = sets.lengths > 0
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][filled]
        permuted = np.empty_like(elements)
        least = np.zeros((self.trees * self.height, len(sets)), np.uint32)
        for row, factor in zip(
            least, combine_hashes(np.arange(len(least))).astype(np.uint32) | 1
        ):
            row[filled] = np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), starts
            )
        labels = ((least.T * 0x9E3779B1) >> 16).astype("<u2")
        return Ragged.of_lengths(
            labels.ravel(), np.full(len(sets), len(least))
        ).to_bytes()

    def links(
        self,
        sets: Ragged,
        signatures: np.ndarray,
        depths: np.ndarray,
        one: np.ndarray,
        other: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both rows and the exact similarity of each matched pair that reaches the threshold.

        The two lists of rows are disjoint or the same. A pair is matched if in some tree it shares a prefix of the
        depth at which the search of either row stops.
        """
        labels = signatures.reshape(-1, self.trees, self.height)
        matched = np.zeros((len(one), len(other)), bool)
        wanted = np.minimum.outer(depths[one], depths[other])
        weights = combine_hashes(np.arange(self.height))
        for depth in np.union1d(depths[one], depths[other]):
            prefixes, others = (
                labels[rows, :, :depth] @ weights[:depth] for rows in (one, other)
            )
            matched |= (wanted == depth) & (prefixes[:, None] == others[None]).any(
                axis=2
            )
        if np.array_equal(one, other):
            matched = np.triu(matched, 1)
        has_match = matched.any(axis=1)
        is_match = matched.any(axis=0)
        one, other, matched = (
            one[has_match],
            other[is_match],
            matched[np.ix_(has_match, is_match)],
        )
        first, second = sets.take(one), sets.take(other)
        shared = _compute_intersection_sizes(first, second)
        similarity = shared / (np.add.outer(first.lengths, second.lengths) - shared)
        rows, columns = np.nonzero(matched & (similarity >= self.threshold))
        return one[rows], other[columns], similarity[rows, columns]


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Sixteen bytes that are equal for equal sets."""
    return pa.array(
        [hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))],
        pa.binary(),
    )


def _compute_intersection_sizes(first: Ragged, second: Ragged) -> np.ndarray:
    """The sizes of all intersections, as products of indicator matrices over the elements that both sides have."""
    common = np.intersect1d(
        *(np.unique_counts(side.values).values for side in (first, second)),
        assume_unique=True
    )
    sides = [side.keep(is_in_lexicon(side.values, common)) for side in (first, second)]
    entries = [
        (len(side), side.owners(), np.searchsorted(common, side.values))
        for side in sides
    ]
    shared = np.zeros((len(first), len(second)))
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        indicators = []
        for n_rows, rows, columns in entries:
            inside = (columns >= start) & (columns < start + width)
            indicators.append(np.zeros((n_rows, width), np.float32))
            indicators[-1][rows[inside], columns[inside] - start] = 1
        shared += indicators[0] @ indicators[1].T
    return shared
