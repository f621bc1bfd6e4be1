"""Grade document quality using ordinal regression on hashed text features.

Ratings are ordered but not evenly spaced, so this uses a cumulative link model: a single weight vector scores each
text, and P(grade >= k) = sigmoid(score - threshold k) with ascending thresholds. The expected grade (for ranking) and
the tail probability (for filtering) are derived from the same probabilities, so they are always consistent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.descent import minimise_with_adam
from aidlens.llm.ragged import Ragged
from aidlens.llm.rows import collect_training_sample, with_text_fields
from aidlens.llm.words import (
    combine_hashes,
    hash_words,
    is_in_lexicon,
    extract_letters,
    compute_word_shapes,
    iter_slices,
    to_code_points,
    split_words,
)

BUCKET_BITS = 22
# Select features whose correlation with the grade reaches this z-score, and always the top MIN_SELECTED_FEATURES.
MIN_FEATURE_SCORE = 3.5
MIN_SELECTED_FEATURES = 32
# Relative word shape frequencies are binned by powers of two, down to 1 / 2 ** SHARE_LEVELS.
SHARE_LEVELS = 5
_STEPS, _RATE, _RIDGE = 250, 0.4, 0.1
_WORD, _SHAPE, _REPEATS, _LENGTH = range(4)


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ascending `grades`, the `thresholds` between them and `weights` for the selected `buckets`."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= k) for each text and grade k."""
        features = _reindex_features(_extract_features(texts), self.buckets)
        return _compute_tail_probabilities(
            features.sums(self.weights[features.values]), self.thresholds
        )[:, :-1]


def fit_grade_model(
    rated_df: DataFrame, max_rows: int = 8000, max_bytes: int = 16 << 20
) -> GradeModel:
    """Fit a model on `text` and a numeric `grade`, using a sample of whole texts capped at `max_rows` and `max_bytes`.

    Any number of grades is supported. Rows without text or a finite grade are excluded. Identical (text, grade) pairs
    are deduplicated, while conflicting ratings are all kept. If there are no ratings, the model has no grades.
    """
    grade = F.col("grade").cast("double")
    examples = rated_df.filter(F.abs(grade) < float("inf")).select(
        "text", grade.alias("label")
    )
    sample = collect_training_sample(examples, max_rows, max_bytes)
    grades, ranks = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))

    texts = sample["text"].combine_chunks()
    row_indices = np.arange(len(ranks))
    features = Ragged.stack(
        [_extract_features(texts[batch_slice]) for batch_slice in iter_slices(texts)]
    )
    buckets = _select_features(features, ranks)
    features = _reindex_features(features, buckets)

    def compute_gradients(
        weights: np.ndarray, threshold_params: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the L2-regularised negative log-likelihood.

        A rating's likelihood is the difference of the tail probabilities at its grade's lower and upper thresholds.
        """
        tail_probs = _compute_tail_probabilities(
            features.sums(weights[features.values]),
            _compute_thresholds(threshold_params),
        )
        lower = tail_probs[row_indices, ranks]
        upper = tail_probs[row_indices, ranks + 1]
        gap_term = (
            1
            / np.expm1(
                np.concatenate([[np.inf], np.exp(threshold_params[1:]), [np.inf]])
            )[ranks]
        )
        grad_lower = 1 - lower + gap_term
        grad_upper = -upper - gap_term
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.exp(threshold_params[1:])]
        )
        grad_weights = np.bincount(
            features.values,
            np.repeat(-grad_lower - grad_upper, features.lengths),
            len(buckets),
        )
        return [grad_weights + _RIDGE * weights, grad_threshold_params]

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = [
        np.zeros(len(buckets)),
        np.concatenate([prior_logits[:1], np.log(np.diff(prior_logits))]),
    ]
    weights, threshold_params = minimise_with_adam(
        compute_gradients, initial_params, _STEPS, _RATE
    )
    return GradeModel(grades, _compute_thresholds(threshold_params), buckets, weights)


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace `expected_grade`, `tail_probability` (of at least `min_grade`) and the `keep` flag.

    Texts are scored deterministically and without truncation. A null or blank text gets the lowest grade with
    probability 1. `keep` is true when `tail_probability >= min_probability`. A model without grades yields nulls and
    sets `keep` to false. All rows and other columns are preserved, and no shuffle is needed.
    """

    def grade_batch(texts: pa.Array) -> list:
        if not len(model.grades):
            return [pa.nulls(len(texts), pa.float64())] * 2 + [
                np.zeros(len(texts), bool)
            ]
        tail_probs = model.tails(texts)
        tail_probs[
            pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() == 0, 1:
        ] = 0
        pass_prob = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)
        return [
            (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1),
            pass_prob,
            pass_prob >= min_probability,
        ]

    return with_text_fields(
        documents,
        "expected_grade double, tail_probability double, keep boolean",
        grade_batch,
    )


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute thresholds from the first threshold and the log gaps, which guarantees ascending order."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= k) for each score, from 1 at the lowest grade to 0 one past the highest."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])) / 2
    )


def _extract_features(texts: pa.Array) -> Ragged:
    """Return each text's feature hash buckets: words, word shape frequencies, repeated bigram ratio and length."""
    words, vocabulary = split_words(texts)
    word_rows = words.owners()
    n_words = np.maximum(words.lengths, 1)
    row_indices = np.arange(len(texts))
    word_hashes = combine_hashes(_WORD, hash_words(extract_letters(vocabulary)))[
        words.values
    ]
    bigram_rows, _, bigram_counts = _count_hash_buckets(
        word_rows,
        combine_hashes(word_hashes, np.roll(word_hashes, 1) * (words.positions() > 0)),
        40,
    )
    n_repeated = np.bincount(bigram_rows, bigram_counts - 1, len(texts))
    feature_groups = [
        (word_rows, word_hashes),
        (row_indices, combine_hashes(_REPEATS, 10 * n_repeated // n_words)),
        (row_indices, combine_hashes(_LENGTH, np.floor(2 * np.log2(n_words)))),
    ]
    shape_rows, shapes, shape_counts = _count_hash_buckets(
        word_rows,
        hash_words(compute_word_shapes(to_code_points(vocabulary)))[words.values],
        40,
    )
    for level in range(1, SHARE_LEVELS + 1):
        meets_threshold = shape_counts * 2**level >= n_words[shape_rows]
        feature_groups.append(
            (
                shape_rows[meets_threshold],
                combine_hashes(_SHAPE, level, shapes[meets_threshold]),
            )
        )
    bucket_rows, buckets, _ = _count_hash_buckets(
        *map(np.concatenate, zip(*feature_groups)), BUCKET_BITS
    )
    return Ragged.of_lengths(
        buckets.astype(np.int32), np.bincount(bucket_rows, minlength=len(texts))
    )


def _count_hash_buckets(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their leading `bits` and return the sorted distinct (row, bucket) pairs with their counts."""
    pairs, counts = np.unique(
        (row_indices << bits) | (hashes >> (64 - bits)).view(np.int64),
        return_counts=True,
    )
    return pairs >> bits, pairs & ((1 << bits) - 1), counts


def _select_features(features: Ragged, ranks: np.ndarray) -> np.ndarray:
    """Select the buckets most correlated with the grade, so uninformative words do not dominate long texts' scores."""
    buckets, bucket_indices, counts = np.unique(
        features.values, return_inverse=True, return_counts=True
    )
    deviation_sums = np.bincount(
        bucket_indices,
        np.repeat((ranks - ranks.mean()) / ranks.std(), features.lengths),
    )
    z_scores = np.abs(deviation_sums) / np.sqrt(counts * (1 - counts / len(ranks)) + 5)
    order = np.argsort(-z_scores, kind="stable")
    return np.sort(
        buckets[
            order[
                : max(
                    MIN_SELECTED_FEATURES,
                    np.count_nonzero(z_scores >= MIN_FEATURE_SCORE),
                )
            ]
        ]
    )


def _reindex_features(features: Ragged, buckets: np.ndarray) -> Ragged:
    """Filter features to those in `buckets` and map each to its index in that array."""
    selected = features.keep(is_in_lexicon(features.values, buckets))
    return selected.with_values(np.searchsorted(buckets, selected.values))
