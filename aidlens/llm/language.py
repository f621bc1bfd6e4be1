"""Word-level language identification that supports code-switched text.

A linear-chain conditional random field (CRF) labels every word in a document. Emission scores come from a word's
prefixes, suffixes, character n-grams and lexicon memberships; learned transitions resolve ambiguous words from their
context. Forward-backward computes each word's posterior, and the document is assigned the language with the largest
expected share of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.domain import SEED
from aidlens.llm.descent import minimise_with_adam
from aidlens.llm.linear_chain import forward_backward
from aidlens.llm.ragged import Ragged
from aidlens.llm.rows import collect_training_sample, with_text_fields
from aidlens.llm.words import (
    combine_hashes,
    hash_words,
    is_in_lexicon,
    extract_letters,
    split_words,
    find_word_bounds,
)

UNDETERMINED = "und"
BUCKETS = 1 << 16
LONGEST_NGRAM = 3
LONGEST_AFFIX = 4
LEXICON_WORDS = 2000
# Training sequences are built by concatenating runs of about this many words, each from a single document.
MEAN_RUN = 12
RUNS_PER_SEQUENCE = 4
_STEPS, _RATE, _RIDGE = 25, 0.25, 3.0
_SPAN = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. Each language has a lexicon of word hashes and a row in `weights` and `transitions`."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the index within its text and the language probabilities of each word that contains a letter."""
        words, vocabulary = split_words(texts)
        letters = extract_letters(vocabulary)
        has_letters = (letters.lengths > 0)[words.values]
        scores = _compute_scores(
            _extract_features(letters, self.lexicons), self.weights
        )
        posterior, _ = forward_backward(
            words.keep(has_letters), scores, self.transitions
        )
        return words.with_values(words.positions()).keep(has_letters), posterior


def fit_language_model(
    documents: DataFrame, max_rows: int = 4000, max_bytes: int = 1 << 20
) -> LanguageModel:
    """Train on a language-balanced sample of `text` and `lang`, limited to `max_rows` texts and `max_bytes`.

    Labels are document-level, so language switches are synthesised by concatenating runs of words across documents.
    Rows with a null `lang` or no text are dropped, and duplicates count once. With no training data, the model
    predicts `und` for every text. Raise the limits for more than a few tens of languages.
    """
    examples = documents.select("text", F.col("lang").cast("string").alias("label"))
    sample = collect_training_sample(examples, max_rows, max_bytes, balanced=True)
    words, vocabulary = split_words(sample["text"].combine_chunks())
    letters = extract_letters(vocabulary)
    words = words.keep((letters.lengths > 0)[words.values])
    if not len(words.values):
        return LanguageModel(
            (UNDETERMINED,), (), np.zeros((1, BUCKETS), np.float32), np.zeros((1, 1))
        )

    languages, doc_labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    labels = np.repeat(doc_labels, words.lengths)
    hashes = hash_words(letters)[words.values]
    lexicons = tuple(
        _build_lexicon(hashes[labels == language]) for language in range(len(languages))
    )
    features = _extract_features(letters, lexicons)
    mixed_indices = _build_mixed_sequences(words)
    sequences, labels = (
        mixed_indices.with_values(words.values[mixed_indices.values]),
        labels[mixed_indices.values],
    )
    one_hot = np.eye(len(languages))[labels]
    non_start_indices = np.flatnonzero(sequences.positions())
    observed = one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        posterior, expected = forward_backward(
            sequences, _compute_scores(features, weights), transitions
        )
        word_grads = [
            np.bincount(sequences.values, errors, len(features))
            for errors in (posterior - one_hot).T
        ]
        weight_grads = [
            np.bincount(features.values, np.repeat(grad, features.lengths), BUCKETS)
            for grad in word_grads
        ]
        return [
            np.array(weight_grads) + _RIDGE * weights,
            expected - observed + _RIDGE * transitions,
        ]

    params = [
        np.zeros((len(languages), BUCKETS)),
        np.log((observed + 1) / (observed + 1).mean(axis=1, keepdims=True)),
    ]
    weights, transitions = minimise_with_adam(compute_gradients, params, _STEPS, _RATE)
    return LanguageModel(
        tuple(languages), lexicons, weights.astype(np.float32), transitions
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `score` (its expected share of words) and `n_switches` (label changes between words).

    Only `text` is read, and it is never truncated. Null text or text without letters gets `und` with score 0, and
    ties are broken by language name. All rows and other columns are preserved, and no shuffle is needed.
    """

    def predict_batch(texts: pa.Array) -> list:
        words, posterior = model.posteriors(texts)
        shares = words.sums(posterior) / np.maximum(words.lengths, 1)[:, None]
        lang_pred = np.where(
            words.lengths > 0,
            np.array(model.languages, object)[shares.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(
            lang_pred == UNDETERMINED, 0.0, shares.max(axis=1).clip(max=1).round(9)
        )
        n_runs = words.sums(_is_run_start(words, posterior.argmax(axis=1)))
        return [pa.array(lang_pred, pa.string()), score, np.maximum(n_runs - 1, 0)]

    return with_text_fields(
        documents, "lang_pred string, score double, n_switches bigint", predict_batch
    )


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language_spans`: one (`lang`, `start`, `end`) per run of words with the same predicted language.

    Offsets are in code points and `end` is exclusive. Null text or text without letters has no spans.
    """

    def extract_spans(texts: pa.Array) -> list:
        words, posterior = model.posteriors(texts)
        labels = words.with_values(posterior.argmax(axis=1))
        run_starts = words.with_values(words.positions()).keep(
            _is_run_start(words, labels.values)
        )
        spans = []
        for row, text in enumerate(texts.to_pylist()):
            bounds = (
                np.array(find_word_bounds(text), int)
                .reshape(-1, 2)[words[row]]
                .tolist()
            )
            runs = zip(run_starts[row], [*run_starts[row][1:], len(bounds)])
            spans.append(
                [
                    (model.languages[labels[row][i]], bounds[i][0], bounds[end - 1][1])
                    for i, end in runs
                ]
            )
        return [pa.array(spans, pa.list_(_SPAN))]

    return with_text_fields(
        documents,
        "language_spans array<struct<lang: string, start: int, end: int>>",
        extract_spans,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows where one known language accounts for at least `min_score` of the words."""
    scored = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_features(letters: Ragged, lexicons: tuple[np.ndarray, ...]) -> Ragged:
    """Hash each word's n-grams, prefixes, suffixes and lexicon memberships, zero-padding past word boundaries."""
    padded = np.concatenate(
        [letters.values, np.zeros(LONGEST_AFFIX, np.uint32)]
    ).astype(np.uint64)
    remaining = np.repeat(letters.lengths, letters.lengths) - letters.positions()
    ngrams, ngram = [], 0
    for shift in range(LONGEST_NGRAM):
        ngram = combine_hashes(
            ngram + padded[shift : shift + len(remaining)] * (remaining > shift)
        )
        ngrams.append(ngram)

    word_features, prefix, suffix = [], 1, 2
    for offset in range(LONGEST_AFFIX):
        in_bounds = letters.lengths > offset
        prefix = combine_hashes(
            prefix, padded[letters.offsets[:-1] + offset] * in_bounds
        )
        suffix = combine_hashes(
            suffix, padded[letters.offsets[1:] - 1 - offset] * in_bounds
        )
        word_features += [prefix, suffix]
    hashes = hash_words(letters)
    word_features += [
        combine_hashes(3, i, is_in_lexicon(hashes, lexicon))
        for i, lexicon in enumerate(lexicons)
    ]

    def to_buckets(columns: list[np.ndarray], lengths: np.ndarray) -> Ragged:
        bucket_ids = (np.column_stack(columns) & (BUCKETS - 1)).view(np.int64)
        return Ragged.of_lengths(bucket_ids.ravel(), lengths * len(columns))

    return to_buckets(ngrams, letters.lengths).followed_by(
        to_buckets(word_features, np.ones(len(letters), int))
    )


def _compute_scores(features: Ragged, weights: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [features.sums(row.take(features.values)) for row in weights]
    ).astype(float)


def _build_lexicon(hashes: np.ndarray) -> np.ndarray:
    """Return the most frequent word hashes, excluding words seen once so that training sees out-of-vocabulary words."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return np.sort(unique_hashes[top_indices[counts[top_indices] > 1]])


def _build_mixed_sequences(words: Ragged) -> Ragged:
    """Build sequences of word indices from shuffled runs. Each word appears once, and no run spans two documents."""
    rng = np.random.default_rng(SEED)
    n_words = len(words.values)
    runs = Ragged(
        np.arange(n_words),
        np.union1d(words.offsets, np.flatnonzero(rng.random(n_words) < 1 / MEAN_RUN)),
    )
    shuffled = runs.take(rng.permutation(len(runs)))
    return Ragged(
        shuffled.values, np.union1d(shuffled.offsets[::RUNS_PER_SEQUENCE], [n_words])
    )


def _is_run_start(words: Ragged, labels: np.ndarray) -> np.ndarray:
    return (labels != np.roll(labels, 1)) | (words.positions() == 0)
