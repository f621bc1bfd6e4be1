"""A skip-chain conditional random field (CRF) for tagging PII mentions (Sutton and McCallum, 2004).

Nodes are the tokens containing an uppercase letter or a digit; all others are fixed as non-PII and only provide
context. Chain edges connect adjacent nodes. Skip edges connect each later mention of a token to its first mention in
the document, regardless of distance, case and punctuation, and share one potential table. For example, `Dr. Okafor`
on the first page lets the model tag `OKAFOR` on the last page as a name, even without local evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidlens.llm.belief import Edges, propagate_beliefs
from aidlens.llm.descent import minimise_with_adam, softmax
from aidlens.llm.ragged import Ragged
from aidlens.llm.words import (
    to_characters,
    combine_hashes,
    hash_words,
    is_in_lexicon,
    compute_word_shapes,
    to_code_points,
    split_words,
    find_word_bounds,
)

# Each of these characters is replaced with a space, which preserves character offsets.
SEPARATORS = r"""[=:"'’“”«»()<>\[\]{}\x{A0}]"""
CUE_OFFSETS = (-3, -2, -1, 1)
# Minimum count and fraction of a word's occurrences that must be near a mention for it to be a cue.
CUE_COUNT, CUE_SHARE = 5, 0.4
# Token form categories and trailing punctuation categories.
_PLAIN, _NUMBER, _MIXED, _TITLE, _CAPITALS = range(5)
_OPEN, _STOP, _OTHER_SIGN = range(3)
_L2_PENALTY = 0.1
_INITIAL_PENALTIES = (1.5, 10.0)
# (number of steps, learning rate) for each training phase.
_TIED_STEPS = (50, 0.6)
_PROPAGATED_STEPS = (5, 0.08)


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch of `texts`; `words` holds indices into the arrays describing each distinct token."""

    texts: pa.Array
    words: Ragged
    key: np.ndarray
    form: np.ndarray
    shape: np.ndarray
    size: np.ndarray
    ending: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise `texts`. `key` hashes a token's lowercased letters and digits, so similar spellings share it."""
        texts = pc.replace_substring_regex(texts, SEPARATORS, " ")
        words, vocab = split_words(texts)
        code_points = to_code_points(vocab)
        is_alnum = np.strings.isalnum(to_characters(code_points))
        alnum = code_points.keep(is_alnum)
        last_idx = code_points.offsets[1:] - 1
        n_upper, n_digits = (
            alnum.sums(test(to_characters(alnum)))
            for test in (np.strings.isupper, np.strings.isdigit)
        )
        conditions = [
            n_upper + n_digits == 0,
            n_digits == alnum.lengths,
            n_digits > 0,
            n_upper < 3,
        ]
        form = np.select(conditions, [_PLAIN, _NUMBER, _MIXED, _TITLE], _CAPITALS)
        ending = np.select(
            [is_alnum[last_idx], code_points.values[last_idx] == ord(".")],
            [_OPEN, _STOP],
            _OTHER_SIGN,
        )
        shape = np.zeros(len(vocab), np.uint64)
        is_node = form != _PLAIN
        shape[is_node] = hash_words(
            compute_word_shapes(
                to_code_points(pc.ascii_rtrim(vocab.filter(is_node), ".,;!?"))
            )
        )
        key = hash_words(to_code_points(pc.utf8_lower(vocab)).keep(is_alnum))
        return cls(
            texts,
            words,
            key,
            form,
            shape,
            np.floor(2 * np.log2(alnum.lengths + 1)),
            ending,
        )

    def beside(
        self, positions: np.ndarray, doc_indices: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens at `offset` from `positions`, and a mask of those in the same document."""
        shifted = positions + offset
        bounds = self.words.offsets
        in_document = (shifted >= bounds[doc_indices]) & (
            shifted < bounds[doc_indices + 1]
        )
        return self.words.values.take(shifted, mode="clip"), in_document


@dataclass(frozen=True)
class Lexicons:
    """Sorted token keys for `common` lowercase words, mention `cues` and known `names`."""

    common: np.ndarray
    cues: np.ndarray
    names: np.ndarray


class Graph:
    """The CRF graph of a batch: node `features`, their values (`strengths`), and the `chain` and `skip` edges."""

    def __init__(self, tokens: Tokens, lexicons: Lexicons):
        self.places = np.flatnonzero((tokens.form != _PLAIN)[tokens.words.values])
        self.documents = np.searchsorted(tokens.words.offsets, self.places, "right") - 1
        word_ids = tokens.words.values[self.places]
        is_common = is_in_lexicon(tokens.key, lexicons.common)

        # Capitalised common words get no skip edges to their other occurrences.
        entity_keys = combine_hashes(
            self.documents,
            tokens.key[word_ids],
            np.where(is_common[word_ids], self.places + 1, 0),
        )
        _, first_mentions, self.entities, mention_counts = np.unique_all(entity_keys)
        later_mentions = np.flatnonzero(
            first_mentions[self.entities] != np.arange(len(word_ids))
        )
        self.skip = first_mentions[self.entities[later_mentions]], later_mentions
        adjacent = (
            (np.diff(self.places) == 1)
            & (np.diff(self.documents) == 0)
            & (tokens.ending[word_ids[:-1]] == _OPEN)
        )
        left = np.flatnonzero(adjacent & (np.diff(self.entities) != 0))
        self.chain = left, left + 1
        self.features, self.strengths = self._describe(
            tokens, lexicons, is_common, mention_counts[self.entities]
        )

    def scores(self, weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Return each node's log potential per label; `feature_ids` maps its features to rows of `weights`."""
        return np.column_stack(
            [
                self.features.sums(column.take(feature_ids) * self.strengths)
                for column in weights.T
            ]
        )

    def infer(
        self, scores: np.ndarray, penalties: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the node beliefs and the expected label-pair counts on chain and skip edges.

        Edges only penalise disagreement, so repetition of a token is not evidence by itself.
        """
        chain, skip = (penalty * (np.eye(scores.shape[1]) - 1) for penalty in penalties)
        return propagate_beliefs(
            scores, self.documents, [Edges(*self.chain, chain), Edges(*self.skip, skip)]
        )

    def _describe(
        self,
        tokens: Tokens,
        lexicons: Lexicons,
        is_common: np.ndarray,
        mention_counts: np.ndarray,
    ) -> tuple[Ragged, np.ndarray]:
        """Extract feature hashes and values. Surface features count once per entity, cue features once per mention."""
        word_ids = tokens.words.values[self.places]
        is_cue = is_in_lexicon(tokens.key, lexicons.cues)
        word_class = (
            4 * tokens.form
            + 2 * is_common
            + is_in_lexicon(tokens.key, lexicons.names)
            + 1
        ).astype(np.uint64)
        context = {
            offset: tokens.beside(self.places, self.documents, offset)
            for offset in CUE_OFFSETS
        }
        (prev_ids, has_prev), (next_ids, has_next) = context[-1], context[1]
        prev_ending = np.where(has_prev, tokens.ending[prev_ids], _STOP)
        surface_features = [
            0,
            tokens.size[word_ids],
            tokens.shape[word_ids],
            combine_hashes(prev_ending, word_class[prev_ids] * (prev_ending == _OPEN)),
            word_class[next_ids] * (has_next & (tokens.ending[word_ids] == _OPEN)),
        ]
        hashes = [
            combine_hashes(slot, word_class[word_ids], feature)
            for slot, feature in enumerate(surface_features)
        ]
        strengths = [1 / mention_counts] * len(surface_features)

        # Each cue feature also encodes the context between the cue and the token.
        prev_context = combine_hashes(
            prev_ending,
            np.where(is_common[prev_ids], tokens.key[prev_ids], word_class[prev_ids]),
        )
        for offset, (context_ids, in_document) in context.items():
            gap = {-1: prev_ending, 1: tokens.ending[word_ids]}.get(
                offset, prev_context
            )
            hashes.append(
                combine_hashes(
                    offset,
                    tokens.key[context_ids],
                    gap,
                    tokens.form[word_ids],
                    is_common[word_ids],
                )
            )
            strengths.append(is_cue[context_ids] & in_document)
        is_active = np.column_stack(strengths) > 0
        features = Ragged.of_lengths(
            np.column_stack(hashes)[is_active], is_active.sum(axis=1)
        )
        return features, np.column_stack(strengths)[is_active]


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF tagger. Label 0 is non-PII text, and label k is `kinds[k - 1]`.

    `weights` has one row for each of the sorted `features`, plus a final row of zeros for unseen features.
    """

    kinds: tuple[str, ...]
    lexicons: Lexicons
    features: np.ndarray
    weights: np.ndarray
    penalties: np.ndarray

    def tag(self, texts: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
        """Return (kind, start, end) spans for each text with mentions, merging adjacent same-kind spans on a line."""
        tokens = Tokens.of(texts)
        graph = Graph(tokens, self.lexicons)
        hashes = graph.features.values
        feature_ids = np.where(
            is_in_lexicon(hashes, self.features),
            np.searchsorted(self.features, hashes),
            -1,
        )
        labels = graph.infer(graph.scores(self.weights, feature_ids), self.penalties)[
            0
        ].argmax(axis=1)
        tagged_nodes = np.flatnonzero(labels)
        rows, counts = np.unique(graph.documents[tagged_nodes], return_counts=True)
        spans_by_row = {}
        for row, nodes in zip(rows.tolist(), np.split(tagged_nodes, np.cumsum(counts))):
            text, spans = tokens.texts[row].as_py(), spans_by_row.setdefault(row, [])
            bounds = find_word_bounds(text)
            for position, label in zip(
                graph.places[nodes] - tokens.words.offsets[row], labels[nodes]
            ):
                alnum_offsets = [
                    i for i in range(*bounds[position]) if text[i].isalnum()
                ]
                kind = self.kinds[label - 1]
                start = alnum_offsets[0]
                if (
                    spans
                    and spans[-1][0] == kind
                    and not text[spans[-1][2] : start].strip(" ")
                ):
                    start = spans.pop()[1]
                spans.append((kind, start, alnum_offsets[-1] + 1))
        return spans_by_row


def fit(
    texts: pa.Array, spans: list[list[tuple[str, int, int]]], names: list[str]
) -> Tagger:
    """Fit a tagger by maximum likelihood on the annotated spans, with expectations from belief propagation.

    Gradient descent is warm-started from the optimum of a convex limit of the model, in which all mentions of a token
    share one label and chain edges are ignored.
    """
    kinds = tuple(sorted({kind for doc_spans in spans for kind, _, _ in doc_spans}))
    tokens = Tokens.of(texts)
    labels = tokens.words.with_values(np.zeros(len(tokens.words.values), int))
    for row, (text, doc_spans) in enumerate(zip(tokens.texts.to_pylist(), spans)):
        starts, ends = np.array(find_word_bounds(text), int).reshape(-1, 2).T
        for kind, start, end in doc_spans:
            labels[row][(starts < end) & (ends > start)] = kinds.index(kind) + 1

    lexicons = Lexicons(
        *_learn_lexicons(tokens, labels),
        np.unique(Tokens.of(pa.array([" ".join(names)])).key)
    )
    graph = Graph(tokens, lexicons)
    features, feature_ids = np.unique(graph.features.values, return_inverse=True)
    targets = np.eye(len(kinds) + 1)[labels.values[graph.places]]
    mismatch = 1 - np.eye(len(kinds) + 1)
    observed = np.array(
        [targets[src].T @ targets[dst] for src, dst in (graph.chain, graph.skip)]
    )

    def compute_weight_grad(weights: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
        errors = (
            graph.strengths * np.repeat(column, graph.features.lengths)
            for column in (beliefs - targets).T
        )
        return (
            np.column_stack(
                [np.bincount(feature_ids, column, len(features)) for column in errors]
            )
            + _L2_PENALTY * weights
        )

    def compute_tied_grads(weights: np.ndarray) -> list[np.ndarray]:
        pooled = np.column_stack(
            [
                np.bincount(graph.entities, column)
                for column in graph.scores(weights, feature_ids).T
            ]
        )
        return [compute_weight_grad(weights, softmax(pooled)[graph.entities])]

    def compute_propagated_grads(
        weights: np.ndarray, penalties: np.ndarray
    ) -> list[np.ndarray]:
        beliefs, expected = graph.infer(graph.scores(weights, feature_ids), penalties)
        return [
            compute_weight_grad(weights, beliefs),
            ((observed - expected) * mismatch).sum(axis=(1, 2))
            + _L2_PENALTY * penalties,
        ]

    (weights,) = minimise_with_adam(
        compute_tied_grads, [np.zeros((len(features), len(mismatch)))], *_TIED_STEPS
    )
    weights, penalties = minimise_with_adam(
        compute_propagated_grads,
        [weights, np.array(_INITIAL_PENALTIES)],
        *_PROPAGATED_STEPS
    )
    return Tagger(
        kinds,
        lexicons,
        features,
        np.vstack([weights, np.zeros(len(mismatch))]),
        penalties,
    )


def _learn_lexicons(tokens: Tokens, labels: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the common words and the cue words in the training texts."""
    keys, key_indices = np.unique(tokens.key[tokens.words.values], return_inverse=True)
    is_non_pii = labels.values == 0
    mentions = np.flatnonzero(labels.values)
    near_mention = np.zeros(len(is_non_pii), bool)
    for offset in CUE_OFFSETS:
        near_mention[
            mentions[tokens.beside(mentions, labels.owners()[mentions], offset)[1]]
            + offset
        ] = True
    n_plain, n_near, n_non_pii = (
        np.bincount(key_indices[mask], minlength=len(keys))
        for mask in (
            tokens.form[tokens.words.values] == _PLAIN,
            is_non_pii & near_mention,
            is_non_pii,
        )
    )
    return (
        keys[n_plain > 1],
        keys[(n_near >= CUE_COUNT) & (n_near >= CUE_SHARE * n_non_pii)],
    )
