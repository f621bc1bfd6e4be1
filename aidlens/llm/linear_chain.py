"""Batched exact inference for a linear-chain conditional random field."""

import numpy as np

from aidlens.llm.descent import softmax
from aidlens.llm.ragged import Ragged


def forward_backward(
    sequences: Ragged, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's label posterior and the expected transition counts summed over all sequences.

    Tokens are row indices into `scores`. Both `scores` and `transitions[from, to]` are log potentials. Tokens are
    packed in time-major order, longest sequence first, so one matrix product advances all sequences. Each step is
    normalised to prevent underflow at any sequence length.
    """
    n_labels = len(transitions)
    lengths = sequences.lengths
    if not len(sequences.values):
        return np.zeros((0, n_labels)), np.zeros_like(transitions)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(sequences) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = np.cumulative_sum(batch_sizes, include_initial=True)
    packed_indices = step_offsets[sequences.positions()] + np.repeat(
        length_rank, lengths
    )
    packed_tokens = np.empty_like(sequences.values)
    packed_tokens[packed_indices] = sequences.values

    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((n_labels, n_labels))
    forward = softmax(scores).take(packed_tokens, axis=0).astype(float, copy=False)
    predicted = np.ones_like(forward)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )
    for prev_start, start, size in steps:
        current = forward[start : start + size]
        current *= np.dot(
            forward[prev_start : prev_start + size],
            exp_transitions,
            out=predicted[start : start + size],
        )
        current /= current.dot(ones)

    # The backward message of a step is the ratio of the next step's posterior to its prediction.
    posterior = forward
    expected = np.zeros_like(exp_transitions)
    for prev_start, start, size in reversed(steps):
        message = posterior[start : start + size] / predicted[start : start + size]
        current = posterior[prev_start : prev_start + size]
        expected += current.T.dot(message)
        current *= message.dot(exp_transitions.T)
    return posterior.take(packed_indices, axis=0), expected * exp_transitions
