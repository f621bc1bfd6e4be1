"""Loopy belief propagation over a batch of document graphs."""

from dataclasses import dataclass

import numpy as np

from aidlens.llm.descent import softmax

MAX_ITERATIONS = 20
TOLERANCE = 0.02
DAMPING = 0.2


@dataclass(frozen=True)
class Edges:
    """Edges that share a log-potential matrix, indexed by the labels of the `first` and `second` nodes."""

    first: np.ndarray
    second: np.ndarray
    potentials: np.ndarray


def propagate_beliefs(
    scores: np.ndarray, doc_indices: np.ndarray, edge_types: list[Edges]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each node's label beliefs and the expected label-pair counts for each edge type.

    `scores` holds the unary log potentials. Each iteration updates the sum-product messages for every edge type and
    direction in turn, with damping after the first iteration, until convergence or `MAX_ITERATIONS`. Convergence is
    tracked per document, so a document's result is independent of the rest of the batch. On an acyclic graph the
    beliefs are the marginals.
    """
    log_beliefs = scores.copy()
    directed_edges = [
        (senders, receivers, np.exp(log_potentials))
        for edges in edge_types
        for senders, receivers, log_potentials in (
            (edges.first, edges.second, edges.potentials),
            (edges.second, edges.first, edges.potentials.T),
        )
    ]
    messages = [
        np.zeros((len(senders), scores.shape[1])) for senders, _, _ in directed_edges
    ]
    active_docs = np.ones(doc_indices.max(initial=0) + 1, bool)
    for iteration in range(MAX_ITERATIONS):
        changed_docs = np.zeros_like(active_docs)
        for i, (senders, receivers, potentials) in enumerate(directed_edges):
            active_edges = np.flatnonzero(active_docs[doc_indices[senders]])
            new_messages = np.log(
                softmax(
                    log_beliefs[senders[active_edges]] - messages[i ^ 1][active_edges]
                )
                @ potentials
            )
            delta = (new_messages - new_messages[:, :1] - messages[i][active_edges]) * (
                1 - DAMPING if iteration else 1
            )
            messages[i][active_edges] += delta
            for label in range(1, scores.shape[1]):
                log_beliefs[:, label] += np.bincount(
                    receivers[active_edges], delta[:, label], len(log_beliefs)
                )
            changed_docs[
                doc_indices[
                    senders[active_edges[np.nonzero(np.abs(delta) > TOLERANCE)[0]]]
                ]
            ] = True
        active_docs = changed_docs
        if not active_docs.any():
            break

    expected_counts = []
    for edges, forward, backward in zip(edge_types, messages[::2], messages[1::2]):
        first = softmax(log_beliefs[edges.first] - backward)
        second = softmax(log_beliefs[edges.second] - forward)
        potentials = np.exp(edges.potentials)
        expected_counts.append(
            potentials
            * ((first.T / np.einsum("ij,ij->i", first @ potentials, second)) @ second)
        )
    return softmax(log_beliefs), expected_counts
