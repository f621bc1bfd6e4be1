"""Tests for cost-balanced sequence packing."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidlens.llm.packing import (
    Packing,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_by_key, rows_of

SMALL_PACKING = Packing(capacity=64, break_even=32, pool_bytes=80_000)


def assign_by_linear_scan(lengths, config):
    n_sequences = math.ceil(sum(lengths) / config.capacity)
    costs = [0.0] * n_sequences
    used_tokens = [0] * n_sequences
    assignments = []
    for piece, length in enumerate(lengths):
        candidates = [
            sequence
            for sequence in range(n_sequences)
            if used_tokens[sequence] + length <= config.capacity
        ]
        if candidates:
            sequence = min(candidates, key=costs.__getitem__)
            assignments.append((piece, 0, length, sequence, used_tokens[sequence]))
            costs[sequence] += config.cost(length)
            used_tokens[sequence] += length
    return assignments


@given(st.lists(st.integers(1, 64), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths.sort(reverse=True)
    assignments = assign_pieces(lengths, SMALL_PACKING)
    expected_unsplit = assign_by_linear_scan(lengths, SMALL_PACKING)
    assert assignments[: len(expected_unsplit)] == expected_unsplit
    slots = [
        (sequence, offset + i)
        for _, _, length, sequence, offset in assignments
        for i in range(length)
    ]
    assert len(set(slots)) == len(slots) == sum(lengths) and all(
        offset < 64 for _, offset in slots
    )


def test_attention_cost_affects_assignment():
    def get_last_piece_sequence(break_even):
        return assign_pieces([10, 6, 5, 2], Packing(16, break_even))[-1][3]

    assert (get_last_piece_sequence(1e9), get_last_piece_sequence(1)) == (0, 1)


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    return [
        (doc_id, generate_text(rng, rng.choice([2, 2, 5, 9, 30])))
        for doc_id in range(300)
    ] + make_edge_case_documents()


def test_packs_every_token_exactly_once(spark, rows):
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), 2, SMALL_PACKING
    )
    pieces = sorted(rows_of(packed_df), key=lambda piece: piece["offset"])
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist())
    ) == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in [
            (doc_id, tokenize(text, 2)) for doc_id, text, *_ in rows
        ]
        for indexed_token in enumerate(token_ids)
    )
    assert {piece["copy"] for piece in pieces if piece["doc_id"] == 9004} == {0, 1, 2}

    sequences = group_by_key(pieces, "sequence_id")
    pools = {piece["sequence_id"] >> 32 for piece in pieces}
    assert len(pools) > 2
    assert 64 * len(sequences) - sum(piece["length"] for piece in pieces) < 64 * len(
        pools
    )
    for row in rows_of(assemble_sequences(packed_df, 7, 64)):
        sequence_pieces = sequences[(row["sequence_id"],)]
        assert [
            *(piece["offset"] for piece in sequence_pieces),
            row["n_tokens"],
        ] == list(accumulate(row["lengths"], initial=0))
        assert row["ids"] == b"".join(
            piece["ids"] for piece in sequence_pieces
        ) + b"\7\0\0\0" * (64 - row["n_tokens"])
    assert_same_rows(
        pack_documents(documents(spark, rows[::-1], 5), 2, SMALL_PACKING), pieces
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert pack_documents(documents(spark, []), 2).isEmpty()
    with pytest.raises(ValueError):
        Packing(capacity=0)
