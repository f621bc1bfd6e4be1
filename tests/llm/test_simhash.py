"""Tests for SimHash fingerprints and near-duplicate search using permuted block tables."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from aidlens.llm.simhash import (
    BlockTables,
    fingerprint_texts,
    fingerprint_similarity,
    find_near_pairs,
    with_near_counts,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text):
    words, bit_weights = (text or "").lower().encode().split(), np.zeros(64, int)
    for start in range(len(words)):
        digest = 42
        for word in words[start : start + 2]:
            digest = xxhash.xxh64_intdigest(word, digest)
        bits = np.unpackbits(
            np.array([digest], "<u8").view(np.uint8), bitorder="little"
        ).astype(int)
        bit_weights += min(32, sum(map(len, words[start : start + 2]))) * (2 * bits - 1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = Random(5)
    rows = [
        (n, generate_text(rng, n, "south")) for n in range(40)
    ] + make_edge_case_documents()
    results = fingerprint_texts(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(map(tuple, results)) == Counter(
        (doc_id, simhash(text)) for doc_id, text, *_ in rows
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text, replacement = (generate_text(Random(seed), 2000) for seed in (1, 2))
    fingerprint_pairs = [
        (simhash(text), simhash(replacement[:offset] + text[offset:]))
        for offset in (0, 100, len(text) // 2, len(text))
    ]
    df = spark.createDataFrame(fingerprint_pairs, "one long, other long")
    identical, near_duplicate, half_replaced, unrelated = (
        row[0] for row in df.select(fingerprint_similarity("one", "other")).collect()
    )
    assert (
        identical == 1
        and near_duplicate > 0.9 > half_replaced > unrelated
        and unrelated == pytest.approx(0.5, abs=0.15)
    )


@pytest.mark.parametrize(
    "tables",
    [BlockTables(tile=16), BlockTables(radius=5, blocks=7), BlockTables(0, 1)],
    ids=str,
)
def test_hamming_radius_search_matches_brute_force(spark, tables):
    rng = Random(6)
    centres = [0] * 150 + [rng.getrandbits(64) for _ in range(30)] * 5
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in centres
    ]
    fingerprints = [
        to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)
    ]
    df = spark.createDataFrame(
        [(value, "own") for value in [*fingerprints, None]],
        "fingerprint long, copies string",
    )
    assert sorted(map(tuple, find_near_pairs(df, tables).collect())) == [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= tables.radius
    ]
    expected = [
        (
            left,
            "own",
            sum(
                hamming_distance(left, right) <= tables.radius for right in fingerprints
            )
            - 1,
        )
        for left in fingerprints
    ]
    assert Counter(map(tuple, with_near_counts(df, tables).collect())) == Counter(
        [*expected, (None, "own", None)]
    )


def test_fingerprint_and_search_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, executed_plans
):
    df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    plans = executed_plans(lambda: with_near_counts(fingerprint_texts(df)))
    assert "xxhash64" in plans and not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    assert with_near_counts(fingerprint_texts(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        BlockTables(radius=4, blocks=4)
