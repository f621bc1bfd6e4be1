"""Tests for the LSH forest join against brute-force all-pairs Jaccard similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aidlens.llm.components import connected_components
from aidlens.llm.jaccard import jaccard_join
from aidlens.llm.minhash import Forest
from aidlens.operators import counting
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.fixture(scope="module")
def rows():
    """Build near and exact duplicates, a chain, shared boilerplate, and pairs at and just below the threshold."""
    rng = Random(7)

    def replace_words(text, n_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{rng.random()}"
        return " ".join(words)

    def make_numbered_words(prefix, start, stop):
        return " ".join(f"{prefix}{number}" for number in range(start, stop))

    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    texts = [replace_words(base_text, rng.randrange(5)) for _ in range(150)] + [
        base_text.upper(),
        "Two words",
        "two  WORDS",
    ]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 200, 8)
    ]
    texts += [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(40)] + [
        generate_text(rng, 50) for _ in range(40)
    ]
    texts += [
        make_numbered_words(f"tie{pair}-", 0, n)
        for pair in range(10)
        for n in (104, 84 - pair % 2)
    ]
    rng.shuffle(texts)
    return sorted(
        [*enumerate(texts), *make_edge_case_documents()],
        key=lambda row: (row[0] is None, row[0] or 0),
    )


@pytest.mark.parametrize(("sets_per_block", "broadcast_keys"), [(512, 1000), (12, 1)])
def test_pairs_and_clusters_match_brute_force(
    spark, rows, monkeypatch, sets_per_block, broadcast_keys
):
    monkeypatch.setattr(counting, "BROADCAST_KEYS", broadcast_keys)
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    overlaps = {
        pair: len(shingle_sets[pair[0]] & shingle_sets[pair[1]])
        for pair in combinations(range(len(rows)), 2)
    }
    similarities = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    roots = find_connected_components(range(len(rows)), edges)
    degrees = Counter(node for pair in edges for node in pair)
    cluster_sizes = Counter(roots.values())
    assert 0.8 in edges.values()

    docs = with_conflicting_columns(documents(spark, rows))
    join = jaccard_join(docs, sets_per_block=sets_per_block)
    assert Counter(map(tuple, join.classes().collect())) == Counter(
        (ids[node], ids[root], degrees[node], cluster_sizes[root], node == root)
        for node, root in roots.items()
    )
    representatives = set(map(shingle_sets.index, shingle_sets))
    assert sorted(map(tuple, join.pairs().collect())) == [
        (ids[a], ids[b], similarity)
        for (a, b), similarity in edges.items()
        if {a, b} <= representatives
    ]
    deduplicated = join.one_of_each_class()
    assert deduplicated.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in rows_of(deduplicated)
    ) == Counter(rows[root][:2] for root in cluster_sizes)

    tiles = [row[0] for row in join.tiles.select("members.stop").collect()]
    assert max(map(len, tiles)) <= 4 * sets_per_block
    assert {stop for tile in tiles for stop in tile} == {5, 4}


def test_minhash_signatures_estimate_jaccard_similarity():
    forest = Forest(trees=200)
    words = [f"w{number}" for number in range(404)]
    signatures = forest.signatures(
        forest.shingle_sets(pa.array([" ".join(words[:304]), " ".join(words[100:])]))
    )
    left, right = (
        np.frombuffer(signature, "<u2") for signature in signatures.to_pylist()
    )
    assert np.mean(left == right) == pytest.approx(0.5, abs=0.04)


def test_prefix_length_decreases_with_higher_recall_and_larger_buckets():
    assert (
        Forest(recall=0.9).depths[0]
        > Forest().depths[0]
        > Forest(threshold=0.6).depths[0]
    )
    assert (
        Forest().tolerated_crowd(4)
        > Forest().tolerated_crowd(5)
        >= 1
        > Forest().tolerated_crowd(6)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(trees=2)


def test_connected_components_on_long_paths_and_star_graph(spark):
    nodes = Random(8).sample(range(300), 300)
    pairs = [
        *zip(nodes[:40], nodes[1:41]),
        *zip(nodes[50:70], nodes[51:71]),
        *((nodes[99], n) for n in nodes[100:]),
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs * 2], "node long, root long"
    )
    expected = {
        node: root
        for node, root in find_connected_components(nodes, pairs).items()
        if node != root
    }
    assert sorted(map(tuple, connected_components(edges).collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("few", [[], [(1, None), (2, "alone")]])
def test_no_candidate_pairs_yields_singleton_clusters(spark, few):
    clusters = jaccard_join(documents(spark, few)).classes()
    assert sorted(map(tuple, clusters.collect())) == [
        (doc_id, doc_id, 0, 1, True) for doc_id, _ in few
    ]
