"""Tests for salted joins and the operators that use them."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from aidlens.llm import hot_keys
from aidlens.llm.hot_keys import HotKeys
from aidlens.llm.jaccard import jaccard_join
from aidlens.llm.simhash import with_near_counts
from tests.llm.corpus import documents, generate_text


@pytest.fixture(autouse=True)
def few_rows_per_salt(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 3)


def skewed_rows(spark):
    """Create a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "case id % 3 when 0 then 0 when 1 then id % 70 end as key"
    return spark.range(0, 900, 1, 8).selectExpr(
        key_expr, "id % 2 as salt", "'own' as digest"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(hot_keys, "BROADCAST_KEYS", 5)
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(50).selectExpr("id as key", "-id as n_salts")
    salted = HotKeys(skewed_df.groupBy("key").count(), ["key"], "count").join(
        skewed_df, lookup_df, how
    )
    unsalted = skewed_df.join(lookup_df, "key", how)
    assert salted.columns == unsalted.columns and Counter(salted.collect()) == Counter(
        unsalted.collect()
    )


def test_salting_spreads_identical_hot_and_null_key_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = skewed_rows(session).select("key")
    lookup_df = session.range(50).selectExpr("id as key")
    joined = HotKeys(skewed_df.groupBy("key").count(), ["key"], "count").join(
        skewed_df, lookup_df, "left"
    )
    assert (
        max(Counter(joined.select("key", F.spark_partition_id()).collect()).values())
        <= 150
    )


def test_salting_preserves_exact_and_near_duplicate_clusters(spark):
    rng = Random(31)
    duplicate_text = generate_text(rng, 80)
    base_text = generate_text(rng, 200)
    texts = (
        [duplicate_text] * 20
        + [f"{base_text} end{n}" for n in range(20)]
        + [generate_text(rng, 80) for _ in range(20)]
    )
    docs = documents(
        spark, [(n, text, "north", "src") for n, text in enumerate(texts)], 4
    )
    actual = (
        jaccard_join(docs, sets_per_block=8)
        .classes()
        .select("doc_id", "class_id", "n_links")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, n - n % 20, 19) if n < 40 else (n, n, 0) for n in range(60)
    ]


def test_salting_preserves_simhash_near_duplicate_counts(spark):
    fingerprints = [0] * 20 + [None] * 20 + list(range(1, 40))
    actual = with_near_counts(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        )
    )
    non_null = [value for value in fingerprints if value is not None]
    expected = [
        (a, sum((a ^ b).bit_count() <= 3 for b in non_null) - 1) for a in non_null
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(
        expected + [(None, None)] * 20
    )
