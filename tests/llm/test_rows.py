"""Tests for row IDs, duplicate rows and training samples."""

from collections import Counter

from aidlens.llm.rows import with_row_ids, collect_training_sample
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_row_ids_are_unique_and_independent_of_partitioning(spark):
    rows = make_edge_case_documents()
    single_partition_rows, multi_partition_rows = (
        with_row_ids(with_conflicting_columns(documents(spark, rows, n)))
        .select("row_id", "row.doc_id", "copy")
        .collect()
        for n in (1, 5)
    )
    assert (
        len({row.row_id for row in single_partition_rows})
        == len(single_partition_rows)
        == len(rows)
    )
    assert set(single_partition_rows) == set(multi_partition_rows)
    assert sorted(
        row["copy"] for row in single_partition_rows if row.doc_id == 9004
    ) == [0, 1, 2]


def test_training_sample_respects_size_limits_and_balances_labels(spark):
    examples_df = spark.range(3000).selectExpr(
        "concat('text ', id % 2000) as text", "if(id < 40, 'rare', 'hot') as label"
    )
    balanced_sample = collect_training_sample(examples_df, 60, 10_000, balanced=True)
    assert (
        len(balanced_sample) == 60
        and Counter(balanced_sample["label"].to_pylist())["rare"] >= 20
    )
    texts = collect_training_sample(examples_df, 5000, 900)["text"].to_pylist()
    assert 890 <= sum(map(len, texts)) <= 900
    assert (
        texts
        == collect_training_sample(examples_df.repartition(3), 5000, 900)[
            "text"
        ].to_pylist()
    )
