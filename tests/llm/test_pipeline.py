"""Integration tests for the pipeline and jobs, run against data directories. All personal data is synthetic."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidlens import cli
from aidlens.llm import jobs
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
    with_conflicting_columns,
)
from tests.support import index_by_key, rows_of, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def write_data_dir(spark, data_dir, rows):
    df = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    df.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(20)
    languages = ["north", "south"] * 60
    clean_rows = [
        (n, generate_text(rng, 200, language), language, f"src{n % 3}")
        for n, language in enumerate(languages)
    ]
    duplicates = [
        (200, *clean_rows[0][1:]),
        (201, f"{clean_rows[1][1]} ta", *clean_rows[1][2:]),
    ]
    pii_row = (202, f"{generate_text(rng, 50)} tb@example.org", "north", "src2")
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*clean_rows, *duplicates, pii_row, *make_edge_case_documents()[:-1]],
    )
    pieces = rows_of(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    language_filtered, deduplicated, redacted, mixed = map(rows_of, stage_dfs)
    expected_ids = Counter([*range(120), 202, 9003, 9004, 9005, 9005, None])
    assert Counter(
        row["doc_id"] for row in language_filtered
    ) == expected_ids + Counter([200, 201, 9004, 9004])
    assert Counter(row["doc_id"] for row in deduplicated) == expected_ids
    (changed_row,) = [row for row in redacted if row not in deduplicated]
    assert len(redacted) == len(deduplicated) and changed_row["n_chars"] == len(
        changed_row["text"]
    )
    assert changed_row["text"] == pii_row[1].replace("tb@example.org", "[EMAIL]")
    assert all(row in redacted for row in mixed)
    assert Counter(row["doc_id"] for row in mixed)[202] == 3
    assert Counter(
        np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()
    ) == Counter(
        token
        for row in mixed
        for token in tokenize(row["text"], corpus_pipeline.END_ID)
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(spark, name):
    input_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()).withColumn(
            "n_chars", F.lit(None).cast("long")
        )
    )
    output_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, "")
    assert output_df.dtypes == input_df.dtypes
    output_rows, input_rows = (
        df.drop("text", "n_chars").collect() for df in (output_df, input_df)
    )
    assert output_rows and all(row in input_rows for row in output_rows)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


def test_language_accuracy_on_held_out_sample_documents(spark, small_dir):
    predictions = index_by_key(jobs.language_predictions(spark, small_dir), "doc_id")
    expected = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in expected if is_held_out(doc_id)}
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == expected[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )


def test_quality_accuracy_on_held_out_sample_documents(spark, small_dir):
    predictions = index_by_key(jobs.quality_grades(spark, small_dir), "doc_id")
    labels = [
        label
        for label in read_table_rows(small_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    is_correct = [
        predictions[label["doc_id"]]["keep"] == (label["quality"] > label["toxic"])
        for label in labels
    ]
    assert np.mean(is_correct) >= 0.93


def test_mixing_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, executed_plans):
    plans = executed_plans(lambda: jobs.source_mix(spark, tiny_dir))
    assert "regexp_extract_all" in plans and not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_jobs_run_from_the_command_line(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    options = ["--packing", '{"capacity": 128}', "--save-result", f"{tmp_path}/pieces"]
    assert cli.main(["packed_pieces", tiny_dir, *options], jobs.JOBS) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/pieces")
        .selectExpr("max(offset + length)")
        .first()[0]
        == 128
    )
