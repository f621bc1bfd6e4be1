"""Tests that streams match batch results regardless of micro-batching, late data, duplicates or restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from aidlens.domain import MODEL_VARIABLES
from aidlens.errors import DataContractError, LayerIntegrityError
from aidlens.operators.admission import LIMITS
from aidlens.sources.outputs import OutputFolder
from aidlens.streaming import intake, intake_sql, traffic
from tests.support import (
    assert_same_rows,
    run_sql,
    list_data_files,
    read_table_rows,
    write_table,
)


def make_sql_reference(query):
    return lambda data_dir: run_sql(data_dir, query)


# Output tables that consumers can read directly, without going through the job.
CURRENT_TABLES = {
    intake.stream_allocation_upsert: ["person_benefits"],
    traffic.stream_request_admission: ["refusals"],
}


def job_name(job):
    return job.__name__


@pytest.fixture
def live_dir(awkward_dir, tmp_path):
    """Create a data directory with the static tables, to which tests add the streaming input."""
    for name in ("benefit_catalog", "forest_nodes", "labelled_cases"):
        write_table(tmp_path / "live", name, read_table_rows(awkward_dir, name))
    return str(tmp_path / "live")


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, awkward_dir, live_dir, tmp_path, monkeypatch
):
    rows = read_table_rows(awkward_dir, "allocations")
    out = f"{tmp_path}/out"
    replace_folders = OutputFolder.replace_folders

    def write_partial_and_fail(folder, name, new_df, *args):
        replace_folders(folder, name, new_df.limit(1), *args)
        raise InterruptedError

    intake.stream_allocation_upsert(
        spark, write_table(live_dir, "allocations", rows[::2]), out, key_buckets=1
    )
    write_table(live_dir, "allocations", rows[1::2], 1)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(OutputFolder, "replace_folders", write_partial_and_fail)
        intake.stream_allocation_upsert(spark, live_dir, out, key_buckets=1)
    recovered_df = intake.stream_allocation_upsert(spark, live_dir, out, key_buckets=1)
    assert_same_rows(recovered_df, run_sql(awkward_dir, intake_sql.PERSON_BENEFITS))


def test_upsert_rewrites_only_affected_buckets(spark, awkward_dir, live_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "allocations")
    out = tmp_path / "out"
    intake.stream_allocation_upsert(
        spark, write_table(live_dir, "allocations", rows), str(out)
    )
    files_before = list_data_files(out / "person_benefits")
    write_table(
        live_dir,
        "allocations",
        [{**rows[0], "anio": 2024, "mrun": "new", "beneficio_beca_fscu": "FSCU"}],
        1,
    )
    intake.stream_allocation_upsert(spark, live_dir, str(out))
    assert (
        len(
            {
                file.parent
                for file in files_before ^ list_data_files(out / "person_benefits")
            }
        )
        == 1
    )
    with pytest.raises(LayerIntegrityError, match="key_buckets"):
        intake.stream_allocation_upsert(spark, live_dir, str(out), key_buckets=3)


@pytest.mark.parametrize(
    "job", [traffic.stream_score_requests, traffic.stream_request_drift], ids=job_name
)
def test_outputs_exclude_model_inputs_and_client_identifiers(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    for table_dir in set(tmp_path.iterdir()) - {tmp_path / "progress"}:
        columns = set(spark.read.parquet(str(table_dir)).columns)
        assert not columns & {
            *MODEL_VARIABLES,
            "body",
            "client_id",
            "client_host",
            "forwarded_for",
        }
        assert not {"request_id", "value"} <= columns


def test_missing_source_table_raises_contract_error(spark, tmp_path):
    with pytest.raises(DataContractError, match="service_logs"):
        traffic.stream_log_windows(spark, str(tmp_path))


def test_allocations_with_missing_keys_are_quarantined(spark, awkward_dir, tmp_path):
    intake.stream_allocation_upsert(spark, awkward_dir, str(tmp_path))
    missing_key_rows = [
        row
        for row in read_table_rows(awkward_dir, "allocations")
        if not (row["mrun"] or "").strip()
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(missing_key_rows)


def test_batch_read_of_person_benefits_filters_by_year(spark, awkward_dir, tmp_path):
    intake.stream_allocation_upsert(
        spark, awkward_dir, str(tmp_path), files_per_batch=1
    )
    expected = [
        row
        for row in run_sql(awkward_dir, intake_sql.PERSON_BENEFITS)
        if row["anio"] == 2024
    ]
    assert_same_rows(
        intake.read_person_benefits(spark, str(tmp_path), years=[2024, 1999]), expected
    )
