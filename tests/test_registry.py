"""Tests for registering frozen models and loading them by version."""

import re

import pytest

from aidlens.errors import LeakageError, ModelIntegrityError, ModelNotFoundError
from aidlens.plans import audits, registry, scoring
from tests.support import rows_of, write_table

COLUMNS = (
    "tree_no",
    "node_no",
    "left_no",
    "right_no",
    "feature",
    "threshold",
    "missing_left",
    "cover",
    "p1",
)
LEAF = (-1, -1, "", 0.0, False, 1.0, 0.5)
NODES = [
    dict(zip(COLUMNS, node))
    for node in [
        (0, 0, 1, 2, "NEM", 500.0, True, 3.0, 0.5),
        (0, 2, 3, 4, "EDAD", 20.0, True, 2.0, 0.5),
        *[(0, node_no, *LEAF) for node_no in (1, 3, 4)],
        (7, 5, *LEAF),
    ]
]
CHANGED_NODES = [*NODES[:-1], {**NODES[-1], "p1": 0.5000000000000001}]


def write_data_dir(data_dir, nodes, year_label_pairs=()):
    write_table(
        data_dir,
        "labelled_cases",
        [{"anio": year, "obtuvo_beneficio": label} for year, label in year_label_pairs],
    )
    return write_table(data_dir, "forest_nodes", nodes)


def test_registry_record_describes_model_and_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "one", NODES, [(2024, 1), (2024, 0), (2024, 0), (2024, 0), (2025, 1)]
    )
    (record,) = rows_of(registry.frozen_model_register(spark, data_dir))
    training_year_audit = (
        audits.layer_fingerprints(spark, data_dir, tables=["labelled_cases"])
        .filter("anio = 2024")
        .first()
    )
    features = "NEM|QUINTIL_SE4|COD_DEPE|EDAD|GENERO|NACIONALIDAD"
    assert list(record.values())[:-1] == [
        *("rf-2024-v1.0.0", "random_forest", "frozen", 2024, 2025, 0.42, features),
        *(2, 2, 4, 0.25, training_year_audit.fingerprint),
    ]
    assert re.fullmatch("[0-9a-f]{64}", record["model_sha256"])
    empty_training_stats = {
        "training_rows": 0,
        "training_positive_rate": None,
        "training_fingerprint": None,
    }
    reordered_df = registry.frozen_model_register(
        spark, write_data_dir(tmp_path / "other", NODES[::-1])
    )
    assert rows_of(reordered_df) == [record | empty_training_stats]


def test_registered_version_is_immutable(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "one", NODES, [(2024, 1)])
    models_dir = f"{tmp_path}/models"
    first, second = (
        rows_of(
            registry.frozen_model_register(
                spark, data_dir, models_dir, model_version="v1"
            )
        )
        for _ in "12"
    )
    assert (
        first == second
        and registry.load_version(spark, models_dir, "v1").version == "v1"
    )
    with pytest.raises(ModelIntegrityError, match="model_sha256"):
        registry.frozen_model_register(
            spark,
            write_data_dir(tmp_path / "other", CHANGED_NODES),
            models_dir,
            model_version="v1",
        )
    with pytest.raises(LeakageError):
        registry.frozen_model_register(
            spark, data_dir, models_dir, model_version="v2", holdout_year=2024
        )
    with pytest.raises(ModelNotFoundError):
        registry.load_version(spark, models_dir, "v2")

    write_table(tmp_path / "models/v1", "forest_nodes", [{**NODES[-1], "tree_no": 8}])
    with pytest.raises(ModelIntegrityError):
        registry.load_version(spark, models_dir, "v1")
    with pytest.raises(ModelIntegrityError):
        scoring.score_cohort(spark, data_dir, model_dir=f"{models_dir}/v1")
