"""Register frozen models by version so that downstream jobs can verify the model they load.

A registry is a directory with one subdirectory per version. Any scoring job accepts that subdirectory as `model_dir`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import (
    DEVELOPMENT_YEAR,
    FROZEN_THRESHOLD,
    HOLDOUT_YEAR,
    MODEL_VARIABLES,
    OUTCOME,
)
from aidlens.errors import LeakageError, ModelIntegrityError, ModelNotFoundError
from aidlens.functions.expressions import LIST_SEPARATOR
from aidlens.operators.forest import max_depth
from aidlens.operators.lineage import fingerprint
from aidlens.operators.scoring import (
    METADATA_FILE,
    MODEL_TYPE,
    NODES_TABLE,
    FrozenModel,
    model_digest,
)
from aidlens.sources.filesystem import exists
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import (
    conform_to_schema,
    create_literal_df,
    filter_by_years,
    read_raw_table,
    read_table,
)

__all__ = ["frozen_model_register"]

_RECORD_SCHEMA = """
    model_version string, model_type string, status string, training_year int, holdout_year int, threshold double,
    features string, n_trees int, max_depth int, training_rows bigint, training_positive_rate double,
    training_fingerprint string, model_sha256 string"""


def frozen_model_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_version: str = "rf-2024-v1.0.0",
    training_year: int = DEVELOPMENT_YEAR,
    holdout_year: int = HOLDOUT_YEAR,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Register a frozen model version in the registry at `output_dir` and return its stored metadata.

    The model is loaded from `model_dir` (e.g. the output of a freeze job), defaulting to `data_dir`. The metadata
    records its type, years, training data and hash. Registration is idempotent; reusing a registered version with
    different trees, years or threshold raises `ModelIntegrityError`.
    """
    if holdout_year <= training_year:
        raise LeakageError(
            f"the held-out year {holdout_year} must be later than the training year {training_year}"
        )
    registry = OutputFolder(spark, output_dir, "frozen_model_register")
    out = OutputFolder(spark, _version_dir(registry.root, model_version))
    model = FrozenModel.load(spark, model_dir or data_dir)
    nodes_df = read_table(spark, model_dir or data_dir, NODES_TABLE)
    if model.metadata.get("training_year", training_year) != training_year:
        raise ModelIntegrityError(
            f"the model was trained on {model.metadata['training_year']}, not {training_year}"
        )
    identity_fields = {
        "training_year": training_year,
        "holdout_year": holdout_year,
        "threshold": threshold,
        "model_sha256": model_digest(nodes_df),
    }
    # Write the metadata last so that a version only counts as registered once its trees are stored.
    if not out.has(METADATA_FILE):
        out.write_table(f"{NODES_TABLE}.parquet", nodes_df)
        cases_df = filter_by_years(
            read_raw_table(spark, data_dir, "labelled_cases"), [training_year]
        )
        n_cases, positive_rate, digest = cases_df.agg(
            F.count("*"), F.avg(OUTCOME), fingerprint(cases_df.columns)
        ).first()
        descriptive_fields = {
            "model_version": model_version,
            "model_type": MODEL_TYPE,
            "status": "frozen",
            "variables": [name.upper() for name in MODEL_VARIABLES],
            "n_trees": len(model.forest.roots),
            "max_depth": max_depth(model.forest),
            "training_rows": n_cases,
            "training_positive_rate": positive_rate,
            "training_fingerprint": digest if n_cases else None,
        }
        out.write_document(
            METADATA_FILE, {**model.metadata, **descriptive_fields, **identity_fields}
        )

    stored_metadata = load_version(spark, registry.root, model_version).metadata
    if mismatched_fields := [
        name
        for name, value in identity_fields.items()
        if stored_metadata[name] != value
    ]:
        raise ModelIntegrityError(
            f"{model_version} is registered with another {', '.join(mismatched_fields)}"
        )
    scalar_fields = {
        name: value
        for name, value in stored_metadata.items()
        if not isinstance(value, list | dict)
    }
    return conform_to_schema(
        create_literal_df(
            spark,
            [
                {
                    **scalar_fields,
                    "features": LIST_SEPARATOR.join(stored_metadata["variables"]),
                }
            ],
        ),
        _RECORD_SCHEMA,
    )


def load_version(
    spark: SparkSession, registry_dir: str, model_version: str
) -> FrozenModel:
    """Load a registered model, raising if it is missing or does not match its registered hash."""
    version_dir = _version_dir(registry_dir, model_version)
    if not exists(spark, f"{version_dir}/{METADATA_FILE}"):
        raise ModelNotFoundError(f"{model_version} is not registered in {registry_dir}")
    model = FrozenModel.load(spark, version_dir)
    if "model_sha256" not in model.metadata:
        raise ModelIntegrityError(f"the record of {model_version} has no hash")
    return model


def _version_dir(registry_dir: str, model_version: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._+-]*", model_version):
        raise ValueError(
            f"a version consists of letters, digits and ._+-, unlike {model_version!r}"
        )
    return f"{registry_dir}/{model_version}"
