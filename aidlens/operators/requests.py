"""Request validation and response formatting for the scoring service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.domain import MODEL_VARIABLES
from aidlens.functions.documents import field, parse_json_object
from aidlens.functions.expressions import (
    first_match,
    join_sorted,
    evaluate_once,
    make_struct,
)
from aidlens.functions.text import parse_decimal
from aidlens.operators.scoring import FrozenModel

PREDICT, EXPLAIN = MODEL_PATHS = ("/predict", "/explain")

# Inclusive (min, max) range for each request field.
BOUNDS = {
    "nem": (100, 700),
    "quintil_se4": (1, 5),
    "cod_depe": (1, 6),
    "edad": (10, 130),
    "genero": (1, 2),
    "nacionalidad": (0, 2),
}
FRACTIONAL_FIELDS = ("nem",)

DISCLAIMER = (
    "An indication based on past years; it is not an official decision on any benefit."
)
EXPLANATION_NOTE = "Contributions show how the model reached its estimate; they are neither causes nor award rules."


def validate_requests(
    requests: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct request with `reason` (null if accepted), `bad_fields` and the six parsed inputs.

    A body must contain exactly the six model variables. Extra fields cause rejection even when null, so that
    personal identifiers cannot be submitted. Bodies are parsed before deduplication to keep them out of the shuffle.
    """
    return _parse_and_validate(requests, passthrough_columns).distinct()


def respond(
    requests: DataFrame, model: FrozenModel, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `validate_requests`, with predictions instead of inputs; split with `format_responses` and `rejected`."""
    return (
        model.score(_parse_and_validate(requests, passthrough_columns))
        .drop(*MODEL_VARIABLES)
        .distinct()
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "bad_fields")


def rejected(
    validated: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rejected requests with their rejection reason, omitting the input values."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "request_id", *passthrough_columns, "reason", "bad_fields"
    )


def format_responses(
    responses: DataFrame, model: FrozenModel, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the response payload for each accepted request."""
    meets_threshold = F.col("predicted") == 1
    comparison_text = F.when(meets_threshold, "at or above").otherwise("below")
    return filter_accepted(responses).select(
        "request_id",
        *passthrough_columns,
        F.col("probability").alias("probabilidad"),
        F.round(100 * F.col("probability"), 2).alias("probabilidad_pct"),
        F.col("predicted").alias("clasificacion"),
        meets_threshold.alias("sobre_umbral"),
        F.lit(model.threshold).alias("threshold"),
        F.concat(
            F.lit("The estimate is "), comparison_text, F.lit(" the model's threshold.")
        ).alias("message"),
        F.lit(DISCLAIMER).alias("disclaimer"),
    )


def _parse_and_validate(
    requests: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    parsed_inputs = {
        name: parse_decimal(name, padded=False) for name in MODEL_VARIABLES
    }
    return (
        requests.withColumn("fields", evaluate_once(parse_json_object(F.col("body"))))
        .withColumns(
            {name: field(F.col("fields"), name.upper()) for name in MODEL_VARIABLES}
        )
        .withColumn("numbers", evaluate_once(make_struct(**parsed_inputs)))
        .withColumn(
            "bad_names", F.concat_ws(",", *map(_field_name_if_invalid, MODEL_VARIABLES))
        )
        .withColumn(
            "fault",
            evaluate_once(_first_validation_error(F.col("fields"), F.col("bad_names"))),
        )
        .select(
            "request_id",
            *passthrough_columns,
            "fault.reason",
            join_sorted("fault.names").alias("bad_fields"),
            "numbers.*",
        )
    )


def _field_name_if_invalid(name: str) -> Column:
    value = F.col(f"numbers.{name}")
    is_valid = value.between(*BOUNDS[name])
    if name not in FRACTIONAL_FIELDS:
        is_valid &= value == F.rint(value)
    return F.when(is_valid, None).otherwise(name.upper())


def _first_validation_error(fields: Column, invalid_names: Column) -> Column:
    """Return a parsed body's first validation error as a struct of `reason` and field `names`, or null if valid."""
    expected = F.lit([name.upper() for name in MODEL_VARIABLES])
    actual = F.map_keys(fields)
    errors = F.array(
        make_struct(reason="missing_field", names=F.array_except(expected, actual)),
        make_struct(reason="extra_field", names=F.array_except(actual, expected)),
        make_struct(
            reason="bad_value",
            names=F.array_intersect(expected, F.split(invalid_names, ",")),
        ),
    )
    # Fast path: most bodies are valid and can be accepted without comparing field names.
    is_valid = (invalid_names == "") & (F.size(fields) == len(MODEL_VARIABLES))
    return first_match(
        [
            (fields.isNull(), make_struct(reason="malformed", names=None)),
            (is_valid, None),
        ],
        F.get(F.filter(errors, lambda error: F.size(error.names) > 0), 0),
    )
