"""Monitoring statuses and the operating policy for each.

The status thresholds are operational heuristics, not statistical tests.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidlens.functions.expressions import first_match, make_struct

STABLE = "stable"
WATCH = "watch"
HIGH_DRIFT = "high_drift"
HIGH_DEGRADATION = "high_degradation"
UNKNOWN = "unknown"

MANUAL_REVIEW = "manual_review_required"


class _Policy(NamedTuple):
    decision: str
    severity: str
    allow_current_model: bool
    action: str


_POLICIES = {
    (STABLE,): _Policy(
        "continue", "normal", True, "Keep the model and go on with routine monitoring."
    ),
    (WATCH,): _Policy(
        "continue_with_monitoring",
        "warning",
        True,
        "Keep the model, watch it closely and look again at new data.",
    ),
    (HIGH_DRIFT, HIGH_DEGRADATION): _Policy(
        MANUAL_REVIEW,
        "critical",
        True,
        "Have the model examined before it is promoted, replaced or retrained.",
    ),
}
_FALLBACK_POLICY = _Policy(
    MANUAL_REVIEW,
    UNKNOWN,
    False,
    "Find out why there is no status before relying on the model.",
)


def classify_status(
    metric: Column, watch_threshold: float, high_threshold: float, high_status: str
) -> Column:
    """Map a drift or degradation metric to a status using the given thresholds."""
    return first_match(
        [
            (metric.isNull(), UNKNOWN),
            (metric < watch_threshold, STABLE),
            (metric < high_threshold, WATCH),
        ],
        high_status,
    )


def worst_status(drift_status: Column, performance_status: Column) -> Column:
    """Return the more severe of the two statuses, preferring the drift status on a tie."""

    def severity_rank(status: Column) -> Column:
        return first_match(
            [(status.isin(HIGH_DRIFT, HIGH_DEGRADATION), 2), (status == WATCH, 1)], 0
        )

    performance_is_worse = severity_rank(performance_status) > severity_rank(
        drift_status
    )
    return F.when(performance_is_worse, performance_status).otherwise(drift_status)


def policy_for_status(status: Column) -> Column:
    """Return the operating policy for a status as a struct. Automatic retraining and replacement are always off."""

    def to_struct(policy: _Policy) -> Column:
        return make_struct(
            **policy._asdict(),
            manual_review_required=policy.decision == MANUAL_REVIEW,
            automatic_retraining=False,
            automatic_model_replacement=False,
        )

    branches = [
        (status.isin(*statuses), to_struct(policy))
        for statuses, policy in _POLICIES.items()
    ]
    return first_match(branches, to_struct(_FALLBACK_POLICY))
