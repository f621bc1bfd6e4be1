"""Detect implausible ages and grades, and flag, drop or clip them for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.functions.expressions import first_match, flag, alias_columns

PLAUSIBLE_RANGES = {"nem": (300, 700), "edad": (15, 90)}
# Sentinel value that offices enter for a missing grade.
GRADE_SENTINEL = 100
HIGH_AGE_THRESHOLDS = (60, 80, 90, 100)
RULES = ("flag", "drop_train", "clip")


def audit_implausible_values(cases: DataFrame) -> DataFrame:
    """Return one row with counts of suspicious ages and grades, plus the minimum and maximum of both columns."""
    age, grade = F.col("edad"), F.col("nem")
    min_age = PLAUSIBLE_RANGES["edad"][0]
    min_grade = PLAUSIBLE_RANGES["nem"][0]
    conditions = {
        f"edad_under_{min_age}": age < min_age,
        **{
            f"edad_from_{threshold}": age >= threshold
            for threshold in HIGH_AGE_THRESHOLDS
        },
        "edad_implausible": _is_implausible("edad"),
        "nem_sentinel": grade == GRADE_SENTINEL,
        f"nem_under_{min_grade}": grade < min_grade,
        "nem_out_of_range": _is_implausible("nem"),
    }
    min_max = {
        "edad_min": F.min(age),
        "edad_max": F.max(age),
        "nem_min": F.min(grade),
        "nem_max": F.max(grade),
    }
    return cases.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        *alias_columns(min_max),
    )


def apply_rule(cases: DataFrame, rule: str = "flag") -> DataFrame:
    """Flag implausible values with 0/1 columns; 'drop_train' also drops those rows and 'clip' clips the values to range.

    Nulls are never flagged and stay null.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; choose one of {', '.join(RULES)}")
    flags = {
        f"{name}_implausible": flag(_is_implausible(name)) for name in PLAUSIBLE_RANGES
    }
    flagged = cases.withColumns(flags)
    if rule == "drop_train":
        return flagged.filter(F.greatest(*flags) == 0)
    if rule == "clip":
        return flagged.withColumns(
            {name: _clip_to_range(name) for name in PLAUSIBLE_RANGES}
        )
    return flagged


def _is_implausible(name: str) -> Column:
    return ~F.col(name).between(*PLAUSIBLE_RANGES[name])


def _clip_to_range(name: str) -> Column:
    value, (low, high) = F.col(name), PLAUSIBLE_RANGES[name]
    return first_match([(value < low, low), (value > high, high)], value)
