"""Deterministic sampling and train/validation splits.

Selection is based on a seeded hash of the case ID, so results are reproducible regardless of row order,
file layout or task retries.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aidlens.domain import OUTCOME, SEED
from aidlens.functions.expressions import first_match
from aidlens.sources.workspace import collect_bounded

TRAIN, VALIDATION = "train", "validation"
VALIDATION_SHARE = 0.2
# Per outcome, the validation set may deviate from its target by half a case or this fraction, whichever is larger.
SHARE_TOLERANCE = 0.0005

_HASH_BITS = 60
_BITS_PER_PASS = 12


def sampling_hash(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudo-random integer in [0, 2^60) for each case; different salts give independent values."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), id_column), 64 - _HASH_BITS
    )


def uniform(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform pseudo-random number between 0 and 1 for each case."""
    return sampling_hash(id_column, salt, seed) / float(1 << _HASH_BITS)


def sample_cases(cases: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample without replacement by taking the `size` cases with the lowest hashes, or all if there are fewer.

    A pre-filter keeps about twice that many cases in total, as each task would otherwise send its own lowest
    `size` rows to the final task. The probability that too few remain is below 1e-21.
    """
    share = (2 * size + 100) / max(cases.count(), 1)
    candidates = cases.filter(uniform("case_id", "sample", seed) <= share)
    return candidates.orderBy(
        sampling_hash("case_id", "sample", seed), "case_id"
    ).limit(size)


def with_split(
    cases: DataFrame,
    id_column: str = "case_id",
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name`, stratified by outcome: the `share` of cases with the lowest hashes goes to validation.

    The cutoff comes from a histogram of hash prefixes, which avoids sorting the cases. If no bucket boundary is
    within tolerance, which only happens on small datasets, another pass subdivides the bucket by its next bits.
    """
    case_hash = sampling_hash(id_column, "split", seed)
    outcome = F.col(OUTCOME)
    shift = _HASH_BITS - _BITS_PER_PASS
    histogram = _hash_prefix_histogram(cases, case_hash, shift)

    def find_cutoff(label: int) -> int:
        buckets = [bucket for bucket in histogram if bucket[OUTCOME] == label]
        n_cases = sum(bucket.n for bucket in buckets)
        tolerance = max(0.5, SHARE_TOLERANCE * n_cases)
        return _find_hash_cutoff(
            cases.filter(outcome == label),
            case_hash,
            buckets,
            shift,
            share * n_cases,
            tolerance,
        )

    cutoff = first_match((outcome == label, find_cutoff(label)) for label in (0, 1))
    return cases.withColumn(
        "split_name", F.when(case_hash < cutoff, VALIDATION).otherwise(TRAIN)
    )


def train_validation_split(
    cases: DataFrame, id_column: str = "case_id"
) -> tuple[DataFrame, DataFrame]:
    """Return the train and validation sets assigned by `with_split`."""
    split_df = with_split(cases, id_column)
    train, validation = (
        split_df.filter(F.col("split_name") == name).drop("split_name")
        for name in (TRAIN, VALIDATION)
    )
    return train, validation


def _hash_prefix_histogram(
    cases: DataFrame, case_hash: Column, shift: int
) -> list[Row]:
    """Collect the case count `n` per outcome and hash `prefix` (`case_hash >> shift`), in ascending order."""
    buckets = cases.groupBy(
        OUTCOME, F.shiftright(case_hash, shift).alias("prefix")
    ).agg(F.count("*").alias("n"))
    return sorted(collect_bounded(buckets, 2 << _BITS_PER_PASS, "histogram bars"))


def _find_hash_cutoff(
    cases: DataFrame,
    case_hash: Column,
    buckets: list[Row],
    shift: int,
    target_count: float,
    tolerance: float,
) -> int:
    """Find the hash with `target_count` cases below it, within `tolerance`; `buckets` is their prefix histogram."""
    cutoff = 0
    for bucket in buckets:
        cutoff = bucket.prefix << shift
        if target_count <= min(tolerance, bucket.n / 2):
            break
        if bucket.n > target_count + tolerance and shift:
            bucket_cases = cases.filter(F.shiftright(case_hash, shift) == bucket.prefix)
            next_shift = shift - _BITS_PER_PASS
            return _find_hash_cutoff(
                bucket_cases,
                case_hash,
                _hash_prefix_histogram(bucket_cases, case_hash, next_shift),
                next_shift,
                target_count,
                tolerance,
            )
        target_count -= bucket.n
        cutoff = (bucket.prefix + 1) << shift
    return cutoff
