"""Exact-size samples and splits that are independent of input order and partitioning.

Each row gets a 64-bit hash of its id, the seed and a salt specific to the sample. The rows with the lowest
hashes are selected. The hash threshold is found from histograms that narrow the range 4,096-fold per pass,
so the rows themselves are never sorted or shuffled. Ids must be unique, and since the input is scanned
several times it should be a stored or staged table.
"""

import math
from collections.abc import Callable, Hashable
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import require_columns

SEED = 42
CUTOFF = date(2020, 11, 1)

# Each pass resolves up to 12 more leading bits of the hash threshold.
_BUCKET_SHIFTS = (52, 40, 28, 16, 4, 0)

Counts = dict[Hashable, int]


def sample_fraction(
    df: DataFrame,
    fraction: float = 0.01,
    seed: int = SEED,
    id_column: str = "flight_id",
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the rows, rounding the row count half to even."""
    return _sample_uniform(
        df,
        _sampling_hash(id_column, seed, "fraction"),
        lambda row_count: round(row_count * Fraction(str(fraction))),
    )


def sample_n(
    df: DataFrame, n: int = 10_000, seed: int = SEED, id_column: str = "flight_id"
) -> DataFrame:
    """Return a uniform sample of ``n`` rows, or all rows if there are fewer."""
    return _sample_uniform(
        df,
        _sampling_hash(id_column, seed, "fixed size"),
        lambda row_count: min(n, row_count),
    )


def stratified_sample_condition(
    df: DataFrame,
    fraction: float,
    salt: str,
    seed: int = SEED,
    id_column: str = "flight_id",
) -> Column:
    """Return a filter condition that selects ``fraction`` of the rows, rounded up, stratified by label."""

    def allocate_samples(stratum_sizes: Counts) -> Counts:
        total = sum(stratum_sizes.values())
        sample_size = math.ceil(total * Fraction(str(fraction)))
        delayed_count = math.floor(
            Fraction(sample_size * stratum_sizes.get(True, 0), total) + Fraction(1, 2)
        )
        return {True: delayed_count, False: sample_size - delayed_count}

    require_columns(df, [LABEL_COLUMN], "the flights")
    return _build_sample_condition(
        df,
        _sampling_hash(id_column, seed, salt),
        F.col(LABEL_COLUMN) == 1,
        allocate_samples,
    )


def stratified_split(
    df: DataFrame, test_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column with a random train/test assignment, stratified by label."""
    is_test = stratified_sample_condition(df, test_size, "test set", seed)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def time_split(df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Add a ``split`` column: train before the cutoff, test on or after it, and null if the date is null."""
    flight_date = F.col("flight_date")
    return df.withColumn(
        "split",
        F.when(flight_date < cutoff, "train").when(flight_date >= cutoff, "test"),
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split") == split)


def _sampling_hash(id_column: str, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), id_column)


def _sample_uniform(
    df: DataFrame, row_hash: Column, get_sample_size: Callable[[int], int]
) -> DataFrame:
    """Sample uniformly by treating all rows with a non-null hash as a single stratum."""
    return df.where(
        _build_sample_condition(
            df,
            row_hash,
            row_hash.isNotNull(),
            lambda sizes: {True: get_sample_size(sizes[True])},
        )
    )


def _build_sample_condition(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    allocate_samples: Callable[[Counts], Counts],
) -> Column:
    """Build a filter for each stratum's lowest hashes; ``allocate_samples`` maps stratum sizes to sample sizes."""
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("ticket"))
    remaining: Counts | None = None
    thresholds: Counts = {}
    for shift in _BUCKET_SHIFTS:
        bucket = F.shiftright("ticket", shift)
        histograms = _collect_histograms(hashes_df, bucket)
        if remaining is None:
            stratum_sizes = {
                key: sum(count for _, count in buckets)
                for key, buckets in histograms.items()
            }
            remaining = allocate_samples(stratum_sizes) if stratum_sizes else {}
        boundary_filters = []
        for key in [key for key, count in remaining.items() if count]:
            boundary, remaining[key] = _find_boundary_bucket(
                histograms[key], remaining[key]
            )
            thresholds[key] = ((boundary + 1) << shift) - 1
            if remaining[key]:
                boundary_filters.append(
                    (F.col("stratum") == key) & (bucket == boundary)
                )
        if not boundary_filters:
            break
        hashes_df = hashes_df.where(reduce(or_, boundary_filters))
    return reduce(
        or_,
        (
            (stratum == key) & (row_hash <= threshold)
            for key, threshold in thresholds.items()
        ),
        F.lit(False),
    )


def _collect_histograms(
    hashes_df: DataFrame, bucket: Column
) -> dict[Hashable, list[tuple[int, int]]]:
    """Collect sorted ``(bucket, count)`` pairs for each stratum, at most 4,096 per stratum."""
    histograms: dict[Hashable, list[tuple[int, int]]] = {}
    for stratum, bucket_id, count in (
        hashes_df.groupBy("stratum", bucket).count().collect()
    ):
        histograms.setdefault(stratum, []).append((bucket_id, count))
    return {stratum: sorted(buckets) for stratum, buckets in histograms.items()}


def _find_boundary_bucket(
    buckets: list[tuple[int, int]], remaining: int
) -> tuple[int, int]:
    """Return the bucket containing the hash threshold and how many of its rows to select (0 means all)."""
    for bucket_id, count in buckets:
        if remaining <= count:
            return bucket_id, remaining % count
        remaining -= count
    raise ValueError("Cannot draw more rows than there are")
