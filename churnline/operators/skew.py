"""Detect skewed groups that are too large for one task and split them into buckets by salting.

Sampling only affects how the work is partitioned. Every row is processed, and results never depend
on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_ROWS_SETTING = "spark.churnline.pieceRows"
DEFAULT_BUCKET_ROWS = 100_000
MIN_BUCKET_ROWS = 10_000
BUCKETS_PER_CORE = 4

# Past this limit, bucket size grows instead of bucket count, bounding collects and broadcasts.
MAX_BUCKETS = 20_000
SAMPLES_PER_BUCKET = 8
MAX_SAMPLE_ROWS = 2 * MAX_BUCKETS * SAMPLES_PER_BUCKET

SALT_COLUMN = "_piece"


def get_target_bucket_rows(spark: SparkSession) -> int:
    """Return the configured target number of rows per task."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))


def compute_bucket_size(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per bucket, going below the target if that keeps all cores busy."""
    balanced_size = total_rows // (
        BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(get_target_bucket_rows(spark), max(balanced_size, MIN_BUCKET_ROWS))


def compact_partitions(
    df: DataFrame, row_count: int, scanned: int | None = None
) -> DataFrame:
    """Compact a cached DataFrame of `row_count` rows so that a small batch writes few files.

    If `df` is a small fraction of the `scanned` rows, repartition instead of coalescing so that
    the upstream filter keeps its parallelism.
    """
    target_rows = get_target_bucket_rows(df.sparkSession)
    num_partitions = max(1, math.ceil(row_count / target_rows))
    is_selective = (scanned or row_count) > 2 * num_partitions * target_rows
    return (
        df.repartition(num_partitions) if is_selective else df.coalesce(num_partitions)
    )


@dataclass(frozen=True)
class BucketSample:
    """A sample in which `per_piece` rows represent one bucket of the input."""

    rows: DataFrame
    per_piece: int


def sample_buckets(df: DataFrame, min_pieces: int = 1) -> BucketSample | None:
    """Return a sample of bounded size, or None if `df` fits in a single bucket."""
    total_rows = df.count()
    target_size = min(
        compute_bucket_size(df.sparkSession, total_rows), total_rows // min_pieces
    )
    bucket_size = max(target_size, math.ceil(total_rows / MAX_BUCKETS), 1)
    if total_rows <= bucket_size:
        return None
    samples_per_bucket = min(SAMPLES_PER_BUCKET, bucket_size)
    return BucketSample(
        df.sample(samples_per_bucket / bucket_size, seed=0), samples_per_bucket
    )


def group_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe 64-bit hash of the grouping keys."""
    return F.xxhash64(F.lit(0), *keys)


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map `group_hash` to the estimated bucket count for each group that needs more than one."""
    sample = sample_buckets(df)
    if sample is None:
        return {}
    counts_df = sample.rows.groupBy(group_hash(keys)).count()
    skewed_groups = counts_df.filter(F.col("count") > sample.per_piece).collect()
    # `lookup_by_group_hash` scans its entries linearly, so put the largest groups first.
    largest_first = sorted(skewed_groups, key=itemgetter("count"), reverse=True)
    return {
        key_hash: math.ceil(count / sample.per_piece)
        for key_hash, count in largest_first
    }


def lookup_by_group_hash(
    mapping: Mapping[int, int], keys: Sequence[str], otherwise: int
) -> Column:
    """Look up each row's `group_hash` in `mapping`, defaulting to `otherwise`.

    Unmatched rows cost only a single set lookup.
    """
    hashes_csv = F.lit(",".join(map(str, mapping)))
    values_csv = F.lit(",".join(map(str, mapping.values())))
    lookup = F.map_from_arrays(
        F.split(hashes_csv, ",").cast("array<bigint>"),
        F.split(values_csv, ",").cast("array<int>"),
    )
    key_hash = group_hash(keys)
    return F.when(key_hash.isin(list(mapping)), lookup[key_hash]).otherwise(otherwise)


def salt_skewed_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed keys of `df` by `row_id` and replicate matching `other_df` rows per salt.

    Returns both DataFrames and the join keys to use.
    """
    skewed_groups = find_skewed_groups(df, keys)
    if not skewed_groups:
        return df, other_df, list(keys)
    num_buckets = lookup_by_group_hash(skewed_groups, keys, otherwise=1)
    salted_df = df.withColumn(SALT_COLUMN, F.pmod(F.hash(row_id), num_buckets))
    replicated_df = other_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df, replicated_df, [*keys, SALT_COLUMN]
