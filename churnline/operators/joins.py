"""Join helpers that handle skewed keys.

Spark's adaptive skew join does not apply when an input is aggregated in the same stage or when the
next step reuses the partitioning, and both are common in this pipeline.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.operators.skew import SALT_COLUMN, salt_skewed_keys

MAX_BROADCAST_KEYS_SETTING = "spark.churnline.broadcastKeys"

# Only ids and digests are broadcast under this limit, so a broadcast is at most about 100 MB.
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting skewed keys.

    `how` must be inner, left, left_semi or left_anti. `df` is scanned more than once, and `keys`
    must have the same types on both sides.
    """
    df, lookup_df, keys = salt_skewed_keys(df, lookup_df, keys, row_id)
    return df.join(lookup_df, keys, how).drop(SALT_COLUMN)


class KeySet:
    """Distinct keys for membership checks, using a broadcast join if small, else a salted join."""

    def __init__(self, keys: DataFrame, uses_at_once: int = 1):
        """`keys` must have one column. It is counted here and rescanned on each use.

        Each job builds its own broadcast, so `uses_at_once` concurrent jobs share the limit.
        """
        self._keys = keys
        self._few = can_broadcast(keys, keys.count() * uses_at_once)

    def present(self, df: DataFrame, column: str, row_id: str) -> DataFrame:
        """Return rows whose `column` is in the set."""
        return self._join(df, self._keys.toDF(column), "left_semi", row_id).select(
            df.columns
        )

    def absent(self, df: DataFrame, column: str, row_id: str) -> DataFrame:
        """Return rows whose `column` is null or not in the set."""
        return self._join(df, self._keys.toDF(column), "left_anti", row_id).select(
            df.columns
        )

    def mark(
        self, df: DataFrame, column: str, row_id: str, flag_column: str
    ) -> DataFrame:
        """Add `flag_column`, which is true where `column` is in the set and null otherwise."""
        keys = self._keys.toDF(column).withColumn(flag_column, F.lit(True))
        return self._join(df, keys, "left", row_id)

    def _join(self, df: DataFrame, keys: DataFrame, how: str, row_id: str) -> DataFrame:
        join_columns = keys.columns[:1]
        if self._few:
            return df.join(F.broadcast(keys), join_columns, how)
        return lookup_join(df, force_sort_merge_join(keys), join_columns, how, row_id)


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Filter a large table to a small batch's keys with a broadcast semi join, avoiding a shuffle.

    Returns the table unchanged if the batch has too many rows to broadcast.
    """
    if not can_broadcast(batch_df, batch_size):
        return existing_df
    return existing_df.join(F.broadcast(batch_df.select(key)), key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepare_build_side(build_df: DataFrame) -> DataFrame:
    """Hint that stored fixed-width rows should be the build side of a join with much wider rows.

    Counts `build_df` and broadcasts it if it is small enough. Otherwise uses a shuffle hash join,
    which avoids sorting the wide side.
    """
    use_broadcast = can_broadcast(build_df, build_df.count())
    return build_df.hint("broadcast" if use_broadcast else "shuffle_hash")


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join with `df`, regardless of Spark's size estimate.

    The estimate is based on compressed file size, so millions of ids can appear to be a few MB.
    """
    return df.hint("merge")


def can_broadcast(keys: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` fixed-width rows fit within the session's broadcast limit."""
    limit = keys.sparkSession.conf.get(
        MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
    )
    return row_count <= int(limit)
