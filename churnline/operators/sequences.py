"""Skew-resistant ordered windows that spread large groups across multiple tasks.

A skewed group is range-partitioned into slices by its sort order. The window runs within each
slice, and a small table of partial aggregates supplies the results from preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from churnline.operators.skew import MAX_SAMPLE_ROWS, group_hash, sample_buckets

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1
_SLICES_PER_TASK = 3
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` with mergeable partial results, which are null for empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def product_aggregate(value: Column) -> MergeableAggregate:
    """Build a product aggregate that returns 1 for empty input."""
    return MergeableAggregate(
        value, F.product, lambda a, b: F.coalesce(a * b, a, b, F.lit(1))
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a max aggregate that returns null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


class OrderedGroups:
    """Window operations partitioned by `keys` and sorted by ascending `order`.

    `order` must be unique within each group. Without keys, all rows form one group. `df` is scanned
    to choose slice boundaries, so it should be stored or materialized. Methods accept `df` or any
    DataFrame derived from it, and may leave underscore-prefixed helper columns. Chained calls need
    only one shuffle.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._slice = self._choose_slices(df)

    def preceding(self, df: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the preceding rows of the same group."""
        partition_columns = (
            self._keys if self._slice is None else [*self._keys, _SLICE_COLUMN]
        )
        window = _preceding_rows_window(partition_columns, self._order)
        local_aggs = {
            name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
        }
        if self._slice is None:
            merged_aggs = {
                name: aggs[name].combine(F.col(name), F.lit(None)) for name in aggs
            }
            return df.withColumns(local_aggs).withColumns(merged_aggs)

        if _SLICE_COLUMN not in df.columns:
            df = df.withColumn(_SLICE_COLUMN, self._slice)
        # Safe to broadcast: there is one row per slice, and `sample_buckets` caps the slice count.
        prefix_aggs_df = F.broadcast(self._carried(df, partition_columns, aggs))
        merged_aggs = {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in aggs.items()
        }
        return (
            df.withColumns(local_aggs)
            .join(
                prefix_aggs_df, F.struct(*partition_columns) == F.col("_into"), "left"
            )
            .withColumns(merged_aggs)
            .drop("_into", "_carried")
        )

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous`, a struct with the prior row's `columns`; null for a group's first row."""
        return self.preceding(
            df, previous=max_aggregate(F.struct(*self._order, *columns))
        )

    def with_rank(self, df: DataFrame, rank_column: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        return self.preceding(df, **{rank_column: total(F.lit(1))})

    def _carried(
        self,
        df: DataFrame,
        partition_columns: list[str],
        aggs: dict[str, MergeableAggregate],
    ) -> DataFrame:
        """For each slice, compute the aggregates over all preceding slices of its group."""
        slice_aggs_df = (
            df.filter(F.col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*partition_columns)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        window = _preceding_rows_window(self._keys, [_SLICE_COLUMN])
        prefix_aggs = [
            agg.aggregate(F.col(name)).over(window).alias(name)
            for name, agg in aggs.items()
        ]
        return slice_aggs_df.select(
            F.struct(*partition_columns).alias("_into"),
            F.struct(*prefix_aggs).alias("_carried"),
        )

    def _choose_slices(self, df: DataFrame) -> Column | None:
        """Return an expression for each row's slice id, or None if no group needs splitting."""
        # Slices are hash-partitioned, so a single group needs several per task to use every task.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = sample_buckets(
            df, min_pieces=1 if self._keys else _SLICES_PER_TASK * num_partitions
        )
        if sample is None:
            return None
        key_hash = group_hash(self._keys)
        sort_key = F.struct(key_hash.alias("_group"), *self._order)
        sort_keys_df = sample.rows.select(sort_key.alias("point"))
        # Serialize sort keys as JSON so that only Spark's ordering rules apply, for any data type.
        sort_key_json = F.to_json("point", _LOSSLESS_JSON_OPTIONS)
        sampled_rows = (
            sort_keys_df.orderBy("point")
            .select("point._group", sort_key_json)
            .take(MAX_SAMPLE_ROWS)
        )
        bounds_by_group = {
            hash_value: [key_json for _, key_json in group_rows][
                sample.per_piece :: sample.per_piece
            ]
            for hash_value, group_rows in groupby(sampled_rows, itemgetter(0))
        }
        skewed_hashes = [
            hash_value for hash_value, bounds in bounds_by_group.items() if bounds
        ]
        if not skewed_hashes:
            return None
        bounds = [
            key_json
            for hash_value in skewed_hashes
            for key_json in bounds_by_group[hash_value]
        ]
        array_type = ArrayType(sort_keys_df.schema["point"].dataType)
        bounds_array = F.from_json(
            F.lit(f"[{','.join(bounds)}]"), array_type, _LOSSLESS_JSON_OPTIONS
        )
        slice_id = search_sorted(F.sort_array(bounds_array), len(bounds), sort_key)
        return F.when(key_hash.isin(skewed_hashes), slice_id).otherwise(_UNSLICED_ID)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(length.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
