"""Deduplication, new-key filtering and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnline.model.tables import MAX_KAFKA_PARTITIONS, Table
from churnline.operators.joins import can_broadcast
from churnline.operators.sequences import OrderedGroups
from churnline.workspace import materialize

ORDINAL_COLUMN = "ordinal"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Deduplicate with an aggregate, not a window: each task emits one row even for a hot key."""
    value_types = {name: dtype for name, dtype in df.dtypes if name not in keys}
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and not {"string", "binary"} & set(value_types.values()):
        # Fixed-width values allow hash aggregation, whereas a struct requires sort aggregation.
        return grouped.agg(
            *(
                F.expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
                for name in value_types
            )
        )
    row_expr = f"{agg_func}(struct({', '.join(value_types)}), struct({', '.join(order_by)})) AS _row"
    return grouped.agg(F.expr(row_expr)).selectExpr(*keys, "_row.*")


def select_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first row for each key not in `existing_df`, so appending keeps `key` unique."""
    return first_per_key(df, [key], [order_by]).join(
        existing_df.select(key), key, "left_anti"
    )


def add_row_ordinals(
    df: DataFrame, order_by: str, max_ids_per_row: int
) -> tuple[DataFrame, int]:
    """Add a positive `ORDINAL_COLUMN` that increases with the unique integer column `order_by`.

    Returns the DataFrame and the highest ordinal. Gaps in `order_by` are preserved to avoid a
    shuffle, unless that would exceed `max_ids_per_row` ids per row. `df` is scanned repeatedly.
    """
    stats_df = df.selectExpr(
        "count(*)", f"nvl(min({order_by}), 1)", f"nvl(max({order_by}), 0)"
    )
    row_count, min_id, max_id = stats_df.first()
    range_size = max_id - min_id + 1
    if range_size <= row_count * max_ids_per_row:
        return df.withColumn(ORDINAL_COLUMN, F.col(order_by) - min_id + 1), range_size
    ranked_df = OrderedGroups(df, [], [order_by]).with_rank(df, "_rank")
    return (
        materialize(
            ranked_df.selectExpr(*df.columns, f"_rank + 1 AS {ORDINAL_COLUMN}")
        ),
        row_count,
    )


def collect_partition_stats(messages_df: DataFrame, *extra_aggs: str) -> list[Row]:
    """Collect each topic partition's row count, id range, `from_kafka` and SQL `extra_aggs`."""
    base_aggs = [
        "count(*) AS rows",
        "min(message_id) AS first",
        "max(message_id) AS last",
        f"every(message_id % {MAX_KAFKA_PARTITIONS} <=> topic_partition) AS from_kafka",
    ]
    return (
        messages_df.groupBy("topic_partition")
        .agg(*map(F.expr, [*base_aggs, *extra_aggs]))
        .collect()
    )


def add_message_ordinals(
    messages_df: DataFrame, partition_stats: Sequence[Row], max_ids_per_row: int
) -> tuple[DataFrame, int]:
    """Add ordinals by `message_id`, like `add_row_ordinals` but using precomputed statistics.

    `partition_stats` comes from `collect_partition_stats` and must cover at least one message.
    Ids from Kafka and published folders have large gaps between partitions, but their offsets are
    dense. In that case each partition gets its own ordinal range, which avoids a sort.
    """
    id_budget = max_ids_per_row * sum(stats.rows for stats in partition_stats)
    partition_stats = sorted(partition_stats, key=lambda stats: stats.first)
    min_id = partition_stats[0].first
    max_id = max(stats.last for stats in partition_stats)
    if max_id - min_id < id_budget:
        return (
            messages_df.withColumn(ORDINAL_COLUMN, F.col("message_id") - min_id + 1),
            max_id - min_id + 1,
        )

    from_kafka = all(stats.from_kafka for stats in partition_stats)
    step = MAX_KAFKA_PARTITIONS if from_kafka else 1
    range_sizes = ((stats.last - stats.first) // step + 1 for stats in partition_stats)
    *range_offsets, max_ordinal = accumulate(range_sizes, initial=0)
    ranges_overlap = any(
        prev.last > curr.first for prev, curr in pairwise(partition_stats)
    )
    if max_ordinal > id_budget or (ranges_overlap and not from_kafka):
        return add_row_ordinals(messages_df, "message_id", max_ids_per_row)

    columns = [
        [s.topic_partition for s in partition_stats],
        [s.first for s in partition_stats],
        range_offsets,
    ]
    column_names = ["_partition", "_first", "_before"]
    arrow_table = pa.table(
        [pa.array(column, pa.int64()) for column in columns], column_names
    )
    ranges_df = messages_df.sparkSession.createDataFrame(arrow_table)
    if can_broadcast(ranges_df, len(partition_stats)):
        ranges_df = F.broadcast(ranges_df)
    joined_df = messages_df.join(ranges_df, F.expr("topic_partition <=> _partition"))
    ordinal_expr = f"_before + (message_id - _first) DIV {step} + 1 AS {ORDINAL_COLUMN}"
    return joined_df.selectExpr(*messages_df.columns, ordinal_expr), max_ordinal


def assign_surrogate_keys(
    numbered_df: DataFrame, table: Table, id_offset: int
) -> DataFrame:
    """Assign unique `table` keys greater than `id_offset` to the output of `add_row_ordinals`."""
    return numbered_df.withColumn(table.key, F.col(ORDINAL_COLUMN) + id_offset)
