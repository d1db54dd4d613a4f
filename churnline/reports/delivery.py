"""Completeness checks that detect data loss between landing files, the topic and the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.model.record import FIELD_TYPES
from churnline.model.tables import CUSTOMERS, MESSAGES, PAYMENTS, SUPPORT, USAGE
from churnline.operators.files import (
    explode_file_values,
    filter_loadable_files,
    split_files,
)
from churnline.operators.joins import lookup_join, union_all
from churnline.operators.records import parse_keyed_records
from churnline.operators.sequences import OrderedGroups, max_aggregate
from churnline.sources.landing import read_landing_files
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data, open_store
from churnline.workspace import materialize

# A message is late if its send time lags that of an earlier arrival by more than this.
LATENESS_THRESHOLD = "10 minutes"


def topic_partition_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count missing offsets and late-arriving messages per topic partition."""
    messages_df = open_store(spark, data).read(MESSAGES)
    arrivals_df = messages_df.select("topic_partition", "message_id", "sent_at")
    late_counts_df = (
        OrderedGroups(arrivals_df, ["topic_partition"], ["message_id"])
        .preceding(arrivals_df, newest=max_aggregate(F.col("sent_at")))
        .groupBy("topic_partition")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(
                f"count_if(sent_at < newest - INTERVAL {LATENESS_THRESHOLD}) AS late_messages"
            ),
        )
    )
    return late_counts_df.join(
        _find_offset_gaps(messages_df), "topic_partition"
    ).select(
        "topic_partition",
        "messages",
        "first_offset",
        "last_offset",
        "lost_offsets",
        "gaps",
        "late_messages",
    )


def _find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find offset gaps without sorting by aggregating offsets into a bitmap of 64-bit words.

    Each offset sets its bit in `present` and the next offset's bit in `preceded`. A contiguous
    range starts at every offset that is present but not preceded.
    """
    bitmasks_sql = """inline(array(
        struct(shiftright(topic_offset, 6) AS word,
               shiftleft(1L, int(topic_offset & 63)) AS present, 0L AS preceded),
        struct(shiftright(topic_offset + 1, 6) AS word,
               0L AS present, shiftleft(1L, int((topic_offset + 1) & 63)) AS preceded)))"""
    return (
        messages_df.selectExpr("topic_partition", "topic_offset", bitmasks_sql)
        .groupBy("topic_partition", "word")
        .agg(
            F.expr("bit_or(present) AS present"),
            F.expr("bit_or(preceded) AS preceded"),
            F.expr("min(topic_offset) AS low"),
            F.expr("max(topic_offset) AS high"),
        )
        .groupBy("topic_partition")
        .agg(
            F.expr("min(low) AS first_offset"),
            F.expr("max(high) AS last_offset"),
            F.expr(
                "max(high) - min(low) + 1 - sum(bit_count(present)) AS lost_offsets"
            ),
            F.expr("sum(bit_count(present & ~preceded)) - 1 AS gaps"),
        )
    )


def reconcile_files_with_topic(spark: SparkSession, data: Data) -> DataFrame:
    """Count each landing file's keyed records that match a topic message on all 24 leaf fields."""
    values_df = explode_file_values(
        split_files(filter_loadable_files(read_landing_files(spark, data)))
    )
    source_df = materialize(
        parse_keyed_records(values_df).select("file_path", _fingerprint())
    )
    topic_df = (
        parse_keyed_records(read_stored_messages(spark, data))
        .select(_fingerprint())
        .distinct()
    )
    return (
        lookup_join(
            source_df,
            topic_df.selectExpr("*", "1 AS found"),
            ["record"],
            "left",
            "file_path",
        )
        .groupBy("file_path")
        .agg(F.count("*").alias("records"), F.count("found").alias("delivered"))
        .selectExpr(
            "*",
            """CASE delivered WHEN records THEN 'complete'
                              WHEN 0 THEN 'unsent'
                              ELSE 'partial' END AS status""",
        )
    )


def _fingerprint() -> Column:
    """Return a hash of all leaf field values. Adding zero normalizes -0.0 to 0.0."""
    fields_sql = ", ".join(
        f"{field} + 0D AS {field}" if data_type == "double" else field
        for field, data_type in FIELD_TYPES.items()
    )
    return digest(F.expr(f"to_json(struct({fields_sql}))")).alias("record")


def daily_load_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows loaded per day into each timestamped table to find days with missing writes."""
    store = open_store(spark, data)
    child_aliases = {
        USAGE: "usage_rows",
        SUPPORT: "support_rows",
        PAYMENTS: "payment_rows",
    }
    count_aliases = {CUSTOMERS: "new_customers", **child_aliases}
    load_days_df = union_all(
        store.read(table).selectExpr(
            f"date({field.name}) AS load_day", f"{i} AS source"
        )
        for i, table in enumerate(count_aliases)
        for field in table.fields
        if field.stamped
    )
    count_aggs = [
        F.expr(f"count_if(source = {i}) AS {count_aliases[t]}")
        for i, t in enumerate(count_aliases)
    ]
    empty_tables_sql = ", ".join(
        f"if({name} = 0, '{table.name}', NULL)" for table, name in child_aliases.items()
    )
    return (
        load_days_df.filter("load_day IS NOT NULL")
        .groupBy("load_day")
        .agg(*count_aggs)
        .selectExpr(
            "*", f"nullif(concat_ws(',', {empty_tables_sql}), '') AS empty_tables"
        )
    )
