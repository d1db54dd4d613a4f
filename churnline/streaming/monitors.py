"""Streaming aggregations over a topic, windowed by event time (`sent_at`).

These queries set no watermark, so late messages are always counted in their event-time window.
State holds one row per window and group, and does not grow with the number of messages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.constraints import ERROR_REASON_COLUMN
from churnline.operators.normalize import validate_records
from churnline.operators.records import parse_keyed_records, read_records
from churnline.operators.skew import compact_partitions
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage.folders import StoragePath
from churnline.streaming.keyed_table import UpsertTable
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
)
from churnline.workspace import cached, new_run_folder

VALIDATION_STATUSES = ("blank", "malformed", "keyless", "unfit", "accepted")

# An inactivity gap longer than this ends a load run.
SESSION_GAP = "10 minutes"


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation (`count`) whose updated rows are upserted after each micro-batch."""

    count: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    schema: str

    def start(
        self,
        topic: Topic,
        output: str,
        checkpoint: str,
        interval: str = TRIGGER_IMMEDIATE,
    ) -> StreamingQuery:
        counts_df = self.count(topic.read_stream())
        table = self._table(counts_df.sparkSession, output)
        table.create()

        def upsert_batch(batch_df: DataFrame, load: Load) -> None:
            # count() also makes Spark commit its state store when a retried batch is already merged.
            with cached(batch_df):
                if batch_size := batch_df.count():
                    versioned_df = batch_df.selectExpr(
                        "*", f"{load.batch_id}L AS batch_id"
                    )
                    table.merge(compact_partitions(versioned_df, batch_size), load)

        return start_foreach_batch(
            counts_df, upsert_batch, checkpoint, interval, output_mode="update"
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the counts as of the last committed batch."""
        return self._table(spark, output).read().drop("batch_id")

    def catch_up(self, spark: SparkSession, folder: str) -> DataFrame:
        """Process the entire topic stored in `folder` and return the counts."""
        run_dir = new_run_folder(spark, "monitor")
        topic = open_stored_topic(spark, folder)
        self.start(
            topic, f"{run_dir}/counts", f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
        return self.read(spark, f"{run_dir}/counts")

    def _table(self, spark: SparkSession, output: str) -> UpsertTable:
        schema = f"{self.schema}, batch_id bigint"
        return UpsertTable(StoragePath(spark, output), schema, self.keys, ["batch_id"])


def count_hourly_churn(messages: DataFrame) -> DataFrame:
    """Count messages with a customer ID, and how many of them report churn, by hour and plan."""
    return (
        parse_keyed_records(messages, ["plan_type", "churn"])
        .groupBy(F.window("sent_at", "1 hour").start.alias("hour_start"), "plan_type")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(churn = 1) AS churn_messages"),
        )
        .selectExpr("*", "churn_messages / messages AS churn_share")
    )


def count_verdicts(messages: DataFrame) -> DataFrame:
    """Count messages by validation status over a one-hour sliding window."""
    status_expr = f"""CASE WHEN blank THEN 'blank'
                       WHEN malformed THEN 'malformed'
                       WHEN {CUSTOMER_KEY} IS NULL THEN 'keyless'
                       WHEN {ERROR_REASON_COLUMN} IS NOT NULL THEN 'unfit'
                       ELSE 'accepted' END AS verdict"""
    return (
        validate_records(read_records(messages), keep_keyless=True)
        .selectExpr("sent_at", status_expr)
        .groupBy(
            F.window("sent_at", "1 hour", "15 minutes").start.alias("window_start")
        )
        .agg(
            F.expr("count(*) AS messages"),
            *(
                F.expr(f"count_if(verdict = '{status}') AS {status}")
                for status in VALIDATION_STATUSES
            ),
        )
        .selectExpr("*", "(malformed + keyless + unfit) / messages AS reject_share")
    )


def count_slots(messages: DataFrame) -> DataFrame:
    """Aggregate traffic by topic partition and tumbling window (slot).

    Each window is `SESSION_GAP` long, so all of its messages belong to the same load run.
    """
    return messages.groupBy(
        "topic_partition", F.window("sent_at", SESSION_GAP).start.alias("slot")
    ).agg(
        F.expr("min(sent_at) AS first_at"),
        F.expr("max(sent_at) AS last_at"),
        F.expr("count(*) AS messages"),
        F.expr("sum(nvl(octet_length(value), 0)) AS total_bytes"),
    )


def merge_slots_into_runs(slots_df: DataFrame) -> DataFrame:
    """Sessionize pre-aggregated time slots into load runs.

    This avoids a session window, which would sort all rows of a topic partition.
    """
    window_spec = Window.partitionBy("topic_partition").orderBy("slot")
    exceeds_gap = F.col("first_at") > F.lag("last_at").over(window_spec) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        slots_df.withColumn("pause", exceeds_gap)
        .withColumn("run", F.count_if("pause").over(window_spec))
        .groupBy("topic_partition", "run")
        .agg(
            F.expr("min(first_at) AS run_start"),
            F.expr("max(last_at) AS run_end"),
            F.expr("sum(messages) AS messages"),
            F.expr("sum(total_bytes) AS total_bytes"),
        )
        .drop("run")
    )


HOURLY_CHURN_MONITOR = Monitor(
    count_hourly_churn,
    ("hour_start", "plan_type"),
    "hour_start timestamp_ntz, plan_type string, messages bigint, churn_messages bigint, "
    "churn_share double",
)
QUALITY_MONITOR = Monitor(
    count_verdicts,
    ("window_start",),
    "window_start timestamp_ntz, messages bigint, blank bigint, malformed bigint, keyless bigint, "
    "unfit bigint, accepted bigint, reject_share double",
)
TRAFFIC_MONITOR = Monitor(
    count_slots,
    ("topic_partition", "slot"),
    "topic_partition int, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
    "messages bigint, total_bytes bigint",
)


def read_load_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `TRAFFIC_MONITOR` and sessionize it into load runs."""
    return merge_slots_into_runs(TRAFFIC_MONITOR.read(spark, output))


def stream_hourly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of messages that report churn, by hour and plan."""
    return HOURLY_CHURN_MONITOR.catch_up(spark, folder)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message rejection rate over a one-hour window that slides every 15 minutes."""
    return QUALITY_MONITOR.catch_up(spark, folder)


def stream_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time range and volume of each load run (producer session) per topic partition."""
    return merge_slots_into_runs(TRAFFIC_MONITOR.catch_up(spark, folder))
