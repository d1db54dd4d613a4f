"""A churn analysis table with one row per customer, updated continuously from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CUSTOMER_FIELDS, MESSAGE_ORDER_COLUMNS
from churnline.operators.normalize import get_accepted_records, cast_to_stored_types
from churnline.plans.churn_view import VIEW_COLUMNS, churn_analysis_current
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage import TableStore, open_store
from churnline.storage.folders import StoragePath
from churnline.streaming.keyed_table import UpsertTable
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
)
from churnline.workspace import new_run_folder


def start_live_analysis(
    topic: Topic,
    store: TableStore,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
) -> StreamingQuery:
    """Seed the table from stored customers, then upsert each customer's latest accepted message.

    Messages are ordered by event time (`sent_at`), so late data never overwrites newer data.
    """
    table = _table(store.spark, output)
    # Nulls sort first, so any message supersedes a seed row.
    null_version_exprs = [
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "CAST(NULL AS bigint) AS message_id",
    ]
    table.create(
        churn_analysis_current(store.spark, store).selectExpr("*", *null_version_exprs)
    )

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        table.merge(table.resolve(batch_df), load)

    records_df = get_accepted_records(topic.read_stream()).selectExpr(
        *VIEW_COLUMNS, *MESSAGE_ORDER_COLUMNS
    )
    return start_foreach_batch(
        cast_to_stored_types(records_df), upsert_batch, checkpoint, interval
    )


def read_live_analysis(spark: SparkSession, output: str) -> DataFrame:
    """Read the churn analysis table as of the last committed batch."""
    return _table(spark, output).read().selectExpr(*VIEW_COLUMNS)


def _table(spark: SparkSession, output: str) -> UpsertTable:
    columns = ", ".join(f"{name} {CUSTOMER_FIELDS[name].type}" for name in VIEW_COLUMNS)
    schema = f"{columns}, sent_at timestamp_ntz, message_id bigint"
    return UpsertTable(
        StoragePath(spark, output), schema, [CUSTOMER_KEY], MESSAGE_ORDER_COLUMNS
    )


def stream_refresh_churn_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Process the entire topic stored in `folder` and return the updated churn analysis table."""
    run_dir = new_run_folder(spark, "live-analysis")
    topic = open_stored_topic(spark, folder)
    store = open_store(spark, folder)
    output = f"{run_dir}/table"
    query = start_live_analysis(
        topic, store, output, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    return read_live_analysis(spark, output)
