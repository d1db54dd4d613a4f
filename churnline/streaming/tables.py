"""Main ingestion job: stream a topic into the six tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.jobs.table_load import TableLoader
from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS
from churnline.model.tables import CUSTOMER_TABLES
from churnline.operators.joins import union_all
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage import LayeredStore, TableStore, new_store, open_store
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_ordered_foreach_batch,
)

DEFAULT_INTERVAL = "10 seconds"


def start_table_load(
    topic: Topic,
    store: TableStore,
    checkpoint: str,
    interval: str | None = None,
    keep_keyless: bool = False,
    first_by: str = "message_id",
) -> StreamingQuery:
    """Load a topic with `TableLoader`, starting from the earliest message.

    By default a batch is triggered every ten seconds, or as soon as possible with `keep_keyless`.
    """
    interval = interval or (TRIGGER_IMMEDIATE if keep_keyless else DEFAULT_INTERVAL)
    loader = TableLoader(store, keep_keyless, first_by)
    validated_df = loader.check(topic.read_stream())
    return start_ordered_foreach_batch(
        topic, validated_df, loader.write, checkpoint, interval
    )


def stream_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load a data folder's topic on top of its existing tables and return the inserted rows."""
    store = _catch_up(spark, folder, keep_keyless=False)
    inserted_df = union_all(
        store.read_added(table).selectExpr(
            f"'{table.name}' AS table_name",
            *(name for name in table.columns if name in LEAF_FIELDS),
        )
        for table in CUSTOMER_TABLES
    )
    return inserted_df.selectExpr("table_name", *LEAF_FIELDS)


def stream_to_tables_keep_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic, keeping null keys, and return each table's row counts before and after."""
    store = _catch_up(spark, folder, keep_keyless=True)
    readers = {
        "before": store.base.read,
        "added": store.read_added,
        "after": store.read,
    }
    tagged_df = union_all(
        read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{stage}' AS stage",
            f"{stage == 'added'} AND {CUSTOMER_KEY} IS NULL AS keyless",
        )
        for table in CUSTOMER_TABLES
        for stage, read in readers.items()
    )
    table_names = F.explode(F.lit([table.name for table in CUSTOMER_TABLES])).alias(
        "table_name"
    )
    return (
        union_all([tagged_df, spark.range(1).select(table_names)])
        .groupBy("table_name")
        .agg(
            F.expr("count_if(stage = 'before') AS rows_before"),
            F.expr("count_if(stage = 'added') AS rows_added"),
            F.expr("count_if(keyless) AS keyless_added"),
            F.expr("count_if(stage = 'after') AS rows_after"),
        )
    )


def _catch_up(spark: SparkSession, folder: str, keep_keyless: bool) -> LayeredStore:
    store = LayeredStore(open_store(spark, folder), new_store(spark, "table-load"))
    checkpoint = f"{store.additions.folder}/checkpoint"
    topic = open_stored_topic(spark, folder)
    start_table_load(
        topic, store, checkpoint, TRIGGER_AVAILABLE_NOW, keep_keyless
    ).awaitTermination()
    return store
