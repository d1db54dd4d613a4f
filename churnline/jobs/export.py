"""Publish stored customers in the wire format that the load jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS
from churnline.operators.records import encode_record, read_records
from churnline.plans.current import current_values
from churnline.sources.topics import FolderTopic, Topic
from churnline.storage import Data, TableStore, open_store
from churnline.workspace import new_run_folder


def publish_customers(store: TableStore, topic: Topic) -> None:
    """Publish one nested JSON record per customer with their current values."""
    # Shuffle joins already partition by this key; after broadcast joins this parallelizes encoding.
    customers = current_values(store, LEAF_FIELDS[1:]).repartition(CUSTOMER_KEY)
    topic.publish(customers.select(encode_record().alias("value")), Load())


def export_customer_records(spark: SparkSession, data: Data) -> DataFrame:
    """Export customers to a new topic and return its messages with selected parsed fields."""
    topic = FolderTopic(spark, new_run_folder(spark, "export"))
    publish_customers(open_store(spark, data), topic)
    null_count_sql = " + ".join(f"int({field} IS NULL)" for field in LEAF_FIELDS)
    return read_records(topic.read()).selectExpr(
        CUSTOMER_KEY,
        "CAST(value AS string) AS value",
        "location",
        "monthly_charges",
        "family_plan",
        "churn",
        f"{null_count_sql} AS null_leaves",
    )
