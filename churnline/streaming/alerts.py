"""Emit change events when a message differs from the customer's known state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.functions.flags import reported_churn
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import AMOUNT_TYPE, FEATURES, SUBSCRIPTIONS
from churnline.operators.joins import lookup_join, union_all
from churnline.operators.keys import latest_per_key
from churnline.operators.records import parse_keyed_records
from churnline.operators.sequences import OrderedGroups
from churnline.plans.current import get_latest_rows
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage import TableStore, open_store
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.storage.key_index import KeyIndex
from churnline.streaming.keyed_table import UpsertTable
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
    start_ordered_foreach_batch,
)
from churnline.workspace import cached, new_run_folder

TRANSITION_SCHEMA = (
    "message_id bigint, customer_id bigint, sent_at timestamp_ntz, transition string"
)
BILLING_CHANGE_SCHEMA = f"""message_id bigint, customer_id bigint, stored_plan string, new_plan string,
    stored_charges {AMOUNT_TYPE}, new_charges {AMOUNT_TYPE}, charge_change decimal(11,2)"""


def start_transitions(
    topic: Topic,
    store: TableStore,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
) -> StreamingQuery:
    """Emit a `churned` or `returned` event for each message that changes a known churn status.

    Each customer's status is initialized from the stored churn flag and updated in message arrival
    order. State is kept in a table because per-key streaming state would route a hot key to a
    single task.
    """
    events = _open_events_dataset(store.spark, output, TRANSITION_SCHEMA)
    events.location.create_folder()
    status_table = UpsertTable(
        StoragePath(store.spark, output) / "statuses",
        "customer_id bigint, status boolean, batch_id bigint",
        keys=[CUSTOMER_KEY],
        version=["batch_id"],
    )
    initial_df = get_latest_rows(store, FEATURES, ["churn"]).dropna()
    status_table.create(
        initial_df.selectExpr(CUSTOMER_KEY, "churn AS status", "-1L AS batch_id")
    )
    status_index = KeyIndex(status_table.read_versions, CUSTOMER_KEY)

    def emit_events(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            if not (batch_size := batch_df.count()):
                return
            state_df = status_table.resolve(status_index.rows_for(batch_df, batch_size))
            # Write events first: a retried batch must see either committed events or unchanged state.
            events.append(_detect_transitions(batch_df, state_df), load)
            latest_df = latest_per_key(batch_df, [CUSTOMER_KEY], ["message_id"])
            latest_df = latest_df.selectExpr(
                CUSTOMER_KEY, "status", f"{load.batch_id}L AS batch_id"
            )
            with cached(
                latest_df.join(state_df, [CUSTOMER_KEY, "status"], "left_anti")
            ) as changes_df:
                status_table.merge(changes_df, load)
                status_index.add(changes_df, batch_size)

    updates_df = parse_keyed_records(topic.read_stream(), ["churn"]).select(
        "message_id",
        CUSTOMER_KEY,
        "sent_at",
        reported_churn(F.col("churn")).alias("status"),
    )
    updates_df = updates_df.filter("status IS NOT NULL")
    return start_ordered_foreach_batch(
        topic, updates_df, emit_events, checkpoint, interval
    )


def _detect_transitions(updates_df: DataFrame, state_df: DataFrame) -> DataFrame:
    # State rows have a null message_id, so they sort before the customer's updates.
    timeline_df = union_all([updates_df, state_df.select(CUSTOMER_KEY, "status")])
    return (
        OrderedGroups(updates_df, [CUSTOMER_KEY], ["message_id"])
        .with_previous(timeline_df, ["status"])
        .filter("status != previous.status")
        .selectExpr(
            "message_id",
            CUSTOMER_KEY,
            "sent_at",
            "if(status, 'churned', 'returned') AS transition",
        )
    )


def start_billing_changes(
    topic: Topic,
    store: TableStore,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
) -> StreamingQuery:
    """Emit an event for each message whose plan or price differs from the stored subscription.

    Messages are compared with a snapshot of subscriptions taken when the job first started.
    A null on either side does not count as a change.
    """
    events = _open_events_dataset(store.spark, output, BILLING_CHANGE_SCHEMA)
    events.location.create_folder()
    baseline = IncrementalDataset(
        StoragePath(store.spark, output) / "baseline",
        f"customer_id bigint, stored_plan string, stored_charges {AMOUNT_TYPE}",
    )
    latest_df = get_latest_rows(store, SUBSCRIPTIONS, ["plan_type", "monthly_charges"])
    baseline.append(
        latest_df.toDF(CUSTOMER_KEY, "stored_plan", "stored_charges"), Load(id="start")
    )
    baseline_index = KeyIndex(baseline.read, CUSTOMER_KEY)

    def emit_events(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            if not (batch_size := batch_df.count()):
                return
            subscriptions_df = baseline_index.rows_for(batch_df, batch_size)
            changes_df = (
                lookup_join(
                    batch_df, subscriptions_df, [CUSTOMER_KEY], "inner", "message_id"
                )
                .filter("new_plan != stored_plan OR new_charges != stored_charges")
                .selectExpr("*", "new_charges - stored_charges AS charge_change")
            )
            events.append(changes_df, load)

    updates_df = parse_keyed_records(
        topic.read_stream(), ["plan_type", "monthly_charges"]
    ).selectExpr(
        "message_id",
        CUSTOMER_KEY,
        "plan_type AS new_plan",
        f"try_cast(monthly_charges AS {AMOUNT_TYPE}) AS new_charges",
    )
    return start_foreach_batch(updates_df, emit_events, checkpoint, interval)


def read_transitions(spark: SparkSession, output: str) -> DataFrame:
    """Read the events written by `start_transitions`."""
    return _open_events_dataset(spark, output, TRANSITION_SCHEMA).read()


def read_billing_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the events written by `start_billing_changes`."""
    return _open_events_dataset(spark, output, BILLING_CHANGE_SCHEMA).read()


def _open_events_dataset(
    spark: SparkSession, output: str, schema: str
) -> IncrementalDataset:
    return IncrementalDataset(StoragePath(spark, output) / "events", schema)


def stream_churn_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Process the topic stored in `folder` and return its churn and reactivation events."""
    run_dir = new_run_folder(spark, "transitions")
    topic = open_stored_topic(spark, folder)
    store = open_store(spark, folder)
    query = start_transitions(
        topic, store, run_dir, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    return read_transitions(spark, run_dir)


def stream_billing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Process the topic stored in `folder` and return its plan and price change events."""
    run_dir = new_run_folder(spark, "billing")
    topic = open_stored_topic(spark, folder)
    store = open_store(spark, folder)
    query = start_billing_changes(
        topic, store, run_dir, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    return read_billing_changes(spark, run_dir)
