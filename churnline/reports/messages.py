"""Reports that inspect topic messages and preview how they would be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS, PERSONAL_FIELDS
from churnline.model.tables import CUSTOMERS, MESSAGE_ORDER_COLUMNS
from churnline.operators.joins import lookup_join, union_all
from churnline.operators.keys import first_per_key
from churnline.operators.normalize import (
    get_accepted_records,
    get_distinct_customers,
    normalize,
)
from churnline.operators.records import drop_blank, parse_keyed_records, read_records
from churnline.operators.sequences import OrderedGroups, total
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data, open_store
from churnline.workspace import materialize, write_scratch_table

_PERSONAL_COLUMNS_SQL = ", ".join(PERSONAL_FIELDS)


def parse_records(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each non-blank message into its 24 raw leaf fields, all null if it is malformed."""
    records_df = drop_blank(read_records(read_stored_messages(spark, data)))
    return records_df.selectExpr("message_id", "malformed", *LEAF_FIELDS)


def normalize_records(spark: SparkSession, data: Data) -> DataFrame:
    """Dry-run the load and return each table's candidate rows, cast to their storage types."""
    records_df = get_accepted_records(read_stored_messages(spark, data)).select(
        *LEAF_FIELDS
    )
    # Stage in a columnar format so that each table reads only its own fields.
    table_dfs = normalize(write_scratch_table(records_df, "accepted-records"))
    tagged_dfs = (
        df.withColumn("table_name", F.lit(table.name))
        for table, df in table_dfs.items()
    )
    return union_all(tagged_dfs).selectExpr("table_name", *LEAF_FIELDS)


def batch_table_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count parsed messages and candidate table rows per 10-second window of `sent_at`."""
    return (
        read_records(
            read_stored_messages(spark, data), [CUSTOMER_KEY, *PERSONAL_FIELDS]
        )
        .withColumn("batch_start", F.window("sent_at", "10 seconds").start)
        .groupBy("batch_start", CUSTOMER_KEY, *PERSONAL_FIELDS)
        .agg(F.expr("count(*) AS messages"), F.expr("count_if(NOT blank) AS parsed"))
        .groupBy("batch_start")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("sum(parsed) AS parsed"),
            F.expr(f"sum(if({CUSTOMER_KEY} IS NULL, 0, messages)) AS child_rows"),
            F.expr(f"count({CUSTOMER_KEY}) AS customer_rows"),
        )
    )


def distinct_customer_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the distinct versions of each customer's personal data in the topic."""
    return get_distinct_customers(
        parse_keyed_records(read_stored_messages(spark, data), PERSONAL_FIELDS)
    )


def customer_key_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find messages with a duplicate customer id and flag those whose personal data would be lost.

    The stored row takes precedence; if there is none, the first message with that id does.
    """
    records_df = parse_keyed_records(read_stored_messages(spark, data), PERSONAL_FIELDS)
    incoming_df = materialize(
        records_df.selectExpr(
            "message_id", CUSTOMER_KEY, f"struct({_PERSONAL_COLUMNS_SQL}) AS profile"
        )
    )
    stored_df = (
        open_store(spark, data)
        .read(CUSTOMERS)
        .selectExpr(CUSTOMER_KEY, f"struct({_PERSONAL_COLUMNS_SQL}) AS kept")
    )
    retained_df = (
        first_per_key(incoming_df, [CUSTOMER_KEY], ["message_id"])
        .join(stored_df, CUSTOMER_KEY, "left")
        .selectExpr(
            CUSTOMER_KEY, "message_id AS first_id", "kept", "profile AS first_profile"
        )
    )
    return (
        lookup_join(incoming_df, retained_df, [CUSTOMER_KEY], "inner", "message_id")
        .filter("kept IS NOT NULL OR message_id > first_id")
        .selectExpr(
            "message_id",
            CUSTOMER_KEY,
            "if(kept IS NULL, 'earlier_message', 'stored') AS conflict",
            "profile != coalesce(kept, first_profile) AS profile_differs",
        )
    )


def plan_history(spark: SparkSession, data: Data) -> DataFrame:
    """Build an SCD Type 2 history of each customer's plan and billing cycle, based on send time."""
    tracked_columns = ["plan_type", "billing_cycle"]
    records_df = parse_keyed_records(
        read_stored_messages(spark, data), tracked_columns
    ).filter("plan_type IS NOT NULL")
    events_df = materialize(
        records_df.select(CUSTOMER_KEY, *MESSAGE_ORDER_COLUMNS, *tracked_columns)
    )
    ordered_groups = OrderedGroups(events_df, [CUSTOMER_KEY], MESSAGE_ORDER_COLUMNS)
    unchanged_condition = " AND ".join(
        f"{name} <=> previous.{name}" for name in tracked_columns
    )
    lagged_df = ordered_groups.with_previous(events_df, tracked_columns)
    flagged_df = lagged_df.selectExpr("*", f"int(NOT ({unchanged_condition})) AS new")
    versioned_df = ordered_groups.preceding(flagged_df, earlier=total(F.col("new")))
    # The first message of a version also closes the previous version, which avoids a self-join.
    versions_sql = """inline(array(struct(earlier + new AS version, true AS own),
                            struct(earlier * new AS version, false AS own)))"""
    return (
        versioned_df.selectExpr(CUSTOMER_KEY, "sent_at", *tracked_columns, versions_sql)
        .filter("version > 0")
        .groupBy(CUSTOMER_KEY, "version")
        .agg(
            *(
                F.expr(f"min({name}) FILTER (WHERE own) AS {name}")
                for name in tracked_columns
            ),
            F.expr("min(sent_at) FILTER (WHERE own) AS valid_from"),
            F.expr("min(sent_at) FILTER (WHERE NOT own) AS valid_to"),
            F.expr("count_if(own) AS messages"),
        )
    )
