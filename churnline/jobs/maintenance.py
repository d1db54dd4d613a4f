"""Jobs that delete, upsert or deduplicate rows. Each writes new tables and leaves its source intact."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.jobs.requests import read_requests_by_type
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY, PERSONAL_FIELDS
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMER_TABLES,
    CUSTOMERS,
    MESSAGE_ORDER_COLUMNS,
    Table,
)
from churnline.operators.foreign_keys import cascade_delete
from churnline.operators.joins import union_all
from churnline.operators.keys import latest_per_key
from churnline.operators.normalize import get_accepted_records, cast_to_stored_types
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data, TableStore, new_store, open_store
from churnline.workspace import run_in_parallel, materialize


def delete_customers(
    ids: DataFrame, store: TableStore, destination: TableStore
) -> None:
    """Delete the given customers and their child rows, writing the six tables to `destination`."""
    tables = {table: store.read(table) for table in CUSTOMER_TABLES}
    destination.write_new(cascade_delete(tables, CUSTOMERS, ids))


def merge_customers(
    messages: DataFrame, store: TableStore, destination: TableStore, load: Load
) -> DataFrame:
    """Upsert each customer's personal data from their latest accepted message.

    Writes the merged table to `destination` and returns its rows with a `change_type` of inserted,
    updated or unchanged.
    """
    updates = get_accepted_records(messages).select(
        CUSTOMER_KEY, *MESSAGE_ORDER_COLUMNS, *PERSONAL_FIELDS
    )
    personal_struct = f"struct({', '.join(PERSONAL_FIELDS)})"
    latest_updates = cast_to_stored_types(
        latest_per_key(updates, [CUSTOMER_KEY], MESSAGE_ORDER_COLUMNS)
    )
    merged = materialize(
        store.read(CUSTOMERS)
        .selectExpr(CUSTOMER_KEY, "created_at", f"{personal_struct} AS old")
        .join(
            latest_updates.selectExpr(CUSTOMER_KEY, f"{personal_struct} AS new"),
            CUSTOMER_KEY,
            "full",
        )
        .selectExpr(
            CUSTOMER_KEY,
            *(f"coalesce(new, old).{field} AS {field}" for field in PERSONAL_FIELDS),
            f"if(old IS NULL, {load.time_sql}, created_at) AS created_at",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new != old THEN 'updated'
                    ELSE 'unchanged' END AS change_type""",
        )
    )
    destination.write_new({CUSTOMERS: merged})
    return merged


def deduplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows that differ only in id and date columns, keeping the lowest id.

    Adds a `copies_removed` count. Rows with a null customer key are never deduplicated.
    """
    date_columns = [field.name for field in table.fields if field.type == "date"]
    dedup_columns = [name for name in table.columns[1:] if name not in date_columns]
    return (
        df.groupBy(
            *dedup_columns,
            F.expr(f"if({CUSTOMER_KEY} IS NULL, {table.key}, NULL) AS _apart"),
        )
        .agg(
            F.expr(f"min({table.key}) AS {table.key}"),
            F.expr("count(*) - 1 AS copies_removed"),
            *(
                F.expr(f"min_by({name}, {table.key}) AS {name}")
                for name in date_columns
            ),
        )
        .selectExpr(*table.columns, "copies_removed")
    )


def deduplicate_child_tables(
    store: TableStore, destination: TableStore
) -> dict[Table, DataFrame]:
    """Apply `deduplicate_rows` to the five child tables, then write and return the results."""

    def deduplicate_table(table: Table) -> tuple[Table, DataFrame]:
        return table, materialize(deduplicate_rows(store.read(table), table))

    deduplicated = dict(run_in_parallel(store.spark, deduplicate_table, CHILD_TABLES))
    destination.write_new(deduplicated)
    return deduplicated


def list_rows(tables: Mapping[Table, DataFrame], *columns: str) -> DataFrame:
    """Union `tables` into a single DataFrame of `table_name`, `row_id` and `columns`."""
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", *columns
        )
        for table, df in tables.items()
    )


def cascade_delete_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the pending `delete_customer` requests and list the remaining rows."""
    store = open_store(spark, data)
    destination = new_store(spark, "delete-customers")
    delete_customers(
        read_requests_by_type(store, "delete_customer").select(CUSTOMER_KEY),
        store,
        destination,
    )
    return list_rows(
        {table: destination.read(table) for table in CUSTOMER_TABLES}, CUSTOMER_KEY
    )


def upsert_customers(
    spark: SparkSession, data: Data, load_time: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Merge the topic into the customer table. The fixed load time keeps the result deterministic."""
    destination = new_store(spark, "upsert-customers")
    messages = read_stored_messages(spark, data)
    store = open_store(spark, data)
    return merge_customers(messages, store, destination, Load(time=load_time))


def remove_replayed_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Remove duplicates caused by topic replays from the child tables and list the remaining rows."""
    deduplicated = deduplicate_child_tables(
        open_store(spark, data), new_store(spark, "remove-replays")
    )
    return list_rows(deduplicated, CUSTOMER_KEY, "copies_removed")
