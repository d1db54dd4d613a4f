"""Current customer values: the customer row joined to its highest-id row in each child table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CHILD_TABLES, CUSTOMERS, Table
from churnline.operators.keys import latest_per_key
from churnline.operators.records import drop_null_keys
from churnline.storage import TableStore


def get_latest_rows(
    store: TableStore, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return `customer_id` and `columns` from each customer's last-loaded row, preserving nulls."""
    df = drop_null_keys(store.read(table).selectExpr(CUSTOMER_KEY, table.key, *columns))
    return latest_per_key(df, [CUSTOMER_KEY], [table.key]).drop(table.key)


def current_values(store: TableStore, columns: Sequence[str]) -> DataFrame:
    """Return one row per customer with `customer_id` and `columns`, null where a table has no row.

    Only child tables containing a requested column are read. Each is reduced to one row per
    customer before the shuffle, and the joins reuse that partitioning.
    """
    df = store.read(CUSTOMERS)
    for table in CHILD_TABLES:
        if selected_columns := [name for name in columns if name in table.columns]:
            df = df.join(
                get_latest_rows(store, table, selected_columns), CUSTOMER_KEY, "left"
            )
    return df.selectExpr(CUSTOMER_KEY, *columns)


def get_labelled_customers(store: TableStore, columns: Sequence[str]) -> DataFrame:
    """Return current values plus `churn` for customers whose current churn label is not null."""
    return current_values(store, [*columns, "churn"]).filter("churn IS NOT NULL")


def get_complete_customers(store: TableStore, columns: Sequence[str]) -> DataFrame:
    """Return current values for customers with no nulls in `columns`."""
    not_null_condition = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return current_values(store, columns).filter(not_null_condition)
