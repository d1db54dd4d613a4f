"""Create a store's schema and copy tables between stores."""

from __future__ import annotations

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMERS,
    FINISHED_RETRIES,
    RETRIED_ERRORS,
    STORED_TABLES,
)
from churnline.plans.churn_view import VIEW_COLUMNS, VIEW_NAME
from churnline.storage import JdbcStore, TableStore


def create_schema(store: TableStore) -> None:
    """Create any missing tables and, for JDBC stores, the churn view."""
    store.create_missing(STORED_TABLES)
    if isinstance(store, JdbcStore):
        columns = ", ".join(f'"{name}"' for name in VIEW_COLUMNS)
        parent, *children = map(store.name_of, [CUSTOMERS, *CHILD_TABLES])
        joins = " ".join(
            f'LEFT JOIN {child} USING ("{CUSTOMER_KEY}")' for child in children
        )
        store.create_view(VIEW_NAME, f"SELECT {columns} FROM {parent} {joins}")


def copy_tables(store: TableStore, destination: TableStore) -> None:
    """Copy all stored tables. This also compacts them, because the scan combines small files."""
    existing_tables = filter(
        store.exists, [*STORED_TABLES, RETRIED_ERRORS, FINISHED_RETRIES]
    )
    destination.write_new({table: store.read(table) for table in existing_tables})
