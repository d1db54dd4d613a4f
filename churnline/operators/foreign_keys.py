"""Referential integrity for stored rows: orphan detection, cascading and restricted deletes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.model.tables import Table
from churnline.operators.joins import KeySet
from churnline.workspace import materialize


def find_orphans(df: DataFrame, table: Table, parent_keys: KeySet) -> DataFrame:
    """Return rows that reference a missing parent. Null foreign keys are valid."""
    column = table.foreign_key.column
    return parent_keys.absent(df.filter(f"{column} IS NOT NULL"), column, table.key)


def cascade_delete(
    tables: Mapping[Table, DataFrame], parent_table: Table, keys_df: DataFrame
) -> dict[Table, DataFrame]:
    """Return `tables` with the parent rows in `keys_df` and all their child rows removed.

    `keys_df` must have one column. Keys missing from the parent table are ignored, so orphans
    that reference them are not deleted.
    """
    existing_keys_df = tables[parent_table].select(parent_table.key)
    matched_keys_df = materialize(
        existing_keys_df.join(
            keys_df.toDF(parent_table.key).distinct(), parent_table.key, "semi"
        )
    )
    keys_to_delete = KeySet(matched_keys_df, uses_at_once=len(tables))

    def apply_deletes(table: Table) -> DataFrame:
        column = table.key if table == parent_table else table.foreign_key.column
        return keys_to_delete.absent(tables[table], column, table.key)

    return {table: apply_deletes(table) for table in tables}


def restrict_delete(
    parent_df: DataFrame, child_df: DataFrame, child_table: Table, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the parent rows in `keys_df` that no child row references.

    Returns the remaining parent rows and a DataFrame with each distinct `key`, its number of
    `dependents` and its `outcome`: not_found, refused or deleted.
    """
    foreign_key = child_table.foreign_key
    child_counts_df = child_df.groupBy(F.col(foreign_key.column).alias("key")).count()
    existing_keys_df = parent_df.selectExpr(
        f"{foreign_key.parent.key} AS key", "true AS known"
    )
    outcomes_df = materialize(
        keys_df.toDF("key")
        .dropna()
        .distinct()
        .join(child_counts_df, "key", "left")
        .join(existing_keys_df, "key", "left")
        .selectExpr(
            "key",
            "nvl(count, 0) AS dependents",
            """CASE WHEN known IS NULL THEN 'not_found'
                    WHEN count > 0 THEN 'refused'
                    ELSE 'deleted' END AS outcome""",
        )
    )
    deleted_keys_df = outcomes_df.filter("outcome = 'deleted'").selectExpr(
        f"key AS {foreign_key.parent.key}"
    )
    return (
        parent_df.join(deleted_keys_df, foreign_key.parent.key, "left_anti"),
        outcomes_df,
    )
