"""Constraint checks for stored tables. Unlike a database, file storage does not enforce them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from churnline.model.tables import STORED_TABLES, Table
from churnline.operators.constraints import MISSING_VALUE, build_violation_conditions
from churnline.operators.foreign_keys import find_orphans
from churnline.operators.joins import KeySet, union_all
from churnline.storage import Data, TableStore, open_store


def check_foreign_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find orphans: child rows with no matching customer and projects with no matching owner."""
    return union_all(
        orphans_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"{table.foreign_key.column} AS missing_id",
        )
        for table, orphans_df in _find_orphans_by_table(open_store(spark, data)).items()
    )


def check_table_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Count the stored rows that a database would reject under each declared constraint.

    The rules are missing_value, value_too_long, repeated_value (duplicates after the first
    occurrence) and unknown_parent. Run this before copying a data directory into a database.
    """
    store = open_store(spark, data)
    column_checks = [
        df
        for table in STORED_TABLES
        for df in _check_column_constraints(store.read(table), table)
    ]
    foreign_key_checks = [
        _count(
            orphans_df,
            table,
            {(table.foreign_key.column, "unknown_parent"): "count(*)"},
        )
        for table, orphans_df in _find_orphans_by_table(store).items()
    ]
    return union_all([*column_checks, *foreign_key_checks])


def _find_orphans_by_table(store: TableStore) -> dict[Table, DataFrame]:
    parents = {
        table: table.foreign_key.parent for table in STORED_TABLES if table.foreign_key
    }
    parent_keys = {
        table: KeySet(store.read(table).select(table.key))
        for table in set(parents.values())
    }
    return {
        table: find_orphans(store.read(table), table, parent_keys[parents[table]])
        for table in parents
    }


def _check_column_constraints(df: DataFrame, table: Table) -> Iterator[DataFrame]:
    conditions = {(table.key, MISSING_VALUE): f"{table.key} IS NULL"}
    for field in table.fields:
        conditions |= {
            (field.name, rule): sql
            for rule, sql in build_violation_conditions(field, field.type).items()
        }
    yield _count(
        df, table, {rule: f"count_if({sql})" for rule, sql in conditions.items()}
    )
    # Check each unique column separately so that only that column is shuffled.
    for name in [table.key, *(field.name for field in table.fields if field.unique)]:
        duplicate_count_sql = f"count({name}) - count(DISTINCT {name})"
        yield _count(df, table, {(name, "repeated_value"): duplicate_count_sql})


def _count(
    df: DataFrame, table: Table, aggregates: dict[tuple[str, str], str]
) -> DataFrame:
    """Count violations in a single pass over `df`, returning one row per column and rule."""
    structs_sql = ", ".join(
        f"""struct('{table.name}' AS table_name, '{column}' AS column_name,
                   '{rule}' AS rule, {aggregate} AS violations)"""
        for (column, rule), aggregate in aggregates.items()
    )
    return df.selectExpr(f"inline(array({structs_sql}))")
