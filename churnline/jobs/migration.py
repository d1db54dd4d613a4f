"""Migrate the stored tables to a store that enforces constraints, quarantining invalid rows.

File storage accepts any row, while a database fails an entire insert on a single violation. Each
table is therefore validated first, against the parent rows that were actually migrated, and only
its valid rows are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.load import Load
from churnline.model.tables import STORED_TABLES, Table
from churnline.operators import constraints
from churnline.operators.joins import KeySet, union_all
from churnline.storage import Data, ParquetStore, TableStore, open_store
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.workspace import cached, materialize, new_run_folder

OUTCOME = "outcome"
COPIED = "copied"
MISSING_PARENT = "missing_parent"

# A fixed load id makes the migration idempotent: a rerun only completes the unfinished writes.
_LOAD = Load(id="migration")

_TABLE_LOAD_ORDER = (
    [table for table in STORED_TABLES if not table.foreign_key],
    [table for table in STORED_TABLES if table.foreign_key],
)


@dataclass(frozen=True)
class Migration:
    """A migration from `source` to `destination`, which may use different table names.

    Rejected rows go to `refused_folder`, because database columns could not store them unmodified.
    The source must not change until the migration is complete.
    """

    source: TableStore
    destination: TableStore
    refused_folder: str

    def run(self) -> DataFrame:
        """Run or resume the migration and return the `outcomes`.

        Copied rows keep their ids and values, except that spaces beyond a column's width are
        trimmed. A database continues generating ids above the migrated ones. Missing tables are
        created. If a destination table contains unrelated rows, an error is raised before any row
        is written.
        """
        self.destination.create_missing(STORED_TABLES)
        self.destination.for_each(STORED_TABLES, self._require_unused)
        for tables in _TABLE_LOAD_ORDER:
            self._move_together(tables)
        return self.outcomes()

    def refused_rows(self, table: Table) -> DataFrame:
        """Return the rejected rows, unmodified, with the rejection reason in `outcome`."""
        return self._refused(table).read()

    def outcomes(self) -> DataFrame:
        """Return each row's source `table_name`, `row_id` and `outcome`, read from the output."""
        return union_all(
            df.select(
                F.lit(self.source.name_of(table)).alias("table_name"),
                F.col(table.key).alias("row_id"),
                OUTCOME,
            )
            for table in STORED_TABLES
            for df in (
                self.destination.read(table).withColumn(OUTCOME, F.lit(COPIED)),
                self.refused_rows(table),
            )
        )

    def _require_unused(self, table: Table) -> None:
        if not (
            self.destination.has_taken(table, _LOAD)
            or self.destination.read(table).isEmpty()
        ):
            raise FileExistsError(
                f"{self.destination.name_of(table)} already holds other rows"
            )

    def _move_together(self, tables: list[Table]) -> None:
        pending_tables = [table for table in tables if not self._is_moved(table)]
        parent_keys = {
            parent: KeySet(self._copied_ids(parent), uses_at_once=len(pending_tables))
            for parent in {
                table.foreign_key.parent
                for table in pending_tables
                if table.foreign_key
            }
        }

        def migrate_table(table: Table) -> None:
            with cached(
                validate_rows(self.source.read(table), table, parent_keys)
            ) as validated:
                is_valid = F.col(OUTCOME) == COPIED
                self._refused(table).append(validated.filter(~is_valid), _LOAD)
                valid_rows = constraints.conform_to_table(
                    validated.filter(is_valid), table, _LOAD
                )
                self.destination.append(table, valid_rows, _LOAD)

        self.destination.for_each(pending_tables, migrate_table)

    def _copied_ids(self, table: Table) -> DataFrame:
        return materialize(self.destination.read(table).select(table.key))

    def _is_moved(self, table: Table) -> bool:
        return self.destination.has_taken(table, _LOAD) and self._refused(table).has(
            _LOAD
        )

    def _refused(self, table: Table) -> IncrementalDataset:
        base_path = StoragePath(self.source.spark, self.refused_folder)
        schema = f"{table.schema}, {OUTCOME} string"
        return IncrementalDataset(
            base_path / f"{self.source.name_of(table)}.parquet", schema
        )


def validate_rows(
    df: DataFrame, table: Table, parent_keys: Mapping[Table, KeySet]
) -> DataFrame:
    """Check the table's constraints and tag each row with the first `outcome` that applies.

    The outcomes are `missing_value`, `value_too_long`, `<column>_exists` (a valid row with a lower
    id has the same unique value), `missing_parent` (a non-null foreign key not in `parent_keys`)
    and `copied`. Row values are left unchanged.
    """
    reason_column = constraints.ERROR_REASON_COLUMN
    # Temporarily rename the error table's reason column, which collides with the one the checks add.
    fields = [
        replace(f, name=f"own_{reason_column}") if f.name == reason_column else f
        for f in table.fields
    ]
    column_names = [field.name for field in fields]
    df = constraints.check_fields(df.select(table.columns).toDF(*column_names), fields)
    for field in (field for field in fields if field.unique):
        df = df.withColumn("_stored", F.expr(constraints.cast_field_sql(field)))
        existing_values = df.select("_stored").filter("false")
        df = constraints.check_unique(
            df, "_stored", existing_values, table.key, f"{field.name}_exists"
        )
    if foreign_key := table.foreign_key:
        valid_keys = parent_keys[foreign_key.parent]
        df = constraints.check_foreign_key(
            df, foreign_key.column, valid_keys, table.key, MISSING_PARENT
        )
    return df.select(*column_names, F.coalesce(reason_column, F.lit(COPIED))).toDF(
        *table.columns, OUTCOME
    )


def migrate_stored_tables(spark: SparkSession, data: Data) -> DataFrame:
    """Migrate the nine stored tables with constraints enforced and return each row's outcome."""
    run_folder = new_run_folder(spark, "migration")
    table_names = {table.name: f"migrated_{table.name}" for table in STORED_TABLES}
    destination = ParquetStore(spark, f"{run_folder}/tables", table_names)
    return Migration(
        open_store(spark, data), destination, f"{run_folder}/refused"
    ).run()
