"""The table storage interface used by jobs, and its Parquet implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from churnline.model.load import Load
from churnline.model.tables import Table
from churnline.operators.joins import union_all
from churnline.operators.keys import select_new_rows
from churnline.operators.skew import compact_partitions
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.storage.key_index import KeyIndex
from churnline.workspace import cached, run_in_parallel


class TableStore(ABC):
    """A collection of tables that supports a single writer and multiple concurrent readers.

    `names` maps logical table names to their physical names in this store.
    """

    # ID range allowed per row, which limits gaps in generated IDs. At this rate, 64-bit IDs
    # cover 9 * 10^14 rows.
    ids_per_row = 10_000

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        self.spark = spark
        self._names = dict(names or {})

    def name_of(self, table: Table) -> str:
        """Return the table's physical name in this store."""
        return self._names.get(table.name, table.name)

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. Raise an error if it does not exist."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame, load: Load) -> bool:
        """Append `df` atomically. Return False if this load was already committed to the table."""

    @abstractmethod
    def has_taken(self, table: Table, load: Load) -> bool:
        """Return whether this load has been committed to the table."""

    def for_each(
        self, tables: Iterable[Table], action: Callable[[Table], object]
    ) -> None:
        """Apply `action` to each table in order, or in parallel if constraints and locks allow."""
        for table in tables:
            action(table)

    def append_new(self, table: Table, df: DataFrame, load: Load) -> bool:
        """Append rows whose IDs only define their order and may be reassigned by the store."""
        return self.append(table, df, load)

    def ids_per_new_row(self, tables: Sequence[Table]) -> int:
        """Return the `ids_per_row` value to use for rows passed to `append_new`."""
        return self.ids_per_row

    def append_absent(
        self,
        table: Table,
        df: DataFrame,
        order_by: str,
        max_rows: int,
        load: Load,
        key_index: KeyIndex | None = None,
    ) -> int:
        """Append the first row by `order_by` for each new key, and return the number inserted.

        `max_rows` is an upper bound on the row count of `df`. Streaming jobs pass their own
        `key_index` for the table.
        """
        key_index = key_index or KeyIndex(
            lambda: self.read(table).select(table.key), table.key
        )
        with cached(
            select_new_rows(df, key_index.rows_for(df, max_rows), table.key, order_by)
        ) as new_df:
            new_count = new_df.count()
            if not (
                new_count
                and self.append(table, compact_partitions(new_df, new_count), load)
            ):
                return 0
            key_index.add(new_df.select(table.key), new_count)
            return new_count

    def highest_keys(self, tables: Sequence[Table]) -> dict[Table, int]:
        """Return each table's maximum key, floored at 0. New IDs start after this value."""
        keys_df = union_all(
            self.read(table).selectExpr(f"{position} AS position", f"{table.key} AS id")
            for position, table in enumerate(tables)
        )
        max_keys = dict(keys_df.groupBy("position").max("id").collect())
        return {
            table: max(max_keys.get(position, 0), 0)
            for position, table in enumerate(tables)
        }

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create any tables that do not exist. Parent tables must precede their children."""
        self.for_each(
            [table for table in tables if not self.exists(table)], self.create
        )

    def write_new(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Create and populate tables that must not exist yet. Parents must precede their children."""
        self._require_absent(table_dfs)
        load = Load()
        for table, df in table_dfs.items():
            self.create(table)
            self.append(table, df, load)

    def _require_absent(self, tables: Iterable[Table]) -> None:
        if existing_names := [table.name for table in tables if self.exists(table)]:
            raise FileExistsError(
                f"The destination already holds {', '.join(existing_names)}"
            )


class ParquetStore(TableStore):
    """A data folder with one Parquet file or folder per table, named `<table>.parquet`."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark, names)
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{self.name_of(table)}.parquet"

    def exists(self, table: Table) -> bool:
        return self._loads(table).location.exists()

    def create(self, table: Table) -> None:
        columns = [
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        ]
        self.append(table, self.spark.range(0).selectExpr(*columns), Load(id="created"))

    def read(self, table: Table) -> DataFrame:
        return self._loads(table).read()

    def append(self, table: Table, df: DataFrame, load: Load) -> bool:
        dataset = self._loads(table)
        if dataset.location.is_file():
            raise NotADirectoryError(
                f"{self.path(table)} is a single file; use its folder as the base of a LayeredStore"
            )
        return dataset.append(df.selectExpr(*table.columns), load)

    def has_taken(self, table: Table, load: Load) -> bool:
        return self._loads(table).has(load)

    # Parquet does not enforce foreign keys, so tables can be written in parallel.
    def for_each(
        self, tables: Iterable[Table], action: Callable[[Table], object]
    ) -> None:
        run_in_parallel(self.spark, action, tables)

    def write_new(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        self._require_absent(table_dfs)
        load = Load()
        self.for_each(
            table_dfs, lambda table: self.append(table, table_dfs[table], load)
        )

    def _loads(self, table: Table) -> IncrementalDataset:
        return IncrementalDataset(
            StoragePath(self.spark, self.path(table)), table.schema
        )


class LayeredStore(TableStore):
    """A writable overlay on a read-only `base` store. New rows are written to `additions`.

    This lets a job append to large tables without modifying or copying them.
    """

    def __init__(self, base: TableStore, additions: ParquetStore):
        super().__init__(base.spark)
        self.base = base
        self.additions = additions

    def exists(self, table: Table) -> bool:
        return self.base.exists(table) or self.additions.exists(table)

    def create(self, table: Table) -> None:
        self.additions.create(table)

    def read(self, table: Table) -> DataFrame:
        if not self.base.exists(table):
            return self.additions.read(table)
        if not self.additions.exists(table):
            return self.base.read(table)
        return self.base.read(table).union(self.additions.read(table))

    def read_added(self, table: Table) -> DataFrame:
        """Read only the rows that were appended through this store."""
        if self.additions.exists(table):
            return self.additions.read(table)
        return self.base.read(table).filter("false")

    def append(self, table: Table, df: DataFrame, load: Load) -> bool:
        return self.additions.append(table, df, load)

    def has_taken(self, table: Table, load: Load) -> bool:
        return self.additions.has_taken(table, load)
