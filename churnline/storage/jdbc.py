"""JDBC-backed table storage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from churnline.model.load import Load
from churnline.model.tables import Field, Table
from churnline.operators.keys import first_per_key
from churnline.storage.key_index import KeyIndex
from churnline.storage.stores import TableStore

log = logging.getLogger(__name__)

# Commit log with one row per load and table, written in the same transaction as the load's rows.
FINISHED_LOADS = Table("finished_loads", (Field("load_key", "string", width=200),))

MAX_STAGING_ATTEMPTS = 3

# A single NUL (U+0000) would fail the whole load in PostgreSQL. Replace it with this private-use
# character, which does not occur in ordinary text.
NUL_PLACEHOLDER = "\U00100000"


class JdbcStore(TableStore):
    """Table store backed by Spark's JDBC data source.

    `options` are passed through to the data source: `user`, `password`, `batchsize`, `fetchsize`,
    `numPartitions` and so on. `text_type` is the database's unbounded text type. `names` maps
    logical table names to the physical names in an existing database.

    Spark commits each partition separately, so a failed write would leave a partial load. To keep
    loads atomic, executors write to a staging table, which is copied to the target table in a
    single transaction.
    """

    # An existing database may have 32-bit ID columns.
    ids_per_row = 1

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        text_type: str = "TEXT",
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, names)
        self.url = url
        self.options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }
        self.text_type = text_type
        self._ledger_lock = Lock()

    def exists(self, table: Table) -> bool:
        with self._transaction() as txn:
            return txn.has_table(self.name_of(table))

    def create(self, table: Table) -> None:
        name = self.name_of(table)
        with self._transaction() as txn:
            txn.run(create_table_sql(table, self.name_of, self.text_type))
            for column in (field.name for field in table.fields if field.indexed):
                txn.run(f'CREATE INDEX {name}_by_{column} ON {name} ("{column}")')

    def create_view(self, name: str, query: str) -> None:
        """Create a database view if it does not already exist."""
        with self._transaction() as txn:
            if not txn.has_table(name):
                txn.run(f"CREATE VIEW {name} AS {query}")

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, partitioned by primary key range."""
        lower_bound, upper_bound = self._key_range(table)
        num_partitions = int(
            self.options.get(
                "numPartitions", self.spark.sparkContext.defaultParallelism
            )
        )
        jdbc_args = (
            self.url,
            self.name_of(table),
            table.key,
            lower_bound,
            upper_bound,
            num_partitions,
        )
        df = self.spark.read.jdbc(*jdbc_args, properties=self.options)
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        )

    def append(self, table: Table, df: DataFrame, load: Load) -> bool:
        if self.has_taken(table, load):
            return False
        self._insert(table, df, load)
        return True

    def has_taken(self, table: Table, load: Load) -> bool:
        with self._ledger_lock:
            self.create_missing([FINISHED_LOADS])
        with self._transaction() as txn:
            query = f'SELECT count(*) FROM {FINISHED_LOADS.name} WHERE "load_key" = ?'
            return txn.numbers(query, self._load_key(table, load)) != [0]

    def append_new(self, table: Table, df: DataFrame, load: Load) -> bool:
        """Append rows with database-generated IDs where available, so other clients can insert."""
        if self.has_taken(table, load):
            return False
        self._insert(table, df, load, keep_ids=False)
        return True

    def ids_per_new_row(self, tables: Sequence[Table]) -> int:
        with self._transaction() as txn:
            all_auto_increment = all(
                txn.generates(self.name_of(t), t.key) for t in tables
            )
        return TableStore.ids_per_row if all_auto_increment else self.ids_per_row

    # The next two methods push lookups down to the database index to avoid reading all keys into Spark.
    def append_absent(
        self,
        table: Table,
        df: DataFrame,
        order_by: str,
        max_rows: int,
        load: Load,
        key_index: KeyIndex | None = None,
    ) -> int:
        if self.has_taken(table, load):
            return 0
        key = f'"{table.key}"'
        key_exists_sql = (
            f"SELECT 1 FROM {self.name_of(table)} kept WHERE kept.{key} = staged.{key}"
        )
        deduplicated_df = first_per_key(df, [table.key], [order_by])
        return self._insert(
            table, deduplicated_df, load, where=f"NOT EXISTS ({key_exists_sql})"
        )

    def highest_keys(self, tables: Sequence[Table]) -> dict[Table, int]:
        return {table: max(self._key_range(table)[1], 0) for table in tables}

    def _key_range(self, table: Table) -> list[int]:
        key = f'"{table.key}"'
        with self._transaction() as txn:
            return txn.numbers(
                f"SELECT min({key}), max({key}) FROM {self.name_of(table)}"
            )

    def _load_key(self, table: Table, load: Load) -> str:
        return f"{self.name_of(table)}/{load.id}"

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        load: Load,
        where: str = "1 = 1",
        keep_ids: bool = True,
    ) -> int:
        target_table, key = self.name_of(table), table.key
        staging_context = self._staged(
            table, df.selectExpr(*map(_replace_nul_sql, table.fields))
        )
        with staging_context as staging_table, self._transaction() as txn:
            _report_nul_replacements(txn, table, staging_table)
            is_auto_increment = txn.generates(target_table, key)
            insert_columns = (
                table.columns[1:]
                if is_auto_increment and not keep_ids
                else table.columns
            )
            columns_sql = ", ".join(f'"{column}"' for column in insert_columns)
            select_sql = f'SELECT {columns_sql} FROM {staging_table} staged WHERE {where} ORDER BY "{key}"'
            inserted_count = txn.run(
                f"INSERT INTO {target_table} ({columns_sql}) {select_sql}"
            )
            if is_auto_increment and keep_ids:
                txn.advance_generator(target_table, key)
            load_key = self._load_key(table, load)
            txn.run(f"INSERT INTO {FINISHED_LOADS.name} VALUES (?)", load_key)
        return inserted_count

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name, and drop it on exit.

        If an executor is lost just after committing, the task retry writes its partition again.
        This shows up as duplicate keys, in which case the write is retried with a new table.
        """
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid4().hex}"
            try:
                df.write.jdbc(self.url, staging_table, properties=self.options)
                with self._transaction() as txn:
                    row_count, key_count = txn.numbers(
                        f'SELECT count(*), count(DISTINCT "{table.key}") FROM {staging_table}'
                    )
                if row_count == key_count:
                    yield staging_table
                    return
                log.warning(
                    "%d rows staged for %s have only %d keys",
                    row_count,
                    table.name,
                    key_count,
                )
            finally:
                with self._transaction() as txn:
                    if txn.has_table(staging_table):
                        txn.run(f"DROP TABLE {staging_table}")
        raise ValueError(f"The rows for {table.name} repeat a value of {table.key}")

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        # Use Spark's connection factory to get the same driver JARs and credentials as its JDBC source.
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, FINISHED_LOADS.name, jvm.PythonUtils.toScalaMap(self.options)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class _Transaction:
    """JDBC connection wrapper for statements that Spark's reader and writer cannot execute."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeLargeUpdate()

    def numbers(self, sql: str, *parameters: str) -> list[int]:
        """Execute a single-row query and return its values as integers, reading null as 0."""
        with closing(self._prepare(sql, parameters)) as statement:
            result = statement.executeQuery()
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        schema = self._connection.getSchema()
        with closing(metadata.getTables(None, schema, stored_name, None)) as result:
            return result.next()

    def generates(self, table: str, column: str) -> bool:
        """Return whether the column is auto-incremented by the database."""
        with closing(
            self._prepare(f'SELECT "{column}" FROM {table} WHERE 1 = 0', ())
        ) as statement:
            return statement.executeQuery().getMetaData().isAutoIncrement(1)

    def advance_generator(self, table: str, column: str) -> None:
        """Restart an auto-increment column's sequence above the column's current maximum."""
        next_id = max(self.numbers(f'SELECT max("{column}") FROM {table}')[0], 0) + 1
        if self._connection.getMetaData().getDatabaseProductName() == "PostgreSQL":
            # Unlike the standard RESTART WITH, setval also works for SERIAL columns.
            restart_sql = (
                f"SELECT setval(pg_get_serial_sequence(?, ?), {next_id}, false)"
            )
            self.numbers(restart_sql, table, column)
        else:
            self.run(
                f'ALTER TABLE {table} ALTER COLUMN "{column}" RESTART WITH {next_id}'
            )

    def _prepare(self, sql: str, parameters: tuple[str, ...]):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        return statement


def _replace_nul_sql(field: Field) -> str:
    if field.type != "string":
        return field.name
    return f"replace({field.name}, char(0), '{NUL_PLACEHOLDER}') AS {field.name}"


def _report_nul_replacements(
    txn: _Transaction, table: Table, staging_table: str
) -> None:
    if predicates := [
        f'"{field.name}" LIKE ?' for field in table.fields if field.type == "string"
    ]:
        query = f"SELECT count(*) FROM {staging_table} WHERE {' OR '.join(predicates)}"
        if affected_count := txn.numbers(
            query, *[f"%{NUL_PLACEHOLDER}%"] * len(predicates)
        )[0]:
            log.warning(
                "%d rows for %s have U+100000 in place of U+0000",
                affected_count,
                table.name,
            )


def create_table_sql(
    table: Table, resolve_name: Callable[[Table], str], text_type: str = "TEXT"
) -> str:
    """Build a standard `CREATE TABLE` statement with the declared types, keys and defaults."""

    def build_column_ddl(field: Field) -> str:
        type_map = {"string": text_type, "timestamp_ntz": "TIMESTAMP"}
        sql_type = (
            f"VARCHAR({field.width})"
            if field.width
            else type_map.get(field.type, field.type)
        )
        parts = [f'"{field.name}"', sql_type.upper()]
        if field.stamped:
            parts.append(f"DEFAULT CURRENT_{sql_type.upper()}")
        if field.default is not None:
            parts.append(f"DEFAULT '{field.default}'")
        if field.generated:
            parts.append("GENERATED BY DEFAULT AS IDENTITY")
        if field.name == table.key:
            parts.append("NOT NULL PRIMARY KEY")
        if field.required:
            parts.append("NOT NULL")
        if field.unique:
            parts.append("UNIQUE")
        if (foreign_key := table.foreign_key) and foreign_key.column == field.name:
            parts.append(
                f'REFERENCES {resolve_name(foreign_key.parent)} ("{foreign_key.parent.key}")'
            )
            if foreign_key.cascade:
                parts.append("ON DELETE CASCADE")
        return " ".join(parts)

    return f"CREATE TABLE {resolve_name(table)} ({', '.join(map(build_column_ddl, table.fields))})"
