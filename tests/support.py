"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from churnline.model import tables
from churnline.model.record import GROUP_BY_FIELD
from churnline.model.tables import MESSAGES, Table
from churnline.operators.joins import MAX_BROADCAST_KEYS_SETTING
from churnline.operators.skew import BUCKET_ROWS_SETTING

ALL_TABLES = [*tables.STORED_TABLES, MESSAGES, tables.LANDING_FILES, tables.REQUESTS]

START_TIME = datetime(2024, 1, 1)

# Exercise the large-data code paths on small inputs: split hot keys and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    BUCKET_ROWS_SETTING: "16",
    MAX_BROADCAST_KEYS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def record(customer_id, **leaves) -> str:
    """Serialize a customer record to JSON, nesting each leaf field under its group."""
    payload = {"customer_id": customer_id}
    for field, value in leaves.items():
        payload.setdefault(GROUP_BY_FIELD[field], {})[field] = value
    return json.dumps(payload)


def make_message(
    message_id: int, value, minute: float | None = None, partition: int = 0
) -> dict:
    """Build a topic message row. `sent_at` defaults to `message_id` minutes after `START_TIME`."""
    return {
        "message_id": message_id,
        "topic_partition": partition,
        "topic_offset": message_id,
        "sent_at": START_TIME
        + timedelta(minutes=message_id if minute is None else minute),
        "value": value.encode() if isinstance(value, str) else value,
    }


def make_messages(values: Iterable, first_id: int = 1) -> list[dict]:
    return [
        make_message(message_id, value)
        for message_id, value in enumerate(values, start=first_id)
    ]


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with `table`'s schema. Omitted columns are null; omitted keys count from 1."""
    rows = [
        {table.key: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    return pa.table(columns)


def make_df(spark, table: Table, rows: Iterable[Mapping]):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def data_folder(path: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    path.mkdir(parents=True, exist_ok=True)
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, path / f"{table.name}.parquet")
    return str(path)


def write_customer_folder(
    path: Path, customers: Iterable[Mapping], **other_tables
) -> str:
    """Write a data directory with one row per customer in each of the six customer tables."""
    rows = [
        {"customer_id": customer_id, **row}
        for customer_id, row in enumerate(customers, start=1)
    ]
    return data_folder(
        path, **{table.name: rows for table in tables.CUSTOMER_TABLES}, **other_tables
    )


def deliver(topic_dir: Path, rows: Iterable[Mapping], table: Table = MESSAGES) -> None:
    """Append a Parquet file to a file-based topic, with a later mtime than its existing files."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_number = len(list(topic_dir.iterdir())) + 1
    path = topic_dir / f"{file_number:04d}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    os.utime(path, (file_number, file_number))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert the rows are equal as multisets. Floats use a tolerance, and NaN equals NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir, ignoring: Iterable[str] = ()) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    df = df.drop(*ignoring)
    assert df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b and type(a) is type(b)
