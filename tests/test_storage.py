"""Tests for stores and topics. JDBC tests use an embedded, in-process Derby database."""

from __future__ import annotations

from contextlib import closing
from datetime import datetime, timezone
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from churnline.jobs.schema import copy_tables, create_schema
from churnline.jobs.table_load import TableLoader
from churnline.model.load import Load
from churnline.model.tables import (
    CUSTOMER_TABLES,
    CUSTOMERS,
    ERRORS,
    MESSAGES,
    PAYMENTS,
    PROJECTS,
    STORED_TABLES,
    USERS,
)
from churnline.plans.churn_view import churn_analysis
from churnline.sources.topics import KafkaTopic, from_kafka
from churnline.storage import JdbcStore, ParquetStore
from churnline.storage.jdbc import NUL_PLACEHOLDER
from churnline.workspace import SHARED_FOLDER_SETTING, new_run_folder, get_shared_folder
from tests.support import (
    data_folder,
    make_df,
    make_messages,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def database(spark) -> JdbcStore:
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", text_type="CLOB"
    )


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetStore(spark, tmp_path / "store")
    return request.getfixturevalue("database")


def test_append_is_idempotent_per_load(spark, store):
    store.create_missing([CUSTOMERS])
    df = make_df(spark, CUSTOMERS, [{"age": 30}, {}])
    assert [store.append(CUSTOMERS, df, Load("a")) for _ in range(2)] == [True, False]
    assert collect_sorted_rows(store.read(CUSTOMERS)) == collect_sorted_rows(df)


def test_append_absent_inserts_only_first_row_per_new_key(spark, store):
    store.write_new({CUSTOMERS: make_df(spark, CUSTOMERS, [{"age": 50}])})
    incoming_rows = [
        {"customer_id": key, "age": age} for key, age in [(1, 10), (7, 30), (7, 20)]
    ]
    df = make_df(spark, CUSTOMERS, incoming_rows)
    assert [store.append_absent(CUSTOMERS, df, "age", 3, Load()) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(store.read(CUSTOMERS), "customer_id", "age") == [
        (1, 50),
        (7, 20),
    ]
    assert store.highest_keys([CUSTOMERS]) == {CUSTOMERS: 7}


def test_failed_load_commits_no_rows_and_can_be_retried(spark, store):
    store.create_missing([CUSTOMERS])
    df = make_df(spark, CUSTOMERS, [{}] * 20).repartition(4)
    failing_df = df.withColumn(
        "age", F.expr("int(assert_true(customer_id < 20, 'task lost'))")
    )
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="task lost"):
        store.append(CUSTOMERS, failing_df, Load("a"))
    assert store.read(CUSTOMERS).count() == 0
    assert store.append(CUSTOMERS, df, Load("a"))
    assert store.read(CUSTOMERS).count() == 20


def test_created_tables_match_declared_schemas(spark, store):
    for _ in range(2):
        create_schema(store)
    for table in STORED_TABLES:
        assert store.read(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]


def test_copy_preserves_rows_and_never_overwrites_tables(spark, data_root, store):
    source = ParquetStore(spark, data_root / "sf0.001")
    table_dfs = {
        table: source.read(table) for table in (CUSTOMERS, ERRORS, USERS, PROJECTS)
    }
    store.write_new(table_dfs)
    for table, df in table_dfs.items():
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(df)
    with pytest.raises(FileExistsError):
        copy_tables(source, store)


def test_jdbc_and_parquet_stores_load_same_rows(spark, tmp_path, database):
    values = [
        record(1, monthly_charges=1.005, location="霧 😀"),
        record(1),
        "oops",
        record(2**40),
    ]
    parquet_store = ParquetStore(spark, tmp_path)
    load = Load()
    for store in (parquet_store, database):
        create_schema(store)
        for _ in range(2):
            loader = TableLoader(store)
            loader.write(
                loader.check(make_df(spark, MESSAGES, make_messages(values))), load
            )
    for table in (*CUSTOMER_TABLES, ERRORS):
        # The database generates its own surrogate keys, in the same order but without gaps.
        data_columns = slice(table.fields[0].generated, None)
        actual, expected = (
            collect_sorted_rows(store.read(table))
            for store in (database, parquet_store)
        )
        assert [row[data_columns] for row in actual] == [
            row[data_columns] for row in expected
        ]
    database_view_df = spark.read.jdbc(database.url, "churn_analysis")
    assert collect_sorted_rows(database_view_df) == collect_sorted_rows(
        churn_analysis(spark, database.url)
    )
    assert database_view_df.count() == 2**5 + 1


def test_jdbc_write_replaces_nul_characters(spark, database, caplog):
    rows = [{"gender": "a\0b"}, {"gender": "a\ufffdb"}]
    database.write_new({CUSTOMERS: make_df(spark, CUSTOMERS, rows)})
    assert collect_sorted_rows(database.read(CUSTOMERS), "gender") == [
        ("a\ufffdb",),
        (f"a{NUL_PLACEHOLDER}b",),
    ]
    assert "1 rows for customers have U+100000" in caplog.text


def run_as_another_client(database: JdbcStore, *statements: str) -> None:
    with closing(
        database.spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def test_other_clients_can_insert_without_ids_between_copies_and_loads(spark, database):
    insert_sql = 'INSERT INTO payments ("payment_failures") VALUES (9)'
    create_schema(database)
    database.append(PAYMENTS, make_df(spark, PAYMENTS, [{"payment_id": 40}]), Load())
    loader = TableLoader(database)
    for _ in range(2):
        run_as_another_client(database, insert_sql)
        batch = make_messages(
            [record(1, payment_failures=count) for count in (1, 2, 3)]
        )
        loader.write(loader.check(make_df(spark, MESSAGES, reversed(batch))), Load())
    payments = collect_sorted_rows(
        database.read(PAYMENTS), PAYMENTS.key, "payment_failures"
    )
    assert payments == list(enumerate([None, 9, 1, 2, 3, 9, 1, 2, 3], start=40))


def test_jdbc_store_uses_table_name_overrides(spark, database):
    mapped_store = JdbcStore(
        spark, database.url, text_type="CLOB", names={USERS.name: "accounts"}
    )
    create_schema(mapped_store)
    # Synthetic test user.
    insert_sql = """INSERT INTO accounts ("nombre", "email") VALUES ('A', 'a@b')"""
    run_as_another_client(database, insert_sql)
    assert collect_sorted_rows(mapped_store.read(USERS), "id", "email") == [(1, "a@b")]
    assert not database.exists(USERS)


def test_foreign_key_violation_rolls_back_entire_load(spark, database):
    create_schema(database)
    df = make_df(spark, PAYMENTS, [{"customer_id": None}, {"customer_id": 404}])
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.append(PAYMENTS, df, Load())
    assert database.read(PAYMENTS).count() == 0
    table_names_df = spark.read.jdbc(
        database.url, "(SELECT tablename FROM sys.systables) AS names"
    )
    assert table_names_df.filter("tablename LIKE 'STAGING%'").count() == 0


def test_deduplicates_staged_rows_after_task_retry(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(self, url, table, **options):
        monkeypatch.undo()
        original_jdbc(self, url, table, **options)
        original_jdbc(self, url, table, mode="append", **options)

    database.create(CUSTOMERS)
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    assert database.append(CUSTOMERS, make_df(spark, CUSTOMERS, [{}, {}]), Load())
    assert collect_sorted_rows(database.read(CUSTOMERS), "customer_id") == [(1,), (2,)]


def test_missing_table_read_and_single_file_append_raise(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ParquetStore(spark, tmp_path).read(CUSTOMERS)
    store = ParquetStore(spark, data_folder(tmp_path))
    with pytest.raises(NotADirectoryError):
        store.append(CUSTOMERS, make_df(spark, CUSTOMERS, [{}]), Load())


def test_run_folders_are_unique_and_under_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, get_shared_folder(spark))
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(shared_folder)


def test_converts_kafka_rows_to_message_schema(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, 0, 123000)
    sent_at_utc = sent_at.replace(tzinfo=timezone.utc)
    kafka_df = spark.createDataFrame(
        [
            (b"a", 1, 5, sent_at_utc),
            (None, 0, 5, sent_at_utc),
            (b"c", 0, 6, sent_at_utc),
        ],
        "value binary, `partition` int, `offset` bigint, `timestamp` timestamp",
    )
    messages_df = from_kafka(kafka_df)
    assert messages_df.dtypes == [(field.name, field.type) for field in MESSAGES.fields]
    assert [row[1:] for row in collect_sorted_rows(messages_df)] == [
        (0, 5, sent_at, None),
        (1, 5, sent_at, b"a"),
        (0, 6, sent_at, b"c"),
    ]


def test_kafka_reads_from_earliest_offset(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "records", options={"minPartitions": "64"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "records",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.write_options()["topic"] == "records"
