"""Test the streaming six-table load across multiple batches, failures and restarts."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from churnline.jobs.table_load import TableLoader
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMER_TABLES,
    CUSTOMERS,
    ERRORS,
    MESSAGES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USAGE,
)
from churnline.plans.churn_view import churn_analysis, count_rows_per_customer
from churnline.sources.topics import FolderTopic
from churnline.sql_statements import load_statement
from churnline.storage import LayeredStore, ParquetStore
from churnline.streaming.runner import TRIGGER_AVAILABLE_NOW
from churnline.streaming.tables import start_table_load
from tests.support import (
    assert_same_rows,
    data_folder,
    deliver,
    connect_duckdb,
    make_df,
    make_message,
    make_messages,
    get_physical_plan,
    record,
    collect_sorted_rows,
)

LOAD_TIME = datetime(2024, 3, 10, 2, 30)


class FailingStore(ParquetStore):
    def __init__(self, spark, folder, table, batch_id):
        super().__init__(spark, folder)
        self.failing = (table, batch_id)

    def append(self, table, df, load):
        if (table, load.batch_id) == self.failing:
            raise OSError("disk full")
        return super().append(table, df, load)


def load_batch(loader: TableLoader, batch_df, load: Load):
    return loader.write(loader.check(batch_df), load)


def catch_up(store, tmp_path: Path, checkpoint_name: str = "checkpoint") -> list[int]:
    """Load available messages, one file per micro-batch, and return the non-empty batch IDs."""
    topic = FolderTopic(store.spark, tmp_path / "topic", files_per_batch=1)
    query = start_table_load(
        topic, store, tmp_path / checkpoint_name, TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    return [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ]


def test_load_assigns_ids_applies_defaults_and_records_errors(spark, tmp_path):
    base_dir = data_folder(
        tmp_path / "base",
        customers=[{"customer_id": 1, "age": 70}],
        usage_data=[{"usage_id": 2**40, "customer_id": 1}],
    )
    store = LayeredStore(
        ParquetStore(spark, base_dir), ParquetStore(spark, tmp_path / "added")
    )
    payloads = [
        record(2, gender="x" * 11),
        record(2, age=20),
        record(1, age=30),
        record(2, age=21),
    ]
    batch_df = make_df(
        spark, MESSAGES, reversed(make_messages([*payloads, None]))
    ).repartition(3)

    report = load_batch(TableLoader(store), batch_df, Load(batch_id=7, time=LOAD_TIME))

    assert report.parsed == 4
    assert report.written == {"customers": 1, ERRORS.name: 1} | {
        t.name: 3 for t in CHILD_TABLES
    }
    assert collect_sorted_rows(
        store.read(CUSTOMERS), CUSTOMER_KEY, "age", "created_at"
    ) == [
        (1, 70, None),
        (2, 20, LOAD_TIME),
    ]
    usage_rows = collect_sorted_rows(
        store.read(USAGE), "usage_id", CUSTOMER_KEY, "usage_month"
    )
    assert [row[1:] for row in usage_rows] == [
        (1, None),
        *((n, date(2024, 3, 10)) for n in (2, 1, 2)),
    ]
    assert collect_sorted_rows(store.read(SUBSCRIPTIONS), "start_date") == [(None,)] * 3
    assert collect_sorted_rows(store.read(ERRORS)) == [
        (1, 7, "value_too_long", LOAD_TIME, payloads[0], LOAD_TIME)
    ]


def test_surrogate_keys_are_sequential_for_sparse_message_ids(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    loader = TableLoader(store)
    sparse_id_messages = [
        make_message(n, record(n), minute=0) for n in (2**63 - 1, -(2**63), 5)
    ]
    for _ in range(2):
        load_batch(loader, make_df(spark, MESSAGES, sparse_id_messages), Load())
    expected = list(enumerate([-(2**63), 5, 2**63 - 1] * 2, start=1))
    assert (
        collect_sorted_rows(store.read(PAYMENTS), PAYMENTS.key, CUSTOMER_KEY)
        == expected
    )


class PlanRecordingStore(ParquetStore):
    """Records the physical plan of the last DataFrame appended to each table."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.plans = {}

    def append(self, table, df, load):
        self.plans[table] = get_physical_plan(df)
        return super().append(table, df, load)


@pytest.mark.parametrize(
    "message_id", ["place * 65536 + part", "shiftleft(part, 33) + place"]
)
def test_key_generation_across_partitions_avoids_sort_and_checkpoint(
    spark, tmp_path, message_id
):
    offsets_df = spark.range(12).selectExpr(
        "id", "id DIV 4 AS part", "part * 1000000 + id AS place"
    )
    batch_df = offsets_df.selectExpr(
        f"{message_id} AS message_id",
        "int(part) AS topic_partition",
        "to_json(struct(id AS customer_id)) AS value",
    )
    store = PlanRecordingStore(spark, tmp_path)
    load_batch(TableLoader(store), batch_df, Load())
    assert collect_sorted_rows(
        store.read(PAYMENTS), PAYMENTS.key, CUSTOMER_KEY
    ) == list(enumerate(range(12), start=1))
    assert not re.search(r"\bSort\b|ExistingRDD|partitioning", store.plans[PAYMENTS])


def test_filtering_few_rejected_records_preserves_parallelism(
    spark, tmp_path, as_if_large
):
    store = PlanRecordingStore(spark, tmp_path)
    payloads = [*map(record, range(100)), "oops"]
    load_batch(
        TableLoader(store), make_df(spark, MESSAGES, make_messages(payloads)), Load()
    )
    assert "Coalesce" not in store.plans[ERRORS]
    assert store.plans[ERRORS].index("Exchange") < store.plans[ERRORS].index("Filter")


def test_keep_keyless_loads_messages_without_customer_id(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    keyless_payloads = [
        "oops",
        record(None, payment_failures=2),
        record(None, gender="x" * 11),
    ]
    payloads = [*keyless_payloads, record(1), " "]
    loader = TableLoader(store, keep_keyless=True)
    load_batch(loader, make_df(spark, MESSAGES, make_messages(payloads)), Load())
    assert collect_sorted_rows(store.read(CUSTOMERS), CUSTOMER_KEY) == [(1,)]
    assert collect_sorted_rows(
        store.read(PAYMENTS), CUSTOMER_KEY, "payment_failures", "discount_applied"
    ) == [
        (None, None, False),
        (None, 2, False),
        (1, None, False),
    ]
    assert collect_sorted_rows(store.read(ERRORS), "error_reason") == [
        ("value_too_long",)
    ]


def test_empty_batch_writes_nothing(spark, tmp_path):
    loader = TableLoader(ParquetStore(spark, tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    for payloads in ([], [None, " "]):
        assert (
            load_batch(
                loader, make_df(spark, MESSAGES, make_messages(payloads)), Load()
            ).parsed
            == 0
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_load_is_independent_of_batch_boundaries(spark, tmp_path, data_root):
    data_dir = data_root / "sf0.001"
    rows = (
        pq.read_table(data_dir / "topic_messages.parquet")
        .sort_by("message_id")
        .to_pylist()
    )
    for batch_rows in (rows[:1], rows[1:250], [], rows[250:]):
        deliver(tmp_path / "topic", batch_rows)
    store = LayeredStore(
        ParquetStore(spark, data_dir), ParquetStore(spark, tmp_path / "added")
    )
    catch_up(store, tmp_path)

    expected = connect_duckdb(data_dir).sql(load_statement("stream_to_tables"))
    for table in CUSTOMER_TABLES:
        columns = [name for name in table.columns if name in LEAF_FIELDS]
        expected_rows = (
            expected.filter(f"table_name = '{table.name}'").select(*columns).fetchall()
        )
        assert_same_rows(
            collect_sorted_rows(store.read_added(table), *columns), expected_rows
        )
        keys = collect_sorted_rows(store.read(table), table.key)
        assert len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    "table", [CUSTOMERS, PAYMENTS, ERRORS], ids=lambda table: table.name
)
def test_restart_completes_interrupted_batch(spark, tmp_path, table):
    for batch_id in range(3):
        payloads = [record(1), record(2 + batch_id), f"broken {batch_id}"]
        deliver(tmp_path / "topic", make_messages(payloads, first_id=10 * batch_id))
    with pytest.raises(StreamingQueryException, match="disk full"):
        catch_up(FailingStore(spark, tmp_path / "tables", table, batch_id=1), tmp_path)

    store = ParquetStore(spark, tmp_path / "tables")
    assert catch_up(store, tmp_path) == [1, 2]
    assert collect_sorted_rows(count_rows_per_customer(store)) == [
        (1, 1, 3, 3, 3, 3, 3),
        *((customer_id, 1, 1, 1, 1, 1, 1) for customer_id in (2, 3, 4)),
    ]
    assert collect_sorted_rows(store.read(ERRORS), "batch_id", "raw_data") == [
        (batch_id, f"broken {batch_id}") for batch_id in range(3)
    ]
    for target_table in (*CHILD_TABLES, ERRORS):
        keys = collect_sorted_rows(store.read(target_table), target_table.key)
        assert len(set(keys)) == len(keys)


def test_load_is_unaffected_by_task_retries_and_cache_eviction(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    class CacheClearingStore(ParquetStore):
        def append(self, table, df, load):
            spark.catalog.clearCache()
            return super().append(table, df, load)

    rows = [(record(n % 3, tenure_months=n),) for n in range(30)]
    topic = FolderTopic(spark, tmp_path / "topic")
    store = CacheClearingStore(spark, tmp_path)
    topic.publish(
        inject_task_failures(spark.createDataFrame(rows, "value string").coalesce(2)),
        Load(),
    )
    load_batch(TableLoader(store), inject_task_failures(topic.read()), Load())
    assert collect_sorted_rows(count_rows_per_customer(store)) == [
        (n, 1, 10, 10, 10, 10, 10) for n in range(3)
    ]
    loaded_rows = collect_sorted_rows(
        store.read(SUBSCRIPTIONS), SUBSCRIPTIONS.key, "tenure_months"
    )
    assert loaded_rows == list(enumerate(range(30), start=1))


def test_new_checkpoint_replays_topic(spark, tmp_path):
    deliver(tmp_path / "topic", make_messages([record(1)]))
    store = ParquetStore(spark, tmp_path / "tables")
    assert [catch_up(store, tmp_path, name) for name in ("one", "one", "two")] == [
        [0],
        [],
        [0],
    ]
    assert (
        churn_analysis(spark, store).count()
        == spark.table("churn_analysis").count()
        == 2**5
    )


def test_running_stream_processes_new_messages(spark, tmp_path):
    deliver(tmp_path / "topic", make_messages([record(1)]))
    store = ParquetStore(spark, tmp_path / "tables")
    topic = FolderTopic(spark, tmp_path / "topic")
    query = start_table_load(topic, store, tmp_path / "checkpoint", "1 second")
    try:
        query.processAllAvailable()
        topic.publish(spark.createDataFrame([(record(2),)], "value string"), Load())
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(CUSTOMERS), CUSTOMER_KEY) == [(1,), (2,)]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
