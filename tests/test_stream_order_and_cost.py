"""Check that folder topics are read in message ID order and micro-batches avoid full history scans."""

from __future__ import annotations

import time

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from churnline.cli import STREAMS
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CUSTOMER_TABLES, CUSTOMERS
from churnline.sources.topics import FolderTopic
from churnline.storage import ParquetStore
from churnline.storage.folders import IncrementalDataset
from churnline.storage.key_index import SLOT_ROWS_SETTING, KeyIndex
from churnline.streaming import alerts, resends
from churnline.streaming.runner import PARTITION_BYTES_SETTING, TRIGGER_AVAILABLE_NOW
from churnline.streaming.tables import start_table_load
from tests.support import (
    data_folder,
    deliver,
    make_messages,
    record,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def uneven_topic(spark, tmp_path_factory) -> FolderTopic:
    """Topic with three messages published in a single load whose first task finishes last."""

    def delay_early_partitions(batches):
        time.sleep(2 - TaskContext.get().partitionId())
        yield from batches

    values = [
        record(1, age=11, churn=0),
        record(1, age=99, churn=1),
        record(1, age=11, churn=0),
    ]
    df = spark.range(3, numPartitions=3).selectExpr(
        f"array{tuple(values)}[int(id)] AS value"
    )
    topic = FolderTopic(spark, tmp_path_factory.mktemp("topic"), files_per_batch=1)
    topic.publish(df.mapInArrow(delay_early_partitions, df.schema), Load())
    return topic


def test_first_published_message_creates_customer(spark, uneven_topic, tmp_path):
    store = ParquetStore(spark, tmp_path)
    start_table_load(
        uneven_topic, store, tmp_path / "progress", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    assert collect_sorted_rows(store.read(CUSTOMERS), CUSTOMER_KEY, "age") == [(1, 11)]


def test_deduplication_keeps_first_published_message(spark, uneven_topic, tmp_path):
    paths = (str(tmp_path / "kept"), str(tmp_path / "progress"))
    resends.start_resend_filter(
        uneven_topic, *paths, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    deduplicated_ids = collect_sorted_rows(
        resends.read_kept(spark, paths[0]), "message_id"
    )
    assert (
        deduplicated_ids == collect_sorted_rows(uneven_topic.read(), "message_id")[:2]
    )


@pytest.mark.parametrize("distinct", [40, 160])
def test_messages_per_task_stay_bounded_as_backlog_grows(
    spark, tmp_path, at_both_sizes, distinct
):
    # Synthetic records of about 1 KB, each sent twice.
    messages = make_messages(
        [record(i, location="x" * 1000) for i in range(distinct)] * 2
    )
    deliver(tmp_path / "topic", messages)
    topic = FolderTopic(spark, tmp_path / "topic")
    output_path = str(tmp_path / "kept")
    small_partition_conf = {
        PARTITION_BYTES_SETTING: "20000",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        query = resends.start_resend_filter(
            topic, output_path, f"{tmp_path}/progress", TRIGGER_AVAILABLE_NOW
        )
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"

    deduplicated_df = FolderTopic(spark, output_path).read()
    rows_by_mtime = collect_sorted_rows(
        deduplicated_df, "_metadata.file_modification_time", "message_id", "value"
    )
    assert [row[1:] for row in rows_by_mtime] == [
        (m["message_id"], m["value"]) for m in messages[:distinct]
    ]
    rows_per_task_df = deduplicated_df.groupBy("_metadata.file_name").count()
    assert max(collect_sorted_rows(rows_per_task_df, "count")) <= (20,)


def test_transitions_follow_publish_order(spark, uneven_topic, tmp_path):
    store = ParquetStore(spark, data_folder(tmp_path / "tables"))
    paths = (str(tmp_path / "events"), str(tmp_path / "progress"))
    alerts.start_transitions(
        uneven_topic, store, *paths, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    events = collect_sorted_rows(alerts.read_transitions(spark, paths[0]))
    assert [event[-1] for event in events] == ["churned", "returned"]


def test_rejects_out_of_order_batch(spark, tmp_path):
    for messages in (
        make_messages([record(1)], first_id=10),
        [],
        make_messages([record(2)], first_id=5),
    ):
        deliver(tmp_path / "topic", messages)
    topic = FolderTopic(spark, tmp_path / "topic", files_per_batch=1)
    paths = (str(tmp_path / "kept"), str(tmp_path / "progress"))
    with pytest.raises(
        StreamingQueryException, match="Message 5 comes after message 10"
    ):
        resends.start_resend_filter(
            topic, *paths, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_rows(resends.read_kept(spark, paths[0]), CUSTOMER_KEY) == [
        (1,)
    ]


@pytest.mark.parametrize("name", ["load", "drop-resends", "transitions", "billing"])
def test_later_batches_do_not_list_full_history(spark, tmp_path, monkeypatch, name):
    full_read_batch_ids = []

    def track_full_reads(self, only=None, original_read=IncrementalDataset.read):
        if only is None:
            full_read_batch_ids.append(
                spark.sparkContext.getLocalProperty("streaming.sql.batchId")
            )
        return original_read(self, only)

    for i in range(4):
        deliver(tmp_path / "topic", make_messages([record(i % 3, churn=i % 2)], i))
    topic = FolderTopic(spark, tmp_path / "topic", files_per_batch=1)
    store = ParquetStore(spark, tmp_path / "tables")
    store.create_missing(CUSTOMER_TABLES)
    output_path = str(tmp_path / "output")
    stream_args = (str(tmp_path / "progress"), TRIGGER_AVAILABLE_NOW)
    monkeypatch.setattr(IncrementalDataset, "read", track_full_reads)
    if name == "load":
        query = start_table_load(topic, store, *stream_args)
    else:
        query = STREAMS[name].start(
            topic, *[store] * STREAMS[name].needs_tables, output_path, *stream_args
        )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3 and set(full_read_batch_ids) - {None} == {
        "0",
        "1",
    }
    assert store.read(CUSTOMERS).count() == (3 if name == "load" else 0)


def get_scan_metrics(df) -> tuple[int, int]:
    """Return the number of files and rows scanned by an already executed query."""
    leaf_nodes = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaf_nodes.apply(i).metrics() for i in range(leaf_nodes.size())]
    file_scan_metrics = [
        metrics for metrics in leaf_metrics if metrics.contains("numFiles")
    ]
    metric_names = ("numFiles", "numOutputRows")
    return tuple(
        sum(metrics.apply(name).value() for metrics in file_scan_metrics)
        for name in metric_names
    )


def test_lookup_scan_cost_stays_bounded_as_table_grows(spark):
    batch_size, scan_metrics = 5000, []
    index = KeyIndex(lambda: spark.range(batch_size), "id")
    with settings(
        spark, {SLOT_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    ):
        index.rows_for(spark.range(1), 1)
        for table_size in range(batch_size, 17 * batch_size, batch_size):
            matched_df = index.rows_for(
                spark.sql(f"VALUES 7L, {table_size - 1}L, {table_size}L AS t(id)"), 3
            )
            assert sorted(matched_df.collect()) == [(7,), (table_size - 1,)]
            scan_metrics.append(get_scan_metrics(matched_df))
            index.add(spark.range(table_size, table_size + batch_size), batch_size)
    max_files, max_rows = map(max, zip(*scan_metrics))
    assert max_files <= 3 * 8 and max_rows <= 3 * 3 * 200
