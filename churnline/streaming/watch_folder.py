"""Streaming file loader: publish each file once, when it arrives in the landing folder."""

from __future__ import annotations

import time
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.jobs.file_load import published_files
from churnline.model.load import Load
from churnline.operators.files import file_counts, filter_loadable_files
from churnline.sources.landing import (
    LISTING_SCHEMA,
    LandingFolder,
    read_landing_file_stream,
)
from churnline.sources.topics import FolderTopic, Topic
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
)
from churnline.workspace import new_run_folder


def open_processed_files_dataset(
    spark: SparkSession, report_path: str
) -> IncrementalDataset:
    """Open the dataset where `start_folder_watch` writes one row per processed file."""
    schema = """file_path string, modified_at timestamp_ntz,
                layout string, sent bigint, failed bigint"""
    return IncrementalDataset(StoragePath(spark, report_path), schema)


def start_folder_watch(
    files_df: DataFrame,
    topic: Topic,
    report_path: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
) -> StreamingQuery:
    """Publish the JSON values from a file stream and write per-file counts to `report_path`."""
    processed_files = open_processed_files_dataset(files_df.sparkSession, report_path)
    processed_files.location.create_folder()

    def publish_batch(batch_df: DataFrame, load: Load) -> None:
        if not processed_files.has(load):
            _publish(batch_df, topic, processed_files, load)

    return start_foreach_batch(
        filter_loadable_files(files_df), publish_batch, checkpoint, interval
    )


def watch_landing_folder(
    folder: LandingFolder,
    topic: Topic,
    report_path: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
    files_per_batch: int | None = None,
) -> None:
    """Like `start_folder_watch`, for a filesystem folder. Move files in only once fully written.

    The folder is polled because Spark's file source would miss some files. Each batch's file
    manifest is saved in `checkpoint` before publishing, so a restart replays exactly that batch.
    """
    spark = folder.spark
    checkpoint_dir = StoragePath(folder.spark, checkpoint)
    processed_files = open_processed_files_dataset(spark, report_path)
    manifests = IncrementalDataset(checkpoint_dir / "batches", LISTING_SCHEMA)
    processed_files.location.create_folder()
    manifests.location.create_folder()
    watcher_id = next(iter((checkpoint_dir / "watcher").names()), uuid4().hex)
    (checkpoint_dir / "watcher" / watcher_id).create_folder()

    for batch_id in count(max(manifests.count() - 1, 0)):
        load = Load(f"{watcher_id}-{batch_id}")
        while not manifests.has(load):
            new_files_df = folder.listing().join(
                manifests.read(), "file_path", "left_anti"
            )
            if files_per_batch:
                new_files_df = new_files_df.orderBy("modified_at", "file_path").limit(
                    files_per_batch
                )
            if not new_files_df.isEmpty():
                manifests.append(new_files_df, load)
            elif interval == TRIGGER_AVAILABLE_NOW:
                return
            else:
                time.sleep(max(_interval_to_seconds(spark, interval), 1))
        if not processed_files.has(load):
            _publish(
                folder.parts(manifests.read(only=load)),
                topic,
                processed_files,
                Load(load.id, batch_id),
            )


def _publish(
    files_df: DataFrame, topic: Topic, processed_files: IncrementalDataset, load: Load
) -> None:
    with published_files(files_df, topic, load) as split_df:
        processed_files.append(file_counts(split_df, "modified_at"), load)


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0]


def stream_watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a data folder's landing files as they arrive and return totals per landing day."""
    run_dir = new_run_folder(spark, "watch")
    files_df = read_landing_file_stream(spark, folder)
    topic = FolderTopic(spark, f"{run_dir}/topic")
    query = start_folder_watch(
        files_df,
        topic,
        f"{run_dir}/report",
        f"{run_dir}/checkpoint",
        TRIGGER_AVAILABLE_NOW,
    )
    query.awaitTermination()
    return (
        open_processed_files_dataset(spark, f"{run_dir}/report")
        .read()
        .groupBy(F.to_date("modified_at").alias("landing_day"))
        .agg(
            F.count("*").alias("files"),
            *(F.sum(name).alias(name) for name in ("sent", "failed")),
        )
    )
