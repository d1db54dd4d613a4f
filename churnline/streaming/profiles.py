"""Flatten each message into nine profile fields and export them as JSON Lines."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY, PROFILE_FIELDS, build_flat_schema
from churnline.operators.records import flatten_profiles
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
)
from churnline.workspace import new_run_folder


def start_profile_export(
    topic: Topic,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
    afresh: bool = False,
) -> StreamingQuery:
    """Write one JSON line per message. Null fields are omitted, so unparseable messages become `{}`.

    By default, the job resumes from its checkpoint. With `afresh`, it replays from the earliest
    message into a new generation of the output and checkpoint. Previous output is archived to
    `<output>-superseded`, so readers of `output` do not see duplicates.
    """
    messages = topic.read_stream()
    output_dir, checkpoint_dir = (
        StoragePath(messages.sparkSession, path) for path in (output, checkpoint)
    )
    generations = [*output_dir.generations(), *checkpoint_dir.generations()]
    generation = (
        max(generations, default=-1) + 1 if afresh else max(generations, default=0)
    )
    dataset = _open_profiles_dataset(output_dir, generation)
    dataset.location.create_folder()
    for old_generation in output_dir.generations()[1:]:
        archive_dir = (
            StoragePath(output_dir.spark, f"{output_dir.path}-superseded")
            / uuid4().hex[:12]
        )
        archive_dir.create_folder()
        output_dir.generation(old_generation).rename_to(
            archive_dir.generation(old_generation)
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        if not batch_df.isEmpty():
            dataset.append(flatten_profiles(batch_df), load)

    return start_foreach_batch(
        messages, write_batch, checkpoint_dir.generation(generation).path, interval
    )


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported profiles from the latest generation."""
    output_dir = StoragePath(spark, output)
    return _open_profiles_dataset(
        output_dir, max(output_dir.generations(), default=0)
    ).read()


def _open_profiles_dataset(output: StoragePath, generation: int) -> IncrementalDataset:
    return IncrementalDataset(
        output.generation(generation), build_flat_schema(PROFILE_FIELDS), "json"
    )


def stream_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the topic stored in `folder` to JSON and read the exported profiles back."""
    run_dir = new_run_folder(spark, "profiles")
    args = (
        open_stored_topic(spark, folder),
        f"{run_dir}/profiles",
        f"{run_dir}/checkpoint",
        TRIGGER_AVAILABLE_NOW,
    )
    start_profile_export(*args).awaitTermination()
    return read_profiles(spark, f"{run_dir}/profiles")


def stream_replay_from_start(spark: SparkSession, folder: str) -> DataFrame:
    """Stop an export after its first batch, replay from the start, and summarize the rebuilt output."""
    run_dir = new_run_folder(spark, "replay")
    args = (f"{run_dir}/profiles", f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW)
    initial_query = start_profile_export(
        open_stored_topic(spark, folder, files_per_batch=1), *args
    )
    while (
        not initial_query.awaitTermination(0.1) and initial_query.lastProgress is None
    ):
        continue
    initial_query.stop()
    start_profile_export(
        open_stored_topic(spark, folder), *args, afresh=True
    ).awaitTermination()
    return (
        read_profiles(spark, f"{run_dir}/profiles")
        .groupBy("plan_type", "churn")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(CUSTOMER_KEY).alias("customers"),
        )
    )
