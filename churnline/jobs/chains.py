"""End-to-end pipelines from landing files, through a topic, to the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnline.jobs.file_load import ORIGIN_SCHEMA, log_total, publish_files
from churnline.model.load import Load
from churnline.model.tables import MESSAGES
from churnline.operators.files import explode_json_arrays, filter_loadable_files
from churnline.plans.churn_view import churn_analysis
from churnline.sources.landing import read_landing_files
from churnline.sources.topics import FolderTopic
from churnline.storage import Data, ParquetStore
from churnline.streaming.profiles import read_profiles, start_profile_export
from churnline.streaming.runner import TRIGGER_AVAILABLE_NOW
from churnline.streaming.tables import start_table_load
from churnline.workspace import new_run_folder


def build_analysis(files: DataFrame, output_dir: str) -> DataFrame:
    """Publish `files`, load their messages into tables and return the resulting churn view.

    `output_dir` holds the topic, tables and checkpoint; later calls append more files to them.
    A customer's first record is determined by file path order. Messages include their file path
    and are loaded in a single batch, so their payloads do not need to be sorted.
    """
    spark = files.sparkSession
    store = ParquetStore(spark, output_dir)
    topic = FolderTopic(
        spark, store.path(MESSAGES), bounded=False, extra_columns=ORIGIN_SCHEMA
    )
    log_total(publish_files(filter_loadable_files(files), topic))
    load_args = (topic, store, f"{output_dir}/checkpoint", TRIGGER_AVAILABLE_NOW)
    start_table_load(
        *load_args, first_by="struct(file_path, message_id)"
    ).awaitTermination()
    return churn_analysis(spark, store)


def files_to_churn_analysis(spark: SparkSession, data: Data) -> DataFrame:
    """Load only the landing files into six new tables and return their churn view."""
    return build_analysis(
        read_landing_files(spark, data), new_run_folder(spark, "files-to-analysis")
    )


def array_files_to_json(spark: SparkSession, data: Data) -> DataFrame:
    """Publish the elements of files that hold a single JSON array and export them as profiles."""
    run_dir = new_run_folder(spark, "arrays-to-json")
    topic = FolderTopic(spark, f"{run_dir}/topic")
    topic.publish(explode_json_arrays(read_landing_files(spark, data)), Load())
    output_dir = f"{run_dir}/profiles"
    start_profile_export(
        topic, output_dir, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return read_profiles(spark, output_dir)
