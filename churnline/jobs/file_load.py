"""Publish landing files to a topic as JSON values or raw lines, and report the results."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnline.functions.json_text import json_type
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.operators import files as file_ops
from churnline.operators.joins import union_all
from churnline.operators.records import read_records
from churnline.sources.landing import LandingFolder, read_landing_files
from churnline.sources.topics import FolderTopic, Topic
from churnline.storage import Data
from churnline.workspace import cached, run_in_parallel, materialize, new_run_folder

log = logging.getLogger(__name__)

# Lineage columns a folder topic stores per value: the source file and position in the file chunk.
ORIGIN_SCHEMA = "file_path string, position bigint"

_COUNTS = ("files", "sent", "failed", "raw_lines")


class FolderReport(NamedTuple):
    """Per-file counts, rejected lines with line numbers, and unreadable files with causes."""

    counts: DataFrame
    failed_lines: DataFrame
    unreadable: DataFrame

    def counts_with_causes(self) -> DataFrame:
        return self.counts.join(self.unreadable, "file_path", "left")

    def account(self) -> DataFrame:
        """Combine the report into one audit table keyed by `file_path` and `line_number`.

        File-level rows have a null line number, the number of messages `sent`, and an `outcome`
        of `unreadable` (with a `cause`), `failed` if any line was rejected, or `clean`.
        Each rejected `line` also has its own row, with the outcome `refused`.
        """
        file_rows = self.counts_with_causes().selectExpr(
            "*",
            """CASE WHEN layout = 'unreadable' THEN 'unreadable'
                    WHEN failed > 0 THEN 'failed'
                    ELSE 'clean' END AS outcome""",
        )
        line_rows = self.failed_lines.selectExpr(
            "*", "'refused' AS outcome", "0L AS sent"
        )
        columns = ["file_path", "line_number", "outcome", "sent", "cause", "line"]
        return union_all([file_rows, line_rows]).select(columns)


@contextmanager
def published_files(files: DataFrame, topic: Topic, load: Load) -> Iterator[DataFrame]:
    """Publish each JSON value in `files` and yield the parsed files, cached for the block."""
    with cached(file_ops.split_files(files).drop("content")) as parsed_files:
        is_unreadable = F.col("layout") == "unreadable"
        complete_files = (
            file_ops.exclude_incomplete_files(parsed_files, is_unreadable)
            if _is_chunked(files)
            else parsed_files
        )
        topic.publish(file_ops.explode_file_values(complete_files), load)
        yield complete_files


def publish_files(files: DataFrame, topic: Topic) -> DataFrame:
    """Publish each JSON value in `files` and return `layout`, `sent` and `failed` per file."""
    with published_files(files, topic, Load()) as parsed_files:
        return materialize(file_ops.file_counts(parsed_files))


def publish_folder(folder: LandingFolder, topic: Topic) -> FolderReport:
    """Publish a folder like `publish_files`. Oversized or corrupt files do not block the rest."""
    with published_files(folder.parts(), topic, Load()) as parsed_files:
        report_fns = (
            file_ops.file_counts,
            file_ops.failed_lines,
            file_ops.unreadable_files,
        )
        return FolderReport(
            *run_in_parallel(
                folder.spark, materialize, [fn(parsed_files) for fn in report_fns]
            )
        )


def load_folder(folder: LandingFolder, topic: Topic, audit_path: str) -> DataFrame:
    """Publish a folder, save its `FolderReport.account` audit table to a new path and return it."""
    report = publish_folder(folder, topic)
    report.account().write.parquet(audit_path)
    log_total(report.counts)
    return folder.spark.read.parquet(audit_path)


def publish_raw_lines(files: DataFrame, topic: Topic) -> DataFrame:
    """Publish each stripped, non-blank line unparsed and return the `sent` count per file."""
    with cached(
        files.withColumn("values", file_ops.raw_lines()).drop("content")
    ) as file_lines:
        is_unreadable = F.col("values").isNull()
        complete_files = (
            file_ops.exclude_incomplete_files(file_lines, is_unreadable)
            if _is_chunked(files)
            else file_lines
        )
        topic.publish(file_ops.explode_file_values(complete_files), Load())
        counts = complete_files.groupBy("file_path").agg(
            F.expr("nvl(sum(array_size(values)), 0) AS sent"),
            F.bool_or(is_unreadable).cast("bigint").alias("failed"),
        )
        if _is_chunked(files):
            counts = counts.join(
                file_ops.unreadable_files(complete_files), "file_path", "left"
            )
        return materialize(counts)


def _is_chunked(files: DataFrame) -> bool:
    """Check whether the rows are file chunks from a `LandingFolder` rather than whole files."""
    return "part" in files.columns


def with_total(counts: DataFrame) -> DataFrame:
    """Add `files`, `outcome` and a total row (null `file_path`) to the per-file counts."""
    per_file = counts.withColumn("files", F.lit(1).cast("bigint"))
    sum_exprs = [
        f"nvl(sum({name}), 0) AS {name}" for name in _COUNTS if name in per_file.columns
    ]
    return union_all([per_file, per_file.selectExpr(*sum_exprs)]).selectExpr(
        "*",
        """CASE WHEN failed > 0 THEN 'failed'
                WHEN files > 0 THEN 'clean'
                ELSE 'empty' END AS outcome""",
    )


def log_total(counts: DataFrame) -> Row:
    """Log the `files`, `sent` and `failed` totals and return them with the `outcome`."""
    total = with_total(counts).filter("file_path IS NULL").collect()[0]
    level = logging.WARNING if total.failed else logging.INFO
    log.log(
        level, "%d files: %d sent, %d failed", total.files, total.sent, total.failed
    )
    return total


def files_to_topic(spark: SparkSession, data: Data) -> DataFrame:
    """Publish every JSON value in the landing files to a new topic and return its messages."""
    topic = FolderTopic(
        spark, new_run_folder(spark, "files-to-topic"), extra_columns=ORIGIN_SCHEMA
    )
    log_total(
        publish_files(
            file_ops.filter_loadable_files(read_landing_files(spark, data)), topic
        )
    )
    messages = topic.read().selectExpr(
        "file_path", "position", "CAST(value AS string) AS value"
    )
    return read_records(messages, [CUSTOMER_KEY]).select(
        "file_path",
        "position",
        json_type(F.col("value")).alias("json_type"),
        CUSTOMER_KEY,
        "value",
    )


def lines_to_topic(spark: SparkSession, data: Data) -> DataFrame:
    """Publish every non-blank line in the landing files to a new topic and return its messages."""
    topic = FolderTopic(
        spark, new_run_folder(spark, "lines-to-topic"), extra_columns=ORIGIN_SCHEMA
    )
    files = file_ops.filter_loadable_files(read_landing_files(spark, data))
    log_total(publish_raw_lines(files, topic))
    return topic.read().selectExpr("file_path", "CAST(value AS string) AS value")


def file_load_report(spark: SparkSession, data: Data) -> DataFrame:
    """Dry-run both loaders and return the sent and failed counts per file, with totals."""
    files = file_ops.filter_loadable_files(read_landing_files(spark, data))
    raw_line_count = F.array_size(file_ops.raw_lines()).cast("bigint")
    parsed_files = file_ops.split_files(files).withColumn("raw_lines", raw_line_count)
    report = with_total(materialize(file_ops.file_counts(parsed_files, "raw_lines")))
    return report.select("file_path", "layout", *_COUNTS, "outcome")


def failed_json_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Return lines rejected as invalid JSON, with file path and line number for correction."""
    parsed_files = file_ops.split_files(
        file_ops.filter_loadable_files(read_landing_files(spark, data))
    )
    return file_ops.explode_with_file(parsed_files, "failures", "failure").selectExpr(
        "file_path",
        "CAST(failure.line_number AS bigint) AS line_number",
        "failure.line",
    )
