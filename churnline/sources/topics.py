"""Message topics backed by Kafka or a folder of Parquet files.

Both return the `MESSAGES` schema. `message_id` is unique and reflects arrival order.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.load import Load
from churnline.model.tables import MAX_KAFKA_PARTITIONS, MESSAGES
from churnline.sources.scans import to_utc_sql, stream_parquet
from churnline.storage import Data, ParquetStore, open_store
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.workspace import ensure_parallelism

# Per-core micro-batch size for a stream working through a folder topic's backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


class Topic(Protocol):
    # Whether each micro-batch must have higher ids than all previous batches.
    ids_ascend: bool

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream messages as they arrive, starting from the earliest."""

    def publish(self, messages: DataFrame, load: Load) -> None:
        """Publish the string or binary `value` column as one keyless message per row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector in the session.

    `options` are passed through to the connector: `maxOffsetsPerTrigger`, `minPartitions`, `kafka.*`.
    Publishing is at-least-once: it waits for broker acknowledgement, and retried tasks resend rows.
    """

    spark: SparkSession
    brokers: str
    name: str
    tolerate_lost_offsets: bool = True
    options: Mapping[str, str] = field(default_factory=dict)
    ids_ascend = False

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self.read_options()))

    def read_stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame, load: Load) -> None:
        values = messages.selectExpr("CAST(value AS binary) AS value")
        values.write.save(format="kafka", mode="append", **self.write_options())

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not self.tolerate_lost_offsets).lower(),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `MESSAGES` schema, with UTC timestamps."""
    return df.selectExpr(
        f"`offset` * {MAX_KAFKA_PARTITIONS} + `partition` AS message_id",
        "`partition` AS topic_partition",
        "`offset` AS topic_offset",
        f"{to_utc_sql('`timestamp`')} AS sent_at",
        "value",
    )


class FolderTopic:
    """A Parquet-backed topic, used for Kafka exports or to pass messages between two jobs.

    Streams read the oldest files first, so newer files must contain higher ids. `publish` ensures
    this and is idempotent per load, assuming a single writer. Gaps in ids and offsets are allowed.

    Batches are limited to `files_per_batch` files or otherwise, if `bounded`, sized for the cluster.
    `extra_columns` is the DDL for any columns published and read in addition to `value`.
    """

    ids_ascend = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        bounded: bool = True,
        extra_columns: str = "",
    ):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self._bounded = bounded
        self._location = StoragePath(spark, path)
        schema = ", ".join(filter(None, [MESSAGES.schema, extra_columns]))
        self._loads = IncrementalDataset(self._location, schema)
        self._highest_id = self._newest_time = -1
        self._last_load: Load | None = None

    def read(self) -> DataFrame:
        return self._loads.read()

    def read_stream(self) -> DataFrame:
        bytes_per_batch = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        limits = self.files_per_batch, bytes_per_batch if self._bounded else None
        return stream_parquet(self._location, self._loads.schema, MESSAGES.key, *limits)

    def publish(self, messages: DataFrame, load: Load) -> None:
        """Publish `messages` with one new topic partition per task, so ids follow the input order."""
        self._catch_up()
        first_id = ((self._highest_id >> _ROW_BITS) + 1) << _ROW_BITS
        with_ids = messages.withColumn(
            "message_id", F.monotonically_increasing_id() + first_id
        )
        topic_rows = with_ids.selectExpr(
            "* EXCEPT (value)",
            f"CAST(shiftright(message_id, {_ROW_BITS}) AS int) AS topic_partition",
            f"message_id & {2**_ROW_BITS - 1} AS topic_offset",
            f"{load.time_sql} AS sent_at",
            "CAST(value AS binary) AS value",
        )
        self._append(topic_rows, load)

    def forward(self, messages: DataFrame, load: Load) -> bool:
        """Append another topic's messages with their original ids, unless the load already exists."""
        self._catch_up()
        return self._append(messages.orderBy("message_id"), load)

    def _append(self, df: DataFrame, load: Load) -> bool:
        def write_files(folder: StoragePath) -> None:
            df.write.parquet(folder.path)
            folder.date_parts_in_order(
                after=max(self._newest_time, time.time_ns() // 10**6)
            )

        written = self._loads.append_with(write_files, load)
        self._last_load = load
        return written

    def _catch_up(self) -> None:
        """Refresh the id and file mtime high-water marks. Only the first call needs a full scan."""
        self._location.create_folder()
        new_messages = self._loads.read(only=self._last_load)
        max_id, max_mtime = new_messages.selectExpr(
            "nvl(max(message_id), -1)",
            "nvl(max(unix_millis(_metadata.file_modification_time)), -1)",
        ).first()
        self._highest_id = max(self._highest_id, max_id)
        self._newest_time = max(self._newest_time, max_mtime)


def open_stored_topic(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> FolderTopic:
    """Open a data folder's `topic_messages` table as a topic.

    A copied table's file modification times don't reflect id order, so it defaults to one batch.
    """
    path = ParquetStore(spark, folder).path(MESSAGES)
    return FolderTopic(spark, path, files_per_batch, bounded=False)


def read_stored_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Read the `topic_messages` table, partitioned so that parsing can use all cores."""
    return ensure_parallelism(open_store(spark, data).read(MESSAGES), MESSAGES.key)
