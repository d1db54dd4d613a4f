"""Helpers for starting micro-batch streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnline.model.load import Load
from churnline.sources.topics import Topic
from churnline.storage.folders import StoragePath
from churnline.workspace import cached

# A job's trigger `interval` is a duration such as "10 seconds", or one of these constants.
TRIGGER_IMMEDIATE = "0 seconds"
TRIGGER_AVAILABLE_NOW = "until caught up"

PARTITION_BYTES_SETTING = "spark.churnline.partitionBytes"
DEFAULT_PARTITION_BYTES = 64 * 2**20
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, Load], object],
    checkpoint: str,
    interval: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch. If it raises, the query fails without committing it.

    A restart replays the uncommitted batch with the same load id. The load id includes the query
    id, which Spark stores in the checkpoint, so another query's batches are never mistaken for
    ones that were already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The query id is not visible; PYSPARK_PIN_THREAD must not be false"
            )
        batch_fn(batch_df, Load(f"{query_id}-{batch_id}", batch_id))

    is_available_now = interval == TRIGGER_AVAILABLE_NOW
    trigger = (
        {"availableNow": True} if is_available_now else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_ordered_foreach_batch(
    topic: Topic,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, Load], object],
    checkpoint: str,
    interval: str,
    cache: bool = True,
) -> StreamingQuery:
    """Like `start_foreach_batch`, for jobs whose result depends on `message_id` order.

    The query fails before writing if a batch has ids below the high-water mark of earlier batches.
    With `cache`, the order check and `batch_fn` share a single read of the batch.
    """

    def process_ordered_batch(batch_df: DataFrame, load: Load) -> None:
        max_ids_dir = StoragePath(batch_df.sparkSession, checkpoint) / "highest-ids"
        previous_max_ids = [
            int(name) for name in (max_ids_dir / str(load.batch_id - 1)).names()
        ]
        with cached(batch_df) if cache else nullcontext():
            min_id, max_id = batch_df.selectExpr(
                "min(message_id)", "max(message_id)"
            ).first()
            if (
                min_id is not None
                and previous_max_ids
                and min_id < max(previous_max_ids)
            ):
                raise ValueError(
                    f"Message {min_id} comes after message {max(previous_max_ids)}: the topic's newer files"
                    " must hold the higher ids. Publish it anew, or read it in one batch."
                )
            batch_fn(batch_df, load)
        for high_water_mark in previous_max_ids if max_id is None else [max_id]:
            (max_ids_dir / f"{load.batch_id}/{high_water_mark}").create_folder()

    handler = process_ordered_batch if topic.ids_ascend else batch_fn
    return start_foreach_batch(stream_df, handler, checkpoint, interval)


@contextmanager
def sized_shuffles(batch_df: DataFrame, size_bytes: int) -> Iterator[None]:
    """Temporarily increase shuffle partitions if a micro-batch of `size_bytes` needs more.

    A backlog can be far larger than the batches the session was tuned for. Each streaming query
    runs in a cloned session, so no other job is affected.
    """
    conf = batch_df.sparkSession.conf
    partition_bytes = int(
        conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    original_partitions = int(conf.get(_PARTITIONS_SETTING))
    conf.set(
        _PARTITIONS_SETTING,
        max(original_partitions, math.ceil(size_bytes / partition_bytes)),
    )
    try:
        yield
    finally:
        conf.set(_PARTITIONS_SETTING, original_partitions)
