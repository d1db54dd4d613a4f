"""Deduplicate messages so that retries and loader reruns don't produce duplicate rows."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.functions.json_text import is_blank
from churnline.functions.text import decode_value, digest
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.joins import can_broadcast
from churnline.operators.keys import select_new_rows
from churnline.operators.records import read_records
from churnline.sources.topics import FolderTopic, Topic, open_stored_topic
from churnline.storage.folders import StoragePath
from churnline.storage.key_index import KeyIndex
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    sized_shuffles,
    start_ordered_foreach_batch,
)
from churnline.workspace import cached, new_run_folder

# Approximate shuffle overhead per message, excluding its value: ids, timestamp, digest and offsets.
_ENVELOPE_BYTES = 100


def start_resend_filter(
    topic: Topic, output: str, checkpoint: str, interval: str = TRIGGER_IMMEDIATE
) -> StreamingQuery:
    """Deduplicate non-blank messages by payload bytes, keeping the first, with no time limit.

    `output` is itself a `FolderTopic`, and its digests double as the deduplication state.
    Spark's `dropDuplicates` would keep an arbitrary duplicate within a batch, not the first.
    """
    value = F.col("value")
    messages = topic.read_stream().filter(~is_blank(decode_value(value)))
    StoragePath(messages.sparkSession, output).create_folder()
    output_topic = FolderTopic(
        messages.sparkSession, output, extra_columns="digest binary"
    )
    digest_index = KeyIndex(lambda: output_topic.read().select("digest"), "digest")
    # Re-read file sources, since cached messages take about ten times their size on disk. Cache
    # broker sources, since their messages may expire between two reads.
    should_cache = not isinstance(topic, FolderTopic)

    def deduplicate_batch(batch_df: DataFrame, load: Load) -> None:
        metadata_df = batch_df.select(
            "digest", "message_id", F.octet_length(value).alias("size")
        )
        with cached(batch_df) if should_cache else nullcontext(), cached(metadata_df):
            row_count, size_bytes = metadata_df.selectExpr(
                "count(*)", f"sum(size + {_ENVELOPE_BYTES})"
            ).first()
            if row_count:
                with sized_shuffles(batch_df, size_bytes):
                    forward_new_messages(
                        batch_df, metadata_df.drop("size"), row_count, load
                    )

    def forward_new_messages(
        batch_df: DataFrame, keys_df: DataFrame, row_count: int, load: Load
    ) -> None:
        existing_df = digest_index.rows_for(keys_df, row_count)
        with cached(
            select_new_rows(keys_df, existing_df, "digest", "message_id")
        ) as new_df:
            # Use a hash join on the ids to avoid sorting the full messages.
            join_hint = (
                "broadcast" if can_broadcast(new_df, row_count) else "shuffle_hash"
            )
            new_ids_df = new_df.select("message_id").hint(join_hint)
            if output_topic.forward(
                batch_df.join(new_ids_df, "message_id", "left_semi"), load
            ):
                digest_index.add(new_df.select("digest"), row_count)

    hashed_df = messages.withColumn("digest", digest(value))
    return start_ordered_foreach_batch(
        topic, hashed_df, deduplicate_batch, checkpoint, interval, cache=should_cache
    )


def read_kept(spark: SparkSession, output: str) -> DataFrame:
    """Return the id, send time and customer key of each deduplicated message."""
    deduplicated_df = FolderTopic(spark, output).read()
    return read_records(deduplicated_df, [CUSTOMER_KEY]).select(
        "message_id", "sent_at", CUSTOMER_KEY
    )


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a data folder's topic and return the remaining messages with customer keys."""
    run_dir = new_run_folder(spark, "resends")
    topic = open_stored_topic(spark, folder)
    output = f"{run_dir}/kept"
    start_resend_filter(
        topic, output, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return read_kept(spark, output)
