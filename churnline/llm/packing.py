"""Pack tokenized documents into training sequences with minimal padding and few splits.

Each document is chunked into full-length pieces and at most one shorter remainder. The planner
solves a cutting-stock problem using only the histogram of remainder lengths. Remainders are then
ranked within each length, and the rank determines a piece's sequence and offset.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnline.llm.batches import sizes_to_offsets, concat_ranges, text_slices
from churnline.llm.corpus import document_id, limit_arrow_batches, document_text
from churnline.llm.cutting_stock import plan_patterns
from churnline.llm.tokenizing import ID_TYPE, Encoder
from churnline.operators.joins import prepare_build_side
from churnline.operators.sequences import OrderedGroups, total
from churnline.operators.skew import get_target_bucket_rows
from churnline.workspace import write_scratch_table

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# Patterns with a higher padding fraction are discarded, and their pieces are split to fit.
MAX_PADDING = 0.01

_PIECE_COLUMNS = ["doc_id", "start", "length", "token_ids", "doc_tokens"]
_PIECE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, number long"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_position",
    "per_step",
    "step",
]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each text is tokenized in full and terminated with `eos_token_id`, giving `doc_tokens` tokens.
    A piece covers `length` tokens from `start`, stored in `token_ids` as little-endian uint32, and
    is assigned to `sequence_id` at `offset`. Sequences are numbered and filled from 0 without gaps.

    A null or empty text yields only `eos_token_id`. Rows are not deduplicated, and null ids are
    preserved. `tokenizer_path` points to a `tokenizers` library file, by default in the directory
    `TOKENIZER_DIR`, and is read only on the driver.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    chunked = documents.select(document_id(), document_text()).mapInArrow(
        partial(_tokenize_and_chunk, tokenizer_json, capacity, eos_token_id),
        _PIECE_SCHEMA,
    )
    helper_columns = {
        "task": F.spark_partition_id(),
        "salt": F.hash("doc_id", "token_ids"),
    }
    pieces = write_scratch_table(chunked.withColumns(helper_columns), "token-pieces")

    remainders = pieces.filter(F.col("length") < capacity)
    histogram = dict(remainders.groupBy("length").count().collect())
    slots, num_sequences = _build_slots(
        plan_patterns(histogram, capacity), capacity, max_padding
    )
    packed_remainders = _assign_to_slots(
        _rank_within_length(remainders, histogram),
        spark.createDataFrame(slots),
        capacity,
    )
    full_pieces = _assign_full_sequence_ids(
        pieces.filter(F.col("length") == capacity), first_id=num_sequences
    )
    return packed_remainders.unionByName(full_pieces)


def assemble_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return `sequence_id`, `n_tokens`, piece `offsets` and `token_ids` for each packed sequence.

    Token ids are zero-padded to `capacity` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), F.lit(b"\0")
        ).alias("token_ids"),
    )


def _tokenize_and_chunk(
    tokenizer_json: Broadcast,
    capacity: int,
    eos_token_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document into full-length pieces and at most one shorter remainder.

    `number` is the index of a full-length piece within its task.
    """
    encoder, num_full_pieces = None, 0
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json.value)
        for row_slice in text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            piece_numbers = num_full_pieces + sizes_to_offsets(lengths == capacity)
            num_full_pieces = piece_numbers[-1]
            buffers = [
                None,
                *map(pa.py_buffer, (sizes_to_offsets(lengths) * ID_TYPE.itemsize, ids)),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "token_ids": token_ids.cast(pa.binary()),
                    "doc_tokens": doc_lengths[doc_indices],
                    "number": piece_numbers[:-1],
                }
            )
        # The encoder's growing tables fragment the pool with freed blocks too small to reuse.
        pa.default_memory_pool().release_unused()


def _assign_full_sequence_ids(full_pieces: DataFrame, first_id: int) -> DataFrame:
    """Assign sequence ids from per-task counts, without repartitioning the full-length pieces."""
    task_counts = write_scratch_table(
        full_pieces.groupBy("task").count(), "full-piece-counts"
    )
    task_offsets = OrderedGroups(task_counts, [], ["task"]).preceding(
        task_counts, before=total(F.col("count"))
    )
    return full_pieces.join(
        prepare_build_side(task_offsets.select("task", "before")), "task"
    ).select(
        *_PIECE_COLUMNS,
        (F.col("before") + F.col("number") + first_id).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def _rank_within_length(
    remainders: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based `rank` within each length, salting frequent lengths to avoid skew."""
    spark = remainders.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = min(
        get_target_bucket_rows(spark), sum(histogram.values()) // num_partitions + 1
    )
    counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    buckets_per_length = F.from_json(
        F.lit(str([count // rows_per_bucket + 1 for count in counts])), "array<long>"
    )
    bucket = F.pmod("salt", buckets_per_length[F.col("length").cast("int")])
    salted = remainders.withColumn("group", bucket)

    offset_window = Window.partitionBy("length").orderBy("group")
    bucket_offset = (F.sum("count").over(offset_window) - F.col("count")).alias(
        "before"
    )
    offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", bucket_offset)
    )
    rank_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "start", "token_ids"
    )
    rank = F.col("before") + F.row_number().over(rank_window) - 1
    return salted.join(offsets, ["length", "group"]).select(
        *_PIECE_COLUMNS, rank.alias("rank")
    )


def _build_slots(
    plan: Mapping[tuple[int, ...], int], capacity: int, max_padding: float
) -> tuple[pa.Table, int]:
    """Return the slot table for `plan` and the number of sequences it spans.

    A slot maps a range of ranks for one length to positions in the concatenation of all sequences.
    It places `per_step` pieces contiguously, repeating with a stride of `step` tokens.
    """
    slots = []
    next_rank = Counter()
    leftover_counts = Counter()
    position = 0

    def add_slot(length: int, count: int, start: int, per_step: int, step: int) -> None:
        slots.append(
            (
                length,
                next_rank[length],
                next_rank[length] + count,
                start,
                per_step,
                step,
            )
        )
        next_rank[length] += count

    for pattern, num_sequences in plan.items():
        if capacity - sum(pattern) > max_padding * capacity:
            leftover_counts.update(
                {
                    length: num_sequences * per_sequence
                    for length, per_sequence in Counter(pattern).items()
                }
            )
            continue
        start = position
        for length, per_sequence in Counter(pattern).items():
            add_slot(
                length, num_sequences * per_sequence, start, per_sequence, capacity
            )
            start += length * per_sequence
        position += num_sequences * capacity
    for length, count in leftover_counts.items():
        add_slot(length, count, position, 1, length)
        position += count * length
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS), -(-position // capacity)


def _assign_to_slots(
    ranked_pieces: DataFrame, slots: DataFrame, capacity: int
) -> DataFrame:
    """Assign each piece a sequence and offset, splitting it if it crosses a sequence boundary."""
    # Safe to broadcast: with a few patterns per distinct length, `capacity` bounds the slot count.
    candidates = ranked_pieces.join(F.broadcast(slots), "length")
    matched = candidates.filter("rank >= first_rank AND rank < end_rank")
    position = F.expr(
        "first_position + (rank - first_rank) DIV per_step * step"
        " + (rank - first_rank) % per_step * length"
    )
    head_length = F.least("length", capacity - F.col("position") % capacity)
    splits = F.stack(
        F.lit(2),
        F.lit(0).cast("long"),
        head_length,
        head_length,
        F.col("length") - head_length,
    )
    parts = matched.withColumn("position", position).select(
        "*", splits.alias("skipped", "taken")
    )
    part_offset = F.col("skipped")
    part_length = F.col("taken")
    byte_offset, byte_length = (
        (value * ID_TYPE.itemsize).cast("int") for value in (part_offset, part_length)
    )
    return parts.filter(part_length > 0).select(
        "doc_id",
        (F.col("start") + part_offset).alias("start"),
        part_length.alias("length"),
        F.substring("token_ids", byte_offset + 1, byte_length).alias("token_ids"),
        "doc_tokens",
        F.expr(f"(position + skipped) DIV {capacity}").alias("sequence_id"),
        ((F.col("position") + part_offset) % capacity).alias("offset"),
    )
