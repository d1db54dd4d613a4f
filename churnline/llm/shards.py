"""Document sharding and a compact shuffle format for per-word records.

Operators that need corpus-wide statistics for every word work on small, fixed shards. Each shard
deduplicates its lookup requests, so no word or phrase becomes a hot key, and is then cogrouped with
the lookup results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from churnline.llm.batches import combine_hashes, run_starts, stable_argsort
from churnline.llm.corpus import document_id, document_text
from churnline.workspace import write_scratch_table

SHARD_BYTES = 4 << 20
BLOCK_SCHEMA = "target long, block binary"

FAN_OUT_BITS_SETTING = "spark.churnline.fanOutBits"
DEFAULT_FAN_OUT_BITS = 13

# Per-row overhead, so that empty texts also count towards shard size.
_ROW_BYTES = 32
# Maximum factor by which a group may shrink below its target size to increase parallelism.
_MAX_THINNING = 32


def group_count(spark: SparkSession, total_size: float, target_size: int) -> int:
    """Return a group count that keeps the average group size at or below `target_size`."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_groups = total_size / target_size
    return math.ceil(
        max(1, min_groups, min(num_partitions, min_groups * _MAX_THINNING))
    )


class Shards:
    """Documents (`doc_id`, `text`) hash-partitioned into shards of about `shard_bytes`.

    Applied functions receive a shard's rows in a deterministic order: ascending by id, nulls last.
    All uses within a query reuse the same shuffle of the texts.

    Duplicate rows hash to the same shard. If the duplicates of any id, including null, could
    overflow a shard, a generated row id is added to the hash. These ids are materialized so that
    retried tasks see the same values.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int = SHARD_BYTES):
        rows = documents.select(document_id(), document_text())
        row_bytes = F.octet_length("text") + _ROW_BYTES
        size_aggs = F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("largest")
        sizes_by_id = rows.groupBy("doc_id").agg(*size_aggs)
        totals = sizes_by_id.selectExpr(
            "nvl(sum(bytes), 0)", "nvl(max(bytes - largest), 0)"
        )
        self.bytes, max_duplicate_bytes = totals.first()
        self.count = group_count(documents.sparkSession, self.bytes, shard_bytes)
        if max_duplicate_bytes > shard_bytes:
            rows_with_ids = rows.withColumn("row", F.monotonically_increasing_id())
            rows = write_scratch_table(rows_with_ids, "numbered-documents")
        shard_id = F.pmod(F.xxhash64(*rows.columns), self.count)
        self._rows = rows.select("doc_id", "text", shard_id.alias("shard"))

    def apply(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        def process_shard(rows: pa.Table) -> pa.Table:
            return func(Shard.of(rows))

        return self._grouped().applyInArrow(process_shard, schema)

    def apply_with(
        self, other: DataFrame, func: Callable[[Shard, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each shard and the rows of `other` whose `target` is its shard number."""

        def process_shard(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(Shard.of(rows), other_rows)

        return (
            self._grouped()
            .cogroup(other.groupBy("target"))
            .applyInArrow(process_shard, schema)
        )

    def _grouped(self) -> GroupedData:
        # Assign fresh column ids to avoid ambiguous references when cogrouping with derived rows.
        return self._rows.toDF(*self._rows.columns).groupBy("shard")


@dataclass(frozen=True)
class Shard:
    number: int
    doc_ids: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Shard:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = rows["doc_id"].combine_chunks()
        texts = rows["text"].combine_chunks()
        return cls(rows["shard"][0].as_py(), doc_ids, texts)


def apply_per_target(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group `blocks` by target and apply `func` to each group."""

    def process_target(rows: pa.Table) -> pa.Table:
        return func(rows)

    return blocks.groupBy("target").applyInArrow(process_target, schema)


@dataclass(frozen=True)
class ShuffleChannel:
    """Shuffles records of 64-bit integers to numbered targets, as one compressed block per target.

    Small values and the delta-encoded `ascending` columns compress to one or two bytes per value,
    whereas one row per record would take several times the size of the corpus.

    With very many targets, each block would hold a single record. In that case the sender groups
    targets into ranges by ignoring their lowest `open_bits` bits, and sends each block to a relay
    in that range, which repartitions the records. Each relay adds a shuffle, as in a radix sort.
    """

    columns: tuple[str, ...]
    ascending: tuple[str, ...] = ()
    open_bits: int = 0
    bits_per_relay: int = DEFAULT_FAN_OUT_BITS

    def to(self, spark: SparkSession, num_targets: int) -> ShuffleChannel:
        """Return a copy of this channel with enough relays to reach `num_targets` targets."""
        max_fan_out_bits = int(
            spark.conf.get(FAN_OUT_BITS_SETTING, str(DEFAULT_FAN_OUT_BITS))
        )
        target_bits = max((num_targets - 1).bit_length(), 1)
        num_hops = math.ceil(target_bits / max_fan_out_bits)
        bits_per_hop = math.ceil(target_bits / num_hops)
        return replace(
            self, open_bits=(num_hops - 1) * bits_per_hop, bits_per_relay=bits_per_hop
        )

    def pack(self, targets: np.ndarray, *columns: np.ndarray | int) -> pa.Table:
        """Encode records as `BLOCK_SCHEMA` rows for `deliver`, preserving order within a target."""
        range_ids = targets >> self.open_bits
        order = stable_argsort(range_ids)
        if self.open_bits:
            columns = (*columns, targets)
        values = np.empty((len(columns), len(order)), np.int64)
        for row, column in zip(values, columns):
            row[:] = column if np.isscalar(column) else column[order]

        starts = run_starts(range_ids[order])
        block_targets = range_ids[order[starts]] << self.open_bits
        if self.open_bits and len(starts):
            # The sum is independent of record order, so a retried task picks the same relays.
            hash_sums = np.add.reduceat(reduce(combine_hashes, values), starts)
            block_targets |= hash_sums & ((1 << self.open_bits) - 1)
        compressor = zstandard.ZstdCompressor(level=1)
        parts = np.split(values, starts, axis=1)[1:]
        blocks = pa.array(
            [compressor.compress(self._planes(part)) for part in parts], pa.binary()
        )
        return pa.table(
            {"target": pa.array(block_targets, pa.int64()), "block": blocks}
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Relay packed blocks until each block's `target` is the final target of its records."""
        if not self.open_bits:
            return blocks
        next_hop = replace(self, open_bits=self.open_bits - self.bits_per_relay)

        def relay(rows: pa.Table) -> pa.Table:
            *columns, targets = self._records(rows, len(self.columns) + 1)
            return next_hop.pack(targets, *columns)

        return next_hop.deliver(apply_per_target(blocks, relay, BLOCK_SCHEMA))

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Decode and concatenate delivered blocks into an array of shape (columns, records)."""
        return self._records(blocks, len(self.columns))

    def _planes(self, records: np.ndarray) -> np.ndarray:
        """Delta-encode the `ascending` columns, then split every column into byte planes."""
        records = records.copy()
        for index in map(self.columns.index, self.ascending):
            records[index, 1:] = np.diff(records[index])
        return (
            records.view(np.uint8)
            .reshape(len(records), -1, 8)
            .transpose(0, 2, 1)
            .copy()
        )

    def _records(self, blocks: pa.Table, num_columns: int) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        parts = [np.empty((num_columns, 0), np.int64)]
        for block in blocks["block"]:
            planes = np.frombuffer(decompressor.decompress(block.as_py()), np.uint8)
            part = (
                planes.reshape(num_columns, 8, -1)
                .transpose(0, 2, 1)
                .copy()
                .view(np.int64)[:, :, 0]
            )
            for index in map(self.columns.index, self.ascending):
                np.cumsum(part[index], out=part[index])
            parts.append(part)
        return np.concatenate(parts, axis=1)
