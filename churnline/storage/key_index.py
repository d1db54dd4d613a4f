"""Look up a micro-batch's keys in a growing table without a full table scan per batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.operators.joins import prefilter_by_batch_keys, union_all
from churnline.storage.folders import StoragePath
from churnline.workspace import new_run_folder

SLOT_ROWS_SETTING = "spark.churnline.indexSlotRows"
DEFAULT_SLOT_ROWS = 10_000

# Cap the number of hash slots, since each batch's slot IDs are collected to the driver.
# Once the cap is reached, each slot holds more rows instead.
_SLOT_BITS = 18
_SLOT = "_slot"


@dataclass(frozen=True)
class _SortedRun:
    """Stored rows sorted by hash slot, which is the leading `bits` bits of the key's hash."""

    location: StoragePath
    rows: DataFrame
    count: int
    bits: int


class KeyIndex:
    """A copy of a table, clustered by hash slot so that lookups skip most Parquet row groups.

    The index lives for one run of a streaming query, which must be the table's only writer and
    call `add` after each append. The table remains the source of truth, so the index needs no
    recovery after a failure. The first lookup reads the table directly, and the index is built
    lazily on the second.

    As in an LSM tree, new rows are compacted with earlier sorted runs until each run is more than
    twice the size of the next. A lookup reads a few row groups per key from O(log n) runs and
    requires no file listing.
    """

    def __init__(self, read_table: Callable[[], DataFrame], key: str):
        self._read_table = read_table
        self._key = key
        self._used = False
        self._runs: list[_SortedRun] = []

    def rows_for(self, batch_df: DataFrame, batch_size: int) -> DataFrame:
        """Return a superset of the rows matching the batch's keys, valid until the next `add`."""
        if not self._used:
            self._used = True
            return prefilter_by_batch_keys(
                self._read_table(), batch_df, self._key, batch_size
            )
        if not self._runs:
            table_df = self._read_table()
            self._runs = [self._write(table_df, table_df.count())]
        slots = [
            slot
            for (slot,) in batch_df.select(self._slot(_SLOT_BITS)).distinct().collect()
        ]
        candidates_df = union_all(self._in_slots(run, slots) for run in self._runs)
        return prefilter_by_batch_keys(candidates_df, batch_df, self._key, batch_size)

    def add(self, df: DataFrame, row_count: int) -> None:
        """Index rows that were appended to the table. `row_count` may be an estimate."""
        # Clear the runs first, so a failure forces a rebuild instead of leaving a stale index.
        runs, self._runs = self._runs, []
        if not runs:
            return
        merged_runs = []
        while runs and runs[-1].count <= 2 * row_count:
            merged_runs.append(runs.pop())
            row_count += merged_runs[-1].count
        merged_df = union_all([df, *(run.rows.drop(_SLOT) for run in merged_runs)])
        self._runs = [*runs, self._write(merged_df, row_count)]
        for run in merged_runs:
            run.location.remove_scratch()

    def _slot(self, bits: int) -> Column:
        return F.shiftright(
            F.pmod(F.hash(self._key), F.lit(1 << _SLOT_BITS)), _SLOT_BITS - bits
        )

    def _in_slots(self, run: _SortedRun, slots: list[int]) -> DataFrame:
        target_slots = {slot >> (_SLOT_BITS - run.bits) for slot in slots}
        if 2 * len(target_slots) > 1 << run.bits:
            return run.rows.drop(_SLOT)
        return run.rows.filter(
            f"{_SLOT} IN ({', '.join(map(str, target_slots)) or -1})"
        ).drop(_SLOT)

    def _write(self, df: DataFrame, row_count: int) -> _SortedRun:
        spark = df.sparkSession
        rows_per_slot = int(spark.conf.get(SLOT_ROWS_SETTING, str(DEFAULT_SLOT_ROWS)))
        bits = min((row_count // rows_per_slot).bit_length(), _SLOT_BITS)
        index_df = df.withColumn(_SLOT, self._slot(bits))
        location = StoragePath(spark, new_run_folder(spark, "key-index"))
        writer = index_df.repartition(_SLOT).sortWithinPartitions(_SLOT).write
        writer.option(
            "parquet.block.row.count.limit", max(rows_per_slot, row_count >> bits)
        )
        writer.parquet(location.path)
        return _SortedRun(
            location,
            spark.read.schema(index_df.schema).parquet(location.path),
            row_count,
            bits,
        )
