"""Landing folder source for exported JSON files.

Ingests every file directly in the folder whose name ends in `.json` (case-insensitive). Both the
listing and the executor-side reads use Arrow file systems: local or mounted disks, HDFS, S3, GCS
and Azure.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.json_text import is_json
from churnline.functions.text import strip
from churnline.model.tables import LANDING_FILES
from churnline.sources import file_parts
from churnline.sources.file_parts import LINES, WHOLE, plan_parts, read_part
from churnline.sources.scans import stream_parquet
from churnline.storage import Data, ParquetStore, open_store
from churnline.storage.folders import StoragePath
from churnline.workspace import materialize, ensure_parallelism

# Pickle the reader module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(file_parts)

# Larger files are split across tasks into parts of about this size. This does not affect results.
PART_BYTES = 16 * 2**20

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, file_size bigint"

_BYTE_RANGES_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class LandingFolder:
    """Reads a folder of files, or a single file, in parts of bounded size."""

    def __init__(self, spark: SparkSession, path: str, part_bytes: int = PART_BYTES):
        self.spark = spark
        self._location = StoragePath(spark, path)
        self._part_bytes = part_bytes

    def listing(self) -> DataFrame:
        """Return one `LISTING_SCHEMA` row per file or broken symlink. Raise if the folder is missing."""
        fs, path = FileSystem.from_uri(self._uri())
        entries = fs.get_file_info(
            [path] if self._location.is_file() else FileSelector(path)
        )
        if isinstance(fs, LocalFileSystem) and os.path.isdir(path):
            entries += _find_broken_symlinks(path)
        json_files = [
            file
            for file in entries
            if file.is_file and file.path.lower().endswith(".json")
        ]
        columns = {
            "file_path": pa.array([file.base_name for file in json_files], pa.string()),
            "modified_at": pa.array(
                [file.mtime for file in json_files], pa.timestamp("us")
            ),
            "file_size": pa.array([file.size for file in json_files], pa.int64()),
        }
        return self.spark.createDataFrame(pa.table(columns), LISTING_SCHEMA)

    def parts(
        self, listing: DataFrame | None = None, as_lines: bool = False
    ) -> DataFrame:
        """Read the listed files into the `LANDING_FILES` columns, ordered by path and byte offset.

        A large file yields several rows, identified by `part`. Each holds a range of lines, with
        `as_lines` set, or an array slice if the file is a single JSON array. If a read fails,
        `content` is null and `cause` holds the error. File content is never shuffled.
        """
        listing = self.listing() if listing is None else listing
        is_large = F.col("file_size") > self._part_bytes
        total_bytes, has_large_files = listing.agg(
            F.sum("file_size"), F.bool_or(is_large)
        ).first()
        ranges = listing.filter(~is_large).selectExpr(
            "file_path",
            "modified_at",
            f"'{WHOLE}' AS kind",
            "0L AS start",
            "file_size AS end",
        )
        if has_large_files:
            ranges = ranges.unionByName(
                self._cut(listing.filter(is_large), total_bytes, as_lines)
            )
        return self._read(ranges, total_bytes or 0)

    def _cut(self, listing: DataFrame, total_bytes: int, as_lines: bool) -> DataFrame:
        """Split each large file as one JSON value if all those ranges are valid, otherwise by lines."""
        folder_uri = self._folder_uri()
        part_bytes = self._part_bytes

        @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
        def plan_parts_udf(names: pa.Array, sizes: pa.Array) -> pa.Array:
            files = zip(names.to_pylist(), sizes.to_pylist())
            return pa.array(
                [plan_parts(folder_uri, *file, part_bytes) for file in files],
                _BYTE_RANGES_TYPE,
            )

        repartitioned = listing.repartition(self._tasks(total_bytes))
        ranges_expr = F.inline(plan_parts_udf("file_path", "file_size"))
        ranges = materialize(
            repartitioned.select("file_path", "modified_at", ranges_expr)
        )
        is_lines = F.col("kind") == LINES
        if as_lines:
            return ranges.filter(is_lines)
        is_valid = is_json(strip(F.col("content"))).eqNullSafe(True)
        parts_by_file = self._read(ranges.filter(~is_lines), total_bytes).groupBy(
            "file_path"
        )
        validated = ranges.join(
            parts_by_file.agg(F.bool_and(is_valid).alias("valid")), "file_path", "left"
        )
        return materialize(
            validated.filter(is_lines != F.col("valid").eqNullSafe(True)).drop("valid")
        )

    def _read(self, ranges: DataFrame, total_bytes: int) -> DataFrame:
        folder_uri = self._folder_uri()
        part_bytes = self._part_bytes

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                byte_ranges = batch.select(
                    ["file_path", "kind", "start", "end"]
                ).to_pylist()
                results, buffered_bytes = [], 0
                for row_number, byte_range in enumerate(byte_ranges, start=1):
                    results.append(read_part(folder_uri, *byte_range.values()))
                    buffered_bytes += byte_range["end"] - byte_range["start"]
                    if buffered_bytes >= part_bytes or row_number == len(byte_ranges):
                        content, cause = (
                            pa.array(values, pa.string()) for values in zip(*results)
                        )
                        batch_slice = batch[row_number - len(results) : row_number]
                        yield batch_slice.append_column(
                            "content", content
                        ).append_column("cause", cause)
                        results, buffered_bytes = [], 0

        sort_keys = ["file_path", "start"]
        sorted_ranges = ranges.repartitionByRange(
            self._tasks(total_bytes), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = f"{sorted_ranges.schema.toDDL()}, content string, cause string"
        return sorted_ranges.mapInArrow(read_partition, schema).selectExpr(
            *LANDING_FILES.columns,
            "cause",
            "start AS part",
            f"kind = '{LINES}' AS as_lines",
        )

    def _tasks(self, total_bytes: int) -> int:
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(num_cores, math.ceil(total_bytes / (8 * PART_BYTES)))

    def _uri(self) -> str:
        return re.sub("^s3[an]:", "s3:", self._location.uri())

    def _folder_uri(self) -> str:
        return (
            self._uri().rpartition("/")[0] if self._location.is_file() else self._uri()
        )


def _find_broken_symlinks(folder: str) -> list[FileInfo]:
    """Find symlinks with a missing target, e.g. on a lost mount. Arrow's listing silently omits them."""
    with os.scandir(folder) as entries:
        return [
            FileInfo(entry.path, FileType.File, mtime=os.lstat(entry).st_mtime, size=0)
            for entry in entries
            if entry.is_symlink() and not os.path.exists(entry)
        ]


def read_landing_files(spark: SparkSession, data: Data) -> DataFrame:
    """Read the `landing_files` table, partitioned so that splitting can use all cores."""
    return ensure_parallelism(
        open_store(spark, data).read(LANDING_FILES), LANDING_FILES.key
    )


def read_landing_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a data folder's `landing_files` table as a stream."""
    location = StoragePath(spark, ParquetStore(spark, folder).path(LANDING_FILES))
    return stream_parquet(
        location, LANDING_FILES.schema, LANDING_FILES.key, files_per_batch
    )
