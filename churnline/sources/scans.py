"""Helpers shared by the topic and file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.workspace import ensure_parallelism


def to_utc_sql(column: str) -> str:
    """Build SQL that converts a timestamp to UTC TIMESTAMP_NTZ, regardless of session time zone."""
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL '0.000001' SECOND"


def stream_parquet(
    location: StoragePath,
    schema: str,
    partition_key: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream, oldest files first.

    The limits only defer files to later batches. `files_per_batch` takes precedence if both are set.
    """
    path = location.path
    if location.is_file():
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    elif bytes_per_batch:
        options["maxBytesPerTrigger"] = str(bytes_per_batch)
    stream = location.spark.readStream.load(path, "parquet", schema, **options)
    return ensure_parallelism(
        stream, partition_key, like=IncrementalDataset(location, schema).read()
    )
