"""Append-only folders with exactly-once loads, on any Hadoop-compatible file system.

No load is ever overwritten or deleted. Like a streaming checkpoint, this relies on atomic renames.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from churnline.model.load import Load


class StoragePath:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove_scratch(self) -> None:
        """Delete a scratch folder. Only the code that created it may call this, in the same run."""
        self._files.delete(self._path, True)

    def date_parts_in_order(self, after: int) -> None:
        """Set increasing modification times on the part files, starting after `after` (epoch ms)."""
        part_files = (
            self.spark.read.schema("unused int").parquet(self.path).inputFiles()
        )
        names = sorted(
            (path.rpartition("/")[2] for path in part_files),
            key=lambda name: [
                int(n) for n in re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()
            ],
        )

        def set_mtime(index: int) -> None:
            self._files.setTimes(
                self._path.suffix(f"/{names[index]}"), after + 1 + index, -1
            )

        with ThreadPoolExecutor() as pool:
            list(pool.map(set_mtime, range(len(names))))

    def names(self) -> list[str]:
        """List the names of this folder's entries. Intended for small folders."""
        return [status.getPath().getName() for status in self._matching("*")]

    def count(self, pattern: str) -> int:
        """Count the entries in this folder whose names match a glob pattern."""
        return len(self._matching(pattern))

    def generations(self) -> list[int]:
        """List the numbers of the `generation=N` subfolders, newest first."""
        names = (
            status.getPath().getName() for status in self._matching("generation=*")
        )
        return sorted(
            (int(name.removeprefix("generation=")) for name in names), reverse=True
        )

    def generation(self, number: int) -> StoragePath:
        """Return the subfolder for one version of data that is rebuilt instead of overwritten."""
        return self / f"generation={number}"

    def _matching(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []


class IncrementalDataset:
    """An append-only dataset with one subfolder per load.

    Each load is written to a hidden staging folder and committed with an atomic rename. Readers
    never see a partial load, and a retry can detect whether the load was already committed.
    """

    def __init__(
        self, location: StoragePath, schema: str, file_format: str = "parquet"
    ):
        self.location = location
        self.schema = schema
        self.file_format = file_format

    def read(self, only: Load | None = None) -> DataFrame:
        """Read all loads, or just the load given by `only`."""
        location = self._place_of(only) if only else self.location
        reader = location.spark.read.option("recursiveFileLookup", True)
        return reader.load(location.path, self.file_format, self.schema)

    def count(self) -> int:
        """Return the number of committed loads."""
        return self.location.count("load=*")

    def has(self, load: Load) -> bool:
        return self._place_of(load).exists()

    def append(self, df: DataFrame, load: Load) -> bool:
        """Append `df` unless the load already exists. Return whether it was written."""
        return self.append_with(
            lambda target: df.write.save(target.path, self.file_format), load
        )

    def append_with(
        self, write_files: Callable[[StoragePath], None], load: Load
    ) -> bool:
        """Like `append`, but call `write_files` to write the load to the given staging folder."""
        if self.has(load):
            return False
        staging = self.location / f"_staging-{uuid4().hex}"
        write_files(staging / "files")
        (staging / "files").rename_to(self._place_of(load))
        staging.remove_scratch()
        return True

    def _place_of(self, load: Load) -> StoragePath:
        return self.location / f"load={load.id}"
