"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.storage.folders import StoragePath

# A single file up to this size has too few row groups to keep all cores busy.
_SMALL_FILE_BYTES = 64 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_folder}/{name}.parquet")


def read_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores if it is a single small file."""
    documents = read_table(spark, data_folder, "documents")
    path = StoragePath(spark, f"{data_folder}/documents.parquet")
    if path.is_file() and path.size() <= _SMALL_FILE_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch holds up to 64 MB, and each task keeps several copies of it off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def normalized_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
