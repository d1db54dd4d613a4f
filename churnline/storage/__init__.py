"""Table storage backends: Parquet folders or a SQL database."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import SparkSession

from churnline.storage.jdbc import JdbcStore
from churnline.storage.stores import LayeredStore, ParquetStore, TableStore
from churnline.workspace import new_run_folder

__all__ = [
    "Data",
    "JdbcStore",
    "LayeredStore",
    "ParquetStore",
    "TableStore",
    "new_store",
    "open_store",
]

Data = str | PathLike | TableStore


def open_store(spark: SparkSession, data: Data) -> TableStore:
    """Open the store for a data folder or JDBC URL. A `TableStore` is returned unchanged."""
    if isinstance(data, TableStore):
        return data
    if str(data).startswith("jdbc:"):
        return JdbcStore(spark, str(data))
    return ParquetStore(spark, str(data))


def new_store(spark: SparkSession, job_name: str) -> ParquetStore:
    """Create an empty store in the shared folder, for a run that must not modify its input."""
    return ParquetStore(spark, new_run_folder(spark, job_name))
