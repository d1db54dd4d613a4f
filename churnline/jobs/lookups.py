"""Copies of the tables optimized for lookups that a database would serve from an index."""

from __future__ import annotations

import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.jobs.maintenance import list_rows
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import (
    CUSTOMER_TABLES,
    CUSTOMERS,
    ERRORS,
    FEATURES,
    REQUESTS,
    Table,
)
from churnline.operators.joins import KeySet
from churnline.operators.skew import lookup_by_group_hash, find_skewed_groups
from churnline.storage import Data, TableStore, open_store
from churnline.workspace import run_in_parallel, materialize, new_run_folder

CUSTOMERS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8

_BUCKET = "bucket"


@dataclass(frozen=True)
class CustomerLayout:
    """The six customer tables, registered as `<prefix>_<table>`, bucketed and sorted by customer.

    Each bucket is also a partition, so lookups of any number of customers benefit from partition
    pruning. All tables share the same bucketing, so they can be joined without a shuffle.
    """

    spark: SparkSession
    prefix: str

    def write(self, store: TableStore, base_path: str) -> None:
        """Copy the customer tables from `store` into new directories under `base_path`."""
        num_buckets = max(
            MIN_BUCKETS, math.ceil(store.read(CUSTOMERS).count() / CUSTOMERS_PER_BUCKET)
        )

        def write_table(table: Table) -> None:
            df = _repartition_by_bucket(store.read(table), table, num_buckets)
            writer = df.withColumn(_BUCKET, _bucket_id(num_buckets)).write.partitionBy(
                _BUCKET
            )
            writer.bucketBy(num_buckets, CUSTOMER_KEY).sortBy(CUSTOMER_KEY).saveAsTable(
                self._name(table),
                format="parquet",
                path=f"{base_path}/{table.name}.parquet",
            )

        run_in_parallel(self.spark, write_table, CUSTOMER_TABLES)

    def tables(self, predicate: str = "true") -> dict[Table, DataFrame]:
        table_dfs = {
            table: self.spark.table(self._name(table)) for table in CUSTOMER_TABLES
        }
        return {
            table: df.filter(predicate).drop(_BUCKET) for table, df in table_dfs.items()
        }

    def fetch(self, ids: DataFrame) -> dict[Table, DataFrame]:
        """Return each table's rows for the customers in the single-column DataFrame `ids`."""
        lookup_ids = materialize(
            ids.select(ids[0].cast("bigint").alias(CUSTOMER_KEY)).dropna().distinct()
        )
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self._name(CUSTOMERS)}")
        num_buckets = int(
            metadata.filter("col_name = 'Num Buckets'").first()["data_type"]
        )
        bucket_ids = [
            str(bucket)
            for (bucket,) in lookup_ids.select(_bucket_id(num_buckets))
            .distinct()
            .collect()
        ]
        keys = KeySet(lookup_ids)
        tables = self.tables(f"{_BUCKET} IN ({', '.join(bucket_ids) or -1})")
        return {
            table: keys.present(df, CUSTOMER_KEY, table.key)
            for table, df in tables.items()
        }

    def _name(self, table: Table) -> str:
        return f"{self.prefix}_{table.name}"


def _bucket_id(num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row's customer key."""
    return F.pmod(F.hash(CUSTOMER_KEY), num_buckets)


def _repartition_by_bucket(df: DataFrame, table: Table, num_buckets: int) -> DataFrame:
    """Repartition to one task (and file) per bucket, salting skewed customers across several."""
    skewed_groups = (
        {} if table.key == CUSTOMER_KEY else find_skewed_groups(df, [CUSTOMER_KEY])
    )
    if not skewed_groups:
        return df.repartition(num_buckets, CUSTOMER_KEY)
    salt = F.pmod(
        F.hash(table.key),
        lookup_by_group_hash(skewed_groups, [CUSTOMER_KEY], otherwise=1),
    )
    return df.repartition(
        num_buckets + sum(skewed_groups.values()), _bucket_id(num_buckets), salt
    )


def write_features_by_churn(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table partitioned by `churn` and return the written copy."""
    features.write.partitionBy("churn").parquet(path)
    return features.sparkSession.read.schema(FEATURES.schema).parquet(path)


def write_errors_for_lookup(errors: DataFrame, path: str) -> DataFrame:
    """Write the error table optimized for data skipping and return the written copy.

    The table is partitioned by `error_month`. Each partition is sorted by reason and timestamp to
    make Parquet statistics selective, and a Bloom filter speeds up lookups by `batch_id`.
    """
    sort_columns = ["error_month", "error_reason", "error_timestamp", "id"]
    errors_with_month = errors.withColumn(
        "error_month", F.trunc(F.to_date("error_timestamp"), "month")
    )
    writer = errors_with_month.orderBy(*sort_columns).write.option(
        "parquet.bloom.filter.enabled#batch_id", True
    )
    writer.option("parquet.bloom.filter.adaptive.enabled", True)
    writer.partitionBy("error_month").parquet(path)
    return errors.sparkSession.read.schema(
        f"{ERRORS.schema}, error_month date"
    ).parquet(path)


def customer_lookup_layout(spark: SparkSession, data: Data) -> DataFrame:
    """Write a copy bucketed by customer and list all rows for customers with change requests."""
    store = open_store(spark, data)
    layout = CustomerLayout(spark, f"by_customer_{uuid4().hex[:12]}")
    layout.write(store, new_run_folder(spark, "by-customer"))
    return list_rows(
        layout.fetch(store.read(REQUESTS).select(CUSTOMER_KEY)), CUSTOMER_KEY
    )


def churn_lookup_layout(spark: SparkSession, data: Data) -> DataFrame:
    """Write a copy of the feature table partitioned by `churn` and return the churned rows."""
    features = open_store(spark, data).read(FEATURES)
    return write_features_by_churn(features, new_run_folder(spark, "by-churn")).filter(
        "churn"
    )


def error_log_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Write a lookup-optimized copy of the error table and aggregate it by day and reason."""
    errors = open_store(spark, data).read(ERRORS)
    return (
        write_errors_for_lookup(errors, new_run_folder(spark, "errors"))
        .withColumn("content", digest(F.col("raw_data")))
        .groupBy(F.to_date("error_timestamp").alias("error_day"), "error_reason")
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("content").alias("distinct_messages"),
            F.min("error_timestamp").alias("first_at"),
            F.max("error_timestamp").alias("last_at"),
        )
    )
