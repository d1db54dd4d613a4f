"""Quarantine rejected messages in the error table and reprocess them later."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.jobs.table_load import TableLoader
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CUSTOMERS, ERRORS, FINISHED_RETRIES, RETRIED_ERRORS
from churnline.operators.constraints import (
    ERROR_REASON_COLUMN,
    conform_to_table,
    split_rejected,
)
from churnline.operators.keys import assign_surrogate_keys, add_row_ordinals
from churnline.operators.normalize import validate_messages, validate_records
from churnline.operators.records import read_records
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data, LayeredStore, TableStore, new_store, open_store
from churnline.workspace import cached, materialize


def quarantine(messages: DataFrame, store: TableStore, load: Load) -> DataFrame:
    """Append messages that fail load validation to the error table and return them."""
    _, rejected = split_rejected(validate_messages(messages))
    rejected = materialize(
        rejected.select("message_id", ERROR_REASON_COLUMN, "raw_data")
    )
    numbered, ids_used = add_row_ordinals(rejected, "message_id", store.ids_per_row)
    errors = assign_surrogate_keys(
        numbered, ERRORS, store.highest_keys([ERRORS])[ERRORS]
    )
    if ids_used:
        batch_errors = errors.withColumn("batch_id", F.lit(load.batch_id))
        store.append(ERRORS, conform_to_table(batch_errors, ERRORS, load), load)
    return errors.select("message_id", "id", ERROR_REASON_COLUMN, "raw_data")


def reprocess_errors(
    store: TableStore, destination: TableStore, load: Load
) -> DataFrame:
    """Load the valid records in the error table into `store` and write the rest to `destination`.

    Returns each error's `outcome` (unreadable, missing_key, unfit, duplicate, loaded_before or
    loaded) and whether it added a `new_customer`. The new error table should replace the old one.

    Each error is loaded at most once. A retry attempt logs its errors in `store` before loading
    them, so the next run can resume an interrupted attempt.
    """
    loader = TableLoader(store)
    store.create_missing([RETRIED_ERRORS, FINISHED_RETRIES])
    errors = store.read(ERRORS)
    keyed_errors = errors.withColumn(
        "error_key", F.xxhash64("id", "created_at", "raw_data")
    )

    def run_attempt(attempt: int) -> None:
        retry_load = replace(load, id=f"retry-{attempt}")
        attempt_errors = keyed_errors.join(
            store.read(RETRIED_ERRORS).filter(f"attempt = {attempt}"), "error_key"
        )
        messages = attempt_errors.selectExpr(
            "id AS message_id", "0 AS topic_partition", "raw_data AS value"
        )
        loader.write(loader.check(messages), retry_load)
        store.append(
            FINISHED_RETRIES,
            store.spark.sql(f"SELECT {attempt}L AS attempt"),
            retry_load,
        )

    last_started, last_finished = (
        store.read(table).selectExpr("nvl(max(attempt), 0)").first()[0]
        for table in (RETRIED_ERRORS, FINISHED_RETRIES)
    )
    if last_started > last_finished:
        run_attempt(last_started)

    classified = _classify_errors(keyed_errors, store.read(RETRIED_ERRORS))
    loadable = classified.filter("outcome = 'loaded'")
    first_per_customer = loadable.groupBy(CUSTOMER_KEY).agg(F.min("id").alias("id"))
    new_customers = materialize(
        first_per_customer.join(store.read(CUSTOMERS), CUSTOMER_KEY, "left_anti")
    )
    if not loadable.isEmpty():
        store.append(
            RETRIED_ERRORS,
            loadable.selectExpr("*", f"{last_started + 1}L AS attempt"),
            Load(),
        )
        run_attempt(last_started + 1)
    resolved = classified.filter("outcome IN ('loaded', 'loaded_before', 'duplicate')")
    destination.write_new({ERRORS: errors.join(resolved, "id", "left_anti")})

    return classified.join(
        new_customers.selectExpr("id", "true AS founder"), "id", "left"
    ).selectExpr("id", CUSTOMER_KEY, "outcome", "founder IS TRUE AS new_customer")


def _classify_errors(errors: DataFrame, retried_errors: DataFrame) -> DataFrame:
    """Return each error's `id`, `error_key`, customer key and `outcome`."""
    payloads = errors.select("id", "error_key", "raw_data")
    records = validate_records(read_records(payloads, column="raw_data"))
    with cached(
        records.withColumn("content", digest(F.col("raw_data"))).drop("raw_data")
    ) as hashed:
        first_occurrences = (
            split_rejected(hashed)[0].groupBy("content").agg(F.min("id").alias("id"))
        )
        flagged = hashed.join(
            first_occurrences.selectExpr("id", "true AS original"), "id", "left"
        )
        flagged = flagged.join(retried_errors, "error_key", "left")
        outcome_sql = f"""CASE WHEN blank OR malformed THEN 'unreadable'
                           WHEN {CUSTOMER_KEY} IS NULL THEN 'missing_key'
                           WHEN {ERROR_REASON_COLUMN} IS NOT NULL THEN 'unfit'
                           WHEN attempt IS NOT NULL THEN 'loaded_before'
                           WHEN original THEN 'loaded'
                           ELSE 'duplicate' END AS outcome"""
        return materialize(
            flagged.selectExpr("id", "error_key", CUSTOMER_KEY, outcome_sql)
        )


def quarantine_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Validate the entire topic against the table constraints and quarantine rejected messages."""
    store = LayeredStore(open_store(spark, data), new_store(spark, "quarantine"))
    store.create_missing([ERRORS])
    (next_batch_id,) = (
        store.read(ERRORS).selectExpr("nvl(max(batch_id) + 1, 0)").first()
    )
    return quarantine(
        read_stored_messages(spark, data), store, Load(batch_id=next_batch_id)
    )


def reprocess_quarantine(spark: SparkSession, data: Data) -> DataFrame:
    """Reprocess the error table, writing to a new layer on top of the stored tables."""
    store = LayeredStore(open_store(spark, data), new_store(spark, "reprocessed"))
    return reprocess_errors(store, new_store(spark, "still-failing"), Load())
