"""Load messages into the customer table and its five child tables, quarantining invalid ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMER_TABLES,
    CUSTOMERS,
    ERRORS,
    Table,
)
from churnline.operators.constraints import (
    ERROR_REASON_COLUMN,
    conform_to_table,
    split_rejected,
)
from churnline.operators.keys import (
    assign_surrogate_keys,
    add_message_ordinals,
    collect_partition_stats,
)
from churnline.operators.normalize import validate_messages, cast_to_stored_types
from churnline.operators.records import drop_null_keys
from churnline.operators.skew import compact_partitions
from churnline.storage import TableStore
from churnline.storage.key_index import KeyIndex
from churnline.workspace import cached, run_in_parallel

log = logging.getLogger(__name__)

_ARRIVAL = "arrival"


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: the number of non-blank messages parsed and rows written per table."""

    parsed: int
    written: dict[str, int]


class TableLoader:
    """Appends loads to the six customer tables and the error table, creating them if missing.

    Each accepted message adds a row to every child table. A new customer is inserted once, from
    their first accepted message as ordered by the SQL expression `first_by`. Existing rows are
    never updated. With `keep_keyless`, messages without a customer id are also loaded into the
    child tables.

    A failed write raises. Retrying the same load writes only to the tables it had not completed.
    """

    def __init__(
        self,
        store: TableStore,
        keep_keyless: bool = False,
        first_by: str = "message_id",
    ):
        self._store = store
        self._keep_keyless = keep_keyless
        self._first_by = first_by
        store.create_missing([*CUSTOMER_TABLES, ERRORS])
        surrogate_key_tables = [*CHILD_TABLES, ERRORS]
        # Read the max keys once and track them in memory to avoid scanning child tables per batch.
        self._last_keys = store.highest_keys(surrogate_key_tables)
        self._ids_per_row = store.ids_per_new_row(surrogate_key_tables)
        self._customers = KeyIndex(
            lambda: store.read(CUSTOMERS).select(CUSTOMER_KEY), CUSTOMER_KEY
        )

    def check(self, messages: DataFrame) -> DataFrame:
        """Parse, validate and cast a topic's messages. Also supports streaming DataFrames."""
        select_exprs = [
            "message_id",
            "topic_partition",
            "value",
            f"{self._first_by} AS {_ARRIVAL}",
        ]
        validated = validate_messages(
            messages.selectExpr(*select_exprs), self._keep_keyless
        )
        return cast_to_stored_types(validated)

    def write(self, validated: DataFrame, load: Load) -> LoadReport:
        """Write the output of `check`, caching it so it is read and parsed once for all seven tables."""
        with cached(validated):
            if not (
                partition_stats := collect_partition_stats(
                    validated, f"count({ERROR_REASON_COLUMN}) AS failed"
                )
            ):
                return LoadReport(0, {})
            parsed_count = sum(stats.rows for stats in partition_stats)
            failed_count = sum(stats.failed for stats in partition_stats)
            numbered, ids_used = add_message_ordinals(
                validated, partition_stats, self._ids_per_row
            )
            key_offsets = self._reserve_ids(ids_used)
            accepted, rejected = split_rejected(numbered)

            pending_writes = dict.fromkeys(
                CHILD_TABLES, (accepted, parsed_count - failed_count)
            )
            pending_writes[ERRORS] = (
                rejected.withColumn("batch_id", F.lit(load.batch_id)),
                failed_count,
            )

            def write_table(table: Table) -> tuple[str, int]:
                df, row_count = pending_writes[table]
                df = compact_partitions(df, row_count, scanned=parsed_count)
                return table.name, self._add_rows(
                    table, df, row_count, key_offsets[table], load
                )

            # Write customers first so that child rows are never orphaned.
            written_counts = {
                CUSTOMERS.name: self._add_customers(
                    accepted, parsed_count - failed_count, load
                )
            }
            written_counts.update(
                run_in_parallel(self._store.spark, write_table, pending_writes)
            )
        log.info(
            "Batch %d: parsed %d messages, wrote %s",
            load.batch_id,
            parsed_count,
            written_counts,
        )
        return LoadReport(parsed_count, written_counts)

    def _reserve_ids(self, count: int) -> dict[Table, int]:
        """Reserve the next `count` ids in each table and return the previous high-water marks."""
        previous_keys = self._last_keys
        self._last_keys = {table: key + count for table, key in previous_keys.items()}
        return previous_keys

    def _add_customers(self, accepted: DataFrame, row_count: int, load: Load) -> int:
        if row_count == 0:
            return 0
        customers = conform_to_table(
            drop_null_keys(accepted), CUSTOMERS, load, _ARRIVAL
        )
        return self._store.append_absent(
            CUSTOMERS, customers, _ARRIVAL, row_count, load, self._customers
        )

    def _add_rows(
        self, table: Table, df: DataFrame, row_count: int, key_offset: int, load: Load
    ) -> int:
        if row_count == 0:
            return 0
        keyed = conform_to_table(
            assign_surrogate_keys(df, table, key_offset), table, load
        )
        return row_count if self._store.append_new(table, keyed, load) else 0
