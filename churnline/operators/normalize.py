"""Validate customer records and normalize them into the six customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.functions.flags import STORED_FLAGS
from churnline.functions.text import to_text_or_hex
from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS, PERSONAL_FIELDS
from churnline.model.tables import CHILD_TABLES, CUSTOMER_FIELDS, CUSTOMERS, Table
from churnline.operators.constraints import (
    MALFORMED_RECORD,
    MISSING_KEY,
    ERROR_REASON_COLUMN,
    check_fields,
    mark_rejected,
    split_rejected,
    cast_field_sql,
)
from churnline.operators.records import drop_blank, read_records


def validate_records(records_df: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Set `error_reason` on records with a missing key or a column constraint violation.

    Records with a key are not rejected for type mismatches or implausible values. If
    `keep_keyless` is set, a missing key does not cause a rejection either.
    """
    if not keep_keyless:
        records_df = mark_rejected(
            records_df,
            {
                MALFORMED_RECORD: f"malformed OR ({CUSTOMER_KEY} IS NULL AND mistyped)",
                MISSING_KEY: f"{CUSTOMER_KEY} IS NULL",
            },
        )
    return check_fields(records_df, [CUSTOMER_FIELDS[field] for field in LEAF_FIELDS])


def validate_messages(messages_df: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Parse and validate non-blank messages, setting `error_reason` and `raw_data` if rejected."""
    validated_df = validate_records(drop_blank(read_records(messages_df)), keep_keyless)
    raw_data = F.when(
        F.col(ERROR_REASON_COLUMN).isNotNull(), to_text_or_hex(F.col("value"))
    )
    return validated_df.withColumn("raw_data", raw_data).drop(
        "value", "blank", "malformed", "mistyped"
    )


def get_accepted_records(messages_df: DataFrame) -> DataFrame:
    """Return the parsed messages that pass validation, without casting to stored types."""
    return split_rejected(validate_records(read_records(messages_df)))[0]


def cast_to_stored_types(records_df: DataFrame) -> DataFrame:
    """Cast each leaf field to its stored column type, converting flags to booleans."""
    flag_fields = [name for name in records_df.columns if name in STORED_FLAGS]
    flag_columns = {field: STORED_FLAGS[field](F.col(field)) for field in flag_fields}
    return records_df.withColumns(flag_columns).selectExpr(
        *(
            (
                f"{cast_field_sql(CUSTOMER_FIELDS[name])} AS {name}"
                if name in LEAF_FIELDS
                else name
            )
            for name in records_df.columns
        )
    )


def get_distinct_customers(records_df: DataFrame) -> DataFrame:
    """Return distinct versions of personal data; for example, one id with two ages has two rows."""
    return records_df.select(CUSTOMER_KEY, *PERSONAL_FIELDS).distinct()


def normalize(records_df: DataFrame) -> dict[Table, DataFrame]:
    """Split accepted records into candidate rows per table, before key checks and id assignment.

    Every record produces a row in every child table, even if that field group is missing.
    """
    typed_df = cast_to_stored_types(records_df)
    child_dfs = {
        table: typed_df.selectExpr(
            *(name for name in table.columns if name in LEAF_FIELDS)
        )
        for table in CHILD_TABLES
    }
    return {CUSTOMERS: get_distinct_customers(typed_df), **child_dfs}
