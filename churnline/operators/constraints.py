"""Validate rows against table constraints before they are written.

A database fails an entire insert on one invalid row. Instead, each check here records the violated
constraint in `error_reason` without overwriting an existing reason. Checks can therefore be chained
in one pass, with `split_rejected` separating accepted and rejected rows at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.model.load import Load
from churnline.model.tables import Field, Table
from churnline.operators.joins import KeySet, force_sort_merge_join

ERROR_REASON_COLUMN = "error_reason"

MALFORMED_RECORD = "malformed_record"
MISSING_KEY = "missing_key"
MISSING_VALUE = "missing_value"
VALUE_TOO_LONG = "value_too_long"
NUMERIC_OUT_OF_RANGE = "numeric_out_of_range"
BAD_DATE = "bad_date"


def mark_rejected(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Set `error_reason` to the first reason whose SQL condition matches, unless already set."""
    existing_reason = (
        ERROR_REASON_COLUMN
        if ERROR_REASON_COLUMN in df.columns
        else "CAST(NULL AS string)"
    )
    reason_exprs = [
        f"if({condition}, '{reason}', NULL)" for reason, condition in conditions.items()
    ]
    return df.withColumn(
        ERROR_REASON_COLUMN,
        F.expr(f"coalesce({', '.join([existing_reason, *reason_exprs])})"),
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into accepted and rejected rows."""
    return df.filter(f"{ERROR_REASON_COLUMN} IS NULL").drop(
        ERROR_REASON_COLUMN
    ), df.filter(f"{ERROR_REASON_COLUMN} IS NOT NULL")


def build_violation_conditions(field: Field, source_type: str) -> dict[str, str]:
    """Return SQL conditions, by error reason, matching `source_type` values invalid for `field`."""
    name, conditions = field.name, {}
    cast_fails = f"try_cast({name} AS {field.type}) IS NULL"
    if field.required:
        conditions[MISSING_VALUE] = f"{name} IS NULL"
    if field.width:
        conditions[VALUE_TOO_LONG] = f"length(rtrim({name})) > {field.width}"
    if source_type != field.type and field.type.startswith(
        ("int", "bigint", "decimal")
    ):
        conditions[NUMERIC_OUT_OF_RANGE] = f"{name} IS NOT NULL AND {cast_fails}"
    if source_type == "string" and field.type == "date":
        invalid_format = (
            rf"{name} NOT RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'"
        )
        conditions[BAD_DATE] = (
            f"{name} IS NOT NULL AND ({invalid_format} OR {cast_fails})"
        )
    return conditions


def check_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Check required values, lengths, numeric ranges and dates, in that order.

    Fields missing from `df` are skipped. Trailing spaces do not count toward the length limit.
    """
    dtypes = dict(df.dtypes)
    field_checks = [
        build_violation_conditions(field, dtypes[field.name])
        for field in fields
        if field.name in dtypes
    ]
    conditions = {
        reason: " OR ".join(
            f"({checks[reason]})" for checks in field_checks if reason in checks
        )
        for reason in (MISSING_VALUE, VALUE_TOO_LONG, NUMERIC_OUT_OF_RANGE, BAD_DATE)
    }
    return mark_rejected(df, {reason: sql for reason, sql in conditions.items() if sql})


def check_unique(
    df: DataFrame, column: str, existing_df: DataFrame, row_id: str, reason: str
) -> DataFrame:
    """Reject rows that duplicate `column` in `existing_df` or in an accepted row with a lower id."""
    df = mark_rejected(df, {})
    first_ids_df = (
        split_rejected(df)[0].groupBy(column).agg(F.min(row_id).alias(row_id))
    )
    new_values_df = first_ids_df.join(
        force_sort_merge_join(existing_df), column, "left_anti"
    )
    accepted_ids_df = new_values_df.selectExpr(row_id, "true AS _wins")
    # Join back on the row id rather than the value, so heavily duplicated values cannot cause skew.
    flagged_df = df.join(force_sort_merge_join(accepted_ids_df), row_id, "left")
    return mark_rejected(
        flagged_df, {reason: f"{column} IS NOT NULL AND _wins IS NULL"}
    ).drop("_wins")


def check_foreign_key(
    df: DataFrame, column: str, parent_keys: KeySet, row_id: str, reason: str
) -> DataFrame:
    """Reject rows whose `column` is neither null nor in `parent_keys`."""
    flagged_df = parent_keys.mark(df, column, row_id, "_known")
    return mark_rejected(
        flagged_df, {reason: f"{column} IS NOT NULL AND _known IS NULL"}
    ).drop("_known")


def cast_field_sql(field: Field) -> str:
    """Return SQL that casts the field's column to its stored type, yielding null on failure.

    Strings are truncated to the field width, decimals are rounded half away from zero, and
    integers are truncated toward zero.
    """
    if field.width:
        return f"substring({field.name}, 1, {field.width})"
    return f"try_cast({field.name} AS {field.type})"


def default_value_sql(field: Field, load: Load) -> str:
    """Return SQL for the default value of an omitted column."""
    if field.stamped:
        return f"CAST({load.time_sql} AS {field.type})"
    return f"CAST({'NULL' if field.default is None else repr(field.default)} AS {field.type})"


def conform_to_table(
    df: DataFrame, table: Table, load: Load, *passthrough_columns: str
) -> DataFrame:
    """Conform accepted rows to the table schema, also retaining `passthrough_columns`.

    Defaults fill missing columns but never replace an explicit null.
    """
    input_columns = set(df.columns)
    select_exprs = [
        f"{cast_field_sql(f) if f.name in input_columns else default_value_sql(f, load)} AS {f.name}"
        for f in table.fields
    ]
    return df.selectExpr(*select_exprs, *passthrough_columns)
