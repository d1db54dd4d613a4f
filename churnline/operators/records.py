"""Parse messages into typed records and serialize records back to JSON.

A message is *blank* if it is null, empty or only JSON whitespace, and *malformed* if it is not
UTF-8 or does not begin with a complete JSON object. In both cases all leaf fields are null.
Otherwise a field is null if it or its group is missing, null or *mistyped*, and the other fields
are unaffected. String fields are never mistyped: non-string values are read as their JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.functions.exact_record import (
    may_be_reformatted,
    may_be_misparsed,
    parse_exact_record,
)
from churnline.functions.flags import to_yes_no
from churnline.functions.json_text import (
    CORRUPT,
    begins_with_object,
    may_have_nonstandard_infinity,
    parse_object,
)
from churnline.functions.text import decode_value
from churnline.model.record import (
    GROUP_BY_FIELD,
    FIELD_GROUPS,
    CUSTOMER_KEY,
    FIELD_TYPES,
    LEAF_FIELDS,
    PROFILE_FIELDS,
    YES_NO_FIELDS,
    get_field_path,
    build_nested_schema,
)


def read_records(
    messages_df: DataFrame, fields: Sequence[str] = LEAF_FIELDS, column: str = "value"
) -> DataFrame:
    """Parse the JSON record in `column` and add the given leaf fields. Supports streaming input.

    Also adds the booleans `blank`, `malformed` and `mistyped`. The last indicates whether a type
    mismatch set any of the requested fields to null.

    A single `from_json` call handles nearly every message. In the same pass, suspect messages get a
    strict syntax check, and the few that Spark may have misparsed are reparsed field by field.
    """
    input_columns = [f"`{name}`" for name in messages_df.columns]
    fast_parse = parse_object(decode_value(F.col(column)), build_nested_schema(fields))
    flags = ["blank", "malformed", "mistyped"]
    return (
        messages_df.select("*", fast_parse.alias("_quick"))
        .selectExpr("*", *_build_parse_check_exprs(fields))
        .select("*", *_reparse_suspect_records(column))
        .selectExpr(*input_columns, *_build_parse_result_exprs(fields))
        # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
        .selectExpr(
            *input_columns, f"inline(array(struct({', '.join(flags)}, _record)))"
        )
        .selectExpr(*input_columns, *flags, "_record.*")
    )


def with_mistyped_fields(records_df: DataFrame, column: str = "value") -> DataFrame:
    """Add `mistyped_leaves`, the names of the fields set to null by a type mismatch.

    `records_df` must contain all leaf fields. A null field is mistyped if it can be read as a
    string, or if its group is a non-object value that can be read as a string.
    """
    text = decode_value(F.col(column))
    mistyped = F.col("mistyped")
    schemas = {
        "_leaves": build_nested_schema(types=dict.fromkeys(LEAF_FIELDS, "string")),
        "_groups": ", ".join(f"{group} string" for group in FIELD_GROUPS),
    }
    string_structs = {
        name: F.when(mistyped, parse_object(text, ddl)) for name, ddl in schemas.items()
    }

    def build_mismatch_expr(field: str) -> str:
        condition = f"{field} IS NULL AND _leaves.{get_field_path(field)} IS NOT NULL"
        if group := GROUP_BY_FIELD.get(field):
            condition += f" OR _leaves.{group} IS NULL AND _groups.{group} IS NOT NULL"
        return f"if({condition}, '{field}', NULL)"

    mistyped_fields = (
        F.when(~mistyped, F.array())
        .when(may_be_misparsed(text), _parse_exact_record(column)["mistyped"])
        .otherwise(
            F.expr(
                f"array_compact(array({', '.join(map(build_mismatch_expr, LEAF_FIELDS))}))"
            )
        )
    )
    return (
        records_df.withColumns(string_structs)
        .withColumn("mistyped_leaves", mistyped_fields)
        .drop(*string_structs)
    )


def parse_keyed_records(
    messages_df: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Parse `customer_id` and the given fields, dropping records without a `customer_id`."""
    selected_fields = [
        CUSTOMER_KEY,
        *(field for field in fields if field != CUSTOMER_KEY),
    ]
    return drop_null_keys(read_records(messages_df, selected_fields))


def drop_blank(records_df: DataFrame) -> DataFrame:
    """Drop blank messages, keeping malformed ones."""
    return records_df.filter("NOT blank")


def drop_null_keys(records_df: DataFrame) -> DataFrame:
    """Drop rows without a `customer_id`."""
    return records_df.filter(f"{CUSTOMER_KEY} IS NOT NULL")


def flatten_profiles(messages_df: DataFrame) -> DataFrame:
    """Return each message's nine profile fields as parsed, or nulls if it is blank or malformed."""
    return read_records(messages_df, PROFILE_FIELDS).select(*PROFILE_FIELDS)


def encode_record() -> Column:
    """Serialize a row with all leaf fields in stored types to single-line JSON, including nulls."""

    def encode_field(field: str) -> Column:
        stored_value = F.col(field)
        value = (
            to_yes_no(stored_value)
            if field in YES_NO_FIELDS
            else stored_value.cast(FIELD_TYPES[field])
        )
        return value.alias(field)

    groups = [
        F.struct(*map(encode_field, fields)).alias(group)
        for group, fields in FIELD_GROUPS.items()
    ]
    return F.to_json(F.struct(CUSTOMER_KEY, *groups), {"ignoreNullFields": "false"})


def _build_parse_check_exprs(fields: Sequence[str]) -> list[str]:
    """Build SQL for `_suspect` (parse error or non-finite number) and `_texts` (joined strings)."""

    def get_paths_by_type(dtype: str) -> list[str]:
        return [
            f"_quick.{get_field_path(field)}"
            for field in fields
            if FIELD_TYPES[field] == dtype
        ]

    abs_sum = " + ".join(
        ["0D", *(f"nvl(abs({path}), 0D)" for path in get_paths_by_type("double"))]
    )
    string_fields = ", ".join(["''", *get_paths_by_type("string")])
    return [
        f"_quick.{CORRUPT} IS NOT NULL OR {abs_sum} >= double('Infinity') AS _suspect",
        f"concat_ws('\\n', {string_fields}) AS _texts",
    ]


def _build_parse_result_exprs(fields: Sequence[str]) -> list[str]:
    """Build SQL for the three status flags and `_record`, preferring the exact parse if present."""
    fast_fields = ", ".join(f"_quick.{get_field_path(field)}" for field in fields)
    exact_fields = ", ".join(f"_exact.leaves.{field}" for field in fields)
    quoted_names = ", ".join(f"'{field}'" for field in fields)
    return [
        "_quick IS NULL AS blank",
        "_malformed AS malformed",
        f"""NOT _malformed AND coalesce(arrays_overlap(_exact.mistyped, array({quoted_names})),
                                        _quick.{CORRUPT} IS NOT NULL) AS mistyped""",
        f"""CASE WHEN _malformed THEN NULL
                 WHEN _exact IS NULL THEN struct({fast_fields})
                 ELSE struct({exact_fields}) END AS _record""",
    ]


# Cached because these large expressions take a second to build and every micro-batch needs them.
@cache
def _reparse_suspect_records(column: str) -> tuple[Column, Column]:
    """Build `_malformed` and `_exact`, the fallback used where the fast parse is unreliable."""
    text = decode_value(F.col(column))
    is_suspect = F.col("_suspect")
    needs_check = (
        is_suspect | ~F.is_valid_utf8(text) | may_have_nonstandard_infinity(text)
    )
    is_malformed = F.when(needs_check, ~begins_with_object(text)).otherwise(False)
    needs_reparse = may_be_reformatted(F.col("_texts")) | F.when(
        is_suspect, may_be_misparsed(text)
    )
    return is_malformed.alias("_malformed"), F.when(
        needs_reparse, _parse_exact_record(column)
    ).alias("_exact")


@cache
def _parse_exact_record(column: str) -> Column:
    return parse_exact_record(decode_value(F.col(column)))
