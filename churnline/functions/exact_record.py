"""Field-by-field fallback parser for the rare records that `from_json` parses incorrectly.

This is about 30 times slower than `from_json`, so callers guard it with `may_be_misparsed`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnline.functions.json_text import (
    SPACE,
    json_type,
    let,
    object_members,
    parse_object,
    quote,
)
from churnline.model.record import (
    GROUP_BY_FIELD,
    CUSTOMER_KEY,
    FIELD_TYPES,
    build_flat_schema,
)

# How `from_json` serializes a decimal, zero, NaN, array or object found in a string field.
_REFORMATTED_VALUE = r'-?[0-9]+[.][0-9E-]+|0|"(?:NaN|-?Infinity)"|\[[^\n]*\]|\{[^\n]*\}'

# `from_json` aborts on a string field nested 1,000 levels deep, or on a key far above this size.
_SAFE_PARSE_BYTES = 2_000


def may_be_reformatted(joined_values: Column) -> Column:
    """Check whether any of the newline-prefixed string values may differ from its source text."""
    return joined_values.rlike(rf"\n(?:{_REFORMATTED_VALUE})(?:\n|\z)")


def may_be_misparsed(text: Column) -> Column:
    """Check whether `from_json` may misparse a number or field group in a well-formed record.

    It keeps the earlier value when a duplicate key has the wrong type, and it parses the strings
    "NaN" and "Infinity" as numbers. An escaped ASCII character could hide either case. It may
    also stop early on a long record.
    """
    keys = F.regexp_extract_all(text, F.lit(rf'"(\w+)"{SPACE}:'), 1)
    has_duplicate_keys = let(
        keys, lambda matches: F.size(F.array_distinct(matches)) < F.size(matches)
    )
    exceeds_safe_size = F.octet_length(text) > _SAFE_PARSE_BYTES
    return (
        exceeds_safe_size
        | has_duplicate_keys
        | text.rlike(r'["\\](?:NaN|[+-]?I[Nn][Ff]|u00[2-7])')
    )


def parse_exact_record(text: Column) -> Column:
    """Parse a well-formed record into a struct of its `leaves` and `mistyped` field names."""
    structs_sql = ", ".join(
        f"struct('{GROUP_BY_FIELD.get(field, '')}' AS group, '{field}' AS name, '{data_type}' AS type)"
        for field, data_type in FIELD_TYPES.items()
    )
    field_specs = F.expr(f"array({structs_sql})")

    def validate_fields(root: Column) -> Column:
        groups = F.transform_values(root, lambda _, value: object_members(value))
        return let(
            groups,
            lambda maps: F.transform(
                field_specs, lambda field: validate_field(field, root, maps)
            ),
        )

    def validate_field(field: Column, root: Column, groups: Column) -> Column:
        group, name = field["group"], field["name"]
        raw_value = F.when(name == CUSTOMER_KEY, root[name]).otherwise(
            groups[group][name]
        )
        group_value = F.when(name != CUSTOMER_KEY, root[group])
        return let(
            raw_value,
            lambda value: _check_leaf(name, field["type"], value, group_value),
        )

    def build_record(validated: Column) -> Column:
        cleaned_json = F.concat(
            F.lit("{"), F.array_join(validated["member"], ","), F.lit("}")
        )
        return F.struct(
            parse_object(cleaned_json, build_flat_schema()).alias("leaves"),
            F.filter(validated, lambda field: field["mistyped"])["name"].alias(
                "mistyped"
            ),
        )

    return let(let(object_members(text), validate_fields), build_record)


def _check_leaf(
    name: Column, data_type: Column, value: Column, group_value: Column
) -> Column:
    """Flag a leaf field's type mismatch, or build a JSON member that Spark parses correctly."""
    is_present = value != "null"
    matches_type = (
        F.when(data_type == "int", value.try_cast("int").isNotNull())
        .when(data_type == "bigint", value.try_cast("bigint").isNotNull())
        .when(data_type == "double", json_type(value) == "number")
        .otherwise(True)
    )
    needs_quotes = (data_type == "string") & ~value.startswith('"')
    literal = F.when(needs_quotes, quote(value)).otherwise(value)
    is_invalid_group = ~json_type(group_value).isin("object", "null")
    return F.struct(
        name.alias("name"),
        ((is_present & ~matches_type) | is_invalid_group).alias("mistyped"),
        F.when(
            is_present & matches_type, F.concat(F.lit('"'), name, F.lit('":'), literal)
        ).alias("member"),
    )
