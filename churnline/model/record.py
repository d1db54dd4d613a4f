"""Customer record schema: a JSON object with a key and six groups of optional leaf fields."""

from __future__ import annotations

from collections.abc import Collection, Mapping

CUSTOMER_KEY = "customer_id"

# Wire format schema: group name -> field name -> data type.
FIELD_GROUPS: dict[str, dict[str, str]] = {
    "personal_info": {"age": "int", "gender": "string", "location": "string"},
    "subscription": {
        "plan_type": "string",
        "tenure_months": "int",
        "monthly_charges": "double",
        "billing_cycle": "string",
    },
    "usage": {
        "total_call_minutes": "int",
        "data_usage_gb": "double",
        "num_sms_sent": "int",
        "streaming_services": "string",
        "roaming_usage": "double",
    },
    "customer_support": {
        "customer_service_calls": "int",
        "customer_feedback_score": "double",
        "network_quality_score": "double",
    },
    "payments": {
        "payment_method": "string",
        "payment_failures": "int",
        "discount_applied": "double",
    },
    "additional_features": {
        "device_type": "string",
        "multiple_lines": "string",
        "family_plan": "string",
        "premium_support": "string",
        "churn": "int",
    },
}

GROUP_BY_FIELD = {
    field: group for group, fields in FIELD_GROUPS.items() for field in fields
}
FIELD_TYPES = {CUSTOMER_KEY: "bigint"} | {
    field: FIELD_GROUPS[group][field] for field, group in GROUP_BY_FIELD.items()
}
LEAF_FIELDS = tuple(FIELD_TYPES)

# Fields that producers populate with "Yes" or "No".
YES_NO_FIELDS = (
    "streaming_services",
    "multiple_lines",
    "family_plan",
    "premium_support",
)

PERSONAL_FIELDS = tuple(FIELD_GROUPS["personal_info"])

# Columns of the flat customer profile, in output order.
PROFILE_FIELDS = (
    "customer_id",
    "age",
    "gender",
    "location",
    "plan_type",
    "monthly_charges",
    "churn",
    "customer_service_calls",
    "customer_feedback_score",
)


def get_field_path(field: str) -> str:
    """Return the dotted path of a leaf field in the nested record."""
    return field if field == CUSTOMER_KEY else f"{GROUP_BY_FIELD[field]}.{field}"


def build_flat_schema(
    fields: Collection[str] = LEAF_FIELDS, types: Mapping[str, str] = FIELD_TYPES
) -> str:
    """Build a DDL schema with the given leaf fields as top-level columns."""
    return ", ".join(f"{field} {types[field]}" for field in fields)


def build_nested_schema(
    fields: Collection[str] = LEAF_FIELDS, types: Mapping[str, str] = FIELD_TYPES
) -> str:
    """Build the DDL schema of the nested record, pruned to the given leaf fields."""
    column_defs = (
        [build_flat_schema([CUSTOMER_KEY], types)] if CUSTOMER_KEY in fields else []
    )
    for group, group_fields in FIELD_GROUPS.items():
        if selected_fields := [field for field in group_fields if field in fields]:
            column_defs.append(
                f"{group} struct<{build_flat_schema(selected_fields, types)}>"
            )
    return ", ".join(column_defs)
