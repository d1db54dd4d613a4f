"""Silent data quality issues: type mismatches, unknown fields, flag variants and data drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.functions.flags import STORED_FLAGS
from churnline.functions.json_text import (
    SCALAR,
    SPACE,
    begins_with_object,
    json_type,
    let,
    object_members,
)
from churnline.functions.text import decode_value
from churnline.model.record import (
    FIELD_GROUPS,
    CUSTOMER_KEY,
    FIELD_TYPES,
    LEAF_FIELDS,
    YES_NO_FIELDS,
    get_field_path,
)
from churnline.model.tables import CUSTOMER_FIELDS, SUBSCRIPTIONS, USAGE
from churnline.operators.constraints import build_violation_conditions
from churnline.operators.joins import union_all
from churnline.operators.records import (
    parse_keyed_records,
    read_records,
    with_mistyped_fields,
)
from churnline.operators.sequences import OrderedGroups, total
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data, open_store
from churnline.workspace import materialize

DRIFT_FIELDS = {
    SUBSCRIPTIONS: ("monthly_charges", "tenure_months"),
    USAGE: ("total_call_minutes", "data_usage_gb"),
}
DRIFT_BINS = 10


def record_field_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count populated, mistyped, missing and oversized values per field in well-formed messages."""

    def build_overflow_condition(field: str) -> str:
        return (
            " OR ".join(
                build_violation_conditions(
                    CUSTOMER_FIELDS[field], FIELD_TYPES[field]
                ).values()
            )
            or "false"
        )

    # Encode each record as bitmasks with one bit per leaf field. Most records are complete, so
    # only a few distinct patterns need to be exploded by field.
    null_mask = " + ".join(
        f"if({field} IS NULL, {2**i}, 0)" for i, field in enumerate(LEAF_FIELDS)
    )
    overflow_mask = " + ".join(
        f"if({build_overflow_condition(field)}, {2**i}, 0)"
        for i, field in enumerate(LEAF_FIELDS)
    )
    patterns_df = (
        with_mistyped_fields(read_records(read_stored_messages(spark, data)))
        .filter("NOT (blank OR malformed)")
        .selectExpr(
            f"{null_mask} AS empty",
            f"{overflow_mask} AS too_large",
            "mistyped_leaves AS wrong",
        )
        .groupBy("empty", "too_large", "wrong")
        .count()
    )

    def count_messages(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {alias}")

    return (
        union_all([patterns_df, spark.sql("SELECT 0L AS count")])
        .select("*", F.posexplode(F.lit(list(LEAF_FIELDS))).alias("bit", "field"))
        .groupBy("field")
        .agg(
            count_messages("getbit(empty, bit) = 0", "filled"),
            count_messages("array_contains(wrong, field)", "mistyped"),
            count_messages(
                "getbit(empty, bit) = 1 AND NOT array_contains(wrong, field)", "missing"
            ),
            count_messages("getbit(too_large, bit) = 1", "unfit"),
        )
    )


def schema_drift_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report message fields, top-level or within a field group, that are not in the schema."""
    payload = decode_value(F.col("value"))
    unknown_fields = F.when(
        begins_with_object(payload),
        let(object_members(payload), _extract_unknown_fields),
    )
    return (
        read_stored_messages(spark, data)
        .select(
            "message_id",
            F.inline(
                F.when(~payload.rlike(_build_known_fields_pattern()), unknown_fields)
            ),
        )
        .groupBy("parent", "field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def _build_known_fields_pattern() -> str:
    """Build a regex matching records with only known fields, so they can skip parsing."""

    def build_object_pattern(members: str) -> str:
        return rf"\{{{SPACE}(?:(?:{members}){SPACE},?{SPACE})*+\}}"

    def build_member_pattern(names: str, value: str) -> str:
        return f'"(?:{names})"{SPACE}:{SPACE}(?:{value})'

    group_patterns = [
        build_member_pattern(
            group,
            f"{build_object_pattern(build_member_pattern('|'.join(fields), SCALAR))}|null",
        )
        for group, fields in FIELD_GROUPS.items()
    ]
    return r"\A" + build_object_pattern(
        "|".join([build_member_pattern(CUSTOMER_KEY, SCALAR), *group_patterns])
    )


def _extract_unknown_fields(root: Column) -> Column:
    """Return an array of (`parent`, `field`, `json_type`) for JSON members not in the schema."""

    def describe_members(parent: Column, members: Column) -> Column:
        return F.transform(
            F.map_entries(members),
            lambda member: F.struct(
                parent.alias("parent"),
                member["key"].alias("field"),
                json_type(member["value"]).alias("json_type"),
            ),
        )

    def find_unknown_in_group(group: Column, value: Column) -> Column:
        known_paths = [get_field_path(field) for field in LEAF_FIELDS]
        unknown_members = F.map_filter(
            object_members(value),
            lambda name, _: ~F.concat_ws(".", group, name).isin(known_paths),
        )
        return describe_members(group, unknown_members)

    groups = F.map_filter(root, lambda name, _: name.isin(*FIELD_GROUPS))
    unknown_top_level = F.map_filter(
        root, lambda name, _: ~name.isin(CUSTOMER_KEY, *FIELD_GROUPS)
    )
    unknown_nested = F.flatten(
        F.map_values(F.transform_values(groups, find_unknown_in_group))
    )
    return F.concat(describe_members(F.lit("root"), unknown_top_level), unknown_nested)


def flag_value_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report the raw values of the Yes/No and churn fields and the boolean each is stored as."""
    fields = [*YES_NO_FIELDS, "churn"]
    flag_structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).cast("string").alias("raw_value"),
            STORED_FLAGS[field](F.col(field)).alias("stored_as"),
        )
        for field in fields
    ]
    return (
        parse_keyed_records(read_stored_messages(spark, data), fields)
        .select(CUSTOMER_KEY, F.inline(F.array(*flag_structs)))
        .groupBy("field", "raw_value", "stored_as")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(CUSTOMER_KEY).alias("customers"),
        )
    )


def incoming_data_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Measure drift in incoming charges, tenure and usage against exact deciles of stored values.

    A field's `drift` values sum to its population stability index (PSI).
    """
    store = open_store(spark, data)
    values_df = union_all(
        _unpivot_numeric_fields(store.read(table), names)
        for table, names in DRIFT_FIELDS.items()
    )
    stored_counts_df = materialize(
        values_df.groupBy("field", "value").agg(F.count("*").alias("stored"))
    )
    # Small enough to broadcast: one row for each of the four fields.
    boundaries_df = materialize(_compute_decile_boundaries(stored_counts_df))

    fields = [name for names in DRIFT_FIELDS.values() for name in names]
    incoming_df = _unpivot_numeric_fields(
        parse_keyed_records(read_stored_messages(spark, data), fields), fields
    )
    bin_index_sql = " + ".join(f"int(cut_{k} < value)" for k in range(1, DRIFT_BINS))
    binned_df = (
        union_all([stored_counts_df, incoming_df.withColumn("incoming", F.lit(1))])
        .join(F.broadcast(boundaries_df), "field")
        .selectExpr("field", f"{bin_index_sql} AS bin", "stored", "incoming")
    )
    all_bins_df = boundaries_df.selectExpr(
        "field", f"explode(sequence(0, {DRIFT_BINS - 1})) AS bin"
    )
    expected_share, actual_share = (
        f"(({column} + 0.5D) / (sum({column}) OVER (PARTITION BY field) + {DRIFT_BINS / 2}D))"
        for column in ("stored_rows", "incoming_rows")
    )
    return (
        union_all([binned_df, all_bins_df])
        .groupBy("field", "bin")
        .agg(
            *(
                F.expr(f"nvl(sum({source}), 0) AS {source}_rows")
                for source in ("stored", "incoming")
            )
        )
        .selectExpr(
            "*",
            f"({actual_share} - {expected_share}) * ln({actual_share} / {expected_share}) AS drift",
        )
    )


def _unpivot_numeric_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into (`field`, `value`) rows, keeping only finite values."""
    cast_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    values_df = cast_df.unpivot([], list(columns), "field", "value")
    return values_df.filter("abs(value) < double('Infinity')")


def _compute_decile_boundaries(counts_df: DataFrame) -> DataFrame:
    """Return each field's smallest values whose cumulative share reaches 10%, 20%, ... 90%."""
    ordered_groups = OrderedGroups(counts_df, ["field"], ["value"])
    cumulative_df = ordered_groups.preceding(counts_df, lower=total(F.col("stored")))
    # Small enough to broadcast: one row for each of the four fields.
    totals_df = counts_df.groupBy("field").agg(F.sum("stored").alias("size"))
    scaled_rank_sql = f"(lower + stored) * {DRIFT_BINS}"
    boundary_aggs = [
        F.expr(f"min(value) FILTER (WHERE {scaled_rank_sql} >= {k} * size) AS cut_{k}")
        for k in range(1, DRIFT_BINS)
    ]
    return (
        cumulative_df.join(F.broadcast(totals_df), "field")
        .groupBy("field")
        .agg(*boundary_aggs)
    )
