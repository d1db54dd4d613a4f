"""Tests for message parsing. All malformed payloads here are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from churnline.jobs.export import export_customer_records
from churnline.model.record import FIELD_GROUPS, CUSTOMER_KEY, LEAF_FIELDS
from churnline.model.tables import CHILD_TABLES, CUSTOMERS, FEATURES, MESSAGES
from churnline.operators.normalize import (
    get_accepted_records,
    normalize,
    validate_messages,
    cast_to_stored_types,
)
from churnline.operators.records import (
    parse_keyed_records,
    read_records,
    with_mistyped_fields,
)
from churnline.reports.quality import record_field_profile, schema_drift_report
from churnline.sql_statements import load_statement
from tests import brute_force
from tests.odd_json import generate_fuzzed_message
from tests.support import (
    assert_same_rows,
    data_folder,
    connect_duckdb,
    make_df,
    make_messages,
    get_physical_plan,
    record,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def odd_messages() -> list[dict]:
    rng = Random(1)
    return make_messages(generate_fuzzed_message(rng) for _ in range(4000))


@pytest.mark.parametrize(
    "leaves",
    [
        LEAF_FIELDS,
        [CUSTOMER_KEY],
        ["gender", "monthly_charges"],
        [CUSTOMER_KEY, "churn"],
    ],
    ids=len,
)
def test_parsed_records_match_brute_force(spark, odd_messages, leaves):
    parsed_df = read_records(
        make_df(spark, MESSAGES, odd_messages).repartition(8), leaves
    )
    expected = []
    for row in odd_messages:
        parsed = brute_force.parse_record(row["value"])
        flags = (
            parsed["blank"],
            parsed["malformed"],
            bool({*parsed["mistyped"]} & {*leaves}),
        )
        expected.append((row["value"], *flags, *(parsed[field] for field in leaves)))
    assert_same_rows(
        collect_sorted_rows(
            parsed_df, "value", "blank", "malformed", "mistyped", *leaves
        ),
        expected,
    )


def test_reports_mistyped_field_names(spark):
    values = [record(1, age="7", churn=1), '{"payments": []}', record(1), "oops"]
    parsed_df = with_mistyped_fields(
        read_records(make_df(spark, MESSAGES, make_messages(values)))
    )
    assert [
        names
        for _, names in collect_sorted_rows(parsed_df, "message_id", "mistyped_leaves")
    ] == [
        ["age"],
        ["payment_method", "payment_failures", "discount_applied"],
        [],
        [],
    ]


def test_field_profile_matches_brute_force(spark, tmp_path, odd_messages):
    parsed_records = [brute_force.parse_record(row["value"]) for row in odd_messages]
    well_formed = [
        parsed
        for parsed in parsed_records
        if not parsed["blank"] and not parsed["malformed"]
    ]
    expected = []
    for field in LEAF_FIELDS:
        non_null = sum(parsed[field] is not None for parsed in well_formed)
        mistyped = sum(field in parsed["mistyped"] for parsed in well_formed)
        expected.append(
            (field, non_null, mistyped, len(well_formed) - non_null - mistyped)
        )
    profile_df = record_field_profile(
        spark, data_folder(tmp_path, topic_messages=odd_messages)
    )
    assert_same_rows(collect_sorted_rows(profile_df.drop("unfit")), expected)


def test_schema_drift_matches_brute_force(spark, tmp_path, odd_messages):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = Counter()
    for row in odd_messages:
        text = brute_force.extract_leading_object(row["value"] or b"") or "{}"
        for parent, known_fields in {
            "root": [CUSTOMER_KEY, *FIELD_GROUPS],
            **FIELD_GROUPS,
        }.items():
            parent_json = (
                text
                if parent == "root"
                else brute_force.members(text).get(parent, "null")
            )
            for name, value in brute_force.members(parent_json).items():
                if name not in known_fields:
                    expected[
                        parent, name, json_types.get(type(json.loads(value)), "number")
                    ] += 1
    report_df = schema_drift_report(
        spark, data_folder(tmp_path, topic_messages=odd_messages)
    )
    assert {row[:3]: row[3] for row in collect_sorted_rows(report_df)} == expected


def test_parses_large_and_deeply_nested_payloads(spark):
    long_string = 'x"\\' * 500_000

    def make_nested_json(depth: int) -> str:
        return '{"customer_id": 1, "x": ' + "[" * (depth - 1) + "]" * (depth - 1) + "}"

    values = [
        record(1, gender=1.5, location=long_string),
        make_nested_json(65),
        make_nested_json(5000),
        "[" * 100_000,
    ]
    nested_value = '[{"a,":' * 2500 + '"]"' + ', "b": 1}]' * 2500
    values += [
        record(1, location="?").replace('"?"', nested_value) + '], "customer_id": 2}'
    ]
    values += [
        json.dumps(
            {"n" * 60_000: 0, CUSTOMER_KEY: 1, "personal_info": {"location": "INF"}}
        )
    ]
    values += [
        values[-1].replace("n" * 9, "\t", 1),
        make_nested_json(5000).replace("]", "}", 1),
    ]
    parsed_df = read_records(make_df(spark, MESSAGES, make_messages(values)))
    assert collect_sorted_rows(
        parsed_df, "message_id", "malformed", "mistyped", CUSTOMER_KEY, "location"
    ) == [
        (1, False, False, 1, long_string),
        (2, False, False, 1, None),
        (3, False, False, 1, None),
        (4, True, False, None, None),
        (5, False, False, 1, nested_value),
        (6, False, False, 1, "INF"),
        (7, True, False, None, None),
        (8, True, False, None, None),
    ]


def test_lone_surrogates_decode_without_collisions(spark):
    raw_strings = [
        r"\ud800",
        r"\uD801",
        r"\udc00",
        "?",
        r"\ufffd",
        r"\ud83d\ude00",
        r"\\ud800",
    ]
    values = [record(1, gender="_").replace('"_"', f'"{text}"') for text in raw_strings]
    parsed_df = read_records(make_df(spark, MESSAGES, make_messages(values)))
    genders = [
        gender for _, gender in collect_sorted_rows(parsed_df, "message_id", "gender")
    ]
    assert genders == [
        "\U0010e000",
        "\U0010e001",
        "\U0010f000",
        "?",
        "\ufffd",
        "😀",
        r"\ud800",
    ]


def test_schema_drift_handles_very_wide_record(spark, tmp_path):
    wide_record = json.dumps({f"field {i}": i for i in range(200_000)})
    report_df = schema_drift_report(
        spark, data_folder(tmp_path, topic_messages=make_messages([wide_record]))
    )
    assert report_df.count() == 200_000


def test_filters_do_not_duplicate_json_parsing(spark, data_root):
    messages_df = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    baseline_count = get_physical_plan(
        read_records(messages_df, [CUSTOMER_KEY, "age"])
    ).count("from_json")
    filtered_df = parse_keyed_records(messages_df, ["age"]).filter(
        "age > 30 AND NOT malformed"
    )
    assert get_physical_plan(filtered_df).count("from_json") == baseline_count


def test_validation_assigns_error_reasons(spark):
    cases = {
        "oops": "malformed_record",
        '[{"customer_id": 1}]': "malformed_record",
        '{"customer_id": 1, "usage": {"num_sms_sent": oops}}': "malformed_record",
        record("1"): "malformed_record",
        record(None, age="x"): "malformed_record",
        "{}": "missing_key",
        '{"CUSTOMER_ID": 1}': "missing_key",
        record(None, gender="Not disclosed"): "missing_key",
        record(1) + ",": None,
        record(1, age="x", churn=2): None,
        record(1, gender="😀" * 10 + "   "): None,
        record(1, gender="0123456789\t"): "value_too_long",
        record(1, gender="Not disclosed", monthly_charges=1e9): "value_too_long",
        record(1, network_quality_score=99.94): None,
        record(1, network_quality_score=-99.95): "numeric_out_of_range",
        record(1, monthly_charges=99999999.994): None,
        record(1, monthly_charges=99999999.995): "numeric_out_of_range",
        record(1, roaming_usage=float("-inf")): "numeric_out_of_range",
        record(1, customer_feedback_score=2147483647.9): None,
        record(1, customer_feedback_score=2147483648): "numeric_out_of_range",
        record(1, customer_feedback_score=float("nan")): "numeric_out_of_range",
        record(1, discount_applied=float("nan")): None,
    }
    messages_df = make_df(
        spark, MESSAGES, make_messages([*cases, b"\xffA", None, "", " \n"])
    )
    validated_rows = collect_sorted_rows(
        validate_messages(messages_df), "message_id", "error_reason", "raw_data"
    )
    expected = [(reason, reason and text) for text, reason in cases.items()]
    assert [row[1:] for row in validated_rows] == [
        *expected,
        ("malformed_record", "ff41"),
    ]


def test_casts_to_stored_types(spark):
    values = [
        record(
            1,
            monthly_charges=1.005,
            customer_feedback_score=4.9,
            family_plan="Yes",
            churn=1,
        ),
        record(
            2,
            monthly_charges=-1.005,
            customer_feedback_score=-4.9,
            family_plan="yes",
            churn=2,
        ),
        record(3, gender="F" + " " * 20, discount_applied=float("nan")),
        record(4, family_plan=True, discount_applied=-1),
    ]
    typed_df = cast_to_stored_types(
        get_accepted_records(make_df(spark, MESSAGES, make_messages(values)))
    )
    columns = [
        "customer_feedback_score",
        "family_plan",
        "churn",
        "discount_applied",
        "gender",
    ]
    assert collect_sorted_rows(
        typed_df.selectExpr(CUSTOMER_KEY, "string(monthly_charges)", *columns)
    ) == [
        (1, "1.01", 4, True, True, False, None),
        (2, "-1.01", -4, False, False, False, None),
        (3, None, None, False, False, True, "F" + " " * 9),
        (4, None, None, False, False, False, None),
    ]


def test_normalize_emits_one_row_per_record_in_each_child_table(spark):
    values = [record(1, age=30), record(1, age=30), record(1, age=31), record(2), "{}"]
    table_dfs = normalize(
        get_accepted_records(make_df(spark, MESSAGES, make_messages(values)))
    )
    assert collect_sorted_rows(table_dfs[CUSTOMERS], CUSTOMER_KEY, "age") == [
        (1, 30),
        (1, 31),
        (2, None),
    ]
    assert {table_dfs[table].count() for table in CHILD_TABLES} == {4}
    assert collect_sorted_rows(table_dfs[FEATURES])[-1] == (
        2,
        None,
        False,
        False,
        False,
        False,
    )


def test_exported_records_match_current_values(spark, data_root):
    folder = data_root / "sf0.01"
    current_rows = (
        connect_duckdb(folder)
        .sql(load_statement("current_values"))
        .select(*LEAF_FIELDS)
        .fetchall()
    )
    boolean_encodings = {"churn": [0, 1], "discount_applied": [0.0, 1.0]}

    def to_json_value(field: str, value):
        if isinstance(value, bool):
            return boolean_encodings.get(field, ["No", "Yes"])[value]
        return value if isinstance(value, int | str | None) else float(value)

    exported_rows = collect_sorted_rows(export_customer_records(spark, str(folder)))
    assert len(exported_rows) == len(current_rows)
    for (customer_id, payload, *parsed_values), row in zip(
        exported_rows, sorted(current_rows)
    ):
        fields = {
            field: to_json_value(field, field_value)
            for field, field_value in zip(LEAF_FIELDS, row)
        }
        null_count = sum(field_value is None for field_value in fields.values())
        expected_values = [
            fields[field]
            for field in ("location", "monthly_charges", "family_plan", "churn")
        ]
        assert json.loads(payload) == json.loads(record(**fields))
        assert "\n" not in payload
        assert [customer_id, *parsed_values] == [
            fields[CUSTOMER_KEY],
            *expected_values,
            null_count,
        ]
