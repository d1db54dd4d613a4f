"""Tests for batch job output and idempotency."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from churnline.jobs import lookups, maintenance, quarantine, registry
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMER_TABLES,
    CUSTOMERS,
    ERRORS,
    FEATURES,
    MESSAGES,
    PAYMENTS,
    PROJECTS,
    REQUESTS,
    USERS,
)
from churnline.plans.churn_view import churn_analysis, join_tables
from churnline.storage import LayeredStore, ParquetStore, new_store
from tests.support import (
    data_folder,
    make_df,
    make_message,
    make_messages,
    get_physical_plan,
    record,
    collect_sorted_rows,
)

NOW = datetime(2024, 2, 1, 12)


@pytest.fixture
def store_of(spark, tmp_path):
    def make_store(**rows_by_table) -> LayeredStore:
        base = ParquetStore(spark, data_folder(tmp_path / "base", **rows_by_table))
        return LayeredStore(base, ParquetStore(spark, tmp_path / "added"))

    return make_store


@pytest.fixture
def sample(spark, data_root) -> ParquetStore:
    return ParquetStore(spark, data_root / "sf0.001")


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


def make_insert_requests(spark, new_rows, owners=None):
    """Build a DataFrame of insert requests, duplicating each to simulate a client retry."""
    rows = [
        {
            "request_id": request_id,
            "new_row": json.dumps(row) if isinstance(row, dict) else row,
            "usuario_id": (owners or {}).get(request_id),
        }
        for request_id, row in enumerate(new_rows)
    ]
    return make_df(spark, REQUESTS, rows * 2)


def test_insert_users_validates_requests_and_is_idempotent(
    spark, store_of, at_both_sizes
):
    # The names and email addresses are synthetic test data.
    store = store_of(
        registry_users=[{"id": 50, "nombre": "Old", "email": "old@a.example"}]
    )
    max_length_email = "x" * 150
    cases = [
        (None, "malformed_record"),
        ('{"nombre": "A", "email": "cut', "malformed_record"),
        ({"nombre": None, "email": "new@a.example"}, "missing_value"),
        ({"nombre": "x" * 101}, "missing_value"),
        ({"nombre": "x" * 101, "email": "new@a.example"}, "value_too_long"),
        ({"nombre": "A", "email": "old@a.example"}, "email_exists"),
        ({"nombre": "", "email": "OLD@a.example"}, "inserted"),
        ('{"nombre": 1.50, "email": "x", "email": "new@a.example"} junk', "inserted"),
        ({"nombre": "B", "email": "new@a.example"}, "email_exists"),
        ({"nombre": "C", "email": max_length_email + "  "}, "inserted"),
        ({"nombre": "D", "email": max_length_email}, "email_exists"),
    ]
    requests_df = make_insert_requests(spark, [row for row, _ in cases])
    outcomes = collect_sorted_rows(
        registry.insert_users(requests_df, store, Load(time=NOW))
    )
    assert [row[1] for row in outcomes] == [outcome for _, outcome in cases]
    stored_rows = collect_sorted_rows(store.read(USERS))
    assert [row[1:] for row in stored_rows] == [
        ("Old", "old@a.example", None),
        ("", "OLD@a.example", NOW),
        ("1.50", "new@a.example", NOW),
        ("C", max_length_email, NOW),
    ]
    assert [row[2:] for row in outcomes if row[2]] == [
        row[:3] for row in stored_rows[1:]
    ]
    registry.insert_users(requests_df, store, Load())
    assert collect_sorted_rows(store.read(USERS)) == stored_rows


def test_insert_projects_validates_requests_and_applies_defaults(
    spark, store_of, at_both_sizes
):
    store = store_of(registry_users=[{"id": 5}], registry_projects=[{"id": 900}])
    base_project = {"nombre_proyecto": "P"}
    invalid_dates = ["2023-02-29", "2024-1-01", "2024-01-01\n", "2024-01-01 00:00"]
    invalid_dates += ["0000-01-01", "", 2024]
    new_rows = [
        base_project | {"fecha_fin": "2024-02-29"},
        base_project | {"estado": None, "fecha_inicio": "1500-01-01"},
        base_project,
        base_project | {"estado": "x" * 51, "fecha_fin": "never"},
        *(base_project | {"fecha_inicio": value} for value in invalid_dates),
    ]
    requests_df = make_insert_requests(spark, new_rows, owners={0: 5, 2: 6, 4: 6})
    outcomes = collect_sorted_rows(registry.insert_projects(requests_df, store, Load()))
    expected = ["inserted", "inserted", "unknown_user", "value_too_long"]
    assert [row[1] for row in outcomes] == expected + ["bad_date"] * len(invalid_dates)
    existing_row, *inserted_rows = collect_sorted_rows(store.read(PROJECTS))
    assert existing_row[0] == 900 and inserted_rows == [row[2:] for row in outcomes[:2]]
    assert [row[1:] for row in inserted_rows] == [
        ("P", None, 5, None, date(2024, 2, 29), "activo"),
        ("P", None, None, date(1500, 1, 1), None, None),
    ]


def test_delete_users_rejects_users_with_projects(spark, store_of):
    projects = [{"usuario_id": owner_id} for owner_id in (1, 1, 9)]
    store = store_of(registry_users=[{}] * 3, registry_projects=projects)
    destination = new_store(spark, "test")
    outcomes_df = registry.delete_users(
        ids(spark, 1, 2, 2, 9, None), store, destination
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, 2, "refused"),
        (2, 0, "deleted"),
        (9, 1, "not_found"),
    ]
    assert collect_sorted_rows(destination.read(USERS), "id") == [(1,), (3,)]


def test_delete_customers_cascades_and_preserves_orphan_rows(
    spark, store_of, at_both_sizes
):
    payments = [
        {CUSTOMER_KEY: customer_id, "payment_method": "Card"}
        for customer_id in (1, 1, 2, 9, None)
    ]
    source = store_of(customers=[{}, {"age": 30}], payments=payments)
    for _ in range(2):
        destination = new_store(spark, "test")
        maintenance.delete_customers(ids(spark, 1, 1, 9, None), source, destination)
        assert collect_sorted_rows(
            destination.read(CUSTOMERS), CUSTOMER_KEY, "age"
        ) == [(2, 30)]
        assert [row[:3] for row in collect_sorted_rows(destination.read(PAYMENTS))] == [
            (3, 2, "Card"),
            (4, 9, "Card"),
            (5, None, "Card"),
        ]
        source = destination


def test_merge_customers_does_not_overwrite_newer_data_with_late_message(
    spark, store_of
):
    store = store_of(customers=[{"age": 1, "gender": "F"}, {}, {"age": 3}])
    events = [
        (record(1, age=10), 5),
        (record(1, age=11), 5),
        (record(1, age=12), 4),
        (record(2), 0),
    ]
    events += [(record(4, age=40), 0), (record(4, gender="x" * 11), 9)]
    messages_df = make_df(
        spark, MESSAGES, [make_message(i, *event) for i, event in enumerate(events)]
    )
    first_store = new_store(spark, "test")
    second_store = new_store(spark, "test")
    assert collect_sorted_rows(
        maintenance.merge_customers(messages_df, store, first_store, Load(time=NOW))
    ) == [
        (1, 11, None, None, None, "updated"),
        (2, None, None, None, None, "unchanged"),
        (3, 3, None, None, None, "unchanged"),
        (4, 40, None, None, NOW, "inserted"),
    ]
    rerun_df = maintenance.merge_customers(
        messages_df, first_store, second_store, Load()
    )
    assert set(collect_sorted_rows(rerun_df, "change_type")) == {("unchanged",)}
    assert collect_sorted_rows(second_store.read(CUSTOMERS)) == collect_sorted_rows(
        first_store.read(CUSTOMERS)
    )


def test_deduplication_preserves_row_values_and_is_idempotent(spark, sample):
    first_store = new_store(spark, "test")
    second_store = new_store(spark, "test")
    maintenance.deduplicate_child_tables(sample, first_store)
    maintenance.deduplicate_child_tables(first_store, second_store)
    for table in CHILD_TABLES:
        deduplicated_rows = collect_sorted_rows(first_store.read(table))
        assert set(deduplicated_rows) < set(collect_sorted_rows(sample.read(table)))
        assert collect_sorted_rows(second_store.read(table)) == deduplicated_rows


def test_quarantine_appends_rejected_messages_to_error_table(spark, store_of):
    store = store_of(data_quality_errors=[{"id": 70}])
    messages_df = make_df(
        spark, MESSAGES, make_messages(["oops", record(1), "oops", None, "{}"])
    )
    errors = collect_sorted_rows(
        quarantine.quarantine(messages_df, store, Load(batch_id=3, time=NOW))
    )
    assert [row[0] for row in errors] == [1, 3, 5]
    assert len({row[1] for row in errors}) == 3
    assert collect_sorted_rows(store.read(ERRORS)) == [
        (70, None, None, None, None, None),
        *(
            (error_id, 3, reason, NOW, raw_data, NOW)
            for _, error_id, reason, raw_data in errors
        ),
    ]


def test_reprocess_errors_loads_each_valid_record_once(spark, store_of):
    payloads = [
        None,
        "{}",
        record(2, gender="x" * 11),
        record(2, age=5),
        record(2, age=5),
    ]
    payloads += [record(2, age=6), record(1, age="x")]
    store = store_of(
        customers=[{}],
        data_quality_errors=[{"raw_data": payload} for payload in payloads],
    )
    remaining_store = new_store(spark, "test")
    outcomes = collect_sorted_rows(
        quarantine.reprocess_errors(store, remaining_store, Load())
    )
    assert [row[2] for row in outcomes] == (
        [
            "unreadable",
            "missing_key",
            "unfit",
            "loaded",
            "duplicate",
            "loaded",
            "loaded",
        ]
    )
    assert [row[0] for row in outcomes if row[3]] == [4]
    assert (
        collect_sorted_rows(remaining_store.read(ERRORS))
        == collect_sorted_rows(store.read(ERRORS))[:3]
    )

    rerun_df = quarantine.reprocess_errors(store, new_store(spark, "test"), Load())
    assert (
        collect_sorted_rows(rerun_df.filter("outcome LIKE 'loaded%'"), "outcome")
        == [("loaded_before",)] * 3
    )
    assert collect_sorted_rows(store.read(CUSTOMERS), CUSTOMER_KEY, "age") == [
        (1, None),
        (2, 5),
    ]
    assert {store.read(table).count() for table in CHILD_TABLES} == {3}
    remaining_outcomes_df = quarantine.reprocess_errors(
        remaining_store, new_store(spark, "test"), Load()
    )
    assert remaining_outcomes_df.filter("outcome = 'loaded'").count() == 0


def test_reprocess_errors_writes_no_duplicates_after_crash_or_new_errors(
    spark, store_of, monkeypatch
):
    store = store_of(data_quality_errors=[{"raw_data": record(1)}])

    def fail_payments_write_once(table, df, load, original_append=store.append):
        if table == PAYMENTS:
            monkeypatch.undo()
            raise OSError("disk full")
        return original_append(table, df, load)

    monkeypatch.setattr(store, "append", fail_payments_write_once)
    with pytest.raises(OSError, match="disk full"):
        quarantine.reprocess_errors(store, new_store(spark, "test"), Load())
    for new_id in (2, 3):
        store.append(
            ERRORS,
            make_df(spark, ERRORS, [{"id": new_id, "raw_data": record(new_id)}]),
            Load(),
        )
        quarantine.reprocess_errors(store, new_store(spark, "test"), Load())
        for table in CHILD_TABLES:
            assert collect_sorted_rows(store.read(table), CUSTOMER_KEY) == [
                (i,) for i in range(1, new_id + 1)
            ]


def test_customer_layout_prunes_buckets_and_avoids_shuffle(
    spark, sample, tmp_path, as_if_large
):
    layout = lookups.CustomerLayout(spark, "layout_under_test")
    layout.write(sample, str(tmp_path))
    for table in CUSTOMER_TABLES:
        assert collect_sorted_rows(layout.tables()[table]) == collect_sorted_rows(
            sample.read(table)
        )
    view_df = join_tables(layout.tables())
    assert "Exchange" not in get_physical_plan(view_df)
    assert collect_sorted_rows(view_df) == collect_sorted_rows(
        churn_analysis(spark, sample)
    )

    bucket_filter = f"pmod(hash({CUSTOMER_KEY}), {lookups.MIN_BUCKETS}) < 2"
    lookup_keys_df = (
        sample.read(PAYMENTS)
        .select(CUSTOMER_KEY)
        .union(spark.range(9000))
        .filter(bucket_filter)
    )
    expected = collect_sorted_rows(
        sample.read(PAYMENTS).filter(bucket_filter).dropna(subset=CUSTOMER_KEY)
    )
    # Corrupt the files in all other buckets so the read fails unless they are pruned.
    for file in tmp_path.glob("payments.parquet/bucket=[2-9]/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert lookup_keys_df.count() > 2000
    assert collect_sorted_rows(layout.fetch(lookup_keys_df)[PAYMENTS]) == expected != []


def test_churn_and_error_layouts_preserve_rows_and_prune_partitions(sample, tmp_path):
    features_df = lookups.write_features_by_churn(
        sample.read(FEATURES), f"{tmp_path}/features"
    )
    errors_df = lookups.write_errors_for_lookup(
        sample.read(ERRORS), f"{tmp_path}/errors"
    )
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        sample.read(FEATURES)
    )
    assert collect_sorted_rows(errors_df, *ERRORS.columns) == collect_sorted_rows(
        sample.read(ERRORS)
    )
    assert "PartitionFilters: [isnotnull(churn" in get_physical_plan(
        features_df.filter("churn")
    )
    march_errors_df = errors_df.filter("error_month = DATE '2023-03-01'")
    assert "PartitionFilters: [isnotnull(error_month" in get_physical_plan(
        march_errors_df
    )
