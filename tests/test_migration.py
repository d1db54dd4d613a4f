"""Tests for table migration, using synthetic personal data and an embedded Derby database."""

from __future__ import annotations

from uuid import uuid4

import pytest

from churnline.jobs.migration import Migration
from churnline.model.load import Load
from churnline.model.tables import (
    CUSTOMERS,
    ERRORS,
    PAYMENTS,
    PROJECTS,
    STORED_TABLES,
    USERS,
)
from churnline.operators.joins import MAX_BROADCAST_KEYS_SETTING
from churnline.storage import JdbcStore, ParquetStore
from tests.support import (
    data_folder,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NAMES = {table.name: f"new_{table.name}" for table in STORED_TABLES}
MAX_LENGTH_EMAIL = "a" * 140 + "@a.example"

# (source row, expected outcome) pairs for each table. Row IDs start at 1.
CASES = {
    "customers": [
        ({"gender": "F" + " " * 20, "age": -1}, "copied"),
        ({"gender": "x" * 11}, "value_too_long"),
    ],
    "payments": [
        ({"customer_id": 1}, "copied"),
        ({"customer_id": 2}, "missing_parent"),
        ({"customer_id": 404, "payment_method": "x" * 31}, "value_too_long"),
        ({"customer_id": None}, "copied"),
        ({"customer_id": 1}, "copied"),
    ],
    "data_quality_errors": [
        ({"error_reason": "x" * 256, "raw_data": "{"}, "value_too_long"),
        ({"error_reason": "timeout"}, "copied"),
    ],
    "registry_users": [
        ({"nombre": "x" * 101, "email": MAX_LENGTH_EMAIL}, "value_too_long"),
        ({"nombre": "Ana", "email": MAX_LENGTH_EMAIL + "  "}, "copied"),
        ({"nombre": "Bo", "email": MAX_LENGTH_EMAIL}, "email_exists"),
        ({"nombre": "Cy", "email": MAX_LENGTH_EMAIL.upper()}, "copied"),
    ],
    "registry_projects": [
        ({"nombre_proyecto": "kept", "usuario_id": 2}, "copied"),
        ({"nombre_proyecto": "orphan", "usuario_id": 3}, "missing_parent"),
    ],
    **dict.fromkeys(
        ["subscriptions", "usage_data", "customer_support", "additional_features"],
        [({"customer_id": 1}, "copied")],
    ),
}
EXPECTED_OUTCOMES = sorted(
    (table_name, row_id, outcome)
    for table_name, cases in CASES.items()
    for row_id, (_, outcome) in enumerate(cases, start=1)
)


@pytest.fixture
def migration_to(spark, tmp_path):
    rows_by_table = {
        table_name: [row for row, _ in cases] for table_name, cases in CASES.items()
    }
    source = ParquetStore(spark, data_folder(tmp_path / "source", **rows_by_table))
    return lambda destination: Migration(source, destination, f"{tmp_path}/refused")


def test_copies_valid_rows_and_preserves_rejected_rows(
    spark, tmp_path, migration_to, at_both_sizes
):
    destination = ParquetStore(spark, tmp_path / "new", NAMES)
    migration = migration_to(destination)
    assert collect_sorted_rows(migration.run()) == EXPECTED_OUTCOMES
    assert {path.stem for path in (tmp_path / "new").iterdir()} == set(NAMES.values())
    assert collect_sorted_rows(destination.read(CUSTOMERS)) == [
        (1, -1, "F" + " " * 9, None, None)
    ]
    assert collect_sorted_rows(destination.read(ERRORS), "error_reason") == [
        ("timeout",)
    ]
    assert collect_sorted_rows(migration.refused_rows(ERRORS)) == [
        (1, None, "x" * 256, None, "{", None, "value_too_long")
    ]


@pytest.mark.parametrize(
    "limit", ["0", "1"], ids=["too many ids", "too many tables at once"]
)
def test_does_not_broadcast_when_key_count_exceeds_limit(
    spark, tmp_path, migration_to, limit
):
    plans = {}

    class PlanCapturingStore(ParquetStore):
        def append(self, table, df, load):
            plans[table.name] = get_physical_plan(df)
            return super().append(table, df, load)

    # Spark's auto-broadcast threshold is unchanged, and these files are well below it.
    with settings(spark, {MAX_BROADCAST_KEYS_SETTING: limit}):
        assert (
            collect_sorted_rows(
                migration_to(PlanCapturingStore(spark, tmp_path / "new")).run()
            )
            == EXPECTED_OUTCOMES
        )
    assert "Join" in plans[PAYMENTS.name] and "Join" in plans[USERS.name]
    assert (
        sorted(table_name for table_name, plan in plans.items() if "Broadcast" in plan)
        == []
    )


def test_identity_columns_continue_from_max_migrated_id(spark, migration_to):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    database = JdbcStore(spark, url, {"numPartitions": "1"}, "CLOB", NAMES)
    for _ in range(2):
        assert collect_sorted_rows(migration_to(database).run()) == EXPECTED_OUTCOMES
    assert collect_sorted_rows(
        database.read(PROJECTS), "nombre_proyecto", "estado"
    ) == [("kept", None)]

    for table in set(STORED_TABLES) - {CUSTOMERS}:
        insert_fields = [field for field in table.fields if field.required] or [
            table.fields[1]
        ]
        new_row_df = spark.range(1).selectExpr(
            *(f"CAST(1 AS {f.type}) AS {f.name}" for f in insert_fields)
        )
        existing_keys = collect_sorted_rows(database.read(table), table.key)
        new_row_df.write.jdbc(url, NAMES[table.name], "append")
        assert collect_sorted_rows(database.read(table), table.key) == [
            *existing_keys,
            (existing_keys[-1][0] + 1,),
        ]


def test_rerun_completes_interrupted_migration(spark, tmp_path, migration_to):
    class FailingStore(ParquetStore):
        def append(self, table, df, load):
            if table == PAYMENTS and self.exists(table):
                raise OSError("power cut")
            return super().append(table, df, load)

    with pytest.raises(OSError, match="power cut"):
        migration_to(FailingStore(spark, tmp_path / "new")).run()
    assert (
        collect_sorted_rows(migration_to(ParquetStore(spark, tmp_path / "new")).run())
        == EXPECTED_OUTCOMES
    )


def test_fails_without_writing_when_destination_has_unrelated_rows(
    spark, tmp_path, migration_to
):
    destination = ParquetStore(spark, tmp_path / "new")
    destination.append(PAYMENTS, make_df(spark, PAYMENTS, [{}]), Load())
    with pytest.raises(FileExistsError, match="payments"):
        migration_to(destination).run()
    assert destination.read(USERS).isEmpty()
