"""End-to-end CLI tests that run commands in sequence, as an operator would."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from churnline.cli import main
from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CUSTOMERS, ERRORS, PAYMENTS, USERS
from churnline.sources.topics import FolderTopic
from churnline.storage import ParquetStore, open_store
from churnline.streaming.profiles import read_profiles
from tests.support import (
    data_folder,
    deliver,
    make_messages,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_end_to_end_from_files_to_reports(spark, tmp_path, run):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        f"[{record(1, churn=1)}, {record(1, churn=0)}, 7]"
    )
    topic_arg = "--topic ~/data/topic_messages.parquet"
    assert run(f"load-files --input ~/in {topic_arg}") == 0
    for command in [
        "load-tables --tables ~/data --checkpoint ~/load",
        "export-profiles --output ~/profiles --checkpoint ~/export",
        "follow transitions --tables ~/data --output ~/alerts --checkpoint ~/follow",
    ]:
        assert run(f"{command} {topic_arg} --until-caught-up") == 0
    for command in [
        "query churn_analysis_current --data ~/data --result ~/current",
        "show transitions --output ~/alerts --result ~/events",
        "remove-copies --tables ~/data --destination ~/clean",
        f"merge-customers {topic_arg} --tables ~/data --destination ~/clean",
        "reprocess-errors --tables ~/data --destination ~/clean",
        "copy-tables --tables ~/clean --destination ~/copy",
        "export-customers --tables ~/copy --topic ~/exported",
    ]:
        assert run(command) == 0

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/current"), CUSTOMER_KEY, "churn"
    ) == [(1, False)]
    assert read_profiles(spark, tmp_path / "profiles").count() == 3
    events_df = spark.read.parquet(f"{tmp_path}/events")
    assert [row[-1] for row in collect_sorted_rows(events_df)] == [
        "churned",
        "returned",
    ]
    copied_store = ParquetStore(spark, tmp_path / "copy")
    assert [
        copied_store.read(table).count() for table in (CUSTOMERS, PAYMENTS, ERRORS)
    ] == [1, 1, 1]
    assert FolderTopic(spark, tmp_path / "exported").read().count() == 1


def test_load_tables_streams_topic_to_database(spark, tmp_path, run):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    db_args = f"--tables {url} --text-type CLOB --jdbc-option batchsize=2"
    assert run(f"create-schema {db_args}") == 0
    for first_id in (10, 500):
        deliver(tmp_path / "in", make_messages([record(1), record(first_id)], first_id))
        assert (
            run(
                f"load-tables --topic ~/in {db_args} --checkpoint ~/c --until-caught-up"
            )
            == 0
        )
    payments_df = open_store(spark, url).read(PAYMENTS)
    assert collect_sorted_rows(payments_df, PAYMENTS.key, CUSTOMER_KEY) == [
        (1, 1),
        (2, 10),
        (3, 1),
        (4, 500),
    ]


def test_load_files_fails_on_malformed_line_but_publishes_valid_lines(
    spark, tmp_path, run
):
    (tmp_path / "a.json").write_text("1\noops\n2")
    assert (
        run(
            "load-files --input ~ --topic ~/values --result ~/report --failed-lines ~/bad"
        )
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("a.json", 2, "oops")
    ]
    assert run("load-files --input ~ --topic ~/lines --raw-lines") == 0
    counts = [
        FolderTopic(spark, tmp_path / name).read().count()
        for name in ("values", "lines")
    ]
    assert counts == [2, 3]
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "file_path", "sent", "failed", "outcome") == [
        (None, 2, 1, "failed"),
        ("a.json", 2, 1, "failed"),
    ]


def test_load_files_saves_error_cause_for_unreadable_file(spark, tmp_path, run):
    (tmp_path / "a.json").write_text("{}")
    (tmp_path / "b.json").symlink_to(tmp_path / "unmounted")
    assert (
        run(
            "load-files --input ~ --topic ~/values --result ~/report --account ~/account"
        )
        == 1
    )
    for name in ("report", "account"):
        unreadable_df = spark.read.parquet(f"{tmp_path}/{name}").filter(
            "cause IS NOT NULL"
        )
        assert collect_sorted_rows(unreadable_df, "file_path", "sent") == [
            ("b.json", 0)
        ]


def test_migrate_tables_supports_table_name_overrides(spark, tmp_path, run):
    data_folder(tmp_path / "old", customers=[{"gender": "F"}, {"gender": "x" * 11}])
    first_args = (
        "--tables ~/old --destination ~/new --destination-name customers=clients"
    )
    assert run(f"migrate-tables {first_args} --refused ~/refused") == 0
    second_args = "--tables ~/new --source-name customers=clients --destination ~/newer"
    assert run(f"migrate-tables {second_args} --refused ~/none --result ~/report") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("clients", "copied", 1)
    ]


def test_load_files_prints_and_saves_full_report_by_default(
    spark, tmp_path, run, capsys
):
    file_names = [f"customer_export_2024_01_{day:02d}.json" for day in range(1, 31)]
    for name in file_names:
        (tmp_path / name).write_text("{}")
    assert run("load-files --input ~ --topic ~/values") == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in file_names)
    assert spark.read.parquet(stdout.split()[-1]).count() == len(file_names) + 1


def test_apply_requests_layers_changes_over_base_store(spark, tmp_path, run):
    # The user is synthetic test data.
    new_row = json.dumps({"nombre": "Ana", "email": "ana@a.example"})
    requests = [
        {"request_type": "insert_user", "new_row": new_row},
        {"request_type": "delete_user", "usuario_id": 1},
    ]
    data_folder(
        tmp_path / "base", registry_users=[{"email": "x"}], change_requests=requests
    )
    path_args = "--requests ~/base --base ~/base --tables ~/added"
    assert run(f"apply-requests insert_user {path_args}") == 0
    with pytest.raises(SystemExit, match="--destination"):
        run(f"apply-requests delete_user {path_args}")
    assert run(f"apply-requests delete_user {path_args} --destination ~/new") == 0
    users_df = ParquetStore(spark, tmp_path / "new").read(USERS)
    assert collect_sorted_rows(users_df, "id", "nombre") == [(2, "Ana")]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "churn_rate_cube" in capsys.readouterr().out
