"""Test that streaming results are independent of batch boundaries, failures and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnline.cli import STREAMS, Stream
from churnline.model.load import Load
from churnline.sources.topics import FolderTopic
from churnline.sql_statements import load_statement
from churnline.storage import ParquetStore
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.streaming import monitors, profiles, scoring
from churnline.streaming.keyed_table import UpsertTable
from churnline.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    deliver,
    make_message,
    make_messages,
    record,
    collect_sorted_rows,
)

# Name of the SQL statement that produces each stream's expected output.
QUERY_BY_STREAM = {
    "hourly-churn": "stream_hourly_churn",
    "quality": "stream_quality_monitor",
    "load-runs": "stream_load_runs",
    "drop-resends": "stream_drop_resends",
    "live-analysis": "stream_refresh_churn_analysis",
    "transitions": "stream_churn_transitions",
    "billing": "stream_billing_changes",
    "profiles": "stream_to_json",
}
ALL_STREAMS = STREAMS | {
    "profiles": Stream(profiles.start_profile_export, profiles.read_profiles)
}


def run_with_injected_failures(
    spark, stream: Stream, data_dir: Path, tmp_path: Path, monkeypatch
) -> str:
    """Run a stream in three micro-batches, failing and restarting after each write in the second."""
    rows = (
        pq.read_table(data_dir / "topic_messages.parquet")
        .sort_by("message_id")
        .to_pylist()
    )
    for batch_rows in (rows[:200], rows[200:400], rows[400:]):
        deliver(tmp_path / "topic", batch_rows)
    original_append = IncrementalDataset.append_with

    def append_then_fail(self, write, load):
        written = original_append(self, write, load)
        if written and load.batch_id == 1:
            raise OSError("power cut")
        return written

    monkeypatch.setattr(IncrementalDataset, "append_with", append_then_fail)
    topic = FolderTopic(spark, tmp_path / "topic", files_per_batch=1)
    stream_paths = (str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    sources = [topic, ParquetStore(spark, data_dir)] if stream.needs_tables else [topic]
    for failure_count in range(4):
        try:
            stream.start(
                *sources, *stream_paths, TRIGGER_AVAILABLE_NOW
            ).awaitTermination()
        except StreamingQueryException as exc:
            assert "power cut" in str(exc)
        else:
            assert failure_count > 0
            return stream_paths[0]
    raise AssertionError("The stream never got past its second batch")


@pytest.mark.parametrize("name", QUERY_BY_STREAM)
def test_stream_output_matches_sql_after_restarts(
    spark, data_root, tmp_path, monkeypatch, name
):
    stream = ALL_STREAMS[name]
    data_dir = data_root / "sf0.001"
    output_path = run_with_injected_failures(
        spark, stream, data_dir, tmp_path, monkeypatch
    )
    assert_matches_sql(
        stream.read(spark, output_path), load_statement(QUERY_BY_STREAM[name]), data_dir
    )


def test_scoring_reuses_model_across_restarts(spark, data_root, tmp_path, monkeypatch):
    data_dir = data_root / "sf0.001"
    trained_models = []
    original_learn_churn = scoring.learn_churn

    def learn_churn_spy(customers_df):
        trained_models.append(original_learn_churn(customers_df))
        return trained_models[-1]

    monkeypatch.setattr(scoring, "learn_churn", learn_churn_spy)
    output_path = run_with_injected_failures(
        spark, STREAMS["scoring"], data_dir, tmp_path, monkeypatch
    )
    (model,) = trained_models
    inputs_df = scoring.prepare_model_inputs(
        FolderTopic(spark, tmp_path / "topic").read()
    )
    batch_scores_df = scoring.score(inputs_df, model)
    assert_same_rows(
        collect_sorted_rows(scoring.read_scores(spark, output_path)),
        collect_sorted_rows(batch_scores_df),
    )


def test_profile_export_resumes_or_resets(spark, tmp_path):
    def run_export(reset: bool, output_path: Path = tmp_path / "out") -> list[str]:
        export_args = (
            FolderTopic(spark, tmp_path / "topic"),
            output_path,
            tmp_path / "checkpoint",
        )
        profiles.start_profile_export(
            *export_args, TRIGGER_AVAILABLE_NOW, reset
        ).awaitTermination()
        return sorted(
            line
            for file in output_path.rglob("*.json")
            for line in file.read_text().split()
        )

    deliver(tmp_path / "topic", [])
    assert run_export(reset=False) == []
    assert not list((tmp_path / "out").rglob("*.json"))
    deliver(tmp_path / "topic", make_messages(["oops"]))
    assert run_export(reset=False) == ["{}"]
    deliver(
        tmp_path / "topic", make_messages([record(1, churn=2, age=None)], first_id=2)
    )
    expected_lines = ['{"customer_id":1,"churn":2}', "{}"]
    assert [run_export(reset) for reset in (False, True, False)] == [expected_lines] * 3
    assert StoragePath(spark, tmp_path / "out").generations() == [1]
    assert list((tmp_path / "out-superseded").rglob("*.json"))
    assert run_export(reset=True, output_path=tmp_path / "elsewhere") == expected_lines


def test_gap_of_exactly_ten_minutes_extends_load_run(spark, tmp_path):
    minutes = [0, 10, 20.001, 45, 60, 52]
    rows = [
        make_message(n, b"abc" if n else None, minute)
        for n, minute in enumerate(minutes)
    ]
    runs_df = monitors.stream_load_runs(
        spark, data_folder(tmp_path, topic_messages=rows)
    )
    assert [row[3:] for row in collect_sorted_rows(runs_df)] == [(2, 3), (1, 3), (3, 9)]


def test_upsert_table_keeps_latest_row_per_key_across_generations(spark, tmp_path):
    schema = "id int, version int, text string"
    location = StoragePath(spark, tmp_path)
    table = UpsertTable(location, schema, ["id"], ["version"], merges_per_generation=2)
    initial_df = spark.createDataFrame([(1, 0, "start"), (None, 0, "start")], schema)
    table.create(initial_df)
    updates = [(1, 5, "new"), (1, 3, "late"), (2, 1, "other"), (None, 1, "null")]
    for load_index, row in enumerate(updates):
        for _ in range(2):
            table.merge(spark.createDataFrame([row], schema), Load(str(load_index)))
        table.create(initial_df)
    location.generation(3).create_folder()
    assert collect_sorted_rows(table.read()) == [
        (None, 1, "null"),
        (1, 5, "new"),
        (2, 1, "other"),
    ]
    assert table.read_versions().count() == 3
