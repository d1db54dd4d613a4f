"""Tests for file ingestion. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnline.functions.json_text import array_elements, is_json, object_members
from churnline.jobs import file_load
from churnline.jobs.chains import build_analysis
from churnline.model.tables import ERRORS, LANDING_FILES
from churnline.operators.files import explode_json_arrays, split_files
from churnline.sources import file_parts
from churnline.sources.landing import LandingFolder
from churnline.sources.topics import FolderTopic
from churnline.storage import ParquetStore
from churnline.storage.folders import IncrementalDataset
from churnline.streaming.runner import TRIGGER_AVAILABLE_NOW
from churnline.streaming.watch_folder import (
    open_processed_files_dataset,
    watch_landing_folder,
)
from tests import brute_force
from tests.odd_json import INVALID_JSON_VALUES, EDGE_CASE_VALUES, generate_fuzzed_file
from tests.support import (
    data_folder,
    make_df,
    get_physical_plan,
    record,
    collect_sorted_rows,
)


def make_landing_files(contents) -> list[dict]:
    return [
        {"file_path": f"{i:05d}.json", "content": text}
        for i, text in enumerate(contents)
    ]


def read_published_values(topic: FolderTopic) -> list[str]:
    return sorted(
        value.decode() for (value,) in collect_sorted_rows(topic.read(), "value")
    )


@pytest.fixture(scope="module")
def odd_files() -> list[dict]:
    rng = Random(2)
    return make_landing_files(generate_fuzzed_file(rng) for _ in range(2000))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, tmp_path / "topic")


def test_is_json_requires_exactly_one_value(spark):
    texts = [
        *EDGE_CASE_VALUES,
        *INVALID_JSON_VALUES,
        " 1\r\n",
        '1,"x":2',
        "1}",
        "{}{}",
        "{},",
        "[1]]",
        "\xa01",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(df.select("text", is_json(F.col("text"))).collect())
    assert actual == {text: brute_force.is_json(text) for text in texts}


def test_split_files_matches_brute_force(spark, odd_files):
    rows = split_files(
        make_df(spark, LANDING_FILES, odd_files).repartition(8)
    ).collect()
    assert len(rows) == len(odd_files)
    for row in rows:
        actual = (row.layout, row["values"], list(map(tuple, row.failures)))
        assert actual == brute_force.split_file(row.content)


def test_explode_json_arrays_preserves_raw_element_text(spark, odd_files):
    expected = [
        (file["file_path"], position, value)
        for file in odd_files
        if brute_force.is_json(file["content"])
        and file["content"].strip().startswith("[")
        for position, value in enumerate(
            brute_force.parts(file["content"].strip()), start=1
        )
    ]
    assert (
        collect_sorted_rows(
            explode_json_arrays(make_df(spark, LANDING_FILES, odd_files))
        )
        == expected
    )


def test_split_files_returns_all_elements_of_large_array(spark):
    values = [record(i, location='"], [' * 20) for i in range(50_000)]
    files_df = make_df(
        spark, LANDING_FILES, make_landing_files([f"[{','.join(values)}]"])
    )
    assert split_files(files_df).first()["values"] == values


@pytest.mark.parametrize(
    "odd",
    [
        '{"x": ' + "[1, " * 5000 + '"],"' + "]" * 5000 + "}",
        json.dumps({"n" * 60_000: 1}),
    ],
    ids=["deep", "long name"],
)
def test_split_files_handles_element_with_deep_nesting_or_long_key(spark, odd):
    values = [record(i) for i in range(1000)]
    values.insert(500, odd)
    files_df = make_df(
        spark, LANDING_FILES, make_landing_files([f"[ {' , '.join(values)}\n]"])
    )
    assert split_files(files_df).first()["values"] == values


def test_extracts_elements_and_members_regardless_of_nesting_depth(spark):
    rng = Random(3)

    def make_nested_value(depth: int):
        if depth == 0:
            return rng.choice([1, None, [], {}, '😀\\",]}', "[{"])
        children = [
            make_nested_value(rng.randrange(depth)) for _ in range(rng.randrange(3))
        ]
        children.insert(rng.randint(0, len(children)), make_nested_value(depth - 1))
        return (
            children
            if rng.random() < 0.5
            else {f'{i},"': v for i, v in enumerate(children)}
        )

    values = [make_nested_value(1 + i % 9) for i in range(400)]
    texts = [
        json.dumps(v, indent=rng.choice([None, 1]), ensure_ascii=False) for v in values
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    with_trailing_text = F.concat(F.lit(" "), "text", F.lit(', "x": [1, "'))
    for text, elements, members in df.select(
        "text", array_elements(F.col("text")), object_members(with_trailing_text)
    ).collect():
        assert elements == (brute_force.parts(text) if text[0] == "[" else [])
        assert members == brute_force.members(text)


def test_split_files_does_not_shuffle(spark, data_root):
    files_df = ParquetStore(spark, data_root / "sf0.001").read(LANDING_FILES)
    assert "Exchange" not in get_physical_plan(split_files(files_df))


def test_load_report_counts_json_values_and_raw_lines(spark, tmp_path):
    cases = {
        "[R,R]": ("array", 2, 0, 1),
        "[\nR,\nR\n]": ("array", 2, 0, 4),
        "[R,3,null]": ("array", 3, 0, 1),
        "[]": ("array", 0, 0, 1),
        '{\n"customer_id":1\n}': ("object", 1, 0, 3),
        "7": ("scalar", 0, 0, 1),
        "": ("lines", 0, 0, 0),
        "R\n\nR": ("lines", 2, 0, 2),
        "7\r8": ("lines", 2, 0, 2),
        "[\nR,\nR,\n]": ("lines", 2, 0, 4),
        "R\noops\nR": ("lines", 2, 1, 3),
        "R,,\n],": ("lines", 0, 2, 2),
    }
    files = make_landing_files(text.replace("R", record(1)) for text in cases)
    report_df = file_load.file_load_report(
        spark, data_folder(tmp_path, landing_files=files)
    )
    total, *per_file = collect_sorted_rows(
        report_df, "file_path", "layout", "sent", "failed", "raw_lines"
    )
    assert [row[1:] for row in per_file] == list(cases.values())
    assert total == (None, None, 16, 3, 24)


def test_published_values_match_file_contents(spark, tmp_path, odd_files):
    published_df = file_load.files_to_topic(
        spark, data_folder(tmp_path, landing_files=odd_files)
    )
    assert collect_sorted_rows(published_df, "file_path", "position", "value") == [
        (file["file_path"], position, value)
        for file in odd_files
        for position, value in enumerate(
            brute_force.split_file(file["content"])[1], start=1
        )
    ]


def test_landing_folder_reads_all_top_level_json_files(spark, inbox):
    expected_names = ["a.json", "B.JSON", "c d+e%20[é].json", "_f.json", ".g.json"]
    for name in [
        *expected_names,
        "x.txt",
        "y.jsonl",
        "sub/n.json",
        "k=v/n.json",
        "folder.json/n.json",
    ]:
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_text("{}")
        os.utime(inbox / name, (86_400, 86_400))
    assert collect_sorted_rows(
        LandingFolder(spark, inbox).parts(), *LANDING_FILES.columns
    ) == [(name, datetime(1970, 1, 2), "{}") for name in sorted(expected_names)]


def test_landing_folder_results_match_landing_files_table(
    spark, data_root, inbox, topic
):
    data_dir = data_root / "sf0.001"
    for file in pq.read_table(data_dir / "landing_files.parquet").to_pylist():
        (inbox / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (inbox / file["file_path"]).write_bytes(file["content"].encode())
    folder = LandingFolder(spark, inbox, 1000)
    dry_run_df = file_load.file_load_report(spark, data_dir)
    per_file_df = dry_run_df.filter("file_path IS NOT NULL")

    counts_df, failed_lines_df, _ = file_load.publish_folder(folder, topic)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        per_file_df, *counts_df.columns
    )
    assert collect_sorted_rows(failed_lines_df) == collect_sorted_rows(
        file_load.failed_json_lines(spark, data_dir)
    )
    assert read_published_values(topic) == [
        v
        for (v,) in collect_sorted_rows(
            file_load.files_to_topic(spark, data_dir), "value"
        )
    ]
    raw_counts_df = file_load.publish_raw_lines(folder.parts(as_lines=True), topic)
    assert collect_sorted_rows(
        raw_counts_df, "file_path", "sent"
    ) == collect_sorted_rows(per_file_df, "file_path", "raw_lines")


def test_loads_single_file(spark, inbox, topic):
    (inbox / "a.json").write_text("[1, 2]")
    (inbox / "b.json").write_text("[3]")
    file_load.publish_folder(LandingFolder(spark, inbox / "a.json"), topic)
    assert read_published_values(topic) == ["1", "2"]


@pytest.mark.parametrize("part_bytes", [3, 700, 10**6])
def test_results_are_independent_of_split_size(
    spark, inbox, topic, odd_files, part_bytes, monkeypatch
):
    values = [record(i, location='\\"],[\\') for i in range(30)]
    array = f"[{','.join(values)}]"
    texts = [
        "\n\n" + ",\r\n".join(values) + "\roops",
        "# export\n" + "\n".join(values),
        values[0][:20] + "\n" + "\n".join(values),
        " \n" + json.dumps(list(map(json.loads, values)), indent=1) + "\u3000",
        *(
            array + "\n",
            array + "\n1\n",
            array[:-1],
            array[:-1] + ", ]",
            array[:-1] + "}",
        ),
        *(array.replace(values[20], "\noops\n"), array.replace(values[20], " ")),
        *("\ufeff1\n2\n3", "[\n,\n]\n,", "", " \n" * 9, f"[{' ' * 9}]", '"a scalar"\n'),
        *(file["content"] for file in odd_files[:100]),
    ]
    contents = {
        file["file_path"]: file["content"].encode()
        for file in make_landing_files(texts)
    }
    contents["bad byte.json"] = '"é"\n"\ufffd"\n'.encode() + b'"\xe9"\n2'
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    monkeypatch.setattr(file_parts, "_SCAN_BYTES", 97)
    folder = LandingFolder(spark, inbox, part_bytes)
    counts_df, failed_lines_df, _ = file_load.publish_folder(folder, topic)

    contents["bad byte.json"] = contents["bad byte.json"].replace(b"\xe9", b"\x1a")
    expected = [
        (name, *brute_force.split_file(data.decode()))
        for name, data in contents.items()
    ]
    assert read_published_values(topic) == sorted(
        value for _, _, file_values, _ in expected for value in file_values
    )
    assert collect_sorted_rows(counts_df) == [
        (*file[:2], len(file[2]), len(file[3])) for file in expected
    ]
    assert collect_sorted_rows(failed_lines_df) == [
        (name, *line) for name, *_, failures in expected for line in failures
    ]


def test_large_files_are_read_in_bounded_splits(spark, inbox):
    values = [record(i) for i in range(300)]
    (inbox / "array.json").write_text(f"[{','.join(values)}]")
    (inbox / "lines.json").write_text("\n".join([values[0][:-1], *values]))
    parts_df = (
        LandingFolder(spark, inbox, 200)
        .parts()
        .withColumn("task", F.spark_partition_id())
    )
    max_length, num_partitions = parts_df.selectExpr(
        "max(length(content))", "count(DISTINCT task)"
    ).first()
    assert max_length < 250 and num_partitions > 1
    for file in inbox.iterdir():
        candidate_parts = file_parts.plan_parts(
            inbox.as_uri(), file.name, file.stat().st_size, 200
        )
        assert all(
            end - start < 250
            for kind, start, end in candidate_parts
            if kind != file_parts.LINES
        )


def test_unreadable_files_are_reported_without_blocking_others(spark, inbox, topic):
    (inbox / "a.json").write_text("[1]")
    folder = LandingFolder(spark, inbox, part_bytes=100)
    missing_files_df = spark.sql(
        "VALUES ('gone.json', NULL, 5L), ('large and gone.json', NULL, 500L)"
    )
    assert collect_sorted_rows(
        file_load.publish_files(
            folder.parts(folder.listing().union(missing_files_df)), topic
        )
    ) == [
        ("a.json", "array", 1, 0),
        ("gone.json", "unreadable", 0, 1),
        ("large and gone.json", "unreadable", 0, 1),
    ]


def test_audit_log_records_every_file_rejected_line_and_error_cause(
    spark, tmp_path, inbox, topic
):
    (inbox / "_a.json").write_text("[1, 1]")
    (inbox / "b.json").write_text("2,\n\noops\n3")
    (inbox / "empty.json").touch()
    for name in ("lost.json", "lost.txt"):
        (inbox / name).symlink_to(tmp_path / "unmounted" / name)
    file_load.load_folder(LandingFolder(spark, inbox), topic, f"{tmp_path}/account")
    audit_df = spark.read.parquet(f"{tmp_path}/account")
    assert collect_sorted_rows(
        audit_df.withColumn("cause", F.substring_index("cause", ":", 1))
    ) == [
        ("_a.json", None, "clean", 2, None, None),
        ("b.json", None, "failed", 2, None, None),
        ("b.json", 3, "refused", 0, None, "oops"),
        ("empty.json", None, "clean", 0, None, None),
        ("lost.json", None, "unreadable", 0, "FileNotFoundError", None),
    ]
    assert read_published_values(topic) == ["1", "1", "2", "3"]


@pytest.mark.parametrize("part_bytes", [8, 10**6])
def test_file_truncated_during_load_publishes_nothing(
    spark, inbox, topic, part_bytes, monkeypatch
):
    (inbox / "a.json").write_text("[1]")
    (inbox / "torn.json").write_text("2\noops\n" * 20)
    folder = LandingFolder(spark, inbox, part_bytes)
    parts_df = folder.parts()
    monkeypatch.setattr(folder, "parts", lambda: parts_df)
    os.truncate(inbox / "torn.json", 50)
    report = file_load.publish_folder(folder, topic)
    assert read_published_values(topic) == ["1"]
    assert collect_sorted_rows(report.counts) == [
        ("a.json", "array", 1, 0),
        ("torn.json", "unreadable", 0, 1),
    ]
    assert report.failed_lines.isEmpty() and "shrunk" in report.unreadable.first().cause

    unreadable_df = file_load.publish_raw_lines(parts_df, topic).filter(
        "cause IS NOT NULL"
    )
    assert collect_sorted_rows(unreadable_df, "file_path", "sent", "failed") == [
        ("torn.json", 0, 1)
    ]
    assert read_published_values(topic) == ["1", "[1]"]


def test_publish_raw_lines_reports_blank_files(spark, topic):
    counts_df = file_load.publish_raw_lines(
        make_df(spark, LANDING_FILES, make_landing_files(["", " \n"])), topic
    )
    total = file_load.log_total(counts_df)
    assert (total.files, total.sent, total.outcome) == (2, 0, "clean")


def test_empty_folder_is_reported_and_missing_folder_raises(spark, inbox, topic):
    total = file_load.log_total(
        file_load.publish_folder(LandingFolder(spark, inbox), topic).counts
    )
    assert (total.files, total.sent, total.outcome) == (0, 0, "empty")
    with pytest.raises(FileNotFoundError):
        file_load.publish_folder(LandingFolder(spark, inbox / "missing"), topic)


def test_watcher_publishes_each_file_exactly_once_across_restarts(
    spark, tmp_path, inbox, topic, monkeypatch
):
    def run_watcher() -> None:
        paths = (tmp_path / "report", tmp_path / "checkpoint")
        folder = LandingFolder(spark, inbox, part_bytes=6)
        watch_landing_folder(
            folder, topic, *paths, TRIGGER_AVAILABLE_NOW, files_per_batch=1
        )

    def fail_report_write_once(
        self, df, load, original_append=IncrementalDataset.append
    ):
        if "layout" in df.columns:
            monkeypatch.undo()
            raise OSError("power cut")
        return original_append(self, df, load)

    (inbox / "a.json").write_text("[1, 2]")
    (inbox / "_b.json").write_text("3\noops!")
    monkeypatch.setattr(IncrementalDataset, "append", fail_report_write_once)
    with pytest.raises(OSError, match="power cut"):
        run_watcher()
    (inbox / "old copy.json").write_text("[1, 2]")
    os.utime(inbox / "old copy.json", (86_400, 86_400))
    run_watcher()
    run_watcher()
    assert read_published_values(topic) == ["1", "1", "2", "2", "3"]
    assert topic.read().select("message_id").distinct().count() == 5
    processed_df = open_processed_files_dataset(spark, tmp_path / "report").read()
    assert collect_sorted_rows(processed_df, "file_path", "sent", "failed") == [
        ("_b.json", 1, 1),
        ("a.json", 2, 0),
        ("old copy.json", 2, 0),
    ]


def test_builds_analysis_view_from_landing_folder(spark, tmp_path, inbox):
    (inbox / "b.json").write_text(
        f"{record(1, age=50)}\n{record(None)}\n{record(2, age=20)}"
    )
    (inbox / "a.json").write_text(f"[{record(1, age=30)}]")
    view_df = build_analysis(LandingFolder(spark, inbox).parts(), tmp_path / "out")
    assert collect_sorted_rows(view_df.groupBy("customer_id", "age").count()) == [
        (1, 30, 32),
        (2, 20, 1),
    ]
    errors_df = ParquetStore(spark, tmp_path / "out").read(ERRORS)
    assert collect_sorted_rows(errors_df, "error_reason", "raw_data") == [
        ("missing_key", record(None))
    ]


def test_first_file_by_path_takes_precedence_without_shuffling_contents(
    spark, tmp_path, monkeypatch
):
    def assert_no_shuffle_and_publish(
        self, messages_df, load, original_publish=FolderTopic.publish
    ):
        assert "Exchange" not in get_physical_plan(messages_df)
        original_publish(self, messages_df, load)

    monkeypatch.setattr(FolderTopic, "publish", assert_no_shuffle_and_publish)
    files = make_landing_files(
        [f"[{record(1, age=30)}, {record(1, age=40)}]", record(1, age=50)]
    )
    view_df = build_analysis(make_df(spark, LANDING_FILES, reversed(files)), tmp_path)
    assert collect_sorted_rows(view_df.groupBy("age").count()) == [(30, 3**5)]
