"""All documents, junk text and the email address in these tests are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import CLASHING_NAMES, prose
from tests.llm.test_quality import junk
from tests.support import assert_same_rows, collect_sorted_rows


def _write_data_folder(path, documents, labels, benchmark_items):
    def write(name, records, **fields):
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in records], pa.schema(fields)
        )
        pq.write_table(table, path / f"{name}.parquet")

    extra_fields = dict.fromkeys(CLASHING_NAMES, pa.string())
    rows = [(doc_id, text, text and len(text) or None) for doc_id, text in documents]
    write(
        "documents",
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **extra_fields,
    )
    write("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    benchmark_text = prose(5000, 30)
    clean = [(n, prose(n, 60)) for n in range(60)]
    clean += [(None, prose(60, 60)), (61, prose(61, 20_000))]
    low_quality = [(100 + n, junk(n, 60)) for n in range(30)] + [(130, None), (131, "")]
    duplicates = [clean[0], (200, clean[1][1]), (201, clean[-1][1] + " End.")]
    contaminated = (300, f"{prose(300, 80)} {benchmark_text}")
    pii = (400, f"{prose(400, 80)} ann@example.org")
    labels = [(n, 1) for n in range(60)] + [(100 + n, 0) for n in range(30)]
    rows = [*clean, *low_quality, *duplicates, contaminated, pii]
    data_dir = _write_data_folder(tmp_path, rows, labels, [(1, benchmark_text)])

    masked = (400, f"{prose(400, 80)} <EMAIL>")
    extra_rows_by_stage = [
        [*duplicates, contaminated, pii],
        [contaminated, pii],
        [pii],
        [masked],
    ]
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == input_df.schema
        expected = [(doc_id, text, len(text)) for doc_id, text in [*clean, *extra_rows]]
        assert_same_rows(
            collect_sorted_rows(docs_df, "doc_id", "text", "n_chars"), expected
        )

    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        doc_id for doc_id, _ in [*clean, masked]
    }


def test_empty_input_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_data_folder(tmp_path, [], [], [])).count()
        == 0
    )
