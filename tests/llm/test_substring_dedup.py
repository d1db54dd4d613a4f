from __future__ import annotations

import random

import duckdb
import pytest

from churnline.llm import queries
from churnline.llm.shards import FAN_OUT_BITS_SETTING
from churnline.llm.substring_dedup import remove_repeated_passages
from churnline.sql_statements import load_statement
from tests.llm.support import (
    split_on_ascii_whitespace,
    make_corpus,
    make_edge_case_documents,
    prose,
    word_ngrams,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def brute_force_dedup(rows, window):
    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            word_ngrams(split_on_ascii_whitespace(text), window)
            if doc_id is not None
            else []
        ):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_on_ascii_whitespace(text), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def make_overlapping_documents():
    """Build documents with shuffled IDs from overlapping excerpts, periodic text and duplicates."""
    rng = random.Random(3)
    passages = [prose(seed, 400).split() for seed in range(4)]
    passages += [["ha"] * 400, ["a", "b", "c"] * 140]
    texts = [prose(77, 60)] * 60
    for i in range(200):
        parts = [prose(1000 + i, rng.randint(0, 20))]
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            start = rng.randrange(300)
            parts.append(
                " ".join(passage[start : start + rng.choice([12, 13, 14, 40, 300])])
            )
        texts.append(rng.choice([" ", "\n\t"]).join(parts))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "shard_bytes, fan_out_bits", [(10**9, 13), (4_000, 13), (4_000, 3)]
)
def test_matches_brute_force_dedup(spark, shard_bytes, fan_out_bits):
    rows = [
        *make_overlapping_documents(),
        *make_edge_case_documents(),
        (None, prose(77, 60)),
        (9999, make_edge_case_documents()[5][1]),
    ]
    with settings(spark, {FAN_OUT_BITS_SETTING: str(fan_out_bits)}):
        result_df = remove_repeated_passages(
            make_corpus(spark, rows), shard_bytes=shard_bytes
        )
    assert_same_rows(collect_sorted_rows(result_df), brute_force_dedup(rows, 13))


@pytest.mark.parametrize("window", [2, 9])
def test_texts_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(150)
    ]
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), window, shard_bytes=1000
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force_dedup(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    result_df = remove_repeated_passages(make_corpus(spark, rows))
    assert_same_rows(collect_sorted_rows(result_df), brute_force_dedup(rows, 13))


def test_matches_sql_on_sample_data_with_single_file_scan(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(str(data_root / "sf0.001/documents.parquet")).create_view(
        "documents"
    )
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.001"))
    assert_same_rows(
        collect_sorted_rows(result_df),
        connection.sql(load_statement("repeated_passages")).fetchall(),
    )
    assert get_physical_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
