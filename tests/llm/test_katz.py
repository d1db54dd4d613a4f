from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from churnline.llm import queries
from churnline.llm.katz import (
    KatzModel,
    good_turing_discounts,
    score_documents,
    train_katz,
    estimate_unseen_words,
)
from churnline.llm.shards import FAN_OUT_BITS_SETTING
from churnline.sql_statements import load_statement
from tests.llm.support import (
    split_on_ascii_whitespace,
    make_corpus,
    make_edge_case_documents,
    prose,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings


class ReferenceKatzModel:
    """In-memory reference Katz model that computes each backoff weight by direct summation."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.pairs(text):
                self.after[context,][word] += 1
                self.after[()][word] += 1
        self.unseen = estimate_unseen_words(Counter(self.after[()].values()))
        self.discounts = {}
        self.seen = {}
        self.backoff = {}
        for order in (0, 1):
            counters = (
                counter
                for context, counter in self.after.items()
                if len(context) == order
            )
            counts = (count for counter in counters for count in counter.values())
            self.discounts[order] = dict(
                enumerate(good_turing_discounts(Counter(counts), 5), 1)
            )
        for context in sorted(self.after, key=len):
            counts, discounts = self.after[context], self.discounts[len(context)]
            discounted_counts = {
                word: count * discounts.get(count, 1) for word, count in counts.items()
            }
            total = counts.total() + (discounted_counts == dict(counts))
            self.seen[context] = {
                word: count / total for word, count in discounted_counts.items()
            }
            lower_order_mass = (
                sum(self.probability((), word) for word in discounted_counts)
                if context
                else 0
            )
            self.backoff[context] = (1 - sum(self.seen[context].values())) / (
                1 - lower_order_mass
            )

    @staticmethod
    def pairs(text):
        words = split_on_ascii_whitespace(text, lower=True)
        return list(zip(["", *words], [*words, ""]))

    def probability(self, context, word):
        if word in self.seen.get(context, {}):
            return self.seen[context][word]
        lower_order_prob = self.probability((), word) if context else 1 / self.unseen
        return self.backoff.get(context, 1) * lower_order_prob

    def row(self, text):
        bigrams, counts = self.pairs(text), self.after[()]
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(bigrams),
            sum(word in counts for _, word in bigrams),
            sum(math.log10((counts[word] + 1) / smoothed_total) for _, word in bigrams),
            sum(
                math.log10(self.probability((context,), word))
                for context, word in bigrams
            ),
        )


def test_discounted_mass_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 85, 5: 58, 6: 42, 100: 3}
    discounts = good_turing_discounts(frequencies, 5)
    discounted_mass = sum(
        (1 - d) * count * frequencies[count] for count, d in enumerate(discounts, 1)
    )
    assert discounted_mass == pytest.approx(frequencies[1])
    assert (
        good_turing_discounts({}, 2) == good_turing_discounts({1: 1, 3: 9}, 2) == [1, 1]
    )


@pytest.mark.parametrize("common_words, fan_out_bits", [(0, 13), (50, 2), (10**6, 13)])
def test_scores_match_reference_model(spark, tmp_path, common_words, fan_out_bits):
    training_rows = [
        (n, prose(n, 200, vocabulary=400)) for n in range(40)
    ] + make_edge_case_documents()
    training_rows += [(n, "Always THE same") for n in range(100, 130)]
    rows = [
        *training_rows,
        (-5, prose(555, 300, vocabulary=9000)),
        (-6, "always never same É é"),
    ]
    with settings(spark, {FAN_OUT_BITS_SETTING: str(fan_out_bits)}):
        train_katz(
            make_corpus(spark, training_rows), str(tmp_path), common_words=common_words
        )
        model = KatzModel.load(spark, str(tmp_path))
        scored_df = score_documents(make_corpus(spark, rows), model, shard_bytes=20_000)
    reference = ReferenceKatzModel(text for _, text in training_rows)
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(doc_id, *reference.row(text)) for doc_id, text in rows],
    )

    vocabulary = [*reference.after[()], *["unseen word"] * reference.unseen]
    for context in ["", "the", "always", "one", "unseen word"]:
        assert sum(
            reference.probability((context,), word) for word in vocabulary
        ) == pytest.approx(1)


def test_gibberish_scores_lower_than_unseen_prose(spark, tmp_path):
    model = train_katz(
        make_corpus(spark, [(n, prose(n, 200)) for n in range(30)]), str(tmp_path)
    )
    texts = [(1, prose(99, 100)), (2, " ".join(f"xq{n}z" for n in range(100)))]
    scores = dict(
        collect_sorted_rows(
            score_documents(make_corpus(spark, texts), model), "doc_id", "score"
        )
    )
    assert scores[2] < scores[1]


def test_empty_tables(spark, tmp_path):
    model = train_katz(make_corpus(spark, []), str(tmp_path))
    assert collect_sorted_rows(
        score_documents(make_corpus(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(make_corpus(spark, []), model).count() == 0


def test_sample_scores_match_sql_and_beat_baseline_on_held_out_documents(
    spark, data_root
):
    folder = data_root / "sf0.01"
    doc_ids = [doc_id for doc_id, _ in read_stored_documents(folder)]
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    connection.register("held_out", pa.table({"doc_id": held_out_ids}))

    rows = queries.language_scores(spark, str(folder)).collect()
    expected = connection.sql(load_statement("add_one_scores")).fetchall()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
