from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnline.llm.cutting_stock import plan_patterns, solve_relaxation
from churnline.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from churnline.llm.tokenizing import Encoder
from tests.llm.support import (
    make_corpus,
    generate_random_texts,
    make_edge_case_documents,
    prose,
)


def _read_tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    fragments = [
        *" \n\t\u00a0\u2003\u0085\x1c\x00a1'.<é词😀я",
        "  ",
        " ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    encoder = Encoder(_read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(_read_tokenizer_file(name))
    texts = generate_random_texts(fragments, 3000)
    for batch in (texts[:2000], ["", ""], ["", *texts[1000:], ""], texts[:10]):
        ids, offsets = encoder.encode(pa.array(["sliced off", *batch])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_column_generation_reaches_known_cutting_stock_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, counts = solve_relaxation(lengths, demand, 100, tolerance=0)
    assert counts.sum() == pytest.approx(452.25) and counts @ patterns == pytest.approx(
        demand
    )


def test_plan_beats_first_fit_decreasing_on_its_worst_case():
    plan = plan_patterns({520: 6000, 272: 6000, 264: 6000, 240: 12_000}, 1024)
    assert plan.total() == 9000


@pytest.mark.parametrize("most", [3, 10**9])
def test_plan_covers_length_histogram_exactly(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, most) for length in rng.sample(range(1, 256), 150)
    }
    packed_counts = Counter()
    for pattern, count in plan_patterns(histogram, 256).items():
        assert sum(pattern) <= 256
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram


@pytest.mark.parametrize(
    "rows",
    [
        [(n, prose(n, n % 90)) for n in range(400)] + make_edge_case_documents(),
        [(n, " a" * 70) for n in range(500)],
    ],
    ids=["mixed", "no two fit together"],
)
def test_packs_each_token_once_with_low_padding(spark, rows):
    tokenizer = Tokenizer.from_str(_read_tokenizer_file())
    capacity = 128
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    chunks_df = pack_documents(make_corpus(spark, rows), capacity=capacity)
    actual, sequences = Counter(), defaultdict(bytes)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.token_ids, "<u4").tolist()
        assert len(ids) == chunk.length > 0 and chunk.offset + chunk.length <= capacity
        assert chunk.offset * 4 == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.token_ids
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert (len(sequences) - 1) * capacity < 1.01 * expected.total()

    for row in assemble_sequences(chunks_df, capacity).collect():
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else capacity
        assert row.token_ids == sequences[row.sequence_id].ljust(
            4 * padded_length, b"\0"
        )


def test_empty_table(spark):
    assert pack_documents(make_corpus(spark, [])).count() == 0
