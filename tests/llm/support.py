"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CLASHING_NAMES = """
    blob component count fingerprint hash item_id key label length path rank row score shard spans
    start supplier target words
""".split()

Document = tuple[int | None, str | None]


def make_corpus(spark, rows: Iterable[Document], num_partitions: int = 3):
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < words:
        sentence = [
            (
                rng.choice(["the", "of", "and", "is", "with", "a"])
                if rng.random() < 0.3
                else "".join(
                    "bcdfglmnpr"[int(d)] + "o" for d in str(rng.randrange(vocabulary))
                )
            )
            for _ in range(min(rng.randint(4, 14), words - len(tokens)))
        ]
        sentence[0] = sentence[0].capitalize()
        sentence[-1] += rng.choice([".", ".", ".\n"])
        tokens += sentence
    return " ".join(tokens).replace("\n ", "\n").strip()


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Build null, empty, blank, non-ASCII and very long texts, plus null, duplicate and extreme ids."""
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "Ünïcödé 😀 词\u00a0語 \x00 É"]
    duplicate_doc = (first_id + 50, prose(900_002, 40))
    return [
        *enumerate([*texts, prose(900_001, 30_000)], first_id),
        *[duplicate_doc, duplicate_doc, (duplicate_doc[0], prose(900_003, 40))],
        *[(None, prose(900_004, 40)), (None, None)],
        *[(-(2**63), prose(900_005, 20)), (2**63 - 1, prose(900_006, 20))],
    ]


def read_stored_documents(folder) -> list[Document]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_on_ascii_whitespace(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def generate_random_texts(
    fragments: Sequence[str], count: int, max_fragments: int = 25
) -> list[str]:
    """Generate `count` random concatenations of `fragments`."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]
