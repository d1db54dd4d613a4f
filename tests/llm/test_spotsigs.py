from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnline.llm import spotsigs
from churnline.llm.spotsigs import (
    fingerprint,
    match_documents,
    pruned_jaccard,
    spot_signatures,
)
from tests.llm.support import make_corpus, make_edge_case_documents, prose
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SKIPPED_WORDS = {*spotsigs.ANCHORS, *spotsigs.STOP_WORDS}


def plain_signatures(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    chains, next_words = set(), ()
    for word in reversed(words):
        if word in spotsigs.ANCHORS:
            chains.add((word, *next_words))
        elif word not in SKIPPED_WORDS:
            next_words = (word, *next_words)[: spotsigs.CHAIN_WORDS]
    return frozenset({("^", *next_words), *(chains or [tuple(words)])})


def _jaccard(left, right):
    return len(left & right) / len(left | right)


def test_similarity_matches_jaccard_of_reference_signatures(spark):
    base_text = prose(1, 200) + " The happy end."
    pairs = [
        (base_text, base_text.upper()),
        (base_text, f"{base_text}\nHome | Shop | Contact | Imprint"),
        (base_text, base_text[: len(base_text) // 2] + prose(2, 100)),
        (base_text, prose(3, 200)),
        ("red green blue", "red green yellow"),
        ("the cat that is with a hat", "the cat hat"),
        (None, ""),
        *((text, base_text) for _, text in make_edge_case_documents()),
    ]
    texts_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["a", "b"]))
    signatures_df = texts_df.select(
        *(spot_signatures(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    similarity_df = signatures_df.select(
        pruned_jaccard(a, b, 1e-6), fingerprint(a) == fingerprint(b)
    )
    reference_signatures = [tuple(map(plain_signatures, pair)) for pair in pairs]
    assert_same_rows(
        collect_sorted_rows(similarity_df),
        [(_jaccard(x, y), x == y) for x, y in reference_signatures],
    )
    assert reference_signatures[1][0] == reference_signatures[1][1]


def test_prunes_pairs_with_size_ratio_below_threshold(spark):
    small = F.sequence(F.lit(1), F.lit(4))
    large = F.sequence(F.lit(1), F.lit(10))
    similarity_df = spark.range(1).select(
        *(pruned_jaccard(small, large, threshold) for threshold in (0.4, 0.41))
    )
    assert collect_sorted_rows(similarity_df) == [(0.4, 0.0)]


@pytest.mark.parametrize(
    "least, slice_size", [(0.8, spotsigs.SLICE_ENTRIES), (0.8, 2), (0.5, 3)]
)
def test_similarity_join_matches_brute_force(spark, least, slice_size):
    rng = random.Random(5)
    prefixes = [prose(n % 6, 150)[: rng.randint(600, 1100)] for n in range(90)]
    rows = [(n, f"{prefix} {prose(n, 8)}") for n, prefix in enumerate(prefixes)]
    rows += [(n, prose(0, 150)) for n in range(100, 150)] + make_edge_case_documents()
    doc_signatures = [(doc_id, plain_signatures(text)) for doc_id, text in rows]
    class_ids = {
        sigs: min(
            (
                n
                for n, other_sigs in doc_signatures
                if other_sigs == sigs and n is not None
            ),
            default=None,
        )
        for _, sigs in doc_signatures
    }
    expected = [
        (*sorted([class_ids[a], class_ids[b]]), _jaccard(a, b))
        for a, b in combinations(class_ids, 2)
        if _jaccard(a, b) >= least
    ]
    members_df, edges_df = match_documents(
        make_corpus(spark, rows), least, slice_size=slice_size
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(edges_df)
    )
    actual = [
        (*sorted([a.class_id, b.class_id]), similarity)
        for a, b, similarity in edges_df.collect()
    ]
    assert len(expected) > 50
    assert_same_rows(actual, expected)
    assert_same_rows(
        collect_sorted_rows(members_df, "doc_id", "class_id"),
        [(n, class_ids[sigs]) for n, sigs in doc_signatures],
    )


def test_empty_table(spark):
    assert [df.count() for df in match_documents(make_corpus(spark, []))] == [0, 0]
