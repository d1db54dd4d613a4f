from __future__ import annotations

import random
import re
from fractions import Fraction

from churnline.llm.decontamination import drop_contaminated, mark_contaminated
from tests.llm.support import make_corpus, make_edge_case_documents, prose, word_ngrams
from tests.support import assert_same_rows, collect_sorted_rows


def _make_benchmark(spark, items):
    return (
        make_corpus(spark, items).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def _shingles(text):
    return set(word_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5))


def brute_force_matches(rows, items):
    items = [
        (item_id, shingles) for item_id, text in items if (shingles := _shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles, overlaps = _shingles(text), {}
        for item_id, shingles in items:
            if (
                overlap := Fraction(len(shingles & doc_shingles), len(shingles))
            ) >= Fraction(4, 5):
                overlaps[item_id] = max(overlap, overlaps.get(item_id, 0))
        top_item_id = min(
            overlaps, key=lambda item_id: (-overlaps[item_id], item_id), default=None
        )
        yield doc_id, bool(overlaps), len(overlaps), top_item_id, float(
            overlaps.get(top_item_id, 0)
        )


def make_contaminated_corpus():
    """Build benchmark items of varied length, many templated, and documents near the overlap threshold."""
    rng, template = random.Random(4), prose(5, 12)
    items = [
        (n, prose(100 + n, size))
        for n, size in enumerate([5, 6, 9, 14, 19, 35, 36, 70, 300])
    ]
    items += [(50 + n, f"{template} {prose(200 + n, 6)}") for n in range(30)]
    rows = [(n, f"{prose(1, 20)} {items[3][1]}") for n in range(1000, 1100)]
    for doc_id in range(250):
        words = rng.choice(items[:12])[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))])
        excerpt = rng.choice([excerpt, excerpt.upper(), excerpt.replace(" ", " *\n")])
        rows.append(
            (doc_id, f"{prose(300 + doc_id, 40)} {excerpt} {prose(700 + doc_id, 5)}")
        )
    rows += [
        (500, f"{prose(9, 30_000)} {items[0][1]}"),
        (None, items[1][1]),
        (9050, items[2][1]),
    ]
    items += [
        items[3],
        (3, prose(8, 20)),
        (90, items[3][1]),
        (91, None),
        (92, ""),
        (93, "the of"),
    ]
    return rows + make_edge_case_documents(), items


def test_matches_brute_force_reference(spark, at_both_sizes):
    rows, items = make_contaminated_corpus()
    expected = list(brute_force_matches(rows, items))
    assert 150 < sum(row[1] for row in expected) < 300
    marked_df = mark_contaminated(
        make_corpus(spark, rows), _make_benchmark(spark, items)
    )
    assert_same_rows(collect_sorted_rows(marked_df), expected)


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    documents = make_corpus(spark, rows)
    clean_df = drop_contaminated(documents, _make_benchmark(spark, items))
    assert clean_df.columns == documents.columns
    expected = [
        row
        for row, result in zip(rows, brute_force_matches(rows, items))
        if not result[1]
    ]
    assert_same_rows(collect_sorted_rows(clean_df, "doc_id", "text"), expected)


def test_empty_tables(spark):
    rows = [(1, prose(1, 20))]
    assert (
        mark_contaminated(make_corpus(spark, []), _make_benchmark(spark, rows)).count()
        == 0
    )
    assert (
        drop_contaminated(make_corpus(spark, rows), _make_benchmark(spark, [])).count()
        == 1
    )
