from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash

from churnline.llm import golay, queries
from churnline.llm.components import EDGE_SCHEMA, connected_components
from churnline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from churnline.operators.skew import BUCKET_ROWS_SETTING
from tests.llm.support import (
    split_on_ascii_whitespace,
    make_corpus,
    make_edge_case_documents,
    prose,
    word_ngrams,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_on_ascii_whitespace(text, lower=True)
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_clusters(fingerprints):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK).bit_count() <= 3
    )
    return find_connected_components(fingerprints, edges)


def expected_rows(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters({fp for _, fp in hashed_rows})
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in clusters[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in hashed_rows
    ]


def test_layouts_cover_all_distributions_of_up_to_three_bit_errors():
    for errors in product(range(4), repeat=len(golay.SEGMENTS)):
        if sum(errors) <= golay.MAX_DISTANCE:
            assert any(all(map(int.__le__, errors, layout)) for layout in golay.LAYOUTS)


def test_nearby_codewords_include_nearest_codeword_of_each_one_bit_neighbour():
    segments = np.random.default_rng(0).integers(0, 2**23, 5000)
    codewords = golay.nearby_codewords(segments)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        assert (
            (codewords == golay.nearby_codewords(segments ^ 1 << bit)[:, :1])
            .any(axis=1)
            .all()
        )


def test_linked_components_match_brute_force_with_skewed_keys(spark):
    rng = random.Random(2)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(700)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.choice([1, 2, 3, 3, 3, 4]))
            for centre in centres
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(3, 5)) for _ in range(400)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges_df = link_fingerprints(fingerprints_df, slice_size=16)
    assert find_connected_components(
        signed.tolist(), edges_df.collect()
    ) == brute_force_clusters(signed.tolist())


def test_connected_components_of_path_and_star_graphs_over_multiple_iterations(spark):
    edges = [(n, n + 1) for n in range(150) if n != 70] + [
        (-1, -n) for n in range(2, 100)
    ]
    with settings(spark, {BUCKET_ROWS_SETTING: "40"}):
        labels = dict(
            connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
        )
    assert find_connected_components(
        labels, labels.items()
    ) == find_connected_components(labels, edges)


def test_clustering_and_deduplication_with_duplicates_and_edge_cases(spark):
    base_text = prose(1, 1500)
    rows = [(n, base_text + " more" * (n % 3)) for n in range(10, 70)]
    rows += [(5, base_text.upper()), (None, base_text)]
    rows += [(100 + n, prose(n, 30)) for n in range(20)] + make_edge_case_documents()
    documents_df = make_corpus(spark, rows)
    expected = expected_rows(rows)
    groups = near_duplicate_groups(documents_df).collect()
    assert_same_rows(
        [(g.doc_id, g.fingerprint & MASK, g.component_id) for g in groups], expected
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    clusters = brute_force_clusters({fp for _, fp, _ in expected})
    min_id_by_cluster = {clusters[fp]: (min_id,) for _, fp, min_id in expected}
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id"), min_id_by_cluster.values()
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_matches_reference_on_sample_data(spark, data_root):
    expected = expected_rows(read_stored_documents(data_root / "sf0.001"))
    actual = collect_sorted_rows(
        queries.near_duplicates(spark, str(data_root / "sf0.001"))
    )
    assert actual == sorted(
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected
    )
