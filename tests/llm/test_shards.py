from __future__ import annotations

import pyarrow as pa
import pytest

from churnline.llm.katz import score_documents, train_katz
from churnline.llm.shards import Shards
from churnline.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_corpus, prose
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import assert_same_rows, collect_sorted_rows

SHARD_BYTES = 4_000


def make_documents_with_duplicates(*doc_ids):
    """Return 200 distinct documents, plus 100 duplicates of one text for each given ID."""
    rows = [(n, prose(n, 20)) for n in range(200)]
    return rows + [(doc_id, rows[7][1]) for doc_id in doc_ids] * 100


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_is_distributed_across_shards(spark, doc_id):
    shards = Shards(
        make_corpus(spark, make_documents_with_duplicates(doc_id)), SHARD_BYTES
    )
    sizes_df = shards.apply(
        lambda shard: pa.table({"size": [len(shard.texts)]}), "size long"
    )
    sizes = [size for (size,) in collect_sorted_rows(sizes_df)]
    assert sum(sizes) == 300 and max(sizes) < 50


def test_results_are_exact_when_duplicates_span_shards(spark, tmp_path):
    rows = make_documents_with_duplicates(7, 500, None)
    documents_df = make_corpus(spark, rows)
    deduplicated_df = remove_repeated_passages(documents_df, shard_bytes=SHARD_BYTES)
    assert_same_rows(collect_sorted_rows(deduplicated_df), brute_force_dedup(rows, 13))

    scored_df = score_documents(
        documents_df, train_katz(documents_df, str(tmp_path)), SHARD_BYTES
    )
    reference_model = ReferenceKatzModel(text for _, text in rows)
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(doc_id, *reference_model.row(text)) for doc_id, text in rows],
    )
