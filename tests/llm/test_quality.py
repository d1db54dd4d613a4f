from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnline.llm import queries
from churnline.llm.chain_crf import ChainCrf, Chains
from churnline.llm.quality import (
    drop_low_quality,
    label_lines,
    score_quality,
    train_quality_model,
)
from tests.llm.support import make_corpus, make_edge_case_documents, prose
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate low-quality test text by uppercasing prose and inserting symbols."""
    return prose(seed, words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (prose if n % 3 else junk)(n, 5 + n % 150)) for n in range(600)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 3 > 0)) for n in range(600)]
    labels += [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (9000, 1),
        (9001, 0),
        (9005, 1),
        (-77, 0),
    ]
    return train_quality_model(
        make_corpus(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA), 400
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    chains = Chains(rng.normal(size=(7, 2)), np.array([0, 4, 4, 5, 7]))
    crf = ChainCrf(rng.normal(size=chains.inputs.shape[1]), rng.normal(size=(2, 2)))
    labellings = np.array(list(product([0, 1], repeat=7)))
    transition_ids = 2 * labellings[:, [0, 1, 2, 5]] + labellings[:, [1, 2, 3, 6]]
    feature_counts = np.hstack(
        [labellings @ chains.inputs, np.eye(4)[transition_ids].sum(axis=1)]
    )
    potentials = np.exp(feature_counts @ np.append(crf.weights, crf.transitions))
    probabilities = potentials / potentials.sum()

    assert crf.marginals(chains) == pytest.approx(probabilities @ labellings)
    loss, gradient = crf.loss(chains, labellings[37])
    assert loss == pytest.approx(-np.log(probabilities[37]))
    assert gradient == pytest.approx(
        probabilities @ feature_counts - feature_counts[37]
    )


def test_mixed_quality_text_gets_line_labels_and_length_weighted_score(spark, model):
    good_text = prose(7001, 200)
    bad_text = junk(7002, 100)
    documents_df = make_corpus(spark, [(1, f"{good_text}\n\n{bad_text}")])
    lines = sorted(label_lines(documents_df, model).collect())
    n_good_lines = good_text.count("\n") + 1
    n_bad_lines = bad_text.count("\n") + 1
    assert [line.good for line in lines] == [True] * n_good_lines + [
        False
    ] * n_bad_lines
    assert lines[n_good_lines].line_number == n_good_lines + 2
    weighted_mean = np.average(
        [line.probability for line in lines], weights=[line.length for line in lines]
    )
    assert score_quality(documents_df, model).first().score == pytest.approx(
        weighted_mean
    )


def test_scores_and_filters_edge_case_documents(spark, model):
    rows = [*make_edge_case_documents(), (1, junk(1, 50)), (2, "line\n" * 20_000)]
    documents_df = make_corpus(spark, rows)
    scores = collect_sorted_rows(score_quality(documents_df, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (9000, 9001, 9002)] == [0, 0, 0]
    assert dict(scores)[1] < 0.3 < dict(scores)[9005]

    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        collect_sorted_rows(filtered_df, "doc_id"),
        [(n,) for n, score in scores if score >= 0.3],
    )


def test_empty_tables(spark):
    untrained_model = train_quality_model(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(make_corpus(spark, [(1, "a\nb")]), untrained_model)
    ) == [(1, 0.5)]
    assert score_quality(make_corpus(spark, []), untrained_model).count() == 0


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pandas()
    scores = (
        queries.quality_scores(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    )
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
