"""Score document quality line by line with a conditional random field (CRF).

The CRF labels each line good or bad from its own features and those of neighbouring lines. A
document's score is the length-weighted mean probability that its lines are good. The model has only
a few dozen parameters, so scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.llm.batches import (
    offsets_to_group_ids,
    sizes_to_offsets,
    concat_ranges,
    text_slices,
)
from churnline.llm.chain_crf import ChainCrf, Chains, fit_crf
from churnline.llm.corpus import document_id, limit_arrow_batches, document_text
from churnline.llm.line_features import FEATURES, Lines, extract_line_features

MIN_SCORE = 0.3
TRAINING_CHAINS = 10_000
CHAIN_LINES = 32
PENALTY = 0.1


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_chains: int = TRAINING_CHAINS,
    penalty: float = PENALTY,
) -> ChainCrf:
    """Fit the CRF to `labels` (`doc_id`, `quality`), giving each line its document's label.

    Up to `max_chains` labelled documents are sampled by hash and split into chains of at most
    `CHAIN_LINES` lines, which are in turn downsampled to `max_chains`. Labels with a null id or a
    value other than 0 or 1 are ignored, and conflicting labels resolve to 0. With no valid labels,
    the model predicts a probability of 0.5 for every line.
    """
    limit_arrow_batches(documents.sparkSession)
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy(document_id())
        .agg(F.min("quality").cast("long").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_chains)
    )
    sample = (
        documents.select(document_id(), document_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            _build_labelled_chains, "doc_id long, label long, features array<float>"
        )
        .orderBy(F.xxhash64("doc_id", "features"))
        .limit(max_chains)
        .toArrow()
    )
    features = sample["features"].combine_chunks()
    chain_lengths = pc.list_value_length(features).to_numpy() // len(FEATURES)
    chains = Chains(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        sizes_to_offsets(chain_lengths),
    )
    return fit_crf(
        chains, np.repeat(sample["label"].to_numpy(), chain_lengths), penalty
    )


def quality_score(model: ChainCrf) -> Column:
    """Return a column scoring the full `text` from 0 to 1. Null, empty and blank texts score 0."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice, lines, probabilities in _score_lines(model, texts):
            doc_indices = offsets_to_group_ids(lines.offsets)
            num_docs = row_slice.stop - row_slice.start
            doc_lengths = np.bincount(doc_indices, lines.lengths, num_docs)
            scores[row_slice] = np.bincount(
                doc_indices, probabilities * lines.lengths, num_docs
            ) / np.maximum(doc_lengths, 1)
        return pa.array(scores)

    return score_texts(document_text())


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return `doc_id` and `score` for every input row, including duplicates and null ids."""
    limit_arrow_batches(documents.sparkSession)
    return documents.select(document_id(), quality_score(model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least `min_score`, keeping all columns."""
    limit_arrow_batches(documents.sparkSession)
    return documents.filter(quality_score(model) >= min_score)


def label_lines(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return `doc_id`, `line_number`, `length`, `probability` and `good` per non-blank line."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, lines, probabilities in _score_lines(model, batch["text"]):
                doc_ids = batch["doc_id"][row_slice].take(
                    offsets_to_group_ids(lines.offsets)
                )
                yield pa.record_batch(
                    [doc_ids, lines.numbers, lines.lengths, probabilities],
                    ["doc_id", "line_number", "length", "probability"],
                )

    scored_lines = documents.select(document_id(), document_text()).mapInArrow(
        score_batches, "doc_id long, line_number long, length long, probability double"
    )
    return scored_lines.withColumn("good", F.col("probability") >= 0.5)


def _score_lines(
    model: ChainCrf, texts: pa.Array
) -> Iterator[tuple[slice, Lines, np.ndarray]]:
    for row_slice in text_slices(texts):
        lines = extract_line_features(texts[row_slice])
        yield row_slice, lines, model.marginals(Chains(lines.features, lines.offsets))


def _build_labelled_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            lines = extract_line_features(batch["text"][row_slice])
            chain_counts = -(-np.diff(lines.offsets) // CHAIN_LINES)
            doc_indices = offsets_to_group_ids(sizes_to_offsets(chain_counts))
            starts = (
                lines.offsets[doc_indices]
                + concat_ranges(np.zeros_like(chain_counts), chain_counts) * CHAIN_LINES
            )
            feature_offsets = np.append(starts, lines.offsets[-1]) * len(FEATURES)
            features = pa.ListArray.from_arrays(feature_offsets, lines.features.ravel())
            chains = batch[row_slice].select(["doc_id", "label"]).take(doc_indices)
            yield chains.append_column("features", features)
