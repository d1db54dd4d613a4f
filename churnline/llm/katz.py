"""A Katz backoff model of word bigrams, trained on a full corpus and stored in Parquet tables.

    P(w | v) = d(c(v, w)) c(v, w) / c(v)    if the bigram was seen, else  backoff(v) P(w)
    P(w)     = d(c(w)) c(w) / N             if the word was seen, else    remaining mass / U

`d` is the Good-Turing discount for low counts, and each backoff weight normalizes the conditional
probabilities for its context to sum to exactly one. U estimates the number of unseen words, so
gibberish gets a low probability. No counts are pruned.

Words are encoded as integers. The most frequent words, up to a fixed limit, are broadcast and use
their rank as a short code. All other words use a negative code derived from their hash and, like
bigrams, are looked up in the tables, so neither the vocabulary nor the model has to fit on one
machine.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.llm.batches import (
    combine_hashes,
    coalesce_batches,
    hash_strings,
    slices_by_weight,
    split_words,
    stable_argsort,
    text_slices,
)
from churnline.llm.corpus import limit_arrow_batches, document_text
from churnline.llm.shards import (
    BLOCK_SCHEMA,
    SHARD_BYTES,
    ShuffleChannel,
    Shard,
    Shards,
    group_count,
    apply_per_target,
)
from churnline.storage.folders import StoragePath
from churnline.workspace import new_run_folder, write_table

MAX_DISCOUNTED_COUNT = 5
COMMON_WORDS = 1_000_000

_RECORDS_PER_BUCKET = 1_500_000
_REQUEST_BATCH_BYTES = 3 << 20
_BYTES_PER_REQUEST = 8
_SIGN_BIT = np.iinfo(np.int64).min

# The lookup key for a rare word's statistic is the word's code paired with one of these reserved codes.
_WORD_STAT_CODES = {"count": 1 << 30, "total": (1 << 30) + 1, "backoff": (1 << 30) + 2}

_ENTRIES = ShuffleChannel(("context", "word", "value"), ascending=("context",))
_LOOKUP_REQUESTS = ShuffleChannel(("context", "word", "shard"), ascending=("context",))
_LOOKUP_RESPONSES = ShuffleChannel(("bucket", "value"))
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Corpus statistics and smoothing parameters stored alongside the model tables."""

    tokens: int
    distinct_words: int
    distinct_pairs: int
    word_discounts: list[float]
    pair_discounts: list[float]
    word_total: int
    unknown_probability: float


@dataclass(frozen=True)
class KatzModel:
    """A trained model: `words` (hash, code, count, total, backoff) and `pairs` (context, word, count).

    `total` is the denominator for bigrams with the word as their context. It equals the word's
    count, plus one if none of those bigrams is discounted, so unseen words never get zero
    probability.
    """

    summary: ModelSummary
    words: DataFrame
    pairs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        summary = ModelSummary(
            **json.loads(spark.read.text(f"{folder}/summary").first()[0])
        )
        words, pairs = (
            spark.read.parquet(f"{folder}/{name}") for name in ("words", "pairs")
        )
        return cls(summary, words, pairs)


def good_turing_discounts(
    frequencies: Mapping[int, int], max_count: int
) -> list[float]:
    """Compute Katz discount factors for counts 1 to `max_count` from the n-gram count histogram.

    The factor stays at 1 when the frequencies are too sparse or irregular to give a valid discount.
    """
    n = [frequencies.get(count, 0) for count in range(max_count + 2)]
    cutoff_ratio = (max_count + 1) * n[-1] / n[1] if n[1] else 1.0
    discounts = [1.0] * max_count
    for count in range(1, max_count + 1):
        if n[count] and cutoff_ratio < 1:
            ratio = (count + 1) * n[count + 1] / (count * n[count])
            if cutoff_ratio < ratio < 1:
                discounts[count - 1] = (ratio - cutoff_ratio) / (1 - cutoff_ratio)
    return discounts


def estimate_unseen_words(frequencies: Mapping[int, int]) -> int:
    """Estimate the number of unseen words from those seen once or twice, using the Chao1 estimator."""
    singletons = frequencies.get(1, 0)
    doubletons = frequencies.get(2, 0)
    return max(1, singletons * (singletons - 1) // (2 * (doubletons + 1)))


def train_katz(
    documents: DataFrame,
    folder: str,
    max_discounted_count: int = MAX_DISCOUNTED_COUNT,
    common_words: int = COMMON_WORDS,
) -> KatzModel:
    """Count all unigrams and bigrams in the `text` column and write the model to a new `folder`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and followed by an end-of-text token
    that also serves as the first token's context. A null or empty text yields only that token, and
    duplicate rows are counted each time. With no input rows, every token is unknown and has
    probability one. `common_words` limits the broadcast vocabulary size and does not affect scores.
    """
    spark = documents.sparkSession
    texts = documents.select(document_text())
    limit_arrow_batches(spark)
    word_counts = texts.mapInArrow(_count_words, "hash long, count long")
    scratch = StoragePath(spark, new_run_folder(spark, "word-counts"))
    word_counts = word_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    word_counts = write_table(word_counts, f"{scratch.path}/counted")
    # Safe to collect: N tokens produce at most sqrt(2N) distinct counts.
    frequencies = _count_frequencies(word_counts)
    num_tokens = sum(count * num_words for count, num_words in frequencies.items())

    top_words = word_counts.where(
        F.col("count") > _rare_count_threshold(frequencies, common_words)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("hash", "ascending")])
    common_vocab = spark.sparkContext.broadcast(pd.Index(top_words["hash"].to_numpy()))
    num_buckets = group_count(spark, num_tokens, _RECORDS_PER_BUCKET)
    channel = _ENTRIES.to(spark, num_buckets)
    if channel.open_bits:
        # A retried task must produce identical blocks, or it would route them to different relays.
        texts = texts.sortWithinPartitions("text")
    partial_counts = texts.mapInArrow(
        partial(_count_pairs, common_vocab, num_buckets, channel), BLOCK_SCHEMA
    )
    pairs = apply_per_target(
        channel.deliver(partial_counts),
        _sum_pairs,
        "context long, word long, count long",
    )
    pairs = write_table(pairs, f"{folder}/pairs")

    pair_frequencies = _count_frequencies(pairs)
    discounts = good_turing_discounts(frequencies, max_discounted_count)
    reserved_mass = sum(
        (1 - d) * count * frequencies.get(count, 0)
        for count, d in enumerate(discounts, 1)
    )
    word_total = num_tokens if reserved_mass else num_tokens + 1
    summary = ModelSummary(
        tokens=num_tokens,
        distinct_words=sum(frequencies.values()),
        distinct_pairs=sum(pair_frequencies.values()),
        word_discounts=discounts,
        pair_discounts=good_turing_discounts(pair_frequencies, max_discounted_count),
        word_total=word_total,
        unknown_probability=(reserved_mass or 1)
        / word_total
        / estimate_unseen_words(frequencies),
    )

    @F.arrow_udf("long")
    def encode_hashes_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(_encode_hashes(hashes.to_numpy(), common_vocab.value))

    encoded_words = write_table(
        word_counts.withColumn("code", encode_hashes_udf("hash")),
        f"{scratch.path}/coded",
    )
    words = write_table(
        encoded_words.join(_compute_backoffs(pairs, encoded_words, summary), "code"),
        f"{folder}/words",
    )
    summary_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(summary)))
    )
    summary_df.write.text(f"{folder}/summary")
    common_vocab.destroy()
    scratch.remove_scratch()
    return KatzModel(summary, words, pairs)


def score_documents(
    documents: DataFrame, model: KatzModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every input row.

    `score` is the log10 probability of the full text under the model. `base_score` is the same for
    an add-one smoothed unigram model with the same counts. `n_known` counts the tokens seen in
    training. A null or empty text is scored as a single end-of-text token. Duplicate rows and rows
    with null IDs are preserved.
    """
    spark = documents.sparkSession
    summary = model.summary
    common_table = model.words.where("code >= 0").toArrow().sort_by("code")
    common_vocab = spark.sparkContext.broadcast(
        common_table.drop_columns("code").to_pandas().set_index("hash")
    )

    shards = Shards(documents, shard_bytes)
    estimated_records = max(summary.distinct_pairs, shards.bytes / _BYTES_PER_REQUEST)
    num_buckets = group_count(
        spark, estimated_records + summary.distinct_words, _RECORDS_PER_BUCKET
    )
    scorer = _Scorer(spark, summary, common_vocab, shards.count, num_buckets)
    rare_words = model.words.where("code < 0").select("code", *_WORD_STAT_CODES)
    entries = model.pairs.mapInArrow(scorer.pack_pairs, BLOCK_SCHEMA)
    entries = entries.union(rare_words.mapInArrow(scorer.pack_words, BLOCK_SCHEMA))
    entries = scorer.entries.deliver(entries)
    requests = scorer.questions.deliver(shards.apply(scorer.ask, BLOCK_SCHEMA))
    by_bucket = requests.groupBy("target").cogroup(entries.groupBy("target"))
    responses = by_bucket.applyInArrow(
        lambda left, right: scorer.answer(left, right), BLOCK_SCHEMA
    )
    return shards.apply_with(
        scorer.answers.deliver(responses), scorer.score, _SCORE_SCHEMA
    )


def _count_frequencies(ngrams: DataFrame) -> dict[int, int]:
    """Return a histogram mapping each count to the number of n-grams with that count."""
    return dict(ngrams.groupBy(F.col("count").alias("times")).count().collect())


def _rare_count_threshold(frequencies: Mapping[int, int], capacity: int) -> int:
    """Return the smallest count that at most `capacity` words exceed."""
    for count in sorted(frequencies, reverse=True):
        capacity -= frequencies[count]
        if capacity < 0:
            return count
    return 0


def _compute_backoffs(
    pairs: DataFrame, words: DataFrame, summary: ModelSummary
) -> DataFrame:
    """Compute the `total` and `backoff` weight for each context.

    The weight is the context's reserved probability mass divided by the unigram mass of the words
    never seen after it.
    """

    def apply_discounts(discounts: Sequence[float]) -> Column:
        index = F.least(F.col("count") - 1, F.lit(len(discounts))).cast("int")
        return F.col("count") * F.lit([*discounts, 1.0])[index]

    probability = apply_discounts(summary.word_discounts) / summary.word_total
    unigrams = words.select(F.col("code").alias("word"), probability.alias("alone"))
    is_common = F.col("word") >= 0
    joined = pairs.where(is_common).join(F.broadcast(unigrams.where(is_common)), "word")
    joined = joined.union(
        pairs.where(~is_common).join(unigrams.where(~is_common), "word")
    )
    context_stats = joined.groupBy(F.col("context").alias("code")).agg(
        F.sum("count").alias("seen"),
        F.sum(F.col("count") - apply_discounts(summary.pair_discounts)).alias("freed"),
        F.sum("alone").alias("covered"),
    )
    pseudocount = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudocount
    backoff = (F.col("freed") + pseudocount) / total / (1 - F.col("covered"))
    return context_stats.select("code", total.alias("total"), backoff.alias("backoff"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    # The end-of-text token is the empty string, which cannot collide with a real word.
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([""])])
    tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(vocab) - 1)
    return hash_strings(vocab) | _SIGN_BIT, tokens, offsets + np.arange(len(offsets))


def _encode_hashes(hashes: np.ndarray, common_vocab: pd.Index) -> np.ndarray:
    ranks = common_vocab.get_indexer(hashes)
    return np.where(ranks >= 0, ranks, hashes)


class _Bigrams:
    """The sorted distinct bigrams in a batch of texts, as indices into the sorted distinct `codes`."""

    def __init__(self, texts: pa.Array, common_vocab: pd.Index):
        hashes, tokens, self.offsets = _tokenize(texts)
        self.codes, code_indices = np.unique(
            _encode_hashes(hashes, common_vocab), return_inverse=True
        )
        self.tokens = code_indices[tokens]
        # Every text ends with the end-of-text token, so rolling makes it each first token's context.
        self._keys = np.roll(self.tokens, 1) * len(self.codes) + self.tokens
        self._distinct, self.counts = np.unique(self._keys, return_counts=True)
        self.contexts, self.words = np.divmod(self._distinct, len(self.codes))

    def of_tokens(self) -> np.ndarray:
        """Return the index of the bigram ending at each token."""
        return pd.Index(self._distinct).get_indexer(self._keys)

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup keys for rare-word statistics, followed by those for bigrams."""
        rare_codes, stat_codes = _word_stat_keys(self.codes[self.codes < 0])
        return np.append(rare_codes, self.codes[self.contexts]), np.append(
            stat_codes, self.codes[self.words]
        )


def _word_stat_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(codes, len(_WORD_STAT_CODES)), np.tile(
        list(_WORD_STAT_CODES.values()), len(codes)
    )


def _assign_buckets(
    contexts: np.ndarray, words: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Hash-partition pairs evenly, co-locating a word's statistics so they share its 64-bit code."""
    return (
        combine_hashes(contexts, np.minimum(words, _WORD_STAT_CODES["count"]))
        % num_buckets
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for chunk in text_slices(batch["text"], SHARD_BYTES):
            yield batch["text"][chunk]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        hashes, tokens, _ = _tokenize(texts)
        yield pa.record_batch({"hash": hashes, "count": np.bincount(tokens)})


def _count_pairs(
    common_vocab: Broadcast,
    num_buckets: int,
    channel: ShuffleChannel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        bigrams = _Bigrams(texts, common_vocab.value)
        keys = bigrams.codes[bigrams.contexts], bigrams.codes[bigrams.words]
        yield from channel.pack(
            _assign_buckets(*keys, num_buckets), *keys, bigrams.counts
        ).to_batches()


def _sum_pairs(blocks: pa.Table) -> pa.Table:
    contexts, words, counts = _ENTRIES.unpack(blocks)
    context_indices, context_codes = pd.factorize(contexts, sort=True)
    word_indices, word_codes = pd.factorize(words, sort=True)
    keys, key_indices = np.unique(
        context_indices * len(word_codes) + word_indices, return_inverse=True
    )
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, key_indices, counts)
    contexts, words = np.divmod(keys, len(word_codes))
    return pa.table(
        {"context": context_codes[contexts], "word": word_codes[words], "count": sums}
    )


class _Scorer:
    """Scoring stages: shards send lookup requests to model buckets and score texts from the responses."""

    def __init__(
        self,
        spark: SparkSession,
        summary: ModelSummary,
        common_vocab: Broadcast,
        num_shards: int,
        num_buckets: int,
    ):
        self._summary = summary
        self._common = common_vocab
        self._buckets = num_buckets
        self.entries = _ENTRIES.to(spark, num_buckets)
        self.questions = _LOOKUP_REQUESTS.to(spark, num_buckets)
        self.answers = _LOOKUP_RESPONSES.to(spark, num_shards)

    def pack_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in coalesce_batches(batches, _RECORDS_PER_BUCKET // 2):
            *keys, counts = (
                pairs[name].to_numpy() for name in ("context", "word", "count")
            )
            yield from self.entries.pack(
                _assign_buckets(*keys, self._buckets), *keys, counts
            ).to_batches()

    def pack_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in coalesce_batches(
            batches, _RECORDS_PER_BUCKET // 2 // len(_WORD_STAT_CODES)
        ):
            keys = _word_stat_keys(words["code"].to_numpy())
            stats = np.ravel(
                [words[name].to_numpy().view(np.int64) for name in _WORD_STAT_CODES],
                order="F",
            )
            yield from self.entries.pack(
                _assign_buckets(*keys, self._buckets), *keys, stats
            ).to_batches()

    def ask(self, shard: Shard) -> pa.Table:
        keys = _Bigrams(shard.texts, self._common.value.index).questions()
        return self.questions.pack(
            _assign_buckets(*keys, self._buckets), *keys, shard.number
        )

    def answer(self, requests: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each shard's lookup results in request order, using zero for missing keys."""
        *keys, values = self.entries.unpack(entries)
        entry_hashes = pa.array(combine_hashes(*keys))
        values = pa.array(values)
        responses = [requests[:0]]
        block_sizes = pc.binary_length(requests["block"]).to_numpy()
        for chunk in slices_by_weight(block_sizes, _REQUEST_BATCH_BYTES):
            *keys, shard_ids = self.questions.unpack(requests[chunk])
            results = (
                values.take(pc.index_in(combine_hashes(*keys), entry_hashes))
                .fill_null(0)
                .to_numpy()
            )
            responses.append(
                self.answers.pack(shard_ids, requests["target"][0].as_py(), results)
            )
        return pa.concat_tables(responses, promote_options="permissive")

    def score(self, shard: Shard, responses: pa.Table) -> pa.Table:
        summary = self._summary
        bigrams = _Bigrams(shard.texts, self._common.value.index)
        pair_counts, word_counts, totals, backoffs = self._looked_up(bigrams, responses)
        ngram_orders = [
            (
                pair_counts,
                summary.pair_discounts,
                totals[bigrams.contexts],
                backoffs[bigrams.contexts],
            ),
            (
                word_counts[bigrams.words],
                summary.word_discounts,
                summary.word_total,
                1.0,
            ),
        ]
        log_probs = np.log10(
            _backoff_probabilities(ngram_orders, summary.unknown_probability)
        )
        baseline_log_probs = np.log10(
            (word_counts + 1) / (summary.tokens + summary.distinct_words + 1)
        )

        def sum_per_text(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values, bigrams.offsets[:-1])

        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_tokens": np.diff(bigrams.offsets),
                "n_known": sum_per_text(np.sign(word_counts)[bigrams.tokens]),
                "base_score": sum_per_text(baseline_log_probs[bigrams.tokens]),
                "score": sum_per_text(log_probs[bigrams.of_tokens()]),
            }
        )

    def _looked_up(
        self, bigrams: _Bigrams, responses: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the count of each distinct bigram, and the count, total and backoff of each word code."""
        request_buckets = _assign_buckets(*bigrams.questions(), self._buckets)
        response_buckets, results = self.answers.unpack(responses)
        values = np.empty_like(request_buckets)
        values[stable_argsort(request_buckets)] = results[
            stable_argsort(response_buckets)
        ]
        rare_stats, pair_counts = np.split(values, [len(values) - len(bigrams.words)])

        common_stats = self._common.value.iloc[bigrams.codes[bigrams.codes >= 0]]
        word_counts, totals, backoffs = (
            np.append(rare_values.view(common_stats[name].dtype), common_stats[name])
            for name, rare_values in zip(
                _WORD_STAT_CODES, rare_stats.reshape(-1, len(_WORD_STAT_CODES)).T
            )
        )
        return (
            pair_counts,
            word_counts,
            totals,
            np.where(word_counts > 0, backoffs, 1.0),
        )


def _backoff_probabilities(
    ngram_orders: Sequence[tuple], unknown_probability: float
) -> np.ndarray | float:
    """Apply Katz backoff recursively to (counts, discounts, totals, backoffs), highest order first."""
    if not ngram_orders:
        return unknown_probability
    (counts, discounts, totals, backoffs), *lower_orders = ngram_orders
    factors = np.array([1.0, *discounts, 1.0]).take(counts, mode="clip")
    discounted_probs = factors * counts / np.maximum(totals, 1)
    return np.where(
        counts > 0,
        discounted_probs,
        backoffs * _backoff_probabilities(lower_orders, unknown_probability),
    )
