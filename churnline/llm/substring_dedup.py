"""Remove passages duplicated from an earlier document, using sharded Aho-Corasick automata.

1. Each word window has an anchor (minimizer): the minimum hash of its shorter n-grams. Identical
   windows have the same anchor and adjacent windows tend to share one, so counting anchors cheaply
   rules out most of the corpus.
2. The remaining windows are matched by hash. A window's owner is the smallest `doc_id` that has it.
3. Duplicate windows that always occur consecutively are merged into phrases, which are then read
   from their owners' texts.
4. Each shard compiles its relevant phrases into automata and scans its documents with them. Only
   exact word-for-word matches are removed.

An automaton holds the phrases of one shard and scans only that shard's documents, so the work
scales linearly with the corpus. Hash collisions never cause a false removal. A 64-bit collision
within a bucket can cause a missed removal, about once in 10^13 duplicate windows.
"""

from __future__ import annotations

from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from churnline.llm.batches import (
    change_mask,
    combine_hashes,
    offsets_to_group_ids,
    hash_strings,
    join_words,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
    split_words,
)
from churnline.llm.shards import (
    BLOCK_SCHEMA,
    SHARD_BYTES,
    ShuffleChannel,
    Shard,
    Shards,
    group_count,
    apply_per_target,
)

WINDOW_WORDS = 13

# Shorter n-grams would repeat by chance; longer ones would let fewer windows share an anchor.
_ANCHOR_WORDS = 8
_SHARDS_PER_BUCKET = 3
# These two limit an automaton's depth and size. Longer passages are split into several phrases.
_PHRASE_WINDOWS = 128
_AUTOMATON_WORDS = 250_000
_LETTER_BITS = 5

_LOCATION_COLUMNS = ["owner_shard", "owner_start", "words"]
_LOCATION_SCHEMA = "owner_shard long, owner_start long, words long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and the deduplicated `kept_text` for every input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of `window_size` consecutive words that also occur in the original text of a document
    with a smaller id. `kept_text` contains the remaining words joined by single spaces.

    A null text has no words, and nothing is removed from texts shorter than `window_size` words.
    Repeats between rows with the same id, or within a single text of any length, are ignored. Rows
    with a null id are excluded from matching: they have no words removed and cause no removals.
    """
    if window_size < 2:
        raise ValueError("A window has at least two words")
    shards = Shards(documents, shard_bytes)
    num_buckets = group_count(
        documents.sparkSession, shards.bytes, _SHARDS_PER_BUCKET * shard_bytes
    )
    search = _RepeatedPhraseSearch(
        documents.sparkSession, window_size, shards.count, num_buckets
    )

    anchors = search.anchors.deliver(shards.apply(search.list_anchors, BLOCK_SCHEMA))
    shared_anchors = search.shared.deliver(
        apply_per_target(anchors, search.keep_shared, BLOCK_SCHEMA)
    )
    candidates = search.suspects.deliver(
        shards.apply_with(shared_anchors, search.list_suspects, BLOCK_SCHEMA)
    )
    duplicates = search.owned.deliver(
        apply_per_target(candidates, search.find_owners, BLOCK_SCHEMA)
    )
    phrase_refs = apply_per_target(
        duplicates,
        search.merge_windows,
        f"target long, owner_id long, {_LOCATION_SCHEMA}",
    )

    # Read each phrase from its owner's shard only once, regardless of how many shards need it.
    locations = (
        phrase_refs.select(_LOCATION_COLUMNS)
        .distinct()
        .selectExpr("owner_shard AS target", *_LOCATION_COLUMNS)
    )
    texts = shards.apply_with(
        locations, _read_phrases, f"{_LOCATION_SCHEMA}, phrase string"
    )
    phrases = phrase_refs.join(texts, _LOCATION_COLUMNS).select(
        "target", "owner_id", "phrase"
    )
    return shards.apply_with(phrases, _remove_phrases, _RESULT_SCHEMA)


class _Windows:
    """Sliding windows over a shard's documents with non-null ids, keyed by offset in the shard."""

    def __init__(self, shard: Shard, window_size: int, num_buckets: int):
        words, offsets = split_words(shard.texts)
        encoded = words.dictionary_encode()
        self._word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        self._window = window_size
        doc_ids = shard.doc_ids.drop_null().to_numpy()
        window_counts = np.maximum(
            np.diff(offsets)[: len(doc_ids)] - window_size + 1, 0
        )
        self.starts = concat_ranges(offsets[: len(doc_ids)], window_counts)
        self.doc_ids = np.repeat(doc_ids, window_counts)

        ngram_size = min(_ANCHOR_WORDS, window_size)
        ngram_hashes = reduce(
            combine_hashes, _sliding_window_columns(self._word_hashes, ngram_size)
        )
        min_hashes = reduce(
            np.minimum,
            _sliding_window_columns(ngram_hashes, window_size - ngram_size + 1),
        )
        # The bucket id followed by 32 hash bits. A collision only adds candidates to verify.
        self.anchors = min_hashes[self.starts] % (num_buckets << 32)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        columns = (self._word_hashes[starts + offset] for offset in range(self._window))
        return reduce(combine_hashes, columns)


def _sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return `width` arrays, where the i-th holds the i-th value of every sliding window."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(width)]


class _RepeatedPhraseSearch:
    """The stages that locate repeated phrases, and the shuffle channels between them."""

    def __init__(
        self, spark: SparkSession, window_size: int, num_shards: int, num_buckets: int
    ):
        self._window = window_size
        self._buckets = num_buckets
        self.anchors = ShuffleChannel(("anchor", "shard"), ascending=("anchor",)).to(
            spark, num_buckets
        )
        self.shared = ShuffleChannel(("anchor",), ascending=("anchor",)).to(
            spark, num_shards
        )
        candidate_fields = ("hash", "doc_id", "shard", "start", "repeated", "attached")
        self.suspects = ShuffleChannel(
            candidate_fields, ascending=("doc_id", "start")
        ).to(spark, num_buckets)
        duplicate_fields = (
            "start",
            "attached",
            "owner_id",
            "owner_shard",
            "owner_start",
        )
        self.owned = ShuffleChannel(duplicate_fields).to(spark, num_shards)

    def list_anchors(self, shard: Shard) -> pa.Table:
        """Emit each distinct anchor once, or twice if it repeats within the shard."""
        windows = _Windows(shard, self._window, self._buckets)
        occurrences = windows.anchors[change_mask(windows.anchors, windows.doc_ids)]
        anchors, counts = np.unique(occurrences, return_counts=True)
        anchors = np.repeat(anchors, np.minimum(counts, 2))
        return self.anchors.pack(anchors >> 32, anchors, shard.number)

    def keep_shared(self, blocks: pa.Table) -> pa.Table:
        """Send anchors that were emitted more than once back to their source shards."""
        anchors, shards = self.anchors.unpack(blocks)
        order = np.argsort(anchors)
        is_first = change_mask(anchors[order])
        shared_indices = order[~(is_first & np.roll(is_first, -1))]
        return self.shared.pack(shards[shared_indices], anchors[shared_indices])

    def list_suspects(self, shard: Shard, blocks: pa.Table) -> pa.Table:
        """Emit the shard's first occurrence of each distinct window with a repeated anchor.

        A window is `attached` if it and its predecessor always occur together in this shard. Only
        then can they be merged into one phrase without missing an occurrence of either.
        """
        windows = _Windows(shard, self._window, self._buckets)
        (shared_anchors,) = self.shared.unpack(blocks)
        is_candidate = pc.is_in(windows.anchors, pa.array(shared_anchors)).to_numpy(
            zero_copy_only=False
        )
        starts = windows.starts[is_candidate]
        doc_ids = windows.doc_ids[is_candidate]
        hashes = windows.hashes(starts)
        _, first_indices, window_ids, counts = np.unique_all(hashes)

        prev_ids = np.where(
            np.diff(starts, prepend=-2) == 1, np.roll(window_ids, 1), -1
        )
        expected_prev_ids = prev_ids[first_indices]
        attached = (expected_prev_ids >= 0) & (counts[expected_prev_ids] == counts)
        attached[window_ids[prev_ids != expected_prev_ids[window_ids]]] = False
        repeated = np.zeros(len(first_indices), bool)
        repeated[window_ids[doc_ids != doc_ids[first_indices][window_ids]]] = True

        rows = np.sort(first_indices)
        targets = (
            combine_hashes(hashes[rows], windows.anchors[is_candidate][rows])
            % self._buckets
        )
        locations = doc_ids[rows], shard.number, starts[rows]
        flags = repeated[window_ids[rows]], attached[window_ids[rows]]
        return self.suspects.pack(targets, hashes[rows], *locations, *flags)

    def find_owners(self, blocks: pa.Table) -> pa.Table:
        """Send each window's first location to every shard where a later document repeats it."""
        records = self.suspects.unpack(blocks)
        by_hash_and_id = np.lexsort(records[2::-1])
        hashes, doc_ids, shards, starts, repeated, attached = records[:, by_hash_and_id]
        is_first = change_mask(hashes)
        owner_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_duplicate = (doc_ids > doc_ids[owner_indices]) | (repeated > 0)
        locations = (
            column[owner_indices[is_duplicate]] for column in (doc_ids, shards, starts)
        )
        return self.owned.pack(
            shards[is_duplicate],
            starts[is_duplicate],
            attached[is_duplicate],
            *locations,
        )

    def merge_windows(self, blocks: pa.Table) -> pa.Table:
        """Merge windows consecutive in both this shard and their owner into phrase locations."""
        records = self.owned.unpack(blocks)
        starts, attached, owner_ids, owner_shards, owner_starts = records[
            :, np.argsort(records[0])
        ]
        indices = np.arange(len(starts))
        is_boundary = change_mask(
            starts - indices, owner_starts - indices, owner_shards, owner_ids
        )
        first_indices = np.flatnonzero(
            is_boundary | (attached == 0) | (owner_starts % _PHRASE_WINDOWS == 0)
        )
        return pa.table(
            {
                "target": pa.repeat(blocks["target"][0], len(first_indices)),
                "owner_id": owner_ids[first_indices],
                "owner_shard": owner_shards[first_indices],
                "owner_start": owner_starts[first_indices],
                "words": np.diff(first_indices, append=len(starts)) + self._window - 1,
            }
        )


def _read_phrases(shard: Shard, locations: pa.Table) -> pa.Table:
    words, _ = split_words(shard.texts)
    starts = locations["owner_start"].to_numpy()
    sizes = locations["words"].to_numpy()
    phrases = join_words(
        words.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
    )
    return locations.select(_LOCATION_COLUMNS).append_column("phrase", phrases)


def _remove_phrases(shard: Shard, phrases: pa.Table) -> pa.Table:
    words, offsets = split_words(shard.texts)
    phrase_ids, starts, ends = _locate_phrases(
        words, *split_words(phrases["phrase"].combine_chunks())
    )
    rows = offsets_to_group_ids(offsets)[starts]
    doc_ids = shard.doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    is_duplicate = (ends <= offsets[rows + 1]) & (
        phrases["owner_id"].to_numpy()[phrase_ids] < doc_ids[rows]
    )

    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, starts[is_duplicate], 1)
    np.add.at(coverage_deltas, ends[is_duplicate], -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    kept_offsets = sizes_to_offsets(keep_mask)[offsets]
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "kept_text": join_words(words.filter(keep_mask), kept_offsets),
        }
    )


def _locate_phrases(
    words: pa.Array, phrase_words: pa.Array, phrase_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and end offset of every phrase match in `words`."""
    encoded, width = _encode_words(pa.concat_arrays([phrase_words, words]))
    bounds = (phrase_offsets * width).tolist()
    sizes = np.diff(phrase_offsets)
    search_text = encoded[bounds[-1] :]
    matches = [np.empty((0, 2), np.int64)]
    for chunk in slices_by_weight(sizes, _AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id in range(chunk.start, chunk.stop):
            automaton.add_word(
                encoded[bounds[phrase_id] : bounds[phrase_id + 1]], phrase_id
            )
        automaton.make_automaton()
        matches.append(
            np.fromiter(automaton.iter(search_text), np.dtype((np.int64, 2)))
        )
    last_char_indices, phrase_ids = np.concatenate(matches).T
    ends = last_char_indices // width + 1
    return phrase_ids, ends - sizes[phrase_ids], ends


def _encode_words(words: pa.Array) -> tuple[str, int]:
    """Encode each distinct word as a unique fixed-width code; return the string and code width.

    Each position in a code uses a separate alphabet, so matches align with word boundaries. The
    alphabets are small because the automaton scans a state's transitions linearly.
    """
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    width = len(encoded.dictionary).bit_length() // _LETTER_BITS + 1
    codes = np.empty((len(word_ids), width), np.uint8)
    for pos in range(width):
        digits = (word_ids >> pos * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
        codes[:, pos] = pos << _LETTER_BITS | digits
    return codes.tobytes().decode("latin-1"), width
