"""Group near-duplicate documents by SimHash, using Golay-code blocking keys to find candidates.

Only fingerprints are shuffled, and they are deduplicated first. Distinct fingerprints are joined on
their blocking keys and verified by Hamming distance, which finds every matching pair. Each task
emits only the edges needed to keep its fingerprints connected, never all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.llm import golay
from churnline.llm.batches import HASH_SEED, concat_ranges, run_starts, slices_by_weight
from churnline.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from churnline.llm.corpus import document_id, limit_arrow_batches, document_text
from churnline.operators.joins import prepare_build_side, lookup_join
from churnline.workspace import write_scratch_table

SHINGLE_WORDS = 3

# Keys with more fingerprints than this are sliced, and each pair of slices is compared separately.
SLICE_FINGERPRINTS = 2048
_SAMPLES_PER_SLICE = 32
_PAIR_BATCH_SIZE = 500_000
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a signed long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, including
    duplicates. Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text.cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `blob` and `component` for every input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the minimum `doc_id` in the connected component. Null and empty texts share fingerprint zero,
    and long texts are not truncated. Duplicate rows are preserved. Rows with a null id are linked
    like any other; `component_id` is null only if every id in the group is null. `component`, one
    of the group's fingerprints, distinguishes such groups. `blob` is the text's content hash.
    """
    limit_arrow_batches(documents.sparkSession)
    hashed = documents.select(
        document_id(),
        simhash(document_text(), shingle_words).alias("fingerprint"),
        digest(document_text()).alias("blob"),
    )
    doc_hashes = write_scratch_table(hashed, "simhashes")
    distinct_hashes = doc_hashes.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_hashes = write_scratch_table(distinct_hashes, "distinct-simhashes")

    labels = connected_components(link_fingerprints(distinct_hashes, max_distance))
    members = distinct_hashes.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    members = write_scratch_table(members, "simhash-components")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = lookup_join(
        members, component_ids, ["component"], "inner", row_id="fingerprint"
    )
    grouped = lookup_join(
        doc_hashes, labeled, ["fingerprint"], "inner", row_id="doc_id"
    )
    return grouped.select("doc_id", "fingerprint", "component_id", "blob", "component")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by the
    text's digest, and arbitrarily if both id and digest are equal.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    candidates = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    candidate_counts = candidates.groupBy("component", "doc_id", "blob").count()
    canonical_col = f"keeper_{uuid4().hex}"
    canonical = candidate_counts.groupBy("component").agg(
        F.min(F.struct("doc_id", "blob", "count")).alias(canonical_col)
    )
    canonical = write_scratch_table(canonical.select(canonical_col), "kept-documents")

    def join_documents(canonical_keys: DataFrame) -> DataFrame:
        same_id = F.col("doc_id").eqNullSafe(F.col(canonical_col)["doc_id"])
        same_text = digest(document_text()) == F.col(canonical_col)["blob"]
        return documents.join(prepare_build_side(canonical_keys), same_id & same_text)

    # Only duplicate rows need their texts shuffled to select one of them.
    has_duplicates = F.col(canonical_col)["count"] > 1
    deduped = join_documents(canonical.filter(~has_duplicates))
    if not canonical.filter(has_duplicates).isEmpty():
        deduped = deduped.union(
            join_documents(canonical.filter(has_duplicates)).dropDuplicates(
                [canonical_col]
            )
        )
    return deduped.drop(canonical_col)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    slice_size: int = SLICE_FINGERPRINTS,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`.

    The `fingerprint` values must be distinct and already materialized.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys find distances of 0 to {golay.MAX_DISTANCE} bits")
    fingerprints = fingerprints.select("fingerprint")

    # Sampling only affects how the comparisons for a skewed key are distributed across tasks.
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_size)
    required_slices = (
        F.ceil(F.count("*") / (fraction * slice_size)).cast("int").alias("slices")
    )
    skewed_keys = (
        _with_blocking_keys(fingerprints.sample(fraction, seed=0))
        .groupBy("key")
        .agg(required_slices)
    )
    skewed_keys = write_scratch_table(skewed_keys.filter("slices > 1"), "crowded-keys")

    num_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other_slice = F.col("other")
    tile = F.least(own_slice, other_slice) * num_slices + F.greatest(
        own_slice, other_slice
    )
    # Each fingerprint expands to about 46 keys, so the small input's splits give too few tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _with_blocking_keys(fingerprints.repartition(num_partitions, "fingerprint"))
        .join(prepare_build_side(skewed_keys), "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select("key", tile.alias("tile"), "fingerprint", "home")
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile", F.desc("home"))
        .mapInArrow(partial(_verify_links, max_distance), EDGE_SCHEMA)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _with_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout in range(len(golay.LAYOUTS)):
                columns = golay.layout_keys(batch["fingerprint"].to_numpy(), layout)
                yield pa.record_batch(list(columns), ["key", "fingerprint", "home"])

    return fingerprints.mapInArrow(
        generate_keys, "key long, fingerprint long, home boolean"
    )


def _verify_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance from each `home` row to the subsequent rows in its tile."""
    for batch, tile_starts in _rebatch_by_tile(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = np.append(tile_starts[1:], len(batch))
        home_indices = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
        pair_counts = (
            np.repeat(tile_ends, tile_ends - tile_starts)[home_indices]
            - home_indices
            - 1
        )
        a = b = fingerprints[:0]
        for chunk in slices_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(fingerprints[home_indices[chunk]], pair_counts[chunk])
            right = fingerprints[
                concat_ranges(home_indices[chunk] + 1, pair_counts[chunk])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            a, b = local_connected_components(
                np.append(a, left[is_match]), np.append(b, right[is_match])
            )
        yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries and yield each with its tiles' start offsets."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *starts, last_start = run_starts(
            rows["key"].to_numpy(), rows["tile"].to_numpy()
        ).tolist()
        if starts:
            yield rows[:last_start], np.array(starts)
        remainder = [rows[last_start:]]
    if remainder:
        yield remainder[0], np.zeros(1, np.int64)
