"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is in a document if enough of its word shingles are. The Jaccard similarity of the two is
near zero, so signatures of one fixed length would miss it. Instead the items are partitioned by
their number of shingles, and each partition gets a bottom-k MinHash sketch just long enough for its
largest item. A document's sketch is all its hashes up to the highest in any partition that it is
large enough to contain, and so grows with the document.

A contained item lacks only so many shingles, hence only so many values of its sketch. Pairs that
share the rest are the candidates, and their shingles are then compared as text. No pair is missed.
Everything runs in built-in functions, and only shingles that may match are shuffled.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnline.functions.text import digest
from churnline.llm.corpus import document_id, normalized_words, document_text
from churnline.operators.joins import prepare_build_side, can_broadcast
from churnline.workspace import write_scratch_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Sketch values that a pair has to share, so that one stock phrase doesn't make a candidate.
_MIN_SHARED = 2
# A shingle of more items than this comes from a template, and is the last to enter a sketch.
_TEMPLATE_ITEMS = 16
# The 64-bit cells of the Bloom filter that stands in for a benchmark too large to broadcast.
_FILTER_CELLS = 1 << 21


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """`blob`, `item_id` and `containment` for each distinct text and each item that it contains.

    `benchmark` has `item_id` and `text`, and `blob` is a document text's `digest`.
    Containment is the share of an item's distinct shingles that the whole text has. Words are runs
    of letters and digits, in any case. A text with fewer than `shingle_words` words, null and empty
    ones included, has no shingles and matches nothing. Repeated items count once, and of different
    texts under one `item_id` the best counts.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The least containment must be above 0 and at most 1")
    items = benchmark.select(
        "item_id", digest(document_text()).alias("item"), document_text()
    )
    shingled = _shingles(items.drop("item_id"), shingle_words).drop("length").distinct()
    sized = shingled.withColumn("size", F.count("*").over(Window.partitionBy("item")))
    item_shingles = write_scratch_table(sized, "item-shingles")

    texts = documents.select(
        digest(document_text()).alias("blob"),
        F.xxhash64("doc_id").alias("supplier"),
        document_text(),
    )
    candidates = _find_candidate_pairs(
        _shingles(texts, shingle_words), item_shingles, min_containment
    )
    candidates = write_scratch_table(candidates, "containment-candidates")

    suppliers = candidates.select("blob", "supplier")
    suspects = texts.join(prepare_build_side(suppliers), suppliers.columns, "left_semi")
    present = _join_on_hash(
        _shingles(suspects, shingle_words), item_shingles.select("hash"), "semi"
    )
    verified = (
        candidates.join(item_shingles, "item")
        .join(present.select("blob", "shingle"), ["blob", "shingle"], "left_semi")
        .groupBy("blob", "item", "size")
        .count()
        .filter(
            F.col("count") >= _min_required_shingles(F.col("size"), min_containment)
        )
    )
    named = verified.join(items.select("item", "item_id"), "item")
    containment = F.max(F.col("count") / F.col("size")).alias("containment")
    return named.groupBy("blob", "item_id").agg(containment)


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """`doc_id`, `contaminated`, `n_items`, `item_id` and `containment` for every input row.

    The last two describe the best of the `contained_items`, the least id among equals, and are
    null and 0 for a clean text. Each row is judged by its own text, whatever its id.
    """
    matches = find_contained_items(documents, benchmark, min_containment, shingle_words)
    per_text = matches.groupBy("blob").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    rows = documents.select(document_id(), digest(document_text()).alias("blob"))
    return rows.join(
        prepare_build_side(write_scratch_table(per_text, "contaminated")),
        "blob",
        "left",
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows, with all their columns, whose text has none of the `contained_items`."""
    matches = find_contained_items(documents, benchmark, min_containment, shingle_words)
    blob = f"blob_{uuid4().hex}"
    blobs = write_scratch_table(
        matches.select(F.col("blob").alias(blob)).distinct(), "contaminated"
    )
    return documents.join(
        prepare_build_side(blobs), digest(document_text()) == F.col(blob), "anti"
    )


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row per `shingle` of `text`, with its `hash`, their number `length` and other columns."""
    others = [name for name in texts.columns if name != "text"]
    length = F.greatest(F.size("words") - width + 1, F.lit(0))
    parts = [f"word_{place}" for place in range(width)]
    shifted = (
        F.slice("words", place + 1, length).alias(name)
        for place, name in enumerate(parts)
    )
    return (
        texts.select(*others, normalized_words(F.col("text")).alias("words"))
        .select(
            *others, length.alias("length"), F.arrays_zip(*shifted).alias("shingles")
        )
        .select(*others, "length", F.inline_outer("shingles"))
        .filter(F.col(parts[0]).isNotNull())
        .select(
            *others,
            "length",
            F.xxhash64(*parts).alias("hash"),
            F.concat_ws(" ", *parts).alias("shingle"),
        )
    )


def _find_candidate_pairs(
    shingles: DataFrame, item_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """The pairs of `blob` and `item` whose sketches agree enough, and a `supplier` of the text."""
    sketches = write_scratch_table(
        _item_sketches(item_shingles, min_containment), "item-sketches"
    )
    partitions = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    in_sketch = F.lit(False)
    for _, needed, highest in partitions:
        in_sketch |= (F.col("length") >= needed) & (F.col("hash") <= highest)

    hits = _join_on_hash(shingles.filter(in_sketch), sketches, "inner")
    return (
        hits.filter(F.col("length") >= F.col("needed"))
        .groupBy("blob", "item", "min_shared")
        .agg(
            F.count_distinct("hash").alias("shared"),
            F.min("supplier").alias("supplier"),
        )
        .filter(F.col("shared") >= F.col("min_shared"))
        .select("blob", "supplier", "item")
    )


def _join_on_hash(shingles: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Join the corpus's shingles to stored rows of a fixed width without shuffling them all."""
    if can_broadcast(wanted, wanted.count()):
        return shingles.join(F.broadcast(wanted), "hash", how)
    cell = F.pmod("hash", F.lit(_FILTER_CELLS))
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(hash >> {low} & 63))" for low in (24, 30, 36))
    )
    cells = wanted.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits"))
    passes = (cell == F.col("cell")) & (bits.bitwiseAND(F.col("bits")) == bits)
    return shingles.join(F.broadcast(cells), passes, "semi").join(wanted, "hash", how)


def _item_sketches(item_shingles: DataFrame, min_containment: float) -> DataFrame:
    """The least hashes of each item. Partition p has the items of 2^p to 2^(p+1) - 1 shingles."""
    templates = (
        item_shingles.groupBy("hash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    )
    order = Window.partitionBy("item").orderBy(F.col("count").asc_nulls_first(), "hash")

    size = F.col("size")
    partition = F.length(F.bin(size)) - 1
    largest = F.pow(2, partition + 1).cast("long") - 1
    length = F.least(
        largest - _min_required_shingles(largest, min_containment) + _MIN_SHARED, size
    )
    needed = _min_required_shingles(size, min_containment)
    return (
        item_shingles.join(templates, "hash", "left")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= length)
        .select(
            "hash",
            "item",
            partition.alias("partition"),
            needed.alias("needed"),
            (length - (size - needed)).alias("min_shared"),
        )
    )


def _min_required_shingles(size: Column, min_containment: float) -> Column:
    """How many of `size` shingles must be present, free of the rounding of binary fractions."""
    return F.ceil(size * F.lit(min_containment).cast("decimal(10, 9)")).cast("long")
