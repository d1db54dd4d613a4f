"""SpotSigs: fingerprints made of the words that follow a language's commonest words.

Articles and auxiliary verbs are frequent in prose and rare in menus, lists and advertisements, so
chains of the content words after them describe what a page says and ignore its frame. Two
fingerprints are compared by Jaccard similarity, which can't exceed the ratio of their sizes; that
bound partitions them by length and prunes comparisons. Everything runs in built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnline.functions.json_text import let
from churnline.functions.text import digest
from churnline.llm.corpus import document_id, normalized_words, document_text
from churnline.operators.joins import prepare_build_side, lookup_join
from churnline.workspace import write_scratch_table

# Articles, auxiliary verbs and the commonest links of English, German, French and Spanish.
ANCHORS = """
    the a an is are was were be has have had can will of and to in
    der die das den dem ein eine ist sind war hat wird und von
    le la les un une des du est sont de et
    el los las una es son del y
""".split()

# Further function words of the same languages. A chain passes over them, and over anchors.
STOP_WORDS = """
    as at by for from it not on or that this with
    als auch auf für im mit nicht sich zu
    au ce dans en il par pas pour que qui sur
    al con lo no para por se su
""".split()

CHAIN_WORDS = 2
MIN_SIMILARITY = 0.8

# A signature with more index entries is cut into slices, and each pair of slices is joined apart.
SLICE_ENTRIES = 512


def spot_signatures(
    text: Column,
    chain_words: int = CHAIN_WORDS,
    distance: int = 1,
    anchors: Sequence[str] = ANCHORS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """The sorted set of 32-bit signatures of a whole text, which is never empty.

    A signature hashes an anchor and every `distance`-th content word after it, `chain_words` in
    all or as many as are left. Words are runs of letters and digits, in any case. The start of the
    text serves as one more anchor. A text without anchors also gets a signature of all its words,
    so that it is only fully like its own copies. A null text counts as empty.
    """
    skipped = sorted({*anchors, *stop_words})

    def chain(anchor: Column, content: Column, first: Column) -> Column:
        places = (first + link * distance - 1 for link in range(1, chain_words + 1))
        return F.hash(anchor, *(F.get(content, place) for place in places))

    def of_words(words: Column) -> Column:
        places = F.transform(
            words, lambda word, place: F.when(word.isin(skipped), place)
        )

        def of_content(content: Column) -> Column:
            # With `passed` function words before it, one has `place - passed` content words before.
            def spot(place: Column, passed: Column) -> Column:
                word = words[place]
                return F.when(
                    word.isin(list(anchors)), chain(word, content, place - passed)
                )

            spots = F.array_compact(F.transform(F.array_compact(places), spot))
            whole = F.array(F.hash(words))
            body = let(
                spots, lambda found: F.when(F.size(found) > 0, found).otherwise(whole)
            )
            return F.array_union(body, F.array(chain(F.lit("^"), content, F.lit(0))))

        return let(F.filter(words, lambda word: ~word.isin(skipped)), of_content)

    return F.sort_array(let(normalized_words(F.coalesce(text, F.lit(""))), of_words))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, with eight hexadecimal digits for each."""

    def digits(signature: Column) -> Column:
        return F.right(F.lpad(F.hex(signature), 16, "0"), F.lit(8))

    return F.lower(F.array_join(F.transform(signatures, digits), ""))


def length_partition(signatures: Column, min_similarity: float) -> Column:
    """A number by set size; sets at least `min_similarity` alike have equal or adjacent ones."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    return F.floor(F.log(1.001 / min_similarity, F.size(signatures)))


def pruned_jaccard(first: Column, second: Column, min_similarity: float) -> Column:
    """The Jaccard similarity of two signature sets, or 0 if their sizes alone keep it too low."""
    gap = length_partition(first, min_similarity) - length_partition(
        second, min_similarity
    )
    sizes = F.size(first), F.size(second)
    possible = (F.abs(gap) <= 1) & (
        F.least(*sizes) / F.greatest(*sizes) >= min_similarity
    )
    shared = F.size(F.array_intersect(first, second))
    jaccard = let(shared, lambda count: count / (sizes[0] + sizes[1] - count))
    return F.when(possible, jaccard).otherwise(0.0)


def match_documents(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    chain_words: int = CHAIN_WORDS,
    slice_size: int = SLICE_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """The classes of documents with equal fingerprints, and all similar pairs of classes.

    The first result has `doc_id`, `class_key` and `class_id`, the least id of the class, for every
    input row, repeated rows and null ids included. Null and empty texts form one class. The second
    has the `similarity` of each pair of classes `first` and `second` that reaches `min_similarity`.

    Two such sets must share one of the rarest few signatures of each. Only those are indexed,
    within their length partition, so frequent signatures and copies bring no pairs together. A
    large group of near copies is shared among tasks; no result depends on `slice_size`.
    """
    signed = documents.select(
        document_id(), spot_signatures(document_text(), chain_words).alias("signatures")
    )
    keyed = signed.withColumn("class_key", digest(fingerprint(F.col("signatures"))))
    rows = write_scratch_table(keyed, "spot-signatures")
    classes = rows.groupBy("class_key", "signatures").agg(
        F.min("doc_id").alias("class_id")
    )
    classes = write_scratch_table(classes, "signature-classes")
    members = lookup_join(
        rows.drop("signatures"),
        classes.drop("signatures"),
        ["class_key"],
        "inner",
        "doc_id",
    )

    pairs = _find_candidate_pairs(
        _build_prefix_index(classes, min_similarity), min_similarity, slice_size
    )
    for side in ("first", "second"):
        sets = classes.select(
            F.col("class_key").alias(f"{side}_key"),
            F.struct("class_key", "class_id").alias(side),
            F.col("signatures").alias(f"{side}_set"),
        )
        pairs = pairs.join(sets, f"{side}_key")
    similarity = pruned_jaccard(F.col("first_set"), F.col("second_set"), min_similarity)
    scored = pairs.select("first", "second", similarity.alias("similarity"))
    links = scored.filter(F.col("similarity") >= min_similarity)
    return members.select("doc_id", "class_key", "class_id"), links


def _build_prefix_index(classes: DataFrame, min_similarity: float) -> DataFrame:
    """The rarest signatures of each class, with how many are `remaining` from each of them on."""
    postings = classes.select(
        "class_key",
        F.size("signatures").alias("size"),
        length_partition(F.col("signatures"), min_similarity).alias("partition"),
        F.explode("signatures").alias("signature"),
    )
    frequencies = postings.groupBy("signature").count()
    counted = lookup_join(
        postings, frequencies, ["signature"], "inner", row_id="class_key"
    )
    rank = F.row_number().over(
        Window.partitionBy("class_key").orderBy("count", "signature")
    )
    rarest = (
        counted.withColumn("remaining", F.col("size") - rank + 1)
        .filter(F.col("remaining") / F.col("size") >= min_similarity)
        .filter("count > 1")
    )
    return write_scratch_table(rarest.drop("count"), "signature-index")


def _find_candidate_pairs(
    index: DataFrame, min_similarity: float, slice_size: int
) -> DataFrame:
    """Pairs of class keys, the smaller set first, that meet in the index early enough.

    From their rarest common signature on, two sets can share no more than either has remaining.
    """

    def can_match(first: Column, second: Column) -> Column:
        shared = F.least(first["remaining"], second["remaining"])
        return shared / (first["size"] + second["size"] - shared) >= min_similarity

    needed = F.ceil(F.count("*") / slice_size).alias("slices")
    crowded = index.groupBy("signature").agg(needed).filter("slices > 1")
    crowded = prepare_build_side(write_scratch_table(crowded, "crowded-signatures"))
    slices = F.coalesce("slices", F.lit(1))
    sliced = index.join(crowded, "signature", "left").select(
        "signature",
        "partition",
        F.struct("size", "class_key", "remaining").alias("entry"),
        F.pmod(F.xxhash64("class_key"), slices).alias("own"),
        F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"),
    )

    tile = ["signature", "partition", "first_slice", "second_slice"]
    entry = F.col("entry")
    reach = F.explode(F.array("partition", F.col("partition") + 1))
    # What can't match a set of its own size can't match a larger one.
    early = sliced.filter(can_match(entry, entry))
    smaller = early.select("signature", reach, "own", "other", entry)
    larger = sliced.select("signature", "partition", "other", "own", entry)
    return (
        smaller.toDF(*tile, "first")
        .join(larger.toDF(*tile, "second"), tile)
        .filter(F.col("first") < F.col("second"))
        .filter(can_match(F.col("first"), F.col("second")))
        .selectExpr("first.class_key AS first_key", "second.class_key AS second_key")
        .distinct()
    )
