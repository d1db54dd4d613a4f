"""Run each operator on a full table in a data folder, returning compact results for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.llm import pii, secret_scan
from churnline.llm.chain_crf import ChainCrf
from churnline.llm.corpus import document_id, in_fold, read_documents, read_table
from churnline.llm.decontamination import mark_contaminated
from churnline.llm.katz import score_documents, train_katz
from churnline.llm.packing import pack_documents
from churnline.llm.quality import MIN_SCORE, score_quality, train_quality_model
from churnline.llm.simhash import near_duplicate_groups
from churnline.llm.spotsigs import match_documents
from churnline.llm.substring_dedup import remove_repeated_passages
from churnline.llm.url_filter import ALLOW, BLOCK, classify_urls, rule_table
from churnline.workspace import new_run_folder

# Each model's held-out fold, as the (remainder, modulus) arguments to `in_fold`.
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_HELD_OUT = (2, 7)

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def secret_findings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Scan each document for secrets using a new ledger."""
    ledger = secret_scan.BlobLedger(spark, new_run_folder(spark, "secret-ledger"))
    documents = read_documents(spark, data_folder).select(document_id(), "text")
    findings = secret_scan.scan_secrets(documents, ledger).select(
        "path.doc_id", "spans"
    )
    return _span_report(findings, [rule.kind for rule in secret_scan.BASE_RULES])


def packed_pieces(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return with_checksums(pack_documents(read_documents(spark, data_folder))).drop(
        "token_ids"
    )


def personal_data(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    findings = pii.find_personal_data(read_documents(spark, data_folder))
    return _span_report(findings, [parser.kind for parser in pii.BASE_PARSERS])


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    scored = score_quality(
        read_documents(spark, data_folder), quality_model(spark, data_folder)
    )
    return scored.select(
        "doc_id",
        in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, and identify the item."""
    benchmark = read_table(spark, data_folder, "benchmark")
    return mark_contaminated(read_documents(spark, data_folder), benchmark)


def url_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify each page as allowed or blocked according to `URL_RULES`."""
    return classify_urls(
        read_table(spark, data_folder, "pages"), rule_table(spark, URL_RULES)
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_folder, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's log probability under a model trained without the held-out fold."""
    is_held_out = in_fold(*LANGUAGE_HELD_OUT)
    training_documents = read_documents(spark, data_folder).filter(~is_held_out)
    model = train_katz(training_documents, new_run_folder(spark, "katz-model"))
    return score_documents(read_table(spark, data_folder, "documents"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_folder))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def similar_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return document pairs with similar spot signatures, one document per equivalence class."""
    _, pairs = match_documents(read_documents(spark, data_folder))
    id_columns = (
        F.col(f"{side}.class_id").alias(f"{side}_id") for side in ("first", "second")
    )
    return pairs.select(*id_columns, "similarity")


def quality_model(spark: SparkSession, data_folder: str) -> ChainCrf:
    """Train the quality classifier on the `labels` table, excluding the held-out fold."""
    labels = read_table(spark, data_folder, "labels").filter(
        ~in_fold(*QUALITY_HELD_OUT)
    )
    return train_quality_model(read_documents(spark, data_folder), labels)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify the token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts per base kind, a hash of those spans, and all spans as `kind:start:end,...`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
