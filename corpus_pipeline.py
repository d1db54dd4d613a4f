"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents`, `labels` and `benchmark`. Each stage's output is written to
the shared folder before the next stage reads it, so executor loss recomputes at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.llm.corpus import read_documents, read_table
from churnline.llm.decontamination import drop_contaminated
from churnline.llm.packing import pack_documents
from churnline.llm.pii import mask_personal_data
from churnline.llm.quality import drop_low_quality
from churnline.llm.queries import quality_model, with_checksums
from churnline.llm.simhash import drop_near_duplicates
from churnline.session import build_session
from churnline.workspace import new_run_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return drop_low_quality(docs, quality_model(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates, choosing the lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def anonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII with placeholder tags and recompute `n_chars` if present. No rows are dropped."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a packed sequence."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", anonymize),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the folder's `documents` table. Empty input produces empty output."""
    docs = read_documents(spark, data_dir)
    run_dir = new_run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
