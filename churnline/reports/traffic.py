"""Topic traffic reports, estimated in one pass with mergeable sketches to avoid shuffling ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY
from churnline.operators.records import parse_keyed_records
from churnline.sources.topics import read_stored_messages
from churnline.storage import Data

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# With this many counters, the sketch's count error is below 0.1% of all messages.
HEAVY_HITTER_COUNTERS = 3_000
HEAVY_HITTER_THRESHOLD = 0.0075

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def approx_distinct_customers(spark: SparkSession, data: Data) -> DataFrame:
    """Count messages and estimate distinct customers per day, per week and overall."""
    periods_sql = """inline(array(
        struct('day' AS period, day AS period_start),
        struct('week' AS period, trunc(day, 'week') AS period_start),
        struct('all' AS period, CAST(NULL AS date) AS period_start)))"""
    return (
        parse_keyed_records(read_stored_messages(spark, data), [])
        .groupBy(F.to_date("sent_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(CUSTOMER_KEY, DISTINCT_SKETCH_BITS).alias("ids"),
        )
        .selectExpr(periods_sql, "messages", "ids")
        .groupBy("period", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("customers_estimate"),
        )
    )


def approx_heavy_senders(spark: SparkSession, data: Data) -> DataFrame:
    """Find heavy hitters: every customer with over 1% of keyed messages, and none under 0.5%."""
    max_candidates = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    return (
        parse_keyed_records(read_stored_messages(spark, data), [])
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({CUSTOMER_KEY}, {HEAVY_HITTER_COUNTERS}) AS senders"
            ),
            F.count("*").alias("messages"),
        )
        # Group by a constant so an empty topic yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_combine(senders, {HEAVY_HITTER_COUNTERS}) AS senders"
            ),
            F.sum("messages").alias("keyed_messages"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(senders, {max_candidates}))",
            "keyed_messages",
        )
        .filter(F.col("count") > HEAVY_HITTER_THRESHOLD * F.col("keyed_messages"))
        .selectExpr(
            f"item AS {CUSTOMER_KEY}", "count AS messages_estimate", "keyed_messages"
        )
    )
