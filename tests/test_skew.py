"""Check that skew-aware operators match their standard equivalents and distribute hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnline.catalog import QUERIES
from churnline.operators.joins import KeySet, lookup_join, prefilter_by_batch_keys
from churnline.operators.sequences import (
    OrderedGroups,
    max_aggregate,
    product_aggregate,
    total,
)
from churnline.operators.skew import SALT_COLUMN, BUCKET_ROWS_SETTING, salt_skewed_keys
from churnline.plans.churn_view import churn_analysis
from churnline.sql_statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share key 7 and a timestamp; another third have null keys."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 9 END AS key",
        """TIMESTAMP_NTZ '2024-01-01 00:00:00.123456'
           + if(id % 3 = 0, 0, hash(id) % 50) * INTERVAL 1 SECOND AS time""",
        "nullif(hash(id, 1) % 100, 5) AS amount",
    )


def max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, facts, how):
    for first_key in (0, 8):
        lookup_df = spark.range(first_key, 200).selectExpr("id AS key", "-id AS found")
        joined_df = lookup_join(facts, lookup_df, ["key"], how, "id")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts.join(lookup_df, "key", how)
        )


def test_hot_and_null_keys_are_split_into_buckets(spark, facts):
    with settings(spark, {BUCKET_ROWS_SETTING: "50"}):
        salted_df, _, join_keys = salt_skewed_keys(
            facts, facts.select("key"), ["key"], "id"
        )
        sliced_df = OrderedGroups(facts, ["key"], ["time", "id"]).with_rank(
            facts, "rank"
        )
    assert max_group_size(salted_df, *join_keys) < 150
    assert max_group_size(sliced_df, "key", "_slice") < 150


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole", "by key"])
def test_sliced_windows_match_standard_windows(facts, keys):
    amount = F.col("amount")
    factor = 1 + F.col("amount") / 1e4
    groups = OrderedGroups(facts, keys, ["time", "id"])
    aggregates = {
        "sum": total(amount),
        "max": max_aggregate(amount),
        "product": product_aggregate(factor),
    }
    sliced_df = groups.with_previous(groups.preceding(facts, **aggregates), ["amount"])
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = facts.select(
        "id",
        F.coalesce(F.sum(amount).over(preceding_window), F.lit(0)),
        F.max(amount).over(preceding_window),
        F.coalesce(F.product(factor).over(preceding_window), F.lit(1)),
        F.lag(amount).over(window),
        F.row_number().over(window) - 1,
    )
    ranked_df = groups.with_rank(sliced_df, "rank")
    assert_same_rows(
        collect_sorted_rows(ranked_df, "id", *aggregates, "previous.amount", "rank"),
        collect_sorted_rows(expected_df),
    )


def test_keys_above_threshold_are_not_broadcast(spark, facts):
    keys_df = spark.range(10).toDF("key")
    for result_df in (
        KeySet(keys_df).present(facts, "key", "id"),
        prefilter_by_batch_keys(facts, keys_df, "key", 10),
    ):
        assert "Broadcast" not in get_physical_plan(result_df)


def test_view_salts_customers_skewed_in_any_table(spark, tmp_path):
    def make_rows(column: str, **counts: int) -> list[dict]:
        ids = {"a": 1, "b": 2, "c": 3, "orphan": 99, "keyless": None}
        return [
            {"customer_id": ids[label], column: i}
            for label, n in counts.items()
            for i in range(n)
        ]

    folder = data_folder(
        tmp_path,
        customers=[{}] * 4,
        subscriptions=make_rows("tenure_months", a=2, b=90, c=3),
        usage_data=make_rows("total_call_minutes", a=200, c=3, orphan=50, keyless=50),
        customer_support=make_rows("customer_service_calls", b=2, c=3),
        payments=make_rows("payment_failures", a=1, c=3),
    )
    view_df = QUERIES["churn_analysis"](spark, folder)
    assert SALT_COLUMN in get_physical_plan(view_df)
    assert_matches_sql(view_df, load_statement("churn_analysis"), folder)


def test_view_is_lazy_and_splits_any_number_of_skewed_customers(spark, tmp_path):
    def make_rows(count: int) -> list[dict]:
        return [
            {"customer_id": customer_id}
            for customer_id in range(1, 1501)
            for _ in range(count)
        ]

    folder = data_folder(
        tmp_path,
        customers=[{}] * 1500,
        usage_data=make_rows(30),
        payments=make_rows(16),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "defining the view")
    view_df = churn_analysis(spark, folder)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        spark.sparkContext.statusTracker().getJobIdsForGroup("defining the view") == []
    )

    by_customer = view_df.withColumn("task", F.spark_partition_id()).groupBy(
        "customer_id"
    )
    distribution_df = by_customer.agg(
        F.count("*").alias("rows"), (F.count_distinct("task") > 1).alias("shared")
    )
    assert collect_sorted_rows(distribution_df.groupBy("rows", "shared").count()) == [
        (30 * 16, True, 1500)
    ]
