"""Call, data, SMS and roaming usage reports over time and by plan. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import SUBSCRIPTIONS, USAGE
from churnline.operators.joins import lookup_join
from churnline.operators.records import drop_null_keys
from churnline.plans.current import get_latest_rows
from churnline.storage import Data, open_store

BASELINE_DAYS = 90

USAGE_METRICS = ("total_call_minutes", "data_usage_gb", "roaming_usage")
PERCENTILES = (50, 90, 99)

# An estimate's rank error is roughly the number of readings divided by this value.
QUANTILE_ACCURACY = 2_000


def monthly_usage_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Sum usage by current plan and month, with the month-over-month change in data usage."""
    store = open_store(spark, data)
    metrics = {
        "call_minutes": ("total_call_minutes", "bigint"),
        "data_gb": ("data_usage_gb", "decimal(20,2)"),
        "sms": ("num_sms_sent", "bigint"),
        "roaming": ("roaming_usage", "decimal(20,2)"),
    }
    # Pre-aggregate so that even high-volume customers have only one row per month to join.
    customer_totals = (
        drop_null_keys(store.read(USAGE))
        .filter("usage_month IS NOT NULL")
        .groupBy(CUSTOMER_KEY, F.trunc("usage_month", "month").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            *(F.sum(column).alias(name) for name, (column, _) in metrics.items()),
        )
    )
    plan_window = Window.partitionBy("plan_type").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(plan_window), 1) == F.col(
        "month_start"
    )
    data_gb_change = (F.col("data_gb") - F.lag("data_gb").over(plan_window)).cast(
        "decimal(20,2)"
    )
    return (
        customer_totals.join(
            get_latest_rows(store, SUBSCRIPTIONS, ["plan_type"]), CUSTOMER_KEY, "left"
        )
        .groupBy("plan_type", "month_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("customers"),
            *(
                F.expr(f"CAST(nvl(sum({name}), 0) AS {dtype}) AS {name}")
                for name, (_, dtype) in metrics.items()
            ),
        )
        .withColumn("data_gb_change", F.when(is_consecutive, data_gb_change))
    )


def usage_drop_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Return readings with data usage below half the customer's mean over the preceding 90 days."""
    readings = (
        drop_null_keys(open_store(spark, data).read(USAGE))
        .filter("usage_month IS NOT NULL AND data_usage_gb >= 0")
        .select(USAGE.key, CUSTOMER_KEY, "usage_month", "data_usage_gb")
    )
    # The window runs over daily aggregates, so it stays small however many readings a customer has.
    baseline_window = (
        Window.partitionBy(CUSTOMER_KEY)
        .orderBy(F.unix_date("usage_month"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    low_usage_days = (
        readings.groupBy(CUSTOMER_KEY, "usage_month")
        .agg(
            F.count("*").alias("rows"),
            F.sum("data_usage_gb").alias("gb"),
            F.min("data_usage_gb").alias("lowest"),
        )
        .withColumn("baseline_rows", F.sum("rows").over(baseline_window))
        .withColumn("used", F.sum("gb").over(baseline_window))
        .filter("2 * baseline_rows * lowest < used")
    )
    return (
        lookup_join(
            readings, low_usage_days, [CUSTOMER_KEY, "usage_month"], "inner", USAGE.key
        )
        .filter("2 * baseline_rows * data_usage_gb < used")
        .withColumn("baseline_gb", F.expr("double(used) / baseline_rows"))
        .select(*readings.columns, "baseline_rows", "baseline_gb")
    )


def approx_usage_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate percentiles of call, data and roaming usage for each current plan."""
    store = open_store(spark, data)
    plans = get_latest_rows(store, SUBSCRIPTIONS, ["plan_type"])
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    summaries_sql = ", ".join(
        f"""struct('{metric}' AS measure, count({metric}) AS readings,
                   percentile_approx(double({metric}), array({quantiles_sql}), {QUANTILE_ACCURACY})
                       AS found)""" for metric in USAGE_METRICS
    )
    return (
        lookup_join(
            drop_null_keys(store.read(USAGE)), plans, [CUSTOMER_KEY], "left", USAGE.key
        )
        .groupBy("plan_type")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("plan_type", "inline(summaries)")
        .selectExpr("*", "posexplode(found) AS (position, estimate)")
        .withColumn("percentile", F.get(F.lit(list(PERCENTILES)), "position"))
        .select("plan_type", "measure", "percentile", "readings", "estimate")
    )
