"""Churn rates and lost revenue by segment, counting each customer once using current values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import PAYMENTS
from churnline.operators.records import drop_null_keys
from churnline.plans.current import get_labelled_customers
from churnline.storage import Data, open_store
from churnline.workspace import materialize

CHURN_RATE_EXPR = "churned / customers AS churn_rate"


def churn_count_aggs() -> list[Column]:
    """Return the `customers` and `churned` count aggregates for customer-level rows."""
    return [F.expr("count(*) AS customers"), F.expr("count_if(churn) AS churned")]


def churn_rollup_aggs() -> list[Column]:
    """Return aggregates that sum pre-aggregated `customers` and `churned` counts."""
    return [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ("customers", "churned")
    ]


def churn_rate_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the churn rate by gender, age band, location and plan, with all subtotals."""
    dimensions = ["gender", "age_band", "location", "plan_type"]
    grouping_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    return (
        get_labelled_customers(
            open_store(spark, data), ["gender", "age", "location", "plan_type"]
        )
        .selectExpr("*", "if(age >= 0, age - age % 10, NULL) AS age_band")
        # Pre-aggregate, because the cube expands each input row into 16 grouping sets.
        .groupBy(*dimensions)
        .agg(*churn_count_aggs())
        .cube(*dimensions)
        .agg(*churn_rollup_aggs(), F.expr(f"concat_ws(',', {grouping_sql}) AS names"))
        .selectExpr(
            "if(names = '', 'all', names) AS grouped_by",
            *dimensions,
            "customers",
            "churned",
            CHURN_RATE_EXPR,
        )
    )


def revenue_lost_to_churn(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the monthly revenue lost to churn by plan and billing cycle."""
    columns = ["plan_type", "billing_cycle", "monthly_charges"]
    segments_df = materialize(
        get_labelled_customers(open_store(spark, data), columns)
        .filter("monthly_charges IS NOT NULL")
        .groupBy("plan_type", "billing_cycle")
        .agg(
            *churn_count_aggs(),
            F.sum("monthly_charges").alias("monthly_revenue"),
            F.expr(
                "CAST(sum(if(churn, monthly_charges, 0)) AS decimal(20,2)) AS lost_revenue"
            ),
        )
    )
    lost_revenue = F.col("lost_revenue").cast("double")
    total_lost_revenue = segments_df.selectExpr("double(sum(lost_revenue))").scalar()
    return segments_df.withColumns(
        {
            "lost_share": F.try_divide(
                lost_revenue, F.col("monthly_revenue").cast("double")
            ),
            "share_of_all_lost": F.try_divide(lost_revenue, total_lost_revenue),
        }
    )


def churn_by_support_experience(spark: SparkSession, data: Data) -> DataFrame:
    """Compute churn rate and its standard error by service calls, feedback and premium support."""
    columns = ["customer_service_calls", "customer_feedback_score", "premium_support"]
    return (
        get_labelled_customers(open_store(spark, data), columns)
        .groupBy(*columns)
        .agg(*churn_count_aggs())
        .selectExpr("*", CHURN_RATE_EXPR)
        .selectExpr(
            "*", "sqrt(churn_rate * (1 - churn_rate) / customers) AS standard_error"
        )
    )


def churn_by_payment_behaviour(spark: SparkSession, data: Data) -> DataFrame:
    """Compute churn rate and lift by payment method and history of failures and discounts."""
    store = open_store(spark, data)
    payment_history_df = (
        drop_null_keys(store.read(PAYMENTS))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max_by("payment_method", PAYMENTS.key).alias("payment_method"),
            F.expr("bool_or(payment_failures > 0) AS ever_failed"),
            F.expr("bool_or(discount_applied) AS ever_discounted"),
        )
    )
    segments_df = materialize(
        get_labelled_customers(store, [])
        .join(payment_history_df, CUSTOMER_KEY, "left")
        .fillna(False, ["ever_failed", "ever_discounted"])
        .groupBy("payment_method", "ever_failed", "ever_discounted")
        .agg(*churn_count_aggs())
        .selectExpr("*", CHURN_RATE_EXPR)
    )
    overall_churn_rate = segments_df.selectExpr(
        "sum(churned) / sum(customers)"
    ).scalar()
    return segments_df.withColumn(
        "lift", F.try_divide("churn_rate", overall_churn_rate)
    )
