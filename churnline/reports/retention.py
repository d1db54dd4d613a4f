"""Retention reports: survival, lifetime value, cohorts, plan migrations and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import CUSTOMERS, FEATURES, SUBSCRIPTIONS, USAGE
from churnline.operators.joins import lookup_join
from churnline.operators.sequences import OrderedGroups, product_aggregate, total
from churnline.plans.current import (
    current_values,
    get_labelled_customers,
    get_latest_rows,
)
from churnline.reports.churn_rates import churn_count_aggs
from churnline.storage import Data, TableStore, open_store
from churnline.workspace import materialize

CALLS_PER_LOCATION = 20
LOW_SATISFACTION_SCORE = 2
HORIZON_MONTHS = 36


def churn_survival_curve(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the Kaplan-Meier probability of surviving beyond each tenure month, per plan."""
    tenure_counts = _count_by_tenure(
        _get_customers_with_tenure(open_store(spark, data))
    )
    life_table = _build_life_table(tenure_counts)
    survival_rate = F.expr("1 - churned / at_risk")
    return (
        OrderedGroups(tenure_counts, ["plan_type"], ["tenure_months"])
        .preceding(life_table, before=product_aggregate(survival_rate))
        .select(
            *life_table.columns, (F.col("before") * survival_rate).alias("survival")
        )
    )


def customer_lifetime_value(
    spark: SparkSession, data: Data, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Estimate each active customer's retained months and revenue over the next `horizon` months.

    Monthly survival probabilities come from the survival curve of the customer's plan, which is
    flat beyond the last observed tenure. Charges are assumed constant and are not discounted.
    The lifetime value is null if the charges are null.
    """
    if horizon < 1:
        raise ValueError("The horizon is at least one month")
    customers = materialize(
        _get_customers_with_tenure(open_store(spark, data), "monthly_charges")
    )
    # A struct key makes the join null-safe, so customers with a null plan still match.
    join_key = F.struct("plan_type", "tenure_months").alias("peers")
    forecast = _with_expected_months(
        _build_life_table(_count_by_tenure(customers)), horizon
    )
    forecast = forecast.select(join_key, "expected_months")
    active_customers = customers.filter("NOT churn").select("*", join_key)
    return lookup_join(
        active_customers, forecast, ["peers"], "inner", CUSTOMER_KEY
    ).selectExpr(
        CUSTOMER_KEY,
        "plan_type",
        "tenure_months",
        "monthly_charges",
        "expected_months",
        "expected_months * double(monthly_charges) AS lifetime_value",
    )


def _get_customers_with_tenure(store: TableStore, *columns: str) -> DataFrame:
    customers = get_labelled_customers(store, ["plan_type", "tenure_months", *columns])
    return customers.filter("tenure_months >= 0")


def _count_by_tenure(customers: DataFrame) -> DataFrame:
    counts = customers.groupBy("plan_type", "tenure_months").agg(*churn_count_aggs())
    return materialize(counts.selectExpr("*", "-tenure_months AS longest_first"))


def _build_life_table(tenure_counts: DataFrame) -> DataFrame:
    """Return the at-risk, churned and censored customer counts per plan and tenure."""
    return (
        OrderedGroups(tenure_counts, ["plan_type"], ["longest_first"])
        .preceding(tenure_counts, longer=total(F.col("customers")))
        .selectExpr(
            "plan_type",
            "tenure_months",
            "longer + customers AS at_risk",
            "churned",
            "customers - churned AS censored",
        )
    )


def _with_expected_months(life_table: DataFrame, horizon: int) -> DataFrame:
    """Return the life table rows that have active customers, with `expected_months` added.

    Only the next `horizon` months matter, so each plan's tenures are split into buckets of that
    width, each including a copy of the next. This caps window partitions at 2 * `horizon` rows.
    """
    bucket_sql = f"tenure_months DIV {horizon}"
    bucketed = life_table.selectExpr(
        "*",
        "bigint(tenure_months) AS month",
        f"explode(array({bucket_sql}, {bucket_sql} - 1)) AS stretch",
    )
    lookahead = (
        Window.partitionBy("plan_type", "stretch")
        .orderBy("month")
        .rangeBetween(1, horizon)
    )
    survival_rates = F.collect_list(
        F.expr("struct(month, 1 - churned / at_risk)")
    ).over(lookahead)
    # Fold backwards from the last month: expected[m] = survival_rate[m] * (1 + expected[m + 1]).
    expected_sql = f"""aggregate(sequence(month + {horizon}, month + 1, -1), 0D,
                             (later, m) -> nvl(try_element_at(staying, m), 1D) * (1 + later))"""
    return (
        bucketed.withColumn("staying", F.map_from_entries(survival_rates))
        .filter(f"stretch = {bucket_sql} AND censored > 0")
        .select(*life_table.columns, F.expr(expected_sql).alias("expected_months"))
    )


def cohort_retention(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly retention per signup cohort, counting customers with usage as active."""
    store = open_store(spark, data)
    customer_cohorts = store.read(CUSTOMERS).selectExpr(
        CUSTOMER_KEY, "trunc(date(created_at), 'month') AS cohort_month"
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        store.read(USAGE)
        .selectExpr(CUSTOMER_KEY, "trunc(usage_month, 'month') AS month")
        .distinct()
    )
    months_since_sql = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        activity.join(customer_cohorts, CUSTOMER_KEY)
        .filter("month >= cohort_month")
        .groupBy("cohort_month", F.expr(months_since_sql).alias("months_since"))
        .count()
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "count AS active_customers",
            "count / cohort_size AS retention",
        )
    )


def plan_migration_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize plan migrations between consecutive loads, with mean price change and churn."""
    store = open_store(spark, data)
    plan_columns = ["plan_type", "monthly_charges"]
    history = store.read(SUBSCRIPTIONS).select(
        CUSTOMER_KEY, SUBSCRIPTIONS.key, *plan_columns
    )
    history = history.filter(f"{CUSTOMER_KEY} IS NOT NULL AND plan_type IS NOT NULL")
    migrations = materialize(
        OrderedGroups(history, [CUSTOMER_KEY], [SUBSCRIPTIONS.key])
        .with_previous(history, plan_columns)
        .filter("plan_type != previous.plan_type")
        .selectExpr(
            CUSTOMER_KEY,
            SUBSCRIPTIONS.key,
            "previous.plan_type AS from_plan",
            "plan_type AS to_plan",
            "monthly_charges - previous.monthly_charges AS change",
        )
    )
    churn_labels = get_latest_rows(store, FEATURES, ["churn"])
    return (
        lookup_join(migrations, churn_labels, [CUSTOMER_KEY], "left", SUBSCRIPTIONS.key)
        .groupBy("from_plan", "to_plan", CUSTOMER_KEY, "churn")
        .agg(
            F.count("*").alias("moves"),
            F.sum("change").alias("change"),
            F.count("change").alias("priced"),
        )
        .groupBy("from_plan", "to_plan")
        .agg(
            F.sum("moves").alias("moves"),
            *churn_count_aggs(),
            F.expr(
                "try_divide(double(sum(change)), sum(priced)) AS mean_charge_change"
            ),
        )
    )


def retention_call_list(spark: SparkSession, data: Data) -> DataFrame:
    """Return the highest-paying active customers with low satisfaction in each location."""
    report_columns = ["plan_type", "monthly_charges", "customer_feedback_score"]
    rank_sql = f"row_number() OVER (PARTITION BY location ORDER BY monthly_charges DESC, {CUSTOMER_KEY})"
    return (
        get_labelled_customers(open_store(spark, data), ["location", *report_columns])
        .filter(f"NOT churn AND customer_feedback_score <= {LOW_SATISFACTION_SCORE}")
        .filter("monthly_charges IS NOT NULL")
        .selectExpr(
            "location", f"{rank_sql} AS position", CUSTOMER_KEY, *report_columns
        )
        # Spark applies this limit in each task before the shuffle, so large locations don't cause skew.
        .filter(f"position <= {CALLS_PER_LOCATION}")
    )


def network_quality_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank locations by median network quality score, worst first, and report their churn rate.

    A score has fewer than 2,000 possible values, so exact medians come from a small histogram.
    """
    columns = ["location", "network_quality_score", "churn"]
    histogram = (
        current_values(open_store(spark, data), columns)
        .filter("location IS NOT NULL AND network_quality_score IS NOT NULL")
        .groupBy("location", F.col("network_quality_score").alias("score"))
        .agg(*churn_count_aggs(), F.count("churn").alias("labelled"))
        .selectExpr(
            "*",
            "sum(customers) OVER (PARTITION BY location ORDER BY score) AS up_to",
            "sum(customers) OVER (PARTITION BY location) AS size",
        )
    )
    location_stats = materialize(
        histogram.groupBy("location").agg(
            F.expr("sum(customers) AS customers"),
            F.expr("double(sum(score * customers)) / sum(customers) AS mean_score"),
            F.expr(
                """double(min(score) FILTER (WHERE 2 * up_to >= size)
                          + min(score) FILTER (WHERE 2 * up_to > size)) / 2 AS median_score"""
            ),
            F.expr("try_divide(sum(churned), sum(labelled)) AS churn_rate"),
        )
    )
    # A median has fewer than 4,000 possible values.
    median_counts = materialize(location_stats.groupBy("median_score").count())
    ranks = (
        OrderedGroups(median_counts, [], ["median_score"])
        .preceding(median_counts, worse=total(F.col("count")))
        .selectExpr("median_score", "worse + 1 AS worst_rank")
    )
    return location_stats.join(F.broadcast(ranks), "median_score").select(
        "location",
        "customers",
        "mean_score",
        "median_score",
        "worst_rank",
        "churn_rate",
    )
