"""Associations between current customer attributes and churn."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.operators.joins import union_all
from churnline.plans.churn_view import VIEW_CATEGORICAL_COLUMNS, VIEW_NUMERIC_COLUMNS
from churnline.plans.current import current_values, get_labelled_customers
from churnline.reports.churn_rates import churn_count_aggs, churn_rollup_aggs
from churnline.storage import Data, open_store
from churnline.workspace import materialize

ITEM_COLUMNS = (
    "billing_cycle",
    "device_type",
    "discount_applied",
    "family_plan",
    "multiple_lines",
    "payment_method",
    "plan_type",
    "premium_support",
)
MAX_ITEMSET_SIZE = 3
MIN_SUPPORT = Fraction(1, 100)
MIN_LIFT = Fraction(5, 4)


def churn_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute pairwise Pearson correlations over the view's numeric columns and churn.

    Each pair uses only the customers for whom both values are non-null.
    """
    columns = sorted([*VIEW_NUMERIC_COLUMNS, "churn"])
    pairs_sql = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(len(columns)), 2)
    )
    customers_df = current_values(open_store(spark, data), columns).selectExpr(
        f"array({', '.join(f'double({name})' for name in columns)}) AS numbers"
    )
    labels = F.lit(columns)
    return (
        # Add a null placeholder row so that every pair appears even if there are no customers.
        union_all([customers_df, spark.range(1)])
        .selectExpr("numbers", f"inline(array({pairs_sql}))")
        .selectExpr("i", "j", "numbers[i] AS a", "numbers[j] AS b")
        .selectExpr("i", "j", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b")
        .groupBy("i", "j")
        .agg(
            F.expr("count(a) AS customers"),
            F.expr(
                """if(min(a) < max(a) AND min(b) < max(b),
                      covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL) AS correlation"""
            ),
        )
        .select(
            F.get(labels, "i").alias("variable_a"),
            F.get(labels, "j").alias("variable_b"),
            "customers",
            "correlation",
        )
    )


def churn_category_tests(spark: SparkSession, data: Data) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V of each categorical view column against churn."""
    customers_df = get_labelled_customers(
        open_store(spark, data), VIEW_CATEGORICAL_COLUMNS
    )
    contingency_df = materialize(
        _unpivot_attributes(customers_df, VIEW_CATEGORICAL_COLUMNS, ["churn"])
        .groupBy("attribute", "value")
        .agg(*churn_count_aggs())
    )
    # Small enough to broadcast: one row for each of the seven attributes.
    totals_df = contingency_df.groupBy("attribute").agg(
        F.expr("double(sum(customers)) AS everyone"),
        F.expr("double(sum(churned)) AS leavers"),
    )
    # Each chi-square term combines a category's churned and retained cells.
    terms_df = contingency_df.join(F.broadcast(totals_df), "attribute").selectExpr(
        "*",
        """try_divide(pow(churned * everyone - customers * leavers, 2),
                      customers * leavers * (everyone - leavers)) AS term""",
    )
    attributes_df = spark.range(1).select(
        F.explode(F.lit(list(VIEW_CATEGORICAL_COLUMNS))).alias("attribute")
    )
    return (
        union_all([terms_df, attributes_df])
        .groupBy("attribute")
        .agg(
            F.expr("nvl(sum(customers), 0) AS customers"),
            F.expr("count(value) AS categories"),
            F.expr("if(count(value) > 1, sum(term), NULL) AS chi_square"),
        )
        .selectExpr("*", "sqrt(try_divide(chi_square, customers)) AS cramers_v")
    )


def churn_risk_combinations(spark: SparkSession, data: Data) -> DataFrame:
    """Find frequent itemsets of up to three attribute values with churn lift >= `MIN_LIFT`."""
    profiles_df = materialize(
        get_labelled_customers(open_store(spark, data), ITEM_COLUMNS)
        .groupBy(*ITEM_COLUMNS)
        .agg(*churn_count_aggs())
    )
    total_customers, total_churned = profiles_df.agg(*churn_rollup_aggs()).first()
    support_condition = f"customers * {MIN_SUPPORT.denominator} >= {total_customers * MIN_SUPPORT.numerator}"
    lift_condition = (
        f"churned * {total_customers * MIN_LIFT.denominator}BD >= "
        f"customers * {total_churned * MIN_LIFT.numerator}BD"
    )

    # Apriori pruning: an itemset can be frequent only if all its items are. At most 100 values
    # per attribute can qualify, which bounds the collect.
    items_df = _unpivot_attributes(profiles_df, ITEM_COLUMNS, ["customers", "churned"])
    frequent_items = (
        items_df.groupBy("attribute", "value")
        .agg(*churn_rollup_aggs())
        .filter(support_condition)
        .collect()
    )
    labels = {}
    for name in ITEM_COLUMNS:
        value = F.col(name).cast("string")
        is_frequent = value.isin(
            [row.value for row in frequent_items if row.attribute == name]
        )
        labels[name] = F.when(is_frequent, F.concat(F.lit(f"{name}="), value))

    itemsets_sql = ", ".join(
        f"array({', '.join(map(str, indices))})"
        for size in range(1, MAX_ITEMSET_SIZE + 1)
        for indices in combinations(range(len(ITEM_COLUMNS)), size)
    )
    return (
        profiles_df.groupBy(F.array(*labels.values()).alias("labels"))
        .agg(*churn_rollup_aggs())
        .selectExpr("*", f"explode(array({itemsets_sql})) AS positions")
        .selectExpr(
            "transform(positions, i -> labels[i]) AS chosen", "customers", "churned"
        )
        .filter("forall(chosen, label -> label IS NOT NULL)")
        .groupBy("chosen")
        .agg(*churn_rollup_aggs())
        .filter(f"{support_condition} AND churned > 0 AND {lift_condition}")
        .selectExpr(
            "array_join(chosen, ' & ') AS traits",
            "size(chosen) AS size",
            "customers",
            "churned",
            f"try_divide(churned / customers * {total_customers}, {total_churned}) AS lift",
        )
    )


def _unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_columns: list[str]
) -> DataFrame:
    """Unpivot `attributes` into rows of `id_columns`, `attribute` and a non-null string `value`."""
    cast_df = df.selectExpr(
        *id_columns, *(f"string({name}) AS {name}" for name in attributes)
    )
    return cast_df.unpivot(id_columns, list(attributes), "attribute", "value").filter(
        "value IS NOT NULL"
    )
