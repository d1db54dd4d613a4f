"""Churn odds ratios and hazard ratios per standard deviation of each numeric feature."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnline.ml.cox import fit_cox
from churnline.ml.features import LinearFeature, design_matrix, number, standardized
from churnline.ml.logistic import build_examples, fit_weights
from churnline.ml.newton import STRICT_TOLERANCE
from churnline.plans.churn_view import VIEW_NUMERIC_COLUMNS
from churnline.plans.current import get_complete_customers
from churnline.reports.churn_rates import churn_count_aggs
from churnline.storage import Data, open_store
from churnline.workspace import materialize

# L2 penalty: both models add this times the sum of squared weights to the mean loss.
PENALTY = 0.005

HAZARD_INPUTS = (
    "age",
    "monthly_charges",
    "customer_service_calls",
    "customer_feedback_score",
    "payment_failures",
)


def churn_odds_ratios(spark: SparkSession, data: Data) -> DataFrame:
    """Return odds ratios from a logistic churn model on the view's eight standardized numeric columns."""
    customers = materialize(
        get_complete_customers(
            open_store(spark, data), [*VIEW_NUMERIC_COLUMNS, "churn"]
        )
    )
    num_customers, num_churned = customers.agg(*churn_count_aggs()).first()
    weights = {}
    if 0 < num_churned < num_customers:
        features = list(
            map(
                LinearFeature,
                VIEW_NUMERIC_COLUMNS,
                standardized(customers, VIEW_NUMERIC_COLUMNS),
            )
        )
        (coefficients,) = fit_weights(
            build_examples(customers, features, "churn"),
            partial(design_matrix, features),
            penalties=[0] + [PENALTY * num_customers] * len(features),
            last_step=STRICT_TOLERANCE,
        )
        weights = dict(zip(["intercept", *VIEW_NUMERIC_COLUMNS], coefficients))
    return _ratios(spark, weights, "odds_ratio").selectExpr(
        "*", f"{num_customers}L AS customers"
    )


def churn_hazard_ratios(spark: SparkSession, data: Data) -> DataFrame:
    """Return hazard ratios from a Cox model that uses tenure as the time to churn."""
    columns = [*HAZARD_INPUTS, "tenure_months", "churn"]
    customers = get_complete_customers(open_store(spark, data), columns).filter(
        "tenure_months >= 0"
    )
    customers = materialize(customers)
    num_events = customers.filter("churn").count()
    weights = {}
    if num_events:
        covariates = standardized(customers, HAZARD_INPUTS)
        coefficients = fit_cox(customers, covariates, "tenure_months", "churn", PENALTY)
        weights = dict(zip(HAZARD_INPUTS, coefficients))
    return _ratios(spark, weights, "hazard_ratio").selectExpr(
        "*", f"{num_events}L AS events"
    )


def _ratios(
    spark: SparkSession, weights: dict[str, float], output_column: str
) -> DataFrame:
    entries = ", ".join(
        f"'{term}', exp({number(weight)})" for term, weight in weights.items()
    )
    ratios_sql = f"CAST(map({entries}) AS map<string, double>)"
    return spark.sql(f"SELECT explode({ratios_sql}) AS (term, {output_column})")
