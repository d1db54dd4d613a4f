"""Estimate expected monthly charges from a customer's plan, usage and add-ons."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.ml.features import weighted_sum
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.joins import lookup_join
from churnline.plans.current import get_complete_customers
from churnline.storage import Data, open_store
from churnline.workspace import materialize

PRICE_INPUTS = ("data_usage_gb", "roaming_usage", "multiple_lines", "premium_support")


def expected_monthly_charges(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's actual and predicted charges to help detect billing anomalies.

    The least-squares model has one intercept per plan and four shared slopes. The slopes are
    estimated from within-plan variation, so the linear system has four unknowns regardless of the
    number of plans.
    """
    variables = [*PRICE_INPUTS, "monthly_charges"]
    customers = materialize(
        get_complete_customers(open_store(spark, data), ["plan_type", *variables])
    )
    values = [f"double({name})" for name in variables]
    mean_columns = [f"mean_{name}" for name in variables]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))

    def build_scatter_sql(a: str, b: str) -> str:
        # Force exactly 0 for constant columns, where summing would leave floating-point error.
        return (
            f"if(min({a}) < max({a}) AND min({b}) < max({b}), regr_sxy({a}, {b}), 0D)"
        )

    plan_stats = materialize(
        customers.groupBy("plan_type").agg(
            *(
                F.expr(f"avg({value}) AS {mean}")
                for value, mean in zip(values, mean_columns)
            ),
            *(
                F.expr(f"{build_scatter_sql(values[i], values[j])} AS s{i}{j}")
                for i, j in pairs
            ),
        )
    )
    within_plan_scatter = np.zeros((len(variables), len(variables)))
    sums = plan_stats.selectExpr(*(f"nvl(sum(s{i}{j}), 0D)" for i, j in pairs)).first()
    for (i, j), value in zip(pairs, sums):
        within_plan_scatter[i, j] = within_plan_scatter[j, i] = value

    deviations = [
        f"({value} - {mean})" for value, mean in zip(values[:-1], mean_columns)
    ]
    prediction_sql = f"{mean_columns[-1]} + {weighted_sum(_fit_slopes(within_plan_scatter), deviations)}"
    return lookup_join(
        customers, plan_stats, ["plan_type"], "inner", CUSTOMER_KEY
    ).selectExpr(
        CUSTOMER_KEY,
        "plan_type",
        "monthly_charges",
        f"{prediction_sql} AS expected_charges",
    )


def _fit_slopes(scatter: np.ndarray) -> np.ndarray:
    """Regress the last variable on the others. Handles constant and collinear inputs."""
    scale = np.sqrt(np.diag(scatter)[:-1])
    scale[scale == 0] = 1
    correlations = scatter[:-1, :-1] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(correlations, scatter[:-1, -1] / scale, rcond=1e-12)[0] / scale
    )
