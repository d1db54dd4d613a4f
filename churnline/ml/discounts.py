"""Estimate the effect of a discount on each customer's churn probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from churnline.ml.features import (
    ATTRIBUTES,
    Feature,
    LinearFeature,
    design_matrix,
    learn_features,
    number,
)
from churnline.ml.logistic import (
    LogisticModel,
    build_examples,
    fit_logistic,
    fit_weights,
)
from churnline.ml.risk import load_customer_attributes
from churnline.model.record import CUSTOMER_KEY
from churnline.storage import Data, open_store
from churnline.workspace import materialize

DISCOUNT = "discount_applied"

# Scaling down the interaction terms regularizes them more strongly, so the treatment effect varies
# between customers only where the data supports it.
INTERACTION_SCALE = 0.2


def discount_retention_effect(
    spark: SparkSession, data: Data, discount_rate: float = 0.1
) -> DataFrame:
    """Estimate each customer's churn risk with and without a discount, and flag profitable offers.

    Discounts were not randomly assigned, so a first model estimates each customer's `propensity` to
    receive one. The churn model is then fitted with overlap weights (Li, Morgan and Zaslavsky,
    2018), which balance the treatment and control groups. Unobserved confounders can still bias
    the estimate.

    `expected_gain` is the change in expected monthly revenue if the bill is reduced by
    `discount_rate`. `offer` flags customers with a positive gain who have not churned and do not
    already have a discount.
    """
    customers = load_customer_attributes(open_store(spark, data))
    features = learn_features(
        customers, [name for name in ATTRIBUTES if name != DISCOUNT]
    )
    propensity = fit_logistic(customers, features, DISCOUNT).probability()
    customers = materialize(customers.withColumn("propensity", propensity))
    control_model, treatment_model = _fit_both_arms(
        customers.filter(f"{DISCOUNT} IS NOT NULL"), features
    )

    gain_rate_sql = (
        f"(1 - risk_with) * {number(1 - discount_rate)} - (1 - risk_without)"
    )
    risk_columns = {
        "risk_without": control_model.probability(),
        "risk_with": treatment_model.probability(),
    }
    return (
        customers.withColumns(risk_columns)
        .selectExpr(
            "*",
            f"if(monthly_charges > 0, monthly_charges * ({gain_rate_sql}), NULL) AS gain",
        )
        .selectExpr(
            CUSTOMER_KEY,
            DISCOUNT,
            "propensity",
            *risk_columns,
            "risk_without - risk_with AS risk_reduction",
            "gain AS expected_gain",
            f"(gain > 0) IS TRUE AND (churn OR {DISCOUNT}) IS NOT TRUE AS offer",
        )
    )


def _fit_both_arms(
    customers: DataFrame, features: list[Feature]
) -> list[LogisticModel]:
    """Fit one model with discount interactions and split it into control and treatment models."""
    # The first interaction is with the intercept. It is the discount's main effect and is not scaled.
    scales = np.array(
        [1.0] + [INTERACTION_SCALE] * sum(feature.size for feature in features)
    )

    def build_design_matrix(values: np.ndarray) -> np.ndarray:
        inputs = design_matrix(features, values[:, :-1])
        arm = values[:, -1:]
        return np.hstack([inputs, inputs * arm * scales])

    all_features = [*features, LinearFeature(DISCOUNT, f"if({DISCOUNT}, 0.5D, -0.5D)")]
    overlap_sql = f"if({DISCOUNT}, 1 - propensity, propensity)"
    # Normalize to a mean weight of 1 so the regularization strength matches an unweighted fit.
    (mean_weight,) = customers.selectExpr(f"nvl(avg({overlap_sql}), 1D)").first()
    weight_sql = f"{overlap_sql} / {number(mean_weight)}"
    coefficients = fit_weights(
        build_examples(customers, all_features, "churn", weight_sql),
        build_design_matrix,
    )
    main_effects, interactions = coefficients.reshape(2, -1)
    return [
        LogisticModel.of(features, main_effects + arm * scales * interactions)
        for arm in (-0.5, 0.5)
    ]
