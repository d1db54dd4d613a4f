"""Churn risk scoring, model evaluation and per-customer explanations."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.ml.features import ATTRIBUTES, design_matrix, learn_features, number
from churnline.ml.logistic import (
    LogisticModel,
    build_examples,
    fit_logistic,
    fit_weights,
    sigmoid,
)
from churnline.ml.rare_levels import with_rare_levels
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.joins import union_all
from churnline.operators.sequences import OrderedGroups
from churnline.plans.current import current_values
from churnline.reports.churn_rates import churn_count_aggs
from churnline.storage import Data, TableStore, open_store
from churnline.workspace import materialize, materialize_for_iteration

log = logging.getLogger(__name__)

FOLDS = 5
HIGH_RISK_SHARE = 0.1
REASONS_PER_CUSTOMER = 3

# Bin width for risk scores, so evaluation can use a histogram instead of a global sort.
RISK_STEP = 1e-4


@dataclass(frozen=True)
class Quality:
    """Evaluation metrics: ROC AUC and Brier score (the mean squared error of the predicted risk)."""

    customers: int
    auc: float
    brier: float


def load_customer_attributes(store: TableStore) -> DataFrame:
    """Load each customer's current attributes and churn label, materialized for iterative training."""
    return materialize_for_iteration(
        current_values(store, [*ATTRIBUTES, "churn"]), CUSTOMER_KEY
    )


def learn_churn(customers: DataFrame) -> LogisticModel:
    """Fit the churn model on customers with a non-null churn label."""
    model = fit_logistic(customers, learn_features(customers), "churn")
    return with_rare_levels(model, customers, "churn")


def evaluate_scores(scores: DataFrame) -> Quality | None:
    """Evaluate `risk` against the `churn` label. Return None unless both classes are present."""
    histogram = (
        scores.filter("churn IS NOT NULL")
        .groupBy(F.floor(F.col("risk") / RISK_STEP))
        .agg(*churn_count_aggs(), F.expr("sum(pow(risk - int(churn), 2))"))
        .collect()
    )
    _, counts, positives, squared_errors = (
        np.array(sorted(histogram), dtype=float).reshape(-1, 4).T
    )
    negatives = counts - positives
    if not (positives.any() and negatives.any()):
        return None
    auc = (
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
    return Quality(
        int(counts.sum()), float(auc), float(squared_errors.sum() / counts.sum())
    )


def churn_risk_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score every customer's churn risk. IDs divisible by five are held out for evaluation."""
    customers = load_customer_attributes(open_store(spark, data))
    customers = customers.withColumn("held_out", F.col(CUSTOMER_KEY) % 5 == 0)
    model = learn_churn(customers.filter("NOT held_out"))
    scores = customers.select(
        CUSTOMER_KEY, "churn", "held_out", model.probability().alias("risk")
    )
    log.info(
        "Quality on held-out customers: %s", evaluate_scores(scores.filter("held_out"))
    )
    return scores


def churn_model_lift(spark: SparkSession, data: Data) -> DataFrame:
    """Compute churn counts and lift by decile of cross-validated risk; decile 1 is the riskiest."""
    labelled = load_customer_attributes(open_store(spark, data)).filter(
        "churn IS NOT NULL"
    )
    customers = labelled.withColumn("fold", F.pmod(F.xxhash64(CUSTOMER_KEY), FOLDS))
    features = learn_features(customers)
    examples = build_examples(customers, features, "churn", fold="fold")
    fold_weights = fit_weights(examples, partial(design_matrix, features), FOLDS)

    def score_fold(fold: int) -> DataFrame:
        model = LogisticModel.of(features, fold_weights[fold])
        neg_log_odds = -with_rare_levels(
            model, customers.filter(f"fold != {fold}"), "churn"
        ).log_odds()
        return customers.filter(f"fold = {fold}").select(
            CUSTOMER_KEY, "churn", neg_log_odds.alias("safety")
        )

    scores = materialize(union_all(map(score_fold, range(FOLDS))))
    num_customers, num_churned = scores.agg(*churn_count_aggs()).first()
    return (
        OrderedGroups(scores, [], ["safety", CUSTOMER_KEY])
        .with_rank(scores, "rank")
        .groupBy(F.expr(f"int(1 + 10 * rank DIV {max(num_customers, 1)}) AS decile"))
        .agg(*churn_count_aggs())
        .selectExpr(
            "*",
            f"try_divide(churned / customers * {num_customers}, {num_churned}) AS lift",
        )
    )


def churn_risk_explanations(spark: SparkSession, data: Data) -> DataFrame:
    """Return the top risk factors for the highest-risk decile of customers who have not churned.

    `effect` is the contribution of an attribute's `value` to the log odds, relative to the average
    customer; for this additive model, that is its Shapley value. `risk_if_average` is the risk
    with that contribution removed.
    """
    customers = load_customer_attributes(open_store(spark, data))
    model = learn_churn(customers)
    effect_columns = {name: f"effect_of_{name}" for name in model.effects}
    log_odds = F.col("log_odds")
    scored = materialize(
        customers.selectExpr(
            "*",
            *(
                f"{model.effects[name]} AS {column}"
                for name, column in effect_columns.items()
            ),
        ).selectExpr(
            "*",
            f"{' + '.join([number(model.intercept), *effect_columns.values()])} AS log_odds",
        )
    )
    not_churned = "churn IS NOT TRUE"
    threshold, *mean_effects = scored.selectExpr(
        f"percentile_approx(log_odds, {number(1 - HIGH_RISK_SHARE)}) FILTER (WHERE {not_churned})",
        *(f"nvl(avg({column}), 0D)" for column in effect_columns.values()),
    ).first()
    reasons_sql = ", ".join(
        f"""struct({column} - {number(mean)} AS effect,
                   '{name}' AS attribute, string({name}) AS value)"""
        for (name, column), mean in zip(
            effect_columns.items(), mean_effects, strict=True
        )
    )
    top_reasons_sql = (
        f"slice(sort_array(array({reasons_sql}), false), 1, {REASONS_PER_CUSTOMER})"
    )
    return (
        scored.filter(not_churned)
        .filter(log_odds >= F.lit(threshold))
        .selectExpr(
            CUSTOMER_KEY,
            "log_odds",
            f"posexplode({top_reasons_sql}) AS (position, reason)",
        )
        .filter("reason.effect > 0")
        .select(
            CUSTOMER_KEY,
            sigmoid(log_odds).alias("risk"),
            (F.col("position") + 1).alias("position"),
            "reason.attribute",
            "reason.value",
            "reason.effect",
            sigmoid(log_odds - F.col("reason.effect")).alias("risk_if_average"),
        )
    )
