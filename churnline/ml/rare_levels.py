"""Estimate effects for category levels that are too numerous and too rare to fit jointly.

Each level's observed rate is compared with the rate a fitted model predicts for its customers. The
effect is the log odds ratio of the two, shrunk towards zero as statistical significance decreases.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.ml.features import ATTRIBUTES, number
from churnline.ml.logistic import LogisticModel
from churnline.model.tables import CUSTOMER_FIELDS

CATEGORIES = tuple(
    name for name in ATTRIBUTES if CUSTOMER_FIELDS[name].type == "string"
)

# Levels are hashed into this many buckets per attribute to bound the model size.
HASH_BUCKETS = 2**16
# Pseudo-count used to smooth each level's observed rate towards its expected rate.
PRIOR_CUSTOMERS = 10
# The effect is shrunk to zero when the residual is within this many standard deviations.
Z_SCORE_THRESHOLD = 3.0


def with_rare_levels(
    model: LogisticModel, customers: DataFrame, label: str
) -> LogisticModel:
    """Return `model` with an added effect for each level with a significant residual on `label`."""
    buckets = F.array(*(F.expr(_slot(name)) for name in CATEGORIES))
    scored = customers.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("outcome"),
        model.probability().alias("risk"),
        buckets.alias("slots"),
    )
    bucket_stats = (
        scored.select(
            "outcome", "risk", F.posexplode("slots").alias("attribute", "slot")
        )
        .groupBy("attribute", "slot")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("avg(risk) AS expected"),
            F.expr("sum(outcome - risk) AS excess"),
            F.expr("sum(risk * (1 - risk)) AS variance"),
        )
    )
    residual = F.col("excess")
    expected_rate = F.col("expected")
    smoothed_rate = expected_rate + residual / (F.col("customers") + PRIOR_CUSTOMERS)
    squared_threshold = Z_SCORE_THRESHOLD**2 * F.col("variance")
    effect = (_logit(smoothed_rate) - _logit(expected_rate)) * (
        1 - squared_threshold / residual**2
    )
    significant_effects = bucket_stats.filter(residual**2 > squared_threshold).select(
        "attribute", "slot", effect
    )

    entries_by_attribute = defaultdict(list)
    for attribute_index, bucket, weight in sorted(significant_effects.collect()):
        entries_by_attribute[CATEGORIES[attribute_index]].append(
            f"{bucket}, {number(weight)}"
        )
    effects = dict(model.effects)
    for name, entries in entries_by_attribute.items():
        rare_effect_sql = f"nvl(map({', '.join(entries)})[{_slot(name)}], 0D)"
        effects[name] = f"({effects.get(name, '0D')} + {rare_effect_sql})"
    return LogisticModel(model.intercept, effects)


def _slot(column: str) -> str:
    return f"pmod(hash(lower(trim({column}))), {HASH_BUCKETS})"


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
