"""Cox proportional hazards regression with Breslow's method for ties.

The partial likelihood and its derivatives require sums over the risk set at each event time: of the
hazard, of hazard times each feature, and of hazard times each pairwise product of features. These
*moments* are aggregated by time in a single pass, then cumulatively summed in descending time
order, so the input rows are never sorted or self-joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.ml.features import weighted_sum
from churnline.ml.newton import STRICT_TOLERANCE, minimise
from churnline.operators.sequences import OrderedGroups, total
from churnline.workspace import materialize


def fit_cox(
    df: DataFrame, features: Sequence[str], time: str, event: str, penalty: float
) -> np.ndarray:
    """Minimise the mean negative log partial likelihood plus `penalty` times the squared L2 norm.

    `features` are SQL expressions. Each subject is at risk up to and including its `time`.
    """
    likelihood = _PartialLikelihood(df, features, time, event)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = likelihood.loss_per_row(weights)
        return (
            loss + penalty * weights @ weights,
            gradient + 2 * penalty * weights,
            hessian + 2 * penalty * np.eye(len(weights)),
        )

    return minimise(objective, np.zeros(len(features)), STRICT_TOLERANCE)


class _PartialLikelihood:
    def __init__(self, df: DataFrame, features: Sequence[str], time: str, event: str):
        self._names = [f"x{i}" for i in range(len(features))]
        self._pairs = list(combinations_with_replacement(range(len(features)), 2))
        # Maps each moment's name to the SQL factor that multiplies the hazard.
        self._moments = {
            "s": "1",
            **{f"s_{i}": name for i, name in enumerate(self._names)},
            **{f"s_{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs},
        }
        self._rows = df.selectExpr(
            f"-{time} AS latest_first",
            f"int({event}) AS event",
            *(f"{sql} AS {name}" for sql, name in zip(features, self._names)),
        )
        self._count, *self._inputs_at_events = self._rows.selectExpr(
            "count(*)", *(f"sum(event * {name})" for name in self._names)
        ).first()
        unweighted = materialize(self._moments_by_time(np.zeros(len(features))))
        self._backwards = OrderedGroups(unweighted, ["moment"], ["latest_first"])

    def loss_per_row(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and its Hessian."""
        means = [f"s_{i} / s" for i in range(len(weights))]
        covariances = [
            f"s_{i}_{j} / s - ({means[i]}) * ({means[j]})" for i, j in self._pairs
        ]

        def sum_over_events(terms: list[str]) -> str:
            return f"array({', '.join(f'sum(events * ({term}))' for term in terms)})"

        sum_exprs = map(sum_over_events, [["ln(s)"], means, covariances])
        totals = self._risk_sets(weights).selectExpr(*sum_exprs)
        (log_hazards,), expected, covariance_sums = map(np.array, totals.first())
        observed = np.array(self._inputs_at_events)
        hessian = np.zeros((len(weights), len(weights)))
        for (i, j), covariance_sum in zip(self._pairs, covariance_sums):
            hessian[i, j] = hessian[j, i] = covariance_sum
        return (
            (log_hazards - observed @ weights) / self._count,
            (expected - observed) / self._count,
            hessian / self._count,
        )

    def _risk_sets(self, weights: np.ndarray) -> DataFrame:
        """Return one row per event time, with its `events` count and risk set moments."""
        columns = [
            F.expr(f"sum(if(moment = {position}, later + value, 0)) AS {name}")
            for position, name in enumerate(self._moments)
        ]
        return (
            self._backwards.preceding(
                self._moments_by_time(weights), later=total(F.col("value"))
            )
            .filter("events > 0")
            .groupBy("latest_first", "events")
            .agg(*columns)
        )

    def _moments_by_time(self, weights: np.ndarray) -> DataFrame:
        """Return one row per time and moment, with `value` summed over only that time's rows."""
        # Clip the exponent so the hazard stays finite and positive when a trial step overshoots.
        hazard = (
            f"exp(least(greatest({weighted_sum(weights, self._names)}, -600D), 600D))"
        )
        sums = ", ".join(f"sum(hazard * {factor})" for factor in self._moments.values())
        return (
            self._rows.selectExpr("*", f"{hazard} AS hazard")
            .groupBy("latest_first")
            .agg(F.expr("sum(event) AS events"), F.expr(f"array({sums}) AS sums"))
            .selectExpr(
                "latest_first", "events", "posexplode_outer(sums) AS (moment, value)"
            )
        )
