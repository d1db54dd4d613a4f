"""Logistic regression, trained in a few passes and scored as a native column expression."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnline.ml import features as feature_code
from churnline.ml.features import Feature, design_matrix, number
from churnline.ml.newton import SCORING_TOLERANCE, minimise

# Pickle the features module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(feature_code)

# The default L2 penalties are equivalent to normal priors with these standard deviations.
WEIGHT_PRIOR = 0.5
INTERCEPT_PRIOR = 10.0


@dataclass(frozen=True)
class LogisticModel:
    """A model whose log odds are the intercept plus one SQL expression per attribute."""

    intercept: float
    effects: dict[str, str]

    @classmethod
    def of(cls, features: Sequence[Feature], weights: np.ndarray) -> LogisticModel:
        """Build a model from one weight per column of `design_matrix`."""
        feature_weights = np.split(
            weights, np.cumsum([1, *(feature.size for feature in features)])
        )[1:]
        return cls(
            float(weights[0]),
            {f.attribute: f.effect(w) for f, w in zip(features, feature_weights)},
        )

    def log_odds(self) -> Column:
        return F.expr(" + ".join([number(self.intercept), *self.effects.values()]))

    def probability(self) -> Column:
        return sigmoid(self.log_odds())

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LogisticModel:
        return cls(**json.loads(text))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def build_examples(
    df: DataFrame,
    features: Sequence[Feature],
    label: str,
    sample_weight: str = "1",
    fold: str = "-1",
) -> DataFrame:
    """Select the label, sample weight, fold and feature values of labelled rows as doubles."""
    expressions = [label, sample_weight, fold, *(feature.value for feature in features)]
    labelled = df.filter(f"{label} IS NOT NULL")
    return labelled.selectExpr(
        *(f"double({sql}) AS c{i}" for i, sql in enumerate(expressions))
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Feature], label: str
) -> LogisticModel:
    """Fit a logistic regression on a boolean label column with the default L2 penalties."""
    (weights,) = fit_weights(
        build_examples(df, features, label), partial(design_matrix, features)
    )
    return LogisticModel.of(features, weights)


def fit_weights(
    examples: DataFrame,
    design_fn: Callable[[np.ndarray], np.ndarray],
    num_folds: int = 1,
    penalties: Sequence[float] | None = None,
    last_step: float = SCORING_TOLERANCE,
) -> np.ndarray:
    """Minimise the total log loss with a separate L2 penalty for each weight.

    Row k of the result is fitted with fold k held out. All folds share the same passes over the data.
    """
    num_weights = design_fn(np.zeros((1, len(examples.columns) - 3))).shape[1]
    prior_stddevs = np.array([INTERCEPT_PRIOR] + [WEIGHT_PRIOR] * (num_weights - 1))
    l2_penalties = (
        1 / (2 * prior_stddevs**2) if penalties is None else np.array(penalties)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = _sum_derivatives(examples, design_fn, weights)
        return (
            loss + np.sum(l2_penalties * weights**2),
            gradient + 2 * l2_penalties * weights,
            hessian + 2 * np.diag(l2_penalties),
        )

    return minimise(objective, np.zeros((num_folds, num_weights)), last_step)


def _sum_derivatives(
    examples: DataFrame,
    design_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in one pass by aggregating per-partition sums."""
    num_folds, num_weights = weights.shape
    shape = (num_folds, 1 + num_weights + num_weights * (num_weights + 1) // 2)

    def sum_partition(batches):
        sums = np.zeros(shape)
        upper_indices = np.triu_indices(num_weights)
        for batch in batches:
            columns = np.column_stack(batch.columns)
            (label, sample_weight, fold), inputs = columns[:, :3].T, design_fn(
                columns[:, 3:]
            )
            for k, log_odds in enumerate(weights @ inputs.T):
                train_weight = sample_weight * (fold != k)
                prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
                scaled = inputs * np.sqrt(train_weight * prob * (1 - prob))[:, None]
                loss = train_weight @ (np.logaddexp(0, log_odds) - label * log_odds)
                gradient = (train_weight * (prob - label)) @ inputs
                sums[k] += np.concatenate(
                    [[loss], gradient, (scaled.T @ scaled)[upper_indices]]
                )
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "entry bigint, value double")
    flat_indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    rows, columns = np.triu_indices(num_weights)
    hessian = np.zeros((num_folds, num_weights, num_weights))
    hessian[:, rows, columns] = hessian[:, columns, rows] = totals[:, 1 + num_weights :]
    return totals[:, 0].sum(), totals[:, 1 : 1 + num_weights], hessian
