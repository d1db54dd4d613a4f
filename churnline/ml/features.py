"""Feature encoding for the models.

Each feature computes one numeric value per row in SQL. For training, `expand` encodes a batch of
these values as `size` columns; for scoring, `effect` builds the SQL for their weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY, LEAF_FIELDS
from churnline.model.tables import CUSTOMER_FIELDS

# All stored customer attributes except IDs, dates and the churn label.
ATTRIBUTES = tuple(
    field for field in LEAF_FIELDS if field not in (CUSTOMER_KEY, "churn")
)

# Quantiles used as knots for numeric features. The effect is constant beyond the outer two.
KNOTS = (0.005, 0.25, 0.75, 0.995)

# Category levels with at least this share of rows are fitted jointly (at most 100 per attribute).
# `rare_levels` handles the rest.
MIN_LEVEL_SHARE = 0.01


@dataclass(frozen=True)
class LinearFeature:
    """A feature whose effect is proportional to its value."""

    attribute: str
    value: str
    size = 1

    def expand(self, values: np.ndarray) -> np.ndarray:
        return values[:, None]

    def effect(self, weights: np.ndarray) -> str:
        return weighted_sum(weights, [self.value])


@dataclass(frozen=True)
class PiecewiseLinearFeature:
    """A linear spline that changes by one weight per knot interval and is constant outside them."""

    attribute: str
    value: str
    knots: Sequence[float]

    @property
    def size(self) -> int:
        return len(self.knots) - 1

    def expand(self, values: np.ndarray) -> np.ndarray:
        return ((values[:, None] - self.knots[:-1]) / np.diff(self.knots)).clip(0, 1)

    def effect(self, weights: np.ndarray) -> str:
        # Express the spline as a weighted sum of distances to its knots to keep generated code small.
        slope_changes = np.diff(weights / np.diff(self.knots), prepend=0, append=0)
        distances = [f"abs({self.value} - {number(knot)})" for knot in self.knots]
        return f"({number(weights.sum() / 2)} + {weighted_sum(slope_changes / 2, distances)})"


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded feature with levels 1 to `size`; the reference level 0 has no effect."""

    attribute: str
    value: str
    size: int

    def expand(self, values: np.ndarray) -> np.ndarray:
        return values[:, None] == np.arange(1, self.size + 1)

    def effect(self, weights: np.ndarray) -> str:
        return f"get(array({', '.join(map(number, [0, *weights]))}), int({self.value}))"


Feature = LinearFeature | PiecewiseLinearFeature | CategoricalFeature


def design_matrix(features: Sequence[Feature], values: np.ndarray) -> np.ndarray:
    """Build the design matrix, intercept first, from one column of `values` per feature."""
    columns = [
        feature.expand(column)
        for feature, column in zip(features, values.T, strict=True)
    ]
    return np.hstack([np.ones((len(values), 1)), *columns])


def learn_features(
    customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> list[Feature]:
    """Fit feature encodings with outputs in [0, 1], without using the churn label.

    Numeric attributes use splines for robustness to outliers, and nulls are imputed with the
    median. Categorical values are trimmed and lowercased.
    """
    dtypes = {name: CUSTOMER_FIELDS[name].type for name in attributes}
    boolean_columns = [name for name in attributes if dtypes[name] == "boolean"]
    string_columns = [name for name in attributes if dtypes[name] == "string"]
    numeric_columns = [
        name
        for name in attributes
        if name not in boolean_columns and name not in string_columns
    ]
    features: list[Feature] = [
        LinearFeature(name, f"if({name}, 1D, 0D)") for name in boolean_columns
    ]

    quantiles = customers.approxQuantile(
        numeric_columns, [0.5, *KNOTS], relativeError=0.001
    )
    for name, column_quantiles in zip(numeric_columns, quantiles, strict=True):
        median, *knots = column_quantiles or [0.0]
        if len(knots := sorted(set(knots))) > 1:
            features.append(
                PiecewiseLinearFeature(
                    name, f"nvl(double({name}), {number(median)})", knots
                )
            )

    frequent_levels = _common_levels(customers, string_columns)
    for name in string_columns:
        if levels := [
            f"string(X'{level}')"
            for attribute, level in frequent_levels
            if attribute == name
        ]:
            index_sql = f"nvl(array_position(array({', '.join(levels)}), lower(trim({name}))), 0)"
            features.append(CategoricalFeature(name, index_sql, len(levels)))
    return features


def _common_levels(
    customers: DataFrame, string_columns: list[str]
) -> list[tuple[str, str]]:
    """Return each attribute's frequent levels, hex-encoded so they need no escaping in SQL."""
    grouped_values = customers.unpivot([], string_columns, "attribute", "text").groupBy(
        "attribute", "text"
    )
    return sorted(
        grouped_values.count()
        .filter("text IS NOT NULL")
        .groupBy("attribute", F.expr("hex(lower(trim(text))) AS level"))
        .agg(F.sum("count").alias("customers"))
        .filter(F.col("customers") >= customers.count() * MIN_LEVEL_SHARE)
        .drop("customers")
        .collect()
    )


def standardized(df: DataFrame, expressions: Sequence[str]) -> list[str]:
    """Build z-score SQL for each expression from its mean and population standard deviation in `df`.

    Constant expressions map to 0.
    """
    stats = df.selectExpr(
        *(
            f"struct(min({sql}) < max({sql}), avg(double({sql})), stddev_pop(double({sql})))"
            for sql in expressions
        )
    ).first()
    return [
        (
            f"((double({sql}) - {number(mean)}) / {number(stddev)})"
            if has_variance
            else "0D"
        )
        for sql, (has_variance, mean, stddev) in zip(expressions, stats, strict=True)
    ]


def number(value: float) -> str:
    """Format `value` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def weighted_sum(weights: Iterable[float], expressions: Iterable[str]) -> str:
    """Build the SQL for the weighted sum of `expressions`."""
    products = [
        f"{number(w)} * {sql}" for w, sql in zip(weights, expressions, strict=True)
    ]
    return f"({' + '.join(products)})"
