"""Segment customers by call, data, SMS and roaming usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.ml.features import number, standardized
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.sequences import OrderedGroups
from churnline.plans.current import current_values
from churnline.storage import Data, open_store
from churnline.workspace import materialize

USAGE_FEATURES = (
    "total_call_minutes",
    "data_usage_gb",
    "num_sms_sent",
    "roaming_usage",
)
NUM_SEGMENTS = 5

# K-means has converged when at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 500

# Squared distances up to this value are floating-point error from averaging identical points.
_DISTANCE_EPSILON = 1e-20

_FEATURE_COLUMNS = [f"x{i}" for i in range(len(USAGE_FEATURES))]

Centroids = list[Sequence[float]]


def usage_segments(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's segment and distance to its mean, using k-means on standardized log usage.

    Centroids are initialized from data usage quintiles. Unlike MLlib's random initialization, this
    gives the same segments on any Spark cluster, and they are never worse than the quintile split.
    """
    usage = current_values(open_store(spark, data), USAGE_FEATURES)
    usage = materialize(
        usage.filter(" AND ".join(f"{name} >= 0" for name in USAGE_FEATURES))
    )
    z_scores = standardized(usage, [f"log1p({name})" for name in USAGE_FEATURES])
    points = usage.selectExpr(
        CUSTOMER_KEY,
        "data_usage_gb",
        *(f"{sql} AS {column}" for sql, column in zip(z_scores, _FEATURE_COLUMNS)),
    )
    num_points = points.count()
    origin = [[0.0] * len(_FEATURE_COLUMNS)]
    centroids, means = (
        _run_kmeans(points, _init_centroids(points, num_points))
        if num_points
        else (origin, origin)
    )
    return _assign_clusters(points, centroids, "segment").selectExpr(
        CUSTOMER_KEY,
        "segment",
        f"sqrt(element_at({_squared_distances_sql(means)}, segment)) AS distance",
    )


def _init_centroids(points: DataFrame, num_points: int) -> Centroids:
    """Return the means of equal-sized data usage buckets; any remainder goes to the first buckets."""
    bucket_size, remainder = divmod(num_points, NUM_SEGMENTS)
    bucket_sql = f"greatest(rank DIV {bucket_size + 1}, (rank - {remainder}) DIV {max(bucket_size, 1)})"
    ranked = OrderedGroups(points, [], ["data_usage_gb", CUSTOMER_KEY]).with_rank(
        points, "rank"
    )
    return [
        mean
        for _, *mean in sorted(
            ranked.groupBy(F.expr(bucket_sql)).avg(*_FEATURE_COLUMNS).collect()
        )
    ]


def _run_kmeans(points: DataFrame, centroids: Centroids) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the centroids used for assignment and the resulting cluster means."""
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        prev_assignments = _assign_clusters(
            points, prev_centroids or centroids, "before"
        ).drop("squared")
        segments = sorted(
            _assign_clusters(prev_assignments, centroids, "segment")
            .groupBy("segment")
            .agg(
                F.expr("count(*) AS customers"),
                F.expr("count_if(segment != before) AS moved"),
                F.expr(
                    f"array({', '.join(f'avg({column})' for column in _FEATURE_COLUMNS)}) AS mean"
                ),
                F.expr("max(squared) AS reach"),
            )
            .collect()
        )
        means = [segment.mean for segment in segments]
        reassigned_fraction = sum(s.moved for s in segments) / sum(
            s.customers for s in segments
        )
        if (
            len(means) < NUM_SEGMENTS
            and max(segment.reach for segment in segments) > _DISTANCE_EPSILON
        ):
            prev_centroids = None
            centroids = [*means, _find_farthest_point(points, means)]
        elif prev_centroids and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return prev_centroids, centroids
        else:
            prev_centroids = centroids if len(means) == len(centroids) else None
            centroids = means
    raise ArithmeticError(f"The segments did not settle in {MAX_ITERATIONS} steps")


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> Sequence[float]:
    """Return the point farthest from its assigned centroid, used to reseed an empty cluster."""
    assignments = _assign_clusters(points, centroids, "segment")
    return list(
        assignments.select(F.max(F.struct("squared", *_FEATURE_COLUMNS))).first()[0][1:]
    )


def _assign_clusters(
    points: DataFrame, centroids: Centroids, output_column: str
) -> DataFrame:
    """Add the 1-based index of the nearest centroid and the `squared` distance to it."""
    return points.selectExpr(
        "*", f"{_squared_distances_sql(centroids)} AS _all"
    ).selectExpr(
        "* EXCEPT (_all)",
        f"int(array_position(_all, array_min(_all))) AS {output_column}",
        "array_min(_all) AS squared",
    )


def _squared_distances_sql(centroids: Centroids) -> str:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({column} - {number(value)}, 2)"
            for column, value in zip(_FEATURE_COLUMNS, centroid)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"
