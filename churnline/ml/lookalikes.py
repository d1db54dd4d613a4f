"""An exact nearest-neighbour join between active and churned customers.

The feature space is partitioned into cells with equal numbers of churned customers. Each active
customer is first matched within their own cell, then replicated only to cells that could contain
a closer match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.ml import kdtree
from churnline.ml.features import standardized, weighted_sum
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.keys import first_per_key
from churnline.operators.skew import salt_skewed_keys, sample_buckets
from churnline.plans.current import get_complete_customers
from churnline.storage import Data, open_store
from churnline.workspace import materialize

# Pickle the kdtree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

SIMILARITY_COLUMNS = (
    "tenure_months",
    "monthly_charges",
    "total_call_minutes",
    "data_usage_gb",
)

_AXES = [f"x{i}" for i in range(len(SIMILARITY_COLUMNS))]
_QUERY_POINT_SCHEMA = ", ".join(
    [f"{CUSTOMER_KEY} bigint", *(f"{axis} double" for axis in _AXES)]
)


def nearest_churned_customer(spark: SparkSession, data: Data) -> DataFrame:
    """Match each active customer to the most similar churned customer by tenure, price and usage.

    Uses Euclidean distance on standardized features.
    """
    customers = materialize(
        get_complete_customers(open_store(spark, data), [*SIMILARITY_COLUMNS, "churn"])
    )
    z_scores = standardized(customers, SIMILARITY_COLUMNS)
    # A rotation preserves distances and lets a split separate customers with tied values.
    # Keep it small so the cells' bounding boxes stay tight around the data.
    perturbation = np.random.default_rng(0).normal(
        scale=1e-3, size=(len(_AXES), len(_AXES))
    )
    rotation, _ = np.linalg.qr(np.eye(len(_AXES)) + perturbation)
    points = customers.selectExpr(
        CUSTOMER_KEY,
        "churn",
        *(f"{weighted_sum(row, z_scores)} AS {x}" for row, x in zip(rotation, _AXES)),
    )
    queries = points.filter("NOT churn").drop("churn")
    targets = (
        points.filter("churn")
        .groupBy(*_AXES)
        .agg(F.min(CUSTOMER_KEY).alias("match_id"))
    )
    return nearest_join(queries, materialize(targets))


def nearest_join(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `customer_id`, `match_id` and `distance` for each query's nearest target.

    `targets` must contain distinct points.
    """
    if targets.isEmpty():
        return queries.filter("false").selectExpr(
            CUSTOMER_KEY, "0L AS match_id", "0D AS distance"
        )
    sample = sample_buckets(
        targets, targets.sparkSession.sparkContext.defaultParallelism
    )
    sampled_targets, leaf_size = (
        (sample.rows, sample.per_piece) if sample else (targets, 1)
    )
    tree = kdtree.KdTree(kdtree.as_points(sampled_targets.toArrow(), _AXES), leaf_size)

    @F.arrow_udf("bigint")
    def assign_cell(*columns: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(np.column_stack(columns)))

    def replicate_to_nearby_cells(batches):
        for batch in batches:
            points = kdtree.as_points(batch, _AXES)
            radii = batch["distance"].to_numpy()
            rows, cell_ids = tree.other_leaves_within(points, radii)
            yield batch.select([CUSTOMER_KEY, *_AXES]).take(rows).append_column(
                "cell", pa.array(cell_ids)
            )

    targets = materialize(targets.withColumn("cell", assign_cell(*_AXES)))
    tree.set_boxes(*_bounding_boxes(targets, len(tree.members)))
    local_matches = materialize(
        _match_in_cells(queries.withColumn("cell", assign_cell(*_AXES)), targets)
    )
    replicated_queries = local_matches.mapInArrow(
        replicate_to_nearby_cells, f"{_QUERY_POINT_SCHEMA}, cell bigint"
    )
    matches = local_matches.union(_match_in_cells(replicated_queries, targets)).drop(
        *_AXES
    )
    return first_per_key(matches, [CUSTOMER_KEY], ["distance", "match_id"])


def _match_in_cells(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each query's nearest target within its `cell`, salting skewed cells across tasks."""

    def match_cell(left: pa.Table, right: pa.Table) -> pa.Table:
        nearest_indices = np.zeros(0, dtype=int)
        distances = np.zeros(0)
        if left.num_rows:
            target_points, query_points = (
                kdtree.as_points(table, _AXES) for table in (right, left)
            )
            nearest_indices, distances = kdtree.find_nearest(
                target_points, query_points
            )
        query_columns = {name: left[name] for name in (CUSTOMER_KEY, *_AXES)}
        return pa.table(
            {
                **query_columns,
                "match_id": right["match_id"].take(nearest_indices),
                "distance": distances,
            }
        )

    queries, targets, keys = salt_skewed_keys(
        materialize(queries), targets, ["cell"], CUSTOMER_KEY
    )
    cogrouped = queries.groupBy(*keys).cogroup(targets.groupBy(*keys))
    return cogrouped.applyInArrow(
        match_cell, f"{_QUERY_POINT_SCHEMA}, match_id bigint, distance double"
    )


def _bounding_boxes(
    targets: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of the bounding box of each cell's targets."""
    low, high = np.zeros((2, num_cells, len(_AXES)))
    bounds = targets.groupBy("cell").agg(
        F.array(*map(F.min, _AXES)), F.array(*map(F.max, _AXES))
    )
    for cell, cell_min, cell_max in bounds.collect():
        low[cell], high[cell] = cell_min, cell_max
    return low, high
