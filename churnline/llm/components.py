"""Distributed connected components using randomised graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnline.operators.joins import lookup_join
from churnline.operators.skew import get_target_bucket_rows
from churnline.workspace import write_scratch_table

EDGE_SCHEMA = "a long, b long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for the endpoints `a` and `b` of `input_edges`.

    Each component is labelled with one of its node IDs. In each iteration, every node merges into
    the node with the smallest hash among itself and its neighbours. This shrinks any graph,
    including long chains, by a constant factor on average. Each iteration is materialized, so
    losing an executor only recomputes part of one iteration. Contraction stops once the remaining
    edges fit in a single task.
    """
    edges, mappings = _distinct_edges(input_edges), []
    while edges.count() > get_target_bucket_rows(input_edges.sparkSession):
        ranks = [F.xxhash64(F.lit(len(mappings)), endpoint) for endpoint in "ab"]
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(ranks[0] < ranks[1], F.col("a"))
            .otherwise(F.col("b"))
            .alias("offered"),
            F.least(*ranks).alias("rank"),
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("offered", "rank").alias("component")
        )
        mappings.append(write_scratch_table(mapping, "merged-nodes"))
        partly_relabelled = write_scratch_table(
            _relabel_nodes(edges, "a", mappings[-1], row_id="b"), "half-merged-edges"
        )
        edges = _distinct_edges(
            _relabel_nodes(partly_relabelled, "b", mappings[-1], row_id="a")
        )

    labels = (
        edges.coalesce(1)
        .mapInArrow(_label_remaining_nodes, EDGE_SCHEMA)
        .toDF("node", "component")
    )
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels, row_id="node")
    return labels


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return write_scratch_table(ordered.filter("a != b").distinct(), "edges")


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, row_id: str
) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    joined = lookup_join(df, labels.toDF(column, "label"), [column], "left", row_id)
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def _label_remaining_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, labels = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"a": nodes, "b": labels})
