"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import columns_to_numpy
from partsflow.operators.joins import null_safe_join
from partsflow.sources.scratch import Scratch


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the minimum node id in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def resolve_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the minimum node id in its component, given edges from ``node`` to a smaller ``lowest``.

    The minimum node of a component has no output row. Each iteration contracts the edges within every
    partition, then redirects each edge to its target's minimum neighbour. This is the alternating
    large-star/small-star algorithm of Kiveris et al. (2014) with a stronger small-star step, so the number
    of iterations is polylogarithmic and a component's members never have to be collected in one place.
    """
    while True:
        edges = scratch.store(
            edges.repartition("node").mapInArrow(
                _contract_partition, "node long, lowest long"
            )
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("lowest")).toDF("lowest", "lower")
        edges = null_safe_join(edges, parents, ["lowest"], "left").selectExpr(
            "node", "coalesce(lower, lowest) AS lowest"
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack(columns_to_numpy(batch, "node", "lowest")) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[label_local_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "lowest": roots[roots != nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("node", "1 AS up", "0 AS down").union(
        edges.selectExpr("lowest", "0", "1")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(up) + max(down) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )
