"""Resolve chains and find connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor
only requires recomputing one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.digests import set_digest
from partsflow.operators.joins import null_safe_join, with_exists_flag
from partsflow.sources.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``node`` through its single ``target`` to the terminal node of its chain.

    Returns ``node``, ``chain_end`` and ``hops``. The last two are null if the path leads into a cycle.
    Uses pointer jumping: each iteration doubles the length of the unresolved paths.
    """
    first_hops = with_exists_flag(
        edges, edges.selectExpr("node AS target"), ["target"], "goes_on"
    )
    paths = materialize(
        first_hops.selectExpr("node", "target", "1L AS hops", "NOT goes_on AS ended")
    )
    resolved_dfs = [paths.filter("ended")]
    unresolved = paths.filter("NOT ended")
    unresolved_count = unresolved.count()
    previous_count = None
    # An acyclic path always leads into shorter ones, so if an iteration resolves none, the rest all lead into cycles.
    while unresolved_count not in (0, previous_count):
        successors = reduce(DataFrame.union, resolved_dfs, unresolved).selectExpr(
            "node AS target",
            "target AS next_target",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        paths = materialize(
            null_safe_join(unresolved, successors, ["target"]).selectExpr(
                "node",
                "next_target AS target",
                "hops + next_hops AS hops",
                "next_ended AS ended",
            )
        )
        resolved_dfs.append(paths.filter("ended"))
        unresolved = paths.filter("NOT ended")
        unresolved_count, previous_count = unresolved.count(), unresolved_count
    return reduce(DataFrame.union, resolved_dfs, unresolved).selectExpr(
        "node", "IF(ended, target, NULL) AS chain_end", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``lowest`` node in its component, given undirected edges between ``a`` and ``b``.

    The minimum node of each component has no row. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), "Connected components in MapReduce and beyond", until every component is a
    star. Neither step increases the edge count or collects adjacency lists.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    digest = _edge_set_digest(edges)
    previous_digest = None
    while digest != previous_digest:
        edges = materialize(_small_star(_large_star(edges)))
        digest, previous_digest = _edge_set_digest(edges), digest
    return edges.selectExpr("high AS node", "low AS lowest")


def _edge_set_digest(edges: DataFrame) -> tuple:
    return edges.agg(set_digest("high", "low")).first()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return (
        null_safe_join(edges, min_neighbours, ["low"], "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = null_safe_join(edges, _lowest_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
