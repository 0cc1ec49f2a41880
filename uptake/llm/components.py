"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from uptake.llm.joins import salted_join
from uptake.sources.storage import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with the smallest node in its ``component``.

    Each step links nodes to their minimum neighbour, which converges in a logarithmic number of steps in practice.
    Salted joins spread the edges of high-degree nodes across all tasks. Every step is checkpointed, so losing an
    executor costs at most one step.
    """
    current_edges = _checkpoint_distinct_edges(edges)
    while not _is_forest_of_stars(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges.union(current_edges.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component. Runs in memory, for use within a task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        needs_merge = roots[src] != roots[dst]
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
    return roots


def _checkpoint_distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter("one != other")
    return truncate_lineage(
        endpoints.select(
            greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges,
        _find_min_neighbours(edges).toDF("low", "smallest"),
        "low",
        "high",
        "left",
    )
    return _checkpoint_distinct_edges(
        joined.select("high", coalesce("smallest", "low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    return _checkpoint_distinct_edges(
        salted_join(edges, min_neighbours, "high", "low")
        .select("low", "smallest")
        .union(min_neighbours)
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 and degree > 1").isEmpty()
