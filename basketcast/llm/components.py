"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, posexplode

from basketcast.llm.batches import Batches, Columns, map_batches
from basketcast.llm.scratch import Materializer
from basketcast.operators.skew import salted_join

STAR_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, materializer: Materializer, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns and should be materialized. Each task first contracts up to
    ``edges_per_task`` edges into stars. Stars that overlap across tasks are then merged with
    large-star and small-star steps (Kiveris et al., 2014), which never collect all of a node's
    neighbors in one task.
    """
    edges = edges.toDF("node", "root")

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_task:
                yield local_components(np.hstack(buffer))
                buffer = []
        if buffer:
            yield local_components(np.hstack(buffer))

    while (num_edges := edges.count()) > edges_per_task:
        partitioned = edges.repartitionByRange(
            math.ceil(num_edges / edges_per_task), "root", "node"
        )
        stars = materializer(
            map_batches(partitioned, contract_partition, STAR_EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(stars):
            return stars
        large_star = _with_min_neighbor(
            stars.union(stars.select("root", "node"))
        ).filter("root > node")
        small_star = _with_min_neighbor(
            materializer(large_star.select("root", "least").toDF("node", "root"))
        )
        small_star = small_star.select(explode(array("node", "root")), "least").toDF(
            "node", "root"
        )
        edges = materializer(small_star.filter("node != root").distinct())
    return materializer(
        map_batches(edges.coalesce(1), contract_partition, STAR_EDGE_SCHEMA)
    )


def local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of a ``(2, n)`` edge array and each one's component minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``least`` to each edge: the minimum of its ``node`` and that node's out-neighbors."""
    min_neighbors = edges.groupBy("node").agg(
        least("node", F.min("root")).alias("least")
    )
    return salted_join(edges, min_neighbors, ["node"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).count() == 0
