"""Connected components for large graphs that consist mostly of small stars.

In each iteration, every task contracts its local edges into stars. If any node still belongs to
more than one star, two joins hook the stars together and halve the path lengths. Every iteration
is written to shared scratch storage, and each task holds a bounded number of edges in memory.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import merge_labels
from loanloom.llm.scratch import Scratch
from loanloom.llm.tasks import Batches, map_batches


def find_connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized, with columns ``node`` and ``root``. The result has one row for
    every non-root node in the graph.
    """

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), links_per_task):
                buffer.append(batch[start : start + links_per_task])
                if sum(map(len, buffer)) >= links_per_task:
                    yield _build_star_edges(buffer)
                    buffer = []
        if buffer:
            yield _build_star_edges(buffer)

    while True:
        # Edges generated together are already co-located, so they contract well without a shuffle.
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / links_per_task)))
        stars = scratch.store(
            map_batches(coalesced, contract_partition, "node bigint, root bigint")
        )
        if _find_conflicting_nodes(stars).isEmpty():
            return stars
        edges = scratch.store(_hook_to_min_root(stars, scratch))


def _build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through ``edges``."""
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _find_conflicting_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, or that are both a child and a root."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("links_up", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("links_up").alias("up"), F.count("*").alias("ends")
    )
    return degrees.where((F.col("up") > 0) & (F.col("ends") > 1))


def _hook_to_min_root(stars: DataFrame, scratch: Scratch) -> DataFrame:
    """For each edge, link its node and the larger of its endpoints' min roots to the smaller."""
    min_roots = scratch.store(stars.groupBy("node").agg(F.min("root").alias("least")))
    joined = stars.join(min_roots, "node").join(
        min_roots.toDF("root", "onward"), "root", "left"
    )
    node_root = F.col("least")
    parent_root = F.coalesce("onward", "root")
    hooked = joined.select(
        F.explode(F.array("node", F.greatest(node_root, parent_root))).alias("node"),
        F.least(node_root, parent_root).alias("root"),
    )
    return hooked.where(F.col("node") != F.col("root")).distinct()
