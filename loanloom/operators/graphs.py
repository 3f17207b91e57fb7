"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor recomputes only part of
one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanloom.functions.money import zero_if_null
from loanloom.operators.joins import left_join
from loanloom.runtime.sizes import fits_broadcast
from loanloom.runtime.workspace import materialize

# Broadcast joins need no shuffle, so several hops can run in one iteration.
_BROADCAST_HOPS = 5


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping.

    ``links`` has one row (``node``, ``parent``) per node that has a parent, and should be cheap to
    re-read. The result has ``node``, ``root`` and ``depth``; the last two are null if the path
    leads into a cycle.

    Each iteration at least doubles the distance covered. A path has a node at every depth up to
    its length, so once an iteration resolves no new paths, all remaining ones lead into cycles.
    """
    paths = links.select(
        "node",
        F.col("parent").alias("reached"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("finished"),
    )
    paths, unfinished_count = _materialize_paths(_extend_paths(paths))
    previous_count = None
    while unfinished_count and unfinished_count != previous_count:
        previous_count = unfinished_count
        paths, unfinished_count = _materialize_paths(_extend_paths(paths))
    is_finished = F.col("finished")
    return paths.select(
        "node",
        F.when(is_finished, F.col("reached")).alias("root"),
        F.when(is_finished, F.col("depth")).alias("depth"),
    )


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    metrics = Observation()
    materialized = materialize(
        paths.observe(metrics, F.count_if(~F.col("finished")).alias("open")), "walks"
    )
    return materialized, metrics.get["open"]


def _extend_paths(paths: DataFrame) -> DataFrame:
    next_hops = paths.select(
        F.col("node").alias("reached"),
        F.struct("reached", "depth", "finished").alias("onward"),
    )
    next_hop_columns = [
        F.col("node"),
        F.coalesce("onward.reached", "reached").alias("reached"),
        (F.col("depth") + zero_if_null("onward.depth")).alias("depth"),
        F.coalesce("onward.finished", F.lit(True)).alias("finished"),
    ]
    active = paths.where(~F.col("finished"))
    for _ in range(_BROADCAST_HOPS if fits_broadcast(next_hops) else 1):
        active = left_join(active, next_hops, ["reached"], unique=True).select(
            next_hop_columns
        )
    return paths.where("finished").unionByName(active)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its connected component.

    The result has ``node`` and ``root``, and omits nodes that are their own root. Each iteration
    merges every node into its smallest neighbour; two iterations at least halve the node count.
    """
    edges = _materialize_edges(edges)
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        root_mappings.append(
            resolve_roots(materialize(parents, "links")).select("node", "root")
        )
        for endpoint in ("high", "low"):
            edges = replace_by_root(edges, endpoint, root_mappings[-1])
        edges = _materialize_edges(edges)
    if len(root_mappings) == 1:
        return root_mappings[0]
    links = reduce(DataFrame.unionByName, root_mappings).withColumnRenamed(
        "root", "parent"
    )
    return resolve_roots(links).select("node", "root")


def replace_by_root(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_column`` with their roots from ``connected_components``."""
    joined = left_join(df, roots.toDF(node_column, "_root"), [node_column], unique=True)
    return joined.withColumn(node_column, F.coalesce("_root", node_column)).drop(
        "_root"
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    normalized = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return materialize(
        normalized.where(F.col("low") != F.col("high")).distinct(), "edges"
    )
