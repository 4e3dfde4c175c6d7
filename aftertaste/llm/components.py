"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.llm.frames import skew_aware_join, materialise

EDGE_SCHEMA = "node long, root long"

# Number of edges a task buffers before running union-find.
UNITED_AT_ONCE = 1 << 20


def star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star graph per component, linking each non-root `node` to the component's smallest id."""
    ids, indices = np.unique(
        np.concatenate([left, right]).astype(np.int64), return_inverse=True
    )
    endpoints = indices.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = ids[parent] != ids
    return pa.record_batch({"node": ids[is_non_root], "root": ids[parent[is_non_root]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its component. Input edges must have `root < node`.

    Each iteration partitions the edges by node, runs union-find per partition, then repoints every edge to its root's
    root. Roots are hot keys, so they are only used in aggregations or in joins that broadcast the most frequent keys.
    """
    while True:
        stars = materialise(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_union_partition_edges, EDGE_SCHEMA)
        )
        root_stats = _summarise_roots(stars)
        if root_stats.where("lowest != highest").isEmpty():
            return root_stats.where("node != lowest").select(
                "node", F.col("lowest").alias("root")
            )
        edges = _jump_pointers(stars, root_stats)


def _summarise_roots(stars: DataFrame) -> DataFrame:
    """Compute each `node`'s `n_edges` and its `lowest` and `highest` root, including itself if it is a root."""
    endpoints = stars.unionByName(stars.select(F.col("root").alias("node"), "root"))
    aggregates = (
        F.min("root").alias("lowest"),
        F.max("root").alias("highest"),
        F.count("*").alias("n_edges"),
    )
    return materialise(endpoints.groupBy("node").agg(*aggregates))


def _jump_pointers(stars: DataFrame, root_stats: DataFrame) -> DataFrame:
    """Repoint every edge to its root's lowest root. Single-edge roots have no other root, so they are skipped."""
    roots = root_stats.where("n_edges > 1").select(
        F.col("node").alias("root"), "lowest", "n_edges"
    )
    joined = skew_aware_join(stars, roots, "root", "n_edges", spread_by=["node"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _union_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    nodes, roots = [], []
    for batch in filter(len, batches):
        nodes.append(batch["node"].to_numpy())
        roots.append(batch["root"].to_numpy())
        if sum(map(len, nodes)) >= UNITED_AT_ONCE:
            stars = star_edges(np.concatenate(nodes), np.concatenate(roots))
            yield stars[:-1]
            # Carry the last node over, since it may have more edges in the next batch.
            nodes = [stars["node"][-1:].to_numpy()]
            roots = [stars["root"][-1:].to_numpy()]
    if nodes:
        yield star_edges(np.concatenate(nodes), np.concatenate(roots))
