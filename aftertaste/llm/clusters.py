"""Overlapping clustering of unit vectors. Cluster size is bounded, except for dense groups of near-duplicates.

Initial clusters use product quantisation: each is a pair of centroids, one per half of the dimensions. Two codebooks of
k centroids give k * k clusters, so a small model can partition billions of vectors into small shards. Oversized
clusters are split recursively, using centroids fitted within a task on the residuals of the cluster's members.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.llm.byte_codes import decode
from aftertaste.llm.components import star_edges
from aftertaste.llm.frames import map_groups, materialise
from aftertaste.plans.joins import SideTable
from aftertaste.plans.shares import union_all

MAX_CHILDREN = 32
# Fraction of members, those closest to a boundary, assigned to the clusters on both sides. It is halved at each level
# of splitting, so the total row count grows by at most 1.6x regardless of depth.
SPILL_MARGIN = 0.25
# A sampled member with this many links in the sample belongs to a dense group, and a split must not cut its links.
DENSE_GROUP_LINKS = 8

_LLOYD_STEPS = 8
_ROWS_PER_CHUNK = 1024
_SPLITTER_SCHEMA = "cluster long, centroids binary, children array<long>"
_REASSIGNED_SCHEMA = "node long, code binary, cluster long, size long, child long"


@dataclass(frozen=True)
class Clusters:
    width: int
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: float, threshold: float) -> "Clusters":
        """Fit k-means per subspace. Seed similarities are below `threshold`, so a dense group gets only one seed."""
        seeds = _select_unlinked_seeds(
            sample, math.ceil(math.sqrt(n_clusters)), threshold
        )
        return cls(
            sample.shape[1],
            [
                _k_means(subspace, subspace[seeds])
                for subspace in _split_subspaces(sample)
            ],
        )

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each unit vector's `count` nearest cluster ids. Vectors are truncated or zero-padded to `width`."""
        vectors = np.pad(
            vectors[:, : self.width],
            [(0, 0), (0, max(self.width - vectors.shape[1], 0))],
        )
        chunks = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_PER_CHUNK))
        return np.vstack([self._nearest(chunk, count) for chunk in chunks])

    def _nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        cluster_ids = np.zeros((len(vectors), 1), np.int64)
        distances = np.zeros((len(vectors), 1))
        for subspace, centroids in zip(_split_subspaces(vectors), self.codebooks):
            centroid_distances = _squared_distances(subspace, centroids)
            top_k = np.argsort(centroid_distances, kind="stable")[:, None, :count]
            cluster_ids = (cluster_ids[:, :, None] * len(centroids) + top_k).reshape(
                len(vectors), -1
            )
            distances = distances[:, :, None] + np.take_along_axis(
                centroid_distances[:, None], top_k, axis=2
            )
            distances = distances.reshape(len(vectors), -1)
        return np.take_along_axis(
            cluster_ids, np.argsort(distances, kind="stable")[:, :count], axis=1
        )


def split_oversized(
    clustered: DataFrame, shard_size: int, threshold: float
) -> DataFrame:
    """Split clusters larger than twice `shard_size` and update each node's cluster ids in `homes`.

    `clustered` must be materialised, with columns `node`, `code` and `homes`. A child is split again while it is
    oversized and at most 90% of its parent's size. Clusters that remain oversized are dense groups of near-duplicates.
    """
    memberships, finished = (
        clustered.select("node", "code", F.explode("homes").alias("cluster")),
        [],
    )
    is_shrinking, spill = F.lit(True), SPILL_MARGIN
    while True:
        sizes = memberships.groupBy("cluster").agg(
            F.count("*").alias("size"), is_shrinking.alias("shrinking")
        )
        oversized = SideTable(
            sizes.where(f"size > {2 * shard_size} AND shrinking").select(
                "cluster", "size"
            )
        )
        if oversized.rows.isEmpty():
            break
        with_sizes = oversized.join_to(
            memberships.drop("parent_size"), ["cluster"], spread_by=["node"], how="left"
        )
        finished.append(with_sizes.where("size IS NULL"))
        memberships = materialise(
            _split_clusters(
                with_sizes.where("size IS NOT NULL"),
                oversized.rows,
                shard_size,
                threshold,
                spill,
            )
        )
        is_shrinking = F.count("*") <= 0.9 * F.max("parent_size")
        spill = spill / 2
    if not finished:
        return clustered
    by_node = union_all(
        df.select("node", "cluster") for df in [*finished, memberships]
    ).groupBy("node")
    return materialise(
        clustered.drop("homes").join(
            by_node.agg(F.collect_list("cluster").alias("homes")), "node"
        )
    )


def _split_clusters(
    members: DataFrame,
    sizes: DataFrame,
    shard_size: int,
    threshold: float,
    spill: float,
) -> DataFrame:
    """Hash-partition each cluster, fit a splitter on its first partition, and apply it to all its partitions."""
    n_parts = F.ceil(F.col("size") / (2 * shard_size))
    partitioned = members.withColumn(
        "part", F.pmod(F.xxhash64("node", "cluster"), n_parts)
    )
    fit = partial(_fit_splitter, shard_size=shard_size, threshold=threshold)
    splitters = map_groups(
        partitioned.where("part = 0"), ["cluster"], fit, _SPLITTER_SCHEMA
    ).join(sizes, "cluster")
    replicated_splitters = splitters.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    combined = partitioned.unionByName(replicated_splitters, allowMissingColumns=True)
    reassigned = map_groups(
        combined,
        ["cluster", "part"],
        partial(_assign_to_children, spill=spill),
        _REASSIGNED_SCHEMA,
    )
    child_id = F.shiftrightunsigned(F.xxhash64("cluster", "child"), 1).alias("cluster")
    return reassigned.select(
        "node", "code", child_id, F.col("size").alias("parent_size")
    )


def _fit_splitter(
    sample: pa.RecordBatch, shard_size: int, threshold: float
) -> pa.RecordBatch:
    """Fit centroids and map each to a child cluster. Centroids that share a dense group map to the same child."""
    cluster = sample["cluster"][0].as_py()
    size = sample["size"][0].as_py()
    # Seed by cluster id so clusters with identical members split differently: a pair one separates, another can keep.
    vectors = np.random.default_rng(cluster).permutation(
        decode(sample.sort_by("node")["code"])
    )
    seeds = _select_unlinked_seeds(
        vectors,
        min(math.ceil(size * (1 + SPILL_MARGIN) / shard_size), MAX_CHILDREN),
        threshold,
    )
    residuals = vectors - vectors.mean(axis=0)
    # Spherical k-means assigns members by direction, so centroids close to the mean are not favoured.
    directions = _k_means(residuals, residuals[seeds], spherical=True)
    centroids = vectors.mean(axis=0) + directions
    labels = _squared_distances(vectors, centroids).argmin(axis=1)
    children = np.arange(len(centroids))
    linked = vectors @ vectors.T >= threshold
    left, right = np.nonzero(
        linked & (linked.sum(axis=1) > DENSE_GROUP_LINKS) & (labels[:, None] != labels)
    )
    merged = star_edges(labels[left], labels[right])
    children[merged["node"].to_numpy()] = merged["root"].to_numpy()
    return pa.RecordBatch.from_pylist(
        [{"cluster": cluster, "centroids": centroids.tobytes(), "children": children}]
    )


def _assign_to_children(part: pa.RecordBatch, spill: float) -> pa.RecordBatch:
    """Assign each member to its nearest child, and members close to a boundary to their second-nearest as well."""
    (splitter,) = part.filter(part["node"].is_null()).to_pylist()
    members = part.select(["node", "code", "cluster", "size"]).drop_null()
    if not len(members):
        return members
    children = np.array(splitter["children"])
    centroids = np.frombuffer(splitter["centroids"], np.float32).reshape(
        len(children), -1
    )
    distances = _squared_distances(decode(members["code"]), centroids)
    nearest = children[distances.argmin(axis=1)]
    other_distances = np.where(children == nearest[:, None], np.inf, distances)
    margins = other_distances.min(axis=1) - distances.min(axis=1)
    second_nearest = children[other_distances.argmin(axis=1)]
    spilled = members.append_column("child", second_nearest).filter(
        margins < np.quantile(margins, spill, method="lower")
    )
    return pa.concat_batches([members.append_column("child", nearest), spilled])


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return [np.ascontiguousarray(vectors[:, offset::2]) for offset in (0, 1)]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(
    points: np.ndarray, centroids: np.ndarray, spherical: bool = False
) -> np.ndarray:
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), points.dtype)
        for chunk in np.array_split(points, math.ceil(len(points) / _ROWS_PER_CHUNK)):
            assignments = (
                _squared_distances(chunk, centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            sums += assignments.astype(points.dtype) @ chunk
            counts += assignments.sum(axis=1)
        centroids = sums[counts > 0] / counts[counts > 0, None]
        if spherical:
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True),
                np.finfo(points.dtype).tiny,
            )
    return centroids


def _select_unlinked_seeds(vectors: np.ndarray, k: int, threshold: float) -> list[int]:
    """Greedily select the indices of up to `k` unit vectors whose pairwise similarities are below `threshold`."""
    seeds, eligible = [], np.ones(len(vectors), bool)
    while len(seeds) < k and eligible.any():
        seeds.append(eligible.argmax())
        eligible &= vectors @ vectors[seeds[-1]] < threshold
        eligible[seeds[-1]] = False
    return seeds
