"""Double-precision cosine similarity and exact search, either for blocks of queries or for all pairs in tiles."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.llm.components import star_edges
from aftertaste.llm.frames import map_groups, materialise
from aftertaste.plans.batches import as_matrix
from aftertaste.plans.shares import split_by_hash, union_all

# Per-tile output for a node: the smallest id reachable within the tile, and the number of links attributed to the tile.
LINK_SCHEMA = "node long, root long, n_links long"

# Approximate number of query vector elements per broadcast.
QUERY_BLOCK_NUMBERS = 1 << 22
# Approximate number of vectors in each of a tile's two partitions.
TILE_SIDE = 2048

_COSINES_PER_CHUNK = 1 << 21


def scaled(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two to avoid overflow when squared without losing precision."""
    matrix = as_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = scaled(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_link_columns(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the `LINK_SCHEMA` columns from pairs of row indices. The tile must be sorted by `node`."""
    ids = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
        right, n_copies[left], len(ids)
    )
    stars, roots = star_edges(left, right), ids.copy()
    roots[stars["node"].to_numpy()] = ids[stars["root"].to_numpy()]
    return {"node": ids, "root": roots, "n_links": n_links.astype(np.int64)}


def count_links(queries: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return the exact `n_links` for each query with at least one link to `points`.

    `points` must be materialised, with columns `node`, `n_copies` and `vector`. It is scanned once per block of
    queries and never shuffled.
    """
    queries = materialise(queries.select("node", "vector"))
    counts = []
    n_elements = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    for block in split_by_hash(
        queries, math.ceil(n_elements / QUERY_BLOCK_NUMBERS), "node"
    ):
        broadcast_queries = points.sparkSession.sparkContext.broadcast(
            block.toArrow().combine_chunks().to_batches()
        )
        partial_counts = points.mapInArrow(
            partial(
                _count_partition_links, shared=broadcast_queries, threshold=threshold
            ),
            "node long, n_links long",
        )
        counts.append(
            materialise(
                partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            )
        )
        broadcast_queries.unpersist()
    return union_all(counts)


def brute_force_links(points: DataFrame, threshold: float) -> DataFrame:
    """Return `LINK_SCHEMA` rows for all links among `points`. Compares every pair of partitions, at quadratic cost."""
    n_parts = max(math.ceil(points.count() / TILE_SIDE), 1)
    tiles = (
        points.select(
            "node",
            "n_copies",
            "vector",
            F.pmod(F.xxhash64("node"), F.lit(n_parts)).alias("part"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
        .withColumns(
            {
                "low": F.least("part", "other"),
                "high": F.greatest("part", "other"),
                "width": F.size("vector"),
            }
        )
    )
    return map_groups(
        tiles,
        ["low", "high", "width"],
        partial(_compare_tile, threshold=threshold),
        LINK_SCHEMA,
    )


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["vector"].value_lengths().to_numpy()
    return ((dim, batch.filter(dims == dim)) for dim in np.unique(dims))


def _with_norms(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    matrix = scaled(rows["vector"])
    return matrix, np.linalg.norm(matrix, axis=1)


def _cosine_similarities(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return left[0] @ right[0].T / np.outer(left[1], right[1])


def _count_partition_links(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    query_groups = (
        group for batch in shared.value for group in _group_by_dimension(batch)
    )
    queries = {
        dim: (rows["node"].to_numpy(), _with_norms(rows), np.zeros(len(rows), np.int64))
        for dim, rows in query_groups
    }
    for dim, rows in (
        group
        for batch in batches
        for group in _group_by_dimension(batch)
        if group[0] in queries
    ):
        ids, vectors, n_links = queries[dim]
        chunk_size = math.ceil(_COSINES_PER_CHUNK / len(ids))
        for chunk in (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ):
            query_idx, point_idx = np.nonzero(
                _cosine_similarities(vectors, _with_norms(chunk)) >= threshold
            )
            np.add.at(
                n_links,
                query_idx,
                chunk["n_copies"].to_numpy()[point_idx]
                * (ids[query_idx] != chunk["node"].to_numpy()[point_idx]),
            )
    for ids, _, n_links in queries.values():
        yield pa.record_batch({"node": ids, "n_links": n_links}).filter(n_links > 0)


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    tile = tile.sort_by("node")
    low_idx, high_idx = (
        np.flatnonzero(tile["part"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    if not (len(low_idx) and len(high_idx)):
        return tile[:0]
    linked = (
        _cosine_similarities(
            _with_norms(tile.take(low_idx)), _with_norms(tile.take(high_idx))
        )
        >= threshold
    )
    left, right = np.nonzero(
        np.triu(linked, 1) if tile["low"][0] == tile["high"][0] else linked
    )
    columns = to_link_columns(tile, low_idx[left], high_idx[right])
    return pa.record_batch(columns).filter(columns["n_links"] > 0)
