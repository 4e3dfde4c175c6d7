"""Build and range-search a RobustPrune proximity graph over one shard of unit vectors (Subramanya et al., 2019)."""

import numpy as np

from aftertaste.llm.arrays import concat_ranges, run_starts

# Unpruned edges to random nodes. They let a search leave clusters so dense that all pruned edges stay inside them.
RANDOM_EDGES = 2

# Pruning quantises distances to this step size. They fit in 15 bits, and the 16th bit flags an occluded candidate.
_DISTANCE_STEP = 1 / 16000
_OCCLUDED = np.uint16(0x8000)
_DROPPED = np.uint16(0xFFFF)

_PRUNE_BATCH_SIZE = 64
_SEARCH_BATCH_SIZE = 256
_ELEMENTS_PER_CHUNK = 1 << 16


def robust_prune(unit_vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return each node's out-neighbours, with -1 in unused slots.

    Each node repeatedly selects its nearest remaining candidate. Candidates closer to the selected neighbour than to
    the node are occluded: they are deferred until no others remain, and dropped if they are `alpha` times closer.
    """
    distances = _quantised_distances(unit_vectors)
    neighbours = np.empty(
        (len(unit_vectors), min(degree, len(unit_vectors) - 1)), np.int64
    )
    for start in range(0, len(unit_vectors), _PRUNE_BATCH_SIZE):
        batch_dists = distances[start : start + _PRUNE_BATCH_SIZE]
        rows = np.arange(len(batch_dists))
        priorities = batch_dists.copy()
        occlusion_bounds = batch_dists + 1
        min_neighbour_dists = np.full_like(batch_dists, _DROPPED)
        priorities[rows, start + rows] = _DROPPED
        for slot in range(neighbours.shape[1]):
            nearest = priorities.argmin(axis=1)
            # The alpha check is needed only for nodes that have no unoccluded candidates left.
            if len(exhausted := np.flatnonzero(priorities[rows, nearest] >= _OCCLUDED)):
                deferred = (
                    priorities[exhausted]
                    | (
                        min_neighbour_dists[exhausted] * np.float32(alpha)
                        <= batch_dists[exhausted]
                    )
                    * _DROPPED
                )
                nearest[exhausted] = np.where(
                    deferred.min(axis=1) < _DROPPED, deferred.argmin(axis=1), -1
                )
            neighbours[start : start + len(batch_dists), slot] = nearest
            neighbour_dists = distances.take(nearest, axis=0)
            np.minimum(min_neighbour_dists, neighbour_dists, out=min_neighbour_dists)
            # The unsigned subtraction underflows, setting the top bit, where the selected neighbour is at least as close.
            neighbour_dists -= occlusion_bounds
            neighbour_dists &= _OCCLUDED
            priorities |= neighbour_dists
    return np.hstack(
        [
            neighbours,
            np.random.default_rng(len(unit_vectors)).integers(
                len(unit_vectors), size=(len(unit_vectors), RANDOM_EDGES)
            ),
        ]
    )


def _quantised_distances(unit_vectors: np.ndarray) -> np.ndarray:
    distances = np.empty((len(unit_vectors), len(unit_vectors)), np.uint16)
    scale = 2 / _DISTANCE_STEP**2
    for start in range(0, len(unit_vectors), _PRUNE_BATCH_SIZE):
        squared_dists = (
            unit_vectors[start : start + _PRUNE_BATCH_SIZE] * -scale @ unit_vectors.T
        )
        squared_dists += scale
        distances[start : start + _PRUNE_BATCH_SIZE] = np.sqrt(
            np.abs(squared_dists, out=squared_dists), out=squared_dists
        )
    np.fill_diagonal(distances, 0)
    return distances


def medoid(unit_vectors: np.ndarray) -> int:
    return int((unit_vectors @ unit_vectors.mean(axis=0)).argmax())


def pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(left), vectors.dtype)
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // vectors.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "ij,ij->i",
            vectors.take(left[chunk], axis=0),
            vectors.take(right[chunk], axis=0),
        )
    return dots


def range_search(
    unit_vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: list[int],
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return an upper-triangular mask of pairs where either node's search found the other with cosine >= `min_cosine`.

    Each search starts at `entry_points` and runs until every node in its beam has been expanded. The beam holds the
    `beam` best out-of-range nodes plus every in-range node, so dense clusters are traversed in full.
    """
    n_nodes = len(unit_vectors)
    edge_bits = np.packbits(adjacency, axis=1)
    edge_bits = np.pad(edge_bits, [(0, 0), (0, -edge_bits.shape[1] % 8)]).view(
        np.uint64
    )
    matches = np.zeros(adjacency.shape, bool)
    for start in range(0, n_nodes, _SEARCH_BATCH_SIZE):
        active_queries = np.arange(start, min(start + _SEARCH_BATCH_SIZE, n_nodes))
        entry_mask = np.zeros((len(active_queries), 64 * edge_bits.shape[1]), bool)
        entry_mask[:, entry_points] = True
        visited = frontier = np.packbits(entry_mask, axis=1).view(np.uint64)
        top_k = np.full((len(active_queries), beam), -2, np.float32)
        while len(active_queries):
            frontier_sizes = np.bitwise_count(frontier).sum(axis=1, dtype=np.int64)
            rows = np.repeat(np.arange(len(active_queries)), frontier_sizes)
            queries = np.repeat(active_queries, frontier_sizes)
            flat_indices = np.flatnonzero(
                np.unpackbits(frontier.view(np.uint8)).view(bool)
            )
            nodes = flat_indices - rows * entry_mask.shape[1]
            cosines = pair_dot_products(unit_vectors, queries, nodes)
            in_range = np.flatnonzero(cosines >= min_cosine)
            endpoints = queries[in_range], nodes[in_range]
            matches[np.minimum(*endpoints), np.maximum(*endpoints)] = True
            improved = np.flatnonzero(
                (cosines < min_cosine)
                & (cosines > np.repeat(top_k[:, 0], frontier_sizes))
            )
            top_k = _merge_top_k(top_k, rows[improved], cosines[improved])
            in_beam = np.flatnonzero(cosines >= np.repeat(top_k[:, 0], frontier_sizes))
            row_starts = run_starts(rows[in_beam])
            active_rows = rows[in_beam[row_starts]]
            neighbour_bits = np.bitwise_or.reduceat(
                edge_bits.take(nodes[in_beam], axis=0), row_starts
            )
            active_queries = active_queries[active_rows]
            top_k = top_k[active_rows]
            visited = visited[active_rows]
            frontier = neighbour_bits & ~visited
            visited = neighbour_bits | visited
    np.fill_diagonal(matches, False)
    return matches


def _merge_top_k(
    top_k: np.ndarray, rows: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Merge new cosines, which must be sorted by row, into each row's top k, kept in ascending order."""
    n_new = np.bincount(rows, minlength=len(top_k))
    k = top_k.shape[1]
    merged = np.full((len(top_k), k + n_new.max()), -2, np.float32)
    merged[:, :k] = top_k
    merged.ravel()[
        concat_ranges(np.arange(len(top_k)) * merged.shape[1] + k, n_new)
    ] = cosines
    return np.sort(merged)[:, -k:]
