"""Group embeddings by cosine similarity using a flat proximity graph built and searched in overlapping shards.

Each vector is assigned to its nearest clusters. A robust-pruned graph is built per cluster, and each vector's adjacency
lists are merged across its clusters. Each vector is then queried in each of its clusters, starting from the medoid and
following the merged lists. These steps use int8-quantised codes with a known error bound. A candidate pair is accepted
as a link if that bound guarantees a match; inconclusive pairs are verified against the original vectors in double
precision. The search outputs only link counts and spanning edges, never the full set of pairs.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.llm.arrays import (
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)
from aftertaste.llm.byte_codes import decode, uncertainty_range, encode
from aftertaste.llm.clusters import Clusters, split_oversized
from aftertaste.llm.components import connected_components
from aftertaste.llm.cosines import (
    LINK_SCHEMA,
    brute_force_links,
    to_link_columns,
    count_links,
    scaled,
    unit_vectors,
)
from aftertaste.llm.frames import skew_aware_join, map_groups, materialise
from aftertaste.llm.proximity_graph import (
    medoid,
    pair_dot_products,
    range_search,
    robust_prune,
)
from aftertaste.plans.batches import to_list_array
from aftertaste.plans.joins import SideTable

log = logging.getLogger(__name__)

_TILE_KEYS = ["cluster", "low_part", "high_part"]


@dataclass(frozen=True)
class GraphSearchConfig:
    """Tuning parameters for the approximate graph search.

    Clusters are fitted on `fit_sample` vectors and split again if larger than twice `shard_size`. Only dense groups of
    near-duplicates remain larger. These are partitioned, and every pair of partitions is searched.

    Vectors whose id is divisible by `audit_every` are also searched exactly against all vectors to measure recall.
    While recall is below `target_recall`, the search is retried with `overlap` and `beam` doubled. After
    `max_widenings` retries, it falls back to brute-force search.
    """

    shard_size: int = 1024
    overlap: int = 6
    degree: int = 12
    alpha: float = 1.2
    beam: int = 4
    fit_sample: int = 16384
    audit_every: int = 100
    target_recall: float = 0.98
    max_widenings: int = 3


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    search: GraphSearchConfig = GraphSearchConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per id: `vec_id`, `n_links`, `component_id` (the smallest reachable id), `kept`, and two audit
    metrics. `audit_links` counts the true links from audited vectors to non-identical vectors. `audit_recall` is the
    mean per-vector recall of those links, or null if there are none.

    Two vectors are linked if the search finds the pair and its cosine similarity is at least `threshold`. Identical
    vectors, detected by a 128-bit fingerprint, are always linked. Vectors that are null, empty or zero, or contain a
    null or non-finite value, are invalid and have no links. Vectors of different dimensions are never linked. For
    duplicate ids, the valid vector with the smallest fingerprint is used; rows with a null id are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), F.col(vector))
    hashes = [F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("high", "low")]
    rows = (
        embeddings.select(
            F.col(vec_id).cast("long").alias("vec_id"), valid_vector.alias("vector")
        )
        .where(F.col("vec_id").isNotNull())
        .withColumn(
            "fingerprint", F.when(F.col("vector").isNotNull(), F.struct(*hashes))
        )
    )
    fingerprints = materialise(
        rows.groupBy("vec_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    is_audited = F.bool_or(F.col("vec_id") % search.audit_every == 0).alias("audited")
    duplicate_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n_copies"), is_audited
    )
    points = materialise(
        rows.drop("vec_id")
        .dropDuplicates(["fingerprint"])
        .join(duplicate_groups, "fingerprint")
    )
    links, recall, n_audited_links = _search_with_recall_audit(
        points, threshold, search
    )
    components = materialise(
        points.join(_count_links_per_node(links), "node", "left")
        .join(
            connected_components(links.where("root < node").select("node", "root")),
            "node",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "n_copies",
            "coalesce(n_links, 0) n_links",
            "coalesce(root, node) root",
        )
    )
    return skew_aware_join(
        fingerprints, components, "fingerprint", "n_copies", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.expr("coalesce(n_links + n_copies - 1, 0)").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
        F.lit(n_audited_links).cast("long").alias("audit_links"),
    )


def assign_clusters(
    points: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Replace each `vector` with its quantised `code` and its cluster ids (`homes`). `points` must be materialised."""
    n_points = points.count()
    n_clusters = (
        n_points * search.overlap / search.shard_size
        if n_points > search.shard_size
        else 1
    )
    clusters = Clusters.fit(
        _sample(points, n_points, search.fit_sample), n_clusters, threshold
    )
    nearest_clusters_udf = F.arrow_udf(
        lambda vectors: _nearest_clusters(vectors, clusters, search.overlap),
        "array<long>",
    )
    code = F.arrow_udf(encode, "binary")("vector")
    clustered = materialise(
        points.select(
            "node",
            "n_copies",
            code.alias("code"),
            nearest_clusters_udf("vector").alias("homes"),
        )
    )
    return split_oversized(clustered, search.shard_size, threshold)


def _sample(points: DataFrame, n_points: int, size: int) -> np.ndarray:
    """Sample up to `size` unit vectors, keeping only those of the most common dimension."""
    sample_key = F.pmod(F.xxhash64("node"), F.lit(max(n_points, 1)))
    sampled = (
        points.where(sample_key < 2 * size)
        .orderBy(sample_key, "node")
        .limit(size)
        .select("vector")
    )
    vectors = sampled.toArrow()["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    return (
        unit_vectors(vectors.filter(dims == np.bincount(dims).argmax()))
        if len(vectors)
        else np.ones((1, 1))
    )


def _count_links_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _search_with_recall_audit(
    points: DataFrame, threshold: float, search: GraphSearchConfig
) -> tuple[DataFrame, float | None, int]:
    """Return the links found, the mean recall over audited vectors, and those vectors' total number of true links."""
    ground_truth = count_links(
        points.where("audited"), points, threshold
    ).withColumnRenamed("n_links", "n_true")
    n_true = ground_truth.agg(F.sum("n_true")).first()[0] or 0

    def compute_recall(links: DataFrame) -> float | None:
        compared = ground_truth.join(_count_links_per_node(links), "node", "left")
        return compared.selectExpr(
            "round(avg(coalesce(n_links, 0) / n_true), 6)"
        ).first()[0]

    for _ in range(search.max_widenings + 1):
        links = materialise(
            _search_shards(
                points, assign_clusters(points, threshold, search), threshold, search
            )
        )
        if (recall := compute_recall(links)) is None or recall >= search.target_recall:
            return links, recall, n_true
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    log.warning(
        "The widest search reached a recall of only %.3f, so all vectors are searched exactly",
        recall,
    )
    links = materialise(brute_force_links(points, threshold))
    return links, compute_recall(links), n_true


def _search_shards(
    points: DataFrame, clustered: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Build and search the shard graphs, returning `LINK_SCHEMA` rows for all tiles."""
    by_cluster = clustered.select(F.explode("homes").alias("cluster")).groupBy(
        "cluster"
    )
    partition_counts = SideTable(
        by_cluster.agg(F.ceil(F.count("*") / (2 * search.shard_size)).alias("n_parts"))
    )

    def explode_to_shards(df: DataFrame) -> DataFrame:
        memberships = df.select("*", F.posexplode("homes").alias("home", "cluster"))
        joined = partition_counts.join_to(memberships, ["cluster"], spread_by=["node"])
        return joined.withColumn(
            "part", F.pmod(F.xxhash64("node", "cluster"), "n_parts")
        )

    shards = explode_to_shards(clustered).select(
        "cluster", "part", "node", "code", "homes"
    )
    adjacency_schema = "node long, neighbours array<long>, shared array<byte>"
    graph = (
        map_groups(
            shards,
            ["cluster", "part"],
            partial(_build_shard_graph, search=search),
            adjacency_schema,
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("neighbours", "shared")).alias("lists"))
        .select(
            "node",
            F.flatten("lists.neighbours").alias("neighbours"),
            F.flatten("lists.shared").alias("shared"),
        )
    )
    cluster_neighbours = F.filter(
        "neighbours", lambda _, i: F.bit_get(F.col("shared")[i], F.col("home") % 8) == 1
    )
    tiles = (
        explode_to_shards(materialise(clustered.join(graph, "node")))
        .withColumn("neighbours", F.array_distinct(cluster_neighbours))
        .withColumn("other", F.explode(F.expr("sequence(0, n_parts - 1)")))
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .select(*_TILE_KEYS, "part", "node", "n_copies", "code", "homes", "neighbours")
    )
    search_tile = partial(_search, threshold=threshold, beam=search.beam)
    screened = materialise(
        map_groups(
            tiles,
            _TILE_KEYS,
            search_tile,
            f"{LINK_SCHEMA}, cluster long, low_part long, high_part long, partners binary",
        )
    )
    unverified = screened.where("partners IS NOT NULL").select(
        *_TILE_KEYS, "node", "partners"
    )
    with_vectors = unverified.join(points.drop("fingerprint"), "node")
    verified = map_groups(
        with_vectors, _TILE_KEYS, partial(_verify, threshold=threshold), LINK_SCHEMA
    )
    return screened.where("n_links > 0").select(*verified.columns).union(verified)


def _nearest_clusters(vectors: pa.Array, clusters: Clusters, overlap: int) -> pa.Array:
    """Return each vector's nearest cluster ids. Vectors of different dimensions get disjoint ids."""
    dims = vectors.value_lengths().to_numpy().astype(np.int64)
    vectors_by_dim = {
        dim: unit_vectors(vectors.filter(dims == dim)) for dim in np.unique(dims)
    }
    cluster_ids = [
        clusters.nearest(group, overlap) | dim << 40
        for dim, group in vectors_by_dim.items()
    ]
    return to_list_array(
        np.vstack(cluster_ids)[np.argsort(np.argsort(dims, kind="stable"))]
    )


def _cluster_membership_matrix(cluster_ids: pa.Array) -> np.ndarray:
    """Return a matrix whose row h holds each node's h-th cluster id, padded with a negative sentinel unique per node."""
    n_clusters = cluster_ids.value_lengths().to_numpy()
    nodes = np.arange(len(cluster_ids))
    matrix = np.tile(-2 - nodes, (n_clusters.max(), 1))
    matrix[concat_ranges(0, n_clusters), np.repeat(nodes, n_clusters)] = (
        cluster_ids.flatten().to_numpy()
    )
    return matrix


def _build_shard_graph(
    shard: pa.RecordBatch, search: GraphSearchConfig
) -> pa.RecordBatch:
    """Return each node's `neighbours`, with a `shared` cluster bitmask per neighbour.

    Bit h % 8 is set if the neighbour is in the node's h-th cluster, so an edge only needs to be shuffled to the
    clusters where a search can follow it.
    """
    shard = shard.sort_by("node")
    neighbour_idx = robust_prune(decode(shard["code"]), search.degree, search.alpha)
    memberships = _cluster_membership_matrix(shard["homes"])
    sources = np.nonzero(neighbour_idx >= 0)[0]
    targets = neighbour_idx[neighbour_idx >= 0]
    bitmasks = np.zeros(len(targets), np.uint8)
    target_clusters = memberships.take(targets, axis=1)
    for position, cluster_ids in enumerate(memberships):
        bitmasks |= (target_clusters == cluster_ids[sources]).any(axis=0).view(
            np.uint8
        ) << position % 8
    to_node_lists = partial(
        pa.ListArray.from_arrays, sizes_to_bounds((neighbour_idx >= 0).sum(axis=1))
    )
    neighbours = to_node_lists(shard["node"].take(targets))
    return pa.record_batch(
        {
            "node": shard["node"],
            "neighbours": neighbours,
            "shared": to_node_lists(bitmasks.view(np.int8)),
        }
    )


def _search(tile: pa.RecordBatch, threshold: float, beam: int) -> pa.RecordBatch:
    """Return the links confirmed by the quantised codes, and the inconclusive pairs as `partners`.

    `partners` is a bitmap over the tile's nodes that are in an inconclusive pair, in node order. It is null for all
    other nodes.
    """
    tile = tile.sort_by("node")
    vectors = decode(tile["code"])
    parts = tile["part"].to_numpy()
    adjacency = np.zeros((len(tile), len(tile)), bool)
    targets = (
        pc.index_in(tile["neighbours"].flatten(), tile["node"]).fill_null(-1).to_numpy()
    )
    sources = pc.list_parent_indices(tile["neighbours"]).to_numpy()[targets >= 0]
    targets = targets[targets >= 0]
    adjacency[sources, targets] = adjacency[targets, sources] = True
    medoids = [
        np.flatnonzero(parts == part)[medoid(vectors[parts == part])]
        for part in np.unique(parts)
    ]
    lower_bound, upper_bound = uncertainty_range(tile["code"], threshold)
    candidates = range_search(vectors, adjacency, medoids, lower_bound, beam)

    # Avoid double counting: each pair belongs to a single tile of the lowest cluster id that its nodes share.
    if tile["low_part"][0] != tile["high_part"][0]:
        candidates &= parts[:, None] != parts
    left, right = np.divmod(np.flatnonzero(candidates), len(tile))
    memberships = _cluster_membership_matrix(tile["homes"])
    for lower_cluster_ids in np.where(
        memberships < tile["cluster"][0].as_py(), memberships, -1
    ):
        left_cluster_ids = lower_cluster_ids[left]
        shares_lower_cluster = np.zeros(len(left), bool)
        for cluster_ids in memberships:
            shares_lower_cluster |= left_cluster_ids == cluster_ids[right]
        left = left[~shares_lower_cluster]
        right = right[~shares_lower_cluster]

    confirmed = pair_dot_products(vectors, left, right) > upper_bound
    partners = _pack_pair_bitmaps(left[~confirmed], right[~confirmed], len(tile))
    columns = (
        to_link_columns(tile, left[confirmed], right[confirmed])
        | {key: tile[key] for key in _TILE_KEYS}
        | {"partners": partners}
    )
    return pa.record_batch(columns).filter(
        pc.or_(columns["n_links"] > 0, partners.is_valid())
    )


def _pack_pair_bitmaps(left: np.ndarray, right: np.ndarray, n_nodes: int) -> pa.Array:
    is_paired = np.zeros(n_nodes, bool)
    is_paired[left] = is_paired[right] = True
    indices = np.cumsum(is_paired) - 1
    pairs = np.zeros((is_paired.sum(), is_paired.sum()), bool)
    pairs[indices[left], indices[right]] = True
    bits = np.packbits(pairs, axis=1)
    return to_binary_array(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]).take(
        pa.array(indices, mask=~is_paired)
    )


def _verify(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    tile = tile.sort_by("node")
    pairs = np.unpackbits(
        flatten_bytes(tile["partners"])[0].reshape(len(tile), -1),
        axis=1,
        count=len(tile),
    )
    left, right = np.divmod(np.flatnonzero(pairs), len(tile))
    vectors = scaled(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    verified = (
        pair_dot_products(vectors, left, right) / (norms[left] * norms[right])
        >= threshold
    )
    columns = to_link_columns(tile, left[verified], right[verified])
    return pa.record_batch(columns).filter(columns["n_links"] > 0)
