import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aftertaste.llm import cosines, queries
from aftertaste.llm.byte_codes import decode, uncertainty_range, encode
from aftertaste.llm.embedding_dedup import (
    GraphSearchConfig,
    assign_clusters,
    find_similar_embeddings,
)
from aftertaste.llm.frames import materialise
from aftertaste.llm.proximity_graph import RANDOM_EDGES, range_search, robust_prune
from aftertaste.plans.batches import to_list_array
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

AUDIT_COLUMNS = ("audit_recall", "audit_links")


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def make_vectors_with_duplicates() -> np.ndarray:
    """Generate unrelated vectors, pairs near the threshold, exact duplicates and two connected dense clusters."""
    rng = np.random.default_rng(1)
    unrelated = rng.normal(size=(1500, 32))
    centre = rng.normal(size=32)
    dense_clusters = [
        centre + offset + 0.02 * rng.normal(size=(250, 32))
        for offset in 0.15 * rng.normal(size=(2, 32))
    ]
    near_duplicates = unrelated[:400] + rng.uniform(0.1, 0.6, (400, 1)) * rng.normal(
        size=(400, 32)
    )
    return rng.permutation(
        np.vstack(
            [
                unrelated,
                near_duplicates,
                *dense_clusters,
                unrelated[:20],
                unrelated[:20],
            ]
        )
    ).astype(np.float32)


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_small_shards_give_high_recall_and_no_false_positives(spark, many_partitions):
    vectors = make_vectors_with_duplicates()
    config = GraphSearchConfig(
        shard_size=128, overlap=3, audit_every=1, target_recall=0.99
    )
    rows = sorted(
        collect_rows(
            find_similar_embeddings(
                make_embeddings_df(spark, enumerate(vectors.tolist())), search=config
            )
        )
    )
    _, degrees, component_ids, _, audit_recall, audit_links = map(np.array, zip(*rows))
    adjacency = exact_adjacency_matrix(vectors)
    true_degrees = adjacency.sum(axis=1)
    roots = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.999 * true_degrees.sum()
    _, unique_indices, n_copies = np.unique(
        vectors, axis=0, return_index=True, return_counts=True
    )
    retrieved, relevant = (
        counts[unique_indices] - n_copies + 1 for counts in (degrees, true_degrees)
    )
    assert (
        audit_recall[0] >= 0.99
        and abs(
            audit_recall[0] - np.mean(retrieved[relevant > 0] / relevant[relevant > 0])
        )
        < 1e-5
    )
    assert audit_links[0] == relevant.sum()
    assert all(
        roots[component_id] == roots[node]
        for node, component_id in enumerate(component_ids)
    )
    assert (
        np.mean(component_ids == [roots[node] for node in range(len(vectors))]) > 0.99
    )


def make_unrelated_vectors(
    n_vectors: int, dim: int, mean_cosine: float, n_topics: int = 1
) -> np.ndarray:
    """Generate vectors around `n_topics` directions, with most of them assigned to the first."""
    rng = np.random.default_rng(dim)
    topics = rng.normal(size=(n_topics, dim))[
        np.minimum(rng.geometric(0.6, n_vectors), n_topics) - 1
    ]
    return (
        mean_cosine**0.5 * topics
        + (1 - mean_cosine) ** 0.5 * rng.normal(size=topics.shape)
    ).astype(np.float32)


def vectors_to_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": to_list_array(vectors)}
        )
    )


@pytest.mark.parametrize(
    ("width", "mean_cosine", "fit_sample"),
    [(768, 0, 4000), (384, 0.6, 4000), (384, 0.6, 2)],
    ids=str,
)
def test_cluster_size_is_bounded_for_high_dimensional_and_anisotropic_vectors(
    spark, width, mean_cosine, fit_sample
):
    config = GraphSearchConfig(shard_size=128, fit_sample=fit_sample)
    assignment_counts = []
    points_df = materialise(
        vectors_to_df(spark, make_unrelated_vectors(4000, width, mean_cosine)).toDF(
            "node", "vector"
        )
    )
    for n_vectors in (2000, 4000):
        assigned_df = assign_clusters(
            points_df.where(f"node < {n_vectors}").withColumn("n_copies", F.lit(1)),
            0.9,
            config,
        )
        cluster_sizes = [
            size
            for _, size in collect_rows(
                assigned_df.select(F.explode("homes")).groupBy("col").count()
            )
        ]
        assert (
            max(cluster_sizes) <= 2 * config.shard_size
            and assigned_df.count() == n_vectors
        )
        assignment_counts.append(sum(cluster_sizes))
    assert assignment_counts[1] < 2.3 * assignment_counts[0]


def test_search_from_medoids_finds_pairs_and_dense_group_in_split_clusters(
    spark, caplog
):
    rng = np.random.default_rng(2)
    unrelated = make_unrelated_vectors(3000, 384, 0.6, n_topics=5)
    near_duplicates = unrelated[:600] + rng.uniform(0.2, 0.5, (600, 1)) * rng.normal(
        size=(600, 384)
    )
    vectors = np.vstack(
        [unrelated, near_duplicates, unrelated[-1] + 0.1 * rng.normal(size=(600, 384))]
    ).astype(np.float32)
    config = GraphSearchConfig(
        shard_size=128, fit_sample=30, target_recall=0.9, max_widenings=0, audit_every=1
    )
    rows = sorted(
        find_similar_embeddings(vectors_to_df(spark, vectors), search=config).collect()
    )
    degrees = np.array([row.n_links for row in rows])
    true_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= true_degrees).all() and degrees[
        :600
    ].sum() >= 0.9 * true_degrees[:600].sum() > 400
    assert "searched exactly" not in caplog.text and {
        row.component_id for row in rows[-600:]
    } == {2999}


def test_falls_back_to_exact_search_when_recall_is_below_target(
    spark, few_hot_keys, monkeypatch, caplog
):
    monkeypatch.setattr(cosines, "TILE_SIDE", 700)
    monkeypatch.setattr(cosines, "QUERY_BLOCK_NUMBERS", 3000)
    vectors = make_vectors_with_duplicates()
    low_recall_config = GraphSearchConfig(
        shard_size=32, overlap=1, degree=1, beam=1, audit_every=10, max_widenings=0
    )
    result_df = find_similar_embeddings(
        vectors_to_df(spark, vectors), search=low_recall_config
    )
    adjacency = exact_adjacency_matrix(vectors)
    roots = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    assert_same_rows(
        result_df.drop("audit_links"),
        [(i, adjacency[i].sum().item(), r, i == r, 1.0) for i, r in roots.items()],
    )
    assert "searched exactly" in caplog.text


def test_recall_is_null_when_audited_vectors_have_no_neighbours(spark):
    result_df = find_similar_embeddings(
        make_embeddings_df(spark, [(0, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1])])
    )
    assert_same_rows(
        result_df.select("n_links", *AUDIT_COLUMNS),
        [(0, None, 0), (1, None, 0), (1, None, 0)],
    )


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e30, 1e29]),
        (22, [1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [0.0, 1.0]),
        (25, [2.0]),
        (26, [5.0]),
    ]
    expected = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 23, 24]]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    assert_same_rows(
        find_similar_embeddings(make_embeddings_df(spark, rows)).drop(*AUDIT_COLUMNS),
        expected,
    )


def test_pairs_within_quantisation_error_are_rescored_at_full_precision(spark):
    threshold_angle = np.arccos(0.9)
    angles = [0, threshold_angle - 1e-5, np.pi, np.pi + threshold_angle + 1e-5]
    rows = enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    assert_same_rows(
        find_similar_embeddings(make_embeddings_df(spark, rows)).drop(*AUDIT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("width", [1, 2, 64, 1000])
def test_uncertainty_range_bounds_quantisation_error(width):
    vectors = np.random.default_rng(width).standard_t(3, size=(60, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = encode(pa.array(vectors.tolist()))
    low, high = np.array(
        [
            uncertainty_range(codes, cosine)
            for cosine in np.clip(unit_vectors @ unit_vectors.T, -1, 1).ravel()
        ]
    ).T
    quantised_cosines = (decode(codes) @ decode(codes).T).ravel()
    assert ((low <= quantised_cosines) & (quantised_cosines <= high)).all()


def test_robust_prune_prefers_diverse_neighbour_over_nearer_occluded_one():
    angles = np.array([0, 0.1, 0.2, -0.5], np.float32)
    neighbours = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=3, alpha=1.2
    )
    assert neighbours[0, :-RANDOM_EDGES].tolist() == [1, 3, -1]


def random_unit_vectors(n_nodes: int, dim: int) -> np.ndarray:
    vectors = (
        np.random.default_rng(n_nodes).normal(size=(n_nodes, dim)).astype(np.float32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("n_nodes", "width"), [(1, 4), (2, 4), (150, 3), (150, 32)])
def test_robust_prune_matches_sequential_reference_except_for_near_ties(n_nodes, width):
    unit_vectors = random_unit_vectors(n_nodes, width)
    distances = np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2)

    def select_neighbours(node: int) -> set[int]:
        node_distances, selected = distances[node], []
        candidates = sorted(
            set(range(n_nodes)) - {node}, key=node_distances.__getitem__
        )
        while candidates and len(selected) < 8:
            selected.append(
                min(
                    candidates,
                    key=lambda other: (
                        distances[selected, other] <= node_distances[other]
                    ).any(),
                )
            )
            candidates = [
                other
                for other in candidates
                if 1.2 * distances[selected[-1], other] > node_distances[other]
            ]
        return set(selected)

    actual = robust_prune(unit_vectors, degree=8, alpha=1.2)[:, :-RANDOM_EDGES].tolist()
    assert (
        np.mean(
            [
                set(neighbours) - {-1} == select_neighbours(node)
                for node, neighbours in enumerate(actual)
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize("n_nodes", [1, 64, 300])
def test_range_search_matches_sequential_reference(n_nodes):
    unit_vectors = random_unit_vectors(n_nodes, 5)
    adjacency = np.random.default_rng(0).random((n_nodes, n_nodes)) < 0.03
    expected = np.zeros_like(adjacency)
    for query, similarities in enumerate(unit_vectors @ unit_vectors.T):
        visited, frontier = set(), {0}
        while frontier:
            visited |= frontier
            in_range = {node for node in visited if similarities[node] >= 0.8}
            beam = in_range | set(
                sorted(visited - in_range, key=similarities.__getitem__)[-3:]
            )
            frontier = (
                set(np.nonzero(adjacency[list(beam & frontier)])[1].tolist()) - visited
            )
        expected[query, list(in_range)] = True
    assert (
        range_search(unit_vectors, adjacency, [0], 0.8, beam=3)
        == np.triu(expected | expected.T, 1)
    ).all()


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(find_similar_embeddings(make_embeddings_df(spark, [])))


def test_sample_data_matches_brute_force(spark, small_dir):
    ids, vectors = zip(
        *collect_rows(
            spark.read.parquet(f"{small_dir}/embeddings.parquet").select(
                "vec_id", "embedding"
            )
        )
    )
    expected = zip(ids, exact_adjacency_matrix(np.array(vectors)).sum(axis=1).tolist())
    assert_same_rows(
        queries.embedding_groups(spark, small_dir).select("vec_id", "n_links"), expected
    )
