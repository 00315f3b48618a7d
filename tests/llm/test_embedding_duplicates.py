"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from duecall.llm import embedding_duplicates as module
from duecall.llm.embedding_duplicates import find_embedding_duplicates
from duecall.llm.nn_descent import NNDescentConfig, neighbour_graph
from duecall.session import create_small_dataframe
from duecall.sources.scratch import scratch_tables
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import to_multiset


def make_embeddings(spark, rows, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def generate_clusters(cluster_specs, length=24):
    """Generate a Gaussian cluster around a random centre for each (size, standard deviation)."""
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=length) + rng.normal(0, std, (n, length))
        for n, std in cluster_specs
    ]
    return np.concatenate(clusters).astype(np.float32)


def build_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(unit_vectors), dtype=bool)


def test_matches_brute_force_cosine_similarity(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_POINTS", 40)
    cluster_specs = [(300, 0.1), (250, 0.25), (200, 0.0), (25, 0.1), (12, 0.1)]
    vectors = generate_clusters(cluster_specs + [(2, 0.25)] * 60 + [(1, 0)] * 300)
    vectors = np.concatenate([vectors, vectors[::7]])
    rng = np.random.default_rng(1)
    ids = rng.permutation(len(vectors)) - 50
    labels = (rng.random(len(vectors)) < 0.1) * 1
    adjacency = build_adjacency_matrix(vectors, labels)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (n, degree, components[n], components[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    result_df = find_embedding_duplicates(make_embeddings(spark, rows))
    assert to_multiset(result_df.drop("audited_recall")) == to_multiset(expected)


@pytest.mark.parametrize("size, path", [(2000, [15, 36]), (300, [15, 33, 54, 72])])
def test_merges_clusters_connected_by_single_edge(spark, monkeypatch, size, path):
    # The path holds the angles, in degrees, of points on a circle between the two clusters.
    # Its middle pair is the bridge edge that connects them.
    angles = np.radians([0] * size + path + [path[-1] + 15] * size)
    vectors = np.random.default_rng(0).normal(0, 0.004, (len(angles), 24))
    vectors[:, :2] = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = vectors.astype(np.float32)
    adjacency = build_adjacency_matrix(vectors, np.zeros(len(vectors)))
    midpoint = len(vectors) // 2
    assert adjacency[:midpoint, midpoint:].sum() == 1

    def build_graph_without_bridge(*args):
        edges_df, recall = neighbour_graph(*args)
        return edges_df.where(f"(id < {midpoint}) = (other < {midpoint})"), recall

    monkeypatch.setattr(module, "neighbour_graph", build_graph_without_bridge)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_embedding_duplicates(make_embeddings(spark, rows))
    expected = [
        (vec_id, degree, 0, vec_id == 0)
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert to_multiset(result_df.drop("audited_recall")) == to_multiset(expected)


def test_recall_audit_detects_undercounts_and_split_components(spark):
    def compute_recall(num_neighbours, get_component_id):
        rows = [
            (n, 0, [1.0, n / 1000], 1, num_neighbours, get_component_id(n))
            for n in range(100)
        ]
        base_schema = (
            "id long, space long, embedding array<double>, copies long, partners long"
        )
        points_df = create_small_dataframe(
            spark, rows, f"{base_schema}, component_id long"
        )
        return module._audit_final_recall(points_df, 0.93, 10)

    assert compute_recall(99, lambda n: 0) == 1
    assert compute_recall(50, lambda n: 0) == 50 / 99
    assert compute_recall(99, lambda n: n % 2) == 49 / 99


def test_nn_descent_improves_poor_initial_graph_and_grows_full_neighbour_lists(spark):
    vectors = generate_clusters([(14, 0.12)] * 20 + [(2, 0.2)] * 200, length=12)
    adjacency = build_adjacency_matrix(vectors, np.zeros(len(vectors)))
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())]
    points_df = create_small_dataframe(
        spark, rows, "id long, space long, embedding array<float>"
    )
    with scratch_tables(spark) as write_scratch:
        initial_graph, final_graph = (
            neighbour_graph(
                points_df,
                0.93,
                NNDescentConfig(6, orderings=2, reach=2, max_passes=n),
                write_scratch,
            )
            for n in (0, 30)
        )
        assert (
            initial_graph.edges.where("cosine >= 0.93").count() < 0.6 * adjacency.sum()
        )
        assert final_graph.edges.where("cosine >= 0.93").count() == pytest.approx(
            final_graph.recall * adjacency.sum()
        )
        assert final_graph.recall >= 0.99
        assert {6, 24} <= {row.capacity for row in final_graph.edges.collect()}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    singletons = [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0], 1),
    ]
    duplicates = [(30, [1.0, 1.0], 1)] * 2 + [
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    embeddings_df = make_embeddings(
        spark,
        [*invalid_rows, *singletons, *duplicates, (None, [1.0, 1.0], 1)],
        "double",
    )
    expected = [(n, 0, n, True, 1.0) for n, _, _ in invalid_rows + singletons]
    expected += [(n, 3, 30, n == 30, 1.0) for n, _, _ in duplicates]
    assert to_multiset(find_embedding_duplicates(embeddings_df)) == to_multiset(
        expected
    )
    assert find_embedding_duplicates(embeddings_df.limit(0)).isEmpty()
