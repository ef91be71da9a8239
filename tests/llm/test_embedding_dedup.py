from itertools import combinations

import numpy as np
import pytest

from partsflow.llm import queries
from partsflow.llm.embedding_dedup import (
    cosine_upper_bounds,
    cluster_embeddings,
    quantise,
    normalize_vectors,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import index_by_id, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def compare_all_pairs(rows: list[tuple]) -> dict:
    vectors = [(vec_id, np.array(values), label) for vec_id, values, label in rows]
    edges = [
        (left_id, right_id)
        for (left_id, x, left_label), (right_id, y, right_label) in combinations(
            vectors, 2
        )
        if left_label == right_label and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93
    ]
    component_ids = brute_force.find_connected_components(
        (row[0] for row in rows), edges
    )
    return {
        node: (node, sum(node in edge for edge in edges), root, node == root)
        for node, root in component_ids.items()
    }


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    gaussian = normalize_vectors(rng.normal(size=(200, dimensions)))
    heavy_tailed = normalize_vectors(rng.standard_cauchy((200, dimensions)))
    unit_vectors = np.vstack([gaussian, heavy_tailed])
    slack = (
        cosine_upper_bounds(quantise(unit_vectors), quantise(unit_vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert slack.min() >= 0 and slack[:200, :200].max() < 0.03


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    # This noise level puts most within-cluster cosine similarities close to the threshold.
    vectors = rng.normal(size=(6, 32))[rng.integers(6, size=240)] + rng.normal(
        scale=0.3, size=(240, 32)
    )
    vectors = np.vstack([vectors, vectors[rng.integers(3, size=120)]])
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 2))
        for vec_id, vector in zip(rng.permutation(360), vectors)
    ]
    assert index_by_id(
        cluster_embeddings(table(spark, rows), block_rows=block_rows)
    ) == compare_all_pairs(rows)


def test_tiles_with_an_empty_side_add_no_edges(spark):
    rows = [(vec_id, [1.0, vec_id / 10], 1) for vec_id in range(12)]
    assert index_by_id(
        cluster_embeddings(table(spark, rows), block_rows=1)
    ) == compare_all_pairs(rows)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    isolated_rows = [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    connected_rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e-200, 2e-200], 1),
        (3, [1e200, 2e200], 1),
    ]
    assert_same_rows(
        cluster_embeddings(table(spark, rows + isolated_rows + connected_rows)),
        [(row[0], 0, row[0], True) for row in rows + isolated_rows]
        + [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
    )
    assert cluster_embeddings(table(spark, [])).collect() == []


def test_embedding_duplicates_query_matches_brute_force(spark, small_folder):
    rows = (
        spark.read.parquet(f"{small_folder}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert index_by_id(
        queries.embedding_duplicates(spark, small_folder)
    ) == compare_all_pairs(rows)
