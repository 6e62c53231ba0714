"""Tests for near-duplicate embedding detection, compared with all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from kerbcount.llm.embedding_dedup import Search, near_duplicate_vectors
from kerbcount.llm.queries import embedding_classes
from kerbcount.llm.tables import read_embeddings
from tests.llm.support import min_component_ids, sorted_rows, with_conflicting_columns


def table(spark, rows, element_type="float"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    unit_vectors = normalize(np.array(vectors, np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    degrees = adjacency.sum(axis=1).tolist()
    return sorted_rows(
        (i, n, min_id, i == min_id) for i, n, min_id in zip(ids, degrees, component_ids)
    )


@pytest.mark.parametrize("cell_rows", [512, 16])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(4)
    base = normalize(rng.standard_normal((300, 64)))
    cluster = make_vectors_at_cosine(base[[0] * 150], 0.985, rng)
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    vectors = np.vstack(
        [
            base,
            cluster,
            cluster[:30],
            *chain,
            make_vectors_at_cosine(base[2:50], 0.899, rng),
        ]
    )
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), cell_rows=cell_rows
    )
    assert sorted_rows(result_df.collect()) == brute_force_dedup(
        list(range(len(vectors))), vectors
    )


@pytest.mark.parametrize(("recall", "least"), [(0.999, 0.995), (0.9, 0.88)])
def test_meets_target_recall_at_similarity_threshold(spark, recall, least):
    rng = np.random.default_rng(5)
    base = normalize(rng.standard_normal((1500, 64)))
    vectors_df = table(
        spark,
        enumerate(
            np.vstack([base, make_vectors_at_cosine(base, 0.9001, rng)]).tolist()
        ),
    )
    result_df = near_duplicate_vectors(vectors_df, recall=recall, cell_rows=128)
    assert result_df.filter("n_links = 1").count() >= least * 3000


def test_collision_filter_prunes_most_unrelated_pairs():
    search = Search.calibrate(10**9, 0.9, 0.999, lines=32, cell_rows=512, seed=0)
    vectors = np.random.default_rng(6).standard_normal((600, 64))
    assert (
        search.collisions(vectors[:300], vectors[300:]) >= search.min_collisions
    ).mean() < 0.01


def test_handles_edge_case_vectors_ids_and_exact_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1.0, 0.0, 0.0]),
        *[(30, [0.0, 1e300])] * 2,
        (None, [0.0, 1e-300]),
        (None, [-1.0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, "double"))
    )
    singletons = [(i, 0, i, True) for i in [*range(12), 22]]
    linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (None, 2, 30, False),
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(
        [*singletons, *linked, (None, 0, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [])).collect() == []


def test_job_matches_brute_force_on_full_table(spark, sample_dir):
    ids, vectors = zip(
        *read_embeddings(spark, sample_dir).select("vec_id", "embedding").collect()
    )
    assert sorted_rows(
        embedding_classes(spark, sample_dir).collect()
    ) == brute_force_dedup(ids, vectors)
