"""Tests comparing the distributed algorithms with brute-force results on adversarial inputs."""

import random

import numpy as np
import pandas as pd
import pytest

from kerbcount.operators.components import connected_components
from kerbcount.operators.histograms import histogram, sigma_clip
from kerbcount.operators.nearest import split_into_leaves, nearest_neighbours
from kerbcount.operators.routes import summarize_routes
from tests.support import rows


def test_connected_components_on_long_path_star_and_random_graph(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, 1000 + n) for n in range(300)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected.update(
            dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
        )

    labels = dict(
        rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert labels.keys() == expected.keys()
    assert all(label in expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == len(set(expected.values()))


def test_summarize_routes_handles_long_chains_cycles_and_merges(spark):
    rng = random.Random(2)
    successors = {n: n + 1 for n in range(150)} | {150: 83}
    successors |= {n: n - 1 for n in range(201, 270)} | {200: None, 300: 300, 301: 999}
    successors |= {n: rng.randrange(400, 500) for n in range(400, 500)}
    scores = {node: rng.choice([0, 0, 0, 1, 2, node % 50]) for node in successors}

    def traverse_route(node):
        route = []
        while node in successors and node not in route:
            route.append(node)
            node = successors[node]
        best_node = max(route, key=scores.get)
        return (
            route[0],
            len(route),
            best_node,
            route.index(best_node),
            scores[best_node],
        )

    nodes = [(node, successors[node], scores[node]) for node in successors]
    actual = summarize_routes(
        spark.createDataFrame(nodes, "node long, next long, score long")
    )
    assert rows(actual) == sorted(map(traverse_route, successors))


def test_sigma_clip_converges_and_keeps_values_at_exactly_three_sigma(spark):
    groups = {
        "peeled one by one": [0] * 40 + [3**power for power in range(1, 20)],
        "exactly on the limit": [0] * 9 + [10],
        "just beyond it": [0] * 10 + [10],
        "extreme": [2**31 - 1] * 30 + [-(2**31)],
        "alone": [5],
    }
    volumes = [(name, volume) for name, values in groups.items() for volume in values]
    bins = histogram(
        spark.createDataFrame(volumes, "name string, volume int"), ["name"]
    )
    assert rows(
        sigma_clip(bins, ["name"]).select("name", "records", "removed", "max_volume")
    ) == [
        ("alone", 1, 0, 5),
        ("exactly on the limit", 10, 0, 10),
        ("extreme", 30, 1, 2**31 - 1),
        ("just beyond it", 10, 1, 0),
        ("peeled one by one", 40, 19, 0),
    ]


@pytest.mark.parametrize(
    ("size", "task_rows"), [(1, 100), (3, 100), (600, 1000), (600, 100)]
)
def test_nearest_neighbours_with_duplicate_points(spark, size, task_rows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(size, 6)) + 5 * rng.integers(0, 3, size=(size, 1))
    vectors[: size // 3] = vectors[0]
    vectors[-1] += 100
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    points = spark.createDataFrame(list(enumerate(vectors.tolist())), ["id", "vector"])

    result = nearest_neighbours(points, count=3, leaf_rows=16, task_rows=task_rows)
    actual = pd.DataFrame(rows(result), columns=result.columns)
    assert (
        len(actual)
        == len(actual.drop_duplicates(["id", "other"]))
        == size * min(3, size - 1)
    )
    for point, rank, neighbour, distance in actual.itertuples(index=False):
        assert point != neighbour
        assert distance == pytest.approx(exact_distances[point, neighbour])
    nearest_distances = np.sort(exact_distances)[list(actual.id), list(actual.place)]
    assert (actual.distance > 1.2 * nearest_distances + 1e-9).sum() <= 0.01 * len(
        actual
    )


def test_nearest_neighbours_in_high_dimensions(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 24))
    points = spark.createDataFrame(list(enumerate(vectors.tolist())), ["id", "vector"])
    actual = rows(nearest_neighbours(points, count=3, task_rows=2000).where("id < 300"))
    exact = [
        np.sort(np.linalg.norm(vectors - vector, axis=1)) for vector in vectors[:300]
    ]
    assert len(actual) == 900
    assert (
        np.mean([distance <= 1.2 * exact[i][rank] for i, rank, _, distance in actual])
        > 0.98
    )


@pytest.mark.parametrize("size", [3000, 30_000, 300_000])
def test_candidates_per_point_do_not_grow_with_table_size(size):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(size, 24))
    vectors[: size // 3] = vectors[0]
    leaf_sizes = [len(leaf) for leaf in split_into_leaves(vectors, 128, rng)]
    assert sum(leaf_sizes) == size and 64 <= min(leaf_sizes) <= max(leaf_sizes) <= 128
