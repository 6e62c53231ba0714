"""Approximate k-nearest neighbours, with a search cost per point independent of the table size.

Each of several random-projection trees recursively bisects the points until its leaves are small
enough for brute-force search (Dasgupta and Freund, STOC 2008). One NN-descent pass over neighbours
of neighbours then recovers most of the pairs that the splits separated (Dong et al., WWW 2011).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.sources.storage import materialize, scratch_folder

# The upper levels of each tree are split in Spark, at these quantiles of a branch's projections.
_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
_TIE_BREAK_EPSILON = 1e-21


def nearest_neighbours(
    points: DataFrame,
    count: int,
    num_trees: int = 6,
    leaf_rows: int = 128,
    task_rows: int = 100_000,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each point (`id`, `vector`).

    Returns each neighbour's rank (`place`), id (`other`) and exact `distance`. A point is compared
    with at most `num_trees` leaves of `leaf_rows` points, and with the neighbours of its top
    3 * `count` candidates. No task holds much more than `task_rows` points, even with duplicates.
    """
    num_candidates = 3 * count

    def search(branch_pdf: pd.DataFrame) -> pd.DataFrame:
        return _search_branch(branch_pdf, num_candidates, max(leaf_rows, 2 * count + 2))

    with scratch_folder(points.sparkSession, "neighbours") as scratch_dir:
        points = materialize(points.select("id", "vector"), scratch_dir)
        branches = _partition_into_branches(
            points, num_trees, task_rows, scratch_dir
        ).groupBy("tree", "branch")
        candidates = branches.applyInPandas(
            search, "id long, other long, distance double"
        )
        candidates = materialize(
            _top_k_candidates(candidates, num_candidates).drop("place"), scratch_dir
        )

        second_hop = candidates.select(
            F.col("id").alias("other"), F.col("other").alias("further")
        )
        pairs = candidates.join(second_hop, "other").selectExpr(
            "id", "further AS other"
        )
        pairs = pairs.where("id <> other").distinct()
        vector_pairs = pairs.join(points, "id").join(
            points.toDF("other", "there"), "other"
        )
        sq_diffs = F.zip_with("vector", "there", lambda a, b: (a - b) * (a - b))
        distances = vector_pairs.select(
            "id", "other", F.sqrt(_array_sum(sq_diffs)).alias("distance")
        )
        return materialize(_top_k_candidates(candidates.unionByName(distances), count))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _top_k_candidates(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated = candidates.groupBy("id", "other").agg(
        F.min("distance").alias("distance")
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    ranked = deduplicated.select("id", rank.alias("place"), "other", "distance")
    return ranked.where(F.col("place") <= count)


def _partition_into_branches(
    points: DataFrame, num_trees: int, task_rows: int, scratch_dir: str
) -> DataFrame:
    """Replicate each point per `tree` and assign it to a `branch` small enough for one task."""
    tree = F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
    assigned = points.select(
        "*", tree.alias("tree"), F.lit(1).cast("long").alias("branch")
    )
    products = F.transform(
        "vector", lambda x, axis: x * F.hash("tree", "branch", axis) / 2**31
    )
    # Break ties with a tiny id-based jitter so that duplicate points can also be split.
    projection = _array_sum(products) + _TIE_BREAK_EPSILON * F.hash(
        "id", "tree", "branch"
    )
    for _ in range(
        math.ceil(
            math.log(max(1, points.count() / task_rows), len(_SPLIT_QUANTILES) + 1)
        )
    ):
        projected = materialize(assigned.withColumn("height", projection), scratch_dir)
        boundaries = F.percentile_approx("height", _SPLIT_QUANTILES).alias("cuts")
        splits = materialize(
            projected.groupBy("tree", "branch").agg(boundaries), scratch_dir
        )
        bucket = F.size(F.filter("cuts", lambda boundary: boundary < F.col("height")))
        child_id = (F.col("branch") * (len(_SPLIT_QUANTILES) + 1) + bucket).alias(
            "branch"
        )
        assigned = projected.join(splits, ["tree", "branch"]).select(
            "id", "vector", "tree", child_id
        )
    return assigned


def split_into_leaves(
    vectors: np.ndarray, leaf_rows: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices, bisecting along the line through two random branch points."""
    stack = [np.arange(len(vectors))]
    while stack:
        indices = stack.pop()
        if len(indices) <= leaf_rows:
            yield indices
        else:
            a, b = vectors[rng.choice(indices, 2, replace=False)]
            direction = a - b if (a != b).any() else rng.standard_normal(len(a))
            stack += np.array_split(
                indices[np.argsort(vectors[indices] @ direction)], 2
            )


def _search_branch(
    branch_pdf: pd.DataFrame, count: int, leaf_rows: int
) -> pd.DataFrame:
    """Find each point's nearest neighbours within its leaf by brute force."""
    branch_pdf = branch_pdf.sort_values("id")
    ids = branch_pdf["id"].to_numpy()
    vectors = np.stack(branch_pdf["vector"])
    rng = np.random.default_rng(branch_pdf[["tree", "branch"]].iloc[0].to_list())
    leaf_results = []
    for indices in split_into_leaves(vectors, leaf_rows, rng):
        distances = np.linalg.norm(vectors[indices, None] - vectors[indices], axis=2)
        np.fill_diagonal(distances, np.inf)
        nearest = np.argsort(distances, axis=1)[:, : min(count, len(indices) - 1)]
        columns = {
            "id": np.repeat(ids[indices], nearest.shape[1]),
            "other": ids[indices][nearest].ravel(),
            "distance": np.take_along_axis(distances, nearest, axis=1).ravel(),
        }
        leaf_results.append(pd.DataFrame(columns))
    return pd.concat(leaf_results)
