"""Similarity join helpers: tiling to bound the work per task, and connected components."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.frames import materialize_and_clean_shuffle
from kerbcount.llm.sequences import mix64

TILE = ["low_block", "high_block"]
EDGES_PER_TASK = 500_000


def with_tiles(
    df: DataFrame, bucket_cols: Sequence[str], block_rows: int, scratch: str
) -> DataFrame:
    """Split skewed buckets so that every pair of rows in a bucket still shares a small `TILE`.

    Each bucket is hash-partitioned by `node` into blocks of about `block_rows` rows. Each row gets
    a `block` column and is replicated for every pair of blocks that includes its own.
    """
    blocks_expr = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    skewed_buckets = materialize_and_clean_shuffle(
        df.groupBy(*bucket_cols).agg(blocks_expr).filter("blocks > 1"), scratch
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        df.join(skewed_buckets, list(bucket_cols), "left")
        .withColumn("block", F.pmod(F.hash("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (src, dst) and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def with_components(
    members: DataFrame,
    edges: DataFrame,
    scratch: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label each (`node`, `id`) row with its `component` and its smallest id, `component_id`.

    The graph of edges (`a`, `b`) is contracted until no edges remain. In each iteration, every task
    finds the connected components of about `edges_per_task` edges and proposes the lowest-ranked
    node of each as its leader. A node merges into its lowest-ranked candidate. Ranks are rehashed
    every iteration, so even a long chain shrinks by a constant fraction. Members with a null node
    remain singletons.
    """
    mappings = []
    for seed in itertools.count():
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize_and_clean_shuffle(
            canonical_edges.filter("a <> b").distinct(), scratch
        )
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        mappings.append(
            materialize_and_clean_shuffle(
                _choose_leaders(edges.repartition(n_partitions), seed), scratch
            )
        )
        if n_partitions == 1:
            break
        contracted = edges.join(mappings[-1].toDF("a", "x"), "a").join(
            mappings[-1].toDF("b", "y"), "b"
        )
        edges = contracted.select("x", "y").toDF("a", "b")

    labels = mappings.pop()
    for mapping in [
        *reversed(mappings),
        members.withColumn("component", F.col("node")),
    ]:
        final_labels = labels.select("node", "component").toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left")
        labels = labels.withColumn("component", F.coalesce("final", "component")).drop(
            "final"
        )
    labels = materialize_and_clean_shuffle(labels)

    min_ids = materialize_and_clean_shuffle(
        labels.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    components = labels.join(min_ids, "component", "left")
    return components.withColumn("component_id", F.coalesce("component_id", "id"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if endpoints:
            nodes = np.concatenate(endpoints, axis=1)
            ranks = mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)
            sorted_ranks, leader_ranks = local_connected_components(*ranks)
            nodes = nodes.ravel()[np.unique(ranks, return_index=True)[1]]
            leaders = nodes[np.searchsorted(sorted_ranks, leader_ranks)]
            yield pa.record_batch(
                {"node": nodes, "leader": leaders, "rank": leader_ranks}
            )

    candidates = edges.mapInArrow(
        find_local_leaders, "node long, leader long, rank long"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("component"))
