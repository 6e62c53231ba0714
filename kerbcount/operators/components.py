"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.sources.storage import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    In each iteration, every node merges into the node with the lowest hash among itself and its
    neighbours. This removes a constant fraction of the nodes on average, so the iteration count is
    logarithmic in component size, regardless of diameter. The edge list never grows, and no task
    holds a whole component or neighbourhood.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        edges = materialize(edges.select("a", "b"), scratch_dir)
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize(_choose_leaders(edges, seed=len(mappings)), scratch_dir)
            )
            edges = materialize(_contract_edges(edges, mappings[-1]), scratch_dir)

        labels = mappings.pop()
        for leaders in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = leaders.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    labelled_edges = edges.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    cross_edges = labelled_edges.filter(F.col("x") != F.col("y"))
    return cross_edges.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()
