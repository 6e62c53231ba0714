"""Route summaries for a directed graph in which every node has at most one successor.

Routes are never enumerated, since that takes space quadratic in their length. Instead, each node
has one row summarizing a *path*, a prefix of its route: its `length`, the next node after it
(`beyond`, null at a terminal node), its `best` node and its minimum node id (`lowest`). Pointer
jumping joins each path to the one starting at `beyond`, so path lengths grow geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbcount.sources.storage import materialize, scratch_folder

# Factor by which each path grows between materializations.
_GROWTH_FACTOR = 4


def summarize_routes(nodes: DataFrame) -> DataFrame:
    """Follow `next` from every `node` until reaching a terminal, unknown or already visited node.

    Returns each node's `route_length` (including itself), the `best_node` on its route and the
    `hops` to it. The best node has the highest `score` (`best_score`); ties go to the nearest.
    """
    known_nodes = nodes.select(F.col("node").alias("beyond"))
    initial_best = F.struct(
        (-F.col("score")).alias("rank"), F.lit(0).cast("long").alias("hops"), "node"
    )
    paths = nodes.join(known_nodes, F.col("next") == F.col("beyond"), "left").select(
        "node",
        "beyond",
        F.lit(1).cast("long").alias("length"),
        initial_best.alias("best"),
        F.col("node").alias("lowest"),
    )
    with scratch_folder(nodes.sparkSession, "routes") as scratch_dir:
        paths = materialize(paths, scratch_dir)
        routes = _extend_until_converged(paths, scratch_dir)
        lengths = _extend_to_terminal_nodes(
            _collapse_cycles(paths, routes), scratch_dir
        )
        summary = routes.drop("length").join(lengths.select("node", "length"), "node")
        return materialize(
            summary.select(
                "node",
                F.col("length").alias("route_length"),
                F.col("best.node").alias("best_node"),
                F.col("best.hops").alias("hops"),
                (-F.col("best.rank")).alias("best_score"),
            )
        )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path by a factor of `_GROWTH_FACTOR`; `changed` flags a new `best` or `lowest`."""
    next_paths = paths.select(
        F.col("node").alias("start"),
        F.struct("beyond", "length", "best", "lowest").alias("onward"),
    )
    candidate_hops = F.col("length") + F.col("onward.best.hops")
    candidate_best = F.col("onward.best").withField("hops", candidate_hops)
    updates = {
        "beyond": F.col("onward.beyond"),
        "length": F.col("length") + F.coalesce("onward.length", F.lit(0)),
        "best": F.least("best", candidate_best),
        "lowest": F.least("lowest", "onward.lowest"),
    }
    extended = paths.withColumn("before", F.struct("best", "lowest"))
    # Completed routes use their own node as the join key to avoid skew on the null key.
    join_cond = (F.coalesce("beyond", "node") == F.col("start")) & F.col(
        "beyond"
    ).isNotNull()
    for _ in range(_GROWTH_FACTOR - 1):
        extended = (
            extended.join(next_paths, join_cond, "left")
            .withColumns(updates)
            .drop("start", "onward")
        )
    changed = F.struct("best", "lowest") != F.col("before")
    return extended.withColumn("changed", changed).drop("before")


def _extend_until_converged(paths: DataFrame, scratch_dir: str) -> DataFrame:
    """Extend paths until no summary changes and each ends at a terminal node or in a cycle.

    The frontier (the distinct `beyond` nodes) shrinks until it contains only cycle nodes.
    """
    prev_frontier_size = None
    while True:
        paths = materialize(_extend_paths(paths), scratch_dir)
        frontier_size, num_changed = paths.agg(
            F.count_distinct("beyond"), F.count_if("changed")
        ).first()
        if frontier_size == 0 or (
            frontier_size == prev_frontier_size and num_changed == 0
        ):
            return paths
        prev_frontier_size = frontier_size


def _collapse_cycles(initial_paths: DataFrame, converged_paths: DataFrame) -> DataFrame:
    """Convert each cycle node into a terminal node whose `length` is the cycle length."""
    cycle_nodes = converged_paths.select(F.col("beyond").alias("node")).distinct()
    members = converged_paths.join(cycle_nodes, "node").select(
        "node", F.col("lowest").alias("ring")
    )
    cycle_lengths = members.groupBy("ring").agg(F.count("*").alias("ring_length"))
    updates = {
        "beyond": F.when(F.col("ring_length").isNull(), F.col("beyond")),
        "length": F.coalesce("ring_length", "length"),
    }
    joined = initial_paths.join(members.join(cycle_lengths, "ring"), "node", "left")
    return joined.withColumns(updates).drop("ring", "ring_length")


def _extend_to_terminal_nodes(paths: DataFrame, scratch_dir: str) -> DataFrame:
    paths = materialize(paths, scratch_dir)
    while not paths.filter(F.col("beyond").isNotNull()).isEmpty():
        paths = materialize(_extend_paths(paths), scratch_dir)
    return paths
