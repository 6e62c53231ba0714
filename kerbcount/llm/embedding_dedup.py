"""Find near-duplicate vectors by counting collisions on sorted one-dimensional projections.

Based on Huang et al., "Query-aware locality-sensitive hashing" (VLDB 2015). Unit vectors are
projected onto many random lines, and each projection is sorted. A vector collides with those that
fall in a window centred on its own projected value. Cosine similarity is computed only for pairs
with enough collisions, and the minimum count is calibrated to the target recall.

A window covers a fixed fraction of the projected vectors, so counting over a whole table would take
quadratic time. Random hyperplanes therefore partition the table into cells (LSH buckets) of a few
hundred vectors, and projections are sorted within each cell. Each independent partitioning is a
cut (an LSH hash table), and the target recall determines the number of cuts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import map_groups, configure_arrow_batch_size
from kerbcount.llm.frames import materialize_and_clean_shuffle
from kerbcount.llm.linking import (
    TILE,
    local_connected_components,
    with_components,
    with_tiles,
)
from kerbcount.sources.storage import scratch_folder

_CELL = ["dimension", "cut", "cell"]
# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5


@dataclass(frozen=True)
class Search:
    """LSH bucketing and collision-counting parameters for finding pairs at the threshold."""

    threshold: float
    planes: int
    cuts: int
    lines: int
    half_window: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        lines: int,
        cell_rows: int,
        seed: int,
    ) -> "Search":
        """Tune for `recall`, splitting the miss budget evenly between bucketing and counting."""
        miss_budget = (1 - recall) / 2
        planes = math.ceil(math.log2(max(2, n_vectors / cell_rows)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** planes
        cuts = math.ceil(math.log(miss_budget) / math.log1p(-p_same_cell))

        p_hit = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(lines, n) * p_hit**n * (1 - p_hit) ** (lines - n)
            for n in range(lines)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_budget, "right"))
        half_window = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
        return cls(threshold, planes, cuts, lines, half_window, min_collisions, seed)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each cut, built from one sign bit per hyperplane."""
        sign_bits = vectors @ self._directions(0, vectors, self.cuts * self.planes) > 0
        return sign_bits.reshape(-1, self.cuts, self.planes) @ (
            1 << np.arange(self.planes)
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections on which each target falls within each query's window."""
        lines = self._directions(1, queries, self.lines)
        centres, projections = (
            (vectors @ lines).T / np.linalg.norm(vectors, axis=1)
            for vectors in (queries, targets)
        )
        order = np.argsort(projections, axis=1)
        ranks = np.argsort(order, axis=1).astype(np.min_scalar_type(len(targets)))
        counts = np.zeros((len(queries), len(targets)), np.min_scalar_type(self.lines))
        for centre, line, rank in zip(
            centres, np.take_along_axis(projections, order, 1), ranks
        ):
            start = np.searchsorted(line, centre - self.half_window, "left").astype(
                rank.dtype
            )
            stop = np.searchsorted(line, centre + self.half_window, "right").astype(
                rank.dtype
            )
            counts += (start[:, None] <= rank) & (rank < stop[:, None])
        return counts

    def _directions(
        self, stream_id: int, vectors: np.ndarray, count: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id])
        return rng.standard_normal((vectors.shape[1], count))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    lines: int = 32,
    cell_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Vectors are linked only if their double-precision cosine similarity is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, closer pairs with higher
    probability, and identical vectors always. `n_links` counts the other rows linked directly,
    `component_id` is the smallest id in the connected component, and `kept` flags rows with it.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other. A null id never
    labels a component and is never kept. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1"
        )
    configure_arrow_batch_size(vectors.sparkSession)
    df = vectors.select(
        F.col("vec_id").alias("id"), _valid_vector_or_null("embedding").alias("vector")
    )
    with scratch_folder(vectors.sparkSession, "vectors") as scratch:
        distinct = (
            df.dropna(subset="vector")
            .groupBy("vector")
            .agg(F.count("*").alias("copies"))
        )
        distinct = materialize_and_clean_shuffle(
            distinct.withColumn("node", F.monotonically_increasing_id()), scratch
        )
        search = Search.calibrate(
            distinct.count(), threshold, recall, lines, cell_rows, seed
        )

        tiles = with_tiles(
            _assign_cells(distinct, search), _CELL, 2 * cell_rows, scratch
        )
        links = materialize_and_clean_shuffle(_link_in_tiles(tiles, search), scratch)
        degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
        nodes = distinct.join(degrees, "node", "left").withColumn("n_links", n_links)
        members = df.join(nodes, "vector", "left").select("id", "node", "n_links")
        components = with_components(
            members, links.select("node", "leader").toDF("a", "b"), scratch
        )

    return components.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("component_id").cast("long"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def _valid_vector_or_null(col_name: str) -> Column:
    is_finite = F.forall(col_name, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite & F.exists(col_name, lambda x: x != 0), F.col(col_name))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow."""
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _assign_cells(vectors: DataFrame, search: Search) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_cell_ids(batch: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(batch).to_numpy()
        cell_ids = np.zeros((len(batch), search.cuts), np.int64)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            cell_ids[mask] = search.cells(_to_scaled_matrix(batch.filter(mask)))
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * search.cuts, cell_ids.ravel()
        )

    exploded_cells = F.posexplode(compute_cell_ids("vector")).alias("cut", "cell")
    return vectors.select("*", F.size("vector").alias("dimension"), exploded_cells)


def _link_in_tiles(tiles: DataFrame, search: Search) -> DataFrame:
    """Return each linked node's neighbour count (`partners`) and root (`leader`) per tile."""

    def link_batch(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in zip(offsets, offsets[1:]):
            tile = batch[start:stop]
            src, dst = _find_tile_edges(tile, search)
            if len(src):
                nodes = tile["node"].to_numpy()
                copies = tile["copies"].to_numpy()
                degrees = np.zeros(len(tile), np.int64)
                np.add.at(degrees, src, copies[dst])
                np.add.at(degrees, dst, copies[src])
                linked, roots = local_connected_components(src, dst)
                columns = [nodes[linked], nodes[roots], degrees[linked]]
                yield pa.record_batch(columns, ["node", "leader", "partners"])

    return map_groups(
        tiles, [*_CELL, *TILE], link_batch, "node long, leader long, partners long"
    )


def _find_tile_edges(
    tile: pa.RecordBatch, search: Search
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's linked pairs, excluding those another tile reports."""
    vectors = _to_scaled_matrix(tile["vector"])
    blocks = tile["block"].to_numpy()
    cut, low_block, high_block = (tile[name][0].as_py() for name in ("cut", *TILE))
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    candidates = (
        search.collisions(vectors[left], vectors[right]) >= search.min_collisions
    )
    if low_block == high_block:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    candidates = candidates[np.ix_(row_mask, col_mask)]
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    i, j = np.nonzero(candidates & (cosines >= search.threshold))
    src, dst = left[i], right[j]

    if len(src):
        for earlier_cells in search.cells(vectors).T[:cut]:
            in_different_cells = earlier_cells[src] != earlier_cells[dst]
            src = src[in_different_cells]
            dst = dst[in_different_cells]
    return src, dst
