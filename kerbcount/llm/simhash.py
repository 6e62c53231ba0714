"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

Based on Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce"
(ICDT 2014). Every bit string lies within the covering radius of some anchor, called its home anchor.
Replicating each string to all anchors within that radius plus the distance threshold sends it to
the home anchor of every string it matches, so comparing within each anchor finds all matching pairs.

A code on all 64 bits would need thousands of copies of each fingerprint. However, two fingerprints
within Hamming distance d have a half within d // 2, so each half is covered separately by the perfect
Hamming code of length 31 and radius 1. At d = 3, this gives at most 32 copies across 2^27 anchors.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import map_groups, configure_arrow_batch_size
from kerbcount.llm.expressions import text_bytes
from kerbcount.llm.frames import (
    KEY,
    alias_columns,
    materialize_and_clean_shuffle,
    unique_column_name,
    text_key,
)
from kerbcount.llm.linking import (
    TILE,
    local_connected_components,
    with_components,
    with_tiles,
)
from kerbcount.llm.sequences import concat_ranges
from kerbcount.sources.storage import scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_ROWS = 512

_HASH_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
_FINGERPRINTS_PER_BATCH = 512
_SHINGLES_PER_BATCH = 1 << 16


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    Fingerprints match within a Hamming distance of `max_distance`, and `component_id` is the smallest
    ID in the connected component. No match is missed. Fingerprints are deduplicated before the join,
    and an anchor with more than `block_rows` fingerprints is split across tasks.

    Texts are not truncated, and ASCII letters are lowercased. A text with fewer than `shingle_words`
    words is a single shingle. Null texts and texts with no words have fingerprint 0 and are matched
    as usual. A bit with tied shingle votes is 0. Duplicate rows are preserved. A null ID never labels
    a component, so a component with only null IDs has a null `component_id`. Other columns are
    ignored. Empty input gives empty output.
    """
    clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance, block_rows)
    return clusters.selectExpr("id AS doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ID, preserving all its columns.

    Null IDs sort last. A hash of the text breaks ties between different texts with the same ID.
    """
    clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance, BLOCK_ROWS)
    representatives = clusters.groupBy("component").agg(
        F.min(F.struct(*KEY)).alias("first")
    )
    join_key = {
        unique_column_name(docs, name): column for name, column in text_key().items()
    }
    keys_to_keep = materialize_and_clean_shuffle(
        representatives.select("first.*").toDF(*join_key)
    )
    deduplicated = docs.withColumns(join_key).dropDuplicates(list(join_key))
    return deduplicated.join(keys_to_keep, list(join_key), "left_semi").drop(*join_key)


def fingerprint(data: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 text: a bitwise majority vote over its shingles' XXH64 hashes."""

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
        )
        hash_matrix = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hash_matrix), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hash_matrix[start : start + _SHINGLES_PER_BATCH], axis=1
            )
            bit_counts += bits.sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hash_matrix)).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(map(hash_text, texts.to_pylist()))
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash(data)


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance cannot be negative")
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        columns = {
            "id": F.col("doc_id"),
            "node": fingerprint(text_bytes(), shingle_words),
        }
        fingerprints = materialize_and_clean_shuffle(
            docs.select(alias_columns(text_key() | columns)), scratch_dir
        )
        assignments = _assign_anchors(
            fingerprints.select("node").distinct(), max_distance // 2
        )
        tiles = with_tiles(assignments, ["anchor"], block_rows, scratch_dir).drop(
            "block"
        )
        return with_components(
            fingerprints, _link_at_anchors(tiles, max_distance), scratch_dir
        )


def _syndromes(bit_strings: np.ndarray) -> np.ndarray:
    """Compute Hamming syndromes: the XOR of the 1-based positions of set bits, 0 for codewords."""
    syndromes = np.zeros_like(bit_strings)
    for bit in range(_CODE_BITS):
        syndromes ^= (bit_strings >> bit & 1) * (bit + 1)
    return syndromes


def _assign_anchors(fingerprints: DataFrame, half_distance: int) -> DataFrame:
    # XOR with a mask turns a bit string into a codeword if and only if their syndromes are equal.
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(_COVERING_RADIUS + half_distance + 1)
            for bits in itertools.combinations(range(_CODE_BITS), weight)
        ]
    )
    flip_masks = flip_masks[np.argsort(_syndromes(flip_masks))]
    bounds = np.searchsorted(_syndromes(flip_masks), np.arange(_CODE_BITS + 2))

    def replicate_to_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, half in ((batch, half) for batch in batches for half in (0, 1)):
            nodes = batch["node"].to_numpy()
            bit_strings = nodes >> 32 * half & (1 << _CODE_BITS) - 1
            syndromes = _syndromes(bit_strings)
            counts = np.diff(bounds)[syndromes]
            matching_masks = flip_masks[concat_ranges(bounds[syndromes], counts)]
            yield pa.record_batch(
                {
                    "anchor": np.repeat(bit_strings, counts) ^ matching_masks
                    | half << _CODE_BITS,
                    "node": np.repeat(nodes, counts),
                    "at_home": np.bitwise_count(matching_masks) <= _COVERING_RADIUS,
                }
            )

    return fingerprints.mapInArrow(
        replicate_to_anchors, "anchor long, node long, at_home boolean"
    )


def _link_at_anchors(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Compare each fingerprint with the others at its home anchor, emitting only a spanning forest."""

    def find_edges(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        all_home_indices = np.flatnonzero(batch["at_home"])
        for start in range(0, len(all_home_indices), _FINGERPRINTS_PER_BATCH):
            home_indices = all_home_indices[start : start + _FINGERPRINTS_PER_BATCH]
            tile_indices = np.searchsorted(bounds, home_indices, "right") - 1
            sizes = bounds[tile_indices + 1] - bounds[tile_indices]
            a = np.repeat(nodes[home_indices], sizes)
            b = nodes[concat_ranges(bounds[tile_indices], sizes)]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            if is_match.any():
                yield pa.record_batch(
                    list(local_connected_components(a[is_match], b[is_match])),
                    ["a", "b"],
                )

    return map_groups(tiles, ["anchor", *TILE], find_edges, "a long, b long")
