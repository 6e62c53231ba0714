"""Tests for SimHash clustering, compared with an all-pairs search, and for graph contraction."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from kerbcount.llm.linking import TILE, with_components, with_tiles
from kerbcount.llm.queries import simhash_classes
from kerbcount.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    query_documents,
    prose,
    min_component_ids,
    sorted_rows,
    with_conflicting_columns,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_dedup(rows, max_distance=3):
    ids = [row[0] for row in rows]
    fingerprints = [plain_simhash(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return sorted_rows(zip(ids, fingerprints, min_component_ids(ids, edges)))


def to_unsigned(rows):
    return sorted_rows(
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in rows
    )


def make_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by 1-2 words, hence a few SimHash bits."""
    rng = random.Random(3)
    words = prose("base", 150).split()
    for doc_id in range(count):
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(3, 512), (3, 2), (1, 512), (5, 512)]
)
def test_clusters_match_brute_force(spark, distance, block_rows):
    rows = [
        *make_near_duplicate_chain(300),
        *edge_case_rows(1000),
        (2000, "TWO Words"),
        (2001, "äö"),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    actual = cluster_near_duplicates(
        docs_df, max_distance=distance, block_rows=block_rows
    ).collect()
    assert to_unsigned(actual) == brute_force_dedup(rows, distance)
    assert (
        10
        < len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual})
    )


def test_long_text_is_not_truncated(spark):
    rows = [(1, "a " * 70_000 + "b " * 80_000), (2, "b b b")]
    expected = [(doc_id, plain_simhash("b b b"), 1) for doc_id in (1, 2)]
    assert (
        to_unsigned(cluster_near_duplicates(corpus(spark, rows)).collect()) == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    a, b, c = (prose(seed, 50) for seed in "abc")
    rows = [
        (5, a),
        (3, a.upper().replace("É", "é")),
        (None, a),
        *[(4, b), (None, c)] * 2,
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, [*rows, (9, ""), (8, None)]))
    )
    expected = [rows[1], (4, b), (8, None), (None, c)]
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == expected
    assert_columns_preserved(deduped_df, [])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []


def test_job_returns_unsigned_hex_fingerprints(spark, sample_dir):
    table = query_documents(sample_dir, "SELECT doc_id, text FROM documents")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_dedup(rows)
    ]
    assert sorted_rows(simhash_classes(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_contracts_graph_too_large_for_one_task(spark, tmp_path):
    chain = [(i, i + 1) for i in range(400)]
    star = [(500, i) for i in range(501, 800)]
    edges = [*chain, *star, (900, 901)]
    nodes_df = spark.range(1000).select(
        F.col("id").alias("node"), (999 - F.col("id")).alias("id")
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    result_df = with_components(
        nodes_df, edges_df, str(tmp_path), edges_per_task=100
    ).orderBy("node")
    expected = min_component_ids(list(range(999, -1, -1)), edges)
    assert [row.component_id for row in result_df.collect()] == expected


def test_splits_skewed_bucket_into_small_tiles(spark, tmp_path):
    nodes_df = spark.range(3000).selectExpr(
        "id AS node", "if(id < 1000, 0, id) AS bucket"
    )
    tiles_df = (
        with_tiles(nodes_df, ["bucket"], 100, str(tmp_path))
        .groupBy("bucket", *TILE)
        .count()
    )
    tile_sizes = [row["count"] for row in tiles_df.filter("bucket = 0").collect()]
    assert len(tile_sizes) == 55 and max(tile_sizes) < 300
