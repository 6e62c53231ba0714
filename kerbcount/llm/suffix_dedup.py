"""Remove long byte strings that occur more than once, using a depth-limited suffix sort.

To find repeated windows of `threshold` bytes, suffixes only need to be sorted to that depth. This
is done with a most-significant-digit radix sort: the groups that are still equal after the last
pass are exactly the repeated windows.

Suffixes are partitioned by their window's anchor (its minimizer, the short substring with the
lowest hash) rather than by prefix. Equal windows have the same anchor, as do long runs of adjacent
windows, which are therefore shuffled together as one piece of text. A piece whose anchor occurs
only once contains no duplicates, so its bytes are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import expand_texts, map_groups, single_pass_udf
from kerbcount.llm.expressions import text_bytes
from kerbcount.llm.frames import (
    KEY,
    select_keyed_texts,
    merge_overlapping_spans,
    rewrite_spans,
    materialize_and_clean_shuffle,
)
from kerbcount.llm.sequences import (
    compute_digests,
    concat_ranges,
    rolling_hash,
    winnow,
    without_spans,
)
from kerbcount.sources.storage import scratch_folder

THRESHOLD = 200
BUCKET_SUFFIXES = 1 << 17

_PIECE = ["piece_high", "piece_low"]
_DIGIT_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16
_PERIODIC_PIECE_WINDOWS = 1 << 10


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = THRESHOLD, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every substring of `threshold` bytes that occurs more than once in the corpus.

    Adds `removed` (the maximal (`start`, `end`) byte spans), `kept_bytes` and `kept_text`, where
    U+FFFD replaces partially removed characters. All occurrences are removed, even if they overlap
    or are in the same text. Matches never cross texts. An anchor bucket with more than
    `bucket_suffixes` suffixes is split using longer anchors, which does not affect the result.

    Texts are never truncated. Null text is treated as empty, and texts shorter than the threshold
    are unchanged. Ids do not affect matching and may be null or non-unique. Duplicate rows match
    each other. Other columns pass through unless they share a name with an added column. Empty
    input produces empty output.
    """
    if threshold < 2:
        raise ValueError("The threshold must be at least 2 bytes")
    anchor_sizes = sorted(
        {max(1, min(32, threshold // 4)), threshold * 3 // 4, threshold}
    )
    with scratch_folder(docs.sparkSession, "suffixes") as scratch_dir:
        texts = select_keyed_texts(docs).withColumn("repeated", F.lit(False))
        spans = materialize_and_clean_shuffle(
            _find_repeated_spans(
                texts, threshold, anchor_sizes, bucket_suffixes, scratch_dir
            )
        )
    deduped = rewrite_spans(
        docs, spans, lambda doc_spans: _remove_byte_spans(text_bytes(), doc_spans)
    )
    return deduped.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_repeated_spans(
    texts: DataFrame,
    threshold: int,
    anchor_sizes: Sequence[int],
    max_suffixes: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the spans covered by repeated windows. `repeated` flags texts with multiple copies."""
    anchor_size, *larger_sizes = anchor_sizes
    positions = _find_shared_anchor_positions(
        texts, threshold, anchor_size, scratch_dir
    )
    pieces = materialize_and_clean_shuffle(
        _distinct_pieces(positions, texts), scratch_dir
    )

    suffix_count = F.sum(F.col("size") - threshold + 1).alias("suffixes")
    buckets = pieces.groupBy("anchor").agg(suffix_count)
    skewed_anchors = materialize_and_clean_shuffle(
        buckets.filter(F.col("suffixes") > max_suffixes).select("anchor"), scratch_dir
    )
    if not larger_sizes or skewed_anchors.isEmpty():
        spans = _sort_buckets(pieces, threshold)
    else:
        # Equal windows always share a bucket, so skewed buckets can be processed independently.
        skewed_pieces = pieces.join(skewed_anchors, "anchor").select(
            *_PIECE, "data", "repeated"
        )
        skewed_pieces = skewed_pieces.toDF(*texts.columns)
        spans = _sort_buckets(
            pieces.join(skewed_anchors, "anchor", "left_anti"), threshold
        )
        skewed_spans = merge_overlapping_spans(
            _find_repeated_spans(
                skewed_pieces, threshold, larger_sizes, max_suffixes, scratch_dir
            )
        )
        spans = spans.union(
            materialize_and_clean_shuffle(
                skewed_spans.select(*KEY, F.inline("spans")), scratch_dir
            )
        )

    absolute_bounds = [
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return positions.join(spans, _PIECE).select(*KEY, *absolute_bounds)


def _find_shared_anchor_positions(
    texts: DataFrame, threshold: int, anchor_size: int, scratch_dir: str
) -> DataFrame:
    """Return the positions of pieces whose anchor repeats, within one piece or across pieces."""

    def split_into_pieces(data: bytes) -> Iterator[dict[str, np.ndarray]]:
        for block_start in range(0, len(data) - threshold + 1, _WINDOWS_PER_BATCH):
            block = data[block_start : block_start + _WINDOWS_PER_BATCH + threshold - 1]
            hashes = rolling_hash(np.frombuffer(block, np.uint8), anchor_size)
            anchor_indices, window_starts = winnow(hashes, threshold - anchor_size + 1)
            anchors = hashes[anchor_indices].view(np.int64)
            # Periodic text selects the same anchor repeatedly; group those selections in one piece.
            changes = np.diff(anchors) | np.diff(
                window_starts // _PERIODIC_PIECE_WINDOWS
            )
            boundaries = np.flatnonzero(np.append(1, changes))
            starts = window_starts[boundaries]
            ends = np.append(starts[1:] + (threshold - 1), np.int32(len(block)))
            high, low = compute_digests(
                [block[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            )
            yield {
                "anchor": anchors[boundaries],
                "uses": np.diff(boundaries, append=len(anchors)),
                "piece_high": high,
                "piece_low": low,
                "offset": starts + block_start,
                "size": ends - starts,
            }

    schema = (
        "anchor long, uses long, piece_high long, piece_low long, offset int, size int"
    )
    with scratch_folder(texts.sparkSession, "pieces") as pieces_dir:
        positions = materialize_and_clean_shuffle(
            expand_texts(texts.select(*KEY, "data"), split_into_pieces, schema),
            pieces_dir,
        )
        repeated = texts.filter("repeated").select(*KEY, "repeated")
        positions = positions.join(repeated, KEY, "left").fillna({"repeated": False})
        is_shared = (F.sum("uses") > 1) | F.bool_or("repeated")
        anchors = positions.groupBy("anchor").agg(is_shared.alias("is_shared"))
        shared_anchors = materialize_and_clean_shuffle(
            anchors.filter("is_shared").select("anchor"), pieces_dir
        )
        return materialize_and_clean_shuffle(
            positions.drop("uses").join(shared_anchors, "anchor", "left_semi"),
            scratch_dir,
        )


def _distinct_pieces(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate pieces and extract the bytes of each from its first occurrence."""
    pieces = positions.groupBy(*_PIECE, "anchor", "size").agg(
        ((F.count("*") > 1) | F.bool_or("repeated")).alias("repeated"),
        F.min(F.struct(*KEY, "offset")).alias("first"),
    )
    span = F.struct(*_PIECE, "anchor", "size", "repeated", "offset")
    spans = (
        pieces.select("*", "first.*")
        .groupBy(*KEY)
        .agg(F.collect_list(span).alias("orders"))
    )

    def attach_bytes(span: Column) -> Column:
        return span.withField(
            "data", F.col("data").substr(span["offset"] + 1, span["size"])
        )

    source_texts = texts.select(*KEY, "data").dropDuplicates(KEY).join(spans, KEY)
    return source_texts.select(F.inline(F.transform("orders", attach_bytes))).drop(
        "offset"
    )


def _sort_buckets(pieces: DataFrame, threshold: int) -> DataFrame:
    """Sort the suffixes in each anchor bucket and return the repeated spans of each piece."""

    def sort_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        data = b"".join([*batch["data"].to_pylist(), bytes(_DIGIT_BYTES)])
        sizes = pc.binary_length(batch["data"]).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        window_counts = sizes - (threshold - 1)
        suffixes = concat_ranges(offsets, window_counts)
        is_bucket_start = np.zeros(len(suffixes), bool)
        is_bucket_start[(np.cumsum(window_counts) - window_counts)[bounds[:-1]]] = True
        has_copies = np.repeat(np.asarray(batch["repeated"]), window_counts)

        repeated = mark_duplicate_suffixes(
            data, suffixes, is_bucket_start, has_copies, threshold
        )
        starts, stops = (
            np.flatnonzero(np.diff(repeated, prepend=False)).reshape(-1, 2).T
        )
        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        spans = {name: batch[name].take(piece_indices) for name in _PIECE}
        spans["start"] = (starts - offsets[piece_indices]).astype(np.int32)
        spans["end"] = (stops - offsets[piece_indices] + threshold - 1).astype(np.int32)
        yield pa.record_batch(spans)

    schema = "piece_high long, piece_low long, start int, end int"
    return map_groups(pieces.drop("size"), ["anchor"], sort_batch, schema)


def mark_duplicate_suffixes(
    data: bytes,
    suffixes: np.ndarray,
    is_start: np.ndarray,
    has_copies: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of positions in `data` whose suffix matches another for `depth` bytes.

    `is_start` flags the first suffix of each group, and `has_copies` flags known duplicates. Each
    pass sorts and splits the groups by their next eight-byte digit. A suffix in a singleton group
    is already in its final position and is excluded from later passes.
    """
    digits = np.ndarray(len(data) - _DIGIT_BYTES + 1, ">u8", data, strides=(1,))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[has_copies]] = True
    suffixes = suffixes.copy()
    is_start = is_start.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[suffixes + offset] >> np.uint64(
            8 * max(0, offset + _DIGIT_BYTES - depth)
        )
        is_mismatch = (digit[1:] != digit[:-1]) & ~is_start[1:]
        if is_mismatch.any():
            group_ids = np.cumsum(is_start)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[1:][is_mismatch], kind="table")
            )
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_start & np.roll(is_start, -1))
        suffixes = suffixes[is_tied]
        is_start = is_start[is_tied]
    is_duplicate[suffixes] = True
    return is_duplicate


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    @single_pass_udf("binary")
    def remove_bytes(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        bounds = (
            map(dict.values, doc_spans) for doc_spans in removed_spans.to_pylist()
        )
        return pa.array(map(without_spans, texts.to_pylist(), bounds), pa.binary())

    return F.struct(
        spans.alias("removed"), remove_bytes(data, spans).alias("kept_bytes")
    )
