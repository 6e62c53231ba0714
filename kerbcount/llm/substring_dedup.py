"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

Winnowing selects short word n-grams as anchors, so that any two equal windows of `min_words` words
share one. The anchor is the join key: each occurrence is a seed, paired only with the anchor's
first occurrence in the corpus, so a passage in a million documents produces just a million pairs.
Seeds are extended in both directions by comparing the words of the two documents.

Two documents can also share a window that the anchor's first document only partly contains. Both
extensions then end early, so the few windows around seeds that no extension covered are matched
by digest: first as contiguous runs, then individually. Together the joins find every duplicate.
"""

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import expand_texts, single_pass_udf
from kerbcount.llm.expressions import let, text_bytes, words
from kerbcount.llm.frames import (
    KEY,
    doc_id_from_key,
    select_keyed_texts,
    merge_overlapping_spans,
    alias_columns,
    rewrite_spans,
    materialize_and_clean_shuffle,
)
from kerbcount.llm.sequences import rolling_hash, winnow, without_spans
from kerbcount.sources.storage import scratch_folder

MIN_WORDS = 13
ANCHOR_WORDS = 5

_SOURCE = ["source", "source_variant"]
_SPAN = [*_SOURCE, "shift", "start", "end"]
_DIGEST_BYTES = 16
# Seeds with the same document pair and alignment are extended together, in segments of this size.
_SEGMENT_WORDS = 512


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return repeated spans of at least `min_words` words, covering all repeated windows.

    Words [`start`, `end`) of `doc_id` also occur in the earlier document `source_id`, beginning at
    word `source_start`. A span ends where the texts differ or another span continues the match.
    """
    repeats = _find_repeated_spans(docs, min_words, anchor_words)
    return (
        merge_overlapping_spans(repeats, [*KEY, *_SOURCE, "shift"])
        .select("*", F.inline("spans"))
        .select(
            doc_id_from_key("doc").alias("doc_id"),
            "start",
            "end",
            doc_id_from_key("source").alias("source_id"),
            (F.col("start") - F.col("shift")).alias("source_start"),
        )
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller id.

    Adds `n_words`, `removed` (the maximal (`start`, `end`) word spans) and `kept_text`. Whitespace
    after a removed word is also removed; all other formatting is preserved. `anchor_words` trades
    off the number of seeds against spurious matches, and does not affect the result.

    Texts are never truncated. Null text is treated as empty, and texts shorter than `min_words` are
    unchanged. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Null ids sort last. Other columns pass through unless they share a name with an added
    column. Empty input produces empty output.
    """
    repeats = _find_repeated_spans(docs, min_words, anchor_words)
    return rewrite_spans(
        docs, repeats, lambda spans: _remove_word_spans(text_bytes(), spans)
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return spans that also occur in an earlier source document, at word `start - shift`."""
    if min_words < 1 or anchor_words < 1:
        raise ValueError("Windows and anchors need at least one word")
    anchor_words = min(anchor_words, min_words)
    texts = select_keyed_texts(docs)
    with scratch_folder(docs.sparkSession, "passages") as scratch_dir:
        segments = _find_candidate_segments(texts, min_words, anchor_words, scratch_dir)
        texts = texts.dropDuplicates(KEY)
        extensions = materialize_and_clean_shuffle(
            _extend_seed_matches(
                texts, _with_source_excerpts(segments, texts), min_words
            ),
            scratch_dir,
        )
        seed_matches = extensions.filter("length(windows) = 0")

        # A window's first occurrence is never part of a repeat, so it stays unmatched at each step.
        runs = extensions.filter("length(windows) > 0").select(
            *KEY, "start", "end", "windows"
        )
        runs = runs.withColumn("digest", F.unhex(F.md5("windows")))
        runs = materialize_and_clean_shuffle(
            _with_first_occurrence(runs, scratch_dir), scratch_dir
        )
        windows = _explode_windows(runs.filter("(source < doc) IS NOT TRUE"), min_words)
        candidates = [seed_matches, runs, _with_first_occurrence(windows, scratch_dir)]
        repeats = [
            spans.filter("source < doc").select(*KEY, *_SPAN) for spans in candidates
        ]
        return materialize_and_clean_shuffle(functools.reduce(DataFrame.union, repeats))


def _find_candidate_segments(
    texts: DataFrame, min_words: int, anchor_words: int, scratch_dir: str
) -> DataFrame:
    """Return the word ranges covered by windows around seeds, per text, source and alignment."""
    margin = min_words - anchor_words

    def extract_anchors(data: bytes) -> Iterator[dict[str, np.ndarray]]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64)
        if len(hashes) >= min_words:
            ngrams = rolling_hash(hashes, anchor_words)
            indices, _ = winnow(ngrams, margin + 1)
            is_first = np.zeros(len(indices), bool)
            is_first[np.unique(ngrams[indices], return_index=True)[1]] = True
            yield {
                "anchor": ngrams[indices].view(np.int64),
                "at": indices,
                "is_first": is_first,
            }

    with scratch_folder(texts.sparkSession, "anchors") as anchors_dir:
        occurrences = materialize_and_clean_shuffle(
            expand_texts(
                texts, extract_anchors, "anchor long, at int, is_first boolean"
            ),
            anchors_dir,
        )
        by_anchor = occurrences.filter("is_first").groupBy("anchor")
        sources = by_anchor.agg(
            F.min("doc").alias("source"),
            F.min_by("variant", "doc").alias("source_variant"),
            F.min_by("at", "doc").alias("source_at"),
            F.max("doc").alias("last"),
        )
        sources = materialize_and_clean_shuffle(
            sources.filter("source < last").drop("last"), anchors_dir
        )
        shift = F.col("at") - F.col("source_at")
        seeds = occurrences.join(sources, "anchor").withColumn("shift", shift)
        seeds = seeds.filter("doc <> source OR variant <> source_variant OR shift <> 0")
        segment_id = F.floor(F.col("at") / _SEGMENT_WORDS).alias("stretch")
        segments = seeds.groupBy(*KEY, *_SOURCE, "shift", segment_id).agg(
            F.greatest(F.min("at") - margin, F.lit(0)).alias("start"),
            (F.max("at") + min_words).alias("end"),
        )
        return materialize_and_clean_shuffle(segments.drop("stretch"), scratch_dir)


def _with_source_excerpts(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the source excerpt aligned with each segment, unless the source has the same id.

    Each excerpt is extracted once, regardless of how many documents reference it.
    """
    first = F.greatest(F.col("start") - F.col("shift"), F.lit(0))
    segments = segments.withColumns(
        {"first": first, "count": F.expr("end - shift") - first}
    )
    by_source = segments.filter("source < doc").groupBy(*_SOURCE)
    source_spans = by_source.agg(F.collect_set(F.struct("first", "count"))).toDF(
        *KEY, "orders"
    )

    def attach_excerpts(source_words: Column) -> Column:
        def get_excerpt(span: Column) -> Column:
            return F.array_join(
                F.slice(source_words, span["first"] + 1, span["count"]), " "
            )

        return F.transform(
            "orders", lambda span: span.withField("excerpt", get_excerpt(span))
        )

    spans_with_excerpts = let(words(F.col("data").cast("string")), attach_excerpts)
    excerpts = texts.join(source_spans, KEY).select(*KEY, F.inline(spans_with_excerpts))
    excerpts = excerpts.withColumnsRenamed(dict(zip(KEY, _SOURCE)))
    joined = segments.join(excerpts, [*_SOURCE, "first", "count"], "left")
    excerpt = F.when(F.col("source") < F.col("doc"), F.col("excerpt")).otherwise("")
    return joined.withColumn("excerpt", excerpt.cast("binary"))


def _extend_seed_matches(
    texts: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    """Extend seeds into repeated spans, and also return runs of unmatched windows around seeds.

    An unmatched run has no source yet and stores digests in `windows`, which is empty for repeats.
    """

    def extend_seeds(
        data: bytes, doc_segments: list[dict]
    ) -> Iterator[dict[str, np.ndarray]]:
        tokens = data.split()
        is_unmatched = np.zeros(len(tokens) - min_words + 1, bool)
        spans = []
        for *source, shift, start, end, excerpt in map(dict.values, doc_segments):
            is_unmatched[start : end - min_words + 1] = True
            start = max(start, shift)
            for is_match, run in itertools.groupby(
                map(operator.eq, tokens[start:end], excerpt.split())
            ):
                stop = start + len(list(run))
                if is_match and stop - start >= min_words:
                    spans.append((*source, shift, start, stop))
                start = stop
        for *_, start, end in spans:
            is_unmatched[start : end - min_words + 1] = False

        digests = [b""] * len(spans)
        run_bounds = np.flatnonzero(np.diff(is_unmatched, prepend=False, append=False))
        for first, stop in run_bounds.reshape(-1, 2).tolist():
            run = (b" ".join(tokens[i : i + min_words]) for i in range(first, stop))
            spans.append((0, 0, 0, first, stop - 1 + min_words))
            digests.append(b"".join(map(xxhash.xxh3_128_digest, run)))
        yield dict(zip(_SPAN, np.array(spans).T)) | {
            "windows": np.array(digests, object)
        }

    segment = F.struct(*_SPAN, "excerpt")
    segments_by_doc = segments.groupBy(*KEY).agg(
        F.collect_list(segment).alias("seeded")
    )
    schema = ", ".join([*(f"{name} long" for name in _SPAN), "windows binary"])
    return expand_texts(texts.join(segments_by_doc, KEY), extend_seeds, schema)


def _explode_windows(runs: DataFrame, min_words: int) -> DataFrame:
    step = F.explode(F.sequence(F.lit(0), F.expr("int(end - start)") - min_words))
    start = F.col("start") + F.col("step")
    digest = F.col("windows").substr(
        F.col("step") * _DIGEST_BYTES + 1, F.lit(_DIGEST_BYTES)
    )
    columns = {"start": start, "end": start + min_words, "digest": digest}
    return runs.withColumn("step", step).select(*KEY, *alias_columns(columns))


def _with_first_occurrence(spans: DataFrame, scratch_dir: str) -> DataFrame:
    """Join each span to the first occurrence of its `digest`, if multiple documents share it."""
    digest_stats = spans.groupBy("digest").agg(
        F.min(F.struct(*KEY, "start")).alias("first"), F.max("doc").alias("last")
    )
    sources = digest_stats.filter("first.doc < last").select("digest", "first.*")
    sources = materialize_and_clean_shuffle(
        sources.toDF("digest", *_SOURCE, "source_start"), scratch_dir
    )
    return spans.join(sources, "digest", "left").withColumn(
        "shift", F.expr("start - source_start")
    )


def _word_offsets(data: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the length of the text."""
    codes = np.frombuffer(b" " + data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data))


def _remove_word_spans(data: Column, spans: Column) -> Column:
    @single_pass_udf("n_words long, kept_text string")
    def remove_words(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        counts, cleaned = [], []
        for text, doc_spans in zip(texts.to_pylist(), removed_spans.to_pylist()):
            offsets = _word_offsets(text)
            counts.append(len(offsets) - 1)
            cleaned.append(
                without_spans(
                    text, [offsets[[s["start"], s["end"]]] for s in doc_spans]
                )
            )
        columns = [
            pa.array(counts, pa.int64()),
            pa.array(cleaned, pa.binary()).view(pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])

    return remove_words(data, spans).withField("removed", spans)
