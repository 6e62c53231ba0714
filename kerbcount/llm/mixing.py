"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

The budget is measured in blocks. The highest-quotient method allocates them to sources, and then
to the shards of each source, so every shard has an integer quota before any text is selected.
Each shard concatenates its documents in a seeded order into a circular buffer and reads its quota
of consecutive blocks from a seeded offset. As a result, no word is repeated until all words in its
shard have been used, and each shard splits at most two documents.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.llm.expressions import text_or_empty, total_length, words
from kerbcount.llm.frames import (
    alias_columns,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from kerbcount.sources.storage import scratch_folder

Source = str | None

# The per-source plan is built on the driver and broadcast, so the number of sources is limited.
MAX_SOURCES = 100_000
_MAX_SHARDS = 1 << 16
_MIN_BLOCKS_PER_SOURCE = 1000


def allocate_sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Allocate each seat by highest votes / (2 * seats allocated + 1); the lowest index wins ties."""
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    # Rounding the shares of slightly fewer seats allocates only the highest quotients, in one pass.
    initial_seats = Fraction(max(0, 2 * seats - len(votes)), 2)
    allocated = [
        math.floor(vote * initial_seats / total_votes + Fraction(1, 2))
        for vote in votes
    ]
    heap = [(-Fraction(vote, 2 * allocated[i] + 1), i) for i, vote in enumerate(votes)]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        i = heap[0][1]
        allocated[i] += 1
        heapq.heapreplace(heap, (-Fraction(votes[i], 2 * allocated[i] + 1), i))
    return allocated


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap to the other entries."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), budget * weights[i] / remaining_weight)
        budget -= shares[i]
        remaining_weight -= weights[i]
    return shares


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_words: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """Select word spans from each document for a mix of `budget_share` times the total word count.

    Adds `size` in words, the `source_size` and `target` of the row's `source`, the selected
    (`start`, `end`) word `spans`, and their total length, `taken`. No word is sampled more than
    `max_epochs` times; a source's shortfall is redistributed to the others by weight. Blocks have
    `block_words` words, or fewer if a source would otherwise get under 1,000 blocks. Each shard has
    about `shard_words` words and deviates from its share by about half a block.

    A long text spans many blocks and may be partially sampled. Null texts and texts with no words
    have size 0 and are never sampled. A null source is treated as a regular source. A source missing
    from `weights` gets no words and a null `source_size`. Ties go to the source listed first. IDs
    only seed the ordering, and duplicate rows each count. Other columns pass through unless they
    share a name with an added column. Empty input gives empty output. The result is deterministic
    for a given seed.
    """
    if (
        len(weights) > MAX_SOURCES
        or min([budget_share, max_epochs - 1, *weights.values()]) < 0
    ):
        raise ValueError(
            f"Mix up to {MAX_SOURCES} sources, with an epoch and nothing negative"
        )
    doc_col, plan_col, quota_col = (
        unique_column_name(docs, prefix) for prefix in ("own", "plan", "quota")
    )
    doc_fields = {
        "source": F.col("source").cast("string"),
        "size": F.size(words(text_or_empty())).cast("long"),
        "draw": F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    }
    with scratch_folder(docs.sparkSession, "mix") as scratch_dir:
        slots = docs.select(alias_columns(doc_fields)).groupBy(
            "source", _slot(F.col("draw")).alias("slot")
        )
        slots = materialize_and_clean_shuffle(
            slots.agg(F.sum("size").alias("size")), scratch_dir
        )
        source_plan = _plan_sources(
            slots, weights, budget_share, max_epochs, block_words, shard_words
        )
        quotas = materialize_and_clean_shuffle(_plan_shards(slots, source_plan))

    shard_key = {
        unique_column_name(docs, "number"): F.col(plan_col)["number"],
        unique_column_name(docs, "shard"): _slot(F.col(doc_col)["draw"])
        % F.coalesce(F.col(plan_col)["shards"], F.lit(_MAX_SHARDS)),
    }
    df = docs.withColumn(doc_col, F.struct(*alias_columns(doc_fields)))
    same_source = F.col(doc_col)["source"].eqNullSafe(F.col(plan_col)["source"])
    df = df.join(
        F.broadcast(source_plan.select(F.struct("*").alias(plan_col))),
        same_source,
        "left",
    )
    df = df.withColumns(shard_key).join(
        quotas.toDF(*shard_key, quota_col), list(shard_key), "left"
    )

    size = F.col(doc_col)["size"]
    offset_col = unique_column_name(docs, "offset")
    shard_window = Window.partitionBy(*shard_key).orderBy(
        F.col(doc_col)["draw"], "doc_id"
    )
    cumulative_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn(offset_col, F.sum(size).over(cumulative_window) - size)

    block_size = F.col(plan_col)["block_words"]
    shard_size = F.col(quota_col)["size"]
    shard_blocks = F.greatest(F.ceil(shard_size / block_size), F.lit(1))
    start = block_size * F.pmod(F.xxhash64(F.lit(seed), *shard_key), shard_blocks)
    end = start + F.least(
        F.col(quota_col)["blocks"] * block_size, shard_size * max_epochs
    )
    spans = _epoch_overlap_spans(
        start - F.col(offset_col), end - F.col(offset_col), size, shard_size, max_epochs
    )
    output_columns = {
        "size": size,
        "source_size": F.col(plan_col)["size"],
        "target": F.coalesce(F.col(plan_col)["target"], F.lit(0.0)),
        "taken": total_length(spans),
        "spans": spans,
    }
    return with_struct_fields(df, F.struct(*alias_columns(output_columns))).drop(
        doc_col, plan_col, quota_col, offset_col, *shard_key
    )


def build_mixed_documents(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per span, with the span's words as `text`.

    A fully sampled document is left unchanged and appears once for each time it is sampled.
    """
    span_col = unique_column_name(mix_plan, "span")
    start = F.col(span_col)["start"]
    length = F.col(span_col)["end"] - F.col(span_col)["start"]
    words_with_whitespace = F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
    span_text = F.array_join(
        F.slice(words_with_whitespace, (start + 1).cast("int"), length.cast("int")), ""
    )
    text = F.when(length == F.col("size"), F.col("text")).otherwise(span_text)
    return (
        mix_plan.withColumn(span_col, F.explode("spans"))
        .withColumn("text", text)
        .drop(span_col)
    )


def _slot(doc_hash: Column) -> Column:
    """Return a hash bucket within a source, fine-grained enough to build shards of any size."""
    return F.pmod(doc_hash, F.lit(_MAX_SHARDS))


def _plan_sources(
    slots: DataFrame,
    weights: Mapping[Source, float],
    budget_share: float,
    max_epochs: int,
    block_words: int,
    shard_words: int,
) -> DataFrame:
    """Return one row per source in `weights`, with its word target and integer block count."""
    spark = slots.sparkSession
    names = pa.array(list(weights), pa.string())
    source_ids = pa.array(range(len(names)), pa.int64())
    source_lookup = spark.createDataFrame(
        pa.table({"name": names, "number": source_ids})
    )
    joined = slots.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    totals = dict(joined.groupBy("number").agg(F.sum("size")).collect())
    sizes = [totals.get(source_id, 0) for source_id in range(len(names))]

    budget = Fraction(budget_share) * sum(totals.values())
    caps = [size * max_epochs for size in sizes]
    targets = allocate_capped_shares(
        budget, list(map(Fraction, weights.values())), caps
    )
    max_block_size = min(filter(None, targets), default=0) // _MIN_BLOCKS_PER_SOURCE
    block_size = max(1, min(block_words, max_block_size))
    int_columns = {
        "size": sizes,
        "block_words": [block_size] * len(names),
        "blocks": allocate_sainte_lague(targets, round(sum(targets) / block_size)),
        "shards": [min(_MAX_SHARDS, size // shard_words + 1) for size in sizes],
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    columns |= {"number": source_ids, "source": names}
    columns["target"] = pa.array(map(float, targets), pa.float64())
    return spark.createDataFrame(pa.table(columns))


def _plan_shards(slots: DataFrame, source_plan: DataFrame) -> DataFrame:
    """Return the `quota` (shard size and allocated blocks) for each source `number` and `shard`."""

    def allocate_blocks(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        allocated = allocate_sainte_lague(
            shards["size"].to_pylist(), shards["blocks"][0].as_py()
        )
        return shards.drop_columns("blocks").append_column(
            "blocks", pa.array(allocated, pa.int64())
        )

    source_lookup = source_plan.select(
        F.col("source").alias("name"), "number", "blocks", "shards"
    )
    joined = slots.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
    )
    shard = (F.col("slot") % F.col("shards")).alias("shard")
    shards = joined.groupBy("number", "blocks", shard).agg(F.sum("size").alias("size"))
    schema = "number long, shard long, size long, blocks long"
    quotas = shards.groupBy("number").applyInArrow(allocate_blocks, schema)
    return quotas.select("number", "shard", F.struct("size", "blocks").alias("quota"))


def _epoch_overlap_spans(
    range_start: Column,
    range_end: Column,
    doc_size: Column,
    shard_size: Column,
    max_epochs: int,
) -> Column:
    """Intersect the sampled word range with a document at offset 0, once per pass over the shard."""

    def get_overlap(epoch: Column) -> Column:
        start = F.greatest(range_start - epoch * shard_size, F.lit(0))
        end = F.least(range_end - epoch * shard_size, doc_size)
        return F.struct(start.alias("start"), end.alias("end"))

    overlaps = F.transform(F.sequence(F.lit(0), F.lit(max_epochs)), get_overlap)
    return F.filter(
        overlaps, lambda span: shard_size.isNotNull() & (span["start"] < span["end"])
    )
