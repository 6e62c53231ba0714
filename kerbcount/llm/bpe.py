"""Byte-pair encoding (BPE) with chunk-level deduplication, and decoding.

A rolling hash splits each text into content-defined chunks, so a passage yields the same chunks
regardless of its position. Each chunk that occurs more than once in the corpus is encoded once,
and its ids are joined back to the documents that contain it. A chunk boundary can fall inside a
word or token, so each boundary is repaired by re-encoding the surrounding words, widening the
window until the result matches the ids on both sides.
"""

import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from kerbcount.llm.batches import expand_texts, configure_arrow_batch_size
from kerbcount.llm.expressions import text_or_empty
from kerbcount.llm.frames import (
    KEY,
    alias_columns,
    materialize_and_clean_shuffle,
    text_key,
)
from kerbcount.llm.sequences import compute_digests, rolling_hash
from kerbcount.sources.storage import scratch_folder

CHUNK_BYTES = 512

_CHUNK = ["chunk_high", "chunk_low"]
_HASHED_BYTES = 16
# Word cache capacity: about 70 MB per worker.
_REMEMBERED_WORDS = 500_000
# Token ids and decoded text are ten times the size of the compressed input batch.
_ROWS_PER_BATCH = 256
# The pre-tokenizer pattern for word-end BPE. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The normalizer and pre-tokenizer steps of word-end BPE, as serialized by the tokenizers library.
_WORD_TOKENIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1, Russian and Chinese letters (unchanged by NFC), with optional trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿА-я一-龥]+)([.,;:!?]*)")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)


class _WordTokenCache(dict):
    """Lazily populated cache of packed token ids per word, for word-end BPE.

    Plain words take a fast path: they are lowercased, split from trailing punctuation and passed
    directly to the BPE model. All other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, id_typecode: str):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._id_code = id_typecode

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word_match := _PLAIN_WORD.fullmatch(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif (letters := word_match[1].lower()) == text:
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            return self._derived(
                word, self[letters.encode()] + self[word_match[2].encode()]
            )
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words are seen early, so evict the newest entries.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        packed_ids = self[word] = array(self._id_code, ids).tobytes()
        return packed_ids

    def _derived(self, word: bytes, ids: bytes) -> bytes:
        """Cache a cheap-to-recompute word form only while the cache is under a quarter full."""
        if len(self) < _REMEMBERED_WORDS // 4:
            self[word] = ids
        return ids


class Codec:
    """A tokenizer that packs ids as bytes, which are cheap to concatenate, compare and shuffle."""

    def __init__(self, definition: str):
        # Each task has one core, so the library's thread pool only adds CPU and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.id_type = np.min_scalar_type(vocab_size - 1)
        use_word_cache = _is_word_end_bpe(self._tokenizer)
        self._words = (
            _WordTokenCache(self._tokenizer, self.id_type.char)
            if use_word_cache
            else None
        )

    def encode(self, data: bytes) -> bytes:
        """Encode a text as packed ids, using the word cache when tokens cannot span words."""
        if self._words is not None:
            return b"".join(map(self._words.__getitem__, data.split()))
        [encoding] = self._tokenizer.encode_batch_fast(
            [data.decode()], add_special_tokens=False
        )
        return array(self.id_type.char, encoding.ids).tobytes()

    def assemble(
        self, data: bytes, encoded_chunks: list[tuple[int, int, bytes]]
    ) -> bytearray:
        """Encode a text, reusing pre-encoded (start, end, ids) chunks sorted by offset."""
        ids, offset = bytearray(), 0
        for start, end, chunk_ids in [*encoded_chunks, (len(data), len(data), b"")]:
            if offset < start:
                self._append(ids, data, offset, start, self.encode(data[offset:start]))
            if start < end:
                self._append(ids, data, start, end, chunk_ids)
            offset = end
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        is_known = (ids >= 0) & (ids < len(self._tokens))
        is_known[is_known] = np.asarray(self._tokens.is_valid())[ids[is_known]]
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0))
        offsets = np.append(0, ends - np.searchsorted(np.flatnonzero(~is_known), ends))
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids[is_known]))
            return pc.binary_join(tokens, " ")
        ids_per_text = [
            part.tolist() for part in np.split(ids[is_known], offsets[1:])[:-1]
        ]
        return pa.array(
            self._tokenizer.decode_batch(ids_per_text, skip_special_tokens=False),
            pa.string(),
        )

    def _append(
        self, ids: bytearray, data: bytes, boundary: int, end: int, chunk_ids: bytes
    ) -> None:
        """Append the ids of data[boundary:end] to `ids`, re-encoding across the boundary."""
        if boundary == 0:
            ids += chunk_ids
            return
        low = boundary
        high = boundary
        step_words = 2
        id_size = self.id_type.itemsize
        while True:
            for _ in range(step_words):
                low = max(data.rfind(b" ", 0, low), 0)
                next_space = data.find(b" ", high + 1, end)
                high = end if next_space < 0 else next_space
            left_ids = self.encode(data[low:boundary])
            right_ids = self.encode(data[boundary:high])
            window_ids = self.encode(data[low:high])
            left_matches = (
                left_ids
                and ids.endswith(left_ids)
                and window_ids.startswith(left_ids[:id_size])
            )
            right_matches = (
                right_ids
                and chunk_ids.startswith(right_ids)
                and window_ids.endswith(right_ids[-id_size:])
            )
            if (left_matches or low == 0) and (right_matches or high == end):
                ids[len(ids) - len(left_ids) :] = (
                    window_ids + chunk_ids[len(right_ids) :]
                )
                return
            step_words *= 2


def _is_word_end_bpe(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    steps = json.loads(tokenizer.normalizer.__getstate__()).get("normalizers", [])
    steps += json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", [])
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return steps == _WORD_TOKENIZER_STEPS and all(
        re.fullmatch(r"<\|\w+\|>", token) for token in added_tokens
    )


def encode(
    docs: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace `text` with `ids`, matching the tokenizers library with `add_special_tokens=False`.

    `tokenizer_file` only needs to exist on the driver. Its truncation and padding settings are
    ignored, so texts of any length are encoded in full. `chunk_bytes` is the target chunk size and
    does not affect the result.

    Null and empty texts have no ids, and invalid UTF-8 is replaced with U+FFFD. Returns one row per
    input row, even if `doc_id` is null or duplicated. Other columns pass through, and empty input
    produces empty output.
    """
    return _encode(docs, tokenizer_file, chunk_bytes, decodes=False)


def round_trip(
    docs: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `encode` and then `decode`, in one Python worker instead of two."""
    return _encode(docs, tokenizer_file, chunk_bytes, decodes=True)


def _encode(
    docs: DataFrame, tokenizer_file: str, chunk_bytes: int, decodes: bool
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    codec = _BroadcastCodec(docs.sparkSession, tokenizer_file)
    data = F.make_valid_utf8(text_or_empty()).cast("binary")
    with scratch_folder(docs.sparkSession, "chunks") as scratch_dir:
        texts_df = docs.select(*alias_columns(text_key()), data.alias("data"))
        chunks_df = materialize_and_clean_shuffle(
            _split_into_chunks(texts_df, chunk_bytes), scratch_dir
        )
        first_occurrence = F.min(F.struct(*KEY, "start", "end")).alias("first")
        chunk_counts_df = chunks_df.groupBy(*_CHUNK).agg(
            first_occurrence, F.count("*").alias("uses")
        )
        shared_chunks_df = materialize_and_clean_shuffle(
            chunk_counts_df.filter("uses > 1").select(*_CHUNK, "first.*")
        )
        # Deduplicate by position. Keying on the chunk hash would skew a common chunk into one task.
        occurrences_df = materialize_and_clean_shuffle(
            chunks_df.join(shared_chunks_df, _CHUNK, "left_semi").dropDuplicates(
                [*KEY, "start"]
            )
        )

    # Both joins below reuse one shuffle of the corpus, pre-compressed at a better ratio than Spark's.
    passthrough_columns = docs.drop("text", "ids", *["decoded"] * decodes).columns
    quoted_columns = [
        "`" + name.replace("`", "``") + "`" for name in passthrough_columns
    ]
    payload = {"others": F.struct(*quoted_columns), "packed": _compress_bytes(data)}
    compressed_df = docs.select(alias_columns(text_key() | payload))

    encoded_df = occurrences_df.join(
        _encode_shared_chunks(compressed_df, shared_chunks_df, codec), _CHUNK
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
        "encoded"
    )
    return _assemble_token_ids(
        compressed_df.join(encoded_df.groupBy(*KEY).agg(sorted_chunks), KEY, "left"),
        codec,
        decodes,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` column as the tokenizers library does, keeping special tokens.

    Null and empty lists decode to an empty string, and null or unknown ids are skipped. If the
    tokenizer has no decoder, tokens are joined with spaces.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)
    codec = _BroadcastCodec(encoded_df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return encoded_df.withColumn("decoded", decode_ids("ids"))


class _BroadcastCodec:
    """A `Codec` built lazily once per worker. Only the tokenizer file's contents are broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._broadcast = spark.sparkContext.broadcast({"definition": definition})

    @property
    def value(self) -> Codec:
        worker_cache = self._broadcast.value
        if "codec" not in worker_cache:
            worker_cache["codec"] = Codec(worker_cache["definition"])
        return worker_cache["codec"]


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    min_chunk_bytes = chunk_bytes // 4
    hash_threshold = np.uint64((2**64 - 1) // (chunk_bytes - min_chunk_bytes))

    def chunk_text(data: bytes) -> Iterator[dict[str, np.ndarray]]:
        hashes = rolling_hash(np.frombuffer(data, np.uint8)[:-1], _HASHED_BYTES)
        boundaries, next_space = [0], data.find(b" ")
        for offset in (
            np.flatnonzero(hashes <= hash_threshold) + _HASHED_BYTES
        ).tolist():
            is_char_boundary = data[offset] & 0xC0 != 0x80
            # Require a space in every chunk to limit how far back boundary repair has to scan.
            if (
                is_char_boundary
                and offset - boundaries[-1] >= min_chunk_bytes
                and 0 <= next_space < offset
            ):
                boundaries.append(offset)
                next_space = data.find(b" ", offset)
        if data:
            boundaries.append(len(data))
            high, low = compute_digests(
                [data[start:end] for start, end in itertools.pairwise(boundaries)]
            )
            offsets = np.array(boundaries, np.int32)
            yield {
                "chunk_high": high,
                "chunk_low": low,
                "start": offsets[:-1],
                "end": offsets[1:],
            }

    return expand_texts(
        texts_df, chunk_text, "chunk_high long, chunk_low long, start int, end int"
    )


def _compress_bytes(data: Column) -> Column:
    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(map(compressor.compress, texts.to_pylist()), pa.binary())

    return compress(data)


def _encode_shared_chunks(
    compressed_df: DataFrame, shared_chunks_df: DataFrame, codec: _BroadcastCodec
) -> DataFrame:
    """Encode each shared chunk as packed `ids`, in the partition of its first document."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = map(decompress, batch["packed"].to_pylist())
            ids = [
                codec.value.encode(data[span["start"] : span["end"]])
                for data, spans in zip(texts, batch["orders"].to_pylist())
                for span in spans
            ]
            chunk_keys = {
                name: batch["orders"].flatten().field(name) for name in _CHUNK
            }
            yield pa.record_batch(chunk_keys | {"ids": pa.array(ids, pa.binary())})

    chunk_span = F.struct(*_CHUNK, "start", "end")
    spans_df = shared_chunks_df.groupBy(*KEY).agg(
        F.collect_list(chunk_span).alias("orders")
    )
    source_docs_df = compressed_df.join(spans_df, KEY).dropDuplicates(KEY)
    return source_docs_df.mapInArrow(
        encode_chunks, "chunk_high long, chunk_low long, ids binary"
    )


def _assemble_token_ids(
    df: DataFrame, codec: _BroadcastCodec, decodes: bool
) -> DataFrame:
    def assemble_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = map(
            zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist()
        )
        ids_per_text = [
            codec.value.assemble(
                data, [tuple(chunk.values()) for chunk in encoded_chunks or []]
            )
            for data, encoded_chunks in zip(texts, batch["encoded"].to_pylist())
        ]
        flat_ids = np.frombuffer(b"".join(ids_per_text), codec.value.id_type)
        offsets = np.cumsum([0, *map(len, ids_per_text)]) // flat_ids.itemsize
        ids = pa.ListArray.from_arrays(offsets, flat_ids.astype(np.int32))
        result = pa.RecordBatch.from_struct_array(batch["others"]).append_column(
            "ids", ids
        )
        return (
            result.append_column("decoded", codec.value.decode(ids))
            if decodes
            else result
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield assemble_batch(batch.slice(start, _ROWS_PER_BATCH))

    schema = StructType(list(df.schema["others"].dataType)).add(
        "ids", ArrayType(IntegerType())
    )
    if decodes:
        schema.add("decoded", "string")
    return df.drop(*KEY).mapInArrow(process_partition, schema)
