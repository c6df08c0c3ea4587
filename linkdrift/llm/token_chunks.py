"""Pre-tokenized text chunks for jobs that make multiple passes over the same texts.

Each chunk is stored as one dictionary-encoded row: its distinct words, plus each token's index into them.
This is smaller than the raw text, and reading it back is much cheaper than tokenizing again.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdrift.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    binary_array,
    get_binary_buffers,
    deserialized,
    gather,
    lengths_to_offsets,
    indices_within_runs,
    release_memory,
    mix64,
    serialize_batch,
    text_ranges,
)
from linkdrift.sources.scratch import SavedBinaryRows

# Sentinel before the first word of a text and after the last. As a token, it marks the end of the text.
BOUNDARY = b"\n"

# Bytes of text to dictionary-encode at a time.
TEXT_BYTES = 5 * 1024 * 1024

_PACKED_CHUNK_SCHEMA = "shard long, size long, rows binary, words binary, lengths binary, hashes binary, codes binary"


class Chunk(NamedTuple):
    """A batch of texts: its pass-through columns (`rows`), its `tokens`, and the `word_hashes` of distinct tokens."""

    rows: pa.RecordBatch
    tokens: Words
    hashes: np.ndarray


def split_tokens(texts: pa.Array) -> Words:
    """Split non-null texts on whitespace, lowercasing A-Z and appending a boundary token to each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    ends = lengths_to_offsets(word_lists.value_lengths().to_numpy())[1:]
    if (empty_code := pc.index(pc.binary_length(words), 0).as_py()) >= 0:
        empty_indices = np.flatnonzero(codes == empty_code)
        words = pa.concat_arrays([words[:empty_code], words[empty_code + 1 :]])
        ends = ends - empty_indices.searchsorted(ends)
        codes = np.delete(codes - (codes > empty_code), empty_indices)
    return _build_tokens(
        pa.concat_arrays([words, pa.array([BOUNDARY])]),
        np.insert(codes, ends, len(words)),
    )


def unit_hashes(byte_strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each byte string. All strings must be non-empty."""
    data, offsets = get_binary_buffers(byte_strings)
    byte_hashes = mix64(
        (indices_within_runs(np.diff(offsets)).view(np.uint64) << 8 | data)
        + GOLDEN_RATIO_64
    )
    return np.diff(lengths_to_offsets(byte_hashes.view(np.int64))[offsets])


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 24-bit hash of each word, stored in the upper three bytes of a 32-bit value."""
    return unit_hashes(words) >> 32 & 0xFFFFFF00


def split_chunks(
    batches: Iterable[pa.RecordBatch], carried: list[str]
) -> Iterator[Chunk]:
    """Tokenize the non-null `text` column into chunks, passing through the `carried` columns."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], TEXT_BYTES):
            tokens = split_tokens(batch["text"][row_slice])
            yield Chunk(
                batch[row_slice].select(carried), tokens, word_hashes(tokens.distinct)
            )
    release_memory()


def save_chunks(texts: DataFrame, carried: list[str]) -> SavedBinaryRows:
    """Save each chunk from `split_chunks` as one row with a unique `shard` id. The `size` metric counts text bytes."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunk in enumerate(
            split_chunks(batches, carried), TaskContext.get().partitionId() << 32
        ):
            yield _pack_chunk(shard, chunk)

    return SavedBinaryRows(
        texts.mapInArrow(pack_partition, _PACKED_CHUNK_SCHEMA), size=F.sum("size")
    )


def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for rows, words, lengths, hashes, codes in zip(
            *batch.drop_columns(["shard", "size"]).columns
        ):
            dictionary = binary_array(
                deserialized(words)[0].to_numpy(),
                lengths_to_offsets(_decode_byte_planes(lengths)),
            )
            yield Chunk(
                deserialized(rows),
                _build_tokens(dictionary, _decode_byte_planes(codes)),
                _decode_byte_planes(hashes),
            )


def read_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the `shard`, `hashes` and `codes` of each saved chunk. Only these columns are required."""
    for batch in batches:
        for shard, hashes, codes in zip(
            batch["shard"].to_pylist(), batch["hashes"], batch["codes"]
        ):
            yield shard, _decode_byte_planes(hashes), _decode_byte_planes(codes)
    release_memory()


def _build_tokens(dictionary: pa.Array, codes: np.ndarray) -> Words:
    token_counts = np.diff(np.flatnonzero(codes == len(dictionary) - 1), prepend=-1)
    return Words(
        dictionary,
        codes.astype(np.intp, copy=False),
        np.arange(len(token_counts)).repeat(token_counts),
        len(token_counts),
    )


def _pack_chunk(shard: int, chunk: Chunk) -> pa.RecordBatch:
    data, offsets = get_binary_buffers(chunk.tokens.distinct)
    int_arrays = {
        "lengths": np.diff(offsets),
        "hashes": chunk.hashes,
        "codes": chunk.tokens.codes,
    }
    text_bytes = gather(int_arrays["lengths"] + 1, chunk.tokens.codes).sum()
    words = serialize_batch(pa.record_batch({"byte": data}))
    row = {
        "shard": shard,
        "size": text_bytes,
        "rows": serialize_batch(chunk.rows),
        "words": words,
    }
    return pa.RecordBatch.from_pylist(
        [
            row
            | {name: _encode_byte_planes(values) for name, values in int_arrays.items()}
        ]
    )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Serialize uint32 values as one column per byte position, lowest first, for better compression."""
    uint32_values = values.astype(np.uint32)
    shifts = range(0, int(uint32_values.max(initial=1)).bit_length(), 8)
    return serialize_batch(
        pa.record_batch(
            {str(shift): (uint32_values >> shift).astype(np.uint8) for shift in shifts}
        )
    )


def _decode_byte_planes(encoded: pa.Scalar) -> np.ndarray:
    planes = deserialized(encoded)
    values = np.zeros(len(planes), np.uint32)
    for plane in reversed(planes.columns):
        values <<= 8
        values |= plane.to_numpy()
    return values.astype(np.int64)
