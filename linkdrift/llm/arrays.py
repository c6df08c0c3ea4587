"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this many bytes to bound task memory regardless of batch size.
CHUNK_BYTES = 1024 * 1024

# Large enough to amortise call overhead, small enough for the searched range to stay in the CPU cache.
SEARCH_BATCH_SIZE = 512

# 2**64 divided by the golden ratio: an odd multiplier for rolling hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order: word i is `distinct[codes[i]]`, in text `rows[i]`.

    Per-word values are computed once per distinct word and then mapped back to the texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    text_count: int

    def occurrences(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        return np.bincount(self.rows, values[self.codes], self.text_count)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_word)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy(), len(texts)
    )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, space-padded words as one character array, and the word index of each position."""
    lowered = pc.utf8_lower(words)
    joined = " ".join(["", *lowered.to_pylist(), ""])
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(lowered).to_numpy() + 1
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<U1"), word_indices


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield the slices from `text_ranges`, then release unused memory."""
    yield from text_ranges(texts, chunk_bytes)
    release_memory()


def text_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about `chunk_bytes` bytes each. Texts must not be null."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    )
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)


def release_memory() -> None:
    """Return freed memory to the OS. Allocators would otherwise retain it in workers reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the text boundaries."""
    _, offsets_buffer, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `get_binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def serialize_batch(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a single binary value, so Spark can move it without per-row overhead."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), rows.schema, options=options
    ) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialized(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_array(values: np.ndarray, rows: np.ndarray, row_count: int) -> pa.Array:
    """Group `values` into one list per row. The row indices in `rows` must be sorted ascending."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take the values at `indices`, which must be in range. Avoids NumPy's bounds check, which costs more than the read."""
    return values.take(indices, axis=0, mode="wrap")


def representatives(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximately deduplicate int64 values, returning the retained indices and the inverse mapping into them.

    Uses a hash table, which is faster than sorting. A few duplicates may remain because of hash collisions.
    """
    hash_bits = len(values).bit_length() + 1
    indices = np.arange(len(values), dtype=np.int32)
    slots = (values.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - hash_bits).view(np.int64)
    hash_table = np.empty(1 << hash_bits, np.int32)
    hash_table[slots] = indices
    canonical_indices = gather(hash_table, slots).astype(np.intp)
    collisions = np.flatnonzero(gather(values, canonical_indices) != values)
    canonical_indices[collisions] = collisions
    retained_indices = np.flatnonzero(canonical_indices == indices)
    slots[retained_indices] = np.arange(len(retained_indices))
    return retained_indices, gather(slots, canonical_indices)


def unique_with_inverse(
    values: np.ndarray, guide: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct int64 values and the index of each input value among them."""
    order = argsort_int64(values, guide)
    inverse = np.empty(len(values), np.intp)
    sorted_values = gather(values, order)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse[order] = is_first.astype(np.intp).cumsum() - 1
    return sorted_values.compress(is_first), inverse


def search_sorted(
    values: np.ndarray, queries: np.ndarray, side: str = "left"
) -> np.ndarray:
    """Run `np.searchsorted` for sorted `queries`, restricting each batch to its own range of `values`."""
    indices = np.empty(len(queries), np.intp)
    starts = range(0, len(queries), SEARCH_BATCH_SIZE)
    lower_bounds = values.searchsorted(queries[::SEARCH_BATCH_SIZE], side).tolist()
    for start, (low, high) in zip(starts, pairwise([*lower_bounds, len(values)])):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        np.add(
            values[low:high].searchsorted(queries[batch], side), low, out=indices[batch]
        )
    return indices


def argsort_int64(values: np.ndarray, guide: np.ndarray | None = None) -> np.ndarray:
    """Return the indices that sort int64 values ascending. Fastest when most values differ in their high bits.

    A direct sort is much faster than an argsort, so each value's index is packed into its low bits.
    A second sort over the nearly sorted result corrects for the overwritten bits.
    If given, `guide` is the key for the first sort. It should have nearly the same order and more selective high bits.
    """
    index_mask = (1 << len(values).bit_length()) - 1
    order = (values if guide is None else guide) & ~index_mask
    order |= np.arange(len(values))
    order.sort()
    order &= index_mask
    presorted = gather(values, order)
    return (
        order
        if (presorted[1:] >= presorted[:-1]).all()
        else order.take(np.argsort(presorted, kind="stable"))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
