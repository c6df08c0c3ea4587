"""Batch tokenization that produces the same token ids as encoding each text individually.

A byte-level tokenizer never merges across word boundaries, so texts are split into words and each distinct word
is encoded only once. This saves about 80% of the work.
"""

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from linkdrift.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    release_memory,
)

# Concatenate up to this many words per string to amortize the tokenizer's fixed per-call overhead.
WORDS_PER_STRING = 256
STRINGS_PER_CALL = 16


def encode_batches(
    tokenizer_json: str, batches: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and the text boundary offsets for each batch of texts.

    `tokenizer_json` is the content of a `tokenizers` JSON file. No special tokens are added.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_plain_byte_level_bpe(tokenizer):
        yield from (_encode_texts(tokenizer, texts) for texts in batches)
        return
    words, boundaries_per_batch = _distinct_words(batches)
    release_memory()
    ids_by_word = _encode_distinct_words(tokenizer, words.dictionary)
    del tokenizer
    release_memory()
    codes = words.indices
    for text_boundaries in boundaries_per_batch:
        token_ids = ids_by_word.take(codes[: text_boundaries[-1]])
        codes = codes[text_boundaries[-1] :]
        yield token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            text_boundaries
        ]


def _distinct_words(
    batches: list[pa.Array],
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Return all words in order, dictionary-encoded, and each batch's text boundaries as word indices."""
    words, boundaries_per_batch = [], []
    for texts in batches:
        data, text_offsets = get_binary_buffers(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words.append(binary_array(data, word_offsets))
        boundaries_per_batch.append(np.searchsorted(word_offsets, text_offsets))
    return (
        pa.chunked_array(words, pa.binary()).dictionary_encode().combine_chunks(),
        boundaries_per_batch,
    )


def _encode_distinct_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Words are concatenated for encoding only at safe split points."""
    data, offsets = get_binary_buffers(words)
    can_concat = _safe_split_mask(data)[offsets]
    can_concat[::WORDS_PER_STRING] = False
    ids, _ = _encode_texts(
        tokenizer, binary_array(data, offsets[~can_concat]).cast(pa.string())
    )
    token_lengths = np.bincount(ids)
    used_ids = np.flatnonzero(token_lengths)
    token_lengths[used_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in used_ids.tolist()
    ]
    return pa.LargeListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets), ids
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    batches = batched(texts.to_pylist(), STRINGS_PER_CALL)
    encoded = (
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batches
    )
    ids = [np.array(encoding.ids, "<u4") for encoding in chain.from_iterable(encoded)]
    return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
        np.array([len(seq) for seq in ids], int)
    )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether `tokenizer` is a plain byte-level BPE, where each token character represents one input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens_are_plain = all(
        token.content.isascii()
        and not (token.lstrip or token.rstrip or token.single_word)
        and not _safe_split_mask(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not pre_tokenizer.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and added_tokens_are_plain
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over byte offsets 0 through `len(data)`.

    A split is safe where a space or line feed follows visible ASCII or a character from U+00C0 to U+07FF (a range
    with no whitespace), and where a period or comma follows a lowercase ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_visible & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    mask[1:-1] |= (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    return mask
