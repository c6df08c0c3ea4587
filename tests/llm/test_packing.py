"""Tests for tokenization and sequence packing against the reference tokenizer and a brute-force best fit."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkdrift.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from linkdrift.llm.settings import resolve_tokenizer_path
from linkdrift.llm.tokenizing import encode_batches
from tests.llm.corpora import make_documents, generate_text
from tests.support.tables import assert_same_rows, collect_sorted_rows


def unpack_token_ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer_json = (
        Path(resolve_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r\xa0\x85\u2003\u3000\x1f\x00'.,é漢😀7",
        "the",
        "'s",
        "'ll",
        "Word",
        "<|endoftext|>",
    ]
    random_batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
        for _ in range(3)
    ]
    for batches in ([[""]], [random_batches[0], ["", ""], *random_batches[1:]]):
        encoded = encode_batches(tokenizer_json, list(map(pa.array, batches)))
        for texts, (ids, offsets) in zip(batches, encoded, strict=True):
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_assigns_each_chunk_to_best_fit_bin(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = defaultdict(int)
    for chunk in np.argsort(-lengths, kind="stable"):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + lengths[chunk] <= capacity),
            default=0,
        )
        assert offsets[chunk] == bin_loads[bins[chunk]] == best_fit_load
        bin_loads[bins[chunk]] += lengths[chunk]


def test_packs_each_token_exactly_once_without_gaps(at_scale, monkeypatch):
    monkeypatch.setattr("linkdrift.llm.packing.MAX_SHARD_BYTES", 150_000)
    rows = [(doc_id, generate_text(doc_id, doc_id % 47, "bb")) for doc_id in range(600)]
    rows += [
        (-1, None),
        (-2, "a" + " a" * 62),
        (-3, "a" + " a" * 63),
        (-4, generate_text(1, 40_000)),
    ]
    rows += [(None, "no id"), (None, "no id"), rows[5], rows[5], (6, "another text")]
    docs = make_documents(at_scale, rows)
    chunks = pack_documents(docs, resolve_tokenizer_path(), capacity=64).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(ids_by_doc[chunk.doc_id, chunk.copy])
        assert (
            chunk.length
            == len(unpack_token_ids(chunk.ids))
            == min(64, chunk.doc_tokens - chunk.start)
        )
        ids_by_doc[chunk.doc_id, chunk.copy] += unpack_token_ids(chunk.ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(doc_id, *ids) for (doc_id, _), ids in ids_by_doc.items()], expected
    )

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) == 64
        and np.mean(list(sequence_lengths.values())) > 63
    )
    assert_same_rows(
        pack_documents(
            docs.repartition(3), resolve_tokenizer_path(), capacity=64
        ).collect(),
        chunks,
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunks_df = pack_documents(
        make_documents(spark, enumerate([" a" * 4, " a" * 3, " a" * 2, None])),
        resolve_tokenizer_path(),
        6,
        9,
    )
    [a] = Tokenizer.from_file(resolve_tokenizer_path()).encode(" a").ids
    actual = [
        (length, starts, unpack_token_ids(ids))
        for _, length, starts, ids in collect_sorted_rows(
            assemble_sequences(chunks_df, 6, 1)
        )
    ]
    assert actual == [
        (6, [0, 5], [a, a, a, a, 9, 9]),
        (4, [0], [a, a, a, 9]),
        (3, [0], [a, a, 9, 1, 1, 1]),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), resolve_tokenizer_path())
        ).collect()
        == []
    )
