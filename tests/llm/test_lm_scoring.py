"""Tests for language model scoring: exact counts, normalized probabilities, and generalization to held-out text."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from linkdrift.llm import lm_scoring
from linkdrift.llm.context_mixing import (
    Events,
    Mixer,
    iter_bit_counts,
    count_bytes,
    counts_for,
)
from linkdrift.llm.keyed_table import (
    ENTRY_LIST_SCHEMA,
    Entries,
    Indexed,
    KeyedTable,
    map_with_lookup_results,
)
from linkdrift.llm.lm_scoring import BIT_PARTS, LanguageModel, _encode_choices
from linkdrift.llm.successors import MIN_OCCURRENCES, Successors, split_tokens
from linkdrift.session import fork_session
from tests.llm.corpora import make_documents, generate_text, generate_words
from tests.support.tables import assert_same_rows, collect_sorted_rows

PHRASE = "red fox jumps over lazy dog"
TRAINING_TEXTS = [
    *(f"{generate_text(seed, 80)} {PHRASE}" for seed in range(60)),
    None,
    "",
    "É é\x0bA\ta",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "é É a A\r\nunseen\x00 😀",
    "x" * 300_000,
    generate_text(99, 50_000),
    PHRASE,
    PHRASE,
]


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(make_documents(spark, enumerate(TRAINING_TEXTS)))


def score_texts(spark, model, texts):
    return sorted(model.score(make_documents(spark, enumerate(texts))).collect())


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TRAINING_TEXTS),
        (None, "no id"),
        (3, "a repeated id"),
    ]
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]
    actual = model.score(make_documents(spark, rows)).collect()
    assert model.tokens == counts.total()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)


def test_scores_favor_training_language_and_word_order(spark, model):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    texts = [
        generate_text(500, 100),
        generate_text(500, 100, "bb"),
        noise,
        PHRASE,
        " ".join(reversed(PHRASE.split())),
    ]
    same_language, other_language, random_letters, original_phrase, reversed_phrase = (
        score_texts(spark, model, texts)
    )
    assert (
        same_language.bits_per_byte
        < 2
        < 5
        < min(other_language.bits_per_byte, random_letters.bits_per_byte)
    )
    assert original_phrase.base_score == pytest.approx(reversed_phrase.base_score)
    assert original_phrase.score > reversed_phrase.score + 5


def test_uses_entire_previous_word_as_context(spark):
    texts = [
        f"{generate_text(seed, 30)} morning coffee {generate_text(seed + 100, 30)} evening cocoa"
        for seed in range(60)
    ]
    model = LanguageModel.train(make_documents(spark, enumerate(texts)))
    original, swapped = score_texts(
        spark,
        model,
        ["morning coffee evening cocoa x", "morning cocoa evening coffee x"],
    )
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 4


@pytest.mark.parametrize("broadcast", [10, 10_000])
def test_successors_are_ranked_by_exact_counts_across_shards(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr("linkdrift.llm.successors.MAX_BROADCAST_ENTRIES", broadcast)
    monkeypatch.setattr("linkdrift.llm.successors.SHARD_ENTRIES", 200)
    monkeypatch.setattr("linkdrift.llm.successors.MAX_SHARD_BYTES", 10_000)
    skewed_text = " ".join(f"hub w{i}" for i in range(300) for _ in range(3 + i % 4))
    texts = [*(text or "" for text in TRAINING_TEXTS), skewed_text]
    bigrams = [bigram for text in texts for bigram in pairwise(["end", *tokens(text)])]
    counts = Counter(bigrams)
    docs = make_documents(spark, enumerate(texts)).repartition(3)

    def lookup_ranks(batch, lookup):
        _, successor_counts, ranks = lookup.of(split_tokens(batch["text"]))
        ids = batch["doc_id"].take(split_tokens(batch["text"]).rows)
        yield pa.record_batch(
            {"doc_id": ids, "listed": successor_counts, "rank": ranks}
        )

    successors = Successors.learn(docs)
    ranks_df = successors.map_texts(
        docs.select("doc_id", "text"),
        lookup_ranks,
        "doc_id long, listed long, rank long",
    )
    _, successor_counts, ranks = (
        column.to_numpy() for column in ranks_df.toArrow().sort_by("doc_id").columns
    )
    frequent = [
        (first, count)
        for (first, _), count in counts.most_common()
        if count >= MIN_OCCURRENCES
    ]
    for bigram, num_successors, rank in set(
        zip(bigrams, successor_counts, ranks, strict=True)
    ):
        ranked_counts = [count for first, count in frequent if first == bigram[0]]
        assert num_successors == len(ranked_counts)
        if rank:
            assert counts[bigram] == ranked_counts[rank - 1]
        else:
            assert counts[bigram] < MIN_OCCURRENCES
    assert ranks.max() == 300
    assert len(successors.frequent.value[0]) <= broadcast


def test_rank_codes_are_prefix_free():
    ranks = np.array([*range(20_000), 2**21 + 255, 2**31 - 1])
    events = Events.of(
        _encode_choices(
            np.full(len(ranks), 0xFEDCBA00), np.full(len(ranks), 2**31), ranks
        ).dictionary_decode()
    )
    codes = sorted(
        bytes(code)
        for code in np.split(events.values, np.flatnonzero(np.diff(events.units)) + 1)
    )
    assert len(codes) == len(ranks) and events.is_choice.all()
    assert not any(next_code.startswith(code) for code, next_code in pairwise(codes))


def test_scores_are_independent_of_partitioning_and_broadcast_limits(
    spark, at_scale, model, monkeypatch
):
    expected = score_texts(spark, model, EDGE_CASE_TEXTS)
    monkeypatch.setattr("linkdrift.llm.lm_scoring.MAX_BROADCAST_UNITS", 20)
    monkeypatch.setattr("linkdrift.llm.successors.MAX_BROADCAST_ENTRIES", 0)
    retrained_model = LanguageModel.train(
        make_documents(at_scale, enumerate(reversed(TRAINING_TEXTS))).repartition(3)
    )
    assert_same_rows(score_texts(at_scale, retrained_model, EDGE_CASE_TEXTS), expected)


def test_ranked_bigrams_are_scored_without_per_occurrence_join(
    spark, model, monkeypatch
):
    expected = score_texts(spark, model, TRAINING_TEXTS)
    original_join = lm_scoring.lookup_join
    joined_units = []

    def spy_join(occurrences_df, *args):
        joined_units.extend(row.unit for row in occurrences_df.collect())
        return original_join(occurrences_df, *args)

    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_UNITS", 0)
    monkeypatch.setattr(lm_scoring, "lookup_join", spy_join)
    assert_same_rows(score_texts(spark, model, TRAINING_TEXTS), expected)
    assert b"fox" in joined_units and not any(b"\t" in unit for unit in joined_units)


def test_lookup_skips_most_unranked_bigrams(spark, monkeypatch):
    original_answers = KeyedTable.answers
    requested_keys = []

    def spy_answers(table, requests_df, response_fn):
        requested_keys.extend(Entries.unpacked(requests_df.toArrow()["entries"]).keys)
        return original_answers(table, requests_df, response_fn)

    def lookup_ranks(batch, lookup):
        yield pa.record_batch({"rank": lookup.of(split_tokens(batch["text"]))[2]})

    monkeypatch.setattr("linkdrift.llm.successors.MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(KeyedTable, "answers", spy_answers)
    repeated_text, unique_text = (
        " ".join(f"w{i}" for i in word_ids)
        for word_ids in (range(100), range(100, 3100))
    )
    docs = make_documents(
        spark, enumerate([*[repeated_text] * MIN_OCCURRENCES, unique_text])
    )
    ranks_df = Successors.learn(docs).map_texts(
        docs.select("text"), lookup_ranks, "rank long"
    )
    assert ranks_df.filter("rank > 0").count() == 101 * MIN_OCCURRENCES
    assert len(requested_keys) < 1000


def test_training_reads_each_text_once(spark):
    docs = make_documents(spark, enumerate(TRAINING_TEXTS))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    LanguageModel.train(docs.mapInArrow(count_rows, docs.schema))
    assert rows_read.value == len(TRAINING_TEXTS)


def test_units_with_common_prefix_reuse_predictions(monkeypatch):
    original_predict = Mixer._predict
    prediction_counts = []

    def spy_predict(mixer, *args):
        prediction_counts.append(len(args[-1].units))
        return original_predict(mixer, *args)

    units = pa.array([f"counterexample{i}" for i in range(200)])
    mixer = Mixer.untrained()
    events = Events.of(units)
    counts = count_bytes(events, np.arange(len(units)))
    individual_costs = [
        mixer.cost(counts, Events.of(units[i : i + 1]), 1)[0] for i in range(len(units))
    ]
    monkeypatch.setattr(Mixer, "_predict", spy_predict)
    assert mixer.cost(counts, events, len(units)).tolist() == individual_costs
    assert sum(prediction_counts) < len(events.units) / 2


def test_index_lookup_handles_dense_ranges_and_missing_keys():
    rng = np.random.default_rng(1)
    keys = np.concatenate(
        [
            rng.integers(-(2**63), 2**63 - 1, 2000),
            np.arange(-300, 300),
            [-(2**63), 2**63 - 1],
        ]
    )
    for indexed_keys in (keys[:0], keys[:1], keys[:-2:3], keys):
        values = {key: i + 1 for i, key in enumerate(indexed_keys)}
        index = Indexed.of(
            Entries.summed(indexed_keys, np.arange(len(indexed_keys)) + 1)
        )
        assert index.get(keys).tolist() == [values.get(key, 0) for key in keys]


def test_sharded_entries_round_trip_in_any_order():
    rng = np.random.default_rng(1)
    keys = np.append(
        rng.integers(-(2**63), 2**63 - 1, 100_000),
        [3, 2, 1, 1, 0, -1, -(2**63), 2**63 - 1],
    )
    entry_lists = pa.Table.from_batches(
        Entries.summed(keys, np.ones_like(keys)).dealt(7, 0)
    )
    shuffled = entry_lists.take(rng.permutation(len(entry_lists)))
    assert set(entry_lists["shard"].to_pylist()) == set(range(7))
    for entries in (Entries.answered(shuffled), Entries.unpacked(shuffled["entries"])):
        assert np.array_equal(entries, np.unique(keys, return_counts=True))


def test_counts_do_not_collide_across_many_contexts():
    rng = random.Random(1)
    training_words = [rng.randbytes(8).hex() for _ in range(40_000)]
    counts = count_bytes(
        Events.of(pa.array(training_words)), np.ones(len(training_words), int)
    )
    for word in (training_words[0], training_words[1][:3] + "xyz", "UNSEEN"):
        events, terminated_word = Events.of(pa.array([word])), f"{word} "
        expected = []
        for pos in range(1, len(terminated_word)):
            next_bytes = [
                ord(f"{other} "[pos])
                for other in training_words
                if other.startswith(word[:pos])
            ]
            for shift in reversed(range(8)):
                prefix_counts = Counter(value >> shift for value in next_bytes)
                expected.append(
                    [
                        prefix_counts[ord(terminated_word[pos]) >> shift & ~1 | bit]
                        for bit in (0, 1)
                    ]
                )
        [(_, full_bit_counts)] = iter_bit_counts(counts, events, 100)
        [(_, subset_bit_counts)] = iter_bit_counts(
            counts_for(counts, np.unique(events.keys())), events, 100
        )
        assert full_bit_counts[-1].tolist() == expected
        assert np.array_equal(subset_bit_counts, full_bit_counts)


def test_scoring_keeps_one_copy_of_bit_counts_per_context():
    rng = random.Random(1)
    units = pa.array([bytes(rng.choices(range(33, 256), k=8)) for _ in range(20_000)])
    events = Events.of(units)
    counts = count_bytes(events, np.ones(len(units), int))
    tracemalloc.start()
    Mixer.untrained().cost(counts, events, len(units))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    bit_count_bytes = len(counts.keys) * 8 * 2 * 4
    assert peak < 2 * bit_count_bytes


def test_shard_receives_all_lookup_results_without_extra_copy(spark):
    spark = fork_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    size = 400_000
    report_schema = "shard long, names string, whole boolean, peak long"

    def make_entries(shard):
        return Entries(
            (np.arange(size) - size // 2) * (2**64 // size), np.arange(size) % 7 + shard
        )

    def generate_responses(batches):
        for batch in batches:
            for shard in batch["id"].to_pylist():
                for entry_lists in make_entries(shard).dealt(40, shard):
                    yield entry_lists.select(
                        ["sender", "shard", "entries"]
                    ).rename_columns(entry_lists.column_names)

    def profile_shard(rows, results):
        # A single task processes the shards in order, so tracing runs from the end of shard 0 to the start of shard 1.
        shard, (_, peak) = rows["shard"][0].as_py(), tracemalloc.get_traced_memory()
        tracemalloc.stop()
        expected = make_entries(shard) if shard else Entries.merged([])
        is_complete = np.array_equal(results.keys, expected.keys) and np.array_equal(
            results.totals, expected.totals
        )
        names = "".join(sorted(rows["name"].to_pylist()))
        report = pa.table(
            {"shard": [shard], "names": [names], "whole": [is_complete], "peak": [peak]}
        )
        if not shard:
            tracemalloc.start()
        return report

    df = spark.range(6).selectExpr("id % 3 AS shard", "string(id) AS name")
    actual = sorted(
        map_with_lookup_results(
            df,
            spark.range(1, 3).mapInArrow(generate_responses, ENTRY_LIST_SCHEMA),
            1,
            profile_shard,
            report_schema,
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        (0, "03", True),
        (1, "14", True),
        (2, "25", True),
    ]
    assert 16 * size < actual[1].peak < 1.5 * 16 * size


def test_sharded_unit_costs_match_unsharded_costs(spark, monkeypatch):
    monkeypatch.setattr("linkdrift.llm.lm_scoring.SHARD_BYTES", 3000)
    model = LanguageModel.train(make_documents(spark, enumerate(TRAINING_TEXTS)))
    units = model.units.toArrow()
    events = Events.of(units["unit"].combine_chunks())
    expected = model.mixer.cost(
        count_bytes(events, units["coded"].to_numpy()), events, len(units)
    )
    assert model.contexts.shards > 2
    assert np.allclose(units["cost"].to_numpy() / BIT_PARTS, expected, atol=1e-4)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = LanguageModel.train(make_documents(spark, []))
    [row] = score_texts(spark, model, ["two words"])
    assert row[1:4] == (3, 0, 0.0) and row.bits_per_byte == pytest.approx(8)
    assert collect_sorted_rows(model.score(make_documents(spark, []))) == []


def test_online_learning_reduces_code_length_and_keeps_probabilities_normalized():
    word_counts = Counter(generate_words(random.Random(1), 3000))
    events = Events.of(pa.array(list(word_counts)))
    occurrences = np.array(list(word_counts.values()))
    counts = count_bytes(events, occurrences)
    mixer = Mixer.untrained()
    held_out_events = Events.of(pa.array(generate_words(random.Random(2), 1000)))
    untrained_cost = mixer.cost(counts, held_out_events, 1000).sum()
    mixer.learn(counts, events, occurrences, 16, Mixer.untrained())
    assert mixer.cost(counts, held_out_events, 1000).sum() < untrained_cost
    assert mixer.corrections.any() and len(np.unique(mixer.weights[-1])) > 5

    for context in (b"alo ", b"hash\x03\t"):
        next_byte_events = Events.of(
            pa.array([context + bytes([value]) for value in range(256)])
        )
        assert (2 ** -mixer.cost(counts, next_byte_events, 256)).sum() == pytest.approx(
            1, abs=1e-4
        )
