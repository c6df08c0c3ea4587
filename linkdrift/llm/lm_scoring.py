"""Score texts with a context-mixing language model and a unigram baseline.

Both models tokenize a text into words, with A-Z lower-cased, followed by an end token. The context-mixing model
encodes a word by its rank (a choice unit) if it is a frequent successor of the previous word, and byte by byte
(spelling units) otherwise. Contexts never cross unit boundaries (see `context_mixing`), so the corpus is aggregated
into exact counts per distinct unit. Bit counting, online training and encoding all run on that distributed table,
and the cost of a text is the sum of its unit costs. Choice units are counted and looked up by bigram. The most
frequent spelling units are broadcast, up to a fixed limit, and only the rare ones are joined. This keeps hot keys
out of the join, and texts are shuffled only if there are too many repeated bigrams to broadcast (see `successors`).

Context counts also stay distributed. Each shard of units looks up only the contexts that its own bytes need.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    inline,
    length,
    log10,
    monotonically_increasing_id,
    when,
)

from linkdrift.llm.arrays import (
    Words,
    binary_array,
    get_binary_buffers,
    iter_chunks,
    deserialized,
    gather,
    list_array,
    unique_with_inverse,
    lengths_to_offsets,
    release_memory,
    search_sorted,
    serialize_batch,
    argsort_int64,
)
from linkdrift.llm.context_mixing import (
    CHOICE_BYTES,
    ESCAPE,
    JUNCTION_BYTES,
    SPACE,
    TAB,
    TAIL_BYTES,
    CountTree,
    Events,
    Mixer,
    count_bytes,
    counts_for,
    counts_for_new,
)
from linkdrift.llm.documents import sanitize_text
from linkdrift.llm.keyed_table import (
    ENTRY_LIST_SCHEMA,
    Entries,
    KeyedTable,
    RunningTotals,
    map_with_lookup_results,
)
from linkdrift.llm.shards import (
    group_by_shard,
    collect_most_frequent,
    compute_num_shards,
    hash_shard_id,
    use_small_batches,
)
from linkdrift.llm.successors import Ranks, Successors, preceding
from linkdrift.llm.token_chunks import Chunk, save_chunks, unit_hashes, word_hashes
from linkdrift.operators.skew import lookup_join
from linkdrift.sources.scratch import (
    Saved,
    SavedBinaryRows,
    materialize,
    release_shuffles,
)

# Bytes of text whose unit counts one task aggregates at a time.
SUMMED_BYTES = 16 * 1024 * 1024

# Bytes of units that one task trains on, and that it expands into bit events at a time.
SHARD_BYTES = 4 * 1024 * 1024
UNFOLDED_BYTES = 256 * 1024

# Approximate batch size in bytes when partitioning units into shards, and maximum units per serialized row.
DEALT_BYTES = 16 * 1024 * 1024
PACKED_UNITS = 2048

# Approximate number of online training steps per shard.
STEPS = 2_000

MAX_BROADCAST_UNITS = 750_000
MAX_BROADCAST_UNIT_BYTES = 32

# Fixed-point scale per bit. Costs are stored as integers so that sums do not depend on aggregation order.
BIT_PARTS = 1 << 20

# `tokens` counts a unit's occurrences as a token (words only); `coded` counts how often the model encodes it.
_UNITS = "unit binary, tokens long, coded long"
# Packed form of `_UNITS`: concatenated unit bytes, plus each unit's length and both counts as 32-bit integers.
_UNIT_LISTS = "shard int, units binary, numbers binary"
_SUMS = f"n_tokens long, n_bytes long, n_known long, log_counts double, cost long, rare array<struct<{_UNITS}>>"


@dataclass(frozen=True)
class LanguageModel:
    """The training `units` with their counts and costs, and the model that computes costs for unseen units.

    `choice_costs` stores cost + 1 in place of each bigram's rank. For a word's successor list, it stores
    cost + 1 for a miss, meaning that the next word is not in the list.
    """

    units: DataFrame
    tokens: int
    distinct_tokens: int
    choice_costs: Successors
    contexts: KeyedTable
    mixer: Mixer

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on the full `text` of every row. The unit, context and ranked bigram tables have no size limit."""
        use_small_batches(spark := docs.sparkSession)
        units = _build_training_units(docs.select(sanitize_text().alias("text")))
        sharded, shards = _shard_units(units)
        context_shards = compute_num_shards(
            spark, units.metrics["size"] or 0, UNFOLDED_BYTES, SHARD_BYTES
        )
        partial_counts = SavedBinaryRows(
            _count_contexts(group_by_shard(sharded.rows, shards), context_shards)
        )
        contexts = KeyedTable.add_up(partial_counts.rows, context_shards)
        lookup_results = SavedBinaryRows(
            contexts.answers(partial_counts.rows, counts_for)
        )
        partial_counts.discard()
        release_shuffles(spark)
        mixer = _train_mixer(sharded.rows, lookup_results.rows, shards)
        release_shuffles(spark)
        unit_costs = _compute_unit_costs(
            sharded.rows, lookup_results.rows, shards, mixer
        )
        lookup_results.discard()
        sharded.discard()
        release_shuffles(spark)
        costs = unit_costs.dropna(subset="key").selectExpr(
            "key", "cost + 1 AS value", "greatest(coded, 1) AS count"
        )
        tokens = units.metrics["tokens"] or 0
        distinct_tokens = units.metrics["distinct_tokens"]
        return cls(
            unit_costs,
            tokens,
            distinct_tokens,
            Successors.of(Saved(costs)),
            contexts,
            mixer,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of `docs`, including rows with a null or duplicate `doc_id`.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under
        add-one unigrams), `score` (log10 probability under context mixing) and `bits_per_byte` of the tokenized
        text. A null or empty text is just the end token. A model trained on no data costs 8 bits per byte.
        Texts are never truncated, and identical texts get identical scores. Other columns are ignored
        regardless of name, and empty input produces empty output.
        """
        spelling_units = self.units.filter(col("key").isNull()).drop("key")
        short_units = spelling_units.filter(length("unit") <= MAX_BROADCAST_UNIT_BYTES)
        table = collect_most_frequent(
            short_units, greatest("tokens", "coded"), MAX_BROADCAST_UNITS
        ).drop_columns("coded")
        frequent_units = docs.sparkSession.sparkContext.broadcast(_sort_by_hash(table))
        texts = docs.select("doc_id", sanitize_text().alias("text"))

        def aggregate_chunk(
            chunk: Chunk, choice_costs: Ranks
        ) -> Iterator[pa.RecordBatch]:
            yield chunk.rows.append_column(
                "sums", _aggregate_text_costs(chunk, choice_costs, frequent_units.value)
            )

        def materialize_sums(sums_df: DataFrame) -> DataFrame:
            return materialize(
                sums_df.select(
                    monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
                )
            )

        schema = f"{texts.schema[:1].toDDL()}, sums struct<{_SUMS}>"
        text_sums = self.choice_costs.map_tokens(
            texts, ["doc_id"], aggregate_chunk, schema, materialize_sums
        )

        rare_sums = self._rare_sums(
            text_sums.select("row", inline("rare")), spelling_units
        )
        partial_sums = text_sums.drop("rare").unionByName(
            rare_sums, allowMissingColumns=True
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_bytes", "n_known", "log_counts", "cost")
        ]
        totals = partial_sums.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), *sum_exprs
        )
        bits = col("cost") / BIT_PARTS
        smoothed_total = self.tokens + self.distinct_tokens + 1
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (-bits * math.log10(2)).alias("score"),
            (bits / col("n_bytes")).alias("bits_per_byte"),
        )

    def _rare_sums(self, occurrences: DataFrame, known: DataFrame) -> DataFrame:
        """Return partial sums of rare units per `row`. One left join looks up `known` units and finds unseen ones."""
        train_count = col("seen")
        cost = col("coded") * col("cost")
        joined = lookup_join(
            occurrences,
            known.select("unit", col("tokens").alias("seen"), "cost"),
            ["unit"],
            "left",
        )
        sums = materialize(
            joined.groupBy(
                "row", when(train_count.isNull(), col("unit")).alias("unit")
            ).agg(
                F.sum(col("tokens") * (train_count > 0).cast("long")).alias("n_known"),
                F.sum(col("tokens") * log10(train_count + 1)).alias("log_counts"),
                F.sum(cost).alias("cost"),
                F.sum("coded").alias("coded"),
            )
        )
        unseen = sums.filter(col("unit").isNotNull()).select("row", "unit", "coded")
        unseen_costs = lookup_join(unseen, self._unseen(unseen), ["unit"]).select(
            "row", cost.alias("cost")
        )
        return (
            sums.filter(col("unit").isNull())
            .drop("unit", "coded")
            .unionByName(unseen_costs, allowMissingColumns=True)
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Compute the `cost` of each distinct `unit` in `df`, which holds units not seen in training."""
        units = (
            df.select("unit")
            .distinct()
            .selectExpr("unit", "0L AS tokens", "0L AS coded", "bigint(NULL) AS key")
        )
        sharded, shards = _shard_units(Saved(units, size=F.sum(length("unit"))))
        requests = _count_contexts(
            group_by_shard(sharded.rows, shards), self.contexts.shards
        )
        costs = _compute_unit_costs(
            sharded.rows,
            self.contexts.answers(requests, counts_for_new),
            shards,
            self.mixer,
        )
        sharded.discard()
        release_shuffles(df.sparkSession)
        return costs.select("unit", "cost")


def _build_training_units(texts: DataFrame) -> Saved:
    """Count every distinct unit. Choice units also get the `key` of their bigram or list in the successor table."""
    chunks = save_chunks(texts, [])
    successors = Successors.learn_from_chunks(chunks)
    shards = math.ceil((chunks.metrics["size"] or 1) / SUMMED_BYTES)
    release_shuffles(texts.sparkSession)

    def partition_miss_choices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for choices in _ranked_choices(batches):
            hashes = _unit_prefixes(choices["unit"]).view("<u4").astype(np.int64)
            yield _partition_units(
                choices["unit"],
                hashes,
                choices["tokens"].to_numpy(),
                choices["coded"].to_numpy(),
                shards,
            )

    entries = successors.entries.rows.drop("value")
    miss_choices = entries.filter("rank = 0").mapInArrow(
        partition_miss_choices, _UNIT_LISTS
    )
    bigram_choices = entries.filter("rank > 0").mapInArrow(
        _ranked_choices, f"{_UNITS}, key long"
    )
    counts = successors.map_chunks(
        chunks, partial(_count_units, shards), _UNIT_LISTS
    ).unionByName(miss_choices)
    units = Saved(
        group_by_shard(counts, shards)
        .applyInArrow(_sum_unit_counts, f"{_UNITS}, key long")
        .unionByName(bigram_choices),
        tokens=F.sum("tokens"),
        distinct_tokens=count_if(col("tokens") > 0),
        size=F.sum(when(greatest("tokens", "coded") > 0, length("unit"))),
    )
    chunks.discard()
    successors.entries.discard()
    successors.frequent.destroy()
    release_shuffles(texts.sparkSession)
    return units


def _partition_units(
    units: pa.Array,
    hashes: np.ndarray,
    tokens: np.ndarray,
    coded: np.ndarray,
    shards: int,
) -> pa.RecordBatch:
    """Partition units and their counts by 32-bit `hashes`, packing each non-empty shard into one row."""
    shard_ids = hashes * shards >> 32
    order = argsort_int64(shard_ids << 32)
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    (data, offsets), bounds = get_binary_buffers(units.take(order)), np.append(
        starts, len(units)
    )
    numbers = np.stack(
        [np.diff(offsets), tokens[order], coded[order]], axis=1, dtype="<i4"
    ).view(np.uint8)
    packed = {
        "units": binary_array(data, offsets[bounds]),
        "numbers": binary_array(numbers, bounds * numbers.shape[1]),
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), **packed}
    )


def _sum_unit_counts(lists: pa.Table) -> pa.Table:
    """Sum the counts per distinct unit. Any choice units have rank 0 and get the key of their successor list."""
    data, numbers = (
        get_binary_buffers(lists[name].combine_chunks())[0]
        for name in ("units", "numbers")
    )
    lengths, *counts = numbers.view("<i4").reshape(-1, 3).T
    units = binary_array(data, lengths_to_offsets(lengths)).dictionary_encode()
    tokens, coded = (
        np.bincount(units.indices.to_numpy(), weights).astype(np.int64)
        for weights in counts
    )
    data, offsets = get_binary_buffers(units.dictionary)
    is_choice = (np.diff(offsets) == CHOICE_BYTES) & (
        data.take(offsets[1:] - 2, mode="clip") == TAB
    )
    keys = pa.array(
        _unit_prefixes(units.dictionary).view("<i4").astype(np.int64) << 32 | 1,
        mask=~is_choice,
    )
    release_memory()
    return pa.table(
        {"unit": units.dictionary, "tokens": tokens, "coded": coded, "key": keys}
    )


def _shard_units(units: Saved) -> tuple[Saved, int]:
    """Return serialized `rows` per `shard` and the number of shards, discarding the saved `units`.

    Each unit gets a pseudorandom `turn` that sets its training order.
    """
    shards = math.ceil((units.metrics["size"] or 1) / SHARD_BYTES)

    def serialize_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            shard_ids = batch["shard"].to_numpy().astype(np.int64)
            order = argsort_int64(shard_ids << 32)
            rows = batch.drop_columns("shard").take(order)
            shard_ids = shard_ids[order]
            starts = np.union1d(
                np.arange(0, len(rows), PACKED_UNITS),
                np.flatnonzero(np.diff(shard_ids)) + 1,
            )
            for start, stop in pairwise([*starts.tolist(), len(rows)]):
                yield pa.record_batch(
                    {
                        "shard": np.int32([shard_ids[start]]),
                        "rows": [serialize_batch(rows[start:stop])],
                    }
                )
        release_memory()

    with_shard_ids = units.rows.withColumns(
        {"shard": hash_shard_id(shards, "unit"), "turn": F.hash("unit")}
    )
    sharded = SavedBinaryRows(
        with_shard_ids.mapInArrow(serialize_by_shard, "shard int, rows binary")
    )
    units.discard()
    return sharded, shards


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= DEALT_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _deserialize_units(shard: pa.Table) -> pa.Table:
    return pa.Table.from_batches(map(deserialized, shard["rows"]))


def _count_contexts(units: GroupedData, context_shards: int) -> DataFrame:
    """Compute partial context counts per shard of units. Their keys double as the shard's lookup requests."""

    def count_shard(shard: pa.Table) -> pa.Table:
        rows = _sort_by_prefix(_deserialize_units(shard).select(["unit", "coded"]))
        counts = Entries.merged(
            count_bytes(events, occurrences)
            for events, occurrences in _iter_events(rows)
        )
        return pa.Table.from_batches(
            counts.dealt(context_shards, shard["shard"][0].as_py())
        )

    return units.applyInArrow(count_shard, ENTRY_LIST_SCHEMA)


def _train_mixer(units: DataFrame, lookup_results: DataFrame, shards: int) -> Mixer:
    """Train one mixer per shard, each a random subset of the units, and average their parameters."""

    def train_shard(shard: pa.Table, counts: RunningTotals) -> pa.Table:
        rows = _deserialize_units(shard).select(["unit", "coded", "turn"])
        rows = rows.filter(pc.greater(rows["coded"], 0)).combine_chunks()
        rows = rows.sort_by([("turn", "ascending"), ("unit", "ascending")])
        mixer = Mixer.untrained()
        optimizer_state = Mixer.untrained()
        tree = CountTree.of(counts)
        step_bytes = max(
            16, pc.sum(pc.binary_length(rows["unit"]), min_count=0).as_py() // STEPS
        )
        for events, occurrences in _iter_events(rows):
            mixer.learn(tree, events, occurrences, step_bytes, optimizer_state)
        values = np.append(mixer.weights, mixer.corrections).astype(float)
        return pa.table({"place": np.arange(len(values)), "value": values})

    params = Saved(
        map_with_lookup_results(
            units, lookup_results, shards, train_shard, "place long, value double"
        )
    )
    means = (
        params.rows.groupBy("place")
        .agg(avg(col("value").cast("decimal(18, 9)")).cast("float"))
        .toArrow()
    )
    params.discard()
    mixer = Mixer.untrained()
    if len(means):
        weights, corrections = np.split(
            means.sort_by("place")[1].to_numpy(), [mixer.weights.size]
        )
        mixer = Mixer(weights.reshape(mixer.weights.shape), corrections)
    return mixer


def _sort_by_prefix(rows: pa.Table) -> pa.Table:
    """Sort units by prefix so that each chunk expands into fewer distinct contexts."""
    return rows.take(
        argsort_int64(
            _unit_prefixes(rows["unit"].combine_chunks()).view(">i4").astype(np.int64)
            << 32
        )
    )


def _unit_prefixes(units: pa.Array) -> np.ndarray:
    """Return the four bytes starting at each unit's offset."""
    data, offsets = get_binary_buffers(units)
    return data.take(offsets[:-1, None] + np.arange(4), mode="clip").ravel()


def _iter_events(rows: pa.Table) -> Iterator[tuple[Events, np.ndarray]]:
    for row_slice in iter_chunks(rows["unit"], UNFOLDED_BYTES):
        yield Events.of(rows["unit"][row_slice].combine_chunks()), rows["coded"][
            row_slice
        ].to_numpy()


def _compute_unit_costs(
    units: DataFrame, lookup_results: DataFrame, shards: int, mixer: Mixer
) -> DataFrame:
    def score_shard(shard: pa.Table, counts: RunningTotals) -> pa.Table:
        rows = _sort_by_prefix(_deserialize_units(shard).drop_columns("turn"))
        tree = CountTree.of(counts)
        bits = np.concatenate(
            [
                mixer.cost(tree, events, len(coded))
                for events, coded in _iter_events(rows)
            ]
        )
        costs = pa.array(np.rint(bits * BIT_PARTS).astype(np.int64))
        return rows.append_column("cost", costs)

    return materialize(
        map_with_lookup_results(
            units, lookup_results, shards, score_shard, f"{_UNITS}, key long, cost long"
        )
    )


def _build_spelling_units(tokens: Words, positions: np.ndarray) -> tuple[Words, Words]:
    """Return the tokens and the spelling units for the tokens at `positions`. Both share one unit dictionary."""
    junctions = _numbers_to_units(_encode_junctions(tokens, positions), JUNCTION_BYTES)
    tokens_and_junctions = tokens._replace(
        distinct=pa.concat_arrays([tokens.distinct, junctions.dictionary])
    )
    codes = np.append(
        tokens.codes[positions], junctions.indices.to_numpy() + len(tokens.distinct)
    )
    return tokens_and_junctions, tokens_and_junctions._replace(
        codes=codes, rows=np.tile(tokens.rows[positions], 2)
    )


def _ranked_choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the choice unit for each successor entry. Misses (rank 0) are counted separately, from the texts."""
    for batch in batches:
        hashes, listed, ranks, counts = (
            batch[name].to_numpy() for name in ("first", "listed", "rank", "count")
        )
        units = _encode_choices(hashes, listed, ranks).dictionary_decode()
        coded = counts * (ranks > 0)
        yield pa.record_batch(
            {
                "unit": units,
                "tokens": np.zeros_like(coded),
                "coded": coded,
                "key": batch["key"],
            }
        )


def _encode_choices(
    hashes: np.ndarray, listed: np.ndarray, ranks: np.ndarray
) -> pa.DictionaryArray:
    """Encode each rank as a choice unit. A hash's low byte is unused, so one packed integer identifies a choice."""
    encoded = pa.array(
        ranks << 32 | hashes | np.minimum(listed, ESCAPE)
    ).dictionary_encode()
    packed = encoded.dictionary.to_numpy()[:, None]
    headers = (
        packed & 0xFFFFFF00
        | (packed & 0xFF) << 32
        | TAB << 40
        | np.minimum(packed >> 32, ESCAPE) << 48
    )
    shifts = 7 * np.arange(5 if ranks.max(initial=0) >= ESCAPE else 0)[::-1]
    overflow = (packed >> 32) - ESCAPE >> shifts
    varint_bytes = (overflow & 0x7F | (shifts > 0) << 7).astype(np.uint8)
    data = np.hstack(
        [headers.astype("<i8").view(np.uint8)[:, :CHOICE_BYTES], varint_bytes]
    )
    mask = np.hstack(
        [np.ones((len(data), CHOICE_BYTES), bool), overflow >= (shifts > 0)]
    )
    return pa.DictionaryArray.from_arrays(
        encoded.indices, binary_array(data[mask], lengths_to_offsets(mask.sum(axis=1)))
    )


def _encode_junctions(tokens: Words, places: np.ndarray) -> np.ndarray:
    """Encode the junction before the token at each index in `places` as a little-endian integer."""
    data, offsets = get_binary_buffers(tokens.distinct)
    suffixes = np.full(len(tokens.distinct), SPACE << 8 * TAIL_BYTES)
    for i in range(TAIL_BYTES):
        indices = offsets[1:] - TAIL_BYTES + i
        suffixes |= (
            np.where(
                indices >= offsets[:-1], data.take(indices, mode="clip"), SPACE
            ).astype(np.int64)
            << 8 * i
        )
    first_bytes = data[offsets[:-1]].astype(np.int64) << 8 * (JUNCTION_BYTES - 1)
    return suffixes[tokens.codes[places - 1]] | first_bytes[tokens.codes[places]]


def _numbers_to_units(numbers: np.ndarray, width: int) -> pa.DictionaryArray:
    """Convert the lowest `width` bytes of each number to a dictionary-encoded unit."""
    encoded = pa.array(numbers).dictionary_encode()
    data = (
        encoded.dictionary.to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
    )
    return pa.DictionaryArray.from_arrays(
        encoded.indices, binary_array(data.ravel(), width * np.arange(len(data) + 1))
    )


def _count_units(shards: int, chunk: Chunk, known: Ranks) -> Iterator[pa.RecordBatch]:
    listed, ranks = known.of_words(chunk.tokens, chunk.hashes)
    unranked_positions = np.flatnonzero(ranks == 0)
    tokens, coded = _build_spelling_units(chunk.tokens, unranked_positions)
    miss_counts = np.bincount(
        preceding(tokens)[unranked_positions], minlength=len(listed)
    )
    miss_indices = np.flatnonzero((listed > 0) & (miss_counts > 0))
    zeros = np.zeros_like(miss_indices)
    choices = _encode_choices(
        chunk.hashes[miss_indices], listed[miss_indices], zeros
    ).dictionary_decode()
    counts = np.append(tokens.occurrences(), zeros), np.append(
        coded.occurrences(), miss_counts[miss_indices]
    )
    hashes = np.concatenate(
        [
            chunk.hashes,
            word_hashes(tokens.distinct[len(listed) :]),
            chunk.hashes[miss_indices],
        ]
    )
    yield _partition_units(
        pa.concat_arrays([tokens.distinct, choices]), hashes, *counts, shards
    )


def _aggregate_text_costs(
    chunk: Chunk, choice_costs: Ranks, frequent_units: pa.Table
) -> pa.Array:
    """Compute each text's sizes, its sums over choice units and `frequent_units`, and its rare unit counts."""
    tokens = chunk.tokens
    word_miss_costs, bigram_costs = choice_costs.of_words(tokens, chunk.hashes)
    miss_costs = gather(word_miss_costs, preceding(tokens))
    starts = tokens.rows.searchsorted(np.arange(tokens.text_count))
    sum_per_text = partial(np.add.reduceat, indices=starts, dtype=np.int64)
    choice_totals = sum_per_text(
        bigram_costs + (bigram_costs == 0) * miss_costs - (miss_costs > 0)
    )
    tokens, coded = _build_spelling_units(tokens, np.flatnonzero(bigram_costs == 0))
    unit_indices = _find_unit_indices(tokens.distinct, frequent_units)
    train_counts, costs = (
        frequent_units[name].take(unit_indices).fill_null(0).to_numpy()
        for name in ("tokens", "cost")
    )
    sums = {
        "n_tokens": np.diff(starts, append=len(tokens.codes)),
        "n_bytes": sum_per_text(
            gather(pc.binary_length(tokens.distinct).to_numpy() + 1, tokens.codes)
        ),
        "n_known": sum_per_text(gather(train_counts > 0, tokens.codes)),
        "log_counts": tokens.total(np.log10(train_counts + 1)),
        "cost": (choice_totals + coded.total(costs)).astype(np.int64),
        "rare": _count_rare_units(
            tokens, coded, unit_indices.is_null().to_numpy(zero_copy_only=False)
        ),
    }
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))


def _sort_by_hash(units: pa.Table) -> pa.Table:
    hashes = [
        unit_hashes(units["unit"][row_slice].combine_chunks())
        for row_slice in iter_chunks(units["unit"])
    ]
    return (
        units.append_column("hash", pa.chunked_array(hashes, pa.int64()))
        .sort_by("hash")
        .combine_chunks()
    )


def _find_unit_indices(units: pa.Array, lookup_table: pa.Table) -> pa.Array:
    """Return the index of each unit in `lookup_table`, which must be sorted by hash.

    The index is null if the unit is missing or, on a hash collision, is not the first entry with that hash.
    """
    hashes, inverse = unique_with_inverse(unit_hashes(units))
    indices = search_sorted(lookup_table["hash"].to_numpy(), hashes)
    indices = pa.array(indices, mask=indices == len(lookup_table))
    candidates = lookup_table["unit"].take(indices).take(inverse).combine_chunks()
    return pc.if_else(pc.equal(candidates, units), indices.take(inverse), None)


def _count_rare_units(tokens: Words, coded: Words, is_rare: np.ndarray) -> pa.Array:
    def pack_rare_keys(units: Words) -> np.ndarray:
        mask = is_rare[units.codes]
        return units.rows[mask] << 32 | units.codes[mask]

    token_keys = pack_rare_keys(tokens)
    keys, inverse = np.unique(
        np.append(token_keys, pack_rare_keys(coded)), return_inverse=True
    )
    counts = [
        np.bincount(indices, minlength=len(keys))
        for indices in np.split(inverse, [len(token_keys)])
    ]
    rare = pa.StructArray.from_arrays(
        [tokens.distinct.take(keys & 0xFFFFFFFF), *counts], ["unit", "tokens", "coded"]
    )
    return list_array(rare, keys >> 32, tokens.text_count)
