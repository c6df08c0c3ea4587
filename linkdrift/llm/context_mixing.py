"""Bitwise logistic context mixing (Mahoney, "Adaptive weighing of context models for lossless data
compression", 2005).

A byte is predicted one bit at a time. Each predictor hashes a different window of the preceding bytes,
with the bits so far, and looks up how often a 0 or a 1 came next. A mixer sums their logits, using a
weight set that a gate selects from the counts of the long contexts. An adaptive probability map (APM)
then refines the result. The mixer and APM are trained online, updating on the error of each mini-batch.

Counts are stored per context and whole byte, keyed by 56 bits of the context hash followed by the byte. The
count of a bit is a range sum over those keys, so contexts share no counters.

Input text is represented as three kinds of unit:

- A choice follows every word that has known successors (see `successors`). It holds that word's hash, its
  successor count (capped at 255), a tab, and the encoded byte: the rank of the next word, or 0 if that word is
  a literal. From rank 255 on, the excess follows as a varint: seven bits per byte, top bit set if more follow.
- A junction holds a word's suffix, a space, and one encoded byte: the first byte of a literal word.
- A word encodes its bytes after the first, and its terminating space.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkdrift.llm.arrays import (
    GOLDEN_RATIO_64,
    get_binary_buffers,
    gather,
    unique_with_inverse,
    lengths_to_offsets,
    indices_within_runs,
    representatives,
    mix64,
    search_sorted,
    sigmoid,
    sorted_distinct,
)
from linkdrift.llm.keyed_table import Entries, RunningTotals

SPACE, TAB = b" \t"
TAIL_BYTES = 3
JUNCTION_BYTES = TAIL_BYTES + 2
CHOICE_BYTES = 7
ESCAPE = 255

# Context lengths in bytes. One additional predictor uses the unit's entire prefix.
ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(ORDERS) + 1

# The gate combines the quantized counts of the order-3 and whole-unit contexts with the byte type (choice or literal).
NUM_COUNT_LEVELS = 8
NUM_GATES = 2 * NUM_COUNT_LEVELS * NUM_COUNT_LEVELS

# The APM has a row per partial choice or literal byte, with a knot at every integer logit up to the limit.
MAP_ROWS = 2 * 256
LOGIT_LIMIT = 12
NUM_KNOTS = 2 * LOGIT_LIMIT + 2

# Additive smoothing: the pseudocount for both bit values in every context.
PRIOR_COUNT = 0.1
MIXER_RATE = 0.06
MAP_RATE = 0.03

# Counts are looked up in batches of this many keys so the arrays stay in the CPU cache.
CACHED_KEYS = 4096

_PARTIAL_BYTES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int16)
_BIT_LENGTHS = np.array([number.bit_length() for number in range(257)], np.uint8)

# Keys of different contexts diverge above the eight bits of their byte.
ROOT = 9

type Counts = Entries | RunningTotals | CountTree
type Conversion = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


class Events(NamedTuple):
    """Bytes to predict, each with its unit index, value, choice flag and one context hash per predictor."""

    units: np.ndarray
    values: np.ndarray
    is_choice: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, units: pa.Array) -> "Events":
        data, offsets = get_binary_buffers(units)
        lengths = np.diff(offsets) + 1
        stream = np.insert(data, offsets[1:], SPACE)
        positions = indices_within_runs(lengths)
        unit_ids = np.repeat(np.arange(len(units)), lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        is_junction = (lengths == JUNCTION_BYTES + 1) & (
            stream.take(starts + TAIL_BYTES, mode="clip") == SPACE
        )
        is_choice = (lengths > CHOICE_BYTES) & (
            stream.take(starts + CHOICE_BYTES - 2, mode="clip") == TAB
        )
        target_starts = np.select(
            [is_junction, is_choice], [JUNCTION_BYTES - 1, CHOICE_BYTES - 1], 1
        )
        target_stops = lengths - (is_junction | is_choice)
        target_indices = np.flatnonzero(
            (positions >= target_starts[unit_ids])
            & (positions < target_stops[unit_ids])
        )

        # Pack the eight bytes before each target into a uint64, replacing those that precede its unit with spaces.
        padded = np.append(np.zeros(8, np.uint8), stream)
        prefix_lengths = positions[target_indices]
        padding_mask = (
            np.uint64(2**64 - 1) >> np.arange(0, 64, 8, dtype=np.uint64)
        ).take(prefix_lengths, mode="clip")
        history = np.ndarray(len(stream), "<u8", padded, strides=1)[target_indices]
        history ^= (history ^ int.from_bytes(b" " * 8)) & padding_mask
        contexts = [history >> 64 - 8 * order | order << 56 for order in ORDERS]
        prefix_sums = np.cumsum(
            np.append(np.uint64(0), mix64(positions.astype(np.uint64) << 8 | stream))
        )
        contexts.append(
            prefix_sums[target_indices] - prefix_sums[target_indices - prefix_lengths]
        )
        hashes = np.stack(
            [mix64(context + GOLDEN_RATIO_64).view(np.int64) for context in contexts]
        )
        return cls(
            unit_ids[target_indices],
            stream[target_indices],
            is_choice[unit_ids[target_indices]],
            hashes,
        )

    def part(self, selection: slice | np.ndarray) -> "Events":
        return Events(
            self.units[selection],
            self.values[selection],
            self.is_choice[selection],
            self.contexts[:, selection],
        )

    def without_repeats(self) -> tuple["Events", np.ndarray]:
        """Return approximately deduplicated events and the inverse mapping. Units with a common prefix share contexts."""
        indices, inverse = representatives(self.contexts[-1] ^ self.values)
        contexts = np.stack([gather(hashes, indices) for hashes in self.contexts])
        return (
            Events(
                self.units[indices],
                self.values[indices],
                self.is_choice[indices],
                contexts,
            ),
            inverse,
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.values)

    def partial_bytes(self) -> np.ndarray:
        """Return each bit's prefix: a leading 1 followed by the preceding bits of its byte."""
        return gather(_PARTIAL_BYTES, self.values)

    def keys(self) -> np.ndarray:
        """Return the count key for every predictor and byte, flattened in predictor-major order."""
        return (self.contexts & ~0xFF | self.values).ravel()


class CountTree(NamedTuple):
    """Running totals with a binary trie over each context's bytes, which avoids a range search per bit.

    Entry i diverges from the previous entry at bit `forks[i]`, where 1 is the least significant. The subtree
    at that split holds these two entries, `before[i]` earlier ones and `after[i]` later ones.
    """

    keys: np.ndarray
    totals: np.ndarray
    forks: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, counts: Counts) -> "CountTree":
        if isinstance(counts, cls):
            return counts
        keys = counts.keys
        forks = np.full(len(counts.keys) + 1, ROOT, np.uint8)
        before, after = np.zeros((2, len(forks)), np.uint8)
        for start, stop in pairwise(
            [*keys.searchsorted(keys[:: 8 * CACHED_KEYS] & ~0xFF), len(keys)]
        ):
            differences = (keys[start + 1 : stop] ^ keys[start : stop - 1]).view(
                np.uint64
            )
            forks[start + 1 : stop] = gather(
                _BIT_LENGTHS, np.minimum(differences, 256).view(np.int64)
            )
            bounds = np.arange(start, stop + 1)
            for bit in range(1, ROOT):
                is_split = gather(forks, bounds) == bit
                indices = np.flatnonzero(is_split)
                splits = bounds[indices]
                before[splits], after[splits] = (
                    splits - bounds[indices - 1] - 1,
                    bounds[indices + 1] - splits - 1,
                )
                bounds = bounds.compress(~is_split)
        return cls(keys, counts.totals, forks, before, after)

    def find(self, keys: np.ndarray) -> tuple["CountTree", np.ndarray]:
        """Return a tree containing all sorted distinct `keys`, and their indices in it. Missing keys get a zero count."""
        indices = search_sorted(self.keys, keys)
        is_missing = (
            self.keys.take(indices, mode="clip") != keys
            if len(self.keys)
            else np.ones(len(keys), bool)
        )
        if not is_missing.any():
            return self, indices
        insert_at = indices[is_missing]
        extended = RunningTotals(
            np.insert(self.keys, insert_at, keys[is_missing]),
            np.insert(self.totals, insert_at, self.totals[insert_at]),
        )
        return CountTree.of(extended), indices + lengths_to_offsets(is_missing)[:-1]

    def branches(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of the matching and the opposite bit value, per bit (most significant first) and entry."""
        matching, opposite = np.zeros((2, ROOT, len(indices)), np.float32)
        active, low, high = np.arange(len(indices)), indices, indices + 1
        matching[0] = child_counts = gather(self.totals, high) - gather(
            self.totals, low
        )
        while len(active):
            left, right = gather(self.forks, low), gather(self.forks, high)
            non_root = np.flatnonzero(left != right)
            left, right, low, high, active = (
                gather(array, non_root) for array in (left, right, low, high, active)
            )
            low -= (left < right) * (gather(self.before, low) + np.int16(1))
            high += (right < left) * (gather(self.after, high) + np.int16(1))
            parent_counts = gather(self.totals, high) - gather(self.totals, low)
            flat_indices = np.minimum(left, right) * np.intp(len(indices)) + active
            (
                matching.ravel()[flat_indices],
                opposite.ravel()[flat_indices],
                child_counts,
            ) = (
                parent_counts,
                parent_counts - gather(child_counts, non_root),
                parent_counts,
            )
        for lower, upper in pairwise(matching[:-1]):
            np.maximum(lower, upper, out=upper)
        return matching[-2::-1], opposite[:0:-1]


def count_bytes(events: Events, occurrences: np.ndarray) -> Entries:
    """Count events by key, weighting each by the number of occurrences of its unit."""
    deduped_events, inverse = events.without_repeats()
    keys, key_indices = _sorted_keys(deduped_events)
    sums = np.bincount(
        key_indices.ravel(),
        np.tile(np.bincount(inverse, occurrences[events.units]), NUM_PREDICTORS),
    )
    return Entries(keys, sums.astype(np.int64))


def _sorted_keys(events: Events) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all predictors, and the index of each byte's key per predictor.

    Predictors are deduplicated one at a time because a hash table needs several times the memory of its keys.
    """
    predictor_keys = events.keys().reshape(NUM_PREDICTORS, -1)
    retained_indices, inverses = zip(*map(representatives, predictor_keys))
    keys = np.concatenate(
        [
            gather(keys, indices)
            for keys, indices in zip(predictor_keys, retained_indices)
        ]
    )
    keys, key_indices = unique_with_inverse(
        keys, guide=keys >> 28 << 28 | (keys & 0xFF) << 20
    )
    starts = lengths_to_offsets([len(indices) for indices in retained_indices])
    return keys, np.stack(
        [
            gather(key_indices[start:], inverse)
            for start, inverse in zip(starts, inverses)
        ]
    )


def counts_for(counts: Entries, keys: np.ndarray) -> Entries:
    """Compact `counts` to at most nine entries for each of the sorted `keys`, preserving their bit counts.

    Other bytes in the same context matter only up to the bit where they diverge, so they are aggregated there.
    """
    contexts = sorted_distinct(keys & ~0xFF)
    starts = search_sorted(counts.keys, contexts)
    sizes = search_sorted(counts.keys, contexts | 0xFF, "right") - starts
    indices = starts.repeat(sizes) + indices_within_runs(sizes)
    context_keys = counts.keys[indices]
    next_indices = search_sorted(keys, context_keys)
    xor_distance = np.minimum(
        *(
            (context_keys ^ keys.take(idx, mode="clip")).view(np.uint64)
            for idx in (next_indices - 1, next_indices)
        )
    )
    ignored_bits = np.maximum(np.frexp(xor_distance)[1] - 1, 0)
    return Entries.summed(
        context_keys >> ignored_bits << ignored_bits, counts.values[indices]
    )


def counts_for_new(counts: Entries, keys: np.ndarray) -> Entries:
    """Like `counts_for`, but add a zero count for missing keys so `CountTree.find` does not have to insert them."""
    return Entries.merged(
        [counts_for(counts, keys), Entries(keys, np.zeros_like(keys))]
    )


def _stack_counts(
    zeros: np.ndarray, ones: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray]:
    return (np.stack([zeros, ones], axis=2),)


def iter_bit_counts(
    counts: Counts, events: Events, batch_size: int, convert: Conversion = _stack_counts
) -> Iterator[tuple]:
    """Yield batches of `batch_size` events with their counts of 0s and 1s per predictor and bit.

    `convert` maps the two counts and the actual bits to the output arrays. It sees each context and byte only once.
    """
    keys, key_indices = _sorted_keys(events)
    (tree, leaves), tables = CountTree.of(counts).find(keys), []
    for start in range(0, len(keys), CACHED_KEYS):
        key_slice = slice(start, start + CACHED_KEYS)
        matching, opposite = tree.branches(leaves[key_slice])
        bits = (
            keys[key_slice].astype(np.uint8) >> np.arange(8, dtype=np.uint8)[::-1, None]
            & 1
        ).astype(np.float32)
        inverted_bits = 1 - bits
        outputs = convert(
            matching * inverted_bits + opposite * bits,
            matching * bits + opposite * inverted_bits,
            bits,
        )
        tables = tables or [
            np.empty((len(keys), 8, *output.shape[2:]), output.dtype)
            for output in outputs
        ]
        for table, output in zip(tables, outputs):
            for bit_index, column in enumerate(output):
                table[key_slice, bit_index] = column
    for start in range(0, len(events.units), batch_size):
        event_slice = slice(start, start + batch_size)
        batch_outputs = (
            gather(table, key_indices[:, event_slice]).reshape(
                NUM_PREDICTORS, -1, *table.shape[2:]
            )
            for table in tables
        )
        yield events.part(event_slice), *batch_outputs


def _logits_and_levels(
    zeros: np.ndarray, ones: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log odds of a 1 and the quantized total count."""
    return np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)), _quantize_counts(
        zeros + ones
    )


def _leave_one_out_logits_and_levels(
    zeros: np.ndarray, ones: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _logits_and_levels(zeros - (1 - bits), ones - bits, bits)


@dataclass
class Mixer:
    """Gated logistic mixer. `weights` has a row per predictor and a column per gate; `corrections` holds the APM knots."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        return cls(
            np.full((NUM_PREDICTORS, NUM_GATES), 1 / NUM_PREDICTORS, np.float32),
            np.zeros(MAP_ROWS * NUM_KNOTS, np.float32),
        )

    def cost(self, counts: Counts, events: Events, unit_count: int) -> np.ndarray:
        """Return the code length of each unit in bits."""
        nats, (deduped_events, inverse) = [np.empty(0)], events.without_repeats()
        for batch, logits, levels in iter_bit_counts(
            counts, deduped_events, 2048, _logits_and_levels
        ):
            negative_margins = self._predict(logits, levels, batch)[-1] * (
                1 - 2 * batch.bits().view(np.int8)
            )
            losses = np.log1p(np.exp(negative_margins))
            while len(losses) > len(batch.units):
                losses = losses[::2] + losses[1::2]
            nats.append(losses)
        return np.bincount(
            events.units, gather(np.concatenate(nats), inverse), unit_count
        ) / np.log(2)

    def learn(
        self,
        counts: Counts,
        events: Events,
        occurrences: np.ndarray,
        batch_size: int,
        accumulator: "Mixer",
    ) -> None:
        """Run one online Adagrad pass in batches of `batch_size` bytes, summing squared gradients in `accumulator`.

        Uses leave-one-out counts so that each bit is predicted as if it came from unseen text.
        """
        for batch, logits, levels in iter_bit_counts(
            counts, events, batch_size, _leave_one_out_logits_and_levels
        ):
            bits = batch.bits().astype(np.float32)
            gates, mixed, knots, interp_weight, refined = self._predict(
                logits, levels, batch
            )
            sample_weights = occurrences[batch.units].astype(float).repeat(8)
            errors = sample_weights * (bits - sigmoid(mixed))
            neg_gradient = np.stack(
                [np.bincount(gates, errors * logit, NUM_GATES) for logit in logits]
            )
            _adagrad_update(self.weights, accumulator.weights, neg_gradient, MIXER_RATE)
            errors = sample_weights * (bits - sigmoid(refined))
            neg_gradient = np.bincount(
                knots, errors * (1 - interp_weight), len(self.corrections)
            )
            neg_gradient[1:] += np.bincount(
                knots, errors * interp_weight, len(self.corrections) - 1
            )
            _adagrad_update(
                self.corrections, accumulator.corrections, neg_gradient, MAP_RATE
            )

    def _predict(
        self, logits: np.ndarray, levels: np.ndarray, events: Events
    ) -> tuple[np.ndarray, ...]:
        choice_flags = events.is_choice.view(np.uint8).repeat(8)
        gates = (
            choice_flags * NUM_COUNT_LEVELS**2
            + levels[ORDERS.index(3)] * NUM_COUNT_LEVELS
            + levels[-1]
        ).astype(np.intp)
        weighted = (
            gather(weights, gates) * logit
            for weights, logit in zip(self.weights, logits)
        )
        mixed = np.clip(sum(weighted), -LOGIT_LIMIT, LOGIT_LIMIT)
        map_rows = np.int16(256) * choice_flags + events.partial_bytes().ravel()
        logit_floor = np.floor(mixed)
        knots = (
            NUM_KNOTS * map_rows + logit_floor.astype(np.int16) + LOGIT_LIMIT
        ).astype(np.intp)
        interp_weight = mixed - logit_floor
        lower, upper = (gather(self.corrections[shift:], knots) for shift in (0, 1))
        return (
            gates,
            mixed,
            knots,
            interp_weight,
            mixed + (1 - interp_weight) * lower + interp_weight * upper,
        )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale: 0 for an unseen context, then about one level per factor of three."""
    return np.minimum(np.ceil(np.log(counts + 1) * 0.9), NUM_COUNT_LEVELS - 1).astype(
        np.uint8
    )


def _adagrad_update(
    params: np.ndarray,
    accumulator: np.ndarray,
    neg_gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += neg_gradient**2
    params += learning_rate * neg_gradient / np.sqrt(accumulator + 1)
