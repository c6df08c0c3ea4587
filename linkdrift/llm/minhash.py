"""Shingle sets, MinHash bands and odd sketches.

An odd sketch flips one bit for each MinHash sample. Samples that two texts share cancel in the XOR of their
sketches, so its population count measures only their difference and is most precise for highly similar texts
(Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches", 2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from linkdrift.llm.arrays import GOLDEN_RATIO_64, iter_chunks, mix64, sorted_distinct

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)

# Number of shingles hashed at a time, so that the hashes of a long text stay in the CPU cache.
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHashScheme:
    """Two texts are near duplicates if at least `percent` of their `shingle_words`-word shingles are shared.

    The two filters between banding and the exact check are each set to lose at most `miss_rate` of the pairs
    that lie exactly on the threshold, and lose far fewer above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 4
    sketch_words: int = 16
    miss_rate: float = 1e-6

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with fewer than `shingle_words` words has one shingle, or none if it has no words.
        """
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        rolling_hashes = hashes[: len(words) - width + 1]
        for shift in range(1, width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + hashes[shift : shift + len(rolling_hashes)]
            )
        return sorted_distinct(rolling_hashes)

    def shingle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode rows of `doc_id` and binary `text` into (`doc_id`, `shingle`) rows."""
        for batch in batches:
            for row_slice in iter_chunks(batch["text"]):
                shingle_sets = [
                    self.shingles(text.as_py()).view(np.int64)
                    for text in batch["text"][row_slice]
                ]
                doc_ids = (
                    batch["doc_id"][row_slice]
                    .to_numpy()
                    .repeat([len(shingles) for shingles in shingle_sets])
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets)}
                )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert rows of `doc_id` and binary `text` to `SKETCH_SCHEMA` rows.

        `digest`, `bands` and `sketch` are null for a text with no shingles.
        """
        sample_ids = np.arange(1, self.bands * self.band_samples + 1, dtype=np.uint64)
        multipliers = mix64(sample_ids * GOLDEN_RATIO_64).astype(np.uint32) | 1
        salts = sample_ids << 32
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

        def compute_sketch(shingles: np.ndarray) -> tuple:
            if not len(shingles):
                return 0, None, None, None
            keys = (mix64(shingles).astype(np.uint32) | 1)[:, None]
            starts = range(0, len(keys), SHINGLES_PER_STEP)
            signature = np.min(
                [
                    (keys[i : i + SHINGLES_PER_STEP] * multipliers).min(axis=0)
                    for i in starts
                ],
                axis=0,
            )
            samples = mix64(salts | signature).view(np.int64)
            flips = np.bincount(
                samples % (64 * self.sketch_words), minlength=64 * self.sketch_words
            )
            band_hashes = samples.reshape(self.bands, -1).sum(axis=1)
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                band_hashes,
                np.packbits(flips & 1).view(np.int64),
            )

        for batch in batches:
            columns = zip(
                *(compute_sketch(self.shingles(text.as_py())) for text in batch["text"])
            )
            arrays = [pa.array(column, dtype) for column, dtype in zip(columns, types)]
            yield pa.record_batch(
                [batch["doc_id"], *arrays],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    def min_shared_bands(self) -> int:
        """A text with a near duplicate shares at least this many bands. One with a common passage rarely does."""
        pmf = _binomial_pmf(self.bands, (self.percent / 100) ** self.band_samples)
        return max(1, int(np.searchsorted(np.cumsum(pmf), self.miss_rate)))

    def max_sketch_distance(self) -> int:
        """Return the largest Hamming distance between sketches that is consistent with the similarity threshold.

        The number of differing samples is binomial, and each flips two random bits of the XOR. That gives the
        exact distribution of the distance, whose tail is cut at `miss_rate`.
        """
        num_bits = 64 * self.sketch_words
        set_fraction = np.arange(num_bits + 1) / num_bits
        conditional_pmf = np.eye(1, num_bits + 1)[0]
        distance_pmf = np.zeros(num_bits + 1)
        for probability in _binomial_pmf(
            self.bands * self.band_samples, 1 - self.percent / 100
        ):
            distance_pmf += probability * conditional_pmf
            for _ in range(2):
                conditional_pmf = np.roll(
                    conditional_pmf * (1 - set_fraction), 1
                ) + np.roll(conditional_pmf * set_fraction, -1)
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss_rate))


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the rows of `left` and `right`."""
    return np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)).sum(
        axis=2
    )


def _binomial_pmf(trials: int, p: float) -> np.ndarray:
    return np.array(
        [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        ]
    )
