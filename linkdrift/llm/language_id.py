"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one table, with one bit per language in each slot. ANDing an n-gram's slots
therefore gives the bitmask of all languages that contain it in a single lookup. A text is assigned the language
that contains the largest fraction of its n-grams, after correcting for that filter's false positive rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftrightunsigned,
)

from linkdrift.errors import LinkdriftError
from linkdrift.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    code_points,
    mix64,
    split_words,
)
from linkdrift.llm.documents import sanitize_text
from linkdrift.llm.shards import use_small_batches
from linkdrift.sources.scratch import Saved

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
MAX_NGRAM_LENGTH = 4
NUM_BLOOM_HASHES = 3
BLOOM_SLOTS_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. `masks` has a byte row per slot; bit i is for `languages[i]`, most common first."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def learn(
        cls,
        docs_df: DataFrame,
        min_relative_rate: float = 0.25,
        max_bytes: int = 1 << 25,
    ) -> "LanguageFilters":
        """Build the filters from the n-gram counts of all rows with a `text` and a known `lang`.

        In a large corpus, quotations and label noise make nearly every n-gram appear in every language. An n-gram
        is therefore added to a language's filter only if its rate there is at least `min_relative_rate` times its
        highest rate in any language. The table grows with the n-gram count up to `max_bytes`. Beyond that limit,
        all n-grams are still inserted and the false positive correction increases.

        Rows with a null `lang` or no letters are ignored, and rows are not deduplicated. Other columns
        are ignored regardless of their names. Empty input produces a model with no languages.
        """
        use_small_batches(docs_df.sparkSession)
        texts_df = docs_df.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        )
        partial_counts_df = texts_df.filter(col("lang") != UNDETERMINED).mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts = Saved(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals_df = counts.rows.groupBy("lang").agg(
            F.sum("n").alias("total"), count("*").alias("grams")
        )
        lang_stats = (
            totals_df.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise LinkdriftError(
                f"column lang has more than {MAX_LANGUAGES} different values"
            )

        bytes_per_slot = max(1, math.ceil(len(lang_stats) / 8))
        target_slots = BLOOM_SLOTS_PER_NGRAM * max(
            (row.grams for row in lang_stats), default=1
        )
        num_slots = 8 * max(1, min(target_slots, max_bytes // bytes_per_slot) // 8)
        bitset = np.zeros(num_slots * bytes_per_slot // 8, "<i8")
        if lang_stats:
            lang_index = (
                array_position(lit([row.lang for row in lang_stats]), col("lang")) - 1
            )
            rate = col("n") / get(
                lit([row.total for row in lang_stats]), lang_index.cast("int")
            )
            rates_df = counts.rows.withColumn(
                "relative_rate", rate / F.max(rate).over(Window.partitionBy("gram"))
            )
            low = col("gram").bitwiseAND(0xFFFFFFFF)
            high = shiftrightunsigned("gram", 32)
            bit_positions = [
                (low + probe * high) % num_slots * 8 * bytes_per_slot + lang_index
                for probe in range(NUM_BLOOM_HASHES)
            ]
            frequent_ngrams_df = rates_df.filter(
                col("relative_rate") >= min_relative_rate
            )
            bits_df = frequent_ngrams_df.select(
                explode(array(bit_positions)).alias("bit")
            )
            packed_bits = (
                bits_df.groupBy(expr("bit div 64"))
                .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
                .toArrow()
            )
            bitset[packed_bits[0].to_numpy()] = packed_bits[1].to_numpy()
        counts.discard()
        return cls(
            [row.lang for row in lang_stats],
            bitset.view(np.uint8).reshape(num_slots, bytes_per_slot),
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        return np.array(
            [
                _get_language_bit(self.masks, lang_index).mean() ** NUM_BLOOM_HASHES
                for lang_index in range(len(self.languages))
            ]
        )

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Predict a struct of `lang_pred` and `score` for text of any length. The result depends only on the text.

        `score`, from 0 to 1, is the fraction of the text's n-grams that the language contains. Ties go to the
        more common language, so text in an unknown script is assigned a trained language with a score near 0.
        Null text and text with no letters get `und` and 0, as does all text if the model has no languages.
        """
        broadcast_masks = spark.sparkContext.broadcast(self.masks)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                _predict_languages(texts[chunk], broadcast_masks.value, fp_rates)
                for chunk in iter_chunks(texts)
            ]
            lang_indices, scores = map(np.concatenate, zip(*predictions))
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(lang_indices), scores], ["lang_pred", "score"]
            )

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it in every filter on its result.
        return arrow_udf(
            predict, "lang_pred string, score double"
        ).asNondeterministic()(sanitize_text(text))


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length from 2 to `MAX_NGRAM_LENGTH`, yield the n-gram hashes and their word indices.

    N-grams are taken from runs of letters padded with a space on each side. Non-letters are treated as spaces.
    """
    characters, word_indices = code_points(words)
    is_letter = np.strings.isalpha(characters)
    symbols = np.where(is_letter, characters.view("<u4"), ord(" ")).astype(np.uint64)
    hashes = symbols
    inner_all_letters = np.ones(len(symbols), bool)
    for last_offset in range(1, MAX_NGRAM_LENGTH):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + symbols[last_offset:]
        starts = np.flatnonzero(
            inner_all_letters[:-1]
            if last_offset > 1
            else is_letter[:-1] | is_letter[1:]
        )
        inner_all_letters = inner_all_letters[:-1] & is_letter[last_offset:]
        yield mix64(hashes[starts]), word_indices[starts]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words = split_words(texts[chunk])
                occurrences = words.occurrences()
                for hashes, word_indices in _hash_ngrams(words.distinct):
                    ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices.to_numpy(), occurrences[word_indices]
                    ).astype(np.int64)
                    columns = {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": ngrams.dictionary,
                        "n": counts,
                    }
                    yield pa.record_batch(columns)


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return (masks[:, lang_index // 8] >> (lang_index % 8)) & 1


def _probe_bloom_filters(masks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = (hashes & 0xFFFFFFFF).view(np.int64)
    high = (hashes >> 32).view(np.int64)
    return np.bitwise_and.reduce(
        [
            masks.take((low + probe * high) % len(masks), axis=0)
            for probe in range(NUM_BLOOM_HASHES)
        ]
    )


def _predict_languages(
    texts: pa.Array, masks: np.ndarray, fp_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best language index and its score for each text. Index `len(fp_rates)` means undetermined."""
    words = split_words(texts)
    probe_results = [
        (_probe_bloom_filters(masks, hashes), word_indices)
        for hashes, word_indices in _hash_ngrams(words.distinct)
    ]
    ngram_masks, word_indices = map(np.concatenate, zip(*probe_results))
    ngram_counts = words.total(np.bincount(word_indices, minlength=len(words.distinct)))
    best_indices = np.full(len(texts), len(fp_rates))
    best_scores = np.full(len(texts), -1.0)
    for lang_index, fp_rate in enumerate(fp_rates):
        hits = words.total(
            np.bincount(
                word_indices,
                _get_language_bit(ngram_masks, lang_index),
                len(words.distinct),
            )
        )
        scores = np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rate) / max(1 - fp_rate, 1e-9),
            0,
            1,
        )
        is_better = (scores > best_scores) & (ngram_counts > 0)
        best_indices[is_better], best_scores[is_better] = lang_index, scores[is_better]
    return best_indices, np.maximum(best_scores, 0)
