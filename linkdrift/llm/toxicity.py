"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. Unlike a linear model, it can flag
an insult combined with the name of a group as toxic even when each term is harmless on its own.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    size,
    xxhash64,
)

from linkdrift.llm.arrays import (
    iter_chunks,
    code_points,
    list_array,
    indices_within_runs,
    mix64,
    sorted_distinct,
    split_words,
)
from linkdrift.llm.documents import sanitize_text
from linkdrift.llm.factorization import FactorizationMachine, SparseRows, Training
from linkdrift.llm.shards import hash_shard_id, size_aware_join, use_small_batches
from linkdrift.operators.ranking import first_per_group
from linkdrift.sources.scratch import Saved

# Word prefixes of these lengths are also terms, so inflected forms and compounds share features.
STEM_LENGTHS = (3, 5, 7)

# Number of buckets for feature hashing.
NUM_HASH_BUCKETS = 1 << 20

# Collect examples to the driver up to this total term count. Above it, the same gradients are computed on the cluster.
MAX_FETCHED_TERMS = 40_000_000

# Pseudo-count, in texts, for smoothing each term's toxicity rate towards the base rate.
PRIOR_TEXTS = 4

# In a large vocabulary, some terms reach this log-likelihood ratio by chance. Salience is halved at this level.
CHANCE_EVIDENCE = 10

# A log-odds shift of FULL_SHIFT maps to a salience of 1. A common term with no shift gets MIN_SALIENCE.
FULL_SHIFT = 4
MIN_SALIENCE = 0.05

# A term is common if it occurs in this fraction of texts. Rarer terms have a lower, but nonzero, salience floor.
COMMON_TERM_RATIO = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Bucket b maps to feature i = `features[b]` (-1 if unseen), with value `salience[i]`."""

    features: np.ndarray
    salience: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        training: Training = Training(),
    ) -> "ToxicityModel":
        """Train on the full text of at most `max_examples` labelled documents, sampled by a hash of their id.

        `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and a document with multiple labels is
        toxic if any is positive. No terms are pruned, since a term with no signal on its own may still matter
        in an interaction.

        Rows with a null id are skipped, and examples are deduplicated by id. Other columns are ignored regardless
        of name. Either table may be empty.
        """
        use_small_batches(docs.sparkSession)
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
        )
        sampled_labels = Saved(
            doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        texts = size_aware_join(
            docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
        )
        hashed = texts.select(
            "doc_id",
            "toxic",
            arrow_udf(_extract_term_lists, "array<int>")(sanitize_text()).alias(
                "terms"
            ),
        )
        deduplicated = first_per_group(hashed, ["doc_id"], ["terms"])
        examples = Saved(
            deduplicated, toxic=count_if("toxic"), terms=F.sum(size("terms"))
        )
        features, salience = _build_features(examples.rows)

        num_batches = max(1, math.ceil(examples.count / training.batch_rows))
        batch_dfs = (
            examples.rows.filter(hash_shard_id(num_batches, "doc_id") == i)
            for i in range(num_batches)
        )
        make_gradient_fn = (
            _make_local_gradient_fn
            if (examples.metrics["terms"] or 0) <= MAX_FETCHED_TERMS
            else _make_distributed_gradient_fn
        )
        gradient_fns = [
            make_gradient_fn(batch_df, features, salience) for batch_df in batch_dfs
        ]
        prior_odds = (examples.metrics["toxic"] + 1) / (
            examples.count - examples.metrics["toxic"] + 1
        )
        model = FactorizationMachine.fit(
            gradient_fns, prior_odds, len(salience), training
        )
        examples.discard()
        return cls(features, salience, model)

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of a text of any length. Only `text` is read, so equal texts score the same.

        Null and empty texts score like any text with no known terms: 0.5 if the model was trained without labels.
        """
        features = self.features
        salience = self.salience
        model = self.machine

        def score_chunk(texts: pa.Array) -> np.ndarray:
            return model.probabilities(
                _build_feature_matrix(
                    *_extract_term_buckets(texts), len(texts), features, salience
                )
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(texts[row_slice]) for row_slice in iter_chunks(texts)]
                )
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
        return arrow_udf(score_batch, "double").asNondeterministic()(
            sanitize_text(text)
        )


def _build_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's feature index and each feature's salience. Duplicates with the same label count once."""
    distinct_examples = Saved(
        examples.select("toxic", "terms").distinct(), toxic=count_if("toxic")
    )
    occurrences = distinct_examples.rows.select("toxic", explode("terms").alias("term"))
    counts = (
        occurrences.groupBy("term")
        .agg(count_if("toxic"), count("*"))
        .toArrow()
        .sort_by("term")
    )
    distinct_examples.discard()
    buckets, toxic_counts, text_counts = (
        column.to_numpy() for column in counts.columns
    )
    features = np.full(NUM_HASH_BUCKETS, -1, np.int32)
    features[buckets] = np.arange(len(buckets))
    return features, _compute_salience(
        toxic_counts,
        text_counts,
        distinct_examples.metrics["toxic"],
        distinct_examples.count,
    )


def _compute_salience(
    toxic_counts: np.ndarray, texts: np.ndarray, total_toxic: int, total_texts: int
) -> np.ndarray:
    """Compute the magnitude of each term's marginal log-odds shift, weighted by the strength of its evidence.

    `texts` is the number of texts containing each term, and `toxic_counts` is how many of those are toxic.
    """
    base_rate = (total_toxic + 1) / (total_texts + 2)
    smoothed_rate = (toxic_counts + PRIOR_TEXTS * base_rate) / (texts + PRIOR_TEXTS)
    toxic_log_ratio = np.log(smoothed_rate / base_rate)
    clean_log_ratio = np.log((1 - smoothed_rate) / (1 - base_rate))
    evidence = toxic_counts * toxic_log_ratio + (texts - toxic_counts) * clean_log_ratio
    salience = (
        np.abs(toxic_log_ratio - clean_log_ratio)
        / FULL_SHIFT
        * evidence**2
        / (evidence**2 + CHANCE_EVIDENCE**2)
    )
    salience_floor = MIN_SALIENCE * np.minimum(
        1, texts / (COMMON_TERM_RATIO * total_texts)
    )
    return np.maximum(salience, salience_floor).astype(np.float32)


def _build_feature_matrix(
    rows: np.ndarray,
    terms: np.ndarray,
    num_rows: int,
    features: np.ndarray,
    salience: np.ndarray,
) -> SparseRows:
    feature_indices = features.take(terms).astype(np.intp)
    if not (is_known := feature_indices >= 0).all():
        rows = rows[is_known]
        feature_indices = feature_indices[is_known]
    return SparseRows(rows, feature_indices, salience.take(feature_indices), num_rows)


def _build_labelled_matrix(
    examples: pa.Table | pa.RecordBatch, features: np.ndarray, salience: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    terms = pc.list_flatten(examples["terms"]).to_numpy()
    return (
        _build_feature_matrix(rows, terms, len(examples), features, salience),
        examples["toxic"].cast(pa.float64()).to_numpy(),
    )


def _make_local_gradient_fn(
    examples: DataFrame, features: np.ndarray, salience: np.ndarray
) -> Callable:
    table = examples.toArrow().sort_by("doc_id")
    return lambda model: model.gradients(
        *_build_labelled_matrix(table, features, salience)
    )


def _make_distributed_gradient_fn(
    examples: DataFrame, features: np.ndarray, salience: np.ndarray
) -> Callable:
    def compute_gradients(
        model: FactorizationMachine,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(
            (model, features, salience)
        )

        def compute_batch_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_model, *encoding = broadcast_state.value
            for batch in batches:
                gradient = np.concatenate(
                    current_model.gradients(*_build_labelled_matrix(batch, *encoding)),
                    axis=None,
                )
                yield pa.record_batch(
                    {
                        "place": np.flatnonzero(gradient),
                        "slope": gradient[gradient != 0],
                    }
                )

        sums = (
            examples.mapInArrow(compute_batch_gradients, "place long, slope double")
            .groupBy("place")
            .sum("slope")
            .toArrow()
        )
        broadcast_state.destroy()
        total_gradient = np.zeros(1 + model.weights.size + model.factors.size)
        total_gradient[sums[0].to_numpy()] = sums[1].to_numpy()
        bias_grad, weights_grad, factors_grad = np.split(
            total_gradient, [1, 1 + model.weights.size]
        )
        return bias_grad, weights_grad, factors_grad.reshape(model.factors.shape)

    return compute_gradients


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    term_lists = []
    for row_slice in iter_chunks(texts):
        rows, terms = _extract_term_buckets(texts[row_slice])
        term_lists.append(list_array(terms, rows, len(texts[row_slice])))
    return pa.concat_arrays(term_lists)


def _extract_term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term bucket) pairs as two parallel arrays."""
    words = split_words(texts)
    characters, char_word_ids = code_points(words.distinct)
    is_alnum = np.strings.isalnum(characters)
    starts, stops = np.flatnonzero(np.diff(is_alnum)).reshape(-1, 2).T
    positions = indices_within_runs(stops - starts).astype(np.uint64)
    char_hashes = mix64(positions << 32 | characters.view("<u4")[is_alnum])
    term_offsets = np.flatnonzero(positions == 0)
    stem_hashes = [
        ~np.add.reduceat(char_hashes * (positions < length), term_offsets)
        for length in STEM_LENGTHS
    ]
    length_mask = (stops - starts)[:, None] >= [1, *STEM_LENGTHS]
    terms = (
        np.column_stack([np.add.reduceat(char_hashes, term_offsets), *stem_hashes])[
            length_mask
        ]
        % NUM_HASH_BUCKETS
    ).astype(np.int32)
    term_word_ids = char_word_ids[starts].repeat(length_mask.sum(axis=1))
    terms_per_token = list_array(terms, term_word_ids, len(words.distinct)).take(
        words.codes
    )
    rows = words.rows[pc.list_parent_indices(terms_per_token).to_numpy()]
    pairs = sorted_distinct(
        rows << 32 | terms_per_token.flatten().to_numpy().view(np.uint32)
    )
    return pairs >> 32, pairs.astype(np.int32)
