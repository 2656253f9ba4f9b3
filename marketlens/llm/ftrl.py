"""Logistic regression over hashed word patterns, trained by FTRL-Proximal (McMahan et al., "Ad Click Prediction").

Features are hashed into 40 bits, so collisions between a neutral phrase and a predictive word are negligible. Only
recurring features are used in training, and only those with a non-zero weight are kept afterwards. Each is scaled by
its absolute log-count ratio between the two classes (Wang and Manning, 2012), so two predictive words can determine
the class of a text with thousands. The scale is folded into the weights, so scoring is one sparse dot product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from marketlens.llm.arrays import to_list_array, offsets_to_row_indices
from marketlens.llm.training import bounded_sample, cached, shard_examples, map_shards
from marketlens.llm.words import DIGIT, LETTER, hash_ngrams, split_words
from marketlens.llm.workers import (
    rechunk_batches,
    map_texts,
    prepare_workers,
    sanitise_text,
)

_KEY_BITS = 40
_REPEAT_MARKER_HASH = 1
# Additive smoothing for feature scales: a pseudo-count of texts, split across the classes by their priors.
_SMOOTHING_TEXTS = 5


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for converting a text to a sparse feature vector."""

    # Word offsets: (0,) for unigrams, (0, 1) for bigrams, (0, 2) for skip-grams that skip one word.
    patterns: tuple[tuple[int, ...], ...]
    # The character classes whose runs are tokenised as words.
    kinds: tuple[int, ...] = (LETTER, DIGIT)
    # A feature's value is its count divided by the text's word count, raised to this power. 0 gives binary features.
    frequency_power: float = 0.0
    # Whether to replace a word that repeats the previous one with a repeat marker shared by all words.
    mark_repeats: bool = False

    def _occurrences(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and key of every feature occurrence, and the word count of each row."""
        words = split_words(texts, self.kinds)
        hashes = words.hashes()
        if self.mark_repeats:
            same_text = np.diff(offsets_to_row_indices(words.offsets)) == 0
            hashes[1:][same_text & (np.diff(words.codes) == 0)] = _REPEAT_MARKER_HASH
        ngrams = [
            hash_ngrams(hashes, words.offsets, pattern) for pattern in self.patterns
        ]
        rows = np.concatenate(
            [offsets_to_row_indices(offsets) for _, offsets in ngrams]
        )
        keys = np.concatenate([keys for keys, _ in ngrams]) >> (64 - _KEY_BITS)
        return rows, keys.view(np.int64), words.counts

    def text_counts(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each feature `key` with its document frequency as `texts`."""
        rows, keys, _ = self._occurrences(texts)
        keys, counts = np.unique(
            _count_distinct_pairs(rows, keys)[1], return_counts=True
        )
        return pa.record_batch({"key": keys, "texts": counts})

    def vectors(
        self, texts: pa.Array, known_keys: pd.Index
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format (rows, columns, values), with one column per known key."""
        rows, keys, word_counts = self._occurrences(texts)
        columns = known_keys.get_indexer(keys)
        matched = np.flatnonzero(columns >= 0)
        rows, columns, counts = _count_distinct_pairs(rows[matched], columns[matched])
        return rows, columns, (counts / word_counts[rows]) ** self.frequency_power


def _count_distinct_pairs(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << _KEY_BITS | keys, return_counts=True)
    return pairs >> _KEY_BITS, pairs & ((1 << _KEY_BITS) - 1), counts


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-Proximal hyperparameters and training data limits."""

    # The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    # The exponent applied to feature scales. Higher values favour the most predictive features.
    scale_power: float = 1.0
    # The maximum number of labelled documents to train on. Above this, each class is sampled by a hash of the id, and
    # the minority class may take up to half of the sample.
    max_documents: int = 40_000
    # The minimum document frequency in the minority class for a feature to be selected, most frequent first.
    min_texts: int = 2
    max_features: int = 1 << 17

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the closed-form FTRL weights for the gradients so far, which are exactly 0 where |z| <= l1."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A sparse linear model with at most `TrainingConfig.max_features` non-zero weights, at 16 bytes per feature."""

    features: FeatureConfig
    keys: pd.Index
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.vectors(texts, self.keys)
        margins = self.bias + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text has label 1.

        Texts are never truncated. Null and empty texts have no features, so their score depends only on the bias.
        """
        return map_texts(self.probabilities, text, "double")


def _select_feature_keys(
    texts: DataFrame, features: FeatureConfig, training: TrainingConfig
) -> pd.Index:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            features.text_counts(chunk["text"]) for chunk in rechunk_batches(batches)
        )

    counts = (
        texts.mapInArrow(count_features, "key long, texts long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
    )
    frequent = counts.where(col("texts") >= training.min_texts).orderBy(
        desc("texts"), "key"
    )
    return pd.Index(
        np.sort(frequent.limit(training.max_features).toArrow()["key"].to_numpy())
    )


def _vectorise(
    batches: Iterator[pa.RecordBatch], features: FeatureConfig, keys: pd.Index
) -> Iterator[pa.RecordBatch]:
    """Convert labelled texts to sparse vectors, with an extra column for the bias."""
    for chunk in rechunk_batches(batches):
        rows, columns, values = features.vectors(chunk["text"], keys)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        columns = np.insert(columns.astype(np.int32), offsets[1:], len(keys))
        values = np.insert(values.astype(np.float32), offsets[1:], 1)
        offsets += np.arange(len(offsets))
        vectors = {
            "columns": to_list_array(columns, offsets),
            "values": to_list_array(values, offsets),
        }
        yield pa.record_batch({"label": chunk["label"], **vectors})


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        ends = np.cumsum(batch["columns"].value_lengths())
        columns, values = (
            np.split(batch[name].flatten().to_numpy(), ends)
            for name in ("columns", "values")
        )
        yield from zip(batch["label"].to_numpy().tolist(), columns, values)


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch], width: int
) -> np.ndarray:
    counts = np.zeros((2, width), np.int32)
    for label, columns, _ in _iter_examples(batches):
        counts[label, columns] += 1
    return counts


def _compute_feature_scales(class_counts: np.ndarray) -> np.ndarray:
    """Return how far each feature's log odds of label 1 are from the prior log odds, taken from the bias column."""
    priors = (class_counts[:, -1:] + 1) / (class_counts[:, -1].sum() + 2)
    negative, positive = class_counts / priors + _SMOOTHING_TEXTS
    return np.append(np.abs(np.log(positive / negative))[:-1], 1)


def _train_epoch(
    batches: Iterator[pa.RecordBatch],
    state: np.ndarray,
    scales: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Apply one FTRL-Proximal update per example. `state` holds the paper's z and n for every coordinate."""
    z, n = state.astype(float)
    for label, columns, values in _iter_examples(batches):
        columns = columns.astype(np.intp)
        values = values * scales[columns]
        active_z = z[columns]
        active_n = n[columns]
        sqrt_n = np.sqrt(active_n)
        weights = training.weights(active_z, sqrt_n)
        gradient = (
            0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label
        ) * values
        n[columns] = active_n = active_n + gradient**2
        z[columns] = (
            active_z
            + gradient
            - (np.sqrt(active_n) - sqrt_n) / training.alpha * weights
        )
    return np.array([z, n], np.float32)


def _compute_sample_fractions(sizes: list[int], limit: int) -> list[float]:
    """Return each class's sampling fraction. A class gets half of the limit plus any quota the other leaves unused."""
    return [
        min(max(limit / 2, limit - other) / max(size, 1), 1.0)
        for size, other in zip(sizes, reversed(sizes))
    ]


def fit_linear_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    features: FeatureConfig,
    training: TrainingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearModel:
    """Fit a binary classifier on the full document texts, joined to their 0/1 labels by id.

    Labels that are null, not 0 or 1, or have a null or unmatched id are dropped. An id with both labels is treated as
    1, and identical texts are deduplicated. Other columns are ignored. With no training data, every score is 0.5.

    Above `TrainingConfig.max_documents` labels, the majority class is downsampled first, so a rare class is learned
    equally well from large and small label sets. The bias is then corrected to match the class odds before sampling.
    """
    prepare_workers(docs.sparkSession)
    is_valid = col(id_column).isNotNull() & col(label_column).try_cast("double").isin(
        0, 1
    )
    labels = (
        labels.where(is_valid)
        .select(id_column, col(label_column).cast("int"))
        .toDF("id", "label")
    )
    label_counts = dict(labels.groupBy("label").count().collect())
    limit = training.max_documents
    sizes = [label_counts.get(label, 0) for label in (0, 1)]
    fractions = _compute_sample_fractions(sizes, limit)
    population = limit / lit(fractions)[col("label")]
    sample = (
        bounded_sample(labels, "id", population, limit, limit)
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    examples = texts.join(broadcast(sample), "id").select("label", "text")

    with cached(shard_examples(examples, min(sum(sizes), limit))) as shards:
        minority_class = min(
            label_counts, key=lambda label: (label_counts[label], -label), default=1
        )
        keys = _select_feature_keys(
            shards.where(col("label") == minority_class), features, training
        )
        vectorise = partial(_vectorise, features=features, keys=keys)
        with cached(
            shards.mapInArrow(
                vectorise, "label int, columns array<int>, values array<float>"
            )
        ) as vectors:
            class_counts = map_shards(
                vectors, partial(_count_features_by_class, width=len(keys) + 1)
            )
            if not class_counts:
                return LinearModel(features, keys, np.zeros(0), 0.0)
            scales = _compute_feature_scales(sum(class_counts)) ** training.scale_power
            state = np.zeros((2, len(scales)), np.float32)
            for _ in range(training.epochs):
                state = np.mean(
                    map_shards(
                        vectors,
                        partial(
                            _train_epoch, state=state, scales=scales, training=training
                        ),
                    ),
                    0,
                )

    weights = training.weights(state[0], np.sqrt(state[1])) * scales
    nonzero = np.flatnonzero(weights[:-1])
    return LinearModel(
        features,
        keys[nonzero],
        weights[nonzero],
        float(weights[-1]) + math.log(fractions[0] / fractions[1]),
    )


def classify(
    docs: DataFrame,
    model: LinearModel,
    threshold: float,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, the model's `score` and `predicted` (1 if the score is at least the threshold, else 0) per row.

    Only the text is scored. Ids are passed through, so rows with null or duplicate ids are scored normally. Other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    scored = docs.select(
        col(id_column).alias("doc_id"), model.score(text_column).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
