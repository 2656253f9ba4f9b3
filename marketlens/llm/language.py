"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the languages whose frequent-word lexicon
contains it. Learned transitions let the surrounding words resolve ambiguous ones, and the forward-backward algorithm
gives each word's marginal probability for each language. A document is assigned the language with the largest
expected fraction of its words.

Training needs only monolingual documents. Their words are cut into segments and spliced into synthetic code-switched
sequences, in which every word's label is known.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, desc, lit, posexplode

from marketlens.llm.arrays import (
    to_list_array,
    to_python_list,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    get_string_buffers,
)
from marketlens.llm.corpus import Fold, read_corpus
from marketlens.llm.crf import forward_backward
from marketlens.llm.training import bounded_sample, cached, shard_examples, map_shards
from marketlens.llm.words import LETTER, Words, extend_hashes, hash_ngrams, split_words
from marketlens.llm.workers import (
    rechunk_batches,
    map_texts,
    prepare_workers,
    sanitise_text,
)
from marketlens.operators.ranking import top_k

UNDETERMINED = "und"
HOLDOUT_FOLD = Fold(remainder=2, folds=4)

# Together with the number of hash buckets, this caps the broadcast weights at 64 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PREFIX, _SUFFIX = 1, 2

_SEQUENCE_WORDS = 64
_WORDS_PER_UPDATE = 64 * _SEQUENCE_WORDS
# Limit on chunk size in bytes times the number of languages; forward-backward memory is proportional to that product.
_CHUNK_BUDGET = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """CRF hyperparameters and training data limits."""

    # The approximate sample size per language, drawn by a hash of the id. The average per language never exceeds it.
    documents_per_language: int = 2000
    # The size of each language's lexicon, built from its most frequent words in the sample.
    lexicon_words: int = 1000
    # The mean length of a spliced segment. Shorter segments make the model more likely to switch languages.
    stretch_words: int = 20
    epochs: int = 2
    # AdaGrad learning rates for the feature weights and the transition weights.
    rate: float = 0.05
    transition_rate: float = 0.5


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A CRF whose `weights` have a row per language and columns for hash buckets, lexicons and previous language."""

    languages: tuple[str, ...]
    lexicon: pd.Index
    # Boolean matrix of whether each lexicon word is frequent in each language.
    frequent_in: np.ndarray
    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[:, -len(self.languages) :].T.astype(float)

    @property
    def chunk_bytes(self) -> int:
        return _CHUNK_BUDGET // max(len(self.languages), 4)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature columns, with one entry per feature occurrence."""
        code_points = to_code_points(
            get_string_buffers(words)[0].tobytes().decode()
        ).astype(np.uint64)
        offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        word_indices, hashes = [], []
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            ngrams, starts = hash_ngrams(code_points, offsets, range(length))
            long_enough = np.flatnonzero(np.diff(starts))
            word_indices += [long_enough, long_enough]
            hashes.append(extend_hashes(ngrams[starts[long_enough]], _PREFIX))
            hashes.append(extend_hashes(ngrams[starts[long_enough + 1] - 1], _SUFFIX))
            if length <= _MAX_NGRAM_LENGTH:
                word_indices.append(offsets_to_row_indices(starts))
                hashes.append(ngrams)
        lexicon_indices = self.lexicon.get_indexer(to_python_list(words))
        in_lexicon = np.flatnonzero(lexicon_indices >= 0)
        match_indices, languages = np.nonzero(
            self.frequent_in[lexicon_indices[in_lexicon]]
        )
        buckets = [(part >> (64 - _BUCKET_BITS)).view(np.int64) for part in hashes]
        return np.concatenate(
            [*word_indices, in_lexicon[match_indices]]
        ), np.concatenate([*buckets, (1 << _BUCKET_BITS) + languages])

    def scores(self, word_indices: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return each word's emission score for each language, given the output of `features`."""
        return np.column_stack(
            [np.bincount(word_indices, weights[columns]) for weights in self.weights]
        )

    def _chances(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = _split_alphabetic_words(texts)
        scores = self.scores(*self.features(words.distinct))
        return (
            words,
            forward_backward(
                scores.take(words.codes, axis=0), self.transitions, words.offsets
            )[0],
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        words, marginals = self._chances(texts)
        rows = offsets_to_row_indices(words.offsets)
        expected_words = np.column_stack(
            [np.bincount(rows, column, len(texts)) for column in marginals.T]
        )
        names = np.where(
            words.counts > 0,
            np.array(self.languages, object)[expected_words.argmax(1)],
            UNDETERMINED,
        )
        fractions = np.minimum(
            expected_words.max(axis=1) / np.maximum(words.counts, 1), 1
        ) * (names != UNDETERMINED)
        is_switch = (np.diff(marginals.argmax(axis=1)) != 0) & (np.diff(rows) == 0)
        fields = [
            pa.array(names, pa.string()),
            fractions,
            np.bincount(rows[1:][is_switch], minlength=len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "switches"])

    def label(self, texts: pa.Array) -> pa.Array:
        words, marginals = self._chances(texts)
        names = pa.array(self.languages, pa.string()).take(marginals.argmax(axis=1))
        fields = [
            words.distinct.cast(pa.string()).take(words.codes),
            names,
            np.minimum(marginals.max(axis=1), 1),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["word", "lang_pred", "score"]),
            words.offsets,
        )


def _split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters and combining marks. A text with marks but no letters has no words."""
    return split_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), [LETTER]
    )


def _iter_code_switched_batches(
    batches: Iterator[pa.RecordBatch], mean_segment_words: int, seed: int
) -> Iterator[tuple[Words, np.ndarray]]:
    """Splice all words of a shard into code-switched sequences and yield them in mini-batches with their labels."""
    rng = np.random.default_rng(seed)
    for chunk in rechunk_batches(batches):
        words = _split_alphabetic_words(chunk["text"])
        labels = np.repeat(chunk["label"].to_numpy(), words.counts)
        bounds = np.union1d(
            words.offsets,
            np.flatnonzero(rng.random(len(labels)) < 1 / mean_segment_words),
        )
        order = rng.permutation(len(bounds) - 1)
        shuffled = concat_ranges(bounds[order], np.diff(bounds)[order])
        for start in range(0, len(shuffled), _WORDS_PER_UPDATE):
            positions = shuffled[start : start + _WORDS_PER_UPDATE]
            unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
            offsets = np.append(
                np.arange(0, len(positions), _SEQUENCE_WORDS), len(positions)
            )
            yield Words(words.distinct.take(unique_codes), codes, offsets), labels[
                positions
            ]


def compute_likelihood_gradient(
    model: LanguageModel, words: Words, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the labels' log-likelihood: observed minus expected feature counts."""
    word_indices, columns = model.features(words.distinct)
    marginals, expected_transitions = forward_backward(
        model.scores(word_indices, columns)[words.codes],
        model.transitions,
        words.offsets,
    )
    one_hot = np.eye(len(model.languages))[labels]
    word_residuals = [
        np.bincount(words.codes, residual) for residual in (one_hot - marginals).T
    ]
    gradient = np.array(
        [
            np.bincount(columns, residual[word_indices], model.weights.shape[1])
            for residual in word_residuals
        ]
    )
    pair_starts = np.flatnonzero(np.diff(offsets_to_row_indices(words.offsets)) == 0)
    gradient[:, -len(model.languages) :] = (
        one_hot[pair_starts].T @ one_hot[pair_starts + 1] - expected_transitions
    ).T
    return gradient


def _train_epoch(
    batches: Iterator[pa.RecordBatch],
    model: LanguageModel,
    squares: np.ndarray,
    training: TrainingConfig,
    seed: int,
) -> np.ndarray:
    """Run one AdaGrad epoch and return the weights and their accumulated squared gradients."""
    model = replace(model, weights=model.weights.copy())
    squares = squares.copy()
    learning_rates = np.full(model.weights.shape[1], training.rate, np.float32)
    learning_rates[-len(model.languages) :] = training.transition_rate
    for words, labels in _iter_code_switched_batches(
        batches, training.stretch_words, seed
    ):
        gradient = compute_likelihood_gradient(model, words, labels).astype(np.float32)
        squares += gradient**2
        model.weights[:] += learning_rates * gradient / np.sqrt(squares)
    return np.array([model.weights, squares])


def _lexicon(
    shards: DataFrame, num_languages: int, size: int
) -> tuple[pd.Index, np.ndarray]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            words = _split_alphabetic_words(chunk["text"])
            pairs = words.codes.astype(np.int64) * num_languages + np.repeat(
                chunk["label"].to_numpy(), words.counts
            )
            pairs, frequencies = np.unique(pairs, return_counts=True)
            word_bytes = words.distinct.take(pairs // num_languages).cast(pa.binary())
            yield pa.record_batch(
                {
                    "label": pairs % num_languages,
                    "word": word_bytes,
                    "uses": frequencies,
                }
            )

    counts = (
        shards.mapInArrow(count_words, "label long, word binary, uses long")
        .groupBy("label", "word")
        .sum("uses")
    )
    frequent = top_k(
        counts, ["label"], [desc("sum(uses)"), col("word")], size, "rank"
    ).toArrow()
    lexicon_indices, words = pd.factorize(frequent["word"].to_numpy())
    frequent_in = np.zeros((len(words), num_languages), bool)
    frequent_in[lexicon_indices, frequent["label"].to_numpy()] = True
    return pd.Index(words, dtype=object), frequent_in


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit a language identification model on the full texts of monolingual documents.

    Rows with a null id or language are dropped, and identical texts are deduplicated. Other columns are ignored. With
    no training data, the model labels every text as undetermined.
    """
    prepare_workers(docs.sparkSession)
    valid_docs = docs.select(
        col(id_column).alias("id"),
        col(language_column).alias("lang"),
        sanitise_text(text_column).alias("text"),
    ).where("id IS NOT NULL AND lang IS NOT NULL")
    sizes = dict(valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)) or {
        UNDETERMINED: 0
    }
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    languages = sorted(sizes)
    quota = training.documents_per_language
    labelled = valid_docs.withColumn(
        "label", (array_position(lit(languages), col("lang")) - 1).cast("int")
    )
    population = lit([sizes[language] for language in languages])[col("label")]
    sample = bounded_sample(
        labelled.select("id", "label"), "id", population, quota, quota * len(languages)
    )
    examples = labelled.join(broadcast(sample), ["id", "label"], "left_semi").select(
        "label", "text"
    )

    with cached(
        shard_examples(examples, sum(min(size, quota) for size in sizes.values()))
    ) as shards:
        weights = np.zeros(
            (len(languages), (1 << _BUCKET_BITS) + 2 * len(languages)), np.float32
        )
        model = LanguageModel(
            tuple(languages),
            *_lexicon(shards, len(languages), training.lexicon_words),
            weights,
        )
        squared_gradients = np.ones_like(weights)
        for seed in range(training.epochs):
            run_epoch = partial(
                _train_epoch,
                model=model,
                squares=squared_gradients,
                training=training,
                seed=seed,
            )
            if states := map_shards(shards, run_epoch):
                weights, squared_gradients = np.mean(states, axis=0)
                model = replace(model, weights=weights)
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (its expected fraction of the words) and the number of `switches` per row.

    Texts are never truncated. A text that is null, empty or has no letters gets `und` with a score of 0. Ties between
    languages are broken alphabetically. Ids are passed through, so rows with null or duplicate ids are classified
    normally. Other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    return_type = "struct<lang_pred: string, score: double, switches: bigint>"
    prediction = map_texts(model.identify, text_column, return_type, model.chunk_bytes)
    return docs.select(
        col(id_column).alias("doc_id"), prediction.alias("found")
    ).select("doc_id", "found.*")


def label_words(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, 0-based `position`, lower-cased `word`, `lang_pred` and its probability as `score` per word.

    A text that `identify_languages` labels `und` because it has no letters produces no rows.
    """
    return_type = "array<struct<word: string, lang_pred: string, score: double>>"
    predictions = map_texts(model.label, text_column, return_type, model.chunk_bytes)
    labelled = docs.select(col(id_column).alias("doc_id"), predictions.alias("words"))
    words = labelled.select("doc_id", posexplode("words").alias("position", "found"))
    return words.select("doc_id", "position", "found.*")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language and flag the documents held out from training."""
    docs = read_corpus(spark, source, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~HOLDOUT_FOLD.holds()))
    )
    return predictions.select(
        "doc_id", HOLDOUT_FOLD.holds().alias("held_out"), *predictions.columns[1:]
    )
