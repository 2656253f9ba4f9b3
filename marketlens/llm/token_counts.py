"""Token counting without building the tokens: a word's count is its number of symbols minus the BPE merges applied."""

from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from marketlens.llm.arrays import to_python_list, row_sums
from marketlens.llm.corpus import read_corpus
from marketlens.llm.vocabularies import Vocabulary, load_vocabulary, merge_pairs
from marketlens.llm.workers import map_texts, sanitise_text

MAX_CONTEXT_TOKENS = 4096

# Each worker caches the token counts of this many short words, using about 50 MB.
_WORD_CACHE_SIZE = 1 << 18
_SHORT_BYTES = 32


class TokenCounter:
    """Counts the tokens in batches of texts within a Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def _count(self, word: bytes) -> int:
        symbols = self._vocabulary.symbols(word)
        return len(symbols) - merge_pairs(symbols, self._vocabulary.ranks)

    @cached_property
    def _recall(self) -> Callable[[bytes], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self._count)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.split(texts)
        cached_count = self._recall
        count = self._count
        counts = [
            cached_count(word) if len(word) <= _SHORT_BYTES else count(word)
            for word in to_python_list(words.distinct)
        ]
        return pa.array(
            row_sums(np.array(counts, np.int64)[words.codes], words.offsets)
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = MAX_CONTEXT_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (whether `n_tokens` exceeds `limit`) per row.

    Counts match the vocabulary's reference tokenizer on the full, untruncated text, excluding BOS and EOS tokens. Null
    and empty texts have 0 bytes and 0 tokens. Ids are passed through, so rows with null or duplicate ids are counted
    normally. Other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    counts = docs.select(
        col(id_column).alias("doc_id"),
        octet_length(sanitise_text(text_column)).cast("bigint").alias("n_bytes"),
        map_texts(TokenCounter(vocabulary), text_column, "bigint").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_counts(
    spark: SparkSession, source: str, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Count every document's tokens and flag the documents that exceed the context window."""
    return count_tokens(
        read_corpus(spark, source, "documents"), load_vocabulary(tokenizer)
    )
