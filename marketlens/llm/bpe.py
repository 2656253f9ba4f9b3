"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of the corpus's most frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled, with their token ids, into a
transducer that every executor memory-maps. The encoder looks up each word there and runs BPE merges only on a miss.
The lexicon is purely an optimisation and does not affect the output.
"""

from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit
from pyspark.sql.types import StructType

from marketlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    iter_row_blocks,
    get_string_buffers,
)
from marketlens.llm.corpus import read_corpus
from marketlens.llm.transducer import Transducer, compile_transducer
from marketlens.llm.vocabularies import (
    ByteLevelVocabulary,
    load_vocabulary,
    merge_pairs,
)
from marketlens.llm.workers import (
    rechunk_batches,
    prepare_workers,
    distribute_file,
    sanitise_text,
)
from marketlens.sources.scratch import Scratch

TOKENIZER_FILE = "byte_bpe_50k.json"

# These two limits cap the size of the lexicon, which is compiled on the driver.
MAX_LEXICON_WORDS = 150_000
_SHORT_WORD_BYTES = 32

_IDS_PER_BATCH = 1 << 19
# Sentinel that separates words during vectorised merging.
_GAP_ID = -1

_IDS_SCHEMA = "ids array<int>"
_AUDIT_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class BpeMerger:
    """Applies exact BPE merges. Short words are vectorised, with one merge per word per pass; long words use a heap."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        self._vocabulary, ids = vocabulary, vocabulary.ids
        pairs = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        self._pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in pairs])
        self._merged = np.array([ids[left + right] for left, right in pairs])
        self._byte_ids = np.array([ids[chr(byte)] for byte in range(256)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merge rules if the pair has no rule."""
        return self._pairs.get_indexer(left << 32 | right) % (len(self._pairs) + 1)

    def _in_step(self, words: pa.Array) -> pa.Array:
        utf8, offsets = get_string_buffers(words)
        symbols = np.insert(self._byte_ids[utf8], offsets, _GAP_ID)
        gaps = offsets + np.arange(len(offsets))
        ranks = self._ranks(symbols[:-1], symbols[1:])
        while True:
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), gaps[:-1]
            )
            can_merge = best_pairs >> 32 < len(self._pairs)
            if not can_merge.any():
                return to_list_array(
                    symbols[symbols != _GAP_ID].astype(np.int32),
                    gaps - np.arange(len(gaps)),
                )
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[ranks[positions]]
            symbols = np.delete(symbols, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            gaps = gaps - lengths_to_offsets(can_merge)
            positions = positions - np.arange(len(positions))
            for left in (positions - 1, positions):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])

    def _by_heap(self, word: bytes) -> list[int]:
        symbols = self._vocabulary.symbols(word)
        merge_pairs(symbols, self._vocabulary.ranks)
        return [self._vocabulary.ids[symbol] for symbol in symbols if symbol]

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word."""
        is_added_token = pc.is_in(words, pa.array(self._vocabulary.added, words.type))
        use_heap = pc.or_(
            is_added_token, pc.greater(pc.binary_length(words), _SHORT_WORD_BYTES)
        )
        heap_ids = pa.array(
            map(self._by_heap, to_python_list(words.filter(use_heap))),
            pa.list_(pa.int32()),
        )
        return _interleave(
            np.asarray(use_heap),
            heap_ids,
            self._in_step(words.filter(pc.invert(use_heap))),
        )


def _interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Recombine the results for rows split by `mask`, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def find_frequent_words(
    docs: DataFrame, vocabulary: ByteLevelVocabulary, text_column: str, limit: int
) -> list[bytes]:
    """Return up to `limit` of the most frequent words that occur at least twice. Ties are kept or dropped together."""
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            words = broadcast_vocabulary.value.split(chunk["text"])
            counts = pa.record_batch(
                {
                    "word": words.distinct.cast(pa.binary()),
                    "uses": np.bincount(words.codes),
                }
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(words.distinct), _SHORT_WORD_BYTES)
            )

    partial_counts = docs.select(sanitise_text(text_column).alias("text")).mapInArrow(
        count_words, "word binary, uses long"
    )
    with Scratch(spark) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .where("uses > 1")
        )
        # Find the frequency cutoff first so that each task does not have to return its own top `limit` words.
        min_frequency, remaining = None, limit
        for frequency, num_words in (
            counts.groupBy("uses").count().orderBy(desc("uses")).take(limit)
        ):
            if num_words > remaining:
                break
            min_frequency, remaining = frequency, remaining - num_words
        return to_python_list(
            counts.where(col("uses") >= lit(min_frequency))
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )


class Encoder:
    """Encodes batches of texts on an executor. `lexicon_file` is a file name resolved through `SparkFiles`."""

    def __init__(
        self, vocabulary: ByteLevelVocabulary, merger: BpeMerger, lexicon_file: str
    ):
        self._vocabulary = vocabulary
        self._merger = merger
        self._lexicon = lexicon_file

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(SparkFiles.get(self._lexicon))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.split(texts)
        ids, counts = self._transducer.lookup(words.distinct)
        in_lexicon = counts > 0
        lexicon_ids = to_list_array(
            ids.astype(np.int32), lengths_to_offsets(counts[in_lexicon])
        )
        ids_by_word = _interleave(
            in_lexicon, lexicon_ids, self._merger(words.distinct.filter(~in_lexicon))
        ).take(words.codes)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets]
        )


class Decoder:
    """Decodes batches of token id lists on an executor."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        tokens = {
            token_id: token.encode("latin-1")
            for token, token_id in vocabulary.ids.items()
        }
        self._unknown = max(tokens) + 1
        self._spellings = pa.array(
            [tokens.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        blocks = []
        for rows in iter_row_blocks(lengths_to_offsets(lengths), _IDS_PER_BATCH):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
            in_range = (0 <= ids) & (ids < self._unknown)
            utf8, token_offsets = get_string_buffers(
                self._spellings.take(np.where(in_range, ids, self._unknown))
            )
            texts = to_python_list(
                to_binary_array(utf8, token_offsets[lengths_to_offsets(lengths[rows])])
            )
            blocks.append(
                pa.array([text.decode(errors="replace") for text in texts], pa.string())
            )
        return pa.concat_arrays(blocks)


def _compute_audit_columns(
    ids: pa.Array, decoded: pa.Array
) -> dict[str, list | np.ndarray]:
    offsets = ids.offsets.to_numpy()
    flat_ids = ids.values.to_numpy().astype("<u4")
    return {
        "n_tokens": np.diff(offsets).astype(np.int64),
        "ids_sha256": [
            sha256(flat_ids[start:end]).hexdigest() for start, end in pairwise(offsets)
        ],
        "decoded_sha256": [
            sha256(text).hexdigest()
            for text in to_python_list(decoded.cast(pa.binary()))
        ],
    }


def _encode_documents(
    docs: DataFrame, encoder: Encoder, decoder: Decoder | None, output_ddl: str
) -> DataFrame:
    """Encode the `text` column and return `doc_id` with the columns declared in `output_ddl`.

    Token ids are twice the size of their text, so they are emitted chunk by chunk, and any decoding happens in the
    same task beforehand.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(output_ddl)])
    broadcast_codec = docs.sparkSession.sparkContext.broadcast((encoder, decoder))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_fn, decode_fn = broadcast_codec.value
        for chunk in rechunk_batches(batches):
            ids = encode_fn(chunk["text"])
            audit_columns = (
                _compute_audit_columns(ids, decode_fn(ids)) if decode_fn else {}
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, **audit_columns}
            ).select(schema.names)

    return docs.mapInArrow(encode_batches, schema)


def _prepare_encoding(
    docs: DataFrame,
    vocabulary: ByteLevelVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> tuple[DataFrame, Encoder]:
    if not isinstance(vocabulary, ByteLevelVocabulary):
        raise TypeError("encoding needs a byte-level vocabulary")
    words = find_frequent_words(docs, vocabulary, text_column, lexicon_words)
    merger = BpeMerger(vocabulary)
    entries = dict(zip(words, merger(pa.array(words, pa.binary())).to_pylist()))
    lexicon_file = distribute_file(docs.sparkSession, compile_transducer(entries))
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitise_text(text_column).alias("text")
    )
    return texts, Encoder(vocabulary, merger, lexicon_file)


def encode(docs: DataFrame, vocabulary: ByteLevelVocabulary, **options) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, matching the tokenizers library without adding special tokens.

    Supported options are `id_column`, `text_column` and `lexicon_words`. Texts and words of any length are encoded in
    full. Null and empty texts produce no tokens. Document ids are passed through, so rows with null or duplicate ids
    are encoded normally. Other columns are ignored, and empty input gives empty output. Only word counts are shuffled.
    """
    return _encode_documents(
        *_prepare_encoding(docs, vocabulary, **options), None, _IDS_SCHEMA
    )


def encode_with_audit(
    docs: DataFrame, vocabulary: ByteLevelVocabulary, keep_ids: bool = True, **options
) -> DataFrame:
    """Like `encode`, but also return `n_tokens` and SHA-256 checksums of the token ids and the decoded text.

    `ids_sha256` hashes the ids as little-endian unsigned 32-bit integers, and `decoded_sha256` hashes the UTF-8 text.
    """
    output_ddl = f"{_IDS_SCHEMA}, {_AUDIT_SCHEMA}" if keep_ids else _AUDIT_SCHEMA
    return _encode_documents(
        *_prepare_encoding(docs, vocabulary, **options), Decoder(vocabulary), output_ddl
    )


def decode(ids: Column | str, vocabulary: ByteLevelVocabulary) -> Column:
    """Decode a column of token id lists to text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_decoder = spark.sparkContext.broadcast(Decoder(vocabulary))

    def decoded(id_lists: pa.Array) -> pa.Array:
        return broadcast_decoder.value(id_lists)

    return arrow_udf(decoded, "string")(ids)


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Encode and decode every document, and return checksums for auditing both steps."""
    return encode_with_audit(
        read_corpus(spark, source, "documents"),
        load_vocabulary(tokenizer),
        keep_ids=False,
    )
