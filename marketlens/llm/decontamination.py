"""Detect benchmark contamination in documents using size-partitioned MinHash search and exact verification.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. As in
LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition's bounds convert the
containment threshold into a minimum similarity, which determines its number of hash functions. For items of w to
2w - 1 shingles, document signatures are computed over windows of w shingles. For any hash function, an item's
minimum-hash shingle appears in the document with probability equal to its containment, and is then also the minimum of
its window at least half of the time. This holds regardless of document length or how scattered the item's shingles are.

Benchmarks are often templated, and a phrase such as "which of the following is" would produce thousands of candidates
for every document containing it. Shingles shared by many items are therefore excluded from an item's signature, as
long as a leak must still contain most of the remaining shingles. The item's partition uses enough hash functions for
this lower effective containment.

Every item that shares a MinHash value with a window is then verified against the whole document, first by shingle
hashes and then by exact words. The index is broadcast in blocks of bounded size, so documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length, size

from marketlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from marketlens.llm.corpus import read_corpus
from marketlens.llm.words import Words, extend_hashes, hash_ngrams, split_words
from marketlens.llm.workers import map_texts, sanitise_text
from marketlens.operators.ranking import with_running_total
from marketlens.operators.unions import union_all
from marketlens.sources.scratch import Scratch

_SHINGLES_PER_BATCH = 1 << 14
# A shingle that appears in more than this many items is treated as template text.
_TEMPLATE_ITEMS = 16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and search settings for leak detection."""

    shingle_words: int = 5
    # Minimum fraction of an item's distinct shingles that a document must contain.
    min_containment: float = 0.8
    # Maximum false negative probability for a leak right at the containment threshold.
    miss_chance: float = 1e-9
    # Bytes of item text per broadcast index. A larger benchmark needs one pass over the documents per block.
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.min_containment <= 1
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    def spare_shingles(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each item size, the maximum number of shingles a document can be missing and still match."""
        return sizes - np.ceil(sizes * self.min_containment * (1 - 1e-12)).astype(
            np.int64
        )

    def hash_functions(self, window_size: int, containment: float) -> int:
        """Return the number of hash functions needed for items of `window_size` to 2 * `window_size` - 1 shingles."""
        hit_probability = containment * window_size / (2 * window_size - 1)
        return (
            1
            if window_size == 1
            else math.ceil(math.log(self.miss_chance) / math.log(1 - hit_probability))
        )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the shingles of each text. Non-empty texts shorter than `shingle_words` are padded to one shingle."""
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, shingle_words), 0)
    )
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    return hash_ngrams(padded_hashes, offsets, range(shingle_words))


def _build_shingle_set(
    words: list[bytes], shingle_words: int
) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def _apply_minhash_permutations(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return a matrix of hash values with one row per shingle and one column per hash function."""
    seeds = extend_hashes(
        extend_hashes(np.arange(num_hashes, dtype=np.uint64), 1 << 40), 1
    )
    return np.multiply.outer(shingles.astype(np.uint32), seeds.astype(np.uint32) | 1)


class _SizePartition:
    """Inverted index from MinHash values to the items in one size range."""

    def __init__(self, items: list[int], signatures: np.ndarray):
        self.functions = signatures.shape[1]
        keys = self._keys(signatures, np.arange(signatures.size))
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._distinct = pd.Index(unique_keys)
        self._offsets = lengths_to_offsets(counts)
        self._items = np.repeat(np.array(items, np.int32), self.functions)[
            np.argsort(keys)
        ]
        # Nearly all of a document's MinHash values match no item; a bitmap of the low bits filters out most of them.
        self._low_bits = np.zeros(
            min(64 << signatures.size.bit_length(), 1 << 23), bool
        )
        self._low_bits[signatures & (len(self._low_bits) - 1)] = True

    def _keys(self, signatures: np.ndarray, flat_indices: np.ndarray) -> np.ndarray:
        rows, hash_indices = np.divmod(flat_indices, self.functions)
        return hash_indices << 32 | signatures[rows, hash_indices]

    def find(
        self, signatures: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, items) for the items that share a MinHash value with any window signature of that text."""
        signatures = signatures[:, : self.functions]
        flat_indices = np.flatnonzero(
            self._low_bits.take(signatures & (len(self._low_bits) - 1))
        )
        buckets = self._distinct.get_indexer(self._keys(signatures, flat_indices))
        hit_texts = text_indices[flat_indices[buckets >= 0] // self.functions]
        buckets = buckets[buckets >= 0]
        for text_idx in np.unique(hit_texts).tolist():
            text_buckets = np.unique(buckets[hit_texts == text_idx])
            yield text_idx, self._items[
                concat_ranges(
                    self._offsets[text_buckets],
                    self._offsets[text_buckets + 1] - self._offsets[text_buckets],
                )
            ]


class _BenchmarkIndex:
    """MinHash index over one block of benchmark items."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        self._words = split_words(items["text"].combine_chunks())
        hashes, offsets = _hash_shingles(self._words, search.shingle_words)
        unique_hashes = [
            np.unique(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        self._hashes = np.concatenate([hashes[:0], *unique_hashes])
        self._sizes = np.fromiter(map(len, unique_hashes), np.int64)
        self._offsets, self._spare = lengths_to_offsets(
            self._sizes
        ), search.spare_shingles(self._sizes)
        items_by_window: dict[int, dict[int, np.ndarray]] = {}
        for item, shingles in self._telling_shingles():
            items_by_window.setdefault(1 << (len(shingles).bit_length() - 1), {})[
                item
            ] = shingles
        self._partitions = {
            window_size: self._sign(window_size, item_shingles)
            for window_size, item_shingles in items_by_window.items()
        }

    def _telling_shingles(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item's non-template shingles, adding the rarest others until a leak must contain over half."""
        _, inverse, counts = np.unique(
            self._hashes, return_inverse=True, return_counts=True
        )
        frequencies = counts[inverse]
        num_selected = np.maximum(
            row_sums(frequencies <= _TEMPLATE_ITEMS, self._offsets), 2 * self._spare + 1
        )
        for item in np.flatnonzero(self._sizes).tolist():
            item_slice = slice(self._offsets[item], self._offsets[item + 1])
            yield item, self._hashes[item_slice][
                np.argsort(frequencies[item_slice], kind="stable")[: num_selected[item]]
            ]

    def _sign(
        self, window_size: int, item_shingles: dict[int, np.ndarray]
    ) -> _SizePartition:
        containment = min(
            1 - self._spare[item] / len(shingles)
            for item, shingles in item_shingles.items()
        )
        num_hashes = self._search.hash_functions(window_size, containment)
        signatures = [
            _apply_minhash_permutations(shingles, num_hashes).min(axis=0)
            for shingles in item_shingles.values()
        ]
        return _SizePartition(list(item_shingles), np.array(signatures))

    def _candidates(
        self, shingles: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate items per text for window sizes 1, 2, 4, ..., merging signatures pairwise at each level."""
        signatures = _apply_minhash_permutations(
            shingles,
            max((part.functions for part in self._partitions.values()), default=0),
        )
        unique_texts, window_counts = np.unique(text_indices, return_counts=True)
        for level in range(max(self._partitions, default=0).bit_length()):
            if level:
                offsets = lengths_to_offsets(window_counts)
                window_counts = (window_counts + 1) // 2
                left = concat_ranges(offsets[:-1], window_counts, step=2)
                right = np.minimum(left + 1, np.repeat(offsets[1:] - 1, window_counts))
                signatures = np.minimum(
                    signatures.take(left, axis=0), signatures.take(right, axis=0)
                )
            if partition := self._partitions.get(1 << level):
                yield from partition.find(
                    signatures, np.repeat(unique_texts, window_counts)
                )

    def _contained_by_hash(self, items: np.ndarray, shingles: np.ndarray) -> list[int]:
        """Filter `items` to those contained in a text with these shingle hashes. Collisions can add false positives."""
        sizes = self._sizes[items]
        is_missing = ~pd.Index(
            self._hashes[concat_ranges(self._offsets[items], sizes)]
        ).isin(shingles)
        return items[
            row_sums(is_missing, lengths_to_offsets(sizes)) <= self._spare[items]
        ].tolist()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items contained in each text."""
        words = split_words(texts)
        shingle_words = self._search.shingle_words
        shingles, offsets = _hash_shingles(words, shingle_words)
        text_indices = offsets_to_row_indices(offsets)
        candidates = {}
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch_slice = slice(start, start + _SHINGLES_PER_BATCH)
            for text_idx, items in self._candidates(
                shingles[batch_slice], text_indices[batch_slice]
            ):
                candidates[text_idx] = np.union1d(
                    candidates.get(text_idx, items), items
                )
        verified = []
        for text_idx, items in sorted(candidates.items()):
            hash_matches = self._contained_by_hash(
                items, shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            text_shingles = (
                _build_shingle_set(words.of_text(text_idx), shingle_words)
                if hash_matches
                else set()
            )
            for item in hash_matches:
                item_shingles = _build_shingle_set(
                    self._words.of_text(item), shingle_words
                )
                if (overlap := len(item_shingles & text_shingles)) / len(
                    item_shingles
                ) >= self._search.min_containment:
                    verified.append((text_idx, item, overlap, len(item_shingles)))
        rows, items, overlap, sizes = np.array(verified, np.int64).reshape(-1, 4).T
        fields = {
            "item_id": self._ids.take(items),
            "shared_shingles": overlap,
            "containment": overlap / sizes,
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_list_array(
            matches, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in blocks that exceed `block_bytes` by less than one item."""
    items = (
        benchmark.select("item_id", sanitise_text("text").alias("text"))
        .where(col("text") != "")
        .distinct()
    )
    text_bytes = octet_length("text")
    total_bytes = items.agg(F.sum(text_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with Scratch(benchmark.sparkSession) as scratch:
        items_with_offsets = scratch.keep(
            with_running_total(
                items, [], [col("text"), col("item_id")], text_bytes, scratch
            )
        )
        for start in range(0, total_bytes, block_bytes):
            yield items_with_offsets.where(
                col("before").between(start, start + block_bytes - 1)
            ).toArrow()


def _build_leak_columns(
    benchmark: DataFrame, text_column: str, search: LeakSearchConfig
) -> list[Column]:
    """Return one column per benchmark block, listing the items from that block that a document contains."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, shared_shingles: bigint, containment: double>>"
    blocks = _iter_benchmark_blocks(benchmark, search.block_bytes)
    return [
        map_texts(_BenchmarkIndex(items, search).leaks, text_column, return_type)
        for items in blocks
    ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item it contains: `doc_id`, `item_id`, `shared_shingles`, `containment`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of letters or runs of digits, so matching ignores
    case, punctuation and whitespace. Texts are never truncated. A text shorter than one shingle is treated as a single
    shingle, so such an item only matches a document with exactly those words. Null and empty texts match nothing.

    Ids are passed through, including nulls. Duplicate documents are each reported, while duplicate items are reported
    once. Other columns are ignored. If either input is empty, the result is empty.
    """
    doc_id = col(id_column).alias("doc_id")
    block_results = [
        docs.select(doc_id, leak_col.alias("leaks"))
        for leak_col in _build_leak_columns(benchmark, text_column, search)
    ]
    return union_all(block_results).select("doc_id", inline("leaks"))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` would report. All input columns are preserved, regardless of their names."""
    *leading_cols, last_col = _build_leak_columns(benchmark, text_column, search)
    scratch = Scratch(docs.sparkSession)
    for leak_col in leading_cols:
        # Materialise between passes so that each worker holds only one index at a time.
        docs = scratch.keep(docs.where(size(leak_col) == 0), replacing=docs)
    return docs.where(size(last_col) == 0)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """List the benchmark items contained in each document."""
    return find_leaks(
        read_corpus(spark, source, "documents"), read_corpus(spark, source, "benchmark")
    )
