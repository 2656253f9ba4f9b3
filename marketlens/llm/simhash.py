"""Near-duplicate detection with SimHash: documents are grouped by connected components of similar fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad
from xxhash import xxh64_intdigest

from marketlens.llm.anchors import find_near_duplicate_edges
from marketlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    get_string_buffers,
)
from marketlens.llm.corpus import read_corpus
from marketlens.llm.selection import filter_kept_rows, precedence, row_key
from marketlens.llm.workers import map_texts
from marketlens.operators.graphs import connected_components
from marketlens.operators.joins import skew_join
from marketlens.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_counts = row_sums(is_word, tokens.offsets.to_numpy())
    # Append one space to every word so that each shingle is a slice of the same buffer.
    word_bytes, word_starts = get_string_buffers(
        pc.binary_join_element_wise(tokens.values.filter(is_word), "", " ")
    )
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    buffer = word_bytes.tobytes()
    hashes = (
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(starts)), lengths_to_offsets(shingle_counts)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * offsets_to_row_indices(offsets)
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(histograms @ _BYTE_TO_BITS)
    bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the shingles.

    A-Z are lower-cased, words are split on ASCII whitespace, and repeated shingles count each time. A text shorter
    than `shingle_words` forms a single shingle; a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def _assign_representatives(
    rows: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Map each fingerprint to its group's representative, `leader`. Fingerprints are deduplicated before the search."""
    fingerprints = scratch.keep(
        rows.groupBy("fingerprint").agg(F.min("precedence").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, scratch), scratch
    )
    with_roots = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = scratch.keep(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return scratch.keep(
        skew_join(with_roots, representatives, ["root"]).select("fingerprint", "leader")
    )


def _flag_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    scratch: Scratch,
) -> DataFrame:
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    rows = scratch.keep(
        docs.select(
            row_key(id_column, text_column), precedence(id_column), fingerprint_col
        )
    )
    joined = scratch.release_unread(
        skew_join(
            rows, _assign_representatives(rows, max_distance, scratch), ["fingerprint"]
        )
    )
    return joined.select(
        "row_key",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
        (col("leader.place") == col("precedence.place")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint`, `component_id` (the smallest id in the group) and `kept` per row.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. Texts are never truncated;
    null and empty texts share fingerprint 0. Exactly one row per group is kept: the one with the smallest id, nulls
    last, with ties broken by read order. Repeated rows are each returned. Other columns are ignored, and empty input
    gives empty output.
    """
    flagged = _flag_duplicates(
        docs,
        id_column,
        text_column,
        shingle_words,
        max_distance,
        Scratch(docs.sparkSession),
    )
    return flagged.select(col("row_key.id").alias("doc_id"), *flagged.columns[1:])


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving all input columns regardless of their names."""
    with Scratch(docs.sparkSession) as scratch:
        flagged = _flag_duplicates(
            docs, id_column, text_column, shingle_words, max_distance, scratch
        )
        return filter_kept_rows(docs, flagged, id_column, text_column)


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of every document in the corpus."""
    return find_near_duplicates(read_corpus(spark, source, "documents"))
