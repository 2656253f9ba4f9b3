"""Vectorized word splitting and n-gram hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketlens.llm.arrays import (
    to_binary_array,
    to_python_list,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

LETTER, DIGIT, SYMBOL, SPACE = range(4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def kind_of(character: str) -> int:
    """Return the character's class. Combining marks count as letters, so they stay inside their word."""
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


def classify_bytes(
    utf8: np.ndarray, classify: Callable[[str], int] = kind_of
) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    ascii_classes = bytes(classify(chr(byte)) for byte in range(128)).ljust(256)
    char_classes = np.frombuffer(bytearray(utf8).translate(ascii_classes), np.uint8)
    non_ascii_positions = np.flatnonzero(utf8 >= 128)
    code_points, inverse_indices = np.unique(
        to_code_points(utf8[non_ascii_positions].tobytes().decode()),
        return_inverse=True,
    )
    byte_widths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
    code_point_classes = np.array(
        [classify(chr(code_point)) for code_point in code_points], np.uint8
    )
    char_classes[non_ascii_positions] = np.repeat(
        code_point_classes[inverse_indices], byte_widths[inverse_indices]
    )
    return char_classes


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return the hash of each sequence after appending one more value to it."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. `codes` index `distinct`, so each word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        utf8: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        keep_mask: np.ndarray | None = None,
    ) -> "Words":
        """Split texts before each byte set in `split_mask`, keeping segments whose first byte is set in `keep_mask`."""
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        segments = to_binary_array(utf8, boundaries)
        starts = boundaries[:-1]
        if keep_mask is not None:
            keep_indices = np.flatnonzero(keep_mask[starts])
            segments = segments.take(keep_indices)
            starts = starts[keep_indices]
        encoded = segments.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_python_list(self.distinct)), np.uint64
        )[self.codes]

    def of_text(self, row_index: int) -> list[bytes]:
        return to_python_list(
            self.distinct.take(
                self.codes[self.offsets[row_index] : self.offsets[row_index + 1]]
            )
        )


def split_words(
    texts: pa.Array, keep_classes: Sequence[int] = (LETTER, DIGIT)
) -> Words:
    """Lowercase the texts and split them into runs of one character class, keeping only those in `keep_classes`."""
    utf8, offsets = get_string_buffers(pc.utf8_lower(texts))
    char_classes = classify_bytes(utf8)
    keep_mask = np.logical_or.reduce(
        [char_classes == char_class for char_class in keep_classes]
    )
    return Words.cut(utf8, offsets, char_classes != np.roll(char_classes, 1), keep_mask)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, pattern: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's n-grams, given by the relative positions in `pattern`, and return the hashes and row offsets.

    (0, 1) produces bigrams and (0, 2) skip-grams with a gap of one. Different patterns produce unrelated hashes.
    """
    ngram_counts = np.maximum(np.diff(offsets) - pattern[-1], 0)
    num_windows = max(len(hashes) - pattern[-1], 0)
    ngram_hashes = np.array(
        [xxh3_64_intdigest(repr(tuple(pattern)).encode())], np.uint64
    )
    for shift in pattern:
        ngram_hashes = extend_hashes(ngram_hashes, hashes[shift : shift + num_windows])
    return ngram_hashes[concat_ranges(offsets[:-1], ngram_counts)], lengths_to_offsets(
        ngram_counts
    )
