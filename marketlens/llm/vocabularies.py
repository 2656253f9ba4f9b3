"""Pretrained byte-pair encoding (BPE) vocabularies: pre-tokenization, initial symbols and merge ranks.

Merges never cross word boundaries, so each distinct word only needs to be merged once. A vocabulary is loaded on the
driver and shipped with the job, so executors do not need access to its file.
"""

import json
import os
from collections.abc import Mapping
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.arrays import to_python_list, to_code_points, get_string_buffers
from marketlens.llm.words import DIGIT, LETTER, SPACE, SYMBOL, Words, classify_bytes

# Vocabularies are broadcast, so larger files are rejected.
MAX_FILE_BYTES = 64 << 20

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def merge_pairs(symbols: list[str], ranks: Mapping[tuple[str, str], float]) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair (leftmost on ties) and return the number of merges.

    Uses a linked list of symbols and a heap of candidate pairs, so a word of n symbols takes O(n log n) time. `symbols`
    is modified in place: a merged symbol replaces its left half, and unused slots are set to "".
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # A single sentinel follows the last symbol and, via index -1, also precedes the first.
    symbols.append("")
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class SentencePieceVocabulary:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
        }
        self.ranks = {
            (piece[:split_at], piece[split_at:]): -score
            for piece, score in scores.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in scores and piece[split_at:] in scores
        }
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)

        # Build an adjacency matrix of the character bigrams in any piece. Characters in no bigram share index 0.
        bigrams = {left + right for piece in scores for left, right in pairwise(piece)}
        code_points, char_indices = np.unique(
            to_code_points("".join(bigrams)), return_inverse=True
        )
        self._numbers = np.zeros(0x110000, np.uint16)
        self._numbers[code_points] = np.arange(1, len(code_points) + 1)
        self._joinable = np.zeros((len(code_points) + 1,) * 2, bool)
        self._joinable[char_indices[0::2] + 1, char_indices[1::2] + 1] = True

        # The library does not expose the model type, so compare token counts on a text built from the model's pieces.
        probe_text = "".join(list(scores)[:4000]) + "\U0010fffd\U0010fffd"
        symbols = self.symbols(model.normalize(probe_text).encode())
        if len(symbols) - merge_pairs(symbols, self.ranks) != len(
            model.encode(probe_text)
        ):
            raise ValueError(
                "a SentencePiece model must be BPE, with byte fallback and without user-defined pieces"
            )

    def split(self, texts: pa.Array) -> Words:
        """Normalize the texts and split them between any two characters that are never adjacent in a piece."""
        normalized = [self._model.normalize(text) for text in to_python_list(texts)]
        utf8, offsets = get_string_buffers(pa.array(normalized, pa.large_string()))
        char_indices = self._numbers[to_code_points("".join(normalized))]
        split_mask = np.zeros(len(utf8), bool)
        split_mask[utf8 & 0xC0 != 0x80] = ~self._joinable[
            np.roll(char_indices, 1), char_indices
        ]
        return Words.cut(utf8, offsets, split_mask)

    def symbols(self, word: bytes) -> list[str]:
        """Return the word's characters, falling back to one symbol per byte for out-of-vocabulary characters."""
        characters = word.decode()
        if self._characters.issuperset(characters):
            return list(characters)
        symbols = []
        for character in characters:
            symbols += (
                [character]
                if character in self._characters
                else map("<0x{:02X}>".format, character.encode())
            )
        return symbols


@cache
def _classify_byte_level_char(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", LETTER), ("1", DIGIT), ("!", SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE


def _find_literal_positions(
    utf8: np.ndarray, is_boundary: np.ndarray, candidates: np.ndarray, literal: bytes
) -> np.ndarray:
    """Filter `candidates` (positions of the literal's first byte) to full matches that do not cross a boundary."""
    for offset, byte in enumerate(literal[1:], 1):
        candidates = candidates[~is_boundary[candidates + offset]]
        candidates = candidates[utf8[candidates + offset] == byte]
    return candidates


class ByteLevelVocabulary:
    """A byte-level BPE in the JSON format of the tokenizers library."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._check(spec)
        # The file encodes bytes as printable characters; map each back to the code point equal to its byte value.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate((byte for byte in range(0x100) if byte not in printable), 0x100)
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.ranks = {
            tuple(symbol.translate(byte_decoder) for symbol in pair): rank
            for rank, pair in enumerate(pairs)
        }
        self.ids = {
            token.translate(byte_decoder): token_id
            for token, token_id in model["vocab"].items()
        }
        self.ids |= {
            token["content"].encode().decode("latin-1"): token["id"]
            for token in added_tokens
        }
        self.added = frozenset(token["content"].encode() for token in added_tokens)

    @staticmethod
    def _check(spec: dict) -> None:
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported = [
            model["type"] != "BPE",
            spec["normalizer"],
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in spec["added_tokens"]
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError(
                "a JSON tokenizer must be a plain byte-level BPE, without a normalizer"
            )

    def _added_spans(
        self, utf8: np.ndarray, is_boundary: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (start, end) spans of added tokens, resolving overlaps by leftmost-longest match."""
        matches = [
            (start, -len(token))
            for token in self.added
            for start in _find_literal_positions(
                utf8, is_boundary, np.flatnonzero(utf8 == token[0]), token
            ).tolist()
        ]
        spans = []
        for start, negative_length in sorted(matches):
            if not spans or start >= spans[-1][1]:
                spans.append((start, start - negative_length))
        return spans

    def split(self, texts: pa.Array) -> Words:
        """Split texts into added tokens, English contractions and same-class runs with an optional leading space."""
        utf8, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[offsets] = True
        added_spans = self._added_spans(utf8, is_boundary)
        is_boundary[np.array(added_spans, int)] = True

        char_classes = classify_bytes(utf8, _classify_byte_level_char)
        is_non_space = char_classes != SPACE
        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        follows_space = is_non_space & ~np.roll(is_non_space, 1) & ~is_boundary[:-1]
        last_space_positions = np.flatnonzero(follows_space) - 1
        while (is_continuation_byte := utf8[last_space_positions] & 0xC0 == 0x80).any():
            last_space_positions -= is_continuation_byte
        has_prefix_space = follows_space & (np.roll(utf8, 1) == ord(" "))
        split_mask = (
            np.append(
                (char_classes != np.roll(char_classes, 1)) & ~has_prefix_space, True
            )
            | is_boundary
        )
        split_mask[last_space_positions] = True

        apostrophe_positions = np.flatnonzero(split_mask[:-1] & (utf8 == ord("'")))
        for contraction in _CONTRACTIONS:
            starts = _find_literal_positions(
                utf8, is_boundary, apostrophe_positions, contraction
            )
            split_mask[starts + 1], split_mask[starts + len(contraction)] = False, True
        for start, end in added_spans:
            split_mask[start + 1 : end] = False
        return Words.cut(utf8, offsets, split_mask[:-1])

    def symbols(self, word: bytes) -> list[str]:
        """Return one symbol per byte, or a single symbol if the word is an added token."""
        decoded = word.decode("latin-1")
        return [decoded] if word in self.added else list(decoded)


Vocabulary = SentencePieceVocabulary | ByteLevelVocabulary


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a `.model` or `.json` file. A bare file name is resolved against TOKENIZER_DIR."""
    path = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return (ByteLevelVocabulary if path.suffix == ".json" else SentencePieceVocabulary)(
        path.read_bytes()
    )
