"""Test token counting, encoding and decoding against the SentencePiece and Hugging Face tokenizers."""

import os
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import bpe
from marketlens.llm.token_counts import TokenCounter, count_tokens, token_counts
from marketlens.llm.transducer import Transducer, compile_transducer
from marketlens.llm.vocabularies import load_vocabulary, merge_pairs
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    generate_long_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted

TOKENIZER_DIR = Path(os.environ.get("TOKENIZER_DIR", ""))

FRAGMENTS = [
    *" \n\r\t\xa0\u3000'sStrevmld1é.▁😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<s>",
    " the",
    "ing",
]
BATCHES = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join)
)


@pytest.fixture(scope="module")
def pieces():
    return load_vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_level():
    return load_vocabulary(TOKENIZER_DIR / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_ids():
    return SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / "piece_bpe_32k.model")
    ).encode


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    symbols = list("aaabc")
    assert (
        merge_pairs(
            symbols, {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
        )
        == 3
    )
    assert [symbol for symbol in symbols if symbol] == ["aa", "abc"]
    assert merge_pairs([], {}) == 0


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=BATCHES)
def test_token_counts_match_reference_tokenizers(
    pieces, byte_level, piece_ids, tokenizer, texts
):
    batch = pa.array(texts, pa.string())
    assert TokenCounter(pieces)(batch).to_pylist() == [
        len(piece_ids(text)) for text in texts
    ]
    assert TokenCounter(byte_level)(batch).to_pylist() == [
        len(encode_token_ids(tokenizer, text)) for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=BATCHES)
def test_pre_tokenization_matches_reference_tokenizer(byte_level, tokenizer, texts):
    texts = [text.replace("<|endoftext|>", "") for text in texts]
    words = byte_level.split(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert words.of_text(index) == [
            text[start:end].encode() for start, end in spans
        ]


def test_sample_token_counts_match_reference_without_shuffle(spark, samples, piece_ids):
    source = samples / "sf0.01"
    counts = [
        (row["doc_id"], row["text"], len(piece_ids(row["text"])))
        for row in read_table_rows(source, "documents")
    ]
    result_df = token_counts(spark, str(source))
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in counts
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_token_counts_match_reference_on_edge_cases(spark, pieces, piece_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        "ab" * 50_000,
        " " * 10_000,
        "one",
        "one",
    ]
    doc_ids = [*range(len(texts) - 3), None, 4, 4]
    result_df = count_tokens(
        with_clashing_columns(documents(spark, texts, doc_ids)), pieces, limit=1
    )
    sizes = [(len((text or "").encode()), len(piece_ids(text or ""))) for text in texts]
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, size, count, count > 1)
        for doc_id, (size, count) in zip(doc_ids, sizes)
    )


def test_invalid_utf8_counts_as_replacement_character(spark, pieces, piece_ids):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted(count_tokens(docs_df, pieces), "n_tokens") == [
        (len(piece_ids("a\ufffdb")),)
    ]


def test_sample_round_trip(spark, samples, tokenizer):
    source, expected = samples / "sf0.01", []
    for row in read_table_rows(source, "documents"):
        token_ids = encode_token_ids(tokenizer, row["text"])
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256(packed).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert collect_sorted(bpe.token_round_trip(spark, str(source))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("lexicon_words", [0, 20, 10_000])
def test_edge_cases_match_reference_and_round_trip_for_any_lexicon_size(
    spark, byte_level, tokenizer, lexicon_words
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_long_text() if lexicon_words > 20 else generate_text(1, 2000),
        "ab" * 50_000,
        "one",
        "one",
    ]
    doc_ids = [*range(len(texts) - 3), None, 4, 4]
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, texts, doc_ids)),
        byte_level,
        lexicon_words=lexicon_words,
    )
    actual = collect_sorted(
        encoded_df.withColumn("text", bpe.decode("ids", byte_level))
    )
    assert actual == sort_rows(
        (doc_id, encode_token_ids(tokenizer, text), text or "")
        for doc_id, text in zip(doc_ids, texts)
    )


def test_decoding_partial_characters_and_unknown_ids_matches_reference(
    spark, byte_level, tokenizer
):
    sequences = [
        encode_token_ids(tokenizer, "한글😀")[start:end]
        for start in range(4)
        for end in range(5, 9)
    ] + [[64, 99_999, 50256]]
    df = spark.createDataFrame(
        list(enumerate([*sequences, None, [None, -1, 64]])), "row int, ids array<int>"
    )
    decoded = [
        text
        for _, text in collect_sorted(df.select("row", bpe.decode("ids", byte_level)))
    ]
    assert decoded == [
        *tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_lexicon_selects_most_frequent_words_across_partitions(spark, byte_level):
    docs_df = documents(spark, [" a a b c d", " a b c e", " a b c d"]).repartition(3)
    actual = [
        sorted(bpe.find_frequent_words(docs_df, byte_level, "text", limit))
        for limit in (2, 9)
    ]
    assert actual == [[b" a"], [b" a", b" b", b" c", b" d"]]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    source = write_corpus(tmp_path)
    assert (
        token_counts(spark, source).isEmpty()
        and bpe.token_round_trip(spark, source).isEmpty()
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def build_transducer(directory: Path, entries: dict[bytes, list[int]]) -> Transducer:
    (directory / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon"))


WORDS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=4).map(bytes)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    entries=st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=3)),
    others=st.lists(WORDS),
)
def test_transducer_lookup_matches_dict_lookup(tmp_path_factory, entries, others):
    words = [*others, *entries]
    token_ids, counts = build_transducer(
        tmp_path_factory.mktemp("lexicon"), entries
    ).lookup(pa.array(words, pa.binary()))
    assert [
        word_tokens.tolist()
        for word_tokens in np.split(token_ids, counts.cumsum())[:-1]
    ] == [entries.get(word, []) for word in words]


def test_transducer_shares_suffixes_across_words_with_different_ids(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"talk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected arcs: 3 for "w", "t" and "j"; 6 for "alk" and "ump"; 5 for "ing" and "ed"; 1 for end-of-word.
    assert build_transducer(tmp_path, entries).arcs == 3 + 6 + 5 + 1
