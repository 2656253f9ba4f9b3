import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from marketlens.llm.crf import forward_backward
from marketlens.llm.language import (
    document_languages,
    fit_language_model,
    identify_languages,
    label_words,
)
from tests.llm.texts import (
    SYLLABLES,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted

# A word shared by all synthetic languages, so its language can only be inferred from context.
LOANWORD = "radio"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (f"{generate_text(n, 40, lang)} {LOANWORD} {generate_text(-n, 40, lang)}", lang)
        for n in range(150)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (None, "x", "unseen"),
        (-1, "x", None),
        (-2, None, "north"),
        (-2, None, "north"),
        (-3, "123", "south"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(examples)] + edge_case_rows
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return fit_language_model(with_clashing_columns(docs_df))


@pytest.mark.parametrize("piece_length", [1, 2, 4, 5])
def test_forward_backward_matches_brute_force_enumeration(piece_length):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 13])
    emissions = rng.normal(0, 3, (13, 3))
    transitions = rng.normal(0, 2, (3, 3))
    expected_marginals = np.zeros((13, 3))
    expected_pair_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths, positions = list(product(range(3), repeat=end - start)), range(
            start, end
        )
        emission_totals = [
            sum(emissions[cell] for cell in zip(positions, path)) for path in paths
        ]
        weights = np.exp(
            [
                total + sum(transitions[step] for step in pairwise(p))
                for total, p in zip(emission_totals, paths)
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            for cell in zip(positions, path):
                expected_marginals[cell] += weight
            for step in pairwise(path):
                expected_pair_counts[step] += weight
    marginals, pair_counts = forward_backward(
        emissions, transitions, offsets, piece_length
    )
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        pair_counts, expected_pair_counts
    )


def test_evidence_propagates_across_chunks_but_not_across_sequences():
    emissions = np.zeros((3600, 2))
    transitions = np.eye(2) * 12
    offsets = np.array([0, 3000, 3600])
    emissions[1500, 0] = 20
    marginals, pair_counts = forward_backward(
        emissions, transitions, offsets, piece_length=100
    )
    unchunked_marginals, unchunked_pair_counts = forward_backward(
        emissions, transitions, offsets, piece_length=3000
    )
    assert np.allclose(marginals, unchunked_marginals) and np.allclose(
        pair_counts, unchunked_pair_counts
    )
    assert marginals[:3000, 0].min() > 0.98 and np.allclose(marginals[3000:], 0.5)


@pytest.mark.parametrize("piece_length", [99, 1000])
def test_extreme_scores_do_not_overflow(piece_length):
    emissions = np.tile([[5000.0, 0], [0, 5000.0]], (500, 1))
    marginals, _ = forward_backward(
        emissions, np.eye(2) * 9, np.array([0, 1000]), piece_length
    )
    assert np.allclose(marginals, np.tile(np.eye(2), (500, 1)))


def test_held_out_accuracy(spark, samples):
    source = samples / "sf0.01"
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(source, "documents")
    }
    result_df = document_languages(spark, str(source))
    predictions = result_df.collect()
    assert len(predictions) == len(true_langs) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_predictions_ignore_held_out_labels_and_source(spark, samples, tmp_path):
    source = samples / "sf0.001"
    rows = [
        row | {"source": None} for row in reversed(read_table_rows(source, "documents"))
    ]
    relabelled_rows = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row for row in rows
    ]
    modified_source = write_corpus(tmp_path, documents=relabelled_rows)
    assert_same_rows(
        document_languages(spark, modified_source).collect(),
        document_languages(spark, str(source)).collect(),
    )


def test_labels_each_word_in_code_switched_text(spark, model):
    segment_specs = [("north", 10), ("east", 4), ("south", 16)]
    segments = [
        f"{generate_text(999, half_len, lang)} {LOANWORD} {generate_text(998, half_len, lang)}"
        for lang, half_len in segment_specs
    ]
    docs_df = documents(spark, [", ".join(segments)])
    word_labels = collect_sorted(label_words(docs_df, model), "position", "lang_pred")
    assert [lang for _, lang in word_labels] == [
        lang for lang, half_len in segment_specs for _ in range(2 * half_len + 1)
    ]
    ((_, lang, score, num_switches),) = collect_sorted(
        identify_languages(docs_df, model)
    )
    assert (lang, num_switches) == ("south", 2) and score == pytest.approx(
        33 / 63, abs=0.02
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_rows(spark, model):
    non_alpha_texts = [None, "", " 12 + 3 😀", "\u0301"]
    mostly_east_text = (
        generate_text(1, 20_000, "south")
        + " " * 5_000_000
        + generate_text(1, 30_000, "east")
    )
    texts = [
        *non_alpha_texts,
        mostly_east_text,
        "la" * 100_000,
        generate_text(1).upper(),
        generate_text(1).upper(),
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, None, 5, 5])
    )
    predictions = collect_sorted(identify_languages(docs_df, model))
    assert [lang for _, lang, _, _ in predictions] == [
        "south",
        *["und"] * 4,
        "east",
        "north",
        "north",
    ]
    assert [score for _, _, score, _ in predictions[1:6]] == pytest.approx(
        [0, 0, 0, 0, 0.6], abs=0.01
    )
    assert (
        model.languages == ("east", "north", "south")
        and label_words(documents(spark, non_alpha_texts), model).isEmpty()
    )


def test_unlabelled_corpus_is_undetermined_and_empty_corpus_returns_no_rows(
    spark, tmp_path_factory
):
    unlabelled_source = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[{"doc_id": 1, "text": "some words"}],
    )
    assert collect_sorted(
        document_languages(spark, unlabelled_source), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert document_languages(
        spark, write_corpus(tmp_path_factory.mktemp("corpus"))
    ).isEmpty()
