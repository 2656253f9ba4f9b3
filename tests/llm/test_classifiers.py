"""Tests for the quality and toxicity classifiers, including held-out accuracy and the absence of label leakage."""

import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from marketlens.llm import ftrl, quality, toxicity
from marketlens.llm.training import bounded_sample
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    generate_long_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted

# Maps each query to (label column, held-out fold, number of folds, decision threshold).
QUERIES = {
    quality.quality_scores: ("quality", 2, 4, 0.7),
    toxicity.toxicity_scores: ("toxic", 0, 5, 0.5),
}


def labels(spark, values, ids=None):
    return spark.createDataFrame(
        list(zip(ids or range(len(values)), values)), "doc_id long, toxic int"
    )


def scores(model: ftrl.LinearModel, *texts: str) -> list[float]:
    return model.probabilities(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def insults(spark):
    """Return documents and labels. A text is toxic if it has the fake insult "zorp", or "blim" two words before "gax"."""
    rng = random.Random(0)
    texts = []
    toxic_labels = []
    for i in range(900):
        pattern = rng.choice(
            ["zorp", "blim {} gax", "gax {} blim", "gax {} blim", "blim", "gax", "{}"]
        )
        texts.append(
            f"{generate_text(i, 30)} {pattern.format(generate_text(-i, 1))} {generate_text(i + 900, 30)}"
        )
        toxic_labels.append(int(pattern in ("zorp", "blim {} gax")))
    return documents(spark, texts), labels(spark, toxic_labels)


@pytest.fixture(scope="module")
def insult_model(insults):
    return toxicity.fit_toxicity_model(*map(with_clashing_columns, insults))


@pytest.mark.parametrize(
    "query, least_f1",
    [(quality.quality_scores, 0.99), (toxicity.toxicity_scores, 0.88)],
)
def test_held_out_accuracy(spark, samples, query, least_f1):
    source, (label_col, held_out_fold, num_folds, threshold) = (
        samples / "sf0.1",
        QUERIES[query],
    )
    result_df = query(spark, str(source))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(
        read_table_rows(source, "documents")
    ) and "Exchange" not in get_physical_plan(result_df)
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out_rows = [
        row
        for row in read_table_rows(source, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row[label_col], rows_by_id[row["doc_id"]].predicted) for row in held_out_rows]
    ).T
    for label in (0, 1):
        true_positives = ((y_true == label) & (y_pred == label)).sum()
        assert (
            2 * true_positives / ((y_true == label).sum() + (y_pred == label).sum())
            >= least_f1
        )


@pytest.mark.parametrize("query", QUERIES)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, samples, tmp_path, query
):
    source, (label_col, held_out_fold, num_folds, _) = (
        samples / "sf0.001",
        QUERIES[query],
    )
    flipped_labels = [
        (
            row | {label_col: 1 - row[label_col]}
            if zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
            else row
        )
        for row in read_table_rows(source, "labels")
    ]
    text_only_docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_table_rows(source, "documents"))
    ]
    modified_source = write_corpus(
        tmp_path, documents=text_only_docs, labels=flipped_labels
    )
    assert_same_rows(
        query(spark, modified_source).collect(), query(spark, str(source)).collect()
    )


@pytest.mark.parametrize("query", QUERIES)
def test_unlabelled_corpus_scores_one_half_and_empty_corpus_returns_no_rows(
    spark, tmp_path_factory, query
):
    unlabelled_source = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[{"doc_id": 1, "text": "a"}, {"doc_id": 2}],
    )
    assert collect_sorted(query(spark, unlabelled_source), "score") == [(0.5,), (0.5,)]
    assert query(spark, write_corpus(tmp_path_factory.mktemp("corpus"))).isEmpty()


def test_skip_grams_capture_word_order_and_weights_are_sparse(insult_model):
    add_context = f"{generate_text(-1, 40)} {{}} {generate_text(-2, 40)}".format
    toxic_scores = scores(
        insult_model, add_context("ZORP!"), add_context("blim unseen gax")
    )
    non_toxic_scores = scores(
        insult_model, add_context("gax unseen blim"), add_context("blim"), ""
    )
    assert (
        min(toxic_scores) > 0.8
        and max(non_toxic_scores) < 0.2
        and len(insult_model.keys) < 200
    )


def test_classifies_edge_case_rows(spark, insult_model):
    long_text = generate_long_text(language="south")
    texts = [long_text + " zorp", long_text, "zorp", "zorp", *EDGE_CASE_TEXTS]
    ids = [None, -2, -1, -1, *range(len(EDGE_CASE_TEXTS))]
    actual = collect_sorted(
        ftrl.classify(
            with_clashing_columns(documents(spark, texts, ids)), insult_model, 0.5
        )
    )
    assert [predicted for _, _, predicted in actual] == [1, 0, 1, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert (
        actual[4][1]
        == actual[5][1]
        == pytest.approx(1 / (1 + math.exp(-insult_model.bias)))
    )


def test_model_is_unaffected_by_duplicates_partitioning_and_invalid_labels(
    spark, insults, insult_model
):
    docs_df, labels_df = insults
    noisy_docs_df = docs_df.union(docs_df.limit(50)).union(
        documents(spark, ["zorp", None, "zorp"], [None, 1000, 1001])
    )
    noisy_labels_df = labels_df.union(labels_df).union(
        labels(spark, [0, None, 7, 1], [None, 1000, 1001, 5000])
    )
    model = toxicity.fit_toxicity_model(noisy_docs_df.repartition(5), noisy_labels_df)
    assert model.keys.equals(insult_model.keys) and np.array_equal(
        model.weights, insult_model.weights
    )


def test_learns_minority_class_from_small_training_sample(spark):
    toxic_labels = [int(i % 100 == 0) for i in range(6000)]
    docs_df = documents(
        spark,
        [
            generate_text(i, 20) + " zorp" * label
            for i, label in enumerate(toxic_labels)
        ],
    )
    config = replace(toxicity.TRAINING_CONFIG, max_documents=150)
    model = toxicity.fit_toxicity_model(
        docs_df, labels(spark, toxic_labels), training=config
    )
    toxic_score, non_toxic_score = scores(
        model, f"{generate_text(-1, 20, 'south')} zorp", generate_text(-1, 20, "south")
    )
    assert toxic_score > 0.5 and non_toxic_score < 0.02


def test_downsampling_preserves_class_prior(spark):
    # No two texts share a word, so the model can only learn the class prior.
    docs_df = documents(spark, [str(i) for i in range(8000)])
    labels_df = labels(spark, [int(i % 10 == 0) for i in range(8000)])
    model = toxicity.fit_toxicity_model(
        docs_df,
        labels_df,
        training=replace(toxicity.TRAINING_CONFIG, max_documents=1000),
    )
    assert scores(model, "unseen") == [pytest.approx(0.1, abs=0.02)]


def test_drops_keyword_stuffing_with_out_of_vocabulary_word(spark):
    texts = [
        generate_text(n) if n % 3 else f"{generate_text(n, 1)} " * 60
        for n in range(150)
    ]
    labels_df = labels(spark, [int(n % 3 > 0) for n in range(150)])
    model = quality.fit_quality_model(documents(spark, texts), labels_df, "toxic")
    docs_df = with_clashing_columns(
        documents(
            spark,
            ["unseen " * 40, generate_text(-5), generate_text(-5)],
            [1, None, None],
        )
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted(filtered_df, "doc_id", "score") == [(None, "own score")] * 2
    )


def test_train_epoch_matches_published_ftrl_update_rule():
    config = replace(toxicity.TRAINING_CONFIG, l1=0.4, l2=0.3)
    rng = random.Random(1)
    examples = [
        (rng.randrange(2), rng.sample(range(6), 3), [1.0, 0.5, 2.0]) for _ in range(40)
    ]
    z, n = [0.0] * 6, [0.0] * 6
    for label, indices, values in examples:
        denominators = {
            i: (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
            for i in indices
        }
        w = {
            i: (
                0
                if abs(z[i]) <= config.l1
                else -(z[i] - math.copysign(config.l1, z[i])) / denominators[i]
            )
            for i in denominators
        }
        p = 1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(indices, values))))
        for i, x in zip(indices, values):
            g = (p - label) * x
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / config.alpha * w[i]
            )
            n[i] += g * g
    batch = pa.record_batch(
        [list(column) for column in zip(*examples)],
        names=["label", "columns", "values"],
    )
    assert np.allclose(
        ftrl._train_epoch([batch], np.zeros((2, 6)), np.ones(6), config),
        [z, n],
        atol=1e-5,
    )


def test_bounded_sample_caps_size_and_keeps_all_rows_of_small_groups(spark):
    df = spark.range(10_030).withColumn(
        "size", when(col("id") < 30, 30).otherwise(10_000)
    )
    sample_counts = dict(
        bounded_sample(df, "id", col("size"), 200, 400)
        .groupBy("size")
        .count()
        .collect()
    )
    assert sample_counts[30] == 30 and 150 < sample_counts[10_000] < 250
    assert bounded_sample(df, "id", 10_030, 200, 50).count() == 50
