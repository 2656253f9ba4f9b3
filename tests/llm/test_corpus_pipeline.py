from hashlib import sha256

import pytest

from corpus_pipeline import STAGES, run
from marketlens.llm.corpus import read_corpus
from marketlens.sources.scratch import materialize
from tests.llm.texts import (
    generate_text,
    generate_long_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted

BENCHMARK_ITEM = generate_text(1, 30, "south")
ARTICLE = generate_text(500, 3000)

GOOD_DOCS = {i: generate_text(i) for i in range(60)}
# Synthetic low-quality documents.
JUNK_DOCS = {100 + i: generate_text(100 + i).replace(" ", "!!! ") for i in range(20)}
SEEDED_DOCS = {
    200: ARTICLE,
    201: ARTICLE.replace(" ", "\n"),
    202: ARTICLE + " kor",
    203: f"{generate_text(203)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in (GOOD_DOCS | JUNK_DOCS | SEEDED_DOCS).items()
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id in GOOD_DOCS)}
            for doc_id in GOOD_DOCS | JUNK_DOCS
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )


def test_pipeline_outputs_tokenized_clean_documents(spark, corpus):
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in (GOOD_DOCS | {200: ARTICLE}).items()
    ]
    encoded_df = run(spark, corpus)
    assert collect_sorted(encoded_df, "doc_id", "decoded_sha256") == expected
    assert encoded_df.filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


def test_each_stage_drops_expected_documents_with_edge_case_rows_and_clashing_columns(
    spark, corpus
):
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, generate_long_text(language="east")),
        (None, generate_text(303)),
        (7, GOOD_DOCS[7]),
    ]
    docs_df = read_corpus(spark, corpus, "documents")
    docs_df = with_clashing_columns(
        docs_df.unionByName(
            spark.createDataFrame(edge_case_rows, ["doc_id", "text"]), True
        )
    )
    dropped_ids = []
    for _, stage in STAGES:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert stage is STAGES[-1][1] or output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [list(JUNK_DOCS), [7, 201, 301], [202], [203], []]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()
