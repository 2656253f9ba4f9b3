import random
import re

import pyarrow as pa
import pytest

from marketlens.llm import decontamination
from marketlens.llm.decontamination import (
    LeakSearchConfig,
    benchmark_leaks,
    drop_leaks,
    find_leaks,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    generate_long_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W\d_]+|\d+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_contamination(docs: dict, items: dict) -> list[tuple]:
    doc_shingles, item_shingles = (
        {key: shingles(text) for key, text in texts.items()} for texts in (docs, items)
    )
    overlaps = (
        (doc, item, len(doc_shingles[doc] & item_shingles[item]))
        for doc in doc_shingles
        for item in item_shingles
    )
    return [
        (doc, item, n, n / len(item_shingles[item]))
        for doc, item, n in overlaps
        if n and 5 * n >= 4 * len(item_shingles[item])
    ]


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_sample_data_matches_brute_force(spark, samples):
    source = samples / "sf0.01"
    docs = {row["doc_id"]: row["text"] for row in read_table_rows(source, "documents")}
    expected = brute_force_contamination(
        docs,
        {row["item_id"]: row["text"] for row in read_table_rows(source, "benchmark")},
    )
    leaks_df = benchmark_leaks(spark, str(source))
    assert_same_rows(leaks_df.collect(), expected)
    assert expected and "Exchange" not in get_physical_plan(leaks_df)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=6000)]
)
def test_partial_and_fragmented_items_of_varying_length_match_brute_force(
    spark, search
):
    rng = random.Random(4)
    items = [
        generate_text(size, size, "south")
        for size in [*range(5, 40), 67, 68, 131, 132, 1000]
    ]
    texts = []
    for i in range(400):
        words = rng.choice(items).split()
        words = words[
            : round(4 + (len(words) - 4) * rng.choice([0.7, 0.78, 0.8, 0.82, 1]))
        ]
        stride = rng.choice([1, 7, 10_000])
        fragments = [
            " ".join(words[start : start + stride + 4])
            for start in range(0, len(words) - 4, stride)
        ]
        texts.append(
            " ".join(
                f"{generate_text(i + j, 20)} {fragment}"
                for j, fragment in enumerate(fragments)
            )
        )
    expected = brute_force_contamination(dict(enumerate(texts)), dict(enumerate(items)))
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    assert_same_rows(
        find_leaks(docs_df, benchmark_df, search=search).collect(), expected
    )
    clean_ids = sorted(set(range(400)) - {leak[0] for leak in expected})
    assert [
        doc_id
        for (doc_id,) in collect_sorted(
            drop_leaks(docs_df, benchmark_df, search=search), "doc_id"
        )
    ] == clean_ids
    assert 100 < len(clean_ids) < 300 and any(leak[3] == 0.8 for leak in expected)


@pytest.mark.parametrize("own_words", [2, 8, 12, 30])
def test_items_sharing_a_template_match_brute_force(spark, own_words):
    template = generate_text(-1, 24, "east")
    items = [f"{template} {generate_text(i, own_words, 'south')}" for i in range(60)]
    # Truncation removes the item-specific words first, which is the worst case for the item's signature.
    truncated_items = [
        " ".join(item.split()[: 24 + own_words - i % 12])
        for i, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(i, 150)} {fragment} {generate_text(-i, 50)}"
        for i, fragment in enumerate(truncated_items)
    ]
    expected = brute_force_contamination(dict(enumerate(texts)), dict(enumerate(items)))
    assert_same_rows(
        find_leaks(documents(spark, texts), benchmark(spark, items)).collect(), expected
    )
    assert 0 < len({leak[0] for leak in expected}) < len(texts)


def test_template_only_overlap_yields_no_candidates(monkeypatch):
    template = "which of the following statements is true about"
    items = [f"{template} {i} {generate_text(i, 30)}" for i in range(500)]
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": range(500), "text": items}), LeakSearchConfig()
    )
    calls = []
    monkeypatch.setattr(
        index,
        "_contained_by_hash",
        lambda candidates, _: calls.append(candidates.tolist()) or candidates.tolist(),
    )
    leaks = index.leaks(
        pa.array([template, f"{template} {generate_text(1, 200, 'south')}", items[7]])
    )
    assert calls == [[7]] and [len(doc_leaks) for doc_leaks in leaks] == [0, 0, 1]


@pytest.mark.parametrize("share, words", [(0.07, 11), (0.55, 59), (1.0, 104)])
def test_custom_containment_threshold_is_exact_at_boundary(spark, share, words):
    item_words = generate_text(3, 104, "south").split()
    docs_df = documents(
        spark, [" ".join(item_words[:words]), " ".join(item_words[: words - 1])]
    )
    leaks_df = find_leaks(
        docs_df,
        benchmark(spark, [" ".join(item_words)]),
        search=LeakSearchConfig(min_containment=share),
    )
    assert collect_sorted(leaks_df) == [(0, 0, words - 4, share)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Which of these is the largest planet?"
    texts = [
        generate_long_text() + " WHICH of\nthese, is the largest planet",
        item,
        item,
        "say yes",
        "Yes!",
        *EDGE_CASE_TEXTS[:4],
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, 1, 1, 2, 3, 4, 5, 6, 7])
    )
    benchmark_df = with_clashing_columns(
        benchmark(spark, [item, item, "yes", None, "", "?"], [10, 10, None, 11, 12, 13])
    )
    assert collect_sorted(find_leaks(docs_df, benchmark_df)) == [
        (None, 10, 3, 1.0),
        (1, 10, 3, 1.0),
        (1, 10, 3, 1.0),
        (3, None, 1, 1.0),
    ]
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df, "doc_id"
    ) == [(2,), (4,), (5,), (6,), (7,)]


def test_matches_do_not_span_document_boundaries(spark):
    docs_df = documents(spark, ["a b c d", "e f g h"]).coalesce(1)
    assert find_leaks(docs_df, benchmark(spark, ["b c d e f g"])).isEmpty()


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, ["a"])).isEmpty()
    assert drop_leaks(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
