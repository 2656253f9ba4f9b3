from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from marketlens.llm import exact_dedup, selection
from marketlens.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
    merge_runs,
)
from marketlens.session import configured
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_long_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import NO_BROADCAST_CONF, get_physical_plan, collect_sorted


def test_sample_data_and_edge_cases_match_reference_sql(spark, samples, tmp_path):
    edge_case_rows = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    for source in (
        str(samples / "sf0.01"),
        write_corpus(tmp_path, documents=edge_case_rows),
    ):
        assert_matches_sql(exact_copies(spark, source), "exact_copies", source)


def test_normalization_only_collapses_ascii_whitespace(spark):
    long_text = generate_long_text()
    texts = [
        "a b",
        "a \t\n b",
        " a b",
        "A b",
        "a\xa0b",
        None,
        "",
        long_text + "x",
        long_text + "y",
        long_text + "x",
    ]
    result_df = find_exact_duplicates(with_clashing_columns(documents(spark, texts)))
    assert [
        keep_id for _, keep_id in collect_sorted(result_df, "doc_id", "keep_id")
    ] == [0, 0, 2, 3, 4, 5, 5, 7, 8, 7]
    assert collect_sorted(result_df.filter("doc_id = 1")) == [
        (1, 0, 2, False, sha256(b"a b").hexdigest())
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, ["a", "a", "a", "b", "b", "c"], [7, 7, None, None, None, 7]
    )
    assert collect_sorted(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 7, 3, False),
        (7, 7, 1, True),
        (7, 7, 3, False),
        (7, 7, 3, True),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_preserves_all_columns_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = with_clashing_columns(
        documents(
            spark, ["a", "a", "a", "b  b", "b b", None, ""], [1, 1, 2, 2, None, 4, 3]
        )
    )
    with configured(spark, NO_BROADCAST_CONF):
        deduped_df = drop_exact_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert collect_sorted(
            deduped_df.filter("row = 'own row'"), "doc_id", "text"
        ) == [(1, "a"), (2, "b  b"), (3, "")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("fan_in, rounds", [(2, 5), (8, 2), (64, 1)])
def test_merge_runs_sort_aggregates_skewed_digests_with_one_shuffle_per_round(
    spark, fan_in, rounds
):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).cast("string")
    entries_df = spark.range(6000).select("id", skewed_key.alias("text"))
    runs_df = entries_df.select(
        (col("id") % 40).cast("int").alias("run"),
        *exact_dedup._digest("text"),
        struct("id")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        merged_df = merge_runs(
            runs_df.toDF(*runs_df.columns[:-1], "precedence"), fan_in
        )
        plan = get_physical_plan(merged_df)
        actual = collect_sorted(merged_df, "leader.id", "group_size")
    assert actual == collect_sorted(
        entries_df.groupBy("text").agg(F.min("id"), count("*")).drop("text")
    )
    assert (
        plan.count("Exchange") == rounds
        and "SortAggregate" in plan
        and "HashAggregate" not in plan
    )


def test_sha256_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    original_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda text: [lit(b"same").alias("sha256"), *original_digest(text)[1:]],
    )
    result_df = find_exact_duplicates(documents(spark, ["a", "b", "a"]))
    assert collect_sorted(result_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_text_comparison_detects_full_digest_collision(spark, monkeypatch):
    constant_digest = [
        lit(b"same").alias("sha256"),
        lit(1).alias("length"),
        lit(1).alias("second_hash"),
    ]
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: constant_digest)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, ["a", "b"]))
    assert (
        find_exact_duplicates(documents(spark, ["a", "b"]), compare=False)
        .filter("kept")
        .count()
        == 1
    )
