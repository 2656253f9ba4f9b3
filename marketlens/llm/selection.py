"""Helpers for choosing the row to keep from each duplicate group and filtering tables that are costly to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from marketlens.operators.joins import skew_join
from marketlens.sources.scratch import materialize

# The maximum number of key rows to broadcast; this many take about 100 MB on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join a wide table to a narrow, materialized lookup table, broadcasting the lookup if it is small enough.

    Otherwise both sides are shuffled. If the join key may be skewed, set `spread_by` to a column that distinguishes
    rows with the same key.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return (
        skew_join(df, lookup_df, [key], how, spread_by=[spread_by])
        if spread_by
        else df.join(lookup_df, key, how)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Return a key that identifies a document across scans of its table, even if its id is null or duplicated."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    ).alias("row_key")


def precedence(id_column: str) -> Column:
    """Return a unique sort key that orders rows by id, nulls last, then by read order. Stable once materialized."""
    doc_id = col(id_column)
    read_order = monotonically_increasing_id().alias("place")
    return struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), read_order).alias(
        "precedence"
    )


def filter_kept_rows(
    docs: DataFrame, flagged: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents to keep, with all their columns, given each one's `row_key` and `kept` flag in `flagged`.

    Rows with the same id and text are deduplicated: one is returned if any of them is flagged as kept.
    """
    key_stats = flagged.groupBy("row_key").agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    repeated_or_dropped_keys = materialize(
        key_stats.filter((col("rows") > 1) | ~col("kept"))
    )
    keyed = docs.select(row_key(id_column, text_column), struct("*").alias("row"))
    result = lookup_join(keyed, repeated_or_dropped_keys, "row_key", "left_anti")
    repeated_keys = repeated_or_dropped_keys.filter("kept")
    if not repeated_keys.isEmpty():
        result = result.union(
            lookup_join(keyed, repeated_keys, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return result.select("row.*")
