"""Ranks, running totals and surrogate ids that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
)

from marketlens.functions.numbers import null_to_zero
from marketlens.operators.sizes import is_broadcastable, get_shuffle_partitions
from marketlens.operators.unions import union_all
from marketlens.sources.scratch import Scratch

# Smaller partitions are not worth the overhead of a separate task.
_MIN_PARTITION_ROWS = 10_000


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark rewrites the row number filter as a window group limit applied before the shuffle, so each task sends at
    most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def _assign_range_partitions(
    df: DataFrame,
    order: Sequence[Column | str],
    scratch: Scratch | None,
    *num_partitions: int,
) -> DataFrame:
    """Range-partition the rows evenly by `order` and add the partition id as `_range`. `num_partitions` is optional.

    The result is checkpointed because Spark would choose different range boundaries on recomputation.
    """
    partitioned = df.repartitionByRange(*num_partitions, *order).withColumn(
        "_range", spark_partition_id()
    )
    return (scratch or Scratch(df.sparkSession)).keep(partitioned)


def _rank_in_single_partition(
    keyed_df: DataFrame,
    rank_col: str,
    within: Sequence[str],
    num_partitions: int,
    row_count: int,
) -> DataFrame:
    """Rank in a single task, which is faster for broadcast-sized input, then range-partition the result."""
    global_window = Window.orderBy(*within, "_key")
    row_number = F.row_number().over(global_window).cast("bigint")
    group_window = Window.partitionBy(*within)
    ranked = keyed_df.withColumns(
        {
            rank_col: rank().over(group_window.orderBy("_key")).cast("bigint"),
            "_place": row_number,
        }
    )
    partitioned = ranked.repartitionById(
        num_partitions, (col("_place") * num_partitions / (row_count + 1)).cast("int")
    )
    return partitioned.sortWithinPartitions("_place")


def with_global_rank(
    df: DataFrame,
    key: Column,
    rank_col: str,
    scratch: Scratch | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `rank_col`, 1 plus the number of the group's rows with a lower non-null `key`, and sort by group and rank.

    The input is scanned to count, sample and rank it, so it should be materialised. Row position breaks ties when
    partitioning, so a hot key can span range partitions. Each partition ranks its own rows and offsets the ranks by
    the row counts of the preceding partitions.
    """
    row_count = df.count()
    num_partitions = max(
        min(get_shuffle_partitions(df), row_count // _MIN_PARTITION_ROWS), 1
    )
    keyed_df = df.withColumns({"_key": key, "_tie": monotonically_increasing_id()})
    if is_broadcastable(df):
        return _rank_in_single_partition(
            keyed_df, rank_col, within, num_partitions, row_count
        ).select(rank_col, *df.columns)
    partitioned = _assign_range_partitions(
        keyed_df, [*within, "_key", "_tie"], scratch, num_partitions
    ).drop("_tie")
    partition_cols = ["_range", *within]

    # Per range and group, `_head` holds the preceding row count, the highest preceding key and its negated start offset.
    last_key = F.max(struct("_key", "count")).alias("_last")
    range_stats = (
        partitioned.groupBy(*partition_cols, "_key")
        .count()
        .groupBy(*partition_cols)
        .agg(F.sum("count").alias("_size"), last_key)
    )
    range_window = Window.partitionBy(*within).orderBy("_range")
    range_stats = range_stats.withColumn(
        "_start", _sum_preceding_rows(col("_size"), range_window)
    )
    boundary = struct(
        "_last._key",
        (col("_last.count") - col("_size") - col("_start")).alias("_minus_start"),
    )
    previous_boundary = F.max(boundary).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    header_rows = range_stats.select(
        *partition_cols,
        struct("_start", previous_boundary.alias("_carried")).alias("_head"),
    )

    # Each header row sorts first in its window partition, which avoids a join that would break the sort order.
    rank_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    header = F.first("_head").over(rank_window)
    boundary_tie_rank = when(
        col("_key") == header["_carried"]["_key"],
        1 - header["_carried"]["_minus_start"],
    )
    global_rank = coalesce(
        boundary_tie_rank, header["_start"] + rank().over(rank_window) - 1
    )
    ranked = (
        union_all([partitioned, header_rows])
        .repartitionById(num_partitions, "_range")
        .withColumn(rank_col, global_rank)
    )
    return ranked.filter(col("_head").isNull()).select(rank_col, *df.columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add `before`, the sum of `value` over the group's preceding rows, and `total`, its sum over the whole group.

    Keys must be non-null and `order` must have no ties; with no keys, all rows form one group. Rows are evenly
    range-partitioned, so a large group spans many partitions. Each partition computes a local running sum, offset by
    the subtotals of the preceding partitions.
    """
    partitioned = _assign_range_partitions(df, [*keys, *order], scratch)
    partition_cols = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *partition_cols,
            _sum_preceding_rows(col("_subtotal"), group_window.orderBy("_range")).alias(
                "_start"
            ),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    preceding_sum = col("_start") + _sum_preceding_rows(
        value, Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return (
        partitioned.join(offsets, partition_cols)
        .withColumn("before", preceding_sum)
        .drop("_range", "_start")
    )


def _sum_preceding_rows(value: Column, window: WindowSpec) -> Column:
    return null_to_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


class IdBounds(NamedTuple):
    """Minimum and maximum arrival value, maximum position within an arrival, and maximum existing id; None if absent."""

    first: int | None
    last: int | None
    stride: int | None
    used: int | None


def with_surrogate_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_col: str,
    arrival_col: str,
    position_col: str | None = None,
    *,
    arrivals: DataFrame | None = None,
    bounds: IdBounds | None = None,
) -> DataFrame:
    """Add surrogate ids above all existing ones, increasing with `arrival_col` and then the 1-based `position_col`.

    Each id is derived from its own row, so it needs no shuffle and is deterministic across task retries. Ids are not
    contiguous. If the arrival values would span over 0.1% of the remaining id space, they are renumbered consecutively
    first. Pass `arrivals` to scan a cheaper superset of `df`, or precomputed `bounds` to skip the scan.
    """
    arrivals = df if arrivals is None else arrivals
    position = col(position_col) if position_col else lit(1)
    if bounds is None:
        unioned = union_all(
            [
                arrivals.select(arrival_col, position.alias("_place")),
                existing_df.select(col(id_col).alias("_used")),
            ]
        )
        bounds = unioned.agg(
            F.min(arrival_col), F.max(arrival_col), F.max("_place"), F.max("_used")
        ).first()
    min_arrival, max_arrival, stride, max_id = (value or 0 for value in bounds)
    if (max_arrival - min_arrival + 1) * stride <= (2**63 - max_id) // 1000:
        return df.withColumn(
            id_col, (col(arrival_col) - min_arrival) * stride + position + max_id
        )
    numbered_arrivals = with_running_total(
        arrivals.select(arrival_col).distinct(), [], [col(arrival_col)], lit(1)
    )
    offsets = numbered_arrivals.select(
        arrival_col, (col("before") * stride + max_id).alias(id_col)
    )
    return df.join(offsets, arrival_col).withColumn(id_col, col(id_col) + position)
