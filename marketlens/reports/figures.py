"""Shared definitions of the three metrics used by every sales report.

    sales         the sum of sale_price, cancelled lines included and regardless of quantity
    order_count   the number of lines that have a status
    return_count  the number of lines flagged as cancelled or returned

All three are additive, so the functions here work on both individual lines and pre-aggregated totals.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.times import period_start, timestamp_ntz_literal
from marketlens.settings import ALL, PLATFORMS

METRIC_COLUMNS = ("sales", "order_count", "return_count")
PLATFORMS_AND_TOTAL = (*PLATFORMS, ALL)


def is_return() -> Column:
    """Return whether a line was cancelled or returned. The result is never null."""
    return col("cancel_return").eqNullSafe("T")


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null order timestamp, since they cannot be assigned to a period."""
    return lines.filter(col("order_ts").isNotNull())


def filter_trailing_period(lines: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Keep lines ordered since the period start. There is no upper bound, in case a shop's clock runs ahead."""
    return lines.filter(
        col("order_ts") >= timestamp_ntz_literal(period_start(period, as_of))
    )


def explode_periods(
    lines: DataFrame, periods: Sequence[str], as_of: datetime
) -> DataFrame:
    """Explode each line into one row per trailing `period` that contains it, using a single scan."""
    if not periods:
        raise ValueError("name at least one period")
    starts = {period: period_start(period, as_of) for period in periods}
    matching_periods = array(
        *(
            when(col("order_ts") >= timestamp_ntz_literal(start), period)
            for period, start in starts.items()
        )
    )
    longest_period_lines = filter_trailing_period(
        lines, min(starts, key=starts.get), as_of
    )
    return longest_period_lines.withColumn("period", explode(matching_periods)).filter(
        col("period").isNotNull()
    )


def add_line_metrics(lines: DataFrame) -> DataFrame:
    """Add the three metric columns to each order line."""
    metric_exprs = (
        col("sale_price"),
        col("status").isNotNull().cast("bigint"),
        is_return().cast("bigint"),
    )
    return lines.withColumns(dict(zip(METRIC_COLUMNS, metric_exprs)))


def sum_metrics() -> list[Column]:
    """Return sum expressions for the three metrics, each defaulting to 0 instead of null."""
    return [sum_or_zero(name).alias(name) for name in METRIC_COLUMNS]


def totals(metrics: DataFrame, *by: str | Column) -> DataFrame:
    """Sum the three metrics for each group present in the data."""
    return metrics.groupBy(*by).agg(*sum_metrics())


def build_platform_metrics_array(
    metric_names: Sequence[str] = METRIC_COLUMNS,
    platforms: Sequence[str] = PLATFORMS_AND_TOTAL,
) -> Column:
    """Build an aggregate array with one struct of metrics per platform, zero-filled for platforms with no rows.

    Platform names are matched exactly. 'ALL' includes every row, even those from other or unknown platforms.
    """

    def build_platform_struct(platform: str) -> Column:
        condition = None if platform == ALL else col("platform") == platform
        return struct(
            lit(platform).alias("platform"),
            *(sum_or_zero(name, condition).alias(name) for name in metric_names)
        )

    return array(*map(build_platform_struct, platforms))


def aggregate_by_platform(
    metrics: DataFrame,
    by: Sequence[str] = (),
    metric_names: Sequence[str] = METRIC_COLUMNS,
    platforms: Sequence[str] = PLATFORMS_AND_TOTAL,
) -> DataFrame:
    """Sum metrics per group and platform, zero-filling missing platforms, with one aggregation and no join."""
    aggregated = metrics.groupBy(*by).agg(
        build_platform_metrics_array(metric_names, platforms).alias("_entries")
    )
    return aggregated.select(*by, inline("_entries"))
