"""Pre-aggregated summary tables that let common queries avoid scanning the ledger."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.text import blank_to_null, has_text
from marketlens.functions.times import (
    format_month,
    truncate_to_month,
    timestamp_ntz_literal,
)
from marketlens.reports.figures import (
    METRIC_COLUMNS,
    filter_dated_lines,
    sum_metrics,
    is_return,
    add_line_metrics,
)
from marketlens.settings import ALL, PLATFORMS, SMART_STORE
from marketlens.sources.outputs import ProgressMarker
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_SUMMARY_KEY = ("user_id", "platform", "sales_month")
# For each metric, the summary also stores the portion contributed by lines with the latest `loaded_at`.
_LATEST_METRIC_COLUMNS = {name: f"newest_{name}" for name in METRIC_COLUMNS}

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def _get_summary_table(warehouse: Warehouse) -> Table:
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in (*METRIC_COLUMNS, *_LATEST_METRIC_COLUMNS.values())
    )
    schema = f"user_id bigint, platform string, sales_month string, {metrics_ddl}, last_batch int"
    return warehouse.table("monthly_summary", StructType.fromDDL(schema))


def _build_increment(lines: DataFrame, batch: Column, is_latest: Column) -> DataFrame:
    """Aggregate order lines into a summary increment per seller, platform and month."""
    latest_sums = (
        sum_or_zero(name, is_latest).alias(alias)
        for name, alias in _LATEST_METRIC_COLUMNS.items()
    )
    grouped = add_line_metrics(filter_dated_lines(lines)).groupBy(
        "user_id", "platform", truncate_to_month("order_ts").alias("sales_month")
    )
    sums = grouped.agg(*sum_metrics(), *latest_sums, F.max(batch).alias("last_batch"))
    return sums.withColumn("sales_month", format_month("sales_month"))


def _merge_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in (*METRIC_COLUMNS, *_LATEST_METRIC_COLUMNS.values())
    )
    return (
        stored.unionByName(increment)
        .groupBy(*_SUMMARY_KEY)
        .agg(*sums, F.max("last_batch").alias("last_batch"))
    )


def _subtract_latest_metrics(stored: DataFrame) -> DataFrame:
    prior_metrics = {
        name: col(name) - col(latest_name)
        for name, latest_name in _LATEST_METRIC_COLUMNS.items()
    }
    return stored.withColumns(
        prior_metrics | dict.fromkeys(_LATEST_METRIC_COLUMNS.values(), lit(0))
    )


def merge_into_monthly_summary(
    warehouse: Warehouse, lines: DataFrame, batch: int
) -> None:
    """Merge an increment into `monthly_summary`, unless that batch has already been applied.

    Reads only the given lines and the stored summary. Late-arriving lines are added to the month of their order.
    """
    merge_fn = partial(
        _merge_increment, increment=_build_increment(lines, lit(batch), lit(False))
    )
    _get_summary_table(warehouse).rewrite(
        lines.select("user_id"), merge_fn, ProgressMarker("increment", batch)
    )


def merge_new_arrivals(
    warehouse: Warehouse, lines: DataFrame, batch: Column, until: date | None = None
) -> None:
    """Merge unprocessed lines into the summary, limited to those loaded before `until` if it is given.

    The watermark is the latest `loaded_at` processed. More lines may arrive with that same timestamp, so its
    contribution is subtracted and its lines are reprocessed. The summary also tracks how many lines precede the
    watermark. If that count has grown, a delivery was backdated and the summary is rebuilt. If it has shrunk, the
    summary cannot be corrected and a ValueError is raised.
    """
    summary = _get_summary_table(warehouse)
    loaded_at = col("loaded_at")
    watermark, saved_total, saved_prior_count = summary.position("arrivals") or (
        datetime.min.isoformat(),
        0,
        0,
    )
    summary.create()
    if until:
        if until.isoformat() <= watermark:
            return
        lines = lines.filter(loaded_at < timestamp_ntz_literal(until))
    is_before_watermark = loaded_at < timestamp_ntz_literal(
        datetime.fromisoformat(watermark)
    )
    total, prior_count, max_loaded_at = lines.agg(
        count("*"), count_if(is_before_watermark), F.max(loaded_at)
    ).first()
    if (
        prior_count < saved_prior_count
        or total - prior_count < saved_total - saved_prior_count
    ):
        raise ValueError(
            f"lines that {summary.folder.path} has counted are gone; build it in another warehouse"
        )
    if total == saved_total:
        return
    is_latest = loaded_at == timestamp_ntz_literal(max_loaded_at)
    marker = ProgressMarker(
        "arrivals",
        [max_loaded_at.isoformat(), total, total - lines.filter(is_latest).count()],
    )
    if prior_count > saved_prior_count:
        log.warning(
            "%d lines were delivered under earlier arrival times; rebuilding the summary",
            prior_count - saved_prior_count,
        )
        summary.overwrite(_build_increment(lines, batch, is_latest), marker)
    else:
        recent_lines = lines.filter(~is_before_watermark)
        increment = _build_increment(recent_lines, batch, is_latest)
        summary.rewrite(
            recent_lines.select("user_id"),
            lambda stored: _merge_increment(
                _subtract_latest_metrics(stored), increment
            ),
            marker,
        )


def monthly_sales_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 3, 1), date(2024, 3, 16)),
) -> DataFrame:
    """Incrementally update the monthly summary per seller and platform with newly arrived order lines.

    Lines are merged in one batch per cutoff date, plus a final batch for the remainder. A rerun picks up all lines
    delivered since the previous run, regardless of their `loaded_at`.
    """
    warehouse = Warehouse(spark, output)
    ledger = read_table(spark, source, "order_ledger")
    batch = sum(
        (
            (col("loaded_at") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    for until in (*sorted(cutoffs), None):
        merge_new_arrivals(warehouse, ledger, batch, until)
    return warehouse.read("monthly_summary").drop(*_LATEST_METRIC_COLUMNS.values())


def compute_daily_performance(lines: DataFrame) -> DataFrame:
    """Aggregate buyers, payments, units and refunds per seller and day."""
    return (
        filter_dated_lines(lines)
        .groupBy("user_id", to_date("order_ts").alias("sale_date"))
        .agg(
            count_distinct(blank_to_null(col("customer_name"))).alias("total_buyer"),
            count_distinct(blank_to_null(col("order_no"))).alias("total_payments"),
            sum_or_zero("sale_price").alias("price"),
            sum_or_zero("quantity").alias("total_payment_product"),
            count_if(is_return()).alias("number_refunds"),
            sum_or_zero("sale_price", is_return()).alias("refund_amount"),
            sum_or_zero("quantity", is_return()).alias("total_refund"),
        )
    )


def smartstore_daily_performance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the Smart Store performance table: one row per seller and day."""
    lines = read_table(spark, source, "order_ledger").filter(
        col("platform") == SMART_STORE
    )
    return Warehouse(spark, output).publish(
        "smartstore_daily_performance", compute_daily_performance(lines)
    )


def buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per platform and month, identifying buyers by seller and customer name."""
    sketch = hll_sketch_agg(xxhash64("user_id", "customer_name"), _SKETCH_LG_CONFIG_K)
    return (
        filter_dated_lines(lines)
        .filter(has_text("customer_name") & col("platform").isin(*PLATFORMS))
        .groupBy("platform", truncate_to_month("order_ts").alias("month"))
        .agg(count("*").alias("row_count"), sketch.alias("buyers"))
        .select(
            "platform",
            format_month("month").alias("sales_month"),
            "row_count",
            "buyers",
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per platform and month, with 'ALL' rollups for both dimensions.

    Rollups merge the sketches, so a repeat buyer is counted once.
    """
    estimate = hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate")
    return (
        sketches.cube("platform", "sales_month")
        .agg(F.sum("row_count").alias("row_count"), estimate)
        .fillna(ALL)
    )


def approx_buyer_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write compact buyer sketches and use them to estimate distinct buyers per platform and month, with rollups."""
    sketches = buyer_sketches(read_table(spark, source, "order_ledger"))
    return estimate_distinct_buyers(
        Warehouse(spark, output).publish("buyer_sketches", sketches)
    )
