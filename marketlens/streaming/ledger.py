"""Streaming sales metrics over the order ledger. Late-arriving lines update the aggregates they belong to."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from marketlens.reports.figures import (
    METRIC_COLUMNS,
    filter_dated_lines,
    sum_metrics,
    add_line_metrics,
    totals,
    filter_trailing_period,
)
from marketlens.settings import ALL, DEFAULT_AS_OF, PLATFORMS
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.runner import run_streaming_job
from marketlens.streaming.sinks import LiveTable, last_sent

LIVE_KPIS = LiveTable(
    "live_seller_kpis", partial(last_sent, keys=["user_id", "platform"])
)
LIVE_WEEKS = LiveTable(
    "live_trailing_week", partial(last_sent, keys=["platform", "window_start"])
)


def seller_kpis_writer(
    warehouse: Warehouse, lines: DataFrame, as_of: datetime
) -> DataStreamWriter:
    """Write each seller's KPIs since one year before `as_of` to `LIVE_KPIS`, per platform and overall.

    Lines are never retracted from the aggregates, so the period start is fixed: a different `as_of` requires a
    separate warehouse.
    """
    is_known_platform = col("platform").isin(*PLATFORMS)
    rollup_platforms = when(is_known_platform, array("platform", lit(ALL))).otherwise(
        lit([ALL])
    )
    metrics_df = add_line_metrics(
        filter_trailing_period(lines, "year", as_of)
    ).withColumn("platform", explode(rollup_platforms))
    folder = warehouse.output(LIVE_KPIS.name).folder
    if "_as_of" not in folder.names():
        folder.create_file("_as_of", as_of.isoformat().encode())
    if (stored_as_of := folder.read_text("_as_of")) != as_of.isoformat():
        raise ValueError(
            f"the figures at {folder.path} were begun as of {stored_as_of}"
        )
    return LIVE_KPIS.writer(warehouse, totals(metrics_df, "user_id", "platform"))


def stream_dashboard_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Update each seller's yearly revenue, orders and returns as order lines arrive, and return the KPIs."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse, ["order_ledger"], partial(seller_kpis_writer, warehouse, as_of=as_of)
    )
    return LIVE_KPIS.read(warehouse)


def trailing_week_writer(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Write each platform's metrics to `LIVE_WEEKS`, over seven-day windows that slide by one day."""
    is_late = col("loaded_at") > col("order_ts") + expr("INTERVAL 24 HOURS")
    weekly_metrics_df = (
        add_line_metrics(filter_dated_lines(lines))
        .groupBy("platform", window("order_ts", "7 days", "1 day"))
        .agg(*sum_metrics(), count_if(is_late).alias("late_rows"))
        .select(
            "platform",
            to_date("window.start").alias("window_start"),
            *METRIC_COLUMNS,
            "late_rows",
        )
    )
    return LIVE_WEEKS.writer(warehouse, weekly_metrics_df)


def stream_trailing_week(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return each platform's rolling seven-day revenue, orders, returns and late arrivals for every day."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse, ["order_ledger"], partial(trailing_week_writer, warehouse)
    )
    return LIVE_WEEKS.read(warehouse)
