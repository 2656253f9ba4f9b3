"""Streaming ingestion and monitoring of fetched pages and API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json, unhex, when, window
from pyspark.sql.streaming import DataStreamWriter

from marketlens.extract import ably, cafe24
from marketlens.functions.numbers import sum_or_zero
from marketlens.operators.unions import union_labelled
from marketlens.operators.versions import latest
from marketlens.reports.malls import ORDER_KEY
from marketlens.schemas import data_columns
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.runner import run_streaming_job
from marketlens.streaming.sinks import QuarantiningSink, LiveTable, last_sent

LIVE_ORDERS = LiveTable(
    "live_cafe24_orders", partial(latest, keys=ORDER_KEY, order=cafe24.POSITION)
)
LIVE_FETCHES = LiveTable(
    "live_fetch_counts",
    partial(last_sent, keys=["platform", "window_start", "failed_seller"]),
)


def ably_sales_writer(intake: QuarantiningSink, pages: DataFrame) -> DataStreamWriter:
    """Append each seller's deduplicated order lines, and quarantine every malformed page and row.

    The deduplication state stores a 32-byte digest per line rather than its full text.
    """
    is_invalid = col("reason").isNotNull()
    checked_df = ably.check_pages(pages, ["sales"]).filter(
        is_invalid | col("row_no").isNotNull()
    )
    dedup_key = struct(
        "user_id",
        "cells",
        when(is_invalid, struct(*ably.POSITION_COLUMNS)).alias("fault_at"),
    )
    deduped_df = checked_df.withColumn(
        "digest", unhex(sha2(to_json(dedup_key), 256))
    ).dropDuplicates(["digest"])
    diagnostic_cols = [
        *ably.POSITION_COLUMNS,
        "reason",
        when(is_invalid, col("cells")).alias("cells"),
    ]
    lines_df = deduped_df.select(
        "user_id",
        *ably.TABLE_LAYOUTS["sales"].columns(),
        *diagnostic_cols,
        (~is_invalid).alias("accepted")
    )
    return intake.writer(lines_df)


def stream_ably_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse incoming Ably sales pages into order lines, and return the deduplicated table."""
    warehouse = Warehouse(spark, output, source)
    sink = QuarantiningSink(warehouse, "live_ably_sales")
    run_streaming_job(warehouse, ["ably_pages"], partial(ably_sales_writer, sink))
    return sink.accepted().select(*data_columns("ably_sales"))


def cafe24_orders_writer(
    warehouse: Warehouse, responses: DataFrame
) -> DataStreamWriter:
    """Upsert orders into `LIVE_ORDERS`, keeping the latest response regardless of arrival order."""
    return LIVE_ORDERS.writer(
        warehouse, cafe24.orders(cafe24.check_responses(responses, ["orders"]))
    )


def stream_cafe24_order_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert Cafe24 orders as responses arrive, and return each order's latest state with its source response."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse, ["cafe24_responses"], partial(cafe24_orders_writer, warehouse)
    )
    return LIVE_ORDERS.read(warehouse).drop("record_no")


def fetch_health_writer(
    warehouse: Warehouse, pages: DataFrame, responses: DataFrame
) -> DataStreamWriter:
    """Write fetch counts per platform and five-minute window to `LIVE_FETCHES`.

    Successes share one counter and failures are counted per seller, which is enough state for an exact distinct
    count of affected sellers.
    """
    failure_checks = {
        "ably": (pages, ably.extract_data_table(col("html")).isNull()),
        "cafe24": (
            responses,
            cafe24.extract_payload_json(col("body"), col("entity")).isNull(),
        ),
    }
    fetches_by_platform = {
        platform: raw_df.select(
            "fetched_at", when(is_failure, col("user_id")).alias("failed_seller")
        )
        for platform, (raw_df, is_failure) in failure_checks.items()
    }
    counts_df = (
        union_labelled(fetches_by_platform, "platform")
        .groupBy("platform", window("fetched_at", "5 minutes"), "failed_seller")
        .agg(count("*").alias("fetches"))
        .select(
            "platform",
            col("window.start").alias("window_start"),
            "failed_seller",
            "fetches",
        )
    )
    return LIVE_FETCHES.writer(warehouse, counts_df)


def fetch_health(warehouse: Warehouse) -> DataFrame:
    """Return the current fetch health metrics. Safe to call while the streaming job is running."""
    failure_count = sum_or_zero("fetches", col("failed_seller").isNotNull())
    return (
        LIVE_FETCHES.read(warehouse)
        .groupBy("platform", "window_start")
        .agg(
            F.sum("fetches").alias("fetch_count"),
            failure_count.alias("failure_count"),
            (failure_count / F.sum("fetches")).alias("failure_rate"),
            count("failed_seller").alias("failed_sellers"),
        )
    )


def stream_fetch_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Monitor fetches, failures and affected sellers per platform in five-minute windows."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse,
        ["ably_pages", "cafe24_responses"],
        partial(fetch_health_writer, warehouse),
    )
    return fetch_health(warehouse)
