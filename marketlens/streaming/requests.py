"""Streaming jobs over sellers' web requests, which may arrive late, duplicated or out of order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from marketlens.extract.posts import SALES_FORM, validate_posts, deduplicate_posts
from marketlens.reports.sellers import ACCOUNT_KEY
from marketlens.schemas import data_columns
from marketlens.sources.scratch import Scratch
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.runner import run_streaming_job
from marketlens.streaming.sinks import LiveTable, build_foreach_batch_writer, last_sent

BURST_SESSION_GAP = "300 seconds"

LIVE_ACCOUNTS = LiveTable("live_account_state", partial(last_sent, keys=ACCOUNT_KEY))
LIVE_POSTS = LiveTable("live_posted_sales")
QUARANTINED_POSTS = LiveTable("live_posted_sales_quarantine")


def _deduplicate_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    has_account_key = col("user_id").isNotNull() & col("platform").isNotNull()
    return (
        requests.filter(col("request_type").isin(*request_types) & has_account_key)
        .drop("body")
        .dropDuplicates(["request_id"])
    )


def account_state_writer(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Write each account's state to `LIVE_ACCOUNTS`, based on its latest save or removal by request time."""
    is_save = col("request_type") == "save_account"
    account_change = struct(
        col("requested_at").alias("changed_at"),
        col("request_id").alias("last_request_id"),
        is_save.alias("connected"),
        *(when(is_save, col(name)).alias(name) for name in ("login_id", "mall_id")),
    )
    state_df = (
        _deduplicate_requests(requests, "save_account", "remove_account")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max(account_change).alias("last"), count("*").alias("request_count"))
        .select(
            *ACCOUNT_KEY,
            "last.connected",
            "last.login_id",
            "last.mall_id",
            "last.last_request_id",
            "last.changed_at",
            "request_count",
        )
    )
    return LIVE_ACCOUNTS.writer(warehouse, state_df)


def stream_account_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return each seller's current account settings from their save and removal requests."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse, ["seller_requests"], partial(account_state_writer, warehouse)
    )
    return LIVE_ACCOUNTS.read(warehouse)


def _merge_burst_groups(bursts: DataFrame, group_key: Column) -> DataFrame:
    merged_df = (
        bursts.withColumn("together", group_key)
        .groupBy(*ACCOUNT_KEY, "together")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("request_count").alias("request_count"),
            F.min("first_request_id").alias("first_request_id"),
            F.max("batch_id").alias("batch_id"),
        )
    )
    return merged_df.drop("together")


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each account's bursts that overlap or are at most `BURST_SESSION_GAP` apart.

    Bursts that start in the same gap-length tumbling window always merge, so they are pre-aggregated. The window
    function then sees at most one row per tumbling window, even for a client that retries continuously.
    """
    preaggregated_df = _merge_burst_groups(
        bursts, window("burst_start", BURST_SESSION_GAP)
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("burst_start") > previous_end + expr(
        f"INTERVAL {BURST_SESSION_GAP}"
    )
    return _merge_burst_groups(
        preaggregated_df.withColumn("opens", is_new_burst),
        count_if("opens").over(account_window),
    )


LIVE_BURSTS = LiveTable("live_refresh_bursts", join_bursts)


def refresh_bursts_writer(
    warehouse: Warehouse, requests: DataFrame
) -> DataStreamWriter:
    """Update `LIVE_BURSTS` after every batch, including bursts that are still open.

    A session window would have to drop late requests or emit its full state on every batch. Instead, each new request
    becomes a single-request burst that is merged with the stored ones, so a late request can still bridge two bursts.
    """
    new_bursts_df = _deduplicate_requests(requests, "refresh").select(
        *ACCOUNT_KEY,
        col("requested_at").alias("burst_start"),
        col("requested_at").alias("burst_end"),
        lit(1).cast("bigint").alias("request_count"),
        col("request_id").alias("first_request_id"),
    )
    return LIVE_BURSTS.writer(warehouse, new_bursts_df)


def stream_refresh_bursts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sessionize repeated refresh requests into bursts, so that one collection run can serve each burst."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse, ["seller_requests"], partial(refresh_bursts_writer, warehouse)
    )
    return LIVE_BURSTS.read(warehouse)


def posted_sales_writer(
    warehouse: Warehouse, sellers: DataFrame, requests: DataFrame
) -> DataStreamWriter:
    """Append valid posted order lines to `LIVE_POSTS` once, and invalid ones with errors to `QUARANTINED_POSTS`."""

    def route_posts(validated_df: DataFrame) -> dict[LiveTable, DataFrame]:
        return {
            LIVE_POSTS: validated_df.filter("accepted").select(
                "request_id", *data_columns("ably_sales")
            ),
            QUARANTINED_POSTS: validated_df.filter("NOT accepted").select(
                "request_id", "user_id", "body", "errors"
            ),
        }

    posts_df = deduplicate_posts(requests, SALES_FORM)
    empty_df = validate_posts(
        warehouse.spark.range(0).select().to(posts_df.schema), sellers, SALES_FORM
    )
    tables = {
        live_table: live_table.open(warehouse, df.schema)
        for live_table, df in route_posts(empty_df).items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            for live_table, df in route_posts(
                scratch.keep(validate_posts(batch_df, sellers, SALES_FORM))
            ).items():
                live_table.add(tables[live_table], df, batch_id)

    return build_foreach_batch_writer(
        posts_df, LIVE_POSTS.checkpoint(warehouse), process_batch
    )


def stream_posted_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate posted order lines as they arrive, and return the table of accepted lines."""
    warehouse = Warehouse(spark, output, source)
    run_streaming_job(
        warehouse,
        ["seller_requests"],
        partial(posted_sales_writer, warehouse, warehouse.stored("sellers").read()),
    )
    return LIVE_POSTS.read(warehouse)
