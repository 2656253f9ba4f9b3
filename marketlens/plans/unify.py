"""Combine orders from all platforms into the unified table that the dashboard reads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketlens.functions.times import PERIODS
from marketlens.operators.joins import skew_join
from marketlens.operators.unions import union_all
from marketlens.operators.versions import latest
from marketlens.plans.batches import load_todays_fetches
from marketlens.plans.daily import DailyRun
from marketlens.plans.dashboard import publish_dashboard
from marketlens.reports.dashboard import flatten_panels
from marketlens.reports.figures import add_line_metrics, totals, filter_trailing_period
from marketlens.settings import (
    ABLY,
    CANCELLED_OR_RETURNED_PATTERN,
    DEFAULT_AS_OF,
    HOMEPAGE,
    MALL_KEY,
    SMART_STORE,
)
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import conform_to_schema, read_table
from marketlens.sources.warehouse import Warehouse

_PRODUCT_KEY = (*MALL_KEY, "product_no")
_INPUT_TABLES = ("ably_sales", "cafe24_orders", "cafe24_products")


def normalize_ably_sales(sales: DataFrame) -> DataFrame:
    """Map Ably sales to the unified schema. Ably reports one unit per line and no cost, so profit is null."""
    return sales.select(
        "user_id",
        lit(ABLY).alias("platform"),
        col("order_number").alias("order_no"),
        col("order_status").alias("status"),
        col("payment_date").alias("order_ts"),
        col("order_name").alias("customer_name"),
        "product_name",
        lit(1).alias("quantity"),
        col("total").alias("sale_price"),
        lit(None).alias("profit"),
        when(col("order_status").rlike(CANCELLED_OR_RETURNED_PATTERN), "T")
        .otherwise("F")
        .alias("cancel_return"),
    )


def normalize_cafe24_orders(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Map Cafe24 orders to the unified schema, looking up the name and cost of each order's first item.

    `catalogue` must have exactly one row per product.
    """
    status = (
        when(col("canceled") == "T", "canceled")
        .when(col("paid") == "T", "paid")
        .otherwise("unpaid")
    )
    return skew_join(
        orders, catalogue, _PRODUCT_KEY, "left", spread_by=["order_id", "order_date"]
    ).select(
        "user_id",
        lit(HOMEPAGE).alias("platform"),
        col("order_id").alias("order_no"),
        status.alias("status"),
        col("order_date").alias("order_ts"),
        col("billing_name").alias("customer_name"),
        "product_name",
        "quantity",
        col("payment_amount").alias("sale_price"),
        (col("payment_amount") - col("supply_price") * col("quantity")).alias("profit"),
        col("canceled").alias("cancel_return"),
    )


def build_product_catalogue(products: DataFrame) -> DataFrame:
    """Return each product's latest name and cost. Duplicates would fan out the order join and double-count revenue."""
    return latest(
        products.select(*_PRODUCT_KEY, "row_id", "product_name", "supply_price"),
        _PRODUCT_KEY,
    ).drop("row_id")


def union_platform_lines(*platform_lines: DataFrame) -> DataFrame:
    """Union order lines under the unified schema. Any platform that supplies those columns can be added."""
    return union_all(
        conform_to_schema(lines, "unified_orders") for lines in platform_lines
    )


def _read_smart_store_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read Smart Store lines from the ledger's external feed, as this pipeline does not collect them."""
    return read_table(spark, source, "order_ledger").filter(
        col("platform") == SMART_STORE
    )


def _publish_unified(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    lines = union_platform_lines(
        normalize_ably_sales(tables["ably_sales"]),
        normalize_cafe24_orders(
            tables["cafe24_orders"], build_product_catalogue(tables["cafe24_products"])
        ),
        _read_smart_store_lines(warehouse.spark, warehouse.source),
    )
    return warehouse.publish("unified_orders", lines)


def unify_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the stored Ably and Cafe24 orders and the ledger's Smart Store lines as one table, and return it."""
    warehouse = Warehouse(spark, output, source)
    return _publish_unified(
        warehouse, {name: warehouse.stored(name).read() for name in _INPUT_TABLES}
    )


def collected_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load today's fetch, unify the orders and publish the full dashboard. Returns every panel's entries.

    Any panel or export can then run independently, using the output as its source with `lines="unified_orders"`.
    """
    run = DailyRun(spark, source, output, as_of)
    run.load()
    run.raise_errors()
    lines = unify_orders(spark, source, run.warehouse.path)
    return flatten_panels(
        publish_dashboard(run.warehouse, lines, PERIODS, run.as_of), PERIODS
    )


def landing_to_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute trailing-year revenue, orders and returns per seller and platform from today's raw fetch in one run.

    Uses today's rows for sellers with a valid batch and stored rows for all others. Only the unified table is written.
    """
    warehouse = Warehouse(spark, output, source)
    with Scratch(spark) as scratch:
        fetches = load_todays_fetches(warehouse, scratch, _INPUT_TABLES)
        tables = {
            name: fetch.applied_to(rows, name)
            for fetch in fetches
            for name, rows in fetch.stored.items()
        }
        unified = _publish_unified(warehouse, tables)
    return totals(
        add_line_metrics(filter_trailing_period(unified, "year", as_of)),
        "user_id",
        "platform",
    )
