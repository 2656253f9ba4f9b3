"""Export each seller's full dashboard as JSON for a web server to serve.

A payload is stored as one small document per entry, so lists are never collected or truncated, even for large sellers.
The files are gzipped because every document repeats its field names and an order line appears in up to six lists.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, struct, when
from pyspark.sql.types import StructType

from marketlens.operators.joins import skew_join
from marketlens.operators.unions import union_all
from marketlens.plans.dashboard import EXPORTED_PERIODS
from marketlens.reports import dashboard
from marketlens.reports.figures import explode_periods
from marketlens.settings import DEFAULT_AS_OF, LEDGER_TABLE, PLATFORMS
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Table, Warehouse

# `order_ts` is stored as a string because Spark's JSON writer would round a timestamp to milliseconds.
_ENTRY_SCHEMA = """
    user_id bigint, period string, panel string, platform string, label string, figure bigint,
    line struct<
        order_no string, status string, order_ts string, customer_name string, product_name string,
        quantity bigint, sale_price bigint, profit bigint>"""

# Estimates for sizing the export's buckets. They use uncompressed bytes, since that is what a lookup has to parse.
_BYTES_PER_SELLER = 10_000
_BYTES_PER_LINE = 1000


def seller_payloads(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "seller_payloads", StructType.fromDDL(_ENTRY_SCHEMA), format="json", gzip=True
    )


def _flatten_entries(entries: DataFrame) -> DataFrame:
    flattened = entries.select("*", "line.*").drop("line")
    return flattened.withColumn("order_ts", col("order_ts").cast("timestamp_ntz"))


def read_seller_payload(warehouse: Warehouse, user_id: int, period: str) -> DataFrame:
    """Read a seller's exported payload for one period, sorted by panel and then by order time, newest first."""
    entries = _flatten_entries(
        seller_payloads(warehouse).lookup(user_id).filter(col("period") == period)
    )
    return entries.orderBy("panel", desc("order_ts"), "platform", "label")


def build_order_entries(
    lines: DataFrame, as_of: datetime, scratch: Scratch
) -> DataFrame:
    """Build the order lists per seller and period: `all_orders`, ranked by recency, and `platform_orders`."""
    ranked = dashboard.rank_order_details(lines, scratch, ["user_id"])
    panel_names = when(
        col("platform").isin(*PLATFORMS), lit(["all_orders", "platform_orders"])
    )
    panel = explode(panel_names.otherwise(lit(["all_orders"])))
    exploded = explode_periods(ranked, EXPORTED_PERIODS, as_of).withColumn(
        "panel", panel
    )
    return exploded.withColumn("order_ts", col("order_ts").cast("string")).select(
        "user_id",
        "period",
        "panel",
        "platform",
        when(col("panel") == "all_orders", col("recency_rank")).alias("figure"),
        struct(
            *(name for name in dashboard.DETAIL_COLUMNS if name != "platform")
        ).alias("line"),
    )


def dashboard_payload_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Export every seller's metrics, trend, breakdowns and order lists as JSON, overwriting the previous export.

    Returns the entries read back from the export. Order lines from unknown sellers are excluded.
    """
    export_table = seller_payloads(Warehouse(spark, output))
    sellers = read_table(spark, source, "sellers").select("user_id")
    year_lines = dashboard.read_period(spark, source, "year", as_of, lines).drop(
        "loaded_at"
    )
    with Scratch(spark) as scratch:
        year_lines = scratch.keep(
            skew_join(year_lines, sellers, ["user_id"], "left_semi")
        )
        panels = dashboard.build_aggregate_panels(
            year_lines, EXPORTED_PERIODS, as_of, scratch, sellers
        )
        entries = [
            dashboard.flatten_panels(panels, EXPORTED_PERIODS, ["user_id"]),
            build_order_entries(year_lines, as_of, scratch),
        ]
        estimated_bytes = (
            sellers.count() * _BYTES_PER_SELLER + year_lines.count() * _BYTES_PER_LINE
        )
        export_table.overwrite(union_all(entries), expected_bytes=estimated_bytes)
    return _flatten_entries(export_table.read())
