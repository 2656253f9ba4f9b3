"""Jobs that publish the dashboard datasets and the per-seller exports served by a web server."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit
from pyspark.sql.types import StructType

from marketlens.concurrency import run_concurrently
from marketlens.functions.times import PERIODS
from marketlens.operators.sizes import estimate_input_bytes
from marketlens.reports import dashboard
from marketlens.reports.figures import (
    explode_periods,
    add_line_metrics,
    build_platform_metrics_array,
    totals,
    filter_trailing_period,
)
from marketlens.settings import ABLY, DEFAULT_AS_OF, HOMEPAGE, LEDGER_TABLE, SMART_STORE
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Table, Warehouse

EXPORTED_PERIODS = ("week", "month", "year")
_EXPORTED_BYTES_PER_SELLER = 1200

# Partition directory names are plain ASCII so that they work on any file system and in any locale.
_PLATFORM_TABS = {ABLY: "ably", HOMEPAGE: "homepage", SMART_STORE: "smart_store"}

_SELLER_DOCUMENT_SCHEMA = """
    user_id bigint, period string, as_of string,
    platforms array<struct<platform string, sales bigint, order_count bigint, return_count bigint>>"""


def _with_tab_partition(tabs_df: DataFrame) -> DataFrame:
    return tabs_df.withColumn("tab", col("platform")).replace(
        _PLATFORM_TABS, subset="tab"
    )


def publish_dashboard(
    warehouse: Warehouse, lines: DataFrame, periods: Sequence[str], as_of: datetime
) -> dict[str, DataFrame]:
    """Write every panel and order list for the periods as a `dashboard_*` output, and return the published panels.

    `lines` is scanned once: the trailing year covers every period, so it is materialized and reused for all outputs.
    """
    if not periods or not set(periods) <= set(PERIODS):
        raise ValueError(f"choose one or more periods from {', '.join(PERIODS)}")

    def publish_panels() -> dict[str, DataFrame]:
        panels = dashboard.build_aggregate_panels(year_df, periods, as_of, scratch)
        published = warehouse.publish_all(
            {f"dashboard_{name}": df for name, df in panels.items()}
        )
        return dict(zip(panels, published.values()))

    def publish_details() -> None:
        # A shorter period's list is a prefix of a longer period's, so rank only once, over the longest period.
        ranked_df = dashboard.rank_order_details(
            filter_trailing_period(year_df, max(periods, key=PERIODS.index), as_of),
            scratch,
        )
        details_df = explode_periods(ranked_df, periods, as_of).sortWithinPartitions(
            "period", "recency_rank"
        )
        warehouse.publish("dashboard_order_details", details_df, ["period"])

    def publish_tabs() -> None:
        tabs_df = dashboard.build_order_tabs(
            explode_periods(year_df, periods, as_of), ["period"]
        )
        warehouse.publish(
            "dashboard_platform_orders", _with_tab_partition(tabs_df), ["period", "tab"]
        )

    with Scratch(warehouse.spark) as scratch:
        year_df = scratch.keep(
            filter_trailing_period(lines, "year", as_of).select(
                *dashboard.DETAIL_COLUMNS, "cancel_return"
            )
        )
        return run_concurrently(
            warehouse.spark, [publish_panels, publish_details, publish_tabs]
        )[0]


def dashboard_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: str | Sequence[str] = PERIODS,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Write the KPIs, trend, platform and product mix, and order lists for each period. Returns the KPIs.

    `lines` is the input table name: the ledger or 'unified_orders'. An unknown period raises before any processing.
    """
    periods = [periods] if isinstance(periods, str) else periods
    return publish_dashboard(
        Warehouse(spark, output), read_table(spark, source, lines), periods, as_of
    )["key_figures"]


def order_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: str = "year",
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Write and return every order line in the trailing period, newest first."""
    details_df = dashboard.read_period(spark, source, period, as_of, lines).select(
        *dashboard.DETAIL_COLUMNS
    )
    with Scratch(spark) as scratch:
        return Warehouse(spark, output).publish(
            "order_details",
            dashboard.rank_order_details(scratch.keep(details_df), scratch),
        )


def platform_order_tabs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: str = "month",
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Write and return the order tables for the trailing period, with one partition per platform."""
    tabs_df = dashboard.build_order_tabs(
        dashboard.read_period(spark, source, period, as_of, lines)
    )
    return (
        Warehouse(spark, output)
        .publish("platform_order_tabs", _with_tab_partition(tabs_df), ["tab"])
        .drop("tab")
    )


def read_order_tab(warehouse: Warehouse, platform: str) -> DataFrame:
    """Read one platform's published order table. Partition pruning skips the other platforms' files."""
    return (
        warehouse.read("platform_order_tabs")
        .filter(col("tab") == _PLATFORM_TABS[platform])
        .drop("tab")
    )


def build_seller_documents(
    lines: DataFrame, sellers: DataFrame, periods: Sequence[str], as_of: datetime
) -> DataFrame:
    """Build one document per seller and period with per-platform and overall metrics, zero if there are no sales."""
    metrics_df = totals(
        add_line_metrics(explode_periods(lines, periods, as_of)),
        "user_id",
        "period",
        "platform",
    )
    seller_periods = sellers.select(
        "user_id", explode(lit(list(periods))).alias("period")
    )
    return (
        seller_periods.join(metrics_df, seller_periods.columns, "left")
        .groupBy(*seller_periods.columns)
        .agg(build_platform_metrics_array().alias("platforms"))
        .withColumn("as_of", lit(as_of.isoformat()))
    )


def seller_dashboards(warehouse: Warehouse) -> Table:
    """Return the JSON Lines table of exported dashboards. Use `lookup(user_id)` to read a single seller."""
    return warehouse.table(
        "seller_dashboards", StructType.fromDDL(_SELLER_DOCUMENT_SCHEMA), format="json"
    )


def seller_dashboard_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Overwrite the JSON export of every seller's weekly, monthly and yearly metrics, and read it back."""
    sellers = read_table(spark, source, "sellers")
    documents = build_seller_documents(
        read_table(spark, source, lines), sellers, EXPORTED_PERIODS, as_of
    )
    export_table = seller_dashboards(Warehouse(spark, output))
    export_table.overwrite(
        documents, expected_bytes=sellers.count() * _EXPORTED_BYTES_PER_SELLER
    )
    return export_table.read().select("user_id", "period", inline("platforms"))


def order_line_numbers(warehouse: Warehouse) -> Table:
    """Return the JSON Lines table of exported order-line numbers. Use `lookup(user_id)` to read a single seller."""
    schema = StructType.fromDDL("user_id bigint, product_order_number string")
    return warehouse.table("order_line_numbers", schema, format="json")


def order_line_numbers_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each seller's distinct Ably order-line numbers as JSON, and read them back."""
    export_table = order_line_numbers(Warehouse(spark, output))
    line_numbers = (
        read_table(spark, source, "ably_sales")
        .select(*export_table.schema.names)
        .distinct()
    )
    export_table.overwrite(
        line_numbers, expected_bytes=estimate_input_bytes(line_numbers)
    )
    return export_table.read()
