"""Preserve history that a plain refresh would overwrite: old order lines, order changes, and previous prices."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from marketlens.extract import cafe24
from marketlens.operators.joins import skew_join
from marketlens.operators.unions import union_all
from marketlens.operators.versions import compare_versions, latest
from marketlens.plans.batches import ABLY, CAFE24, todays_fetch
from marketlens.schemas import data_columns
from marketlens.settings import DEFAULT_AS_OF, MALL_KEY
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing
from marketlens.sources.warehouse import Warehouse

_ORDER_LINE_KEY = ("user_id", "product_order_number")
_ORDER_KEY = (*MALL_KEY, "order_id")
_PRODUCT_KEY = (*MALL_KEY, "product_code")
_TRACKED_COLUMNS = ("paid", "canceled", "payment_amount")


def upsert_order_lines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per order line with its merge `outcome`, preferring the incoming version.

    Both inputs must have a `row_id` column.
    """
    value_columns = [
        name for name in data_columns("ably_sales") if name not in _ORDER_LINE_KEY
    ]
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.dropFields("row_id") == new.dropFields("row_id"), "unchanged")
        .otherwise("updated")
    )
    return (
        compare_versions(
            stored, incoming, _ORDER_LINE_KEY, ["row_id", *value_columns], ["row_id"]
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "line", when(col("outcome").isin("inserted", "updated"), new).otherwise(old)
        )
        .select(*_ORDER_LINE_KEY, "line.*", "outcome")
    )


def ably_sales_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert today's Ably order lines into the stored table and return each line with its merge outcome.

    The site only shows one year of orders, so overwriting a seller's rows would lose older lines.
    """
    warehouse = Warehouse(spark, output, source)
    table = warehouse.stored("ably_sales")
    with Scratch(spark) as scratch:
        incoming = todays_fetch(warehouse, ABLY, scratch, ["ably_sales"]).rows(
            "ably_sales"
        )
        merged = warehouse.publish(
            "ably_sales_merge_outcomes", upsert_order_lines(table.read(), incoming)
        )
    table.overwrite(merged)
    return merged.select(*data_columns("ably_sales"), "outcome")


def detect_order_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return orders that were added or removed, or whose payment status, cancellation status or amount changed."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "new").when(new.isNull(), "gone").when(old != new, "changed")
    )
    diff_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    compared = compare_versions(
        stored, incoming, _ORDER_KEY, _TRACKED_COLUMNS, cafe24.POSITION
    )
    return compared.filter(change_type.isNotNull()).select(
        *_ORDER_KEY, change_type.alias("change_type"), *diff_cols
    )


def cafe24_order_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Diff today's Cafe24 orders against the stored ones for sellers with a valid batch. Run before the refresh."""
    warehouse = Warehouse(spark, output, source)
    with Scratch(spark) as scratch:
        fetch = todays_fetch(warehouse, CAFE24, scratch, ["cafe24_orders"])
        stored = warehouse.stored("cafe24_orders").read()
        stored = skew_join(
            stored, fetch.sound, ["user_id"], "left_semi", spread_by=["row_id"]
        )
        return warehouse.publish(
            "cafe24_order_changes",
            detect_order_changes(stored, fetch.rows("cafe24_orders")),
        )


def init_price_history(products: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Build each product's first price version from its latest listed price, valid from its creation date."""
    latest_prices = latest(
        products.select(*_PRODUCT_KEY, *order, "price", "created_date"),
        _PRODUCT_KEY,
        order,
    )
    return latest_prices.select(
        *_PRODUCT_KEY,
        lit(1).alias("version_no"),
        "price",
        col("created_date").alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )


def merge_price_history(
    history: DataFrame, incoming: DataFrame, effective_date: date
) -> DataFrame:
    """Merge incoming prices into the history as a type 2 slowly changing dimension (SCD).

    A price change closes the current version and opens the next one. New products are inserted as their first version.
    """
    fields = ("version_no", "price", "valid_from", "valid_to")
    is_current = col("valid_to").isNull()
    old, new = col("old"), col("new")
    closed_version = old.withField("valid_to", lit(effective_date))
    next_version = new.withField("version_no", old["version_no"] + 1).withField(
        "valid_from", lit(effective_date)
    )
    versions = (
        when(old.isNull(), array(new))
        .when(new.isNull() | old["price"].eqNullSafe(new["price"]), array(old))
        .otherwise(array(closed_version, next_version))
    )
    current = history.filter(is_current).select(
        *_PRODUCT_KEY, struct(*fields).alias("old")
    )
    merged = current.join(
        incoming.select(*_PRODUCT_KEY, struct(*fields).alias("new")),
        list(_PRODUCT_KEY),
        "full",
    )
    return union_all(
        [history.filter(~is_current), merged.select(*_PRODUCT_KEY, inline(versions))]
    )


def product_price_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge today's Cafe24 prices into the price history, seeding it from the stored products on the first run."""
    warehouse = Warehouse(spark, output, source)
    initial = init_price_history(
        warehouse.stored("cafe24_products").read(), ("row_id",)
    )
    history = warehouse.table("product_price_history", initial.schema)
    if history.version().number == 0:
        history.overwrite(initial)
    checked = cafe24.check_responses(
        read_landing(spark, source, "cafe24_responses"), ["products"]
    )
    incoming = init_price_history(cafe24.get_listed_products(checked), cafe24.POSITION)
    history.overwrite(merge_price_history(history.read(), incoming, as_of.date()))
    return history.read()
