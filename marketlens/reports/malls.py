"""Cafe24 mall reports on profit, categories, product options, coupons and sales channels."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    lower,
    posexplode_outer,
    transform,
    trim,
    when,
)

from marketlens.extract import cafe24
from marketlens.functions.numbers import null_to_zero, sum_or_zero
from marketlens.operators.graphs import find_ancestors
from marketlens.operators.joins import skew_join, with_exists_flag
from marketlens.operators.unions import union_all
from marketlens.operators.versions import latest
from marketlens.settings import MALL_KEY
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import read_landing, read_table

ORDER_KEY = (*MALL_KEY, "order_id")
CATEGORY_KEY = (*MALL_KEY, "category_no")
CATEGORY_LEVELS = ("large_category", "mid_category", "small_category")
CHANNEL_DIMENSIONS = ("order_place_name", "payment_method_name", "order_from_mobile")
SIZES = ("xs", "s", "m", "l", "xl", "free")


def get_latest_records(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate by mall and `key`, returning the keys and `columns` of the latest stored row."""
    return latest(df.select("row_id", *MALL_KEY, key, *columns), [*MALL_KEY, key]).drop(
        "row_id"
    )


def get_uncancelled_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record of each order, excluding orders whose latest record is cancelled."""
    return get_latest_records(orders, "order_id", "canceled", *columns).filter(
        ~col("canceled").eqNullSafe("T")
    )


def compute_order_profits(
    checked_responses: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the cost and profit of each fetched order. Both are null if the cost of any item is unknown."""
    records = cafe24.get_valid_records(checked_responses, "orders").select(
        *MALL_KEY,
        "orders.order_id",
        *cafe24.POSITION,
        cafe24.convert_column("orders", "payment_amount").alias("payment_amount"),
        transform(
            "orders.items", lambda item: item.dropFields("product_no", "options")
        ).alias("items"),
    )
    items = (
        materialize(latest(records, ORDER_KEY, cafe24.POSITION))
        .select(
            *ORDER_KEY,
            "payment_amount",
            posexplode_outer("items").alias("place", "item"),
        )
        .select(*ORDER_KEY, "payment_amount", "place", "item.*")
    )
    item_cost = col("quantity") * col("supply_price")
    missing_cost_count = count("place") - count(item_cost)
    return (
        skew_join(
            items,
            get_latest_records(products, "product_code", "supply_price"),
            [*MALL_KEY, "product_code"],
            "left",
        )
        .groupBy(*ORDER_KEY, "payment_amount")
        .agg(
            count("place").alias("item_count"),
            sum_or_zero("quantity").alias("units"),
            missing_cost_count.alias("uncosted_items"),
            when(missing_cost_count == 0, F.sum(item_cost)).alias("total_cost"),
        )
        .withColumn("profit", col("payment_amount") - col("total_cost"))
    )


def order_profit_all_items(spark: SparkSession, source: str) -> DataFrame:
    """Compute Cafe24 order profit over all items, using raw responses because stored orders keep only the first item."""
    checked_responses = cafe24.check_responses(
        read_landing(spark, source, "cafe24_responses"), ["orders"]
    )
    return compute_order_profits(
        checked_responses, read_table(spark, source, "cafe24_products")
    )


def rollup_category_totals(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up order row counts and revenue per mall, from level 3 (small category) to level 0 (mall total).

    Orders are pre-aggregated by product and then by category, so both joins have unique join keys. Orders with an
    unknown product or category are grouped under null categories.
    """
    product_key = [*MALL_KEY, "product_no"]
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("order_rows", "sales")]
    grouping_sets = [
        [*MALL_KEY, *CATEGORY_LEVELS[:depth]]
        for depth in range(len(CATEGORY_LEVELS) + 1)
    ]
    return (
        orders.groupBy(*product_key)
        .agg(count("*").alias("order_rows"), F.sum("payment_amount").alias("sales"))
        .join(
            get_latest_records(products, "product_no", "category_no"),
            product_key,
            "left",
        )
        .groupBy(*CATEGORY_KEY)
        .agg(*sum_exprs)
        .join(
            get_latest_records(categories, "category_no", *CATEGORY_LEVELS),
            list(CATEGORY_KEY),
            "left",
        )
        .groupingSets(grouping_sets, *MALL_KEY, *CATEGORY_LEVELS)
        .agg(
            (len(CATEGORY_LEVELS) - bit_count(grouping_id())).alias("level_no"),
            *sum_exprs,
        )
        .select(*MALL_KEY, "level_no", *CATEGORY_LEVELS, "order_rows", "sales")
    )


def category_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return Cafe24 revenue by large, mid and small category, with subtotals for each mall."""
    table_names = ("cafe24_orders", "cafe24_products", "cafe24_categories")
    return rollup_category_totals(
        *(read_table(spark, source, name) for name in table_names)
    )


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build a closure table from the parent pointers, pairing each category with itself and all its ancestors."""
    nodes = materialize(
        get_latest_records(categories, "category_no", "parent_category_no").toDF(
            *MALL_KEY, "node", "ancestor"
        )
    )
    self_paths = nodes.select(
        *MALL_KEY, "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    paths = find_ancestors(
        skew_join(nodes, self_paths, [*MALL_KEY, "ancestor"], "left_semi"), MALL_KEY
    )
    is_cycle = col("node") == col("ancestor")
    closure = self_paths.unionByName(paths.filter(~is_cycle))
    flagged = with_exists_flag(
        closure, paths.filter(is_cycle), [*MALL_KEY, "node"], "in_loop"
    )
    return flagged.withColumnsRenamed(
        {"node": "category_no", "ancestor": "ancestor_no"}
    )


def category_ancestry(spark: SparkSession, source: str) -> DataFrame:
    """List all ancestors of every Cafe24 category, at any depth, and flag cycles."""
    return build_category_closure(read_table(spark, source, "cafe24_categories"))


def pivot_units_by_size(orders: DataFrame) -> DataFrame:
    """Sum units per product and colour, pivoted by size. Option values are trimmed and lowercased first."""
    colour, size = (lower(trim(name)) for name in ("option_color", "option_size"))
    size_bucket = when(size.isin(*SIZES), size).otherwise("other")
    return (
        get_uncancelled_orders(
            orders, "product_no", "quantity", "option_color", "option_size"
        )
        .filter(col("product_no").isNotNull() & col("quantity").isNotNull())
        .withColumn("size", size_bucket)
        .groupBy(*MALL_KEY, "product_no", colour.alias("colour"))
        .agg(
            *(
                sum_or_zero("quantity", col("size") == name).alias(f"size_{name}")
                for name in (*SIZES, "other")
            )
        )
    )


def option_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return units ordered by colour and size for each Cafe24 product, excluding cancelled orders."""
    return pivot_units_by_size(read_table(spark, source, "cafe24_orders"))


def summarize_coupon_usage(coupons: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize active and issued coupons, and discounted and undiscounted orders, per mall with a coupon or order."""
    latest_coupons = get_latest_records(coupons, "coupon_no", "deleted", "issued_count")
    latest_coupons = latest_coupons.withColumn("live", ~col("deleted").eqNullSafe("T"))
    latest_orders = get_latest_records(
        orders, "order_id", "benefit_price", "payment_amount"
    )
    latest_orders = latest_orders.withColumn("used", null_to_zero("benefit_price") > 0)
    used_coupon = col("used")
    return (
        union_all([latest_coupons, latest_orders])
        .groupBy(*MALL_KEY)
        .agg(
            count_if("live").alias("live_coupons"),
            sum_or_zero("issued_count").alias("issued"),
            count_if(used_coupon).alias("coupon_orders"),
            sum_or_zero("benefit_price", used_coupon).alias("discount_total"),
            count_if(~used_coupon).alias("plain_orders"),
            avg(when(used_coupon, col("payment_amount"))).alias("mean_with_coupon"),
            avg(when(~used_coupon, col("payment_amount"))).alias("mean_without_coupon"),
        )
    )


def coupon_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report coupons issued and used, total discount, and average order value with and without a coupon, per mall."""
    return summarize_coupon_usage(
        read_table(spark, source, "cafe24_coupons"),
        read_table(spark, source, "cafe24_orders"),
    )


def cube_channel_totals(orders: DataFrame) -> DataFrame:
    """Cube each seller's totals over the channel dimensions. `rolled_up` is a bitmask (4, 2, 1) of the omitted ones.

    Orders are pre-aggregated at the finest grain, so the eight grouping sets expand the aggregates, not the raw rows.
    """
    measures = {
        "order_rows": count("*"),
        "sales": sum_or_zero("payment_amount"),
        "canceled_rows": count_if(col("canceled") == "T"),
        "first_order_rows": count_if(col("first_order") == "T"),
    }
    base_totals = orders.groupBy("user_id", *CHANNEL_DIMENSIONS).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    grouping_sets = [
        ["user_id", *subset]
        for size in range(4)
        for subset in combinations(CHANNEL_DIMENSIONS, size)
    ]
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("user_id", "rolled_up", *CHANNEL_DIMENSIONS, *measures)


def channel_payment_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return Cafe24 orders, revenue and cancellations for every combination of channel, payment method and device."""
    return cube_channel_totals(read_table(spark, source, "cafe24_orders"))
