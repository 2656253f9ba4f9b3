"""Ably listing reports: stock cover, discount lift and comparisons with the Cafe24 catalogue."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    posexplode,
    split,
    to_date,
    try_divide,
    unix_date,
    when,
)

from marketlens.functions.numbers import null_to_zero, parse_stock, sum_or_zero
from marketlens.functions.text import (
    character_ngrams,
    fold,
    has_text,
    letters_and_digits,
    without_tags,
)
from marketlens.functions.times import parse_date, timestamp_ntz_literal
from marketlens.operators.columns import with_columns_no_pushdown
from marketlens.operators.joins import grid_join, skew_join
from marketlens.operators.similarity import jaccard_join
from marketlens.operators.unions import union_all, union_labelled
from marketlens.operators.versions import latest
from marketlens.reports.products import PRODUCT
from marketlens.settings import DEFAULT_LOADED_ON
from marketlens.sources.scratch import Scratch, materialize
from marketlens.sources.tables import read_table

LISTING_KEY = ("user_id", "product_number")


def get_latest_listings(products: DataFrame, *columns: str) -> DataFrame:
    """Return the latest stored row of each listing, including `product_name`, which is the join key for sales."""
    return latest(
        products.select("row_id", *LISTING_KEY, "product_name", *columns), LISTING_KEY
    ).drop("row_id")


def filter_paid_between(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Keep lines paid between `start` (inclusive) and `end` (exclusive)."""
    return sales.filter(
        (col("payment_date") >= timestamp_ntz_literal(start))
        & (col("payment_date") < timestamp_ntz_literal(end))
    )


def compute_days_of_stock(
    products: DataFrame, sales: DataFrame, end: date, lookback_days: int = 90
) -> DataFrame:
    """Estimate each listing's days of stock from its sales rate over the `lookback_days` before `end`."""
    recent_sales = filter_paid_between(sales, end - timedelta(lookback_days), end)
    sales_counts = recent_sales.groupBy(*PRODUCT).agg(
        count_distinct("product_order_number").alias("lines_sold")
    )
    stock = parse_stock(col("stock"))
    return skew_join(
        get_latest_listings(products, "stock"),
        sales_counts,
        PRODUCT,
        "left",
        probe=products,
    ).select(
        *LISTING_KEY,
        "product_name",
        stock.alias("stock_units"),
        null_to_zero("lines_sold").alias("lines_sold"),
        try_divide(stock.cast("double") * lookback_days, "lines_sold").alias(
            "cover_days"
        ),
    )


def stock_cover(
    spark: SparkSession, source: str, loaded_on: date = DEFAULT_LOADED_ON
) -> DataFrame:
    """Estimate each Ably product's days of stock from its sales rate over the 90 days before the load date."""
    return compute_days_of_stock(
        read_table(spark, source, "ably_products"),
        read_table(spark, source, "ably_sales"),
        loaded_on,
    )


def compute_discount_effects(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute line counts and revenue for each listing's discount period and the equally long period just before it.

    Both periods are computed as differences of the product's running totals at three boundary dates. This allows an
    equi-join, whereas a range join would pair every listing that shares a name with all sales of that name.
    """
    date_parts = split("discount_period", " ~ ", 2)
    discount_periods = (
        get_latest_listings(products, "discount_period")
        .withColumns(
            {
                "period_start": parse_date(get(date_parts, 0)),
                "period_end": parse_date(get(date_parts, 1)),
            }
        )
        .filter(col("period_start") <= col("period_end"))
    )
    baseline_end = unix_date("period_start") - 1
    discount_end = unix_date("period_end")
    boundaries = discount_periods.select(
        "*",
        posexplode(
            array(
                baseline_end - (discount_end - baseline_end), baseline_end, discount_end
            )
        ).alias("mark", "day_no"),
    )
    paid_sales = sales.filter(col("payment_date").isNotNull()).withColumn(
        "day_no", unix_date(to_date("payment_date"))
    )
    cumulative_window = Window.partitionBy(*PRODUCT).orderBy("day_no")
    running_totals = (
        union_all([paid_sales, boundaries.select(*PRODUCT, "day_no")])
        .groupBy(*PRODUCT, "day_no")
        .agg(count("payment_date").alias("lines"), F.sum("total").alias("sales"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("lines", "sales")}
        )
    )

    def sum_between(column: str, start_index: int, end_index: int) -> Column:
        return sum_or_zero(column, col("mark") == end_index) - sum_or_zero(
            column, col("mark") == start_index
        )

    return (
        skew_join(
            boundaries,
            running_totals,
            [*PRODUCT, "day_no"],
            "left",
            spread_by=["product_number"],
        )
        .groupBy(*LISTING_KEY, "period_start", "period_end")
        .agg(
            sum_between("lines", 1, 2).alias("lines_during"),
            sum_between("sales", 1, 2).alias("sales_during"),
            sum_between("lines", 0, 1).alias("lines_before"),
            sum_between("sales", 0, 1).alias("sales_before"),
        )
    )


def discount_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each Ably product's sales during its discount period with the same number of days just before."""
    return compute_discount_effects(
        read_table(spark, source, "ably_products"),
        read_table(spark, source, "ably_sales"),
    )


def _union_catalogues(ably: DataFrame, cafe24: DataFrame, *columns: str) -> DataFrame:
    return union_labelled({"ably": ably, "cafe24": cafe24}, "platform").select(
        "platform", *PRODUCT, *columns
    )


def compute_price_gaps(ably: DataFrame, cafe24: DataFrame) -> DataFrame:
    """Compare each platform's lowest price per product name, ignoring case, spacing, symbols and promotional tags."""

    def min_price(platform: str) -> Column:
        return F.min(when(col("platform") == platform, col("price"))).alias(
            f"{platform}_price"
        )

    priced_listings = _union_catalogues(ably, cafe24, "price").filter(
        col("price").isNotNull()
    )
    return (
        with_columns_no_pushdown(
            priced_listings,
            match_name=letters_and_digits(without_tags(fold(col("product_name")))),
        )
        .filter(has_text("match_name"))
        .groupBy("user_id", "match_name")
        .agg(min_price("ably"), min_price("cafe24"))
        .withColumn("price_gap", col("ably_price") - col("cafe24_price"))
        .filter(col("price_gap").isNotNull())
    )


def cross_platform_prices(spark: SparkSession, source: str) -> DataFrame:
    """Match each seller's products on Ably and Cafe24 by name and report the price gap."""
    return compute_price_gaps(
        read_table(spark, source, "ably_products"),
        read_table(spark, source, "cafe24_products"),
    )


def match_similar_listings(
    ably: DataFrame, cafe24: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each seller's Ably and Cafe24 rows whose names have a bigram Jaccard similarity of at least `threshold`.

    Names are deduplicated before comparison and identified by their lowest row id. The matches are then joined back
    to every row with the same name.
    """
    normalized_name = letters_and_digits(fold(col("product_name")))
    name_key = ["platform", *PRODUCT]
    listings = materialize(
        _union_catalogues(ably, cafe24, "row_id").withColumn(
            "product_name", normalized_name
        )
    )
    distinct_names = materialize(
        listings.filter(has_text("product_name"))
        .groupBy(*name_key)
        .agg(F.min("row_id").alias("id"))
    )
    tokenized = distinct_names.withColumn(
        "tokens", character_ngrams(col("product_name"), 2)
    )
    join_sides = (
        tokenized.filter("platform = 'ably'"),
        tokenized.filter("platform = 'cafe24'"),
    )
    with Scratch(ably.sparkSession) as scratch:
        matches = materialize(
            jaccard_join(*join_sides, ["user_id"], threshold, scratch)
        )
    listings_with_name_id = skew_join(
        listings, distinct_names, name_key, spread_by=["row_id"]
    )
    for id_column, platform in (("left_id", "ably"), ("right_id", "cafe24")):
        platform_row_ids = (
            listings_with_name_id.filter(col("platform") == platform)
            .select("id", "row_id")
            .toDF(id_column, f"{platform}_row_id")
        )
        matches = grid_join(platform_row_ids, matches, [id_column])
    return matches.select("ably_row_id", "cafe24_row_id", "user_id", "similarity")


def similar_listings(
    spark: SparkSession, source: str, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Fuzzy-match each seller's Ably and Cafe24 listings by name to find those that are probably the same product."""
    ably = read_table(spark, source, "ably_products")
    cafe24 = read_table(spark, source, "cafe24_products")
    return match_similar_listings(ably, cafe24, threshold)
