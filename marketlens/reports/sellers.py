"""Reports on sellers and their accounts, including the lists shown on account pages."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from marketlens.functions.text import blank_to_null
from marketlens.operators.joins import skew_join, with_exists_flag
from marketlens.operators.unions import union_labelled
from marketlens.settings import ACCOUNT_PLATFORMS, DEFAULT_AS_OF, MALL_KEY
from marketlens.sources.tables import read_table

ACCOUNT_KEY = ("user_id", "platform")
ORDER_STATUS_COLUMNS = ("product_order_number", "product_name", "order_status")

# Product and order table names for each marketplace.
PRODUCT_TABLES = {"ably": "ably_products", "cafe24": "cafe24_products"}
ORDER_TABLES = {"ably": "ably_sales", "cafe24": "cafe24_orders"}

# Cafe24 history is fetched in three 90-day ranges, plus a final range that extends back to the collection start date.
SLICE_DAYS = 90
LAST_SLICE_INDEX = 3
HISTORY_START = date(2022, 2, 14)


def get_row_owners(
    tables: Mapping[str, DataFrame], table_by_platform: Mapping[str, str]
) -> DataFrame:
    """Return the platform and user_id of every row in the tables named by `table_by_platform`."""
    user_ids_by_platform = {
        platform: tables[name].select("user_id")
        for platform, name in table_by_platform.items()
    }
    return union_labelled(user_ids_by_platform, "platform")


def join_seller_accounts(accounts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Inner join marketplace accounts to sellers, active or not, to add the username."""
    marketplace_accounts = accounts.filter(col("platform").isin(*ACCOUNT_PLATFORMS))
    joined = skew_join(
        marketplace_accounts,
        sellers.select("user_id", "username"),
        ["user_id"],
        spread_by=["account_id"],
    )
    return joined.select("account_id", "user_id", "username", "platform", "mall_id")


def get_first_accounts(accounts: DataFrame) -> DataFrame:
    """Return the account with the lowest id per seller and platform, for use where only one account is supported."""
    first_account = min_by(
        struct(*(name for name in accounts.columns if name not in ACCOUNT_KEY)),
        "account_id",
    )
    return (
        accounts.groupBy(*ACCOUNT_KEY)
        .agg(first_account.alias("first"))
        .select(*ACCOUNT_KEY, "first.*")
    )


def account_roster(spark: SparkSession, source: str) -> DataFrame:
    """List the accounts to collect, flagging each seller's first on a platform and whether it has their orders stored."""
    accounts = read_table(spark, source, "shop_accounts")
    first_ids = accounts.groupBy(*ACCOUNT_KEY).agg(
        F.min("account_id").alias("first_id")
    )
    order_owners = get_row_owners(
        {name: read_table(spark, source, name) for name in ORDER_TABLES.values()},
        ORDER_TABLES,
    )
    seller_accounts = skew_join(
        join_seller_accounts(accounts, read_table(spark, source, "sellers")),
        first_ids,
        ACCOUNT_KEY,
    )
    flagged = with_exists_flag(seller_accounts, order_owners, ACCOUNT_KEY, "has_orders")
    is_first = (col("account_id") == col("first_id")).alias("is_first")
    return flagged.select(
        "account_id",
        "user_id",
        "username",
        "platform",
        "mall_id",
        is_first,
        "has_orders",
    )


def flag_duplicate_signups(requests: DataFrame, sellers: DataFrame) -> DataFrame:
    """Flag sign-ups whose username or email matches an existing seller's, ignoring case."""
    normalized_columns = {
        name: lower(blank_to_null(col(name))) for name in ("username", "email")
    }
    signups = (
        requests.filter(col("request_type") == "signup")
        .select("request_id", *normalized_columns)
        .distinct()
    )
    signups = signups.withColumns(normalized_columns)
    sellers = sellers.withColumns(normalized_columns)
    for name in normalized_columns:
        signups = with_exists_flag(signups, sellers, [name], f"{name}_taken")
    outcome = (
        when(col("username").isNull() | col("email").isNull(), "incomplete")
        .when(col("username_taken"), "username_taken")
        .when(col("email_taken"), "email_taken")
        .otherwise("available")
    )
    return signups.select(
        "request_id", "username_taken", "email_taken", outcome.alias("outcome")
    )


def signup_availability(spark: SparkSession, source: str) -> DataFrame:
    """Check every sign-up request against the existing usernames and emails."""
    return flag_duplicate_signups(
        read_table(spark, source, "seller_requests"),
        read_table(spark, source, "sellers"),
    )


def get_distinct_order_statuses(sales: DataFrame) -> DataFrame:
    """Return each seller's distinct combinations of order line, product and status."""
    return sales.select("user_id", *ORDER_STATUS_COLUMNS).distinct()


def order_status_list(spark: SparkSession, source: str) -> DataFrame:
    """List each seller's distinct Ably order lines with their product and status."""
    return get_distinct_order_statuses(read_table(spark, source, "ably_sales"))


def assign_history_slices(orders: DataFrame, first_day: date, today: date) -> DataFrame:
    """Filter to orders from `first_day` through `today` and add the index and bounds of each order's fetch range."""
    slice_index = least(
        floor(datediff(lit(today), "order_date") / SLICE_DAYS), lit(LAST_SLICE_INDEX)
    ).cast("int")
    slice_end = date_sub(lit(today), slice_index * SLICE_DAYS)
    slice_start = greatest(
        when(slice_index < LAST_SLICE_INDEX, date_sub(slice_end, SLICE_DAYS - 1)),
        lit(first_day),
    )
    return orders.filter(col("order_date").between(first_day, today)).withColumns(
        {"slice_no": slice_index, "slice_start": slice_start, "slice_end": slice_end}
    )


def order_history_slices(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Assign each Cafe24 order to one of the four contiguous date ranges used to fetch order history."""
    orders = read_table(spark, source, "cafe24_orders").select(
        "row_id", *MALL_KEY, "order_id", "order_date"
    )
    return assign_history_slices(orders, first_day, as_of.date())
