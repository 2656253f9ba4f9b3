"""On-demand refreshes for requesting sellers. Other sellers' pages are not parsed and their rows are unchanged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    when,
)

from marketlens.concurrency import run_concurrently
from marketlens.operators.joins import skew_join, with_row_counts
from marketlens.operators.ranking import top_k
from marketlens.operators.unions import union_all
from marketlens.plans.batches import ABLY, CAFE24, Fetch, Marketplace
from marketlens.reports.sellers import (
    ORDER_STATUS_COLUMNS,
    get_first_accounts,
    get_distinct_order_statuses,
)
from marketlens.settings import MALL_KEY
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing, read_table
from marketlens.sources.warehouse import Warehouse, changed_together

PREVIEW_LINES = 100


def get_requesting_sellers(
    requests: DataFrame, marketplace: Marketplace, tables: Sequence[str]
) -> DataFrame:
    """Return one row per seller who requested a refresh of any given table, listing those in a `tables` column.

    An Ably request specifies one entity or 'all'. A Cafe24 request always covers every table.
    """

    def is_requested(table: str) -> Column:
        entity = table.removeprefix(f"{marketplace.name}_")
        return bool_or(
            lit(True) if marketplace is CAFE24 else col("entity").isin(entity, "all")
        )

    refreshes = requests.filter(
        (col("request_type") == "refresh") & (col("platform") == marketplace.name)
    )
    requested = array_compact(
        array(*(when(is_requested(table), table) for table in tables))
    ).alias("tables")
    return (
        refreshes.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(requested)
        .filter(size("tables") > 0)
    )


def refresh_sellers(
    warehouse: Warehouse, marketplace: Marketplace, table_names: Sequence[str], job: str
) -> DataFrame:
    """Refresh the given tables for requesting sellers, using each seller's first account (a single mall on Cafe24).

    Either all tables are updated or none are. Writes `<job>_rejects` and `<job>_outcomes`, and returns the latter: one
    row per seller with the account used and an outcome of 'loaded', 'failed' or 'no_account'.
    """
    spark, source = warehouse.spark, warehouse.source
    keys = list(MALL_KEY) if marketplace is CAFE24 else ["user_id"]
    tables = {name: warehouse.stored(name) for name in table_names}
    sellers = get_requesting_sellers(
        read_table(spark, source, "seller_requests"), marketplace, table_names
    )
    accounts = get_first_accounts(
        warehouse.stored("shop_accounts")
        .read()
        .filter(col("platform") == marketplace.name)
    )
    with Scratch(spark) as scratch:
        requesters = scratch.keep(
            sellers.join(
                accounts.select("user_id", "account_id", "mall_id"), "user_id", "left"
            )
        )
        batches = requesters.filter(col("account_id").isNotNull()).select(*keys)
        landing = read_landing(spark, source, marketplace.landing)
        requested = skew_join(
            landing, batches, keys, "left_semi", spread_by=marketplace.position[:1]
        )
        fetch = Fetch(
            marketplace,
            requested,
            batches,
            {name: table.read() for name, table in tables.items()},
            scratch,
        )
        valid_sellers = fetch.sound.select("user_id", lit("loaded").alias("outcome"))
        outcome = coalesce(
            "outcome",
            when(col("account_id").isNull(), "no_account").otherwise("failed"),
        )
        outcomes = requesters.join(valid_sellers, "user_id", "left").withColumn(
            "outcome", outcome
        )

        def load_table(name: str) -> None:
            sellers_to_load = outcomes.filter(
                (col("outcome") == "loaded") & array_contains("tables", name)
            )
            fetch.load_table(tables[name], name, sellers_to_load.select(*keys))

        with changed_together(list(tables.values())):
            run_concurrently(spark, [partial(load_table, name) for name in table_names])
        warehouse.publish_all(
            {
                f"{job}_outcomes": outcomes.drop("tables"),
                f"{job}_rejects": fetch.rejects(),
            }
        )
    return warehouse.read(f"{job}_outcomes")


def ably_on_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process all Ably refresh requests in a single pass over the pages.

    Returns each seller with a request or stored rows, with their outcome and their sales and product totals.
    """
    warehouse = Warehouse(spark, output, source)
    outcomes = refresh_sellers(warehouse, ABLY, list(ABLY.tables), "ably_on_demand")
    sales = warehouse.read("ably_sales").select(
        "user_id", col("row_id").alias("sale"), "total"
    )
    products = warehouse.read("ably_products").select(
        "user_id", col("row_id").alias("product"), "price"
    )
    totals = (
        union_all([sales, products])
        .groupBy("user_id")
        .agg(
            count("sale").alias("sales_rows"),
            count("product").alias("product_rows"),
            F.sum("total").alias("total_sum"),
            F.sum("price").alias("price_sum"),
        )
    )
    return (
        outcomes.select("user_id", "outcome")
        .join(totals, "user_id", "full")
        .fillna("not_asked")
        .fillna(0)
    )


def _refresh_ably(
    spark: SparkSession, source: str, output: str | None, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Refresh one Ably entity and return the outcomes and the loaded sellers' rows from the updated table."""
    warehouse = Warehouse(spark, output, source)
    table = f"ably_{entity}"
    outcomes = refresh_sellers(warehouse, ABLY, [table], f"{table}_on_demand")
    loaded_sellers = outcomes.filter(col("outcome") == "loaded").select("user_id")
    return outcomes, skew_join(
        warehouse.read(table),
        loaded_sellers,
        ["user_id"],
        "left_semi",
        spread_by=["row_id"],
    )


def ably_sales_on_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh Ably sales for requesting sellers and return a preview of each loaded seller's first 100 lines."""
    _, sales = _refresh_ably(spark, source, output, "sales")
    sort_order = [asc_nulls_last(name) for name in ORDER_STATUS_COLUMNS]
    preview = top_k(
        get_distinct_order_statuses(sales),
        ["user_id"],
        sort_order,
        PREVIEW_LINES,
        "preview_no",
    )
    return preview.select("user_id", "preview_no", *ORDER_STATUS_COLUMNS)


def ably_products_on_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh Ably products for requesting sellers and return each seller's outcome and, if loaded, product numbers."""
    outcomes, products = _refresh_ably(spark, source, output, "products")
    # The result is one array per seller. Deduplicate first so that a task only collects the values in that array.
    deduplicated = products.select("user_id", "product_number").distinct()
    numbers = deduplicated.groupBy("user_id").agg(
        sort_array(collect_list("product_number")).alias("numbers")
    )
    loaded_numbers = when(col("outcome") == "loaded", coalesce("numbers", array()))
    return outcomes.join(numbers, "user_id", "left").select(
        "user_id", "outcome", loaded_numbers.alias("product_numbers")
    )


def cafe24_on_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh each requesting seller's first Cafe24 mall and return the seller's outcome and stored row counts."""
    warehouse = Warehouse(spark, output, source)
    outcomes = refresh_sellers(
        warehouse, CAFE24, list(CAFE24.tables), "cafe24_on_demand"
    )
    count_columns = ("category_rows", "product_rows", "order_rows", "coupon_rows")
    return with_row_counts(
        outcomes,
        {
            name: warehouse.read(table)
            for name, table in zip(count_columns, CAFE24.tables)
        },
    )
