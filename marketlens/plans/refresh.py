"""Validate and refresh a marketplace's data for every seller with an account on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.concurrency import run_concurrently
from marketlens.operators.ranking import with_surrogate_ids
from marketlens.plans.batches import ABLY, CAFE24, Marketplace, todays_fetch
from marketlens.reports.quality import compare_row_counts
from marketlens.schemas import data_columns
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing, read_table
from marketlens.sources.warehouse import Warehouse


def quarantine(
    spark: SparkSession, source: str, output: str | None, marketplace: Marketplace
) -> DataFrame:
    """Write the rejects from today's fetch without loading any data, and return them without the raw input column."""
    rejects = marketplace.rejects(
        read_table(spark, source, marketplace.landing),
        marketplace.check(read_landing(spark, source, marketplace.landing)),
        marketplace.account_holders(read_table(spark, source, "shop_accounts")),
    )
    return (
        Warehouse(spark, output)
        .publish(f"{marketplace.name}_rejects", rejects)
        .drop(marketplace.evidence)
    )


def refresh(
    spark: SparkSession, source: str, output: str | None, marketplace: Marketplace
) -> Warehouse:
    """Load valid seller batches into the marketplace's tables and write validation errors to its rejects table."""
    warehouse = Warehouse(spark, output, source)
    with Scratch(spark) as scratch:
        fetch = todays_fetch(warehouse, marketplace, scratch)
        write_rejects = partial(
            warehouse.publish, f"{marketplace.name}_rejects", fetch.rejects()
        )
        run_concurrently(spark, [write_rejects, partial(fetch.load, warehouse)])
    return warehouse


def ably_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the errors that block a seller's Ably batch: missing, no_table, cell_count or bad_value."""
    return quarantine(spark, source, output, ABLY)


def cafe24_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the errors that block a seller's Cafe24 batch: missing, bad_body or bad_value."""
    return quarantine(spark, source, output, CAFE24)


def ably_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace Ably sales and products with today's data for sellers with a valid batch. Returns the sales table."""
    return (
        refresh(spark, source, output, ABLY)
        .read("ably_sales")
        .select(*data_columns("ably_sales"))
    )


def cafe24_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace rows in the four Cafe24 tables, across all malls, for sellers with a valid batch.

    Returns the orders table.
    """
    return (
        refresh(spark, source, output, CAFE24)
        .read("cafe24_orders")
        .select(*data_columns("cafe24_orders"))
    )


def cafe24_full_reload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the four Cafe24 tables from every parseable record. Returns each seller's row counts before and after.

    Intended for recovery: it ignores accounts and validation errors, and overwrites all existing rows.
    """
    warehouse = Warehouse(spark, output, source)
    tables = {name: warehouse.stored(name) for name in CAFE24.tables}
    before = {name: table.read() for name, table in tables.items()}
    with Scratch(spark) as scratch:
        checked = scratch.keep(
            CAFE24.check(read_landing(spark, source, CAFE24.landing))
        )

        def reload_table(name: str) -> None:
            rows = CAFE24.tables[name](checked)
            tables[name].overwrite(
                with_surrogate_ids(
                    rows, before[name], "row_id", *CAFE24.position, arrivals=checked
                )
            )

        run_concurrently(spark, [partial(reload_table, name) for name in tables])
    return compare_row_counts(
        before, {name: table.read() for name, table in tables.items()}
    )
