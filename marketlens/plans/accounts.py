"""Jobs that apply seller requests: account upserts, account removals and seller deletions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_name,
    lit,
    max_by,
    struct,
    when,
)

from marketlens.concurrency import run_concurrently
from marketlens.functions.numbers import sum_or_zero
from marketlens.operators.joins import with_row_counts
from marketlens.operators.ranking import with_surrogate_ids
from marketlens.operators.unions import union_all, union_labelled
from marketlens.reports.quality import compare_row_counts
from marketlens.reports.sellers import (
    ACCOUNT_KEY,
    ORDER_TABLES,
    get_first_accounts,
    get_row_owners,
)
from marketlens.settings import ACCOUNT_PLATFORMS
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Table, Warehouse

# Tables that a seller deletion cascades to.
CASCADE_TABLES = ("shop_accounts", "ably_sales", "ably_products")


def _filter_account_requests(requests: DataFrame, request_type: str) -> DataFrame:
    is_relevant = (col("request_type") == request_type) & col("platform").isin(
        *ACCOUNT_PLATFORMS
    )
    return requests.filter(is_relevant & col("user_id").isNotNull())


def get_latest_saved_accounts(
    requests: DataFrame, accounts: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the account values from the latest save request for each existing seller and platform.

    `old_account_id` identifies the account to update, or is null for an insert.
    """
    latest_request = max_by(
        struct("request_id", "login_id", "mall_id"),
        struct("requested_at", "request_id"),
    )
    latest_df = (
        _filter_account_requests(requests, "save_account")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            latest_request.alias("form"),
            F.min("requested_at").alias("first_saved"),
            F.max("requested_at").alias("updated_at"),
        )
        .join(sellers, "user_id", "left_semi")
    )
    existing_df = get_first_accounts(accounts).select(
        *ACCOUNT_KEY, col("account_id").alias("old_account_id"), "created_at"
    )
    return latest_df.join(existing_df, list(ACCOUNT_KEY), "left").select(
        *ACCOUNT_KEY,
        "old_account_id",
        "form.*",
        coalesce("created_at", "first_saved").alias("created_at"),
        "updated_at",
    )


def account_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert save requests into the account table. Returns every account, marked inserted, updated or unchanged."""
    warehouse = Warehouse(spark, output, source)
    table = warehouse.stored("shop_accounts")
    with Scratch(spark) as scratch:
        requests = read_table(spark, source, "seller_requests")
        sellers = warehouse.stored("sellers").read()
        saved_accounts = scratch.keep(
            get_latest_saved_accounts(requests, table.read(), sellers)
        )
        changes = with_surrogate_ids(
            saved_accounts, table.read(), "account_id", "request_id"
        ).withColumns(
            {
                "account_id": coalesce("old_account_id", "account_id"),
                "outcome": when(col("old_account_id").isNull(), "inserted").otherwise(
                    "updated"
                ),
            }
        )
        changes = warehouse.publish("account_changes", changes)
    table.replace(changes.select("user_id", "account_id"), changes)
    outcome = coalesce("outcome", lit("unchanged"))
    return (
        table.read()
        .join(changes.select("account_id", "outcome"), "account_id", "left")
        .select(
            *ACCOUNT_KEY,
            when(outcome != "inserted", col("account_id")).alias("old_account_id"),
            "login_id",
            "mall_id",
            "created_at",
            "updated_at",
            outcome.alias("outcome"),
        )
    )


def account_removal(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete the accounts that sellers asked to remove, retaining their orders. Returns account and order counts."""
    warehouse = Warehouse(spark, output, source)
    table = warehouse.stored("shop_accounts")
    requests = read_table(spark, source, "seller_requests")
    removal_keys = (
        _filter_account_requests(requests, "remove_account")
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    before_df = table.read()
    table.delete(removal_keys)
    orders = get_row_owners(
        {name: warehouse.stored(name).read() for name in ORDER_TABLES.values()},
        ORDER_TABLES,
    )
    counts_df = with_row_counts(
        removal_keys,
        {"accounts_removed": before_df, "order_rows_kept": orders},
        ACCOUNT_KEY,
    )
    counts_df = with_row_counts(counts_df, {"accounts_left": table.read()})
    return counts_df.select(
        *ACCOUNT_KEY, "accounts_removed", "accounts_left", "order_rows_kept"
    )


def build_erasure_report(
    tables: Mapping[str, Table], requested_ids: DataFrame
) -> DataFrame:
    """Vacuum the tables and report the superseded files that still contain rows of deleted sellers.

    Returns one 'file' row per such file and one 'verdict' row, whose `item` is 'erased' if there are no such files and
    'pending' otherwise.
    """
    residual_dfs = []
    for name, table in tables.items():
        deleted_ids = requested_ids.join(
            table.read().select("user_id").distinct(), "user_id", "left_anti"
        )
        superseded_df = table.read_paths(table.vacuum()).select(
            "user_id", input_file_name().alias("item")
        )
        residual_df = (
            superseded_df.groupBy("user_id", "item")
            .count()
            .join(deleted_ids, "user_id", "left_semi")
        )
        residual_dfs.append(residual_df.withColumn("table_name", lit(name)))
    files_df = (
        union_all(residual_dfs)
        .groupBy("table_name", "item")
        .agg(F.sum("count").alias("held_rows"))
    )
    status = when(count("*") == 0, "erased").otherwise("pending")
    summary_df = files_df.agg(
        status.alias("item"), sum_or_zero("held_rows").alias("held_rows")
    )
    return union_labelled({"file": files_df, "verdict": summary_df}, "kind")


def delete_sellers(warehouse: Warehouse, requested_ids: DataFrame) -> DataFrame:
    """Delete the sellers and cascade to their dependent rows. Returns row counts per table and seller.

    The seller row is deleted last, so a retry after an interruption can still identify the dependent rows to delete.
    Superseded files written by this run are removed. Jobs never remove files from earlier runs, so `seller_erasure`
    lists the ones that the storage administrator still has to erase.
    """
    tables = {name: warehouse.stored(name) for name in ("sellers", *CASCADE_TABLES)}
    before = {name: table.read() for name, table in tables.items()}
    requested_ids = requested_ids.select("user_id").distinct()
    existing_ids = requested_ids.join(before["sellers"], "user_id", "left_semi")
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].delete, existing_ids) for name in CASCADE_TABLES],
    )
    tables["sellers"].delete(existing_ids)
    after = {name: table.read() for name, table in tables.items()}
    counts_df = warehouse.publish("seller_deletions", compare_row_counts(before, after))
    warehouse.publish("seller_erasure", build_erasure_report(tables, requested_ids))
    return counts_df


def seller_deletion(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete sellers who requested it, along with their accounts and Ably rows. Returns row counts before and after."""
    requests = read_table(spark, source, "seller_requests")
    return delete_sellers(
        Warehouse(spark, output, source),
        requests.filter(col("request_type") == "delete_seller"),
    )
