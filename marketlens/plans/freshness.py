"""Log load attempts and derive each seller's data freshness from the log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    when,
)

from marketlens.functions.times import timestamp_ntz_literal
from marketlens.operators.ranking import with_surrogate_ids
from marketlens.operators.unions import union_labelled
from marketlens.plans.batches import MARKETPLACES
from marketlens.plans.daily import resolve_run_time
from marketlens.reports.sellers import ACCOUNT_KEY
from marketlens.settings import ACCOUNT_PLATFORMS
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing
from marketlens.sources.warehouse import Warehouse


def get_todays_attempts(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of today's fetch, 'loaded' or 'failed', per platform and account holder."""
    accounts = warehouse.stored("shop_accounts").read()
    batch_statuses = {}
    for marketplace in MARKETPLACES:
        checked_df = marketplace.check(
            read_landing(warehouse.spark, warehouse.source, marketplace.landing)
        )
        batch_statuses[marketplace.name] = marketplace.verdicts(
            checked_df, marketplace.account_holders(accounts)
        )
    outcome = when(col("sound"), "loaded").otherwise("failed").alias("outcome")
    return (
        union_labelled(batch_statuses, "platform")
        .filter("attempted")
        .select(*ACCOUNT_KEY, outcome)
    )


def log_attempts(
    warehouse: Warehouse, attempts: DataFrame, run_at: datetime
) -> DataFrame:
    """Append the attempts not yet logged for this run, and return the full log.

    A retry with a different outcome is logged as a new attempt.
    """
    log_table = warehouse.stored("seller_loads")
    logged_df = log_table.read().filter(col("run_at") == timestamp_ntz_literal(run_at))
    platform_order = array_position(lit(list(ACCOUNT_PLATFORMS)), col("platform"))
    new_df = attempts.join(logged_df, attempts.columns, "left_anti")
    with Scratch(warehouse.spark) as scratch:
        new_df = scratch.keep(
            new_df.withColumns(
                {"run_at": timestamp_ntz_literal(run_at), "place": platform_order}
            )
        )
        log_table.append(
            with_surrogate_ids(new_df, log_table.read(), "load_id", "user_id", "place")
        )
    return log_table.read()


def compute_staleness(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last successful run, its age in calendar days and the failed runs since, per seller and platform."""
    runs = log_df.groupBy(*ACCOUNT_KEY, "run_at").agg(
        bool_or(col("outcome") == "loaded").alias("loaded")
    )
    last_loaded_at = F.max(when(col("loaded"), col("run_at"))).over(
        Window.partitionBy(*ACCOUNT_KEY)
    )
    failed_since_load = col("last_loaded_at").isNull() | (
        col("run_at") > col("last_loaded_at")
    )
    stale_days = datediff(lit(as_of.date()), col("last_loaded_at").cast("date"))
    runs_by_account = runs.withColumn("last_loaded_at", last_loaded_at).groupBy(
        *ACCOUNT_KEY, "last_loaded_at"
    )
    return runs_by_account.agg(
        stale_days.alias("stale_days"), count_if(failed_since_load).alias("failed_runs")
    )


def data_freshness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Log today's run, and return each account holder's data age and number of consecutive failed runs."""
    as_of = resolve_run_time(output, as_of)
    warehouse = Warehouse(spark, output, source)
    log_df = log_attempts(warehouse, get_todays_attempts(warehouse), as_of)
    accounts = (
        warehouse.stored("shop_accounts")
        .read()
        .filter(col("platform").isin(*ACCOUNT_PLATFORMS))
    )
    return compute_staleness(log_df, as_of).join(
        accounts.select(*ACCOUNT_KEY).distinct(), list(ACCOUNT_KEY), "left_semi"
    )
