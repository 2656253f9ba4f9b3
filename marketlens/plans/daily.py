"""The daily run: validate both marketplaces' fetched data, load the valid batches, and report on the result.

Each table commits the run time together with its rows, so restarting a run resumes it: completed tables are skipped,
and a marketplace is not read at all if all of its tables are complete.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from marketlens.concurrency import run_concurrently
from marketlens.functions.numbers import sum_or_zero
from marketlens.operators.joins import count_rows_by_key, skew_join
from marketlens.operators.unions import union_all, union_labelled
from marketlens.plans.batches import (
    MARKETPLACES,
    Fetch,
    Marketplace,
    todays_fetch,
    load_todays_fetches,
)
from marketlens.reports.quality import (
    missing_products_issue,
    build_quality_findings,
    build_run_report,
)
from marketlens.reports.sellers import ORDER_TABLES, PRODUCT_TABLES
from marketlens.schemas import ABLY_TABLES, STORED_TABLES
from marketlens.settings import ACCOUNT_PLATFORMS, DEFAULT_AS_OF
from marketlens.sources.outputs import ProgressMarker
from marketlens.sources.scratch import Scratch
from marketlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNTER_COLUMNS = ("attempted", "succeeded", "failed", "rows_deleted", "rows_loaded")

# The column of each stored table that is summed as a control total when reconciling two versions of the table.
CONTROL_COLUMNS = {
    "ably_sales": "total",
    "ably_products": "price",
    "cafe24_categories": "display_order",
    "cafe24_products": "price",
    "cafe24_orders": "payment_amount",
    "cafe24_coupons": "issued_count",
}


def resolve_run_time(output: str | None, as_of: datetime | None) -> datetime:
    """Return the run time, requiring an explicit `as_of` when `output` is set.

    In a persistent warehouse, the default would make every daily run look like a retry of the first.
    """
    if output is not None and as_of is None:
        raise ValueError("a run into a named output needs its as_of")
    return as_of or DEFAULT_AS_OF


def compute_seller_outcomes(fetch: Fetch) -> DataFrame:
    """Return, per account holder, whether their batch is valid and how many rows loading it deletes and inserts."""
    succeeded = col("sound").cast("bigint")
    counters = (
        col("attempted"),
        succeeded,
        1 - succeeded,
        col("stored") * succeeded,
        col("fetched") * succeeded,
    )
    counter_cols = (
        counter.cast("bigint").alias(name)
        for counter, name in zip(counters, _COUNTER_COLUMNS)
    )
    return fetch.verdicts.filter("attempted").select("user_id", *counter_cols)


def _build_failed_outcomes(sellers: DataFrame) -> DataFrame:
    return (
        sellers.distinct()
        .selectExpr("user_id", "1L", "0L", "1L", "0L", "0L")
        .toDF("user_id", *_COUNTER_COLUMNS)
    )


def _select_platform_column(platform_cols: Mapping[str, str]) -> Column:
    """Select the column that `platform_cols` maps to each row's platform."""
    return coalesce(
        *(
            when(col("platform") == platform, col(name))
            for platform, name in platform_cols.items()
        )
    )


def _build_account_results(accounts: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Build each account's result from its seller's username, row counts per table and load counts per platform."""
    supported_accounts = accounts.filter(col("platform").isin(*ACCOUNT_PLATFORMS))
    load_count = _select_platform_column(
        {platform: platform for platform in ACCOUNT_PLATFORMS}
    )
    results = skew_join(
        supported_accounts,
        counts_df.filter("username IS NOT NULL"),
        ["user_id"],
        spread_by=["account_id"],
    ).select(
        "account_id",
        "user_id",
        "platform",
        "username",
        "mall_id",
        when(load_count > 0, "loaded").otherwise("failed").alias("outcome"),
        _select_platform_column(PRODUCT_TABLES).alias("product_rows"),
        _select_platform_column(ORDER_TABLES).alias("order_rows"),
    )
    return results.withColumn("issue", missing_products_issue())


def with_platform_totals(outcomes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seller outcomes, adding a total row (null user_id) per marketplace even if it has no sellers."""
    totals = [sum_or_zero(name).alias(name) for name in _COUNTER_COLUMNS]
    return union_labelled(
        {name: union_all([df, df.agg(*totals)]) for name, df in outcomes.items()},
        "platform",
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control column sum per stored table and seller."""
    value_dfs = {
        name: warehouse.stored(name)
        .read()
        .select("user_id", col(column).alias("value"))
        for name, column in CONTROL_COLUMNS.items()
    }
    return (
        union_labelled(value_dfs, "table_name")
        .groupBy("table_name", "user_id")
        .agg(count("*").alias("row_count"), sum_or_zero("value").alias("value_sum"))
    )


class DailyRun:
    """One attempt at the daily run for `as_of`. All of its state comes from its inputs and the warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.as_of = resolve_run_time(output, as_of)
        self.warehouse = Warehouse(spark, output, source)
        self.mark = ProgressMarker("daily_refresh", self.as_of.isoformat())
        self.errors: dict[str, Exception] = {}

    def pending(self) -> list[str]:
        """Return the stored tables that this run has not loaded yet."""
        return [
            name
            for name in STORED_TABLES
            if not self.warehouse.output(name).has(self.mark)
        ]

    def load(self, tables: Sequence[str] = STORED_TABLES) -> None:
        """Validate the fetched data for the pending tables among `tables`, then load them."""
        pending_tables = [name for name in self.pending() if name in tables]
        log.info(
            "Tables to load for run %s: %s",
            self.mark.position,
            ", ".join(pending_tables) or "none",
        )
        fetches: dict[str, Fetch] = {}
        with Scratch(self.spark) as scratch:

            def validate(marketplace: Marketplace) -> None:
                fetches[marketplace.name] = todays_fetch(
                    self.warehouse, marketplace, scratch
                )

            def write(marketplace: Marketplace) -> None:
                self._write(
                    fetches[marketplace.name],
                    [name for name in pending_tables if name in marketplace.tables],
                )

            self._for_each(
                [m for m in MARKETPLACES if set(pending_tables) & set(m.tables)],
                validate,
            )
            self._for_each([m for m in MARKETPLACES if m.name in fetches], write)

    def _for_each(
        self, marketplaces: Iterable[Marketplace], step: Callable[[Marketplace], None]
    ) -> None:
        """Run `step` for each marketplace concurrently. A failure is recorded in `errors` and does not stop others."""

        def run_step(marketplace: Marketplace) -> None:
            try:
                step(marketplace)
            except Exception as error:
                log.exception(
                    "The %s branch of run %s failed",
                    marketplace.name,
                    self.mark.position,
                )
                self.errors[marketplace.name] = error

        run_concurrently(
            self.spark, [partial(run_step, marketplace) for marketplace in marketplaces]
        )

    def _write(self, fetch: Fetch, tables: list[str]) -> None:
        # The outcomes count rows that the load deletes, so they are written before it and only once per run.
        name = fetch.marketplace.name
        audit_dfs = {
            f"{name}_rejects": fetch.rejects(),
            f"{name}_outcomes": compute_seller_outcomes(fetch),
        }
        self.warehouse.publish_all(audit_dfs, self.mark)
        fetch.load(self.warehouse, tables, self.mark)

    def report(self) -> DataFrame:
        """Write the load summary, the quality report and the final run report, and return each account's result.

        If a marketplace is not fully loaded, all of its sellers count as failed.
        """
        accounts = self.warehouse.stored("shop_accounts").read()
        pending_tables = set(self.pending())
        outcomes = {}
        for marketplace in MARKETPLACES:
            if pending_tables & set(marketplace.tables):
                outcomes[marketplace.name] = _build_failed_outcomes(
                    marketplace.account_holders(accounts)
                )
            else:
                outcomes[marketplace.name] = self.warehouse.read(
                    f"{marketplace.name}_outcomes"
                )
        write_summary = partial(
            self.warehouse.publish, "load_summary", with_platform_totals(outcomes)
        )
        results, _ = run_concurrently(
            self.spark, [partial(self._check, accounts, outcomes), write_summary]
        )
        return results

    def _check(
        self, accounts: DataFrame, outcomes: Mapping[str, DataFrame]
    ) -> DataFrame:
        dfs_to_count = {
            name: self.warehouse.stored(name).read() for name in STORED_TABLES
        }
        dfs_to_count |= {
            platform: df.filter("succeeded = 1") for platform, df in outcomes.items()
        }
        usernames = (
            self.warehouse.stored("sellers").read().select("user_id", "username")
        )
        with Scratch(self.spark) as scratch:
            counts_df = scratch.keep(
                count_rows_by_key(dfs_to_count, ["user_id"])
                .join(usernames, "user_id", "full")
                .fillna(0)
            )
            sums_df = counts_df.agg(
                *(sum_or_zero(name).alias(name) for name in STORED_TABLES)
            )
            totals = sums_df.unpivot([], list(STORED_TABLES), "table_name", "row_count")
            reports = {
                "account_results": _build_account_results(accounts, counts_df),
                "table_totals": totals,
            }
            results, totals = self.warehouse.publish_all(reports).values()
        findings = build_quality_findings(results, totals)
        run_report = build_run_report(totals, results, findings)
        self.warehouse.publish_all(
            {"quality_report": findings, "daily_run_report": run_report}
        )
        return results

    def raise_errors(self) -> None:
        """Raise if any marketplace could not be read or written, so that the scheduler retries the run."""
        if self.errors:
            raise ExceptionGroup(
                f"not loaded: {', '.join(self.errors)}", list(self.errors.values())
            )


def _complete_run(run: DailyRun) -> DataFrame:
    run.load()
    results = run.report()
    run.raise_errors()
    return results


def daily_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refresh all six stored tables from today's fetch. Returns each account's outcome, row counts and issue.

    Also writes both marketplaces' rejects, the load summary, the table totals, the quality report and the final run
    report. Failed sellers and quality issues never fail the run. A marketplace-level error does, but only after
    everything else has been written. `as_of` identifies the run, so it is required whenever `output` is set.
    """
    return _complete_run(DailyRun(spark, source, output, as_of))


def daily_run_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Complete the daily run and return its final report: table totals, account statistics, issues and status."""
    run = DailyRun(spark, source, output, as_of)
    _complete_run(run)
    return run.warehouse.read("daily_run_report")


def daily_refresh_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
    stop_after: Sequence[str] = (*ABLY_TABLES, "cafe24_categories", "cafe24_products"),
) -> DataFrame:
    """Stop a daily run after the `stop_after` tables, then resume it. Returns control totals for reconciliation."""
    interrupted_run = DailyRun(spark, source, output, as_of)
    interrupted_run.load(stop_after)
    resumed_run = DailyRun(
        spark, source, interrupted_run.warehouse.path, interrupted_run.as_of
    )
    resumed_run.load()
    resumed_run.raise_errors()
    return compute_control_totals(resumed_run.warehouse)


def load_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a summary of today's load without modifying any stored table.

    Counts the sellers attempted, succeeded and failed, and the rows that the load would delete and insert.
    """
    warehouse = Warehouse(spark, output, source)
    with Scratch(spark) as scratch:
        fetches = load_todays_fetches(warehouse, scratch)
        outcomes = {
            fetch.marketplace.name: compute_seller_outcomes(fetch) for fetch in fetches
        }
        return warehouse.publish("load_summary", with_platform_totals(outcomes))
