"""Validate fetched data and load it on an all-or-nothing basis per seller.

A batch is all the data fetched for one seller on one marketplace. Any validation error rejects the whole batch,
because loading a partial snapshot would silently delete the rows missing from it. All sellers are processed in a
single query plan, with no per-seller loop.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from marketlens.concurrency import run_concurrently
from marketlens.extract import ably, cafe24
from marketlens.operators.joins import compute_hot_key_salts, salted_join, skew_join
from marketlens.operators.ranking import IdBounds, with_surrogate_ids
from marketlens.operators.unions import union_all, union_labelled
from marketlens.schemas import STORED_TABLES
from marketlens.sources.outputs import ProgressMarker
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing
from marketlens.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Marketplace:
    """Validation rules and target tables for one marketplace's fetched data.

    `check` parses the `landing` table into rows with the two `position` columns, a `reason` if the row is invalid,
    and the raw payload in the `evidence` column. `parse` does the same but also drops the duplicates that a load
    skips. Each function in `tables` extracts one stored table's rows from the output of `parse`.
    """

    name: str
    landing: str
    required: tuple[str, ...]
    check: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    position: tuple[str, str]
    evidence: str
    tables: dict[str, Callable[[DataFrame], DataFrame]]

    def account_holders(self, accounts: DataFrame) -> DataFrame:
        """Return the `user_id` of each account on this marketplace."""
        return accounts.filter(col("platform") == self.name).select("user_id")

    def verdicts(
        self,
        checked_df: DataFrame,
        batches: DataFrame,
        stored: Iterable[DataFrame] = (),
    ) -> DataFrame:
        """Compute each batch's validation status and load statistics in a single aggregation.

        `attempted` is true if the batch is in `batches`. `sound` is true if it also has no validation errors and no
        missing required entities, which are listed in `lacking`. `fetched` and `stored` count its incoming and existing
        table rows, and `rows` counts rows of any kind. The remaining columns are its `IdBounds`.
        """
        keys, (arrival_col, offset_col), entity = (
            batches.columns,
            self.position,
            col("entity"),
        )
        input_dfs = [
            checked_df.select(*keys, entity, arrival_col, offset_col, "reason"),
            batches.withColumns(
                {"attempted": lit(True), "row_id": lit(None).cast("bigint")}
            ),
            *(df.select(*keys, "row_id") for df in stored),
        ]
        missing_entities = array_compact(
            array(
                *(when(count_if(entity == name) == 0, name) for name in self.required)
            )
        )
        is_attempted = count("attempted") > 0
        bounds = (
            F.min(arrival_col),
            F.max(arrival_col),
            F.max(offset_col),
            F.max("row_id"),
        )
        return (
            union_all(input_dfs)
            .groupBy(*keys)
            .agg(
                is_attempted.alias("attempted"),
                (
                    is_attempted
                    & (size(missing_entities) == 0)
                    & (count("reason") == 0)
                ).alias("sound"),
                missing_entities.alias("lacking"),
                count_if(
                    entity.isin(*self.required) & col(offset_col).isNotNull()
                ).alias("fetched"),
                count("row_id").alias("stored"),
                count("*").alias("rows"),
                *(bound.alias(name) for bound, name in zip(bounds, IdBounds._fields)),
            )
        )

    def faults(self, checked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return every validation error along with its raw cells or JSON."""
        return checked_df.select(
            *keys, "entity", *self.position, "reason", self.evidence
        ).filter("reason IS NOT NULL")

    def rejects(
        self, landing_df: DataFrame, checked_df: DataFrame, batches: DataFrame
    ) -> DataFrame:
        """Return the validation errors and missing entities of the given batches, without materializing valid rows."""
        keys = batches.columns
        errors_df = self.faults(checked_df, batches.columns)
        errors_df = skew_join(
            errors_df,
            batches,
            keys,
            "left_semi",
            spread_by=self.position,
            probe=landing_df,
        )
        expected_df = batches.distinct().withColumn(
            "entity", explode(lit(list(self.required)))
        )
        missing_df = expected_df.join(
            landing_df.select(*expected_df.columns).distinct(),
            expected_df.columns,
            "left_anti",
        )
        return union_all([errors_df, missing_df.withColumn("reason", lit("missing"))])


ABLY = Marketplace(
    name="ably",
    landing="ably_pages",
    required=("sales", "products"),
    check=ably.check_pages,
    parse=ably.distinct_rows,
    position=ably.POSITION_COLUMNS,
    evidence="cells",
    tables={"ably_sales": ably.sales, "ably_products": ably.products},
)

CAFE24 = Marketplace(
    name="cafe24",
    landing="cafe24_responses",
    required=("categories", "products", "orders", "coupons"),
    check=cafe24.check_responses,
    parse=cafe24.check_responses,
    position=cafe24.POSITION,
    evidence="raw",
    tables={
        "cafe24_categories": cafe24.categories,
        "cafe24_products": cafe24.products,
        "cafe24_orders": cafe24.orders,
        "cafe24_coupons": cafe24.coupons,
    },
)

MARKETPLACES = (ABLY, CAFE24)


class Fetch:
    """Fetched data that has been parsed once and validated. Usable only while `scratch` is open.

    `batches` lists the batches to validate, keyed by user_id or by user_id and mall_id, and `sound` holds those that
    passed. `stored` maps each target table to its current rows.
    """

    def __init__(
        self,
        marketplace: Marketplace,
        landing_df: DataFrame,
        batches: DataFrame,
        stored: Mapping[str, DataFrame],
        scratch: Scratch,
    ):
        self.marketplace = marketplace
        self.keys = batches.columns
        self.stored = stored
        self.checked = scratch.keep(marketplace.parse(landing_df), ["entity"])
        self.verdicts = scratch.keep(
            marketplace.verdicts(self.checked, batches, stored.values())
        )
        self.sound = self.verdicts.filter("sound").select(*self.keys)
        bound_aggs = (F.min("first"), F.max("last"), F.max("stride"), F.max("used"))
        self._salts, bounds = compute_hot_key_salts(
            self.verdicts, self.keys, col("rows"), *bound_aggs
        )
        self._bounds = IdBounds(*bounds)

    def _join(
        self, df: DataFrame, batches: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        return salted_join(
            df, batches, self.keys, how, spread_by=spread_by, salts=self._salts
        )

    def rejects(self) -> DataFrame:
        """Return the validation errors and missing entities of the rejected batches."""
        failed_batches = self.verdicts.filter("attempted AND NOT sound")
        errors_df = self.marketplace.faults(self.checked, self.keys)
        missing_df = failed_batches.select(
            *self.keys,
            explode("lacking").alias("entity"),
            lit("missing").alias("reason"),
        )
        return union_all(
            [
                self._join(
                    errors_df, failed_batches, "left_semi", self.marketplace.position
                ),
                missing_df,
            ]
        )

    def _numbered(self, table: str) -> DataFrame:
        df = self.marketplace.tables[table](self.checked)
        position = self.marketplace.position
        return with_surrogate_ids(
            df,
            self.stored[table],
            "row_id",
            *position,
            arrivals=self.checked,
            bounds=self._bounds,
        )

    def rows(self, table: str) -> DataFrame:
        """Return the valid batches' rows for a stored table, with new row IDs and their source position."""
        return self._join(self._numbered(table), self.sound, "left_semi", ["row_id"])

    def applied_to(
        self, stored: DataFrame, table: str, batches: DataFrame | None = None
    ) -> DataFrame:
        """Return `stored` with the rows of `batches` (by default, all valid batches) replaced by their fetched rows."""
        combined_df = union_labelled(
            {"stored": stored, "fresh": self._numbered(table).to(stored.schema)},
            "_side",
        )
        replaced_batches = (self.sound if batches is None else batches).withColumn(
            "_wanted", lit("fresh")
        )
        should_keep = col("_side") == coalesce("_wanted", lit("stored"))
        return (
            self._join(combined_df, replaced_batches, "left", ["row_id"])
            .filter(should_keep)
            .select(*stored.columns)
        )

    def load_table(
        self,
        table: Table,
        name: str,
        batches: DataFrame,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Replace the rows of the given valid batches in one table.

        An empty snapshot deletes the batch's existing rows. Rows of other batches are preserved.
        """
        table.rewrite(
            batches, partial(self.applied_to, table=name, batches=batches), mark
        )

    def load(
        self,
        warehouse: Warehouse,
        tables: Iterable[str] | None = None,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Replace the rows of all valid batches in the stored tables."""
        table_names = self.stored if tables is None else tables
        tasks = [
            partial(self.load_table, warehouse.stored(name), name, self.sound, mark)
            for name in table_names
        ]
        run_concurrently(warehouse.spark, tasks)


def todays_fetch(
    warehouse: Warehouse,
    marketplace: Marketplace,
    scratch: Scratch,
    tables: Sequence[str] = STORED_TABLES,
) -> Fetch:
    """Read the landing table from the warehouse's source and validate each account holder's batch for `tables`."""
    account_holders = marketplace.account_holders(
        warehouse.stored("shop_accounts").read()
    )
    landing_df = read_landing(warehouse.spark, warehouse.source, marketplace.landing)
    stored = {
        name: warehouse.stored(name).read()
        for name in marketplace.tables
        if name in tables
    }
    return Fetch(marketplace, landing_df, account_holders, stored, scratch)


def load_todays_fetches(
    warehouse: Warehouse, scratch: Scratch, tables: Sequence[str] = STORED_TABLES
) -> list[Fetch]:
    """Run `todays_fetch` for Ably and Cafe24 concurrently."""
    tasks = [
        partial(todays_fetch, warehouse, marketplace, scratch, tables)
        for marketplace in MARKETPLACES
    ]
    return run_concurrently(warehouse.spark, tasks)
