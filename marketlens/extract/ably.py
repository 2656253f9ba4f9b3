"""Parse Ably seller pages. A page's first table holds the headers and its second the data, mapped by position."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode_outer, size, struct, when

from marketlens.functions.html import extract_nth_table, extract_table_cells
from marketlens.functions.numbers import parse_count, parse_won
from marketlens.functions.times import parse_timestamp
from marketlens.schemas import data_columns
from marketlens.sources.tables import read_landing

# A row's position in the source; rows that arrived later have higher values.
POSITION_COLUMNS = ("page_id", "row_no")


@dataclass(frozen=True)
class TableLayout:
    """The target column for each cell in a row (None skips the cell) and the parsers for non-string columns."""

    cells: tuple[str | None, ...]
    parsers: dict[str, Callable[[Column], Column]]

    def _text(self, column: str) -> Column:
        return get("cells", self.cells.index(column))

    def _value(self, column: str) -> Column:
        return (
            self.parsers[column](self._text(column))
            if column in self.parsers
            else self._text(column)
        )

    def columns(self) -> list[Column]:
        """Return the typed columns parsed from `cells`."""
        return [self._value(name).alias(name) for name in self.cells if name]

    def fault(self) -> Column:
        """Return the rejection reason for `cells`, or null if the row is valid. Empty cells are allowed."""
        parse_failures = (
            self._text(name).isNotNull() & self._value(name).isNull()
            for name in self.parsers
        )
        return when(size("cells") != len(self.cells), "cell_count").when(
            reduce(or_, parse_failures), "bad_value"
        )


# Cell layouts for the two page types, from left to right.
TABLE_LAYOUTS = {
    "sales": TableLayout(
        cells=(
            "payment_date",
            "product_order_number",
            "order_number",
            "product_name",
            "option_text",
            "total",
            "order_name",
            "phone_number",
            "order_status",
        ),
        parsers={"payment_date": parse_timestamp, "total": parse_won},
    ),
    "products": TableLayout(
        cells=(
            None,
            "product_number",
            None,
            None,
            None,
            "product_name",
            "price",
            "discount_period",
            "discount_price",
            "registration_date",
            "status_display",
            "stock",
            None,
            "total_review",
            "parcel",
            "return_shipping_cost",
            "extra_shipping_cost",
        ),
        parsers={
            "price": parse_won,
            "registration_date": parse_timestamp,
            "total_review": parse_count,
            "return_shipping_cost": parse_won,
            "extra_shipping_cost": parse_won,
        },
    ),
}


def extract_data_table(html: Column) -> Column:
    """Return the data table's markup, or null if the page has none (e.g. a login page)."""
    return extract_nth_table(html, 1)


def explode_page_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per table row, with a 1-based `row_no` and `cells`.

    A page with no rows yields one row with both null; `has_table` distinguishes an empty table from a missing one.
    """
    page_cols = ["user_id", "entity", "page_id"]
    return (
        pages.select(*page_cols, extract_data_table(col("html")).alias("table"))
        .withColumn("has_table", col("table").isNotNull())
        .select(
            *page_cols,
            "has_table",
            posexplode_outer(extract_table_cells(col("table"))).alias("index", "cells")
        )
        .select(*page_cols, "has_table", (col("index") + 1).alias("row_no"), "cells")
    )


def check_pages(
    pages: DataFrame, entities: Sequence[str] = tuple(TABLE_LAYOUTS)
) -> DataFrame:
    """Validate the rows of the given entities' pages, adding a rejection `reason` that is null for valid rows."""
    reason = when(~col("has_table"), "no_table").when(col("row_no").isNull(), None)
    for entity in entities:
        reason = reason.when(col("entity") == entity, TABLE_LAYOUTS[entity].fault())
    rows_df = explode_page_rows(pages.filter(col("entity").isin(*entities)))
    return rows_df.select(
        "user_id", "entity", *POSITION_COLUMNS, reason.alias("reason"), "cells"
    )


def distinct_rows(
    pages: DataFrame, entities: Sequence[str] = tuple(TABLE_LAYOUTS)
) -> DataFrame:
    """Run `check_pages` and remove duplicates caused by pagination, keeping each row's latest position.

    Rows are compared per seller on all cells, including skipped ones. Invalid rows are kept even if duplicated.
    """
    error_position = when(col("reason").isNotNull(), struct(*POSITION_COLUMNS))
    return (
        check_pages(pages, entities)
        .groupBy("user_id", "entity", "reason", "cells", error_position)
        .agg(F.max(struct(*POSITION_COLUMNS)).alias("seen"))
        .select("user_id", "entity", "seen.*", "reason", "cells")
    )


def get_valid_rows(distinct: DataFrame, entity: str) -> DataFrame:
    """Return an entity's valid rows from the output of `distinct_rows`, with typed columns and source position."""
    is_valid = (
        (col("entity") == entity) & col("reason").isNull() & col("cells").isNotNull()
    )
    return distinct.filter(is_valid).select(
        "user_id", *TABLE_LAYOUTS[entity].columns(), *POSITION_COLUMNS
    )


def sales(distinct: DataFrame) -> DataFrame:
    """Return the rows for the `ably_sales` table."""
    return get_valid_rows(distinct, "sales")


def products(distinct: DataFrame) -> DataFrame:
    """Return the rows for the `ably_products` table."""
    return get_valid_rows(distinct, "products")


def ably_sales_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract typed order lines from all sellers' saved sales pages, dropping invalid rows."""
    deduplicated_df = distinct_rows(
        read_landing(spark, source, "ably_pages"), ["sales"]
    )
    return sales(deduplicated_df).select(*data_columns("ably_sales"))


def ably_products_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract typed products from all sellers' saved product pages, dropping invalid rows."""
    deduplicated_df = distinct_rows(
        read_landing(spark, source, "ably_pages"), ["products"]
    )
    return products(deduplicated_df).select(*data_columns("ably_products"))
