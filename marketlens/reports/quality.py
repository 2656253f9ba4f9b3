"""Data quality checks on the stored tables. They report issues but never fail a run."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, when

from marketlens.operators.joins import count_rows_by_key, skew_join, with_row_counts
from marketlens.operators.unions import union_all, union_labelled
from marketlens.reports.sellers import (
    ACCOUNT_KEY,
    ORDER_TABLES,
    PRODUCT_TABLES,
    get_row_owners,
    join_seller_accounts,
)
from marketlens.schemas import STORED_TABLES
from marketlens.settings import MALL_KEY
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse

# Issue messages used in the quality report.
_NO_ABLY_PRODUCTS_MESSAGE = "No products for Ably user "
_NO_CAFE24_PRODUCTS_MESSAGE = "No products for Cafe24 mall "
_NO_PRODUCT_DATA_MESSAGE = "No product data found across all platforms"

# Child table -> (foreign key column, parent table, parent column, columns that scope the key).
FOREIGN_KEYS = {
    "ably_sales": ("product_name", "ably_products", "product_name", ("user_id",)),
    "cafe24_orders": ("product_no", "cafe24_products", "product_no", MALL_KEY),
    "cafe24_products": ("category_no", "cafe24_categories", "category_no", MALL_KEY),
    "cafe24_categories": (
        "parent_category_no",
        "cafe24_categories",
        "category_no",
        MALL_KEY,
    ),
}


def _read_stored_tables(
    spark: SparkSession, source: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in table_names}


def _read_seller_accounts(spark: SparkSession, source: str) -> DataFrame:
    return join_seller_accounts(
        read_table(spark, source, "shop_accounts"), read_table(spark, source, "sellers")
    )


def compare_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return before and after row counts for each table and seller present in either snapshot."""
    snapshots = {
        count_column: union_labelled(
            {name: df.select("user_id") for name, df in tables.items()}, "table_name"
        )
        for count_column, tables in (("rows_before", before), ("rows_after", after))
    }
    return count_rows_by_key(snapshots, ["table_name", "user_id"])


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, "table_name")


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each of the six stored tables."""
    return _count_table_rows(_read_stored_tables(spark, source, STORED_TABLES))


def add_account_row_counts(
    accounts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the seller's `product_rows` and `order_rows` counts for the account's platform, across all their malls."""
    row_owners = {
        "product_rows": get_row_owners(tables, PRODUCT_TABLES),
        "order_rows": get_row_owners(tables, ORDER_TABLES),
    }
    return with_row_counts(accounts, row_owners, ACCOUNT_KEY)


def account_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Return stored row counts for every account: products, plus sales (Ably) or orders (Cafe24)."""
    tables = _read_stored_tables(
        spark, source, [*PRODUCT_TABLES.values(), *ORDER_TABLES.values()]
    )
    is_ably = col("platform") == "ably"
    return add_account_row_counts(_read_seller_accounts(spark, source), tables).select(
        "account_id",
        "platform",
        "user_id",
        "username",
        when(~is_ably, col("mall_id")).alias("mall_id"),
        "product_rows",
        when(is_ably, col("order_rows")).alias("sales_rows"),
        when(~is_ably, col("order_rows")).alias("order_rows"),
    )


def missing_products_issue() -> Column:
    """Return the message for an account with no products, else null. Missing sales are allowed: the shop may be new."""
    ably_message = concat(lit(_NO_ABLY_PRODUCTS_MESSAGE), "username")
    cafe24_message = concat_ws("", lit(_NO_CAFE24_PRODUCTS_MESSAGE), "mall_id")
    return when(
        col("product_rows") == 0,
        when(col("platform") == "ably", ably_message).otherwise(cafe24_message),
    )


def build_quality_findings(accounts: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Return a row per account with an `issue`, a global issue if no platform has products, and a pass/fail row."""
    account_issues = accounts.select(
        "account_id", col("issue").alias("message")
    ).filter("message IS NOT NULL")
    product_counts = table_counts.filter(
        col("table_name").isin(*PRODUCT_TABLES.values())
    )
    product_total = product_counts.agg(F.sum("row_count").alias("products"))
    global_issues = product_total.filter("products = 0").select(
        lit(_NO_PRODUCT_DATA_MESSAGE).alias("message")
    )
    issues = union_labelled(
        {"account": account_issues, "global": global_issues}, "kind"
    ).withColumn("issue_count", lit(1))
    verdict = issues.agg(
        lit("verdict").alias("kind"),
        when(count("*") == 0, "passed").otherwise("failed").alias("message"),
        count("*").alias("issue_count"),
    )
    return union_all([issues, verdict])


def quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and return the post-load quality report: accounts without products and the pass/fail result."""
    tables = _read_stored_tables(spark, source, PRODUCT_TABLES.values())
    accounts = with_row_counts(
        _read_seller_accounts(spark, source),
        {"product_rows": get_row_owners(tables, PRODUCT_TABLES)},
        ACCOUNT_KEY,
    )
    findings = build_quality_findings(
        accounts.withColumn("issue", missing_products_issue()),
        _count_table_rows(tables),
    )
    return Warehouse(spark, output).publish("quality_report", findings)


def build_run_report(
    table_counts: DataFrame, accounts: DataFrame, findings: DataFrame
) -> DataFrame:
    """Combine table and account row counts, issues and the verdict into one long-format (`item`, `figure`) report."""
    finding_items = findings.select(
        "kind",
        "account_id",
        col("message").alias("item"),
        col("issue_count").alias("figure"),
    )
    sections = {
        "account": accounts.unpivot(
            "account_id", ["product_rows", "order_rows"], "item", "figure"
        ),
        "table": table_counts.toDF("item", "figure"),
        "issue": finding_items.filter("kind != 'verdict'"),
        "verdict": finding_items.filter("kind = 'verdict'"),
    }
    return union_labelled(sections, "section").drop("kind")


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the stored rows whose non-null foreign key has no match in the parent table."""
    orphans = {}
    for name, (
        fk_column,
        parent_table,
        parent_column,
        scope_columns,
    ) in FOREIGN_KEYS.items():
        child_rows = tables[name].filter(col(fk_column).isNotNull())
        if name == "cafe24_categories":
            # Skip top-level categories: by design, their parent number matches no category.
            child_rows = child_rows.filter(col("category_depth") > 1)
        parent_keys = (
            tables[parent_table]
            .select(*scope_columns, col(parent_column).alias(fk_column))
            .distinct()
        )
        unmatched = skew_join(
            child_rows,
            parent_keys,
            [*scope_columns, fk_column],
            "left_anti",
            spread_by=["row_id"],
        )
        orphans[name] = unmatched.select(
            "row_id", "user_id", col(fk_column).cast("string").alias("missing_value")
        )
    return union_labelled(orphans, "table_name")


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored rows that reference a product or category the seller does not have."""
    return find_orphan_rows(
        _read_stored_tables(spark, source, [*FOREIGN_KEYS, "ably_products"])
    )
