"""Dashboard panels and the jobs that build them.

Panel functions take order lines that are already filtered to a period and cover all sellers by default. For additive
panels, `by=["user_id"]` computes per-seller results in a single pass. Each job's `lines` parameter names the table
to read: the ledger, or 'unified_orders' for the data collected by the daily run.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from marketlens.functions.numbers import null_to_zero, with_thousands
from marketlens.functions.text import dash_if_missing
from marketlens.functions.times import (
    epoch_micros,
    format_month,
    truncate_to_month,
    time_text,
)
from marketlens.operators.ranking import with_global_rank
from marketlens.operators.unions import union_all
from marketlens.reports.figures import (
    METRIC_COLUMNS,
    explode_periods,
    add_line_metrics,
    aggregate_by_platform,
    filter_trailing_period,
)
from marketlens.settings import ALL, DEFAULT_AS_OF, HOMEPAGE, LEDGER_TABLE, PLATFORMS
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table

DETAIL_COLUMNS = (
    "platform",
    "order_no",
    "status",
    "order_ts",
    "customer_name",
    "product_name",
    "quantity",
    "sale_price",
    "profit",
)


def add_monthly_metrics(lines: DataFrame) -> DataFrame:
    """Add the metric columns and `month` to order lines, as input for the additive panels."""
    return add_line_metrics(lines).withColumn("month", truncate_to_month("order_ts"))


def key_figures(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, orders and returns per platform and overall, and format the revenue for display."""
    return aggregate_by_platform(metrics, by).withColumn(
        "sales_text", with_thousands(col("sales"))
    )


def compute_revenue_trend(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue for each month that has order lines. Revenue is null if none of the month's lines has a price."""
    monthly_totals = metrics.groupBy(*by, "month").agg(F.sum("sales").alias("sales"))
    return monthly_totals.select(
        *by, format_month("month").alias("sales_month"), "sales"
    )


def platform_trend(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each platform's revenue for every month in which any platform has an order line."""
    monthly_totals = aggregate_by_platform(
        metrics, [*by, "month"], ["sales"], PLATFORMS
    )
    return monthly_totals.select(
        *by, format_month("month").alias("sales_month"), "platform", "sales"
    )


def build_chart_series(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build aligned arrays of month labels and revenue, per platform and overall, with one element per month."""
    points = sort_array(
        collect_list(struct("month", format_month("month").alias("label"), "sales"))
    )
    series = (
        aggregate_by_platform(metrics, [*by, "month"], ["sales"])
        .groupBy(*by, "platform")
        .agg(points.alias("points"))
    )
    return series.select(
        *by,
        "platform",
        col("points.label").alias("month_labels"),
        col("points.sales").alias("totals")
    )


def compute_platform_shares(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count orders for every platform value in the data. The home page is labelled 'Cafe24', as sellers know it."""
    label = when(col("platform") == HOMEPAGE, "Cafe24").otherwise(col("platform"))
    counts = metrics.groupBy(*by, "platform").agg(
        F.sum("order_count").alias("order_count")
    )
    return counts.select(*by, "platform", label.alias("platform_label"), "order_count")


def compute_product_shares(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines with a non-null quantity per platform and product name."""
    known_platform_lines = lines.filter(col("platform").isin(*PLATFORMS))
    return known_platform_lines.groupBy(*by, "platform", "product_name").agg(
        count("quantity").alias("line_count")
    )


def rank_order_details(
    lines: DataFrame, scratch: Scratch, by: Sequence[str] = ()
) -> DataFrame:
    """Return the display columns of stored lines, newest first, with `recency_rank` (1 + the number of later lines)."""
    return with_global_rank(
        lines.select(*by, *DETAIL_COLUMNS),
        -epoch_micros(col("order_ts")),
        "recency_rank",
        scratch,
        by,
    )


def build_order_tabs(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the three platforms' lines for display, with '-' for missing text and 0 for missing numbers."""
    text_columns = {
        name: dash_if_missing(col(name))
        for name in ("order_no", "status", "customer_name", "product_name")
    }
    numeric_columns = {
        name: null_to_zero(name) for name in ("quantity", "sale_price", "profit")
    }
    return (
        lines.filter(col("platform").isin(*PLATFORMS))
        .select(*by, *DETAIL_COLUMNS)
        .withColumns(
            text_columns | numeric_columns | {"order_ts": time_text(col("order_ts"))}
        )
        .withColumnRenamed("order_ts", "order_time")
    )


def build_aggregate_panels(
    lines: DataFrame,
    periods: Sequence[str],
    as_of: datetime,
    scratch: Scratch,
    owners: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build all additive panels per period, and per owner if `owners` is given. Trends cover the trailing year."""
    owners = lines.sparkSession.range(1).select() if owners is None else owners
    by = owners.columns
    by_period = [*owners.columns, "period"]
    grouped = add_monthly_metrics(
        explode_periods(lines, [*periods, "year"], as_of)
    ).groupBy(*by_period, "platform", "month")
    monthly_totals = scratch.keep(
        grouped.agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
    )
    period_totals = monthly_totals.filter(col("period").isin(*periods))
    year_totals = monthly_totals.filter(col("period") == "year")
    # Add a placeholder row with null metrics for each period, so that periods without sales show zeros.
    period_spine = owners.withColumn("period", explode(lit(list(periods))))
    return {
        "key_figures": key_figures(union_all([period_totals, period_spine]), by_period),
        "trend": compute_revenue_trend(year_totals, by),
        "platform_trend": platform_trend(year_totals, by),
        "platform_mix": compute_platform_shares(period_totals, by_period),
        "product_mix": compute_product_shares(
            explode_periods(lines, periods, as_of), by_period
        ),
    }


def flatten_panels(
    panels: Mapping[str, DataFrame], periods: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Flatten `build_aggregate_panels` output to one `figure` per `period`, `panel`, `platform` and `label`."""
    id_columns = [*by, "period", "platform"]
    trends = union_all(
        [panels["platform_trend"], panels["trend"].withColumn("platform", lit(ALL))]
    )
    panel_specs = {
        "trend": (
            trends.withColumn("period", explode(lit(list(periods)))),
            "sales_month",
            "sales",
        ),
        "platform_mix": (panels["platform_mix"], "platform_label", "order_count"),
        "product_mix": (panels["product_mix"], "product_name", "line_count"),
    }
    panel_dfs = [
        df.select(
            *id_columns,
            lit(panel).alias("panel"),
            col(label_column).alias("label"),
            col(value_column).alias("figure")
        )
        for panel, (df, label_column, value_column) in panel_specs.items()
    ]
    panel_dfs.append(
        panels["key_figures"].unpivot(
            id_columns, list(METRIC_COLUMNS), "panel", "figure"
        )
    )
    return union_all(panel_dfs).select(
        *by, "period", "panel", "platform", "label", "figure"
    )


def read_period(
    spark: SparkSession,
    source: str,
    period: str,
    as_of: datetime,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Read the order lines of a trailing period from the table named by `lines`."""
    return filter_trailing_period(read_table(spark, source, lines), period, as_of)


def dashboard_kpis(
    spark: SparkSession,
    source: str,
    period: str = "year",
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Report revenue, orders and returns for the trailing period, per platform and overall."""
    return key_figures(
        add_line_metrics(read_period(spark, source, period, as_of, lines))
    )


def monthly_sales(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Report monthly revenue over the trailing year, for the main chart."""
    return compute_revenue_trend(
        add_monthly_metrics(read_period(spark, source, "year", as_of, lines))
    )


def monthly_sales_by_platform(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Report each platform's monthly revenue over the trailing year, zero-filled where a platform has no sales."""
    return platform_trend(
        add_monthly_metrics(read_period(spark, source, "year", as_of, lines))
    )


def seller_chart_series(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Report each seller's monthly revenue over the trailing year as label and value arrays for charting."""
    return build_chart_series(
        add_monthly_metrics(read_period(spark, source, "year", as_of, lines)),
        ["user_id"],
    )


def platform_mix(
    spark: SparkSession,
    source: str,
    period: str = "year",
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Count orders for every platform found in the trailing period, for the overview pie chart."""
    return compute_platform_shares(
        add_line_metrics(read_period(spark, source, period, as_of, lines))
    )


def product_mix(
    spark: SparkSession,
    source: str,
    period: str = "year",
    as_of: datetime = DEFAULT_AS_OF,
    lines: str = LEDGER_TABLE,
) -> DataFrame:
    """Count order lines per platform and product in the trailing period, for the product pie charts."""
    return compute_product_shares(read_period(spark, source, period, as_of, lines))
