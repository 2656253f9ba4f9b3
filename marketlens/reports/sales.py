"""Time series reports on each seller's sales.

Order lines are pre-aggregated by seller and day or month, so window partitions hold one row per calendar period
regardless of the seller's order volume.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    months_between,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from marketlens.functions.numbers import to_wide_decimal, null_to_zero, sum_or_zero
from marketlens.functions.times import (
    PERIODS,
    format_month,
    truncate_to_month,
    subtract_months,
    timestamp_ntz_literal,
)
from marketlens.reports.figures import filter_dated_lines, add_line_metrics, totals
from marketlens.settings import DEFAULT_AS_OF
from marketlens.sources.tables import read_table

BASELINE_DAYS = 28
MIN_ACTIVE_DAYS = 14
ANOMALY_Z_THRESHOLD = 3

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _aggregate_revenue(lines: DataFrame, period: Column) -> DataFrame:
    return (
        filter_dated_lines(lines)
        .groupBy("user_id", period)
        .agg(sum_or_zero("sale_price").alias("sales"))
    )


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Return `sales` per seller and `sale_date`, omitting days with no order lines."""
    return _aggregate_revenue(lines, to_date("order_ts").alias("sale_date"))


def compute_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return `sales` per seller and `month`, omitting months with no order lines."""
    return _aggregate_revenue(lines, truncate_to_month("order_ts").alias("month"))


def rollup_calendar_totals(lines: DataFrame) -> DataFrame:
    """Roll up each seller's daily metrics by calendar day, week (starting Monday), month and year."""
    daily_totals = totals(
        add_line_metrics(filter_dated_lines(lines)),
        "user_id",
        to_date("order_ts").alias("day"),
    )
    period_starts = {
        grain: col("day") if grain == "day" else trunc("day", grain)
        for grain in PERIODS
    }
    grains = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return totals(
        daily_totals.select("*", inline(array(*grains))),
        "user_id",
        "grain",
        "period_start",
    )


def sales_by_calendar_period(spark: SparkSession, source: str) -> DataFrame:
    """Report each seller's revenue, orders and returns by day, week, month and year over their full history."""
    return rollup_calendar_totals(read_table(spark, source, "order_ledger"))


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute each seller's monthly revenue and growth, zero-filling gaps. Growth is null unless its base is positive."""
    seller_window = Window.partitionBy("user_id").orderBy("month")
    gap_months = null_to_zero(
        months_between(lead("month").over(seller_window), "month").cast("int") - 1
    )
    monthly_revenue = (
        compute_monthly_revenue(lines)
        .withColumn("silent_after", gap_months)
        .withColumn("step", explode(sequence(lit(0), "silent_after")))
        .withColumn("month", add_months("month", "step"))
        .withColumn("sales", when(col("step") == 0, col("sales")).otherwise(0))
    )

    def compute_growth_rate(lag_months: int) -> Column:
        prior_sales = lag("sales", lag_months).over(seller_window)
        return when(
            prior_sales > 0, try_divide(col("sales") - prior_sales, prior_sales)
        )

    return monthly_revenue.select(
        "user_id",
        format_month("month").alias("sales_month"),
        "sales",
        F.sum("sales")
        .over(Window.partitionBy("user_id", year("month")).orderBy("month"))
        .alias("year_to_date"),
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
    )


def sales_growth(spark: SparkSession, source: str) -> DataFrame:
    """Report each seller's monthly and year-to-date revenue with month-over-month and year-over-year growth."""
    return compute_monthly_growth(read_table(spark, source, "order_ledger"))


def detect_revenue_anomalies(lines: DataFrame) -> DataFrame:
    """Flag daily revenue outliers by z-score against the previous 28 days, counting days without sales as 0.

    The comparison uses exact integer arithmetic, so rounding never flags a day that is exactly at the threshold.
    """
    baseline_window = (
        Window.partitionBy("user_id").orderBy("day_no").rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_revenue = compute_daily_revenue(lines).withColumns(
        {
            "day_no": unix_date("sale_date"),
            "square": to_wide_decimal("sales") * col("sales"),
        }
    )
    daily_revenue = daily_revenue.withColumns(
        {
            "total": null_to_zero(F.sum("sales").over(baseline_window)),
            "squares": null_to_zero(F.sum("square").over(baseline_window)),
            "active_days": count("*").over(baseline_window).cast("int"),
        }
    )
    # Scale the variance by BASELINE_DAYS**2 and the deviation from the mean by BASELINE_DAYS to keep both integers.
    scaled_variance = col("squares") * BASELINE_DAYS - to_wide_decimal("total") * col(
        "total"
    )
    scaled_deviation = to_wide_decimal("sales") * BASELINE_DAYS - col("total")
    exceeds_threshold = (
        scaled_deviation * scaled_deviation > scaled_variance * ANOMALY_Z_THRESHOLD**2
    )
    return daily_revenue.select(
        "user_id",
        "sale_date",
        "sales",
        (col("total") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_stddev"),
        "active_days",
        (exceeds_threshold & (col("active_days") >= MIN_ACTIVE_DAYS)).alias("unusual"),
    )


def daily_sales_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag days on which a regularly active seller's revenue is an outlier relative to their previous four weeks."""
    return detect_revenue_anomalies(read_table(spark, source, "order_ledger"))


def fit_linear_trends(lines: DataFrame, today: date, months: int = 12) -> DataFrame:
    """Fit a least-squares line to each seller's revenue over the last `months` full months, indexed from 0.

    A month without sales contributes nothing to the regression sums, so it counts as 0 without gap filling.
    """
    end = today.replace(day=1)
    start = subtract_months(end, months)
    recent_lines = lines.filter(
        (col("order_ts") >= timestamp_ntz_literal(start))
        & (col("order_ts") < timestamp_ntz_literal(end))
    )
    # The mean-centred month index, doubled so that every sum stays an integer.
    offset = 2 * months_between("month", lit(start)).cast("int") - (months - 1)
    offset_sum_squares = sum((2 * month - (months - 1)) ** 2 for month in range(months))
    sales = to_wide_decimal("sales")
    regression_stats = (
        compute_monthly_revenue(recent_lines)
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("active_months"),
            (F.sum("sales") / months).alias("mean"),
            F.sum(sales * offset).cast("double").alias("moment"),
            (
                (F.sum(sales * sales) * months - F.sum(sales) * F.sum(sales)).cast(
                    "double"
                )
                / months
            ).alias("variation"),
        )
    )
    slope = 2 * col("moment") / offset_sum_squares
    return regression_stats.select(
        "user_id",
        "active_months",
        slope.alias("slope"),
        (col("mean") - slope * ((months - 1) / 2)).alias("intercept"),
        (col("mean") + slope * ((months + 1) / 2)).alias("next_month"),
        try_divide(
            col("moment") * col("moment") / offset_sum_squares, "variation"
        ).alias("r_squared"),
    )


def sales_trend(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a linear trend to each seller's last twelve full months of revenue and forecast the next month."""
    return fit_linear_trends(read_table(spark, source, "order_ledger"), as_of.date())


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate order value quantiles per seller and overall (null user_id), merging small sketches across tasks."""
    priced_lines = lines.filter(
        col("order_no").isNotNull() & col("sale_price").isNotNull()
    )
    orders = priced_lines.groupBy("user_id", "order_no").agg(
        F.sum("sale_price").alias("value")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    order_stats = orders.rollup("user_id").agg(
        count("*").alias("order_count"), quantiles.alias("quantiles")
    )
    return order_stats.select(
        "user_id",
        "order_count",
        *(
            get("quantiles", i).alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per seller and across all sellers."""
    return estimate_order_value_quantiles(read_table(spark, source, "order_ledger"))
