"""Four-week revenue and demand forecasts, and demand-based reorder recommendations.

Most sellers and products have sales too sparse to fit a model per series, so the level is an exponentially weighted
daily average. This reduces to a weighted sum, which lets all series be fitted in a single aggregation.
"""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from marketlens.functions.numbers import null_to_zero, parse_stock, sum_or_zero
from marketlens.functions.text import has_text
from marketlens.functions.times import timestamp_ntz_literal
from marketlens.operators.joins import skew_join
from marketlens.operators.versions import latest
from marketlens.reports.listings import (
    LISTING_KEY,
    get_latest_listings,
    filter_paid_between,
)
from marketlens.reports.products import PRODUCT
from marketlens.reports.sales import compute_daily_revenue
from marketlens.settings import (
    CANCELLED_OR_RETURNED_PATTERN,
    DEFAULT_AS_OF,
    DEFAULT_LOADED_ON,
)
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 56
_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)

# By default, hold out the last four weeks for backtesting.
DEFAULT_CUTOFF = DEFAULT_AS_OF.date() - timedelta(HORIZON_DAYS)


def weighted_daily_rate(amount: Column) -> Column:
    """Aggregate `amount` into an exponentially weighted daily average before the cutoff. Missing days count as 0.

    The `day` column is the offset from the cutoff. A new series is averaged over its history plus one preceding
    horizon, so its first sale is not mistaken for a trend.
    """
    day = col("day")
    weighted_sum = sum_or_zero(amount * F.pow(lit(_DAILY_DECAY), -1 - day), day < 0)
    total_weight = (
        1 - F.pow(lit(_DAILY_DECAY), HORIZON_DAYS - least(F.min(day), lit(0)))
    ) / (1 - _DAILY_DECAY)
    return greatest(weighted_sum / total_weight, lit(0.0))


def _filter_to_horizon(lines: DataFrame, cutoff: date) -> DataFrame:
    return lines.filter(
        col("order_ts") < timestamp_ntz_literal(cutoff + timedelta(HORIZON_DAYS))
    )


def _compute_weekday_factors(daily_revenue: DataFrame) -> list[float]:
    """Compute day-of-week seasonality factors from the last year of revenue across all sellers."""
    last_year = daily_revenue.filter(col("day").between(-364, -1) & (col("sales") > 0))
    revenue = last_year.agg(
        *(sum_or_zero("sales", pmod("day", 7) == weekday) for weekday in range(7))
    ).first()
    return (
        [7 * amount / sum(revenue) for amount in revenue] if all(revenue) else [1.0] * 7
    )


def forecast_revenue(lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each existing seller's daily revenue for 28 days from `cutoff` as level times weekday factor.

    `baseline` is a seasonal naive forecast repeating the week before the cutoff, and `actual` is the observed revenue.
    """
    daily_revenue = compute_daily_revenue(_filter_to_horizon(lines, cutoff))
    daily_revenue = materialize(
        daily_revenue.withColumn("day", datediff("sale_date", lit(cutoff)))
    )
    last_five_weeks = map_from_entries(
        collect_list(when(col("day") >= -7, struct("day", "sales")))
    )
    seller_days = (
        daily_revenue.groupBy("user_id")
        .agg(
            F.min("day").alias("first_day"),
            weighted_daily_rate(col("sales")).alias("level"),
            last_five_weeks.alias("sales"),
        )
        .filter(col("first_day") < 0)
        .withColumn("day", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
    )
    weekday = col("day") % 7
    return seller_days.select(
        "user_id",
        date_add(lit(cutoff), "day").alias("sale_date"),
        null_to_zero(try_element_at("sales", "day")).alias("actual"),
        null_to_zero(try_element_at("sales", weekday - 7)).alias("baseline"),
        (
            col("level") * get(lit(_compute_weekday_factors(daily_revenue)), weekday)
        ).alias("forecast"),
    )


def _rmse(predicted: Column, actual: str) -> Column:
    return sqrt(avg(F.pow(predicted.cast("double") - col(actual), 2)))


def sales_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast every seller's daily revenue four weeks ahead. Writes the forecasts and `sales_forecast_errors`."""
    warehouse = Warehouse(spark, output)
    forecasts = warehouse.publish(
        "sales_forecast",
        forecast_revenue(read_table(spark, source, "order_ledger"), cutoff),
    )
    seller_metrics = forecasts.groupBy("user_id").agg(
        *(
            _rmse(col(name), "actual").alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ),
        *(F.sum(name).alias(f"{name}_total") for name in ("forecast", "actual")),
    )
    totals = (F.sum(name).alias(name) for name in seller_metrics.columns[1:])
    warehouse.publish(
        "sales_forecast_errors",
        seller_metrics.agg(count("*").alias("sellers"), *totals),
    )
    return forecasts


def forecast_demand(lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each existing product's units for 28 days from `cutoff`, with the previous 28 days as a baseline."""
    day = col("day")
    return (
        _filter_to_horizon(lines, cutoff)
        .filter(has_text("product_name") & (col("quantity") > 0))
        .withColumn("day", datediff(to_date("order_ts"), lit(cutoff)))
        .groupBy(*PRODUCT)
        .agg(
            F.min(day).alias("first_day"),
            sum_or_zero("quantity", day >= 0).alias("actual_units"),
            sum_or_zero("quantity", day.between(-HORIZON_DAYS, -1)).alias(
                "baseline_units"
            ),
            (weighted_daily_rate(col("quantity")) * HORIZON_DAYS).alias(
                "forecast_units"
            ),
        )
        .filter(col("first_day") < 0)
        .drop("first_day")
    )


def product_demand_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each product's units for four weeks. Writes the forecasts and `product_demand_errors`."""
    warehouse = Warehouse(spark, output)
    lines = read_table(spark, source, "order_ledger")
    forecasts = warehouse.publish(
        "product_demand_forecast", forecast_demand(lines, cutoff)
    )
    predictions = {
        "forecast": col("forecast_units"),
        "baseline": col("baseline_units"),
        "zero": lit(0),
    }
    errors = (
        _rmse(units, "actual_units").alias(f"{name}_error")
        for name, units in predictions.items()
    )
    warehouse.publish(
        "product_demand_errors", forecasts.agg(count("*").alias("products"), *errors)
    )
    return forecasts


def forecast_listing_demand(
    products: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return each Ably listing's stock and the mean and variance of its daily demand, forecast from the last year.

    Cancelled and returned order lines are excluded. Demand is split equally among listings with the same name.
    """
    line_key = ["user_id", "product_order_number"]
    lines = latest(
        sales.select(
            "row_id", *line_key, "product_name", "payment_date", "order_status"
        ),
        line_key,
    )
    valid_lines = lines.filter(
        ~coalesce(col("order_status").rlike(CANCELLED_OR_RETURNED_PATTERN), lit(False))
    )
    units = col("count").cast("double")
    demand = (
        filter_paid_between(valid_lines, today - timedelta(365), today)
        .groupBy(*PRODUCT, datediff(to_date("payment_date"), lit(today)).alias("day"))
        .count()
        .groupBy(*PRODUCT)
        .agg(
            weighted_daily_rate(units).alias("mean"),
            weighted_daily_rate(units * units).alias("mean_square"),
        )
    )
    listings = get_latest_listings(products, "stock")
    demand_with_counts = demand.join(
        listings.groupBy(*PRODUCT).agg(count("*").alias("listings")), list(PRODUCT)
    )
    rate = null_to_zero(col("mean") / col("listings"))
    # Orders arrive at random, so use the Poisson variance (equal to the mean) as a lower bound.
    variance = greatest((col("mean_square") - col("mean") ** 2) / col("listings"), rate)
    return skew_join(
        listings, demand_with_counts, PRODUCT, "left", probe=products
    ).select(
        *LISTING_KEY,
        "product_name",
        parse_stock(col("stock")).alias("stock_units"),
        rate.alias("daily_demand"),
        variance.alias("daily_variance"),
    )


def build_reorder_plan(
    demand: DataFrame,
    today: date,
    lead_days: int,
    review_days: int,
    service_level: float,
) -> DataFrame:
    """Compute the reorder date and quantity for each listing.

    The reorder point is the expected lead-time demand plus safety stock for the service level. The order quantity
    also covers the review period. `action` is 'order_now', 'order_later', 'overstocked' (over a year until reorder),
    'no_demand' (under one unit a year) or 'not_tracked' (stock is unlimited or cannot be parsed).
    """
    stock = col("stock_units")
    rate = col("daily_demand")
    reorder_point = col("reorder_point")
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(
        col("daily_variance") * lead_days
    )
    days_until_reorder = try_divide(greatest(stock - reorder_point, lit(0)), rate)
    action = (
        when(stock.isNull(), "not_tracked")
        .when(rate * 365 < 1, "no_demand")
        .when(stock <= reorder_point, "order_now")
        .when(days_until_reorder <= 365, "order_later")
        .otherwise("overstocked")
    )
    needs_reorder = col("action").isin("order_now", "order_later")
    reorder_units = (
        reorder_point + ceil(rate * review_days) - least(stock, reorder_point)
    )
    return (
        demand.withColumns(
            {
                "safety_stock": safety_stock,
                "reorder_point": ceil(rate * lead_days + safety_stock),
            }
        )
        .withColumn("action", action)
        .withColumn(
            "reorder_date",
            date_add(lit(today), when(needs_reorder, days_until_reorder).cast("int")),
        )
        .withColumn("reorder_units", when(needs_reorder, reorder_units).otherwise(0))
        .drop("daily_variance")
    )


def stock_optimisation(
    spark: SparkSession,
    source: str,
    loaded_on: date = DEFAULT_LOADED_ON,
    lead_days: int = 7,
    review_days: int = HORIZON_DAYS,
    service_level: float = 0.95,
) -> DataFrame:
    """Recommend a reorder date and quantity for each Ably product, as of the date its stock data was loaded."""
    products = read_table(spark, source, "ably_products")
    sales = read_table(spark, source, "ably_sales")
    return build_reorder_plan(
        forecast_listing_demand(products, sales, loaded_on),
        loaded_on,
        lead_days,
        review_days,
        service_level,
    )
