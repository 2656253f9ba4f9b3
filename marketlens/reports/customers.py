"""Customer reports for Cafe24 malls: RFM scoring, cohort retention and identity resolution."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    lower,
    months_between,
    posexplode,
    trim,
    when,
)

from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.text import spaces_to_null
from marketlens.functions.times import format_month, truncate_to_month
from marketlens.operators.graphs import connected_components
from marketlens.operators.joins import skew_join
from marketlens.operators.ranking import with_running_total
from marketlens.reports.malls import get_uncancelled_orders
from marketlens.settings import DEFAULT_AS_OF, MALL_KEY
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import read_table

MEMBER_KEY = (*MALL_KEY, "member_id")
RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def filter_member_orders(orders: DataFrame) -> DataFrame:
    """Return uncancelled orders that have an order date, excluding guest orders."""
    uncancelled = get_uncancelled_orders(
        orders, "member_id", "order_date", "payment_amount"
    )
    return uncancelled.filter(
        col("order_date").isNotNull() & spaces_to_null(col("member_id")).isNotNull()
    )


def compute_rfm_metrics(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each member's days since last order, order count and total amount paid."""
    return (
        filter_member_orders(orders)
        .groupBy(*MEMBER_KEY)
        .agg(
            datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("payment_amount").alias("monetary"),
        )
    )


def score_members(members: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of the mall's members with a strictly worse value.

    The shares come from a running total over each mall's distinct values, which avoids a full sort of a large mall.
    """
    members = materialize(members)
    rfm_values = array(-col("recency_days"), col("frequency"), col("monetary"))
    unpivoted = members.select("*", posexplode(rfm_values).alias("measure", "merit"))
    value_key = [*MALL_KEY, "measure", "merit"]
    cumulative_counts = with_running_total(
        unpivoted.groupBy(*value_key).count(),
        [*MALL_KEY, "measure"],
        [col("merit")],
        col("count"),
    )
    scores = cumulative_counts.select(
        *value_key, expr("1 + (5 * before) div total").cast("int").alias("score")
    )
    score_columns = (
        F.max(when(col("measure") == i, col("score"))).alias(f"{prefix}_score")
        for i, prefix in enumerate("rfm")
    )
    return (
        skew_join(unpivoted, scores, value_key, spread_by=["member_id"])
        .groupBy(*members.columns)
        .agg(*score_columns)
    )


def customer_rfm(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score each mall's members by recency, frequency and monetary value."""
    return score_members(
        compute_rfm_metrics(read_table(spark, source, "cafe24_orders"), as_of.date())
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active members, retention and revenue per mall, first-order cohort and month.

    Both windows run on monthly aggregates, so each window partition has at most one row per month.
    """
    cohort_activity = (
        filter_member_orders(orders)
        .groupBy(*MEMBER_KEY, truncate_to_month("order_date").alias("month"))
        .agg(F.sum("payment_amount").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(*MEMBER_KEY)))
        .groupBy(*MALL_KEY, "cohort", "month")
        .agg(count("*").alias("active_members"), sum_or_zero("sales").alias("sales"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy(*MALL_KEY, "cohort")),
        )
    )
    return cohort_activity.select(
        *MALL_KEY,
        format_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "active_members",
        "cohort_size",
        (col("active_members") / col("cohort_size")).alias("retention"),
        "sales",
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report how many members of each mall's monthly cohorts order again in later months."""
    return compute_cohort_retention(read_table(spark, source, "cafe24_orders"))


def resolve_customer_ids(orders: DataFrame) -> DataFrame:
    """Assign each order row a customer id: the lowest row id transitively linked to it by member id or email.

    Each member id and each email is represented by the first row that contains it. An order links those two rows, so
    the graph has one edge per distinct combination, regardless of how many orders share it.
    """
    identifiers = orders.select(
        "row_id",
        *MALL_KEY,
        spaces_to_null(col("member_id")).alias("member_id"),
        lower(trim(spaces_to_null(col("member_email")))).alias("email"),
    )
    linked = identifiers
    for id_column, join_keys in (
        ("by_member", MEMBER_KEY),
        ("by_email", ("user_id", "email")),
    ):
        first_row_ids = identifiers.groupBy(*join_keys).agg(
            F.min("row_id").alias(id_column)
        )
        linked = skew_join(
            linked,
            first_row_ids,
            join_keys,
            "left",
            spread_by=["row_id"],
            probe=identifiers,
        )
    node = coalesce("by_member", "by_email", "row_id").alias("node")
    linked = materialize(linked.select("row_id", "user_id", node, "by_email"))
    components = connected_components(linked.select("node", "by_email"))
    resolved = skew_join(
        linked, components, ["node"], "left", spread_by=["row_id"]
    ).select("row_id", "user_id", coalesce("root", "node").alias("customer_id"))
    row_counts = resolved.groupBy("customer_id").agg(count("*").alias("customer_rows"))
    return skew_join(resolved, row_counts, ["customer_id"]).select(
        *resolved.columns, "customer_rows"
    )


def customer_identity(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each seller's Cafe24 orders to customers using shared member ids and emails."""
    return resolve_customer_ids(read_table(spark, source, "cafe24_orders"))
