"""Input data profiling, to detect schema drift and data quality problems in marketplace responses and feeds."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    grouping,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from marketlens.extract.cafe24 import extract_payload_json
from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.times import format_month, truncate_to_month
from marketlens.operators.joins import skew_join
from marketlens.schemas import data_columns
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import read_landing, read_table

LINE_COLUMNS = data_columns("unified_orders")


def _parse_record_fields(responses: DataFrame) -> DataFrame:
    """Parse each record into a map of top-level field names to strings. Only a JSON null yields a null value."""
    payloads = responses.select(
        "entity", extract_payload_json(col("body"), col("entity")).alias("payload")
    )
    elements = from_json("payload", "array<string>")
    json_strings = when(col("entity") == "product", array("payload")).otherwise(
        elements
    )
    json_objects = payloads.select(
        "entity", explode(json_strings).alias("text")
    ).filter(col("text").startswith("{"))
    return json_objects.select(
        "entity", from_json("text", "map<string,string>").alias("record")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count, per entity and top-level field, all records, those with the field and those where it is non-null."""

    def build_field_struct(field_name: Column) -> Column:
        return struct(
            field_name.alias("field_name"),
            try_element_at("record", field_name).isNotNull().alias("filled"),
        )

    # Also count each record under a null field name, to get the entity's total in the same pass.
    field_names = array_append(
        array_distinct(map_keys("record")), lit(None).cast("string")
    )
    counts = materialize(
        _parse_record_fields(responses)
        .select("entity", inline(transform(field_names, build_field_struct)))
        .groupBy("entity", "field_name")
        .agg(
            count("*").alias("present_count"), count_if("filled").alias("filled_count")
        )
    )
    entity_totals = counts.filter("field_name IS NULL").select(
        "entity", col("present_count").alias("record_count")
    )
    field_stats = skew_join(
        counts.filter("field_name IS NOT NULL"), entity_totals, ["entity"]
    )
    return field_stats.select(
        "entity", "field_name", "record_count", "present_count", "filled_count"
    )


def response_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the fields present in Cafe24 records, including undeclared ones, to detect schema drift in the API."""
    return profile_fields(read_landing(spark, source, "cafe24_responses"))


def profile_columns(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute null, empty and exact distinct counts per group and column.

    One grouping set per column counts each of its values, with all other columns null. This distributes a large group
    across the cluster and keeps the second aggregation cheap.
    """
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[by, name] for name in columns], by, *columns).agg(
        column_name.alias("column_name"), count("*").alias("count")
    )
    is_not_null = reduce(or_, (col(name).isNotNull() for name in columns))
    is_empty = reduce(
        or_,
        (col(name) == "" for name in columns if (name, "string") in df.dtypes),
        lit(False),
    )
    return value_counts.groupBy(by, "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero("count", ~is_not_null).alias("null_count"),
        sum_or_zero("count", is_empty).alias("empty_count"),
        count_if(is_not_null).alias("distinct_count"),
    )


def ledger_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null, empty and distinct values in each ledger column, per platform."""
    columns = [name for name in LINE_COLUMNS if name not in ("user_id", "platform")]
    return profile_columns(
        read_table(spark, source, "order_ledger"), "platform", columns
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Compute line counts and revenue per platform and month, both in total and from duplicate lines."""
    occurrences = col("count")
    price = col("sale_price")
    monthly_totals = (
        lines.groupBy(*LINE_COLUMNS)
        .count()
        .groupBy("platform", truncate_to_month("order_ts").alias("sales_month"))
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(occurrences - 1).alias("repeated_lines"),
            sum_or_zero(occurrences * price).alias("sales"),
            sum_or_zero((occurrences - 1) * price).alias("repeated_sales"),
        )
    )
    return monthly_totals.withColumn("sales_month", format_month("sales_month"))


def ledger_redeliveries(spark: SparkSession, source: str) -> DataFrame:
    """Report how much the dashboard may overstate revenue, since it does not deduplicate redelivered lines."""
    return repeated_lines(read_table(spark, source, "order_ledger"))
