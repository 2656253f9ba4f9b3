"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions used in later filters.

    Spark pushes a filter through a projection by inlining the expression at every reference. It does not do so
    through a generator, so these columns are evaluated once per row.
    """
    return input_df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
