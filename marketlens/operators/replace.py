"""Delete and replace rows by key, as pure DataFrame transformations."""

from pyspark.sql import DataFrame

from marketlens.operators.joins import skew_join


def exclude_keys(existing_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the existing rows with no match in `keys`, using an anti join on all columns of `keys`."""
    spread_by = ["row_id"] if "row_id" in existing_df.columns else None
    return skew_join(
        existing_df, keys, keys.columns, "left_anti", spread_by=spread_by
    ).select(*existing_df.columns)


def replace_rows(
    existing_df: DataFrame, keys: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Replace all rows matching `keys` with `new_df`. Keys with no replacement rows are deleted."""
    return exclude_keys(existing_df, keys).unionByName(
        new_df.select(*existing_df.columns)
    )
