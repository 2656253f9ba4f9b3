"""Deduplicate records to their latest version and compare stored versions with incoming ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest row per key according to `order`. Rows with a null in any key column are dropped.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of the duplicate count.
    Select only the columns you need beforehand, because every column is shuffled.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    keyed_df = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return (
        keyed_df.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_winner.*")
        .select(*rows.columns)
    )


def compare_versions(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    incoming_order: Sequence[str],
) -> DataFrame:
    """Full outer join the latest stored and incoming `value_cols` per key, as the structs `old` and `new`.

    A struct is null if the key is missing on that side. The join reuses the partitioning of the two aggregates.
    """
    old_df, new_df = (
        latest(
            df.select(
                *keys, struct(*order).alias("_order"), struct(*value_cols).alias(side)
            ),
            keys,
            ["_order"],
        )
        for df, order, side in (
            (stored_df, ["row_id"], "old"),
            (incoming_df, incoming_order, "new"),
        )
    )
    return old_df.join(new_df, list(keys), "full").select(*keys, "old", "new")
