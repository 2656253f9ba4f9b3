"""Skew-aware joins for hot keys, such as the largest seller or their best-selling product.

`skew_join` and `salted_join` support inner, left, left_semi and left_anti joins. All return the same result as a plain
join. No broadcast hints are used: when one side is small, Spark chooses the join strategy based on its size.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketlens.functions.numbers import null_to_zero
from marketlens.operators.sizes import is_broadcastable, get_shuffle_partitions
from marketlens.operators.unions import union_labelled

_SKEW_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join, salting only the keys that exceed the average partition size, with salt counts scaled to their frequency.

    Hot keys are detected from a 1% sample of the join keys of `rows`, or of `probe`, which should have the same hot
    keys and be cheaper to scan. Sampling only affects partitioning; every row is joined.
    """
    if is_broadcastable(rows) or is_broadcastable(other):
        return rows.join(other, list(keys), how)
    salts = _estimate_salt_counts(rows if probe is None else probe, keys)
    return salted_join(rows, other, keys, how, spread_by=spread_by, salts=salts)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with skew on either side. Each side's hot keys are salted and replicated on the other side."""
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(keys))
    sides, salt_columns = [left, right], []
    for i, rows in enumerate([left, right]):
        if (salts := _estimate_salt_counts(rows, keys)) is not None:
            salt_columns.append(f"_salt{i}")
            sides[i], sides[1 - i] = _apply_salt(
                sides[i], sides[1 - i], salts, rows.columns, salt_columns[-1]
            )
    return sides[0].join(sides[1], [*keys, *salt_columns]).drop(*salt_columns)


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    return compute_hot_key_salts(
        rows.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0), keys, lit(1)
    )[0]


def _apply_salt(
    rows: DataFrame,
    other: DataFrame,
    salts: int | Column,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    salts = lit(salts).cast("int")
    salted = rows.withColumn(salt_col, pmod(xxhash64(*spread_by), salts).cast("int"))
    return salted, other.withColumn(salt_col, explode(sequence(lit(0), salts - 1)))


def compute_hot_key_salts(
    key_counts: DataFrame, keys: Sequence[str], rows: Column, *extra_aggs: Column
) -> tuple[Column | None, list]:
    """Build the `salts` expression for a join on `keys` from the row counts in `rows`, or None if no key is hot.

    Also returns the values of `extra_aggs`, which are computed over the whole table in the same pass.
    """
    key_hash = xxhash64(*keys)
    rollup_df = key_counts.rollup(key_hash.alias("_key")).agg(
        F.sum(rows).alias("_rows"), *extra_aggs
    )
    top_counts = rollup_df.orderBy(desc("_rows"), "_key").take(_MAX_HOT_KEYS + 1)
    if not top_counts:
        return None, [None] * len(extra_aggs)
    (_, total_rows, *extra_values), *top_keys = top_counts
    avg_partition_rows = total_rows / get_shuffle_partitions(key_counts)
    hot_keys_by_salt_count = defaultdict(list)
    for hash_value, count, *_ in top_keys:
        if count > avg_partition_rows:
            # Use at least four salts per partition's worth of rows, because salts hash to partitions at random.
            hot_keys_by_salt_count[
                4 << math.ceil(math.log2(count / avg_partition_rows))
            ].append(hash_value)
    salt_cases = [
        when(key_hash.isin(hash_values), salts)
        for salts, hash_values in hot_keys_by_salt_count.items()
    ]
    return coalesce(*salt_cases, lit(1)) if salt_cases else None, extra_values


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    salts: int | Column | None = 16,
) -> DataFrame:
    """Join with every key's rows split across `salts` partitions, without sampling for hot keys.

    `other` is replicated once per salt, so it should be much smaller than `rows`. The salt is a hash of the
    `spread_by` columns (all by default), so it is deterministic across task retries. Salting also gives both sides a
    partitioning that nothing downstream depends on, which lets AQE split any partition that is still too large.
    """
    if salts is None or is_broadcastable(rows) or is_broadcastable(other):
        return rows.join(other, list(keys), how)
    salted, replicated = _apply_salt(
        rows, other, salts, spread_by or rows.columns, "_salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salt_count_for_size(size: Column) -> Column:
    """Return one salt per 256 rows, up to 4096, for a many-to-many join whose join keys include each key's `size`."""
    return least(ceil(size / 256), lit(4096))


def with_exists_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether `other` has a row with the same keys."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(rows, existing_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def count_rows_by_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key across all tables in a single shuffle, returning one count column per table."""
    unioned = union_labelled(
        {name: rows.select(*keys) for name, rows in tables.items()}, "_table"
    )
    return unioned.groupBy(*keys).agg(
        *(count_if(col("_table") == name).alias(name) for name in tables)
    )


def with_row_counts(
    rows: DataFrame, tables: Mapping[str, DataFrame], keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add the per-table counts from `count_rows_by_key`, using 0 for keys missing from a table."""
    joined = skew_join(rows, count_rows_by_key(tables, keys), keys, "left")
    return joined.select(
        *rows.columns, *(null_to_zero(name).alias(name) for name in tables)
    )
