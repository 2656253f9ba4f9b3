"""Exact Jaccard similarity join that uses prefix filtering to avoid an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    row_number,
    size,
)

from marketlens.functions.numbers import meets_min_ratio
from marketlens.operators.joins import salted_join, salt_count_for_size, skew_join
from marketlens.operators.unions import union_labelled
from marketlens.sources.scratch import Scratch


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return all (left_id, right_id, similarity) pairs with equal keys and a similarity of at least `threshold`.

    Both inputs must have the key columns, a unique `id` and an array of distinct `tokens`. Two sets can only reach the
    threshold if their prefixes (their rarest tokens) overlap, so only those candidate pairs are verified on all tokens
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). There are no false negatives.
    """
    sides = {"left": left, "right": right}
    prefix_df = (scratch or Scratch(left.sparkSession)).keep(
        _select_prefix_tokens(union_labelled(sides, "side"), keys, threshold)
    )
    join_keys = [*keys, "token", "left_sets"]

    def get_prefixes(side: str) -> DataFrame:
        side_cols = (
            col(name).alias(f"{side}_{name}") for name in ("id", "size", "rest", "bits")
        )
        return prefix_df.filter(col("side") == side).select(*join_keys, *side_cols)

    # Two upper bounds on the overlap prune most candidate pairs before they are shuffled. Positional filter: at the
    # rarest shared token, the overlap cannot exceed either set's remaining token count. Bitmap filter: each differing
    # bit implies a token that is in only one of the sets.
    total_size = col("left_size") + col("right_size")
    hamming_distance = bit_count(col("left_bits").bitwiseXOR(col("right_bits")))
    max_overlap = least(
        "left_rest", "right_rest", floor((total_size - hamming_distance) / 2)
    )
    salts = salt_count_for_size(col("left_sets"))
    candidates = (
        salted_join(
            get_prefixes("left"),
            get_prefixes("right"),
            join_keys,
            spread_by=["left_id"],
            salts=salts,
        )
        .filter(meets_min_ratio(max_overlap, total_size - max_overlap, threshold))
        .select(*keys, "left_id", "right_id", "left_size", "right_size")
        .distinct()
    )
    for side, sets_df in sides.items():
        candidates = candidates.join(
            sets_df.select("id", "tokens").toDF(f"{side}_id", f"{side}_tokens"),
            f"{side}_id",
        )
    overlap = size(array_intersect("left_tokens", "right_tokens"))
    matches = candidates.filter(
        meets_min_ratio(overlap, total_size - overlap, threshold)
    )
    return matches.select(
        *keys,
        "left_id",
        "right_id",
        (overlap / (total_size - overlap)).alias("similarity"),
    )


def _token_bitmask(tokens_col: str) -> Column:
    """Return a 64-bit mask in which each token sets one bit, chosen by its hash."""
    return expr(
        f"aggregate({tokens_col}, 0L, (bits, token) -> bits | shiftleft(1L, pmod(hash(token), 64)))"
    )


def _select_prefix_tokens(
    sets_df: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: the tokens that could be the rarest one it shares with a matching set.

    `rest` counts the token itself and all more frequent tokens in its set.
    """
    enriched_df = sets_df.withColumns(
        {"size": size("tokens"), "bits": _token_bitmask("tokens")}
    )
    tokens_df = enriched_df.select(
        "side", *keys, "id", "size", "bits", explode("tokens").alias("token")
    )
    token_counts = tokens_df.groupBy(*keys, "token").agg(
        count_if(col("side") == "left").alias("left_sets"),
        count_if(col("side") == "right").alias("right_sets"),
    )
    pair_count = col("left_sets").cast("double") * col("right_sets")
    frequency_window = Window.partitionBy("side", "id").orderBy(
        pair_count.desc(), "token"
    )
    return (
        skew_join(
            tokens_df,
            token_counts.filter(pair_count > 0),
            [*keys, "token"],
            spread_by=["id"],
        )
        .withColumn("rest", row_number().over(frequency_window))
        .filter(meets_min_ratio("rest", "size", threshold))
    )
