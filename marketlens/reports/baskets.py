"""Market basket analysis. A basket is the set of product names in one of a seller's orders."""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from marketlens.functions.numbers import meets_min_ratio
from marketlens.functions.text import has_text
from marketlens.operators.joins import salted_join, salt_count_for_size, skew_join
from marketlens.operators.unions import union_all
from marketlens.reports.products import PRODUCT
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table

_BASKET_KEY = ("user_id", "order_no")
_PAIR_KEY = ("user_id", "product_a", "product_b")
_ITEMSET_KEY = ("user_id", "seller_baskets", "product_names")

# Orders with more lines than this are bulk orders. Their products are pruned before being collected or paired.
BULK_BASKET_THRESHOLD = 32


class FrequentItemsetMiner:
    """Find itemsets that occur in at least `min_count` of a seller's baskets and in at least `min_share` of them."""

    def __init__(
        self, lines: DataFrame, min_count: int, min_share: Fraction = Fraction(0)
    ):
        if min_count < 2:
            raise ValueError(
                "products go together only if they share at least two baskets"
            )
        self.min_count = min_count
        self.min_share = min_share
        self.scratch = Scratch(lines.sparkSession)
        lines = lines.filter(has_text("order_no") & has_text("product_name")).select(
            *_BASKET_KEY, "product_name"
        )
        order_sizes = lines.groupBy(*_BASKET_KEY).agg(F.count("*").alias("size"))
        bulk_orders = self.scratch.keep(
            order_sizes.filter(col("size") > BULK_BASKET_THRESHOLD)
        )

        # Store bulk baskets as one row per product. Other baskets are short arrays, deduplicated with a count.
        self.bulk = None
        if not bulk_orders.isEmpty():
            self.bulk = self.scratch.keep(
                salted_join(lines, bulk_orders, _BASKET_KEY).distinct()
            )
            lines = salted_join(lines, bulk_orders, _BASKET_KEY, "left_anti")
        self.ordinary = self.scratch.keep(
            _sum_basket_counts(
                _collect_baskets(lines, *_BASKET_KEY), "user_id", "products"
            )
        )

    def _frequent(self) -> Column:
        count = col("basket_count")
        return (count >= self.min_count) & meets_min_ratio(
            count, "seller_baskets", self.min_share
        )

    def _counts(self) -> tuple[DataFrame, DataFrame]:
        """Return basket counts per product and per seller."""
        item_dfs = [self.ordinary.withColumn("product_name", explode("products"))]
        basket_dfs = [self.ordinary]
        if self.bulk is not None:
            item_dfs.append(self.bulk.withColumn("basket_count", lit(1)))
            basket_dfs.append(
                item_dfs[-1].select(*_BASKET_KEY, "basket_count").distinct()
            )
        return _sum_basket_counts(union_all(item_dfs), *PRODUCT), _sum_basket_counts(
            union_all(basket_dfs), "user_id"
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs with the basket counts of the pair, of each product and of the seller."""
        left_items = self.ordinary.select(
            "*", posexplode("products").alias("index", "product_a")
        )
        ordinary_pairs = left_items.withColumn(
            "product_b",
            explode(F.slice("products", col("index") + 2, BULK_BASKET_THRESHOLD)),
        )
        pairs = (
            _sum_basket_counts(ordinary_pairs, *_PAIR_KEY)
            if self.bulk is None
            else _add_bulk_pairs(ordinary_pairs, self.bulk, self.scratch)
        )
        pairs = pair_counts = self.scratch.keep(
            pairs.filter(col("basket_count") >= self.min_count)
        )
        product_counts, seller_counts = self._counts()
        for side in "ab":
            side_counts = product_counts.toDF(
                "user_id", f"product_{side}", f"baskets_{side}"
            )
            pairs = skew_join(
                pairs, side_counts, side_counts.columns[:2], probe=pair_counts
            )
        return salted_join(
            pairs, seller_counts.toDF("user_id", "seller_baskets"), ["user_id"]
        ).filter(self._frequent())

    def sets(self) -> DataFrame:
        """Return frequent itemsets of two or more products as sorted `product_names`, mined level by level.

        Only frequent itemsets are extended, and only with products that form a frequent pair with every member.
        Bulk baskets are first pruned to the products that appear in a frequent pair.
        """
        pairs = self.scratch.keep(self.pairs())
        partners = (
            pairs.groupBy("user_id", "product_a")
            .agg(collect_list("product_b"))
            .toDF(*PRODUCT, "later")
        )
        seller_counts = pairs.select("user_id", "seller_baskets").distinct()
        basket_dfs = [self.ordinary.filter(size("products") > 2)]
        if self.bulk is not None:
            paired_products = pairs.select(
                "user_id",
                explode(array("product_a", "product_b")).alias("product_name"),
            )
            basket_dfs.append(
                _collect_baskets(
                    self.bulk.join(
                        paired_products.distinct(), list(PRODUCT), "left_semi"
                    ),
                    *_BASKET_KEY,
                )
            )
        empty_sets = salted_join(union_all(basket_dfs), seller_counts, ["user_id"])
        empty_sets = empty_sets.withColumn(
            "product_names", array().cast("array<string>")
        )

        levels = [
            pairs.withColumn("product_names", array("product_a", "product_b")).select(
                *_ITEMSET_KEY, "basket_count"
            )
        ]
        extend = partial(
            _extend_itemsets,
            partners=partners,
            probe=self.ordinary.withColumn("product_name", explode("products")),
        )
        prefixes = extend(extend(empty_sets))
        while not (
            candidates := self.scratch.keep(
                _sum_basket_counts(extend(prefixes), *_ITEMSET_KEY, "products")
            )
        ).isEmpty():
            levels.append(
                _sum_basket_counts(candidates, *_ITEMSET_KEY).filter(self._frequent())
            )
            prefixes = skew_join(
                candidates.filter(size("products") > 0),
                levels[-1].select(*_ITEMSET_KEY),
                _ITEMSET_KEY,
                "left_semi",
            )
        return union_all(levels)


def _collect_baskets(items: DataFrame, *by: str) -> DataFrame:
    products = sort_array(collect_set("product_name"))
    return items.groupBy(*by).agg(
        products.alias("products"), lit(1).alias("basket_count")
    )


def _sum_basket_counts(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("basket_count").alias("basket_count"))


def _add_bulk_pairs(
    ordinary_pairs: DataFrame, bulk_items: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count pairs across ordinary and bulk baskets. Counts are exact for pairs that share at least two baskets.

    The smaller of two shared baskets cannot be the largest basket of either product, so each product can be pruned
    from its largest bulk basket without missing any such pair. This leaves a bulk order with only the products that
    recur in a larger one. Pruning undercounts a pair by at most one basket, which a final lookup adds back.
    """
    largest_baskets = bulk_items.groupBy(*PRODUCT).agg(
        F.max(struct("size", "order_no")).alias("largest")
    )
    recurring_items = skew_join(bulk_items, largest_baskets, PRODUCT).filter(
        col("order_no") != col("largest.order_no")
    )
    join_keys = [*_BASKET_KEY, "size"]
    left, right = (
        recurring_items.select(*join_keys, col("product_name").alias(f"product_{side}"))
        for side in "ab"
    )
    cooccurrences = salted_join(
        left, right, join_keys, salts=salt_count_for_size(col("size"))
    ).filter(col("product_a") < col("product_b"))
    cooccurrences = union_all(
        [ordinary_pairs, cooccurrences.withColumn("basket_count", lit(1))]
    )
    pairs = pair_counts = scratch.keep(_sum_basket_counts(cooccurrences, *_PAIR_KEY))
    for side in "ab":
        side_largest = largest_baskets.toDF(
            "user_id", f"product_{side}", f"largest_{side}"
        )
        pairs = skew_join(
            pairs, side_largest, side_largest.columns[:2], "left", probe=pair_counts
        )

    # The smaller of the two largest baskets contains one product of the pair. Count it if it also contains the other.
    a_is_smaller = col("largest_a") <= col("largest_b")
    other_product = when(a_is_smaller, col("product_b")).when(
        ~a_is_smaller, col("product_a")
    )
    lookups = pairs.withColumns(
        {
            "order_no": least("largest_a", "largest_b")["order_no"],
            "product_name": other_product,
        }
    )
    joined = skew_join(lookups, bulk_items, [*_BASKET_KEY, "product_name"], "left")
    return joined.select(
        *_PAIR_KEY,
        (col("basket_count") + col("size").isNotNull().cast("int")).alias(
            "basket_count"
        ),
    )


def _extend_itemsets(
    sets: DataFrame, partners: DataFrame, probe: DataFrame
) -> DataFrame:
    """Extend each itemset with each of the remaining `products` in its basket.

    `products` is then narrowed to those that sort after the added product and form a frequent pair with it.
    """
    extended = skew_join(
        sets.withColumn("product_name", explode("products")),
        partners,
        PRODUCT,
        "left",
        probe=probe,
    )
    return extended.select(
        "user_id",
        "seller_baskets",
        array_append("product_names", col("product_name")).alias("product_names"),
        array_intersect("products", coalesce("later", array())).alias("products"),
        "basket_count",
    )


def bought_together(spark: SparkSession, source: str, min_count: int = 2) -> DataFrame:
    """Return each seller's frequent product pairs, with lift and the confidence in both directions."""
    miner = FrequentItemsetMiner(read_table(spark, source, "order_ledger"), min_count)
    pairs = miner.scratch.release_unread(miner.pairs())
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("basket_count", "baskets_a", "baskets_b")
    )
    return pairs.select(
        *_PAIR_KEY,
        "basket_count",
        (pair_count / count_a).alias("confidence_a"),
        (pair_count / count_b).alias("confidence_b"),
        (pair_count * col("seller_baskets") / (count_a * count_b)).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession,
    source: str,
    min_count: int = 3,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return each seller's frequent itemsets of two or more products, as candidates for bundles."""
    miner = FrequentItemsetMiner(
        read_table(spark, source, "order_ledger"), min_count, min_share
    )
    itemsets = miner.scratch.release_unread(miner.sets())
    support = col("basket_count") / col("seller_baskets")
    return itemsets.select(
        "user_id", "product_names", "basket_count", support.alias("support")
    )
