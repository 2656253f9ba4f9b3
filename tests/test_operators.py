import random
from bisect import bisect_left
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    rank,
    spark_partition_id,
    when,
)

from marketlens.operators.graphs import find_ancestors, connected_components
from marketlens.operators.joins import grid_join, salted_join, skew_join
from marketlens.operators.ranking import (
    with_global_rank,
    with_running_total,
    top_k,
    with_surrogate_ids,
)
from marketlens.operators.similarity import jaccard_join
from marketlens.operators.versions import latest
from marketlens.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    reference_connected_components,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)

NO_COALESCE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["small", "large"])
def either_plan(request, spark):
    with configured(spark, request.param):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 120,000 rows, half of which have key 0."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 > 0, col("id") % 5001 - 2500)
    return spark.range(120_000).select("id", key.alias("key"))


@pytest.mark.parametrize("join", [salted_join, skew_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, skewed, join, how):
    right = spark.range(-1000, 1000).select(
        floor(col("id") / 2).alias("key"), col("id").alias("value")
    )
    with configured(spark, NO_BROADCAST_CONF):
        actual = join(skewed, right, ["key"], how)
        expected = skewed.join(right, "key", how)
        assert actual.columns == expected.columns
        assert (
            actual.exceptAll(expected).isEmpty()
            and expected.exceptAll(actual).isEmpty()
        )


@pytest.mark.parametrize("join", [salted_join, skew_join])
def test_salting_distributes_hot_key_across_partitions(spark, skewed, join):
    right = spark.range(-2500, 2501).toDF("key").withColumn("value", col("key"))
    with configured(spark, NO_COALESCE_CONF):
        assert largest_partition_share(skewed.join(right, "key")) > 0.5
        assert largest_partition_share(join(skewed, right, ["key"])) < 0.3


def test_grid_join_distributes_hot_keys_on_both_sides(spark, skewed):
    left = skewed.filter("key = 0 OR id < 2000")
    right = left.select((-2499 - col("key")).alias("key"), col("id").alias("other"))
    with configured(spark, NO_COALESCE_CONF):
        joined = grid_join(left, right, ["key"])
        baseline = left.join(right, "key")
        assert (
            largest_partition_share(baseline)
            > 0.45
            > 0.3
            > largest_partition_share(joined)
        )
        assert collect_sorted(joined) == collect_sorted(baseline)


def test_aqe_splits_skewed_partitions_in_salted_join_with_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, NO_BROADCAST_CONF | skew_join_conf):
        totals = (
            salted_join(skewed, skewed.groupBy("key").count(), ["key"], salts=2)
            .groupBy("key")
            .sum("count", "id")
        )
        totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_latest_returns_entire_latest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (2, "a", None), (3, None, 7)],
        "row_id long, key string, value long",
    )
    assert collect_sorted(latest(df, ["key"])) == [(2, "a", None)]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [desc("id")], 2, "rank")
    assert collect_sorted(top_df.filter("key = 0"), "rank", "id") == [
        (1, 119_998),
        (2, 119_996),
    ]
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


@pytest.mark.parametrize("partitions", ["1", "8", "200"])
def test_global_rank_ranks_sorts_and_distributes_hot_key(
    spark, skewed, either_plan, partitions
):
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        ranked = with_global_rank(skewed.dropna(), col("key"), "rank")
        rows = ranked.collect()
    keys = [row.key for row in rows]
    assert (
        keys == sorted(keys)
        and len({row.id for row in rows}) == skewed.dropna().count()
    )
    assert [row["rank"] for row in rows] == [bisect_left(keys, key) + 1 for key in keys]
    assert partitions == "1" or largest_partition_share(ranked) < 0.3


def test_global_rank_distributes_duplicate_rows(spark, either_plan):
    duplicates = spark.range(0, 120_000, numPartitions=40).select(lit(7).alias("key"))
    ranked = with_global_rank(duplicates, col("key"), "rank")
    assert (
        collect_sorted(ranked.groupBy("rank").count()) == [(1, 120_000)]
        and largest_partition_share(ranked) < 0.3
    )


def test_global_rank_resets_per_group(spark, skewed, either_plan):
    df = skewed.dropna().withColumn("group", least(col("id") % 7, lit(2)))
    expected = df.select(rank().over(Window.partitionBy("group").orderBy("key")), "*")
    assert collect_sorted(
        with_global_rank(df, col("key"), "rank", within=["group"])
    ) == collect_sorted(expected)


def test_running_total_carries_across_range_partitions(spark):
    df = spark.range(3000).select("id", least(col("id") % 10, lit(3)).alias("group"))
    with configured(spark, NO_COALESCE_CONF):
        actual = collect_sorted(
            with_running_total(df, ["group"], [desc("id")], col("id")),
            "id",
            "before",
            "total",
        )
    groups = {
        group: [i for i in range(3000) if min(i % 10, 3) == group] for group in range(4)
    }
    assert actual == sort_rows(
        (i, sum(j for j in ids if j > i), sum(ids))
        for ids in groups.values()
        for i in ids
    )


@pytest.mark.parametrize("far", [9, 2**62])
def test_surrogate_ids_are_unique_and_increase_in_arrival_order(spark, far):
    new_df = spark.createDataFrame(
        [(far, 1), (-far, 2), (0, 3), (-far, 1), (0, 1)], "arrival long, position int"
    )
    existing_df = spark.createDataFrame([(500,)], "row_id long")
    rows = collect_sorted(
        with_surrogate_ids(new_df, existing_df, "row_id", "arrival", "position"),
        "arrival",
        "position",
        "row_id",
    )
    ids = [row_id for _, _, row_id in rows]
    assert ids == sorted(set(ids)) and len(ids) == 5 and 500 < ids[0] and ids[-1] < 1000


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
        (701, None),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    roots = reference_connected_components([edge for edge in edges if None not in edge])
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    assert actual == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_find_ancestors_handles_long_chain_ending_in_cycle(spark):
    parent = {node: node + 1 for node in range(20)} | {20: 14}
    expected = {}
    for node in parent:
        ancestor = node
        for distance in range(1, 30):
            ancestor = parent[ancestor]
            expected.setdefault((node, ancestor), distance)
    edges = spark.createDataFrame(
        [("mall", *edge) for edge in parent.items()],
        "scope string, node long, ancestor long",
    )
    actual = collect_sorted(
        find_ancestors(edges, ["scope"]), "node", "ancestor", "distance"
    )
    assert actual == sort_rows((*pair, distance) for pair, distance in expected.items())


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    left, right = (
        [(i % 2, i, rng.sample(letters, rng.randrange(8))) for i in range(150)]
        for letters in ("abcdefghij", "abcdefghiz")
    )
    expected = [
        (left_key, i, j, len({*a} & {*b}) / len({*a, *b}))
        for left_key, i, a in left
        for right_key, j, b in right
        if left_key == right_key
        and a
        and Fraction(len({*a} & {*b}), len({*a, *b})) >= threshold
    ]
    dfs = (
        spark.createDataFrame(rows, "key long, id long, tokens array<string>")
        for rows in (left, right)
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted(jaccard_join(*dfs, ["key"], threshold)) == sort_rows(
            expected
        )
