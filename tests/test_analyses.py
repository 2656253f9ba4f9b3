"""Test analytics queries against brute-force reference implementations or error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from marketlens.plans.summaries import approx_buyer_counts
from marketlens.reports.baskets import bought_together, frequent_baskets
from marketlens.reports.customers import customer_identity
from marketlens.reports.sales import (
    approx_order_value_quantiles,
    daily_sales_anomalies,
    sales_trend,
)
from marketlens.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    reference_connected_components,
    sort_rows,
    collect_sorted,
    sql,
)


@pytest.fixture(params=["samples", "awkward"])
def tables(request, samples, awkward) -> str:
    return str(samples / "sf0.1") if request.param == "samples" else awkward


def make_ledger_rows(baskets: list[list[str]]) -> list[dict]:
    return [
        {"order_no": f"o{index}", "product_name": name}
        for index, basket in enumerate(baskets)
        for name in basket
    ]


def test_customer_identity_matches_connected_components_of_orders(spark, tables):
    orders = sql(
        tables,
        "SELECT row_id, user_id, mall_id, member_id, member_email FROM cafe24_orders",
    ).fetchall()
    first_row_by_key, edges = {}, []
    for row_id, user_id, mall_id, member_id, email in orders:
        edges.append((row_id, row_id))
        if (member_id or "").strip(" "):
            edges.append(
                (
                    row_id,
                    first_row_by_key.setdefault((user_id, mall_id, member_id), row_id),
                )
            )
        if (email or "").strip(" "):
            edges.append(
                (
                    row_id,
                    first_row_by_key.setdefault(
                        (user_id, email.strip(" ").lower()), row_id
                    ),
                )
            )
    customer_by_row = reference_connected_components(edges)
    order_counts = Counter(customer_by_row.values())
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted(customer_identity(spark, tables))
    assert actual == sort_rows(
        (
            row_id,
            user_id,
            customer_by_row[row_id],
            order_counts[customer_by_row[row_id]],
        )
        for row_id, user_id, *_ in orders
    )


def test_bulk_order_is_counted_without_pair_explosion(spark, source):
    """All 30,000 products also appear in other orders, so they must be pruned from the bulk order to avoid 450 million pairs."""
    bulk_order = [f"p{index:05d}" for index in range(30_000)]
    baskets = [
        bulk_order,
        bulk_order[:2],
        bulk_order[1:3],
        bulk_order[1:3],
        *([name] for name in bulk_order),
    ]
    pairs_df = bought_together(spark, source(order_ledger=make_ledger_rows(baskets)))
    assert collect_sorted(pairs_df, "product_a", "product_b", "basket_count") == [
        ("p00000", "p00001", 2),
        ("p00001", "p00002", 3),
    ]


def test_frequent_itemsets_match_brute_force(spark, source):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdefghi", rng.randint(1, 8))) for _ in range(100)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 9)
        for itemset in combinations(basket, size)
    )
    # Pad every fifth order with unique products to make it a bulk order without changing the expected counts.
    padded_baskets = [
        basket + [f"{i}-{j}" for j in range(40 * (i % 5 == 0))]
        for i, basket in enumerate(baskets)
    ]
    result_df = frequent_baskets(
        spark,
        source(order_ledger=make_ledger_rows(padded_baskets)),
        min_share=Fraction(7, 100),
    )
    expected = sort_rows(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 7
    )
    assert collect_sorted(result_df, "product_names", "basket_count") == expected
    assert max(len(names) for names, _ in expected) >= 5


def test_approx_buyer_counts_are_within_tolerance_at_every_cube_level(spark, tables):
    exact_query = """
        SELECT coalesce(platform, 'ALL'), coalesce(month, 'ALL'), count(*), count(DISTINCT (user_id, customer_name))
        FROM (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM order_ledger)
        WHERE customer_name <> '' AND month IS NOT NULL AND platform IN ('ABLY', 'Homepage', '스마트스토어')
        GROUP BY CUBE (platform, month)"""
    estimates = collect_sorted(approx_buyer_counts(spark, tables))
    for actual, expected in zip(
        estimates, sort_rows(sql(tables, exact_query).fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, tables):
    exact_query = """
        SELECT user_id, list_sort(list(value))
        FROM (SELECT user_id, order_no, sum(sale_price) AS value FROM order_ledger GROUP BY ALL)
        WHERE order_no IS NOT NULL AND value IS NOT NULL
        GROUP BY ROLLUP (user_id)"""
    values_by_user = dict(sql(tables, exact_query).fetchall())
    actual = approx_order_value_quantiles(spark, tables).collect()
    assert {row.user_id: row.order_count for row in actual} == {
        user_id: len(values) for user_id, values in values_by_user.items()
    }
    for user_id, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(values_by_user[user_id], estimate)
            upper_rank = bisect_right(values_by_user[user_id], estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.005) * count + 1
                and upper_rank >= (quantile - 0.005) * count - 1
            )


def test_sales_exactly_three_stddevs_from_mean_are_not_anomalous(spark, source):
    """Daily sales alternate between 200 and 0, so the baseline mean and standard deviation are both 100."""
    start = datetime(2024, 1, 1)
    ledger_rows = [
        {
            "user_id": last_day_sales,
            "order_ts": start + timedelta(day),
            "sale_price": last_day_sales if day == 28 else 200,
        }
        for last_day_sales in (400, 401)
        for day in range(0, 29, 2)
    ]
    result_df = daily_sales_anomalies(spark, source(order_ledger=ledger_rows)).filter(
        "active_days = 14"
    )
    assert collect_sorted(
        result_df, "sales", "baseline_mean", "baseline_stddev", "unusual"
    ) == [
        (400, 100, 100, False),
        (401, 100, 100, True),
    ]


def test_sales_trend_fits_linear_and_constant_series(spark, source):
    months = [
        datetime(2023 + (month > 12), (month - 1) % 12 + 1, 15)
        for month in range(3, 15)
    ]
    ledger_rows = [
        {"user_id": slope, "order_ts": month, "sale_price": 100 + slope * month_index}
        for slope in (0, 10)
        for month_index, month in enumerate(months)
    ]
    assert collect_sorted(sales_trend(spark, source(order_ledger=ledger_rows))) == [
        (0, 12, 0, 100, 100, None),
        (10, 12, 10, 100, 220, 1),
    ]
