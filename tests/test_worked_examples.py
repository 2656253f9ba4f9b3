"""Check each report against hand-computed results for small edge-case inputs. All names are fictional."""

from datetime import date, datetime

import pytest

from marketlens.cli import discover_jobs
from tests.payloads import (
    make_ably_pages,
    make_accounts,
    make_cafe24_responses,
    response,
    make_sale_cells,
)
from tests.support import assert_same_rows

JOBS = discover_jobs()

YEAR_START = datetime(2023, 3, 31, 8)
BEFORE_YEAR_START = datetime(2023, 3, 31, 7, 59, 59)
MARCH_START = datetime(2024, 3, 1)
SMART_STORE = "스마트스토어"


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


@pytest.fixture
def expect(spark, source):
    """Return a helper that runs a job on the given input tables and asserts that it produces exactly the expected rows."""
    return lambda job_name, expected, **tables: assert_same_rows(
        JOBS[job_name](spark, source(**tables)).collect(), expected
    )


def test_signup_availability(expect):
    sellers = table(
        "username email", ("Mina", "M@x.example"), ("jun", "M@x.example"), ("sol", "")
    )
    signups = [
        (1, "MINA", "m@X.example"),
        (2, "mina ", "m@x.example"),
        (3, "mína", "n@x.example"),
        (4, "sol", ""),
    ]
    requests = table(
        "request_id username email",
        *signups,
        signups[0],
        request_type="signup",
        user_id=None,
    )
    expected = [
        (1, True, True, "username_taken"),
        (2, False, True, "email_taken"),
        (3, False, False, "available"),
    ]
    expect(
        "signup_availability",
        [*expected, (4, True, False, "incomplete")],
        sellers=sellers,
        seller_requests=requests,
    )


SELLER_ACCOUNT_TABLES = {
    "sellers": [{"is_active": False}],
    "shop_accounts": [
        *make_accounts("ably", 1, 1, 9),
        *make_accounts("cafe24", 1),
        *make_accounts("other", 1),
    ],
    "ably_products": [{}, {}],
    "cafe24_orders": [{"mall_id": "another"}],
}


def test_account_roster(expect):
    ably_rows = [
        (1, 1, "seller1", "ably", None, True, False),
        (2, 1, "seller1", "ably", None, False, False),
    ]
    expect(
        "account_roster",
        [*ably_rows, (4, 1, "seller1", "cafe24", "mall", True, True)],
        **SELLER_ACCOUNT_TABLES,
    )


def test_account_statistics(expect):
    ably_rows = [
        (account_id, "ably", 1, "seller1", None, 2, 0, None) for account_id in (1, 2)
    ]
    expect(
        "account_statistics",
        [*ably_rows, (4, "cafe24", 1, "seller1", "mall", 0, None, 1)],
        **SELLER_ACCOUNT_TABLES,
    )


def test_order_history_slices(expect):
    slices = [
        (0, date(2024, 1, 2), date(2024, 3, 31)),
        (1, date(2023, 10, 4), date(2024, 1, 1)),
        (2, date(2023, 7, 6), date(2023, 10, 3)),
        (3, date(2022, 2, 14), date(2023, 7, 5)),
    ]
    boundary_dates = [day for _, *bounds in slices for day in bounds]
    orders = [
        {"order_date": day}
        for day in (*boundary_dates, date(2024, 4, 1), date(2022, 2, 13), None)
    ]
    expected = [
        (index + 1, 1, "mall", None, day, *slices[index // 2])
        for index, day in enumerate(boundary_dates)
    ]
    expect("order_history_slices", expected, cafe24_orders=orders)


def test_orphan_references(expect):
    expect(
        "orphan_references",
        [
            ("ably_sales", 2, 1, "Hat"),
            ("cafe24_orders", 2, 1, "1"),
            ("cafe24_categories", 2, 1, "9"),
        ],
        ably_products=table("product_name", ("hat",), ("hat",)),
        ably_sales=table("product_name", ("hat",), ("Hat",), (None,)),
        cafe24_products=table("product_no category_no", (1, 5), (2, None)),
        cafe24_orders=table("product_no mall_id", (1, "mall"), (1, "another")),
        cafe24_categories=table(
            "category_no category_depth parent_category_no",
            (5, 1, 9),
            (6, 2, 9),
            (7, 2, 5),
        ),
    )


def test_cafe24_order_changes(expect):
    stored = table(
        "order_id paid",
        ("same", "F"),
        ("same", "T"),
        ("gone", "T"),
        ("paid", None),
        (None, "T"),
    )
    fetched = table(
        "order_id paid", ("same", "T"), ("paid", None), ("paid", "T"), ("new", "F")
    )
    changes = [
        ("gone", "gone", "T", None),
        ("paid", "changed", None, "T"),
        ("new", "new", None, "F"),
    ]
    expect(
        "cafe24_order_changes",
        [(1, "mall", *change, None, None, None, None) for change in changes],
        shop_accounts=make_accounts("cafe24", 1, 2),
        cafe24_orders=[*stored, {"user_id": 2, "order_id": "not fetched"}],
        cafe24_responses=make_cafe24_responses(1, orders=fetched),
    )


def test_landing_to_dashboard(expect):
    orders = table(
        "order_date payment_amount",
        ("2023-03-31T23:00:00+09:00", "1"),
        ("2023-04-01T00:00:00+09:00", "20"),
    )
    expect(
        "landing_to_dashboard",
        [
            (1, "ABLY", 300, 1, 1),
            (1, "Homepage", 20, 1, 0),
            (1, SMART_STORE, 5, 0, 0),
            (2, "ABLY", 4000, 0, 0),
        ],
        shop_accounts=[*make_accounts("ably", 1, 2), *make_accounts("cafe24", 1)],
        ably_pages=make_ably_pages(
            1, [make_sale_cells(total="300", status="반품완료")]
        ),
        ably_sales=table("user_id", (1,), (2,), total=4000, payment_date=YEAR_START),
        cafe24_responses=make_cafe24_responses(1, orders=orders),
        order_ledger=table(
            "platform", (SMART_STORE,), ("ABLY",), sale_price=5, order_ts=MARCH_START
        ),
    )


def test_smartstore_daily_performance(expect):
    lines = [
        ("a", "1", 100, 2, "T"),
        ("a", "1", 100, 2, "T"),
        ("A", "", 10, None, "t"),
        ("", None, None, 1, None),
    ]
    ledger = table(
        "customer_name order_no sale_price quantity cancel_return",
        *lines,
        platform=SMART_STORE,
        order_ts=MARCH_START,
    )
    ledger += table("platform order_ts", (SMART_STORE, None), ("ABLY", MARCH_START))
    expect(
        "smartstore_daily_performance",
        [(1, MARCH_START.date(), 2, 1, 210, 5, 2, 200, 4)],
        order_ledger=ledger,
    )


MEMBER_ORDERS = table(
    "order_id member_id order_date payment_amount canceled",
    ("1", "a", date(2023, 12, 31), 10, None),
    ("2", "a", date(2024, 2, 1), 20, "F"),
    ("3", "b", date(2023, 12, 1), None, "F"),
    ("4", "c", date(2024, 3, 31), 30, "F"),
    ("5", "c", date(2023, 1, 1), 99, "F"),
    ("5", "c", date(2023, 1, 1), 99, "T"),
    ("6", " ", date(2024, 1, 1), 99, "F"),
)


def test_customer_rfm(expect):
    members = [
        ("a", 59, 2, 30, 2, 4, 2),
        ("b", 121, 1, 0, 1, 1, 1),
        ("c", 0, 1, 30, 4, 1, 2),
    ]
    expect(
        "customer_rfm",
        [(1, "mall", *member) for member in members],
        cafe24_orders=MEMBER_ORDERS,
    )


def test_cohort_retention(expect):
    cohorts = [
        ("2023-12", 0, 2, 2, 1.0, 10),
        ("2023-12", 2, 1, 2, 0.5, 20),
        ("2024-03", 0, 1, 1, 1.0, 30),
    ]
    expect(
        "cohort_retention",
        [(1, "mall", *cohort) for cohort in cohorts],
        cafe24_orders=MEMBER_ORDERS,
    )


def test_seller_chart_series(expect):
    lines = table(
        "platform order_ts sale_price",
        (None, MARCH_START, 5),
        ("ABLY", YEAR_START, 7),
        ("ABLY", BEFORE_YEAR_START, 90),
    )
    totals = {"ABLY": [7, 0], "Homepage": [0, 0], SMART_STORE: [0, 0], "ALL": [7, 5]}
    expected = [
        (1, platform, ["2023-03", "2024-03"], series)
        for platform, series in totals.items()
    ]
    expect("seller_chart_series", expected, order_ledger=lines)


def test_response_field_census(expect):
    responses = [
        response(
            1, "orders", [{"a": None, "b": {"nested": 1}}, {"a": "", "A": []}, {}]
        ),
        response(1, "product", {"a": 1}),
        {"entity": "orders", "body": '{"error": [{"code": 1}]}'},
    ]
    expected = [
        ("orders", "a", 3, 2, 1),
        ("orders", "A", 3, 1, 1),
        ("orders", "b", 3, 1, 1),
        ("product", "a", 1, 1, 1),
    ]
    expect("response_field_census", expected, cafe24_responses=responses)


def test_ledger_profile(expect):
    lines = table(
        "status quantity", ("", 0), ("a", 0), ("A", 1), ("a", None), (None, None)
    )
    null_columns = (
        "order_no",
        "order_ts",
        "customer_name",
        "product_name",
        "sale_price",
        "profit",
        "cancel_return",
    )
    expected = [(None, "status", 5, 1, 1, 3), (None, "quantity", 5, 2, 0, 2)]
    expect(
        "ledger_profile",
        expected + [(None, name, 5, 5, 0, 0) for name in null_columns],
        order_ledger=lines,
    )


def test_ledger_redeliveries(expect):
    loads = [
        (1, MARCH_START),
        (1, MARCH_START),
        (1, datetime(2024, 3, 9)),
        (2, MARCH_START),
    ]
    lines = table(
        "user_id loaded_at",
        *loads,
        platform="ABLY",
        order_ts=MARCH_START,
        sale_price=10,
    )
    expected = [("ABLY", "2024-03", 4, 2, 40, 20), (None, None, 1, 0, 0, 0)]
    expect("ledger_redeliveries", expected, order_ledger=[*lines, {}])


def test_stock_cover(expect):
    listings = [
        ("1", "hat", "5"),
        ("1", "hat", "1,000"),
        ("2", "hat", "품절"),
        ("3", None, "무제한"),
    ]
    payment_dates = [
        datetime(2023, 12, 1, 23),
        datetime(2023, 12, 2),
        *[datetime(2024, 2, 29, 23)] * 2,
        MARCH_START,
    ]
    expect(
        "stock_cover",
        [
            (1, "1", "hat", 1000, 2, 45_000.0),
            (1, "2", "hat", 0, 2, 0.0),
            (1, "3", None, None, 0, None),
        ],
        ably_products=table("product_number product_name stock", *listings),
        ably_sales=table(
            "product_order_number payment_date",
            *zip("abccd", payment_dates),
            product_name="hat",
        ),
    )


def test_discount_lift(expect):
    periods = [
        "2024-01-10 ~ 2024-01-12",
        "2024-01-12 ~ 2024-01-10",
        "2024-02-30 ~ 2024-03-01",
        "상시",
    ]
    sales = [(datetime(2024, 1, day, 23), day) for day in (6, 7, 9, 10, 12, 13)]
    expect(
        "discount_lift",
        [(1, "a", date(2024, 1, 10), date(2024, 1, 12), 2, 22, 2, 16)],
        ably_products=table(
            "product_number discount_period", *zip("abcd", periods), product_name="hat"
        ),
        ably_sales=table("payment_date total", *sales, product_name="hat"),
    )


def test_cross_platform_prices(expect):
    expect(
        "cross_platform_prices",
        [(1, "béret2", 90, 100, -10)],
        ably_products=table(
            "product_name price",
            ("[new] Be\u0301ret 2 😀", 90),
            ("béret2", 95),
            ("[only]", 1),
        ),
        cafe24_products=table(
            "product_name price user_id",
            ("<b>BÉRET-2", 100, 1),
            ("béret2", 1, 2),
            ("[only]", 1, 1),
        ),
    )


def test_similar_listings(expect):
    expect(
        "similar_listings",
        [(1, 1, 1, 0.6), (2, 1, 1, 0.6)],
        ably_products=table("product_name", ("ab cde",), ("ABCDE",), ("a",)),
        cafe24_products=table(
            "product_name user_id", ("abcdx", 1), ("abcdxy", 1), ("abcde", 2), ("a", 1)
        ),
    )


def test_order_profit_all_items(expect):
    items = table("product_code quantity", ("P", 2), ("Q", 1), ("unknown", 4))
    orders = table(
        "order_id items",
        ("a", []),
        ("a", items[:2]),
        ("b", items),
        ("c", []),
        payment_amount="100.90",
    )
    profits = [
        ("a", 100, 2, 3, 0, 25, 75),
        ("b", 100, 3, 7, 1, None, None),
        ("c", 100, 0, 0, 0, None, None),
    ]
    expect(
        "order_profit_all_items",
        [(1, "mall", *profit) for profit in profits],
        cafe24_responses=[response(1, "orders", orders)],
        cafe24_products=table(
            "product_code supply_price", ("P", 99), ("P", 10), ("Q", 5)
        ),
    )


def test_category_sales_rollup(expect):
    categorized = [
        (1, "top", None, None, 1, 10),
        (2, "top", "mid", None, 1, 10),
        (3, "top", "mid", None, 1, 10),
    ]
    uncategorized = [(level, None, None, None, 1, 0) for level in (1, 2, 3)]
    expect(
        "category_sales_rollup",
        [
            (1, "mall", *group)
            for group in (*categorized, *uncategorized, (0, None, None, None, 2, 10))
        ],
        cafe24_orders=table("product_no payment_amount", (1, 10), (2, None)),
        cafe24_products=table("product_no category_no", (1, 8), (1, 7)),
        cafe24_categories=table(
            "category_no large_category mid_category",
            (7, "top", "mid"),
            (8, "old", None),
        ),
    )


def test_category_ancestry(expect):
    edges = table(
        "category_no parent_category_no", (1, 2), (2, 3), (3, 2), (4, 4), (4, 99)
    )
    outside_cycle = [
        (1, 1, 0, False),
        (1, 2, 1, False),
        (1, 3, 2, False),
        (4, 4, 0, False),
    ]
    in_cycle = [(2, 2, 0, True), (2, 3, 1, True), (3, 3, 0, True), (3, 2, 1, True)]
    expect(
        "category_ancestry",
        [(1, "mall", *path) for path in outside_cycle + in_cycle],
        cafe24_categories=edges,
    )


def test_option_demand(expect):
    orders = [
        ("1", " Red", "xs ", 1, None),
        ("2", "red", "XXL", 2, "F"),
        ("3", None, "Free", 4, "t"),
    ]
    orders += [("4", "red", "S", 8, "F"), ("4", "red", "S", 8, "T")]
    expect(
        "option_demand",
        [
            (1, "mall", 1, "red", 1, 0, 0, 0, 0, 0, 2),
            (1, "mall", 1, None, 0, 0, 0, 0, 0, 4, 0),
        ],
        cafe24_orders=table(
            "order_id option_color option_size quantity canceled", *orders, product_no=1
        ),
    )


def test_coupon_summary(expect):
    coupons = [
        ("a", "F", 99, "mall"),
        ("a", "T", 3, "mall"),
        ("b", None, 4, "mall"),
        ("a", "F", None, "another"),
    ]
    expect(
        "coupon_summary",
        [
            (1, "mall", 1, 7, 2, 6, 1, 10.0, 30.0),
            (1, "another", 1, 0, 0, 0, 0, None, None),
        ],
        cafe24_coupons=table("coupon_no deleted issued_count mall_id", *coupons),
        cafe24_orders=table(
            "order_id benefit_price payment_amount",
            ("1", 1, 10),
            ("2", 5, None),
            ("3", 0, 30),
        ),
    )


def test_channel_payment_cube(expect):
    orders = table(
        "order_from_mobile payment_amount canceled first_order",
        ("T", 10, "T", "t"),
        (None, None, "M", "T"),
    )
    expected = []
    for grouping_id, channel in ((0, "app"), (2, "app"), (4, None), (6, None)):
        expected += [
            (1, grouping_id, channel, None, "T", 1, 10, 1, 0),
            (1, grouping_id, channel, None, None, 1, 0, 0, 1),
        ]
        expected += [(1, grouping_id + 1, channel, None, None, 2, 10, 1, 1)]
    expect(
        "channel_payment_cube",
        expected,
        cafe24_orders=[order | {"order_place_name": "app"} for order in orders],
    )


def test_sales_by_calendar_period(expect):
    saturday = date(2022, 12, 31)
    sunday = date(2023, 1, 1)
    lines = [
        (datetime(2022, 12, 31, 23, 59), 1, "", "T"),
        (datetime(2023, 1, 1), 10, None, "t"),
        (None, 99, "", "T"),
    ]
    periods_2022 = [
        ("day", saturday),
        ("month", date(2022, 12, 1)),
        ("year", date(2022, 1, 1)),
    ]
    expected = [(1, *period, 1, 1, 1) for period in periods_2022] + [
        (1, grain, sunday, 10, 0, 0) for grain, _ in periods_2022
    ]
    expected += [(1, "week", date(2022, 12, 26), 11, 1, 1)]
    expect(
        "sales_by_calendar_period",
        expected,
        order_ledger=table("order_ts sale_price status cancel_return", *lines),
    )


def test_sales_growth(expect):
    sales = [
        (datetime(2022, 12, 1), 100),
        (datetime(2023, 1, 31), 150),
        (datetime(2023, 12, 1), 50),
    ]
    expected = [
        ("2022-12", 100, 100, None, None),
        ("2023-01", 150, 150, 0.5, None),
        ("2023-02", 0, 150, -1.0, None),
    ]
    expected += [
        (f"2023-{month:02d}", 0, 150, None, None) for month in range(3, 12)
    ] + [("2023-12", 50, 200, None, -0.5)]
    expect(
        "sales_growth",
        [(1, *row) for row in expected],
        order_ledger=table("order_ts sale_price", *sales),
    )
