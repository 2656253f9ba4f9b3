"""Jobs that merge into, append to or delete from a table are idempotent, even after a failed run."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlens.plans.accounts import account_removal, account_upsert, seller_deletion
from marketlens.plans.history import ably_sales_merge, product_price_history
from marketlens.plans.posts import posted_sales_append
from marketlens.plans.summaries import (
    merge_into_monthly_summary,
    monthly_sales_incremental,
)
from marketlens.plans.unify import unify_orders
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse
from tests.payloads import (
    POSTED_SALE,
    make_ably_pages,
    make_accounts,
    post,
    response,
    make_sale_cells,
)
from tests.support import failing_writes, collect_sorted


def test_account_upsert_is_idempotent(spark, source, output, warehouse):
    def make_save_request(user_id, login_id, hour):
        base = {
            "request_type": "save_account",
            "platform": "ably",
            "requested_at": datetime(2024, 3, 30, hour),
        }
        return base | {"user_id": user_id, "login_id": login_id}

    tables = source(
        sellers=[{}, {}],
        shop_accounts=make_accounts("ably", 1, 1),
        seller_requests=[
            make_save_request(1, None, 9),
            make_save_request(1, "stale", 8),
            make_save_request(2, "first", 8),
            make_save_request(2, "last", 9),
            make_save_request(3, "x", 9),
        ],
    )
    assert collect_sorted(
        account_upsert(spark, tables, output),
        "user_id",
        "old_account_id",
        "login_id",
        "outcome",
    ) == [
        (1, 1, None, "updated"),
        (1, 2, "login", "unchanged"),
        (2, None, "last", "inserted"),
    ]
    written = collect_sorted(warehouse.read("shop_accounts"))
    assert written[-1][0] > 2 and written[-1][-2:] == (
        datetime(2024, 3, 30, 8),
        datetime(2024, 3, 30, 9),
    )
    account_upsert(spark, tables, output)
    assert collect_sorted(warehouse.read("shop_accounts")) == written


def test_account_removal_keeps_orders(spark, source, output):
    tables = source(
        shop_accounts=[*make_accounts("ably", 1, 1, 2), *make_accounts("cafe24", 1)],
        ably_sales=[{}, {}, {}],
        seller_requests=[{"request_type": "remove_account", "platform": "ably"}],
    )
    assert collect_sorted(account_removal(spark, tables, output)) == [
        (1, "ably", 2, 1, 3)
    ]
    assert collect_sorted(account_removal(spark, tables, output)) == [
        (1, "ably", 0, 1, 3)
    ]


def test_seller_deletion_completes_on_retry_after_partial_failure(
    spark, source, output
):
    seller_rows = [{"user_id": 1}, {"user_id": 2}]
    tables = source(
        sellers=seller_rows,
        shop_accounts=make_accounts("ably", 1, 2),
        ably_sales=seller_rows,
        ably_products=seller_rows,
        seller_requests=[{"request_type": "delete_seller"}],
    )
    with failing_writes("ably_sales"), pytest.raises(OSError):
        seller_deletion(spark, tables, output)
    seller_deletion(spark, tables, output)
    for name in ("sellers", "shop_accounts", "ably_sales", "ably_products"):
        files = Path(output, name).rglob("*.parquet")
        assert {
            user_id
            for file in files
            for user_id in pq.read_table(file)["user_id"].to_pylist()
        } == {2}
    assert collect_sorted(Warehouse(spark, output).read("seller_erasure")) == [
        ("verdict", None, "erased", 0)
    ]


def test_seller_deletion_reports_old_files_that_still_contain_the_seller(
    spark, source, output, warehouse
):
    requests = [post("sales", POSTED_SALE), {"request_type": "delete_seller"}]
    tables = source(
        sellers=[{}, {}], ably_sales=[{}, {"user_id": 2}], seller_requests=requests
    )
    posted_sales_append(spark, tables, output)
    for _ in range(2):
        seller_deletion(spark, tables, output)
        files = Path(output, "ably_sales").rglob("*.parquet")
        seller_files = sorted(
            (file.as_uri(),)
            for file in files
            if 1 in pq.read_table(file)["user_id"].to_pylist()
        )
        report_df = warehouse.read("seller_erasure")
        assert collect_sorted(report_df.filter("kind = 'file'"), "item") == seller_files
        assert collect_sorted(
            report_df.filter("kind = 'verdict'"), "item", "held_rows"
        ) == [("pending", 2)]


def test_posts_are_appended_exactly_once_across_failures_and_redeliveries(
    spark, source, output, warehouse
):
    initial_requests = [post("sales", POSTED_SALE), post("sales", "[]")]
    first_source, second_source = (
        source(sellers=[{}], ably_sales=[{"row_id": 50}], seller_requests=requests)
        for requests in (
            initial_requests,
            [*initial_requests, post("sales", POSTED_SALE)],
        )
    )
    with failing_writes("ably_sales"), pytest.raises(OSError):
        posted_sales_append(spark, first_source, output)
    for _ in range(2):
        posted_sales_append(spark, second_source, output)
    sales = collect_sorted(warehouse.read("ably_sales"), "row_id", "total")
    assert [total for _, total in sales] == [None, 29900, 29900] and len(
        {row_id for row_id, _ in sales}
    ) == 3
    assert collect_sorted(warehouse.read("ably_sales_quarantine")) == [
        (2, 1, "[]", ["body:invalid"])
    ]


def test_sales_merge_retains_unmatched_rows_and_is_idempotent(
    spark, source, output, warehouse
):
    tables = source(
        shop_accounts=make_accounts("ably", 1),
        ably_sales=[{"product_order_number": "old"}, {"product_order_number": "both"}],
        ably_pages=make_ably_pages(
            1,
            [
                make_sale_cells("both", total="1"),
                make_sale_cells("both", total="2"),
                make_sale_cells("new"),
            ],
        ),
    )
    assert collect_sorted(
        ably_sales_merge(spark, tables, output),
        "product_order_number",
        "total",
        "outcome",
    ) == [
        ("both", 2, "updated"),
        ("new", 29900, "inserted"),
        ("old", None, "retained"),
    ]
    written = collect_sorted(warehouse.read("ably_sales"))
    assert collect_sorted(ably_sales_merge(spark, tables, output), "outcome") == [
        ("retained",),
        ("unchanged",),
        ("unchanged",),
    ]
    assert collect_sorted(warehouse.read("ably_sales")) == written


def test_price_history_adds_one_version_per_change(spark, source, output):
    def merge_price(price: str, day: int):
        tables = source(
            cafe24_products=[
                {"product_code": "P", "price": 100, "created_date": date(2023, 1, 1)}
            ],
            cafe24_responses=[
                response(1, "products", [{"product_code": "P", "price": price}])
            ],
        )
        return product_price_history(spark, tables, output, datetime(2024, 4, day))

    merge_price("200.00", 1)
    merge_price("200.00", 1)
    assert collect_sorted(
        merge_price("100.00", 2), "version_no", "price", "valid_from", "valid_to"
    ) == [
        (1, 100, date(2023, 1, 1), date(2024, 4, 1)),
        (2, 200, date(2024, 4, 1), date(2024, 4, 2)),
        (3, 100, date(2024, 4, 2), None),
    ]


def test_incremental_batch_is_applied_once_and_updates_a_past_month(
    spark, source, output
):
    warehouse = Warehouse(spark, output, bucket_bytes=1000)
    lines = [
        {"user_id": user_id, "order_ts": datetime(2023, 5, 1), "sale_price": 10}
        for user_id in (1, 2, 3)
    ]
    ledger_df = read_table(spark, source(order_ledger=lines), "order_ledger")
    merge_into_monthly_summary(warehouse, ledger_df, 0)
    for _ in range(2):
        merge_into_monthly_summary(warehouse, ledger_df.filter("user_id = 2"), 1)
    assert collect_sorted(
        warehouse.read("monthly_summary"), "user_id", "sales", "last_batch"
    ) == [
        (1, 10, 0),
        (2, 20, 1),
        (3, 10, 0),
    ]


def test_incremental_summary_picks_up_new_ledger_rows(spark, source, output):
    load_times = [
        datetime(2024, 2, 1),
        datetime(2024, 3, 20),
        datetime(2024, 3, 20, 0, 0, 0, 1),
    ]
    lines = [
        {"order_ts": datetime(2024, 1, 5), "sale_price": 10, "loaded_at": loaded_at}
        for loaded_at in load_times
    ]
    for count in (2, 2, 3):
        summary_df = monthly_sales_incremental(
            spark, source(order_ledger=lines[:count]), output
        )
        assert collect_sorted(summary_df, "sales_month", "sales") == [
            ("2024-01", 10 * count)
        ]


def test_late_rows_at_or_before_the_watermark_are_counted_once(
    spark, source, output, caplog
):
    def run_summary(*load_days: int) -> list[tuple]:
        lines = [
            {
                "order_ts": datetime(2024, 1, 5),
                "sale_price": 10**i,
                "loaded_at": datetime(2024, 3, day),
            }
            for i, day in enumerate(load_days)
        ]
        return collect_sorted(
            monthly_sales_incremental(spark, source(order_ledger=lines), output),
            "sales",
            "last_batch",
        )

    assert run_summary(2, 9) == [(11, 1)]
    assert run_summary(2, 9, 9) == run_summary(2, 9, 9) == [(111, 1)]
    assert (
        run_summary(2, 9, 9, 9, 20) == [(11_111, 2)] and "rebuilding" not in caplog.text
    )
    assert (
        run_summary(2, 9, 9, 9, 20, 1) == [(111_111, 2)] and "rebuilding" in caplog.text
    )
    with pytest.raises(ValueError, match="are gone"):
        run_summary(2, 9, 20)


def test_duplicate_product_does_not_double_count_revenue(spark, source):
    tables = source(
        cafe24_orders=[
            {"product_no": 1, "payment_amount": 1000, "quantity": 2, "paid": "T"}
        ],
        cafe24_products=[
            {"product_no": 1, "supply_price": price} for price in (100, 300)
        ],
    )
    assert collect_sorted(
        unify_orders(spark, tables), "platform", "status", "sale_price", "profit"
    ) == [("Homepage", "paid", 1000, 400)]
