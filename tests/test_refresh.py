"""Tests for the daily and on-demand refresh jobs.

In the test data, seller 1 has new rows, 2 has an empty snapshot, 3 has an invalid record,
4 has no fetched data, and 5 has no account.
"""

from datetime import datetime
from pathlib import Path

import pytest

from marketlens.plans.daily import (
    DailyRun,
    compute_control_totals,
    daily_refresh,
    daily_run_report,
)
from marketlens.plans.dashboard import dashboard_build
from marketlens.plans.freshness import data_freshness
from marketlens.plans.on_demand import (
    ably_on_demand,
    ably_products_on_demand,
    ably_sales_on_demand,
    cafe24_on_demand,
)
from marketlens.plans.payloads import dashboard_payload_export, read_seller_payload
from marketlens.plans.refresh import ably_refresh, cafe24_full_reload, cafe24_refresh
from marketlens.plans.unify import collected_dashboard, unify_orders
from marketlens.reports.dashboard import product_mix
from marketlens.reports.sellers import order_status_list
from marketlens.schemas import ABLY_TABLES, STORED_TABLES
from marketlens.session import configured
from marketlens.sources.warehouse import Warehouse
from tests.payloads import (
    make_ably_pages,
    make_accounts,
    make_cafe24_responses,
    make_product_cells,
    make_sale_cells,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql_definition,
    failing_writes,
    jobs_started,
    collect_sorted,
)

NOW = datetime(2024, 3, 31, 8)

EXISTING_ROWS = [{"user_id": user_id} for user_id in range(1, 6)]

TABLES = {
    "sellers": EXISTING_ROWS,
    "shop_accounts": [
        *make_accounts("ably", 1, 1, 2, 3, 4),
        *make_accounts("cafe24", 1, 2, 3, 4),
    ],
    "seller_requests": [
        {
            "user_id": user_id,
            "request_type": "refresh",
            "platform": platform,
            "entity": "all",
        }
        for user_id in (1, 3, 5)
        for platform in ("ably", "cafe24")
    ],
    "ably_pages": [
        *make_ably_pages(
            1,
            [make_sale_cells("first"), make_sale_cells("second")],
            [make_product_cells()],
        ),
        *make_ably_pages(2),
        *make_ably_pages(
            3, [make_sale_cells("held back")], [make_product_cells(price="문의")]
        ),
        *make_ably_pages(5, [make_sale_cells("no account")]),
    ],
    "cafe24_responses": [
        *make_cafe24_responses(
            1,
            orders=[{"order_id": "new"}],
            products=[{"product_no": 1}],
            coupons=[{"issued_count": "4"}],
        ),
        *make_cafe24_responses(
            1, "second mall", orders=[{"order_id": "new elsewhere"}]
        ),
        *make_cafe24_responses(2),
        *make_cafe24_responses(
            3, orders=[{"order_id": "held back"}], coupons=[{"benefit_price": "free"}]
        ),
    ],
    **dict.fromkeys(STORED_TABLES, EXISTING_ROWS),
    "cafe24_orders": [*EXISTING_ROWS, {"user_id": 1, "mall_id": "second mall"}],
}

UNCHANGED_ROWS = [(3, None), (4, None), (5, None)]


@pytest.fixture
def tables(source) -> str:
    return source(**TABLES)


def with_corrupted_table(source, table: str) -> str:
    """Write the test tables, intentionally corrupt the Parquet file for `table`, and return the source directory."""
    source_dir = source(**TABLES)
    Path(source_dir, f"{table}.parquet").write_text("not parquet")
    return source_dir


def get_table_versions(warehouse) -> dict[str, int]:
    return {name: warehouse.output(name).version().number for name in STORED_TABLES}


def test_ably_refresh_replaces_deletes_or_retains_rows_per_seller(
    spark, tables, output, warehouse
):
    for _ in range(2):
        sales = ably_refresh(spark, tables, output)
        assert collect_sorted(sales, "user_id", "product_order_number") == [
            (1, "first"),
            (1, "second"),
            *UNCHANGED_ROWS,
        ]
    assert collect_sorted(warehouse.read("ably_products"), "user_id", "price") == [
        (1, 9900),
        *UNCHANGED_ROWS,
    ]
    (rejected_row,) = warehouse.read("ably_rejects").filter("user_id = 3").collect()
    assert (rejected_row.entity, rejected_row.reason) == (
        "products",
        "bad_value",
    ) and "문의" in rejected_row.cells
    by_row_id = collect_sorted(
        warehouse.read("ably_sales"), "row_id", "product_order_number"
    )
    assert by_row_id[:3] == UNCHANGED_ROWS and [
        order_number for _, order_number in by_row_id[3:]
    ] == ["first", "second"]


def test_invalid_coupon_blocks_order_refresh_for_seller(
    spark, tables, output, warehouse
):
    for _ in range(2):
        orders = cafe24_refresh(spark, tables, output)
        assert collect_sorted(orders, "user_id", "order_id") == [
            (1, "new"),
            (1, "new elsewhere"),
            *UNCHANGED_ROWS,
        ]
    assert collect_sorted(
        warehouse.read("cafe24_coupons"), "user_id", "issued_count"
    ) == [(1, 4), *UNCHANGED_ROWS]
    assert (
        '"benefit_price":"free"'
        in warehouse.read("cafe24_rejects").filter("user_id = 3").first().raw
    )


def test_full_reload_overwrites_existing_tables(spark, tables, output, warehouse):
    cafe24_full_reload(spark, tables, output)
    rerun_summary = cafe24_full_reload(spark, tables, output)
    assert rerun_summary.filter("rows_before != rows_after").isEmpty()
    assert collect_sorted(warehouse.read("cafe24_orders"), "order_id") == [
        ("held back",),
        ("new",),
        ("new elsewhere",),
    ]


def test_daily_refresh_writes_reports_and_is_idempotent(
    spark, tables, output, warehouse
):
    for _ in range(2):
        assert_matches_sql_definition(
            daily_refresh(spark, tables, output, NOW), "daily_refresh", tables
        )
        assert_matches_sql_definition(
            warehouse.read("load_summary"), "load_summary", tables
        )
        assert get_table_versions(warehouse) == dict.fromkeys(STORED_TABLES, 1)
    assert collect_sorted(
        warehouse.read("quality_report"), "message", "issue_count"
    ) == [
        ("No products for Ably user seller2", 1),
        ("No products for Cafe24 mall mall", 1),
        ("failed", 2),
    ]
    assert DailyRun(spark, tables, output, datetime(2024, 4, 1, 8)).pending() == list(
        STORED_TABLES
    )


def test_interrupted_run_resumes_without_rereading_completed_platform(
    spark, source, tables, output, warehouse
):
    interrupted = DailyRun(spark, tables, output, NOW)
    interrupted.load([*ABLY_TABLES, "cafe24_products"])
    assert collect_sorted(
        interrupted.warehouse.stored("cafe24_products").read(), "user_id", "product_no"
    ) == [(1, 1), *UNCHANGED_ROWS]
    assert interrupted.warehouse.stored("cafe24_orders").read().count() == len(
        TABLES["cafe24_orders"]
    )

    for _ in range(2):
        resumed = DailyRun(
            spark, with_corrupted_table(source, "ably_pages"), output, NOW
        )
        resumed.load()
        assert not resumed.errors and get_table_versions(warehouse) == dict.fromkeys(
            STORED_TABLES, 1
        )
    resumed.report()
    assert_matches_sql_definition(
        compute_control_totals(warehouse), "daily_refresh_restart", tables
    )
    assert_matches_sql_definition(
        warehouse.read("load_summary"), "load_summary", tables
    )


def test_platform_failure_does_not_block_other_platform(
    spark, source, tables, output, warehouse
):
    with pytest.raises(ExceptionGroup, match="not loaded: cafe24"):
        daily_refresh(
            spark, with_corrupted_table(source, "cafe24_responses"), output, NOW
        )
    results = warehouse.read("account_results").filter("user_id = 1")
    assert set(collect_sorted(results, "platform", "outcome")) == {
        ("ably", "loaded"),
        ("cafe24", "failed"),
    }
    totals = warehouse.read("load_summary").filter("user_id IS NULL")
    assert collect_sorted(totals, "platform", "succeeded", "failed", "rows_loaded") == [
        ("ably", 2, 2, 3),
        ("cafe24", 0, 4, 0),
    ]
    assert_matches_sql_definition(
        daily_refresh(spark, tables, output, NOW), "daily_refresh", tables
    )


def test_on_demand_refreshes_only_requesting_sellers_and_records_failures(
    spark, tables, output, warehouse
):
    preview = ably_sales_on_demand(spark, tables, output)
    assert collect_sorted(preview, "user_id", "preview_no", "product_order_number") == [
        (1, 1, "first"),
        (1, 2, "second"),
    ]
    assert collect_sorted(
        warehouse.read("ably_sales").filter("user_id > 1"), "row_id"
    ) == [(2,), (3,), (4,), (5,)]
    outcomes = warehouse.read("ably_sales_on_demand_outcomes")
    assert collect_sorted(outcomes, "user_id", "outcome") == [
        (1, "loaded"),
        (3, "failed"),
        (5, "no_account"),
    ]
    assert collect_sorted(
        warehouse.read("ably_sales_on_demand_rejects"), "user_id", "reason"
    ) == [(3, "bad_value")]
    assert get_table_versions(warehouse)["ably_products"] == 0


def test_on_demand_leaves_sellers_other_mall_unchanged(
    spark, tables, output, warehouse
):
    cafe24_on_demand(spark, tables, output)
    orders = warehouse.read("cafe24_orders").filter("user_id <= 2")
    assert collect_sorted(orders, "user_id", "mall_id", "order_id") == [
        (1, "mall", "new"),
        (1, "second mall", None),
        (2, "mall", None),
    ]


def test_jobs_read_upstream_output_from_shared_directory(spark, tables):
    ably_refresh(spark, tables, tables)
    order_lines = collect_sorted(
        order_status_list(spark, tables), "user_id", "product_order_number"
    )
    assert order_lines == [(1, "first"), (1, "second"), *UNCHANGED_ROWS]
    unify_orders(spark, tables, tables)
    metrics = dashboard_build(spark, tables, tables, "year", lines="unified_orders")
    assert collect_sorted(
        metrics.filter("platform = 'ABLY'"), "sales", "order_count"
    ) == [(59_800, 2)]


@pytest.mark.parametrize(
    "job", [daily_refresh, daily_run_report, collected_dashboard, data_freshness]
)
def test_explicit_output_requires_as_of(spark, tables, output, job):
    with pytest.raises(ValueError, match="as_of"):
        job(spark, tables, output)


def test_daily_refresh_spark_job_count_is_bounded_without_broadcast(spark, samples):
    with configured(spark, NO_BROADCAST_CONF), jobs_started(spark) as spark_jobs:
        daily_refresh(spark, str(samples / "sf0.01"))
    assert 20 < len(spark_jobs) <= 64


def test_failed_first_fetch_reports_zero_rows_and_quality_issue(spark, source):
    results = daily_refresh(
        spark, source(sellers=[{}], shop_accounts=make_accounts("ably", 1))
    )
    assert collect_sorted(results, *results.columns[-4:]) == [
        ("failed", 0, 0, "No products for Ably user seller1")
    ]


def test_daily_run_report_lists_row_counts_issues_and_status(spark, tables):
    report = daily_run_report(spark, tables)
    assert collect_sorted(report.filter("section != 'account' OR account_id = 1")) == [
        ("account", 1, "order_rows", 2),
        ("account", 1, "product_rows", 1),
        ("issue", 3, "No products for Ably user seller2", 1),
        ("issue", 7, "No products for Cafe24 mall mall", 1),
        ("table", None, "ably_products", 4),
        ("table", None, "ably_sales", 5),
        ("table", None, "cafe24_categories", 3),
        ("table", None, "cafe24_coupons", 4),
        ("table", None, "cafe24_orders", 5),
        ("table", None, "cafe24_products", 4),
        ("verdict", None, "failed", 2),
    ]


def test_ably_on_demand_replaces_both_tables_atomically(
    spark, source, output, warehouse
):
    sales_only_request = {
        "user_id": 2,
        "request_type": "refresh",
        "platform": "ably",
        "entity": "sales",
    }
    tables = source(
        **TABLES | {"seller_requests": [*TABLES["seller_requests"], sales_only_request]}
    )
    with failing_writes("ably_products"), pytest.raises(OSError):
        ably_on_demand(spark, tables, output)
    assert collect_sorted(warehouse.read("ably_sales"), "user_id", "total") == [
        (1, None),
        (2, None),
        *UNCHANGED_ROWS,
    ]
    for _ in range(2):
        assert collect_sorted(ably_on_demand(spark, tables, output)) == [
            (1, "loaded", 2, 1, 59_800, 9900),
            (2, "loaded", 0, 1, 0, 0),
            (3, "failed", 1, 1, 0, 0),
            (4, "not_asked", 1, 1, 0, 0),
            (5, "no_account", 1, 1, 0, 0),
        ]


def test_on_demand_returns_sorted_product_numbers_only_for_loaded_sellers(
    spark, source
):
    product_rows = [
        make_product_cells(number, running=str(index))
        for index, number in enumerate(["9", "10", "9", ""])
    ]
    refresh_requests = [
        {
            "user_id": n,
            "request_type": "refresh",
            "platform": "ably",
            "entity": "products",
        }
        for n in range(1, 5)
    ]
    pages = [
        *make_ably_pages(1, products=product_rows),
        *make_ably_pages(2),
        *make_ably_pages(3, [make_sale_cells(total="many")]),
    ]
    tables = source(
        shop_accounts=make_accounts("ably", 1, 2, 3),
        seller_requests=refresh_requests,
        ably_pages=pages,
    )
    assert collect_sorted(ably_products_on_demand(spark, tables)) == [
        (1, "loaded", ["10", "9"]),
        (2, "loaded", []),
        (3, "failed", None),
        (4, "no_account", None),
    ]


def test_freshness_counts_distinct_runs_and_logs_each_run_once(
    spark, source, output, warehouse
):
    previous_loads = [
        (3, 1, "failed"),
        (3, 2, "failed"),
        (3, 2, "loaded"),
        (3, 9, None),
        (3, 9, None),
        (4, 5, "Loaded"),
    ]
    load_log = [
        {
            "user_id": user_id,
            "platform": "ably",
            "run_at": datetime(2024, 3, day, 23),
            "outcome": outcome,
        }
        for user_id, day, outcome in previous_loads
    ]
    tables = source(**TABLES, seller_loads=load_log)
    for _ in range(2):
        assert collect_sorted(
            data_freshness(spark, tables, output, NOW)
            .filter("platform = 'ably'")
            .drop("platform")
        ) == [
            (1, NOW, 0, 0),
            (2, NOW, 0, 0),
            (3, datetime(2024, 3, 2, 23), 29, 2),
            (4, None, None, 2),
        ]
        ids = collect_sorted(warehouse.read("seller_loads"), "load_id")
        assert len(ids) == len(set(ids)) == len(load_log) + 8


def test_end_to_end_from_raw_pages_to_seller_payload(spark, tables):
    panels = collected_dashboard(spark, tables, tables, NOW).filter(
        "period = 'month' AND platform = 'ABLY'"
    )
    expected = [
        ("order_count", None, 2),
        ("platform_mix", "ABLY", 2),
        ("product_mix", "셔츠", 2),
        ("return_count", None, 0),
        ("sales", None, 59_800),
        ("trend", "2024-03", 59_800),
    ]
    assert collect_sorted(panels, "panel", "label", "figure") == expected
    assert collect_sorted(product_mix(spark, tables, lines="unified_orders")) == [
        ("ABLY", "셔츠", 2)
    ]
    dashboard_payload_export(spark, tables, tables, lines="unified_orders")
    payload = read_seller_payload(Warehouse(spark, tables), 1, "month").filter(
        "platform = 'ABLY'"
    )
    assert (
        collect_sorted(payload.filter("order_no IS NULL"), "panel", "label", "figure")
        == expected
    )
    expected_orders = [("all_orders", 1, 29_900)] * 2 + [
        ("platform_orders", None, 29_900)
    ] * 2
    assert (
        collect_sorted(
            payload.filter("order_no = 'order'"), "panel", "figure", "sale_price"
        )
        == expected_orders
    )
