import gzip
import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlens.plans import dashboard as publishing
from marketlens.plans.payloads import dashboard_payload_export, read_seller_payload
from marketlens.reports import dashboard
from marketlens.reports.figures import add_line_metrics
from marketlens.reports.quality import quality_report, table_row_counts
from marketlens.session import configured
from marketlens.sources.tables import read_table
from tests.payloads import make_accounts
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql_definition,
    with_read_counter,
    get_physical_plan,
    collect_sorted,
    sql,
)


def read_ranks_in_file_order(directory: str) -> list[int]:
    files = sorted(Path(directory).glob("*.parquet"))
    return [
        rank
        for file in files
        for rank in pq.read_table(file)["recency_rank"].to_pylist()
    ]


def test_period_filter_has_inclusive_start_and_no_upper_bound(spark, source):
    timestamps = [
        datetime(2024, 3, 24, 8),
        datetime(2024, 3, 24, 7, 59, 59),
        datetime(2030, 1, 1),
        None,
    ]
    lines = [
        {"order_ts": ts, "sale_price": 1000 * 10**i, "status": "", "cancel_return": "T"}
        for i, ts in enumerate(timestamps)
    ]
    kpis_df = dashboard.dashboard_kpis(spark, source(order_ledger=lines), "week")
    assert collect_sorted(kpis_df)[:2] == [
        ("ABLY", 0, 0, 0, "0"),
        ("ALL", 101_000, 2, 2, "101,000"),
    ]


def test_panels_can_be_grouped_by_seller(spark, source):
    lines = [
        {"user_id": user_id, "platform": "ABLY", "sale_price": user_id}
        for user_id in (1, 2, 2)
    ]
    metrics_df = add_line_metrics(
        read_table(spark, source(order_ledger=lines), "order_ledger")
    )
    totals_df = dashboard.key_figures(metrics_df, ["user_id"]).filter(
        "platform = 'ALL'"
    )
    assert collect_sorted(totals_df, "user_id", "sales") == [(1, 1), (2, 4)]


def test_empty_ledger_returns_zeros_for_every_period_and_platform(spark, source):
    kpis = collect_sorted(
        publishing.dashboard_build(spark, source()),
        "sales",
        "order_count",
        "return_count",
    )
    assert kpis == [(0, 0, 0)] * 16


@pytest.mark.parametrize("periods", [["week", "decade"], []])
def test_invalid_periods_are_rejected_before_any_write(spark, source, output, periods):
    with pytest.raises(ValueError):
        publishing.dashboard_build(spark, source(), output, periods)
    assert not Path(output).exists()


def test_every_panel_is_written_for_each_period(spark, awkward, output, warehouse):
    publishing.dashboard_build(spark, awkward, output, ["week", "year"])
    assert_matches_sql_definition(
        warehouse.read("dashboard_trend"), "monthly_sales", awkward
    )
    assert_matches_sql_definition(
        warehouse.read("dashboard_platform_trend"), "monthly_sales_by_platform", awkward
    )
    for panel in ("platform_mix", "product_mix", "order_details"):
        panel_df = warehouse.read(f"dashboard_{panel}")
        assert_matches_sql_definition(
            panel_df.filter("period = 'year'").drop("period"), panel, awkward
        )
        assert collect_sorted(panel_df.select("period").distinct()) == [
            ("week",),
            ("year",),
        ]
    query = "SELECT rank() OVER (ORDER BY order_ts DESC) FROM order_ledger WHERE order_ts >= '2024-03-24 08:00:00'"
    (details_dir,) = warehouse.output("dashboard_order_details").paths()
    assert read_ranks_in_file_order(f"{details_dir}/period=week") == sorted(
        row[0] for row in sql(awkward, query).fetchall()
    )


def test_trend_covers_a_full_year_regardless_of_period(
    spark, awkward, output, warehouse
):
    assert publishing.dashboard_build(spark, awkward, output, ["day"]).count() == 4
    assert_matches_sql_definition(
        warehouse.read("dashboard_trend"), "monthly_sales", awkward
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_order_details_are_written_newest_first_across_files(
    spark, samples, output, warehouse, settings
):
    source = str(samples / "sf0.1")
    with configured(spark, settings):
        assert_matches_sql_definition(
            publishing.order_details(spark, source, output), "order_details", source
        )
    (directory,) = warehouse.output("order_details").paths()
    ranks = read_ranks_in_file_order(directory)
    assert ranks == sorted(ranks) and len(list(Path(directory).glob("*.parquet"))) > 1


def test_reading_a_platform_tab_uses_partition_pruning(
    spark, awkward, output, warehouse
):
    tabs_df = publishing.platform_order_tabs(spark, awkward, output)
    for platform in ("ABLY", "스마트스토어"):
        platform_df = publishing.read_order_tab(warehouse, platform)
        assert (
            collect_sorted(platform_df)
            == collect_sorted(tabs_df.filter(tabs_df.platform == platform))
            != []
        )
        assert re.search(
            r"PartitionFilters: \[.*tab#\d+ = ", get_physical_plan(platform_df)
        )


def test_new_export_replaces_previous_export(spark, source, output, warehouse):
    publishing.seller_dashboard_export(spark, source(sellers=[{}, {}]), output)
    publishing.seller_dashboard_export(spark, source(sellers=[{}]), output)
    (directory,) = publishing.seller_dashboards(warehouse).paths()
    lines = [
        line
        for file in Path(directory).glob("*.json")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(
        (document["user_id"], document["period"]) for document in map(json.loads, lines)
    ) == [
        (1, "month"),
        (1, "week"),
        (1, "year"),
    ]


def test_line_number_lookup_returns_only_the_requested_seller(
    spark, source, output, warehouse
):
    sales = [
        {"user_id": user_id, "product_order_number": number}
        for user_id in (1, 2)
        for number in ("007", "007", None)
    ]
    publishing.order_line_numbers_export(spark, source(ably_sales=sales), output)
    assert collect_sorted(publishing.order_line_numbers(warehouse).lookup(2)) == [
        (2, None),
        (2, "007"),
    ]


def test_quality_report_status_and_counts(spark, source):
    base_tables = {"sellers": [{}], "shop_accounts": make_accounts("ably", 1)}
    assert collect_sorted(
        quality_report(spark, source(**base_tables, ably_products=[{}]))
    ) == [("verdict", None, "passed", 0)]
    assert collect_sorted(
        quality_report(spark, source(**base_tables)), "kind", "issue_count"
    ) == [
        ("account", 1),
        ("global", 1),
        ("verdict", 2),
    ]
    assert collect_sorted(table_row_counts(spark, source()), "row_count") == [(0,)] * 6


@pytest.mark.parametrize("job", [publishing.order_details, publishing.dashboard_build])
def test_ledger_is_scanned_once(spark, awkward, monkeypatch, job):
    ledger_df = read_table(spark, awkward, "order_ledger")
    instrumented_df, rows_read = with_read_counter(ledger_df)
    for module in (publishing, dashboard):
        monkeypatch.setattr(module, "read_table", lambda *_: instrumented_df)
    with configured(spark, NO_BROADCAST_CONF):
        job(spark, awkward).collect()
    assert rows_read.value == ledger_df.count()


def test_platform_orders_are_written_per_period(spark, awkward, output, warehouse):
    publishing.dashboard_build(spark, awkward, output, ["week", "month"])
    month_df = warehouse.read("dashboard_platform_orders").filter("period = 'month'")
    assert_matches_sql_definition(
        month_df.drop("period", "tab"), "platform_order_tabs", awkward
    )


def test_payload_lists_orders_newest_first_and_preserves_values(
    spark, source, output, warehouse
):
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 30, 0, 0, 0, 1),
        *[datetime(2024, 3, 30, 0, 0, 0, 2)] * 2,
    ]
    lines = [
        {"order_ts": ts, "product_name": name}
        for ts, name in zip(timestamps, [None, "", *[" e\u0301\n"] * 2])
    ]
    exported_df = dashboard_payload_export(
        spark, source(sellers=[{}, {}], order_ledger=lines), output
    )
    assert collect_sorted(exported_df.filter("user_id = 2"), "figure") == [(0,)] * 36
    orders = [
        row
        for row in read_seller_payload(warehouse, 1, "month").collect()
        if row.panel == "all_orders"
    ]
    assert [row.figure for row in orders] == [1, 1, 3, 4]
    assert [
        {"order_ts": row.order_ts, "product_name": row.product_name} for row in orders
    ] == lines[::-1]


@pytest.mark.parametrize("bytes_per_line, buckets", [(1000, 1), (1 << 20, 2)])
def test_payloads_are_written_as_compressed_json(
    spark, source, output, warehouse, monkeypatch, bytes_per_line, buckets
):
    monkeypatch.setattr("marketlens.plans.payloads._BYTES_PER_LINE", bytes_per_line)
    line = {
        "platform": "ABLY",
        "order_ts": datetime(2024, 3, 30),
        "product_name": "린넨 자켓",
    }
    lines = [
        line | {"user_id": 1 + number % 4, "order_no": str(number)}
        for number in range(1200)
    ]
    tables = source(sellers=[{}] * 4, order_ledger=lines)
    assert_matches_sql_definition(
        dashboard_payload_export(spark, tables, output),
        "dashboard_payload_export",
        tables,
    )
    export = warehouse.output("seller_payloads")
    assert export.version().buckets == buckets
    files = [
        file
        for directory in export.paths()
        for file in Path(directory.removeprefix("file:")).glob("part-*")
    ]
    assert sum(file.stat().st_size for file in files) < 200 * len(lines)
    entries = [
        json.loads(text)
        for file in files
        for text in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    product_names = [
        entry["line"]["product_name"] for entry in entries if entry["line"]
    ]
    assert product_names == [line["product_name"]] * 6 * len(lines)
