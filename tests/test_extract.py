import html
import random
from datetime import datetime

import pytest

from marketlens.extract import ably, cafe24
from marketlens.extract.posts import SALES_FORM, validate_posts
from marketlens.plans.ingest import page_files_ingest, response_files_ingest
from marketlens.sources.tables import read_table
from tests.payloads import (
    POSTED_SALE,
    option,
    make_page,
    post,
    make_product_cells,
    response,
    make_sale_cells,
)
from tests.support import collect_sorted


def test_sales_rows_are_deduplicated_per_seller(spark, source):
    row = make_sale_cells("1")
    changed_row = make_sale_cells("1", status="구매확정")
    pages = [
        make_page(1, "sales", row, row),
        make_page(1, "sales", row, changed_row),
        make_page(2, "sales", row),
    ]
    assert collect_sorted(
        ably.ably_sales_extract(spark, source(ably_pages=pages)),
        "user_id",
        "order_status",
        "total",
    ) == [
        (1, "구매확정", 29900),
        (1, "배송중", 29900),
        (2, "배송중", 29900),
    ]


def test_random_text_round_trips_through_html(spark, source):
    rng = random.Random(11)
    tokens = [
        "<td>",
        "</table>",
        "<tr",
        "&amp;",
        "&nbsp;",
        "&",
        "lt;",
        ">",
        " ",
        "\n",
        "\t",
        "$1",
        "\\",
        "한",
        "😀",
        "a",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(4)]
        for _ in range(500)
    ]
    escaped = [[html.escape(text, quote=False) for text in row] for row in rows]
    pages_df = read_table(
        spark, source(ably_pages=[make_page(1, "sales", *escaped)]), "ably_pages"
    )
    expected = [[" ".join(text.split()) or None for text in row] for row in rows]
    assert collect_sorted(ably.explode_page_rows(pages_df), "row_no", "cells") == list(
        enumerate(expected, 1)
    )


def test_very_long_cells_and_fields_are_not_truncated(spark, source):
    name = "긴 이름 " * 200_000 + "끝"
    tables = source(
        ably_pages=[make_page(1, "sales", make_sale_cells(name=" " * 500_000 + name))],
        cafe24_responses=[response(1, "products", [{"product_name": name}])],
    )
    for extract in (ably.ably_sales_extract, cafe24.cafe24_products_extract):
        assert collect_sorted(extract(spark, tables), "product_name") == [(name,)]


def test_products_differing_only_in_a_dropped_cell_are_not_deduplicated(spark, source):
    rows = [
        make_product_cells(running="1"),
        make_product_cells(running="2"),
        make_product_cells(price="문의"),
        make_product_cells()[:-1],
    ]
    expected = (
        1,
        "1",
        "셔츠",
        9900,
        "상시",
        "-",
        datetime(2024, 1, 2),
        "진열중",
        "1,200",
        1204,
        "택배",
        2500,
        0,
    )
    assert (
        collect_sorted(
            ably.ably_products_extract(
                spark, source(ably_pages=[make_page(1, "products", *rows)])
            )
        )
        == [expected] * 2
    )


def test_options_are_mapped_to_size_and_color(spark, source):
    size = option("사이즈", "M")
    color = option("색상", "red")
    length = option("기장", "long")
    cases = [
        ([size, color], "M", "red"),
        ([color, size, length], "M", "red"),
        ([size, length], "long", None),
        ([size, option("기장", None)], None, None),
        ([length], None, "long"),
        ([], None, None),
    ]
    orders = [
        {"order_id": str(i), "items": [{"options": case[0]}, {"options": [size]}]}
        for i, case in enumerate(cases)
    ]
    extracted_df = cafe24.cafe24_orders_extract(
        spark, source(cafe24_responses=[response(1, "orders", orders)])
    )
    expected = [(str(i), *case[1:]) for i, case in enumerate(cases)]
    assert (
        collect_sorted(extracted_df, "order_id", "option_size", "option_color")
        == expected
    )


def test_product_uses_first_category_of_latest_detail_in_same_mall(spark, source):
    def make_detail(product_no, *category_nos, **columns):
        categories = [{"category_no": number} for number in category_nos]
        return response(
            1, "product", {"product_no": product_no, "category": categories}, **columns
        )

    list_response = response(
        1, "products", [{"product_no": number} for number in (1, 1, 2, 3)]
    )
    responses = [
        list_response,
        make_detail(1, 10),
        make_detail(1, 11, 12),
        make_detail(2, 20),
        make_detail(2),
        make_detail(3, 30, mall_id="other"),
    ]
    extracted_df = cafe24.cafe24_products_extract(
        spark, source(cafe24_responses=responses)
    )
    assert collect_sorted(extracted_df, "product_no", "category_no") == [
        (1, 11),
        (1, 11),
        (2, None),
        (3, None),
    ]


def test_coupon_benefit_that_truncates_to_zero_is_null(spark, source):
    prices = [None, "0.00", "0.50", "3000.00", ""]
    coupons = [
        {"coupon_no": str(i), "benefit_price": price} for i, price in enumerate(prices)
    ]
    extracted_df = cafe24.cafe24_coupons_extract(
        spark, source(cafe24_responses=[response(1, "coupons", coupons)])
    )
    assert collect_sorted(extracted_df, "coupon_no", "benefit_price") == [
        ("0", None),
        ("1", None),
        ("2", None),
        ("3", 3000),
    ]


def test_post_validation_reports_first_error_per_field(spark, source):
    without_total = {
        name: value for name, value in POSTED_SALE.items() if name != "total"
    }
    cases = [
        (
            POSTED_SALE
            | {
                "total": 12.0,
                "product_order_number": "+007",
                "order_name": f" {'😀' * 20} ",
                "new": 1,
            },
            [],
        ),
        (POSTED_SALE | {"total": -(2**31), "order_number": 10**45}, []),
        (without_total | {"order_name": None}, ["order_name:null", "total:required"]),
        (
            POSTED_SALE | {"total": "12.0", "order_status": True},
            ["order_status:invalid", "total:invalid"],
        ),
        (
            POSTED_SALE | {"total": 2**31, "order_status": " \n"},
            ["order_status:blank", "total:range"],
        ),
        (
            POSTED_SALE | {"total": 1e300, "order_name": "x" * 21},
            ["order_name:max_length", "total:range"],
        ),
        ("[]", ["body:invalid"]),
    ]
    requests = [post("sales", body) for body, _ in cases] + [
        post("sales", POSTED_SALE, user_id=None)
    ]
    tables = source(seller_requests=requests, sellers=[{}])
    validated_df = validate_posts(
        read_table(spark, tables, "seller_requests"),
        read_table(spark, tables, "sellers"),
        SALES_FORM,
    )
    results = sorted(validated_df.collect(), key=lambda row: row.request_id)
    assert [row.errors for row in results] == [errors for _, errors in cases] + [
        ["user_id:unknown"]
    ]
    assert (
        results[0].total,
        results[0].product_order_number,
        results[0].order_name,
    ) == (12, "7", "😀" * 20)
    assert results[1].order_number == str(10**45)


@pytest.mark.parametrize("entity", ["sales", "a_b=c/50%+ d", ""])
def test_page_metadata_is_parsed_from_file_path(spark, source, entity):
    pages = [
        make_page(-4, entity, ["한\n글"], [], page_id=7),
        {"entity": "sales", "html": None},
    ]
    assert collect_sorted(page_files_ingest(spark, source(ably_pages=pages))) == [
        (7, 1, -4, entity, ["한 글"]),
        (7, 2, -4, entity, []),
    ]


def test_response_files_are_parsed_or_quarantined(spark, source, output, warehouse):
    # The first body is deliberately truncated.
    truncated_body = '{"orders": [{"order_id": "lost"}'
    error_body = '{"error":\n{"code": 429}}'
    responses = [
        {"entity": "orders", "body": body}
        for body in (truncated_body, error_body, None)
    ]
    responses += [
        response(1, "orders", [{"order_id": "a"}, {"order_id": "b"}]),
        response(1, "product", {"product_no": 5}),
    ]
    counts_df = response_files_ingest(spark, source(cafe24_responses=responses), output)
    assert collect_sorted(counts_df) == [
        (1, "mall", "orders", 3, 1, 1, 2),
        (1, "mall", "product", 1, 0, 0, 1),
    ]
    assert collect_sorted(
        warehouse.read("cafe24_orders_records"), "record_no", "order_id"
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted(warehouse.read("cafe24_product_records"), "product_no") == [
        (5,)
    ]
    assert collect_sorted(
        warehouse.read("cafe24_document_quarantine"), "reason", "body"
    ) == [
        ("corrupt", truncated_body),
        ("refused", error_body),
    ]
