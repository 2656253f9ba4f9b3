"""Test that posted values are validated and stored based on their raw JSON text.

The request bodies are synthetic, and some are intentionally malformed.
"""

import json
from datetime import datetime

from marketlens.extract.cafe24 import cafe24_orders_extract
from marketlens.plans.posts import posted_products_append, posted_sales_append
from marketlens.streaming.requests import QUARANTINED_POSTS, stream_posted_sales
from tests.payloads import POSTED_PRODUCT, POSTED_SALE, post
from tests.support import collect_sorted


def make_json_with_field(payload: dict, field: str, raw_value: str) -> str:
    """Serialize the payload to JSON, inserting `raw_value` verbatim as the value of `field`."""
    other_fields_json = json.dumps(
        {name: value for name, value in payload.items() if name != field}
    )
    return f'{{"{field}" :\n{raw_value}, "note": {{"a:": [1, "\\":2"]}}, {other_fields_json[1:]}'


# Maps (field, raw JSON value) to the expected stored (order_number, total).
VALID_CASES = {
    ("order_number", "20240101.5"): ("20240101.5", 29900),
    ("order_number", "1.50"): ("1.50", 29900),
    ("order_number", "-1E+3"): ("-1E+3", 29900),
    ("order_number", r'" a|\"b\": 1\\ "'): ('a|"b": 1\\', 29900),
    ("order_number", '"null"'): ("null", 29900),
    ("total", "5.000"): ("A-1", 5),
    ("total", "1500e-2"): ("A-1", 15),
    ("total", "0.0e-9"): ("A-1", 0),
    ("total", '"-2147483648"'): ("A-1", -(2**31)),
}

INVALID_CASES = {
    ("order_number", "0." + "1" * 60): "order_number:max_length",
    ("order_number", '"' + r"\n\"" * 100_000 + '"'): "order_number:max_length",
    ("order_number", '{"a":1,"a":2}'): "order_number:invalid",
    ("order_number", "true"): "order_number:invalid",
    ("order_number", "null"): "order_number:null",
    ("total", "5.0000000000000000001"): "total:invalid",
    ("total", "5." + "0" * 60 + "1"): "total:invalid",
    ("total", "1e-400"): "total:invalid",
    ("total", '"5.0"'): "total:invalid",
    ("total", "2147483648"): "total:range",
    ("total", "1e400"): "total:range",
}


def test_posted_sales_validation_in_batch_and_streaming(
    spark, source, output, warehouse
):
    bodies = [
        make_json_with_field(POSTED_SALE, *case)
        for case in (*VALID_CASES, *INVALID_CASES)
    ]
    bodies.append(json.dumps(POSTED_SALE) + '],"x":[1')
    tables = source(
        sellers=[{}], seller_requests=[post("sales", body) for body in bodies]
    )
    expected_errors = [[error] for error in (*INVALID_CASES.values(), "body:invalid")]

    batch_results = posted_sales_append(spark, tables, output)
    streamed = stream_posted_sales(spark, tables, output)
    for rejected in (
        batch_results.filter("NOT accepted"),
        QUARANTINED_POSTS.read(warehouse),
    ):
        assert [
            errors for _, errors in collect_sorted(rejected, "request_id", "errors")
        ] == expected_errors
    for stored in (warehouse.read("ably_sales"), streamed):
        assert [
            row[1:]
            for row in collect_sorted(
                stored, stored.columns[0], "order_number", "total"
            )
        ] == [*VALID_CASES.values()]


def test_posted_products_are_appended_or_quarantined(spark, source, output, warehouse):
    cases = [
        ("stock", "1.50"),
        ("price", "9900.0"),
        ("stock", "1" * 101),
        ("stock", '{"a":1,"a":2}'),
    ]
    bodies = [
        *(make_json_with_field(POSTED_PRODUCT, *case) for case in cases),
        json.dumps(POSTED_PRODUCT) + '],"x":[1',
    ]
    tables = source(
        sellers=[{}],
        ably_products=[{}],
        seller_requests=[post("products", body) for body in bodies],
    )
    assert collect_sorted(
        posted_products_append(spark, tables, output),
        "stock",
        "price",
        "registration_date",
    ) == [
        (None, None, None),
        ("1.50", 9900, datetime(2024, 3, 24)),
        ("5", None, datetime(2024, 3, 24)),
    ]
    assert collect_sorted(
        warehouse.read("ably_products_quarantine"), "request_id", "errors"
    ) == [
        (3, ["stock:max_length"]),
        (4, ["stock:invalid"]),
        (5, ["body:invalid"]),
    ]


def test_response_with_trailing_data_yields_no_orders(spark, source):
    responses = [{"entity": "orders", "body": '{"orders":[{"order_id":"a"}]}],"x":[1'}]
    assert cafe24_orders_extract(spark, source(cafe24_responses=responses)).isEmpty()
