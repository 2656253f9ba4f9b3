"""Synthetic HTML pages, API responses and POST requests. All names, phone numbers and addresses in the tests are fictitious."""

import json


def make_table_html(rows: list[list[str]]) -> str:
    body = "\n".join(
        '<tr class="row">'
        + "".join(f"<td><div>{cell}</div></td>" for cell in row)
        + "</tr>"
        for row in rows
    )
    return (
        "<html><body><table><thead><tr><th>heading</th></tr></thead></table>\n"
        f'<table class="body"><tbody>{body}</tbody></table>'
        "<table><tr><td>calendar</td></tr></table></body></html>"
    )


def make_sale_cells(
    product_order_number="1",
    *,
    paid="2024-03-01 10:00",
    name="셔츠",
    total="29,900원",
    status="배송중",
) -> list[str]:
    return [
        paid,
        product_order_number,
        "order",
        name,
        "블랙/M",
        total,
        "buyer",
        "000-0000-0000",
        status,
    ]


def make_product_cells(
    product_number="1",
    *,
    running="1",
    price="9,900원",
    registration_date="2024.01.02",
    reviews="1,204개",
) -> list[str]:
    return [
        running,
        product_number,
        "<img src='x'>",
        "<button>edit</button>",
        "",
        "셔츠",
        price,
        "상시",
        "-",
        registration_date,
        "진열중",
        "1,200",
        "7",
        reviews,
        "택배",
        "2,500원",
        "0원",
    ]


def make_page(user_id: int, entity: str, *rows: list[str], **columns) -> dict:
    return {
        "user_id": user_id,
        "entity": entity,
        "html": make_table_html(list(rows)),
        **columns,
    }


def make_ably_pages(user_id: int, sales=(), products=()) -> list[dict]:
    """Build one sales page and one products page."""
    return [
        make_page(user_id, "sales", *sales),
        make_page(user_id, "products", *products),
    ]


def response(user_id: int, entity: str, payload, **columns) -> dict:
    return {
        "user_id": user_id,
        "entity": entity,
        "body": json.dumps({entity: payload}),
        **columns,
    }


def make_cafe24_responses(user_id: int, mall_id: str = "mall", **records) -> list[dict]:
    """Build one response per required entity, defaulting to an empty list of records."""
    entities = ("categories", "products", "orders", "coupons")
    return [
        response(user_id, entity, records.get(entity, []), mall_id=mall_id)
        for entity in entities
    ]


def option(name: str | None, text: str | None) -> dict:
    return {"option_name": name, "option_value": {"option_text": text}}


def make_accounts(platform: str, *user_ids: int) -> list[dict]:
    mall_id = "mall" if platform == "cafe24" else None
    return [
        {"user_id": user_id, "platform": platform, "mall_id": mall_id}
        for user_id in user_ids
    ]


POSTED_SALE = {
    "payment_date": "2024-03-24 07:55:39",
    "product_order_number": 1200,
    "order_number": "A-1",
    "product_name": "셔츠",
    "option_text": "블랙/M",
    "total": 29900,
    "order_name": "buyer",
    "phone_number": "000-0000-0000",
    "order_status": "배송중",
}

POSTED_PRODUCT = {
    "product_number": "77",
    "product_name": "셔츠",
    "price": "9900",
    "discount_period": "-",
    "discount_price": "-",
    "registration_date": "2024-03-24",
    "status_display": "진열중",
    "stock": 5,
    "total_review": 3,
    "parcel": "택배",
    "return_shipping_cost": "3000",
    "extra_shipping_cost": "0",
}


def post(entity: str, body, **columns) -> dict:
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_type": "post",
        "entity": entity,
        "body": serialized_body,
        **columns,
    }
