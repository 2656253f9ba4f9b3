"""Small tables dense in edge cases: nulls, duplicates, ties, boundary values, cycles and skew toward one seller.

All data is synthetic, and many payloads are intentionally malformed.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from tests import payloads

NAMES = [
    "린넨 셔츠",
    unicodedata.normalize("NFD", "린넨 셔츠"),
    "[오늘출발] 린넨셔츠 🧡",
    "린넨 셔츠 세트",
    "Wool COAT",
    "wool coat",
    "<new> wool-coat 2",
    " 양말",
    "양말",
    "😀",
    "ﬁ",
    "a",
    "",
    None,
]

# Timestamps at and around period boundaries, plus one in the DST gap of the test session's time zone.
TIMESTAMPS = [
    datetime(2023, 3, 31, 8),
    datetime(2023, 3, 31, 7, 59, 59, 999999),
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 24, 8),
    datetime(2024, 3, 30, 8),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 5, 1),
    datetime(2022, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 500000),
    None,
]

FLAGS = ["T", "F", "F", "F", "t", "M", None]
MALLS = ["mall", "mall", "other mall"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, default, *alternatives, share: float = 0.1):
        return self.pick(*alternatives) if self.random.random() < share else default

    def number(self, low: int, high: int):
        return self.rarely(self.random.randint(low, high), None)

    def code(self, prefix: str, cardinality: int):
        return self.rarely(
            f"{prefix}{self.random.randrange(cardinality):03d}", None, "", " "
        )

    def seller(self) -> int:
        return self.pick(1, 1, 1, 1, *range(2, 10))

    def moment(self):
        recent_ts = datetime(2024, 3, 31) - timedelta(
            minutes=self.random.randrange(self.pick(60, 700) * 1440)
        )
        return self.rarely(recent_ts, *TIMESTAMPS, share=0.25)

    def day(self) -> date | None:
        timestamp = self.moment()
        return timestamp and timestamp.date()

    def money(self):
        return self.pick(1000, 1000, 2500, 29900, 0, -500, 5_000_000_000, None)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def ledger(self) -> list[dict]:
        def make_order_line(**overrides) -> dict:
            order_ts = self.moment()
            return {
                "user_id": self.seller(),
                "platform": self.rarely(
                    self.pick("ABLY", "Homepage", "스마트스토어"),
                    "ably",
                    "Cafe24",
                    "ALL",
                    "",
                    None,
                ),
                "order_no": self.code("o", 90),
                "status": self.pick("paid", "", None),
                "order_ts": order_ts,
                "customer_name": self.code("c", 20),
                "product_name": self.pick(*NAMES),
                "quantity": self.number(-1, 4),
                "sale_price": self.money(),
                "profit": self.money(),
                "cancel_return": self.pick(*FLAGS),
                "loaded_at": (order_ts or datetime(2024, 3, 16))
                + timedelta(hours=self.pick(0, 24, 25, 900)),
                **overrides,
            }

        bulk_order_lines = [
            make_order_line(
                user_id=1,
                order_no=f"bulk{size}",
                product_name=self.pick(self.pick(*NAMES), self.code("part", 150)),
            )
            for size in (33, 40, 41, 90)
            for _ in range(size)
        ]
        return self.with_repeats(
            [make_order_line() for _ in range(900)] + bulk_order_lines
        )

    def ably_pages(self) -> list[dict]:
        pages = []
        for user_id in range(1, 9):
            error_rate = 0.15 if user_id in (3, 4) else 0
            for _ in range(6 if user_id == 1 else 2):
                sales = [
                    payloads.make_sale_cells(
                        self.code("", 200 if user_id == 1 else 9) or "",
                        paid=self.rarely(
                            self.pick(
                                "2024.03.10 02:30",
                                "2023-03-31",
                                "2024-01-05 01:02:03",
                                "",
                            ),
                            "2024-02-30",
                            "2024-01-01 24:00",
                            "2024-01.01",
                            "어제",
                            share=error_rate,
                        ),
                        name=self.pick(
                            "a &amp;lt; b",
                            " <b>린넨</b>&nbsp;\n 셔츠 ",
                            "&lt;td&gt;",
                            "&nbsp;",
                            "😀",
                        ),
                        total=self.rarely(
                            self.pick("1,000", "-2,500원", ""),
                            "1.5",
                            "원",
                            "9" * 20,
                            share=error_rate,
                        ),
                        status=self.pick("취소완료", "반품", "배송중", ""),
                    )[: self.rarely(9, 0, 8, share=error_rate)]
                    for _ in range(0 if user_id == 2 else 25)
                ]
                products = [
                    payloads.make_product_cells(
                        self.code("", 6) or "",
                        running=self.pick("1", "2"),
                        price=self.rarely("9,900원", "문의", share=error_rate),
                        reviews=self.rarely(
                            self.pick("3개", ""), "3원", share=error_rate
                        ),
                    )
                    for _ in range(0 if user_id == 2 else 8)
                ]
                pages += payloads.make_ably_pages(
                    user_id, self.with_repeats(sales), products
                )
        pages += [
            {"user_id": 5, "entity": "sales", "html": None},
            {
                "user_id": 5,
                "entity": "products",
                "html": "<table><tr><td>log in</td></tr></table>",
            },
            {
                "user_id": 1,
                "entity": "my reviews/50%+",
                "html": payloads.make_table_html([["a", ""]]),
            },
            payloads.make_page(9, "sales", payloads.make_sale_cells()),
        ]
        return self.landed(pages)

    def landed(self, documents: list[dict]) -> list[dict]:
        documents = self.with_repeats(documents)
        self.random.shuffle(documents)
        start = datetime(2024, 3, 31, 7)
        return [
            row | {"fetched_at": start + timedelta(minutes=self.random.randrange(20))}
            for row in documents
        ]

    def record(self, entity: str, error_rate: float) -> dict:
        def make_amount():
            valid_amount = self.pick(
                "1000.00", "2500", "-1.9", "0.50", "9007199254740993.7", None
            )
            return self.rarely(
                valid_amount,
                "",
                "NaN",
                "1,000",
                "1e3",
                "+1",
                "1.",
                " 1",
                "9" * 19,
                share=error_rate,
            )

        def make_date():
            valid_date = self.pick(
                "2024-02-01T00:30:00+09:00", "2023-03-31T23:00:00-05:00", None
            )
            return self.rarely(
                valid_date, "2023-02-29T00:00", "2024-1-1", "", share=error_rate
            )

        def make_category_name():
            return self.pick("(A) 상의", "(a) b) c", "abc", "x) ", None)

        def make_order_item():
            options = [
                payloads.option(
                    self.pick("사이즈", "색상", "기장", None),
                    self.pick("M", "red", None),
                )
                for _ in range(self.random.randrange(4))
            ]
            product = {
                "product_no": self.number(1, 6),
                "product_code": self.code("P", 6),
            }
            return product | {"quantity": self.number(0, 3), "options": options}

        fields = {
            "categories": {
                "category_no": self.number(1, 9),
                "category_name": make_category_name(),
                "full_category_name": {level: make_category_name() for level in "1234"},
                "full_category_no": {level: self.number(0, 2) for level in "124"},
                "display_order": self.number(0, 9),
            },
            "products": {
                "product_no": self.number(1, 6),
                "product_code": self.code("P", 8),
                "product_name": self.pick(*NAMES),
                "price": make_amount(),
                "supply_price": self.pick("400.00", None),
                "created_date": make_date(),
            },
            "product": {
                "product_no": self.number(1, 6),
                "category": [
                    {"category_no": self.number(1, 9)}
                    for _ in range(self.random.randrange(3))
                ],
            },
            "orders": {
                "order_id": self.code("o", 25),
                "member_id": self.code("m", 5),
                "member_email": self.pick("", "a@mail.example"),
                "payment_method_name": self.pick([], ["card", "coupon"]),
                "paid": self.pick(*FLAGS),
                "canceled": self.pick(*FLAGS),
                "order_date": make_date(),
                "payment_amount": make_amount(),
                "initial_order_amount": {"order_price_amount": make_amount()},
                "actual_order_amount": {
                    "order_price_amount": make_amount(),
                    "coupon_discount_price": make_amount(),
                },
                "items": [make_order_item() for _ in range(self.random.randrange(4))],
            },
            "coupons": {
                "coupon_no": self.code("", 5),
                "benefit_price": make_amount(),
                "created_date": make_date(),
                "benefit_percentage": self.rarely(
                    self.pick("7.505", "-0.005", "5"), "999.995", "5%", share=error_rate
                ),
                "issued_count": self.rarely("12", "", "1.0", share=error_rate),
            },
        }[entity] | {
            "undeclared": self.pick([], {"items": 1}, "", None),
            "Undeclared": 1,
        }
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.08
        }

    def cafe24_responses(self) -> list[dict]:
        responses = []
        for user_id, mall_id in [(1, mall) for mall in MALLS] + [
            (user, "mall") for user in range(2, 9)
        ]:
            error_rate = 0.15 if user_id in (4, 6) else 0
            records = {
                entity: [
                    self.record(entity, error_rate)
                    for _ in range(0 if user_id == 3 else 14)
                ]
                for entity in ("categories", "products", "orders", "coupons", "product")
            }
            responses += payloads.make_cafe24_responses(user_id, mall_id, **records)
            responses += [
                payloads.response(user_id, "product", product, mall_id=mall_id)
                for product in records["product"]
            ]
        invalid_bodies = [
            None,
            "",
            "[]",
            "null",
            '{"orders": null}',
            '{"error": {"code": 429}}',
            '{"orders": [{"order_id": "cut"}',
            '{"orders": [{"order_id": "trailing"}]} junk',
            "{'orders': []}",
            '[{"orders": []}]',
        ]
        responses += [
            {"user_id": 5, "mall_id": "other mall", "entity": "orders", "body": body}
            for body in invalid_bodies
        ]
        responses += [
            payloads.response(9, "orders", []),
            payloads.response(1, "reviews", [{"stars": 5}]),
        ]
        return self.landed(responses)

    def requests(self) -> list[dict]:
        def make_body(fields: dict):
            edge_case_values = (
                None,
                "",
                "\t ",
                True,
                [],
                {},
                "x" * 21,
                "😀" * 151,
                " padded\n",
                12.5,
                "+7",
                "1,000",
                2**31,
                -(2**31),
            )
            fields = {
                name: self.rarely(value, *edge_case_values, share=0.07)
                for name, value in fields.items()
            }
            text = json.dumps(
                {
                    name: value
                    for name, value in fields.items()
                    if self.random.random() > 0.01
                }
            )
            return self.rarely(text, text[:-1], text + "}", "[]", "7", None)

        def make_request(request_id: int) -> dict:
            entity = self.pick("sales", "products", "all", None)
            request_type = self.pick(
                "post", "post", "post", "refresh", "refresh", "save_account", "signup"
            )
            return {
                "request_id": request_id,
                "user_id": self.rarely(self.seller(), None, 99),
                "request_type": self.rarely(
                    request_type,
                    "remove_account",
                    "remove_account",
                    "delete_seller",
                    share=0.02,
                ),
                "platform": self.rarely(self.pick("ably", "cafe24"), None, "ABLY"),
                "entity": entity,
                "login_id": self.code("login", 3),
                "mall_id": self.pick(*MALLS, None),
                "username": self.pick("SELLER1", "seller1 ", "new", "", None),
                "email": self.pick("Shared@mail.example", "new@mail.example", "", None),
                "body": make_body(
                    payloads.POSTED_SALE
                    if entity == "sales"
                    else payloads.POSTED_PRODUCT
                ),
                "requested_at": datetime(2024, 3, 10, 1)
                + timedelta(
                    seconds=150 * self.random.randrange(70),
                    microseconds=self.pick(0, 0, 1),
                ),
            }

        return self.with_repeats(
            [make_request(request_id) for request_id in range(600)]
        )

    def stored_tables(self) -> dict[str, list[dict]]:
        def make_shop_key() -> dict:
            return {"user_id": self.seller(), "mall_id": self.pick(*MALLS)}

        def make_ably_sale() -> dict:
            return {
                "user_id": self.seller(),
                "payment_date": self.moment(),
                "product_order_number": self.code("", 60),
                "product_name": self.pick(*NAMES),
                "total": self.money(),
                "order_status": self.pick("취소", "반품요청", "배송중", None),
            }

        def make_ably_product() -> dict:
            periods = (
                "2024-02-01 ~ 2024-03-10",
                "2024-03-10 ~ 2024-03-10",
                "2024-03-02 ~ 2024-03-01",
                "상시",
                None,
            )
            return {
                "user_id": self.seller(),
                "product_number": self.code("", 15),
                "product_name": self.pick(*NAMES),
                "price": self.money(),
                "discount_period": self.pick(
                    *periods, "2023-02-29 ~ 2024-01-01", "0001-01-01 ~ 9999-12-31"
                ),
                "stock": self.pick(
                    "1,200", "3", "품절", "무제한", "-1", ",", "9" * 20, None
                ),
            }

        def make_category() -> dict:
            path = {
                name: self.pick("a", "b", None)
                for name in ("large_category", "mid_category", "small_category")
            }
            ids = {
                "category_no": self.number(1, 12),
                "parent_category_no": self.number(1, 13),
            }
            return (
                make_shop_key()
                | path
                | ids
                | {
                    "category_depth": self.number(1, 3),
                    "display_order": self.number(0, 5),
                }
            )

        def make_product() -> dict:
            return make_shop_key() | {
                "product_no": self.number(1, 7),
                "product_code": self.code("P", 7),
                "category_no": self.number(1, 13),
                "product_name": self.pick(*NAMES),
                "price": self.money(),
                "supply_price": self.money(),
                "created_date": self.day(),
            }

        def make_order() -> dict:
            email = self.code("e", 120)
            return make_shop_key() | {
                "order_id": self.code("o", 80),
                "product_no": self.number(1, 8),
                "benefit_price": self.money(),
                "member_id": self.code("m", 50),
                "member_email": email and self.pick(email, f" {email.upper()} "),
                "payment_method_name": self.pick("card", "cash", None),
                "order_place_name": self.pick("app", "", None),
                "order_date": self.day(),
                "initial_order_amount": self.money(),
                "payment_amount": self.money(),
                "quantity": self.number(0, 3),
                "option_size": self.pick("M", " m ", "free", "XL", "XXL", None),
                "option_color": self.pick("Black", "black ", "", None),
                **{
                    name: self.pick(*FLAGS)
                    for name in ("paid", "canceled", "first_order", "order_from_mobile")
                },
            }

        def make_coupon() -> dict:
            return make_shop_key() | {
                "coupon_no": self.code("", 4),
                "deleted": self.pick(*FLAGS),
                "issued_count": self.money(),
            }

        table_specs = {
            "ably_sales": (make_ably_sale, 400),
            "ably_products": (make_ably_product, 90),
            "cafe24_categories": (make_category, 150),
            "cafe24_products": (make_product, 120),
            "cafe24_orders": (make_order, 400),
            "cafe24_coupons": (make_coupon, 30),
        }
        return {
            name: self.with_repeats([make_row() for _ in range(count)])
            for name, (make_row, count) in table_specs.items()
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return generator.stored_tables() | {
        "sellers": [
            {"email": generator.pick("shared@MAIL.example", "")} for _ in range(8)
        ],
        "shop_accounts": [
            {"user_id": 7, "platform": "cafe24", "mall_id": None},
            {"user_id": 1, "platform": "elsewhere"},
            *payloads.make_accounts("ably", 1, 1, 2, 3, 5, 6, 9, 10),
            *payloads.make_accounts("cafe24", 1, 2, 2, 3, 4, 5, 9, 10),
        ],
        "seller_requests": generator.requests(),
        "ably_pages": generator.ably_pages(),
        "cafe24_responses": generator.cafe24_responses(),
        "order_ledger": generator.ledger(),
        "seller_loads": [
            {
                "user_id": generator.pick(*range(1, 12)),
                "platform": generator.pick("ably", "cafe24", "ABLY"),
                "run_at": generator.pick(
                    *(datetime(2024, 3, day, 23) for day in (1, 2, 9, 10, 11, 30, 31))
                ),
                "outcome": generator.pick("loaded", "failed", "failed", "Loaded", None),
            }
            for _ in range(120)
        ],
    }
