"""Explicit schemas for the tables that jobs read and write. Schemas are never inferred from the data."""

import re

SCHEMAS = {
    # Sellers, their accounts and their requests.
    "sellers": "user_id bigint, username string, email string, is_active boolean, joined_at timestamp_ntz",
    "shop_accounts": """
        account_id bigint, user_id bigint, platform string, login_id string, mall_id string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "seller_requests": """
        request_id bigint, user_id bigint, request_type string, platform string, entity string, login_id string,
        mall_id string, username string, email string, body string, requested_at timestamp_ntz""",
    # Landing tables: raw data from the current day's fetch, as saved by the collectors.
    "ably_pages": "page_id bigint, user_id bigint, entity string, page_no int, fetched_at timestamp_ntz, html string",
    "cafe24_responses": """
        response_id bigint, user_id bigint, mall_id string, entity string, page_no int, fetched_at timestamp_ntz,
        body string""",
    # Stored tables: the output of the load jobs. row_id increases in insertion order.
    "ably_sales": """
        row_id bigint, user_id bigint, payment_date timestamp_ntz, product_order_number string, order_number string,
        product_name string, option_text string, total bigint, order_name string, phone_number string,
        order_status string""",
    "ably_products": """
        row_id bigint, user_id bigint, product_number string, product_name string, price bigint,
        discount_period string, discount_price string, registration_date timestamp_ntz, status_display string,
        stock string, total_review bigint, parcel string, return_shipping_cost bigint, extra_shipping_cost bigint""",
    "cafe24_categories": """
        row_id bigint, user_id bigint, mall_id string, category_no bigint, category_depth bigint,
        parent_category_no bigint, category_name string, display_type string, large_category string,
        mid_category string, small_category string, sub_category string, large_category_no bigint,
        mid_category_no bigint, small_category_no bigint, sub_category_no bigint, root_category_no bigint,
        use_main string, display_order bigint""",
    "cafe24_products": """
        row_id bigint, user_id bigint, mall_id string, product_no bigint, product_code string, category_no bigint,
        product_name string, price_excluding_tax bigint, price bigint, retail_price bigint, supply_price bigint,
        display string, selling string, product_condition string, created_date date, sold_out string""",
    "cafe24_orders": """
        row_id bigint, user_id bigint, mall_id string, order_id string, product_no bigint, product_code string,
        benefit_price bigint, member_id string, member_email string, billing_name string, payment_method_name string,
        paid string, canceled string, order_date date, first_order string, order_from_mobile string,
        initial_order_amount bigint, actual_order_amount bigint, payment_amount bigint, order_place_name string,
        quantity bigint, option_size string, option_color string""",
    "cafe24_coupons": """
        row_id bigint, user_id bigint, mall_id string, coupon_no string, benefit_price bigint, coupon_type string,
        coupon_name string, created_date date, deleted string, benefit_text string, benefit_percentage decimal(5,2),
        issue_member_join string, issued_count bigint""",
    # Load audit log: one row per daily load attempt for a seller and platform.
    "seller_loads": "load_id bigint, user_id bigint, platform string, run_at timestamp_ntz, outcome string",
    # Order lines across all platforms, built from the stored tables or delivered by an external feed.
    "unified_orders": """
        user_id bigint, platform string, order_no string, status string, order_ts timestamp_ntz,
        customer_name string, product_name string, quantity bigint, sale_price bigint, profit bigint,
        cancel_return string""",
    "order_ledger": """
        user_id bigint, platform string, order_no string, status string, order_ts timestamp_ntz,
        customer_name string, product_name string, quantity bigint, sale_price bigint, profit bigint,
        cancel_return string, loaded_at timestamp_ntz""",
}

ABLY_TABLES = ("ably_sales", "ably_products")
CAFE24_TABLES = (
    "cafe24_categories",
    "cafe24_products",
    "cafe24_orders",
    "cafe24_coupons",
)
STORED_TABLES = ABLY_TABLES + CAFE24_TABLES


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type, in schema order."""
    return dict(column.split() for column in re.split(r",\s+", SCHEMAS[table].strip()))


def data_columns(table: str) -> list[str]:
    """Return the table's column names except `row_id`, which is assigned by the storage layer."""
    return [name for name in column_types(table) if name != "row_id"]
