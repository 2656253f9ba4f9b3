"""Parse Cafe24 API responses. A valid body is a JSON object with its records keyed by the entity name."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    to_json,
    try_element_at,
    when,
)

from marketlens.functions.documents import parse_json_object
from marketlens.functions.numbers import (
    parse_integer,
    parse_percentage,
    truncate_amount,
    zero_to_null,
)
from marketlens.functions.text import blank_to_null, strip_label_prefix
from marketlens.functions.times import iso_date
from marketlens.operators.joins import skew_join
from marketlens.operators.versions import latest
from marketlens.schemas import data_columns
from marketlens.settings import MALL_KEY
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing

# A record's position in the source; records that arrived later have higher values.
POSITION = ("response_id", "record_no")

# Read schema for each entity's records. 'product' is the product detail response, sent as an object, not an array.
RECORD_SCHEMAS = {
    "categories": """struct<
        category_no bigint, category_depth bigint, parent_category_no bigint, category_name string,
        display_type string, full_category_name struct<`1` string, `2` string, `3` string, `4` string>,
        full_category_no struct<`1` bigint, `2` bigint, `3` bigint, `4` bigint>, root_category_no bigint,
        use_main string, display_order bigint>""",
    "products": """struct<
        product_no bigint, product_code string, product_name string, price_excluding_tax string, price string,
        retail_price string, supply_price string, display string, selling string, product_condition string,
        created_date string, sold_out string>""",
    "product": "struct<product_no bigint, category array<struct<category_no bigint>>>",
    "orders": """struct<
        order_id string, member_id string, member_email string, billing_name string,
        payment_method_name array<string>, paid string, canceled string, order_date string, first_order string,
        order_from_mobile string, payment_amount string, order_place_name string,
        initial_order_amount struct<order_price_amount string>,
        actual_order_amount struct<order_price_amount string, coupon_discount_price string>,
        items array<struct<
            product_no bigint, product_code string, quantity bigint,
            options array<struct<option_name string, option_value struct<option_text string>>>>>>""",
    "coupons": """struct<
        coupon_no string, benefit_price string, coupon_type string, coupon_name string, created_date string,
        deleted string, benefit_text string, benefit_percentage string, issue_member_join string,
        issued_count string>""",
}

# (source field, parser) for each column that arrives as a string. A parse failure invalidates the whole record.
CONVERSIONS = {
    "products": {
        "price_excluding_tax": ("price_excluding_tax", truncate_amount),
        "price": ("price", truncate_amount),
        "retail_price": ("retail_price", truncate_amount),
        "supply_price": ("supply_price", truncate_amount),
        "created_date": ("created_date", iso_date),
    },
    "orders": {
        "benefit_price": ("actual_order_amount.coupon_discount_price", truncate_amount),
        "order_date": ("order_date", iso_date),
        "initial_order_amount": (
            "initial_order_amount.order_price_amount",
            truncate_amount,
        ),
        "actual_order_amount": (
            "actual_order_amount.order_price_amount",
            truncate_amount,
        ),
        "payment_amount": ("payment_amount", truncate_amount),
    },
    "coupons": {
        "benefit_price": ("benefit_price", truncate_amount),
        "created_date": ("created_date", iso_date),
        "benefit_percentage": ("benefit_percentage", parse_percentage),
        "issued_count": ("issued_count", parse_integer),
    },
}

# The option names that shops use for size and colour.
SIZE_OPTION = "사이즈"
COLOUR_OPTION = "색상"


def extract_payload_json(body: Column, entity: Column) -> Column:
    """Return the JSON under the entity's key, regardless of schema, or null for a corrupt body or error response."""
    return try_element_at(parse_json_object(body, "map<string,string>"), entity)


def parse_responses(responses: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Parse each response body with its entity's schema, handling all entities in a single pass.

    Adds `corrupt` (not a valid JSON object) and `records`, which is null unless the body is valid and has a payload.
    Each element of `records` has one field per entity, and only the field for the response's entity is populated.
    """
    parsed_bodies, record_arrays = {}, {}
    for entity in entities:
        payload_schema = (
            RECORD_SCHEMAS[entity]
            if entity == "product"
            else f"array<{RECORD_SCHEMAS[entity]}>"
        )
        parsed_body = parse_json_object(
            col("body"), f"struct<{entity} {payload_schema}>"
        )
        parsed_bodies[f"_{entity}"] = when(col("entity") == entity, parsed_body)
        payload = col(f"_{entity}.{entity}")
        record_arrays[entity] = (
            when(payload.isNotNull(), F.array(payload))
            if entity == "product"
            else payload
        )
    is_valid_json = reduce(or_, (col(name).isNotNull() for name in parsed_bodies))
    has_payload = reduce(or_, (array.isNotNull() for array in record_arrays.values()))
    records = arrays_zip(
        *(
            coalesce(array, F.array()).alias(entity)
            for entity, array in record_arrays.items()
        )
    )
    return (
        responses.filter(col("entity").isin(*entities))
        .withColumns(parsed_bodies)
        .select(
            *responses.columns,
            (~is_valid_json).alias("corrupt"),
            when(has_payload, records).alias("records"),
        )
    )


def check_responses(
    responses: DataFrame, entities: Sequence[str] = tuple(RECORD_SCHEMAS)
) -> DataFrame:
    """Explode responses into one row per record, adding a rejection `reason` that is null for valid records.

    Each record is stored in the column named after its entity, and `raw` holds the invalid body or record, if any.
    A response with no records yields one row with a null `record_no`.
    """
    response_cols = [*MALL_KEY, "entity", "response_id"]
    records_df = (
        parse_responses(responses, entities)
        .select(
            *response_cols, "records", col("records").isNull().alias("bad_body"), "body"
        )
        .withColumn("body", when(col("bad_body"), col("body")))
        .select(
            *response_cols,
            "bad_body",
            "body",
            posexplode_outer("records").alias("index", "record"),
        )
    )
    # Referencing `index` blocks pushdown of `reason` filters below the explode, which would parse the body again.
    reason = when(col("index").isNull() & col("bad_body"), "bad_body")
    for entity in entities:
        for field, convert in CONVERSIONS.get(entity, {}).values():
            text = col(f"record.{entity}.{field}")
            reason = reason.when(text.isNotNull() & convert(text).isNull(), "bad_value")
    raw = when(col("reason") == "bad_value", to_json("record")).otherwise(col("body"))
    return records_df.withColumn("reason", reason).select(
        *response_cols,
        (col("index") + 1).alias("record_no"),
        "reason",
        raw.alias("raw"),
        "record.*",
    )


def get_valid_records(checked: DataFrame, entity: str) -> DataFrame:
    """Return an entity's valid records without flattening them."""
    return checked.filter(
        (col("entity") == entity)
        & col("reason").isNull()
        & col("record_no").isNotNull()
    )


def convert_column(entity: str, column: str) -> Column:
    """Apply the column's parser from `CONVERSIONS` to its source field in the validated records."""
    field, convert = CONVERSIONS[entity][column]
    return convert(col(f"{entity}.{field}"))


def _flatten_records(
    checked: DataFrame, entity: str, derived_cols: dict[str, Column]
) -> DataFrame:
    """Flatten valid records into the target table's columns plus their source position.

    Columns that are neither derived nor converted are copied from the field with the same name.
    """

    def resolve_column(column: str) -> Column:
        if column in derived_cols:
            return derived_cols[column]
        return (
            convert_column(entity, column)
            if column in CONVERSIONS.get(entity, {})
            else col(f"{entity}.{column}")
        )

    columns = [
        resolve_column(name).alias(name)
        for name in data_columns(f"cafe24_{entity}")
        if name not in MALL_KEY
    ]
    return get_valid_records(checked, entity).select(*MALL_KEY, *columns, *POSITION)


def categories(checked: DataFrame) -> DataFrame:
    """Flatten each category path into four levels, stripping sort prefixes from the name and the lowest two levels."""
    level_names = col("categories.full_category_name")
    level_numbers = col("categories.full_category_no")
    derived_cols = {
        "category_name": strip_label_prefix(col("categories.category_name")),
        "large_category": level_names["1"],
        "mid_category": level_names["2"],
        "small_category": strip_label_prefix(level_names["3"]),
        "sub_category": strip_label_prefix(level_names["4"]),
        "large_category_no": level_numbers["1"],
        "mid_category_no": zero_to_null(level_numbers["2"]),
        "small_category_no": zero_to_null(level_numbers["3"]),
        "sub_category_no": zero_to_null(level_numbers["4"]),
    }
    return _flatten_records(checked, "categories", derived_cols)


def get_listed_products(checked: DataFrame) -> DataFrame:
    """Return the products from list responses, which do not include a category."""
    return _flatten_records(checked, "products", {"category_no": lit(None)}).drop(
        "category_no"
    )


def products(checked: DataFrame) -> DataFrame:
    """Join each product to its primary category, the first one listed in its latest detail response."""
    join_keys = [*MALL_KEY, "product_no"]
    details_df = get_valid_records(checked, "product").select(
        *MALL_KEY,
        "product.product_no",
        "response_id",
        get("product.category", 0)["category_no"].alias("category_no"),
    )
    primary_category_df = latest(details_df, join_keys, ["response_id"]).drop(
        "response_id"
    )
    return skew_join(
        get_listed_products(checked),
        primary_category_df,
        join_keys,
        "left",
        spread_by=POSITION,
    )


def extract_size_and_colour(options: Column) -> tuple[Column, Column]:
    """Return the size and colour from an item's options.

    Shops list colour first and size second, unless an option's name says otherwise. If both options map to the same
    attribute, the second takes precedence.
    """
    first = get(options, 0)
    second = get(options, 1)
    first_text, second_text = (
        option["option_value"]["option_text"] for option in (first, second)
    )
    first_is_size = first["option_name"].eqNullSafe(SIZE_OPTION)
    second_is_colour = second["option_name"].eqNullSafe(COLOUR_OPTION)
    size = when(second.isNotNull() & ~second_is_colour, second_text).when(
        first_is_size, first_text
    )
    colour = when(second_is_colour, second_text).when(~first_is_size, first_text)
    return size, colour


def orders(checked: DataFrame) -> DataFrame:
    """Return one row per order. Product columns describe the first item, while amounts cover the whole order."""
    first_item = get("orders.items", 0)
    size, colour = extract_size_and_colour(first_item["options"])
    derived_cols = {
        "product_no": first_item["product_no"],
        "product_code": first_item["product_code"],
        "quantity": first_item["quantity"],
        "option_size": size,
        "option_color": colour,
        "member_id": blank_to_null(col("orders.member_id")),
        "member_email": blank_to_null(col("orders.member_email")),
        "payment_method_name": get("orders.payment_method_name", 0),
    }
    return _flatten_records(checked, "orders", derived_cols)


def coupons(checked: DataFrame) -> DataFrame:
    """Return coupons, including deleted ones. A zero benefit price, sent for percentage coupons, becomes null."""
    return _flatten_records(
        checked,
        "coupons",
        {"benefit_price": zero_to_null(convert_column("coupons", "benefit_price"))},
    )


def _load_checked_responses(
    spark: SparkSession, source: str, *entities: str
) -> DataFrame:
    return check_responses(read_landing(spark, source, "cafe24_responses"), entities)


def cafe24_categories_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract all categories from today's responses, including duplicates."""
    return categories(_load_checked_responses(spark, source, "categories")).select(
        *data_columns("cafe24_categories")
    )


def cafe24_products_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract valid products and their primary categories from today's responses, including duplicates."""
    # Materialize the records to parse them only once: both sides of the join and its hot key detection read them.
    records_df = Scratch(spark).keep(
        _load_checked_responses(spark, source, "products", "product").drop("raw"),
        ["entity"],
    )
    return products(records_df).select(*data_columns("cafe24_products"))


def cafe24_orders_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract one flat row per valid order from today's responses, including duplicates."""
    return orders(_load_checked_responses(spark, source, "orders")).select(
        *data_columns("cafe24_orders")
    )


def cafe24_coupons_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract valid coupons from today's responses, including duplicates."""
    return coupons(_load_checked_responses(spark, source, "coupons")).select(
        *data_columns("cafe24_coupons")
    )
