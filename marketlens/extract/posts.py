"""Field-level validation of the order lines and products that sellers post as JSON objects."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from marketlens.functions.documents import (
    tag_json_scalars,
    marked_kind,
    marked_text,
    parse_json_object,
)
from marketlens.functions.numbers import INTEGER_PATTERN, parse_integer
from marketlens.functions.text import null_unless_matches, strip_white_space
from marketlens.functions.times import (
    TIME_PATTERN,
    DASHED_DATE_PATTERN,
    parse_timestamp,
)
from marketlens.operators.columns import with_columns_no_pushdown
from marketlens.operators.joins import skew_join
from marketlens.operators.sizes import is_broadcastable
from marketlens.schemas import column_types

_NUMBER_PARTS_PATTERN = r"([0-9]+)\.?([0-9]*)[eE]?([-+]?[0-9]*)"


@dataclass(frozen=True)
class TextRule:
    """Validates a string or number of 1 to `limit` code points after trimming.

    If set, `parse` converts the trimmed text to the stored value, which may be null.
    """

    limit: int
    parse: Callable[[Column], Column] | None = None

    def error(self, text: Column, json_type: Column) -> Column:
        length = F.length(strip_white_space(text))
        return when(length == 0, "blank").when(length > self.limit, "max_length")

    def value(self, text: Column) -> Column:
        trimmed = strip_white_space(text)
        return self.parse(trimmed) if self.parse else trimmed


@dataclass(frozen=True)
class IntegerRule:
    """Validates a signed 32-bit integer, given as a JSON number or a string of digits."""

    def error(self, text: Column, json_type: Column) -> Column:
        number = when(
            json_type == "string", null_unless_matches(text, INTEGER_PATTERN)
        ).otherwise(text)
        # Detect a fractional part from the digits. Any in-range integer can then be cast to a double exactly.
        integer, decimals, exponent = (
            regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
        )
        last_nonzero_pos = F.length(
            regexp_extract(concat(integer, decimals), "^[0-9]*[1-9]", 0)
        )
        decimal_point_pos = F.length(integer) + coalesce(
            exponent.try_cast("double"), lit(0)
        )
        is_non_integer = number.isNull() | (
            last_nonzero_pos > greatest(decimal_point_pos, lit(0))
        )
        return when(is_non_integer, "invalid").when(
            ~number.try_cast("double").between(-(2**31), 2**31 - 1), "range"
        )

    def value(self, text: Column) -> Column:
        return text.try_cast("double").try_cast("bigint")


@dataclass(frozen=True)
class FormSchema:
    """Validation rules that a post for `entity` must pass to be loaded into `table`. All fields are required."""

    entity: str
    table: str
    fields: dict[str, TextRule | IntegerRule]


# Schemas for the two forms. Text limits match the maximum field lengths that the web application stores.
SALES_FORM = FormSchema(
    "sales",
    "ably_sales",
    {
        "payment_date": TextRule(
            50,
            lambda text: parse_timestamp(text, f"{DASHED_DATE_PATTERN} {TIME_PATTERN}"),
        ),
        "product_order_number": IntegerRule(),
        "order_number": TextRule(50),
        "product_name": TextRule(150),
        "option_text": TextRule(50),
        "total": IntegerRule(),
        "order_name": TextRule(20),
        "phone_number": TextRule(30),
        "order_status": TextRule(20),
    },
)

PRODUCTS_FORM = FormSchema(
    "products",
    "ably_products",
    {
        "product_number": TextRule(100),
        "product_name": TextRule(150),
        "price": TextRule(100, parse_integer),
        "discount_period": TextRule(100),
        "discount_price": TextRule(100),
        "registration_date": TextRule(
            100,
            lambda text: parse_timestamp(
                text, f"{DASHED_DATE_PATTERN}(?: {TIME_PATTERN})?"
            ),
        ),
        "status_display": TextRule(100),
        "stock": TextRule(100),
        "total_review": TextRule(100, parse_integer),
        "parcel": TextRule(100),
        "return_shipping_cost": TextRule(100, parse_integer),
        "extra_shipping_cost": TextRule(100, parse_integer),
    },
)


def _with_parsed_fields(posts_df: DataFrame, form: FormSchema) -> DataFrame:
    """Parse the body, adding an `is_object` flag and the structs `texts` (field text) and `kinds` (JSON types)."""
    body = col("body")
    schema = f"struct<{', '.join(f'{name} string' for name in form.fields)}>"
    tagged_fields = when(
        parse_json_object(body, schema).isNotNull(),
        parse_json_object(tag_json_scalars(body), schema),
    )
    field_texts, json_types = (
        struct(*(extractor(col(f"members.{name}")).alias(name) for name in form.fields))
        for extractor in (marked_text, marked_kind)
    )
    parsed_df = with_columns_no_pushdown(posts_df, members=tagged_fields)
    return with_columns_no_pushdown(
        parsed_df,
        texts=field_texts,
        kinds=json_types,
        is_object=col("members").isNotNull(),
    )


def _get_field_error(name: str, rule: TextRule | IntegerRule) -> Column:
    """Return 'field:code' for the field's first validation failure, or null if it is valid."""
    json_type = col(f"kinds.{name}")
    error_code = (
        when(json_type.isNull(), "required")
        .when(json_type == "null", "null")
        .when(json_type.isin("boolean", "array", "object"), "invalid")
        .otherwise(rule.error(col(f"texts.{name}"), json_type))
    )
    return concat(lit(f"{name}:"), error_code)


def deduplicate_posts(requests_df: DataFrame, form: FormSchema) -> DataFrame:
    """Return the posts for the form's entity, deduplicated by `request_id`. Accepts batch or streaming input."""
    posts_df = requests_df.filter(
        (col("request_type") == "post") & (col("entity") == form.entity)
    )
    return posts_df.select("request_id", "user_id", "body").dropDuplicates(
        ["request_id"]
    )


def validate_posts(
    posts_df: DataFrame, sellers_df: DataFrame, form: FormSchema
) -> DataFrame:
    """Validate deduplicated posts against the form schema and the known sellers.

    `posts_df` should be cheap to scan twice. If `sellers_df` is too large to broadcast, it is first filtered to the
    sellers who posted.

    Returns request_id, user_id, body, the sorted `errors`, `accepted`, and the typed fields of accepted posts.
    """
    if not is_broadcastable(sellers_df):
        sellers_df = sellers_df.join(
            posts_df.select("user_id").distinct(), "user_id", "left_semi"
        )
    known_sellers_df = sellers_df.select("user_id", lit(True).alias("known"))
    posts_df = _with_parsed_fields(
        skew_join(
            posts_df, known_sellers_df, ["user_id"], "left", spread_by=["request_id"]
        ),
        form,
    )

    error_exprs = [when(col("known").isNull(), "user_id:unknown")]
    error_exprs += [_get_field_error(name, rule) for name, rule in form.fields.items()]
    is_invalid_body = ~col("is_object")
    errors = when(is_invalid_body, lit(["body:invalid"])).otherwise(
        sort_array(array_compact(array(*error_exprs)))
    )

    is_accepted = size("errors") == 0
    target_types = column_types(form.table)
    typed_cols = [
        when(is_accepted, rule.value(col(f"texts.{name}")))
        .cast(target_types[name])
        .alias(name)
        for name, rule in form.fields.items()
    ]
    validated_df = with_columns_no_pushdown(posts_df, errors=errors)
    return validated_df.select(
        "request_id",
        "user_id",
        "body",
        "errors",
        is_accepted.alias("accepted"),
        *typed_cols,
    )
