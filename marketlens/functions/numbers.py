"""Parse, aggregate and format amounts. Money is stored in won as 64-bit integers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    lit,
    nullif,
    substring_index,
    translate,
    when,
)

from marketlens.functions.text import null_unless_matches

INTEGER_PATTERN = r"[+-]?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_won(text: Column) -> Column:
    """Parse a won amount, e.g. '29,900원' or '29,900' as 29900."""
    return translate(text, ",원", "").try_cast("bigint")


def parse_count(text: Column) -> Column:
    """Parse an item count, e.g. '1,204개' as 1204."""
    return translate(text, ",개", "").try_cast("bigint")


def parse_stock(text: Column) -> Column:
    """Parse a stock quantity: '1,200' as 1200 and '품절' (sold out) as 0. Unlimited or unparseable stock is null."""
    return when(text == "품절", 0).otherwise(
        null_unless_matches(translate(text, ",", ""), "[0-9]+").try_cast("bigint")
    )


def parse_integer(text: Column) -> Column:
    """Parse a string of digits with an optional sign, returning null for anything else."""
    return null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def truncate_amount(text: Column) -> Column:
    """Truncate a plain decimal string toward zero, e.g. '-1.9' to -1, without floating-point precision loss."""
    return substring_index(
        null_unless_matches(text, PLAIN_DECIMAL_PATTERN), ".", 1
    ).try_cast("bigint")


def parse_percentage(text: Column) -> Column:
    """Parse a plain decimal string, rounding half up to two decimal places."""
    return null_unless_matches(text, PLAIN_DECIMAL_PATTERN).try_cast("decimal(5,2)")


def zero_to_null(number: Column) -> Column:
    """Replace 0, Cafe24's sentinel for a missing number, with null."""
    return nullif(number, lit(0))


def null_to_zero(number: Column | str) -> Column:
    """Replace null, such as the sum of no rows, with 0."""
    return coalesce(number, lit(0))


def sum_or_zero(number: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching `where`, returning 0 if there are no values."""
    return null_to_zero(
        F.sum(number if where is None else when(where, _to_column(number)))
    )


def to_wide_decimal(number: Column | str) -> Column:
    """Cast an integer to decimal(38,0) for products and squares that would overflow 64 bits."""
    return _to_column(number).cast("decimal(38,0)")


def meets_min_ratio(
    part: Column | str, total: Column | str, min_ratio: Fraction
) -> Column:
    """Return whether `part` is at least `min_ratio` of `total`, using integer arithmetic for an exact threshold."""
    return (
        _to_column(part) * min_ratio.denominator
        >= _to_column(total) * min_ratio.numerator
    )


def with_thousands(number: Column) -> Column:
    """Format a number with thousands separators, e.g. -1234500 as '-1,234,500'. Null is formatted as '0'."""
    return format_number(null_to_zero(number), 0)
