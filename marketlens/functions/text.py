"""Clean, normalize and format text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    reflect,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITESPACE_CHARS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def has_text(column: str) -> Column:
    """Return a filter predicate that keeps rows where the column is neither null nor empty."""
    return col(column) != ""


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def spaces_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values untrimmed."""
    return when(trim(text) != "", text)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def strip_label_prefix(text: Column) -> Column:
    """Strip a sort prefix such as '(A) ', if present, keeping the text from the first ') ' to the next or the end."""
    return coalesce(get(split(text, r"\) "), 1), text)


def fold(text: Column) -> Column:
    """Normalize text to Unicode NFC and lowercase so that equivalent strings compare equal.

    Spark has no normalization function, but it bundles ICU for collations, and calling ICU avoids a Python worker.
    """
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return lower(when(text.isNotNull(), normalized))


def without_tags(name: Column) -> Column:
    """Remove promotional tags such as '[오늘출발]' or '<신상>' from a product name."""
    return regexp_replace(name, r"\[[^\]]*\]|<[^>]*>", "")


def letters_and_digits(text: Column) -> Column:
    """Remove all characters except Unicode letters and decimal digits."""
    return regexp_replace(text, r"[^\p{L}\p{Nd}]+", "")


def character_ngrams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of `length` code points."""
    return array_distinct(regexp_extract_all(text, lit(rf"(?s)(?=(.{{{length}}})).")))


def dash_if_missing(text: Column) -> Column:
    """Replace null or empty text with '-', the dashboard's placeholder for missing values."""
    return coalesce(blank_to_null(text), lit("-"))
