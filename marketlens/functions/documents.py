"""Strict JSON parsing."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Random keys prevent injection: a document cannot close the envelope early and forge the rest of it.
_ENVELOPE_KEYS = [uuid4().hex, uuid4().hex]

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Starting at the end of the previous match, capture everything up to the next scalar member, then its value.
_NEXT_SCALAR_PATTERN = rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^":]++|:(?=\s*+[\[{{]))*+:)\s*+(?:"({_STRING_CONTENT_PATTERN})"|([^\s,\]}}]++))'
_JSON_TYPE_BY_FIRST_CHAR = "map('|', 'string', 'n', 'null', 't', 'boolean', 'f', 'boolean', '[', 'array', '{', 'object')"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse JSON into the struct or map type `schema`; return null unless the text is exactly one matching object.

    On its own, `from_json` returns partial results for malformed documents and ignores anything after the first
    value. To detect both cases, the text is wrapped as the only element of an array in an envelope, which has exactly
    its two expected keys only if the document ends where it should. The envelope is validated inside a lambda so that
    it is parsed only once.
    """
    opening_key, closing_key = _ENVELOPE_KEYS
    wrapped = concat(
        lit(f'{{"envelope":{{"{opening_key}":['), text, lit(f'],"{closing_key}":[]}}}}')
    )
    parsed = from_json(
        wrapped,
        f"envelope map<string, array<{schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return get(transform(array(parsed), _extract_single_document), 0)


def _extract_single_document(parsed: Column) -> Column:
    documents = get(map_values(parsed["envelope"]), 0)
    is_valid_envelope = parsed["corrupt"].isNull() & (
        map_keys(parsed["envelope"]) == lit(_ENVELOPE_KEYS)
    )
    return when(is_valid_envelope & (size(documents) == 1), get(documents, 0))


def tag_json_scalars(text: Column) -> Column:
    """Tag the scalar members of valid JSON so that their type and exact text survive being parsed as strings.

    Without tags, Spark would round-trip numbers through a double, treat null as missing and read true as "true".
    A string `"abc"` becomes `"|abc"`, and any other scalar, such as `1.50`, becomes `"1.50|"`.
    """
    return regexp_replace(text, _NEXT_SCALAR_PATTERN, '$1"$3|$2"')


def marked_kind(member: Column) -> Column:
    """Return the JSON type of a member processed by `tag_json_scalars`, or null if the member is missing."""
    json_type = try_element_at(expr(_JSON_TYPE_BY_FIRST_CHAR), substring(member, 1, 1))
    return when(member.isNotNull(), coalesce(json_type, lit("number")))


def marked_text(member: Column) -> Column:
    """Return the original text of a string or number tagged by `tag_json_scalars`."""
    return when(member.startswith("|"), substr(member, lit(2))).otherwise(
        substring_index(member, "|", 1)
    )
