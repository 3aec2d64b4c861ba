"""Extract top-level members from JSON objects stored as strings.

Parsing is strict: a string that is not exactly one valid JSON object has no members. Keys are
case-sensitive, and lookups return the last occurrence of a duplicate key.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Capture the text before the next number outside a string, then the number, unless it is used as an object key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)


def _quote_numbers(document: Column, marker: str) -> Column:
    """Rewrite numbers as marker-prefixed strings so that Spark does not convert them to doubles."""
    return F.regexp_replace(document, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')


def members(document: Column) -> Column:
    """Parse a JSON object into a ``(key, value)`` array, preserving order and duplicates; null if invalid.

    Strings are unescaped, JSON null becomes SQL null, and other values become compact JSON with numbers verbatim.
    """
    # Spark stops parsing after the first value. To detect trailing text, wrap the document in an
    # array with a random sentinel and check that the sentinel is parsed as the second element.
    marker = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit("["), _quote_numbers(document, marker), F.lit(f',{{"end":"{marker}"}}]')
    )
    parsed = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )

    def unquote_numbers(_: Column, value: Column) -> Column:
        return F.regexp_replace(value, f'^{marker}|"{marker}([^"]*)"', "$1")

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)["end"] == marker,
            F.map_entries(F.transform_values(F.get(pair, 0), unquote_numbers)),
        )

    return F.transform(F.array(parsed), extract_if_valid)[0]


def _get_last_member(document: Column, name: str) -> Column:
    return F.try_element_at(
        F.filter(members(document), lambda member: member["key"] == name), F.lit(-1)
    )


def get_member_text(document: Column, name: str) -> Column:
    """Return a member's value as a string, or null if it is missing or JSON null."""
    return _get_last_member(document, name)["value"]


def get_member_json(document: Column, name: str) -> Column:
    """Return a member's value as compact JSON. Strings keep their quotes and JSON null becomes the text ``null``."""
    member = _get_last_member(document, name)
    marker = uuid.uuid4().hex
    member_schema = StructType([StructField(name, VariantType())])
    parsed = F.from_json(
        _quote_numbers(document, marker), member_schema, _STRICT_JSON_OPTIONS
    )
    variant_json = F.to_json(parsed[name])
    # Use the variant only for strings: it distinguishes them from other types, but sorts nested object keys.
    value = F.when(variant_json.rlike(f'^"(?!{marker})'), variant_json).otherwise(
        F.coalesce(member["value"], F.lit("null"))
    )
    return F.when(member.isNotNull(), value)
