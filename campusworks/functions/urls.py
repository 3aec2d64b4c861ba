"""Lenient URL query string decoding, matching browser and web server behaviour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MALFORMED_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD_PATTERN = "(?i)%ED(?=%[AB][0-9A-F])"


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``. Malformed escapes are left unchanged and invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(text, _MALFORMED_ESCAPE_PATTERN, "%25")
    # An encoded surrogate is three invalid bytes, which the JVM would otherwise replace with a single U+FFFD.
    return F.url_decode(F.regexp_replace(escaped, _SURROGATE_LEAD_PATTERN, "%FF"))


def parse_query_string(query_string: Column) -> Column:
    """Parse a query string into an array of decoded ``(key, value)`` structs, preserving order and duplicates."""

    def parse_param(param: Column) -> Column:
        key = F.substring_index(param, "=", 1)
        value = F.substr(param, F.length(key) + 2)
        return F.struct(
            form_decode(key).alias("key"), form_decode(value).alias("value")
        )

    return F.transform(F.array_remove(F.split(query_string, "&"), ""), parse_param)
