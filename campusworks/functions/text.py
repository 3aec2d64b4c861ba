"""String helpers for name formatting, input cleaning and token search.

A token is a lowercased sequence of letters and numbers. Matching is accent-sensitive.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusworks.functions.criteria import is_provided

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving their order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.lower(token),
    )


def contains_any_token(column: Column, search_terms: str | None) -> Column | None:
    """Match text containing any token in ``search_terms``. Return ``None`` if no terms are provided."""
    return (
        F.arrays_overlap(tokens(column), tokens(F.lit(search_terms)))
        if is_provided(search_terms)
        else None
    )


def _wildcard_to_like_pattern(pattern: str) -> str:
    return re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%").replace("?", "_")


def matches_wildcard(column: Column, pattern: str | None) -> Column | None:
    """Match the whole value, case-sensitively. ``*`` matches zero or more characters and ``?`` exactly one."""
    return (
        column.like(_wildcard_to_like_pattern(pattern))
        if is_provided(pattern)
        else None
    )


def any_token_matches_wildcard(column: Column, pattern: str | None) -> Column | None:
    """Check whether any token fully matches the wildcard pattern, ignoring case."""
    if not is_provided(pattern):
        return None
    return F.exists(
        tokens(column), lambda token: matches_wildcard(token, pattern.lower())
    )


def trim_to_null(column: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name``, separated by a space."""
    return F.concat("first_name", F.lit(" "), "last_name")
