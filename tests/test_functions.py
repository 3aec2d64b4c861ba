"""Edge-case tests for the column expressions. All secrets are dummy test values."""

import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusworks.functions import (
    criteria,
    dates,
    geometry,
    json_members,
    numbers,
    secrets,
    text,
)
from campusworks.sources.schemas import MONEY
from tests.support.brute_maps import geodesic_distance, wkt_points
from tests.support.compare import rows
from tests.support.data import make_df, make_point

POINT = "struct<lon:double,lat:double>"


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on single-column values or multi-column tuples."""

    def evaluate_expression(expression, types, values):
        is_multi_column = isinstance(types, tuple)
        schema = ", ".join(
            f"c{index} {dtype}"
            for index, dtype in enumerate(types if is_multi_column else [types])
        )
        df = make_df(
            spark, schema, [value if is_multi_column else (value,) for value in values]
        )
        return [
            result for (result,) in rows(df.select(expression(*map(F.col, df.columns))))
        ]

    return evaluate_expression


@pytest.fixture
def expect(evaluate):
    """Return a function that checks an expression against a mapping of inputs to expected results."""

    def assert_results(expression, types, cases):
        assert dict(zip(cases, evaluate(expression, types, cases))) == cases

    return assert_results


def test_age_in_years_truncates_toward_zero(expect):
    ages = {
        date(2004, 2, 29): 20,
        date(2004, 2, 28): 21,
        date(2025, 6, 1): 0,
        date(2026, 2, 28): -1,
        None: None,
    }
    expect(lambda birthday: dates.age_in_years(birthday, "2025-02-28"), "date", ages)


def test_timestamps_are_formatted_in_utc_without_fractional_seconds(expect):
    cases = {
        datetime(2024, 3, 10, 2, 30, 0, 999_999, timezone.utc): "2024-03-10 02:30:00",
        datetime(
            1969, 12, 31, 23, 59, 59, 500_000, timezone.utc
        ): "1969-12-31 23:59:59",
    }
    expect(dates.instant_text, "timestamp", cases)
    expect(
        dates.utc_day, "timestamp", {timestamp: timestamp.date() for timestamp in cases}
    )


def test_mean_rounds_half_away_from_zero_without_double_rounding(expect):
    below_midpoint = (7_004_999_999, 10_000_000)
    cases = {
        below_midpoint: Decimal("7.00"),
        (1401, 2): Decimal("7.01"),
        (-1401, 2): Decimal("-7.01"),
        (0, 0): None,
    }
    expect(numbers.rounded_mean, ("long", "long"), cases)


def test_doubles_are_rounded_by_decimal_representation(expect):
    cases = {
        1.005: 101,
        -2.675: -268,
        19.99: 1999,
        9999999999.99: 999999999999,
        1e10: None,
        math.inf: None,
    }
    expect(lambda amount: numbers.round_to_hundredths(amount, 12), "double", cases)


def test_only_plain_numbers_are_parsed(expect):
    cases = {
        "+007.505": Decimal("7.51"),
        "0" * 50 + "1": 1,
        "99999999.995": None,
        "1e3": None,
        "1.": None,
        "1\n": None,
    }
    expect(lambda column: numbers.parse_decimal(column, MONEY), "string", cases)
    expect(
        numbers.parse_integer,
        "string",
        {"-2147483648": -(2**31), "2147483648": None, "1.0": None},
    )


@pytest.mark.parametrize(
    "fragment, matches",
    [
        ("É", ["José"]),
        ("e", ["Jose"]),
        ("\\b", ["a\\b"]),
        ("a_b", ["a\\b", "a\nb"]),
        ("", ["José", "Jose", "a\\b", "a\nb", None]),
    ],
)
def test_contains_is_case_insensitive_and_accent_sensitive(evaluate, fragment, matches):
    names = ["José", "Jose", "a\\b", "a\nb", None]
    results = evaluate(
        lambda name: criteria.all_of(criteria.contains(name, fragment)), "string", names
    )
    assert [name for name, is_match in zip(names, results) if is_match] == matches


def test_numeric_filter_accepts_zero_and_rejects_non_numeric_input(expect):
    expect(lambda value: criteria.equals_number(value, 0), "long", {0: True, 1: False})
    with pytest.raises(ValueError, match="not a number"):
        criteria.equals_number(F.col("balance"), "ten")


def test_wildcards_treat_percent_and_underscore_as_literals(expect):
    expect(
        lambda path: text.matches_wildcard(path, "/a_?%*"),
        "string",
        {"/a_1%/x": True, "/ab1%": False, "/A_1%": False},
    )


@pytest.mark.parametrize(
    "document, as_text, as_json",
    [
        ('{"a": "x", "a": "y"}', "y", '"y"'),
        ('{"a": "x", "a": null}', None, "null"),
        ('{"a": "x", "a": {"z": 1, "b": 2}}', '{"z":1,"b":2}', '{"z":1,"b":2}'),
        ('{"a": 1}] {', None, None),
        (
            '{"a": 12345678901234567890.123}',
            "12345678901234567890.123",
            "12345678901234567890.123",
        ),
        ('{"a": 1e999}', "1e999", "1e999"),
        (
            '{"a": [-0.10, "2\\"3", {"4": 5}]}',
            '[-0.10,"2\\"3",{"4":5}]',
            '[-0.10,"2\\"3",{"4":5}]',
        ),
        ('{"a": "7"}', "7", '"7"'),
        ('{"a": 01}', None, None),
        ('{"a": 1, 2: 3}', None, None),
    ],
)
def test_duplicate_json_key_resolves_to_last_value(expect, document, as_text, as_json):
    expect(
        lambda column: json_members.get_member_text(column, "a"),
        "string",
        {document: as_text},
    )
    expect(
        lambda column: json_members.get_member_json(column, "a"),
        "string",
        {document: as_json},
    )


def test_decryption_requires_intact_ciphertext_and_correct_secret(evaluate, expect):
    [ciphertext] = evaluate(
        secrets.encrypt_note, ("string", "string"), [("año 😀", "clave")]
    )
    corrupted = ciphertext[:-1] + bytes([ciphertext[-1] ^ 1])
    failure_cases = dict.fromkeys(
        [(ciphertext, "Clave"), (corrupted, "clave"), (ciphertext[:20], "clave")]
    )
    expect(
        secrets.decrypt_note,
        ("binary", "string"),
        {(ciphertext, "clave"): "año 😀", **failure_cases},
    )


def test_parse_wkt_validates_coordinate_ranges(evaluate):
    plain_numbers = (
        "0 9 10 89.9 90 90.0 90.01 91 99 100 179.99 180 180.000 180.001 181 190 1800"
    )
    coordinates = [
        *plain_numbers.split(),
        "0180",
        ".5",
        "5.",
        ".",
        "1e1",
        "+1",
        "-90",
        "--1",
    ]
    wkt_strings = [f"POINT({lon} {lat})" for lon in coordinates for lat in coordinates]
    parsed = evaluate(geometry.parse_wkt, "string", wkt_strings)
    assert [
        points and [list(point.values()) for point in points] for points in parsed
    ] == list(map(wkt_points, wkt_strings))


def test_long_linestring_is_parsed_without_truncation(evaluate):
    line = (
        "LINESTRING("
        + ",\n".join(f"{step / 1000:.3f}\t1" for step in range(100_000))
        + ")"
    )
    assert evaluate(lambda wkt: F.size(geometry.parse_wkt(wkt)), "string", [line]) == [
        100_000
    ]
    assert evaluate(geometry.line_ends, "string", [line]) == [
        [make_point(0.0, 1.0), make_point(99.999, 1.0)]
    ]


def _distance(a, b):
    return geometry.surface_distance(geometry.to_ecef(a), geometry.to_ecef(b))


def test_distance_approximates_geodesic_and_is_symmetric(evaluate):
    rng = random.Random(1)
    pairs = [
        tuple(make_point(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in "ab")
        for _ in range(500)
    ]
    distances = evaluate(_distance, (POINT, POINT), pairs)
    assert distances == pytest.approx(
        [geodesic_distance(a, b) for a, b in pairs], rel=2e-3
    )
    assert distances == evaluate(
        _distance, (POINT, POINT), [pair[::-1] for pair in pairs]
    )


def test_distance_between_coincident_and_antipodal_points(evaluate):
    coincident_pairs = [
        (make_point(3.3, 44.4), make_point(3.3, 44.4)),
        (make_point(180, 5), make_point(-180, 5)),
        (make_point(10, 90), make_point(-70, 90)),
    ]
    assert evaluate(_distance, (POINT, POINT), coincident_pairs) == [0, 0, 0]
    antipodal_pairs = [
        (make_point(0, lat), make_point(180, -lat)) for lat in (0, 30, 60, 90)
    ]
    assert evaluate(_distance, (POINT, POINT), antipodal_pairs) == pytest.approx(
        [20_003_931] * 4, rel=2e-3
    )


def test_decrypts_externally_encrypted_note(expect):
    ciphertext = bytes.fromhex(
        "000102030405060708090a0b04a4b0d2686eac294a4adeb087132badcdc60515"
    )
    expect(secrets.decrypt_note, ("binary", "string"), {(ciphertext, "clave"): "año"})
