from __future__ import annotations

from datetime import date

import pytest

from creelhouse.functions import dates, numbers, text, variants
from creelhouse.functions.bands import Bands
from creelhouse.functions.sql import literal
from creelhouse.operators.reshape import literal_table


@pytest.fixture
def check(spark):
    """Return a helper that checks a SQL expression over ``x`` against ``{input: expected}``."""

    def assert_expression(expression, cases, **extra_columns):
        df = literal_table(spark, ["x"], [[value] for value in cases])
        df = df.selectExpr(
            "x", *(f"{value} AS {name}" for name, value in extra_columns.items())
        )
        assert dict(df.selectExpr("x", expression).collect()) == cases

    return assert_expression


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "line\nbreak",
        "%_\\%",
        "é🐟",
        1e-300,
        -2,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_int_accepts_only_ascii_integers(check):
    invalid = dict.fromkeys(
        ["", "12.5", "1e2", "abc", "\t12", "12\n", "١٢", "2147483648", None]
    )
    check(text.parse_int("x"), {"1999": 1999, " +12 ": 12, "-007": -7, **invalid})


def test_strip_handles_all_whitespace_and_trim_only_spaces(check):
    check(text.strip_whitespace("x"), {"\u00a0\t20 26\u2003\n": "20 26"})
    check(text.trim_to_null("x"), {" \ta ": "\ta", "  ": None})


def test_date_keys_respect_calendar_bounds(check):
    keys = {
        date(1989, 12, 31): -1,
        date(1990, 1, 1): 19900101,
        date(2050, 12, 31): 20501231,
    }
    check(
        dates.date_key(dates.calendar_date("x")),
        {**keys, date(2051, 1, 1): -1, None: -1},
    )
    check(dates.date_from_key("x"), {20240229: date(2024, 2, 29), -1: None})


def test_seasons_follow_southern_hemisphere(check):
    months = {
        12: "Été",
        2: "Été",
        3: "Automne",
        8: "Hiver",
        9: "Printemps",
        11: "Printemps",
    }
    cases = {date(2025, month, 1): season for month, season in months.items()}
    check(dates.season("x"), {**cases, None: "Inconnu"})


def test_subtract_one_year_handles_leap_day():
    assert dates.subtract_one_year(date(2024, 2, 29)) == date(2023, 2, 28)
    assert dates.subtract_one_year(date(2026, 6, 30)) == date(2025, 6, 30)


def test_bands_include_closed_boundary_and_exclude_null(check):
    labels = ("low", "high")
    check(Bands(labels, (6,)).label("x"), {5: "low", 6: "high"})
    check(Bands(labels, (6,), closed_above=True).label("x"), {6: "low", 7: "high"})
    check(
        text.or_label(Bands(labels, (6,)).label("x"), "none"), {7: "high", None: "none"}
    )
    with pytest.raises(ValueError):
        Bands(labels, (1, 2))


def test_percent_change_preserves_sign_with_negative_base(check):
    check(numbers.percent_change("4", "x"), {1: 300.0, -4: 200.0, 0: None, None: None})


def test_parse_rejects_malformed_json_and_trailing_content(check):
    invalid = dict.fromkeys(
        ["", "{} x", "{}}", "[1][2]", "[1,]", "{'a': 1}", "NaN", "1,2", "1,2]"]
    )
    invalid |= dict.fromkeys(
        ['{"data":[{"a":1}]},"hasNextPage":true', '{"data":[1,2]},"value":{"data":[]}']
    )
    cases = {' {"a": 1} ': '{"a":1}', "null": "null", **invalid}
    check(
        f"to_json({variants.parsed_value('outcome')})",
        cases,
        outcome=variants.parse("x"),
    )


@pytest.mark.parametrize(
    ("data_type", "read", "refused"),
    [
        ("STRING", {'"7"': "7", '""': ""}, ["7", "true", "{}", "[]", "null"]),
        (
            "DOUBLE",
            {"1e3": 1000.0, '"-2.5"': -2.5},
            ['"1e3"', '"+1"', '"1,5"', '""', "true"],
        ),
        ("INT", {"3": 3, "3.0": 3, '"4"': 4}, ["3.5", '"3.5"', "3000000000", "[3]"]),
        ("BOOLEAN", {"false": False}, ['"true"', "1"]),
        (
            "DATE",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2023-02-29"', '"2024-2-9"', "20240229"],
        ),
    ],
)
def test_strict_cast_converts_valid_values_and_nulls_invalid_ones(
    check, data_type, read, refused
):
    check(
        variants.strict_cast("parse_json(x)", data_type), read | dict.fromkeys(refused)
    )


def test_mask_secret_redacts_only_api_key_values(check):
    # The API keys are dummy values.
    cases = {
        '{"apiKey" : "made\\"up", "a": "apiKey"}': '{"apiKey":"***", "a": "apiKey"}',
        '[{"apiKey":1234}]': '[{"apiKey":"***"}]',
        '{"a":["["],"apiKey":["]",{"apiKey":{}}],"b":{"apiKey":true}}': (
            '{"a":["["],"apiKey":"***","b":{"apiKey":"***"}}'
        ),
        '{"apiKey": {"made": "up"}}': '{"apiKey":"***"}',
    }
    check(variants.mask_secret("x"), cases)
