"""Tests for typed value parsing, exact ratio rounding and CSV field parsing."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tillroll.functions.measures import rounded_ratio
from tillroll.functions.text import parse_csv_fields, literal
from tillroll.functions.typed import parse_as
from tillroll.sources.records import create_small_df

# The invalid values and malformed lines in this file are synthetic.
PARSING_CASES = {
    "whole": {
        "7": 7,
        " -007 ": -7,
        "+" + "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            [None, "", " ", "1" * 19, "2.0", "1e2", "1 1", "1\n", "\t1", "٣", "--1"]
        ),
    },
    "money": {
        "3": Decimal("3.00"),
        " 1.005 ": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0" * 60 + "1.004" + "9" * 60: Decimal("1.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            [
                None,
                "",
                "99999999.995",
                "9" * 60,
                ".5",
                "5.",
                "1e2",
                "19,90",
                "$1",
                "1.50\n",
            ]
        ),
    },
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            [
                None,
                "",
                "2025-02-29",
                "0000-01-01",
                "2025-1-5",
                "2025",
                "2025-01-05 10:00",
                "31.01.2025",
            ]
        ),
    },
}

CSV_LINES = {
    "a,, b ,": ["a", "", " b ", ""],
    '"a,b","","say ""hi""",back\\': ["a,b", "", 'say "hi"', "back\\"],
    '"' + 'x""' * 50_000 + '",y': ['x"' * 50_000, "y"],
    '"unclosed,b': None,
    'in"side,b': None,
    '"a" ,b': None,
    ' "a",b': None,
}


def evaluate(spark, expression, texts):
    return dict(
        create_small_df(spark, [(text,) for text in texts], "text string")
        .selectExpr("text", expression)
        .collect()
    )


@pytest.mark.parametrize("value_type", PARSING_CASES)
def test_parse_as_accepts_only_valid_formats(spark, value_type):
    assert (
        evaluate(spark, parse_as(value_type, "text"), PARSING_CASES[value_type])
        == PARSING_CASES[value_type]
    )


@pytest.mark.parametrize("value_type", PARSING_CASES)
def test_parse_as_returns_null_for_almost_valid_formats(spark, value_type):
    texts = [
        "/",
        ":",
        "\t",
        ".50",
        "1.e2",
        "١.٥٠",
        "1.50\t",
        "2025-01-05\n",
        "2025-01-05T",
        "2025-13-01",
    ]
    assert evaluate(spark, parse_as(value_type, "text"), texts) == dict.fromkeys(texts)


def test_parse_csv_fields_unquotes_values_and_returns_null_for_invalid_quoting(spark):
    assert evaluate(spark, parse_csv_fields("text"), CSV_LINES) == CSV_LINES


def test_literal_escapes_special_characters(spark):
    texts = ["it's", "back\\slash\\", "\\n", "two\nlines", "'; --"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_is_rounded_once_half_away_from_zero(spark, places):
    rng = random.Random(places)
    cents = [(201, 200), (-201, 200), (5700, -80000), (10000, 2000100), (0, 5)]
    cents += [(10**28 + 1, 300), (10**16 - 1, 2 * 10**18)]
    cents += [
        (rng.randint(-(10**6), 10**6), rng.choice([-1, 1]) * rng.randint(1, 4000))
        for _ in range(300)
    ]
    amounts = [(Decimal(f"{n}e-2"), Decimal(f"{d}e-2")) for n, d in cents]
    amounts_df = create_small_df(spark, amounts, "n decimal(38,2), d decimal(38,2)")

    for n, d, ratio in amounts_df.selectExpr(
        "n", "d", rounded_ratio("n", "d", places)
    ).collect():
        exact = Fraction(n) / Fraction(d) * 10**places
        assert Fraction(ratio) * 10**places == int(
            exact + Fraction(1 if exact > 0 else -1, 2)
        )


def test_ratio_is_null_for_zero_denominator(spark):
    assert spark.range(1).selectExpr(rounded_ratio("1", "id", 2)).first()[0] is None
