"""Tests for number parsing, arithmetic and display formatting."""

import math
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelbook.functions import numeric, text, units
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from tests.builders import make_df, settings

INF = math.inf


def evaluate(spark, function, schema, inputs):
    df = make_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_decimal_allows_only_sign_exponent_and_surrounding_spaces(either_mode):
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+2E+3": 2000.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "1e999",
        "12d",
        "1f",
        "0x1p3",
        "1,234.5",
        "4\n",
        None,
    ]
    actual = evaluate(
        either_mode, numeric.parse_decimal, "x string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parsers_match_decimal_grammar_on_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("-+.1e d", repeat=length)
    ]
    decimals = [float(text) if grammar.fullmatch(text) else None for text in inputs]
    integers = [
        int(x) if x and x.is_integer() and abs(x) < 2**63 else None for x in decimals
    ]
    assert evaluate(spark, numeric.parse_decimal, "x string", inputs) == decimals
    assert evaluate(spark, numeric.parse_whole, "x string", inputs) == integers


def test_integer_parsing_is_exact_across_int64_range(either_mode):
    cases = {
        " 2020 ": 2020,
        "2020.0": 2020,
        "2.02e3": 2020,
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "2020.5": None,
        "2020Q1": None,
        "2020d": None,
    }
    assert evaluate(either_mode, numeric.parse_whole, "x string", cases) == list(
        cases.values()
    )


def test_division_by_zero_is_signed_infinity_and_undefined_is_null(either_mode):
    cases = {
        (6.0, 3.0): 2.0,
        (1.0, 0.0): INF,
        (-1.0, 0.0): -INF,
        (0.0, 0.0): None,
        (INF, INF): None,
        (1.0, INF): 0.0,
        (None, 0.0): None,
        (1.0, None): None,
    }
    assert evaluate(either_mode, numeric.ratio, "a double, b double", cases) == list(
        cases.values()
    )


def test_percent_change_keeps_sign_of_negative_base(spark):
    inputs = [(-4.0, -2.0), (0.0, -1.0), (INF, 1.0)]
    actual = evaluate(spark, numeric.percent_change, "a double, b double", inputs)
    assert actual == [-50, -INF, None]


def test_two_decimal_rounding_matches_numpy_on_near_ties(spark):
    values = np.arange(-5_000, 20_000) / 1000
    actual = evaluate(spark, numeric.two_decimals, "x double", values.tolist())
    assert actual == values.round(2).tolist()


def test_has_content_is_false_for_blank_strings(spark):
    inputs = ["x", " 0 ", "", " ", "\t\n", "  ", None]
    assert (
        evaluate(spark, text.has_content, "x string", inputs)
        == [True] * 2 + [False] * 5
    )


def test_percent_text(spark):
    actual = evaluate(spark, text.percent_text, "x double", [12.3, 3.125, 1234.0, None])
    assert actual == ["12.30%", "3.12%", "1234.00%", None]


def test_unit_label_and_scale_depend_on_indicator(spark):
    codes = [POPULATION, GDP, GDP_PER_CAPITA, UNEMPLOYMENT, "OTHER"]
    labels = evaluate(spark, units.unit_label, "code string", codes)
    assert labels == ["Millionen", "Milliarden US$", "Tsd. US$", "%", "Wert"]
    scaled_values = evaluate(
        spark, units.scaled, "x double, code string", [(125e6, c) for c in codes]
    )
    assert scaled_values == [125.0, 0.12, 125e3, 125e6, 125e6]
