"""Example-based and property-based tests for column expressions. The malformed JSON lines are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stargauge.functions.errors import mse, rmse
from stargauge.functions.labels import finite_rating, review_year
from stargauge.functions.strict_json import member_types, parse_number, parse_object
from stargauge.functions.text import tokenize
from stargauge.functions.vectors import array_literal, dot, l2_norm, squared_distance
from stargauge.runtime.arrays import create_small_dataframe
from tests import brute_force

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, value_type="string"):
    df = create_small_dataframe(spark, zip(values), f"value {value_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_tokenize_extracts_ascii_letter_sequences(spark):
    expected = {
        "Don't buy!! 5-stars": ["don", "t", "buy", "stars"],
        "café K9 unit": ["caf", "k", "unit"],
        "a<br />b &amp; a": ["a", "br", "b", "amp", "a"],
        "İt Kelvin": ["t", "elvin"],
        "123 !!!": [],
        "": [],
        None: [],
    }
    assert evaluate(spark, tokenize, expected) == list(expected.values())


@hypothesis_settings
@given(st.lists(st.text() | st.text("aZ09 \n'İK"), min_size=40, max_size=40))
def test_tokens_and_years_match_reference_on_arbitrary_text(spark, texts):
    assert evaluate(spark, tokenize, texts) == [
        brute_force.tokens(text) for text in texts
    ]
    assert evaluate(spark, review_year, texts) == [
        brute_force.parse_year(text) for text in texts
    ]


def test_review_year_parses_last_four_characters(spark):
    valid_cases = {"12 31, 2013": 2013, "02 30, 2014": 2014, "0001": 1, "19999": 9999}
    invalid_cases = [
        "2014-01-01",
        "junk",
        "14",
        "x-201",
        "+201",
        "0000",
        "2013 ",
        "2013\n",
        "２０１３",
        "",
        None,
    ]
    assert evaluate(spark, review_year, [*valid_cases, *invalid_cases]) == [
        *valid_cases.values()
    ] + [None] * len(invalid_cases)


def test_non_finite_ratings_become_null(spark):
    ratings = [4.5, -1.0, 1e300, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, finite_rating, ratings, "double") == [
        4.5,
        -1.0,
        1e300,
        None,
        None,
        None,
        None,
    ]


def test_parses_rating_from_number_or_numeric_string(spark):
    expected = {
        "5": 5.0,
        "-0.5e1": -5.0,
        '"4.0"': 4.0,
        '" 3 "': 3.0,
        "1e999": math.inf,
        "-1e999": -math.inf,
    }
    expected |= dict.fromkeys(
        ['""', '"five"', '"4d"', '"0x10"', '"NaN"', "true", "[5]", "null"]
    )
    lines = [f'{{"overall": {value}}}' for value in expected]
    assert evaluate(spark, rating, lines) == list(expected.values())


def rating(line):
    return parse_number(parse_object(line, ["overall"])["overall"], line)


def test_only_numeric_overflow_parses_as_infinity(spark):
    lines = [
        '{"overall": -1e999}',
        r'{"overall": "\"Infinity\""}',
        r'{"other": 1, "overall": "\"-Infinity\""}',
    ]
    assert evaluate(spark, rating, lines) == [float("-inf"), None, None]


def _parse_strict_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@hypothesis_settings
@given(st.randoms(use_true_random=True))
def test_parsing_matches_strict_parser_on_fuzzed_json(spark, rng):
    valid_lines = [
        '{"a": "x\\"y\\\\", "b": [1, {"a": null}], "a": "z"}',
        '{"b": -1.5e3, "": true, "A": {}, "a": "4"}',
        "{}",
    ]
    lines = []
    for _ in range(300):
        characters = list(rng.choice(valid_lines))
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(characters))
            characters[offset : offset + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\ \t'0ae-/"]
            )
        lines.append("".join(characters))
    type_names = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
    }

    records = evaluate(spark, lambda line: parse_object(line, ["a"]), lines)
    for line, record, members in zip(
        lines, records, evaluate(spark, member_types, lines)
    ):
        expected = _parse_strict_json_object(line)
        if expected is None:
            assert (record, members) == (None, None), line
        else:
            assert sorted(members) == sorted(
                (key, type_names.get(type(value), "object"))
                for key, value in expected.items()
            )
            if isinstance(expected.get("a"), str | None):
                assert record.a == expected.get("a"), line


def test_array_arithmetic_uses_double_precision(spark):
    epsilon = 2.0**-20
    other_vector = array_literal([1 + epsilon, -2.0])
    result_df = create_small_dataframe(
        spark, [([1 + epsilon, 2.0],)], "v array<float>"
    ).select(dot("v", other_vector), l2_norm("v"), squared_distance("v", other_vector))
    assert result_df.first() == (
        (1 + epsilon) ** 2 - 4,
        math.sqrt((1 + epsilon) ** 2 + 4),
        16.0,
    )


def test_computes_mse_and_rmse(spark):
    predictions_df = create_small_dataframe(
        spark, [(5.0, 4.0), (3.0, 3.0), (1.0, 3.0)], "label double, prediction double"
    )
    assert predictions_df.agg(mse(), rmse()).first() == pytest.approx(
        (1.666667, 1.290994)
    )
