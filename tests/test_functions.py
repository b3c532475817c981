"""Tests for column expressions against Python's built-in parsing, formatting and date handling."""

import sys
from datetime import date

from pyspark.sql import functions as F

from reelstats.functions.attributes import (
    age_band,
    split_genres,
    extract_release_decade,
    extract_zip_prefix,
)
from reelstats.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, utc_date
from reelstats.functions.formatting import (
    format_labelled_line,
    format_mean_cell,
    format_two_decimals,
)
from reelstats.functions.parsing import parse_field
from tests.datasets import NEW_YEAR_2020
from tests.support import make_df, collect_rows


def assert_expression_results(spark, sql_type, expression, expected):
    """Assert that an expression over column ``x`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, [(value,) for value in expected], f"x {sql_type}")
    assert dict(collect_rows(input_df.select("x", expression))) == expected


def test_integers_parse_strictly(spark):
    valid = {
        "007": 7,
        " -3\t": -3,
        "+0": 0,
        "9223372036854775807": 2**63 - 1,
        "0" * 40 + "1": 1,
    }
    invalid = [
        "",
        "7.0",
        "1e3",
        "1 2",
        "--1",
        "9223372036854775808",
        "٣",
        "3\f",
        "3\xa0",
        "1L",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        parse_field(F.col("x"), "bigint"),
        valid | dict.fromkeys(invalid),
    )


def test_int_field_must_fit_32_bits(spark):
    expected = {"2147483647": 2**31 - 1, "2147483648": None}
    assert_expression_results(spark, "string", parse_field(F.col("x"), "int"), expected)


def test_ratings_parse_strictly(spark):
    valid = {
        "4": 4.0,
        "4.": 4.0,
        ".5": 0.5,
        "+3.50": 3.5,
        "\t4.5e0 ": 4.5,
        "45E-1": 4.5,
    }
    invalid = [
        "",
        ".",
        "nan",
        "Infinity",
        "4f",
        "4d",
        "0x1p2",
        "1e999",
        "1e",
        "1_0",
        "9" * 9000 + "x",
    ]
    assert_expression_results(
        spark,
        "string",
        parse_field(F.col("x"), "double"),
        valid | dict.fromkeys(invalid),
    )


def test_mean_formatting_matches_python(spark):
    means = {
        half_stars / 2 / n
        for n in (8, 37, 40, 200, 400)
        for half_stars in range(-n, 10 * n)
    }
    assert_expression_results(
        spark,
        "double",
        format_two_decimals("x"),
        {mean: f"{mean:.2f}" for mean in means},
    )


def test_large_means_are_formatted_with_full_precision(spark):
    means = [sign * 1.37**power for power in range(80, 180) for sign in (1, -1)]
    means += [2.0**46 - 2**-7, 2.0**46, 1e15 + 0.125, 2.0**63, 1e23, sys.float_info.max]
    assert_expression_results(
        spark,
        "double",
        format_two_decimals("x"),
        {mean: f"{mean:.2f}" for mean in means},
    )


def test_report_line_formatting(spark):
    stats_df = make_df(
        spark, [("A", 4.125, 4), (None, None, 0)], "title string, mean double, n bigint"
    )
    line = format_labelled_line({"Title": "title", "F": format_mean_cell("mean", "n")})
    assert collect_rows(stats_df.select(line)) == [
        ("Title: A, F: 4.12(4)",),
        ("Title: , F: N/A",),
    ]


def test_dates_are_utc_and_null_when_out_of_range(spark):
    expected = {
        NEW_YEAR_2020 - 1: date(2019, 12, 31),
        NEW_YEAR_2020: date(2020, 1, 1),
        -1: date(1969, 12, 31),
        MIN_EPOCH_SECONDS: date.min,
        MAX_EPOCH_SECONDS: date.max,
    }
    out_of_range = dict.fromkeys(
        [MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, 2**63 - 1, None]
    )
    assert_expression_results(spark, "bigint", utc_date("x"), expected | out_of_range)


def test_age_bands_include_their_lower_bound(spark):
    bands = {
        "Under 18": (-1, 17),
        "18-24": (18, 24),
        "25-34": (25, 34),
        "35-44": (35, 44),
        "45-54": (45, 54),
        "55+": (55, 1987),
        None: (None,),
    }
    expected = {age: band for band, ages in bands.items() for age in ages}
    assert_expression_results(spark, "int", age_band("x"), expected)


def test_age_bands_are_configurable(spark):
    assert_expression_results(
        spark,
        "int",
        age_band("x", [21], ["minor", "adult"]),
        {20: "minor", 21: "adult"},
    )


def test_split_genres_preserves_all_elements(spark):
    expected = {
        "A|a| A|A": ["A", "a", " A", "A"],
        "A|": ["A", ""],
        "": [""],
        None: [""],
    }
    assert_expression_results(spark, "string", split_genres("x"), expected)


def test_extracts_prefix_from_valid_zip_codes_only(spark):
    invalid = dict.fromkeys(
        ["1234", "123456", "12345-678", "\t12345", "12345\n", "１２３４５", None]
    )
    assert_expression_results(
        spark,
        "string",
        extract_zip_prefix("x"),
        {" 00501 ": "005", "12345-6789": "123"} | invalid,
    )


def test_release_decade_requires_trailing_year(spark):
    unknown = dict.fromkeys(
        ["(1987) Again", "A (19944)", "A (1994)\n", None], "Unknown"
    )
    assert_expression_results(
        spark,
        "string",
        extract_release_decade("x"),
        {"A (2001) (1994) ": "1990s"} | unknown,
    )
