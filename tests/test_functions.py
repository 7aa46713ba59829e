"""Tests for column expressions. All malformed strings are synthetic test data."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fizzlake.functions import calendar, money, parsing, text
from fizzlake.functions.delimited import split_fields, split_lines
from tests.rows import create_df, parse_utc
from tests.support import collect_sorted_rows

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, values, data_type="string") -> list:
    indexed_rows = ((f"{index:06}", value) for index, value in enumerate(values))
    df = create_df(spark, indexed_rows, f"n string, v {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("n", column_fn(F.col("v"))))
    ]


def assert_function_outputs(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_parse_integer_accepts_only_signed_32_bit_integers(spark):
    valid = {"7": 7, " +03 ": 3, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [None, "", " ", "+", "2147483648", "1.0", "1 2", "\t1", "1\n", "٣"]
    assert_function_outputs(
        spark, parsing.parse_integer, valid | dict.fromkeys(invalid)
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "-3": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        " 125E-2 ": 1.25,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e309",
        "12d",
        "$5",
        "1,227",
        "0x10",
        "1e",
        "5\n",
    ]
    assert_function_outputs(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_or_us_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        " 3/8/2025 ": date(2025, 3, 8),
        "01/02/0001": date(1, 1, 2),
    }
    invalid = [
        None,
        "2025",
        "2025-3-8",
        "2025-02-29",
        "13/1/2025",
        "3/8/25",
        "2025-03-08 10:00:00",
    ]
    assert_function_outputs(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_timestamp_uses_utc(spark):
    cases = {
        "2025-03-08 23:30:05": datetime(2025, 3, 8, 23, 30, 5),
        "3/8/2025": datetime(2025, 3, 8),
        "2025-03-08 24:00:00": None,
        "2025-03-08T10:00:00": None,
    }
    assert_function_outputs(spark, parsing.parse_timestamp, cases)


def test_converts_timestamps_to_utc_dates_and_strings(spark):
    timestamps = [
        parse_utc("2025-03-31T23:59:59.5"),
        parse_utc("1969-12-31T23:59:59.5"),
        None,
    ]
    expected_dates = [date(2025, 3, 31), date(1969, 12, 31), None]
    expected_strings = [
        "2025-03-31T23:59:59.500000",
        "1969-12-31T23:59:59.500000",
        None,
    ]
    assert apply(spark, calendar.utc_day, timestamps, "timestamp") == expected_dates
    assert apply(spark, calendar.utc_text, timestamps, "timestamp") == expected_strings


def test_week_of_month_starts_on_days_1_8_15_22_and_29(spark):
    dates = [date(2025, 1, day) for day in range(1, 32)]
    weeks = apply(spark, calendar.week_of_month, dates, "date")
    assert [weeks.index(week) + 1 for week in range(1, 6)] == [1, 8, 15, 22, 29]


def test_month_name_is_null_for_invalid_months(spark):
    cases = {1: "January", 12: "December", 0: None, 13: None, None: None}
    assert_function_outputs(spark, calendar.month_name, cases, "int")


def test_standard_name_normalizes_headers(spark):
    cases = {
        "$ Volume": "volume",
        " DATE ": "sale_date",
        "Pkg-Cat Desc.": "pkg_cat_desc",
        "Preço ($)": "preço",
        "update": "update",
        "#": "",
    }
    assert_function_outputs(spark, text.standard_name, cases)


@few_examples
@given(st.lists(st.text("aZé中7 _-$.\t", max_size=8) | st.just("Year"), max_size=40))
def test_standard_name_is_idempotent_and_matches_standard_column_name(spark, headers):
    names = apply(spark, text.standard_name, headers)
    assert names == [text.standard_column_name(header) for header in headers]
    assert names == [text.standard_column_name(name) for name in names]


def test_conform_label_preserves_accents_and_punctuation(spark):
    cases = {" île\u00a0\t d'or\r\n": "ÎLE D'OR", "a  b": "A B", " \t": "", None: None}
    assert_function_outputs(spark, text.conform_label, cases)


def test_text_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = list(product([None, "", "a", "null", '","', 'a","'], repeat=2))
    digests_df = create_df(spark, pairs, "x string, y string").select(
        text.text_digest("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_split_lines_handles_lf_and_crlf(spark):
    cases = {
        "\ufeff\r\na\r\n\nb\n \nc\rd\r\r\n": ["a", "b", " ", "c\rd\r"],
        "\ufeff": [],
        "": [],
    }
    assert_function_outputs(spark, split_lines, cases)


def test_split_fields_recognizes_opening_quote_only_at_field_start(spark):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '9" X,y"': ['9" X', 'y"'],
        '"",""""': ["", '"'],
        'a,"open': None,
        '"x""': None,
    }
    assert_function_outputs(spark, lambda line: split_fields(line, ","), cases)


@pytest.mark.parametrize("separator", ["\t", ","])
@few_examples
@given(
    st.lists(
        st.lists(st.tuples(st.text('a ",\t\\$', max_size=5), st.booleans()), min_size=1)
    )
)
def test_fields_round_trip_with_any_valid_quoting(spark, separator, records):
    def serialize_field(value: str, always_quote: bool) -> str:
        must_quote = always_quote or separator in value or value.startswith('"')
        return '"' + value.replace('"', '""') + '"' if must_quote else value

    lines = [
        separator.join(serialize_field(*field) for field in record)
        for record in records
    ]
    fields = apply(spark, lambda line: split_fields(line, separator), lines)
    assert fields == [[value for value, _ in record] for record in records]


def test_finite_or_null_preserves_only_finite_amounts(spark):
    finite_amounts = [0.0, -10.5, 5e-324, 1.7e308]
    amounts = [*finite_amounts, math.nan, math.inf, -math.inf, None]
    assert (
        apply(spark, money.finite_or_null, amounts, "double")
        == finite_amounts + [None] * 4
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_preserves_cent_precision_with_large_amounts(spark, partitions):
    rng = random.Random(1)
    small_amounts = [Decimal(rng.randrange(-500, 5_000)) / 100 for _ in range(5_000)]
    amounts_df = create_df(
        spark,
        ((float(amount),) for amount in [9e14, *small_amounts, -9e14]),
        "v double",
    )
    assert amounts_df.repartition(partitions).agg(money.total("v")).first()[0] == float(
        sum(small_amounts)
    )
