"""Test column functions against known examples and pure-Python reference implementations."""

import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, to_json

from seriesmart.functions import changes, dates, numbers, variants
from tests.support import collect_column, dec


def evaluate(spark, func, *columns: list | pa.Array) -> list:
    """Apply ``func`` to the given columns of values and return the results in input order."""
    columns_by_name = {f"c{index}": values for index, values in enumerate(columns)}
    df = spark.createDataFrame(
        pa.table({"n": list(range(len(columns[0]))), **columns_by_name})
    )
    return collect_column(
        df.withColumn("out", func(*map(col, columns_by_name))), "out", "n"
    )


def make_decimal_array(values) -> pa.Array:
    return pa.array(map(dec, values), pa.decimal128(18, 6))


# Synthetic cases: (input text, expected with decimal comma, expected with decimal dot).
NUMBER_PARSING_CASES = [
    ("5,1234", "5.1234", None),
    ("1.234,56", "1234.56", None),
    ("7.1250", "71250", "7.125"),
    (" -0,38\t\n", "-0.38", None),
    ("\N{IDEOGRAPHIC SPACE}+1,5e2\N{NO-BREAK SPACE}", "150", None),
    (". 5", "5", None),
    (",5", "0.5", None),
    ("1.", "1", "1"),
    ("-0,0000005", "-0.000001", None),
    ("4.9e-7", "0.000005", "0"),
    ("", "0", None),
    ("...", "0", None),
    ("999999999999,9999994", "999999999999.999999", None),
    ("999999999999,9999995", None, None),
    ("0e99", "0", "0"),
    ("1e-99999999999", "0", "0"),
    ("1e99999999999", None, None),
    ("0" * 5000 + "1", "1", "1"),
    ("1" + "0" * 50 + "e-50", "1", "1"),
    *(
        (invalid, None, None)
        for invalid in (None, ",", "1,2,3", "NaN", "Infinity", "2f", "0x1F", "1 2")
    ),
    ("\N{FULLWIDTH DIGIT ONE}", None, None),
    ("\N{ZERO WIDTH SPACE}1", None, None),
]


def test_parses_decimal_comma_and_decimal_dot_numbers(spark):
    texts, expected_comma, expected_dot = map(list, zip(*NUMBER_PARSING_CASES))
    assert evaluate(spark, numbers.read_comma_number, texts) == list(
        map(dec, expected_comma)
    )
    assert evaluate(spark, numbers.read_dot_number, texts) == list(
        map(dec, expected_dot)
    )


def test_blank_text_optionally_parses_as_null(spark):
    actual = evaluate(
        spark, lambda text: numbers.read_comma_number(text, True), [" ", ".", "0"]
    )
    assert actual == [None, None, 0]


def read_in_python(literal: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", literal):
        return None
    if Decimal(literal).copy_abs() >= Decimal("999999999999.9999995"):
        return None
    return Decimal(literal).quantize(changes.MILLIONTH, ROUND_HALF_UP)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0015599.,-e ", max_size=14), min_size=40, max_size=40))
def test_number_parsing_matches_python_reference(spark, texts):
    literals = [
        text.replace(".", "").strip().replace(",", ".", 1) or "0" for text in texts
    ]
    assert evaluate(spark, numbers.read_comma_number, texts) == list(
        map(read_in_python, literals)
    )


def test_day_first_parsing_returns_null_for_invalid_dates(spark):
    valid = {
        "1/2/2024": date(2024, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "29/02/2023",
        "0/1/2024",
        "1/13/2024",
        "1/2/24",
        "2024-02-01",
        "1/2/2024\n",
        "1/1/0000",
    ]
    parsed = evaluate(spark, dates.read_day_first_date, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_counts_weekdays_across_unix_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(days=n) for n in range(30)]
    counts = evaluate(spark, dates.weekdays_before, days)
    assert [count - counts[0] for count in counts] == [
        np.busday_count(days[0], d) for d in days
    ]


def test_lookback_window_ends_on_local_date():
    run_time = datetime(2024, 3, 1, 1, tzinfo=UTC)
    assert dates.DateRange.lookback(run_time, 30) == (
        date(2024, 1, 30),
        date(2024, 2, 29),
    )
    with pytest.raises(ValueError, match="no time zone"):
        dates.local_today(datetime(2024, 3, 1))


def test_stringifies_json_values(spark):
    expected = {
        '"a\\/b "': "a/b ",
        '"2000.0"': "2000.0",
        "6.20": "6.2",
        "2e3": "2000",
        "1.5e21": "1500000000000000000000",
        "-1e-7": "-0.0000001",
        "-0e0": "0",
        "null": "null",
        "[1, true]": "[1,true]",
    }
    actual = evaluate(
        spark, lambda text: variants.stringify(parse_json(text)), list(expected)
    )
    assert actual == list(expected.values())


def test_json_parsing_requires_single_complete_value(spark):
    valid = [" [1] ", '{"a": 1, "a": 2}', "null"]
    invalid = ["", "[1] x", "[1]]", "[1],2", "['a']", "[NaN]", "[1,]"]
    invalid += ['[1],"end of document"', '[1],"end of document"]']
    df = spark.createDataFrame(list(enumerate(valid + invalid)), "n int, text string")
    parsed_df = variants.with_parsed_json(df, "text").withColumn(
        "json", to_json("document")
    )
    assert collect_column(parsed_df, "json", "n") == [
        "[1]",
        '{"a":2}',
        "null",
        *[None] * len(invalid),
    ]


def test_spike_threshold_is_exact(spark):
    previous = make_decimal_array([4, 4, 4, -4, 0, None])
    current = make_decimal_array([4.1, 3.9, 4.0999, -4.1, 1, 1])
    spike_flags = evaluate(spark, changes.is_spike, current, previous)
    assert spike_flags == [True, True, False, True, None, None]


def test_percent_change_avoids_double_rounding(spark):
    # The first change is just below 0.0000005 percent; the second is exactly on that rounding boundary.
    previous = [
        "200000000000.000001",
        "200000000000",
        "-200000000000.000001",
        "0.000001",
        "3",
    ]
    current = [
        "200000001000.000001",
        "200000001000",
        "-199999999000.000001",
        "999999999999",
        "1",
    ]
    expected = []
    for current_value, previous_value in zip(
        map(Fraction, current), map(Fraction, previous)
    ):
        exact = (current_value - previous_value) / previous_value * 10**8
        expected.append(int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1))
    rounded = evaluate(
        spark,
        changes.rounded_percent_change,
        make_decimal_array(current),
        make_decimal_array(previous),
    )
    assert [value * 10**6 for value in rounded] == expected
    assert expected[:3] == [0, 1, 0]
