"""Tests for parsing dates, numbers and CSV fields. The malformed inputs are synthetic."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.functions.parsing import (
    csv_fields,
    csv_lines,
    date_key,
    parse_date,
    parse_number,
)
from tests.support import make_dataframe


def apply_to_texts(spark, parser, texts):
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parse_date_accepts_three_formats_with_optional_padding_or_time(spark):
    date_strings = ["20240229", "2024-02-29", "2024/02/29"]
    texts = [*date_strings, "  20240229 ", "2024-02-29T23:00Z", "20240229 \nx"]
    assert set(apply_to_texts(spark, parse_date, texts).values()) == {date(2024, 2, 29)}


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        *(
            None,
            "",
            " ",
            "2024",
            "2024-01",
            "2024-1-2",
            "2024011",
            "202401011",
            "2024011 ",
        ),
        *(
            "20230229",
            "20241301",
            "20240100",
            "00000101",
            "2024-0101",
            "2024-01/01",
            "+2024011",
        ),
        *(
            "\t20240101",
            "20240101\n",
            "20240101t1",
            "２０２４０１０１",
            "20240101.0",
            "today",
            "epoch",
        ),
    ]
    assert set(apply_to_texts(spark, parse_date, texts).values()) == {None}


def test_dates_round_trip_without_timezone_or_legacy_calendar_shifts(spark):
    texts = ["20111230", "15821010", "00010101", "99991231"]
    assert apply_to_texts(
        spark, lambda text: date_key(parse_date(text)), texts
    ) == dict(zip(texts, texts))


def test_parse_number_accepts_decimal_and_scientific_notation(spark):
    expected = {
        " 1.5 ": 1.5,
        "+2.": 2.0,
        ".5": 0.5,
        "1e3": 1e3,
        "-1.E-2": -0.01,
        "0": 0.0,
    }
    assert apply_to_texts(spark, parse_number, expected) == expected


def test_parse_number_returns_null_for_non_finite_or_malformed_input(spark):
    non_finite = ["NaN", "inf", "-Infinity", "1e999"]
    texts = [*non_finite, "", ".", "12.5d", "1f", "0x1p3", "1,204.5", "１", "1\n"]
    assert set(apply_to_texts(spark, parse_number, texts).values()) == {None}


def test_csv_lines_strips_bom_and_drops_empty_lines(spark):
    expected = {"\ufeffa\r\n\r\nb\n \n": ["a", "b", " "], "": [], "a\rb": ["a\rb"]}
    assert apply_to_texts(spark, csv_lines, expected) == expected


def test_csv_fields_treats_malformed_quotes_as_literals(spark):
    expected = {'a"b,c': ['a"b', "c"], '"a,b': ['"a', "b"], '"a"b,"': ['"a"b', '"']}
    assert apply_to_texts(spark, csv_fields, expected) == expected


def test_csv_fields_parses_very_long_quoted_field(spark):
    line = '"' + 'x"",' * 50_000 + '",end'
    assert apply_to_texts(spark, csv_fields, [line])[line] == ['x",' * 50_000, "end"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," é\\', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trips_stdlib_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert apply_to_texts(spark, csv_fields, expected) == expected
