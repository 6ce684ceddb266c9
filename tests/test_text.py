"""Test parsing of raw dates, amounts, integers and CSV lines. All data is synthetic."""

import csv
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import groupby, product

import pytest
from pyspark.sql.functions import lit, posexplode, to_date

from wardline.functions.csv_text import unquote_field, has_stray_quote, split_fields
from wardline.functions.dates import age_in_years
from wardline.functions.measures import rate
from wardline.functions.values import read_amount, read_date, read_integer

VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    " 2024-2-9\t": date(2024, 2, 9),
    "2024-02-09T23:59:59+12:00": date(2024, 2, 9),
    "2024-02-09 or so": date(2024, 2, 9),
    "2024-02": date(2024, 2, 1),
    "2024": date(2024, 1, 1),
    "0987-06-05": date(987, 6, 5),
    "1582-10-10": date(1582, 10, 10),
}
INVALID_DATES = [
    "",
    "2023-02-29",
    "31/01/2024",
    "24-01-31",
    "+2024-01-31",
    "12024-01-31",
    "2024-13",
]
INVALID_DATES += [
    "2024-001-1",
    "2024-01-31x",
    "2024-01 1",
    "0000-01-01",
    "2024-",
    "\x002024-01-31",
]

VALID_AMOUNTS = {
    " 12.345 ": Decimal("12.35"),
    "-12.345": Decimal("-12.35"),
    "+.5": Decimal("0.50"),
    "7.": Decimal("7.00"),
    "1.5e3": Decimal("1500.00"),
    "1e-999999999": Decimal("0.00"),
    "0e99": Decimal("0.00"),
    "9999999999999999.994": Decimal("9999999999999999.99"),
}
INVALID_AMOUNTS = [
    "",
    ".",
    "1,200.00",
    "9999999999999999.995",
    "1e16",
    "1e999999999",
    "NaN",
    "1d",
]
INVALID_AMOUNTS += ["\N{ARABIC-INDIC DIGIT THREE}", "1 000"]

VALID_INTEGERS = {" +7 ": 7, "-2147483648": -(2**31), "007": 7}
INVALID_INTEGERS = ["", "2147483648", "4.0", "1e2", "1,150"]


@pytest.mark.parametrize(
    "read, readable, unreadable",
    [
        (read_date, VALID_DATES, INVALID_DATES),
        (read_amount, VALID_AMOUNTS, INVALID_AMOUNTS),
        (read_integer, VALID_INTEGERS, INVALID_INTEGERS),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(
    spark, read, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    text_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(text_df.select("text", read("text")).collect()) == expected


def split_lines(spark, lines):
    """Parse each CSV line into a (has_stray_quote, field values) tuple."""
    fields_df = (
        spark.createDataFrame(enumerate(lines), "number int, line string")
        .select("*", posexplode(split_fields("line")).alias("place", "field"))
        .select("number", has_stray_quote("line"), "place", unquote_field("field"))
    )
    by_line = groupby(sorted(fields_df.collect()), key=lambda row: row[:2])
    return [
        (is_malformed, [row[3] for row in rows]) for (_, is_malformed), rows in by_line
    ]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    for line, (is_malformed, values) in zip(
        lines, split_lines(spark, lines), strict=True
    ):
        fields = next(csv.reader([line]))
        quoting_variants = [
            ['"' + field.replace('"', '""') + '"']
            + ([] if set(field) & set(',"') else [field])
            for field in fields
        ]
        assert is_malformed == (
            line not in map(",".join, product(*quoting_variants))
        ), line
        assert is_malformed or values == [field or None for field in fields], line


def test_long_quoted_field_is_not_split(spark):
    note = 'said "no", ' * 50_000
    line = 'a,"' + note.replace('"', '""') + '",b'
    assert split_lines(spark, [line]) == [(False, ["a", note, "b"])]


def test_rate_rounds_half_up(spark):
    fractions_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    rates_df = fractions_df.select("part", "whole", rate("part", "whole"))
    for numerator, denominator, value in rates_df.collect():
        assert (
            value
            == int(Fraction(1000 * numerator, denominator) + Fraction(1, 2)) / 1000
        )


def test_age_increments_on_march_first_for_leap_day_birthday(spark):
    expected_ages = {
        "2000-02-28": None,
        "2000-02-29": 0,
        "2023-02-28": 22,
        "2023-03-01": 23,
    }
    dates_df = spark.createDataFrame([(day,) for day in expected_ages], "day string")
    age = age_in_years(lit(date(2000, 2, 29)), to_date("day"))
    assert dict(dates_df.select("day", age).collect()) == expected_ages
