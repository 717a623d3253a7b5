"""Tests for column functions, using explicit cases and Python's datetime and decimal as references."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from farehouse.functions import calendar, clock, numbers, text


def apply(spark, function, data_type: str, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(
            values,
            (result for (result,) in df.select(function(F.col("value"))).collect()),
        )
    )


@pytest.mark.parametrize(
    ("function", "data_type", "expected"),
    [
        (
            clock.second_of_day,
            "string",
            {"08:15:30": 29_730, "8:5": 29_100, " 0:0:9 ": 9, "23:59:59": 86_399}
            | dict.fromkeys(
                [
                    "24:00",
                    "1:60",
                    "1:1:60",
                    "001:1",
                    "8",
                    "8:",
                    "1:2:3:4",
                    "1:2\n",
                    "\t1:2",
                    "-1:2",
                ]
            )
            | dict.fromkeys(["", None]),
        ),
        (
            clock.meter_seconds,
            "string",
            {
                "08:09:30": 29_370,
                "25:10:00": 90_600,
                " 8:15:30": 29_730,
                "1a: 2:3b": 3_723,
                "1:2:3:4": 3_723,
            }
            | {"-1:00:00": -3_600, "99:99:99": 362_439, "1.5:0:+1": 3_601}
            | dict.fromkeys(
                ["8:15", "--:--:--", "2021-01-", "1::3", "a1:2:3", "", None]
            ),
        ),
        (
            clock.time_band,
            "int",
            {
                0: "Notte",
                5: "Notte",
                6: "Mattina",
                11: "Mattina",
                12: "Pomeriggio",
                17: "Pomeriggio",
            }
            | {18: "Sera", 23: "Sera", 24: "Sconosciuta", None: "Sconosciuta"},
        ),
        (
            clock.as_timestamp,
            "bigint",
            {
                -1: datetime(1969, 12, 31, 23, 59, 59),
                1_541_291_400: datetime(2018, 11, 4, 0, 30),
                None: None,
            }
            | {253_402_300_799: datetime(9999, 12, 31, 23, 59, 59)},
        ),
        (
            numbers.parse_code,
            "string",
            {"1": 1, " 1 ": 1, "1.0": 1, "-2": -2, "+007": 7, "999999999": 999_999_999}
            | dict.fromkeys(
                ["1.", "1.00", "1.5", "1000000000", "CARD", "1\n", "١", "", None]
            ),
        ),
        (
            numbers.parse_decimal,
            "string",
            {
                "12,25": 12.25,
                "-1420,0": -1420.0,
                "3.5": 3.5,
                " 7 ": 7.0,
                ",5": 0.5,
                "1e2": 100.0,
            }
            | dict.fromkeys(
                ["1,2,3", "NaN", "Infinity", "1e999", "5d", "0x1p3", "", None]
            ),
        ),
        (
            numbers.truncated,
            "double",
            {
                1.9: 1,
                -1.9: -1,
                2.0**63: None,
                math.inf: None,
                math.nan: None,
                None: None,
            },
        ),
        (text.flag_text, "boolean", {True: "Y", False: "N", None: None}),
        (
            text.csv_field,
            "string",
            {" a ": " a ", "a,b": '"a,b"', '"': '""""', "a\rb": '"a\rb"', None: ""},
        ),
        (
            text.spelling_key,
            "string",
            {" ÎLE ": "île", "Île": "île", "": "", None: None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_function_returns_expected_values(spark, function, data_type, expected):
    assert apply(spark, function, data_type, expected) == expected


def test_calendar_columns_match_python_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(28 * 366)]
    actual = apply(
        spark,
        lambda day: struct(*calendar.calendar_columns(day).values()),
        "date",
        days,
    )
    week = 0
    for day in days:
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        quarter, month_of_quarter = (part + 1 for part in divmod(day.month - 1, 3))
        date_parts = (
            day.year,
            quarter,
            day.month,
            month_of_quarter,
            week,
            day.isoweekday() % 7,
        )
        labels = (f"{day:%A}", f"{day:%B}", f"{day:%b %Y}", f"Q{quarter} {day.year}")
        assert tuple(actual[day]) == (*date_parts, *labels, day.day)


@pytest.mark.parametrize("places", [2, 3, 10])
def test_format_decimal_rounds_shortest_repr_half_even(spark, places):
    rng = random.Random(places)
    values = [
        0.0,
        -0.0004,
        0.0005,
        0.005,
        2.0005,
        2.675,
        1e-7,
        5e-324,
        9_999_999.9999,
        1e7,
        1e15 + 0.5,
        1e22,
        1e300,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9), rng.randint(0, 5))
        for _ in range(3_000)
    ]
    values += [seconds / 60 for seconds in range(-200, 200)]

    def format_expected(value: float) -> str:
        rounded = Decimal(repr(value)).quantize(
            Decimal(10) ** -places, ROUND_HALF_EVEN, Context(prec=400)
        )
        return f"{rounded:f}".rstrip("0").rstrip(".") if rounded else "0"

    expected = {value: format_expected(value) for value in values}
    expected_padded = {
        value: digits if "." in digits else digits + ".0"
        for value, digits in expected.items()
    }
    assert (
        apply(spark, lambda col: numbers.format_decimal(col, places), "double", values)
        == expected
    )
    assert (
        apply(
            spark,
            lambda col: numbers.format_decimal(col, places, keep_one=True),
            "double",
            values,
        )
        == expected_padded
    )
