import math
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from starforge.functions import calendar, money
from starforge.functions.geo import EARTH_RADIUS_KM, distance_km
from starforge.functions.text import (
    split_csv_fields,
    split_csv_records,
    normalize_text,
    unquote,
)
from starforge.settings import Settings


def evaluate(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_rounding_matches_numpy_on_half_cents(spark):
    values = [i / 1000 for i in range(-3000, 3000, 5)] + [Random(1).uniform(0, 1e6)]
    assert (
        evaluate(spark, money.round_two_places(col("x")), "x double", values)
        == np.round(values, 2).tolist()
    )


def test_rounding_never_returns_negative_zero(spark):
    (zero,) = evaluate(spark, money.round_two_places(col("x")), "x double", [-0.001])
    assert math.copysign(1, zero) == 1


def test_amount_is_rounded_before_currency_conversion(spark):
    assert evaluate(
        spark, money.convert(col("x"), lit(100.0)), "x double", [0.014, None]
    ) == [1.0, None]


def test_total_is_exact_and_zero_for_all_null_input(spark):
    assert evaluate(spark, money.total("x"), "x double", [0.1] * 1000 + [1e13]) == [
        Decimal("10000000000100.00")
    ]
    assert evaluate(spark, money.total("x"), "x double", [None]) == [0]


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    start = datetime(2017, 10, 14, 12)
    offsets = [
        timedelta(microseconds=-1),
        timedelta(hours=23),
        timedelta(hours=24),
        timedelta(hours=-25),
    ]
    rows = [(start + offset, start) for offset in offsets] + [(None, start)]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, calendar.floor_days(col("a"), col("b")), schema, rows) == [
        -1,
        0,
        1,
        -2,
        None,
    ]
    assert evaluate(
        spark, calendar.elapsed_hours(col("a"), col("b")), schema, rows
    ) == [0, 23, 24, -25, None]


def test_parse_timestamp_accepts_only_valid_values_in_expected_format(spark):
    malformed = ["2017", "2017-1-1", "2017-02-29", "0000-01-01", "2017-01-01\n"]
    malformed += ["2017-01-01 23:59:60", "2017-01-01 10:00"]
    inputs = ["2016-02-29", "2017-10-15 00:30:00", *malformed]
    parsed = evaluate(spark, calendar.parse_timestamp(col("x")), "x string", inputs)
    assert parsed == [datetime(2016, 2, 29), datetime(2017, 10, 15, 0, 30)] + [
        None
    ] * len(malformed)


def test_calendar_labels(spark):
    dates = [date(2017, month, 1) for month in range(1, 13)] + [None]
    assert evaluate(spark, calendar.season("d", "wsua"), "d date", dates) == [
        *"wwsssuuuaaaw",
        None,
    ]
    assert evaluate(spark, calendar.month_name("d"), "d date", dates) == [
        *calendar.MONTH_NAMES,
        None,
    ]


def test_normalize_text_only_strips_accents_lowercases_and_trims_spaces(spark):
    inputs = [" São  BRÁS ", unicodedata.normalize("NFD", "Conceição"), "\tØ", "", None]
    assert evaluate(spark, normalize_text("x"), "x string", inputs) == [
        "sao  bras",
        "conceicao",
        "\tø",
        "",
        None,
    ]


def test_large_quoted_csv_field_is_parsed_intact(spark):
    field_value = 'say "hi",\r\n' * 50_000
    content = 'a,b\r\n\r\n"' + field_value.replace('"', '""') + '",\r\n'
    parse_expr = transform(
        split_csv_records(col("x")),
        lambda record: transform(split_csv_fields(record), unquote),
    )
    assert evaluate(spark, parse_expr, "x string", [content]) == [
        [["a", "b"], [field_value, ""]]
    ]


def test_great_circle_distance(spark):
    points = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 90.0, 0.0),
        (12.0, 10.0, -12.0, -170.0),
        (None, 0.0, 0.0, 0.0),
    ]
    quarter_circumference = math.pi * EARTH_RADIUS_KM / 2
    distances = evaluate(
        spark, distance_km(*"abcd"), "a double, b double, c double, d double", points
    )
    assert distances == [
        0,
        pytest.approx(quarter_circumference),
        pytest.approx(2 * quarter_circumference),
        None,
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"rate_start": date(2030, 1, 1)},
        {"month_names": ("one",)},
        {"cpi_fill": "guess"},
        {"key_type": "text"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
