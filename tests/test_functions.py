"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wxspark.functions import (
    duration_minutes, float_text, observation_time, pixel_value,
    round_even, sector_index, sector_label, speed_class,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pixel_value_accepts_one_quoted_number(spark):
    bodies = [
        "Results\nvalue_0 = '-3.25'\n",
        "value_0 = '1.5e-05'",
        'value_0 = "2.0"',
        "value_0='7'",
        "",
        None,
        "Search returned no results.\n",
        "value_0 = 'nan'",
        "value_0 = '1.0'\nvalue_0 = '2.0'",
        "value_0 = '1e999'",
        "value_0 = '3.0\"",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    value, parsed = pixel_value("body")
    got = [(r[0], r[1]) for r in df.select(value, parsed).collect()]
    assert got == [
        (-3.25, True), (1.5e-05, True), (2.0, True), (7.0, True),
        (0.0, False), (0.0, False), (0.0, False), (0.0, False), (0.0, False), (0.0, False), (0.0, False),
    ]


def test_sector_index_bounds(spark):
    got = one_col(spark, [0.0, 134.9, 135.0, 314.9, 315.0, 360.0, -100.0, -300.0], "double", sector_index)
    assert got == [0, 0, 1, 1, 0, 0, 0, 1]


def test_sector_label_missing_names(spark):
    df = spark.createDataFrame([(0, "N", None), (1, "N", None), (1, None, "S")], "i int, a string, b string")
    got = [r[0] for r in df.select(sector_label(F.col("i"), F.col("a"), F.col("b"))).collect()]
    assert got == ["N", "~", "S"]


def test_speed_classes(spark):
    got = one_col(spark, [-1.0, 1.0, 1.01, 7.0, 11.0, 17.0, 17.01, float("nan"), None], "double", speed_class)
    assert got == ["C", "C", "L", "L", "M", "S", "X", None, None]


def test_round_half_even(spark):
    assert one_col(spark, [0.5, 1.5, 2.5, -2.5, -0.5], "double", round_even) == [0.0, 2.0, 2.0, -2.0, -0.0]


@pytest.mark.parametrize("x", [0.0, -0.0, 1.0, -3.0, 101325.0, 0.1, 1e-05, 1.5e-05, 0.0001, 12345678.0,
                               1e16, 1.2345e20, 123.456, -2.5e-07, 9007199254740993.0, 5e-324,
                               2e-3, 1e23, 0.30000000000000004, 1.7976931348623157e308])
def test_float_text_is_shortest_decimal(spark, x):
    got = one_col(spark, [x], "double", float_text)[0]
    expected = "0.0" if x == 0 else repr(x)
    assert got == expected


def test_duration_minutes(spark):
    got = one_col(spark, ["PT3H", "PT12H", "P1D", "P1DT6H", "PT30M", "PT1H30M", "P", "PT", "3H", None, "P1W"],
                  "string", duration_minutes)
    assert got == [180, 720, 1440, 1800, 30, 90, 0, 0, None, None, None]


def test_observation_time_month_first(spark):
    rows = [("1/5/2026", "7:00"), ("01/05/2026", "07:00"), ("2/30/2026", "1:00"), ("13/01/2026", "1:00"),
            ("2026-01-05", "1:00"), ("1/5/2026", "24:00"), ("1/5/2026", None), (None, "1:00"), (" 1/5/2026", "1:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(observation_time("d", "t")).collect()]
    assert got == [datetime(2026, 1, 5, 7), datetime(2026, 1, 5, 7)] + [None] * 7


def test_forecast_wide_is_the_long_table_by_date(spark, small_tables):
    from wxspark.plans import forecast

    long = {
        (r.run_id, r.station, r.date, r.metric): r
        for r in forecast.forecast_table_raw(spark, small_tables).collect()
    }
    wide = forecast.forecast_wide(spark, small_tables, "raw").collect()
    metrics = {k[3] for k in long}
    assert len(wide) * len(metrics) == len(long)
    for row in wide:
        for metric in metrics:
            cell = long[(row.run_id, row.station, row.date, metric)]
            expected = cell.value_text if cell.value_text is not None else (
                None if cell.value_num is None else repr(cell.value_num + 0.0)
            )
            assert row[metric] == expected
