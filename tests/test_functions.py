"""Column functions on small hand-made rows, including odd spellings.

All values below are made up for the tests to exercise the parsers and rounding.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.functions import (
    blank_to_null,
    hms_text,
    list_entry_count,
    listed_numbers,
    parse_id_list,
    parse_km,
    parse_local_timestamp,
    parse_minutes,
    round_ratio,
    week_number,
    whole_minutes,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_spellings(spark):
    values = [None, "", "null", " NULL ", "\tnull\n", "4", " 4, 5 "]
    assert one_col(spark, values, blank_to_null) == [None, None, None, None, None, "4", " 4, 5 "]


def test_id_lists(spark):
    values = ["1, 2", "1,5", "11, 12", "1, 1", " 3 ,x, 4 ", None, "", "99999999999"]
    assert one_col(spark, values, parse_id_list) == [
        [1, 2], [1, 5], [11, 12], [1, 1], [3, 4], None, [], []]
    assert one_col(spark, values, list_entry_count) == [2, 2, 2, 2, 3, 0, 1, 1]


def test_distances(spark):
    values = ["13.4km", "13.4", "13.4 km", "13.4km ", "20KM", "0", "null", "", None, "abc", "1.2.3"]
    expected = [Decimal("13.40")] * 4 + [Decimal("20.00"), Decimal("0.00")] + [None] * 5
    assert one_col(spark, values, parse_km) == expected


def test_durations(spark):
    values = ["25", "25 minutes", "25 mins", "25mins", "25 minute", "25minutes", "100", "null", "x5"]
    assert one_col(spark, values, parse_minutes) == [25] * 6 + [100, None, None]


def test_pickup_times(spark):
    values = ["2024-01-01 08:53:25", " 2024-01-01 08:53:25 ", "2024-02-30 10:00:00", "null", "2024-01-01"]
    assert one_col(spark, values, parse_local_timestamp) == [
        dt.datetime(2024, 1, 1, 8, 53, 25), dt.datetime(2024, 1, 1, 8, 53, 25), None, None, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame(
        [(1, 8), (3, 8), (5, 8), (201, 200), (-1, 2), (-3, 2), (7, 0), (None, 3)], "n long, d long"
    )
    rows = df.select(
        round_ratio(F.col("n"), F.col("d"), 2, half_even=True).alias("even"),
        round_ratio(F.col("n"), F.col("d")).alias("away"),
    ).collect()
    assert [r.even for r in rows] == [0.12, 0.38, 0.62, 1.0, -0.5, -1.5, None, None]
    assert [r.away for r in rows] == [0, 0, 1, 1, -1, -2, None, None]


def test_elapsed_times(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 11, 15, 59)),
            (dt.datetime(2024, 1, 1, 10, 0, 30), dt.datetime(2024, 1, 1, 9, 59, 0)),
            (dt.datetime(2024, 1, 1, 10, 0, 0), None),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        whole_minutes(F.col("a"), F.col("b")).alias("m"), hms_text(F.col("a"), F.col("b")).alias("t")
    ).collect()
    assert [r.m for r in rows] == [75, -1, None]
    assert [r.t for r in rows] == ["01:15:59.000000", "-00:01:30.000000", None]


def test_week_numbers(spark):
    days = [dt.date(2023, 1, 2), dt.date(2023, 1, 8), dt.date(2023, 1, 9), dt.date(2022, 12, 31)]
    assert one_col(spark, days, lambda c: week_number(c, "2023-01-02"), "date") == [1, 1, 2, 0]


def test_minutes_with_other_units_and_fractions(spark):
    values = ["25 mins.", "25.5 mins", "25 min (est)", "mins 25", "25 30", "1.2.3"]
    assert one_col(spark, values, parse_minutes) == [25, 25, 25, None, None, None]


def test_numbers_too_large_for_an_id_are_kept_as_unknown(spark):
    assert one_col(spark, ["99999999999, 3, x"], listed_numbers) == [[None, 3]]
