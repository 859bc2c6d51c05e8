import datetime as dt

import pytest

from visitmart.functions.dates import month_key, month_range, parse_date, seconds_between


def test_parse_date_accepts_only_calendar_dates():
    assert parse_date("2024-02-29") == dt.date(2024, 2, 29)
    assert parse_date(dt.date(2024, 1, 1)) == dt.date(2024, 1, 1)
    for bad in ("2024-02-30", "2024-2-1", "20240201", "", None, 20240201, dt.datetime(2024, 1, 1)):
        with pytest.raises(ValueError):
            parse_date(bad)


def test_month_range_crosses_years():
    assert month_range(dt.date(2023, 11, 15), dt.date(2024, 2, 1)) == [202311, 202312, 202401, 202402]
    assert month_range(dt.date(2024, 3, 1), dt.date(2024, 2, 1)) == []


def test_month_key_and_seconds_between(spark):
    a, b = dt.datetime(2024, 3, 9, 1, 30, 0, 250000), dt.datetime(2024, 3, 11, 1, 30)
    df = spark.createDataFrame([(a, b)], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    row = df.select(month_key(df.a.cast("date")).alias("m"), seconds_between("a", "b").alias("s")).first()
    assert row.m == 202403
    assert row.s == (b - a).total_seconds()
