"""Closing months and exporting a stored mart as text."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset
from visitmart.plans import deliveries, month_close, store, text_export
from visitmart.schemas import MART_SCHEMA
from visitmart.sources.tables import Inputs, load_feed


def rows_of(df):
    return multiset(df.collect())


@pytest.mark.parametrize("month,time", [(202402, dt.datetime(2024, 3, 4)), (202312, dt.datetime(2024, 1, 4))])
def test_months_close_after_their_end(month, time):
    assert month_close.closing_time(month) == time


def test_closed_figures_do_not_depend_on_when_the_job_runs(spark, scratch):
    feed = load_feed(spark, data_dir("sf0.001"))
    frozen = {}
    for until in ("2023-06-03", "2023-06-04 12:00:00", "2024-02-10", "9999-01-01"):
        part = feed.visits.where(F.col("DeliveredAt") <= F.lit(until).cast("timestamp_ntz"))
        deliveries.load_deliveries(spark, Inputs(part, feed.hosts, feed.goals, feed.rules), f"{scratch}/mart")
        closed = month_close.close_months(spark, f"{scratch}/mart", f"{scratch}/closed")
        assert not set(closed) & {key[0] for key in frozen}
        now = rows_of(month_close._closed(spark, f"{scratch}/closed"))
        assert frozen.items() <= now.items() and len(now) > len(frozen) - (not closed)
        frozen = now
    assert month_close.close_months(spark, f"{scratch}/mart", f"{scratch}/closed") == []
    month_close.close_months(spark, f"{scratch}/mart", f"{scratch}/once")
    often, once = (rows_of(month_close.closed_months_report(spark, f"{scratch}/mart", f"{scratch}/{n}")) for n in ("closed", "once"))
    assert often == once and any(row[2] > row[4] for row in once if row[4] is not None)


def test_a_mart_without_deliveries_closes_no_month(spark, scratch):
    store.create_mart_table(spark, spark.createDataFrame([(Decimal(ROW[0]), *ROW[1:])], MART_SCHEMA), f"{scratch}/mart")
    assert month_close.close_months(spark, f"{scratch}/mart", f"{scratch}/closed") == []
    report = month_close.closed_months_report(spark, f"{scratch}/mart", f"{scratch}/closed").collect()
    assert [tuple(r) for r in report] == [(202402, ROW[3], 1, 1, None, None)]


# Made up for the test: text with every character that an export has to escape.
ROW = (2**64 - 1, dt.date(2024, 2, 1), 2**32 - 1, 'a\\tb\tc\n"d" ', "", "\\", "x\r\n", "\\n")
UNESCAPED = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}


def test_exported_lines_give_the_mart_back(spark, scratch):
    rows = [(Decimal(ROW[0]), *ROW[1:]), (Decimal(0), dt.date(2024, 3, 1), 0, "ж", "", "", "", "")]
    store.create_mart_table(spark, spark.createDataFrame(rows * 2, MART_SCHEMA), f"{scratch}/mart")
    text_export.export_mart(spark, f"{scratch}/mart", f"{scratch}/text")
    found = []
    for r in text_export.read_export(spark, f"{scratch}/text").collect():
        fields = [re.sub(r"\\.", lambda m: UNESCAPED[m[0]], f) for f in r.line.split("\t")]
        day = dt.date.fromisoformat(fields[1])
        assert r.month == day.year * 100 + day.month
        found.append((Decimal(fields[0]), day, int(fields[2]), *fields[3:]))
    assert sorted(found) == sorted(rows * 2)
    with pytest.raises(FileExistsError):
        text_export.export_mart(spark, f"{scratch}/mart", f"{scratch}/text")


@pytest.mark.parametrize("visit,goal", [(2**64, 0), (-1, 0), (1, 2**32), (1, -1)])
def test_ids_out_of_range_leave_no_export(spark, scratch, visit, goal):
    rows = [(Decimal(1), *ROW[1:]), (Decimal(visit), ROW[1], goal, *ROW[3:])]
    store.create_mart_table(spark, spark.createDataFrame(rows, MART_SCHEMA), f"{scratch}/mart")
    with pytest.raises(Exception, match="out of range"):
        text_export.export_mart(spark, f"{scratch}/mart", f"{scratch}/text")
    assert os.listdir(scratch) == ["mart"]


def test_an_empty_mart_has_an_empty_export(spark, scratch):
    store.create_mart_table(spark, spark.createDataFrame([], MART_SCHEMA), f"{scratch}/mart")
    text_export.export_mart(spark, f"{scratch}/mart", f"{scratch}/text")
    assert text_export.read_export(spark, f"{scratch}/text").count() == 0


def test_figures_of_a_close_are_counted_by_many_tasks(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(month_close, "in_one_file", lambda rows: written.append(rows) or store.in_one_file(rows))
    feed = load_feed(spark, data_dir("sf0.001"))
    deliveries.load_deliveries(spark, feed, f"{scratch}/mart")
    month_close.close_months(spark, f"{scratch}/mart", f"{scratch}/closed")
    assert len(written) == 1
