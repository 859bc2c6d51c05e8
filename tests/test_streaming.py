"""Streams over visits arriving in several files, stopped and restarted."""

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from visitmart.plans.mart import mart_rows
from visitmart.schemas import MART_COLUMNS, STORED_MART_SCHEMA, VISITS_SCHEMA
from visitmart.sources.tables import load_inputs, stream_visits
from visitmart.streaming import daily_counts_watermarked, dedupe_visits, hourly_channel_visits, visits_to_mart
from visitmart.streaming.jobs import _first_arrivals
from tests.conftest import data_dir, multiset

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """The odd visits cut into consecutive files, written in table order, as
    they would arrive; returns a function that publishes the first k."""
    inputs = load_inputs(spark, data_dir("odd"))
    staged = str(tmp_path_factory.mktemp("parts"))
    ordered = inputs.visits.withColumn("_i", F.col("_metadata.row_index"))
    n = ordered.count()
    for p in range(PARTS):
        lo, hi = p * n // PARTS, (p + 1) * n // PARTS
        part = ordered.where((F.col("_i") >= lo) & (F.col("_i") < hi)).orderBy("_i").drop("_i")
        part.coalesce(1).write.parquet(os.path.join(staged, f"part{p}"))
    inbox = str(tmp_path_factory.mktemp("inbox"))

    def publish(k):
        for p in range(k):
            dst = os.path.join(inbox, f"visits-{p:03d}.parquet")
            if not os.path.exists(dst):
                src_dir = os.path.join(staged, f"part{p}")
                src = [f for f in os.listdir(src_dir) if f.endswith(".parquet")][0]
                with open(os.path.join(src_dir, src), "rb") as fi, open(dst + ".tmp", "wb") as fo:
                    fo.write(fi.read())
                os.rename(dst + ".tmp", dst)
                # Each delivery arrives at its own time, in path order.
                os.utime(dst, (1_700_000_000 + 60 * p, 1_700_000_000 + 60 * p))
        return inbox

    return inputs, publish


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_to_mart_survives_restart(spark, arrivals, scratch):
    inputs, publish = arrivals
    target, ckpt = os.path.join(scratch, "mart"), os.path.join(scratch, "ckpt")
    for k in (1, 3, PARTS, PARTS):
        inbox = publish(k)
        run(visits_to_mart(stream_visits(spark, inbox, "*.parquet", 1), inputs.hosts, inputs.goals, inputs.rules, target, ckpt, available_now=True))
    got = spark.read.schema(STORED_MART_SCHEMA).parquet(target).select(*MART_COLUMNS)
    want = mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules)
    assert multiset(got.collect()) == multiset(want.collect())


def test_dedupe_keeps_first_arrival_across_restart(spark, arrivals, scratch):
    inputs, publish = arrivals
    target, ckpt = os.path.join(scratch, "dedupe"), os.path.join(scratch, "ckpt")
    for k in (2, PARTS):
        inbox = publish(k)
        run(dedupe_visits(stream_visits(spark, inbox, "*.parquet", 1), target, ckpt, available_now=True))
    got = spark.read.schema(VISITS_SCHEMA).parquet(target)
    first = Window.partitionBy("VisitID").orderBy("_metadata.row_index")
    want = inputs.visits.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    assert got.count() == got.select("VisitID").distinct().count()
    assert multiset(got.collect()) == multiset(want.collect())


def test_hourly_counts_after_restart(spark, arrivals, scratch):
    inputs, publish = arrivals
    target, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    for k in (1, PARTS):
        inbox = publish(k)
        run(hourly_channel_visits(stream_visits(spark, inbox, "*.parquet", 2), inputs.rules, target, ckpt, available_now=True))
    got = spark.read.parquet(target)
    from visitmart.functions.channels import channel_label
    from visitmart.operators.channels import as_rules

    want = (
        inputs.visits.select(F.date_trunc("hour", "DateTime").cast("timestamp_ntz").alias("hour_start"), channel_label(as_rules(inputs.rules)).alias("sources"), "VisitID")
        .groupBy("hour_start", "sources")
        .agg(F.count_distinct("VisitID").alias("visits"))
    )
    assert multiset(got.collect()) == multiset(want.collect())


def test_watermarked_days_are_final_and_bounded(spark, arrivals, scratch):
    inputs, publish = arrivals
    inbox = publish(PARTS)
    target, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    run(daily_counts_watermarked(stream_visits(spark, inbox, "*.parquet", 1), inputs.rules, target, ckpt, available_now=True))
    got = spark.read.parquet(target)
    rows = got.collect()
    assert rows, "finalized days expected"
    assert got.count() == got.select("day", "sources").distinct().count()
    exact = {
        (r.day, r.sources): r.visits
        for r in inputs.visits.select(
            F.to_date("DateTime").alias("day"), F.col("VisitID"), F.col("LastsignTrafficSource")
        )
        .groupBy("day")
        .agg(F.count_distinct("VisitID").alias("visits"))
        .select("day", F.lit("all").alias("sources"), "visits")
        .collect()
    }
    per_day = {}
    for r in rows:
        per_day[r.day] = per_day.get(r.day, 0) + r.visits
    assert all(per_day[d] <= exact[(d, "all")] for d in per_day)


def test_watermarked_days_equal_exact_counts_in_one_batch(spark, scratch):
    """Read at once, no record is late: every day whose end is at or before
    the final watermark (latest DateTime minus the bound) is emitted with
    the exact distinct visits per channel, and later days are not."""
    import datetime as dt

    from visitmart.functions.channels import channel_label
    from visitmart.operators.channels import as_rules

    folder = data_dir("sf0.01")
    inputs = load_inputs(spark, folder)
    target, ckpt = os.path.join(scratch, "daily1"), os.path.join(scratch, "ckpt1")
    run(daily_counts_watermarked(stream_visits(spark, folder, "visits.parquet"), inputs.rules, target, ckpt, lateness="2 days", available_now=True))
    got = {(r.day, r.sources): r.visits for r in spark.read.parquet(target).collect()}
    latest = inputs.visits.agg(F.max("DateTime")).first()[0]
    watermark = latest - dt.timedelta(days=2)
    exact = (
        inputs.visits.select(F.to_date("DateTime").alias("day"), channel_label(as_rules(inputs.rules)).alias("sources"), "VisitID")
        .groupBy("day", "sources")
        .agg(F.count_distinct("VisitID").alias("visits"))
        .collect()
    )
    want = {
        (r.day, r.sources): r.visits
        for r in exact
        if dt.datetime.combine(r.day + dt.timedelta(days=1), dt.time()) <= watermark
    }
    assert got == want


def test_many_visit_ids_share_one_call():
    """Made-up records: of two ids in one group, each first arrival passes once."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def chunk(*rows):
        found = pd.DataFrame(rows, columns=["_id", "_file", "_row", "PageViews"])
        return found.reindex(columns=[*VISITS_SCHEMA.names, "_id", "_file", "_row"])

    def passed(state, *chunks):
        return [v for out in _first_arrivals((0,), iter(chunks), state) for v in out["PageViews"]]

    state = State()
    assert passed(state, chunk(("1", "b", 0, 10), ("2", "a", 5, 20)), chunk(("1", "a", 9, 11), ("2", "a", 6, 21))) == [20, 11]
    assert passed(state, chunk(("2", "c", 0, 22), ("3", "c", 1, 30))) == [30]
    assert passed(state, chunk(("3", "d", 0, 31))) == []
