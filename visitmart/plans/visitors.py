"""Distinct visitors of any date range, from small daily summaries.

A summary is a HyperLogLog sketch of the clients of one day and channel. It never
takes more than a fixed size, and sketches can be merged in any order, also with
themselves. So days can be added later, or twice, and any range can be counted
without going back to the visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.dates import parse_date
from visitmart.operators.channels import label_channel
from visitmart.operators.regions import matched_visits
from visitmart.sources.tables import Inputs

ALL_CHANNELS = "(all)"
SKETCH_BITS = 14
"""2^14 registers: at most 16 KiB a sketch, with a standard error below 1 %."""


def daily_clients(inputs: Inputs) -> DataFrame:
    """A sketch of the known clients of each ``Date`` and channel, over visits of
    sites in the host dictionary."""
    known = label_channel(matched_visits(inputs.visits, inputs.hosts), inputs.rules).where("ClientID <> 0")
    sketch = F.hll_sketch_agg(F.col("ClientID").cast("string"), F.lit(SKETCH_BITS))
    return known.groupBy("Date", "sources").agg(sketch.alias("clients"))


def add_visitor_days(
    spark: SparkSession, inputs: Inputs, target: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> str:
    """Add the summaries of the visits dated in ``[start, end]``, or of all visits,
    to the table ``target``. Adding a day again takes in its late visits."""
    visits = inputs.visits
    if start is not None:
        visits = visits.where(F.col("Date") >= F.lit(parse_date(start, "start")))
    if end is not None:
        visits = visits.where(F.col("Date") <= F.lit(parse_date(end, "end")))
    rows = daily_clients(Inputs(visits, inputs.hosts, inputs.goals, inputs.rules))
    rows.repartitionByRange("Date").write.mode("append").parquet(target)
    return target


def visitors_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct clients of each range of days, by channel and in total.

    ``ranges`` has ``first_day`` and ``last_day``, both included. The days of each
    month are merged once. A range then takes whole months where it can, and single
    days at its ends. Returns one row per range and channel with a client in it, and
    one for all channels.
    """
    month = F.trunc("Date", "month")
    merged = F.hll_union_agg("clients").alias("clients")
    days = summaries.groupBy("Date", "sources").agg(merged).withColumn("whole", F.lit(False))
    months = days.groupBy(month.alias("Date"), "sources").agg(merged).withColumn("whole", F.lit(True))

    step = F.expr("interval 1 month")
    cut = ranges.distinct().where("first_day <= last_day").withColumn(
        "part", F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), step))
    )
    whole = (F.col("part") >= F.col("first_day")) & (F.last_day("part") <= F.col("last_day"))
    single = F.sequence(F.greatest("part", "first_day"), F.least(F.last_day("part"), F.col("last_day")))
    pieces = cut.select(
        "first_day", "last_day", whole.alias("whole"), F.explode(F.when(whole, F.array("part")).otherwise(single)).alias("Date")
    )

    found = pieces.join(days.unionByName(months), ["Date", "whole"]).groupBy("first_day", "last_day", "sources").agg(merged)
    total = found.groupBy("first_day", "last_day").agg(merged).withColumn("sources", F.lit(ALL_CHANNELS))
    return found.unionByName(total).select("first_day", "last_day", "sources", F.hll_sketch_estimate("clients").alias("clients"))
