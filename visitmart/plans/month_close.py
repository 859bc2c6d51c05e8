"""Channel figures that are frozen when their month closes.

A month closes some days after its end. Visits that are delivered later still
enter the mart, but the figures of the close no longer change. They are stored
beside the mart, so a report can show both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.plans.changes import MartFiles, finish_changes
from visitmart.plans.deliveries import load_log
from visitmart.plans.mart import FEED_CTES_SQL
from visitmart.plans.store import in_one_file, stored_months
from visitmart.schemas import DELIVERY_COLUMN, MONTH_COLUMN, STORED_MART_SCHEMA

GRACE_DAYS = 3
"""Days from the end of a month to its close."""
CLOSED = "month INT, sources STRING, closed_visits BIGINT, closed_converting_visits BIGINT"


def closing_time(month: int, grace_days: int = GRACE_DAYS) -> dt.datetime:
    """When a month (yyyymm) closes."""
    year, number = divmod(month, 100)
    return dt.datetime(year + number // 12, number % 12 + 1, 1) + dt.timedelta(days=grace_days)


def _closed(spark: SparkSession, target: str) -> DataFrame:
    """Frozen figures. Each closed month also has a row without ``sources``, which
    tells that it is closed even if no visit had arrived by then."""
    if not MartFiles(spark, target).sizes(target):
        return spark.createDataFrame([], CLOSED)
    return spark.read.schema(CLOSED).parquet(target)


def _figures(rows: DataFrame, visits: str, converting: str) -> DataFrame:
    """Distinct visits, and those that reached a goal, per month and channel. Rows
    of one visit are combined first, so a large group is counted by many tasks."""
    once = rows.groupBy(MONTH_COLUMN, "sources", "VisitID").agg(F.max(F.col("GoalID") != 0).alias("goal"))
    return once.groupBy(MONTH_COLUMN, "sources").agg(F.count("*").alias(visits), F.count_if("goal").alias(converting))


def close_months(spark: SparkSession, mart: str, target: str, grace_days: int = GRACE_DAYS) -> list[int]:
    """Freeze the figures of all months that have closed, and return these months.

    A month is closed when the mart holds a delivery from its closing time or
    later. Only rows delivered by the closing time count, so a late run freezes the
    same figures as one in time. Rows without a delivery time count as there from
    the start. Months that were closed before are neither read nor changed. All
    new figures are stored in one file, so a run that stops stores all or none.
    """
    finish_changes(spark, mart)
    last = load_log(spark, mart).agg(F.max(DELIVERY_COLUMN)).first()[0]
    done = {r[0] for r in _closed(spark, target).select("month").distinct().collect()}
    open_months = [m for m in stored_months(spark, mart) if m not in done]
    due = [m for m in open_months if last is not None and closing_time(m, grace_days) <= last]
    if due:
        rows = spark.read.schema(STORED_MART_SCHEMA).parquet(mart).where(F.col(MONTH_COLUMN).isin(due))
        closing = F.date_add(F.add_months(F.trunc("Date", "month"), 1), grace_days).cast("timestamp_ntz")
        in_time = rows.where(F.col(DELIVERY_COLUMN).isNull() | (F.col(DELIVERY_COLUMN) <= closing))
        figures = _figures(in_time, "closed_visits", "closed_converting_visits")
        marks = spark.createDataFrame([(m, None, 0, 0) for m in due], CLOSED)
        in_one_file(figures.union(marks)).write.mode("append").parquet(target)
    return due


def closed_months_report(spark: SparkSession, mart: str, target: str) -> DataFrame:
    """Visits and converting visits per month and channel as the mart has them now,
    beside those that were frozen at the close.

    The frozen figures are NULL while a month is open. In a closed month, a channel
    that appeared later has frozen figures of 0, and one that has left the mart
    since has current ones of 0.
    """
    closed = _closed(spark, target)
    months = closed.where("sources is null").select("month", F.lit(True).alias("closed"))
    now = _figures(spark.read.schema(STORED_MART_SCHEMA).parquet(mart), "visits", "converting_visits")
    both = now.join(closed.where("sources is not null"), ["month", "sources"], "full_outer").join(months, "month", "left")
    none = F.lit(0).cast("bigint")
    return both.select(
        "month",
        "sources",
        *(F.coalesce(c, none).alias(c) for c in ("visits", "converting_visits")),
        *(F.when(F.col("closed"), F.coalesce(c, none)).alias(c) for c in ("closed_visits", "closed_converting_visits")),
    )


# Reference SQL (DuckDB): the report after all of visit_feed is loaded.
CLOSED_MONTHS_SQL = (
    FEED_CTES_SQL
    + f""", m AS (
  SELECT CAST(year(r.Date) * 100 + month(r.Date) AS INTEGER) AS month, r.sources, r.VisitID, GoalID, DeliveredAt,
         date_trunc('month', r.Date) + INTERVAL 1 MONTH + INTERVAL {GRACE_DAYS} DAY AS closing
  FROM mart_rows r JOIN visit_records USING (record_no)
)
SELECT month, sources, count(DISTINCT VisitID) AS visits,
       count(DISTINCT VisitID) FILTER (WHERE GoalID <> 0) AS converting_visits,
       CASE WHEN closing <= (SELECT max(DeliveredAt) FROM visit_feed)
            THEN count(DISTINCT VisitID) FILTER (WHERE DeliveredAt <= closing) END AS closed_visits,
       CASE WHEN closing <= (SELECT max(DeliveredAt) FROM visit_feed)
            THEN count(DISTINCT VisitID) FILTER (WHERE DeliveredAt <= closing AND GoalID <> 0) END AS closed_converting_visits
FROM m GROUP BY month, sources, closing"""
)
