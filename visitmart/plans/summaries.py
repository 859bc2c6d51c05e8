"""Tables that are kept beside a stored mart and made from it alone."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.dates import month_key
from visitmart.plans.changes import MartFiles, empty_months
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.plans.store import read_mart, stored_months
from visitmart.schemas import MONTH_COLUMN
from visitmart.session import scratch_path

SUMMARY_KEYS = ["Date", "sources", "Mrf", "Region_name"]
SUMMARY_COUNTS = ["visits", "converting_visits", "goal_rows"]
SUMMARY = (
    "Date DATE, sources STRING, Mrf STRING, Region_name STRING, "
    "visits BIGINT, converting_visits BIGINT, goal_rows BIGINT, month INT"
)
SEEN = "_seen"


def daily_summary(mart: DataFrame) -> DataFrame:
    """Per Date, channel, macro-region and region of mart rows: distinct visits,
    distinct visits that reached a goal, and goal rows. Rows of one visit are
    combined first, so a large group is counted by many tasks."""
    goal = (F.col("GoalID") != 0).cast("bigint")
    visits = mart.groupBy(*SUMMARY_KEYS, "VisitID").agg(F.sum(goal).alias("goals"))
    return visits.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("visits"), F.count_if(F.col("goals") > 0).alias("converting_visits"), F.sum("goals").alias("goal_rows")
    )


def _file_marks(spark: SparkSession, mart: str) -> dict[int, str]:
    """For each month of a mart a mark of its files. File names are never used
    again, so a month with the same mark has the same rows."""
    files = MartFiles(spark, mart)
    marks = {m: files.sizes(f"{files.target}/{MONTH_COLUMN}={m}") for m in stored_months(spark, mart)}
    return {m: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for m, names in marks.items()}


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(summary).drop(MONTH_COLUMN)


def refresh_summary(spark: SparkSession, mart: str, summary: str) -> list[int]:
    """Bring the daily summary stored at ``summary`` in step with the mart.

    Only months whose files have changed since the last refresh are read from the
    mart, and only those whose counts have changed are written. Months and groups
    that left the mart leave the summary. Returns the months written. A run that
    stops is made good by the next one.
    """
    files, folder = MartFiles(spark, summary), f"{summary.rstrip('/')}/{SEEN}"
    marks, seen = _file_marks(spark, mart), {}
    if files.sizes(folder):
        seen = {r["month"]: r["mark"] for r in spark.read.schema("month INT, mark STRING").parquet(folder).collect()}
    held = stored_months(spark, summary)
    changed = sorted({m for m in marks if marks[m] != seen.get(m)} | {m for m in held if m not in marks})
    written: list[int] = []
    if changed:
        files.make_dir(files.target)
        rows = read_mart(spark, mart, keep_month=True).where(F.col(MONTH_COLUMN).isin(changed))
        made = scratch_path(spark, "summary")
        daily_summary(rows).withColumn(MONTH_COLUMN, month_key("Date")).write.parquet(made)
        fresh = spark.read.schema(SUMMARY).parquet(made)
        stored = spark.read.schema(SUMMARY).parquet(summary).where(F.col(MONTH_COLUMN).isin(changed))
        sides = fresh.union(stored).groupBy(*fresh.columns).count().where("count <> 2")
        written = sorted(r[0] for r in sides.select(MONTH_COLUMN).distinct().collect())
        layout = fresh.where(F.col(MONTH_COLUMN).isin(written)).hint("rebalance", MONTH_COLUMN)
        layout = layout.sortWithinPartitions(MONTH_COLUMN, "Date")
        layout.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(summary)
        left = {r[0] for r in fresh.select(MONTH_COLUMN).distinct().collect()}
        empty_months(spark, summary, [m for m in written if m not in left])
    if marks != seen:
        state = spark.createDataFrame(sorted(marks.items()), "month INT, mark STRING")
        state.coalesce(1).write.mode("overwrite").parquet(folder)
    return written


REPORT_ROWS = 200_000
"""Mart rows that one task of the monthly report counts. Stored rows are packed so
tightly that the bytes of a task say little about its work."""
REPORT_DIMENSIONS = ["sources", "Mrf", "Region_name", "Host_type", "Goal_name"]


def monthly_report(mart: DataFrame) -> DataFrame:
    """Visits and converting visits of each month by channel, macro-region, region,
    site and goal, and in total, beside those of the month a year earlier.

    A visit counts once under each value it has. A value has a row in the months
    that have it, and in those of the mart a year later. ``year_ago_`` counts are
    NULL if the mart has no row in that month, and else 0 for values without rows.

    All rows of a visit go to one task before they are multiplied by dimension, so
    each is shuffled once.
    """
    values = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in REPORT_DIMENSIONS]
    values.append(F.struct(F.lit("total").alias("dimension"), F.lit("").alias("value")))
    rows = mart.select(month_key("Date").alias("month"), "VisitID", (F.col("GoalID") != 0).alias("goal"), *REPORT_DIMENSIONS)
    rows = rows.repartition(-(-mart.count() // REPORT_ROWS) or 1, "VisitID")
    rows = rows.select("month", "VisitID", "goal", F.inline(F.array(*values)))
    keys = ["month", "dimension", "value"]
    visits = rows.groupBy(*keys, "VisitID").agg(F.max("goal").alias("goal"))
    counts = visits.groupBy(*keys).agg(F.count("*").alias("visits"), F.count_if("goal").alias("converting_visits"))
    known = counts.where("dimension = 'total'")
    months = known.select("month").join(known.select((F.col("month") + 100).alias("month"), F.lit(True).alias("year_ago")), "month", "left")
    before = counts.select(
        (F.col("month") + 100).alias("month"),
        "dimension",
        "value",
        F.col("visits").alias("year_ago_visits"),
        F.col("converting_visits").alias("year_ago_converting_visits"),
    )
    both = counts.join(before, keys, "full_outer").join(months, "month")
    none = F.lit(0).cast("bigint")
    return both.select(
        *keys,
        *(F.coalesce(c, none).alias(c) for c in ("visits", "converting_visits")),
        *(F.when(F.col("year_ago"), F.coalesce(c, none)).alias(c) for c in ("year_ago_visits", "year_ago_converting_visits")),
    )


def store_monthly_report(spark: SparkSession, mart: str, target: str) -> str:
    """Make the monthly report from the stored mart and store it at ``target``,
    in the place of an earlier one."""
    monthly_report(read_mart(spark, mart)).write.mode("overwrite").parquet(target)
    return target


# Reference SQL (DuckDB) of both tables, over the full mart.
DAILY_SUMMARY_SQL = (
    MART_CTES_SQL
    + """
SELECT Date, sources, Mrf, Region_name, count(DISTINCT VisitID) AS visits,
       count(DISTINCT VisitID) FILTER (WHERE GoalID <> 0) AS converting_visits,
       count(*) FILTER (WHERE GoalID <> 0) AS goal_rows
FROM mart_rows GROUP BY ALL"""
)

MONTHLY_REPORT_SQL = (
    MART_CTES_SQL
    + """, m AS (SELECT CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month, * FROM mart_rows), v AS (
  SELECT month, 'sources' AS dimension, sources AS value, VisitID, GoalID FROM m
  UNION ALL SELECT month, 'Mrf', Mrf, VisitID, GoalID FROM m
  UNION ALL SELECT month, 'Region_name', Region_name, VisitID, GoalID FROM m
  UNION ALL SELECT month, 'Host_type', Host_type, VisitID, GoalID FROM m
  UNION ALL SELECT month, 'Goal_name', Goal_name, VisitID, GoalID FROM m
  UNION ALL SELECT month, 'total', '', VisitID, GoalID FROM m
), c AS (
  SELECT month, dimension, value, count(DISTINCT VisitID) AS n,
         count(DISTINCT VisitID) FILTER (WHERE GoalID <> 0) AS g
  FROM v GROUP BY ALL
), keys AS (SELECT month, dimension, value FROM c UNION SELECT month + 100, dimension, value FROM c)
SELECT k.month, k.dimension, k.value, coalesce(a.n, 0) AS visits, coalesce(a.g, 0) AS converting_visits,
       CASE WHEN k.month - 100 IN (SELECT month FROM m) THEN coalesce(b.n, 0) END AS year_ago_visits,
       CASE WHEN k.month - 100 IN (SELECT month FROM m) THEN coalesce(b.g, 0) END AS year_ago_converting_visits
FROM keys k
LEFT JOIN c a ON a.month = k.month AND a.dimension = k.dimension AND a.value = k.value
LEFT JOIN c b ON b.month = k.month - 100 AND b.dimension = k.dimension AND b.value = k.value
WHERE k.month IN (SELECT month FROM m)"""
)
