"""Loading and withdrawing deliveries of visit records.

Records delivered together share one ``DeliveredAt``. A delivery may hold visits
of any day, so the mart is kept by delivery and not by date. A log inside the
mart tells which deliveries it holds. Its entries are stored in the same change as
the rows they describe, so the two never disagree, wherever a run stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.operators.channels import as_rules
from visitmart.operators.regions import unmatched_visits
from visitmart.plans.changes import MartFiles, add_to_mart, finish_changes
from visitmart.plans.mart import FEED_CTES_SQL, mart_rows
from visitmart.plans.store import in_one_file, rewrite_months, write_months
from visitmart.schemas import DELIVERY_COLUMN, MONTH_COLUMN, STORED_MART_SCHEMA
from visitmart.sources.tables import Inputs

LOG = "_loads"
ENTRY = (
    f"{DELIVERY_COLUMN} TIMESTAMP_NTZ, records BIGINT, unmatched BIGINT, mart_rows BIGINT, "
    "first_date DATE, last_date DATE, entry BIGINT"
)


def _entries(spark: SparkSession, target: str) -> DataFrame:
    """All log entries. A delivery that is withdrawn has one without counts."""
    folder = f"{target.rstrip('/')}/{LOG}"
    if not MartFiles(spark, target).sizes(folder):
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).parquet(folder)


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """The deliveries that the mart ``target`` holds: one row each, with its
    ``records``, those ``unmatched`` by any host, the ``mart_rows`` it brought, and
    the first and last Date of its records."""
    latest = Window.partitionBy(DELIVERY_COLUMN).orderBy(F.desc("entry"))
    entries = _entries(spark, target).withColumn("_n", F.row_number().over(latest))
    return entries.where("_n = 1 and records is not null").drop("_n", "entry")


def _next_entry(spark: SparkSession, target: str) -> int:
    return (_entries(spark, target).agg(F.max("entry")).first()[0] or 0) + 1


def load_deliveries(spark: SparkSession, feed: Inputs, target: str) -> str:
    """Add every delivery of ``feed.visits`` that the mart does not hold yet.

    All records count, whatever their Date, and repeated ones are kept. All new
    deliveries are loaded in one change. A second run adds nothing; a run that
    stopped is finished or done again by the next.
    """
    finish_changes(spark, target)
    held = load_log(spark, target).select(DELIVERY_COLUMN)
    new = feed.visits.join(held, DELIVERY_COLUMN, "left_anti")
    if new.isEmpty():
        return target
    entry, rules = _next_entry(spark, target), as_rules(feed.rules)

    def write(path: str) -> None:
        write_months(mart_rows(new, feed.hosts, feed.goals, rules, keep=[DELIVERY_COLUMN]), path)
        added = spark.read.schema(STORED_MART_SCHEMA).parquet(path).groupBy(DELIVERY_COLUMN).agg(F.count("*").alias("mart_rows"))
        lost = unmatched_visits(new.select(DELIVERY_COLUMN, "StartURL"), feed.hosts)
        lost = lost.groupBy(DELIVERY_COLUMN).agg(F.count("*").alias("unmatched"))
        records = new.groupBy(DELIVERY_COLUMN).agg(
            F.count("*").alias("records"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")
        )
        log = records.join(lost, DELIVERY_COLUMN, "left").join(added, DELIVERY_COLUMN, "left").select(
            DELIVERY_COLUMN,
            "records",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("unmatched", "mart_rows")),
            "first_date",
            "last_date",
            F.lit(entry).cast("bigint").alias("entry"),
        )
        in_one_file(log).write.parquet(f"{path}/{LOG}")

    add_to_mart(spark, target, write, "deliveries")
    return target


def withdraw_deliveries(spark: SparkSession, target: str, deliveries: Iterable[dt.datetime]) -> str:
    """Take the rows of the given deliveries out of the mart again.

    Rows that other deliveries brought stay, copies of withdrawn ones included.
    Only months with withdrawn rows are rewritten. The log records the
    withdrawal, so the delivery can be loaded again. Deliveries that the mart does
    not hold change nothing.
    """
    finish_changes(spark, target)
    wanted = spark.createDataFrame([(d,) for d in set(deliveries)], f"{DELIVERY_COLUMN} TIMESTAMP_NTZ")
    gone = [r[0] for r in load_log(spark, target).join(wanted, DELIVERY_COLUMN, "left_semi").select(DELIVERY_COLUMN).collect()]
    if not gone:
        return target
    entry = _next_entry(spark, target)
    withdrawn = F.coalesce(F.col(DELIVERY_COLUMN).isin(gone), F.lit(False))

    def months() -> list[int]:
        # Without a row to withdraw, a month that does not exist carries the log entry.
        rows = spark.read.schema(STORED_MART_SCHEMA).parquet(target).where(withdrawn)
        return [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()] or [0]

    def write(rows: DataFrame, path: str) -> None:
        write_months(rows, path)
        log = spark.createDataFrame([(d, None, None, None, None, None, entry) for d in gone], ENTRY)
        in_one_file(log).write.parquet(f"{path}/{LOG}")

    rewrite_months(spark, target, months, lambda current: current.where(~withdrawn), write)
    return target


# Reference SQL (DuckDB): the log after all of visit_feed is loaded.
LOAD_DELIVERIES_SQL = (
    FEED_CTES_SQL
    + """, rows_of_record AS (SELECT record_no, count(*) AS n FROM mart_rows GROUP BY 1)
SELECT DeliveredAt, count(*) AS records, count(*) FILTER (WHERE n IS NULL) AS unmatched,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS mart_rows, min(Date) AS first_date, max(Date) AS last_date
FROM site_keys LEFT JOIN rows_of_record USING (record_no) GROUP BY 1"""
)
