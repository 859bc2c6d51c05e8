"""Reports over the mart rows.

Every report starts from the lazy mart plan (or a stored mart read back),
so it sees exactly the rows the mart holds: repeated records, hosts and
goals included. Distinct-visit counts use the two-level pattern: one row
per (group, VisitID) with per-visit flags, then counts per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.channels import ChannelRule
from visitmart.functions.dates import month_key, month_range
from visitmart.operators.channels import as_rules
from visitmart.operators.dimensions import bounded_broadcast
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.plans.visits import per_visit_counts
from visitmart.schemas import TRACKED_GOALS

def _goal():
    return F.col("GoalID") != 0


def monthly_channel_conversions(mart: DataFrame) -> DataFrame:
    """Per month and channel: distinct visits, distinct converting visits
    (with a goal row other than 0) and goal rows."""
    per_visit = mart.groupBy(month_key(F.col("Date")).alias("month"), "sources", "VisitID").agg(
        F.max(F.when(_goal(), 1).otherwise(0)).alias("_c"), F.count(F.when(_goal(), 1)).alias("_g")
    )
    return per_visit.groupBy("month", "sources").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("_c").cast("bigint").alias("converting_visits"),
        F.sum("_g").cast("bigint").alias("goal_rows"),
    )


def daily_channel_visits(mart: DataFrame) -> DataFrame:
    """Per day and channel: distinct visits and distinct converting visits."""
    return per_visit_counts(mart, ["Date", "sources"], _goal())


def region_conversion_rate(mart: DataFrame) -> DataFrame:
    """Per (macro-region, region): distinct visits, converting visits, rate."""
    out = per_visit_counts(mart, ["Mrf", "Region_name"], _goal())
    return out.withColumn("rate", (F.col("converting_visits") / F.col("visits")).cast("double"))


def mrf_channel_share(mart: DataFrame) -> DataFrame:
    """Each channel's share of its macro-region's distinct visits.

    Both counts come from one distinct (Mrf, channel, VisitID) set, so the
    mart is computed once."""
    per_visit = mart.select("Mrf", "sources", "VisitID").distinct()
    by_label = per_visit.groupBy("Mrf", "sources").agg(F.count(F.lit(1)).alias("visits"))
    by_mrf = per_visit.select("Mrf", "VisitID").distinct().groupBy("Mrf").agg(F.count(F.lit(1)).alias("_all"))
    return by_label.join(by_mrf, "Mrf").select(
        "Mrf", "sources", "visits", (F.col("visits") / F.col("_all")).cast("double").alias("share")
    )


def goal_funnel_by_channel(mart: DataFrame, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per channel present and tracked goal: distinct visits reaching it and
    the goal's name on those rows ('' if none, the smallest if several).

    One pass: per (channel, visit) a flag and the smallest name for each
    tracked goal, then per channel their sums, unpivoted to one row per goal.
    """
    ids = sorted({int(i) for i in tracked})
    hit = {g: F.col("GoalID") == g for g in ids}
    per_visit = mart.groupBy("sources", "VisitID").agg(
        *[F.max(F.when(hit[g], 1).otherwise(0)).alias(f"_h{i}") for i, g in enumerate(ids)],
        *[F.min(F.when(hit[g], F.col("Goal_name"))).alias(f"_n{i}") for i, g in enumerate(ids)],
    )
    per_label = per_visit.groupBy("sources").agg(
        *[F.sum(f"_h{i}").alias(f"_h{i}") for i in range(len(ids))],
        *[F.min(f"_n{i}").alias(f"_n{i}") for i in range(len(ids))],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(g).cast("bigint").alias("GoalID"),
                    F.coalesce(F.col(f"_n{i}"), F.lit("")).alias("Goal_name"),
                    F.col(f"_h{i}").cast("bigint").alias("visits"),
                )
                for i, g in enumerate(ids)
            ]
        )
    ).alias("_r")
    return per_label.select("sources", rows).select("sources", "_r.GoalID", "_r.Goal_name", "_r.visits")


def top_regions_monthly(mart: DataFrame, top: int = 5) -> DataFrame:
    """Per month, the ``top`` regions by distinct converting visits (ties by
    region name), ranked from 1."""
    conv = (
        mart.where(_goal())
        .select(month_key(F.col("Date")).alias("month"), "Region_name", "VisitID")
        .distinct()
        .groupBy("month", "Region_name")
        .agg(F.count(F.lit(1)).alias("converting_visits"))
    )
    w = Window.partitionBy("month").orderBy(F.col("converting_visits").desc(), F.col("Region_name").asc())
    return conv.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "month", "rank", "Region_name", "converting_visits"
    )


def _bounds(small: DataFrame, column: str):
    """Smallest and largest value of ``column`` in a small aggregated frame."""
    lo, hi = small.agg(F.min(column), F.max(column)).first()
    return None if lo is None else (lo, hi)


def _month_start(m: int) -> dt.date:
    return dt.date(m // 100, m % 100, 1)


def channel_month_over_month(mart: DataFrame, rules: DataFrame | Sequence[ChannelRule]) -> DataFrame:
    """Per channel label and calendar month (every month from the first to
    the last mart month): distinct converting visits, the previous month's
    value and the relative change.

    The mart is aggregated once to (channel, month) counts, which include
    months without conversions; that small result is cached, and the month
    span and the label x month grid are built from it.
    """
    labels = sorted({r.label for r in as_rules(rules)})
    spark = mart.sparkSession
    per_month = (
        mart.groupBy("sources", month_key(F.col("Date")).alias("month"), "VisitID")
        .agg(F.max(F.when(_goal(), 1).otherwise(0)).alias("_c"))
        .groupBy("sources", "month")
        .agg(F.sum("_c").cast("bigint").alias("converting_visits"))
        .cache()
    )
    bounds = _bounds(per_month, "month")
    months = month_range(_month_start(bounds[0]), _month_start(bounds[1])) if bounds else []
    grid = spark.createDataFrame([(lab,) for lab in labels], "sources STRING").select(
        "sources", F.explode(F.array(*[F.lit(m) for m in months] or [F.lit(None).cast("int")])).alias("month")
    ).where(F.col("month").isNotNull())
    out = grid.join(bounded_broadcast(per_month), ["sources", "month"], "left").withColumn(
        "converting_visits", F.coalesce(F.col("converting_visits"), F.lit(0)).cast("bigint")
    )
    prev = F.lag("converting_visits").over(Window.partitionBy("sources").orderBy("month"))
    out = out.withColumn("previous", prev)
    change = F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(None)).otherwise(
        (F.col("converting_visits") - F.col("previous")) / F.col("previous")
    )
    return out.select("sources", F.col("month").cast("int"), "converting_visits", "previous", change.cast("double").alias("change"))


def region_running_conversions(mart: DataFrame) -> DataFrame:
    """Per region and day with mart rows: distinct converting visits and the
    region's running total up to that day."""
    daily = per_visit_counts(mart, ["Region_name", "Date"], _goal()).select("Region_name", "Date", "converting_visits")
    w = Window.partitionBy("Region_name").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("converting_visits").over(w).cast("bigint"))


def region_channel_pivot(mart: DataFrame, rules: DataFrame | Sequence[ChannelRule]) -> DataFrame:
    """One row per region: distinct visits per channel rule (``r1`` ...
    ``rN`` by rule number) and in total."""
    ordered = as_rules(rules)
    per_visit = mart.groupBy("Region_name", "VisitID").agg(
        *[F.max(F.when(F.col("sources") == r.label, 1).otherwise(0)).alias(f"r{r.rule_no}") for r in ordered]
    )
    return per_visit.groupBy("Region_name").agg(
        *[F.sum(f"r{r.rule_no}").cast("bigint").alias(f"r{r.rule_no}") for r in ordered],
        F.count(F.lit(1)).alias("total"),
    )


def conversions_rollup(mart: DataFrame) -> DataFrame:
    """Goal rows (GoalID other than 0) and distinct visits rolled up from
    (Mrf, Region_name, Host_type) to (Mrf, Region_name), Mrf and the grand
    total, tagged with ``level`` 3 to 0. Rows are first reduced to one per
    (host triple, visit), so the rollup's expansion works on fewer rows."""
    pre = mart.where(_goal()).groupBy("Mrf", "Region_name", "Host_type", "VisitID").agg(F.count(F.lit(1)).alias("_n"))
    rolled = pre.rollup("Mrf", "Region_name", "Host_type").agg(
        F.sum("_n").cast("bigint").alias("goal_rows"),
        F.count_distinct("VisitID").alias("visits"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "Mrf", "Region_name", "Host_type", "goal_rows", "visits")


def daily_region_traffic_anomalies(mart: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days on which a region's distinct visits deviate from the mean of its
    previous ``baseline_days`` days by more than ``threshold`` population
    standard deviations. Days without rows count as 0 over the whole span
    from the first to the last mart date.

    The mart is reduced once to (region, day) counts, a small cached result
    from which the date span, the zero-filled grid and the trailing-window
    statistics are computed.
    """
    counts = (
        mart.select("Region_name", "Date", "VisitID")
        .distinct()
        .groupBy("Region_name", "Date")
        .agg(F.count(F.lit(1)).alias("visits"))
        .cache()
    )
    bounds = _bounds(counts, "Date")
    if bounds is None:
        return mart.sparkSession.createDataFrame(
            [], "Region_name STRING, Date DATE, visits BIGINT, baseline_mean DOUBLE, baseline_sd DOUBLE, z DOUBLE"
        )
    lo, hi = bounds
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("Date")
    grid = counts.select("Region_name").distinct().select("Region_name", days)
    x = grid.join(counts, ["Region_name", "Date"], "left").withColumn(
        "visits", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("Region_name").orderBy("Date").rowsBetween(-baseline_days, -1)
    stats = x.select(
        "Region_name",
        "Date",
        "visits",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("visits").over(w).alias("baseline_mean"),
        F.stddev_pop("visits").over(w).alias("baseline_sd"),
    )
    flagged = stats.where(
        (F.col("_n") == baseline_days)
        & (F.col("baseline_sd") > 0)
        & (F.abs(F.col("visits") - F.col("baseline_mean")) > threshold * F.col("baseline_sd"))
    )
    return flagged.select(
        "Region_name",
        "Date",
        "visits",
        F.col("baseline_mean").cast("double"),
        F.col("baseline_sd").cast("double"),
        ((F.col("visits") - F.col("baseline_mean")) / F.col("baseline_sd")).cast("double").alias("z"),
    )


# Reference SQL (DuckDB) for the reports above, over the mart rows.
_M = MART_CTES_SQL + ",\nm AS (SELECT *, CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month FROM mart_rows)\n"

MONTHLY_CHANNEL_CONVERSIONS_SQL = _M + """
SELECT month, sources, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN GoalID <> 0 THEN VisitID END) AS converting_visits,
       count(*) FILTER (WHERE GoalID <> 0) AS goal_rows
FROM m GROUP BY ALL"""

DAILY_CHANNEL_VISITS_SQL = _M + """
SELECT Date, sources, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN GoalID <> 0 THEN VisitID END) AS converting_visits
FROM m GROUP BY ALL"""

REGION_CONVERSION_RATE_SQL = _M + """
SELECT Mrf, Region_name, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN GoalID <> 0 THEN VisitID END) AS converting_visits,
       count(DISTINCT CASE WHEN GoalID <> 0 THEN VisitID END) / count(DISTINCT VisitID) AS rate
FROM m GROUP BY ALL"""

MRF_CHANNEL_SHARE_SQL = _M + """,
a AS (SELECT Mrf, count(DISTINCT VisitID) AS n FROM m GROUP BY Mrf),
l AS (SELECT Mrf, sources, count(DISTINCT VisitID) AS visits FROM m GROUP BY ALL)
SELECT l.Mrf, l.sources, l.visits, l.visits / a.n AS share FROM l JOIN a USING (Mrf)"""

GOAL_FUNNEL_BY_CHANNEL_SQL = _M + """,
t AS (SELECT unnest([61240537, 61240611, 248900155, 248901372]::BIGINT[]) AS GoalID),
s AS (SELECT DISTINCT sources FROM m)
SELECT s.sources, t.GoalID,
       coalesce((SELECT min(Goal_name) FROM m WHERE m.sources = s.sources AND m.GoalID = t.GoalID), '') AS Goal_name,
       (SELECT count(DISTINCT VisitID) FROM m WHERE m.sources = s.sources AND m.GoalID = t.GoalID) AS visits
FROM s CROSS JOIN t"""

TOP_REGIONS_MONTHLY_SQL = _M + """,
c AS (SELECT month, Region_name, count(DISTINCT VisitID) AS converting_visits FROM m WHERE GoalID <> 0 GROUP BY ALL),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY converting_visits DESC, Region_name COLLATE "binary" ASC) AS INTEGER) AS rank,
             Region_name, converting_visits FROM c)
SELECT * FROM r WHERE rank <= 5"""

CHANNEL_MONTH_OVER_MONTH_SQL = _M + """,
b AS (SELECT min(Date) AS lo, max(Date) AS hi FROM m),
months AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS month
           FROM b, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS g(d)),
labels AS (SELECT DISTINCT label AS sources FROM channel_rules),
c AS (SELECT sources, month, count(DISTINCT VisitID) AS n FROM m WHERE GoalID <> 0 GROUP BY ALL),
g AS (SELECT l.sources, mo.month, coalesce(c.n, 0) AS converting_visits
      FROM labels l CROSS JOIN months mo LEFT JOIN c ON c.sources = l.sources AND c.month = mo.month)
SELECT sources, month, converting_visits,
       lag(converting_visits) OVER (PARTITION BY sources ORDER BY month) AS previous,
       CASE WHEN lag(converting_visits) OVER (PARTITION BY sources ORDER BY month) IN (0) THEN NULL
            ELSE (converting_visits - lag(converting_visits) OVER (PARTITION BY sources ORDER BY month))
                 / lag(converting_visits) OVER (PARTITION BY sources ORDER BY month) END AS change
FROM g"""

REGION_RUNNING_CONVERSIONS_SQL = _M + """,
d AS (SELECT Region_name, Date, count(DISTINCT CASE WHEN GoalID <> 0 THEN VisitID END) AS converting_visits FROM m GROUP BY ALL)
SELECT Region_name, Date, converting_visits,
       sum(converting_visits) OVER (PARTITION BY Region_name ORDER BY Date) AS running_total
FROM d"""

REGION_CHANNEL_PIVOT_SQL = _M + """
SELECT Region_name,
""" + ",\n".join(
    f"       count(DISTINCT CASE WHEN sources = (SELECT label FROM channel_rules WHERE rule_no = {n}) THEN VisitID END) AS r{n}"
    for n in range(1, 11)
) + """,
       count(DISTINCT VisitID) AS total
FROM m GROUP BY Region_name"""

CONVERSIONS_ROLLUP_SQL = _M + """
SELECT CAST(3 - grouping(Host_type) - grouping(Region_name) - grouping(Mrf) AS INTEGER) AS level,
       Mrf, Region_name, Host_type, count(*) AS goal_rows, count(DISTINCT VisitID) AS visits
FROM m WHERE GoalID <> 0 GROUP BY ROLLUP (Mrf, Region_name, Host_type)"""

DAILY_REGION_TRAFFIC_ANOMALIES_SQL = _M + """,
b AS (SELECT min(Date) AS lo, max(Date) AS hi FROM m),
days AS (SELECT CAST(d AS DATE) AS Date FROM b, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS g(d)),
regions AS (SELECT DISTINCT Region_name FROM m),
c AS (SELECT Region_name, Date, count(DISTINCT VisitID) AS n FROM m GROUP BY ALL),
x AS (SELECT r.Region_name, d.Date, coalesce(c.n, 0) AS visits
      FROM regions r CROSS JOIN days d LEFT JOIN c ON c.Region_name = r.Region_name AND c.Date = d.Date),
s AS (SELECT *,
        count(*) OVER w AS n, avg(visits) OVER w AS baseline_mean, stddev_pop(visits) OVER w AS baseline_sd
      FROM x WINDOW w AS (PARTITION BY Region_name ORDER BY Date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT Region_name, Date, visits, baseline_mean, baseline_sd, (visits - baseline_mean) / baseline_sd AS z
FROM s WHERE n = 28 AND baseline_sd > 0 AND abs(visits - baseline_mean) > 3 * baseline_sd"""
