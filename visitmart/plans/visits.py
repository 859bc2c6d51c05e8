"""Visit- and client-level analytics over the raw visit records.

Distinct counts are computed in two levels: first one row per (group,
VisitID) carrying per-visit flags, then a plain count and sum per group.
Both levels aggregate partially on the map side, so a hot client or site
only adds rows to combine, never a single oversized task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import month_key
from visitmart.functions.goals import tracked_list
from visitmart.functions.urls import landing_path
from visitmart.operators.channels import as_rules
from visitmart.functions.channels import channel_label
from visitmart.operators.dimensions import bounded_broadcast
from visitmart.operators.records import distinct_records
from visitmart.operators.regions import matched_visits
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.schemas import TRACKED_GOALS, VISITS_SCHEMA
from visitmart.sources.tables import Inputs

VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]


def converts(tracked: Iterable[int] = TRACKED_GOALS) -> Column:
    """True when the record's tracked goal list is non-empty."""
    return F.size(tracked_list(F.col("GoalsID"), tracked)) > 0


def _flag(c: Column) -> Column:
    return F.max(F.when(c, 1).otherwise(0))


def per_visit_counts(df: DataFrame, keys: Sequence[str], flag: Column) -> DataFrame:
    """Distinct visits and distinct flagged visits per ``keys``."""
    one = df.groupBy(*keys, "VisitID").agg(_flag(flag).alias("_f"))
    return one.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("_f").cast("bigint").alias("converting_visits")
    )


def client_visit_summary(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per ClientID (0 included): distinct visits, distinct converting
    visits, records, first and last visit date."""
    per_visit = inputs.visits.groupBy("ClientID", "VisitID").agg(
        _flag(converts(tracked)).alias("_c"),
        F.count(F.lit(1)).alias("_r"),
        F.min("Date").alias("_first"),
        F.max("Date").alias("_last"),
    )
    return per_visit.groupBy("ClientID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("_c").cast("bigint").alias("converting_visits"),
        F.sum("_r").cast("bigint").alias("records"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )


def client_first_touch_channel(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """For each known client with a converting record: the channel of its
    first record and of its first converting record (records ordered by
    DateTime, then VisitID; ties broken by the smaller label), the days
    between them, and the distinct visits before the converting one.

    First records come from one aggregation of ordered structs; the count of
    earlier visits needs the conversion time back on each record, which is a
    join on ClientID (adaptive execution splits a hot client's partition).
    """
    rules = as_rules(inputs.rules)
    recs = inputs.visits.where(F.col("ClientID") != 0).select(
        "ClientID", "VisitID", "Date", "DateTime", channel_label(rules).alias("sources"), converts(tracked).alias("_conv")
    )
    key = F.struct("DateTime", "VisitID", "sources", "Date")
    firsts = recs.groupBy("ClientID").agg(
        F.min(key).alias("_first"), F.min(F.when(F.col("_conv"), key)).alias("_firstconv")
    ).where(F.col("_firstconv").isNotNull())
    before = (
        recs.select("ClientID", "VisitID", "DateTime")
        .join(firsts.select("ClientID", F.col("_firstconv.DateTime").alias("_t")), "ClientID")
        .where(F.col("DateTime") < F.col("_t"))
        .select("ClientID", "VisitID")
        .distinct()
        .groupBy("ClientID")
        .agg(F.count(F.lit(1)).alias("prior_visits"))
    )
    out = firsts.join(before, "ClientID", "left")
    return out.select(
        "ClientID",
        F.col("_first.sources").alias("first_channel"),
        F.col("_firstconv.sources").alias("converting_channel"),
        F.datediff(F.col("_firstconv.Date"), F.col("_first.Date")).alias("days_to_convert"),
        F.coalesce(F.col("prior_visits"), F.lit(0)).cast("bigint").alias("prior_visits"),
    )


def _client_months(inputs: Inputs) -> DataFrame:
    """Distinct (known client, active month) with the client's first month.
    After the distinct a client has at most one row per month, so the
    per-client window stays small even for a hot client."""
    cm = (
        inputs.visits.where(F.col("ClientID") != 0)
        .select("ClientID", month_key(F.col("Date")).alias("month"))
        .distinct()
    )
    return cm.withColumn("_first", F.min("month").over(Window.partitionBy("ClientID")))


def monthly_new_vs_returning(inputs: Inputs) -> DataFrame:
    """Per month: active known clients, new ones, returning ones."""
    cm = _client_months(inputs)
    return cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum(F.when(F.col("month") == F.col("_first"), 1).otherwise(0)).cast("bigint").alias("new_clients"),
    ).withColumn("returning", F.col("active") - F.col("new_clients"))


def _month_index(m: Column) -> Column:
    return (m / 100).cast("int") * 12 + (m % 100)


def client_cohort_retention(inputs: Inputs) -> DataFrame:
    """Per cohort (first month) and offset k: active cohort clients k months
    later, the cohort size, and their ratio."""
    cm = _client_months(inputs).withColumn("k", _month_index(F.col("month")) - _month_index(F.col("_first")))
    counts = cm.groupBy(F.col("_first").alias("cohort"), "k").agg(F.count(F.lit(1)).alias("active"))
    size = Window.partitionBy("cohort")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("k") == 0, F.col("active"))).over(size)
    ).select(
        F.col("cohort").cast("int"),
        F.col("k").cast("int"),
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def goal_pair_cooccurrence(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """For every pair of tracked goals a < b: distinct visits with a record
    whose tracked list holds both. Pairs with no visit are listed with 0."""
    ids = sorted(int(i) for i in tracked)
    pairs = [(a, b) for a, b in combinations(ids, 2)]
    pair_structs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    t = tracked_list(F.col("GoalsID"), ids)
    hits = (
        inputs.visits.select("VisitID", t.alias("_t"))
        .where(F.size("_t") > 1)
        .select("VisitID", F.explode(F.filter(pair_structs, lambda p: F.array_contains("_t", p.a) & F.array_contains("_t", p.b))).alias("p"))
        .select(F.col("p.a").alias("goal_a"), F.col("p.b").alias("goal_b"), "VisitID")
        .distinct()
        .groupBy("goal_a", "goal_b")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    # The grid holds one row per pair of tracked goals, a size known here.
    grid = inputs.visits.sparkSession.createDataFrame(pairs, "goal_a BIGINT, goal_b BIGINT")
    return F.broadcast(grid).join(hits, ["goal_a", "goal_b"], "left").select(
        "goal_a", "goal_b", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits")
    )


def hourly_conversion_rate(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per hour of day and channel, over visits of known sites: distinct
    visits, distinct converting visits and their ratio."""
    rules = as_rules(inputs.rules)
    v = matched_visits(inputs.visits, inputs.hosts).select(
        F.hour("DateTime").alias("hour"), channel_label(rules).alias("sources"), "VisitID", converts(tracked).alias("_c")
    )
    out = per_visit_counts(v, ["hour", "sources"], F.col("_c"))
    return out.withColumn("rate", (F.col("converting_visits") / F.col("visits")).cast("double"))


def landing_path_conversion(
    inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS, min_visits: int = 100
) -> DataFrame:
    """Conversion rate per landing path on known sites, for paths with at
    least ``min_visits`` distinct visits."""
    v = matched_visits(inputs.visits, inputs.hosts).select(
        landing_path(F.col("StartURL")).alias("path"), "VisitID", converts(tracked).alias("_c")
    )
    out = per_visit_counts(v, ["path"], F.col("_c")).where(F.col("visits") >= min_visits)
    return out.withColumn("rate", (F.col("converting_visits") / F.col("visits")).cast("double"))


def bounce_rate_by_channel(inputs: Inputs) -> DataFrame:
    """Share of bounced records per channel; identical records count once.
    A bounce is one page viewed for under 15 seconds."""
    rules = as_rules(inputs.rules)
    bounced = (F.col("PageViews") == 1) & (F.col("VisitDuration") < 15)
    recs = distinct_records(inputs.visits, {"sources": channel_label(rules), "_b": bounced})
    out = recs.groupBy("sources").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.when(F.col("_b"), 1).otherwise(0)).cast("bigint").alias("bounces")
    )
    return out.withColumn("bounce_rate", (F.col("bounces") / F.col("visits")).cast("double"))


def engagement_by_region(inputs: Inputs) -> DataFrame:
    """Per served region: distinct (record, host row) pairs and the mean and
    spread of their depth and duration."""
    from visitmart.functions.urls import site_key

    hosts = bounded_broadcast(
        inputs.hosts.where(F.col("Host_type").isNotNull()).select(
            F.col("Host_type").alias("_hk"), F.col("Region_name").alias("_region"), F.col("Mrf").alias("_mrf")
        )
    )
    keyed = inputs.visits.withColumn("_sk", site_key(F.col("StartURL")))
    joined = keyed.join(hosts, keyed["_sk"] == hosts["_hk"]).drop("_sk")
    pairs = distinct_records(
        joined,
        {"Region_name": F.coalesce(F.col("_region"), F.lit("")), "PageViews": "PageViews", "VisitDuration": "VisitDuration"},
    )
    return pairs.groupBy("Region_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("PageViews").cast("double").alias("avg_page_views"),
        F.avg("VisitDuration").cast("double").alias("avg_duration"),
        F.stddev_pop("VisitDuration").cast("double").alias("sd_duration"),
        F.max("VisitDuration").cast("int").alias("max_duration"),
    )


PAID_RULES = (4, 5, 6, 8, 9)


def campaign_performance(
    inputs: Inputs, paid_rules: Iterable[int] = PAID_RULES, tracked: Iterable[int] = TRACKED_GOALS
) -> DataFrame:
    """Per raw (utm source, medium, campaign) of paid-channel visits to known
    sites: distinct visits, distinct converting visits, and tracked goal
    occurrences summed over distinct records."""
    rules = as_rules(inputs.rules)
    paid = sorted({r.label for r in rules if r.rule_no in set(paid_rules)})
    recs = distinct_records(
        matched_visits(inputs.visits, inputs.hosts).where(channel_label(rules).isin(paid)),
        {
            "source": "LastsignUTMSource",
            "medium": "LastsignUTMMedium",
            "campaign": "LastsignUTMCampaign",
            "VisitID": "VisitID",
            "_n": F.size(tracked_list(F.col("GoalsID"), tracked)),
        },
    )
    per_visit = recs.groupBy("source", "medium", "campaign", "VisitID").agg(
        F.max(F.when(F.col("_n") > 0, 1).otherwise(0)).alias("_c"), F.sum("_n").alias("_n")
    )
    return per_visit.groupBy("source", "medium", "campaign").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("_c").cast("bigint").alias("converting_visits"),
        F.sum("_n").cast("bigint").alias("goal_occurrences"),
    )


def heavy_clients_daily(inputs: Inputs, more_than: int = 30, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Known (ClientID, Date) pairs with more than ``more_than`` distinct
    visits, such as crawlers, with their converting visits."""
    v = inputs.visits.where(F.col("ClientID") != 0).select("ClientID", "Date", "VisitID", converts(tracked).alias("_c"))
    return per_visit_counts(v, ["ClientID", "Date"], F.col("_c")).where(F.col("visits") > more_than)


# Reference SQL (DuckDB) for the queries above.
_CONV = "len(list_filter(coalesce(GoalsID, []::BIGINT[]), lambda x: x IN (61240537, 61240611, 248900155, 248901372))) > 0"

CLIENT_VISIT_SUMMARY_SQL = f"""
SELECT ClientID, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN {_CONV} THEN VisitID END) AS converting_visits,
       count(*) AS records, min(Date) AS first_date, max(Date) AS last_date
FROM visits GROUP BY ClientID"""

CLIENT_FIRST_TOUCH_CHANNEL_SQL = (
    MART_CTES_SQL
    + """,
recs AS (SELECT ClientID, VisitID, Date, DateTime, sources, len(tracked) > 0 AS conv FROM labelled WHERE ClientID <> 0),
firsts AS (
  SELECT ClientID,
         min((DateTime, VisitID, sources, Date)) AS f,
         min(CASE WHEN conv THEN (DateTime, VisitID, sources, Date) END) AS fc
  FROM recs GROUP BY ClientID
)
SELECT f.ClientID, f.f[3] AS first_channel, f.fc[3] AS converting_channel,
       CAST(date_diff('day', f.f[4], f.fc[4]) AS INTEGER) AS days_to_convert,
       (SELECT count(DISTINCT r.VisitID) FROM recs r WHERE r.ClientID = f.ClientID AND r.DateTime < f.fc[1]) AS prior_visits
FROM firsts f WHERE f.fc IS NOT NULL"""
)

MONTHLY_NEW_VS_RETURNING_SQL = """
WITH cm AS (SELECT DISTINCT ClientID, CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month FROM visits WHERE ClientID <> 0),
f AS (SELECT ClientID, min(month) AS first_month FROM cm GROUP BY ClientID)
SELECT cm.month, count(*) AS active, count(*) FILTER (WHERE cm.month = f.first_month) AS new_clients,
       count(*) - count(*) FILTER (WHERE cm.month = f.first_month) AS returning
FROM cm JOIN f USING (ClientID) GROUP BY cm.month"""

CLIENT_COHORT_RETENTION_SQL = """
WITH cm AS (SELECT DISTINCT ClientID, year(Date) * 12 + month(Date) AS mi FROM visits WHERE ClientID <> 0),
f AS (SELECT ClientID, min(mi) AS first_mi FROM cm GROUP BY ClientID),
c AS (SELECT CAST((f.first_mi - 1) // 12 * 100 + (f.first_mi - 1) % 12 + 1 AS INTEGER) AS cohort,
             CAST(cm.mi - f.first_mi AS INTEGER) AS k, count(*) AS active
      FROM cm JOIN f USING (ClientID) GROUP BY ALL)
SELECT c.cohort, c.k, c.active, s.active AS cohort_size, c.active / s.active AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s.k = 0"""

GOAL_PAIR_COOCCURRENCE_SQL = """
WITH t AS (SELECT unnest([61240537, 61240611, 248900155, 248901372]::BIGINT[]) AS g),
p AS (SELECT a.g AS goal_a, b.g AS goal_b FROM t a JOIN t b ON a.g < b.g),
v AS (SELECT VisitID, list_filter(coalesce(GoalsID, []::BIGINT[]), lambda x: x IN (61240537, 61240611, 248900155, 248901372)) AS tl FROM visits)
SELECT p.goal_a, p.goal_b,
       (SELECT count(DISTINCT VisitID) FROM v WHERE list_contains(tl, p.goal_a) AND list_contains(tl, p.goal_b)) AS visits
FROM p"""

_MATCHED = "EXISTS (SELECT 1 FROM mrf_dict h WHERE h.Host_type = l.site_key)"

HOURLY_CONVERSION_RATE_SQL = (
    MART_CTES_SQL
    + f"""
SELECT CAST(hour(DateTime) AS INTEGER) AS hour, sources, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN len(tracked) > 0 THEN VisitID END) AS converting_visits,
       count(DISTINCT CASE WHEN len(tracked) > 0 THEN VisitID END) / count(DISTINCT VisitID) AS rate
FROM labelled l WHERE {_MATCHED} GROUP BY ALL"""
)

LANDING_PATH_CONVERSION_SQL = (
    MART_CTES_SQL
    + f"""
SELECT regexp_extract(CASE WHEN strpos(StartURL, '.ru/') > 0 THEN substr(StartURL, strpos(StartURL, '.ru/') + 4) ELSE '' END, '^[^?#]*', 0) AS path,
       count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN len(tracked) > 0 THEN VisitID END) AS converting_visits,
       count(DISTINCT CASE WHEN len(tracked) > 0 THEN VisitID END) / count(DISTINCT VisitID) AS rate
FROM labelled l WHERE {_MATCHED} GROUP BY 1 HAVING count(DISTINCT VisitID) >= 100"""
)

BOUNCE_RATE_BY_CHANNEL_SQL = (
    MART_CTES_SQL
    + """,
d AS (SELECT DISTINCT * EXCLUDE (record_no, site_key, tracked) FROM labelled)
SELECT sources, count(*) AS visits, count(*) FILTER (WHERE PageViews = 1 AND VisitDuration < 15) AS bounces,
       count(*) FILTER (WHERE PageViews = 1 AND VisitDuration < 15) / count(*) AS bounce_rate
FROM d GROUP BY sources"""
)

ENGAGEMENT_BY_REGION_SQL = (
    MART_CTES_SQL
    + """,
pairs AS (SELECT DISTINCT k.* EXCLUDE (record_no, site_key), h.Host_type, h.Region_name AS R, h.Mrf
          FROM site_keys k JOIN mrf_dict h ON h.Host_type = k.site_key)
SELECT coalesce(R, '') AS Region_name, count(*) AS visits, avg(PageViews) AS avg_page_views,
       avg(VisitDuration) AS avg_duration, stddev_pop(VisitDuration) AS sd_duration,
       max(VisitDuration) AS max_duration
FROM pairs GROUP BY 1"""
)

CAMPAIGN_PERFORMANCE_SQL = (
    MART_CTES_SQL
    + f""",
d AS (SELECT DISTINCT * EXCLUDE (record_no) FROM labelled l
      WHERE {_MATCHED} AND sources IN (SELECT label FROM channel_rules WHERE rule_no IN (4, 5, 6, 8, 9)))
SELECT LastsignUTMSource AS source, LastsignUTMMedium AS medium, LastsignUTMCampaign AS campaign,
       count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN len(tracked) > 0 THEN VisitID END) AS converting_visits,
       CAST(sum(len(tracked)) AS BIGINT) AS goal_occurrences
FROM d GROUP BY ALL"""
)

HEAVY_CLIENTS_DAILY_SQL = f"""
SELECT ClientID, Date, count(DISTINCT VisitID) AS visits,
       count(DISTINCT CASE WHEN {_CONV} THEN VisitID END) AS converting_visits
FROM visits WHERE ClientID <> 0 GROUP BY ALL HAVING count(DISTINCT VisitID) > 30"""
