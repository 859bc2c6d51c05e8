"""The conversion mart as one lazy plan.

For every visit record (repeats included), every host row matching its site
key, every tracked goal occurrence (or a single goal 0) and every catalog row
of that goal (or none, named ``''``), one row of eight columns:
``VisitID, Date, GoalID, sources, Region_name, Host_type, Mrf, Goal_name``.

Physical shape: a single scan of the visit columns the mart needs, a
broadcast hash join with the host dictionary, the channel ``CASE WHEN`` and
the goal filter evaluated once per visit, a ``Generate`` for the goal rows,
and a broadcast hash join with the goal catalog. There is no shuffle: the
plan scales with the number of scan tasks, and a hot site or client cannot
skew it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.channels import ChannelRule
from visitmart.functions.dates import parse_date
from visitmart.operators.channels import label_channel
from visitmart.operators.goals import explode_tracked_goals, name_goal_rows
from visitmart.operators.regions import attach_region
from visitmart.schemas import MART_SCHEMA, RULE_COLUMNS, TRACKED_GOALS

# Visit columns the mart reads; everything else is pruned from the scan.
MART_INPUT_COLUMNS = ["VisitID", "Date", "StartURL", "GoalsID", *RULE_COLUMNS.values()]


def _not_null(column: str) -> Column:
    """The column, or a runtime error if a row holds NULL in it.

    The check rides along in the same projection, so it costs no extra pass;
    a job that would store a NULL fails before its output is committed.
    """
    return F.coalesce(
        F.col(column), F.raise_error(F.lit(f"conversion mart: NULL in column {column}"))
    ).alias(column)


def conform(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast the eight mart columns in their declared order, and then
    the columns to ``keep``, failing at run time on any NULL in the eight."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields], *keep)
    return typed.select(*[_not_null(f.name) for f in MART_SCHEMA.fields], *keep)


def visits_in_date_range(visits: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Visit records with ``start <= Date <= end``; both dates are validated
    first, and a reversed range gives no rows. The predicate reaches the
    Parquet scan, and a month-partitioned source is pruned by it."""
    lo = parse_date(start, "start")
    hi = parse_date(end, "end")
    return visits.where(F.col("Date").between(F.lit(lo), F.lit(hi)))


def mart_rows(
    visits: DataFrame,
    hosts: DataFrame,
    goals: DataFrame,
    rules: DataFrame | Sequence[ChannelRule],
    tracked: Iterable[int] = TRACKED_GOALS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The mart rows of ``visits`` as a lazy DataFrame (see module doc), with
    the visit columns to ``keep`` beside them."""
    v = visits.select(*MART_INPUT_COLUMNS, *keep)
    v = attach_region(v, hosts)
    v = label_channel(v, rules)
    v = explode_tracked_goals(v.drop("StartURL", *RULE_COLUMNS.values()), tracked)
    v = name_goal_rows(v, goals)
    return conform(v, keep)


# Reference SQL (DuckDB) for the mart stages, written independently of the
# DataFrame code: the rules are evaluated by joining every visit to every
# rule row instead of compiling them, which is fine for a test oracle over
# small tables. Visit records are told apart by their position in the table.
VISIT_RECORDS_SQL = """
visit_records AS (
  SELECT *, row_number() OVER () AS record_no FROM visits
)"""

SITE_KEYS_SQL = """
site_keys AS (
  SELECT v.*,
    CASE WHEN StartURL IS NULL THEN NULL ELSE substring(
      StartURL,
      strpos(StartURL, '://') + 3,
      CASE WHEN strpos(StartURL, '.ru/') >= strpos(StartURL, '://')
           THEN strpos(StartURL, '.ru/') - strpos(StartURL, '://')
           ELSE greatest(length(StartURL) - (strpos(StartURL, '://') + 2)
                         + (strpos(StartURL, '.ru/') - strpos(StartURL, '://')), 0)
      END)
    END AS site_key
  FROM visit_records v
)"""

RULE_TESTS_SQL = """
rule_tests AS (
  SELECT k.record_no, r.rule_no, r.label,
    CASE WHEN r.mode = 'all' THEN
         (r.traffic IS NULL OR regexp_matches(coalesce(k.LastsignTrafficSource, ''), r.traffic))
     AND (r.social  IS NULL OR regexp_matches(coalesce(k.LastSocialNetwork, ''), r.social))
     AND (r.source  IS NULL OR regexp_matches(coalesce(k.LastsignUTMSource, ''), r.source))
     AND (r.medium  IS NULL OR regexp_matches(coalesce(k.LastsignUTMMedium, ''), r.medium))
     AND (r.engine  IS NULL OR regexp_matches(coalesce(k.LastAdvEngine, ''), r.engine))
    ELSE
         coalesce(r.traffic IS NOT NULL AND regexp_matches(coalesce(k.LastsignTrafficSource, ''), r.traffic), false)
      OR coalesce(r.social  IS NOT NULL AND regexp_matches(coalesce(k.LastSocialNetwork, ''), r.social), false)
      OR coalesce(r.source  IS NOT NULL AND regexp_matches(coalesce(k.LastsignUTMSource, ''), r.source), false)
      OR coalesce(r.medium  IS NOT NULL AND regexp_matches(coalesce(k.LastsignUTMMedium, ''), r.medium), false)
      OR coalesce(r.engine  IS NOT NULL AND regexp_matches(coalesce(k.LastAdvEngine, ''), r.engine), false)
    END AS passes
  FROM site_keys k CROSS JOIN channel_rules r
)"""

CHANNELS_SQL = """
channels AS (
  SELECT record_no, arg_min(label, rule_no) AS sources
  FROM rule_tests WHERE passes GROUP BY record_no
)"""

LABELLED_SQL = """
labelled AS (
  SELECT k.*, c.sources,
    list_filter(coalesce(k.GoalsID, []::BIGINT[]),
                lambda x: x IN (61240537, 61240611, 248900155, 248901372)) AS tracked
  FROM site_keys k JOIN channels c USING (record_no)
)"""

MART_ROWS_SQL = """
mart_rows AS (
  SELECT e.VisitID, e.Date, e.GoalID, e.sources,
         coalesce(h.Region_name, '') AS Region_name, h.Host_type,
         coalesce(h.Mrf, '') AS Mrf, coalesce(g.Goal_name, '') AS Goal_name,
         e.record_no
  FROM (
    SELECT l.*, unnest(CASE WHEN len(l.tracked) > 0 THEN l.tracked ELSE [0::BIGINT] END) AS GoalID
    FROM labelled l
  ) e
  JOIN mrf_dict h ON h.Host_type = e.site_key
  LEFT JOIN goals g ON g.Goal_id = e.GoalID
)"""

MART_CTES_SQL = "WITH " + ",".join(
    [VISIT_RECORDS_SQL, SITE_KEYS_SQL, RULE_TESTS_SQL, CHANNELS_SQL, LABELLED_SQL, MART_ROWS_SQL]
)

CONVERSION_MART_SQL = (
    MART_CTES_SQL
    + """
SELECT VisitID, Date, GoalID, sources, Region_name, Host_type, Mrf, Goal_name FROM mart_rows
"""
)

# The same stages over the records of visit_feed.
FEED_CTES_SQL = MART_CTES_SQL.replace("FROM visits", "FROM visit_feed")
