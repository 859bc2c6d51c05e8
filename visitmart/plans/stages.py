"""The mart's stages, each usable on its own (for inspection and tests)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.urls import site_key
from visitmart.operators.channels import label_channel
from visitmart.operators.goals import explode_tracked_goals, name_goal_rows, with_tracked_goals
from visitmart.operators.regions import attach_region
from visitmart.plans.mart import MART_CTES_SQL, visits_in_date_range
from visitmart.schemas import TRACKED_GOALS
from visitmart.sources.tables import Inputs


def site_keys(inputs: Inputs) -> DataFrame:
    """Each visit record with the site key the host join uses."""
    return inputs.visits.select("VisitID", "StartURL", site_key(F.col("StartURL")).alias("site_key"))


def regions(inputs: Inputs) -> DataFrame:
    """Visit records joined to every host row matching their site key."""
    v = inputs.visits.select("VisitID", "Date", "StartURL")
    return attach_region(v, inputs.hosts).select("VisitID", "Date", "Host_type", "Region_name", "Mrf")


def channels(inputs: Inputs) -> DataFrame:
    """Each visit record with its channel label."""
    return label_channel(inputs.visits, inputs.rules).select("VisitID", "sources")


def tracked_goals(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Each visit record with its tracked goal ids (``GoalIDs``)."""
    return with_tracked_goals(inputs.visits, tracked).select("VisitID", "GoalIDs")


def goal_rows(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """One row per tracked goal occurrence of each record, or goal 0."""
    return explode_tracked_goals(inputs.visits.select("VisitID", "Date", "GoalsID"), tracked).select(
        "VisitID", "Date", "GoalID"
    )


def named_goal_rows(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Goal rows with the catalog's goal names."""
    return name_goal_rows(goal_rows(inputs, tracked), inputs.goals).select("VisitID", "GoalID", "Goal_name")


def visits_between(inputs: Inputs, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Visit records dated in ``[start, end]``, all columns."""
    return visits_in_date_range(inputs.visits, start, end)


# Reference SQL (DuckDB) of each stage, over the tables as views.
SITE_KEY_OF_VISITS_SQL = MART_CTES_SQL + "\nSELECT VisitID, StartURL, site_key FROM site_keys"

REGION_OF_VISITS_SQL = (
    MART_CTES_SQL
    + """
SELECT k.VisitID, k.Date, h.Host_type, coalesce(h.Region_name, '') AS Region_name, coalesce(h.Mrf, '') AS Mrf
FROM site_keys k JOIN mrf_dict h ON h.Host_type = k.site_key"""
)

CHANNEL_OF_VISITS_SQL = MART_CTES_SQL + "\nSELECT VisitID, sources FROM labelled"

TRACKED_GOALS_OF_VISITS_SQL = MART_CTES_SQL + "\nSELECT VisitID, tracked AS GoalIDs FROM labelled"

EXPLODE_TRACKED_GOALS_SQL = (
    MART_CTES_SQL
    + """
SELECT VisitID, Date, unnest(CASE WHEN len(tracked) > 0 THEN tracked ELSE [0::BIGINT] END) AS GoalID
FROM labelled"""
)

NAME_GOAL_ROWS_SQL = (
    MART_CTES_SQL
    + """
SELECT e.VisitID, e.GoalID, coalesce(g.Goal_name, '') AS Goal_name
FROM (SELECT VisitID, unnest(CASE WHEN len(tracked) > 0 THEN tracked ELSE [0::BIGINT] END) AS GoalID
      FROM labelled) e
LEFT JOIN goals g ON g.Goal_id = e.GoalID"""
)

VISITS_IN_DATE_RANGE_SQL = """
SELECT * FROM visits WHERE Date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""

CONVERSION_MART_RANGE_SQL = (
    MART_CTES_SQL
    + """
SELECT VisitID, Date, GoalID, sources, Region_name, Host_type, Mrf, Goal_name FROM mart_rows
WHERE Date BETWEEN DATE '2024-02-01' AND DATE '2024-03-15'"""
)
