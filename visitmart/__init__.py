"""visitmart: a web-analytics conversion mart built on Spark DataFrames.

Visits exported from a web counter are assigned to a regional site by their
landing URL, labelled with a marketing channel by ordered rules, expanded into
one row per tracked conversion goal, named from the goal catalog, and stored
as a Parquet table partitioned by month and sorted by date.

The package is organised as:

* ``schemas``     declared input and output schemas
* ``sources``     readers for the four input tables and the stored mart
* ``functions``   Column-level building blocks (site key, channel rules, goals)
* ``operators``   DataFrame-level steps (region join, channel labels, goal rows)
* ``plans``       end-to-end jobs: mart builds, mart maintenance, reports
* ``streaming``   Structured Streaming versions of the mart and live counts
"""

from visitmart.schemas import (
    CHANNEL_RULES_SCHEMA,
    GOALS_SCHEMA,
    HOSTS_SCHEMA,
    MART_COLUMNS,
    MART_SCHEMA,
    TRACKED_GOALS,
    VISITS_SCHEMA,
)

__all__ = [
    "CHANNEL_RULES_SCHEMA",
    "GOALS_SCHEMA",
    "HOSTS_SCHEMA",
    "MART_COLUMNS",
    "MART_SCHEMA",
    "TRACKED_GOALS",
    "VISITS_SCHEMA",
]
