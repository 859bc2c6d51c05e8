"""Tracked goals of visits: filtering, expansion into rows, naming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.goals import goal_row_ids, tracked_list
from visitmart.operators.dimensions import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast
from visitmart.schemas import TRACKED_GOALS


def with_tracked_goals(
    visits: DataFrame, tracked: Iterable[int] = TRACKED_GOALS, column: str = "GoalIDs"
) -> DataFrame:
    """Add ``column``: the visit's tracked goal ids in order, repeats kept,
    an empty array when there are none. No visit is dropped."""
    return visits.withColumn(column, tracked_list(F.col("GoalsID"), tracked))


def explode_tracked_goals(
    visits: DataFrame, tracked: Iterable[int] = TRACKED_GOALS, column: str = "GoalID"
) -> DataFrame:
    """One row per tracked goal occurrence of each visit, or a single row
    with goal ``0`` when it reached none. Rows per visit:
    ``max(1, tracked occurrences)``."""
    keep = [c for c in visits.columns if c != column]
    with_list = visits.select(*keep, tracked_list(F.col("GoalsID"), tracked).alias("_tracked"))
    return with_list.select(*keep, F.explode(goal_row_ids(F.col("_tracked"))).alias(column))


def name_goal_rows(
    rows: DataFrame, goals: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add ``Goal_name`` to rows holding a ``GoalID``.

    Each row pairs with every catalog row of its id (a left join), a row
    without one gets ``''``, and a NULL name becomes ``''``. Goal 0 takes the
    name of a catalog row with id 0 when there is one.
    """
    dim = bounded_broadcast(
        goals.select(
            F.col("Goal_id").alias("_goal_key"),
            F.coalesce(F.col("Goal_name"), F.lit("")).alias("_goal_name"),
        ).where(F.col("_goal_key").isNotNull()),
        max_broadcast_rows,
    )
    joined = rows.join(dim, rows["GoalID"] == dim["_goal_key"], "left")
    return joined.withColumn("Goal_name", F.coalesce(F.col("_goal_name"), F.lit(""))).drop(
        "_goal_key", "_goal_name"
    )
