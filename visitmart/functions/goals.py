"""Goal lists of a visit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitmart.schemas import TRACKED_GOALS

def _empty_ids() -> Column:
    return F.array().cast(T.ArrayType(T.LongType()))


def tracked_list(goals: Column | str, tracked: Iterable[int] = TRACKED_GOALS) -> Column:
    """The elements of a goal-id array that are tracked, in order and with
    repeats kept. A NULL array gives an empty one, never NULL."""
    g = F.col(goals) if isinstance(goals, str) else goals
    ids = [int(i) for i in tracked]
    return F.coalesce(F.filter(g, lambda x: x.isin(ids)), _empty_ids())


def goal_row_ids(tracked: Column) -> Column:
    """Ids to emit one mart row each: the tracked list, or ``[0]`` if empty."""
    return F.when(F.size(tracked) > 0, tracked).otherwise(F.array(F.lit(0).cast("bigint")))
