"""Joining small dimension tables.

The host dictionary and the goal catalog hold tens of rows whatever the
number of visits, so the fact side should never be shuffled to join them.
Broadcasting is still only done behind a measured bound: the dimension is
counted with ``limit(max_rows + 1)`` (a tiny job whatever its real size), and
beyond the bound the plain DataFrame is returned, which Spark joins by
shuffle (sort-merge, with adaptive skew splitting of hot keys).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which a table is broadcast to every executor. A row
# of these dimensions is well under 1 KiB, so the bound keeps a broadcast
# under a few tens of MiB.
DEFAULT_MAX_BROADCAST_ROWS = 50_000


_checked: dict[tuple[int, int], bool] | None = None


@contextmanager
def reuse_size_checks() -> Iterator[None]:
    """Within the block, measure each distinct dimension plan only once.

    Jobs that build the same plan many times (one month after another) use
    it so that the bound is not re-counted for every month; outside such a
    block every call measures afresh.
    """
    global _checked
    outer = _checked
    _checked = {} if outer is None else outer
    try:
        yield
    finally:
        _checked = outer


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows."""
    key = (dim.semanticHash(), max_rows) if _checked is not None else None
    if key is not None and key in _checked:
        small = _checked[key]
    else:
        small = dim.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _checked[key] = small
    return F.broadcast(dim) if small else dim
