"""Distinct visit records.

Several reports count identical records once. Finding identical rows needs a
shuffle; shuffling whole records (URLs can be thousands of characters) would
move the full table. Instead each record is keyed by its VisitID and a
96-bit digest of all its columns (xxHash64 and Murmur3, computed in the
JVM), and only the columns a report needs travel with the key. Identical
records share the key; two different copies of one visit collide with
probability about 2^-96, and only copies of the same VisitID are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe(df: DataFrame, name: str) -> list[Column]:
    """Hash inputs for one column that tell NULL apart from every value,
    also for NULL elements inside arrays (the hash functions skip NULLs)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.ArrayType):
        return [F.transform(c, lambda x: F.struct(x.isNull().alias("n"), x.alias("v"))), c.isNull()]
    return [c, c.isNull()]


def record_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 96-bit digest of the given columns (all by default), NULL-aware."""
    parts = [p for name in (columns or df.columns) for p in _null_safe(df, name)]
    return F.struct(F.xxhash64(*parts).alias("x"), F.hash(*parts).alias("m"))


def distinct_records(df: DataFrame, keep: dict[str, Column | str], key: str = "VisitID") -> DataFrame:
    """One row per distinct record of ``df``, with one column per entry of
    ``keep`` (name -> expression over the record). The expressions are
    evaluated before the shuffle; identical records give identical values."""
    exprs = [(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in keep.items()]
    keyed = df.select(F.col(key).alias("_key"), record_digest(df).alias("_digest"), *exprs)
    out = keyed.groupBy("_key", "_digest").agg(*[F.first(n).alias(n) for n in keep])
    return out.select(*keep)
