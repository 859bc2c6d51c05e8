"""New channel rules, suggested by what unlabelled visits have in common."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.operators.channels import as_rules, label_channel
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.schemas import RULE_COLUMNS

TESTS = list(RULE_COLUMNS)


def _sets(size: int) -> list[tuple[str, ...]]:
    return list(combinations(TESTS, size))


def _only(tests: tuple[str, ...], count: str) -> Column:
    return F.struct(*(F.col(t).alias(t) if t in tests else F.lit(None).cast("string").alias(t) for t in TESTS), F.col(count).alias(count))


def suggest_channel_rules(visits: DataFrame, rules: DataFrame, percent: int = 1) -> DataFrame:
    """Rules that would each move at least ``percent`` of the visit records that no
    rule but the last one labels.

    A rule demands one exact value in one to five of the channel columns: the
    columns ``traffic`` to ``engine`` hold the values, NULL for no test, and
    ``records`` how many records it moves. Of rules that move the same records only
    the one with the most tests is returned. Records are first counted by their
    values, so the combinations are formed for distinct values and not for visits.
    """
    ordered = as_rules(rules)
    rest = label_channel(visits.select(*RULE_COLUMNS.values()), ordered).where(F.col("sources") == ordered[-1].label)
    values = rest.groupBy(*(F.nullif(c, F.lit("")).alias(t) for t, c in RULE_COLUMNS.items())).agg(F.count("*").alias("n"))

    tests = [s for size in range(1, len(TESTS) + 1) for s in _sets(size)]
    filled = [F.when(reduce(Column.__and__, (F.col(t).isNotNull() for t in s)), _only(s, "n")) for s in tests]
    moved = values.select(F.explode(F.filter(F.array(*filled), lambda s: s.isNotNull())).alias("s")).select("s.*")
    moved = moved.groupBy(*TESTS).agg(F.sum("n").alias("records"))
    total = values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    often = moved.join(F.broadcast(total), F.col("records") * 100 >= F.col("total") * percent).drop("total")

    # A rule that moves no more records than one with a further test says less.
    fewer = [
        F.when(F.col(left).isNotNull(), _only(tuple(t for t in TESTS if t != left), "records")) for left in TESTS
    ]
    implied = often.select(F.explode(F.filter(F.array(*fewer), lambda s: s.isNotNull())).alias("s")).select("s.*").distinct()
    same = reduce(Column.__and__, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*TESTS, "records"]))
    return often.alias("a").join(implied.alias("b"), same, "left_anti").select(*TESTS, "records")


# Reference SQL (DuckDB): every set of tests is a number of five bits.
SUGGEST_CHANNEL_RULES_SQL = (
    MART_CTES_SQL
    + """, rest AS (
  SELECT nullif(LastsignTrafficSource, '') AS t, nullif(LastSocialNetwork, '') AS s, nullif(LastsignUTMSource, '') AS u,
         nullif(LastsignUTMMedium, '') AS m, nullif(LastAdvEngine, '') AS e
  FROM labelled WHERE sources = (SELECT arg_max(label, rule_no) FROM channel_rules)
), moved AS (
  SELECT bits, CASE WHEN bits & 1 > 0 THEN t END AS traffic, CASE WHEN bits & 2 > 0 THEN s END AS social,
         CASE WHEN bits & 4 > 0 THEN u END AS source, CASE WHEN bits & 8 > 0 THEN m END AS medium,
         CASE WHEN bits & 16 > 0 THEN e END AS engine, count(*) AS records
  FROM rest CROSS JOIN (SELECT unnest(range(1, 32)) AS bits)
  WHERE (bits & 1 = 0 OR t IS NOT NULL) AND (bits & 2 = 0 OR s IS NOT NULL) AND (bits & 4 = 0 OR u IS NOT NULL)
    AND (bits & 8 = 0 OR m IS NOT NULL) AND (bits & 16 = 0 OR e IS NOT NULL)
  GROUP BY ALL
)
SELECT traffic, social, source, medium, engine, records FROM moved a
WHERE records * 100 >= (SELECT count(*) FROM rest) AND NOT EXISTS (
  SELECT 1 FROM moved b WHERE b.bits <> a.bits AND b.bits & a.bits = a.bits AND b.records = a.records
    AND (a.traffic IS NULL OR a.traffic = b.traffic) AND (a.social IS NULL OR a.social = b.social)
    AND (a.source IS NULL OR a.source = b.source) AND (a.medium IS NULL OR a.medium = b.medium)
    AND (a.engine IS NULL OR a.engine = b.engine))"""
)
