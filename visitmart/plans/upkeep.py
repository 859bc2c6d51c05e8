"""Upkeep of a stored mart: repairing days, erasing visitors, merging files.

Each job first finds the months that need work and rewrites only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.operators.channels import as_rules
from visitmart.operators.records import record_digest
from visitmart.plans.changes import MartFiles, finish_changes
from visitmart.plans.mart import mart_rows
from visitmart.plans.store import partition_counts, read_mart, rewrite_months, stored_months
from visitmart.schemas import MART_COLUMNS, MONTH_COLUMN
from visitmart.session import scratch_path
from visitmart.sources.tables import Inputs

STALE_DAYS = "Date DATE, rows_removed BIGINT, rows_added BIGINT, rows_after BIGINT"


def _day_prints(rows: DataFrame, side: str) -> DataFrame:
    """A fingerprint of each day's rows that does not depend on their order. Sums
    of digests tell multisets apart and are combined before the shuffle."""
    digest = record_digest(rows, MART_COLUMNS)
    parts = rows.select("Date", digest["x"].alias("x"), digest["m"].alias("m"))
    exact = "decimal(38,0)"
    prints = parts.groupBy("Date").agg(F.count("*").alias("n"), F.sum(F.col("x").cast(exact)).alias("x"), F.sum(F.col("m").cast(exact)).alias("m"))
    return prints.select("Date", F.struct("n", "x", "m").alias(side))


def _day_differences(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per Date: rows only in ``stored``, rows only in ``current``, and all current
    rows. Rows are matched as a multiset."""

    def counted(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("Date", record_digest(rows, MART_COLUMNS).alias("digest")).agg(F.count("*").alias(side))

    both = counted(stored, "old").join(counted(current, "new"), ["Date", "digest"], "full_outer").na.fill(0, ["old", "new"])
    return both.groupBy("Date").agg(
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
        F.sum("new").alias("rows_after"),
    )


def repair_stale_days(spark: SparkSession, inputs: Inputs, target: str) -> DataFrame:
    """Bring the days of the mart up to date whose rows differ from those that the
    inputs give now, and return these days with the numbers of rows that changed.

    All days are compared by fingerprints, so only a few numbers per day are
    shuffled. Rows are matched one by one, and rebuilt, for stale days alone. Months
    without a stale day stay as they are. A second run finds no stale day.
    """
    finish_changes(spark, target)
    rules = as_rules(inputs.rules)
    current = mart_rows(inputs.visits, inputs.hosts, inputs.goals, rules)
    old, new = _day_prints(read_mart(spark, target), "old"), _day_prints(current, "new")
    differing = old.join(new, "Date", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("Date")
    days = sorted(r[0] for r in differing.collect())
    if not days:
        return spark.createDataFrame([], STALE_DAYS)
    stale = F.col("Date").isin(days)
    months = sorted({d.year * 100 + d.month for d in days})
    fresh = mart_rows(inputs.visits.where(stale), inputs.hosts, inputs.goals, rules)
    stored = read_mart(spark, target, keep_month=True).where(F.col(MONTH_COLUMN).isin(months) & stale)
    report = scratch_path(spark, "stale-days")
    _day_differences(stored, fresh).write.parquet(report)
    rewrite_months(
        spark, target, months, lambda rows: rows.where(~stale).unionByName(fresh, allowMissingColumns=True)
    )
    return spark.read.schema(STALE_DAYS).parquet(report)


def erase_clients(spark: SparkSession, visits: DataFrame, clients: DataFrame, target: str) -> str:
    """Erase all rows of the visits of given clients from the mart.

    ``clients`` has the column ``ClientID``. The mart holds no client ids, so the
    ids of their visits come from ``visits``: a visit is erased if any of its
    records names one of the clients. ClientID 0 means an unknown client and erases
    nothing. Only months with such rows are rewritten, and no stored file of the
    mart keeps a row of them.
    """
    listed = clients.where("ClientID <> 0").select("ClientID").distinct()
    folder = scratch_path(spark, "erased-visits")
    visits.select("VisitID", "ClientID").join(listed, "ClientID", "left_semi").select("VisitID").distinct().write.parquet(folder)
    erased = spark.read.parquet(folder)

    def months() -> list[int]:
        found = read_mart(spark, target, keep_month=True).select(MONTH_COLUMN, "VisitID").join(erased, "VisitID", "left_semi")
        return [r[0] for r in found.select(MONTH_COLUMN).distinct().collect()]

    rewrite_months(spark, target, months, lambda rows: rows.join(erased, "VisitID", "left_anti"))
    MartFiles(spark, folder).remove(folder)
    return target


def _files_wanted(size: int, file_bytes: int) -> int:
    return 1 if size < file_bytes else -(-size // file_bytes)


def compact_mart(spark: SparkSession, target: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the many small files of a mart's months into few, sorted by Date.

    A month smaller than ``file_bytes`` becomes one file, a larger one as many files
    of about that size as it needs, of which each spans the whole month. Months that
    are in order are left as they are. The new files take the place of the old ones
    only if they hold as many rows. Returns for each month its ``rows``, ``files``,
    and ``unsorted``, the neighbouring rows of a file whose Date decreases.
    """
    finish_changes(spark, target)
    files = MartFiles(spark, target)

    def sizes() -> dict[int, dict[str, int]]:
        return {m: files.sizes(f"{files.target}/{MONTH_COLUMN}={m}") for m in stored_months(spark, target)}

    def scattered() -> set[int]:
        return {m for m, s in sizes().items() if len(s) > _files_wanted(sum(s.values()), file_bytes)}

    def write(rows: DataFrame, path: str) -> None:
        found, first, starts = sizes(), 0, []
        for month, stored in found.items():
            parts = _files_wanted(sum(stored.values()), file_bytes)
            starts.append((month, first, parts))
            first += parts
        place = F.lit(0)
        for month, start, parts in starts:
            share = F.pmod(F.xxhash64("VisitID", "GoalID", "Region_name"), F.lit(parts)).cast("int")
            place = F.when(F.col(MONTH_COLUMN) == month, F.lit(start) + share).otherwise(place)
        spread = rows.repartitionById(max(first, 1), place).sortWithinPartitions(MONTH_COLUMN, "Date")
        spread.write.partitionBy(MONTH_COLUMN).parquet(path)
        count = {r[0]: r[1] for r in rows.groupBy(MONTH_COLUMN).count().collect()}
        stored = spark.read.parquet(path).groupBy(MONTH_COLUMN).count()
        if count != {r[0]: r[1] for r in stored.collect()}:
            raise RuntimeError(f"the merged files of {target} do not hold the rows of the old ones")

    todo = scattered()
    others = set(stored_months(spark, target)) - todo
    if others:  # the months to merge are sorted anyway, so only these are read for their order
        unsorted = partition_counts(spark, target, others).where("unsorted > 0").select("month")
        todo |= {r["month"] for r in unsorted.collect()}
    while todo:  # merged rows take less room, so a month may need fewer files than its old size told
        rewrite_months(spark, target, sorted(todo), lambda rows: rows, write)
        todo = scattered()
    counts = partition_counts(spark, target).select("month", "rows", "unsorted")
    found = spark.createDataFrame([(m, len(s)) for m, s in sizes().items()], "month INT, files BIGINT")
    return counts.join(found, "month").select("month", "rows", "files", "unsorted")
