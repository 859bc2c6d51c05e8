"""Storing and maintaining the conversion mart as a Parquet table.

Layout: one folder per month (``month=yyyymm``), rows sorted by ``Date``
inside every file, so date filters prune whole months and Parquet row-group
statistics skip the rest.

The write shuffles once, by month, through a *rebalance* exchange: adaptive
execution splits a large month into several similarly sized tasks (each
writing its own sorted file) and merges small months, so neither a month of
terabytes nor a hot day becomes a single straggler task.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import month_key, month_of, month_range, parse_date
from visitmart.plans.changes import add_to_mart, finish_changes, replace_in_mart
from visitmart.plans.mart import MART_CTES_SQL, mart_rows, visits_in_date_range
from visitmart.schemas import DELIVERY_COLUMN, MART_COLUMNS, MONTH_COLUMN, STORED_MART_SCHEMA
from visitmart.operators.channels import as_rules
from visitmart.sources.tables import Inputs

_MONTH_DIR = re.compile(r"month=(\d{6})")


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"target already exists: {dst}")
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def stored_months(spark: SparkSession, path: str) -> list[int]:
    """Months with a partition folder in a stored mart, from one listing of
    the table's top folder (no data file is listed or read)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    months = []
    for status in fs.listStatus(hpath):
        m = _MONTH_DIR.fullmatch(status.getPath().getName())
        if status.isDirectory() and m:
            months.append(int(m.group(1)))
    return sorted(months)


# ---------------------------------------------------------------- layout


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, month_key(F.col("Date")))


def monthly_layout(rows: DataFrame) -> DataFrame:
    """Mart rows with their month, grouped by month and sorted by Date within
    each task, ready for ``partitionBy(month)``."""
    delivery = [DELIVERY_COLUMN] if DELIVERY_COLUMN in rows.columns else []
    return (
        with_month(rows.select(*MART_COLUMNS, *delivery))
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, "Date")
    )


def write_months(rows: DataFrame, path: str) -> None:
    """Store rows in the mart's layout at an unused path."""
    monthly_layout(rows).write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(path)


def in_one_file(rows: DataFrame) -> DataFrame:
    """A small result, to be written as one file. Its groups are still counted by
    many tasks: ``coalesce(1)`` would make one task run all partitions before it,
    and hold the memory of each."""
    return rows.repartition(1)


def create_mart_table(spark: SparkSession, rows: DataFrame, target: str) -> str:
    """Store ``rows`` as a new mart table at ``target``.

    Fails if ``target`` exists and leaves it unchanged. Rows are written to a
    staging folder beside the target and moved into place only after the
    whole job succeeded, so a failing job (a NULL in an output column, a lost
    executor beyond retries) leaves no table behind.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"mart table already exists: {target}")
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    try:
        write_months(rows, staging)
        _rename(spark, staging, target)
    finally:
        _remove_own(spark, staging)
    return target


# ---------------------------------------------------------------- reads


def read_mart(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    keep_month: bool = False,
) -> DataFrame:
    """Read a stored mart with its declared schema, optionally for an
    inclusive date range.

    The range becomes a predicate on the ``month`` partition column as well
    as on ``Date``: Spark lists and reads only the overlapping month folders
    (``PartitionFilters``), and row groups by their ``Date`` statistics. An
    empty table, a reversed range or a range without rows gives an empty
    DataFrame with the same schema.
    """
    df = spark.read.schema(STORED_MART_SCHEMA).parquet(path)
    if start is not None or end is not None:
        lo = parse_date(start, "start") if start is not None else None
        hi = parse_date(end, "end") if end is not None else None
        if lo is not None:
            df = df.where((F.col(MONTH_COLUMN) >= month_of(lo)) & (F.col("Date") >= F.lit(lo)))
        if hi is not None:
            df = df.where((F.col(MONTH_COLUMN) <= month_of(hi)) & (F.col("Date") <= F.lit(hi)))
    return df if keep_month else df.select(*MART_COLUMNS)


# ---------------------------------------------------------------- builds


def build_mart(spark: SparkSession, inputs: Inputs, target: str) -> str:
    """Build the mart from all visit history into the new table ``target``."""
    return create_mart_table(spark, mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules), target)


def build_mart_range(
    spark: SparkSession, inputs: Inputs, target: str, start: dt.date | str, end: dt.date | str
) -> str:
    """Build the mart rows of visits with ``start <= Date <= end`` into the
    new staging table ``target``; the main mart is never touched. Both dates
    are validated before anything is written; a reversed range creates an
    empty table."""
    lo, hi = parse_date(start, "start"), parse_date(end, "end")
    visits = visits_in_date_range(inputs.visits, lo, hi)
    return create_mart_table(spark, mart_rows(visits, inputs.hosts, inputs.goals, inputs.rules), target)


def rewrite_months(
    spark: SparkSession,
    target: str,
    months: Iterable[int] | Callable[[], Iterable[int]],
    new_rows: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, str], None] = write_months,
) -> None:
    """Replace whole months of the mart by ``new_rows`` of what they hold now.

    The new rows are stored in full before anything changes, other months are
    not touched, and rows that are added meanwhile stay. Run one such job at a
    time (see :mod:`visitmart.plans.changes`).
    """
    chosen: list[int] = []

    def choose() -> list[int]:
        chosen[:] = months() if callable(months) else months
        return chosen

    def store(path: str) -> None:
        current = spark.read.schema(STORED_MART_SCHEMA).parquet(target).where(F.col(MONTH_COLUMN).isin(chosen))
        write(new_rows(current), path)

    replace_in_mart(spark, target, store, choose)


def apply_range(
    spark: SparkSession, inputs: Inputs, target: str, start: dt.date | str, end: dt.date | str
) -> str:
    """Refresh an existing mart for ``[start, end]``: rows dated in the range
    are replaced by freshly built ones, every other row is kept.

    Only the months the range touches are rewritten. Their new content (kept
    out-of-range rows plus fresh rows) is first stored completely, then swapped
    in month by month. A rerun after a stop finishes an open swap before it
    reads the mart, so no kept row is lost.
    """
    lo, hi = parse_date(start, "start"), parse_date(end, "end")
    if lo > hi:
        return target
    fresh = mart_rows(visits_in_date_range(inputs.visits, lo, hi), inputs.hosts, inputs.goals, inputs.rules)
    _replace_range(spark, target, lo, hi, fresh)
    return target


def _replace_range(spark: SparkSession, target: str, lo: dt.date, hi: dt.date, fresh: DataFrame) -> None:
    outside = ~F.col("Date").between(F.lit(lo), F.lit(hi))
    rewrite_months(
        spark,
        target,
        month_range(lo, hi),
        lambda current: current.where(outside).unionByName(fresh, allowMissingColumns=True),
    )


def promote_staging(
    spark: SparkSession, staging: str, target: str, start: dt.date | str, end: dt.date | str
) -> str:
    """Put a checked staging table live: its rows replace those of the mart
    ``target`` dated in ``[start, end]``, exactly as they are staged.

    A staging table with other columns or with a row dated outside the range is
    refused before anything changes. It is only read, so it stays available
    until the mart is complete and after. An empty one empties the range.
    """
    lo, hi = parse_date(start, "start"), parse_date(end, "end")
    if set(MART_COLUMNS) - set(spark.read.option("basePath", staging).parquet(staging).columns):
        raise ValueError(f"{staging} lacks columns of the mart")
    in_range = F.col("Date").between(F.lit(lo), F.lit(hi))
    staged = read_mart(spark, staging)
    if staged.where(~F.coalesce(in_range, F.lit(False))).limit(1).count():
        raise ValueError(f"{staging} has rows dated outside {lo} to {hi}")
    if lo > hi:
        return target
    _replace_range(spark, target, lo, hi, staged)
    return target


def build_catalog_mart(spark: SparkSession, visits: str, hosts: str, goals: str, rules: str, target: str) -> str:
    """Build the mart from named catalog tables into the new table ``target``.

    Fails if a table or view of that name exists. Spark registers the table
    only after all its rows are stored, so a failed build leaves none behind.
    """
    rows = mart_rows(*map(spark.table, (visits, hosts, goals, rules)))
    if spark.catalog.tableExists(target):
        raise FileExistsError(f"table or view already exists: {target}")
    monthly_layout(rows).write.mode("errorifexists").partitionBy(MONTH_COLUMN).saveAsTable(target)
    return target


def last_built_date(spark: SparkSession, target: str) -> dt.date | None:
    """Largest Date stored in a mart, reading the newest month folders only
    (normally just the last one)."""
    for month in reversed(stored_months(spark, target)):
        last = (
            spark.read.schema(STORED_MART_SCHEMA).parquet(target)
            .where(F.col(MONTH_COLUMN) == month)
            .agg(F.max("Date"))
            .first()[0]
        )
        if last is not None:
            return last
    return None


def append_new_days(spark: SparkSession, inputs: Inputs, target: str) -> str:
    """Append the mart rows of visits dated after the mart's last built date.

    Nothing else changes, and a second run finds no later dates and adds
    nothing. An empty or missing mart takes all dates. Days that a stopped run
    left half added are completed first.
    """
    finish_changes(spark, target)
    d0 = last_built_date(spark, target)
    visits = inputs.visits if d0 is None else inputs.visits.where(F.col("Date") > F.lit(d0))
    rows = mart_rows(visits, inputs.hosts, inputs.goals, inputs.rules)
    add_to_mart(spark, target, lambda path: write_months(rows, path), "new-days")
    return target


def append_batch(rows: DataFrame, target: str, stream: str, number: int) -> None:
    """Add the mart rows of one batch of a stream to ``target``, once per number."""
    add_to_mart(rows.sparkSession, target, lambda path: write_months(rows, path), stream, number)


PROGRESS_DIR = "_backfill_progress"


def finished_months(spark: SparkSession, target: str) -> set[int]:
    """Months a backfill of ``target`` has recorded as finished."""
    progress = f"{target.rstrip('/')}/{PROGRESS_DIR}"
    fs, hpath = _fs(spark, progress)
    if not fs.exists(hpath):
        return set()
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return {int(n.split("=", 1)[1]) for n in names if n.startswith(f"{MONTH_COLUMN}=")}


def _record_finished(spark: SparkSession, target: str, month: int) -> None:
    """Mark ``month`` finished with an empty marker file, written only after
    the month's data is committed."""
    fs, hpath = _fs(spark, f"{target.rstrip('/')}/{PROGRESS_DIR}/{MONTH_COLUMN}={month}")
    fs.create(hpath, True).close()


def resume_monthly_backfill(
    spark: SparkSession, inputs: Inputs, target: str, max_months: int | None = None, months_per_pass: int = 6
) -> str:
    """Backfill the mart a few months at a time, resumably.

    Each pass reads the visits of its months once, puts their rows in place, and
    then records the months by empty marker files in a folder of the target whose
    name starts with ``_``. A restarted run skips recorded months and rebuilds the
    others from scratch, so no month is added twice. ``max_months`` bounds the
    months done by one run. The months are those between the first and last visit
    Date.
    """
    bounds = inputs.visits.agg(F.min("Date"), F.max("Date")).first()
    if bounds[0] is None:
        return target
    done = finished_months(spark, target)
    todo = [m for m in month_range(bounds[0], bounds[1]) if m not in done][:max_months]
    rules = as_rules(inputs.rules)
    for start in range(0, len(todo), months_per_pass):
        months = todo[start : start + months_per_pass]
        first = dt.date(months[0] // 100, months[0] % 100, 1)
        last = dt.date(months[-1] // 100 + (months[-1] % 100 == 12), months[-1] % 100 % 12 + 1, 1) - dt.timedelta(days=1)
        visits = visits_in_date_range(inputs.visits, first, last).where(month_key("Date").isin(months))
        rows = mart_rows(visits, inputs.hosts, inputs.goals, rules)
        replace_in_mart(spark, target, lambda path, rows=rows: write_months(rows, path), lambda months=months: months)
        for month in months:
            _record_finished(spark, target, month)
    return target


# ---------------------------------------------------------------- checks


def _date_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring rows of one file: the rows and Dates at both ends, and
    the pairs inside whose Date decreases."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file, row = batch.column("file").to_numpy(), batch.column("row").to_numpy()
        date = batch.column("Date").cast(pa.int32())
        known, day = date.is_valid().to_numpy(zero_copy_only=False), date.fill_null(0).to_numpy()
        joined = (file[1:] == file[:-1]) & (row[1:] == row[:-1] + 1)
        falls = np.append(False, joined & known[1:] & known[:-1] & (day[1:] < day[:-1]))
        first = np.append(0, np.flatnonzero(~joined) + 1)
        last = np.append(first[1:], batch.num_rows) - 1
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("month").take(pa.array(first)),
                batch.column("file").take(pa.array(first)),
                batch.column("row").take(pa.array(first)),
                batch.column("Date").take(pa.array(first)),
                batch.column("Date").take(pa.array(last)),
                pa.array(np.add.reduceat(falls.astype(np.int64), first)),
            ],
            names=["month", "file", "row", "first_date", "last_date", "falls"],
        )


def partition_counts(spark: SparkSession, path: str, months: Iterable[int] | None = None) -> DataFrame:
    """Verify a stored mart, or some of its months, month by month.

    One row per stored month: ``rows``; distinct ``visits``;
    ``zero_goal_rows`` (GoalID 0); ``unsorted``, the adjacent row pairs of a
    file, in stored order, whose Date decreases (0 for a well-formed mart);
    and ``null_cells``, NULLs over the eight columns (0 as well).

    Stored order is the Parquet row index within each file. Rows are compared
    as they are read, in that order, so no row is shuffled or sorted for it;
    only the ends of the runs that each task read are compared afterwards.
    """
    df = spark.read.schema(STORED_MART_SCHEMA).parquet(path)
    if months is not None:
        df = df.where(F.col(MONTH_COLUMN).isin(list(months)))
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in MART_COLUMNS)
    counts = df.groupBy(F.col(MONTH_COLUMN).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("VisitID").alias("visits"),
        F.sum(F.when(F.col("GoalID") == 0, 1).otherwise(0)).cast("bigint").alias("zero_goal_rows"),
        F.sum(nulls).cast("bigint").alias("null_cells"),
    )
    stored = df.select(
        F.col(MONTH_COLUMN).alias("month"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        "Date",
    )
    runs = stored.mapInArrow(_date_runs, "month int, file long, row long, first_date date, last_date date, falls long")
    before = F.lag("last_date").over(Window.partitionBy("file").orderBy("row"))
    falls = F.col("falls") + F.when(F.col("first_date") < before, 1).otherwise(0)
    order = runs.select(F.col("month").alias("of_month"), falls.alias("falls")).groupBy("of_month").agg(F.sum("falls").alias("unsorted"))
    return counts.join(order, F.col("month").eqNullSafe(F.col("of_month"))).select(
        "month", "rows", "visits", "zero_goal_rows", "unsorted", "null_cells"
    )


def quarantined_visits(inputs: Inputs) -> DataFrame:
    """Visit records the mart drops because their site key matches no host,
    with the reason: ``no_url`` for a NULL or empty StartURL, else
    ``unknown_host``. Together with the matched records they make up the
    whole visits table."""
    from visitmart.operators.regions import unmatched_visits

    lost = unmatched_visits(inputs.visits.select("VisitID", "Date", "StartURL"), inputs.hosts)
    reason = F.when(F.col("StartURL").isNull() | (F.col("StartURL") == ""), "no_url").otherwise("unknown_host")
    return lost.select("VisitID", "Date", "StartURL", "site_key", reason.alias("reason"))


QUARANTINE_SCHEMA = (
    "VisitID DECIMAL(20,0), Date DATE, StartURL STRING, site_key STRING, reason STRING, month INT"
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored quarantine table with its declared schema."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).drop(MONTH_COLUMN)


def write_quarantine(spark: SparkSession, inputs: Inputs, target: str) -> str:
    """Store the quarantined visit records as their own table, by month,
    staged beside the target and moved into place when complete."""
    if path_exists(spark, target):
        raise FileExistsError(f"quarantine table already exists: {target}")
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    try:
        (
            quarantined_visits(inputs)
            .withColumn(MONTH_COLUMN, month_key(F.col("Date")))
            .hint("rebalance", MONTH_COLUMN)
            .sortWithinPartitions(MONTH_COLUMN, "Date")
            .write.mode("errorifexists")
            .partitionBy(MONTH_COLUMN)
            .parquet(staging)
        )
        _rename(spark, staging, target)
    finally:
        _remove_own(spark, staging)
    return target


def staging_vs_mart(
    spark: SparkSession, staging: str, mart: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Compare a staging table with the main mart over ``[start, end]``,
    month by month, before promoting it.

    Rows are matched as a multiset by a digest of their eight columns, so
    only (month, digest, count) is shuffled. Per month: rows in the staging
    table, rows of the mart in the range, and the rows found only on one
    side (0 and 0 when promoting would change nothing).
    """
    from visitmart.operators.records import record_digest

    def counted(path: str, side: str) -> DataFrame:
        rows = read_mart(spark, path, start, end, keep_month=True)
        return rows.groupBy(MONTH_COLUMN, record_digest(rows, MART_COLUMNS).alias("_d")).agg(
            F.count(F.lit(1)).alias(side)
        )

    both = counted(staging, "_s").join(counted(mart, "_m"), [MONTH_COLUMN, "_d"], "full_outer")
    s_n, m_n = F.coalesce(F.col("_s"), F.lit(0)), F.coalesce(F.col("_m"), F.lit(0))
    return both.groupBy(F.col(MONTH_COLUMN).alias("month")).agg(
        F.sum(s_n).cast("bigint").alias("staging_rows"),
        F.sum(m_n).cast("bigint").alias("mart_rows"),
        F.sum(F.greatest(s_n - m_n, F.lit(0))).cast("bigint").alias("only_in_staging"),
        F.sum(F.greatest(m_n - s_n, F.lit(0))).cast("bigint").alias("only_in_mart"),
    )


# Reference SQL (DuckDB) of what the stored-mart jobs return, over the tables.
MART_PARTITION_COUNTS_SQL = (
    MART_CTES_SQL
    + """
SELECT CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month, count(*) AS rows,
       count(DISTINCT VisitID) AS visits, count(*) FILTER (WHERE GoalID = 0) AS zero_goal_rows,
       CAST(0 AS BIGINT) AS unsorted, CAST(0 AS BIGINT) AS null_cells
FROM mart_rows GROUP BY 1"""
)

READ_MART_DATE_RANGE_SQL = (
    MART_CTES_SQL
    + """
SELECT VisitID, Date, GoalID, sources, Region_name, Host_type, Mrf, Goal_name FROM mart_rows
WHERE Date BETWEEN DATE '2024-02-10' AND DATE '2024-04-20'"""
)

QUARANTINE_UNMATCHED_VISITS_SQL = (
    MART_CTES_SQL
    + """
SELECT VisitID, Date, StartURL, site_key,
       CASE WHEN StartURL IS NULL OR StartURL = '' THEN 'no_url' ELSE 'unknown_host' END AS reason
FROM site_keys k WHERE NOT EXISTS (SELECT 1 FROM mrf_dict h WHERE h.Host_type = k.site_key)"""
)

STAGING_VS_MART_DIFF_SQL = (
    MART_CTES_SQL
    + """
SELECT CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month, count(*) AS staging_rows, count(*) AS mart_rows,
       CAST(0 AS BIGINT) AS only_in_staging, CAST(0 AS BIGINT) AS only_in_mart
FROM mart_rows WHERE Date BETWEEN DATE '2024-02-01' AND DATE '2024-03-15' GROUP BY 1"""
)
