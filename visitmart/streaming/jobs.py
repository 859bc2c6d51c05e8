"""Streaming versions of the mart and of live visit counts.

Every query keeps its progress (source offsets and operator state) in a
checkpoint folder, so a restarted query resumes where it stopped. Sinks are
either Spark's file sink, whose commit log makes each micro-batch's files
visible exactly once, or a ``foreachBatch`` overwrite of a complete result,
which is idempotent when a batch is replayed.

Stateful operators keep one entry per key for as long as the semantics
require (every visit id for deduplication, every hour window for counts
that accept any late record). For large streams use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk rather than the executor heap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from visitmart.functions.channels import channel_label
from visitmart.operators.channels import as_rules
from visitmart.plans.changes import MartFiles
from visitmart.plans.mart import MART_CTES_SQL, mart_rows
from visitmart.plans.store import append_batch
from visitmart.schemas import VISITS_SCHEMA

VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def visits_to_mart(
    visits: DataFrame,
    hosts: DataFrame,
    goals: DataFrame,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the mart rows of each arriving visit record to ``target``,
    partitioned by month.

    Each micro-batch is stored in the mart's own monthly layout and takes
    effect once, also when it is replayed after a restart, so batch jobs can
    maintain the same mart. Late records land in their own month whatever their
    arrival time. The channel rules are compiled when the query starts (restart
    it to apply new rules); the host and goal tables are read again for every
    batch.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    MartFiles(visits.sparkSession, target).make_dir(target)

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, target, f"stream-{stream}", batch_id)

    rows = mart_rows(visits, hosts, goals, rules)
    return _start(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now)


def hourly_channel_visits(
    visits: DataFrame, rules: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Distinct visits per calendar hour of DateTime and channel, kept
    current as records arrive; late records update their hour, none is
    dropped.

    Distinct counting is a streaming deduplication on (hour, channel,
    VisitID) followed by a count. The complete result (one row per hour and
    channel, small) replaces ``target`` after every micro-batch.
    """
    labelled = visits.select(
        F.window("DateTime", "1 hour").start.alias("hour_start"),
        channel_label(as_rules(rules)).alias("sources"),
        "VisitID",
    )
    counts = labelled.dropDuplicates(["hour_start", "sources", "VisitID"]).groupBy("hour_start", "sources").agg(
        F.count(F.lit(1)).alias("visits")
    )

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


DEDUPE_STATE_SCHEMA = "seen STRING"
DEDUPE_GROUPS = 4096
"""Groups of visit ids that share one state. Python is called once for each of
them in a micro-batch, not for each id. Running streams keep the number."""


def _first_arrivals(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest-arrived record of each visit id that is seen for the
    first time. The records are scanned chunk by chunk, keeping one row per new
    id, so memory does not grow with the copies of an id."""
    seen = set(state.get[0].split("\n")) if state.exists else set()
    firsts = None
    for chunk in batches:
        chunk = chunk[~chunk["_id"].isin(seen)]
        if chunk.empty:
            continue
        firsts = chunk if firsts is None else pd.concat([firsts, chunk])
        firsts = firsts.sort_values(["_file", "_row"], kind="stable").drop_duplicates("_id")
    if firsts is None:
        return
    state.update(("\n".join([*seen, *firsts["_id"]]),))
    yield firsts[VISIT_COLUMNS]


def dedupe_visits(visits: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Pass on each visit id once: the first of its records in arrival order
    (file order, then row order within a file), however late a copy comes.

    Files are taken in the order the file source delivers them (by
    modification time); within one micro-batch the copy from the first file
    path and row wins.

    Seen ids are operator state, kept by groups of ids, so copies in later
    micro-batches or after a restart are dropped. Within one micro-batch the
    copies of an id meet in one group and the earliest by (file, row index)
    wins, which keeps the choice exact when copies differ.
    """
    ordered = visits.select(
        *VISIT_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        F.coalesce(F.col("VisitID").cast("string"), F.lit("")).alias("_id"),
        F.pmod(F.xxhash64("VisitID"), F.lit(DEDUPE_GROUPS)).alias("_group"),
    )
    firsts = ordered.groupBy("_group").applyInPandasWithState(
        _first_arrivals,
        outputStructType=VISITS_SCHEMA,
        stateStructType=DEDUPE_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = (
        firsts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def daily_counts_watermarked(
    visits: DataFrame,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = False,
) -> StreamingQuery:
    """Distinct visits per calendar day of DateTime and channel, each day
    written once, when the event-time watermark (the largest DateTime seen
    minus ``lateness``) has passed its end. Records arriving later than the
    bound are dropped, which keeps state bounded to the open days.

    The naive DateTime is read as UTC wall-clock time for the watermark, so
    days are the calendar days of the visit's own clock.
    """
    tz = visits.sparkSession.conf.get("spark.sql.session.timeZone")
    event_time = F.from_utc_timestamp(F.col("DateTime").cast("timestamp"), tz)
    labelled = visits.select(event_time.alias("_t"), channel_label(as_rules(rules)).alias("sources"), "VisitID")
    counts = (
        labelled.withWatermark("_t", lateness)
        .dropDuplicatesWithinWatermark(["VisitID"])
        .groupBy(F.window("_t", "1 day").alias("_w"), "sources")
        .agg(F.count(F.lit(1)).alias("visits"))
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("_w.start")) / 86400).cast("int")).alias("day"),
            "sources",
            "visits",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


# Reference SQL (DuckDB): the hourly counts once the whole table has streamed.
HOURLY_CHANNEL_VISITS_SQL = (
    MART_CTES_SQL
    + """
SELECT date_trunc('hour', DateTime) AS hour_start, sources, count(DISTINCT VisitID) AS visits
FROM labelled GROUP BY ALL"""
)
