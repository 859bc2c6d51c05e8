"""Input tables, always read with their declared schemas.

Each reader takes the path of one Parquet table (a file or a folder). Scans
are lazy: the column selection and filters of the job that consumes them
reach the Parquet reader (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitmart.schemas import CHANNEL_RULES_SCHEMA, GOALS_SCHEMA, HOSTS_SCHEMA, VISIT_FEED_SCHEMA, VISITS_SCHEMA

VISITS = "visits"
FEED = "visit_feed"
HOSTS = "mrf_dict"
GOALS = "goals"
RULES = "channel_rules"


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VISITS_SCHEMA).parquet(path)


def read_hosts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOSTS_SCHEMA).parquet(path)


def read_goals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOALS_SCHEMA).parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANNEL_RULES_SCHEMA).parquet(path)


def stream_visits(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Visits as a stream of Parquet files arriving in ``folder``.

    Files are taken oldest first, so the stream follows arrival order;
    ``file_glob`` restricts the files read (e.g. one table in a folder of
    several), and ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(VISITS_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present,
    else the folder ``name``. Works on any file system Spark can reach."""
    context = SparkSession.active().sparkContext
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    path = context._jvm.org.apache.hadoop.fs.Path(candidate)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)
    return candidate if found else f"{folder.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Inputs:
    """The four inputs of the mart, as lazy DataFrames."""

    visits: DataFrame
    hosts: DataFrame
    goals: DataFrame
    rules: DataFrame


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``visits``, ``mrf_dict``, ``goals`` and ``channel_rules`` from
    one folder holding a Parquet table for each."""
    return Inputs(
        visits=read_visits(spark, table_path(folder, VISITS)),
        hosts=read_hosts(spark, table_path(folder, HOSTS)),
        goals=read_goals(spark, table_path(folder, GOALS)),
        rules=read_rules(spark, table_path(folder, RULES)),
    )


def load_feed(spark: SparkSession, folder: str) -> Inputs:
    """As :func:`load_inputs`, with the visit records of ``visit_feed``, which
    tell when they were delivered, in the place of ``visits``."""
    feed = spark.read.schema(VISIT_FEED_SCHEMA).parquet(table_path(folder, FEED))
    inputs = load_inputs(spark, folder)
    return Inputs(feed, inputs.hosts, inputs.goals, inputs.rules)
