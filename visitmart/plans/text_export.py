"""Text exports of a stored mart, for databases that cannot read Parquet.

An export has one folder of UTF-8 files per month, without a header. Each mart row
is one line, with a tab between fields. Within text, backslash, tab, newline and
carriage return are written as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitmart.plans.changes import MartFiles, finish_changes
from visitmart.plans.mart import MART_CTES_SQL
from visitmart.plans.store import read_mart
from visitmart.schemas import MART_SCHEMA, MONTH_COLUMN

LARGEST_IDS = {"VisitID": 2**64 - 1, "GoalID": 2**32 - 1}
"""The receiving columns are unsigned integers of 64 and 32 bits."""
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _written(field: T.StructField) -> Column:
    """A value as it stands in the export. Ids that do not fit raise an error."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        for meant, escape in ESCAPES:
            text = F.replace(text, F.lit(meant), F.lit(escape))
    if field.name in LARGEST_IDS:
        fits = F.expr(f"{field.name} BETWEEN 0 AND {LARGEST_IDS[field.name]}")
        text = F.when(fits, text).otherwise(F.raise_error(F.concat(F.lit(f"{field.name} out of range: "), text)))
    return text


def export_mart(spark: SparkSession, mart: str, target: str) -> str:
    """Write the stored mart as text files to the new folder ``target``.

    The files are written beside it and moved into place when all are complete,
    so a failed run leaves no export. An existing export is not replaced.
    """
    files = MartFiles(spark, target)
    if files.exists(files.target):
        raise FileExistsError(f"export already exists: {target}")
    finish_changes(spark, mart)
    line = F.concat_ws("\t", *(_written(f) for f in MART_SCHEMA.fields)).alias("line")
    staging = f"{files.target}.staging-{uuid.uuid4().hex[:12]}"
    try:
        lines = read_mart(spark, mart, keep_month=True).select(line, MONTH_COLUMN)
        lines.write.partitionBy(MONTH_COLUMN).option("lineSep", "\n").text(staging)
        files.move(staging, files.target)
    finally:
        if files.exists(staging):
            files.remove(staging)
    return target


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an export, each with the month of its file."""
    lines = spark.read.option("lineSep", "\n").text(path)
    month = F.col(MONTH_COLUMN) if MONTH_COLUMN in lines.columns else F.lit(None)
    return lines.select(month.cast("int").alias(MONTH_COLUMN), F.col("value").alias("line"))


def _escaped_sql(column: str) -> str:
    for meant, escape in (("'\\'", "'\\\\'"), ("chr(9)", "'\\t'"), ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'")):
        column = f"replace({column}, {meant}, {escape})"
    return column


# Reference SQL (DuckDB): the lines of the full mart.
EXPORT_MART_SQL = (
    MART_CTES_SQL
    + f"""
SELECT CAST(year(Date) * 100 + month(Date) AS INTEGER) AS month,
       concat_ws(chr(9), VisitID, Date, GoalID, {", ".join(map(_escaped_sql, MART_SCHEMA.names[3:]))}) AS line
FROM mart_rows"""
)
