"""Visits that the mart loses because their host is spelt in another way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.urls import url_host
from visitmart.operators.regions import unmatched_visits
from visitmart.plans.mart import MART_CTES_SQL


def plain_host(host: Column | str) -> Column:
    """A host without blanks around it, in lower case, without one leading ``www.``."""
    low = F.lower(F.trim(F.col(host) if isinstance(host, str) else host))
    return F.when(F.startswith(low, F.lit("www.")), F.substr(low, F.lit(5))).otherwise(low)


def _with_host(visits: DataFrame) -> DataFrame:
    return visits.withColumn("host", plain_host(url_host("StartURL"))).where("host <> ''")


def recover_lost_visits(visits: DataFrame, hosts: DataFrame) -> DataFrame:
    """Regions of visit records that match no host exactly but do in plain form,
    so case, ports, ``www.`` and missing slashes do not matter.

    One row per record and distinct region of its host: ``VisitID``, ``Date``,
    ``host`` (plain), ``Region_name`` and ``Mrf``.
    """
    lost = _with_host(unmatched_visits(visits.select("VisitID", "Date", "StartURL"), hosts))
    regions = hosts.select(
        plain_host("Host_type").alias("host"),
        F.coalesce("Region_name", F.lit("")).alias("Region_name"),
        F.coalesce("Mrf", F.lit("")).alias("Mrf"),
    ).distinct()
    return lost.join(regions, "host").select("VisitID", "Date", "host", "Region_name", "Mrf")


def _shortened(name: str) -> Column:
    """A name and all that it becomes when one character is left out."""
    text = F.col(name)
    cuts = F.sequence(F.lit(1), F.length(text))
    without = F.transform(cuts, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), without))


def misspelt_hosts(visits: DataFrame, hosts: DataFrame) -> DataFrame:
    """Hosts of visits that differ from a host of the dictionary by one character
    too few, too many or wrong: ``host``, ``dictionary_host`` and ``records``.

    Two names within one edit share a form with at most one character left out.
    Joining on these forms finds all such pairs without comparing every host with
    every other. Hosts much longer than any of the dictionary are left out first.
    """
    known = hosts.select(plain_host("Host_type").alias("dictionary_host")).where("dictionary_host <> ''").distinct()
    found = _with_host(visits.select("StartURL")).groupBy("host").agg(F.count("*").alias("records"))
    lengths = known.agg(F.min(F.length("dictionary_host")).alias("shortest"), F.max(F.length("dictionary_host")).alias("longest"))
    found = found.join(known, F.col("host") == F.col("dictionary_host"), "left_anti")
    found = found.join(F.broadcast(lengths), F.length("host").between(F.col("shortest") - 1, F.col("longest") + 1))
    forms = found.select("host", "records", F.explode(_shortened("host")).alias("form"))
    near = forms.join(known.select("dictionary_host", F.explode(_shortened("dictionary_host")).alias("form")), "form")
    pairs = near.where(F.levenshtein("host", "dictionary_host") == 1)
    return pairs.select("host", "dictionary_host", "records").distinct()


# Reference SQL (DuckDB).
RECOVER_LOST_VISITS_SQL = (
    MART_CTES_SQL
    + r""", lost AS (
  SELECT VisitID, Date, regexp_replace(lower(trim(regexp_extract(
    CASE WHEN strpos(StartURL, '://') > 0 THEN substring(StartURL, strpos(StartURL, '://') + 3) ELSE StartURL END,
    '^[^/?#:]*'), ' ')), '^www\.', '') AS host
  FROM site_keys k WHERE StartURL IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mrf_dict h WHERE h.Host_type = k.site_key)
), regions AS (
  SELECT DISTINCT regexp_replace(lower(trim(Host_type, ' ')), '^www\.', '') AS host,
         coalesce(Region_name, '') AS Region_name, coalesce(Mrf, '') AS Mrf FROM mrf_dict
)
SELECT VisitID, Date, host, Region_name, Mrf FROM lost JOIN regions USING (host) WHERE host <> ''"""
)
