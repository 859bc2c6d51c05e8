"""Region enrichment: join visits to the host dictionary by site key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.urls import site_key
from visitmart.operators.dimensions import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

SITE_KEY = "site_key"


def with_site_key(visits: DataFrame, url_column: str = "StartURL") -> DataFrame:
    return visits.withColumn(SITE_KEY, site_key(F.col(url_column)))


def _host_dim(hosts: DataFrame, max_rows: int) -> DataFrame:
    dim = hosts.select(
        F.col("Host_type").alias("_host_key"),
        F.col("Host_type"),
        F.coalesce(F.col("Region_name"), F.lit("")).alias("Region_name"),
        F.coalesce(F.col("Mrf"), F.lit("")).alias("Mrf"),
    ).where(F.col("_host_key").isNotNull())
    return bounded_broadcast(dim, max_rows)


def attach_region(
    visits: DataFrame, hosts: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Inner join of visits to every host row whose ``Host_type`` equals the
    visit's site key exactly (case and blanks matter).

    Adds ``Host_type``, ``Region_name`` and ``Mrf`` (NULL labels become
    ``''``). Visits of unknown sites are dropped; a host with several rows
    multiplies its visits, and nothing is deduplicated.
    """
    keyed = visits.withColumn("_site_key", site_key(F.col("StartURL")))
    dim = _host_dim(hosts, max_broadcast_rows)
    return keyed.join(dim, keyed["_site_key"] == dim["_host_key"], "inner").drop("_site_key", "_host_key")


def matched_visits(
    visits: DataFrame, hosts: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Visit records whose site key matches at least one host row, each
    record once (a left-semi join)."""
    keyed = visits.withColumn("_site_key", site_key(F.col("StartURL")))
    keys = bounded_broadcast(
        hosts.select(F.col("Host_type").alias("_host_key")).where(F.col("_host_key").isNotNull()),
        max_broadcast_rows,
    )
    return keyed.join(keys, keyed["_site_key"] == keys["_host_key"], "left_semi").drop("_site_key")


def unmatched_visits(
    visits: DataFrame, hosts: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Visit records whose site key matches no host row (a left-anti join),
    with their ``site_key`` (NULL for a NULL URL)."""
    keyed = with_site_key(visits)
    keys = bounded_broadcast(
        hosts.select(F.col("Host_type").alias("_host_key")).where(F.col("_host_key").isNotNull()),
        max_broadcast_rows,
    )
    return keyed.join(keys, keyed[SITE_KEY] == keys["_host_key"], "left_anti")
