"""Approximate and sampled views of the visits, cheap at any scale.

All of them run as single-pass aggregations with mergeable partial states
(HyperLogLog++ registers, quantile summaries), so their cost grows with the
table, not with the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.channels import channel_label
from visitmart.functions.dates import month_key
from visitmart.operators.channels import as_rules
from visitmart.operators.records import distinct_records
from visitmart.operators.regions import matched_visits
from visitmart.sources.tables import Inputs


def approx_distinct_clients(inputs: Inputs, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known clients per month and channel over visits of
    known sites (HyperLogLog++ with relative standard deviation ``rsd``)."""
    rules = as_rules(inputs.rules)
    v = matched_visits(inputs.visits, inputs.hosts).where(F.col("ClientID") != 0)
    return v.groupBy(month_key(F.col("Date")).alias("month"), channel_label(rules).alias("sources")).agg(
        F.approx_count_distinct("ClientID", rsd).alias("clients")
    )


def approx_duration_quantiles(inputs: Inputs, accuracy: int = 10_000) -> DataFrame:
    """Per channel, over distinct records: exact count and approximate
    median, 90th and 99th percentile of VisitDuration. The summaries have a
    rank error of at most ``n / accuracy``."""
    rules = as_rules(inputs.rules)
    recs = distinct_records(inputs.visits, {"sources": channel_label(rules), "VisitDuration": "VisitDuration"})
    q = F.percentile_approx("VisitDuration", [0.5, 0.9, 0.99], accuracy)
    out = recs.groupBy("sources").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "sources",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_utm_sources(inputs: Inputs, top: int = 20) -> DataFrame:
    """The ``top`` most frequent raw UTM sources (NULL and '' excluded).

    One pass: a hash aggregation with map-side partial counts, then a
    bounded top-k (``TakeOrderedAndProject``) instead of a global sort. The
    counts are exact, hence within any error bound.
    """
    src = F.col("LastsignUTMSource")
    counts = inputs.visits.where(src.isNotNull() & (src != "")).groupBy(src.alias("source")).agg(
        F.count(F.lit(1)).alias("records")
    )
    order = [F.col("records").desc(), F.col("source").asc()]
    topk = counts.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "records")


def sample_visits(inputs: Inputs, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every record of a reproducible sample of visit ids.

    A visit is kept when a 64-bit hash of (VisitID, seed), mapped to [0, 1),
    is below ``fraction``: the decision depends on the id and the seed only,
    so all records of a visit are kept or dropped together and the same seed
    gives the same sample, with no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], not {fraction}")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("VisitID").cast("string"), F.lit(int(seed))), F.lit(buckets)) / F.lit(float(buckets))
    return inputs.visits.where(u < F.lit(fraction))


# Reference SQL (DuckDB) for the exact counterpart of the top-k query.
APPROX_TOP_UTM_SOURCES_SQL = """
WITH c AS (SELECT LastsignUTMSource AS source, count(*) AS records FROM visits
           WHERE LastsignUTMSource IS NOT NULL AND LastsignUTMSource <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, source) AS INTEGER) AS rank, source, records
FROM c ORDER BY rank LIMIT 20"""
