"""Multi-touch attribution by the removal effect in a Markov chain.

Each known client's visits to the regional sites, in time order, form
journeys: a journey starts at ``START``, passes through the channel of each
visit, and ends in ``CONVERSION`` at a converting visit (the next visit then
starts a new journey) or in ``NULL`` after the client's last visit.

The transition counts are a distributed aggregation. Consecutive visits of
a client are found with a window per (client, hour) and stitched across
hours through a small per-(client, hour) boundary table, so a client with a
huge share of all visits is still spread over many tasks. Only the transition
matrix (channels plus three states) reaches the driver, where the removal
effects are solved as absorbing-chain probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.channels import channel_label
from visitmart.functions.goals import tracked_list
from visitmart.operators.channels import as_rules
from visitmart.operators.regions import matched_visits
from visitmart.schemas import TRACKED_GOALS
from visitmart.sources.tables import Inputs

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def client_steps(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """One row per (known client, visit id) of a known site, with its time,
    channel and whether it converted, plus its predecessor's channel and
    conversion flag and whether a later visit of the client exists."""
    rules = as_rules(inputs.rules)
    recs = matched_visits(inputs.visits, inputs.hosts).where(F.col("ClientID") != 0).select(
        "ClientID",
        "VisitID",
        F.struct("DateTime", "Date", channel_label(rules).alias("sources")).alias("_s"),
        (F.size(tracked_list(F.col("GoalsID"), tracked)) > 0).cast("int").alias("_c"),
    )
    steps = recs.groupBy("ClientID", "VisitID").agg(F.min("_s").alias("s"), F.max("_c").alias("conv")).select(
        "ClientID", "VisitID", "s.DateTime", "s.Date", "s.sources", "conv"
    )
    steps = steps.withColumn("_bucket", F.date_trunc("hour", F.col("DateTime")))
    in_day = Window.partitionBy("ClientID", "_bucket").orderBy("DateTime", "VisitID")
    local = steps.select(
        "*",
        F.lag("VisitID").over(in_day).isNull().alias("_first_of_day"),
        F.lag("sources").over(in_day).alias("_prev_src"),
        F.lag("conv").over(in_day).alias("_prev_conv"),
        F.lead("VisitID").over(in_day).isNotNull().alias("_has_next_today"),
    )
    days = steps.groupBy("ClientID", "_bucket").agg(F.max(F.struct("DateTime", "VisitID", "sources", "conv")).alias("_last"))
    by_day = Window.partitionBy("ClientID").orderBy("_bucket")
    links = days.select(
        "ClientID",
        "_bucket",
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_bucket").over(by_day).isNotNull().alias("_later_day"),
    )
    joined = local.join(links, ["ClientID", "_bucket"])
    prev_src = F.when(F.col("_first_of_day"), F.col("_prev_day_last.sources")).otherwise(F.col("_prev_src"))
    prev_conv = F.when(F.col("_first_of_day"), F.col("_prev_day_last.conv")).otherwise(F.col("_prev_conv"))
    return joined.select(
        "ClientID",
        "VisitID",
        "DateTime",
        "sources",
        "conv",
        prev_src.alias("prev_sources"),
        prev_conv.alias("prev_conv"),
        (F.col("_has_next_today") | F.col("_later_day")).alias("has_next"),
    )


def transition_counts(steps: DataFrame) -> DataFrame:
    """Counts of journey transitions (from_state, to_state)."""
    start_new = F.col("prev_sources").isNull() | (F.col("prev_conv") == 1)
    into = F.struct(F.when(start_new, F.lit(START)).otherwise(F.col("prev_sources")).alias("a"), F.col("sources").alias("b"))
    out_of = F.when(F.col("conv") == 1, F.struct(F.col("sources").alias("a"), F.lit(CONVERSION).alias("b"))).when(
        ~F.col("has_next"), F.struct(F.col("sources").alias("a"), F.lit(NULL).alias("b"))
    )
    pairs = steps.select(F.explode(F.filter(F.array(into, out_of), lambda x: x.isNotNull())).alias("t"))
    return pairs.groupBy(F.col("t.a").alias("from_state"), F.col("t.b").alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def _conversion_probability(states: list[str], counts: dict[tuple[str, str], int], removed: str | None) -> float:
    transient = [s for s in states if s != removed]
    idx = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    q = np.zeros((n, n))
    r = np.zeros(n)
    for (a, b), c in counts.items():
        if a == removed or a not in idx:
            continue
        if b == CONVERSION:
            r[idx[a]] += c
        elif b in idx:
            q[idx[a], idx[b]] += c
    totals = q.sum(axis=1) + r
    for (a, b), c in counts.items():
        if a in idx and (b == NULL or b == removed):
            totals[idx[a]] += c
    totals[totals == 0] = 1.0
    q /= totals[:, None]
    r /= totals
    x = np.linalg.solve(np.eye(n) - q, r)
    return float(x[idx[START]])


def markov_attribution(inputs: Inputs, tracked: Iterable[int] = TRACKED_GOALS) -> DataFrame:
    """Per channel: converting visits it labelled (last touch), its removal
    effect, and the conversions credited to it in proportion to the
    removal effects."""
    steps = client_steps(inputs, tracked)
    # At most one row per pair of states: the rule labels plus three.
    rows = transition_counts(steps).collect()
    spark = inputs.visits.sparkSession
    schema = "sources STRING, last_touch_conversions BIGINT, removal_effect DOUBLE, attributed_conversions DOUBLE"
    counts = {(r.from_state, r.to_state): int(r.transitions) for r in rows}
    channels = sorted({s for pair in counts for s in pair} - {START, CONVERSION, NULL})
    conversions = sum(c for (a, b), c in counts.items() if b == CONVERSION)
    if not channels or conversions == 0:
        return spark.createDataFrame([], schema)
    states = [START, *channels]
    base = _conversion_probability(states, counts, None)
    effects = {c: (1.0 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    out = [
        (
            c,
            counts.get((c, CONVERSION), 0),
            effects[c],
            conversions * effects[c] / total if total > 0 else 0.0,
        )
        for c in channels
    ]
    return spark.createDataFrame(out, schema)
