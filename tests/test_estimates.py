"""Approximate, sampled and predictive queries against exact brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from visitmart.functions.channels import channel_label
from visitmart.operators.channels import as_rules
from visitmart.operators.regions import matched_visits
from visitmart.plans import approx, quality
from visitmart.plans.attribution import client_steps, markov_attribution, transition_counts
from visitmart.plans.mart import mart_rows
from visitmart.plans.models import conversion_forecast, conversion_propensity, visit_features
from visitmart.sources.tables import load_inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.01"))


def test_approx_distinct_clients_within_five_percent(inputs):
    est = {(r.month, r.sources): r.clients for r in approx.approx_distinct_clients(inputs).collect()}
    v = matched_visits(inputs.visits, inputs.hosts).where(F.col("ClientID") != 0)
    exact = {
        (r.month, r.sources): r.n
        for r in v.groupBy(
            (F.year("Date") * 100 + F.month("Date")).cast("int").alias("month"),
            channel_label(as_rules(inputs.rules)).alias("sources"),
        )
        .agg(F.count_distinct("ClientID").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_within_rank_error(inputs):
    rules = as_rules(inputs.rules)
    recs = inputs.visits.dropDuplicates().select(channel_label(rules).alias("sources"), "VisitDuration").toPandas()
    for r in approx.approx_duration_quantiles(inputs).collect():
        values = np.sort(recs[recs.sources == r.sources].VisitDuration.to_numpy())
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact_rank)) <= 0.01 * n


def test_top_sources_are_exact(inputs):
    top = approx.approx_top_utm_sources(inputs).collect()
    src = F.col("LastsignUTMSource")
    exact = inputs.visits.where(src.isNotNull() & (src != "")).groupBy(src).count().orderBy(F.desc("count"), src).limit(20).collect()
    assert [(r.source, r.records) for r in top] == [(r[0], r[1]) for r in exact]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_sample_is_reproducible_and_keeps_visits_whole(inputs):
    a = approx.sample_visits(inputs, 0.01, seed=7)
    b = approx.sample_visits(inputs, 0.01, seed=7)
    assert sorted(map(tuple, a.select("VisitID").collect())) == sorted(map(tuple, b.select("VisitID").collect()))
    kept = {r.VisitID for r in a.select("VisitID").distinct().collect()}
    per_visit = inputs.visits.groupBy("VisitID").count()
    whole = {r.VisitID: r["count"] for r in per_visit.collect()}
    sampled = {r.VisitID: r["count"] for r in a.groupBy("VisitID").count().collect()}
    assert all(sampled[v] == whole[v] for v in kept)
    rules = as_rules(inputs.rules)
    by_channel = inputs.visits.select("VisitID", channel_label(rules).alias("c")).distinct().toPandas()
    for c, group in by_channel.groupby("c"):
        m = group.VisitID.nunique()
        k = group.VisitID.isin(kept).sum()
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1


def test_late_records_match_brute_force(inputs):
    got = quality.late_visit_records(inputs, chunk_rows=1000).toPandas()
    pdf = inputs.visits.select("VisitID", "DateTime", F.col("_metadata.row_index").alias("i")).toPandas().sort_values("i")
    hw = pdf.DateTime.cummax().shift(1)
    lag = (hw - pdf.DateTime).dt.total_seconds() / 3600
    late = pdf[lag > 24]
    assert len(got) == len(late)
    assert sorted(got.lag_hours.round(6)) == sorted(lag[lag > 24].round(6))


def test_propensity_scores_rank_conversions(inputs):
    scores = conversion_propensity(inputs)
    labels = visit_features(inputs).select("VisitID", "converted", "Date")
    pdf = scores.join(labels, "VisitID").toPandas()
    assert pdf.VisitID.is_unique and pdf.score.between(0, 1).all()
    assert (pdf.Date >= np.datetime64("2024-10-01")).all() if pdf.Date.dtype.kind == "M" else True
    pos, neg = pdf[pdf.converted == 1].score.to_numpy(), pdf[pdf.converted == 0].score.to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc >= 0.65


def test_forecast_matches_least_squares(inputs):
    mart = mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules)
    fc = {(r.sources, r.Region_name): r for r in conversion_forecast(mart).collect()}
    pdf = mart.select("sources", "Region_name", "Date", "GoalID", "VisitID").toPandas()
    pdf["month"] = pdf.Date.map(lambda d: d.year * 100 + d.month)
    months = sorted(pdf.month.unique())
    conv = pdf[(pdf.GoalID != 0) & pdf.month.isin(months)].groupby(["sources", "Region_name", "month"]).VisitID.nunique()
    assert set(fc) == set(map(tuple, pdf[["sources", "Region_name"]].drop_duplicates().to_numpy()))
    for key, r in fc.items():
        y = np.array([conv.get((*key, m), 0) for m in months], dtype=float)
        slope, intercept = np.polyfit(np.arange(len(months)), y, 1)
        assert r.month == 202501 and r.history_months == 24
        assert abs(r.trend - slope) < 1e-9 and abs(r.mean - y.mean()) < 1e-9
        assert abs(r.forecast - max(0.0, intercept + slope * len(months))) < 1e-9


def test_markov_transitions_match_brute_force(inputs):
    steps = client_steps(inputs).toPandas()
    got = {(r.from_state, r.to_state): r.transitions for r in transition_counts(client_steps(inputs)).collect()}
    want = {}
    for _, g in steps.sort_values(["ClientID", "DateTime", "VisitID"]).groupby("ClientID"):
        prev = None
        rows = list(g.itertuples())
        for i, s in enumerate(rows):
            a = "(start)" if prev is None or prev.conv == 1 else prev.sources
            want[(a, s.sources)] = want.get((a, s.sources), 0) + 1
            if s.conv == 1:
                want[(s.sources, "(conversion)")] = want.get((s.sources, "(conversion)"), 0) + 1
            elif i == len(rows) - 1:
                want[(s.sources, "(null)")] = want.get((s.sources, "(null)"), 0) + 1
            prev = s
    assert got == want
    credit = markov_attribution(inputs).collect()
    conversions = sum(c for (a, b), c in want.items() if b == "(conversion)")
    assert abs(sum(r.attributed_conversions for r in credit) - conversions) < 1e-6 * conversions
    assert all(0 <= r.removal_effect <= 1 for r in credit)


def test_markov_removal_effects_match_value_iteration(inputs):
    counts = {(r.from_state, r.to_state): r.transitions for r in transition_counts(client_steps(inputs)).collect()}
    channels = sorted({s for pair in counts for s in pair} - {"(start)", "(conversion)", "(null)"})

    def conversion_probability(removed):
        out = {}
        for (a, b), c in counts.items():
            out.setdefault(a, {})
            target = "(null)" if b == removed else b
            out[a][target] = out[a].get(target, 0) + c
        p = {s: 0.0 for s in out}
        for _ in range(2000):
            nxt = {}
            for s, row in out.items():
                if s == removed:
                    nxt[s] = 0.0
                    continue
                total = sum(row.values())
                nxt[s] = sum(c / total * (1.0 if t == "(conversion)" else p.get(t, 0.0)) for t, c in row.items())
            p = nxt
        return p["(start)"]

    base = conversion_probability(None)
    credit = {r.sources: r for r in markov_attribution(inputs).collect()}
    assert set(credit) == set(channels)
    for c in channels:
        assert abs(credit[c].removal_effect - (1 - conversion_probability(c) / base)) < 1e-6
