"""Property tests: Column builders against plain-Python statements of the
same rules, over generated inputs."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitmart.functions.goals import goal_row_ids, tracked_list
from visitmart.functions.urls import site_key

URL_ALPHABET = list("hts:/.ruwaxЯ?=&#1 ") + ["://", ".ru/", ".ru", "www.", "http", "https"]


def python_site_key(u):
    if u is None:
        return None
    p = u.find("://") + 1
    q = u.find(".ru/") + 1
    length = q - p if q >= p else max(len(u) - (p + 2) + (q - p), 0)
    start = p + 3 - 1
    return u[start:start + length]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(URL_ALPHABET), max_size=12).map("".join)), min_size=50, max_size=200))
def test_site_key_matches_rule(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u STRING")
    got = [r[0] for r in df.select(site_key(F.col("u"))).collect()]
    assert got == [python_site_key(u) for u in urls]


TRACKED = (5, 7)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=8)), min_size=20, max_size=100))
def test_tracked_list_keeps_order_and_repeats(spark, goal_lists):
    df = spark.createDataFrame([(g,) for g in goal_lists], "g ARRAY<BIGINT>")
    t = tracked_list(F.col("g"), TRACKED)
    rows = df.select(t.alias("t"), goal_row_ids(t).alias("ids")).collect()
    for g, r in zip(goal_lists, rows):
        want = [x for x in (g or []) if x in TRACKED]
        assert r.t == want
        assert r.ids == (want or [0])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.dates(min_value=datetime.date(2022, 12, 1), max_value=datetime.date(2025, 1, 31)),
       st.dates(min_value=datetime.date(2022, 12, 1), max_value=datetime.date(2025, 1, 31)))
def test_range_rows_equal_full_rows_in_range(spark, lo, hi):
    from tests.conftest import data_dir, multiset
    from visitmart.plans.mart import mart_rows, visits_in_date_range
    from visitmart.sources.tables import load_inputs

    inputs = load_inputs(spark, data_dir("sf0.001"))
    full = mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules)
    ranged = mart_rows(visits_in_date_range(inputs.visits, lo, hi), inputs.hosts, inputs.goals, inputs.rules)
    want = full.where(F.col("Date").between(F.lit(lo), F.lit(hi)))
    assert multiset(ranged.collect()) == multiset(want.collect())
    if lo > hi:
        assert ranged.count() == 0
