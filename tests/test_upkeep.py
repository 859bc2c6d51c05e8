"""Loading, repairing, erasing and merging in a stored mart, also after a stop."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset
from visitmart.plans import deliveries, lost_hosts, rule_ideas, store, summaries, upkeep, visitors
from visitmart.plans.mart import mart_rows
from visitmart.schemas import STORED_MART_SCHEMA, VISITS_SCHEMA
from visitmart.sources.tables import Inputs, load_feed, load_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def feed(spark):
    return load_feed(spark, data_dir("sf0.001"))


def mart_of(inputs, visits=None):
    return mart_rows(inputs.visits if visits is None else visits, inputs.hosts, inputs.goals, inputs.rules)


def rows_of(df):
    return multiset(df.collect())


def data_files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


class Stopped(Exception):
    pass


def test_withdrawn_deliveries_can_be_loaded_again(spark, feed, scratch):
    target = f"{scratch}/mart"
    deliveries.load_deliveries(spark, feed, target)
    full, log = rows_of(store.read_mart(spark, target)), rows_of(deliveries.load_log(spark, target))
    first = [r[0] for r in feed.visits.select("DeliveredAt").distinct().orderBy("DeliveredAt").limit(3).collect()]
    for _ in range(2):
        deliveries.withdraw_deliveries(spark, target, [*first, dt.datetime(1999, 1, 1)])
        rest = feed.visits.where(~F.col("DeliveredAt").isin(first))
        assert rows_of(store.read_mart(spark, target)) == rows_of(mart_of(feed, rest))
        assert deliveries.load_log(spark, target).count() == len(log) - 3
    deliveries.load_deliveries(spark, feed, target)
    assert rows_of(store.read_mart(spark, target)) == full and rows_of(deliveries.load_log(spark, target)) == log


def test_repair_rewrites_only_stale_months(spark, inputs, scratch):
    target = f"{scratch}/mart"
    store.create_mart_table(spark, mart_of(inputs, inputs.visits.where("Date not in ('2024-03-05', '2023-07-01')")), target)
    before = data_files(target)
    report = {r.Date: r for r in upkeep.repair_stale_days(spark, inputs, target).collect()}
    day = report[dt.date(2024, 3, 5)]
    assert day.rows_removed == 0 and day.rows_added == day.rows_after > 0 and len(report) <= 2
    after = data_files(target)
    assert {os.path.basename(os.path.dirname(f)) for f in set(before) ^ set(after)} <= {"month=202403", "month=202307"}
    assert rows_of(store.read_mart(spark, target)) == rows_of(mart_of(inputs))
    assert upkeep.repair_stale_days(spark, inputs, target).count() == 0


def test_erased_visits_are_in_no_file(spark, inputs, scratch):
    target = f"{scratch}/mart"
    store.build_mart(spark, inputs, target)
    clients = inputs.visits.where("Date = '2023-05-09'").select("ClientID")
    known = [r[0] for r in clients.where("ClientID <> 0").distinct().collect()]
    gone = {int(r[0]) for r in inputs.visits.where(F.col("ClientID").isin(known)).select("VisitID").collect()}
    want = {row: n for row, n in rows_of(mart_of(inputs)).items() if row[0] not in gone}
    upkeep.erase_clients(spark, inputs.visits, clients.limit(2), target)
    upkeep.erase_clients(spark, inputs.visits, clients, target)
    assert gone and rows_of(store.read_mart(spark, target)) == want
    files = data_files(target)
    assert not {int(r[0]) for f in files for r in spark.read.parquet(f).select("VisitID").collect()} & gone
    upkeep.erase_clients(spark, inputs.visits, clients, target)
    assert data_files(target) == files


def test_months_to_merge_are_not_read_for_their_order(spark, inputs, scratch, monkeypatch):
    target, checked = f"{scratch}/mart", []
    store.create_mart_table(spark, mart_of(inputs, inputs.visits.where("Date < '2023-03-01'")), target)
    again = mart_of(inputs, inputs.visits.where("Date = '2023-01-05'"))
    store.monthly_layout(again).write.mode("append").partitionBy("month").parquet(target)

    def counts(spark, path, months=None):
        checked.append(months and set(months))
        return store.partition_counts(spark, path, months)

    monkeypatch.setattr(upkeep, "partition_counts", counts)
    upkeep.compact_mart(spark, target)
    assert checked == [{202302}, None]


def test_large_months_get_several_files(spark, inputs, scratch):
    target = f"{scratch}/mart"
    store.create_mart_table(spark, mart_of(inputs, inputs.visits.where("Date < '2023-02-01'")), target)
    store.monthly_layout(mart_of(inputs, inputs.visits.where("Date = '2023-01-05'"))).write.mode("append").partitionBy("month").parquet(target)
    extra = [store.monthly_layout(mart_of(inputs, inputs.visits.where(f"Date = '2023-01-{d:02d}'"))) for d in range(10, 20)]
    for part in extra:
        part.write.mode("append").partitionBy("month").parquet(target)
    count = store.read_mart(spark, target).count()
    (row,) = upkeep.compact_mart(spark, target, file_bytes=4000).collect()
    assert row.rows == count and 1 < row.files < 12 and row.unsorted == 0


def test_summary_follows_the_mart_by_month(spark, inputs, scratch):
    mart, summary = f"{scratch}/mart", f"{scratch}/summary"
    store.build_mart(spark, inputs, mart)
    assert len(summaries.refresh_summary(spark, mart, summary)) == 24
    without = Inputs(inputs.visits.where("Date not between '2024-03-10' and '2024-04-30'"), inputs.hosts, inputs.goals, inputs.rules)
    store.apply_range(spark, without, mart, "2024-03-10", "2024-04-30")
    store.apply_range(spark, inputs, mart, "2024-06-01", "2024-06-30")  # new files with the same rows
    assert summaries.refresh_summary(spark, mart, summary) == [202403, 202404]
    assert rows_of(summaries.read_summary(spark, summary)) == rows_of(summaries.daily_summary(store.read_mart(spark, mart)))
    store.apply_range(spark, without, mart, "2024-04-01", "2024-04-30")
    store.rewrite_months(spark, mart, [202403], lambda rows: rows.limit(0))
    assert summaries.refresh_summary(spark, mart, summary) == [202403]
    assert summaries.read_summary(spark, summary).where("Date between '2024-03-01' and '2024-03-31'").count() == 0
    assert summaries.refresh_summary(spark, mart, summary) == []


def test_hosts_one_edit_apart_are_all_found(spark):
    names = ["abc.ru", "abd.ru", "ab.ru", "xabc.ru", "abcc.ru", "bac.ru", "abc.r", "bc.ru", "яbc.ru", "WWW.Abc.ru ", "a" * 3000, "aabbcc"]
    known = ["abc.ru", "www.bc.ru", "abcd.ru", "яbc.ru", ""]
    visits = spark.createDataFrame([(f"https://{n}:80/x",) for n in [*names, "abd.ru"]] + [(None,)], "StartURL string")
    hosts = spark.createDataFrame([(n,) for n in known], "Host_type string")

    def plain(name):
        return name.strip(" ").lower().removeprefix("www.")

    def edits(name, letters):
        cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        return {a + c + b[k:] for a, b in cuts for c in [*letters, ""] for k in (0, 1)} - {name}

    letters = set("".join([*names, *known]).lower())
    dictionary = {plain(n) for n in known} - {""}
    want = {(h, d) for h in map(plain, names) if h not in dictionary and len(h) < 100 for d in dictionary if d in edits(h, letters)}
    found = lost_hosts.misspelt_hosts(visits, hosts).collect()
    assert {(r.host, r.dictionary_host) for r in found} == want and len(found) == len(want)
    assert {r.records for r in found if r.host == "abd.ru"} == {2}


def test_a_suggested_rule_moves_as_many_visits_as_it_says(spark, inputs):
    from visitmart.functions.channels import ChannelRule
    from visitmart.operators.channels import as_rules, label_channel

    ideas = rule_ideas.suggest_channel_rules(inputs.visits, inputs.rules).orderBy(F.desc("records")).limit(3).collect()
    rules = as_rules(inputs.rules)
    last = rules[-1]
    for idea in ideas:
        exact = {t: rf"^\Q{idea[t]}\E\z" for t in rule_ideas.TESTS if idea[t] is not None}
        new = ChannelRule(last.rule_no, "new", "all", exact)
        moved = label_channel(inputs.visits, [*rules[:-1], new, replace(last, rule_no=last.rule_no + 1)])
        assert moved.where("sources = 'new'").count() == idea.records


def test_range_estimates_are_close_and_days_can_be_added_twice(spark, inputs, scratch):
    many = spark.range(60_000).select(
        F.lit("https://site.ru/").alias("StartURL"),
        (F.col("id") % 20_000 + 1).cast("decimal(20,0)").alias("ClientID"),
        F.date_add(F.lit(dt.date(2024, 1, 20)), (F.col("id") % 50).cast("int")).alias("Date"),
        *(F.lit(None).cast("string").alias(c) for c in VISITS_SCHEMA.names if c.startswith("Last")),
    )
    hosts = spark.createDataFrame([("site.ru", "r", "m")], "Host_type string, Region_name string, Mrf string")
    table = Inputs(many, hosts, inputs.goals, inputs.rules)
    visitors.add_visitor_days(spark, table, f"{scratch}/days", end="2024-02-10")
    visitors.add_visitor_days(spark, table, f"{scratch}/days", start="2024-02-05")
    days = [("2024-01-20", "2024-03-09"), ("2024-02-01", "2024-02-29"), ("2024-01-25", "2024-02-03"), ("2024-02-09", "2024-02-09"), ("2024-05-01", "2024-05-02")]
    ranges = spark.createDataFrame(days, "a string, b string").select(F.to_date("a").alias("first_day"), F.to_date("b").alias("last_day"))
    found = {(str(r.first_day), str(r.last_day)): r.clients for r in visitors.visitors_of_ranges(spark.read.parquet(f"{scratch}/days"), ranges).where("sources = '(all)'").collect()}
    assert len(found) == 4
    for (first, last), clients in found.items():
        exact = many.where(F.col("Date").between(first, last)).select("ClientID").distinct().count()
        assert abs(clients - exact) <= 0.05 * exact


def test_report_shuffles_rows_before_it_multiplies_them(spark):
    mart = spark.createDataFrame([], STORED_MART_SCHEMA)
    plan = summaries.monthly_report(mart)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression")
