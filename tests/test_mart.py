import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from visitmart.operators.goals import explode_tracked_goals, name_goal_rows, with_tracked_goals
from visitmart.plans.mart import mart_rows
from visitmart.schemas import HOSTS_SCHEMA, GOALS_SCHEMA, MART_COLUMNS, VISITS_SCHEMA
from tests.conftest import multiset
from tests.test_channels import RULES, RULES_DDL

# Invented goal ids for these small tables; 2004 is tracked but has no
# catalog row, 999 is untracked.
TRACKED = (2001, 2002, 2003, 2004)
BIG = Decimal(2**64 - 1)

HOSTS = [
    ("msk.example.ru", "Moscow", "Center"),
    ("spb.example.ru", "Saint Petersburg", "North-West"),
    ("dup.example.ru", "Tver", "Center"),
    ("dup.example.ru", "Tula", None),
]
GOALS = [(2001, "Order"), (2002, "Callback"), (2003, "Chat"), (999, "Untracked")]

# VisitID, Date, StartURL, GoalsID, (traffic, social, source, medium, engine)
VISITS = [
    (1, "2024-01-31", "https://msk.example.ru/", [2001, 999, 2002], ("referral", "", "", "", "")),
    (2, "2024-02-01", "http://spb.example.ru/a", [], ("organic", "", "", "", "")),
    (3, "2024-02-15", "https://msk.example.ru/", [2003, 2003], ("ad", "", "yandex", "cpc", "ya_direct")),
    (4, "2024-02-29", "https://spb.example.ru/", [2004], ("ad", "", "google_rs", "cpm", "")),
    (5, "2024-03-01", "https://msk.example.ru/", [999], ("direct", "direct", "", "", "")),
    (6, "2024-02-10", "https://none.example.ru/", [2001], ("internal", "", "2gis", "banner", "")),
    (7, "2024-02-11", "https://dup.example.ru/", [2001], ("ad", "", "vk", "betta", "")),
    (8, "2024-02-12", "https://msk.example.ru", [2001], ("referral", "", "", "", "")),
    (BIG, "2024-03-02", "https://msk.example.ru/", None, ("direct", "", "", "", "")),
    (1, "2024-01-31", "https://msk.example.ru/", [2001, 999, 2002], ("referral", "", "", "", "")),
]

EXPECTED = [
    (1, "2024-01-31", 2001, "Реферальный трафик", "Moscow", "msk.example.ru", "Center", "Order"),
    (1, "2024-01-31", 2002, "Реферальный трафик", "Moscow", "msk.example.ru", "Center", "Callback"),
    (1, "2024-01-31", 2001, "Реферальный трафик", "Moscow", "msk.example.ru", "Center", "Order"),
    (1, "2024-01-31", 2002, "Реферальный трафик", "Moscow", "msk.example.ru", "Center", "Callback"),
    (2, "2024-02-01", 0, "Органический поиск", "Saint Petersburg", "spb.example.ru", "North-West", ""),
    (3, "2024-02-15", 2003, "cpc-yandex", "Moscow", "msk.example.ru", "Center", "Chat"),
    (3, "2024-02-15", 2003, "cpc-yandex", "Moscow", "msk.example.ru", "Center", "Chat"),
    (4, "2024-02-29", 2004, "cpc-google", "Saint Petersburg", "spb.example.ru", "North-West", ""),
    (5, "2024-03-01", 0, "Без ссылки/ Прямой", "Moscow", "msk.example.ru", "Center", ""),
    (7, "2024-02-11", 2001, "cpc-others", "Tver", "dup.example.ru", "Center", "Order"),
    (7, "2024-02-11", 2001, "cpc-others", "Tula", "dup.example.ru", "", "Order"),
    (int(BIG), "2024-03-02", 0, "Other sources", "Moscow", "msk.example.ru", "Center", ""),
]


def visit_rows(rows):
    out = []
    for vid, day, url, goals, ch in rows:
        d = dt.date.fromisoformat(day)
        out.append(
            (Decimal(vid), Decimal(7), d, dt.datetime.combine(d, dt.time(12)), url, goals, ch[0], ch[1], ch[2], ch[3], "", ch[4], 1, 10)
        )
    return out


@pytest.fixture(scope="module")
def tables(spark):
    visits = spark.createDataFrame(visit_rows(VISITS), VISITS_SCHEMA)
    hosts = spark.createDataFrame(HOSTS, HOSTS_SCHEMA)
    goals = spark.createDataFrame(GOALS, GOALS_SCHEMA)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    return visits, hosts, goals, rules


def test_golden_mart(tables):
    m = mart_rows(*tables, tracked=TRACKED)
    assert m.columns == MART_COLUMNS
    assert multiset(m.collect()) == multiset(EXPECTED)


def test_goal_zero_takes_catalog_name(spark, tables):
    visits, hosts, goals, rules = tables
    goals0 = goals.unionByName(spark.createDataFrame([(0, "None")], GOALS_SCHEMA))
    rows = mart_rows(visits, hosts, goals0, rules, tracked=TRACKED).where("GoalID = 0").collect()
    assert len(rows) == 3 and {r.Goal_name for r in rows} == {"None"}


def test_repeated_goal_names_multiply(spark, tables):
    visits, hosts, goals, rules = tables
    more = goals.unionByName(spark.createDataFrame([(2001, "Order again")], GOALS_SCHEMA))
    assert mart_rows(visits, hosts, more, rules, tracked=TRACKED).count() == len(EXPECTED) + 4


def test_row_law(tables):
    """rows per matching (record, host) = max(1, tracked occurrences)."""
    visits, hosts, goals, rules = tables
    tl = with_tracked_goals(visits, TRACKED).select("VisitID", F.size("GoalIDs").alias("n")).collect()
    assert sorted(r.n for r in tl) == [0, 0, 0, 1, 1, 1, 1, 2, 2, 2]
    rows = explode_tracked_goals(visits, TRACKED).groupBy("VisitID").count().collect()
    assert {int(r.VisitID): r["count"] for r in rows}[1] == 4


def test_name_goal_rows_defaults(spark, tables):
    _, _, goals, _ = tables
    rows = spark.createDataFrame([(1, 2001), (2, 2004), (3, 0)], "VisitID INT, GoalID BIGINT")
    got = {r.VisitID: r.Goal_name for r in name_goal_rows(rows, goals).collect()}
    assert got == {1: "Order", 2: "", 3: ""}


def test_null_in_output_fails(spark, tables):
    visits, hosts, goals, rules = tables
    bad = visits.withColumn("Date", F.lit(None).cast("date"))
    with pytest.raises(Exception, match="NULL in column Date"):
        mart_rows(bad, hosts, goals, rules, tracked=TRACKED).collect()


def test_row_law_reconciles(spark, tables):
    from tests.conftest import data_dir
    from visitmart.plans.quality import mart_row_reconciliation
    from visitmart.sources.tables import Inputs, load_inputs

    from visitmart.schemas import TRACKED_GOALS

    for inputs, tracked in ((Inputs(*tables), TRACKED), (load_inputs(spark, data_dir("odd")), TRACKED_GOALS)):
        rows = mart_row_reconciliation(inputs, tracked).collect()
        assert rows and all(r.difference == 0 for r in rows)
        assert all(r.matched_records <= r.records and r.expected_rows >= r.host_pairs for r in rows)
