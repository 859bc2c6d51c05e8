"""Data-quality reports on small invented tables."""

from decimal import Decimal

from visitmart.plans import quality
from visitmart.schemas import GOALS_SCHEMA, HOSTS_SCHEMA
from visitmart.sources.tables import Inputs
from tests.test_channels import VISIT_DDL


def test_channel_noise_values(spark):
    values = ["cpc", "CPC", "cpc ", " yandex", "cpc\n", "a\tb", " vk", "Яндекс", "", None, "google_rs", "vk "]
    rows = [(Decimal(i), v, "", "", "", "") for i, v in enumerate(values)]
    visits = spark.createDataFrame(rows, VISIT_DDL)
    got = {r.value for r in quality.channel_input_noise(Inputs(visits, None, None, None)).collect() if r.column_name == "traffic"}
    assert got == {"CPC", "cpc ", " yandex", "cpc\n", "a\tb", " vk", "Яндекс", "vk "}


def test_ambiguous_host_keys(spark):
    hosts = spark.createDataFrame(
        [
            ("a.ru", "R1", "M"),
            ("a.ru", "R1", "M"),
            ("a.ru", "R2", None),
            ("b.ru", None, None),
            ("b.ru", None, None),
            ("B.ru", "R", "M"),
            ("c.ru", "R", "M"),
        ],
        HOSTS_SCHEMA,
    )
    got = {r.Host_type: (r.rows, r.regions, r.exact_repeats) for r in quality.ambiguous_host_keys(Inputs(None, hosts, None, None)).collect()}
    assert got == {"a.ru": (3, 2, 1), "b.ru": (2, 0, 1)}


def test_goal_catalog_status(spark):
    goals = spark.createDataFrame([(1, "One"), (2, None), (3, "Three"), (3, "Three again")], GOALS_SCHEMA)
    visits = spark.createDataFrame([(Decimal(1), [1, 1, 4, 9]), (Decimal(2), None)], "VisitID DECIMAL(20,0), GoalsID ARRAY<BIGINT>")
    rows = quality.tracked_goal_catalog_check(Inputs(visits, None, goals, None), tracked=(1, 2, 3, 4)).collect()
    got = {r.GoalID: (r.catalog_rows, r.named_rows, r.occurrences, r.status) for r in rows}
    assert got == {1: (1, 1, 2, "ok"), 2: (1, 0, 0, "unnamed"), 3: (2, 2, 0, "duplicate"), 4: (0, 0, 1, "missing")}


def test_heavy_clients_threshold(spark):
    import datetime as dt

    from visitmart.plans.visits import heavy_clients_daily
    from visitmart.schemas import VISITS_SCHEMA

    day = dt.date(2024, 5, 1)

    def visit(vid, client, goals=None):
        return (Decimal(vid), Decimal(client), day, dt.datetime(2024, 5, 1, 10), "https://a.ru/", goals, "", "", "", "", "", "", 1, 5)

    rows = [visit(i, 7, [61240537] if i < 3 else []) for i in range(31)]
    rows += [visit(100 + i, 8) for i in range(30)]
    rows += [visit(200 + i, 0) for i in range(40)]
    rows += [visit(0, 7)]
    visits = spark.createDataFrame(rows, VISITS_SCHEMA)
    got = [(int(r.ClientID), r.visits, r.converting_visits) for r in heavy_clients_daily(Inputs(visits, None, None, None)).collect()]
    assert got == [(7, 31, 3)]


def test_record_digest_tells_null_positions_apart(spark):
    from visitmart.operators.records import record_digest

    rows = [
        (1, None, "x", [1, None]),
        (1, "x", None, [None, 1]),
        (1, "x", None, [1, None]),
        (1, "x", None, [1, None]),
        (1, "x", "", [1]),
    ]
    df = spark.createDataFrame(rows, "id INT, a STRING, b STRING, g ARRAY<BIGINT>")
    digests = [r[0] for r in df.select(record_digest(df)).collect()]
    assert len(set(digests)) == 4
    assert digests[2] == digests[3]
