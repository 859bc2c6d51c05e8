from pyspark.sql import functions as F

from visitmart.functions.urls import landing_path, site_key, url_host

CASES = [
    ("https://msk.example.ru/", "msk.example.ru"),
    ("http://spb.example.ru/a?b=c.ru/", "spb.example.ru"),
    ("https://www.MSK.example.ru/", "www.MSK.example.ru"),
    ("https://msk.example.ru", "msk.exam"),
    ("https://msk.example.ru?a=123", "msk.example.ru"),
    ("https://msk.example.ru:443/", "msk.example.r"),
    ("msk.example.ru/a", "k.example.ru"),
    ("https://example.com/?r=a.ru/", "example.com/?r=a.ru"),
    ("https://пример.ru/я", "пример.ru"),
    ("a.ru/?u=http://b", ""),
    ("", ""),
    ("https://a.b.ru/x?y", "a.b.ru"),
    ("a.b.ru/", "b.ru"),
    ("https://h.ru:443/", "h.r"),
    (None, None),
]


def test_site_key_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in CASES], "u STRING")
    got = [r[0] for r in df.select(site_key(F.col("u"))).collect()]
    assert got == [k for _, k in CASES]


def test_url_host_and_landing_path(spark):
    rows = [
        ("https://msk.example.ru/a/b?x=1", "msk.example.ru", "a/b"),
        ("http://Spb.example.ru:8080/p#frag", "Spb.example.ru", ""),
        ("msk.example.ru/path", "msk.example.ru", "path"),
        ("https://x.example.ru?q=.ru/y", "x.example.ru?q=.ru/y".split("?")[0], "y"),
        ("https://x.example.ru/", "x.example.ru", ""),
        ("https://x.example.com/a", "x.example.com", ""),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in rows], "u STRING")
    got = df.select(url_host("u"), landing_path("u")).collect()
    assert [(r[0], r[1]) for r in got] == [(h, p) for _, h, p in rows]
