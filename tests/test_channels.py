from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from visitmart.functions.channels import ChannelRule, channel_label, rules_from_frame
from visitmart.operators.channels import label_channel
from visitmart.plans import quality
from visitmart.sources.tables import Inputs

PAID = r"^(cpc|banner|betta|tgb|cpm)\z"

# The ten channel rules of the production rule table, in precedence order.
RULES = [
    (1, "Реферальный трафик", "any", "referral", None, None, None, None),
    (2, "Органический поиск", "any", "organic", "organic", None, None, None),
    (3, "Без ссылки/ Прямой", "all", "direct", "direct", None, r"^\z", None),
    (4, "cpc-2gis", "all", None, None, r"^(2gis)\z", PAID, None),
    (5, "cpc-google", "all", r"^ad\z", None, r"^(google|google_rs)\z", PAID, None),
    (6, "Медийная реклама", "any", None, None, "^(media|_media|dbm|dfa|dd_)", None, None),
    (7, "Социальные сети", "any", None, None, "social_b2c|social_b2b", "social_b2c|social_b2b", None),
    (8, "cpc-yandex", "all", "^ad", None, "^yandex", "(cpc|banner|betta|tgb|cpm)", "ya_direct"),
    (9, "cpc-others", "all", r"ad\z", None, r"(?s)^(gmb|mytarget|target|facebook|vk.com|vk|vkontakte|yaspr)\z", PAID, None),
    (10, "Other sources", "all", None, None, None, None, None),
]
RULES_DDL = "rule_no INT, label STRING, mode STRING, traffic STRING, social STRING, source STRING, medium STRING, engine STRING"

# (traffic, social, source, medium, engine) -> expected rule number.
CASES = [
    (("referral", "", "", "", ""), 1),
    (("referral", "", "2gis", "cpc", ""), 1),
    (("organic", "", "", "", ""), 2),
    (("social", "organic", "", "", ""), 2),
    (("direct", "direct", "", "", ""), 3),
    (("direct", "", "", "", ""), 10),
    (("direct", "direct", "", "email", ""), 10),
    (("internal", "", "2gis", "banner", ""), 4),
    (("ad", "", "2gis", "cpc_x", ""), 10),
    (("ad", "", "google_rs", "cpm", ""), 5),
    (("ads", "", "google", "cpc", ""), 10),
    (("ad", "", "dd_video", "social_b2c", ""), 6),
    (("ad", "", "x_social_b2b", "", ""), 7),
    (("ad", "", "yandex", "cpc_social_b2c", "ya_direct"), 7),
    (("ad", "", "yandex", "cpc", "ya_direct"), 8),
    (("advert", "", "yandex_net", "x_tgb_y", "ya_direct_2"), 8),
    (("ad", "", "yandex", "cpc", ""), 10),
    (("ad", "", "vk", "betta", ""), 9),
    (("download", "", "vk-com", "cpc", ""), 9),
    (("ad", "", "Google", "cpc", ""), 10),
    (("", "referral", "", "", ""), 10),
    (("ad", "", "google", "cpc\n", ""), 10),
    (("ad", "", "vk\ncom", "cpc", ""), 9),
    (("direct", "direct", None, None, None), 3),
    (("ad", "", "multimedia", "cpm", ""), 10),
    ((None, None, None, None, None), 10),
]
VISIT_DDL = (
    "VisitID DECIMAL(20,0), LastsignTrafficSource STRING, LastSocialNetwork STRING, "
    "LastsignUTMSource STRING, LastsignUTMMedium STRING, LastAdvEngine STRING"
)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, RULES_DDL)


def test_every_case_takes_its_rule(spark, rules):
    visits = spark.createDataFrame([(Decimal(i), *vals) for i, (vals, _) in enumerate(CASES)], VISIT_DDL)
    got = {int(r.VisitID): r.sources for r in label_channel(visits, rules).collect()}
    labels = {r[0]: r[1] for r in RULES}
    assert got == {i: labels[rule] for i, (_, rule) in enumerate(CASES)}


def test_rule_hits_add_up(spark, rules):
    visits = spark.createDataFrame([(Decimal(i), *vals) for i, (vals, _) in enumerate(CASES)], VISIT_DDL)
    hits = quality.channel_rule_hits(Inputs(visits, None, None, rules)).orderBy("rule_no").collect()
    assert [h.rule_no for h in hits] == list(range(1, 11))
    assert sum(h.winning for h in hits) == len(CASES)
    assert all(h.shadowed == h.passing - h.winning >= 0 for h in hits)
    assert hits[9].passing == len(CASES)


def test_relabel_moves_direct_visits(spark, rules):
    visits = spark.createDataFrame([(Decimal(0), "direct", "", "", "", "")], VISIT_DDL)
    new = quality.without_pattern(rules_from_frame(rules), 3, "social")
    row = quality.relabel_impact(Inputs(visits, None, None, rules), new).collect()[0]
    assert (row.old_label, row.new_label, row.records) == ("Other sources", "Без ссылки/ Прямой", 1)


def test_modes_without_tests(spark):
    df = spark.createDataFrame([("x",)], "LastsignTrafficSource STRING")
    rules = [ChannelRule(1, "never", "any"), ChannelRule(2, "always", "all")]
    assert df.select(channel_label(rules)).collect()[0][0] == "always"


def test_bad_rule_tables_are_rejected(spark):
    with pytest.raises(ValueError):
        ChannelRule(1, "x", "some")
    dup = spark.createDataFrame([RULES[0], RULES[0]], RULES_DDL)
    with pytest.raises(ValueError):
        rules_from_frame(dup)


def test_null_inputs_read_as_empty(spark, rules):
    df = spark.createDataFrame([(Decimal(1), "direct", "direct", None, None, None)], VISIT_DDL)
    assert label_channel(df, rules).select("sources").collect()[0][0] == "Без ссылки/ Прямой"
    assert df.select(F.coalesce(F.col("LastsignUTMSource"), F.lit(""))).collect()[0][0] == ""


def test_literal_patterns_agree_with_regex_search(spark):
    from itertools import product

    from visitmart.functions.channels import literal_shape, pattern_test

    patterns = sorted({p for r in RULES for p in r[3:] if p is not None} | {r"^\z", "a|b", r"^(a|b)", r"(a|b)\z", "", r"\z"})
    fragments = ["", "ad", "cpc", "2gis", "google", "google_rs", "yandex", "media", "_media", "dd_", "vk", "vk.com",
                 "vk-com", "social_b2c", "referral", "organic", "direct", "ya_direct", "a", "b", "Я"]
    decorations = [("", ""), ("x", ""), ("", "x"), (" ", ""), ("", "\n"), ("", " "), ("X_", "_Y")]
    values = sorted({pre + f + suf for f, (pre, suf) in product(fragments, decorations)} | {"ad\nx", "\nad", "cpcbanner"})
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    simplified = [p for p in patterns if literal_shape(p) is not None]
    assert len(simplified) >= 10
    cols = []
    for i, p in enumerate(patterns):
        cols += [pattern_test(df.v, p).alias(f"s{i}"), df.v.rlike(p).alias(f"r{i}")]
    for row in df.select("v", *cols).collect():
        for i, p in enumerate(patterns):
            assert row[f"s{i}"] == row[f"r{i}"], (p, row.v)
