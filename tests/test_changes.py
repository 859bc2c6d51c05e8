"""Changes to a stored mart that stop half way, and tables split into files."""

import datetime as dt
import os

import pytest

from tests.conftest import data_dir, multiset
from visitmart import jobs
from visitmart.functions.channels import literal_shape
from visitmart.functions.dates import parse_date
from visitmart.plans import store
from visitmart.sources.tables import Inputs, load_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


def rows_of(df):
    return multiset(df.collect())


def test_a_named_batch_is_added_once(spark, inputs, scratch):
    rows = jobs.conversion_mart_rows(spark, data_dir("sf0.001"))
    for _ in range(2):
        store.append_batch(rows, f"{scratch}/mart", "stream-a", 7)
    assert store.read_mart(spark, f"{scratch}/mart").count() == rows.count() > 0


def data_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files]


def test_finished_changes_leave_no_files(spark, inputs, scratch):
    target = f"{scratch}/mart"
    store.build_mart(spark, inputs, target)
    rows = jobs.conversion_mart_rows(spark, data_dir("sf0.001")).where("Date = '2024-03-01'")
    for number in range(4):
        store.append_batch(rows, target, "stream-a", number)
        store.apply_range(spark, inputs, target, "2024-03-01", "2024-03-31")
    assert data_files(f"{target}/_pending") == []
    assert [f for f in os.listdir(f"{target}/_applied") if not f.startswith(".")] == ["stream-a-3"]
    assert rows_of(store.read_mart(spark, target)) == rows_of(jobs.conversion_mart_rows(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", ["visits", "visits.parquet"])
def test_streams_read_a_table_of_several_files(spark, scratch, name):
    source = data_dir("sf0.001")
    for table in ("mrf_dict", "goals", "channel_rules"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{source}/visits.parquet").repartition(4).write.parquet(f"{scratch}/{name}")
    streamed = rows_of(jobs.stream_visits_to_mart(spark, scratch))
    assert streamed and streamed == rows_of(jobs.conversion_mart_rows(spark, source))
    assert jobs.stream_hourly_channel_visits(spark, scratch).count() > 0


@pytest.mark.parametrize("text", ["2024-W05-1", " 2024-01-01", "2024-01-01\n", "20240101", "2024-02-30"])
def test_malformed_dates_are_refused(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_a_pattern_ending_in_a_newline_keeps_it():
    assert literal_shape("abc\n") == (False, ["abc\n"], False)


def test_promotion_writes_exactly_the_staged_rows(spark, inputs, scratch):
    target, staging = f"{scratch}/mart", f"{scratch}/staging"
    store.build_mart(spark, inputs, target)
    few = Inputs(inputs.visits.where("Date = '2024-03-12'"), inputs.hosts, inputs.goals, inputs.rules)
    store.build_mart(spark, few, staging)
    before = store.read_mart(spark, target)
    want = rows_of(before.where("Date not between '2024-03-10' and '2024-04-05'").union(store.read_mart(spark, staging)))
    with pytest.raises(ValueError):
        store.promote_staging(spark, staging, target, "2024-03-13", "2024-04-05")
    for _ in range(2):
        store.promote_staging(spark, staging, target, "2024-03-10", "2024-04-05")
        assert rows_of(store.read_mart(spark, target)) == want


def test_catalog_mart_is_built_by_name(spark, inputs):
    for name, table in zip("vhgr", (inputs.visits, inputs.hosts, inputs.goals, inputs.rules)):
        table.createOrReplaceTempView(f"named_{name}")
    names = [f"named_{name}" for name in "vhgr"]
    target = store.build_catalog_mart(spark, *names, "named_mart")
    try:
        found = spark.table(target).drop("month")
        assert rows_of(found) == rows_of(jobs.conversion_mart_rows(spark, data_dir("sf0.001")))
        with pytest.raises(FileExistsError):
            store.build_catalog_mart(spark, *names, target)
    finally:
        spark.sql(f"DROP TABLE {target}")
