import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from visitmart.plans import store
from visitmart.plans.mart import mart_rows
from visitmart.schemas import MART_COLUMNS, STORED_MART_SCHEMA
from visitmart.sources.tables import Inputs, load_inputs
from tests.conftest import data_dir, multiset


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def full(inputs):
    return multiset(mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules).collect())


def restrict(rows, lo, hi):
    return {k: v for k, v in rows.items() if lo.isoformat() <= k[1] <= hi.isoformat()}


def test_build_layout_and_refusal(spark, inputs, full, scratch):
    target = os.path.join(scratch, "mart")
    store.build_mart(spark, inputs, target)
    assert multiset(store.read_mart(spark, target).collect()) == full
    with pytest.raises(FileExistsError):
        store.build_mart(spark, inputs, target)
    counts = store.partition_counts(spark, target).collect()
    assert sum(r.rows for r in counts) == sum(full.values())
    assert all(r.unsorted == 0 and r.null_cells == 0 for r in counts)
    dirs = sorted(d for d in os.listdir(target) if d.startswith("month="))
    assert dirs == [f"month={r.month}" for r in sorted(counts, key=lambda r: r.month)]


def test_range_build_and_read(spark, inputs, full, scratch):
    lo, hi = dt.date(2024, 2, 1), dt.date(2024, 3, 15)
    target = os.path.join(scratch, "staging")
    store.build_mart_range(spark, inputs, target, lo, hi)
    assert multiset(store.read_mart(spark, target).collect()) == restrict(full, lo, hi)
    assert sorted(os.listdir(target))[-2:] == ["month=202402", "month=202403"]
    read = store.read_mart(spark, target, "2024-02-10", "2024-03-01")
    assert multiset(read.collect()) == restrict(full, dt.date(2024, 2, 10), dt.date(2024, 3, 1))


def test_adjacent_ranges_add_up(spark, inputs, full, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    store.build_mart_range(spark, inputs, a, "2023-01-01", "2023-12-31")
    store.build_mart_range(spark, inputs, b, "2024-01-01", "2024-12-31")
    both = multiset(store.read_mart(spark, a).collect())
    for k, v in multiset(store.read_mart(spark, b).collect()).items():
        both[k] = both.get(k, 0) + v
    assert both == full


def test_reversed_and_malformed_ranges(spark, inputs, scratch):
    target = os.path.join(scratch, "reversed")
    store.build_mart_range(spark, inputs, target, "2024-03-01", "2024-02-01")
    empty = store.read_mart(spark, target)
    assert empty.count() == 0 and len(empty.columns) == 8
    bad = os.path.join(scratch, "bad")
    with pytest.raises(ValueError):
        store.build_mart_range(spark, inputs, bad, "2024-02-30", "2024-03-01")
    with pytest.raises(ValueError):
        store.build_mart_range(spark, inputs, bad, "yesterday", "2024-03-01")
    assert not os.path.exists(bad)


def test_apply_range_restores_full_mart(spark, inputs, full, scratch):
    lo, hi = dt.date(2024, 3, 10), dt.date(2024, 4, 5)
    outside = Inputs(inputs.visits.where(~F.col("Date").between(lo, hi)), inputs.hosts, inputs.goals, inputs.rules)
    target = os.path.join(scratch, "main")
    store.build_mart(spark, outside, target)
    store.apply_range(spark, inputs, target, lo, hi)
    assert multiset(store.read_mart(spark, target).collect()) == full
    store.apply_range(spark, inputs, target, lo, hi)
    assert multiset(store.read_mart(spark, target).collect()) == full
    assert all(r.unsorted == 0 for r in store.partition_counts(spark, target).collect())


def test_apply_range_empties_a_month(spark, inputs, scratch):
    target = os.path.join(scratch, "main2")
    store.build_mart(spark, inputs, target)
    gone = Inputs(inputs.visits.where(F.month("Date") != 2), inputs.hosts, inputs.goals, inputs.rules)
    store.apply_range(spark, gone, target, "2024-02-01", "2024-02-29")
    assert store.read_mart(spark, target, "2024-02-01", "2024-02-29").count() == 0
    assert store.read_mart(spark, target, "2024-01-01", "2024-01-31").count() > 0


def test_append_new_days(spark, inputs, full, scratch):
    early = Inputs(inputs.visits.where(F.col("Date") <= dt.date(2024, 6, 30)), inputs.hosts, inputs.goals, inputs.rules)
    target = os.path.join(scratch, "append")
    store.build_mart(spark, early, target)
    store.append_new_days(spark, inputs, target)
    assert multiset(store.read_mart(spark, target).collect()) == full
    store.append_new_days(spark, inputs, target)
    assert multiset(store.read_mart(spark, target).collect()) == full


def test_backfill_resumes(spark, inputs, full, scratch):
    target = os.path.join(scratch, "backfill")
    store.resume_monthly_backfill(spark, inputs, target, max_months=7)
    assert len(store.finished_months(spark, target)) == 7
    store.resume_monthly_backfill(spark, inputs, target)
    assert multiset(store.read_mart(spark, target).collect()) == full
    store.resume_monthly_backfill(spark, inputs, target)
    assert multiset(store.read_mart(spark, target).collect()) == full


def test_quarantine_accounts_for_every_record(spark, inputs, scratch):
    target = os.path.join(scratch, "quarantine")
    store.write_quarantine(spark, inputs, target)
    q = spark.read.parquet(target)
    from visitmart.operators.regions import matched_visits

    assert q.count() + matched_visits(inputs.visits, inputs.hosts).count() == inputs.visits.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"no_url", "unknown_host"}


def test_null_row_fails_before_any_table_exists(spark, inputs, scratch):
    target = os.path.join(scratch, "nulls")
    bad = Inputs(inputs.visits.withColumn("Date", F.lit(None).cast("date")), inputs.hosts, inputs.goals, inputs.rules)
    with pytest.raises(Exception, match="NULL in column"):
        store.build_mart(spark, bad, target)
    assert not os.path.exists(target)
    assert not [p for p in os.listdir(scratch) if p.startswith("nulls")]


def test_existing_target_is_left_unchanged(spark, inputs, scratch):
    target = os.path.join(scratch, "kept")
    store.build_mart_range(spark, inputs, target, "2024-01-01", "2024-01-31")

    def listing():
        return sorted((d, f, os.path.getsize(os.path.join(d, f))) for d, _, fs in os.walk(target) for f in fs)

    before = listing()
    with pytest.raises(FileExistsError):
        store.build_mart(spark, inputs, target)
    assert listing() == before


def test_staging_vs_mart_diff(spark, inputs, scratch):
    lo, hi = dt.date(2024, 2, 1), dt.date(2024, 3, 15)
    mart, staging = os.path.join(scratch, "m"), os.path.join(scratch, "s")
    store.build_mart(spark, inputs, mart)
    store.build_mart_range(spark, inputs, staging, lo, hi)
    same = store.staging_vs_mart(spark, staging, mart, lo, hi).collect()
    assert sorted(r.month for r in same) == [202402, 202403]
    assert all(r.only_in_staging == 0 and r.only_in_mart == 0 and r.staging_rows == r.mart_rows > 0 for r in same)
    other = os.path.join(scratch, "s2")
    fewer = Inputs(inputs.visits.where(F.col("Date") != dt.date(2024, 2, 14)), inputs.hosts, inputs.goals, inputs.rules)
    store.build_mart_range(spark, fewer, other, lo, hi)
    diff = {r.month: r for r in store.staging_vs_mart(spark, other, mart, lo, hi).collect()}
    lost = store.read_mart(spark, mart, "2024-02-14", "2024-02-14").count()
    assert lost > 0
    assert (diff[202402].only_in_mart, diff[202402].only_in_staging) == (lost, 0)
    assert diff[202403].only_in_mart == 0


def test_one_file_is_not_computed_by_one_task(spark):
    groups = spark.range(100).groupBy("id").count()
    plan = store.in_one_file(groups)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" in plan and "Coalesce" not in plan


def test_date_order_is_checked_without_sorting_rows(spark, scratch):
    """Falls of Date inside and between the batches that are read count once."""
    days = [3, 1, 2, 2, 1, 5, 6, 4, 4, 7, 1]
    rows = [(i, dt.date(2024, 1, d), 0, *"abcde", 202401) for i, d in enumerate(days)]
    columns = [*MART_COLUMNS, "month"]
    typed = [F.col(c).cast(STORED_MART_SCHEMA[c].dataType).alias(c) for c in columns]
    spark.createDataFrame(rows, columns).select(typed).coalesce(1).write.partitionBy("month").parquet(f"{scratch}/m")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        counts = store.partition_counts(spark, f"{scratch}/m")
        assert [tuple(r) for r in counts.collect()] == [(202401, 11, 11, 11, 4, 0)]
        assert "MapInArrow" in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
