"""Physical plans: broadcast joins, no shuffle in the mart, pushed filters,
month pruning, no Python in the SQL hot path."""

import os

import pytest

from visitmart.plans import store
from visitmart.plans.mart import mart_rows, visits_in_date_range
from visitmart.sources.tables import load_inputs
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


def test_mart_plan_is_two_broadcast_joins_without_shuffle(inputs):
    plan = plan_of(mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_dates(inputs):
    m = mart_rows(visits_in_date_range(inputs.visits, "2024-02-01", "2024-02-29"), inputs.hosts, inputs.goals, inputs.rules)
    plan = plan_of(m)
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2024-02-01), LessThanOrEqual(Date,2024-02-29)" in plan
    assert "ClientID" not in plan and "PageViews" not in plan


def test_range_read_prunes_months(spark, inputs, scratch):
    target = os.path.join(scratch, "mart")
    store.build_mart(spark, inputs, target)
    df = store.read_mart(spark, target, "2024-02-10", "2024-03-20")
    plan = plan_of(df)
    pruning = plan[plan.index("PartitionFilters: ["):]
    pruning = pruning[: pruning.index("]")]
    assert ">= 202402" in pruning and "<= 202403" in pruning


def test_large_dimension_is_not_broadcast(spark, inputs):
    from visitmart.operators.dimensions import bounded_broadcast

    hinted = bounded_broadcast(inputs.hosts, max_rows=10)
    assert "broadcast" not in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in bounded_broadcast(inputs.hosts)._jdf.queryExecution().logical().toString().lower()


def test_monthly_write_layout_is_one_rebalance_and_a_local_sort(inputs):
    layout = store.monthly_layout(mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules))
    plan = layout._jdf.queryExecution().executedPlan().toString()
    initial = plan[plan.index("Initial Plan"):] if "Initial Plan" in plan else plan
    assert initial.count("Exchange hashpartitioning(month") == 1
    assert initial.count("Exchange") == initial.count("Exchange hashpartitioning(month") + initial.count("BroadcastExchange")
    assert "Sort [month" in initial and "Date" in initial[initial.index("Sort [month"):][:80]
