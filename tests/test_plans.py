"""Physical plans: filters reach the scan, relational jobs stay in the JVM, windows are partitioned."""

import re

import pytest

from tidecast.plans import evaluation as EV
from tidecast.plans import panel as PA

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_study_period_is_pushed_to_the_quote_scan(spark, data_dir):
    plan = plan_of(PA.split_by_date(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [" in plan and "trade_date" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(PA.filter_history(spark, f"{data_dir}/sf0.001"))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "open" not in schema and "volume" not in schema and "close" in schema


@pytest.mark.parametrize("job", [
    EV.join_actuals, EV.wmape, EV.seasonal_naive_intervals, PA.split_validation_tail, PA.tail_per_series,
    
])
def test_relational_jobs_have_no_python_stage_and_partitioned_windows(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    # Every window names its partition keys: none runs over all rows in one task.
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    for line in windows:
        assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_panel_resolution_aggregates_partially(spark, data_dir):
    plan = plan_of(PA.distinct_series(spark, f"{data_dir}/sf0.001"))
    assert "partial_max" in plan


@pytest.mark.parametrize("job", [
    PA.split_last_periods,
    EV.baseline_backtest,
])
def test_global_statistics_never_pair_every_row(spark, data_dir, job):
    # One-row statistics enter as scalar subqueries, never as a join that pairs rows without keys.
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_predictions_meet_their_test_rows_by_number(spark, data_dir):
    joins = [line for line in plan_of(EV.align_predictions(spark, f"{data_dir}/sf0.001")).splitlines() if "Join" in line]
    assert joins and not any(" > " in line or " < " in line for line in joins)
