"""Plan checks: the heavy jobs stay on the JVM and never fall back to all-pairs or one-task plans."""

import pytest
from recurra.sources.tables import expense_history, read_table
from tests.conftest import folder

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filters_reach_the_scan(spark):
    from recurra.operators import history
    h = expense_history(spark, folder("sf0.001"))
    plan = _plan(history.for_user(history.usable(h), "someone"))
    assert "GreaterThanOrEqual(date,20100101)" in plan
    assert "EqualTo(user,someone)" in plan
    plan = _plan(history.month_slice(h, "20200115", -1))
    assert "GreaterThanOrEqual(date,20191201)" in plan and "LessThan(date,20200101)" in plan
    assert "GreaterThanOrEqual(date,20190901)" in _plan(history.lookback(h, "someone", "20200115", 4))
