"""Physical-plan properties of the main tables: no Python evaluation, no
nested-loop or cartesian join, and no window over a single partition."""

import re

import pytest

from trainbook.plans import jobs

BANNED = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", ["daily_facts", "exercise_sessions", "weekly_training", "wearable_daily",
                                  "sleep_episodes", "plan_history", "quality_report", "daily_facts_from_samples"])
def test_plan_stays_distributed(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, op
    for m in re.finditer(r"Window \[(.*?)\], \[(.*?)\], \[(.*?)\]", plan):
        assert m.group(2).strip(), "window without partitioning"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = jobs.wearable_daily(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(type, [resting_hr,sleep,steps])" in plan
    assert "synced_at" in plan and "locale" not in plan
