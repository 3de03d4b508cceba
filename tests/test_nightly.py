"""The nightly job publishes the marts only when no error-severity check fails, and carries history on."""

import datetime as dt

from pyspark.sql import functions as F

from journal_fixture import AS_OF, tables
from trainbook.plans.nightly import nightly_refresh
from trainbook.sources.store import run_dir

NAMES = ["journal_files", "plan_observations", "goal_observations", "food_days", "subjects"]


def _landing(spark, frames):
    root = run_dir(spark, "landing")
    for name, df in zip(NAMES, frames):
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _published(spark):
    return {t.name for t in spark.catalog.listTables()}


def test_clean_run_publishes_and_warnings_do_not_block(spark):
    for t in ("daily_facts", "exercise_sessions", "weekly_training"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    report = nightly_refresh(spark, _landing(spark, tables(spark)), as_of=AS_OF)
    status = {r.check_name: r.status for r in report.collect()}
    assert "error" not in status.values() and "warn" in status.values()
    assert {"daily_facts", "exercise_sessions", "weekly_training"} <= _published(spark)
    assert spark.table("daily_facts").count() == 9


def test_error_blocks_publishing(spark):
    files, plan, goals, food, subjects = tables(spark)
    # A made-up check-in with an out-of-range rating (energy 6).
    bad = files.where(F.col("file") == "2026-10-13.md").withColumn(
        "text", F.regexp_replace("text", "energy: 5", "energy: 6"))
    files = files.where(F.col("file") != "2026-10-13.md").unionByName(bad)
    for t in ("daily_facts", "exercise_sessions", "weekly_training"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    report = nightly_refresh(spark, _landing(spark, (files, plan, goals, food, subjects)), as_of=AS_OF)
    status = {r.check_name: (r.failures, r.status) for r in report.collect()}
    assert status["between:checkins.energy"] == (1, "error")
    assert not ({"daily_facts", "exercise_sessions", "weekly_training"} & _published(spark))


def test_second_night_uses_the_new_plan_and_keeps_the_old(spark):
    files, plan, goals, food, subjects = tables(spark)
    out = run_dir(spark, "nights")
    edit = dt.datetime(2026, 10, 13, 5)
    nightly_refresh(spark, _landing(spark, (files, plan, goals, food, subjects)), out_dir=out, as_of=AS_OF)
    before = {r.date: r.planned_session for r in spark.table("daily_facts").collect()}
    # The second night no longer sees the first observations, only a made-up new plan.
    new = plan.limit(1).withColumn("observed_at", F.lit(edit.isoformat(sep=" ")).cast("timestamp_ntz")).withColumn("tuesday", F.lit("swim"))
    fewer = files.where("folder != 'Workouts'")
    nightly_refresh(spark, _landing(spark, (fewer, new, goals, food, subjects)), out_dir=out, as_of=AS_OF,
                    loaded_at=dt.datetime(2026, 10, 15, 6))
    after = {r.date: r.planned_session for r in spark.table("daily_facts").collect()}
    last = dt.date(2026, 10, 13)
    assert after[last] == "swim" != before[last]
    assert all(after[d] == before[d] for d in before if d in after and d < last)
    assert spark.table("raw_sets").count() == 0 and spark.table("raw_checkins").count() == 4
    assert [r[0] for r in spark.table("raw_plan").select("_loaded_at").distinct().collect()] == [dt.datetime(2026, 10, 15, 6)]
