"""Invariants over the sf0.01 tables: a dense calendar, validity ranges that
never overlap, weekly counts that add up, and unique session keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trainbook.plans.journal import Journal


@pytest.fixture(scope="module")
def journal(spark, data_dir):
    return Journal.from_root(spark, f"{data_dir}/sf0.01")


def test_calendar_is_dense(journal):
    per = journal.spine.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"),
        F.countDistinct("date").alias("distinct"))
    bad = per.where((F.col("n") != F.date_diff("hi", "lo") + 1) | (F.col("n") != F.col("distinct")))
    assert bad.count() == 0


@pytest.mark.parametrize("table,keys", [("staged_plan", ["subject_id", "weekday"]), ("staged_goals", ["subject_id"])])
def test_validity_ranges_do_not_overlap(journal, table, keys):
    ranges = getattr(journal, table).where(F.col("valid_from") < F.col("valid_to"))
    w = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    prev_end = F.lag("valid_to").over(w)
    assert ranges.select(prev_end.alias("p"), "valid_from").where(F.col("p") > F.col("valid_from")).count() == 0


def test_weekly_counts_add_up(journal):
    weekly = journal.weekly
    assert weekly.where(F.col("planned_sessions") != F.col("done_sessions") + F.col("skipped_sessions")).count() == 0
    assert weekly.where(~F.col("adherence").between(0, 1)).count() == 0


def test_session_keys_are_unique(journal):
    s = journal.sessions
    assert s.count() == s.select("subject_id", "date", "exercise").distinct().count()


def test_one_daily_row_per_day_without_repeated_notes(journal):
    repeated = journal.checkins.groupBy("subject_id", "date").count().where("count > 1").select("subject_id", "date")
    repeated = repeated.unionByName(
        journal.health.groupBy("subject_id", "date").count().where("count > 1").select("subject_id", "date"))
    daily = journal.daily.join(repeated, ["subject_id", "date"], "left_anti")
    assert daily.count() == daily.select("subject_id", "date").distinct().count()
