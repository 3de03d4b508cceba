"""Stored-state rules: history apply, retries, stale runs and the daily refresh."""

import datetime as dt

from pyspark.sql import functions as F

from journal_fixture import AS_OF, tables
from trainbook.operators.extract import PLAN_KEYS
from trainbook.operators.history import scd2_history
from trainbook.plans.journal import Journal
from trainbook.plans.stateful import apply_runs, journal_before, refresh_daily, replay_history
from trainbook.sources.store import RunTable, run_dir

WEEK = PLAN_KEYS
SCHEMA = "subject_id BIGINT, observed_at TIMESTAMP_NTZ, " + ", ".join(f"{d} STRING" for d in WEEK)


def obs(spark, rows):
    return spark.createDataFrame([(s, ts, *(dict(v).get(d) for d in WEEK)) for s, ts, v in rows], SCHEMA)


def history_rows(df):
    return sorted((tuple(r) for r in df.select("subject_id", "version_from", "version_to", *WEEK).collect()), key=repr)


def test_apply_equals_one_pass_history_and_retry_is_a_no_op(spark):
    t = [dt.datetime(2026, 1, d, 6) for d in range(1, 6)]
    rows = [(1, t[0], {"monday": "push"}), (1, t[1], {"monday": "push"}), (1, t[2], {"monday": "pull"}),
            (2, t[0], {}), (2, t[3], {"friday": "legs"})]
    stored = obs(spark, rows[:2] + rows[3:4])
    run = obs(spark, [rows[2], rows[4]])
    path = run_dir(spark, "apply-test")
    apply_runs(spark, path, stored, WEEK)
    once = history_rows(apply_runs(spark, path, run, WEEK))
    twice = history_rows(apply_runs(spark, path, run, WEEK))
    assert once == twice == history_rows(scd2_history(obs(spark, rows), WEEK))
    assert RunTable(spark, path).last_run() == 2


def test_only_changed_people_are_written(spark):
    path = run_dir(spark, "changed-test")
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    apply_runs(spark, path, obs(spark, [(i, first, {"monday": "a"}) for i in (1, 2, None)]), WEEK)
    run = obs(spark, [(1, second, {"monday": "a"}), (2, second, {"monday": "b"}), (None, second, {"monday": "a"})])
    assert apply_runs(spark, path, run, WEEK).count() == 4
    assert {r.subject_id for r in spark.read.parquet(f"{path}/rows/run=2").collect()} == {2}


def test_replay_goes_on_after_a_stop(spark):
    """Observations are added to a month that was stored before."""
    rows = [(s, dt.datetime(2026, m, d), {"monday": f"plan {(m * d + s) % 3}"}) for s in (1, 2) for m in (11, 12) for d in (1, 9, 20)]
    rows += [(1, dt.datetime(2027, 1, 5), {})]
    path = run_dir(spark, "replay-test")
    replay_history(spark, obs(spark, [r for r in rows if r[1] < dt.datetime(2026, 12, 10)]), WEEK, path)
    assert history_rows(replay_history(spark, obs(spark, rows), WEEK, path)) == history_rows(scd2_history(obs(spark, rows), WEEK))


def test_run_older_than_open_version_is_rejected(spark):
    t = [dt.datetime(2026, 1, d, 6) for d in range(1, 6)]
    path = run_dir(spark, "stale-test")
    apply_runs(spark, path, obs(spark, [(1, t[0], {"monday": "a"}), (1, t[3], {"monday": "b"})]), WEEK)
    before = history_rows(RunTable(spark, path).read())
    after = history_rows(apply_runs(spark, path, obs(spark, [(1, t[1], {"monday": "c"})]), WEEK))
    assert after == before


def test_new_subject_gets_one_open_version(spark):
    path = run_dir(spark, "new-subject-test")
    apply_runs(spark, path, obs(spark, [(1, dt.datetime(2026, 1, 1), {"monday": "a"})]), WEEK)
    got = history_rows(apply_runs(spark, path, obs(spark, [(7, dt.datetime(2026, 2, 1), {"sunday": "rest"})]), WEEK))
    assert [r for r in got if r[0] == 7] == [(7, dt.datetime(2026, 2, 1), None, None, None, None, None, None, None, "rest")]


def test_daily_refresh_equals_full_rebuild_and_is_idempotent(spark):
    files, plan, goals, food, subjects = tables(spark)
    other = tables(spark, subject=2, shift_days=2)
    files, plan, goals, food, subjects = [a.unionByName(b) for a, b in zip((files, plan, goals, food, subjects), other)]
    # Subject 2's notes arrive late: their captures are stamped after the cutoff.
    cutoff = dt.datetime(2026, 10, 2)
    files = files.withColumn("modified_at", F.when(F.col("subject_id") == 2, F.lit(dt.datetime(2026, 10, 20)))
                             .otherwise(F.col("modified_at")).cast("timestamp_ntz"))
    full = Journal(spark, files, plan, goals, food, subjects, as_of=AS_OF)
    path = run_dir(spark, "refresh-test")
    store = RunTable(spark, path)
    store.write(journal_before(full, cutoff).daily, 1)

    def new(df, ts):
        return df.where(F.col(ts) >= F.lit(cutoff).cast("timestamp_ntz"))

    args = (new(files, "modified_at"), new(food, "fetched_at"), new(plan, "observed_at"), new(goals, "observed_at"))
    refreshed = refresh_daily(spark, path, full, *args)
    expected = sorted(map(repr, full.daily.collect()))
    assert sorted(map(repr, refreshed.collect())) == expected
    refresh_daily(spark, path, full, *[a.where("subject_id = 2") for a in args])
    assert {r.subject_id for r in spark.read.parquet(f"{path}/rows/run=3").collect()} == {2}
    last = store.last_run()
    empty = [a.limit(0) for a in args]
    again = refresh_daily(spark, path, full, *empty)
    assert store.last_run() == last
    assert sorted(map(repr, again.collect())) == expected
