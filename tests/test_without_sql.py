"""Queries whose result SQL cannot state exactly: approximate answers within
their error bounds, the restated-days diff against a brute-force comparison,
the history replay against the one-pass history, and the energy model by
held-out accuracy."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trainbook.operators.daily import DAILY_COLUMNS
from trainbook.operators.model import holdout_error
from trainbook.plans import jobs
from trainbook.plans.journal import Journal
from trainbook.plans.stateful import journal_before, replay_history
from trainbook.operators.extract import PLAN_KEYS
from trainbook.sources.store import run_dir
from trainbook.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_active_subjects_within_bound(spark, sf):
    est = {r.date: (r.samples, r.active_subjects_est) for r in jobs.active_subjects_approx(spark, sf).collect()}
    samples = read_table(spark, sf, "device_samples").withColumn("date", F.to_date("end_ts"))
    exact = {r.date: (r.n, r.people) for r in samples.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("subject_id").alias("people")).collect()}
    assert est.keys() == exact.keys()
    for d, (n, people) in exact.items():
        assert est[d][0] == n
        assert abs(est[d][1] - people) <= 0.05 * people


def test_distinct_exercises_within_bound(spark, sf):
    rows = jobs.distinct_exercises_approx(spark, sf).collect()
    raw = jobs.raw_sets(spark, sf).withColumn("month", F.trunc("date", "month"))
    exact = {r.month: r for r in raw.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(F.lower(F.trim("exercise"))).alias("staged"),
        F.countDistinct("exercise").alias("raw")).collect()}
    staged = {r.month: r.n for r in jobs.stage_sets(spark, sf).withColumn("month", F.trunc("date", "month"))
              .groupBy("month").agg(F.countDistinct("exercise").alias("n")).collect()}
    for r in rows:
        assert r.set_rows == exact[r.month].n
        assert abs(r.exercises_est - staged[r.month]) <= 0.05 * staged[r.month]
        assert abs(r.raw_names_est - exact[r.month].raw) <= 0.05 * exact[r.month].raw


def _rank_ok(values, got, p):
    values = sorted(values)
    n = len(values)
    slack = max(1, int(0.01 * n))
    target = p * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack + 1 for r in ranks)


def test_adherence_quantiles_within_rank_bound(spark, sf):
    weekly = jobs.weekly_training(spark, sf).where(F.col("adherence").isNotNull()).collect()
    by_week = defaultdict(list)
    for r in weekly:
        by_week[r.week_start].append(r.adherence)
    for r in jobs.adherence_quantiles_approx(spark, sf).collect():
        vals = by_week[r.week_start]
        assert r.people == len(vals)
        assert abs(r.mean_adherence - sum(vals) / len(vals)) < 1e-9
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, got, p)


def test_daily_steps_quantiles_within_rank_bound(spark, sf):
    by_day = defaultdict(list)
    for r in jobs.wearable_daily(spark, sf).where(F.col("steps").isNotNull()).collect():
        by_day[r.date].append(r.steps)
    for r in jobs.daily_steps_quantiles_approx(spark, sf).collect():
        vals = by_day[r.date]
        assert r.people == len(vals)
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, got, p)


def test_restated_days_match_brute_force(spark, sf):
    cutoff = dt.datetime(2026, 10, 1)
    journal = Journal.from_root(spark, sf)

    def days(daily):
        out = defaultdict(list)
        for r in daily.collect():
            out[(r.subject_id, r.date)].append(tuple(r[c] for c in DAILY_COLUMNS))
        return {k: sorted(v, key=repr) for k, v in out.items()}

    before = days(journal_before(journal, cutoff, "2026-09-30").daily)
    after = days(Journal.from_root(spark, sf, as_of="2026-09-30").daily)
    expected = {}
    for k in before.keys() | after.keys():
        if k not in before:
            expected[k] = "added"
        elif k not in after:
            expected[k] = "removed"
        elif before[k] != after[k]:
            expected[k] = "changed"
    got = {(r.subject_id, r.date): r.change for r in jobs.restated_days(spark, sf).collect()}
    assert got == expected


def test_replay_resumes_to_the_same_history(spark, sf):
    obs = read_table(spark, sf, "plan_observations")
    path = run_dir(spark, "replay-test")
    replay_history(spark, obs.where(F.col("observed_at") < F.lit("2026-05-01").cast("timestamp_ntz")), PLAN_KEYS, path)
    resumed = replay_history(spark, obs, PLAN_KEYS, path)
    expected = jobs.plan_history(spark, sf)
    cols = expected.columns
    assert sorted(map(tuple, resumed.select(cols).collect())) == sorted(map(tuple, expected.collect()))


def test_energy_model_scores_every_day(spark, sf):
    scored = jobs.next_energy_model(spark, sf)
    assert scored.count() == jobs.daily_facts(spark, sf).count()
    assert scored.where(F.col("predicted_next_energy").isNull()).count() == 0


def test_energy_model_learns_a_known_relation(spark):
    import random

    from trainbook.operators.daily import DAILY_COLUMNS
    from trainbook.operators.model import next_energy_model

    # Made-up days: next-morning energy rises with sleep and falls with steps,
    # plus noise; some inputs and labels are missing.
    rng = random.Random(3)
    rows = []
    for subject in range(60):
        for day in range(40):
            sleep = rng.uniform(4, 9)
            steps = rng.randint(1000, 20000)
            energy = 1 + 0.5 * sleep - 0.0001 * steps + rng.gauss(0, 0.2)
            row = dict.fromkeys(DAILY_COLUMNS)
            row.update(subject_id=subject, date=dt.date(2026, 1, 1) + dt.timedelta(days=day),
                       plan_status="rest", is_planned_training=False,
                       sleep_h=None if day % 11 == 0 else sleep, steps=None if day % 13 == 0 else steps,
                       next_energy=None if day % 7 == 0 else energy)
            rows.append(tuple(row[c] for c in DAILY_COLUMNS))
    daily = spark.createDataFrame(rows, _DAILY_SCHEMA)
    err = {r.split: r for r in holdout_error(next_energy_model(daily)).collect()}
    assert err["test"].rmse < 0.6 * err["test"].baseline_rmse


_DAILY_SCHEMA = (
    "subject_id BIGINT, date DATE, weekday STRING, planned_session STRING, is_planned_training BOOLEAN, "
    "plan_status STRING, kcal_target INT, protein_target INT, kcal DOUBLE, protein_g DOUBLE, carbs_g DOUBLE, "
    "fat_g DOUBLE, food_status STRING, hit_protein BOOLEAN, exercises BIGINT, sets BIGINT, volume_kg DOUBLE, "
    "energy DOUBLE, mood DOUBLE, gut DOUBLE, sleep_h DOUBLE, resting_hr DOUBLE, steps INT, cardio_min DOUBLE, "
    "cardio_km DOUBLE, workout_kcal DOUBLE, next_energy DOUBLE, next_mood DOUBLE, next_gut DOUBLE")
