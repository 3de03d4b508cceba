import datetime as dt

from pyspark.sql import functions as F

from journal_fixture import AS_OF, journal, tables
from trainbook.plans.journal import Journal

D = dt.date


def rows(df, cols, order):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*order).collect()]


def test_histories_have_four_versions(spark):
    j = journal(spark)
    assert j.plan_history.count() == 4
    assert j.goals_history.count() == 4


def test_staged_plan_ranges(spark):
    got = rows(journal(spark).staged_plan, ["valid_from", "valid_to", "weekday", "session", "is_training"],
               ["valid_from", "valid_to", "weekday"])
    assert got == [
        (D(1900, 1, 1), D(2026, 10, 12), "friday", "legs", True),
        (D(1900, 1, 1), D(2026, 10, 12), "monday", "push", True),
        (D(1900, 1, 1), D(2026, 10, 12), "sunday", "rest", False),
        (D(1900, 1, 1), D(2026, 10, 12), "wednesday", "pull", True),
        (D(2026, 10, 12), D(2026, 10, 12), "monday", "push", True),
        (D(2026, 10, 12), D(2026, 10, 12), "thursday", "pull", True),
        (D(2026, 10, 12), D(9999, 12, 31), "saturday", "push", True),
        (D(2026, 10, 12), D(9999, 12, 31), "tuesday", "legs", True),
    ]


def test_staged_goals_leave_a_gap(spark):
    got = rows(journal(spark).staged_goals, ["valid_from", "valid_to", "kcal_training"], ["valid_from"])
    assert got == [(D(1900, 1, 1), D(2026, 10, 10), 3000), (D(2026, 10, 12), D(9999, 12, 31), 2800)]


DAILY_COLS = ["date", "planned_session", "plan_status", "kcal_target", "food_status", "hit_protein",
              "exercises", "sets", "volume_kg", "sleep_h", "next_energy", "next_mood"]

EXPECTED_DAILY = [
    (D(2026, 10, 5), "push", "done", 3000, "on_target", True, 2, 4, 1200.0, 6.5, 4.0, 4.0),
    (D(2026, 10, 6), None, "rest", 2400, "under", False, None, None, None, 7.2, None, None),
    (D(2026, 10, 7), "pull", "skipped", 3000, "incomplete", True, None, None, None, None, None, 2.0),
    (D(2026, 10, 8), None, "extra", 2400, "over", None, 1, 1, 630.0, None, None, None),
    (D(2026, 10, 9), "legs", "done", 3000, "on_target", False, 1, 0, None, None, None, None),
    (D(2026, 10, 10), None, "rest", None, "no_target", None, None, None, None, None, None, None),
    (D(2026, 10, 11), "rest", "rest", None, "not_logged", None, None, None, None, None, None, None),
    (D(2026, 10, 12), None, "extra", 2200, "not_logged", None, 1, 1, None, None, 5.0, 5.0),
    (D(2026, 10, 13), "legs", "planned", 2800, "not_logged", None, None, None, None, None, None, None),
]


def test_daily_table(spark):
    daily = journal(spark).daily
    assert rows(daily, DAILY_COLS, ["date"]) == EXPECTED_DAILY


def test_daily_watch_columns(spark):
    daily = journal(spark).daily
    got = rows(daily.where(F.col("resting_hr").isNotNull() | F.col("cardio_km").isNotNull()),
               ["date", "resting_hr", "steps", "cardio_min", "cardio_km", "workout_kcal"], ["date"])
    assert got == [(D(2026, 10, 6), 57.0, 11340, 27.0, 5.0, 525.0)]


def test_exercise_sessions(spark):
    cols = ["date", "exercise", "sets", "total_reps", "volume_kg", "top_weight_kg", "est_1rm_kg",
            "est_1rm_change_kg", "total_reps_change"]
    got = rows(journal(spark).sessions, cols, ["exercise", "date"])
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got]
    assert got == [
        (D(2026, 10, 5), "dips", 2, 22, None, None, None, None, None),
        (D(2026, 10, 12), "dips", 1, 15, None, None, None, None, -7),
        (D(2026, 10, 5), "squat", 2, 13, 1200.0, 100.0, 120.0, None, None),
        (D(2026, 10, 8), "squat", 1, 6, 630.0, 105.0, 126.0, 6.0, -7),
        (D(2026, 10, 20), "squat", 1, 5, 600.0, 120.0, 140.0, 14.0, -1),
    ]


def test_weekly_training(spark):
    cols = ["week_start", "planned_sessions", "done_sessions", "skipped_sessions", "extra_sessions",
            "adherence", "volume_kg"]
    assert rows(journal(spark).weekly, cols, ["week_start"]) == [
        (D(2026, 10, 5), 3, 2, 1, 1, 0.67, 1830.0),
        (D(2026, 10, 12), 0, 0, 0, 1, None, None),
    ]


def test_quality_report_warnings(spark):
    report = {r["check_name"]: (r["failures"], r["status"]) for r in journal(spark).quality_report().collect()}
    assert report["not_null:sets.reps"] == (2, "warn")
    assert report["not_null:workouts.duration_min"] == (1, "warn")
    assert report["lost_text:checkins.energy"] == (1, "warn")
    errors = [k for k, (n, s) in report.items() if s == "error"]
    assert errors == []
    assert sum(1 for k in report if not k.startswith(("lost_text", "note_errors"))) == 32


def test_subjects_do_not_affect_each_other(spark):
    a = tables(spark, subject=1)
    b = tables(spark, subject=2, shift_days=3)
    both = [x.unionByName(y) for x, y in zip(a, b)]
    # The second subject starts three days later, so its weekdays fall on other plan days.
    j = Journal(spark, *both, as_of=AS_OF)
    daily = j.daily.where(F.col("subject_id") == 1)
    assert rows(daily, DAILY_COLS, ["date"]) == EXPECTED_DAILY


def test_daily_table_builds_without_food(spark):
    files, plan, goals, food, subjects = tables(spark)
    daily = Journal(spark, files, plan, goals, None, subjects, as_of=AS_OF).daily
    got = {r.date: (r.food_status, r.kcal) for r in daily.collect()}
    assert got[D(2026, 10, 5)] == ("not_logged", None)
    assert len(got) == 9
