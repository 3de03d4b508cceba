"""A small hand-made journal: one person, October 2026, as-of 2026-10-13.

The notes, observations and food rows below are invented for the tests; the
expected tables were worked out by hand from the rules of each job.
"""

import datetime as dt

from pyspark.sql import SparkSession

from trainbook.plans.journal import Journal

SUBJECT = 1
AS_OF = "2026-10-13"
T0 = dt.datetime(2026, 10, 1, 12, 0)


def _days(e, m, g, s=None):
    lines = [f"energy: {e}", f"mood: {m}", f"gut: {g}"] + ([f"sleep_h: {s}"] if s is not None else [])
    return "---\n" + "\n".join(lines) + "\n---\nnotes of the day\n"


NOTES = [
    ("Days", "2026-10-05.md", _days(3, 4, 4, 6.5)),
    ("Days", "2026-10-06.md", _days(4, 4, 5, 8)),
    ("Days", "2026-10-08.md", _days("abc", 2, 3)),
    ("Days", "2026-10-13.md", _days(5, 5, 4)),
    ("Workouts", "2026-10-05.md", "- Squat:: 90x10, 100x3\n- Dips:: 12, 10\n"),
    ("Workouts", "2026-10-08.md", "- SQUAT :: 105kg x 6, light swings\n"),
    ("Workouts", "2026-10-09.md", "- Row:: heavy\n"),
    ("Workouts", "2026-10-12.md", "- Dips:: 15\n"),
    ("Workouts", "2026-10-20.md", "- Squat:: 120x5\n"),
    ("Health", "2026-10-06.md", "---\nsleep_h: 7,2\nresting_hr: 57\nsteps: 11 340\n---\n"
                                "- Run:: 27 min, 4,25 km, 185 kcal\n- Strength training:: 50 min, 0.75 km, 340 kcal\n"),
    ("Health", "2026-10-07.md", "- Swim:: 25 min, 14 lengths\n"),
]

WEEK = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _plan(**days):
    return tuple(days.get(d) for d in WEEK)


PLAN = [
    (dt.datetime(2026, 10, 5, 6), _plan()),
    (dt.datetime(2026, 10, 6, 6), _plan(monday="Push", wednesday="pull", friday="legs", sunday="rest")),
    (dt.datetime(2026, 10, 10, 6), _plan(monday="Push", wednesday="pull", friday="legs", sunday="rest")),
    (dt.datetime(2026, 10, 12, 6), _plan(monday="push", thursday="pull")),
    (dt.datetime(2026, 10, 12, 18), _plan(tuesday="legs", saturday="push")),
]

GOALS = [
    (dt.datetime(2026, 10, 5, 6), (None, None, None, None)),
    (dt.datetime(2026, 10, 6, 6), ("3000", "160", "2400", "140")),
    (dt.datetime(2026, 10, 10, 6), (None, None, None, None)),
    (dt.datetime(2026, 10, 12, 6), ("2800", "150", "2200", "130")),
    (dt.datetime(2026, 10, 12, 18), ("2800", "150", "2200", "130")),
]

FOOD = [
    ("2026-10-05", 3300.0, 160.0), ("2026-10-06", 1200.0, 60.0), ("2026-10-07", 1499.0, 170.0),
    ("2026-10-08", 2641.0, None), ("2026-10-09", 2700.0, 159.0), ("2026-10-10", 2000.0, 100.0),
]


def tables(spark: SparkSession, subject: int = SUBJECT, shift_days: int = 0):
    """The landing tables of the hand-made journal for one subject."""
    shift = dt.timedelta(days=shift_days)

    def moved(name):
        d = dt.date.fromisoformat(name[:10]) + shift
        return d.isoformat() + name[10:]

    files = spark.createDataFrame(
        [(subject, f, moved(n), t, T0) for f, n, t in NOTES],
        "subject_id BIGINT, folder STRING, file STRING, text STRING, modified_at TIMESTAMP_NTZ")
    plan = spark.createDataFrame(
        [(subject, ts + shift, *v) for ts, v in PLAN],
        "subject_id BIGINT, observed_at TIMESTAMP_NTZ, " + ", ".join(f"{d} STRING" for d in WEEK))
    goals = spark.createDataFrame(
        [(subject, ts + shift, *v) for ts, v in GOALS],
        "subject_id BIGINT, observed_at TIMESTAMP_NTZ, kcal_training STRING, protein_training STRING, "
        "kcal_rest STRING, protein_rest STRING")
    food = spark.createDataFrame(
        [(subject, dt.date.fromisoformat(d) + shift, k, p, None, None, T0) for d, k, p in FOOD],
        "subject_id BIGINT, date DATE, kcal DOUBLE, protein_g DOUBLE, carbs_g DOUBLE, fat_g DOUBLE, "
        "fetched_at TIMESTAMP_NTZ")
    subjects = spark.createDataFrame([(subject, T0, "pl-PL", "Europe/Warsaw", None)],
                                     "subject_id BIGINT, enrolled_at TIMESTAMP_NTZ, locale STRING, "
                                     "time_zone STRING, watch_source STRING")
    return files, plan, goals, food, subjects


def journal(spark: SparkSession, as_of: str = AS_OF) -> Journal:
    files, plan, goals, food, subjects = tables(spark)
    return Journal(spark, files, plan, goals, food, subjects, as_of=as_of)
