"""Notes that the library writes read back with the same figures."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from journal_fixture import AS_OF, journal
from trainbook.functions.text import plain_number
from trainbook.operators import extract as X
from trainbook.operators import staging as ST
from trainbook.operators.notes_out import dashboard_notes, missing_health_notes
from trainbook.sources.notes import dated_notes, scan_notes, write_note_files

DAY = dt.date(2026, 10, 6)


def test_plain_numbers_read_back(spark):
    values = [0.0, 1.0, -2.5, 1.0e7, 12345678.9, 1.23456789012e15, 1e22, 1e-5, -3.21e-7, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    got = [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i").select(plain_number(F.col("v"))).collect()]
    assert [float(g) for g in got] == values and not any("E" in g for g in got) and got[3] == "10000000"
    odd = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "v double")
    assert {r[0] for r in odd.select(plain_number(F.col("v"))).collect()} == {None}


def test_dashboard_reads_back(spark):
    j = journal(spark)
    notes = dashboard_notes(j.weekly, j.daily, j.sessions, AS_OF).withColumn("folder", F.lit("Dashboard")).cache()
    weeks = {r.week_start: r for r in j.weekly.collect()}
    assert {r.file for r in notes.collect()} == {f"{w}.md" for w in weeks}
    header = {(r.file, r.key): r.value for r in X.header_values(notes).collect()}
    for week, row in weeks.items():
        for c in ("planned_sessions", "done_sessions", "skipped_sessions", "extra_sessions", "adherence", "volume_kg"):
            value = header[f"{week}.md", c]
            assert (None if value is None else float(value)) == row[c]
    assert len(header) == 6 * len(weeks)
    bullets = {}
    for r in X.note_fields(notes).orderBy("file", "field_number").collect():
        bullets.setdefault(r.file, []).append((r.name, r.value))
    days = sorted({(r.date, f"{r.plan_status}, {r.food_status}") for r in j.daily.collect()})
    lifts = {}
    for r in j.sessions.where(F.col("date") <= F.lit(dt.date.fromisoformat(AS_OF))).collect():
        key = (r.date - dt.timedelta(r.date.weekday()), r.exercise)
        lifts[key] = max(lifts.get(key, 0), r.est_1rm_kg or 0)
    for week in weeks:
        own = [(str(d), s) for d, s in days if d - dt.timedelta(d.weekday()) == week]
        got = bullets[f"{week}.md"]
        assert got[:len(own)] == own
        assert {n: float(v or 0) for n, v in got[len(own):]} == {e: v for (w, e), v in lifts.items() if w == week}


def test_missing_health_notes_read_back(spark):
    days = spark.createDataFrame([(1, DAY, 7.2, 54.0, 12345678), (2, DAY, None, -1.0, 0), (3, DAY, 8.0, None, 5)], "subject_id long, date date, sleep_h double, resting_hr double, steps long")
    workouts = [(1, DAY, 2, "Run - long", 32.0, 5.1, 210.0), (1, DAY, 1, "-Swim", 20.0, None, -3.0), (1, DAY, 3, "a:b", 1.0, 1.0, 1.0),
                (1, DAY, 4, " ", 1.0, 1.0, 1.0), (1, DAY, 5, None, 1.0, 1.0, 1.0), (4, DAY, 1, "Row", None, None, None)]
    band = spark.createDataFrame(workouts, "subject_id long, date date, workout_number int, workout string, duration_min double, distance_km double, kcal double")
    present = spark.createDataFrame([(3, "Health", DAY), (1, "Days", DAY)], "subject_id long, folder string, date date")
    notes = missing_health_notes(days, band, present).withColumn("folder", F.lit("Health")).cache()
    dated = dated_notes(notes.drop("date"))
    health = {r.subject_id: (r.sleep_h, r.resting_hr, r.steps) for r in ST.stage_health(X.raw_health(dated)).collect()}
    assert health == {1: (7.2, 54.0, 12345678), 2: (None, None, 0), 4: (None, None, None)}
    read = [(r.subject_id, r.workout, r.duration_min, r.distance_km, r.kcal) for r in ST.stage_workouts(X.raw_workouts(dated)).orderBy("subject_id", "workout_number").collect()]
    assert read == [(1, "-swim", 20.0, None, None), (1, "run - long", 32.0, 5.1, 210.0), (4, "row", None, None, None)]


def test_files_are_replaced_or_kept(spark):
    root = tempfile.mkdtemp(prefix="vault-")

    def write(text, replace):
        rows = spark.createDataFrame([(1, "Health", f"{DAY}.md", bytearray(text))], "subject_id long, folder string, file string, content binary")
        write_note_files(rows, f"file:{root}", replace)
        return [r.text for r in scan_notes(spark, root).collect()]

    # Made-up contents; the first is not valid UTF-8 on purpose.
    assert write(b"\xff\xfe", True) == [None]
    assert write(b"first", False) == ["first"]
    assert write(b"second", False) == ["first"]
    assert write(b"third", True) == ["third"]
    assert os.listdir(f"{root}/1/Health") == [f"{DAY}.md"]
