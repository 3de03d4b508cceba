"""Lift trends, retention, words of morning notes and the model of an imported history, worked out by hand."""

import datetime as dt
import random

import pytest

from trainbook.operators.model import imported_energy_model
from trainbook.operators.population import check_in_words, journal_retention
from trainbook.operators.sessions import lift_trends

D = dt.date


def test_lift_trends(spark):
    rows = [(1, D(2026, 1, 1), "squat", 100.0), (1, D(2026, 1, 8), "squat", 110.0), (1, D(2026, 1, 15), "squat", 110.0005),
            (1, D(2026, 1, 22), "squat", 90.0), (1, D(2026, 2, 22), "squat", 900.0), (1, D(2026, 1, 1), "dips", None), (2, D(2026, 1, 1), "row", 50.0)]
    got = {(r[0], r[1]): r[2:] for r in lift_trends(spark.createDataFrame(rows, "subject_id long, date date, exercise string, est_1rm_kg double"), "2026-01-31").collect()}
    assert set(got) == {(1, "squat"), (2, "row")}
    assert got[2, "row"] == (1, D(2026, 1, 1), D(2026, 1, 1), 50.0, D(2026, 1, 1), 0, None)
    *known, gain = got[1, "squat"]
    assert known == [4, D(2026, 1, 1), D(2026, 1, 22), 110.0005, D(2026, 1, 8), 2]
    # Slope over weeks 0..3 of 100, 110, 110.0005, 90.
    assert gain == pytest.approx((-1.5 * 100 - 0.5 * 110 + 0.5 * 110.0005 + 1.5 * 90) / 5)


def test_retention_counts_silent_months_and_people(spark):
    people = spark.createDataFrame([(1, dt.datetime(2026, 1, 20)), (2, dt.datetime(2026, 1, 31, 23)), (3, dt.datetime(2026, 3, 1)), (4, dt.datetime(2026, 4, 2))],
                                   "subject_id long, enrolled_at timestamp_ntz")
    dates = spark.createDataFrame([(1, D(2026, 1, 2)), (1, D(2026, 1, 2)), (1, D(2026, 3, 5)), (2, D(2025, 12, 31)), (2, D(2026, 3, 31)), (3, D(2026, 2, 1))],
                                  "subject_id long, date date")
    got = sorted(map(tuple, journal_retention(people, dates, "2026-03-30").collect()))
    assert got == [(D(2026, 1, 1), 0, 2, 1, 0.5), (D(2026, 1, 1), 1, 2, 0, 0.0), (D(2026, 1, 1), 2, 2, 1, 0.5), (D(2026, 3, 1), 0, 1, 0, 0.0)]


def test_words_of_check_ins(spark):
    # Notes are made up for this test.
    notes = [(1, "---\r\nenergy: 2\r\n---\r\nTired tired, Źle2x", "Days"), (1, "---\nenergy: 4\n---\nfine", "Days"), (2, "---\nenergy: ?\n---\ntired", "Days"),
             (2, "---\nopen header", "Days"), (2, "---\nenergy: 5\n---", "Days"), (3, "tired", "Health")]
    out = check_in_words(spark.createDataFrame(notes, "subject_id long, text string, folder string"))
    assert {r[0]: r[1:] for r in out.collect()} == {
        "tired": (2, 2, 2.0, 3.0), "źle": (1, 1, 2.0, 3.0), "x": (1, 1, 2.0, 3.0), "fine": (1, 1, 4.0, 3.0),
        "open": (1, 1, None, None), "header": (1, 1, None, None)}


def test_imported_history_predicts_held_out_days(spark):
    rng, rows = random.Random(4), []
    for person in range(8):
        sleep = 7.0
        for i in range(60):
            # Made up so that sleep decides the next morning's energy.
            energy, sleep = sleep - 4 + rng.gauss(0, 0.2), rng.uniform(5, 9)
            rows.append((person, D(2025, 11, 2) + dt.timedelta(i), None if i % 9 == 0 else sleep, 5000, None, None, 2000.0, 100.0, energy))
    schema = "subject_id long, date date, sleep_h double, steps long, volume_kg double, cardio_min double, kcal double, protein_g double, energy double"
    days = spark.createDataFrame(rows + rows[:5], schema)
    out = imported_energy_model(days).collect()
    assert len(out) == len(rows)
    mean = sum(r.next_energy for r in out if r.split == "train" and r.next_energy is not None) / sum(r.split == "train" and r.next_energy is not None for r in out)
    test = [r for r in out if r.split == "test" and r.next_energy is not None]
    assert sum((r.predicted_next_energy - r.next_energy) ** 2 for r in test) < 0.6 * sum((mean - r.next_energy) ** 2 for r in test)
    assert {r.predicted_next_energy for r in imported_energy_model(days.withColumn("energy", days.energy * None)).collect()} == {None}
