"""Streaming upserts: late and repeated arrivals, and a restart between batches.

Rows are made up for the test and written to a landing folder one file per
batch, so each file becomes one micro-batch.
"""

import datetime as dt

from trainbook.sources.store import RunTable, run_dir
from trainbook.streaming import upserts as U

NOTES = "subject_id BIGINT, folder STRING, file STRING, text STRING, modified_at TIMESTAMP_NTZ"
SAMPLES = ("sample_id BIGINT, subject_id BIGINT, source STRING, type STRING, label STRING, start_ts TIMESTAMP_NTZ, "
           "end_ts TIMESTAMP_NTZ, value DOUBLE, distance_km DOUBLE, kcal DOUBLE, synced_at TIMESTAMP_NTZ")
T = dt.datetime(2026, 3, 1, 8)


def _run(spark, schema, batches, start):
    base = run_dir(spark, "stream-test")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/b{i:03d}")
        # Stop after every batch and start again from the same checkpoint.
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing/*")
        start(stream, f"{base}/table", f"{base}/checkpoint")
    return f"{base}/table"


def test_late_older_capture_never_replaces_a_newer_one(spark):
    newer = (1, "Days", "a.md", "new", T + dt.timedelta(hours=2))
    older = (1, "Days", "a.md", "old", T)
    other = (1, "Days", "b.md", None, T)
    table = _run(spark, NOTES, [[newer], [older, other], [newer]], U.notes_stream_ingest)
    got = {(r.file, r.text) for r in RunTable(spark, table, *U.NOTE_KEYS).read().collect()}
    assert got == {("a.md", "new"), ("b.md", None)}


def test_resent_sample_counts_once_across_batches_and_restarts(spark):
    subjects = spark.createDataFrame([(1, T, None, "UTC", "Band")],
                                     "subject_id BIGINT, enrolled_at TIMESTAMP_NTZ, locale STRING, time_zone STRING, watch_source STRING")
    steps = (10, 1, "Band", "steps", None, T, T + dt.timedelta(hours=1), 500.0, None, None, T + dt.timedelta(hours=2))
    resent = steps[:-1] + (T + dt.timedelta(days=3),)
    phone = (11, 1, "Phone", "steps", None, T, T + dt.timedelta(hours=1), 900.0, None, None, T + dt.timedelta(hours=2))
    hr = (12, 1, "Band", "resting_hr", None, T, T, 54.4, None, None, T + dt.timedelta(hours=3))

    def start(stream, table, checkpoint):
        U.samples_stream_daily(stream, subjects, table, checkpoint)

    table = _run(spark, SAMPLES, [[steps, phone], [resent, hr], [resent]], start)
    got = [tuple(r) for r in U.read_samples_daily(spark, table).collect()]
    assert got == [(1, T.date(), None, 54.0, 500)]


def test_very_late_samples(spark):
    subjects = spark.createDataFrame([(1, T, None, "UTC", "Band")],
                                     "subject_id BIGINT, enrolled_at TIMESTAMP_NTZ, locale STRING, time_zone STRING, watch_source STRING")

    def steps(i, value, days):
        return (i, 1, "Band", "steps", None, T, T + dt.timedelta(hours=1), value, None, None, T + dt.timedelta(days=days))

    def start(stream, table, checkpoint):
        U.samples_stream_daily(stream, subjects, table, checkpoint)

    table = _run(spark, SAMPLES, [[steps(1, 500.0, 0)], [steps(2, 70.0, 100)], [steps(1, 500.0, 130)]], start)
    assert [r.steps for r in U.read_samples_daily(spark, table).collect()] == [570]


def test_repeated_run_replaces_itself(spark):
    store = RunTable(spark, run_dir(spark, "store-test"))
    rows = spark.createDataFrame([(i, i) for i in [*range(20), None]], "subject_id BIGINT, v BIGINT")
    store.write(rows, 1)
    gone = rows.where("subject_id = 3")
    for _ in range(2):
        store.merge(gone, lambda base, updates: base.join(updates, "subject_id", "left_anti"), 2)
        store.merge(gone.limit(0), lambda base, updates: base, 3)
        assert {r.subject_id for r in store.read().collect()} == {*range(20), None} - {3}
        assert store.read(before=2).count() == 21 and store.last_run() == 2
