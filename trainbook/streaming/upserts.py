"""Streaming jobs that keep stored tables current as new rows arrive.

Each job reads a stream with Structured Streaming and, in `foreachBatch`,
merges the micro-batch into a `RunTable`. Batch `n` is run `n + 1` and reads
the state before that run; a batch that is repeated after a failure replaces
its own run. So a restart resumes from the checkpoint without losing or
double-applying rows, whatever the order of arrival or the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trainbook.operators.history import scd2_history
from trainbook.operators.wearables import DAILY_TYPES, band_samples, daily_figures
from trainbook.sources.notes import current_notes
from trainbook.sources.store import RunTable

FOOD_COLUMNS = ["subject_id", "date", "kcal", "protein_g", "carbs_g", "fat_g", "fetched_at"]
SAMPLE_DAYS = "subject_id BIGINT, date DATE, sleep_h DOUBLE, resting_hr DOUBLE, steps BIGINT"
DAY_KEYS = ["subject_id", "date"]
NOTE_KEYS = ["subject_id", "folder", "file"]
NOTE_COLUMNS = ["subject_id", "folder", "file", "text", "modified_at"]


def _held(handle):
    """Keep each micro-batch in memory while it is merged: the merge reads it
    several times (its keys, then its rows), and a re-read would run the
    batch's plan again."""
    def run(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(_held(handle)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _union(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    return updates if base is None else base.unionByName(updates)


# Current notes.
def merge_notes(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Latest capture per path over stored and new captures; an older late capture never wins."""
    return current_notes(_union(base, updates.select(*NOTE_COLUMNS)))


def notes_stream_ingest(captures: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a current-notes table (one row per path) up to date from a stream of captures."""
    store = RunTable(captures.sparkSession, table_path, *NOTE_KEYS)

    def handle(batch: DataFrame, batch_id: int):
        store.merge(batch, merge_notes, batch_id + 1)

    return _run(captures.select(*NOTE_COLUMNS), handle, checkpoint, available_now)


# Food.
def merge_food(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Latest fetch per subject and day over stored and new fetches."""
    rows = _union(base, updates.select(*FOOD_COLUMNS))
    latest = F.max_by(F.struct(*FOOD_COLUMNS[2:]), "fetched_at")
    return rows.groupBy("subject_id", "date").agg(latest.alias("f")).select(
        "subject_id", "date", *[F.col(f"f.{c}").alias(c) for c in FOOD_COLUMNS[2:]])


def food_stream_upsert(fetches: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge food fetches into a per-day table, the latest fetch winning."""
    store = RunTable(fetches.sparkSession, table_path, *DAY_KEYS)

    def handle(batch: DataFrame, batch_id: int):
        store.merge(batch, merge_food, batch_id + 1)

    return _run(fetches.select(*FOOD_COLUMNS), handle, checkpoint, available_now)


# Plan history.
def observations_stream_history(observations: DataFrame, cols: list[str], observations_path: str,
                                history_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain a history table from observations arriving in any order.

    Observations are kept (deduplicated) in their own stored table; the
    history of every subject touched by a batch is rebuilt from that
    subject's observations, so a late row restates its subject's versions.
    """
    spark = observations.sparkSession
    obs_store = RunTable(spark, observations_path)
    hist_store = RunTable(spark, history_path)
    keep = ["subject_id", "observed_at", *cols]

    def dedup(base, updates):
        return _union(base, updates.select(*keep)).dropDuplicates(["subject_id", "observed_at"])

    def handle(batch: DataFrame, batch_id: int):
        run = batch_id + 1
        obs_store.merge(batch, dedup, run)
        stored = obs_store.read(run + 1, batch)
        if stored is not None:
            hist_store.write(scd2_history(stored, cols), run)

    return _run(observations.select(*keep), handle, checkpoint, available_now)


def samples_stream_daily(samples: DataFrame, subjects: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain daily band sleep, resting heart rate and steps from a stream of samples.

    Distinct band samples are stored by person and the day they end. A batch
    reads only the days it touches, keeps each sample's first sync and recomputes these
    days' figures, so a sample counts once however late it is sent again, and
    a late first sync still updates its day.
    """
    spark = samples.sparkSession
    seen = RunTable(spark, f"{table_path}-samples", *DAY_KEYS)
    figures = RunTable(spark, table_path, *DAY_KEYS)
    first = F.row_number().over(Window.partitionBy("sample_id").orderBy("synced_at"))

    def distinct(base, updates):
        return _union(base, updates).withColumn("_n", first).where(F.col("_n") == 1).drop("_n")

    def handle(batch: DataFrame, batch_id: int):
        run = batch_id + 1
        own = band_samples(batch, subjects, DAILY_TYPES).withColumn("date", F.to_date("end_ts"))
        seen.merge(own, distinct, run)
        stored = seen.read(run + 1, own)
        if stored is not None:
            figures.write(daily_figures(stored), run, own)

    return _run(samples, handle, checkpoint, available_now)


def read_samples_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained daily table, or an empty one before the first batch."""
    stored = RunTable(spark, table_path, *DAY_KEYS).read()
    return spark.createDataFrame([], SAMPLE_DAYS) if stored is None else stored
