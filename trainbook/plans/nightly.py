"""The nightly job: notes and food to raw tables, history, staging, marts and checks.

Everything but history is recomputed from the whole landing data, so late or
corrected notes restate past days. The raw tables are replaced (each stamped
with one load time), the histories are stored, and the marts are written
once to a candidate folder of this run. The checks then run over the written
tables; only if no error-severity check fails are the marts published as
catalog tables. Warnings never block, and bad notes are reported while the
run goes on.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.operators.extract import GOAL_KEYS, PLAN_KEYS
from trainbook.plans.journal import DEFAULT_AS_OF, Journal
from trainbook.plans.stateful import apply_runs
from trainbook.sources.store import run_dir

# Declared schemas of the six raw tables.
RAW_SCHEMAS = {
    "raw_checkins": "subject_id BIGINT, date DATE, file STRING, energy STRING, mood STRING, gut STRING, sleep_h STRING",
    "raw_sets": "subject_id BIGINT, date DATE, file STRING, exercise STRING, set_number INT, weight_kg DOUBLE, reps INT, raw STRING",
    "raw_health": "subject_id BIGINT, date DATE, file STRING, sleep_h STRING, resting_hr STRING, steps STRING",
    "raw_workouts": "subject_id BIGINT, date DATE, file STRING, workout STRING, workout_number INT, duration_min DOUBLE, distance_km DOUBLE, kcal DOUBLE, raw STRING",
    "raw_plan": "subject_id BIGINT, " + ", ".join(f"{d} STRING" for d in PLAN_KEYS),
    "raw_goals": "subject_id BIGINT, " + ", ".join(f"{g} STRING" for g in GOAL_KEYS),
}


def replace_table(df: DataFrame, schema: str, target: str, loaded_at: dt.datetime) -> DataFrame:
    """Write `df` cast to a declared schema plus `_loaded_at` as a fresh table at `target`.

    The table is created even when there are no rows, and a later run writes
    a new folder rather than overwriting this one.
    """
    spark = df.sparkSession
    fields = spark.createDataFrame([], schema).schema.fields
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields],
                      F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("_loaded_at"))
    typed.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Expose staging frames to SQL users as temporary views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def publish_tables(spark: SparkSession, paths: dict[str, str]) -> None:
    """Point catalog tables at written folders (the data is not copied).

    A table keeps its name from run to run. Only its location changes, in one
    step, so a reader finds either the earlier rows or the new ones.
    """
    for name, path in paths.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet")


def _stamp(loaded_at: dt.datetime) -> str:
    """A folder name for one run: runs never write over each other."""
    return f"{loaded_at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def load_raw_tables(j: Journal, out: str, loaded_at: dt.datetime) -> Journal:
    """Write the six raw tables under `out`, point their lasting names at them, and return a journal that reads them."""
    spark, stamp = j.spark, _stamp(loaded_at)
    # The current notes are written once, so the six raw tables read one
    # compacted snapshot instead of each re-deriving it from every capture.
    notes_path = f"{out}/notes/{stamp}"
    j.notes.write.mode("errorifexists").parquet(notes_path)
    j = j.using(notes=spark.read.parquet(notes_path))
    raw_frames = {"raw_checkins": j.raw_checkins, "raw_sets": j.raw_sets, "raw_health": j.raw_health,
                  "raw_workouts": j.raw_workouts, "raw_plan": j.raw_plan, "raw_goals": j.raw_goals}
    raw_paths = {n: f"{out}/raw/{n}/{stamp}" for n in raw_frames}
    raw = {n: replace_table(df, RAW_SCHEMAS[n], raw_paths[n], loaded_at).drop("_loaded_at") for n, df in raw_frames.items()}
    publish_tables(spark, raw_paths)
    return j.using(**raw)


def nightly_refresh(spark: SparkSession, root: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Run the whole nightly job over the landing tables in `root`; return the check report."""
    out = out_dir or run_dir(spark, "nightly")
    if loaded_at is None:
        loaded_at = dt.datetime.combine(dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=1), dt.time(6))
    return run_night(Journal.from_root(spark, root, as_of=as_of), out, loaded_at)[1]


def run_night(j: Journal, out_dir: str, loaded_at: dt.datetime) -> tuple[Journal, DataFrame]:
    """One nightly run over a journal; returns a journal that reads the written tables, and the check report.

    A journal without plan and goals observations is observed by the run
    itself: its current notes give one observation per person at `loaded_at`.
    """
    spark, out, stamp = j.spark, out_dir.rstrip("/"), _stamp(loaded_at)
    loaded = load_raw_tables(j, out, loaded_at)

    def observed(given: DataFrame | None, current: DataFrame) -> DataFrame:
        now = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
        return current.withColumn("observed_at", now) if given is None else given

    # History outlives its observations: each night adds what it has not seen yet.
    stored = loaded.using(
        plan_history=apply_runs(spark, f"{out}/history/plan", observed(j.plan_observations, loaded.raw_plan), PLAN_KEYS),
        goals_history=apply_runs(spark, f"{out}/history/goals", observed(j.goal_observations, loaded.raw_goals), GOAL_KEYS))
    staging = {"stage_checkins": stored.checkins, "stage_sets": stored.sets, "stage_health": stored.health,
               "stage_workouts": stored.workouts, "staged_plan": stored.staged_plan,
               "staged_goals": stored.staged_goals, "food": stored.food}
    publish_views(staging)

    # Marts are written once; the weekly mart and the checks read the written daily table.
    paths = {name: f"{out}/candidates/{stamp}/{name}" for name in ("daily_facts", "exercise_sessions", "weekly_training")}
    stored.daily.write.mode("errorifexists").parquet(paths["daily_facts"])
    stored = stored.using(daily=spark.read.parquet(paths["daily_facts"]))
    stored.sessions.write.mode("errorifexists").parquet(paths["exercise_sessions"])
    stored.weekly.write.mode("errorifexists").parquet(paths["weekly_training"])
    stored = stored.using(sessions=spark.read.parquet(paths["exercise_sessions"]),
                          weekly=spark.read.parquet(paths["weekly_training"]))

    stored.quality_report().write.mode("errorifexists").parquet(f"{out}/reports/{stamp}")
    report = spark.read.parquet(f"{out}/reports/{stamp}")
    errors = report.where(F.col("status") == "error").limit(1).count()
    if errors == 0:
        publish_tables(spark, paths)
    return stored, report
