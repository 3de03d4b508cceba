"""Jobs that keep state between runs: stored histories and a stored daily table.

History is the only data that cannot be rebuilt from the landing tables if
its observations are lost, so it is written to a `RunTable`: every run adds
the people it changed and leaves what is stored as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainbook.operators.daily import DAILY_COLUMNS
from trainbook.operators.history import scd2_apply, scd2_history
from trainbook.plans.journal import Journal
from trainbook.sources.store import RunTable, matching

def ntz(ts: dt.datetime):
    """A timestamp-without-zone literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _changing(stored: DataFrame | None, runs: DataFrame, cols: list[str]) -> DataFrame:
    """The runs of people whose history they change: those who are new, or whose texts differ from the open version."""
    if stored is None:
        return runs
    open_ = stored.where("version_to is null").select(F.col("subject_id").alias("_s"), "version_from", F.struct(*cols).alias("_open"))
    differs = (F.col("observed_at") > F.col("version_from")) & ~F.struct(*cols).eqNullSafe(F.col("_open"))
    changed = (runs.join(open_, F.col("subject_id").eqNullSafe(F.col("_s")), "left")
               .where(F.col("version_from").isNull() | differs).select("subject_id").distinct())
    return matching(runs, changed, ["subject_id"])


def apply_runs(spark: SparkSession, history_path: str, runs: DataFrame, cols: list[str], run: int | None = None) -> DataFrame:
    """Merge observed runs into the stored history at `history_path` and return the new history.

    Only people whose history changes are written. Re-applying the same runs
    writes nothing; a run at or before a person's open version is ignored.
    """
    store = RunTable(spark, history_path)
    if run is None:
        run = store.last_run() + 1

    def combine(base, updates):
        return scd2_history(updates, cols) if base is None else scd2_apply(base, updates, cols)

    runs = runs.select("subject_id", "observed_at", *cols)
    changing = _changing(store.read(run), runs, cols).persist()
    try:
        store.merge(changing, combine, run)
    finally:
        changing.unpersist()
    stored = store.read()
    return scd2_history(runs, cols) if stored is None else stored


def store_history(spark: SparkSession, history_path: str, history: DataFrame) -> DataFrame:
    """Store a history built in one pass as the first run of a history table."""
    store = RunTable(spark, history_path)
    store.write(history, 1)
    stored = store.read()
    return history if stored is None else stored


def replay_history(spark: SparkSession, observations: DataFrame, cols: list[str], history_path: str) -> DataFrame:
    """Rebuild a history by applying observations in time order, storing it after each calendar month.

    Applying a month at once equals applying its observations one by one.
    Each month is a run of its own, numbered by year and month. A stopped
    replay goes on with the last stored month, which it replaces, since
    observations may have been added to it.
    """
    obs = observations.select("subject_id", "observed_at", *cols)
    month = F.year("observed_at") * 12 + F.month("observed_at")
    first, last = obs.agg(F.min(month), F.max(month)).first()
    if first is None:
        return scd2_history(obs, cols)
    for run in range(max(first, RunTable(spark, history_path).last_run()), last + 1):
        history = apply_runs(spark, history_path, obs.where(month == run), cols, run)
    return history


def _known_before(df: DataFrame, ts: str, cutoff) -> DataFrame:
    return df.where(F.col(ts) < ntz(cutoff))


def journal_before(journal: Journal, cutoff: dt.datetime, as_of=None) -> Journal:
    """The journal as it was known before `cutoff` (captures, fetches and runs before it)."""
    return Journal(
        journal.spark,
        _known_before(journal.journal_files, "modified_at", cutoff),
        _known_before(journal.plan_observations, "observed_at", cutoff),
        _known_before(journal.goal_observations, "observed_at", cutoff),
        None if journal.food_days is None else _known_before(journal.food_days, "fetched_at", cutoff),
        journal.subjects, as_of=journal.as_of if as_of is None else as_of,
    )


def refresh_daily(spark: SparkSession, table_path: str, journal: Journal, new_captures: DataFrame,
                  new_food: DataFrame | None, new_plan: DataFrame, new_goals: DataFrame,
                  run: int | None = None) -> DataFrame:
    """Bring a stored daily table up to date after new landing rows arrived.

    `journal` sees every landing row (old and new); the new rows only name
    the people to recompute. Their daily rows are rebuilt from all their
    inputs (people never affect each other) and replace their stored rows;
    other people are neither recomputed nor written. With no new rows nothing
    is written.
    """
    parts = [new_captures.select("subject_id"), new_plan.select("subject_id"), new_goals.select("subject_id")]
    if new_food is not None:
        parts.append(new_food.select("subject_id"))
    affected = parts[0]
    for p in parts[1:]:
        affected = affected.unionByName(p)
    affected = affected.distinct()
    store = RunTable(spark, table_path)

    def own(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.join(affected, "subject_id", "left_semi")

    fresh = Journal(spark, own(journal.journal_files), own(journal.plan_observations), own(journal.goal_observations),
                    own(journal.food_days), own(journal.subjects), as_of=journal.as_of, food_since=journal.food_since).daily

    store.write(fresh.select(*DAILY_COLUMNS), store.last_run() + 1 if run is None else run, affected)
    out = store.read()
    return fresh.select(*DAILY_COLUMNS) if out is None else out.select(*DAILY_COLUMNS)


def restated_days(journal: Journal, cutoff: dt.datetime, as_of="2026-09-30") -> DataFrame:
    """Days whose daily rows differ between the journal known before `cutoff` and now.

    Each side's rows of a day become a sorted list of row texts (all columns,
    NULL equal to NULL), so repeated rows and column changes are compared
    exactly.
    """
    before = journal_before(journal, cutoff, as_of).daily
    after = Journal(journal.spark, journal.journal_files, journal.plan_observations, journal.goal_observations,
                    journal.food_days, journal.subjects, as_of=as_of).daily

    def fingerprint(daily: DataFrame, name: str) -> DataFrame:
        row = F.to_json(F.struct(*[F.col(c) for c in DAILY_COLUMNS]))
        return daily.groupBy("subject_id", "date").agg(F.sort_array(F.collect_list(row)).alias(name))

    b, a = fingerprint(before, "b"), fingerprint(after, "a")
    both = b.join(a, ["subject_id", "date"], "full_outer")
    change = (F.when(F.col("b").isNull(), F.lit("added")).when(F.col("a").isNull(), F.lit("removed"))
              .when(F.col("a") != F.col("b"), F.lit("changed")))
    return both.select("subject_id", "date", change.alias("change")).where(F.col("change").isNotNull())
