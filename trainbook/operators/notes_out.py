"""Notes written back into the vaults: weekly dashboards and missing Health notes.

The texts follow the rules by which notes are read, so every figure in them
reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainbook.functions.dates import as_date, week_start
from trainbook.functions.text import plain_number, strip

WEEK_FIGURES = ["planned_sessions", "done_sessions", "skipped_sessions", "extra_sessions", "adherence", "volume_kg"]
HEALTH_FIGURES = ["sleep_h", "resting_hr", "steps"]
WORKOUT_UNITS = {"duration_min": "min", "distance_km": "km", "kcal": "kcal"}


def _lines(*parts: Column) -> Column:
    """The parts, each ended by a line feed; NULL parts are left out."""
    return F.concat(*[F.coalesce(F.concat(p, F.lit("\n")), F.lit("")) for p in parts])


def _header(figures: dict[str, Column]) -> Column:
    rows = [F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit(""))) for name, value in figures.items()]
    return F.concat_ws("\n", F.lit("---"), *rows, F.lit("---"))


def dashboard_notes(weekly: DataFrame, daily: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """One note per person and week of `weekly`: its figures as a header, then a bullet per day and per exercise.

    A day shows its plan and food status, an exercise its best estimated
    one-rep max of the week. Days that occur twice in the daily table appear
    once, and sessions after `as_of` are left out.
    """
    week = ["subject_id", "week_start"]
    status = F.concat_ws(", ", "plan_status", "food_status")
    days = (daily.groupBy("subject_id", "date").agg(F.min(status).alias("_status"))
            .groupBy("subject_id", week_start(F.col("date")).alias("week_start"))
            .agg(F.sort_array(F.collect_list(F.concat(F.lit("- "), F.col("date").cast("string"), F.lit(":: "), "_status"))).alias("_days")))
    lifts = (sessions.where(F.col("date") <= as_date(as_of)).groupBy("subject_id", week_start(F.col("date")).alias("week_start"), "exercise")
             .agg(F.max("est_1rm_kg").alias("_best"))
             .groupBy(*week).agg(F.sort_array(F.collect_list(F.concat(
                 F.lit("- "), "exercise", F.lit(":: "), F.coalesce(plain_number(F.col("_best")), F.lit(""))))).alias("_lifts")))
    notes = weekly.select(*week, *WEEK_FIGURES).join(days, week, "left").join(lifts, week, "left")
    text = _lines(_header({c: plain_number(F.col(c)) for c in WEEK_FIGURES}), F.lit("Days"),
                  F.array_join("_days", "\n"), F.lit("Lifts"), F.array_join("_lifts", "\n"))
    return notes.select("subject_id", F.concat(F.col("week_start").cast("string"), F.lit(".md")).alias("file"), text.alias("text"))


def _figure(c: str) -> Column:
    """A figure as text; NULL when it is missing or negative."""
    return F.when(F.col(c) >= 0, plain_number(F.abs(F.col(c))))


def missing_health_notes(band_days: DataFrame, band_workouts: DataFrame, dated: DataFrame) -> DataFrame:
    """A Health note for every day with band figures or workouts but no readable Health note.

    Missing and negative figures are left out. A workout whose name a bullet
    cannot hold (none, blank, or with a colon or line break) gets no bullet.
    """
    day = ["subject_id", "date"]
    name = F.col("workout")
    parts = F.concat_ws(", ", *[F.concat(_figure(c), F.lit(f" {unit}")) for c, unit in WORKOUT_UNITS.items()])
    bullet = F.when((strip(name) != "") & ~name.rlike(r"[:\r\n]"), F.concat(F.lit("- "), name, F.lit(":: "), parts))
    workouts = band_workouts.groupBy(*day).agg(F.sort_array(F.collect_list(F.struct("workout_number", bullet.alias("line")))).alias("_w"))
    found = band_days.join(workouts, day, "full_outer").join(dated.where(F.col("folder") == "Health").select(*day), day, "left_anti")
    # array_join leaves out NULL bullets.
    text = _lines(_header({c: _figure(c) for c in HEALTH_FIGURES}), F.array_join(F.col("_w.line"), "\n"))
    return found.select(*day, F.concat(F.col("date").cast("string"), F.lit(".md")).alias("file"), text.alias("text"))
