"""Strength progression from the gym log: sessions, records and weekly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.functions.dates import as_date, month_start, week_start
from trainbook.operators.staging import normalize_name

SESSION = ["subject_id", "date", "exercise"]


def epley(weight, reps):
    """Estimated one-rep max, `weight × (1 + reps / 30)`, in floating point."""
    return weight * (F.lit(1.0) + reps / F.lit(30.0))


def exercise_sessions(sets: DataFrame) -> DataFrame:
    """Per person, day and exercise: parsed sets, reps, volume, top weight and
    Epley estimate, with the change since the previous session of that exercise."""
    parsed = sets.where(F.col("reps").isNotNull())
    sessions = parsed.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("reps").cast("bigint").alias("total_reps"),
        F.sum(F.col("weight_kg") * F.col("reps")).alias("volume_kg"),
        F.max("weight_kg").alias("top_weight_kg"),
        F.max(epley(F.col("weight_kg"), F.col("reps"))).alias("est_1rm_kg"),
    )
    return session_progression(sessions)


def session_progression(sessions: DataFrame) -> DataFrame:
    """Change in estimate and reps since the same exercise's previous session (NULLs not skipped)."""
    w = Window.partitionBy("subject_id", "exercise").orderBy("date")
    return sessions.select(
        *SESSION, "sets", "total_reps", "volume_kg", "top_weight_kg", "est_1rm_kg",
        (F.col("est_1rm_kg") - F.lag("est_1rm_kg").over(w)).alias("est_1rm_change_kg"),
        (F.col("total_reps") - F.lag("total_reps").over(w)).alias("total_reps_change"),
    )


def personal_records(sessions: DataFrame) -> DataFrame:
    """Sessions whose estimate beats every earlier estimate of that exercise."""
    w = (Window.partitionBy("subject_id", "exercise").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, -1))
    best = sessions.select("subject_id", "exercise", "date", "est_1rm_kg",
                           F.max("est_1rm_kg").over(w).alias("previous_best_kg"))
    return best.where(
        F.col("est_1rm_kg").isNotNull()
        & (F.col("previous_best_kg").isNull() | (F.col("est_1rm_kg") > F.col("previous_best_kg")))
    )


def lift_trends(sessions: DataFrame, as_of) -> DataFrame:
    """Per person and exercise with an estimate: the best one, the sessions since it and the gain per week.

    The best date is the first within a gram of the best estimate. The gain is
    the slope of a least-squares line over the dates, NULL with one session.
    """
    lift = ["subject_id", "exercise"]
    known = sessions.where((F.col("date") <= as_date(as_of)) & F.col("est_1rm_kg").isNotNull()).select(*lift, "date", "est_1rm_kg")
    best = F.max("est_1rm_kg").over(Window.partitionBy(*lift))
    at_best = F.when(F.col("est_1rm_kg") >= F.col("_best") - 0.001, F.col("date"))
    dated = known.withColumn("_best", best).withColumn("_best_date", F.min(at_best).over(Window.partitionBy(*lift)))
    return dated.groupBy(*lift).agg(
        F.count(F.lit(1)).alias("sessions"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max("_best").alias("best_kg"), F.min("_best_date").alias("best_date"),
        F.count_if(F.col("date") > F.col("_best_date")).alias("sessions_since_best"),
        (F.regr_slope("est_1rm_kg", F.unix_date("date").cast("double")) * 7).alias("kg_per_week"),
    )


def weekly_exercise_volume(sets: DataFrame) -> DataFrame:
    """Per person, Monday-start week and exercise: sets, reps, volume and session days."""
    parsed = sets.where(F.col("reps").isNotNull()).withColumn("week_start", week_start(F.col("date")))
    return parsed.groupBy("subject_id", "week_start", "exercise").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("reps").cast("bigint").alias("total_reps"),
        F.sum(F.col("weight_kg") * F.col("reps")).alias("volume_kg"),
        F.countDistinct("date").alias("sessions"),
    )


def exercise_popularity_topk(sets: DataFrame, k: int = 10) -> DataFrame:
    """Each month's `k` exercises practised by the most people (then most sets)."""
    parsed = sets.where(F.col("reps").isNotNull()).withColumn("month", month_start(F.col("date")))
    counts = parsed.groupBy("month", "exercise").agg(
        F.countDistinct("subject_id").alias("subjects"), F.count(F.lit(1)).alias("sets"))
    w = Window.partitionBy("month").orderBy(F.desc("subjects"), F.desc("sets"), F.asc("exercise"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "exercise", "subjects", "sets")


def distinct_exercises_approx(raw_sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: set rows and HyperLogLog estimates of distinct staged and raw names."""
    rows = raw_sets.withColumn("month", month_start(F.col("date")))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("set_rows"),
        F.approx_count_distinct(normalize_name(F.col("exercise")), rsd).alias("exercises_est"),
        F.approx_count_distinct("exercise", rsd).alias("raw_names_est"),
    )
