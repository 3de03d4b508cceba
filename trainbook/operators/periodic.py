"""Weekly, monthly and rolling views of the daily table, and population summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.functions.dates import month_start, week_start


def _counted(status: str):
    return F.count_if(F.col("plan_status") == status)


def _planned():
    return F.count_if(F.col("is_planned_training") & (F.col("plan_status") != "planned"))


def adherence(done, planned):
    """done ÷ planned to two places, half away from zero; NULL when nothing was planned."""
    share = F.try_divide(done.cast("decimal(20,0)"), planned.cast("decimal(20,0)"))
    return F.round(share, 2).cast("double")


def weekly_training(daily: DataFrame) -> DataFrame:
    """Per person and Monday-start week: planned, done, skipped, extra, adherence, volume."""
    weeks = daily.withColumn("week_start", week_start(F.col("date"))).groupBy("subject_id", "week_start").agg(
        _planned().alias("planned_sessions"),
        _counted("done").alias("done_sessions"),
        _counted("skipped").alias("skipped_sessions"),
        _counted("extra").alias("extra_sessions"),
        F.sum("volume_kg").alias("volume_kg"),
    )
    return weeks.select(
        "subject_id", "week_start", "planned_sessions", "done_sessions", "skipped_sessions",
        "extra_sessions", adherence(F.col("done_sessions"), F.col("planned_sessions")).alias("adherence"),
        "volume_kg",
    )


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Per person and calendar month: days, outcomes, food logging and averages."""
    months = daily.withColumn("month", month_start(F.col("date")))
    return months.groupBy("subject_id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        _counted("done").alias("done"),
        _counted("skipped").alias("skipped"),
        _counted("extra").alias("extra"),
        F.count_if(F.col("food_status") != "not_logged").alias("food_logged"),
        F.count_if(F.col("food_status") == "on_target").alias("on_target"),
        F.avg("sleep_h").alias("avg_sleep_h"),
        F.avg("steps").alias("avg_steps"),
        F.avg("energy").alias("avg_energy"),
        F.sum("volume_kg").alias("volume_kg"),
    )


def protein_hit_rate_weekly(daily: DataFrame) -> DataFrame:
    """Per person and week: judged days, days protein reached target, and the share."""
    weeks = daily.withColumn("week_start", week_start(F.col("date"))).groupBy("subject_id", "week_start").agg(
        F.count_if(F.col("hit_protein").isNotNull()).alias("judged_days"),
        F.count_if(F.col("hit_protein")).alias("hit_days"),
        F.count_if(F.col("hit_protein") & F.col("is_planned_training")).alias("training_hit_days"),
    )
    return weeks.select(
        "subject_id", "week_start", "judged_days", "hit_days",
        F.try_divide(F.col("hit_days").cast("double"), F.col("judged_days").cast("double")).alias("hit_share"),
        "training_hit_days",
    )


def weekday_adherence(daily: DataFrame) -> DataFrame:
    """Across people: per weekday, planned, done and skipped sessions and the done share."""
    planned = F.col("is_planned_training") & (F.col("plan_status") != "planned")
    per_subject = daily.groupBy("weekday", "subject_id").agg(
        F.count_if(planned).alias("planned"), _counted("done").alias("done"),
        _counted("skipped").alias("skipped"),
    )
    out = per_subject.groupBy("weekday").agg(
        F.sum("planned").alias("planned"), F.sum("done").alias("done"), F.sum("skipped").alias("skipped"),
        F.count_if(F.col("planned") > 0).alias("subjects"),
    )
    return out.select(
        "weekday", "planned", "done", "skipped",
        F.try_divide(F.col("done").cast("double"), F.col("planned").cast("double")).alias("done_share"),
        "subjects",
    )


ROLLING = {"sleep_h": "sleep_h_7d", "steps": "steps_7d", "kcal": "kcal_7d", "energy": "energy_7d"}


def rolling_7day_means(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing means over the last `days` calendar days of each person's daily rows.

    Daily rows are first summed per day (repeated rows count each time), then
    a range window over the day number adds up sums and counts.
    """
    per_day = daily.groupBy("subject_id", "date").agg(
        *[F.sum(c).alias(f"_s_{c}") for c in ROLLING],
        *[F.count(c).alias(f"_n_{c}") for c in ROLLING],
    )
    w = Window.partitionBy("subject_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return per_day.select(
        "subject_id", "date",
        *[F.try_divide(F.sum(f"_s_{c}").over(w).cast("double"), F.sum(f"_n_{c}").over(w).cast("double")).alias(out)
          for c, out in ROLLING.items()],
        F.sum("_n_sleep_h").over(w).alias("days_with_sleep"),
    )


MEASURES = ["sleep_h", "steps", "kcal", "protein_g", "volume_kg", "cardio_min"]
OUTCOMES = ["next_energy", "next_mood"]


def energy_correlations(daily: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per person, Pearson correlation of each measure with next-morning energy and mood."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(o).alias("outcome"),
                 F.col(m).cast("double").alias("x"), F.col(o).cast("double").alias("y"))
        for m in MEASURES for o in OUTCOMES
    ])
    cells = daily.select("subject_id", F.inline(pairs)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = cells.groupBy("subject_id", "measure", "outcome").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
    )
    # Pearson's r from population moments; try_divide keeps a zero variance
    # from failing the job (such rows are NULL anyway).
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    ok = (F.col("pairs") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("subject_id", "measure", "outcome", "pairs", F.when(ok, r).alias("correlation"))


def adherence_quantiles_approx(weekly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per week: people with an adherence, approximate quartiles and exact mean."""
    q = F.percentile_approx("adherence", [0.25, 0.5, 0.75], accuracy)
    return (
        weekly.where(F.col("adherence").isNotNull())
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("people"), q.alias("q"), F.avg("adherence").alias("mean_adherence"))
        .select("week_start", "people", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"), "mean_adherence")
    )


def workout_type_monthly(workouts: DataFrame) -> DataFrame:
    """Per person, month and workout name: sessions, minutes, distance and energy."""
    months = workouts.withColumn("month", month_start(F.col("date")))
    return months.groupBy("subject_id", "month", "workout").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_min").alias("minutes"),
        F.sum("distance_km").alias("km"), F.sum("kcal").alias("kcal"),
    )


def subject_activity_summary(subjects: DataFrame, spine: DataFrame, dated: DataFrame, food: DataFrame,
                             plan_history: DataFrame, goals_history: DataFrame) -> DataFrame:
    """Per person: span logged, notes by folder, food days and plan and goals versions."""
    span = spine.groupBy("subject_id").agg(F.min("date").alias("first_day"), F.count(F.lit(1)).alias("spine_days"))
    notes = dated.groupBy("subject_id").agg(
        F.count_if(F.col("folder") == "Days").alias("days_notes"),
        F.count_if(F.col("folder") == "Workouts").alias("workout_notes"),
        F.count_if(F.col("folder") == "Health").alias("health_notes"),
    )
    fd = food.groupBy("subject_id").agg(F.count(F.lit(1)).alias("food_days"))
    pv = plan_history.groupBy("subject_id").agg(F.count(F.lit(1)).alias("plan_versions"))
    gv = goals_history.groupBy("subject_id").agg(F.count(F.lit(1)).alias("goal_versions"))
    out = subjects.select("subject_id")
    for part in (span, notes, fd, pv, gv):
        out = out.join(part, "subject_id", "left")
    counts = ["spine_days", "days_notes", "workout_notes", "health_notes", "food_days", "plan_versions", "goal_versions"]
    return out.select("subject_id", "first_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def training_load_ratio(spine: DataFrame, strength: DataFrame, acute_days: int = 7, chronic_days: int = 28) -> DataFrame:
    """Acute-to-chronic training load per person and calendar day.

    Load is the day's strength volume (0 on days without one). Acute load is
    the sum over the last `acute_days` days; chronic load is the sum over the
    last `chronic_days` days scaled to the same length; the ratio is NULL when
    the chronic load is 0. Both windows are range frames over the day number,
    partitioned by subject (daily grain, so no subject's partition grows with
    raw data volume).
    """
    days = spine.select("subject_id", "date").join(strength.select("subject_id", "date", "volume_kg"),
                                                   ["subject_id", "date"], "left")
    load = F.coalesce(F.col("volume_kg"), F.lit(0.0))
    w = Window.partitionBy("subject_id").orderBy(F.unix_date("date"))
    acute = F.sum(load).over(w.rangeBetween(-(acute_days - 1), 0))
    chronic = F.sum(load).over(w.rangeBetween(-(chronic_days - 1), 0)) * F.lit(acute_days / chronic_days)
    out = days.select("subject_id", "date", acute.alias("acute_load_kg"), chronic.alias("chronic_load_kg"))
    return out.withColumn("load_ratio", F.when(F.col("chronic_load_kg") > 0,
                                               F.col("acute_load_kg") / F.col("chronic_load_kg")))


def target_change_effect(daily: DataFrame, goals: DataFrame, days: int = 14) -> DataFrame:
    """Intake against target in the `days` before and after each change of a person's goals.

    A change is the start of every kept goals version except the person's
    first. Each change is expanded to its `2 × days` surrounding calendar
    days and joined to the daily table on (subject_id, date), so the work is
    bounded per change. The intake ratio is kcal ÷ the day's kcal target over
    days with both; on-target days count the daily food status.
    """
    first = F.min("valid_from").over(Window.partitionBy("subject_id"))
    changes = goals.select("subject_id", "valid_from", first.alias("_first")).where(
        F.col("valid_from") > F.col("_first")).select("subject_id", F.col("valid_from").alias("changed_on")).distinct()
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    around = changes.select("subject_id", "changed_on", F.explode(offsets).alias("_k")).select(
        "subject_id", "changed_on", F.date_add("changed_on", F.col("_k")).alias("date"),
        (F.col("_k") >= 0).alias("_after"))
    # A day with two notes has two rows in the daily table, with the same food.
    d = daily.select("subject_id", "date", "kcal", "kcal_target", "food_status").distinct()
    joined = around.join(d, ["subject_id", "date"])
    ratio = F.try_divide(F.col("kcal"), F.col("kcal_target").cast("double"))
    logged = F.col("kcal").isNotNull() & F.col("kcal_target").isNotNull()

    def side(after: bool, name: str):
        pick = F.col("_after") if after else ~F.col("_after")
        return [F.count_if(pick & logged).alias(f"days_{name}"),
                F.avg(F.when(pick & logged, ratio)).alias(f"intake_ratio_{name}"),
                F.count_if(pick & (F.col("food_status") == "on_target")).alias(f"on_target_{name}")]

    return joined.groupBy("subject_id", "changed_on").agg(*side(False, "before"), *side(True, "after"))
