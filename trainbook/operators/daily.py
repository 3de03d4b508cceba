"""The daily table and its parts.

The grain is one person and calendar day. The daily table is built from one
union of everything known about a day, aggregated once by person and day; plan
and goals versions are part of it, at the day they start. Each person's days
then form an ordered stream, in which the last version is carried forward and
days without any entry are filled in. Nothing is joined.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainbook.functions.dates import WEEKDAYS, as_date, weekday_name

# Cardio minutes leave out sessions whose name contains one of these words.
STRENGTH_WORDS = ["strength", "siłow"]

# Food-status bands as fractions of the kcal target: incomplete below the
# first, under below the second, over above the third.
FOOD_BANDS = (Decimal("0.5"), Decimal("0.9"), Decimal("1.1"))

PLAN_STATUSES = ["done", "planned", "skipped", "extra", "rest"]
FOOD_STATUSES = ["not_logged", "no_target", "incomplete", "over", "under", "on_target"]

DAY = ["subject_id", "date"]


def logged_dates(checkins: DataFrame, sets: DataFrame, health: DataFrame, food: DataFrame) -> DataFrame:
    """All (subject_id, date) pairs that start a person's calendar."""
    return (
        checkins.select(*DAY)
        .unionByName(sets.select(*DAY))
        .unionByName(health.select(*DAY))
        .unionByName(food.select(*DAY))
    )


def date_spine(dates: DataFrame, as_of) -> DataFrame:
    """Every day from each subject's earliest date through `as_of`, with its weekday."""
    end = as_date(as_of)
    starts = dates.groupBy("subject_id").agg(F.min("date").alias("start")).where(F.col("start") <= end)
    days = starts.select("subject_id", F.explode(F.sequence(F.col("start"), end)).alias("date"))
    return days.select("subject_id", "date", weekday_name(F.col("date")).alias("weekday"))


GOAL_TARGETS = ["kcal_training", "protein_training", "kcal_rest", "protein_rest"]


def in_force(days: DataFrame, ranges: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """`days` with `cols` of the range (`valid_from` to before `valid_to`) in force on each date, NULL where there is none.

    Ranges of one key must not overlap. Range starts and days are put in one
    order, and each day takes the last range that started, if it still holds.
    """
    starts = ranges.where(F.col("valid_from") < F.col("valid_to")).select(
        *key, F.col("valid_from").alias("date"), F.struct("valid_to", *cols).alias("_range"))
    order = Window.partitionBy(*key).orderBy("date", F.col("_range").isNull())
    found = (days.withColumn("_day", F.lit(True)).unionByName(starts, allowMissingColumns=True)
             .withColumn("_last", F.last("_range", True).over(order)).where("_day"))
    return found.select(*days.columns, *[F.when(F.col("date") < F.col("_last.valid_to"), F.col(f"_last.{c}")).alias(c) for c in cols])


def plan_as_of(spine: DataFrame, plan: DataFrame) -> DataFrame:
    """The planned session for each day: same subject and weekday, date in range."""
    return in_force(spine, plan, ["subject_id", "weekday"], ["session", "is_training"]).select(
        *spine.columns, F.col("session").alias("planned_session"),
        F.coalesce("is_training", F.lit(False)).alias("is_planned_training"))


def goals_as_of(spine: DataFrame, goals: DataFrame) -> DataFrame:
    """The targets in force on each day: same subject, date in range."""
    return in_force(spine, goals, ["subject_id"], GOAL_TARGETS)


def cardio_minutes(strength_words=tuple(STRENGTH_WORDS)) -> F.Column:
    """A workout's minutes, NULL for strength sessions."""
    strength = F.lit(False)
    for word in strength_words:
        strength = strength | F.col("workout").contains(word)
    return F.when(~strength, F.col("duration_min"))


def daily_cardio(workouts: DataFrame, strength_words=tuple(STRENGTH_WORDS)) -> DataFrame:
    """Per day: cardio minutes without strength sessions; distance and energy of all sessions."""
    return workouts.groupBy(*DAY).agg(
        F.sum(cardio_minutes(strength_words)).alias("cardio_min"),
        F.sum("distance_km").alias("cardio_km"),
        F.sum("kcal").alias("workout_kcal"),
    )


def daily_strength(sets: DataFrame) -> DataFrame:
    """Per day: distinct exercises, parsed sets and volume (weight × reps)."""
    return sets.groupBy(*DAY).agg(
        F.countDistinct("exercise").alias("exercises"),
        F.count("reps").alias("sets"),
        F.sum(F.col("weight_kg") * F.col("reps")).alias("volume_kg"),
    )


def plan_status(as_of) -> F.Column:
    """Done, planned, skipped, extra or rest; the first rule that applies wins."""
    planned = F.col("is_planned_training")
    did = F.col("did_strength")
    return (
        F.when(planned & did, F.lit("done"))
        .when(planned & (F.col("date") == as_date(as_of)), F.lit("planned"))
        .when(planned, F.lit("skipped"))
        .when(did, F.lit("extra"))
        .otherwise(F.lit("rest"))
    )


def flag_presence(days: DataFrame, facts: DataFrame, out: str) -> DataFrame:
    """Add boolean `out`: whether `facts` has a row for the same subject and day.

    `facts` must hold at most one row per subject and day (an aggregate).
    """
    marker = facts.select(*DAY, F.lit(True).alias("_present"))
    return (days.join(marker, DAY, "left")
            .withColumn(out, F.coalesce(F.col("_present"), F.lit(False))).drop("_present"))


def prefer_source(*cols: str) -> F.Column:
    """The first non-NULL of the given columns, decided per day (watch before typed)."""
    return F.coalesce(*[F.col(c) for c in cols])


def align_daily(spine: DataFrame, *sources: DataFrame) -> DataFrame:
    """Left-join daily-grain sources onto the calendar on (subject_id, date)."""
    out = spine
    for src in sources:
        out = out.join(src, DAY, "left")
    return out


def daily_plan_status(planned: DataFrame, strength: DataFrame, as_of) -> DataFrame:
    """Each spine day judged against the plan in force."""
    days = flag_presence(planned, strength, "did_strength")
    return days.select(*DAY, "weekday", "planned_session", "is_planned_training", "did_strength",
                       plan_status(as_of).alias("plan_status"))


def select_targets() -> list[F.Column]:
    """Training or rest targets, chosen by the plan rather than by what was done."""
    training = F.col("is_planned_training")
    return [
        F.when(training, F.col("kcal_training")).otherwise(F.col("kcal_rest")).alias("kcal_target"),
        F.when(training, F.col("protein_training")).otherwise(F.col("protein_rest")).alias("protein_target"),
    ]


def food_status(bands=FOOD_BANDS) -> F.Column:
    """Six-way band of intake against the kcal target, with exact decimal thresholds."""
    kcal = F.col("kcal")
    target = F.col("kcal_target").cast("decimal(12,0)")
    low, under, over = (target * F.lit(b) for b in bands)
    return (
        F.when(kcal.isNull(), F.lit("not_logged"))
        .when(F.col("kcal_target").isNull(), F.lit("no_target"))
        .when(kcal < low, F.lit("incomplete"))
        .when(kcal > over, F.lit("over"))
        .when(kcal < under, F.lit("under"))
        .otherwise(F.lit("on_target"))
    )


def hit_protein() -> F.Column:
    """Protein at or above target; NULL when either is missing."""
    return F.col("protein_g") >= F.col("protein_target")


FOOD_COLUMNS = ["kcal", "protein_g", "carbs_g", "fat_g"]


def daily_nutrition(planned: DataFrame, targets: DataFrame, food: DataFrame) -> DataFrame:
    """Each spine day's intake against the plan-chosen targets."""
    days = (
        planned.select(*DAY, "is_planned_training")
        .join(targets.select(*DAY, *GOAL_TARGETS), DAY, "left")
        .join(food.select(*DAY, *FOOD_COLUMNS), DAY, "left")
        .select(*DAY, *select_targets(), *FOOD_COLUMNS)
    )
    return days.select(*DAY, "kcal_target", "protein_target", *FOOD_COLUMNS,
                       food_status().alias("food_status"), hit_protein().alias("hit_protein"))


def next_day_outcomes(checkins: DataFrame, as_of) -> DataFrame:
    """Tomorrow's energy, mood and gut keyed by today's date.

    One check-in per day is taken (the one from the first file name), moved
    back one day, and joined on the exact date, so a gap in check-ins gives
    NULL rather than a later morning.
    """
    one = (
        checkins.where(F.col("date") <= as_date(as_of))
        .groupBy(*DAY)
        .agg(F.min_by(F.struct("energy", "mood", "gut"), "file").alias("c"))
    )
    return one.select(
        "subject_id", F.date_sub("date", 1).alias("date"),
        F.col("c.energy").alias("next_energy"), F.col("c.mood").alias("next_mood"),
        F.col("c.gut").alias("next_gut"),
    )


WELLBEING = ["energy", "mood", "gut", "sleep_h", "resting_hr", "steps", "next_energy", "next_mood", "next_gut"]


def daily_wellbeing(spine: DataFrame, checkins: DataFrame, health: DataFrame, as_of) -> DataFrame:
    """Ratings, sleep (watch first, then typed), vitals and the next morning's ratings."""
    c = checkins.select(*DAY, "energy", "mood", "gut", "sleep_h_manual")
    h = health.select(*DAY, F.col("sleep_h").alias("_watch_sleep"), "resting_hr", "steps")
    out = align_daily(spine.select(*DAY), c, h, next_day_outcomes(checkins, as_of))
    return out.withColumn("sleep_h", prefer_source("_watch_sleep", "sleep_h_manual")).select(*DAY, *WELLBEING)


DAILY_COLUMNS = [
    "subject_id", "date", "weekday", "planned_session", "is_planned_training", "plan_status",
    "kcal_target", "protein_target", "kcal", "protein_g", "carbs_g", "fat_g", "food_status",
    "hit_protein", "exercises", "sets", "volume_kg", "energy", "mood", "gut", "sleep_h",
    "resting_hr", "steps", "cardio_min", "cardio_km", "workout_kcal", "next_energy",
    "next_mood", "next_gut",
]


def day_entries(checkins: DataFrame, sets: DataFrame, health: DataFrame, workouts: DataFrame, food: DataFrame,
                plan: DataFrame, goals: DataFrame, spine_health: DataFrame | None = None) -> DataFrame:
    """Everything known about a person's day in one row; plan and goals versions count on the day they start.

    A day may have several check-in and health notes, so these are lists.
    `logged` marks days that may start the person's calendar.
    """
    logged = F.lit(True).alias("logged")
    holds = F.col("valid_from") < F.col("valid_to")
    start = ["subject_id", F.col("valid_from").alias("date")]
    parts = [
        checkins.select(*DAY, logged, F.struct("file", "energy", "mood", "gut", "sleep_h_manual").alias("checkin")),
        health.select(*DAY, F.lit(spine_health is None).alias("logged"), F.struct("sleep_h", "resting_hr", "steps").alias("watch")),
        sets.select(*DAY, logged, "exercise", "reps", (F.col("weight_kg") * F.col("reps")).alias("volume_kg"), F.lit(True).alias("did_strength")),
        workouts.select(*DAY, cardio_minutes().alias("cardio_min"), F.col("distance_km").alias("cardio_km"), F.col("kcal").alias("workout_kcal")),
        food.select(*DAY, logged, F.struct(*FOOD_COLUMNS).alias("food")),
        plan.where(holds).select(*start, F.struct("weekday", "session", "is_training", "valid_to").alias("plan")),
        goals.where(holds).select(*start, F.struct("valid_to", *GOAL_TARGETS).alias("goals")),
    ]
    if spine_health is not None:
        parts.append(spine_health.select(*DAY, logged))
    did = lambda c: F.when(F.max("did_strength"), c)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*DAY).agg(
        F.max("logged").alias("logged"), F.collect_list("checkin").alias("checkins"), F.collect_list("watch").alias("watch"),
        F.coalesce(F.max("did_strength"), F.lit(False)).alias("did_strength"), did(F.size(F.collect_set("exercise")).cast("bigint")).alias("exercises"),
        did(F.count("reps")).alias("sets"), *[F.sum(c).alias(c) for c in ("volume_kg", "cardio_min", "cardio_km", "workout_kcal")],
        F.first("food", True).alias("food"), F.collect_list("plan").alias("plan"), F.first("goals", True).alias("goals"))


def every_day(entries: DataFrame, as_of) -> DataFrame:
    """`entries` from each person's first logged day through `as_of`, with a row for every day between.

    Plan and goals are carried forward. `own` tells a day with entries from
    one filled in, and `tomorrow` is the first check-in of the next day.
    """
    end = as_date(as_of)
    order = Window.partitionBy("subject_id").orderBy("date")
    after = F.lead("date").over(order)
    spread = (entries.where(F.col("date") <= end)
              .withColumn("started", F.max(F.coalesce("logged", F.lit(False))).over(order))
              .withColumn("plan", F.last(F.when(F.size("plan") > 0, F.col("plan")), True).over(order))
              .withColumn("goals", F.last("goals", True).over(order))
              .withColumn("_after", after).withColumn("_next", F.lead(F.array_min("checkins")).over(order)).where("started"))
    days = F.sequence("date", F.coalesce(F.date_sub("_after", 1), end))
    return (spread.withColumn("day", F.explode(days)).withColumn("own", F.col("day") == F.col("date"))
            .withColumn("tomorrow", F.when(F.date_add("day", 1) == F.col("_after"), F.col("_next"))))


def daily_facts(checkins: DataFrame, sets: DataFrame, health: DataFrame, workouts: DataFrame,
                food: DataFrame, plan: DataFrame, goals: DataFrame, as_of,
                spine_health: DataFrame | None = None) -> DataFrame:
    """The daily table: plan, targets, food, strength, wellbeing and watch data per day.

    `spine_health` lets a caller start the calendar from other watch dates
    (the sample-based variant); by default the Health notes start it. A day
    with several check-in or health notes has a row for each pair.
    """
    days = every_day(day_entries(checkins, sets, health, workouts, food, plan, goals, spine_health), as_of)
    own = lambda c: F.when(F.col("own"), F.col(c))
    weekday = weekday_name(F.col("day"))
    planned = F.get(F.filter("plan", lambda p: (p["weekday"] == weekday) & (F.col("day") < p["valid_to"])), F.lit(0))
    targets = [F.when(F.col("day") < F.col("goals.valid_to"), F.col(f"goals.{c}")).alias(c) for c in GOAL_TARGETS]
    found = days.select(
        "subject_id", F.col("day").alias("date"), weekday.alias("weekday"), planned.alias("planned"), *targets,
        (F.col("own") & F.col("did_strength")).alias("did_strength"), *[own(f"food.{c}").alias(c) for c in FOOD_COLUMNS],
        *[own(c).alias(c) for c in ("exercises", "sets", "volume_kg", "cardio_min", "cardio_km", "workout_kcal", "checkins", "watch")],
        *[F.col(f"tomorrow.{c}").alias(f"next_{c}") for c in ("energy", "mood", "gut")])
    found = (found.select("*", F.explode_outer("checkins").alias("c")).select("*", F.explode_outer("watch").alias("w"))
             .select("*", F.col("planned.session").alias("planned_session"), F.coalesce("planned.is_training", F.lit(False)).alias("is_planned_training"),
                     "c.energy", "c.mood", "c.gut", "w.resting_hr", "w.steps", prefer_source("w.sleep_h", "c.sleep_h_manual").alias("sleep_h")))
    found = found.select("*", *select_targets()).withColumn("plan_status", plan_status(as_of))
    return found.withColumn("food_status", food_status()).withColumn("hit_protein", hit_protein()).select(*DAILY_COLUMNS)
